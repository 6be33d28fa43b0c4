"""Exact ratios of decimal money columns.

Ratios are computed in whole basis points with integer division of decimals, so
no intermediate rounding can move a value across a half-way point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_bps(numerator: str, denominator: str) -> Column:
    """10000 x numerator / denominator rounded half away from zero, as a bigint.

    NULL when the denominator is 0 or either side is NULL. ``|n| / |d|`` rounded
    half up is ``(20000|n| + |d|) div (2|d|)``; the sign is applied afterwards.
    """
    n, d = f"`{numerator}`", f"`{denominator}`"
    magnitude = F.expr(f"(20000 * abs({n}) + abs({d})) div (2 * abs({d}))")
    sign = F.expr(f"sign({n}) * sign({d})").cast("bigint")
    return F.when(F.col(denominator) != 0, magnitude * sign).cast("bigint")


def rate_band(numerator: str, denominator: str, width_bps: int) -> Column:
    """The largest multiple of ``width_bps`` not above the exact ratio in basis points.

    NULL when the denominator is 0 or either side is NULL.
    """
    n, d = f"(10000 * `{numerator}`)", f"({width_bps} * `{denominator}`)"
    below = F.expr(f"{n} % {d} != 0 AND sign({n}) != sign({d})").cast("bigint")
    return F.when(F.col(denominator) != 0, (F.expr(f"{n} div {d}") - below) * width_bps)


def ratio_order(numerator: str, denominator: str) -> Column:
    """A sort key by which ratios of two decimal(28,2) columns compare exactly.

    It holds the whole part and the next 63 digits in groups of nine. Two different
    ratios of such numbers differ within 56 digits. NULL where the ratio is.
    """
    d = f"abs(`{denominator}`)"
    signed = f"if(`{denominator}` < 0, -`{numerator}`, `{numerator}`)"
    rest = f"pmod({signed}, {d})"
    parts = [F.expr(f"({signed} - {rest}) / {d}").alias("whole")]
    for k in range(7):
        raised = f"({rest} * 1000000000)"
        parts.append(F.expr(f"{raised} div {d}").alias(f"digits_{k}"))
        rest = f"({raised} % {d})"
    return F.when((F.col(denominator) != 0) & F.col(numerator).isNotNull(), F.struct(*parts))


def percent_text(bps: str | Column) -> Column:
    """Format whole basis points as a percent with two decimals: 1.13%, -0.40%, 1,234.50%."""
    b = F.col(bps) if isinstance(bps, str) else bps
    whole = F.format_number((F.abs(b) / 100).cast("bigint"), 0)
    cents = F.lpad((F.abs(b) % 100).cast("string"), 2, "0")
    sign = F.when(b < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(b.isNotNull(), F.concat(sign, whole, F.lit("."), cents, F.lit("%")))


def money_sum(c: str | Column) -> Column:
    """Sum of a decimal(18,2) money column as decimal(28,2); NULL when all values are NULL.

    A plain sum already has that type; sums of products or of partial sums are
    wider, and are brought back to it (an overflow fails under ANSI mode).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("decimal(28,2)")
