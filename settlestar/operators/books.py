"""Monthly books: what stood in them when they closed, and what stands there now.

An id's state changes only when it is received again. Each such state holds from
its receipt to the next one, so one pass over the receipts tells which state any
closing time saw; no month needs a pass of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlestar.operators import versions

CLOSING_DAY = 6
"""A month closes at 00:00 UTC on this day of the next."""
GROUP = ["year", "month", "acquirer_network_group"]
_MONEY = "decimal(28,2)"


def closing_time(day: str | Column, closing_day: int = CLOSING_DAY) -> Column:
    """When the books of a date's month close, whatever the session's time zone."""
    first = F.trunc(day, "month")
    return F.timestamp_seconds(F.unix_date(F.date_add(F.add_months(first, 1), closing_day - 1)) * 86400)


def line_states(feed: DataFrame) -> DataFrame:
    """The dated line that each receipt of an id left standing, and until when (null: still).

    A receipt with conflicting versions leaves none, but ends the line before it.
    """
    received = versions.receipts(versions.loadable_lines(feed))
    line = F.struct("reporting_date", "acquirer_network_group", "settlement_amount", "interchange_revenue")
    # One row per id and receipt, so a window holds no more rows than the id was received in files.
    states = received.groupBy("interchange_id", "received_at").agg(F.count(F.lit(1)).alias("_versions"), F.first(line).alias("_line"))
    until = F.lead("received_at").over(Window.partitionBy("interchange_id").orderBy("received_at"))
    return states.withColumn("until", until).where("_versions = 1 AND _line.reporting_date IS NOT NULL").select("_line.*", "received_at", "until")


def _totals(lines: DataFrame, name: str) -> DataFrame:
    """Lines and money per month and acquirer, null groups apart; money adds up to 0 where there is none."""
    dated = lines.withColumns({"year": F.year("reporting_date").cast("int"), "month": F.month("reporting_date").cast("int")})
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(_MONEY)
    return dated.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias(f"{name}_lines"), total("settlement_amount").alias(f"{name}_settlement"), total("interchange_revenue").alias(f"{name}_revenue")
    )


def closed_figures(states: DataFrame) -> DataFrame:
    """Per month and acquirer, what stood in the books when they closed."""
    closes = closing_time("reporting_date")
    return _totals(states.where((F.col("received_at") < closes) & (F.col("until").isNull() | (F.col("until") >= closes))), "closed")


def current_figures(states: DataFrame) -> DataFrame:
    """Per month and acquirer, what stands in the books now."""
    return _totals(states.where("until IS NULL"), "current")


def changes_since_closing(closed: DataFrame, current: DataFrame) -> DataFrame:
    """Both figures side by side, 0 where one has none, and the revenue to book as an adjustment."""
    both = closed.unionByName(current, allowMissingColumns=True)
    numbers = [c for c in both.columns if c not in GROUP]
    summed = both.groupBy(*GROUP).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(both.schema[c].dataType).alias(c) for c in numbers))
    return summed.withColumn("revenue_adjustment", (F.col("current_revenue") - F.col("closed_revenue")).cast("decimal(29,2)"))
