"""Cleaning: trim, deduplicate, type the id, and label rows that cannot be loaded.

All steps are column expressions or hash aggregates; the only windows are
partitioned by a typed id or a folded name, never global.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlestar.functions.text import trim_spaces
from settlestar.operators.keys import split_repeated
from settlestar.operators.quality import negative_amount_condition
from settlestar.plans.storage import pin
from settlestar.schema import BUSINESS_COLUMNS, TEXT_COLUMNS, WIDTH_LIMITS

# Signed decimal digits only; anything else ('TX-12', '12.0', '1 2', '') is not an id.
ID_PATTERN = r"^[+-]?[0-9]+\z"

# Load rules in the order they are applied; the first that matches is the reason.
BASE_RULES = ["null_id", "bad_type", "too_long", "id_conflict"]
STRICT_RULES = BASE_RULES + ["missing_merchant", "null_field", "negative_amount", "invalid_count"]


def trim_columns(df: DataFrame, cols: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Strip outer U+0020 spaces from ``cols``; NULL stays NULL, all spaces become ''."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def drop_duplicate_rows(df: DataFrame, cols: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """One copy of each distinct combination of ``cols`` (NULL equal to NULL).

    Only rows whose hash occurs again are compared; the others stay where they are.
    """
    rows = df.select(*cols)
    single, alike = split_repeated(rows, F.xxhash64(*cols))
    distinct = alike.dropDuplicates()
    return distinct if single is None else single.unionByName(distinct)


def typed_id(raw: str | Column = "raw_id") -> Column:
    """The text id as a bigint when it is a signed digit string that fits in 64 bits."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(raw.rlike(ID_PATTERN), raw.try_cast("bigint"))


def conform_types(df: DataFrame) -> DataFrame:
    """Keep the text id as raw_id, cast it to a bigint interchange_id, and flag failures."""
    cols = [c for c in df.columns if c != "interchange_id"]
    out = df.select(
        typed_id(F.col("interchange_id")).alias("interchange_id"),
        *cols,
        F.col("interchange_id").alias("raw_id"),
    )
    return out.withColumn(
        "bad_type", F.col("raw_id").isNotNull() & F.col("interchange_id").isNull()
    )


def too_long_condition(limits: dict[str, int] = WIDTH_LIMITS) -> Column:
    """True when any text value is longer (in code points) than its width."""
    return reduce(
        lambda a, b: a | b,
        [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in limits.items()],
    )


def _row_rules(strict: bool) -> list[tuple[str, Column]]:
    """The per-row rules after the id conflict, in order (strict mode only)."""
    if not strict:
        return []
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in BUSINESS_COLUMNS])
    return [
        ("missing_merchant", F.col("merchant").isNull() | (F.col("merchant") == "")),
        ("null_field", any_null),
        ("negative_amount", negative_amount_condition()),
        ("invalid_count", F.coalesce(F.col("transaction_count") <= 0, F.lit(False))),
    ]


def classify_rows(typed: DataFrame, strict: bool = False) -> DataFrame:
    """Add reject_reason: the first load rule a row breaks, NULL when it may be loaded.

    Rules: null_id, bad_type, too_long, then id_conflict (two or more rows that pass
    the first three share an id; all of them are rejected). ``strict`` adds
    missing_merchant, null_field, negative_amount and invalid_count.

    Ids shared by two or more rows are found with a grouped count (partial counts
    combine before the shuffle) and joined back. Rows that an earlier rule rejects
    match nothing; they join on a hash of their content, so that many of them
    spread over all tasks instead of meeting in the one for NULL.
    """
    staged = typed.withColumn("_early", _early_reason())
    reached = staged.where(F.col("_early").isNull())
    shared = (
        reached.groupBy(F.col("interchange_id").alias("_id"))
        .agg(F.count(F.lit(1)).alias("_same_id"))
        .where(F.col("_same_id") > 1)
    )
    spread = F.xxhash64(*BUSINESS_COLUMNS[1:], "raw_id")
    keyed = staged.withColumn("_key", F.when(F.col("_early").isNull(), F.col("interchange_id")).otherwise(spread))
    counted = keyed.join(shared, F.col("_early").isNull() & (F.col("_key") == F.col("_id")), "left")
    return _labelled(counted, typed.columns, F.col("_same_id") > 1, strict)


def _early_reason() -> Column:
    return (
        F.when(F.col("raw_id").isNull(), F.lit("null_id"))
        .when(F.col("bad_type"), F.lit("bad_type"))
        .when(too_long_condition(), F.lit("too_long"))
    )


def _labelled(staged: DataFrame, columns: list[str], conflict: Column, strict: bool) -> DataFrame:
    """The given columns with the reject reason, from rows whose early reason is known."""
    reason = F.when(F.col("_early").isNotNull(), F.col("_early")).when(conflict, F.lit("id_conflict"))
    for name, condition in _row_rules(strict):
        reason = reason.when(condition, F.lit(name))
    return staged.select(*[c for c in columns if c != "bad_type"], reason.alias("reject_reason"))


def prepare_feed(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Trim, drop copies, type the id and label every row: the whole cleaning flow.

    Copies of a row and rows in conflict have the same id. So only rows whose id
    occurs again are compared, and all others are labelled where they are read.
    Copies are removed by a hash aggregate with map-side combining, so even one
    row copied into a third of the feed is reduced before the shuffle.
    """
    trimmed = trim_columns(feed).select(*BUSINESS_COLUMNS)
    # Rows without a typed id are told apart by their content.
    single, rest = split_repeated(trimmed, F.coalesce(typed_id(F.col("interchange_id")), F.xxhash64(*BUSINESS_COLUMNS)))
    compared = classify_rows(conform_types(rest.dropDuplicates()), strict)
    if single is None:
        return compared
    typed = conform_types(single)
    return _labelled(typed.withColumn("_early", _early_reason()), typed.columns, F.lit(False), strict).unionByName(compared)


def accepted(labelled: DataFrame) -> DataFrame:
    """The rows that may be loaded, without the label."""
    return labelled.where(F.col("reject_reason").isNull()).drop("reject_reason")


def spelling_counts(trimmed: DataFrame, col: str = "merchant") -> DataFrame:
    """Rows per exact spelling of ``col``, with its lower-case fold key and the chosen spelling.

    The chosen spelling of a fold group is the one with most rows, a tie going to
    the smallest in code-point order; NULL and '' are left out. The per-spelling
    table is one row per distinct name, so the window over a fold group is small.
    """
    counts = (
        trimmed.where(F.col(col).isNotNull() & (F.col(col) != ""))
        .groupBy(F.col(col).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("fold_key", F.lower("spelling"))
    )
    group = Window.partitionBy("fold_key")
    ranked = Window.partitionBy("fold_key").orderBy(F.desc("rows"), F.asc("spelling"))
    return (
        counts.withColumn("chosen", F.first("spelling").over(ranked))
        .withColumn("variants", F.count(F.lit(1)).over(group).cast("int"))
    )


BROADCAST_SPELLINGS = 2_000_000
"""So many names fit into each executor's memory."""


def fold_spellings(trimmed: DataFrame, col: str = "merchant") -> DataFrame:
    """Rewrite each non-NULL value of ``col`` to the most frequent spelling of its
    lower-case group; a tie goes to the smallest spelling. NULL and '' stay.

    Only spellings that change are looked up. They are broadcast unless there are very
    many, so the rows of a frequent name need not meet in one task.
    """
    chosen = pin(
        spelling_counts(trimmed, col)
        .where(F.col("spelling") != F.col("chosen"))
        .select(F.col("spelling").alias("_spelling"), F.col("chosen").alias("_chosen"))
    )
    if chosen.count() <= BROADCAST_SPELLINGS:
        chosen = F.broadcast(chosen)
    joined = trimmed.join(chosen, F.col(col) == F.col("_spelling"), "left")
    return joined.withColumn(col, F.coalesce(F.col("_chosen"), F.col(col))).select(
        *trimmed.columns
    )


def spelling_report(trimmed: DataFrame, col: str = "merchant") -> DataFrame:
    """Spellings of names written several ways, with rows, the chosen spelling and variants."""
    return spelling_counts(trimmed, col).where(F.col("variants") > 1).select(
        "fold_key", "spelling", "rows", "chosen", "variants"
    )
