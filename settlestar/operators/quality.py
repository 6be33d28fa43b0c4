"""Checks on the raw feed, as stored: nothing is trimmed or removed here.

Every check is a filter or a grouped count over the scan, so Spark runs it as a
pushed-down filter or a partial aggregate before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlestar.functions.money import money_sum
from settlestar.functions.text import trim_spaces
from settlestar.functions.time import utc_date
from settlestar.operators.keys import split_repeated
from settlestar.schema import BUSINESS_COLUMNS


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def null_check(df: DataFrame, cols: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """One row: 'NULLS Found' when any row has a NULL in any of ``cols``, else 'NO NULLS Found'.

    The probe is an EXISTS subquery, which Spark plans as a scan with limit 1.
    """
    spark = df.sparkSession
    found = df.where(_any([F.col(c).isNull() for c in cols])).exists()
    return spark.range(1).select(
        F.when(found, F.lit("NULLS Found")).otherwise(F.lit("NO NULLS Found")).alias("null_check")
    )


def null_counts(df: DataFrame, cols: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """One wide row of NULL counts per column; NULL (not 0) on empty input."""
    return df.agg(
        *[F.sum(F.col(c).isNull().cast("bigint")).alias(f"null_{c}") for c in cols]
    )


def duplicate_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Key values held by more than one row, with the row count; NULL keys form one group."""
    keys = keys or ["interchange_id"]
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def negative_amount_condition(cols: list[str] | None = None) -> Column:
    cols = cols or ["settlement_amount", "interchange_revenue"]
    # A comparison with NULL is NULL; coalesce so a NULL beside a negative still flags.
    return _any([F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols])


def missing_text_condition(col: str = "merchant") -> Column:
    return F.col(col).isNull() | (trim_spaces(col) == F.lit(""))


def non_positive_condition(col: str = "transaction_count") -> Column:
    return F.coalesce(F.col(col) <= 0, F.lit(False))


def negative_amounts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows where any of ``cols`` is below zero; zero is not flagged."""
    return df.where(negative_amount_condition(cols)).select(*BUSINESS_COLUMNS)


def missing_text(df: DataFrame, col: str = "merchant") -> DataFrame:
    """Rows whose ``col`` is NULL or empty once outer spaces are removed."""
    return df.where(missing_text_condition(col)).select(*BUSINESS_COLUMNS)


def non_positive(df: DataFrame, col: str = "transaction_count") -> DataFrame:
    """Rows whose ``col`` is zero or negative; NULL is not flagged."""
    return df.where(non_positive_condition(col)).select(*BUSINESS_COLUMNS)


# Surplus copy numbers of one row are generated in chunks of this many, each
# chunk in its own task, so a row copied millions of times is spread out.
COPY_CHUNK = 1_000_000


def duplicate_rows(df: DataFrame, cols: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Surplus copies of rows equal in all ``cols``: n copies give rows rn = 2..n.

    Copies are counted with a hash aggregate (map-side combined) and the surplus
    numbers are generated from the count: first one row per chunk of numbers,
    redistributed, then the numbers of each chunk.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    n = F.col("_n")
    chunks = counted.select(
        *cols,
        n,
        F.explode(F.sequence(F.lit(0), F.floor((n - 2) / COPY_CHUNK))).alias("_chunk"),
    ).repartition(F.xxhash64(*cols, "_chunk"))
    start = (F.col("_chunk") * COPY_CHUNK + 2).cast("int")
    stop = F.least(start + COPY_CHUNK - 1, n.cast("int"))
    return chunks.select(*cols, F.explode(F.sequence(start, stop)).alias("rn"))


def check_counts(df: DataFrame, cols: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """All raw-feed checks as (check_name, flagged): fifteen rows, zeros on empty input.

    The row-level checks share one scan and one aggregate; the two grouped checks
    (repeated ids, surplus copies) each add one shuffle of partial counts. Rows are
    compared in full only if their hashes are the same.
    """
    row_level = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
        F.count_if(negative_amount_condition()).alias("negative_amount"),
        F.count_if(missing_text_condition()).alias("missing_merchant"),
        F.count_if(non_positive_condition()).alias("invalid_count"),
    )
    dup_ids = duplicate_keys(df).agg(F.count(F.lit(1)).alias("duplicate_id_groups"))
    _, alike = split_repeated(df, F.xxhash64(*cols))
    surplus = (
        alike.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("surplus_copy"))
    )
    return _stack(row_level).unionByName(_stack(dup_ids)).unionByName(_stack(surplus))


def _stack(wide: DataFrame) -> DataFrame:
    """One (check_name, flagged) row per column of a one-row frame."""
    names = wide.columns
    pairs = ", ".join(f"'{n}', bigint(`{n}`)" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as (check_name, flagged)")


def checks_by_month(df: DataFrame, cols: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """The row-level checks per (year, month) of reporting_date; NULL dates form one row.

    Surplus copies are counted per month as rows minus distinct rows: equal rows
    share their date, so they always fall in the same month.
    """
    month = [
        F.year("reporting_date").alias("year"),
        F.month("reporting_date").alias("month"),
    ]
    per_row = df.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_n"),
    )
    flagged = per_row.select(
        *month,
        F.col("_n"),
        F.col("interchange_id").isNull().alias("_null_id"),
        negative_amount_condition().alias("_neg"),
        missing_text_condition().alias("_miss"),
        non_positive_condition().alias("_inv"),
    )
    n = F.col("_n")
    return flagged.groupBy("year", "month").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("_null_id"), n).otherwise(0)).cast("bigint").alias("null_id"),
        F.sum(F.when(F.col("_neg"), n).otherwise(0)).cast("bigint").alias("negative_amount"),
        F.sum(F.when(F.col("_miss"), n).otherwise(0)).cast("bigint").alias("missing_merchant"),
        F.sum(F.when(F.col("_inv"), n).otherwise(0)).cast("bigint").alias("invalid_count"),
        F.sum(n - 1).cast("bigint").alias("surplus_copy"),
    )


def batch_control_totals(df: DataFrame) -> DataFrame:
    """Control totals per received file (batch_id) over the raw rows.

    Identical rows (all twelve columns) are first counted together, which is also
    what copy_rows needs; the second aggregate then works on distinct rows only.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return counted.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.sum(n).alias("row_count"),
        F.sum(n - 1).alias("copy_rows"),
        F.sum(F.when(F.col("interchange_id").isNull(), n).otherwise(0)).cast("bigint").alias(
            "null_id_rows"
        ),
        money_sum(F.col("settlement_amount") * n).alias("settlement_total"),
        money_sum(F.col("interchange_revenue") * n).alias("revenue_total"),
        F.sum(F.col("transaction_count").cast("bigint") * n).alias("transaction_total"),
    )


def lag_days(received_at: str = "received_at", reporting_date: str = "reporting_date") -> Column:
    """Whole days from the reporting date to the UTC calendar date of receipt."""
    return F.date_diff(utc_date(received_at), F.col(reporting_date))


def late_arrivals(df: DataFrame, late_after: int = 3, very_late_after: int = 30) -> DataFrame:
    """Per reporting month: rows, late and very late rows, the largest lag and late money."""
    lagged = df.where(F.col("reporting_date").isNotNull()).select(
        F.year("reporting_date").alias("year"),
        F.month("reporting_date").alias("month"),
        lag_days().alias("lag_days"),
        "settlement_amount",
    )
    late = F.col("lag_days") > late_after
    return lagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("lag_days") > very_late_after).alias("very_late_rows"),
        F.max("lag_days").alias("max_lag_days"),
        money_sum(F.when(late, F.col("settlement_amount"))).alias("late_settlement"),
    )


def acquirer_receipt_lag(df: DataFrame, late_after: int = 3, very_late_after: int = 30) -> DataFrame:
    """Per acquirer network group (outer spaces trimmed), to find which sender is slow:
    dated rows split into disjoint lag bands (received on or before the reporting day,
    within ``late_after`` days, late up to ``very_late_after`` days, very late), the
    largest lag, and the money of all rows later than ``late_after`` days."""
    lagged = df.where(F.col("reporting_date").isNotNull()).select(
        trim_spaces("acquirer_network_group").alias("acquirer_network_group"),
        lag_days().alias("lag_days"),
        "settlement_amount",
    )
    lag = F.col("lag_days")
    late = lag > late_after
    return lagged.groupBy("acquirer_network_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag <= 0).alias("same_day_rows"),
        F.count_if((lag > 0) & (lag <= late_after)).alias("on_time_rows"),
        F.count_if(late & (lag <= very_late_after)).alias("late_rows"),
        F.count_if(lag > very_late_after).alias("very_late_rows"),
        F.max("lag_days").alias("max_lag_days"),
        money_sum(F.when(late, F.col("settlement_amount"))).alias("late_settlement"),
    )


def resends(trimmed: DataFrame, cols: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Per file: rows, versions first seen in it, versions resent from earlier files, copies.

    A version is first seen in the earliest file (received_at, then batch_id) that
    holds it. Rows are reduced to one per (version, file), the first file of each
    version comes from a grouped minimum, and the two are joined on the version. Rows
    that come only once are new in their file, so they are left out of that.
    """
    once, alike = split_repeated(trimmed, F.xxhash64(*cols))
    per_file = alike.groupBy(*cols, "batch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("received_at").alias("_at")
    )
    first = per_file.groupBy(*[F.col(c).alias(f"_v_{c}") for c in cols]).agg(
        F.min(F.struct(F.col("_at"), F.col("batch_id"))).alias("_first")
    )
    same_version = [per_file[c].eqNullSafe(first[f"_v_{c}"]) for c in cols]
    marked = per_file.join(first, same_version, "inner").withColumn(
        "_new",
        (F.col("_first._at") == F.col("_at")) & (F.col("_first.batch_id") == F.col("batch_id")),
    ).select(per_file["batch_id"], "_at", "_n", "_new")
    if once is not None:
        known = F.col("received_at").isNotNull() & F.col("batch_id").isNotNull()
        marked = marked.unionByName(
            once.select("batch_id", F.col("received_at").alias("_at"), F.lit(1).alias("_n"), F.when(known, True).alias("_new"))
        )
    return marked.groupBy("batch_id").agg(
        F.max("_at").alias("received_at"),
        F.sum("_n").alias("rows"),
        F.count_if(F.col("_new")).alias("new_rows"),
        F.count_if(~F.col("_new")).alias("resent_rows"),
        F.sum(F.col("_n") - 1).alias("in_file_copies"),
    )
