"""Structured Streaming jobs over feed files as they land.

Files land in a folder (one or more Parquet files per received feed file) and
are read with the declared schema. What a job must remember of earlier files (rows
seen, the receipts of a line) is held in Spark's streaming state, so a
micro-batch reads only its own files. The current state needs none: each receipt is
stored with its time, and readers take the latest. Nor do the control totals, whose
readers compare rows only of files that came in parts. Changes are written to a folder
of the micro-batch's own, ``epoch=<n>``. A micro-batch repeated after a stop gets the
same files, state and time, and overwrites its folder with the same rows.

The time of the micro-batch, which Spark keeps with its offsets, tells what is new:
a row whose earliest time is this one was not there before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlestar.functions.money import money_sum
from settlestar.functions.time import utc_hour_start
from settlestar.operators import cleaning, quality, versions
from settlestar.plans.storage import is_missing
from settlestar.schema import BUSINESS_COLUMNS, FEED_COLUMNS, FEED_SCHEMA, FILE_COLUMNS

EPOCH = "epoch"


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def write_epoch(df: DataFrame, table_dir: str, epoch_id: int, *partition_by: str) -> None:
    """Write one micro-batch's rows to its own folder, replacing it if the epoch is replayed."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table_dir}/{EPOCH}={epoch_id}")


def read_epochs(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """All stored epochs of a table (or those before ``before``), with the epoch column."""
    try:
        df = spark.read.schema(f"{schema}, {EPOCH} bigint").parquet(table_dir)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], f"{schema}, {EPOCH} bigint")
    if before is not None:
        df = df.where(F.col(EPOCH) < before)
    return df


def run_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool = True,
) -> None:
    """Run ``handle`` on every micro-batch; with ``available_now`` stop when all files are read."""
    writer = stream.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _state_on_disk(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()


_STATE = "spark.sql.streaming.stateStore"
_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows would look each one up again before it is written.
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let queries started here keep their state in RocksDB, as it grows with the lines received.

    Spark's default holds all of it in memory. A provider that the session names is left
    alone, and a checkpoint keeps the one it began with.
    """
    before = {name: spark.conf.get(name, None) for name in _ON_DISK}
    if before[f"{_STATE}.providerClass"] is None:
        for name, value in _ON_DISK.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Bronze ingest ------------------------------------------------------------------------

INGEST_COLUMNS = [
    "interchange_id",
    "raw_id",
    *BUSINESS_COLUMNS[1:],
    "batch_id",
    "received_at",
    "reject_reason",
]
_INGEST_SCHEMA = (
    "interchange_id bigint, raw_id string, reporting_date date, card_number string, "
    "acquirer_network_group string, merchant string, usage_type string, product_type string, "
    "settlement_amount decimal(18,2), interchange_revenue decimal(18,2), transaction_count int, "
    "batch_id string, received_at timestamp, reject_reason string, moved boolean, quarantined boolean"
)


def _early_reason() -> Column:
    return (
        F.when(F.col("raw_id").isNull(), F.lit("null_id"))
        .when(F.col("interchange_id").isNull(), F.lit("bad_type"))
        .when(cleaning.too_long_condition(), F.lit("too_long"))
    )


def first_receipts(stream: DataFrame) -> DataFrame:
    """Rows of a feed stream that were not received before, or now turn out to have been received earlier.

    A row is the ten trimmed business columns; its first receipt is the earliest
    (received_at, batch_id). ``moved`` marks a row already passed on with a later one,
    since files may land out of order.
    """
    now = F.current_timestamp()
    seen = cleaning.trim_columns(stream).withColumn("taken", now).groupBy(*BUSINESS_COLUMNS).agg(
        F.min(F.struct("received_at", "batch_id", "taken")).alias("first"), F.min("taken").alias("known_since")
    )
    typed = seen.where(F.col("first.taken") == now).select(
        cleaning.typed_id(F.col("interchange_id")).alias("interchange_id"), F.col("interchange_id").alias("raw_id"), *BUSINESS_COLUMNS[1:],
        "first.batch_id", "first.received_at", (F.col("known_since") < now).alias("moved"),
    )
    return typed.withColumn("reject_reason", _early_reason())


def ingest_batch(new: DataFrame, epoch_id: int, bronze_dir: str) -> None:
    """Append one micro-batch of ``first_receipts`` to bronze, rejected rows to its quarantine, and its hours to the hourly intake."""
    spark = new.sparkSession
    write_epoch(new.withColumn("quarantined", F.col("reject_reason").isNotNull()), f"{bronze_dir}/rows", epoch_id, "quarantined")
    rows = _bronze_epochs(spark, bronze_dir).where(F.col(EPOCH) == epoch_id)
    hours, moved = _hourly_change(rows, 1), rows.where("moved")
    if not moved.isEmpty():  # only then are older rows read: for the hours that the moved ones leave
        hours = hours.unionByName(_hourly_change(_stored_before(moved, epoch_id, bronze_dir), -1))
    write_epoch(hours, f"{bronze_dir}/hourly", epoch_id)


def _stored_before(moved: DataFrame, epoch_id: int, bronze_dir: str) -> DataFrame:
    """The given rows as bronze had them before the micro-batch."""
    stored = _bronze_epochs(moved.sparkSession, bronze_dir, before=epoch_id)
    names = ("raw_id", *BUSINESS_COLUMNS[1:])
    # As JSON, since a plain join on the columns would lose rows that hold nulls.
    row = F.to_json(F.struct(*names))
    return _earliest(stored.withColumn("_row", row).join(moved.select(row.alias("_row")), "_row", "left_semi"))


def _bronze_epochs(spark: SparkSession, bronze_dir: str, before: int | None = None) -> DataFrame:
    return read_epochs(spark, f"{bronze_dir}/rows", _INGEST_SCHEMA, before)


def _hourly_change(rows: DataFrame, sign: int) -> DataFrame:
    """What rows add to the hourly intake, or take from it with a ``sign`` of -1."""
    amount = F.col("settlement_amount")
    return rows.groupBy(
        utc_hour_start("received_at").alias("hour_start"), F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("reason")
    ).agg(
        (F.count(F.lit(1)) * sign).alias("lines"), money_sum(amount * sign).alias("settlement_total"), (F.count(amount) * sign).alias("settlement_n")
    )


def _earliest(rows: DataFrame) -> DataFrame:
    """Each version once, at its earliest receipt."""
    receipt = ("batch_id", "received_at")
    first = rows.groupBy(*[c for c in INGEST_COLUMNS if c not in receipt]).agg(F.min(F.struct("received_at", "batch_id")).alias("_first"))
    return first.select("*", "_first.*").select(*INGEST_COLUMNS)


def ingest(stream: DataFrame, bronze_dir: str, checkpoint_dir: str) -> None:
    run_stream(first_receipts(stream), lambda df, e: ingest_batch(df, e, bronze_dir), checkpoint_dir)


def bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every distinct trimmed row once, at its first receipt, with its early reject reason
    (accepted rows and the quarantine together)."""
    return _earliest(_bronze_epochs(spark, bronze_dir))


def quarantine(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _earliest(_bronze_epochs(spark, bronze_dir).where("quarantined"))


def stored_hourly_intake(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The hourly intake table kept by the ingest stream: per-epoch counts summed per hour."""
    parts = read_epochs(
        spark, f"{bronze_dir}/hourly",
        "hour_start timestamp, reason string, lines bigint, settlement_total decimal(28,2), settlement_n bigint",
    )
    total = F.when(F.sum("settlement_n") > 0, F.sum("settlement_total")).cast("decimal(28,2)")
    return (
        parts.groupBy("hour_start", "reason")
        .agg(F.sum("lines").alias("lines"), total.alias("settlement_total"))
        .where(F.col("lines") > 0)
    )


def hourly_intake(ingested: DataFrame) -> DataFrame:
    """Lines first received and settlement per hour of receipt and reject reason."""
    return ingested.groupBy(
        utc_hour_start("received_at").alias("hour_start"),
        F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("lines"), money_sum("settlement_amount").alias("settlement_total"))


# Control totals -------------------------------------------------------------------------

_TOTALS_SCHEMA = (
    "batch_id string, received_at timestamp, row_count bigint, null_id_rows bigint, "
    "settlement_total decimal(28,2), settlement_n bigint, revenue_total decimal(28,2), "
    "revenue_n bigint, transaction_total bigint, transaction_n bigint, distinct_rows bigint"
)
_FEED_TYPES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields)


def totals_batch(rows: DataFrame, epoch_id: int, totals_dir: str) -> None:
    """Write one micro-batch's distinct rows with their number, and what they add to the control totals of their files."""
    write_epoch(rows.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n")), f"{totals_dir}/rows", epoch_id)
    counted, n = _counted_rows(rows.sparkSession, totals_dir).where(F.col(EPOCH) == epoch_id), F.col("n")

    def present(column: str) -> Column:
        return F.sum(F.when(F.col(column).isNotNull(), n).otherwise(0))

    partial = counted.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.sum(n).alias("row_count"),
        F.sum(F.when(F.col("interchange_id").isNull(), n).otherwise(0)).alias("null_id_rows"),
        money_sum(F.col("settlement_amount") * n).alias("settlement_total"),
        present("settlement_amount").alias("settlement_n"),
        money_sum(F.col("interchange_revenue") * n).alias("revenue_total"),
        present("interchange_revenue").alias("revenue_n"),
        F.sum(F.col("transaction_count").cast("bigint") * n).alias("transaction_total"),
        present("transaction_count").alias("transaction_n"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    write_epoch(partial, f"{totals_dir}/partials", epoch_id)


def _counted_rows(spark: SparkSession, totals_dir: str) -> DataFrame:
    return read_epochs(spark, f"{totals_dir}/rows", f"{_FEED_TYPES}, n bigint")


def _met_again(parts: DataFrame, totals_dir: str) -> DataFrame:
    """Per file that came with several micro-batches, how often a row was counted as distinct once more, below zero."""
    split = parts.groupBy(F.col("batch_id").alias("_file")).agg(F.count(F.lit(1)).alias("_parts")).where("_parts > 1")
    rows = _counted_rows(parts.sparkSession, totals_dir).join(F.broadcast(split), F.col("batch_id").eqNullSafe(F.col("_file")), "left_semi")
    again = rows.groupBy(*FEED_COLUMNS).agg((1 - F.count(F.lit(1))).alias("more")).where("more < 0")
    return again.groupBy("batch_id").agg(F.sum("more").alias("distinct_rows"))


def control_totals(stream: DataFrame, totals_dir: str, checkpoint_dir: str) -> None:
    run_stream(stream, lambda df, e: totals_batch(df, e, totals_dir), checkpoint_dir)


def stored_control_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Per file totals over all micro-batches so far."""
    parts = read_epochs(spark, f"{totals_dir}/partials", _TOTALS_SCHEMA)
    parts = parts.unionByName(_met_again(parts, totals_dir), allowMissingColumns=True)

    def total(value: str, present: str, cast: str) -> Column:
        return F.when(F.sum(present) > 0, F.sum(value)).cast(cast)

    return parts.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.sum("row_count").alias("row_count"),
        (F.sum("row_count") - F.sum("distinct_rows")).alias("copy_rows"),
        F.sum("null_id_rows").alias("null_id_rows"),
        total("settlement_total", "settlement_n", "decimal(28,2)").alias("settlement_total"),
        total("revenue_total", "revenue_n", "decimal(28,2)").alias("revenue_total"),
        total("transaction_total", "transaction_n", "bigint").alias("transaction_total"),
    )


# Current state and daily totals -----------------------------------------------------------

_LINE_SCHEMA = (
    "interchange_id bigint, reporting_date date, card_number string, acquirer_network_group string, "
    "merchant string, usage_type string, product_type string, settlement_amount decimal(18,2), "
    "interchange_revenue decimal(18,2), transaction_count int"
)
_DAILY_SCHEMA = (
    "reporting_date date, acquirer_network_group string, lines bigint, "
    "settlement_total decimal(28,2), settlement_n bigint, revenue_total decimal(28,2), "
    "revenue_n bigint, transactions bigint, transactions_n bigint"
)


_RECEIPT_SCHEMA = "batch_id string, received_at timestamp, largest_hash bigint, smallest_hash bigint"


def latest_receipts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per id, the given columns of its latest receipt, with the largest and smallest hash of the lines in it.

    The hashes are the same unless that receipt says two things. Results over parts of
    the rows, in any order, can be put together and reduced again, which gives the
    result over all of them.
    """
    latest = rows.groupBy("interchange_id").agg(
        F.max(F.struct("received_at", "largest_hash", F.struct(*columns).alias("line"))).alias("_top"),
        F.max(F.struct("received_at", F.bitwise_not("smallest_hash").alias("turned"))).alias("_low"),
        F.min(F.struct((-F.unix_micros("received_at")).alias("latest_first"), "batch_id")).alias("_file"),
    )
    return latest.select(
        "interchange_id", "_top.line.*", "_file.batch_id", "_top.received_at", "_top.largest_hash", F.bitwise_not("_low.turned").alias("smallest_hash")
    )


def without_conflict() -> Column:
    """Whether a row of ``latest_receipts`` comes from a receipt that says one thing."""
    return F.col("largest_hash") == F.col("smallest_hash")


def current_lines(feed: DataFrame) -> DataFrame:
    """Per id of some feed rows, its line in the latest receipt among them."""
    line = versions.VERSION_COLUMNS[1:]
    # As JSON, since a hash of several columns would skip nulls.
    hashed = versions.loadable_lines(feed).withColumn("largest_hash", F.xxhash64(F.to_json(F.struct(*line))))
    return latest_receipts(hashed.withColumn("smallest_hash", F.col("largest_hash")), line)


def current_state(stream: DataFrame, state_dir: str, checkpoint_dir: str) -> None:
    """Keep the current-state table: every micro-batch adds the ids it touched, and the latest receipt of an id counts."""
    run_stream(stream, lambda df, e: write_epoch(current_lines(df), f"{state_dir}/lines", e), checkpoint_dir)


def stored_current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per id holding its latest-received version (conflicting ids excluded)."""
    stored = read_epochs(spark, f"{state_dir}/lines", f"{_LINE_SCHEMA}, {_RECEIPT_SCHEMA}")
    latest = latest_receipts(stored, versions.VERSION_COLUMNS[1:])
    return latest.where(without_conflict()).select(*versions.VERSION_COLUMNS, *FILE_COLUMNS)


def _counting_line(receipts: Column) -> Column:
    """The line of the latest of an id's receipts; null if it says two things or there is none."""
    first = F.get(receipts, F.lit(0))

    def later(best: Column, receipt: Column) -> Column:
        same_time = receipt["received_at"] == best["received_at"]
        conflict = best["conflict"] | (same_time & (receipt["line"] != best["line"]))
        return F.when(receipt["received_at"] > best["received_at"], _best(receipt, F.lit(False))).otherwise(_best(best, conflict))

    best = F.aggregate(receipts, _best(first, F.lit(False)), later)
    return F.when(~best["conflict"], best["line"])


def _best(receipt: Column, conflict: Column) -> Column:
    return F.struct(receipt["received_at"].alias("received_at"), receipt["line"].alias("line"), conflict.alias("conflict"))


def replaced_lines(stream: DataFrame) -> DataFrame:
    """Per id whose current line changes, the old and the new line; null for none.

    The state holds the receipts of each id with the time they were taken, so what
    counted before this micro-batch can be told from those taken earlier.
    """
    now = F.current_timestamp()
    lines = versions.loadable_lines(stream).where("received_at IS NOT NULL")
    receipt = F.struct("received_at", F.struct(*versions.VERSION_COLUMNS).alias("line"), now.alias("taken"))
    held = lines.select("interchange_id", receipt.alias("receipt")).groupBy("interchange_id").agg(F.collect_set("receipt").alias("receipts"))
    both = held.select(
        _counting_line(F.filter("receipts", lambda r: r["taken"] < now)).alias("before"), _counting_line(F.col("receipts")).alias("after")
    )
    return both.where(~F.col("before").eqNullSafe(F.col("after")))


def _daily_delta(rows: DataFrame, sign: int) -> DataFrame:
    s = F.lit(sign)

    def nn(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), s).otherwise(0)

    return rows.select(
        "reporting_date",
        "acquirer_network_group",
        s.cast("bigint").alias("lines"),
        (F.col("settlement_amount") * s).cast("decimal(18,2)").alias("settlement_total"),
        nn("settlement_amount").cast("bigint").alias("settlement_n"),
        (F.col("interchange_revenue") * s).cast("decimal(18,2)").alias("revenue_total"),
        nn("interchange_revenue").cast("bigint").alias("revenue_n"),
        (F.col("transaction_count").cast("bigint") * s).alias("transactions"),
        nn("transaction_count").cast("bigint").alias("transactions_n"),
    ).where(F.col("reporting_date").isNotNull())


def daily_batch(replaced: DataFrame, epoch_id: int, daily_dir: str) -> None:
    """Write what one micro-batch of ``replaced_lines`` changes in the daily totals: new lines less old ones."""
    replaced = replaced.persist()

    def lines(column: str) -> DataFrame:
        return replaced.where(F.col(column).isNotNull()).select(f"{column}.*")

    delta = _daily_delta(lines("before"), -1).unionByName(_daily_delta(lines("after"), 1))
    daily = delta.groupBy("reporting_date", "acquirer_network_group").agg(*[F.sum(c).alias(c) for c in delta.columns[2:]])
    write_epoch(daily, daily_dir, epoch_id)
    replaced.unpersist()


def keep_daily_settlement(stream: DataFrame, daily_dir: str, checkpoint_dir: str) -> None:
    """Keep the daily totals over the current lines, late and corrected ones included."""
    run_stream(replaced_lines(stream), lambda df, e: daily_batch(df, e, daily_dir), checkpoint_dir)


def stored_daily_settlement(spark: SparkSession, daily_dir: str) -> DataFrame:
    """Daily totals per acquirer over the current versions."""
    parts = read_epochs(spark, daily_dir, _DAILY_SCHEMA)

    def total(value: str, present: str, cast: str) -> Column:
        return F.when(F.sum(present) > 0, F.sum(value)).cast(cast)

    return (
        parts.groupBy("reporting_date", "acquirer_network_group")
        .agg(
            F.sum("lines").alias("lines"),
            total("settlement_total", "settlement_n", "decimal(28,2)").alias("settlement_total"),
            total("revenue_total", "revenue_n", "decimal(28,2)").alias("revenue_total"),
            total("transactions", "transactions_n", "bigint").alias("transactions"),
        )
        .where(F.col("lines") > 0)
    )


def daily_settlement(current: DataFrame) -> DataFrame:
    """The same daily totals computed in one pass over a current-state table."""
    dated = current.where(F.col("reporting_date").isNotNull())
    return dated.groupBy("reporting_date", "acquirer_network_group").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("settlement_amount").alias("settlement_total"),
        money_sum("interchange_revenue").alias("revenue_total"),
        F.sum(F.col("transaction_count").cast("bigint")).alias("transactions"),
    )


# Late rows ----------------------------------------------------------------------------------

LATE_COLUMNS = ["interchange_id", "merchant", "reporting_date", "batch_id", "received_at", "lag_days"]


def late_rows(rows: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Raw rows received more than ``threshold_days`` after their reporting date."""
    return (
        rows.where(F.col("reporting_date").isNotNull())
        .withColumn("lag_days", quality.lag_days())
        .where(F.col("lag_days") > threshold_days)
        .select(*LATE_COLUMNS)
    )


def late_watch(stream: DataFrame, alerts_dir: str, checkpoint_dir: str, threshold_days: int = 30) -> None:
    run_stream(
        stream,
        lambda df, e: write_epoch(late_rows(df, threshold_days), alerts_dir, e),
        checkpoint_dir,
    )


def stored_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    schema = (
        "interchange_id string, merchant string, reporting_date date, batch_id string, "
        "received_at timestamp, lag_days int"
    )
    return read_epochs(spark, alerts_dir, schema).select(*LATE_COLUMNS)


__all__ = [
    "FILE_COLUMNS",
    "read_landing",
    "ingest",
    "bronze",
    "quarantine",
    "hourly_intake",
    "stored_hourly_intake",
    "control_totals",
    "stored_control_totals",
    "current_state",
    "stored_current_state",
    "keep_daily_settlement",
    "stored_daily_settlement",
    "daily_settlement",
    "late_watch",
    "stored_alerts",
]
