"""Streaming jobs over feed files landed by the test, compared with the batch jobs."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rows import feed, values
from settlestar.operators import quality
from settlestar.plans.storage import scratch_root
from settlestar.sources.feed import read_feed, table_path
from settlestar.streaming import feed as streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def landed(spark, small_tables):
    """The feed cut into three receipt-ordered arrivals, each written separately."""
    rows = read_feed(spark, table_path(small_tables, "settlement_feed"))
    cuts = rows.agg(F.percentile_approx("received_at", [0.33, 0.66])).first()[0]
    root = scratch_root(spark, "stream-test")
    parts = [
        rows.where(F.col("received_at") <= cuts[0]),
        rows.where((F.col("received_at") > cuts[0]) & (F.col("received_at") <= cuts[1])),
        rows.where(F.col("received_at") > cuts[1]),
    ]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{root}/landing/part={i}")
    return rows, root


def test_replayed_micro_batch_changes_nothing(spark, landed):
    rows, root = landed
    stream = streams.read_landing(spark, f"{root}/landing/*", files_per_batch=1)
    streams.control_totals(stream, f"{root}/totals", f"{root}/totals_ck")
    expected = quality.batch_control_totals(rows)
    assert _same(streams.stored_control_totals(spark, f"{root}/totals"), expected)
    # Without the note that it was committed, the last micro-batch runs again.
    last = max((p for p in Path(f"{root.removeprefix('file:')}/totals_ck/commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    streams.control_totals(stream, f"{root}/totals", f"{root}/totals_ck")
    assert last.exists()
    assert _same(streams.stored_control_totals(spark, f"{root}/totals"), expected)


def test_ingest_keeps_first_receipts_once(spark, landed):
    rows, root = landed
    stream = streams.read_landing(spark, f"{root}/landing/*", files_per_batch=1)
    streams.ingest(stream, f"{root}/bronze", f"{root}/bronze_ck")
    bronze = streams.bronze(spark, f"{root}/bronze")
    distinct = rows.select(*[c for c in rows.columns[:10]]).distinct().count()
    assert bronze.count() == distinct
    assert streams.quarantine(spark, f"{root}/bronze").where(F.col("reject_reason").isNull()).count() == 0
    hourly = streams.stored_hourly_intake(spark, f"{root}/bronze")
    assert _same(hourly, streams.hourly_intake(bronze))


def test_late_rows_are_alerted_once(spark, landed):
    rows, root = landed
    stream = streams.read_landing(spark, f"{root}/landing/*", files_per_batch=1)
    streams.late_watch(stream, f"{root}/alerts", f"{root}/alerts_ck")
    streams.late_watch(stream, f"{root}/alerts", f"{root}/alerts_ck")
    assert _same(streams.stored_alerts(spark, f"{root}/alerts"), streams.late_rows(rows))


def test_files_that_land_out_of_order_give_the_same_bronze_table(spark):
    """Lines are made up: the same line resent twice, and one of which only the later receipt has another copy."""
    at = lambda day: dt.datetime(2023, 1, day, 3)
    files = [[{"interchange_id": "1"}], [{"interchange_id": "1"}, {"interchange_id": "2", "settlement_amount": None}], [{"interchange_id": "2", "settlement_amount": None}, {"interchange_id": "1"}]]
    results = []
    for order in ((0, 1, 2), (2, 0, 1), (2, 1, 0)):
        root = scratch_root(spark, "order-test")
        for n in order:
            feed(spark, *({**line, "received_at": at(n + 1), "batch_id": f"STL-{n}"} for line in files[n])).coalesce(1).write.parquet(f"{root}/landing/part={n}")
            streams.ingest(streams.read_landing(spark, f"{root}/landing/*"), f"{root}/bronze", f"{root}/checkpoint")
        results.append((values(streams.bronze(spark, f"{root}/bronze"), "raw_id", "batch_id", "received_at"), values(streams.stored_hourly_intake(spark, f"{root}/bronze"))))
    assert results[0][0] == [("1", "STL-0", at(1)), ("2", "STL-1", at(2))]
    assert results[0][1] == [(at(1), "accepted", 1, "100.00"), (at(2), "accepted", 1, None)]
    assert results[1:] == results[:1] * 2


def test_a_later_micro_batch_needs_no_stored_rows(spark):
    """After the first file, the stored tables are out of reach: lines (made up) that it held are still known."""
    root = scratch_root(spark, "reach-test")
    files = [[{"interchange_id": "1"}, {"interchange_id": "2"}], [{"interchange_id": "1"}, {"interchange_id": "2", "settlement_amount": "7.00"}]]
    for n, lines in enumerate(files):
        at = dt.datetime(2023, 1, n + 1)
        feed(spark, *({**line, "received_at": at, "batch_id": f"STL-{n}"} for line in lines)).coalesce(1).write.parquet(f"{root}/landing/part={n}")
        stream = streams.read_landing(spark, f"{root}/landing/*")
        streams.ingest(stream, f"{root}/bronze{n}", f"{root}/ingest")
        streams.keep_daily_settlement(stream, f"{root}/daily{n}", f"{root}/days")
    assert values(streams.bronze(spark, f"{root}/bronze1"), "raw_id", "batch_id") == [("2", "STL-1")]
    change = spark.read.parquet(f"{root}/daily1").where("lines IS NOT NULL")
    assert values(change, "lines", "settlement_total") == [(0, "-93.00")]


def test_state_is_kept_on_disk_and_settings_stay_as_they_were(spark, tmp_path):
    feed(spark, {}).write.parquet(f"{tmp_path}/landing/1")
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    streams.current_state(streams.read_landing(spark, f"{tmp_path}/landing/*"), f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert spark.conf.get(setting, None) == before


def test_current_state_is_decided_by_receipts_without_streaming_state(spark, tmp_path):
    """Lines are made up: an older file lands last, and one receipt says two things in two files."""
    at = lambda day: dt.datetime(2023, 1, day)
    files = [[("1", 5, at(3)), ("2", 5, at(2))], [("2", 6, at(2)), ("3", 5, at(1))], [("1", 6, at(1)), ("3", 7, at(2))]]
    for n, lines in enumerate(files):
        rows = ({"interchange_id": i, "settlement_amount": amount, "received_at": when, "batch_id": f"STL-{n}"} for i, amount, when in lines)
        feed(spark, *rows).coalesce(1).write.parquet(f"{tmp_path}/landing/part={n}")
        streams.current_state(streams.read_landing(spark, f"{tmp_path}/landing/*"), f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    kept = streams.stored_current_state(spark, f"{tmp_path}/state")
    assert values(kept, "interchange_id", "settlement_amount", "batch_id") == [(1, "5.00", "STL-0"), (3, "7.00", "STL-2")]
    assert not (tmp_path / "checkpoint/state").exists()


def test_state_rows_are_not_counted_while_a_stream_starts(spark):
    setting = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before = spark.conf.get(setting, None)
    with streams._state_on_disk(spark):
        assert spark.conf.get(setting) == "false"
    assert spark.conf.get(setting, None) == before


def test_totals_keep_no_state_and_find_copies_in_later_parts_of_a_file(spark):
    root = scratch_root(spark, "split-file")
    line = {"interchange_id": "1", "batch_id": "STL-1"}
    parts = [[line, line, {**line, "interchange_id": None}], [line, {**line, "interchange_id": "2", "settlement_amount": None}], [{**line, "batch_id": "STL-2"}]]
    for n, part in enumerate(parts):
        feed(spark, *part).coalesce(1).write.parquet(f"{root}/landing/part={n}")
    streams.control_totals(streams.read_landing(spark, f"{root}/landing/*", files_per_batch=1), f"{root}/totals", f"{root}/ck")
    totals = streams.stored_control_totals(spark, f"{root}/totals")
    assert values(totals, "batch_id", "row_count", "copy_rows", "null_id_rows", "settlement_total") == [("STL-1", 5, 2, 1, "400.00"), ("STL-2", 1, 0, 0, "100.00")]
    assert not Path(f"{root.removeprefix('file:')}/ck/state").exists()
