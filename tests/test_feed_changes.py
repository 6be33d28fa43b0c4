"""Stored tables follow the feed as files arrive; all feed rows here are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from rows import feed, values
from settlestar.functions.money import rate_band, ratio_order
from settlestar.operators import cleaning, quality, reports
from settlestar.plans import entrypoints, jobs
from settlestar.plans.storage import scratch_root
from settlestar.schema import FEED_SCHEMA


def land(spark, folder, name, day, rows):
    """Write one feed file from (id, merchant, month, revenue)."""
    received = dt.datetime(2024, 6, day)
    full = [
        (i, dt.date(2024, month, 3), "4000000000000001", "Net A", merchant, "Card Present", "Debit",
         Decimal("100.00"), Decimal(revenue), 1, name, received)
        for i, merchant, month, revenue in rows
    ]
    spark.createDataFrame(full, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def ranks(df):
    return sorted((r["merchant_name"], r["month"], str(r["total_revenue"]), r["revenue_rank"]) for r in df.collect())


def test_a_conflicting_id_in_another_month_empties_the_earlier_month(spark):
    root = scratch_root(spark, "refresh-months")
    feed = f"{root}/feed"
    land(spark, feed, "a", 1, [("7", "Shop", 1, "1.00"), ("8", "Shop", 2, "2.00"), ("9", "Cafe", 3, "1.00")])
    first = jobs.refresh_monthly_rank(spark, feed, f"{root}/state")
    assert ranks(first) == [("Cafe", 3, "1.00", 1), ("Shop", 1, "1.00", 1), ("Shop", 2, "2.00", 1)]
    land(spark, feed, "b", 2, [("007", "Cafe", 2, "5.00"), ("10", "Cafe", 2, "3.00")])
    second = jobs.refresh_monthly_rank(spark, feed, f"{root}/state")
    assert ranks(second) == [("Cafe", 2, "3.00", 1), ("Cafe", 3, "1.00", 1), ("Shop", 2, "2.00", 2)]
    assert ranks(second) == ranks(reports.monthly_rank(jobs.run_load(spark, feed, f"{root}/whole")[2]))
    assert ranks(jobs.refresh_monthly_rank(spark, feed, f"{root}/state")) == ranks(second)


def test_history_keeps_closed_versions_and_long_values(spark):
    root = scratch_root(spark, "history-files")
    feed = f"{root}/feed"
    land(spark, feed, "a", 1, [("1", "x" * 300, 1, "1.00"), ("2", "Shop", 1, "1.00")])
    jobs.extend_version_history(spark, feed, f"{root}/state")
    for name, day, revenue in (("b", 2, "2.00"), ("c", 3, "3.00"), ("d", 4, "1.00")):
        land(spark, feed, name, day, [("01", "x" * 300, 1, revenue)])
        got = jobs.extend_version_history(spark, feed, f"{root}/state")
    found = sorted(
        (r["interchange_id"], r["version_no"], str(r["interchange_revenue"]), r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"])
        for r in got.collect()
    )
    # The last file repeats the first version, which opens no new row.
    assert found == [(1, 1, "1.00", 1, 2, False), (1, 2, "2.00", 2, 3, False), (1, 3, "3.00", 3, None, True), (2, 1, "1.00", 1, None, True)]


def test_a_file_that_arrives_in_two_parts_is_merged_whole(spark):
    root = scratch_root(spark, "merge-parts")
    feed = f"{root}/feed"
    land(spark, feed, "a", 1, [("1", "Shop", 1, "1.00")])
    jobs.merge_feed_files(spark, feed, f"{root}/state")
    land(spark, feed, "a", 1, [("2", "Shop", 1, "1.00")])
    merged = jobs.merge_feed_files(spark, feed, f"{root}/state")
    assert sorted(r["interchange_id"] for r in merged.collect()) == [1, 2]


def test_reports_follow_the_feed_from_empty_on(spark):
    tables = scratch_root(spark, "growing")
    feed = f"{tables}/settlement_feed.parquet"
    land(spark, feed, "a", 1, [])
    assert entrypoints.kpi_top_merchants(spark, tables).collect() == []
    land(spark, feed, "b", 2, [("TX-1", "Shop", 1, "1.00")])
    assert entrypoints.kpi_top_merchants(spark, tables).collect() == []
    land(spark, feed, "c", 3, [("1", "Shop", 1, "1.00")])
    assert [r["merchant_name"] for r in entrypoints.kpi_top_merchants(spark, tables).collect()] == ["Shop"]


def test_a_load_into_dimensions_with_repeated_keys_fails(spark):
    rows = cleaning.accepted(cleaning.prepare_feed(feed(spark, {"merchant": "Shop"})))
    prior = {
        "acquirer_keys": spark.createDataFrame([(1, "Net A")], "acquirer_key long, acquirer_network_group string"),
        "category_keys": spark.createDataFrame([], "category_key long, usage_type string, product_type string, combined_category string"),
    }
    merchants = "merchant_key long, merchant_name string"
    sound = prior | {"merchant_keys": spark.createDataFrame([(4, "Shop"), (6, "Cafe")], merchants)}
    built = jobs.incremental_load(spark, rows, sound, f"{scratch_root(spark, 'prior-sound')}/run")
    assert [r["merchant_key"] for r in built.fact_interchange.collect()] == [4]
    broken = prior | {"merchant_keys": spark.createDataFrame([(4, "Shop"), (4, "Cafe")], merchants)}
    with pytest.raises(jobs.KeyCheckFailed):
        jobs.incremental_load(spark, rows, broken, f"{scratch_root(spark, 'prior-broken')}/run")


def test_an_id_ends_where_the_text_does(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "raw_id string")
    assert [r[0] for r in df.select(cleaning.typed_id()).collect()] == [None, 12]


def test_bands_and_order_use_the_exact_ratio(spark):
    D = Decimal
    # 49.8, -49.8, 50 and 25 basis points, and a rate without volume.
    rows = [(D("0.45"), D("90.37")), (D("-0.45"), D("90.37")), (D("0.50"), D("100.00")), (D("0.25"), D("100.00")), (D("1.00"), D("0.00"))]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    assert [r[0] for r in df.select(rate_band("n", "d", 25)).collect()] == [25, -50, 50, 25, None]
    # Equal to more than ten decimals, yet different; the last is negative.
    close = [("low", D("3333333333333.33"), D("10000000000000.00")), ("high", D("1.00"), D("3.00")), ("minus", D("-1.00"), D("3.00")), ("none", D("1.00"), D("0.00"))]
    ordered = spark.createDataFrame(close, "k string, n decimal(28,2), d decimal(28,2)").orderBy(ratio_order("n", "d").desc_nulls_last())
    assert [r["k"] for r in ordered.collect()] == ["high", "low", "minus", "none"]


def test_only_lines_that_come_again_are_looked_for_in_other_files(spark, monkeypatch):
    compared, split = [], quality.split_repeated

    def counting(*args):
        once, alike = split(*args)
        compared.append(alike.count())
        return once, alike

    monkeypatch.setattr(quality, "split_repeated", counting)
    lines = feed(
        spark, {"interchange_id": "1"}, {"interchange_id": "1"}, {"interchange_id": "2"},
        {"interchange_id": "1", "batch_id": "STL-2", "received_at": dt.datetime(2023, 2, 1)}, {"interchange_id": "3", "batch_id": "STL-2", "received_at": dt.datetime(2023, 2, 1)},
    )
    assert values(quality.resends(lines), "batch_id", "rows", "new_rows", "resent_rows", "in_file_copies") == [("STL-1", 3, 2, 0, 1), ("STL-2", 2, 1, 1, 0)]
    assert compared == [3]
