"""Edge cases of the load rules, ratios, keys and ranks on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from settlestar.functions.money import exact_bps, percent_text
from settlestar.operators import cleaning, keys, quality, reports
from settlestar.schema import FEED_SCHEMA, Star

D = Decimal


def feed_rows(spark, rows):
    """Feed rows from (id, merchant, amount, revenue, count) with the other columns filled."""
    full = [
        (i, dt.date(2023, 1, 5), "4000000000000001", "Net A", m, "Card Present", "Debit",
         a, r, n, "STL-20230106-00-1", dt.datetime(2023, 1, 6, 1, 0))
        for i, m, a, r, n in rows
    ]
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_bps_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(D("1.125"), D("100.00")), (D("-1.125"), D("100.00")), (D("11249.96"), D("1000000.00")),
         (D("5.00"), D("0.00")), (None, D("1.00")), (D("12345.00"), D("1000.00"))],
        "n decimal(18,3), d decimal(18,2)",
    )
    got = df.select(exact_bps("n", "d").alias("b")).withColumn("p", percent_text("b")).collect()
    assert [r["b"] for r in got] == [113, -113, 112, None, None, 123450]
    assert [r["p"] for r in got] == ["1.13%", "-1.13%", "1.12%", None, None, "1,234.50%"]


def test_ids_type_only_digit_strings(spark):
    df = spark.createDataFrame(
        [("007",), ("+7",), ("-3",), ("TX-12",), ("12.0",), ("1 2",), ("",), (None,),
         ("99999999999999999999",)], "interchange_id string")
    got = [(r["raw_id"], r["interchange_id"], r["bad_type"]) for r in cleaning.conform_types(df).collect()]
    assert got == [("007", 7, False), ("+7", 7, False), ("-3", -3, False), ("TX-12", None, True),
                   ("12.0", None, True), ("1 2", None, True), ("", None, True), (None, None, False),
                   ("99999999999999999999", None, True)]


def test_first_broken_rule_is_the_reason(spark):
    rows = [
        (None, "Shop", D("1.00"), D("0.01"), 1),
        ("TX-1", "Shop", D("1.00"), D("0.01"), 1),
        ("5", "x" * 256, D("1.00"), D("0.01"), 1),
        ("007", "Shop", D("1.00"), D("0.01"), 1),
        ("7", "Shop", D("2.00"), D("0.02"), 1),
        ("8", "", D("-1.00"), D("0.01"), 0),
        ("9", "Shop", D("1.00"), D("0.01"), 1),
    ]
    labelled = cleaning.prepare_feed(feed_rows(spark, rows))
    got = {r["raw_id"]: r["reject_reason"] for r in labelled.collect()}
    assert got == {None: "null_id", "TX-1": "bad_type", "5": "too_long", "007": "id_conflict",
                   "7": "id_conflict", "8": None, "9": None}
    strict = {r["raw_id"]: r["reject_reason"]
              for r in cleaning.prepare_feed(feed_rows(spark, rows), strict=True).collect()}
    assert strict["8"] == "missing_merchant" and strict["9"] is None


def test_copies_collapse_after_trimming(spark):
    rows = [(" 1", "Shop ", D("1.00"), D("0.01"), 1), ("1", "Shop", D("1.00"), D("0.01"), 1),
            ("1", "Shop\t", D("1.00"), D("0.01"), 1)]
    df = feed_rows(spark, rows)
    assert cleaning.drop_duplicate_rows(cleaning.trim_columns(df)).count() == 2
    assert quality.duplicate_rows(df).count() == 0
    tripled = df.unionByName(df).unionByName(df)
    assert sorted(r["rn"] for r in quality.duplicate_rows(tripled).collect()) == [2, 2, 2, 3, 3, 3]


def test_empty_feed_checks(spark):
    empty = spark.createDataFrame([], FEED_SCHEMA)
    assert quality.null_check(empty).first()[0] == "NO NULLS Found"
    assert all(v is None for v in quality.null_counts(empty).first())
    counts = quality.check_counts(empty).collect()
    assert len(counts) == 15 and all(r["flagged"] == 0 for r in counts)


def test_negative_beside_null_is_flagged(spark):
    rows = [("1", "S", D("-1.00"), None, 1), ("2", "S", None, None, 1), ("3", "S", D("0.00"), D("0.00"), 1)]
    assert [r["interchange_id"] for r in quality.negative_amounts(feed_rows(spark, rows)).collect()] == ["1"]


def test_fold_spellings_prefers_most_rows_then_smallest(spark):
    rows = [("1", "ACME", D("1"), D("0"), 1), ("2", "Acme", D("1"), D("0"), 1),
            ("3", "acme", D("1"), D("0"), 1), ("4", "acme", D("1"), D("0"), 1),
            ("5", "Beta", D("1"), D("0"), 1), ("6", "BETA", D("1"), D("0"), 1), ("7", None, D("1"), D("0"), 1)]
    folded = cleaning.fold_spellings(feed_rows(spark, rows))
    got = {r["interchange_id"]: r["merchant"] for r in folded.collect()}
    assert got == {"1": "acme", "2": "acme", "3": "acme", "4": "acme", "5": "BETA", "6": "BETA", "7": None}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_keys_do_not_depend_on_partitioning(spark, parts):
    names = spark.createDataFrame([(f"m{i:04d}",) for i in range(500)] * 2, "merchant_name string")
    keyed = keys.dense_keys(names.repartition(parts), ["merchant_name"], "k", partitions=parts)
    got = sorted((r["merchant_name"], r["k"]) for r in keyed.collect())
    assert got == [(f"m{i:04d}", i + 1) for i in range(500)]


def test_global_rank_shares_ties_and_puts_null_last(spark):
    vals = [(str(i), D(v) if v is not None else None) for i, v in
            enumerate(["5", "5", "3", None, "9", "3", "1"])]
    df = spark.createDataFrame(vals, "name string, v decimal(28,2)")
    ranked = {r["name"]: r["rank"] for r in keys.global_rank(df, "v", "rank", partitions=3).collect()}
    assert ranked == {"4": 1, "0": 2, "1": 2, "2": 4, "5": 4, "6": 6, "3": 7}


def _star(spark, monthly):
    """A star with one merchant key per name and the given (key, year, month, revenue) rows."""
    dims = {
        "dim_merchant": spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "merchant_key bigint, merchant_name string"),
        "dim_date": spark.createDataFrame(
            [(y * 10000 + m * 100 + 1, dt.date(y, m, 1), y, m, "x", (m - 1) // 3 + 1)
             for y in (2022, 2023) for m in range(1, 13)],
            "date_key int, full_date date, year int, month int, month_name string, quarter int"),
    }
    fact = spark.createDataFrame(
        [(i, y * 10000 + m * 100 + 1, k, None, None, None, D("1.00"), D(r), 1)
         for i, (k, y, m, r) in enumerate(monthly)],
        "interchange_id bigint, date_key int, merchant_key bigint, card_key bigint, acquirer_key bigint, "
        "category_key bigint, settlement_amount decimal(18,2), interchange_revenue decimal(18,2), transaction_count int")
    empty = spark.createDataFrame([], "k bigint")
    return Star(dim_date=dims["dim_date"], dim_merchant=dims["dim_merchant"], dim_card=empty,
                dim_acquirer=empty, dim_category=empty, fact_interchange=fact)


def test_previous_month_is_the_calendar_month_before(spark):
    star = _star(spark, [(1, 2022, 12, "5"), (2, 2022, 12, "9"), (1, 2023, 1, "9"), (2, 2023, 1, "5"),
                         (1, 2023, 3, "1"), (3, 2023, 3, "2")])
    got = {(r["merchant_key"], r["year"], r["month"]): (r["revenue_rank"], r["prev_rank"], r["rank_change"])
           for r in reports.rank_change(reports.monthly_rank(star)).collect()}
    assert got[(1, 2023, 1)] == (1, 2, 1)
    assert got[(2, 2023, 1)] == (2, 1, -1)
    assert got[(1, 2023, 3)] == (2, None, None)
    trend = {(r["merchant_key"], r["month"]): r["growth_bps"]
             for r in reports.revenue_trend(reports.monthly_rank(star)).collect() if r["year"] == 2023}
    assert trend[(1, 1)] == 8000 and trend[(2, 1)] == -4444 and trend[(1, 3)] is None


@pytest.mark.parametrize("parts", [1, 4, 7])
def test_rank_within_groups_equals_a_partitioned_rank(spark, parts):
    from pyspark.sql import Window

    rows = [(g, str(i), None if i % 11 == 0 else D(i % 7)) for g in ("a", "b", None) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, name string, v decimal(28,2)")
    got = keys.rank_within(df, ["g"], "v", "r", partitions=parts)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.withColumn("r", F.rank().over(w).cast("int"))
    assert sorted(map(tuple, got.select("g", "name", "r").collect()), key=lambda t: (t[0] or "", t[0] is None, t[1])) == \
        sorted(map(tuple, want.select("g", "name", "r").collect()), key=lambda t: (t[0] or "", t[0] is None, t[1]))


def test_surplus_copies_are_numbered_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPY_CHUNK", 3)
    df = feed_rows(spark, [("1", "Shop", D("1.00"), D("0.01"), 1)] * 8 + [("2", "Shop", D("1.00"), D("0.01"), 1)] * 2)
    got = sorted((r["interchange_id"], r["rn"]) for r in quality.duplicate_rows(df).collect())
    assert got == [("1", k) for k in range(2, 9)] + [("2", 2)]


def test_scan_fails_on_a_file_with_other_types(spark, tmp_path):
    from settlestar.sources.feed import SchemaMismatch, read_feed

    good = feed_rows(spark, [("1", "Shop", D("1.00"), D("0.01"), 1)])
    folder = str(tmp_path / "settlement_feed.parquet")
    good.write.parquet(folder)
    good.withColumn("transaction_count", F.col("transaction_count").cast("string")).write.mode(
        "append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        read_feed(spark, folder)


def test_dormancy_counts_spells_of_ninety_days_and_keeps_the_latest_longest(spark):
    def day(s):
        return dt.date.fromisoformat(s)

    # (card key, merchant key, day); repeated lines on one day make no gap.
    lines = [
        (1, 1, "2023-01-01"), (1, 1, "2023-04-01"), (1, 1, "2023-06-29"),  # gaps 90 and 89
        (2, 1, "2023-01-01"), (2, 1, "2023-01-01"), (2, 1, "2023-04-11"), (2, 1, "2023-07-20"),  # 100 twice
        (2, 2, "2023-01-01"),  # one day only
        (3, 2, "2023-01-01"), (3, 2, "2023-03-31"),  # gap 89
        (None, 2, "2022-01-01"), (3, None, "2022-01-01"),  # no card or no merchant
    ]
    days = sorted({d for _, _, d in lines})
    dim_date = spark.createDataFrame(
        [(int(d.replace("-", "")), day(d)) for d in days], "date_key int, full_date date")
    fact = spark.createDataFrame(
        [(i, int(d.replace("-", "")), m, c, None, None, D("1.00"), D("0.01"), 1)
         for i, (c, m, d) in enumerate(lines)],
        "interchange_id bigint, date_key int, merchant_key bigint, card_key bigint, acquirer_key bigint, "
        "category_key bigint, settlement_amount decimal(18,2), interchange_revenue decimal(18,2), transaction_count int")
    empty = spark.createDataFrame([], "k bigint")
    star = Star(
        dim_date=dim_date,
        dim_merchant=spark.createDataFrame([(1, "A"), (2, "B")], "merchant_key bigint, merchant_name string"),
        dim_card=spark.createDataFrame([(1, "c1"), (2, "c2"), (3, "c3")], "card_key bigint, card_number string"),
        dim_acquirer=empty, dim_category=empty, fact_interchange=fact)
    got = {(r["merchant_name"], r["card_number"]): tuple(r)[2:] for r in reports.card_dormancy(star).collect()}
    assert got == {
        ("A", "c1"): (1, 90, day("2023-01-01"), day("2023-04-01"), day("2023-06-29")),
        ("A", "c2"): (2, 100, day("2023-04-11"), day("2023-07-20"), day("2023-07-20")),
    }


def test_concentration_breaks_ties_by_name_and_puts_null_volume_last(spark):
    # (merchant key, acquirer key, amount); all lines fall on one day.
    lines = [
        (2, 1, "30.00"), (1, 1, "10.00"), (1, 1, "20.00"), (3, 1, "-10.00"),  # B and A tie at 30
        (3, 2, None), (2, 2, "-5.00"),  # a NULL volume never wins; a refund can
    ]
    fact = spark.createDataFrame(
        [(i, 20230105, m, None, a, None, None if v is None else D(v), D("0.01"), 1)
         for i, (m, a, v) in enumerate(lines)],
        "interchange_id bigint, date_key int, merchant_key bigint, card_key bigint, acquirer_key bigint, "
        "category_key bigint, settlement_amount decimal(18,2), interchange_revenue decimal(18,2), transaction_count int")
    empty = spark.createDataFrame([], "k bigint")
    star = Star(
        dim_date=spark.createDataFrame([(20230105, 2023, 1)], "date_key int, year int, month int"),
        dim_merchant=spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "merchant_key bigint, merchant_name string"),
        dim_card=empty,
        dim_acquirer=spark.createDataFrame([(1, "Net 1"), (2, "Net 2")], "acquirer_key bigint, acquirer_network_group string"),
        dim_category=empty, fact_interchange=fact)
    got = {r["acquirer_network_group"]: tuple(r)[3:] for r in reports.acquirer_merchant_concentration(star).collect()}
    assert got == {
        "Net 1": (3, D("50.00"), "A", D("30.00"), 6000),
        "Net 2": (2, D("-5.00"), "B", D("-5.00"), 10000),
    }


def test_switchers_compare_with_the_calendar_month_before_only(spark):
    # (merchant key, acquirer key, yyyymmdd, amount)
    lines = [
        (1, 1, 20230105, "10.00"), (1, 2, 20230105, "5.00"),  # January: Net 1
        (1, 1, 20230205, "5.00"), (1, 2, 20230205, "5.00"),  # February: tie, Net 1 by name
        (1, 2, 20230405, "9.00"),  # April: Net 2, but March is missing
        (1, 1, 20230505, "1.00"), (1, 2, 20230505, None),  # May: Net 1, NULL volume loses
        (2, 2, 20230105, "3.00"), (2, 1, 20230205, "3.00"),  # B moves from Net 2 to Net 1
    ]
    fact = spark.createDataFrame(
        [(i, d, m, None, a, None, None if v is None else D(v), D("0.01"), 1)
         for i, (m, a, d, v) in enumerate(lines)],
        "interchange_id bigint, date_key int, merchant_key bigint, card_key bigint, acquirer_key bigint, "
        "category_key bigint, settlement_amount decimal(18,2), interchange_revenue decimal(18,2), transaction_count int")
    empty = spark.createDataFrame([], "k bigint")
    star = Star(
        dim_date=spark.createDataFrame(
            [(d, 2023, d // 100 % 100) for d in {line[2] for line in lines}], "date_key int, year int, month int"),
        dim_merchant=spark.createDataFrame([(1, "A"), (2, "B")], "merchant_key bigint, merchant_name string"),
        dim_card=empty,
        dim_acquirer=spark.createDataFrame([(1, "Net 1"), (2, "Net 2")], "acquirer_key bigint, acquirer_network_group string"),
        dim_category=empty, fact_interchange=fact)
    got = sorted(tuple(r) for r in reports.acquirer_switchers(star).collect())
    assert got == [
        ("A", 2023, 5, "Net 2", D("9.00"), "Net 1", D("1.00")),
        ("B", 2023, 2, "Net 2", D("3.00"), "Net 1", D("3.00")),
    ]


def test_only_rows_with_a_repeated_key_are_set_apart(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (2, "b")], "id long, text string")
    single, rest = keys.split_repeated(rows, F.col("id"))
    assert sorted(r["text"] for r in single.collect()) == ["a", "d"]
    assert sorted(r["text"] for r in rest.collect()) == ["b", "b", "c"]
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 0)
    single, rest = keys.split_repeated(rows, F.col("id"))
    assert single is None and rest.count() == 5
