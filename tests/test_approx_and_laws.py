"""Approximate reports against exact brute force, and laws of the jobs."""

from pyspark.sql import functions as F

from settlestar.operators import approx
from settlestar.plans import entrypoints, jobs
from settlestar.plans.storage import scratch_root
from settlestar.sources.feed import table_path


def test_distinct_cards_within_tolerance(spark, small_tables):
    star = entrypoints.star(spark, small_tables)
    exact = (
        star.fact_interchange.join(star.dim_merchant, "merchant_key")
        .groupBy("merchant_name").agg(F.count_distinct("card_key").alias("exact"))
    )
    got = approx.distinct_cards_by_merchant(star).join(exact, "merchant_name", "full")
    for r in got.collect():
        assert r["approx_cards"] is not None and r["exact"] is not None
        if r["exact"] < 100:
            assert r["approx_cards"] == r["exact"]
        else:
            assert abs(r["approx_cards"] - r["exact"]) <= 0.05 * r["exact"]


def test_monthly_cards_within_tolerance(spark, small_tables):
    star = entrypoints.star(spark, small_tables)
    exact = {(r["year"], r["month"]): (r["active_cards"], r["rows"])
             for r in entrypoints.monthly_active_cards(spark, small_tables).collect()}
    for r in approx.monthly_active_cards(star).collect():
        cards, rows = exact[(r["year"], r["month"])]
        assert r["rows"] == rows
        assert abs(r["approx_cards"] - cards) <= (0 if cards < 100 else 0.05 * cards)


def test_heavy_merchants_cover_every_one_percent_name(spark, small_tables):
    star = entrypoints.star(spark, small_tables)
    joined = star.fact_interchange.join(star.dim_merchant, "merchant_key")
    n = joined.count()
    exact = {r["merchant_name"]: r["count"] / n for r in joined.groupBy("merchant_name").count().collect()}
    got = {r["merchant_name"]: r["est_share"] for r in approx.heavy_merchants(star).collect()}
    assert {m for m, s in exact.items() if s >= 0.01} <= set(got)
    for m, s in got.items():
        assert exact[m] >= 0.009 and abs(s - exact[m]) <= 0.001


def test_quantiles_rank_within_one_percent(spark, small_tables):
    star = entrypoints.star(spark, small_tables)
    lines = star.fact_interchange.where(F.col("settlement_amount").isNotNull()).join(
        star.dim_category, "category_key")
    amounts = {}
    for r in lines.select("combined_category", "settlement_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in approx.settlement_quantiles(star).collect():
        values = sorted(amounts[r["combined_category"]])
        n = len(values)
        assert r["lines"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_load_laws(spark, small_tables):
    run_dir, cleaned, star = entrypoints.loaded(spark, small_tables)
    accepted = cleaned["accepted"]
    fact = star.fact_interchange
    assert fact.count() == accepted.count()
    sums = [F.sum(c) for c in ("settlement_amount", "interchange_revenue", "transaction_count")]
    assert fact.agg(*sums).first() == accepted.agg(*sums).first()
    recon = entrypoints.reconcile_feed_to_fact(spark, small_tables).first()
    assert recon["raw_rows"] == (recon["copies_removed"] + recon["null_id"] + recon["bad_type"]
                                 + recon["too_long"] + recon["id_conflict"] + recon["fact_rows"])
    rerun = jobs.run_load(spark, table_path(small_tables, "settlement_feed"), scratch_root(spark, "again"))[2]
    for name in ("dim_merchant", "dim_card", "dim_category", "fact_interchange"):
        assert getattr(rerun, name).exceptAll(getattr(star, name)).count() == 0


def test_validation_is_idempotent_on_accepted_rows(spark, small_tables):
    from settlestar.operators import cleaning

    accepted = entrypoints.accepted_rows(spark, small_tables)
    as_feed = accepted.select(F.col("raw_id").alias("interchange_id"), *accepted.columns[1:10])
    again = cleaning.prepare_feed(as_feed)
    assert again.where(F.col("reject_reason").isNotNull()).count() == 0
    assert again.count() == accepted.count()


def test_plans_use_no_python_udfs(spark, small_tables):
    names = ["kpi_card_performance", "kpi_merchant_rank", "clean_quarantine", "kpi_rank_change",
             "approx_distinct_cards_by_merchant", "correction_audit"]
    for name in names:
        plan = getattr(entrypoints, name)(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
