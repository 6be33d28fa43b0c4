"""Laws of the stateful jobs, on feed files split into arrivals by the test."""

from pyspark.sql import functions as F

from settlestar.operators import reports, star as star_ops
from settlestar.plans import entrypoints, jobs
from settlestar.plans.storage import scratch_root, write_table
from settlestar.sources.feed import read_feed, table_path


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_equals_full_rebuild_and_is_stable(spark, small_tables):
    feed = read_feed(spark, table_path(small_tables, "settlement_feed"))
    cut = feed.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    root = scratch_root(spark, "refresh-test")
    landing = f"{root}/landing"
    feed.where(F.col("received_at") <= cut).write.parquet(f"{landing}/part=1")
    first = jobs.refresh_monthly_rank(spark, f"{landing}/*", f"{root}/state")
    early = reports.monthly_rank(jobs.run_load(spark, f"{landing}/*", f"{root}/check1")[2])
    assert _same(first, early)
    feed.where(F.col("received_at") > cut).write.parquet(f"{landing}/part=2")
    second = jobs.refresh_monthly_rank(spark, f"{landing}/*", f"{root}/state")
    full = reports.monthly_rank(entrypoints.star(spark, small_tables))
    assert _same(second, full)
    again = jobs.refresh_monthly_rank(spark, f"{landing}/*", f"{root}/state")
    assert _same(again, full)
    # A made-up correction file: a few lines of the busiest merchant resent later
    # with other amounts. Merchant keys stay, so only the touched months change.
    busiest = (
        feed.where(F.col("merchant").isNotNull()).groupBy("merchant").count()
        .orderBy(F.desc("count"), "merchant").first()["merchant"]
    )
    corrections = (
        feed.where((F.col("merchant") == busiest) & F.col("interchange_id").isNotNull())
        .orderBy("interchange_id").limit(5)
        .withColumn("settlement_amount", (F.col("settlement_amount") + 1).cast("decimal(18,2)"))
        .withColumn("batch_id", F.lit("STL-TEST-CORRECTION"))
        .withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 7 DAYS"))
    )
    corrections.write.parquet(f"{landing}/part=3")
    third = jobs.refresh_monthly_rank(spark, f"{landing}/*", f"{root}/state")
    rebuilt = reports.monthly_rank(jobs.run_load(spark, f"{landing}/*", f"{root}/check3")[2])
    assert _same(third, rebuilt)


def test_extending_a_dimension_twice_adds_nothing(spark, small_tables):
    prior = entrypoints._prior(spark, small_tables)["merchant_keys"]
    rows = entrypoints.accepted_rows(spark, small_tables)
    once = star_ops.extend_merchants(prior, rows)
    twice = star_ops.extend_merchants(once, rows)
    assert _same(once, twice)
    assert _same(once.join(prior, "merchant_key", "left_semi"), prior)
    new_keys = once.join(prior, "merchant_key", "left_anti")
    top = prior.agg(F.max("merchant_key")).first()[0]
    keys = sorted(r[0] for r in new_keys.select("merchant_key").collect())
    assert keys == list(range(top + 1, top + 1 + len(keys)))


def test_folders_of_a_table_are_written_without_sorting_its_rows(spark, tmp_path):
    write_table(spark.range(100).withColumn("year", F.col("id") % 3), f"{tmp_path}/lines", ["year"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    written = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in written and "Sort" not in written
    stored = spark.read.parquet(f"{tmp_path}/lines")
    assert sorted(map(tuple, stored.select("id", "year").collect())) == [(n, n % 3) for n in range(100)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_tables_are_joined_without_sorting_when_one_fits_in_memory(spark, tmp_path):
    lines, cards = spark.range(1000).withColumn("card", F.col("id") % 50), spark.range(50).withColumnRenamed("id", "card")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        write_table(lines.join(cards, "card", "left"), f"{tmp_path}/lines")
    finally:
        spark.conf.set(threshold, before)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    run = plan.split("Initial Plan")[0]
    assert "ShuffledHashJoin" in run and "Sort" not in run
    assert spark.read.parquet(f"{tmp_path}/lines").count() == 1000
