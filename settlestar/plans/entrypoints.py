"""One function per report or job, each taking (spark, tables_dir).

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``: the raw
``settlement_feed`` and the dimensions of an earlier load (``merchant_keys``,
``acquirer_keys``, ``category_keys``). Reports that read the star use the star
the load job builds from the feed; within one Spark application it is built once
for each state of the feed's files and then read from storage, as a scheduled load
followed by reports is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlestar.operators import analysis, approx, cleaning, quality, reports, star as star_ops, versions
from settlestar.functions.time import utc_date
from settlestar.plans import jobs, upkeep
from settlestar.plans.storage import new_run_dir, scratch_root
from settlestar.schema import BUSINESS_COLUMNS, FACT_COLUMNS, TYPED_COLUMNS, Star
from settlestar.sources.feed import read_feed, read_prior_dimension, table_path

_LOADS: dict[tuple, tuple[str, dict[str, DataFrame], Star]] = {}


def feed(spark: SparkSession, tables_dir: str, verify: bool = False) -> DataFrame:
    """The raw feed with its declared schema.

    Checking every file's footer against that schema is a job of its own over
    all files; the scan and the load jobs do it, the reports rely on them.
    """
    return read_feed(spark, table_path(tables_dir, "settlement_feed"), verify=verify)


def loaded(spark: SparkSession, tables_dir: str) -> tuple[str, dict[str, DataFrame], Star]:
    """Validation outputs and stored star for the feed in ``tables_dir``.

    They are built anew when a file of the feed was added, removed or rewritten.
    """
    path = table_path(tables_dir, "settlement_feed")
    files = spark.read.format("binaryFile").load(path).select(F.xxhash64("path", "modificationTime", "length").alias("file"))
    key = (spark.sparkContext.applicationId, tables_dir, *files.agg(F.count("file"), F.bit_xor("file")).first())
    if key not in _LOADS:
        _LOADS[key] = jobs.run_load(spark, path, scratch_root(spark, "load"))
    return _LOADS[key]


def star(spark: SparkSession, tables_dir: str) -> Star:
    return loaded(spark, tables_dir)[2]


def accepted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded(spark, tables_dir)[1]["accepted"]


def _prior(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_prior_dimension(spark, table_path(tables_dir, name), name)
        for name in ("merchant_keys", "acquirer_keys", "category_keys")
    }


# Raw-feed checks -----------------------------------------------------------------


def scan_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored feed row with the declared schema; fails on a file that differs."""
    return feed(spark, tables_dir, verify=True)


def dq_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_check(feed(spark, tables_dir))


def dq_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(feed(spark, tables_dir))


def dq_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(feed(spark, tables_dir).select(*BUSINESS_COLUMNS))


def dq_negative_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_amounts(feed(spark, tables_dir))


def dq_missing_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_text(feed(spark, tables_dir))


def dq_invalid_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.non_positive(feed(spark, tables_dir))


def dq_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rows(feed(spark, tables_dir))


def feed_check_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_counts(feed(spark, tables_dir))


def dq_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.checks_by_month(feed(spark, tables_dir))


def batch_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.batch_control_totals(feed(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(feed(spark, tables_dir))


def acquirer_receipt_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.acquirer_receipt_lag(feed(spark, tables_dir))


def resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.resends(cleaning.trim_columns(feed(spark, tables_dir)))


# Cleaning --------------------------------------------------------------------------


def clean_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.trim_columns(feed(spark, tables_dir)).select(*BUSINESS_COLUMNS)


def clean_drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(cleaning.trim_columns(feed(spark, tables_dir)))


def clean_conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    trimmed = cleaning.trim_columns(feed(spark, tables_dir))
    return cleaning.conform_types(cleaning.drop_duplicate_rows(trimmed))


def clean_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.prepare_feed(feed(spark, tables_dir))


def clean_quarantine_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.prepare_feed(feed(spark, tables_dir), strict=True)


def clean_fold_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    trimmed = cleaning.trim_columns(feed(spark, tables_dir)).select(*BUSINESS_COLUMNS)
    return cleaning.fold_spellings(trimmed)


def merchant_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.spelling_report(cleaning.trim_columns(feed(spark, tables_dir)))


def merchant_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last activity per exact merchant spelling of the trimmed feed."""
    rows = cleaning.trim_columns(feed(spark, tables_dir)).where(
        F.col("merchant").isNotNull() & (F.col("merchant") != "")
    )
    card = F.when(F.col("card_number") != "", F.col("card_number"))
    return rows.groupBy("merchant").agg(
        F.min("reporting_date").alias("first_reporting_date"),
        F.max("reporting_date").alias("last_reporting_date"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(card).alias("distinct_cards"),
    )


def validate_and_quarantine_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored labelled rows of the validation job (accepted and quarantined)."""
    return loaded(spark, tables_dir)[1]["labelled"].select(*TYPED_COLUMNS, "reject_reason")


# Star --------------------------------------------------------------------------------


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).dim_date


def dim_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).dim_merchant


def dim_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).dim_card


def dim_acquirer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).dim_acquirer


def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).dim_category


def fact_interchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir).fact_interchange


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load into a new folder and return the stored fact."""
    _, _, fresh = jobs.run_load(
        spark, table_path(tables_dir, "settlement_feed"), scratch_root(spark, "load")
    )
    return fresh.fact_interchange


def star_write_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the star to a new folder and return the fact as read back."""
    run_dir = new_run_dir(scratch_root(spark, "copy"), "star")
    jobs.write_star(star(spark, tables_dir), run_dir)
    return jobs.read_star(spark, run_dir).fact_interchange


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_ops.check_primary_keys(star(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_ops.check_foreign_keys(star(spark, tables_dir))


def dim_extend_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    prior = _prior(spark, tables_dir)["merchant_keys"]
    extended = star_ops.extend_merchants(prior, accepted_rows(spark, tables_dir))
    out = new_run_dir(scratch_root(spark, "extend"), "dim_merchant")
    jobs.write_table(extended, out)
    return jobs.read_table(spark, out)


def incremental_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(scratch_root(spark, "incremental"), "load")
    built = jobs.incremental_load(
        spark, accepted_rows(spark, tables_dir), _prior(spark, tables_dir), run_dir
    )
    return built.fact_interchange.select(*FACT_COLUMNS)


def dimension_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_ops.conformance(accepted_rows(spark, tables_dir), _prior(spark, tables_dir))


def reconcile_feed_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, cleaned, stored = loaded(spark, tables_dir)
    return jobs.reconcile(feed(spark, tables_dir), cleaned["labelled"], stored.fact_interchange)


def nightly_settlement_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.nightly_run(
        spark, table_path(tables_dir, "settlement_feed"), scratch_root(spark, "nightly")
    )


# Reports -----------------------------------------------------------------------------


def kpi_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_merchants(star(spark, tables_dir))


def kpi_interchange_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.interchange_rate(star(spark, tables_dir))


def kpi_merchant_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merchant_rank(star(spark, tables_dir))


def kpi_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_rank(star(spark, tables_dir))


def kpi_rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rank_change(reports.monthly_rank(star(spark, tables_dir)))


def kpi_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_trend(reports.merchant_month_revenue(star(spark, tables_dir)))


def monthly_top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = reports.monthly_rank(star(spark, tables_dir))
    return reports.top_movers(reports.rank_change(ranked))


def merchant_ytd_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.year_to_date(reports.merchant_month_revenue(star(spark, tables_dir)))


def kpi_card_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.card_performance(star(spark, tables_dir))


def kpi_acquirer_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.acquirer_performance(star(spark, tables_dir))


def kpi_category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_performance(star(spark, tables_dir))


def kpi_quarter_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarter_performance(star(spark, tables_dir))


def period_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.period_rollup(star(spark, tables_dir))


def monthly_active_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_active(star(spark, tables_dir))


def merchant_month_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merchant_month_share(star(spark, tables_dir))


def top_cards_per_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_cards_per_merchant(star(spark, tables_dir))


def new_cards_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_cards_by_month(star(spark, tables_dir))


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refund_summary(star(spark, tables_dir))


def rate_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.line_rate_bands(star(spark, tables_dir))


def approx_distinct_cards_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_cards_by_merchant(star(spark, tables_dir))


def approx_monthly_active_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.monthly_active_cards(star(spark, tables_dir))


def approx_heavy_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_merchants(star(spark, tables_dir))


def approx_settlement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.settlement_quantiles(star(spark, tables_dir))


# Versions ----------------------------------------------------------------------------


def upsert_feed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state after merging all feed files."""
    root = scratch_root(spark, "current_state")
    return jobs.merge_feed_files(spark, table_path(tables_dir, "settlement_feed"), root)


def settlement_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history of all versions, after adding all feed files to it."""
    root = scratch_root(spark, "history")
    return jobs.extend_version_history(spark, table_path(tables_dir, "settlement_feed"), root)


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.correction_audit(feed(spark, tables_dir))


def acquirer_month_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.acquirer_month_share(star(spark, tables_dir))


def merchant_top10_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_rank_months(reports.monthly_rank(star(spark, tables_dir)))


def acquirer_rate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.acquirer_rate_drift(star(spark, tables_dir))


def card_dormancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.card_dormancy(star(spark, tables_dir))


def acquirer_merchant_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.acquirer_merchant_concentration(star(spark, tables_dir))


def acquirer_switchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.acquirer_switchers(star(spark, tables_dir))


def merchant_product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merchant_product_mix(star(spark, tables_dir))


# Corrections, closing and publishing -----------------------------------------------------


def consolidate_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merchant name with the merchant and key it is merged into, after storing both."""
    earlier = _prior(spark, tables_dir)["merchant_keys"]
    return upkeep.consolidate_merchants(
        spark, earlier, accepted_rows(spark, tables_dir), star(spark, tables_dir), scratch_root(spark, "merchants")
    )


def withdraw_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all files, withdraw those received in December 2024, and list what changed."""
    root, path = scratch_root(spark, "withdrawal"), table_path(tables_dir, "settlement_feed")
    jobs.merge_feed_files(spark, path, root)
    december = F.date_trunc("month", utc_date("received_at")) == F.lit("2024-12-01").cast("date")
    return upkeep.withdraw_files(spark, path, root, feed(spark, tables_dir).where(december).select("batch_id").distinct())


def close_month_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upkeep.close_books(spark, table_path(tables_dir, "settlement_feed"), scratch_root(spark, "books"))


def publish_flat_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star as one flat table with masked card numbers, and read it back."""
    path = f"{scratch_root(spark, 'extract')}/settlement_lines"
    jobs.write_table(analysis.flat_extract(star(spark, tables_dir)), path)
    return jobs.read_table(spark, path)


def _quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded(spark, tables_dir)[1]["quarantine"]


def expire_card_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card dimension without the numbers of cards unused for a year."""
    return upkeep.expire_cards(
        spark, feed(spark, tables_dir), _quarantine(spark, tables_dir), star(spark, tables_dir).dim_card, scratch_root(spark, "expiry")
    )


def repair_quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upkeep.repair_lines(spark, feed(spark, tables_dir), _quarantine(spark, tables_dir), scratch_root(spark, "repair"))


# Analyses --------------------------------------------------------------------------------


def merchant_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.revenue_forecast(star(spark, tables_dir))


def revenue_change_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.revenue_bridge(star(spark, tables_dir))


def card_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.card_retention(star(spark, tables_dir))


def interchange_fee_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.fee_audit(star(spark, tables_dir))


def match_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.matched_refunds(star(spark, tables_dir))


def find_double_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.double_settlements(star(spark, tables_dir))


def merchants_sharing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.merchants_sharing_cards(star(spark, tables_dir))
