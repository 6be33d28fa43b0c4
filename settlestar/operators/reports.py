"""Reports over the star: volume, revenue, rate, rank and month-over-month movement.

Every report aggregates the fact by its surrogate key first (partial aggregation
before the shuffle, one row per key after it), and only then joins the small
aggregate to the dimension for names. Monthly reports join the date dimension, one
row per day, before that, so that they shuffle one row per key and month. Sums by
name then merge keys that share a name. Ranks over all groups use
``keys.global_rank`` instead of a single-task window; ranks within a month are
windows partitioned by month over one row per merchant and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlestar.functions.money import exact_bps, money_sum, percent_text, rate_band, ratio_order
from settlestar.operators.keys import global_rank, rank_within
from settlestar.schema import Star

MONEY_SUM = "decimal(28,2)"


def _sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Volume, revenue, transaction and row totals per ``keys``."""
    return df.groupBy(*keys).agg(
        money_sum("settlement_amount").alias("_volume"),
        money_sum("interchange_revenue").alias("_revenue"),
        F.sum(F.col("transaction_count").cast("bigint")).alias("_transactions"),
        F.count(F.lit(1)).alias("_rows"),
    )


def _resum(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum partial totals again per ``keys`` (NULL stays NULL when all parts are NULL)."""
    return df.groupBy(*keys).agg(
        money_sum("_volume").alias("_volume"),
        money_sum("_revenue").alias("_revenue"),
        F.sum("_transactions").alias("_transactions"),
        F.sum("_rows").alias("_rows"),
    )


def merchant_totals(star: Star) -> DataFrame:
    """Totals per merchant name over fact rows whose merchant key is in the dimension."""
    per_key = _sums(star.fact_interchange.where(F.col("merchant_key").isNotNull()), ["merchant_key"])
    named = per_key.join(star.dim_merchant, "merchant_key", "inner")
    return _resum(named, ["merchant_name"])


def top_merchants(star: Star, n: int = 10, offset: int = 0) -> DataFrame:
    """The ``n`` merchant names with most settlement volume, largest first (ties by name)."""
    totals = merchant_totals(star)
    return (
        totals.orderBy(F.col("_volume").desc_nulls_last(), F.col("merchant_name").asc())
        .offset(offset)
        .limit(n)
        .select("merchant_name", F.col("_volume").alias("interchange_volume"))
    )


def interchange_rate(star: Star) -> DataFrame:
    """Revenue, volume and the rate as a percent string per merchant name, highest rate first.

    Both the rate shown and the order are exact, from integer arithmetic on the sums.
    """
    totals = merchant_totals(star)
    return (
        totals.withColumn("_ratio", ratio_order("_revenue", "_volume"))
        .orderBy(F.col("_ratio").desc_nulls_last(), F.col("merchant_name").asc())
        .select(
            "merchant_name",
            F.col("_revenue").alias("total_interchange_revenue"),
            F.col("_volume").alias("total_settlement_amount"),
            percent_text(exact_bps("_revenue", "_volume")).alias("interchange_rate_percentage"),
        )
    )


def merchant_rank(star: Star) -> DataFrame:
    """Every merchant name ranked by volume; ties share a rank and leave a gap."""
    totals = merchant_totals(star).select(
        "merchant_name", F.col("_volume").alias("total_interchange_volume")
    )
    ranked = global_rank(totals, "total_interchange_volume", "merchant_rank")
    return ranked.orderBy("merchant_rank", "merchant_name").select(
        "merchant_name", "total_interchange_volume", "merchant_rank"
    )


def month_index(year: str = "year", month: str = "month") -> Column:
    """Months counted from year 0, so the previous calendar month is index - 1."""
    return F.col(year) * 12 + F.col(month) - 1


def merchant_month_revenue(star: Star) -> DataFrame:
    """Revenue per (merchant_key, year, month) over fact rows with a known merchant and date."""
    fact = dated_fact(star).where(F.col("merchant_key").isNotNull())
    monthly = fact.groupBy("merchant_key", "year", "month").agg(
        money_sum("interchange_revenue").alias("total_revenue")
    )
    return monthly.join(star.dim_merchant, "merchant_key", "inner")


def monthly_rank(star: Star) -> DataFrame:
    """Revenue per merchant key and month, ranked within the month (ties share a rank).

    The rank is computed over range partitions of (month, revenue), so a month
    with many merchants is spread over several tasks.
    """
    monthly = merchant_month_revenue(star)
    ranked = rank_within(monthly, ["year", "month"], "total_revenue", "revenue_rank")
    return ranked.select(
        "merchant_key", "merchant_name", "year", "month", "total_revenue", "revenue_rank"
    )


def _previous_month(df: DataFrame, value: str, alias: str) -> Column:
    """``value`` of the same merchant key in the calendar month just before, else NULL."""
    prev = (
        Window.partitionBy("merchant_key")
        .orderBy(month_index())
        .rangeBetween(-1, -1)
    )
    return F.max(value).over(prev).alias(alias)


def rank_change(ranked: DataFrame) -> DataFrame:
    """Monthly rank beside the rank of the previous calendar month; positive change = rose."""
    with_prev = ranked.select("*", _previous_month(ranked, "revenue_rank", "prev_rank"))
    return with_prev.withColumn(
        "rank_change", (F.col("prev_rank") - F.col("revenue_rank")).cast("int")
    ).withColumn("prev_rank", F.col("prev_rank").cast("int"))


def revenue_trend(monthly: DataFrame) -> DataFrame:
    """Month-over-month revenue change and growth (basis points of |previous|) per merchant."""
    with_prev = monthly.select(
        "merchant_key",
        "merchant_name",
        "year",
        "month",
        "total_revenue",
        _previous_month(monthly, "total_revenue", "prev_revenue"),
    )
    change = (F.col("total_revenue") - F.col("prev_revenue")).cast("decimal(29,2)")
    out = with_prev.withColumn("revenue_change", change).withColumn(
        "_abs_prev", F.abs(F.col("prev_revenue"))
    )
    return out.withColumn("growth_bps", exact_bps("revenue_change", "_abs_prev")).drop("_abs_prev")


def top_movers(changes: DataFrame, n: int = 5) -> DataFrame:
    """Per month, the ``n`` merchants whose rank rose most since the previous month."""
    risen = changes.where(F.col("rank_change") > 0)
    order = Window.partitionBy("year", "month").orderBy(
        F.desc("rank_change"), F.asc("revenue_rank"), F.asc("merchant_key")
    )
    return (
        risen.withColumn("place", F.row_number().over(order).cast("int"))
        .where(F.col("place") <= n)
        .select(
            "year",
            "month",
            "place",
            "merchant_key",
            "merchant_name",
            "revenue_rank",
            "prev_rank",
            "rank_change",
        )
    )


def year_to_date(monthly: DataFrame) -> DataFrame:
    """Year-to-date revenue per merchant key at the end of each active month."""
    ytd = (
        Window.partitionBy("merchant_key", "year")
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return monthly.select(
        "merchant_key",
        "merchant_name",
        "year",
        "month",
        "total_revenue",
        F.sum("total_revenue").over(ytd).cast(MONEY_SUM).alias("ytd_revenue"),
    )


def _performance(totals: DataFrame, labels: list[str]) -> DataFrame:
    perf = totals.select(
        *labels,
        F.col("_volume").alias("total_volume"),
        F.col("_revenue").alias("total_revenue"),
        F.col("_transactions").alias("total_transactions"),
        exact_bps("_revenue", "_volume").alias("rate_bps"),
    )
    return global_rank(perf, "total_revenue", "revenue_rank")


def card_performance(star: Star) -> DataFrame:
    """Volume, revenue, transactions, rate and revenue rank per card number."""
    per_key = _sums(star.fact_interchange.where(F.col("card_key").isNotNull()), ["card_key"])
    named = per_key.join(star.dim_card, "card_key", "inner")
    return _performance(_resum(named, ["card_number"]), ["card_number"])


def acquirer_performance(star: Star) -> DataFrame:
    """The same measures per acquirer network group."""
    per_key = _sums(star.fact_interchange.where(F.col("acquirer_key").isNotNull()), ["acquirer_key"])
    named = per_key.join(star.dim_acquirer, "acquirer_key", "inner")
    return _performance(_resum(named, ["acquirer_network_group"]), ["acquirer_network_group"])


def category_performance(star: Star) -> DataFrame:
    """The same measures per (usage type, product type) category."""
    per_key = _sums(star.fact_interchange.where(F.col("category_key").isNotNull()), ["category_key"])
    named = per_key.join(star.dim_category, "category_key", "inner")
    labels = ["usage_type", "product_type", "combined_category"]
    return _performance(_resum(named, labels), labels)


def quarter_performance(star: Star) -> DataFrame:
    """The same measures per calendar quarter."""
    per_key = _sums(star.fact_interchange.where(F.col("date_key").isNotNull()), ["date_key"])
    named = per_key.join(star.dim_date, "date_key", "inner")
    return _performance(_resum(named, ["year", "quarter"]), ["year", "quarter"])


def dated_fact(star: Star) -> DataFrame:
    """Fact rows with year and month of their date (undated rows drop out)."""
    return star.fact_interchange.join(
        star.dim_date.select("date_key", "year", "month"), "date_key", "inner"
    )


def period_rollup(star: Star) -> DataFrame:
    """Volume, revenue and lines per month with quarter, year and grand-total rows."""
    per_day = _sums(star.fact_interchange.where(F.col("date_key").isNotNull()), ["date_key"])
    named = per_day.join(star.dim_date, "date_key", "inner")
    rolled = named.rollup("year", "quarter", "month").agg(
        money_sum("_volume").alias("volume"),
        money_sum("_revenue").alias("revenue"),
        F.sum("_rows").alias("lines"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "month")
        .when(F.col("_gid") == 1, "quarter")
        .when(F.col("_gid") == 3, "year")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        F.col("year").cast("int"),
        F.col("quarter").cast("int"),
        F.col("month").cast("int"),
        "volume",
        "revenue",
        "lines",
    )


def monthly_active(star: Star) -> DataFrame:
    """Per month: distinct cards, merchants and acquirers, rows and transactions."""
    return (
        dated_fact(star)
        .groupBy("year", "month")
        .agg(
            F.count_distinct("card_key").alias("active_cards"),
            F.count_distinct("merchant_key").alias("active_merchants"),
            F.count_distinct("acquirer_key").alias("active_acquirers"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("transaction_count").cast("bigint")).alias("transactions"),
        )
    )


def merchant_month_share(star: Star) -> DataFrame:
    """Each merchant name's share of the month's volume, in basis points."""
    fact = dated_fact(star).where(F.col("merchant_key").isNotNull())
    per_key = _sums(fact, ["merchant_key", "year", "month"])
    named = per_key.join(star.dim_merchant, "merchant_key", "inner")
    monthly = _resum(named, ["merchant_name", "year", "month"])
    # One row per calendar month: a table bounded by the months the data spans.
    totals = monthly.groupBy("year", "month").agg(money_sum("_volume").alias("month_volume"))
    return (
        monthly.join(F.broadcast(totals), ["year", "month"], "inner")
        .withColumn("volume", F.col("_volume"))
        .withColumn("share_bps", exact_bps("volume", "month_volume"))
        .select("merchant_name", "year", "month", "volume", "month_volume", "share_bps")
    )


def top_cards_per_merchant(star: Star, n: int = 3) -> DataFrame:
    """For each merchant name, its ``n`` cards with most volume (ties by card number)."""
    fact = star.fact_interchange.where(
        F.col("merchant_key").isNotNull() & F.col("card_key").isNotNull()
    )
    per_key = _sums(fact, ["merchant_key", "card_key"])
    named = per_key.join(star.dim_merchant, "merchant_key", "inner").join(
        star.dim_card, "card_key", "inner"
    )
    pairs = _resum(named, ["merchant_name", "card_number"])
    order = Window.partitionBy("merchant_name").orderBy(
        F.col("_volume").desc_nulls_last(), F.asc("card_number")
    )
    return (
        pairs.withColumn("place", F.row_number().over(order).cast("int"))
        .where(F.col("place") <= n)
        .select("merchant_name", "place", "card_number", F.col("_volume").alias("volume"))
    )


def new_cards_by_month(star: Star) -> DataFrame:
    """Cards seen for the first time per month, with the volume they brought that month."""
    per_card_month = _sums(
        dated_fact(star).where(F.col("card_key").isNotNull()), ["card_key", "year", "month"]
    ).withColumn("_m", month_index())
    first = per_card_month.groupBy("card_key").agg(
        F.min_by(F.struct("year", "month", "_volume"), F.col("_m")).alias("_first")
    )
    return first.groupBy(
        F.col("_first.year").alias("year"), F.col("_first.month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("new_cards"),
        money_sum("_first._volume").alias("new_card_volume"),
    )


def refund_summary(star: Star) -> DataFrame:
    """Per merchant name: refund lines, refunded money, positive sales and refunds in bps."""
    fact = star.fact_interchange.where(F.col("merchant_key").isNotNull())
    amount = F.col("settlement_amount")
    per_key = fact.groupBy("merchant_key").agg(
        F.count_if(amount < 0).alias("_refund_rows"),
        money_sum(F.when(amount < 0, -amount)).alias("_refund"),
        money_sum(F.when(amount > 0, amount)).alias("_sales"),
    )
    named = per_key.join(star.dim_merchant, "merchant_key", "inner")
    totals = named.groupBy("merchant_name").agg(
        F.sum("_refund_rows").alias("refund_rows"),
        F.coalesce(money_sum("_refund"), F.lit(0).cast(MONEY_SUM)).alias("refund_amount"),
        F.coalesce(money_sum("_sales"), F.lit(0).cast(MONEY_SUM)).alias("sales_amount"),
    )
    return totals.withColumn("refund_bps", exact_bps("refund_amount", "sales_amount"))


def line_rate_bands(star: Star, width_bps: int = 25) -> DataFrame:
    """Lines and volume per product type and band of per-line rate, ``width_bps`` wide."""
    fact = star.fact_interchange.where(F.col("category_key").isNotNull())
    lines = fact.join(star.dim_category.select("category_key", "product_type"), "category_key", "inner")
    band = rate_band("interchange_revenue", "settlement_amount", width_bps)
    return (
        lines.withColumn("band_start_bps", band)
        .groupBy("product_type", "band_start_bps")
        .agg(F.count(F.lit(1)).alias("lines"), money_sum("settlement_amount").alias("volume"))
    )


PERFORMANCE = {
    "card": card_performance,
    "acquirer": acquirer_performance,
    "category": category_performance,
    "quarter": quarter_performance,
}


def performance_by(star: Star, dimension: str) -> DataFrame:
    """Volume, revenue, transactions, rate and revenue rank per member of ``dimension``:
    'card', 'acquirer', 'category' or 'quarter'."""
    return PERFORMANCE[dimension](star)


def acquirer_month_share(star: Star) -> DataFrame:
    """Each acquirer network group's share of the month's settlement volume, in basis points."""
    fact = dated_fact(star).where(F.col("acquirer_key").isNotNull())
    per_key = _sums(fact, ["acquirer_key", "year", "month"])
    named = per_key.join(star.dim_acquirer, "acquirer_key", "inner")
    monthly = _resum(named, ["acquirer_network_group", "year", "month"])
    # One row per calendar month: a table bounded by the months the data spans.
    totals = monthly.groupBy("year", "month").agg(money_sum("_volume").alias("month_volume"))
    return (
        monthly.join(F.broadcast(totals), ["year", "month"], "inner")
        .withColumn("volume", F.col("_volume"))
        .withColumn("share_bps", exact_bps("volume", "month_volume"))
        .select("acquirer_network_group", "year", "month", "volume", "month_volume", "share_bps")
    )


def top_rank_months(ranked: DataFrame, top: int = 10) -> DataFrame:
    """Per merchant key: months ranked in the top ``top`` by revenue, and the longest run
    of consecutive calendar months in it (gaps and islands over the month index)."""
    in_top = ranked.where(F.col("revenue_rank") <= top).withColumn("_m", month_index())
    order = Window.partitionBy("merchant_key").orderBy("_m")
    islands = in_top.withColumn("_island", F.col("_m") - F.row_number().over(order))
    runs = islands.groupBy("merchant_key", "merchant_name", "_island").agg(
        F.count(F.lit(1)).alias("_len"),
        F.min("_m").alias("_start"),
    )
    return runs.groupBy("merchant_key", "merchant_name").agg(
        F.sum("_len").cast("int").alias("top_months"),
        F.max("_len").cast("int").alias("longest_run"),
        F.min_by(
            F.struct(
                (F.floor(F.col("_start") / 12)).cast("int").alias("y"),
                (F.col("_start") % 12 + 1).cast("int").alias("m"),
            ),
            F.struct(F.lit(0) - F.col("_len"), F.col("_start")),
        ).alias("_first_longest"),
    ).select(
        "merchant_key",
        "merchant_name",
        "top_months",
        "longest_run",
        F.col("_first_longest.y").alias("longest_run_start_year"),
        F.col("_first_longest.m").alias("longest_run_start_month"),
    )


def acquirer_rate_drift(star: Star) -> DataFrame:
    """Per acquirer network group, product type and month: the interchange rate in basis
    points beside the rate of the previous calendar month, and the change between them.

    Lines are summed per acquirer, category and month before any name is joined; the
    month-over-month step is a window over one row per group and month.
    """
    fact = dated_fact(star).where(
        F.col("acquirer_key").isNotNull()
        & F.col("category_key").isNotNull()
    )
    per_key = _sums(fact, ["acquirer_key", "category_key", "year", "month"])
    named = (
        per_key.join(star.dim_acquirer, "acquirer_key", "inner")
        .join(star.dim_category.select("category_key", "product_type"), "category_key", "inner")
    )
    monthly = _resum(named, ["acquirer_network_group", "product_type", "year", "month"])
    rated = monthly.withColumn("rate_bps", exact_bps("_revenue", "_volume"))
    prev = (
        Window.partitionBy("acquirer_network_group", "product_type")
        .orderBy(month_index())
        .rangeBetween(-1, -1)
    )
    return rated.select(
        "acquirer_network_group",
        "product_type",
        "year",
        "month",
        F.col("_volume").alias("volume"),
        F.col("_revenue").alias("revenue"),
        "rate_bps",
        F.max("rate_bps").over(prev).alias("prev_rate_bps"),
    ).withColumn("rate_change_bps", F.col("rate_bps") - F.col("prev_rate_bps"))


def card_dormancy(star: Star, min_gap_days: int = 90) -> DataFrame:
    """Card and merchant pairs with a quiet spell of ``min_gap_days`` days or more between
    two days with settled lines: the number of such spells, the longest one (the latest
    if several are equally long) with the days it began and ended, and the pair's
    latest day with a line.

    Lines are first reduced to the distinct days each pair was active (a partial
    aggregate keyed by pair and day, so one busy pair spreads over many tasks); the
    gaps are then a window over those days, at most one row per pair and calendar day.
    """
    fact = star.fact_interchange.where(
        F.col("card_key").isNotNull()
        & F.col("merchant_key").isNotNull()
        & F.col("date_key").isNotNull()
    )
    days = fact.select("card_key", "merchant_key", "date_key").distinct().join(
        star.dim_date.select("date_key", "full_date"), "date_key", "inner"
    )
    order = Window.partitionBy("card_key", "merchant_key").orderBy("full_date")
    gaps = days.withColumn("_before", F.lag("full_date").over(order)).withColumn(
        "_gap", F.datediff("full_date", "_before")
    )
    spell = F.struct("_before", "full_date")
    per_pair = gaps.groupBy("card_key", "merchant_key").agg(
        F.count_if(F.col("_gap") >= min_gap_days).cast("int").alias("quiet_spells"),
        F.max("_gap").cast("int").alias("longest_gap_days"),
        F.max_by(spell, F.struct("_gap", "full_date")).alias("_longest"),
        F.max("full_date").alias("last_line_date"),
    )
    return (
        per_pair.where(F.col("longest_gap_days") >= min_gap_days)
        .join(star.dim_merchant, "merchant_key", "inner")
        .join(star.dim_card, "card_key", "inner")
        .select(
            "merchant_name",
            "card_number",
            "quiet_spells",
            "longest_gap_days",
            F.col("_longest._before").alias("quiet_from"),
            F.col("_longest.full_date").alias("active_again"),
            "last_line_date",
        )
    )


def acquirer_merchant_concentration(star: Star) -> DataFrame:
    """Per acquirer network group and month: merchants served, their volume, and the
    merchant with most volume (ties to the smallest name, NULL volumes last) with its
    share of that volume in basis points, to show how much an acquirer rests on one
    merchant."""
    fact = dated_fact(star).where(
        F.col("acquirer_key").isNotNull()
        & F.col("merchant_key").isNotNull()
    )
    per_key = _sums(fact, ["acquirer_key", "merchant_key", "year", "month"])
    named = (
        per_key.join(star.dim_acquirer, "acquirer_key", "inner")
        .join(star.dim_merchant, "merchant_key", "inner")
    )
    monthly = _resum(named, ["acquirer_network_group", "merchant_name", "year", "month"])
    biggest_first = F.struct(
        F.col("_volume").isNull(), F.lit(0) - F.col("_volume"), F.col("merchant_name")
    )
    per_acquirer = monthly.groupBy("acquirer_network_group", "year", "month").agg(
        F.count(F.lit(1)).alias("merchants"),
        money_sum("_volume").alias("volume"),
        F.min_by(F.struct("merchant_name", "_volume"), biggest_first).alias("_top"),
    )
    return per_acquirer.select(
        "acquirer_network_group",
        "year",
        "month",
        "merchants",
        "volume",
        F.col("_top.merchant_name").alias("top_merchant"),
        F.col("_top._volume").alias("top_merchant_volume"),
    ).withColumn("top_share_bps", exact_bps("top_merchant_volume", "volume"))


def acquirer_switchers(star: Star) -> DataFrame:
    """Merchants whose main acquirer network group (most volume in the month; ties to the
    smallest name, NULL volumes last) differs from the one of the previous calendar month,
    with both groups and their volumes.

    One row per merchant name, acquirer group and month is reduced to one row per
    merchant and month before the month-over-month window, so the window holds at
    most one row per merchant and calendar month.
    """
    fact = dated_fact(star).where(
        F.col("acquirer_key").isNotNull()
        & F.col("merchant_key").isNotNull()
    )
    per_key = _sums(fact, ["merchant_key", "acquirer_key", "year", "month"])
    named = (
        per_key.join(star.dim_acquirer, "acquirer_key", "inner")
        .join(star.dim_merchant, "merchant_key", "inner")
    )
    monthly = _resum(named, ["merchant_name", "acquirer_network_group", "year", "month"])
    biggest_first = F.struct(
        F.col("_volume").isNull(), F.lit(0) - F.col("_volume"), F.col("acquirer_network_group")
    )
    main = monthly.groupBy("merchant_name", "year", "month").agg(
        F.min_by(F.struct("acquirer_network_group", "_volume"), biggest_first).alias("_main")
    )
    prev = Window.partitionBy("merchant_name").orderBy(month_index()).rangeBetween(-1, -1)
    return (
        main.withColumn("_prev", F.max("_main").over(prev))
        .where(
            F.col("_prev").isNotNull()
            & (F.col("_prev.acquirer_network_group") != F.col("_main.acquirer_network_group"))
        )
        .select(
            "merchant_name",
            "year",
            "month",
            F.col("_prev.acquirer_network_group").alias("prev_acquirer"),
            F.col("_prev._volume").alias("prev_volume"),
            F.col("_main.acquirer_network_group").alias("acquirer"),
            F.col("_main._volume").alias("volume"),
        )
    )


def merchant_product_mix(star: Star) -> DataFrame:
    """Per merchant name, month and product type: volume and its share of the merchant's
    month in basis points, to see card-mix shifts that move a merchant's blended rate.

    The month total is a window over one merchant and month, which holds one row per
    product type seen in it.
    """
    fact = dated_fact(star).where(
        F.col("merchant_key").isNotNull()
        & F.col("category_key").isNotNull()
    )
    per_key = _sums(fact, ["merchant_key", "category_key", "year", "month"])
    named = (
        per_key.join(star.dim_merchant, "merchant_key", "inner")
        .join(star.dim_category.select("category_key", "product_type"), "category_key", "inner")
    )
    mix = _resum(named, ["merchant_name", "year", "month", "product_type"])
    merchant_month = Window.partitionBy("merchant_name", "year", "month")
    return mix.select(
        "merchant_name",
        "year",
        "month",
        "product_type",
        F.col("_volume").alias("volume"),
        F.sum("_volume").over(merchant_month).cast(MONEY_SUM).alias("merchant_volume"),
    ).withColumn("share_bps", exact_bps("volume", "merchant_volume"))
