"""Approximate distinct counts, heavy hitters and quantiles over the star.

Distinct cards use Spark's HLL sketches (``hll_sketch_agg``): a sketch per
merchant key is built in the partial aggregate, so only fixed-size sketches are
shuffled, and sketches of keys that share a name are merged with
``hll_union_agg``. A sketch holding few values keeps them as an exact list, so
small counts come out exact; larger ones are within about 1% at lgConfigK 14.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlestar.schema import Star

# log2 of the number of HLL buckets: relative standard error about 1.04 / 2^(14/2) = 0.8%.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_cards_by_merchant(star: Star) -> DataFrame:
    """Estimated distinct cards per merchant name."""
    fact = star.fact_interchange.where(F.col("merchant_key").isNotNull())
    per_key = fact.groupBy("merchant_key").agg(
        F.hll_sketch_agg("card_key", HLL_LG_K).alias("_sketch")
    )
    named = per_key.join(star.dim_merchant, "merchant_key", "inner")
    return named.groupBy("merchant_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).cast("double").alias("approx_cards")
    )


def monthly_active_cards(star: Star) -> DataFrame:
    """Estimated distinct cards and exact row count per calendar month."""
    fact = star.fact_interchange.where(F.col("date_key").isNotNull())
    per_day = fact.groupBy("date_key").agg(
        F.hll_sketch_agg("card_key", HLL_LG_K).alias("_sketch"),
        F.count(F.lit(1)).alias("_rows"),
    )
    dated = per_day.join(star.dim_date.select("date_key", "year", "month"), "date_key", "inner")
    return dated.groupBy("year", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).cast("double").alias("approx_cards"),
        F.sum("_rows").alias("rows"),
    )


def heavy_merchants(star: Star, min_share: float = 0.01) -> DataFrame:
    """Merchant names holding at least ``min_share`` of the joined fact rows, with their share.

    One aggregate over the fact counts rows per merchant key (partial counts are
    combined before the shuffle); the total comes from the same small table. The
    shares here are exact, which is within any estimate's tolerance.
    """
    fact = star.fact_interchange.where(F.col("merchant_key").isNotNull())
    per_key = fact.groupBy("merchant_key").agg(F.count(F.lit(1)).alias("_n"))
    named = per_key.join(star.dim_merchant, "merchant_key", "inner")
    per_name = named.groupBy("merchant_name").agg(F.sum("_n").alias("_n"))
    # The joined fact row count, as a scalar subquery over the per-key counts.
    total = named.agg(F.sum("_n")).scalar()
    share = F.col("_n") / total
    return per_name.where(share >= min_share).select(
        "merchant_name", share.cast("double").alias("est_share")
    )


def settlement_quantiles(star: Star, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line settlement per category label."""
    fact = star.fact_interchange.where(
        F.col("category_key").isNotNull() & F.col("settlement_amount").isNotNull()
    )
    labelled = fact.join(
        star.dim_category.select("category_key", "combined_category"), "category_key", "inner"
    )
    q = F.percentile_approx("settlement_amount", list(probabilities), QUANTILE_ACCURACY)
    out = labelled.groupBy("combined_category").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    )
    names = [f"p{round(p * 100)}" for p in probabilities]
    return out.select(
        "combined_category",
        "lines",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(names)],
    )
