"""Build the star: five dimensions and the interchange fact from accepted feed rows.

Surrogate keys are dense 1..n in ascending natural-key order, assigned with
range-partitioned offsets (see ``keys.dense_keys``), so a rebuild from the same
rows gives the same keys whatever the file order or partitioning.

Fact lookups are plain equi-joins. Adaptive execution turns them into broadcast
joins when a dimension's measured size is small, and splits the partitions of
hot merchants or cards when they stay shuffle joins; nothing is broadcast on a
guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlestar.functions.text import present_or_null
from settlestar.operators.keys import dense_keys
from settlestar.schema import FACT_COLUMNS, FOREIGN_KEYS, PRIMARY_KEYS, Star


def date_key(d: str | Column) -> Column:
    """yyyymmdd of a date as an int; NULL for a NULL date."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def build_dim_date(rows: DataFrame, col: str = "reporting_date") -> DataFrame:
    """One row per distinct non-NULL date: key, date, year, month, English month name, quarter."""
    d = F.col("full_date")
    return (
        rows.where(F.col(col).isNotNull())
        .select(F.col(col).alias("full_date"))
        .distinct()
        .select(
            date_key(d).alias("date_key"),
            d,
            F.year(d).cast("int").alias("year"),
            F.month(d).cast("int").alias("month"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.quarter(d).cast("int").alias("quarter"),
        )
    )


def members(rows: DataFrame, col: str, alias: str) -> DataFrame:
    return rows.select(present_or_null(col).alias(alias)).where(F.col(alias).isNotNull())


def build_dim_merchant(rows: DataFrame) -> DataFrame:
    """One row per merchant name that is neither NULL nor '', keyed 1..n by name."""
    return dense_keys(members(rows, "merchant", "merchant_name"), ["merchant_name"], "merchant_key")


def build_dim_card(rows: DataFrame) -> DataFrame:
    """One row per card number that is neither NULL nor '', keyed 1..n by number as text."""
    return dense_keys(members(rows, "card_number", "card_number"), ["card_number"], "card_key")


def build_dim_acquirer(rows: DataFrame) -> DataFrame:
    """One row per acquirer network group that is neither NULL nor '', keyed 1..n."""
    return dense_keys(
        members(rows, "acquirer_network_group", "acquirer_network_group"),
        ["acquirer_network_group"],
        "acquirer_key",
    )


def category_pairs(rows: DataFrame) -> DataFrame:
    """(usage_type, product_type) with '' as NULL, for rows where at least one part is present."""
    return rows.select(
        present_or_null("usage_type").alias("usage_type"),
        present_or_null("product_type").alias("product_type"),
    ).where(F.col("usage_type").isNotNull() | F.col("product_type").isNotNull())


def combined_label(usage: str = "usage_type", product: str = "product_type") -> Column:
    """The present parts joined by ' - ' ('Contactless - Debit'); a lone part alone."""
    return F.concat_ws(" - ", F.col(usage), F.col(product))


def build_dim_category(rows: DataFrame) -> DataFrame:
    """One row per (usage, product) pair with a part present, keyed 1..n, NULL parts first."""
    keyed = dense_keys(category_pairs(rows), ["usage_type", "product_type"], "category_key")
    return keyed.withColumn("combined_category", combined_label())


def build_dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_date": build_dim_date(rows),
        "dim_merchant": build_dim_merchant(rows),
        "dim_card": build_dim_card(rows),
        "dim_acquirer": build_dim_acquirer(rows),
        "dim_category": build_dim_category(rows),
    }


NATURAL_KEYS = {
    "dim_merchant": ["merchant_name"],
    "dim_card": ["card_number"],
    "dim_acquirer": ["acquirer_network_group"],
    "dim_category": ["usage_type", "product_type"],
}


def smallest_keys(name: str, dim: DataFrame) -> DataFrame:
    """Each natural key of a dimension once, with its smallest key.

    Dimensions extended from an earlier load may hold a name under several keys.
    """
    key = PRIMARY_KEYS[name]
    return dim.groupBy(*NATURAL_KEYS[name]).agg(F.min(key).alias(key))


def lookup_keys(rows: DataFrame, dims: dict[str, DataFrame], *kept: str) -> DataFrame:
    """Replace natural keys by dimension keys; one row out per row in, with the ``kept`` columns as they are.

    ``dims`` must hold each natural key once (see ``smallest_keys``). They are joined
    as they are stored, so adaptive execution can split the rows of a hot merchant
    or card when a dimension is too large to broadcast.
    """
    staged = rows.select(
        "interchange_id",
        date_key("reporting_date").alias("date_key"),
        present_or_null("merchant").alias("_merchant"),
        present_or_null("card_number").alias("_card"),
        present_or_null("acquirer_network_group").alias("_acquirer"),
        present_or_null("usage_type").alias("_usage"),
        present_or_null("product_type").alias("_product"),
        "settlement_amount",
        "interchange_revenue",
        "transaction_count",
        *kept,
    )
    merchant, card, acquirer, category = (
        dims[name].select(*natural, PRIMARY_KEYS[name]) for name, natural in NATURAL_KEYS.items()
    )
    # The small dimensions come first, so that rows moved for the others hold short keys.
    out = (
        staged.join(
            category,
            staged["_usage"].eqNullSafe(category["usage_type"])
            & staged["_product"].eqNullSafe(category["product_type"])
            & (staged["_usage"].isNotNull() | staged["_product"].isNotNull()),
            "left",
        )
        .join(acquirer, staged["_acquirer"] == acquirer["acquirer_network_group"], "left")
        .join(merchant, staged["_merchant"] == merchant["merchant_name"], "left")
        .join(card, staged["_card"] == card["card_number"], "left")
    )
    return out.select(*FACT_COLUMNS, *kept)


def build_fact(rows: DataFrame, dims: dict[str, DataFrame], *kept: str) -> DataFrame:
    """The interchange fact: each accepted row with its five dimension keys and measures."""
    return lookup_keys(rows, dims, *kept)


def build_star(rows: DataFrame) -> Star:
    dims = build_dimensions(rows)
    return Star(**dims, fact_interchange=build_fact(rows, dims))


def new_members(
    prior: DataFrame, found: DataFrame, natural_key: list[str], key: str
) -> DataFrame:
    """Members not already in ``prior`` (compared exactly, NULL equal to NULL).

    They get keys max(prior key)+1, +2, ... in ascending natural-key order, numbered
    with the same distributed offsets as a fresh dimension.
    """
    candidates = found.select(*natural_key).distinct()
    condition = None
    for c in natural_key:
        part = candidates[c].eqNullSafe(prior[c])
        condition = part if condition is None else condition & part
    new = candidates.join(prior.select(*natural_key), condition, "left_anti")
    start = prior.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint") + 1).first()[0]
    return dense_keys(new, natural_key, key, start=int(start))


def extend_dimension(
    prior: DataFrame, found: DataFrame, natural_key: list[str], key: str
) -> DataFrame:
    """``prior``, whose rows are kept as they are, and the members it lacks."""
    added = new_members(prior, found, natural_key, key)
    return prior.unionByName(added, allowMissingColumns=True)


def extend_merchants(prior: DataFrame, rows: DataFrame) -> DataFrame:
    return extend_dimension(
        prior, members(rows, "merchant", "merchant_name"), ["merchant_name"], "merchant_key"
    ).select("merchant_key", "merchant_name")


def extend_acquirers(prior: DataFrame, rows: DataFrame) -> DataFrame:
    found = members(rows, "acquirer_network_group", "acquirer_network_group")
    return extend_dimension(
        prior, found, ["acquirer_network_group"], "acquirer_key"
    ).select("acquirer_key", "acquirer_network_group")


def extend_categories(prior: DataFrame, rows: DataFrame) -> DataFrame:
    extended = extend_dimension(
        prior, category_pairs(rows), ["usage_type", "product_type"], "category_key"
    )
    return extended.withColumn(
        "combined_category", F.coalesce(F.col("combined_category"), combined_label())
    ).select("category_key", "usage_type", "product_type", "combined_category")


def check_primary_keys(star: Star) -> DataFrame:
    """Per table: rows with a NULL key and distinct non-NULL key values held twice or more."""
    parts = []
    for name, key in PRIMARY_KEYS.items():
        counts = getattr(star, name).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            counts.agg(
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
                .cast("bigint")
                .alias("null_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("duplicate_keys"),
            ).select(F.lit(name).alias("table_name"), "null_keys", "duplicate_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(star: Star) -> DataFrame:
    """Per foreign key: fact rows whose non-NULL key matches no row of its dimension."""
    parts = []
    fact = star.fact_interchange
    for fk, dim_name in FOREIGN_KEYS.items():
        dim_keys = getattr(star, dim_name).select(F.col(PRIMARY_KEYS[dim_name]).alias("_k"))
        # Rows are counted per key first, so that each key is looked up once.
        used = fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
        orphans = used.join(dim_keys, F.col(fk) == F.col("_k"), "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows")).select(
                F.lit(fk).alias("foreign_key"), "orphan_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conformance(rows: DataFrame, prior: dict[str, DataFrame]) -> DataFrame:
    """Members new in the accepted rows or retired from the earlier dimensions.

    One row per (dimension, member, side). 'new' members carry the number of
    accepted rows holding them; 'retired' members carry 0. Category members are
    written usage || ' - ' || product, with NULL written as ''.
    """

    def category_member(usage: str, product: str) -> Column:
        return F.concat(
            F.coalesce(F.col(usage), F.lit("")), F.lit(" - "), F.coalesce(F.col(product), F.lit(""))
        )

    seen = {
        "merchant": (members(rows, "merchant", "m").groupBy("m").count(), ["m"]),
        "acquirer": (
            members(rows, "acquirer_network_group", "m").groupBy("m").count(),
            ["m"],
        ),
        "category": (
            category_pairs(rows).groupBy("usage_type", "product_type").count(),
            ["usage_type", "product_type"],
        ),
    }
    old = {
        "merchant": prior["merchant_keys"].select(F.col("merchant_name").alias("m")).distinct(),
        "acquirer": prior["acquirer_keys"]
        .select(F.col("acquirer_network_group").alias("m"))
        .distinct(),
        "category": prior["category_keys"].select("usage_type", "product_type").distinct(),
    }
    parts = []
    for dim, (counts, natural) in seen.items():
        cond = None
        for c in natural:
            part = counts[c].eqNullSafe(old[dim][c])
            cond = part if cond is None else cond & part
        member = category_member(*natural) if dim == "category" else F.col("m")
        new = counts.join(old[dim], cond, "left_anti").select(
            F.lit(dim).alias("dimension"),
            member.alias("member"),
            F.lit("new").alias("side"),
            F.col("count").alias("rows"),
        )
        retired = old[dim].join(counts, cond, "left_anti").select(
            F.lit(dim).alias("dimension"),
            member.alias("member"),
            F.lit("retired").alias("side"),
            F.lit(0).cast("bigint").alias("rows"),
        )
        parts += [new, retired]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
