"""Merging merchants known under several spellings or keys.

Names are compared in composed Unicode form, which Spark has no function for, so
each distinct name passes once through a vectorised Python function.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlestar.operators.keys import dense_keys
from settlestar.plans.storage import pin
from settlestar.schema import Star

OUTER = " \t\n\r\u00a0"
"""Characters that don't count at either end of a name: spaces, tabs, line breaks and no-break spaces."""


@F.pandas_udf(T.StringType())
def clean_form(names: pd.Series) -> pd.Series:
    """The composed (NFC) form of names without outer white space."""
    return names.map(lambda name: unicodedata.normalize("NFC", name).strip(OUTER), na_action="ignore")


class Merged(NamedTuple):
    names: DataFrame
    """Every earlier row and every other name in use: ``old_key``, ``source_name``,
    ``rows``, and the ``merchant_key`` and ``merchant_name`` it now belongs to."""
    merchants: DataFrame
    """One row per merchant: ``merchant_key``, ``merchant_name``."""


def merge_merchants(earlier: DataFrame, rows: DataFrame) -> Merged:
    """Merge the merchants of an earlier dimension and of accepted rows.

    Names are one merchant if their clean forms are equal in lower case; names
    without one take no part. A merchant keeps its smallest earlier key and is
    called by its clean form with most rows (a tie goes to the smallest, and
    without any rows the form under that key counts). Merchants without an earlier
    key are numbered after the largest one, by name.
    """
    used = rows.where(F.col("merchant").isNotNull()).groupBy(F.col("merchant").alias("source_name")).agg(F.count(F.lit(1)).alias("rows"))
    old = earlier.select(F.col("merchant_key").alias("old_key"), F.col("merchant_name").alias("source_name"))
    listed = old.join(used, "source_name", "full").withColumn("rows", F.coalesce("rows", F.lit(0)))
    listed = listed.withColumn("_form", clean_form("source_name")).where("_form != ''")
    # Both the new keys and the fact depend on these names, which are few beside the rows.
    listed = pin(listed.withColumn("_fold", F.lower("_form")))
    # A name under several earlier keys has its rows once.
    forms = listed.groupBy("_fold", "_form", "source_name").agg(F.max("rows").alias("rows"), F.min("old_key").alias("old_key"))
    forms = forms.groupBy("_fold", "_form").agg(F.sum("rows").alias("rows"), F.min("old_key").alias("old_key"))
    order = Window.partitionBy("_fold").orderBy(F.desc("rows"), F.when(F.col("rows") == 0, F.col("old_key")), "_form")
    merged = forms.groupBy("_fold").agg(F.min("old_key").alias("_key")).join(
        forms.withColumn("_place", F.row_number().over(order)).where("_place = 1").select("_fold", F.col("_form").alias("merchant_name")), "_fold"
    )
    merged = pin(merged)
    largest = earlier.agg(F.coalesce(F.max("merchant_key"), F.lit(0))).first()[0]
    added = dense_keys(merged.where("_key IS NULL"), ["merchant_name"], "_new", start=int(largest) + 1)
    keyed = pin(
        merged.join(added, "merchant_name", "left").select("_fold", F.coalesce("_key", "_new").alias("merchant_key"), "merchant_name")
    )
    names = listed.join(keyed, "_fold").select("old_key", "source_name", "rows", "merchant_key", "merchant_name")
    return Merged(names, keyed.select("merchant_key", "merchant_name"))


def rekeyed_fact(star: Star, merged: Merged) -> DataFrame:
    """The fact with the keys of merged merchants; a name that takes no part has none."""
    survivors = merged.names.select("source_name", F.col("merchant_key").alias("_merged")).distinct()
    moved = star.dim_merchant.join(survivors, F.col("merchant_name") == F.col("source_name")).select("merchant_key", "_merged")
    fact = star.fact_interchange
    return fact.join(moved, "merchant_key", "left").withColumn("merchant_key", F.col("_merged")).select(*fact.columns)
