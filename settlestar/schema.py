"""Schemas, column groups and width limits of the settlement feed and the star.

The feed is stored as text ids and names plus decimal money; the star widens ids
and generated keys to 64-bit integers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The stored feed, in column order.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("interchange_id", T.StringType()),
        T.StructField("reporting_date", T.DateType()),
        T.StructField("card_number", T.StringType()),
        T.StructField("acquirer_network_group", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("usage_type", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("settlement_amount", MONEY),
        T.StructField("interchange_revenue", MONEY),
        T.StructField("transaction_count", T.IntegerType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# The ten columns that describe a settlement line; batch_id and received_at
# only describe the file that carried it.
BUSINESS_COLUMNS = FEED_COLUMNS[:10]
FILE_COLUMNS = ["batch_id", "received_at"]

# Text columns that are trimmed before loading.
TEXT_COLUMNS = [
    "interchange_id",
    "card_number",
    "acquirer_network_group",
    "merchant",
    "usage_type",
    "product_type",
]

# Width limits of the star's text columns, in characters.
WIDTH_LIMITS = {
    "card_number": 50,
    "merchant": 255,
    "acquirer_network_group": 100,
    "usage_type": 100,
    "product_type": 100,
}

# Business columns after the id has been typed (see cleaning.conform_types).
TYPED_COLUMNS = BUSINESS_COLUMNS + ["raw_id"]

MERCHANT_KEYS_SCHEMA = T.StructType(
    [T.StructField("merchant_key", T.LongType()), T.StructField("merchant_name", T.StringType())]
)
ACQUIRER_KEYS_SCHEMA = T.StructType(
    [
        T.StructField("acquirer_key", T.LongType()),
        T.StructField("acquirer_network_group", T.StringType()),
    ]
)
CATEGORY_KEYS_SCHEMA = T.StructType(
    [
        T.StructField("category_key", T.LongType()),
        T.StructField("usage_type", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("combined_category", T.StringType()),
    ]
)

FACT_COLUMNS = [
    "interchange_id",
    "date_key",
    "merchant_key",
    "card_key",
    "acquirer_key",
    "category_key",
    "settlement_amount",
    "interchange_revenue",
    "transaction_count",
]

FACT_TYPES = (
    "interchange_id long, date_key int, merchant_key long, card_key long, acquirer_key long, category_key long, "
    "settlement_amount decimal(18,2), interchange_revenue decimal(18,2), transaction_count int"
)

# Each star table and its primary key.
PRIMARY_KEYS = {
    "dim_date": "date_key",
    "dim_merchant": "merchant_key",
    "dim_card": "card_key",
    "dim_acquirer": "acquirer_key",
    "dim_category": "category_key",
    "fact_interchange": "interchange_id",
}

# Each foreign key of the fact and the dimension it points at.
FOREIGN_KEYS = {
    "date_key": "dim_date",
    "merchant_key": "dim_merchant",
    "card_key": "dim_card",
    "acquirer_key": "dim_acquirer",
    "category_key": "dim_category",
}


@dataclass(frozen=True)
class Star:
    """The five dimensions and the fact of one load."""

    dim_date: DataFrame
    dim_merchant: DataFrame
    dim_card: DataFrame
    dim_acquirer: DataFrame
    dim_category: DataFrame
    fact_interchange: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in PRIMARY_KEYS}
