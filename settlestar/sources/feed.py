"""Read the settlement feed and prior dimensions with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from settlestar.schema import (
    ACQUIRER_KEYS_SCHEMA,
    CATEGORY_KEYS_SCHEMA,
    FEED_SCHEMA,
    MERCHANT_KEYS_SCHEMA,
)

PRIOR_SCHEMAS = {
    "merchant_keys": MERCHANT_KEYS_SCHEMA,
    "acquirer_keys": ACQUIRER_KEYS_SCHEMA,
    "category_keys": CATEGORY_KEYS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """Stored files do not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _field_map(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema.fields}


def check_stored_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail unless every file under ``path`` has exactly the declared columns and types.

    ``mergeSchema`` makes Spark read every file footer (in a distributed job when
    there are many files), so one odd file is enough to fail the check.
    """
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as err:
        if "CANNOT_MERGE" not in str(err) and "merging schemas" not in str(err):
            raise
        raise SchemaMismatch(f"{path}: files disagree on column types") from err
    want, got = _field_map(declared), _field_map(stored)
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        changed = sorted(c for c in set(want) & set(got) if want[c] != got[c])
        raise SchemaMismatch(
            f"{path}: missing {missing}, unexpected {extra}, other type {changed}"
        )


def read_feed(spark: SparkSession, path: str, verify: bool = True) -> DataFrame:
    """Every stored feed row, copies included, with the declared twelve columns."""
    if verify:
        check_stored_schema(spark, path, FEED_SCHEMA)
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_prior_dimension(
    spark: SparkSession, path: str, name: str, verify: bool = True
) -> DataFrame:
    """A dimension table from an earlier load: merchant_keys, acquirer_keys or category_keys."""
    schema = PRIOR_SCHEMAS[name]
    if verify:
        check_stored_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
