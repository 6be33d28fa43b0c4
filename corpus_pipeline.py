"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the one before
kept. All but the last return documents with the columns they came with, and decide
on each row by itself: ids may be missing, or shared by different documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlestar.llm import queries
from settlestar.llm.near_copies import near_copies
from settlestar.plans.storage import scratch_root, write_table


def _stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows as a table of their own, so that they stay the same and their size decides how they are joined."""
    path = f"{scratch_root(spark, 'corpus')}/rows"
    write_table(rows, path)
    return spark.read.parquet(path)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with a number of their own in ``row``, their columns together in ``doc``, so that no names can clash."""
    return _stored(spark, docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that the classifier chain calls toxic."""
    rows = _numbered(spark, docs)
    toxic = _stored(spark, queries.judge_toxicity(rows.select("row", "doc.text"), tables_dir, "row").where("toxic").select("row"))
    return rows.join(toxic, "row", "left_anti").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows = _numbered(spark, docs)
    surplus = _stored(spark, near_copies(rows.select("row", "doc.text"), "row").where("NOT kept").select("row"))
    return rows.join(surplus, "row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    rows = _numbered(spark, docs)
    plan, _ = queries.plan_sources(rows.select("row", "doc.source", "doc.text"), "row")
    used = plan.times(rows.select("row", "doc.source", "doc"), "times")
    return used.where("times > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack the documents into sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stored before the next one reads it."""
    root = scratch_root(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
