"""One function per job on training data, taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlestar.llm import archives, chat, embedding_groups, fill_middle, hard_negatives, language_model, licenses, mixing, nearest, packing, toxicity, url_filter
from settlestar.llm import near_copies as copies
from settlestar.plans.storage import pin, scratch_root, write_table

TOXIC = 0.3
"""Documents with a higher probability of being toxic are rejected."""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_toxicity(docs: DataFrame, tables_dir: str, id_col: str = "doc_id") -> DataFrame:
    """Each document's probability of being poor text and of being toxic.

    The labels name two categories. Poor text comes first in the chain, since what
    makes it poor (symbols, repeated lines) would else be taken for signs of abuse.
    """
    spark = docs.sparkSession
    labels = _table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    models = toxicity.fit_chain(_table(spark, tables_dir, "documents"), labels, ["poor", "toxic"])
    found = toxicity.score(docs, models, ["p_poor", "p_toxic"], id_col)
    return found.withColumn("toxic", F.coalesce(F.col("p_toxic") > TOXIC, F.lit(False)))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents: ``doc_id``, ``p_poor``, ``p_toxic`` and ``toxic``."""
    return judge_toxicity(_table(spark, tables_dir, "documents"), tables_dir)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, and whether it stays."""
    return copies.near_copies(_table(spark, tables_dir, "documents"))


def plan_sources(docs: DataFrame, id_col: str = "doc_id") -> tuple[mixing.Mix, DataFrame]:
    """Plan the mix of documents by their one source, and return their sizes too."""
    sized = pin(docs.select(id_col, F.col("source").cast("string").alias("source"), mixing.word_count(F.col("text")).alias("size")))
    return mixing.plan_mix(sized, "size", F.array(F.col("source").cast("string")), id_col), sized


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix with source weights 5, 2, 1, ... takes of each document."""
    plan, sized = plan_sources(_table(spark, tables_dir, "documents"))
    sources = plan.sources.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target")
    # One row per source.
    mixed = plan.times(sized).join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack all documents; ids are given as their checksum."""
    pieces = packing.tokenise(docs, os.environ["TOKENIZER_DIR"])
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"))


URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address, by rules or by its host's links."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


LEAST_REPEATED = 1000
"""Smaller payloads are stored again rather than referred to."""


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, equal ones once, and list what the archives then hold."""
    root = scratch_root(spark, "archives")
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    keyed = pages.withColumn("_digest", F.when(F.length("payload") >= LEAST_REPEATED, F.sha2("payload", 256)))
    same = keyed.where("_digest IS NOT NULL").groupBy("_digest").agg(F.max("page_id").alias("_whole"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    # Stored as tables, so that their sizes decide how they are joined. Payloads are joined by page, never by
    # digest, which very many pages can share or lack.
    write_table(same.select("_digest", "_whole"), f"{root}/repeated")
    repeats = keyed.select("page_id", "_digest").join(spark.read.parquet(f"{root}/repeated"), "_digest").where("page_id != _whole")
    write_table(repeats.distinct(), f"{root}/revisits")
    records = keyed.join(spark.read.parquet(f"{root}/revisits"), ["page_id", "_digest"], "left").select(
        F.col("page_id").cast("string").alias("record_id"),
        F.col("url").alias("uri"),
        F.lit("text/html; charset=utf-8").alias("content_type"),
        "payload",
        F.col("_whole").cast("string").alias("refers_to"),
    )
    written = archives.write_archives(records, f"{root}/warc")
    read = archives.read_archives(written, ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return read.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of their turns and loss text."""
    made = pin(chat.format_trees(chat.threads(conversations)))
    turns, loss = chat.parse_turns(F.col("formatted")), chat.loss_text(F.col("formatted"), F.col("loss"))
    read = made.select(F.col("tree").alias("conv_id"), turns.alias("_turns"), loss.alias("_loss"), "formatted")
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings that are nearly alike."""
    return embedding_groups.embedding_groups(_table(spark, tables_dir, "embeddings"))


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice or text in the documents."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def middle_filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document to fill in its middle, restore it, and return digests of both texts."""
    made = fill_middle.restore(fill_middle.fill_middle(_table(spark, tables_dir, "documents")))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256")
    )


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth embedding."""
    return hard_negatives.hard_negatives(embeddings, F.col("vec_id") % 50 == 0)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a language model of six in seven of them."""
    return language_model.score_texts(_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
