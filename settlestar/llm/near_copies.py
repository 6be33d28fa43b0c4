"""Near-duplicate documents by weighted sampling of TF-IDF word shingles.

Each text is a set of five-word shingles, weighted by how often it has them and
by how rare they are in the corpus. Banded weighted samples bring similar texts
into common buckets; texts that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlestar.llm.graph import components
from settlestar.llm.labels import merge
from settlestar.llm.sampling import samples
from settlestar.llm.shingles import mix, shingles
from settlestar.plans.storage import pin

SIMILARITY = 0.8
BANDS, ROWS = 10, 4
FREQUENT = 0.01
"""Shingles in at most this share of the documents have the full weight."""
FILTER_BITS = 24
BLOCK = 256
"""Texts of a bucket are compared in blocks of about this many."""
FIRST_BANDS = 2


class Weights:
    """Inverse document frequencies: 1 for shingles in at most ``FREQUENT`` of the
    documents, falling with the logarithm of the frequency to 1/2 for those in all."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, documents: int):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        rarity = np.log(documents / np.maximum(counts[order], 1)) / np.log(1 / FREQUENT)
        self.values = (1 + np.clip(rarity, 0, 1)) / 2

    def of(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes))
        if self.hashes.size:
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[at] == hashes
            out[hit] = self.values[at[hit]]
        return out


def _counted(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct shingles of the batches' texts, the texts each is in, and the number of texts."""
    keys, counts, n, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, [], 0

    def folded():
        k, at = np.unique(np.concatenate([keys, *waiting]), return_inverse=True)
        own = np.concatenate([counts, np.ones(len(at) - len(keys), np.int64)])
        return k, np.bincount(at, own, len(k)).astype(np.int64)

    for batch in batches:
        for found in shingles(batch.column(0)):
            waiting.append(np.unique(found))
            size += len(waiting[-1])
            n += 1
            if size > 4_000_000:
                keys, counts = folded()
                waiting, size = [], 0
    keys, counts = folded()
    return keys, counts, n


def _frequent_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter positions of shingles in at least ``FREQUENT`` of this task's texts."""
    keys, counts, n = _counted(batches)
    slots = np.unique(keys[counts >= FREQUENT * n] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(slots)], ["slot"])


def _count_filtered(slots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << FILTER_BITS, bool)
        wanted[slots] = True

        def kept(batches):
            for batch in batches:
                for found in shingles(batch.column(0)):
                    yield np.unique(found[wanted[found >> np.uint64(64 - FILTER_BITS)]])

        found = [x for x in kept(batches) if x.size]
        keys, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["shingle", "n"])

    return run


def corpus_weights(texts: DataFrame) -> Weights:
    """Exact document frequencies of all frequent shingles of one text column.

    A shingle in a share of all texts is in that share of some task's texts, so no
    frequent one is missed. Those candidates pass on as a filter of fixed size and
    are counted over all texts. At most the mean number of shingles in a text,
    divided by ``FREQUENT``, can be frequent, which bounds what comes back.
    """
    documents = texts.count()
    slots = texts.mapInArrow(_frequent_here, "slot long").distinct().toArrow()["slot"].to_numpy()
    rows = (
        texts.mapInArrow(_count_filtered(slots), "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= FREQUENT * documents)
        .toArrow()
    )
    return Weights(rows["shingle"].to_numpy().view(np.uint64), rows["n"].to_numpy(), max(documents, 1))


def _signatures(weights: Weights):
    schema = pa.schema([("id", pa.int64()), ("print_a", pa.int64()), ("print_b", pa.int64()), ("bands", pa.list_(pa.int64()))])
    places = mix(np.arange(101, 101 + ROWS, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, found in zip(batch.column(0).to_pylist(), shingles(batch.column(1)), strict=True):
                keys, counts = np.unique(found, return_counts=True)
                if not keys.size:
                    continue
                drawn = samples(keys, counts * weights.of(keys), BANDS * ROWS).reshape(BANDS, ROWS)
                bands = mix((drawn * places).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                prints = [(mix(keys + np.uint64(k)) * counts.astype(np.uint64)).sum().view(np.int64) for k in (1, 2)]
                rows.append((i, int(prints[0]), int(prints[1]), bands.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)

    return run


def _linked(ids: list[int], found: list[np.ndarray], weights: Weights, similarity: float) -> list[tuple[int, int]]:
    """Links that join all texts of a block whose weighted Jaccard similarity is high enough."""
    features, values, owner = [], [], []
    for n, h in enumerate(found):
        h = np.sort(h)
        again = np.arange(len(h)) - np.searchsorted(h, h)
        features.append(h ^ (again.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        values.append(weights.of(h))
        owner.append(np.full(len(h), n))
    value, owner = np.concatenate(values), np.concatenate(owner)
    _, first, column, texts_with = np.unique(np.concatenate(features), return_index=True, return_inverse=True, return_counts=True)
    totals = np.bincount(owner, value, len(ids))
    common = np.flatnonzero(texts_with > 1)
    place = np.full(len(first), -1)
    place[common] = np.arange(len(common))
    column = place[column]
    shared = np.zeros((len(ids), len(ids)))
    order = np.argsort(column, kind="stable")
    ends = np.searchsorted(column[order], np.arange(0, len(common) + 8192, 8192))
    for k, (a, b) in enumerate(zip(ends, ends[1:])):
        at = order[a:b]
        part = np.zeros((len(ids), min(8192, len(common) - 8192 * k)))
        part[owner[at], column[at] - 8192 * k] = np.sqrt(value[at])
        shared += part @ part.T
    alike = shared >= similarity * (totals[:, None] + totals[None, :] - shared) - 1e-9
    labels = merge(np.arange(len(ids)), *np.nonzero(np.triu(alike, 1)))
    return [(ids[i], ids[k]) for i, k in enumerate(labels.tolist()) if i != k]


def _compare(weights: Weights, similarity: float):
    """Compare the texts of each cell; rows come sorted by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sets = None, [], []

        def links():
            found = _linked(ids, sets, weights, similarity) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            cells = zip(*(batch.column(k).to_pylist() for k in range(4)), shingles(batch.column(4)), strict=True)
            for *cell, i, found in cells:
                if cell != now:
                    if len(ids) > 1:
                        yield links()
                    now, ids, sets = cell, [], []
                ids.append(i)
                sets.append(found.copy())
        yield links()

    return run


def _cells(members: DataFrame) -> DataFrame:
    """Deal each bucket's rows to cells so that every two of them meet in one.

    A bucket's rows are split by hash into blocks of about ``BLOCK``; each pair of
    blocks makes a cell, so one very large bucket is spread over many tasks.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return members.select(
        "bucket", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.when(blocks > 1, blocks).otherwise(1) - 1)).alias("other")
    ).select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id")


def _links(members: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    cells = _cells(members).join(texts, "id").select("bucket", "low", "high", "id", "text")
    dealt = cells.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return pin(dealt.mapInArrow(_compare(weights, similarity), "a long, b long").distinct())


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose weighted shingle similarity is ``similarity`` or more.

    Returns one row per id: ``id_col``, ``group_id`` (the smallest id that it is
    linked to, over any number of links) and ``kept`` (whether it is that one).
    Texts without a word, null ones too, are like no other text. Rows without an
    id are left out; rows that repeat an id count as one document with either text.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    texts = docs.where("text IS NOT NULL")
    weights = corpus_weights(texts.select("text"))
    drawn = pin(texts.mapInArrow(_signatures(weights), "id long, print_a long, print_b long, bands array<long>"))
    # Texts with the same weighted shingles are one from here on.
    prints = ["print_a", "print_b"]
    alike = pin(drawn.groupBy(*prints).agg(F.min("id").alias("first"), F.min("bands").alias("bands")))
    rows = alike.select(F.col("first").alias("id"), F.posexplode("bands").alias("band", "bucket"))
    sizes = pin(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    members = pin(rows.join(sizes, "bucket"))
    texts = pin(texts.join(members.select("id").distinct(), "id", "left_semi"))
    found = [_links(members.where(F.col("band") < FIRST_BANDS), texts, weights, similarity)]
    # Buckets whose texts the first bands have joined already need no more work.
    classes = pin(components(found[0]).withColumnRenamed("node", "id"))
    labelled = members.where(F.col("band") >= FIRST_BANDS).join(classes, "id", "left")
    label = F.coalesce("component", "id")
    mixed = pin(labelled.groupBy("bucket").agg(F.min(label).alias("_a"), F.max(label).alias("_b")).where("_a < _b").select("bucket"))
    found.append(_links(members.where(F.col("band") >= FIRST_BANDS).join(mixed, "bucket"), texts, weights, similarity))
    twice = drawn.join(alike.select(*prints, "first"), prints).select("id", "first")
    found.append(twice.groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b").select("a", "b"))
    groups = pin(components(reduce(DataFrame.union, found)))
    own = twice.join(groups, F.col("first") == F.col("node"), "left").groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("_group"))
    out = docs.select("id").distinct().join(own, "id", "left").withColumn("_group", F.coalesce("_group", "id"))
    return out.select(F.col("id").alias(id_col), F.col("_group").alias("group_id"), (F.col("id") == F.col("_group")).alias("kept"))
