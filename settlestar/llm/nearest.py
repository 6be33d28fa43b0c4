"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions, differently for each of several
Hilbert curves, and ordered along each. Near vectors tend to be near on some
curve; those within a window around a query are ranked by their exact product.
The window is set so that sampled queries find enough of their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlestar.llm.vectors import matrix, runs, usable
from settlestar.operators.keys import dense_keys
from settlestar.plans.storage import pin

CURVES = 8
DIMENSIONS, BITS = 8, 7
RECALL = 0.95
"""Share of the sampled queries' true neighbours that the window must hold."""
SAMPLE = 128
LEAST, MOST = 2048, 16_384
"""Bounds of the vectors compared with one query at a time; a wider window takes more steps."""


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each row of cell numbers below 2^bits."""
    x = [c.astype(np.int64) for c in cells.T]
    for b in range(bits - 1, 0, -1):
        high, low = 1 << b, (1 << b) - 1
        for i in range(len(x)):
            flip = (x[i] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0]) ^ swap
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> b) & 1, (1 << b) - 1, 0)
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for c in x:
            place = (place << 1) | (((c ^ turn) >> b) & 1)
    return place


def _keys(longest: float, spread: float, dims: int):
    """Each row's place on every curve. Products become distances: candidates get one
    more component that makes all equally long, and queries are scaled to that length."""
    rng = np.random.default_rng(5)
    axes = [np.linalg.qr(rng.normal(size=(dims + 1, min(DIMENSIONS, dims + 1))))[0] for _ in range(CURVES)]
    shifts = rng.random((CURVES, 1, axes[0].shape[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vecs, ids, asks = matrix(batch.column(1)), batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            norms = np.linalg.norm(vecs, axis=1)
            rest = np.sqrt(np.maximum(longest**2 - norms**2, 0))
            points = np.concatenate([np.column_stack([vecs, rest]), np.column_stack([vecs * (longest / norms)[:, None], 0 * rest])[asks]])
            ids, query = np.concatenate([ids, ids[asks]]), np.repeat([False, True], [len(ids), asks.sum()])
            for k in range(CURVES):
                cells = np.clip((points @ axes[k] / spread + 4) / 8 * (2**BITS - 1) + shifts[k], 0, 2**BITS - 1)
                keys = hilbert(cells.astype(np.int64), BITS)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), k)), pa.array(keys), pa.array(query), pa.array(ids)], ["curve", "key", "query", "id"])

    return run


def _best(queries: np.ndarray, vecs: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and scores of each query's ``k`` largest inner products, ties to smaller ids.

    The last digits of a matrix product depend on its size. So all that may be among
    the largest are multiplied once more, each by itself, and equal vectors score alike."""
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vecs, axis=1).max()
    for query, row, near in zip(queries, queries @ vecs.T, slack):
        at = np.arange(len(row))
        if len(row) > k:
            at = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k] - near)
        scores = (vecs[at] * query).sum(axis=1)
        order = np.lexsort((ids[at], -scores))[:k]
        yield ids[at][order], scores[order]


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _found(queries: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    counts = [len(ids) for ids, _ in best]
    columns = np.repeat(queries, counts), *(np.concatenate([b[n] for b in best]) for n in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)


def _against(ids: np.ndarray, vecs: np.ndarray, k: int):
    """Compare a few given queries with all vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _found(ids, list(_best(vecs, matrix(batch.column(1)), batch.column(0).to_numpy(), k + 1)))

    return run


def _in_windows(k: int):
    """Rows come sorted by curve and block, candidates before queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, vecs = None, [], []
        for (curve, block, query), rows in runs(batches, 3):
            if (curve, block) != now:
                now, ids, vecs = (curve, block), [], []
            own, own_vecs = rows.column(3).to_numpy(), matrix(rows.column(4))
            if not query:
                ids.append(own)
                vecs.append(own_vecs)
            elif ids:
                ids, vecs = [np.concatenate(ids)], [np.concatenate(vecs)]
                for at in range(0, len(own), 256):
                    yield _found(own[at : at + 256], list(_best(own_vecs[at : at + 256], vecs[0], ids[0], k + 1)))

    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    pairs = found.where("query_id != vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(rows: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Find the ``k`` other vectors with the largest inner product for each query.

    ``queries`` says by ``id_col`` which rows ask; all rows are candidates. Returns
    ``query_id``, ``rank`` (from 1; ties to the smaller id), ``vec_id`` and ``score``.
    Rows that ``vectors.usable`` leaves out take no part.
    """
    sound = usable(rows, id_col, vector_col)
    sound = pin(sound.withColumn(id_col, F.col("id")).withColumn("asks", F.coalesce(queries.cast("boolean"), F.lit(False))).select("id", "vec", "asks"))
    square = F.aggregate("vec", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = sound.agg(F.max(square).alias("most"), F.avg(square).alias("mean"), F.max(F.size("vec")).alias("dims"), F.count(F.when(F.col("asks"), 1)).alias("asks")).first()
    if not size["asks"]:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Of equal vectors, only the first k + 1 can be among anyone's k nearest.
    copies = Window.partitionBy("vec").orderBy("id")
    items = pin(sound.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1).drop("_n", "asks"))
    asking = sound.where("asks").select("id", "vec")
    run = _keys(size["most"] ** 0.5, (size["most"] / (size["dims"] + 1)) ** 0.5, size["dims"])
    both = items.withColumn("asks", F.lit(False))
    keyed = both.mapInArrow(run, "curve long, key long, query boolean, id long").union(
        asking.withColumn("asks", F.lit(True)).mapInArrow(run, "curve long, key long, query boolean, id long").where("query")
    )
    places = pin(dense_keys(keyed, ["curve", "key", "query", "id"], "place"))
    width = _window(items, asking, places, size["asks"], k)
    block = min(MOST, max(LEAST, width))
    at = places.withColumn("block", F.floor(F.col("place") / block))
    reach = F.sequence(F.floor((F.col("place") - width) / block), F.floor((F.col("place") + width) / block))
    held = at.where("NOT query").join(items, "id").select("curve", "block", "query", "id", "vec")
    sought = places.where("query").join(asking, "id").select("curve", F.explode(reach).alias("block"), "query", "id", "vec")
    dealt = held.union(sought).repartition("curve", "block").sortWithinPartitions("curve", "block", "query")
    return _top(dealt.mapInArrow(_in_windows(k), "query_id long, vec_id long, score double"), k)


def _window(items: DataFrame, asking: DataFrame, places: DataFrame, asks: int, k: int) -> int:
    """The distance along the nearest curve within which sampled queries have
    ``RECALL`` of their true neighbours, found by comparing them with all vectors."""
    share = min(1.0, SAMPLE / asks)
    order = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1_000_000))
    sample = asking.where(order < max(1, share * 1_000_000)).limit(4 * SAMPLE).toArrow()
    if not sample.num_rows:
        sample = asking.limit(1).toArrow()
    sample = sample.combine_chunks().to_batches()[0]
    exact = items.mapInArrow(_against(sample.column(0).to_numpy(), matrix(sample.column(1)), k), "query_id long, vec_id long, score double")
    # At most a few thousand pairs.
    pairs = F.broadcast(pin(_top(exact, k).select("query_id", "vec_id")))
    own = places.where("query").join(pairs, F.col("id") == F.col("query_id")).select("curve", "query_id", "vec_id", F.col("place").alias("_own"))
    apart = places.where("NOT query").withColumnRenamed("id", "vec_id").join(F.broadcast(pin(own)), ["curve", "vec_id"])
    nearest_curve = apart.groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("place") - F.col("_own"))).alias("_apart"))
    found = nearest_curve.agg(F.percentile("_apart", RECALL)).first()[0]
    return int(found or 0) + 1
