"""Hard negatives for contrastive training, from exact integer scores.

Scores are inner products of whole numbers. The matrices are multiplied modulo
several small primes; all sums then stay below 2^24, where single precision is
exact. The remainders together determine the score. For each anchor and positive,
negatives are taken from a window of scores below the positive's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlestar.llm.vectors import matrix, runs
from settlestar.plans.storage import pin

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
TERMS = 1024
"""So many products of two remainders, each at most 125 from 0, add up to less than 2^24."""
LARGEST = 2.0**60
"""Scores up to this are told apart by all primes."""
CELL = 1 << 21
"""Components of the candidates that one task compares at a time."""
ANCHORS = 32


def _nearest_zero(x: np.ndarray, prime: int) -> np.ndarray:
    """The remainder of whole numbers below 2^24, about half the prime from 0 at most."""
    return x - np.float32(prime) * np.rint(x * np.float32(1 / prime))


def remainders(vecs: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """Component matrices modulo each prime, in single precision."""
    return [((vecs + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """All inner products of two sets of vectors given by their remainders.

    The score is written in mixed radix: each digit follows from one prime's
    remainder and the digits before it. Exact below a quarter of the primes' product.
    """
    digits: list[np.ndarray] = []
    for a, b, prime in zip(left, right, primes):
        rest = np.zeros((len(a), len(b)), np.float32)
        for k in range(0, a.shape[1], TERMS):
            rest = _nearest_zero(rest + _nearest_zero(a[:, k : k + TERMS] @ b[:, k : k + TERMS].T, prime), prime)
        for digit, earlier in zip(digits, primes):
            rest = _nearest_zero((rest - digit) * np.float32(pow(earlier, -1, prime)), prime)
        digits.append(rest)
    score = digits[-1].astype(np.int64)
    for digit, prime in zip(digits[-2::-1], primes[len(digits) - 2 :: -1]):
        score = score * prime + digit.astype(np.int64)
    return score


def enough_primes(most: float) -> tuple[int, ...]:
    """As many primes as tell all scores from ``-most`` to ``most`` apart."""
    count, reach = 1, PRIMES[0]
    while reach <= 4 * most + 4:
        reach *= PRIMES[count]
        count += 1
    return PRIMES[:count]


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: float) -> DataFrame:
    """``id``, ``label`` and ``vec``, the components times ``scale`` rounded down.

    Rows without an id or a label, and vectors that are null, hold null or non-finite
    components, are empty or have another length than most, are left out; so are vectors
    longer than 2^30, whose scores may not fit in 64 bits. Rows that repeat an id
    count as one, with the smallest label and then vector.
    """
    part = lambda x: F.floor(x.cast("double") * scale)
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("_raw"))
    sound = F.forall("_raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < 2.0**30))
    named = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("_raw") > 0) & sound)
    whole = named.select("id", "label", F.transform("_raw", lambda x: part(x).cast("int")).alias("vec")).where(squared_length() <= LARGEST)
    length = whole.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = whole.where(F.size("vec") == (length["n"] if length else 0))
    return whole.groupBy("id").agg(F.min(F.struct("label", "vec")).alias("_first")).select("id", "_first.label", "_first.vec")


def squared_length() -> Column:
    return F.aggregate("vec", F.lit(0.0), lambda s, x: s + x.cast("double") * x)


def _cells(primes: tuple[int, ...], pick):
    """Compare anchors with the candidates of their cell; rows come sorted by cell, candidates first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, labels, vecs, right = None, [], [], [], None
        for (*cell, asks), rows in runs(batches, 3):
            if cell != now:
                now, ids, labels, vecs, right = cell, [], [], [], None
            own, own_labels, own_vecs = rows.column(3).to_numpy(), rows.column(4).to_numpy(), matrix(rows.column(5)).astype(np.int64)
            if not asks:
                ids.append(own)
                labels.append(own_labels)
                vecs.append(own_vecs)
                continue
            if not ids:
                continue
            if right is None:
                # In the order of ids, the first of equal scores is the one to take.
                order = np.argsort(np.concatenate(ids))
                ids, labels = [np.concatenate(ids)[order]], [np.concatenate(labels)[order]]
                right = remainders(np.concatenate(vecs)[order], primes)
                vecs = []
            for at in range(0, len(own), ANCHORS):
                part = slice(at, at + ANCHORS)
                scores = products(remainders(own_vecs[part], primes), right, primes)
                yield pick(own[part], own_labels[part], rows.column(6).slice(at, ANCHORS), scores, ids[0], labels[0])

    return run


_NONE = np.iinfo(np.int64).min


def _largest(scores: np.ndarray, n: int) -> Iterator[int]:
    """Places of the ``n`` largest scores, the first of equal ones first; scores are used up."""
    for _ in range(n):
        at = int(scores.argmax())
        if scores[at] == _NONE:
            return
        yield at, int(scores[at])
        scores[at] = _NONE


_PICKED = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(_PICKED)], schema=_PICKED)


def _pick_positives(n: int):
    def pick(anchors, labels, _, scores, ids, their_labels):
        found = []
        for anchor, label, row in zip(anchors.tolist(), labels, scores, strict=True):
            row = np.where((their_labels == label) & (ids != anchor), row, _NONE)
            found += [(anchor, None, int(ids[at]), score) for at, score in _largest(row, n)]
        return _batch(found)

    return pick


def _pick_negatives(n: int, low: int, high: int):
    def pick(anchors, labels, positives, scores, ids, their_labels):
        found = []
        for anchor, label, chosen, row in zip(anchors.tolist(), labels, positives.to_pylist(), scores, strict=True):
            other = their_labels != label
            for positive in chosen:
                least, most = -(-low * positive["score"] // 100), high * positive["score"] // 100
                if least <= most:
                    inside = np.where(other & (row >= least) & (row <= most), row, _NONE)
                    found += [(anchor, positive["vec_id"], int(ids[at]), score) for at, score in _largest(inside, n)]
        return _batch(found)

    return pick


_KEPT = "anchor_id long, positive_id long, vec_id long, score long"


def _compare(candidates: DataFrame, anchors: DataFrame, primes: tuple[int, ...], pick) -> DataFrame:
    """Let each anchor meet all candidates with its ``cell``, which are dealt to ``parts``."""
    held = candidates.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("positives", F.lit(None).cast(anchors.schema["positives"].dataType))
    asking = anchors.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    columns = ["id", "label", "vec", "positives"]
    both = held.select("cell", "part", F.lit(False).alias("asks"), *columns).union(asking.select("cell", "part", F.lit(True), *columns))
    return both.repartition("cell", "part").sortWithinPartitions("cell", "part", "asks").mapInArrow(_cells(primes, pick), _KEPT)


def _first(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: float = 256.0,
) -> DataFrame:
    """Mine negatives that score almost as high as an anchor's positives.

    ``anchors`` says by ``id_col`` which rows are anchors. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores; its negatives for a
    positive are the ``negatives`` best rows of other labels whose score lies in
    ``window``, in percent of the positive's. Ties go to the smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows that ``whole_vectors`` leaves out
    take no part.
    """
    named = pin(whole_vectors(rows, id_col, vector_col, label_col, scale))
    size = named.agg(F.max(squared_length()).alias("most"), F.max(F.size("vec")).alias("dims"), F.count(F.lit(1)).alias("n")).first()
    if not size["n"]:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    primes, cell = enough_primes(size["most"]), max(1, CELL // size["dims"])
    # Labels may be of any type; their smallest ids stand for them. Joined by measured size, so that rows of a hot label are split.
    labels = pin(named.groupBy("label").agg(F.min("id").alias("_number"), F.ceil(F.count(F.lit(1)) / cell).alias("parts")))
    items = pin(named.join(labels, "label").select("id", F.col("_number").alias("label"), "vec", "parts"))
    asking = items.withColumn(id_col, F.col("id")).where(anchors).select("id", "label", "vec", "parts")
    none = F.lit(None).cast("array<struct<vec_id:bigint,score:bigint>>")
    alike = _compare(items.withColumn("cell", F.col("label")), asking.withColumns({"cell": F.col("label"), "positives": none}), primes, _pick_positives(positives))
    best = pin(_first(alike, ["anchor_id"], positives).select("anchor_id", "vec_id", "score"))
    chosen = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    all_rows = {"cell": F.lit(0).cast("long"), "parts": F.lit(-(-size["n"] // cell)).cast("long")}
    found = _compare(items.withColumns(all_rows), asking.join(chosen, "id").withColumns(all_rows), primes, _pick_negatives(negatives, *window))
    mined = _first(found, ["anchor_id", "positive_id"], negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    scored = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return mined.join(scored, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
