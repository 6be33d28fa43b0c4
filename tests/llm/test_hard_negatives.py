"""Scores and mined rows against plain integer arithmetic, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlestar.llm import hard_negatives as hard


@pytest.mark.parametrize("dims, largest", [(3, 5), (64, 300), (1500, 40_000), (7, 2**28)])
def test_scores_are_exact(dims, largest):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-largest, largest + 1, (9, dims)) for _ in range(2))
    a[0], b[0], b[1] = largest, largest, -largest
    most = max(float((x.astype(float) ** 2).sum(axis=1).max()) for x in (a, b))
    primes = hard.enough_primes(most)
    got = hard.products(hard.remainders(a, primes), hard.remainders(b, primes), primes)
    assert got.tolist() == [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]


def mined(rows, step, positives=5, negatives=3, low=50, high=95):
    """What should be found among sound rows of one length."""
    whole = {i: (label, [math.floor(256.0 * x) for x in vec]) for i, vec, label in rows}
    found = []
    for anchor in (i for i in whole if i % step == 0):
        label, own = whole[anchor]
        scored = sorted((-sum(x * y for x, y in zip(own, vec)), i, them) for i, (them, vec) in whole.items() if i != anchor)
        for positive, p in [(-s, i) for s, i, them in scored if them == label][:positives]:
            inside = [(i, -s) for s, i, them in scored if them != label and low * positive <= -100 * s <= high * positive]
            found += [(anchor, p, rank, i, positive, s) for rank, (i, s) in enumerate(inside[:negatives], 1)]
    return sorted(found)


def test_mines_what_brute_force_finds(spark, monkeypatch):
    monkeypatch.setattr(hard, "CELL", 200)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(4)], rng.choice([0, 0, 0, 1, 2])) for i in range(400)]
    odd = [(1000, None, 1), (1050, [1.0, None, 0.0, 0.0], 1), (1100, [float("nan"), 0.0, 0.0, 0.0], 0), (1150, [1.0] * 4, None), (1200, [1.0], 0), (None, [1.0] * 4, 1), (1250, [], 1)]
    table = spark.createDataFrame(rows + rows[:20] + odd, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("kept")).repartition(5)
    got = sorted(tuple(r) for r in hard.hard_negatives(table, F.col("vec_id") % 50 == 0).collect())
    assert got and got == mined(rows, 50)


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 0), (2, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hard.hard_negatives(table, F.col("vec_id") % 50 == 0).collect() == []
    assert hard.hard_negatives(table.where("false"), F.col("vec_id") % 50 == 0).collect() == []
