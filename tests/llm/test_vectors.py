"""Nearest vectors and near-duplicate vectors against brute force, odd rows included."""

import math

import numpy as np

from pyspark.sql import functions as F

from settlestar.llm.embedding_groups import embedding_groups
from settlestar.llm.nearest import _best, nearest

SCHEMA = "vec_id long, embedding array<float>, id string, vec int"
ODD = [(900, None), (901, [0.0] * 8), (902, [math.nan] + [1.0] * 7), (903, [math.inf] + [1.0] * 7), (904, [None] + [1.0] * 7), (905, [])]


def table(spark, vecs, odd=True):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vecs)] + (ODD if odd else [])
    # The last two columns have names that the operators use themselves.
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)


def made_up(n=300):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(n, 8)).astype(np.float32)
    vecs[10:20] = vecs[0]
    vecs[20:40] = vecs[1] + rng.normal(size=(20, 8)).astype(np.float32) * 0.05
    return vecs


def test_nearest_equal_brute_force_on_few_rows(spark):
    vecs = made_up()
    got = nearest(table(spark, vecs), F.col("vec_id") % 20 == 0, k=5).collect()
    scores = vecs.astype(float) @ vecs.astype(float).T
    for q in range(0, len(vecs), 20):
        best = sorted((i for i in range(len(vecs)) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [i for _, i, _ in mine] == best
        assert np.allclose([s for *_, s in mine], scores[q, best])
    assert {r["query_id"] for r in got} == set(range(0, len(vecs), 20))


def test_windows_find_nearly_all_neighbours_of_many_rows(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(150, 16))
    vecs = (centres[rng.integers(0, 150, 12_000)] + rng.normal(size=(12_000, 16)) * 0.2).astype(np.float32)
    got = nearest(table(spark, vecs, odd=False), F.col("vec_id") % 100 == 0, k=10).collect()
    scores = vecs[::100].astype(float) @ vecs.astype(float).T
    scores[np.arange(120), np.arange(0, 12_000, 100)] = -np.inf
    true = {(q * 100, int(i)) for q in range(120) for i in np.argsort(-scores[q])[:10]}
    assert len(true & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(true)


def test_no_queries_or_no_rows(spark):
    assert nearest(table(spark, made_up()[:5]), F.lit(False)).count() == 0
    assert nearest(table(spark, []), F.lit(True)).count() == 0
    assert embedding_groups(table(spark, [], odd=False)).count() == 0


def test_groups_equal_brute_force(spark):
    vecs = made_up()
    unit = vecs.astype(float) / np.linalg.norm(vecs.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = list(range(len(vecs)))
    while (then := [min(group[j] for j in np.flatnonzero(linked[i])) for i in range(len(vecs))]) != group:
        group = then
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_groups(table(spark, vecs)).collect()}
    for i in range(len(vecs)):
        assert got[i] == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all(got[i] == (0, i, True) for i, _ in ODD)


def test_cells_lose_no_link(spark, monkeypatch):
    from settlestar.llm import embedding_groups as module

    whole = {tuple(r) for r in embedding_groups(table(spark, made_up())).collect()}
    monkeypatch.setattr(module, "CELL", 16)
    assert {tuple(r) for r in embedding_groups(table(spark, made_up())).collect()} == whole


def test_equal_vectors_score_alike_in_blocks_of_any_size():
    rng = np.random.default_rng(0)
    vecs, query = rng.normal(size=(999, 64)), rng.normal(size=(3, 64))
    vecs[500:] = vecs[7]
    ids = np.arange(999)[::-1]
    whole = [scores[found == 999 - 1 - 7] for found, scores in _best(query, vecs, ids, 999)]
    for n in (1, 2, 5, 100):
        for one, (_, scores) in zip(whole, _best(query, vecs[7 : 7 + n], ids[7 : 7 + n], n)):
            assert one[0] in scores
    best = [found for found, _ in _best(vecs[7:8], vecs, ids, 20)][0]
    assert best.tolist() == list(range(20))
