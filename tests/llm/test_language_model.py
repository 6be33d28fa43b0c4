"""Counts, exact likelihoods and held-out gain, on texts made up for the tests."""

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlestar.llm import language_model as lm

SOUNDS = {"a": ["bana", "kodo", "mirel", "tunaso"], "b": ["schrum", "pflick", "zwelt", "grast"]}


def prose(seed, n):
    """Texts in one of two made-up languages, with rare words."""
    rng = random.Random(seed)
    words = SOUNDS["ab"[seed % 2]]
    return " ".join(rng.choice(words) + (rng.choice(words) if rng.random() < 0.5 else "") + ("" if rng.random() < 0.9 else str(rng.randrange(99))) for _ in range(n))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) + [" "]


def test_counts_and_base_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "PIECE", 50)
    monkeypatch.setattr(lm, "TOGETHER", 200)
    rows = [(i, prose(i, 1 + i * 7 % 90)) for i in range(200)]
    rows += [(200, None), (201, ""), (202, " \t\r\n "), (203, "ÄÖ AB ab Ab"), (None, "no id"), (5, "id used twice"), (204, "x" * 400 + " y")]
    held = {i for i, _ in rows if i is not None and i % 5 == 2}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("kept")).repartition(3)
    got = lm.score_texts(docs, F.col("doc_id") % 5 == 2).collect()
    trained = [w for i, t in rows if i not in held for w in words(t)]
    counts = {w: trained.count(w) for w in set(trained)}
    mass = len(trained) + len(counts) + 1

    def row(i, text):
        own = words(text)
        return i, i in held, len(own), sum(w in counts for w in own), len(trained), round(sum(math.log10((counts.get(w, 0) + 1) / mass) for w in own), 6)

    assert sorted(((*r[:5], round(r["base_score"], 6)) for r in got), key=str) == sorted((row(i, t) for i, t in rows), key=str)
    known = [r for r in got if r["held_out"] and r["n_tokens"] > 10]
    assert sum(r["score"] for r in known) > 0.98 * sum(r["base_score"] for r in known)


def test_likelihood_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(2)
    share = rng.dirichlet(np.ones(5))
    shown = rng.dirichlet(np.ones(5), 3)
    model = lm.Model(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), (shown / share).T, share)
    texts = [rng.integers(0, 5, n) for n in (4, 1, 6, 6, 2)]
    tokens, steps, owner = lm._side_by_side(texts)
    got = np.bincount(owner, np.log(lm.forward(model, tokens, steps)))
    for text, gain in zip(texts, got):
        total = sum(
            model.start[path[0]] * math.prod(model.moves[a, b] for a, b in zip(path, path[1:])) * math.prod(shown[s, c] for s, c in zip(path, text))
            for path in itertools.product(range(3), repeat=len(text))
        )
        assert gain == pytest.approx(math.log(total) - np.log(share[text]).sum())


def test_expected_counts_equal_those_over_all_paths():
    rng = np.random.default_rng(3)
    share, shown = rng.dirichlet(np.ones(4)), rng.dirichlet(np.ones(4), 2)
    model = lm.Model(rng.dirichlet(np.ones(2)), rng.dirichlet(np.ones(2), 2), (shown / share).T, share)
    texts = [rng.integers(0, 4, n) for n in (5, 3, 1)]
    tokens, steps, _ = lm._side_by_side(texts)
    start, moves, seen = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for text in texts:
        paths = list(itertools.product(range(2), repeat=len(text)))
        p = np.array([model.start[s[0]] * math.prod(model.moves[a, b] for a, b in zip(s, s[1:])) * math.prod(shown[x, c] for x, c in zip(s, text)) for s in paths])
        for s, weight in zip(paths, p / p.sum()):
            start[s[0]] += weight
            np.add.at(moves, (s[:-1], s[1:]), weight)
            np.add.at(seen, (text, s), weight)
    for want, got in zip((start, moves, seen), lm.expected(model, tokens, steps)):
        np.testing.assert_allclose(got, want)


def test_learns_what_counts_alone_do_not_show(spark):
    rows = [(i, prose(i, 120)) for i in range(400)]
    scored = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 == 0).where("held_out")
    gain, tokens = scored.agg(F.sum(F.col("score") - F.col("base_score")), F.sum("n_tokens")).first()
    # Telling the two languages apart is worth a factor of two on nearly every word.
    assert gain / tokens > 0.2


def test_nothing_to_train_on(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: (*tuple(r)[1:6], round(10 ** r["score"], 9)) for r in lm.score_texts(docs, F.lit(True)).collect()}
    # Each token is the end or some unknown word.
    assert got == {1: (True, 3, 0, 0, 0.0, 1 / 8), 2: (True, 1, 0, 0, 0.0, 1 / 2)}
    assert lm.score_texts(docs.where("false"), F.lit(True)).collect() == []
