"""Texts made up for the tests, some with marks and other odd content, against a plain rearrangement."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from settlestar.llm import fill_middle as fim

TEXTS = [
    None, "", "\n", "\n\n", "one line", "one line\n", "a\nb\nc", "é\nüñ\n漢字\n\n", "x <P> y\nz", "half a mark <\nS> here\n<M", "\r\nmixed\x00\n",
    "a\n" * 3000, "no break at all " * 40_000,
]


def rearranged(doc, text, rate=100, spm=50, seed=7, marks=fim.MARKS):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in marks) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    p, s, m = marks
    if h[3] % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), s + suffix + p + prefix + m + middle
    return len(lines), "psm", len(prefix), len(middle), p + prefix + s + suffix + m + middle


@pytest.mark.parametrize("options", [{}, {"rate": 60, "seed": 3}, {"marks": ("<|pre|>", "<|suf|>", "<|mid|>")}])
def test_cuts_and_restores_like_a_plain_rearrangement(spark, options):
    rows = [(i, TEXTS[i % len(TEXTS)], "kept") for i in range(3 * len(TEXTS))] + [(None, "no id\nhere\n", "kept"), (1, "same id\nas another", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    rate, marks = options.get("rate", 100), options.get("marks", fim.MARKS)
    made = fim.restore(fim.fill_middle(docs, **options), marks=marks).collect()
    got = sorted(((r["doc_id"], *(r[c] for c in ("units", "form", "prefix_chars", "middle_chars", "output")), r["restored"]) for r in made), key=str)
    want = sorted(((i, *rearranged(i, t, rate, seed=options.get("seed", 7), marks=marks), t or "") for i, t, _ in rows), key=str)
    assert got == want
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}


def test_long_and_short_texts_in_runs(spark, monkeypatch):
    rows = [(i, "".join(f"{i} line {k}\n" for k in range(i % 50))) for i in range(300)]
    batch = fim._rearranged(fim._checked(fim.MARKS), 100, 50)
    monkeypatch.setattr(fim, "TOGETHER", 700)
    monkeypatch.setattr(fim, "STEP", 64)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    digest = F.sha2(F.concat(F.lit("7:"), F.col("doc_id").cast("string")), 256)
    drawn = docs.select("doc_id", "text", *(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4))).toArrow()
    got = [tuple(r.values()) for b in batch(drawn.to_batches()) for r in b.to_pylist()]
    assert got == [(i, *rearranged(i, t)) for i, t in rows]


def test_marks_that_could_arise_by_chance_are_refused():
    for marks in [("<P>", "<P>", "<M>"), ("aba", "b", "c"), ("", "b", "c")]:
        with pytest.raises(ValueError):
            fim._checked(marks)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.restore(fim.fill_middle(docs)).collect() == []
