"""Scoring texts with a hidden Markov language model trained on the corpus.

A word's probability in a state is its share of all tokens, times how much likelier
its class is in that state than overall. Frequent words are classes of their own,
others share one by their first and last letters. So the words' counts, which grow
with the corpus, stay in Spark tables, and only the states' view of a bounded number
of classes goes to the tasks. Baum-Welch trains it: every round, tasks add up the
expected counts of their texts, and the sums give the next model.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlestar.plans.storage import scratch_root, write_table

STATES = 8
ROUNDS = 5
SHARED = 1 << 12
"""Classes for words that have none of their own, at most; small corpora get one for eight different words."""
FREQUENT = 1 << 15
"""A word with at least one in so many tokens is a class of its own; there can't be more such words."""
PRIOR = 3000
"""Each state begins with the corpus's own distribution, counted as so many tokens."""
SEGMENT = 256
"""Training reads texts in segments of so many tokens; scoring reads them whole."""
TOGETHER = 1 << 19
"""Tokens of texts that are worked through side by side."""
PIECE = 1 << 20
"""Bytes of a text that are split into words at a time."""
END = b" "
"""The token that closes each text; no word can hold a space."""

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text with A-Z in lower case, some at a time; white space is ASCII's alone."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        yield text[at:end].lower().split()
        at = end


def letters(word: bytes) -> int:
    """A number for a word's first and last letters; its rest modulo the number of shared classes is the word's class."""
    return zlib.crc32(word[:2] + word[-2:])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, and the number of its letters."""
    counts: Counter = Counter()

    def out():
        words = list(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array([letters(w) for w in words], pa.int64()), pa.array(list(counts.values()), pa.int64())], ["word", "letters", "n"]
        )

    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            for words in word_pieces(text.as_py()):
                counts.update(words)
                if len(counts) > 500_000:
                    yield out()
                    counts.clear()
            counts[END] += 1
    yield out()


_CODED = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("held_out", pa.bool_()), ("classes", pa.list_(pa.int32())), ("rare", pa.list_(pa.binary()))])


def _lists(values: list, kind: pa.DataType) -> pa.Array:
    """An array of lists; a missing one is null."""
    ends = np.cumsum([0, *(0 if v is None else len(v) for v in values)])
    flat = np.concatenate([np.zeros(0, np.int32), *(v for v in values if v is not None)]) if kind == pa.int32() else [w for v in values for w in v]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind), mask=pa.array([v is None for v in values], pa.bool_()))


def _coded(known: dict[bytes, int], shared: int):
    """Write texts as classes, beside the words that have no class of their own.

    A long text gives several rows; the last one has the classes of all its tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            own = (pa.array([r[0][k] for r in rows], _CODED[k].type) for k in range(3))
            return pa.RecordBatch.from_arrays([*own, _lists([r[1] for r in rows], pa.int32()), _lists([r[2] for r in rows], pa.binary())], schema=_CODED)

        rows, size = [], 0
        for batch in batches:
            for *row, text in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3).cast(pa.binary()), strict=True):
                parts, rare = [], []
                for words in word_pieces(text.as_py()):
                    if parts:
                        rows.append((row, None, rare))
                    codes = np.fromiter((known.get(w, -1) for w in words), np.int32, len(words))
                    others = np.flatnonzero(codes < 0)
                    rare = [words[k] for k in others]
                    codes[others] = [letters(w) % shared for w in rare]
                    parts.append(codes)
                    size += len(codes)
                    if size > TOGETHER and len(parts) > 1:
                        yield out()
                        rows, size = [], 0
                rows.append((row, np.concatenate([*parts, [known[END]]]).astype(np.int32), rare))
                if size > TOGETHER:
                    yield out()
                    rows, size = [], 0
        yield out()

    return run


@dataclass
class Model:
    """``start`` and ``moves`` are the states' probabilities; ``lift`` says for each
    class how much likelier it is in a state than overall, and ``share`` is the latter."""

    start: np.ndarray
    moves: np.ndarray
    lift: np.ndarray
    share: np.ndarray


def first_model(share: np.ndarray, states: int, seed: int = 0) -> Model:
    """States that are slightly and randomly different, and mostly stay as they are."""
    lift = np.exp(0.3 * np.random.default_rng(seed).normal(size=(len(share), states)))
    moves = np.full((states, states), 0.01 / max(1, states - 1))
    np.fill_diagonal(moves, 0.99 if states > 1 else 1.0)
    return Model(np.full(states, 1 / states), moves, lift / (share @ lift), share)


def _side_by_side(texts: list[np.ndarray]) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """All first tokens, then all second ones, and so on, the longest text first.

    Returns the tokens in that order, the slice of each step, and each token's text."""
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    ends = np.cumsum(active)
    place = np.arange(ends[-1]) - np.repeat(ends - active, active)
    tokens = np.concatenate(texts)[starts[place] + np.repeat(np.arange(len(active)), active)]
    return tokens, [slice(b - n, b) for n, b in zip(active.tolist(), ends.tolist())], order[place]


def forward(model: Model, tokens: np.ndarray, steps: list[slice], kept: np.ndarray | None = None) -> np.ndarray:
    """The factor by which each token is likelier, given those before it, than overall.

    States are scaled to add up to 1 after every token, so no text is too long.
    ``kept`` receives the states after each token."""
    factors, state = np.empty(len(tokens)), None
    for at in steps:
        seen = model.lift[tokens[at]]
        state = seen * (model.start if state is None else state[: len(seen)] @ model.moves)
        factors[at] = state.sum(axis=1)
        state /= factors[at][:, None]
        if kept is not None:
            kept[at] = state
    return factors


def expected(model: Model, tokens: np.ndarray, steps: list[slice]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often texts are expected to start in a state, go from one to another, and show a class in one."""
    states = len(model.start)
    held = np.empty((len(tokens), states))
    factors = forward(model, tokens, steps, held)
    moves, after = np.zeros((states, states)), np.zeros((0, states))
    for at in reversed(steps):
        ahead = np.ones((at.stop - at.start, states))
        ahead[: len(after)] = after @ model.moves.T
        moves += held[at][: len(after)].T @ after
        after = model.lift[tokens[at]] * ahead / factors[at][:, None]
        held[at] *= ahead
    shown = np.column_stack([np.bincount(tokens, held[:, k], len(model.share)) for k in range(states)])
    return held[steps[0]].sum(axis=0), moves * model.moves, shown


def _grouped(texts: Iterator[tuple], most: int = TOGETHER) -> Iterator[list[tuple]]:
    """Gather tuples ending in an array until the arrays hold ``most`` tokens."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def _summed(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segments():
            for batch in batches:
                for text in batch.column(0):
                    tokens = text.values.to_numpy()
                    yield from ((tokens[a : a + SEGMENT],) for a in range(0, len(tokens), SEGMENT))

        sums = [np.zeros((1, len(model.start))), np.zeros_like(model.moves), np.zeros_like(model.lift)]
        for group in _grouped(segments()):
            tokens, steps, _ = _side_by_side([t for (t,) in group])
            for total, part in zip(sums, expected(model, tokens, steps), strict=True):
                total += part
        for kind, total in enumerate(sums):
            place = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(place), kind)), pa.array(place), *(pa.array(total[place, k]) for k in range(total.shape[1]))],
                ["kind", "place", *(f"state_{k}" for k in range(total.shape[1]))],
            )

    return run


def next_model(model: Model, texts: DataFrame) -> Model:
    """One round of Baum-Welch over a column of texts written as classes."""
    names = [f"state_{k}" for k in range(len(model.start))]
    sums = texts.mapInArrow(_summed(model), "kind long, place long, " + ", ".join(f"{n} double" for n in names))
    # At most one row for each class and state.
    rows = sums.groupBy("kind", "place").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    kind, place, found = rows["kind"].to_numpy(), rows["place"].to_numpy(), np.column_stack([rows[n].to_numpy() for n in names])
    start, moves, shown = np.ones((1, len(names))), np.ones_like(model.moves), np.zeros_like(model.lift)
    for k, total in enumerate((start, moves, shown)):
        total[place[kind == k]] += found[kind == k]
    lift = (shown / model.share[:, None] + PRIOR / model.share.sum()) / (shown.sum(axis=0) + PRIOR)
    return Model(start[0] / start.sum(), moves / moves.sum(axis=1, keepdims=True), lift, model.share)


def _scored(model: Model, logs: np.ndarray):
    """Tokens of each text, those that are known frequent words, the sum of the latter's logarithms, and the model's gain."""
    schema = pa.schema([("row", pa.int64()), ("tokens", pa.int64()), ("frequent", pa.int64()), ("log_counts", pa.float64()), ("gain", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((row, text.values.to_numpy()) for batch in batches for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True))
        for group in _grouped(texts):
            tokens, steps, owner = _side_by_side([t for _, t in group])
            known = logs[tokens]
            sums = [np.bincount(owner, w, len(group)) for w in (None, known > 0, known, np.log10(forward(model, tokens, steps)))]
            yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in group], pa.int64()), *(pa.array(s).cast(f.type) for s, f in zip(sums, list(schema)[1:]))], schema=schema)

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Score every text by a model of those that are not held out.

    A text is its words, then one end. Returns ``id_col``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that training texts have), ``train_tokens`` (all of theirs),
    ``base_score`` (the text's log10 probability by word counts alone, one added to
    each and to one for unknown words) and ``score`` (that by the model). A null text
    is an empty one; a null ``held_out`` is false. Rows are scored one by one, also
    those that repeat an id or have none.
    """
    spark, root = docs.sparkSession, scratch_root(docs.sparkSession, "language-model")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        write_table(rows, f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text)
    counted = rows.where("NOT held_out").select("text").mapInArrow(_counted, "word binary, letters long, n long")
    counts = stored(counted.groupBy("word", "letters").agg(F.sum("n").alias("n")), "counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    tokens, mass, shared = total["tokens"], total["tokens"] + total["words"] + 1, min(SHARED, max(1, total["words"] // 8))
    own = (F.col("n") * FREQUENT >= tokens) | (F.col("word") == END)
    frequent = {bytes(r["word"]): r["n"] for r in counts.where(own).orderBy("word").collect()} or {END: 0}
    # Each shared class may also show one unknown word.
    share = np.array([1.0] * shared + [n + 1.0 for n in frequent.values()])
    for place, n in counts.where(~own).groupBy(F.col("letters") % shared).agg(F.sum(F.col("n") + 1)).collect():
        share[place] += n
    known = {word: shared + k for k, word in enumerate(frequent)}
    coded = stored(rows.mapInArrow(_coded(known, shared), "row long, id long, held_out boolean, classes array<int>, rare array<binary>"), "coded")
    whole = coded.where("classes IS NOT NULL")
    trained = whole.where("NOT held_out").select("classes")
    model = reduce(lambda now, _: next_model(now, trained), range(rounds), first_model(share / mass, states))
    logs = np.log10(np.array([1.0] * shared + [n + 1.0 for n in frequent.values()]))
    scored = whole.select("row", "classes").mapInArrow(_scored(model, logs), "row long, tokens long, frequent long, log_counts double, gain double")
    rare = coded.select("row", F.explode("rare").alias("word")).join(counts.where(~own).select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("_rare"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    found = whole.select("row", "id", "held_out").join(scored, "row").join(rare, "row", "left")
    base = F.col("log_counts") + F.coalesce("_logs", F.lit(0.0)) - F.col("tokens") * F.log10(F.lit(float(mass)))
    return found.select(
        F.col("id").alias(id_col), "held_out", F.col("tokens").alias("n_tokens"), (F.col("frequent") + F.coalesce("_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"),
    )
