"""Mixing sources to target weights by min-cost flow.

A document may belong to several sources. Documents are summed by membership
pattern; the flow routes each pattern's words to the sources it belongs to, and
using a pattern again costs more each time, so that repeats come last and are
spread. Whole documents are then selected in a seeded order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlestar.operators.keys import rank_within
from settlestar.plans.storage import pin, scratch_root, write_table

REPEATS = 3
"""No document is used more often than this."""
WEIGHTS = (5, 2, 1)
SLICES = 4096
"""The seeded order is cut into so many slices, and each pattern's words are summed in each."""


def word_count(text: Column) -> Column:
    """Runs of characters other than the six ASCII white-space ones; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, most: float = REPEATS) -> list[float]:
    """Split the sum of ``sizes`` by weights, used in turn, none above ``most`` times its
    own size. What a full source can't take goes to the others by their weights."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, left, rest = [0.0] * len(sizes), float(sum(sizes)), [i for i, s in enumerate(sizes) if s > 0]
    while rest:
        each = left / sum(weight[i] for i in rest)
        full = [i for i in rest if weight[i] * each >= most * sizes[i]]
        for i in full or rest:
            targets[i] = most * sizes[i] if full else weight[i] * each
        left -= sum(targets[i] for i in full)
        rest = [i for i in rest if i not in full] if full else []
    return targets


def route(capacity: list[int], members: list[list[int]], quotas: list[int], most: int = REPEATS) -> list[list[int]]:
    """Words that each pattern gives to each of its sources, at the lowest cost.

    ``capacity`` is the size of each pattern and ``members`` its sources. The first
    use of a pattern's words costs nothing, the second 1, the third 2. Each step
    sends words along a shortest path from a pattern with words left at the lowest
    open cost to a source below its quota; it may take words back from another source.
    """
    flow, used, need = [[0] * len(m) for m in members], [0] * len(capacity), list(quotas)
    holders: dict[int, list[tuple[int, int]]] = {}
    for p, m in enumerate(members):
        for k, s in enumerate(m):
            holders.setdefault(s, []).append((p, k))

    def path(level: int) -> list[tuple[int, int, int]] | None:
        came: dict[tuple[str, int], tuple | None] = {("pattern", p): None for p, c in enumerate(capacity) if used[p] < level * c}
        queue = deque(came)
        while queue:
            node = queue.popleft()
            kind, n = node
            if kind == "source" and need[n] > 0:
                steps = []
                while came[node]:
                    node, step = came[node]
                    steps.append(step)
                return steps[::-1]
            if kind == "pattern":
                onward = [(("source", s), (n, k, 1)) for k, s in enumerate(members[n])]
            else:
                onward = [(("pattern", p), (p, k, -1)) for p, k in holders[n] if flow[p][k] > 0]
            for then, step in onward:
                if then not in came:
                    came[then] = (node, step)
                    queue.append(then)
        return None

    for level in range(1, most + 1):
        while steps := path(level):
            start, end = steps[0][0], members[steps[-1][0]][steps[-1][1]]
            sent = min(need[end], level * capacity[start] - used[start], *(flow[p][k] for p, k, way in steps if way < 0))
            for p, k, way in steps:
                flow[p][k] += way * sent
            used[start] += sent
            need[end] -= sent
    return flow


@dataclass
class Mix:
    """How often each document is used.

    ``sources`` has each source's name, size and target. ``cuts`` has one row per
    pattern, with the slices it takes whole; ``extra`` has the documents used once
    more than their slice, each once.
    """

    sources: DataFrame
    cuts: DataFrame
    extra: DataFrame
    id_col: str
    members: Column
    seed: int

    def times(self, docs: DataFrame, column: str = "times") -> DataFrame:
        """Add ``column``, 0 to 3, to documents like those the mix was planned for; an earlier column of that name is replaced."""
        keyed = docs.drop(column).select(
            F.struct("*").alias("_doc"), F.to_json(self.members).alias("_mix"), _order(self.id_col, self.seed).alias("_order"), F.col(self.id_col).cast("string").alias("_id")
        )
        keyed = keyed.join(F.broadcast(self.cuts.select("_mix", "_base", "_whole")), "_mix", "left")
        keyed = keyed.join(self.extra.select("_mix", "_id", F.lit(1).alias("_more")), ["_mix", "_id"], "left")
        return keyed.select("_doc.*", (F.col("_base") + _taken() + F.coalesce("_more", F.lit(0))).alias(column))


def _order(id_col: str, seed: int) -> Column:
    """A seeded random number; its rest modulo ``SLICES`` is the document's slice."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col).cast("string")), F.lit(SLICES << 32))


def _taken() -> Column:
    """1 for documents in a slice that is taken whole, else 0."""
    return F.get("_whole", (F.col("_order") % SLICES).cast("int")).cast("int")


def _fit_slices(slices: pd.DataFrame) -> pd.DataFrame:
    """Take one pattern's slices in order, passing over those that don't fit in what is missing."""
    rest = left = int(slices["_rest"].iloc[0])
    whole = [False] * SLICES
    for n, words in slices.sort_values("_slice")[["_slice", "_words"]].itertuples(index=False):
        if rest and words <= left:
            whole[n] = True
            left -= words
    return pd.DataFrame({"_mix": slices["_mix"].iloc[:1], "_base": slices["_base"].iloc[:1], "_whole": [whole], "_missing": [left]})


def _fit_rest(spare: pd.DataFrame) -> pd.DataFrame:
    """How many spare documents of each size fit in what one pattern misses, largest first."""
    spare = spare.sort_values(["_size", "_used"], ascending=[False, True], ignore_index=True)
    left, quotas = int(spare["_missing"].iloc[0]), []
    for size, n in spare[["_size", "_n"]].itertuples(index=False):
        quotas.append(min(n, left // size))
        left -= quotas[-1] * size
    return spare.assign(_quota=quotas).loc[lambda x: x["_quota"] > 0, ["_mix", "_size", "_used", "_quota"]]


def plan_mix(
    docs: DataFrame,
    size_col: str,
    members: Column,
    id_col: str = "doc_id",
    targets: Callable[[list[int]], list[float]] = weighted_targets,
    seed: int = 17,
) -> Mix:
    """Plan a mix of ``docs`` by their size in words and the sources each belongs to.

    ``members`` is an array of source names; a null name is a source of its own.
    ``targets`` gets the sources' sizes by code point, null last. What a
    pattern's words miss is less than any of its documents has that could be used
    once more. Rows that repeat an id in one pattern are used alike, as one document;
    those without an id are used only as their slice is.
    """
    spark = docs.sparkSession
    rows = docs.select(
        members.alias("_members"), F.to_json(members).alias("_mix"), F.col(id_col).cast("string").alias("_id"),
        F.col(size_col).alias("_size"), _order(id_col, seed).alias("_order"),
    )
    rows = pin(rows.groupBy("_mix", "_id", "_order").agg(F.coalesce(F.sum("_size"), F.lit(0)).alias("_size"), F.first("_members").alias("_members")))
    slices = pin(rows.groupBy("_mix", (F.col("_order") % SLICES).alias("_slice")).agg(F.sum("_size").alias("_words"), F.first("_members").alias("_members")))
    # One row for each way in which sources overlap.
    patterns = slices.groupBy("_mix").agg(F.sum("_words").alias("_words"), F.first("_members").alias("_members")).orderBy("_mix").collect()
    names = sorted({s for r in patterns for s in r["_members"]}, key=lambda s: (s is None, s or ""))
    place = {s: n for n, s in enumerate(names)}
    belongs = [sorted({place[s] for s in r["_members"]}) for r in patterns]
    sizes = [0] * len(names)
    for r, own in zip(patterns, belongs, strict=True):
        for s in own:
            sizes[s] += r["_words"]
    wanted = targets(sizes)
    flow = route([r["_words"] for r in patterns], belongs, [round(t) for t in wanted])
    takes = [(r["_mix"], *divmod(sum(f), max(1, r["_words"]))) for r, f in zip(patterns, flow, strict=True)]
    plan = spark.createDataFrame(takes, "_mix string, _base long, _rest long")
    cuts = pin(slices.join(F.broadcast(plan), "_mix").select("_mix", "_slice", "_words", "_base", "_rest").groupBy("_mix").applyInPandas(
        _fit_slices, "_mix string, _base long, _whole array<boolean>, _missing long"
    ))
    # Documents not used yet come first, but any that may be repeated will do.
    spare = (
        rows.where("_size > 0 AND _id IS NOT NULL").join(F.broadcast(cuts), "_mix").withColumn("_used", _taken())
        .where((F.col("_base") + F.col("_used") < REPEATS) & (F.col("_size") <= F.col("_missing")))
    )
    kind = ["_mix", "_size", "_used"]
    sizes_left = spare.groupBy(*kind).agg(F.count(F.lit(1)).alias("_n"), F.first("_missing").alias("_missing"))
    quotas = pin(sizes_left.groupBy("_mix").applyInPandas(_fit_rest, "_mix string, _size long, _used int, _quota long"))
    fitting = spare.join(F.broadcast(quotas), kind).select(*kind, "_id", "_quota", F.struct("_order", "_id").alias("_place"))
    # Stored as a table, so that its size decides how it is joined.
    stored = f"{scratch_root(spark, 'mix')}/extra"
    write_table(rank_within(fitting, kind, "_place", "_n", descending=False).where("_n <= _quota").select("_mix", "_id"), stored)
    extra = spark.read.parquet(stored)
    sources = spark.createDataFrame([(s, z, float(t)) for s, z, t in zip(names, sizes, wanted, strict=True)], "source string, size long, target double")
    return Mix(sources, cuts, extra, id_col, members, seed)
