"""Formatting reply trees as conversations for training.

A tree's root-to-leaf paths are its possible conversations. They are ranked by
the messages' scores, and each chosen one becomes a text in which marks separate
the turns. Strings inside messages that look like marks are escaped reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlestar.plans.storage import pin

_MARK = r"(?=\||>|/?s>|/?INST\])"
"""What follows ``<``, ``[`` or ``|`` in control strings of common chat templates."""
_TURN = r"(?s)<\|(.*?)\|>\n(.*?)</s>\n"


def escape(text: Column) -> Column:
    """Put a backslash into everything that looks like a control string."""
    return F.regexp_replace(text, r"([<\[|])(\\*)" + _MARK, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[|])\\(\\*)" + _MARK, "$1$2")


def reply_paths(messages: DataFrame) -> DataFrame:
    """List the messages on the way from each leaf up to its root.

    ``messages`` has ``tree``, ``node`` and ``parent``, each node once. Returns
    ``tree``, ``leaf``, ``node`` and ``back``, the number of replies between the two.
    Self-joins double the distance covered each time, so a chain of n replies takes
    log2(n) of them. A node whose parent is missing is a root; replies in a circle
    have no root and are in no path.
    """
    known = messages.select("tree", F.col("node").alias("parent"))
    jump = pin(messages.select("tree", "node", "parent").join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up")))
    answered = jump.select("tree", F.col("up").alias("node")).distinct()
    paths = messages.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("back"))
    paths, step = pin(paths), 1
    # No way to a root is longer than its tree has messages.
    most = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while step <= most and not jump.isEmpty():
        higher = paths.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("back") + step).alias("back"))
        paths = pin(paths.union(higher))
        then = jump.select("tree", F.col("node").alias("up"), F.col("up").alias("_up"))
        jump = pin(jump.join(then, ["tree", "up"]).select("tree", "node", F.col("_up").alias("up")))
        step *= 2
    return paths if step <= most else paths.join(jump.select("tree", F.col("node").alias("leaf")).distinct(), ["tree", "leaf"], "left_anti")


def format_trees(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Format the ``keep`` best paths of each tree.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``.
    Paths rank by their mean score, null ones as 0, then by leaf. Null roles and
    texts are empty. Returns ``tree``, ``rank``, ``formatted`` and ``loss``, the spans
    of the assistant's texts in it (``start`` and ``end`` in code points).
    """
    paths = reply_paths(messages)
    # Leaves are ranked before any text is moved.
    scored = paths.join(messages.select("tree", "node", "score"), ["tree", "node"])
    means = scored.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("_mean"))
    best = means.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("_mean"), "leaf"))).where(F.col("rank") <= keep)
    head = F.concat(F.lit("<|"), escape(F.coalesce("role", F.lit(""))), F.lit("|>\n"))
    turns = messages.select("tree", "node", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("said"), (F.col("role") == "assistant").alias("learnt"))
    chosen = paths.join(best.select("tree", "leaf", "rank"), ["tree", "leaf"]).join(turns, ["tree", "node"])
    listed = chosen.groupBy("tree", "rank").agg(F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "head", "said", "learnt"))).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["said"], F.lit("</s>\n"))), "")
    ends = F.aggregate(
        F.transform("turns", lambda t: F.struct(F.length(t["head"]).cast("long").alias("head"), F.length(t["said"]).cast("long").alias("said"), F.coalesce(t["learnt"], F.lit(False)).alias("learnt"))),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + t["head"] + t["said"] + 5).alias("at"),
            F.when(t["learnt"], F.concat(done["spans"], F.array(F.struct((done["at"] + t["head"]).alias("start"), (done["at"] + t["head"] + t["said"]).alias("end"))))).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return listed.select("tree", "rank", formatted.alias("formatted"), ends.alias("loss"))


def parse_turns(formatted: Column) -> Column:
    """Read roles and texts back from a formatted conversation."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    part = lambda s: F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    return F.array_join(F.transform(loss, lambda s: unescape(part(s))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """View conversations without branches as trees: each turn replies to the one before.

    Rows with equal or null turns are ordered by role and text; null turns come first.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text", F.lit(0.0).alias("score"))
    return pin(rows.withColumn("parent", F.col("node") - 1))
