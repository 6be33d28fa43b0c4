"""Near-duplicate embeddings by an exact range join over metric cells.

Each vector belongs to the cell of its nearest pivot. By the triangle inequality
only vectors close enough to a cell's boundary can have a partner behind it;
those are copied to that cell, and all cells are joined independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlestar.llm.graph import components
from settlestar.llm.labels import merge
from settlestar.llm.vectors import matrix, runs, usable
from settlestar.plans.storage import pin

COSINE = 0.95
CELL = 8192
"""Cells have about so many vectors, as long as ``PIVOTS`` suffice; larger ones are split."""
PIVOTS = 1024
_SLACK = 1e-9


def _unit(vecs: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; scaling first by the largest part avoids overflow."""
    vecs = vecs / np.abs(vecs).max(axis=1, keepdims=True)
    return vecs / np.linalg.norm(vecs, axis=1, keepdims=True)


def _assign(pivots: np.ndarray, radius: float):
    """Give each vector its home cell and the cells whose members it may reach.

    The point halfway between two pivots' cells is (a^2 - b^2) / 2c away from a
    vector at distances a and b from pivots c apart.
    """
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                square = 2 - 2 * _unit(matrix(part.column(2))) @ pivots.T
                home = square.argmin(axis=1)
                gap = square - square[np.arange(len(home)), home][:, None]
                row, cell = np.nonzero(gap <= 2 * radius * between[home] + _SLACK)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(home[row] == cell), *taken.columns], ["cell", "home", "id", "n", "vec"])

    return run


def _join(cosine: float):
    """Rows come sorted by cell and part, members (``visits`` false) before visitors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, counts, vecs, labels = None, [], [], [], None

        def out(*columns):
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "links", "other"])

        def joined():
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            return out(ids[0][moved], np.zeros(len(moved), np.int64), ids[0][labels[moved]])

        for (*part, visits), rows in runs(batches, 4):
            if part != now:
                if labels is not None:
                    yield joined()
                now, ids, counts, vecs, labels = part, [], [], [], None
            own, unit = rows.column(4).to_numpy(), _unit(matrix(rows.column(6)))
            if not visits:
                ids.append(own)
                counts.append(rows.column(5).to_numpy())
                vecs.append(unit)
                continue
            if not ids:
                continue
            if labels is None:
                ids, counts, vecs = [np.concatenate(ids)], [np.concatenate(counts)], [np.concatenate(vecs)]
                labels = np.arange(len(ids[0]))
            for at in range(0, len(own), 256):
                near = unit[at : at + 256] @ vecs[0].T >= cosine
                a, b = np.nonzero(near)
                first = near.argmax(axis=1)
                labels = merge(labels, first[a], b)
                some = np.flatnonzero(near.any(axis=1))
                yield out(own[at : at + 256][some], near[some] @ counts[0], ids[0][first[some]])
        if labels is not None:
            yield joined()

    return run


def embedding_groups(rows: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more and find connected groups.

    Returns one row per id: ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept``. Rows that
    ``vectors.usable`` leaves out have no links.
    """
    sound = pin(usable(rows, id_col, vector_col))
    # Equal vectors are compared once and counted.
    distinct = pin(sound.groupBy("vec").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")))
    n = distinct.count()
    ids = rows.select(F.col(id_col).cast("long").alias("id")).where("id IS NOT NULL").distinct()
    if not n:
        return ids.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    wanted = min(PIVOTS, -(-n // CELL))
    pivots = _unit(matrix(distinct.orderBy(F.xxhash64("first")).limit(wanted).select("vec").toArrow()["vec"].combine_chunks()))
    radius = float(np.sqrt(2 - 2 * cosine))
    dealt = distinct.select(F.col("first").alias("id"), "n", "vec").mapInArrow(_assign(pivots, radius), f"cell long, home boolean, id long, n long, vec {distinct.schema['vec'].dataType.simpleString()}")
    dealt = pin(dealt)
    # A large cell is split into parts; each part of its members meets each part of its visitors.
    sizes = dealt.groupBy("cell").agg(F.ceil(F.sum(F.col("home").cast("int")) / CELL).alias("_h"), F.ceil(F.count(F.lit(1)) / (4 * CELL)).alias("_v"))
    sized = dealt.join(F.broadcast(sizes), "cell").where("_h > 0")
    own = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    members = sized.where("home").withColumn("a", own("_h")).withColumn("b", every("_v")).withColumn("visits", F.lit(False))
    visitors = sized.withColumn("a", every("_h")).withColumn("b", own("_v")).withColumn("visits", F.lit(True))
    both = members.unionByName(visitors).select("cell", "a", "b", "visits", "id", "n", "vec")
    met = both.repartition("cell", "a", "b").sortWithinPartitions("cell", "a", "b", "visits")
    links = pin(met.mapInArrow(_join(cosine), "id long, links long, other long"))
    groups = components(links.where("id != other").select("id", "other"))
    counts = links.groupBy("id").agg((F.sum("links") - 1).alias("n_links"))
    found = distinct.join(counts, F.col("first") == F.col("id"), "left").drop("id").join(groups, F.col("first") == F.col("node"), "left")
    found = pin(found.select("vec", "n_links", F.coalesce("component", "first").alias("component_id")))
    out = ids.join(sound.join(found, "vec").select("id", "n_links", "component_id"), "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
