"""Distributed surrogate keys and global ranks.

A global ``row_number`` or ``rank`` without ``partitionBy`` runs in one task.
Here the rows are range-partitioned on the ordering instead, sorted within each
partition, and pinned in the shared checkpoint folder (range bounds come from a
sample and could differ between evaluations). Each partition's row count gives
the offset of its first row; the offsets table has one row per partition, so
broadcasting it is always safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlestar.plans.storage import pin

_PART, _ROW, _FIRST, _N, _OFFSET, _KEY = "_part", "_row", "_first", "_n", "_offset", "_key"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _offsets(pinned: DataFrame) -> DataFrame:
    sizes = pinned.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N), F.min(_ROW).alias(_FIRST))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn(_OFFSET, F.coalesce(F.sum(_N).over(before), F.lit(0)))


def dense_keys(
    df: DataFrame,
    natural_key: list[str],
    key: str,
    start: Column | int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number the distinct values of ``natural_key`` start, start+1, ... in ascending
    order (code-point order for text, NULL first), without gaps.

    The same set of values gives the same keys whatever the input order or
    partitioning. Returns ``key`` followed by the natural-key columns.
    """
    order = [F.col(c).asc_nulls_first() for c in natural_key]
    distinct = df.select(*natural_key).distinct()
    ranged = (
        distinct.repartitionByRange(_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    pinned = pin(ranged)
    base = start if isinstance(start, Column) else F.lit(start)
    keyed = pinned.join(F.broadcast(_offsets(pinned)), _PART).withColumn(
        key, (base + F.col(_OFFSET) + F.col(_ROW) - F.col(_FIRST)).cast("bigint")
    )
    return keyed.select(key, *natural_key)


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    value: str,
    rank: str,
    descending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank``: 1 + number of rows of the same group with a strictly better ``value``.

    Equal values share a rank and leave a gap; NULL values rank after all others.
    Rows are range-partitioned on (group, value), so one group may span several
    partitions but equal (group, value) pairs never do. The rank inside a
    partition plus the group's row count in earlier partitions is the rank in
    the group. The offsets table has one row per (partition, group) pair.
    """
    value_order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    order = [F.col(g).asc_nulls_first() for g in group_cols] + [value_order]
    ranged = (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .withColumn(_PART, F.spark_partition_id())
    )
    pinned = pin(ranged)
    local = Window.partitionBy(_PART, *group_cols).orderBy(value_order)
    sizes = pinned.groupBy(_PART, *group_cols).agg(F.count(F.lit(1)).alias(_N))
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(_OFFSET, F.coalesce(F.sum(_N).over(before), F.lit(0))).drop(_N)
    # Renamed so the join of two frames derived from ``pinned`` cannot be ambiguous;
    # group values compare NULL-safe.
    join_on = [_PART] + group_cols
    offsets = offsets.select(*[F.col(c).alias(f"_o{c}") for c in join_on], _OFFSET)
    local_ranked = pinned.withColumn(rank, F.rank().over(local))
    cond = [local_ranked[c].eqNullSafe(offsets[f"_o{c}"]) for c in join_on]
    ranked = local_ranked.join(offsets, cond, "inner").drop(*[f"_o{c}" for c in join_on])
    return ranked.withColumn(rank, (F.col(rank) + F.col(_OFFSET)).cast("int")).drop(_PART, _OFFSET)


def global_rank(
    df: DataFrame,
    value: str,
    rank: str,
    descending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank``: 1 + number of rows with a strictly better ``value``, over all rows.

    Equal values share a rank and leave a gap; NULL values rank after all others.
    """
    return rank_within(df, [], value, rank, descending, partitions)


BROADCAST_KEYS = 4_000_000
"""So many repeated keys fit into each executor's memory; with more, rows are not split."""


def split_repeated(df: DataFrame, key: Column) -> tuple[DataFrame | None, DataFrame]:
    """Rows whose ``key`` no other row has, and all others. ``key`` must be a bigint and never null.

    Only keys are shuffled for it, so work on rows that may be alike need not move the
    rest. If very many keys are repeated, there is no first part and the second is ``df``.
    """
    keyed = df.withColumn(_KEY, key)
    repeated = pin(keyed.groupBy(_KEY).agg(F.count(F.lit(1)).alias(_N)).where(F.col(_N) > 1).select(_KEY))
    if repeated.count() > BROADCAST_KEYS:
        return None, df
    known = F.broadcast(repeated)
    return keyed.join(known, _KEY, "left_anti").drop(_KEY), keyed.join(known, _KEY, "left_semi").drop(_KEY)
