"""Where jobs keep tables: the shared folder a cluster names in ``spark.checkpoint.dir``.

Tables are always written to a new folder and never over a table being read; a
run becomes visible to readers only when its ``_published`` marker exists.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster it must be configured. In local mode, where none is set (as in
    tests), a fresh folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="settlestar-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(root: str, job: str) -> str:
    """A folder under ``root`` that no earlier run has used."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def scratch_root(spark: SparkSession, job: str) -> str:
    """A fresh root for a job's tables under the shared checkpoint folder."""
    return new_run_dir(f"{shared_dir(spark)}/settlestar", job)


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows in the same partitions
    (for example keys derived from sampled range bounds).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


OPEN_FOLDERS = 16
"""A task writes to so many folders of a table at once; only with more are its rows sorted."""
HELD_PART = "64m"
"""Of two tables joined by a shuffle, one whose parts are no larger than this is held in memory, so neither is sorted."""
_WRITING = {
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FOLDERS),
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": HELD_PART,
}


@contextmanager
def _unsorted(spark: SparkSession) -> Iterator[None]:
    """Let tables written here have their rows joined and dealt to folders without a sort.

    A sort spills rows to disk once a task has more than fit into its memory.
    """
    before = {name: spark.conf.get(name, None) for name in _WRITING}
    for name, value in _WRITING.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table, which has few folders; fail rather than replace an existing one."""
    with _unsorted(df.sparkSession):
        df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path, not because of damage."""
    return error.getCondition() == "PATH_NOT_FOUND"


PUBLISH_LOG = "_published"
_LOG_SCHEMA = "run string, published_at string, note string"


def mark_published(spark: SparkSession, root: str, run_dir: str, note: str = "") -> None:
    """Append ``run_dir`` to the publish log under ``root``: its tables are now visible."""
    stamp = datetime.now(timezone.utc).isoformat()
    spark.createDataFrame([(run_dir, stamp, note)], _LOG_SCHEMA).coalesce(1).write.mode(
        "append"
    ).json(f"{root.rstrip('/')}/{PUBLISH_LOG}")


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """The publish log under ``root`` (empty when nothing was published)."""
    path = f"{root.rstrip('/')}/{PUBLISH_LOG}"
    try:
        return spark.read.schema(_LOG_SCHEMA).json(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], _LOG_SCHEMA)


def latest_published(spark: SparkSession, root: str) -> str | None:
    """The most recently published run folder under ``root``, or None."""
    row = published_runs(spark, root).orderBy(F.desc("published_at"), F.desc("run")).first()
    return row["run"] if row else None
