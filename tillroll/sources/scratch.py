"""Materialize intermediate tables in the cluster's shared storage.

Unlike caching, writing a table truncates lineage, survives executor loss and gives Spark the actual size
instead of an estimate. Each application has its own scratch directory under `spark.checkpoint.dir`.
A job releases each table after writing the next one; any remaining tables are deleted when the
application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import files

_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_row_counts: dict[str, int] = {}
_scope_paths: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory."""
    sc = spark.sparkContext
    if sc not in _application_folders:
        _application_folders[sc] = files.make_temporary_folder(
            spark, get_checkpoint_folder(spark), "tillroll"
        )
    path = f"{_application_folders[sc]}/{label}-{uuid4().hex[:12]}"
    if (scope := _scope_paths.get()) is not None:
        scope.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch paths this thread created within the block, e.g. for one micro-batch."""
    paths: list[str] = []
    token = _scope_paths.set(paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in paths:
            _delete_scratch_table(spark, path)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once, write it to the scratch directory and return the materialized table."""
    return materialize_with_metrics(frame)[0]


def materialize_with_metrics(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize `frame` and compute aggregate metrics over all rows in the same pass."""
    return _written(frame, scratch_path(frame.sparkSession, "table"), measures)


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `frame` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(frame, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def materialize_each(frames: Iterable[DataFrame]) -> list[DataFrame]:
    """Materialize DataFrames sequentially so their shuffle files do not accumulate on disk."""
    materialized_dfs = []
    for frame in frames:
        materialized_dfs.append(materialize(frame))
        release_shuffles(frame.sparkSession)
    return materialized_dfs


def materialize_and_release(frame: DataFrame, *stale_dfs: DataFrame) -> DataFrame:
    """Materialize `frame`, then release the tables it supersedes."""
    materialized_df = materialize(frame)
    release(*stale_dfs)
    return materialized_df


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _written(step(), path, {})[0]


def get_materialized_row_count(frame: DataFrame) -> int | None:
    """Return the total row count of the materialized tables `frame` reads, or None if it reads other or no files."""
    counts = [
        _row_counts.get(dir_name)
        for dir_name in {file.split("/")[-2] for file in frame.inputFiles()}
    ]
    return None if None in counts or not counts else sum(counts)


def release(*frames: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read again. Other DataFrames are ignored."""
    for frame in frames:
        if path := _table_paths.pop(frame, None):
            _delete_scratch_table(frame.sparkSession, path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of completed jobs' shuffle files before the next large shuffle writes more.

    Spark detects unused shuffle files only during JVM garbage collection, by default every 30 minutes.
    """
    spark._jvm.System.gc()


def _written(
    frame: DataFrame, path: str, measures: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    frame.observe(observation, F.count("*").alias("_rows"), *agg_exprs).write.parquet(
        path
    )
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    metrics = observation.get
    _table_paths[materialized_df], _row_counts[path.rpartition("/")[2]] = (
        path,
        metrics.pop("_rows"),
    )
    return materialized_df, metrics


def _delete_scratch_table(spark: SparkSession, path: str) -> None:
    _row_counts.pop(path.rpartition("/")[2], None)
    files.delete_folder(spark, path)
