"""File-based streaming sources and helpers for running streaming queries on them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillroll.sources.scratch import scratch_path, scratch_scope
from tillroll.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]

# A replayed batch is split into one file per core, subject to this minimum row count per file.
MIN_ROWS_PER_SPLIT_FILE = 50_000


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a directory of Parquet files with a declared schema."""

    folder: str
    schema: StructType
    files_per_batch: int = 1_000

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder)


def replay(df: DataFrame, n_batches: int = 3) -> Feed:
    """Create a feed that replays `df` in about `n_batches` micro-batches to backfill a streaming job."""
    spark = df.sparkSession
    feed_dir = scratch_path(spark, "feed")
    rows_per_batch = math.ceil(df.count() / n_batches)
    n_splits = min(
        spark.sparkContext.defaultParallelism,
        max(1, rows_per_batch // MIN_ROWS_PER_SPLIT_FILE),
    )
    df.write.option("maxRecordsPerFile", math.ceil(rows_per_batch / n_splits)).parquet(
        feed_dir
    )
    n_files = len(spark.read.schema(df.schema).parquet(feed_dir).inputFiles())
    return Feed(feed_dir, df.schema, max(1, math.ceil(n_files / n_batches)))


def replay_in_order(
    df: DataFrame, arrival_column: str, n_intervals: int = 3
) -> Iterator[Feed]:
    """Replay `df` chronologically in equal time intervals of `arrival_column`, which must not be null.

    Yields the same feed after writing each interval so the caller can rerun the job on it.
    """
    feed = Feed(scratch_path(df.sparkSession, "feed"), df.schema)
    arrival_day = F.unix_date(F.to_date(arrival_column))
    min_day, max_day = (
        bound or 0 for bound in df.agg(F.min(arrival_day), F.max(arrival_day)).first()
    )
    boundaries = [
        min_day + (max_day + 1 - min_day) * i // n_intervals
        for i in range(n_intervals + 1)
    ]
    for start, end in pairwise(
        F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz") for day in boundaries
    ):
        df.filter(
            (F.col(arrival_column) >= start) & (F.col(arrival_column) < end)
        ).write.parquet(feed.folder, mode="append")
        yield feed


def create_resumable_writer(
    warehouse: Warehouse, job_name: str, stream_df: DataFrame
) -> DataStreamWriter:
    """Create a checkpointed writer that processes all new data since the job's last run, then stops."""
    return stream_df.writeStream.option(
        "checkpointLocation", warehouse.path(f"{job_name}_progress")
    ).trigger(availableNow=True)


def process_available(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    mode: str = "append",
) -> None:
    """Call `write_batch` with each available micro-batch and its batch ID.

    After an interruption, the last batch is retried with the same ID, so `write_batch` must be idempotent.
    Its scratch tables are deleted when it returns.
    """

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write_batch(batch_df, batch_id)

    create_resumable_writer(warehouse, job_name, stream_df).outputMode(
        mode
    ).foreachBatch(write_and_clean_up).start().awaitTermination()
