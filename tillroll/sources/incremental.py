"""Partitioned Parquet tables that are written incrementally with exactly-once semantics.

Both table types assume a single writer and that a batch ID always identifies the same rows, as
Structured Streaming batch IDs do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources import files
from tillroll.sources.scratch import materialize_with_metrics, scratch_scope
from tillroll.sources.warehouse import Warehouse

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID. A retried batch overwrites its own partition."""

    warehouse: Warehouse
    name: str
    partition_by: Sequence[str] = ()

    def declare(self, df: DataFrame) -> None:
        """Create the table if it does not exist, using the schema of `df` plus `batch_id`."""
        self.warehouse.ensure(
            self.name, self._numbered(0, df).schema, ["batch_id", *self.partition_by]
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        self.declare(df)
        self.warehouse.replace_partitions(self._numbered(batch_id, df), self.name)

    def read(self) -> DataFrame:
        return self.warehouse.table(self.name)

    @staticmethod
    def _numbered(batch_id: int, df: DataFrame) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def replace_by(key: str) -> MergeFunction:
    """Return a merge function that upserts complete rows by `key`."""

    def combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        updated_keys_df = updates_df.select(F.col(key).alias("_changed"))
        return existing_df.join(
            updated_keys_df, F.col(key).eqNullSafe(F.col("_changed")), "left_anti"
        ).unionByName(updates_df)

    return combine


def aggregate_by(keys: Sequence[str], **measures: Column) -> MergeFunction:
    """Return a merge function that combines existing rows with new partial aggregates, grouped by `keys`."""

    def combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        agg_exprs = [measure.alias(name) for name, measure in measures.items()]
        return existing_df.unionByName(updates_df).groupBy(*keys).agg(*agg_exprs)

    return combine


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, where each batch rewrites only the affected partitions.

    `combine(existing_df, updates_df)` returns the new contents of those partitions, which are then cast to
    the table schema. A key must never move between partitions, and the partition column must not be null.
    An unpartitioned table is rewritten in full.

    Partition overwrites are not atomic, so merged rows are first written to a staging directory. Marker
    files track the staged batch and the applied batches. After an interruption, the staged rows are
    reapplied and batches that were already applied are skipped.
    """

    warehouse: Warehouse
    name: str
    combine: MergeFunction
    partition: str | None = None

    def declare(self, df: DataFrame) -> None:
        """Create the table if it does not exist, using the schema of `df`."""
        self.warehouse.ensure(
            self.name, df.schema, [self.partition] if self.partition else []
        )

    def merge(self, batch_id: int, updates_df: DataFrame) -> None:
        self.declare(updates_df)
        self.recover()
        if not self._is_applied(batch_id):
            with scratch_scope(self.warehouse.spark):
                self._stage(batch_id, updates_df)
            self._apply(batch_id)

    def recover(self) -> None:
        """Complete a merge that was interrupted after staging."""
        spark = self.warehouse.spark
        marker_dir = self._folder("staged/_batch")
        for marker in (
            files.list_entries(spark, marker_dir)
            if files.exists(spark, marker_dir)
            else []
        ):
            if not self._is_applied(int(marker.name)):
                self._apply(int(marker.name))

    def read(self) -> DataFrame:
        return self.warehouse.table(self.name)

    def _stage(self, batch_id: int, updates_df: DataFrame) -> None:
        existing_df = self.read()
        if self.partition:
            updates_df, metrics = materialize_with_metrics(
                updates_df, touched=F.collect_set(self.partition)
            )
            existing_df = existing_df.filter(
                F.col(self.partition).isin(metrics["touched"])
            )
        merged_df = self.combine(existing_df, updates_df).to(existing_df.schema)
        merged_df.write.parquet(self._folder("staged"), mode="overwrite")
        files.touch(self.warehouse.spark, self._folder(f"staged/_batch/{batch_id}"))

    def _apply(self, batch_id: int) -> None:
        spark = self.warehouse.spark
        staged_df = spark.read.schema(self.read().schema).parquet(
            self._folder("staged")
        )
        if self.partition:
            # Write small partitions to few files while spreading large ones across many tasks.
            staged_df = staged_df.repartitionByRange(
                self.partition, F.xxhash64(*staged_df.columns)
            )
        self.warehouse.replace_partitions(staged_df, self.name)
        files.touch(spark, self._folder(f"applied/{batch_id}"))

    def _is_applied(self, batch_id: int) -> bool:
        return files.exists(self.warehouse.spark, self._folder(f"applied/{batch_id}"))

    def _folder(self, subpath: str) -> str:
        return self.warehouse.path(f"{self.name}_merge/{subpath}")
