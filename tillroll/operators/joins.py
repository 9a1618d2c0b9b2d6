"""Join utilities for data with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import (
    materialize,
    materialize_with_count,
    get_materialized_row_count,
)

MAX_BROADCAST_ROWS = 2_000_000
ROWS_PER_SALT_BUCKET = 2_000
LOOKUP_ROWS_PER_SALT_BUCKET = 250
CHUNKS_PER_TASK = 8
PARTS_PER_SPLIT = 4
KEY_RANGES = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, derived from it for other plans."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within `spark.sql.autoBroadcastJoinThreshold` and `MAX_BROADCAST_ROWS`.

    Repeated rows compress to almost nothing, so a small file alone is no proof of a small table.
    """
    if estimate_size_bytes(df) > _get_sql_conf(df).autoBroadcastJoinThreshold():
        return False
    n_rows = get_materialized_row_count(df)
    return (df.count() if n_rows is None else n_rows) <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def materialize_lookup(summary: DataFrame) -> DataFrame:
    """Materialize a per-key summary for use as the lookup side of a many-to-one join.

    Its materialized size may allow a broadcast. Otherwise, adaptive query execution (AQE) can split the
    join's skewed partitions, which it does not do when one side comes directly from an aggregation.
    """
    return broadcast_if_small(materialize(summary))


class KeySalter:
    """Salts the hot keys of a join: the large side is split into salt buckets, and the other is replicated to each.

    `counts` has the `keys` and their row `count` on the large side. Add the salt column `_lane` to the join keys.
    """

    def __init__(self, counts: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        n_chunks = _target_chunk_count(counts)
        self._frequent = F.broadcast(
            counts.filter(F.col("count") > LOOKUP_ROWS_PER_SALT_BUCKET)
            .orderBy(F.desc("count"), *keys)
            .limit(n_chunks)
            .select(
                *keys,
                F.least(
                    F.ceil(F.col("count") / LOOKUP_ROWS_PER_SALT_BUCKET),
                    F.lit(n_chunks),
                ).alias("_lanes"),
            )
        )
        self._n_lanes = F.coalesce("_lanes", F.lit(1))

    def deal(self, df: DataFrame, salt_cols: Sequence[str] = ()) -> DataFrame:
        """Assign each row to a salt bucket by hashing `salt_cols`, or all columns if none are given."""
        return self._with_lane(
            df, F.pmod(F.xxhash64(*salt_cols or df.columns), self._n_lanes)
        )

    def copy(self, df: DataFrame) -> DataFrame:
        return self._with_lane(df, F.explode(F.sequence(F.lit(0), self._n_lanes - 1)))

    def _with_lane(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._frequent, self._keys, "left")
            .withColumn("_lane", salt)
            .drop("_lanes")
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_cols: Sequence[str] = (),
    counted_in: str | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a materialized `lookup` table with few rows per key.

    `how` must be an inner join or any kind of left join. A small lookup table is broadcast. Otherwise hot keys
    are salted with `KeySalter`. Finding them takes a pass over `df`, unless `lookup` has one row per key and
    stores that key's row count in the column `counted_in`.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    counts = (
        lookup.select(*keys, F.col(counted_in).alias("count"))
        if counted_in
        else df.groupBy(*keys).count()
    )
    salter = KeySalter(counts, keys)
    return (
        salter.deal(df, salt_cols)
        .join(salter.copy(lookup).hint("merge"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to give every core a split, ahead of an expensive per-row operation.

    Round-robin partitioning sorts the rows first, so `df` must produce the same rows when a task is retried.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = max(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    min_split_bytes = _get_sql_conf(df).filesOpenCostInBytes()
    return df if input_bytes >= cores * min_split_bytes else df.repartition(cores)


def rebalance(df: DataFrame, keys: Sequence[str], salt_col: str) -> DataFrame:
    """Cluster each key's rows into as few partitions as needed, without the sampling pass of range partitioning.

    AQE can split a skewed key, but not a single map task's output for that key. So as the input grows to
    fill its splits, each key is also salted into up to `PARTS_PER_SPLIT` buckets by hashing `salt_col`.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    fill_ratio = min(
        1,
        estimate_size_bytes(df) / (cores * _get_sql_conf(df).filesMaxPartitionBytes()),
    )
    salt = F.pmod(
        F.xxhash64(salt_col), F.lit(max(1, math.ceil(fill_ratio * PARTS_PER_SPLIT)))
    )
    return df.withColumn("_part", salt).hint("rebalance", *keys, "_part").drop("_part")


def prune_by_key_ranges(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large stored table to rows that may match `batch` on a string or integer `key`, without shuffling it.

    The batch's keys are covered by a few range predicates, which are pushed down to the Parquet scan. Null keys
    are kept. If keys increase over time, only recent files are read, and a late-arriving record adds only the
    files around its own key.
    """
    batch_keys = materialize(batch.select(key).distinct())
    key_col = F.col(key)
    min_key, max_key = batch_keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return history.filter(key_col.isNull())
    if isinstance(min_key, str):
        bucket = F.substring(
            key_col.cast("binary"),
            1,
            len(commonprefix([min_key.encode(), max_key.encode()])) + 2,
        )
    else:
        bucket = F.floor(
            (key_col.cast("double") - min_key) / (max_key - min_key + 1.0) * KEY_RANGES
        )
    bounds = sorted(
        row[1:]
        for row in batch_keys.dropna()
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    step = math.ceil(len(bounds) / KEY_RANGES)
    predicates = [
        key_col.between(bounds[i][0], bounds[i : i + step][-1][1])
        for i in range(0, len(bounds), step)
    ]
    pruned = history.filter(reduce(or_, predicates, key_col.isNull()))
    if not fits_broadcast(batch_keys):
        return pruned
    return pruned.join(
        F.broadcast(batch_keys.toDF("_wanted")),
        key_col.eqNullSafe(F.col("_wanted")),
        "left_semi",
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join `left` and `right` on `keys`, handling skew on either side.

    A small `right` is broadcast. Otherwise hot keys are salted on both sides, and every pair of left and
    right salt buckets becomes a separate join key. This splits the *output* of a hot key, which AQE would
    leave in one task because it detects skew by input size.
    Duplicate rows are counted and distributed by their count, so salting is deterministic across task retries.
    """
    keys = list(keys)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), keys)
    salt_counts, n_hot_keys = materialize_with_count(
        _compute_salt_counts(left, right, keys, rows_per_lane)
    )
    if not n_hot_keys:
        return left.join(right.hint("merge"), keys)
    salted_left = _salt_and_replicate(
        left, salt_counts, keys, own="_left", other="_right"
    )
    salted_right = _salt_and_replicate(
        right, salt_counts, keys, own="_right", other="_left"
    ).hint("merge")
    joined = salted_left.join(salted_right, [*keys, "_left_lane", "_right_lane"])
    for copies_col in ("_left_copies", "_right_copies"):
        joined = joined.withColumn(
            copies_col, F.explode(F.sequence(F.lit(1), copies_col))
        )
    return joined.drop("_left_lane", "_right_lane", "_left_copies", "_right_copies")


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, keys: list[str], rows_per_lane: int
) -> DataFrame:
    """Compute salt bucket counts for the most expensive keys. Any other key is a small part of one task's work."""
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    n_left = F.col("_n_left")
    n_right = F.col("_n_right")
    n_chunks = _target_chunk_count(left)
    # Increase the bucket size to avoid creating more bucket pairs than the tasks can use.
    bucket_size = F.greatest(
        F.lit(rows_per_lane),
        F.sqrt(n_left / n_chunks * n_right),
        F.greatest(n_left, n_right) / n_chunks,
    )
    return (
        tagged_keys.dropna()
        .groupBy(*keys)
        .agg(
            F.count_if("_is_left").alias("_n_left"),
            F.count_if(~F.col("_is_left")).alias("_n_right"),
        )
        .filter(F.greatest(n_left, n_right) > rows_per_lane)
        .orderBy(((n_left + 1.0) * (n_right + 1.0)).desc())
        .limit(n_chunks)
        .select(
            *keys,
            F.ceil(n_left / bucket_size).alias("_left_lanes"),
            F.ceil(n_right / bucket_size).alias("_right_lanes"),
        )
    )


def _salt_and_replicate(
    df: DataFrame, salt_counts: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Distribute each row's duplicates over this side's salt buckets, and replicate them for each of the other's."""
    unsalted = df.join(F.broadcast(salt_counts), keys, "left_anti").select(
        *df.columns, F.lit(0), F.lit(1), F.lit(0)
    )
    salted = (
        df.join(F.broadcast(salt_counts.filter(f"{other}_lanes > 0")), keys)
        .groupBy(*df.columns, f"{own}_lanes", f"{other}_lanes")
        .agg(F.count("*").alias("_n"))
        .withColumn(
            "_part", F.explode(F.expr(f"sequence(0, least(_n, {own}_lanes) - 1)"))
        )
        .select(
            *df.columns,
            F.pmod(F.hash(*df.columns) + F.col("_part"), F.col(f"{own}_lanes")).alias(
                f"{own}_lane"
            ),
            F.expr(f"(_n - _part - 1) div {own}_lanes + 1").alias(f"{own}_copies"),
            F.explode(F.expr(f"sequence(0, {other}_lanes - 1)")).alias(f"{other}_lane"),
        )
    )
    return salted.union(unsalted)


def _target_chunk_count(df: DataFrame) -> int:
    """Return the number of chunks needed for each to be a fraction of one task's work.

    No key needs more salt buckets than this, and at most this many keys can be larger than one chunk.
    """
    return CHUNKS_PER_TASK * _get_sql_conf(df).numShufflePartitions()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
