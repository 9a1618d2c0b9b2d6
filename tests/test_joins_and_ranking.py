from __future__ import annotations

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan
from tillroll.operators.joins import (
    MAX_BROADCAST_ROWS,
    fits_broadcast,
    lookup_join,
    many_to_many_join,
    prune_by_key_ranges,
    rebalance,
)
from tillroll.operators.ranking import lower_medians, with_running_sums, top_per_group
from tillroll.session import clone_session
from tillroll.sources.scratch import materialize


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_grouped_values(n: int) -> dict[str | None, list[int]]:
    rng, groups = random.Random(0), defaultdict(list)
    for _ in range(n):
        groups[rng.choice(["hot", "hot", "hot", "a", "b", None])].append(
            rng.randrange(-50, 50)
        )
    return groups | {"single": [7], "even": [1, 2]}


def test_hot_key_join_returns_all_matches_across_partitions(
    frame, without_broadcasts, uncoalesced
):
    left = (
        [("hot", n) for n in range(90)]
        + [("left only", n) for n in range(30)]
        + [("cold", 1)] * 2
        + [(None, 1)]
    )
    right = (
        [("hot", n) for n in range(60)]
        + [("right only", n) for n in range(30)]
        + [("cold", 2)] * 3
        + [(None, 1)]
    )
    input_dfs = frame(left, "key string, l int"), frame(right, "key string, r int")
    joined_rows = (
        many_to_many_join(*input_dfs, ["key"], rows_per_lane=10)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    expected = [
        (l_key, l_val, r_val)
        for l_key, l_val in left
        for r_key, r_val in right
        if l_key and l_key == r_key
    ]
    assert_same_rows([row[:3] for row in joined_rows], expected)
    assert (
        max(
            sum(row.task == partition_id for row in joined_rows)
            for partition_id in range(8)
        )
        < len(expected) / 3
    )


def test_join_spreads_duplicate_rows_across_partitions(
    spark, without_broadcasts, uncoalesced
):
    duplicates_df = spark.range(100_003).selectExpr("'hot' AS key", "'same' AS text")
    joined_df = many_to_many_join(
        duplicates_df,
        spark.range(200).selectExpr("'hot' AS key", "id % 100 AS n"),
        ["key"],
    )
    assert_same_rows(
        joined_df.groupBy("key", "text", "n").count(),
        [("hot", "same", n, 200_006) for n in range(100)],
    )
    assert largest_task_share(joined_df) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, without_broadcasts, uncoalesced, how
):
    skewed_df = spark.range(9_000).selectExpr(
        "nullif(if(id % 3 = 0, id, -1), 3) AS key", "id"
    )
    lookup_df = spark.range(-1, 5_000).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )
    assert largest_task_share(lookup_join(skewed_df, lookup_df, ["key"], how)) < 0.3


@pytest.mark.parametrize("kind", ["long", "string"])
def test_outlier_key_in_batch_does_not_widen_pruning_ranges(
    spark, without_broadcasts, kind
):
    history_df = spark.range(100_000, 200_000).select(F.col("id").cast(kind))
    batch_df = history_df.filter("id >= 199500 OR id = 100007")
    assert prune_by_key_ranges(history_df, batch_df, "id").count() == 501


def test_small_file_exceeding_row_limit_is_not_broadcast(spark):
    duplicates_df = materialize(
        spark.range(MAX_BROADCAST_ROWS + 1).selectExpr("0L AS id", "'copy' AS text")
    )
    joined_df = many_to_many_join(spark.range(10), duplicates_df, ["id"])
    assert not fits_broadcast(duplicates_df) and "SortMergeJoin" in get_physical_plan(
        joined_df
    )
    assert joined_df.count() == MAX_BROADCAST_ROWS + 1


@pytest.mark.parametrize(
    ("split_size", "is_divided"), [("128m", False), ("128b", True)]
)
def test_rebalance_splits_key_only_if_it_may_fill_an_input_split(
    spark, uncoalesced, split_size, is_divided
):
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": split_size})
    df = session.range(9_000, numPartitions=1).selectExpr(
        "'hot' AS key", "nullif(id, 3) AS id"
    )
    assert_same_rows(rebalance(df, ["key"], "id"), df)
    assert (largest_task_share(rebalance(df, ["key"], "id")) < 1) == is_divided


def test_running_sums_continue_across_range_partitions(frame, uncoalesced):
    groups = make_grouped_values(400)
    rows = [
        (group, position, value)
        for group, values in groups.items()
        for position, value in enumerate(values)
    ]
    result_df = with_running_sums(
        frame(rows, "g string, place int, value int"),
        ["g"],
        ["place"],
        upto=F.col("value"),
    )
    assert_same_rows(
        result_df.select("g", "place", "upto", "upto_total"),
        [
            (group, position, running_sum, sum(values))
            for group, values in groups.items()
            for position, running_sum in enumerate(accumulate(values))
        ],
    )


def test_medians_are_exact(frame, uncoalesced):
    groups = make_grouped_values(401)
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    medians_df = lower_medians(frame(rows, "g string, value int"), ["g"], "value")
    assert_same_rows(
        medians_df,
        [(group, statistics.median_low(values)) for group, values in groups.items()],
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100, numPartitions=4).withColumn("g", F.col("id") % 2),
        ["g"],
        [F.desc("id")],
        2,
    )
    assert "2, Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
