"""Tests for exact duplicate counts of store lines without keeping every line in aggregation state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tillroll.operators import quality
from tillroll.schemas import STORE_LINES_SCHEMA
from tillroll.session import clone_session

LOADED_AT = dt.datetime(2023, 3, 2, 1)
MARCH = dt.date(2023, 3, 1)


def make_receipt_lines(spark, n_lines: int, receipt_id_expr: str):
    """Build synthetic lines that differ only in `receipt_id`, derived from `id` by `receipt_id_expr`."""
    return spark.range(n_lines, numPartitions=16).selectExpr(
        f"string({receipt_id_expr}) AS receipt_id",
        "'P1' AS product_id",
        "'1.3.2023' AS delivery_date",
        "'A' AS shard",
        f"timestamp_ntz '{LOADED_AT}' AS loaded_at",
    )


def max_aggregation_groups(node) -> int:
    """Return the maximum number of groups output by any aggregate node in an executed plan."""
    n_groups = (
        node.metrics().apply("numOutputRows").value()
        if "Aggregate" in node.nodeName()
        else 0
    )
    return max(
        [
            n_groups,
            *(
                max_aggregation_groups(node.children().apply(i))
                for i in range(node.children().size())
            ),
        ]
    )


def test_unique_lines_do_not_inflate_aggregation_state(spark):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    report_df = quality.profile_load_quality(
        make_receipt_lines(session, 20_010, "id % 20000")
    )
    assert_same_rows(report_df, [("A", MARCH, 20_010, 10, 0, 0, 0, 0, 1)])
    assert (
        0 < max_aggregation_groups(report_df._jdf.queryExecution().executedPlan()) < 100
    )


def test_hash_collisions_are_not_counted_as_duplicates(frame):
    # Spark's hash skips nulls, so these synthetic lines all have the same hash.
    rows = [{"receipt_id": "7"}] * 3 + [{"product_id": "7"}, {"product_name": "7"}]
    lines_df = frame(
        [row | {"shard": "A", "loaded_at": LOADED_AT} for row in rows],
        STORE_LINES_SCHEMA,
    )
    assert lines_df.select(F.xxhash64(*lines_df.columns)).distinct().count() == 1
    assert_same_rows(
        quality.profile_load_quality(lines_df), [("A", MARCH, 5, 2, 2, 4, 5, 0, None)]
    )


def test_duplicate_detection_matches_null_to_null_but_not_empty_string(frame):
    lines_df = frame([{}, {}, {"receipt_id": ""}], STORE_LINES_SCHEMA)
    assert_same_rows(
        quality.profile_load_quality(lines_df), [(None, None, 3, 1, 3, 3, 3, 0, None)]
    )


def test_duplicates_of_one_line_are_spread_across_partitions(spark, uncoalesced):
    lines_df = make_receipt_lines(spark, 30_000, "if(id % 3 = 0, id, -1)")
    assert_same_rows(
        quality.profile_load_quality(lines_df),
        [("A", MARCH, 30_000, 19_999, 0, 0, 0, 0, 1)],
    )
    partition_sizes = (
        quality._mark_possible_repeats(lines_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 15_000
