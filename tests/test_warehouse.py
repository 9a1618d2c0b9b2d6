from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import stop_at
from tillroll.errors import MissingTableError
from tillroll.jobs.store_sales import clean_and_swap
from tillroll.sources import files
from tillroll.sources.incremental import AppendTable, UpsertTable
from tillroll.sources.scratch import materialize, get_checkpoint_folder
from tillroll.sources.warehouse import Warehouse, table_name

COUNTS_SCHEMA = "key string, n bigint, part string"


def add_up(saved, changes):
    return saved.unionByName(changes).groupBy("key", "part").agg(F.sum("n").alias("n"))


def list_table_names(warehouse):
    return [
        row.tableName
        for row in warehouse.spark.sql(f"SHOW TABLES IN {warehouse.database}").collect()
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_folder(cluster_session) == "hdfs:///shared"


def test_similar_labels_get_distinct_table_names():
    assert len({table_name("lines", label) for label in ("A-F", "a-f", "A F", "")}) == 4


def test_swap_without_staging_table_preserves_target(warehouse, frame):
    warehouse.save(frame([("BT1",)], "product_id string"), "lines")
    with pytest.raises(MissingTableError):
        warehouse.swap("lines")
    assert collect_rows(warehouse.table("lines")) == [("BT1",)]


def test_clean_and_swap_is_idempotent(warehouse, frame):
    warehouse.save(
        frame([("BT1",), ("bt1",), (None,), ("bt1",)], "product_id string"), "lines"
    )
    for _ in range(3):
        assert collect_rows(clean_and_swap(warehouse, "lines")) == [("bt1",), ("bt1",)]
    assert list_table_names(warehouse) == ["lines"]


@pytest.mark.parametrize(("rename", "after"), [(1, False), (1, True), (2, True)])
def test_restart_completes_interrupted_swap(warehouse, frame, rename, after):
    warehouse.save(frame([("BT1",), ("P1",)], "product_id string"), "lines")
    with stop_at(Warehouse, "_rename", rename, after):
        clean_and_swap(warehouse, "lines")
    assert collect_rows(clean_and_swap(warehouse, "lines")) == [("P1",)]
    assert list_table_names(warehouse) == ["lines"]


def test_partial_swap_rolls_back_if_staging_table_is_missing(warehouse, frame):
    warehouse.save(frame([("BT1",)], "product_id string"), "lines")
    with stop_at(Warehouse, "_rename", 2):
        clean_and_swap(warehouse, "lines")
    warehouse.spark.sql(f"DROP TABLE {warehouse.qualified('lines_staged')}")
    warehouse.resume_swap("lines")
    assert collect_rows(warehouse.table("lines")) == [("BT1",)]


def test_append_is_idempotent_per_batch_id(warehouse, frame):
    table = AppendTable(warehouse, "log")
    for batch_id in (0, 1, 1):
        table.append(batch_id, frame([("row",)], "text string"))
    assert_same_rows(table.read(), [("row", 0), ("row", 1)])


def test_merge_rewrites_only_affected_partitions(warehouse, frame):
    table = UpsertTable(warehouse, "counts", add_up, partition="part")
    table.merge(1, frame([("a", 1, "x"), ("b", 1, "y"), ("c", 1, "y")], COUNTS_SCHEMA))
    unaffected_files = {path for path in table.read().inputFiles() if "part=x" in path}
    for batch_id in (2, 2, 1):
        table.merge(batch_id, frame([("b", 10, "y"), ("d", 10, "z")], COUNTS_SCHEMA))

    assert_same_rows(
        table.read(), [("a", 1, "x"), ("b", 11, "y"), ("c", 1, "y"), ("d", 10, "z")]
    )
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())


@pytest.mark.parametrize("partition", ["part", None])
@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [
        (files, "touch", False),
        (Warehouse, "replace_partitions", False),
        (Warehouse, "replace_partitions", True),
    ],
)
def test_interrupted_merge_is_applied_exactly_once_on_retry(
    warehouse, frame, partition, owner, step, after
):
    table = UpsertTable(warehouse, "counts", add_up, partition)
    table.merge(1, frame([("a", 1, "x"), ("b", 1, "x")], COUNTS_SCHEMA))
    with stop_at(owner, step, after=after):
        table.merge(2, frame([("a", 10, "x")], COUNTS_SCHEMA))
    table.merge(2, frame([("a", 10, "x")], COUNTS_SCHEMA))
    assert_same_rows(table.read(), [("a", 11, "x"), ("b", 1, "x")])


def test_partially_written_partition_is_recovered_with_new_catalog(warehouse, frame):
    table = UpsertTable(warehouse, "counts", add_up, partition="part")
    table.merge(1, frame([("a", 1, "x"), ("b", 1, "x"), ("c", 1, "y")], COUNTS_SCHEMA))
    with stop_at(Warehouse, "replace_partitions"):
        table.merge(2, frame([("a", 10, "x")], COUNTS_SCHEMA))
    # Simulate a partial overwrite that wrote only one of the partition's two rows.
    warehouse.replace_partitions(frame([("a", 11, "x")], COUNTS_SCHEMA), "counts")

    restarted_warehouse = Warehouse(
        warehouse.spark, warehouse.root, f"{warehouse.database}_restarted"
    )
    table = UpsertTable(restarted_warehouse, "counts", add_up, partition="part")
    table.merge(3, frame([("c", 100, "y")], COUNTS_SCHEMA))
    assert_same_rows(table.read(), [("a", 11, "x"), ("b", 1, "x"), ("c", 101, "y")])
