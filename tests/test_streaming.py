"""Streaming job tests, including restarts with new files after a failure between batch write and commit."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import generate_edge_case_tables, write_dataset, write_table
from tests.stopping import stop_at
from tillroll.jobs.basket_mining import run_web_basket_job
from tillroll.plans import incremental
from tillroll.schemas import STORE_LINES_SCHEMA, TABLE_SCHEMAS
from tillroll.sources.scratch import scratch_path
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import channels, store, web
from tillroll.streaming.feeds import Feed, process_available, replay, replay_in_order

EDGE_CASE_TABLES = generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return str(write_dataset(tmp_path_factory.mktemp("whole"), EDGE_CASE_TABLES))


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes the given thirds of a table to its feed, one micro-batch each."""

    def write_batches(name: str, *batch_indices: int) -> Feed:
        for index in batch_indices:
            write_table(
                tmp_path / name / f"{index}.parquet",
                EDGE_CASE_TABLES[name][index::3],
                TABLE_SCHEMAS[name],
            )
        return Feed(str(tmp_path / name), TABLE_SCHEMAS[name], files_per_batch=1)

    return write_batches


@pytest.mark.parametrize(
    ("job", "tables", "writes_per_batch", "sql"),
    [
        (
            store.close_store_days,
            ["store_trx"],
            2,
            incremental.STREAM_STORE_DAY_CLOSE_SQL,
        ),
        (
            store.assemble_baskets,
            ["store_trx"],
            1,
            incremental.STREAM_RECEIPT_BASKETS_SQL,
        ),
        (
            web.update_daily_sales,
            ["web_trx"],
            1,
            incremental.STREAM_WEB_DAILY_SALES_SQL,
        ),
        (web.drop_repeated_lines, ["web_trx"], 1, incremental.STREAM_WEB_DEDUP_SQL),
        (
            web.score_baskets,
            ["web_baskets"],
            1,
            incremental.STREAM_BASKET_PREDICTIONS_SQL,
        ),
        (
            channels.match_same_day,
            ["store_trx", "web_trx"],
            2,
            incremental.STREAM_CHANNEL_SAME_DAY_JOIN_SQL,
        ),
    ],
    ids=["day close", "baskets", "daily sales", "repeats", "predictions", "same day"],
)
def test_restarted_stream_matches_batch_result(
    warehouse, deliver, data_dir, job, tables, writes_per_batch, sql
):
    if job is web.score_baskets:
        run_web_basket_job(warehouse, f"{data_dir}/web_baskets.parquet")
    with stop_at(
        Warehouse, "replace_partitions", call=2 * writes_per_batch, after=True
    ):
        job(warehouse, *(deliver(name, 0, 1) for name in tables))
    assert_matches_sql(
        job(warehouse, *(deliver(name, 2) for name in tables)), sql, data_dir
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            store.append_cleaned_lines,
            "store_trx",
            incremental.STREAM_STORE_CLEAN_APPEND_SQL,
        ),
        (web.update_daily_sales, "web_trx", incremental.STREAM_WEB_DAILY_SALES_SQL),
    ],
    ids=["cleaned lines", "daily sales"],
)
def test_batch_replay_after_lost_commit_is_idempotent(
    warehouse, deliver, data_dir, tmp_path, job, table, sql
):
    job(warehouse, deliver(table, 0, 1))
    (commits_dir,) = tmp_path.glob("warehouse/*_progress/commits")
    for commit_file in commits_dir.glob("*1*"):
        commit_file.unlink()
    assert_matches_sql(job(warehouse, deliver(table, 2)), sql, data_dir)


def test_cleaned_table_ignores_orphan_file_from_failed_task(
    warehouse, deliver, tmp_path
):
    feed = deliver("store_trx", 0)
    n_lines = store.append_cleaned_lines(warehouse, feed, "cleaned").count()
    part_file = next(tmp_path.glob("warehouse/cleaned/part-*"))
    part_file.with_name("part-left-over.parquet").write_bytes(part_file.read_bytes())
    assert store.append_cleaned_lines(warehouse, feed, "cleaned").count() == n_lines > 0


def test_late_and_undated_lines_are_quarantined(warehouse, tmp_path):
    arrivals = {
        "in time": ("01.03.2023", dt.datetime(2023, 3, 8, 23, 59)),
        "too late": ("01.03.2023", dt.datetime(2023, 3, 9)),
        "no day": ("open", dt.datetime(2023, 3, 2)),
    }
    lines = [
        {
            "receipt_id": receipt,
            "product_id": product,
            "delivery_date": day,
            "loaded_at": loaded_at,
            "gross_price": Decimal(2),
        }
        for receipt, (day, loaded_at) in arrivals.items()
        for product in ("P1", "BT1")
    ]
    write_table(tmp_path / "feed" / "1.parquet", lines, STORE_LINES_SCHEMA)
    totals_df = store.close_store_days(
        warehouse, Feed(str(tmp_path / "feed"), STORE_LINES_SCHEMA)
    )

    assert_same_rows(totals_df, [(None, dt.date(2023, 3, 1), 2, 1)])
    quarantined_df = warehouse.table("store_lines_set_aside").select(
        "receipt_id", "delivery_date", "reason"
    )
    assert_same_rows(
        quarantined_df,
        [("too late", "01.03.2023", "late"), ("no day", "open", "undated")],
    )


@pytest.mark.parametrize("in_order", [False, True])
def test_replay_emits_each_row_exactly_once_across_batches(warehouse, frame, in_order):
    timestamps = [
        dt.datetime(2023, 1, 1) + dt.timedelta(hours=7 * n) for n in range(90)
    ]
    source_df = frame(zip(reversed(timestamps)), "at timestamp_ntz").coalesce(1)
    batches = []
    for feed in replay_in_order(source_df, "at") if in_order else [replay(source_df)]:
        stream_df = feed.stream(warehouse.spark)
        process_available(
            warehouse,
            "look",
            stream_df,
            lambda batch_df, _: batches.append(batch_df.collect()),
        )

    emitted = [row.at for batch in batches for row in sorted(batch)]
    assert len(batches) == 3
    assert (emitted if in_order else sorted(emitted)) == timestamps


def test_late_line_rewrites_one_bounded_partition_and_scratch_is_cleaned_up(
    spark, warehouse, tmp_path
):
    def write_receipts(name: str, receipts) -> None:
        lines = [
            {"receipt_id": f"{receipt:04}", "product_id": name} for receipt in receipts
        ]
        write_table(tmp_path / "feed" / f"{name}.parquet", lines, STORE_LINES_SCHEMA)

    def run_and_list_files() -> set[Path]:
        store.assemble_baskets(
            warehouse,
            Feed(str(tmp_path / "feed"), STORE_LINES_SCHEMA, 1),
            partition_receipts=50,
        )
        return set(tmp_path.glob("warehouse/receipt_baskets/*/part-*"))

    scratch_dir = Path(scratch_path(spark, "any")).parent
    scratch_before = set(scratch_dir.iterdir())
    for batch in range(9):
        write_receipts(f"P{batch}", range(120 * batch, 120 * batch + 120))
    files_before = run_and_list_files()
    write_receipts("late", [7])
    (rewritten_partition,) = {
        file.parent for file in run_and_list_files() ^ files_before
    }
    assert spark.read.parquet(str(rewritten_partition)).count() <= 50
    assert set(scratch_dir.iterdir()) == scratch_before


def test_same_day_batch_reads_feeds_once_and_joins_only_new_pairs(
    spark, warehouse, deliver, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    join_row_counts = []
    original_join = channels.many_to_many_join

    @F.udf("boolean", useArrow=False)
    def count_row() -> bool:
        rows_read.add(1)
        return True

    def process_available_spy(warehouse, name, stream_df, write_batch) -> None:
        process_available(
            warehouse,
            name,
            stream_df.filter(count_row.asNondeterministic()()),
            write_batch,
        )

    def join_spy(*args):
        joined_df = original_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(channels, "process_available", process_available_spy)
    monkeypatch.setattr(channels, "many_to_many_join", join_spy)
    matches_df = channels.match_same_day(
        warehouse, deliver("store_trx", 0, 1, 2), deliver("web_trx", 0, 1, 2)
    )

    assert rows_read.value == warehouse.table("channel_lines").count()
    # One join to define the table schema, plus one per micro-batch.
    assert len(join_row_counts) == 1 + 3
    assert sum(join_row_counts) == matches_df.count() > 0


def test_same_day_join_handles_late_duplicate_and_invalid_lines(
    warehouse, tmp_path, without_broadcasts
):
    def make_store_line(
        receipt: str | None, product: str | None, day: str | None
    ) -> dict:
        return {
            "receipt_id": receipt,
            "product_id": "P1",
            "supplier_product_id": product,
            "delivery_date": day,
        }

    def make_web_line(order: int, product: str | None, day: str | None) -> dict:
        return {"order_id": order, "product_id": product, "order_date": day}

    # Synthetic (store lines, web lines) batches. No row in the second batch has a valid join key.
    batches = [
        (
            [make_store_line("early", "7", "1.3.2023")] * 2,
            [make_web_line(1, "", "0001-01-01"), make_web_line(2, "7", "2023-03-01")],
        ),
        (
            [make_store_line("x", None, "1.3.2023"), make_store_line("x", "7", "open")],
            [make_web_line(3, None, "1.3.2023")],
        ),
        ([], [make_web_line(4, "7", "2023-03-01"), make_web_line(5, "7", None)]),
        (
            [
                make_store_line(None, "", "1.1.0001"),
                make_store_line("late", "7", "01.03.2023"),
            ],
            [],
        ),
    ]
    for batch_id, batch in enumerate(batches):
        feeds = []
        for name, lines in zip(("store_trx", "web_trx"), batch):
            write_table(
                tmp_path / name / f"{batch_id}.parquet", lines, TABLE_SCHEMAS[name]
            )
            feeds.append(Feed(str(tmp_path / name), TABLE_SCHEMAS[name]))
        matches_df = channels.match_same_day(warehouse, *feeds)

    expected = [
        (receipt, order) for receipt in ("early", "early", "late") for order in (2, 4)
    ]
    assert_same_rows(
        matches_df.select("receipt_id", "order_id"), [*expected, (None, 1)]
    )
