"""Tests for the side outputs and validation checks of the batch jobs. All input is synthetic."""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import (
    STORE_HEADER,
    WEB_HEADER,
    generate_edge_case_tables,
    write_table,
)
from tests.stopping import stop_at
from tillroll import cli
from tillroll.errors import DataCheckError
from tillroll.jobs import basket_mining, store_loads, store_sales
from tillroll.schemas import STORE_LINES_SCHEMA, STORE_RECORDS_SCHEMA, WEB_LINES_SCHEMA
from tillroll.sources.basket_files import read_baskets
from tillroll.sources.warehouse import Warehouse

LINES_SCHEMA = "receipt_id string, product_id string"
RECEIPTS = [
    ("1", "a"),
    ("1", "b"),
    ("2", "a"),
    ("2", "b"),
    ("2", "b"),
    ("3", "a"),
    (None, "c"),
]


@pytest.fixture
def shards(tmp_path):
    shards_dir = tmp_path / "shards"
    shards_dir.mkdir()
    (shards_dir / "A-F.csv").write_text(
        f"{STORE_HEADER}\n1,P1,,,,Au,5.3.2021,2,1.255\n1,BT1,,,,Au,5.3.2021,1,99\n"
    )
    (shards_dir / "G-L.csv").write_text("VerkaufspreisInkl,Produkt,Beleg\n0.5,P2,1\n")
    return str(shards_dir)


def test_load_shards_writes_table_per_shard_and_reports_missing_columns(
    warehouse, shards, caplog
):
    for _ in range(2):
        result = store_sales.load_shards(warehouse, shards)
    assert result.lines.count() == 3
    assert {
        shard: warehouse.table(name).count()
        for shard, name in result.shard_tables.items()
    } == {"A-F": 2, "G-L": 1}
    assert [gap.shard for gap in result.gaps] == ["G-L"]
    assert "G-L.csv lacks Bezeichnung" in caplog.text


def test_store_job_recovers_from_interruption_and_is_idempotent(warehouse, shards):
    with stop_at(Warehouse, "_rename", 2):
        store_sales.run_store_job(warehouse, shards)
    for _ in range(2):
        assert_same_rows(
            store_sales.run_store_job(warehouse, shards),
            [
                ("day_product", "P1", dt.date(2021, 3, 5), Decimal("1.255"), 2),
                ("day_product", "P2", None, Decimal("0.5"), None),
                ("product", "P1", None, Decimal("1.26"), None),
                ("product", "P2", None, Decimal("0.5"), None),
                ("store", "Au", None, 1, None),
                ("store", None, None, 1, None),
            ],
        )
        exported_df = warehouse.spark.read.parquet(
            warehouse.path(store_sales.EXPORT_FOLDER)
        )
        assert_same_rows(exported_df.select("product_id"), [("P1",), ("P2",)])
        assert_same_rows(exported_df, warehouse.table(store_sales.LINES_TABLE))


def test_quarantine_keeps_raw_bytes_and_first_rejection_reason(warehouse, frame):
    # All but the last three records are intentionally malformed.
    expected_reasons = {
        '1,P,"Öl,,,,x,y,z': "quoting",
        "1,P,Öl": "field_count",
        '"",P,,,,,x,y,z': "missing_key",
        "1,P,,,,,31.02.2021,y,z": "date",
        '1,P,,,,,1.2.2021,1,"12,50"': "amount",
        '1,P,,,,,"1.2.2021","1",2': None,
        STORE_HEADER: None,
        "": None,
    }
    records = [
        (n, "A-F", STORE_HEADER, text.encode("latin-1"))
        for n, text in enumerate(expected_reasons)
    ]
    quarantine_df = store_sales.quarantine_invalid_records(
        warehouse, frame(records, STORE_RECORDS_SCHEMA)
    )
    actual_reasons = {
        row.record_bytes.decode("latin-1"): row.reason
        for row in quarantine_df.collect()
    }
    assert actual_reasons == {
        text: reason for text, reason in expected_reasons.items() if reason
    }


@pytest.mark.parametrize(
    "merge", [store_loads.merge_daily_sales, store_loads.merge_product_master]
)
def test_incremental_merge_is_idempotent_and_order_independent(warehouse, frame, merge):
    lines_df = frame(generate_edge_case_tables()["store_trx"], STORE_LINES_SCHEMA)
    loads = dict(
        store_loads.split_into_loads(
            lines_df, [dt.date(2023, 7, 1), dt.date(2024, 1, 1)]
        )
    )
    for run_id in (3, 1, 3, 2, 1):
        incremental_df = merge(warehouse, run_id, loads[run_id])
    full_load_df = merge(Warehouse.temporary(warehouse.spark), 1, lines_df)
    assert_same_rows(incremental_df.drop("last_run"), full_load_df.drop("last_run"))


def test_store_basket_job_saves_itemsets_rules_and_predictions(warehouse, frame):
    warehouse.save(frame(RECEIPTS, LINES_SCHEMA), "lines")
    tables = basket_mining.run_store_basket_job(
        warehouse, "lines", support=0.5, confidence=0.6
    )
    assert_same_rows(tables.itemsets, [(["a"], 3), (["b"], 2), (["a", "b"], 2)])
    assert_same_rows(
        tables.rules, [(["a"], "b", 2 / 3, 1.0, 2 / 3), (["b"], "a", 1.0, 1.0, 2 / 3)]
    )
    assert_same_rows(
        tables.predictions,
        [("1", ["a", "b"], []), ("2", ["a", "b"], []), ("3", ["a"], ["b"])],
    )


def test_rule_network_job_saves_rules_edges_and_nodes(warehouse, frame):
    warehouse.save(frame(RECEIPTS, LINES_SCHEMA), "lines")
    tables = basket_mining.run_rule_network_job(warehouse, "lines", cut=0.7)
    assert_same_rows(tables.rules, [("a", None, "b", 2 / 3), ("b", None, "a", 1.0)])
    assert_same_rows(tables.edges, [("b", "a", 1.0)])
    assert_same_rows(tables.nodes, [("a", "a", "a"), ("b", "b", "b")])


def test_rule_network_job_rejects_invalid_thresholds_and_uncleaned_lines(
    warehouse, frame
):
    warehouse.save(frame([("1", "BT1")], LINES_SCHEMA), "lines")
    with pytest.raises(ValueError, match="cut"):
        basket_mining.run_rule_network_job(warehouse, "lines", cut=2)
    with pytest.raises(DataCheckError, match="BT1"):
        basket_mining.run_rule_network_job(warehouse, "lines")


def test_exported_receipts_can_be_mined_as_basket_file(warehouse, frame, caplog):
    caplog.set_level(logging.INFO, "tillroll")
    basket_mining.export_basket_file(warehouse, frame(RECEIPTS, LINES_SCHEMA))
    baskets_dir = warehouse.path(basket_mining.BASKET_FILE_FOLDER)
    assert_same_rows(
        read_baskets(warehouse.spark, baskets_dir),
        [(["a", "b"],), (["a", "b"],), (["a"],)],
    )

    tables = basket_mining.run_web_basket_job(
        warehouse, baskets_dir, support=0.5, confidence=0.9
    )
    assert tables.n_baskets == 3 and "read 3 baskets" in caplog.text
    assert_same_rows(
        tables.itemsets.select("itemset_text"),
        [("[a], 3",), ("[b], 2",), ("[a,b], 2",)],
    )
    assert collect_rows(tables.rules.select("rule_text")) == [("[b]=> [a],1.0",)]


def test_cli_builds_rule_network_from_csv_shards(spark, shards, tmp_path):
    output_dir = tmp_path / "out"
    cli.main(["store-sales", "--input", shards, "--warehouse", str(output_dir)])
    cli.main(
        [
            "rule-network",
            "--input",
            str(output_dir / store_sales.EXPORT_FOLDER),
            "--warehouse",
            str(output_dir),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(output_dir / "network_edges")),
        [("P1", "P2", 1.0), ("P2", "P1", 1.0)],
    )


def test_cli_runs_web_sales_and_streaming_jobs(spark, tmp_path):
    output_dir = tmp_path / "out"
    orders_csv = tmp_path / "orders.csv"
    postcodes_csv = tmp_path / "places.csv"
    orders_csv.write_text(
        f"{WEB_HEADER}\n007,Öl,2021-03-05,2,1.5,3,parcel\n", encoding="utf-8-sig"
    )
    postcodes_csv.write_text("postcode,town\n0100,Au\n")
    cli.main(
        [
            "web-sales",
            "--input",
            str(orders_csv),
            "--postcodes",
            str(postcodes_csv),
            "--warehouse",
            str(output_dir),
        ]
    )
    assert collect_rows(spark.read.parquet(str(output_dir / "postcodes"))) == [
        ("0100", "Au")
    ]
    assert ("product", "007", None, 3, 2, 1) in collect_rows(
        spark.read.parquet(str(output_dir / "web_reports"))
    )

    write_table(
        tmp_path / "feed" / "1.parquet", [{"order_id": 1}] * 2, WEB_LINES_SCHEMA
    )
    cli.main(
        [
            "stream",
            "drop-web-repeats",
            "--input",
            str(tmp_path / "feed"),
            "--warehouse",
            str(output_dir),
        ]
    )
    assert spark.read.parquet(str(output_dir / "web_lines_distinct")).count() == 1


def test_cli_lists_and_runs_queries(spark, data_root, capsys):
    cli.main(["list"])
    assert "graph_pagerank" in capsys.readouterr().out
    cli.main(["query", "prefix_audit", "--data", str(data_root / "sf0.001")])
    assert "remainder" in capsys.readouterr().out


def test_cli_saves_side_outputs(spark, shards, data_root, tmp_path):
    (tmp_path / "shards" / "M-N.csv").write_text("Beleg,Produkt,Kasse\n2,P3,07\n")
    output_dir = tmp_path / "out"
    query_output_dir = tmp_path / "kept"
    cli.main(
        [
            "store-sales",
            "--input",
            shards,
            "--warehouse",
            str(output_dir),
            "--shard-tables",
            "--quarantine",
            "--keep-columns",
        ]
    )
    (first_shard_dir,) = output_dir.glob("store_lines_a_f_*")
    assert spark.read.parquet(str(first_shard_dir)).count() == 2
    quarantine_df = spark.read.parquet(
        str(output_dir / store_sales.QUARANTINE_TABLE)
    ).select("shard", "reason")
    assert_same_rows(quarantine_df, [("G-L", "date"), ("M-N", "date")])
    assert_same_rows(
        spark.read.parquet(str(output_dir / store_sales.EXPORT_FOLDER))
        .select("Kasse")
        .dropna(),
        [("07",)],
    )

    query_args = [
        "query",
        "store_csv_validation",
        "--data",
        str(data_root / "sf0.001"),
        "--warehouse",
        str(query_output_dir),
    ]
    cli.main(query_args)
    assert (
        spark.read.parquet(str(query_output_dir / store_sales.QUARANTINE_TABLE)).count()
        > 0
    )
    with pytest.raises(SystemExit, match="exists already"):
        cli.main(query_args)
