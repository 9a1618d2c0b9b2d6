"""Tests for reading source files and writing exports. All file contents are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.datasets import STORE_HEADER, write_dataset
from tillroll.plans.store import unit_factor_lookup
from tillroll.schemas import STORE_EXPORT, STORE_RECORDS_SCHEMA, WEB_EXPORT
from tillroll.sources import landing
from tillroll.sources.basket_files import read_baskets
from tillroll.sources.csv_ingest import (
    find_sources,
    read_csv,
    read_export,
    read_unit_factors,
)
from tillroll.sources.exports import export_csv, export_parquet


def read_store_files(spark, input_dir):
    return read_export(spark, find_sources(spark, str(input_dir)), STORE_EXPORT)


def test_shard_columns_are_matched_by_name_and_decoded_as_latin_1(spark, tmp_path):
    line = '007,0042,"Grün, 3/4""",,01,Zürich,5.3.2021,2,1.50'
    (tmp_path / "A-F.csv").write_bytes(
        "\r\n".join([STORE_HEADER, line, "", STORE_HEADER, line]).encode("latin-1")
    )
    (tmp_path / "G-L.csv").write_text("Produkt,Extra,Beleg\nP1,x,8\n")
    lines_df, header_gaps = read_store_files(spark, tmp_path)

    expected_row = (
        "A-F",
        "007",
        "0042",
        'Grün, 3/4"',
        None,
        "01",
        "Zürich",
        dt.date(2021, 3, 5),
        2,
        Decimal("1.5"),
    )
    assert_same_rows(
        lines_df, [expected_row, expected_row, ("G-L", "8", "P1", *[None] * 7)]
    )
    assert [(gap.shard, gap.missing) for gap in header_gaps] == [
        ("G-L", tuple(STORE_EXPORT.fields)[2:])
    ]


def test_each_file_in_directory_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "A-F").mkdir()
    (tmp_path / "A-F" / "one [1] 5%.csv").write_text("Beleg,Produkt\n1,P\n")
    (tmp_path / "A-F" / "two.csv").write_text("Produkt,Beleg\nQ,2\n")
    (tmp_path / "G L+ü.csv").write_text("Beleg,Produkt\n3,R\n")
    lines_df = read_store_files(spark, tmp_path)[0].select(
        "shard", "receipt_id", "product_id"
    )
    assert_same_rows(
        lines_df, [("A-F", "1", "P"), ("A-F", "2", "Q"), ("G L+ü", "3", "R")]
    )


@pytest.mark.parametrize(
    ("export", "header", "price"),
    [
        (STORE_EXPORT, "Bezeichnung,VerkaufspreisInkl", "gross_price"),
        (WEB_EXPORT, "Product,UnitPrice", "unit_price"),
    ],
    ids=["Latin-1", "UTF-8"],
)
def test_quoted_newline_does_not_split_record(spark, tmp_path, export, header, price):
    names = [f'zwei\nZeilen, "Öl"\n\n {n}' for n in range(60_000)]
    records = ['"' + name.replace('"', '""') + '",9.50' for name in names]
    (tmp_path / "A.csv").write_bytes(
        "\n".join([header, ' 5" Nägel ,1', header, "", "alone", *records]).encode(
            export.encoding
        )
    )
    lines_df, _ = read_export(spark, find_sources(spark, str(tmp_path)), export)
    expected = [
        (' 5" Nägel ', 1),
        ("alone", None),
        *((name, Decimal("9.5")) for name in names),
    ]
    assert_same_rows(lines_df.select("product_name", price), expected)


def test_skips_only_exact_duplicates_of_header(spark, tmp_path):
    (tmp_path / "A.csv").write_text(
        'Beleg,Produkt\n"Beleg",Produkt\nBeleg,Produkt\n \n'
    )
    lines_df = read_store_files(spark, tmp_path)[0]
    assert_same_rows(
        lines_df.select("receipt_id", "product_id"), [("Beleg", "Produkt"), (" ", None)]
    )


def test_files_with_same_header_use_single_scan(spark, tmp_path):
    for i in range(500):
        (tmp_path / f"{i}.csv").write_text(f"Beleg,Produkt\n{i},P\n")
    lines_df = read_store_files(spark, tmp_path)[0].select("shard", "receipt_id")
    assert get_physical_plan(lines_df).count("FileScan") == 1
    assert_same_rows(lines_df, [(str(i), str(i)) for i in range(500)])


def test_extra_columns_can_be_preserved(spark, tmp_path):
    (tmp_path / "A.csv").write_text("Beleg,Kasse Nr.,shard\n1,007,x\n")
    (tmp_path / "B.csv").write_text("Beleg\n2\n")
    lines_df, _ = read_export(
        spark, find_sources(spark, str(tmp_path)), STORE_EXPORT, keep_further=True
    )
    assert_same_rows(
        lines_df.select("shard", "`Kasse Nr.`", "shard_"),
        [("A", "007", "x"), ("B", None, None)],
    )


def test_large_file_is_split_across_partitions_without_data_loss(spark, tmp_path):
    (tmp_path / "A-F.csv").write_text(
        "Produkt,Beleg\n" + "".join(f"P,{n}\n" for n in range(3000))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = (
            read_store_files(spark, tmp_path)[0]
            .selectExpr("int(receipt_id)", "spark_partition_id()")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(receipt_id for receipt_id, _ in rows) == list(range(3000))
    assert len({partition_id for _, partition_id in rows}) > 3


def test_landed_files_have_header_and_malformed_record_stays_one_row(frame, tmp_path):
    # The record with the unclosed quote is intentionally malformed.
    raw_records = ['0,"never closed', *(f"{n},Öl" for n in range(1, 60))]
    records_df = frame(
        [
            (n, "A-F", STORE_HEADER, text.encode("latin-1"))
            for n, text in enumerate(raw_records)
        ],
        STORE_RECORDS_SCHEMA,
    )
    sources = landing.land_csv(records_df, STORE_EXPORT, str(tmp_path / "landed"))

    contents = [
        path.read_bytes().decode("latin-1") for path in tmp_path.rglob("part-*")
    ]
    assert contents and all(text.startswith(STORE_HEADER + "\n") for text in contents)
    lines_df, _ = read_export(records_df.sparkSession, sources, STORE_EXPORT)
    assert_same_rows(lines_df.select("receipt_id"), [(str(n),) for n in range(60)])
    assert lines_df.filter("product_id = 'Öl'").count() == 59


def test_csv_export_round_trips(frame, tmp_path):
    rng = random.Random(0)
    alphabet = 'a", \\#ü\t\n\r\x00\ufeff😀'
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3))
        for _ in range(2000)
    ]
    rows += [(None, None, None), ("a", "b", "c")]
    exported_df = export_csv(
        frame(rows, "a string, b string, c string"), str(tmp_path / "out")
    )

    assert_same_rows(
        exported_df, [tuple(value or None for value in row) for row in rows]
    )
    assert all(
        path.read_bytes().startswith(b"a,b,c\n") for path in tmp_path.rglob("part-*")
    )


def test_parquet_export_uses_snappy_and_overwrites_existing_output(frame, tmp_path):
    output_dir = str(tmp_path / "out")
    export_parquet(frame([("old", 1)], "shard string, n int"), output_dir, ["shard"])
    assert collect_rows(
        export_parquet(
            frame([("007", 2)], "shard string, n int"), output_dir, ["shard"]
        )
    ) == [("007", 2)]
    (path,) = tmp_path.rglob("part-*")
    assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"


def test_read_csv_returns_strings_unless_schema_inference_is_enabled(spark, tmp_path):
    path = tmp_path / "places.csv"
    path.write_text("code,town\n0100,Au\n")
    assert collect_rows(read_csv(spark, str(path))) == [("0100", "Au")]
    assert read_csv(spark, str(path), infer_types=True).dtypes == [
        ("code", "int"),
        ("town", "string"),
    ]


def test_unit_factors_can_be_loaded_from_csv(spark, tmp_path):
    path = tmp_path / "units.csv"
    path.write_text("Mengeneinheit,Factor\n1000 St,1000\nkg,1\n")
    lines = [
        {"product_id": "P", "unit": unit, "quantity": Decimal(2)}
        for unit in ("1000 St", "1000St", "kg", "Kg")
    ]
    result_df = unit_factor_lookup(
        spark, str(write_dataset(tmp_path, {"store_trx": lines})), factors_csv=str(path)
    )
    expected = [("1000 St", 2000), ("1000St", None), ("kg", 2), ("Kg", None)]
    assert_same_rows(result_df.select("unit", "base_quantity"), expected)

    path.write_text("unit,factor\n007 ,100\n")
    assert collect_rows(read_unit_factors(spark, str(path))) == [("007 ", 100)]


def test_read_baskets_parses_blank_line_as_empty_basket(spark, tmp_path):
    path = tmp_path / "baskets.txt"
    path.write_bytes(b"b a  b\r\n\n c\n")
    assert collect_rows(read_baskets(spark, str(path))) == [
        (("b", "a", "b"),),
        ((),),
        (("c",),),
    ]
