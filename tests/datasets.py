"""Small test datasets. All values are synthetic, and most are deliberate edge cases."""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schemas import STORE_EXPORT, TABLE_SCHEMAS, WEB_EXPORT

STORE_HEADER = ",".join(STORE_EXPORT.fields)
WEB_HEADER = ",".join(WEB_EXPORT.fields)

PRODUCT_CODES = [
    "DR1",
    "DR1",
    "DR1",
    "DR2",
    "DR2",
    "GA 7",
    "",
    "bt1",
    " AEC1",
    "ÖL,1",
    "BT1",
    "AEC2",
    "MAT3",
    "VOLG",
    None,
]
NUMBERS = ["0042", "42", "42 ", "", "7", None]
NAMES = [
    "Grün",
    "GRÜN",
    ' 3/4" pipe ',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "",
    None,
]
DATES = [
    *(
        "05.03.2023",
        "5.3.2023",
        "2023-03-05T23:59:00",
        "29.02.2020",
        "1.7.2023 10:00",
        "2023-09-30",
    ),
    *("01.10.2023", "2023-12-31 08:00:00", "06.03.2022", "25.06.2023", "24.06.2023"),
    *(
        "31.02.2023",
        "14.03.22",
        "2023-3-5",
        " 05.03.2023",
        "05.03.2023x",
        "01.01.0000",
        "",
        None,
    ),
]
QUANTITIES = [
    *map(Decimal, ["1", "1", "2", "-1", "0", "0.125", "999999999999999.999"]),
    None,
]
PRICES = [
    *map(
        Decimal,
        [
            "2.5",
            "2.5",
            "0.005",
            "1.4950",
            "-2.5",
            "0",
            "7",
            "9.9",
            "99999999999999.9999",
        ],
    ),
    None,
]
AMOUNT_TEXTS = [
    "1",
    "-2.5",
    "007",
    "0.00005",
    "1.2345",
    "12,50",
    "1e3",
    "+1",
    ".5",
    "5.",
    " 1",
    "9" * 16,
    "",
]
LOAD_TIMES = [
    dt.datetime(2023, 3, 6, 1),
    dt.datetime(2023, 6, 30, 23, 59, 59, 999999),
    dt.datetime(2023, 7, 1),
    dt.datetime(2023, 7, 2),
    dt.datetime(2024, 1, 1),
]


def write_table(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write all input tables as Parquet. Any table missing from `tables` is written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return data_dir


def csv_record(fields: Iterable[str | None]) -> str:
    texts = [field or "" for field in fields]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text
        for text in texts
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate input tables covering nulls, duplicates, near matches, extreme amounts, header drift and skewed keys."""
    rng = random.Random(seed)

    def generate_rows(n_rows: int, **choices: list) -> list[dict]:
        rows = [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(n_rows)
        ]
        return rows + rows[:10] + rows[:1] * (n_rows // 5)

    return {
        "store_trx": generate_rows(
            600,
            receipt_id=[*map(str, range(120)), *["hot"] * 60, "", None, None],
            product_id=PRODUCT_CODES,
            product_name=NAMES,
            supplier_product_id=NUMBERS + [None] * 20 + ["store only"],
            store_id=["01", "01", "1", "", None],
            store_name=["Yard", "Yard", "YARD", "", None],
            delivery_date=DATES,
            quantity=QUANTITIES,
            gross_price=PRICES,
            unit=["kg", "Kg", "100 kg", "sack", None],
            customer_id=[*range(40), *[7] * 20, None],
            shard=["A-F", "S-Z"],
            loaded_at=LOAD_TIMES,
        ),
        "web_trx": generate_rows(
            150,
            order_id=[*range(30), *[3] * 15],
            product_id=NUMBERS + ["web only"],
            product_name=NAMES + ["😀", "￠"],
            order_date=DATES,
            quantity=QUANTITIES,
            unit_price=PRICES,
            line_revenue=PRICES + [Decimal("2.51"), Decimal("2.5101")],
            delivery_method=["parcel", "Parcel", "", None],
            customer_id=[1, None],
            postcode=["0100", "100", " 0100", "9", "", None],
            loaded_at=LOAD_TIMES,
        ),
        "store_csv": [
            {
                "line_id": line_id,
                "shard": shard,
                "header_text": header,
                "record_bytes": record.encode("latin-1"),
            }
            for line_id, (header, record) in enumerate(
                _generate_csv_records(rng, list(STORE_EXPORT.fields))
            )
            for shard in [rng.choice(["A-F", "a f/%2Ö", ""])]
        ],
        "web_csv": [
            {"line_id": -line_id, "header_text": header, "record_text": record}
            for line_id, (header, record) in enumerate(
                _generate_csv_records(rng, list(WEB_EXPORT.fields))
            )
        ],
        "web_baskets": [
            {
                "line_id": line_id,
                "line_text": " ".join(rng.choices(tokens, k=rng.randrange(6))),
            }
            for tokens in [
                ["a", "a", "b", "B", "", "\t", "c\td", "e\rf", "g\nh", "😀", "￠"]
            ]
            for line_id in range(400)
        ],
        "people": [
            {"id": id, "name": rng.choice(NAMES), "age": rng.choice([-1, 30, None])}
            for id in range(-5, 45)
        ],
        "people_links": generate_rows(
            80,
            src=list(range(-7, 40)),
            dst=[*range(-7, 40), *[3] * 20],
            relationship=[
                "friend",
                "friend",
                "friend",
                "follow",
                "Friend",
                "follow ",
                None,
            ],
        ),
        "postcodes": generate_rows(
            20,
            postcode=["0100", "100", "", "5"],
            town=NAMES,
            province=["West", "East", "", None],
        ),
        "unit_factors": [
            {"unit": "kg", "factor": 1},
            {"unit": "100 kg", "factor": 100},
        ],
    }


def _generate_csv_records(
    rng: random.Random, columns: list[str]
) -> list[tuple[str, str]]:
    """Generate (header, record) pairs for the standard header and a reversed header with one column replaced."""
    values = dict.fromkeys(["Lieferdatum", "Datum"], DATES) | dict.fromkeys(
        ["Bezeichnung", "Product"], NAMES
    )
    values |= {
        "Produkt": PRODUCT_CODES,
        "Beleg": NUMBERS,
        "ProductId": NUMBERS,
        "Mandant": ["01", "2"],
        "Spare": [""],
    }
    records = []
    for layout in (columns, ["Spare", *reversed(columns[:3] + columns[4:])]):
        header = ",".join(layout)
        raw_records = ["", header, header + ",x", " ", ",", '""', "#note"]
        for _ in range(120):
            fields = [rng.choice(values.get(column, AMOUNT_TEXTS)) for column in layout]
            raw_records.append(
                csv_record(
                    rng.choice([fields] * 8 + [fields[:4], [*fields, "surplus"]])
                )
            )
        records += [(header, record) for record in raw_records + raw_records[-3:]]
    return records
