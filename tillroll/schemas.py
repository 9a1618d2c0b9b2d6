"""Input table schemas and source CSV export formats."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
QUANTITY = DecimalType(18, 3)
MONEY = DecimalType(18, 4)
QUANTITY_SUM = DecimalType(28, 3)
MONEY_SUM = DecimalType(28, 4)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STORE_LINES_SCHEMA = build_schema(
    receipt_id=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    supplier_product_id=TEXT,
    store_id=TEXT,
    store_name=TEXT,
    delivery_date=TEXT,
    quantity=QUANTITY,
    gross_price=MONEY,
    unit=TEXT,
    customer_id=LongType(),
    shard=TEXT,
    loaded_at=TimestampNTZType(),
)
WEB_LINES_SCHEMA = build_schema(
    order_id=LongType(),
    product_id=TEXT,
    product_name=TEXT,
    order_date=TEXT,
    quantity=QUANTITY,
    unit_price=MONEY,
    line_revenue=MONEY,
    delivery_method=TEXT,
    customer_id=LongType(),
    postcode=TEXT,
    loaded_at=TimestampNTZType(),
)
STORE_RECORDS_SCHEMA = build_schema(
    line_id=LongType(), shard=TEXT, header_text=TEXT, record_bytes=BinaryType()
)
WEB_RECORDS_SCHEMA = build_schema(
    line_id=LongType(), header_text=TEXT, record_text=TEXT
)
BASKET_LINES_SCHEMA = build_schema(line_id=LongType(), line_text=TEXT)
PEOPLE_SCHEMA = build_schema(id=LongType(), name=TEXT, age=IntegerType())
PEOPLE_LINKS_SCHEMA = build_schema(src=LongType(), dst=LongType(), relationship=TEXT)
POSTCODES_SCHEMA = build_schema(postcode=TEXT, town=TEXT, province=TEXT)
UNIT_FACTORS_SCHEMA = build_schema(unit=TEXT, factor=IntegerType())

TABLE_SCHEMAS = {
    "store_trx": STORE_LINES_SCHEMA,
    "web_trx": WEB_LINES_SCHEMA,
    "store_csv": STORE_RECORDS_SCHEMA,
    "web_csv": WEB_RECORDS_SCHEMA,
    "web_baskets": BASKET_LINES_SCHEMA,
    "people": PEOPLE_SCHEMA,
    "people_links": PEOPLE_LINKS_SCHEMA,
    "postcodes": POSTCODES_SCHEMA,
    "unit_factors": UNIT_FACTORS_SCHEMA,
}


@dataclass(frozen=True)
class ExportFormat:
    """A CSV export's encoding and its mapping from header names to typed columns.

    `captured` is the schema of the export's raw table, whose last column holds the unparsed record.
    """

    name: str
    encoding: str
    fields: Mapping[str, StructField]
    captured: StructType
    is_sharded: bool = False

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields.values()))


# Header names as exported by the point-of-sale system.
STORE_EXPORT = ExportFormat(
    "store",
    "ISO-8859-1",
    {
        "Beleg": StructField("receipt_id", TEXT),
        "Produkt": StructField("product_id", TEXT),
        "Bezeichnung": StructField("product_name", TEXT),
        "Lieferantenprodukt-Nummer": StructField("supplier_product_id", TEXT),
        "Mandant": StructField("store_id", TEXT),
        "MandantName": StructField("store_name", TEXT),
        "Lieferdatum": StructField("delivery_date", DateType()),
        "Liefermenge": StructField("quantity", QUANTITY),
        "VerkaufspreisInkl": StructField("gross_price", MONEY),
    },
    captured=STORE_RECORDS_SCHEMA,
    is_sharded=True,
)

# Header names as exported by the web shop.
WEB_EXPORT = ExportFormat(
    "web",
    "UTF-8",
    {
        "ProductId": StructField("product_id", TEXT),
        "Product": StructField("product_name", TEXT),
        "Datum": StructField("order_date", DateType()),
        "OrderQuantity": StructField("quantity", QUANTITY),
        "UnitPrice": StructField("unit_price", MONEY),
        "ProduktUmsatz": StructField("line_revenue", MONEY),
        "Liefermethode": StructField("delivery_method", TEXT),
    },
    captured=WEB_RECORDS_SCHEMA,
)
