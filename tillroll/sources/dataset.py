"""Helpers for a dataset directory with one Parquet file or subdirectory per input table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan to avoid starting a Python worker."""
    if not rows:
        return spark.range(0).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
    row_structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*row_structs)))
