"""Reader for text files with one basket per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.items import split_items


def read_baskets(
    spark: SparkSession, path: str, separator: str = " ", line_end: str | None = None
) -> DataFrame:
    """Read each line into an `items` array, preserving order and duplicates. A blank line is an empty basket."""
    return spark.read.text(path, lineSep=line_end).select(
        split_items(F.col("value"), separator).alias("items")
    )
