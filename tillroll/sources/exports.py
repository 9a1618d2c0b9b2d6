"""Parquet and CSV exports for downstream tools. Each task writes its own part files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Escape quotes by doubling them and preserve whitespace in fields. Both differ from Spark's defaults.
RFC_4180 = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep them small.
CSV_ROWS_PER_FILE = 1_000_000
# Also passed to the reader, which would otherwise normalize line breaks inside fields.
CSV_LINE_SEPARATOR = "\n"


def export_parquet(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `output_dir` with `df` as Snappy Parquet, then read it back and return the result."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(
        output_dir, compression="snappy", partitionBy=list(partition_by) or None
    )
    return (
        df.sparkSession.read.schema(df.schema).parquet(output_dir).select(*df.columns)
    )


def export_csv(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with `df` as UTF-8 CSV with headers, then read it back and return the result.

    All values round-trip, including surrounding whitespace and line breaks, except that empty strings become null.
    """
    csv_options = RFC_4180 | {"header": True, "lineSep": CSV_LINE_SEPARATOR}
    df.write.mode("overwrite").options(
        **csv_options, maxRecordsPerFile=CSV_ROWS_PER_FILE
    ).csv(output_dir)
    return (
        df.sparkSession.read.options(**csv_options, multiLine=True)
        .schema(df.schema)
        .csv(output_dir)
    )
