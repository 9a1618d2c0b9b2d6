"""Reconstruct the original text files from tables of captured raw records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.errors import DataCheckError
from tillroll.functions.evaluation import evaluate_once
from tillroll.schemas import ExportFormat
from tillroll.sources import files
from tillroll.sources.csv_ingest import CsvSource

# Line separators in order of preference. The fallbacks handle records with embedded newlines.
LINE_SEPARATORS = ("\n", "\r\n", "\x1e\n", "\x1d\n", "\x1c\n")
# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
ROW_NUMBER_BITS = 33


def land_csv(
    records_df: DataFrame, export_format: ExportFormat, output_dir: str
) -> list[CsvSource]:
    """Write an export's captured records as CSV files under `output_dir` and return their `CsvSource`s.

    Each shard gets a directory with one subdirectory per header, and every file starts with its header.
    Records are preserved byte for byte. Each task writes the rows it reads, with no shuffle or sort.
    """
    spark = records_df.sparkSession
    record_column = export_format.captured.names[-1]
    shard = F.col("shard") if export_format.is_sharded else F.lit("")
    layouts = (
        records_df.groupBy(shard.alias("name"), "header_text")
        .agg(_count_separator_collisions(record_column).alias("clashes"))
        .collect()
    )
    line_separator = _choose_line_separator([row.clashes for row in layouts])

    def write_layout(layout_id: int, shard_name: str, header: str) -> CsvSource:
        path = files.qualify_path(
            spark, f"{output_dir}/shard={quote(shard_name, safe='')}/layout={layout_id}"
        )
        line = F.col("line")
        header_bytes = F.encode(F.lit(header + line_separator), export_format.encoding)
        is_first_row = F.monotonically_increasing_id() % 2**ROW_NUMBER_BITS == 0
        layout_df = records_df.filter(
            (shard == shard_name) & (F.col("header_text") == header)
        )
        # The generator also stops Spark from assigning IDs to an in-memory table before it is split into tasks.
        layout_df = layout_df.select(
            evaluate_once(F.col(record_column).cast("binary")).alias("line")
        )
        lines_df = layout_df.select(
            F.when(is_first_row, F.concat(header_bytes, line))
            .otherwise(line)
            .cast("string")
        )
        lines_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
            path, lineSep=line_separator
        )
        return CsvSource(shard_name, path, line_separator, header)

    return run_concurrently(
        spark,
        *(
            partial(write_layout, layout_id, *row[:2])
            for layout_id, row in enumerate(sorted(layouts))
        ),
    )


def land_text(lines_df: DataFrame, column: str, output_dir: str) -> str:
    """Write a column as text files, one line per row, and return the line separator used."""
    line_separator = _choose_line_separator(
        lines_df.agg(_count_separator_collisions(column)).first()
    )
    lines_df.select(column).write.mode("overwrite").text(
        output_dir, lineSep=line_separator
    )
    return line_separator


def _count_separator_collisions(column: str) -> Column:
    """Count the records that contain each of the `LINE_SEPARATORS`."""
    text = F.col(column).cast("string")
    return F.array(
        *(
            F.count_if(text.contains("\n") & text.contains(sep))
            for sep in LINE_SEPARATORS
        )
    )


def _choose_line_separator(collision_counts: Sequence[Sequence[int]]) -> str:
    for index, line_separator in enumerate(LINE_SEPARATORS):
        if not any(counts[index] for counts in collision_counts):
            return line_separator
    raise DataCheckError(
        "the records contain every supported record end, so no text file can hold them"
    )
