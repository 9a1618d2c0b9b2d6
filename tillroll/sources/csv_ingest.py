"""Ingest CSV exports, mapping fields to typed columns by header name."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructField, StructType

from tillroll.functions.amounts import parse_amount
from tillroll.functions.dates import parse_day
from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.literals import array_literal
from tillroll.functions.records import has_unclosed_quote, is_data_record
from tillroll.schemas import TEXT, UNIT_FACTORS_SCHEMA, ExportFormat
from tillroll.sources import files
from tillroll.sources.dataset import create_literal_table
from tillroll.sources.exports import RFC_4180

BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True, order=True)
class CsvSource:
    """A file or directory, identified by its absolute `path`, that belongs to one shard of an export.

    If `record_end` is None, any standard line ending terminates a record. If `header` is None, each file
    is scanned to detect its header and whether it has multiline records (`spans_lines`).
    """

    shard: str
    path: str
    record_end: str | None = None
    header: str | None = None
    spans_lines: bool = False


@dataclass(frozen=True)
class MissingHeaderFields:
    """Expected fields missing from a source's header. Their columns are loaded as null."""

    shard: str
    path: str
    missing: tuple[str, ...]


def find_sources(
    spark: SparkSession, path: str, record_end: str | None = None
) -> list[CsvSource]:
    """List the sources at `path`: a single file, or a directory with one file or subdirectory per shard.

    The shard name comes from its file (`A-F.csv`) or directory (`A-F`, `shard=A-F`).
    """
    return sorted(
        CsvSource(
            (
                unquote(entry.name.removeprefix("shard="))
                if entry.is_folder
                else entry.name.partition(".")[0]
            ),
            entry.path,
            record_end,
        )
        for entry in files.list_entries(spark, path)
    )


def read_export(
    spark: SparkSession,
    sources: Sequence[CsvSource],
    export: ExportFormat,
    keep_further: bool = False,
) -> tuple[DataFrame, list[MissingHeaderFields]]:
    """Read the sources and return typed rows with a `shard` column, plus any missing header fields.

    Fields are matched by header name, so their order may differ between files. Empty lines and exact
    duplicates of the header are skipped; every other record yields one row. Empty, missing and unparseable
    fields become null and extra fields are ignored. With `keep_further`, unmapped header fields are appended
    as string columns. There is no schema inference, so codes keep their leading zeros. Files with the same
    layout are read in one scan, and large files are split across tasks unless they have multiline records.
    """
    dfs, header_issues = [], []
    for source_group in _group_by_layout(spark, sources, export.encoding):
        header_names = next(csv.reader([source_group[0].header]), [])
        if missing := tuple(name for name in export.fields if name not in header_names):
            header_issues += [
                MissingHeaderFields(source.shard, source.path, missing)
                for source in source_group
            ]
        dfs.append(
            _parse_records(
                _read_raw_records(spark, source_group, export.encoding),
                header_names,
                export,
                keep_further,
            )
        )
    if not dfs:
        return (
            create_literal_table(
                spark, [], StructType([StructField("shard", TEXT), *export.schema])
            ),
            header_issues,
        )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs),
        header_issues,
    )


def read_records(
    spark: SparkSession, sources: Sequence[CsvSource], encoding: str
) -> DataFrame:
    """Read the sources' unparsed data records as `shard`, `header_text` and `record_bytes`."""
    empty_df = create_literal_table(
        spark,
        [],
        StructType.fromDDL("shard string, header_text string, record_bytes binary"),
    )
    dfs = (
        _read_raw_records(spark, source_group, encoding).select(
            "shard", F.lit(source_group[0].header), F.encode("record", encoding)
        )
        for source_group in _group_by_layout(spark, sources, encoding)
    )
    return reduce(DataFrame.union, dfs, empty_df)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    encoding: str = "UTF-8",
    record_end: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory with a header row. Multiline fields are supported.

    Without a `schema`, columns are named from the header and read as strings, which preserves leading
    zeros in codes. `infer_types` enables schema inference, at the cost of a second pass over the files.
    """
    return spark.read.options(**RFC_4180, header=True, multiLine=True).csv(
        path,
        schema=schema,
        inferSchema=infer_types,
        encoding=encoding,
        lineSep=record_end,
    )


def read_unit_factors(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header and two columns: a `unit` label and its conversion `factor`."""
    return read_csv(spark, path, UNIT_FACTORS_SCHEMA)


def _group_by_layout(
    spark: SparkSession, sources: Sequence[CsvSource], encoding: str
) -> list[list[CsvSource]]:
    """Resolve unknown headers and group the sources by layout so each group can be read in one scan."""
    resolved = [source for source in sources if source.header is not None]
    unresolved = defaultdict(list)
    for source in sources:
        if source.header is None:
            unresolved[source.record_end].append(source)
    sources_by_layout = defaultdict(list)
    for source in resolved + [
        file
        for group in unresolved.values()
        for file in _scan_file_headers(spark, group, encoding)
    ]:
        sources_by_layout[source.header, source.record_end, source.spans_lines].append(
            source
        )
    return list(sources_by_layout.values())


def _scan_file_headers(
    spark: SparkSession, sources: Sequence[CsvSource], encoding: str
) -> list[CsvSource]:
    """Return each non-empty file as a source with its header, using one scan that collects one row per file."""
    header_rows = (
        spark.read.text(
            _escape_glob_paths(sources),
            lineSep=sources[0].record_end,
            recursiveFileLookup=True,
        )
        .filter("value != ''")
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            _decode_value(encoding).alias("line"),
        )
        .withColumn("place", F.monotonically_increasing_id())
        .filter(F.expr("file_block_start = 0") | has_unclosed_quote(F.col("line")))
        .groupBy("file_path")
        .agg(
            F.min_by("line", F.struct("file_block_start", "place")),
            F.bool_or(has_unclosed_quote(F.col("line"))),
        )
        .collect()
    )
    sources_by_path = _index_by_path(sources)
    return sorted(
        replace(
            _find_source_for_file(sources_by_path, uri),
            path=unquote(uri),
            header=header.removeprefix(BYTE_ORDER_MARK),
            spans_lines=is_multiline,
        )
        for uri, header, is_multiline in header_rows
    )


def _read_raw_records(
    spark: SparkSession, sources: Sequence[CsvSource], encoding: str
) -> DataFrame:
    """Read the `shard` and raw text of each data `record` from sources that share a layout."""
    paths = _escape_glob_paths(sources)
    layout = sources[0]
    if layout.spans_lines:
        # With a single-field schema, multi-field records are malformed and land intact in the corrupt record column.
        reader = spark.read.options(
            **RFC_4180,
            multiLine=True,
            encoding=encoding,
            columnNameOfCorruptRecord="whole",
        )
        raw_df = reader.csv(
            paths, "single string, whole string", lineSep=layout.record_end
        )
        record = F.expr(
            """coalesce(whole, '"' || replace(coalesce(single, ''), '"', '""') || '"')"""
        )
    else:
        raw_df, record = spark.read.text(
            paths, lineSep=layout.record_end, recursiveFileLookup=True
        ), _decode_value(encoding)
    records = raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        evaluate_once(record).alias("record"),
    ).filter(
        is_data_record(F.col("record"), F.lit(layout.header))
        & (F.col("record") != BYTE_ORDER_MARK + layout.header)
    )
    if len({source.shard for source in sources}) == 1:
        return records.select(F.lit(layout.shard).alias("shard"), "record")
    # The lookup has one entry per file, so it is no larger than the file listing Spark already holds for the scan.
    sources_by_path = _index_by_path(sources)
    entries = [
        {
            "file": _normalize_uri(uri),
            "shard": _find_source_for_file(sources_by_path, uri).shard,
        }
        for uri in raw_df.inputFiles()
    ]
    shard_lookup = spark.range(1, numPartitions=1).select(
        F.inline(array_literal(entries, "struct<file: string, shard: string>"))
    )
    return records.join(F.broadcast(shard_lookup), "file", "left").select(
        "shard", "record"
    )


def _parse_records(
    records: DataFrame,
    header_names: list[str],
    export: ExportFormat,
    keep_further: bool,
) -> DataFrame:
    schema_ddl = ", ".join(
        f"field_{index} string" for index in range(max(1, len(header_names)))
    )

    def get_field(name: str) -> Column:
        return (
            F.col(f"fields.field_{header_names.index(name)}")
            if name in header_names
            else F.lit(None).cast(TEXT)
        )

    columns = [
        _cast_column(get_field(name), target_field)
        for name, target_field in export.fields.items()
    ]
    used_names = {"", "shard", *export.schema.names}
    for name in dict.fromkeys(header_names) if keep_further else ():
        if name not in export.fields:
            unique_name = name
            while unique_name.lower() in used_names:
                unique_name += "_"
            used_names.add(unique_name.lower())
            columns.append(get_field(name).alias(unique_name))
    return records.withColumn(
        "fields", F.from_csv("record", schema_ddl, RFC_4180)
    ).select("shard", *columns)


def _cast_column(column: Column, target_field: StructField) -> Column:
    if isinstance(target_field.dataType, DateType):
        return parse_day(column).alias(target_field.name)
    if isinstance(target_field.dataType, DecimalType):
        return parse_amount(column, target_field.dataType).alias(target_field.name)
    return column.alias(target_field.name)


def _decode_value(encoding: str) -> Column:
    if encoding.upper() == "UTF-8":
        return F.make_valid_utf8("value")
    return F.decode(F.col("value").cast("binary"), encoding)


def _escape_glob_paths(sources: Sequence[CsvSource]) -> list[str]:
    """Return the source paths with glob metacharacters escaped so Spark treats them literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", source.path) for source in sources]


def _index_by_path(sources: Sequence[CsvSource]) -> dict[str, CsvSource]:
    return {_normalize_uri(source.path).rstrip("/"): source for source in sources}


def _find_source_for_file(
    sources_by_path: dict[str, CsvSource], file_uri: str
) -> CsvSource:
    """Return the source matching the file or its nearest ancestor directory."""
    path = _normalize_uri(unquote(file_uri))
    while path and path not in sources_by_path:
        path = path.rpartition("/")[0]
    return sources_by_path[path]


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/", 1)
