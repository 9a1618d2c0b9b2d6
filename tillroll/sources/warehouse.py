"""Catalog tables that persist data between jobs."""

from __future__ import annotations

import atexit
import hashlib
import json
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.concurrency import run_concurrently
from tillroll.errors import MissingTableError
from tillroll.sources import files
from tillroll.sources.scratch import scratch_path

WAREHOUSE_CONFIG_KEY = "spark.tillroll.warehouse"


class Warehouse:
    """A catalog database of external Parquet tables under one root directory.

    Because the tables are external, renames and drops are metadata-only operations: no files are moved,
    which matters on object storage, and none are deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = database or f"tillroll_{_digest(self.root)}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {_text(self.root)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse in the scratch directory that lasts until the application exits."""
        warehouse = cls(spark, scratch_path(spark, "warehouse"))
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._drop_own_database)
        return warehouse

    @classmethod
    def for_query(cls, spark: SparkSession) -> Warehouse:
        """Return the warehouse for built-in queries: the one set by `WAREHOUSE_CONFIG_KEY`, or a temporary one."""
        root = spark.conf.get(WAREHOUSE_CONFIG_KEY, None)
        return cls(spark, root) if root else cls.temporary(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Refresh and read the table, so the result includes the latest streaming writes."""
        if not self.exists(name):
            raise MissingTableError(f"there is no table {self.qualified(name)}")
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def save(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return the saved table."""
        return self._save_at(df, name, self.path(name), partition_by)

    def save_all(self, **dfs: DataFrame) -> list[DataFrame]:
        """Save several independent tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.save, df, name) for name, df in dfs.items())
        )

    def attach(self, name: str, location: str) -> DataFrame:
        """Register existing Parquet files as an external table without copying them."""
        self._drop(name)
        return self.spark.catalog.createTable(
            self.qualified(name), files.qualify_path(self.spark, location), "parquet"
        )

    def ensure(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create a table for incremental writes if it does not exist, recovering any files from earlier runs."""
        if self.exists(name):
            return
        has_files = files.exists(self.spark, self.path(name))
        files.make_folder(self.spark, self.path(name))
        columns_ddl = ", ".join(
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({columns_ddl}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION {_text(self.path(name))}"
        )
        if has_files and partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(name))

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        """Overwrite only the partitions present in `df`. The table must have been created by `ensure`."""
        columns = self.spark.table(self.qualified(name)).columns
        df.select(*columns).write.insertInto(self.qualified(name), overwrite=True)

    def stage(self, df: DataFrame, target: str) -> DataFrame:
        """Write `df` to the staging table for `target`. `df` may read from `target`."""
        path_a = self.path(f"{target}_a")
        path_b = self.path(f"{target}_b")
        path_a_in_use = self.exists(target) and self._location(target).endswith(
            f"/{target}_a"
        )
        return self._save_at(df, _staged(target), path_b if path_a_in_use else path_a)

    def swap(self, target: str) -> None:
        """Promote the staging table to `target`. If nothing is staged, raise and leave `target` unchanged.

        The old table is kept as a backup until the new one is in place, so an interrupted swap loses
        no data and can be recovered with `resume_swap`.
        """
        if not self.exists(_staged(target)):
            raise MissingTableError(
                f"nothing is staged for {self.qualified(target)}; it stays as it is"
            )
        if self.exists(target):
            self._drop(_retired(target))
            self._rename(target, _retired(target))
        self._rename(_staged(target), target)
        self._drop(_retired(target))

    def resume_swap(self, target: str) -> None:
        """Complete an interrupted swap, or roll it back if the staging table is missing."""
        if not self.exists(_retired(target)):
            return
        if not self.exists(target):
            self._rename(
                _staged(target) if self.exists(_staged(target)) else _retired(target),
                target,
            )
        self._drop(_retired(target))

    def _save_at(
        self, df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        df.write.saveAsTable(
            self.qualified(name),
            "parquet",
            "overwrite",
            partitionBy=list(partition_by) or None,
            path=path,
        )
        return self.spark.table(self.qualified(name))

    def _location(self, name: str) -> str:
        description = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)} AS JSON"
        ).first()[0]
        return json.loads(description)["location"]

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(new_name)}"
        )

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _drop_own_database(self) -> None:
        """Drop a temporary warehouse's database so it is not orphaned in a persistent metastore."""
        if SparkSession.getActiveSession() is not None:
            self.spark.sql(
                f"DROP DATABASE IF EXISTS {_quote_identifier(self.database)} CASCADE"
            )


def table_name(prefix: str, label: str) -> str:
    """Build a valid table name from any label. A hash suffix keeps labels such as `A-F` and `a f` distinct."""
    return (
        f"{prefix}_{re.sub('[^a-z0-9]+', '_', label.lower())[:40]}_{_digest(label)[:6]}"
    )


def _staged(target: str) -> str:
    return f"{target}_staged"


def _retired(target: str) -> str:
    return f"{target}_retired"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
