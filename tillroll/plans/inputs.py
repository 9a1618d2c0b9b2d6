"""Readers for the input tables shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean
from tillroll.sources.dataset import read_table


def store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_trx")


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(store_lines(spark, data_dir))


def web_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_trx")
