"""Parquet tables from a folder of ``<name>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``."""
    return spark.read.parquet(table_path(tables_dir, name))
