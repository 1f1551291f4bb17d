"""Readers for the raw tables the jobs consume, stored as one parquet file or
folder per table below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown available to every job.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"
