"""Catalog helpers shared by the jobs that register tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def sql_text(value: str) -> str:
    """A string literal for Spark SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` if missing, at ``location`` when given (else
    under the session's warehouse folder).  An existing database is left
    alone."""
    where = f" LOCATION {sql_text(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
