"""Text sources and sinks: lines, whole files, delimited tables, key/value
text output and quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.sources.catalog import ensure_database, sql_text


def file_path_text() -> "F.Column":
    """The scanned file's path as plain text.  Spark reports it
    percent-encoded; '+' is protected so that decoding keeps it."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: (file, line).

    Spark's line reader splits on LF, CRLF and CR and splits large files
    across tasks.
    """
    return (spark.read.text(path)
            .select(file_path_text().alias("file"), F.col("value").alias("line")))


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: (path, content).  Spark's file
    index skips names starting with '_' or '.' and whole-text mode yields no
    row for an empty file; use ``transfer.scan_all_files`` to read every
    file."""
    return (spark.read.text(path, wholetext=True)
            .select(file_path_text().alias("path"), F.col("value").alias("content")))


def scan_delimited(spark: SparkSession, path: str, schema: str, sep: str = "::") -> DataFrame:
    """Typed rows from unquoted text with a (possibly multi-character)
    delimiter.  Empty, missing and malformed fields become null and extra
    fields are dropped."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("quote", "").option("header", "false")
            .option("mode", "PERMISSIVE")
            .csv(path))


def register_delimited_table(spark: SparkSession, database: str, name: str,
                             schema: str, location: str, sep: str = "::",
                             database_location: str | None = None) -> DataFrame:
    """Create ``database`` if missing and register ``database.name`` over the
    text folder ``location`` with a declared schema, replacing an earlier
    registration of that name.  The table is external: dropping it (here or
    later) leaves the files in place."""
    ensure_database(spark, database, database_location)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.sql(
        f"CREATE TABLE `{database}`.`{name}` ({schema}) USING csv "
        f"OPTIONS (sep {sql_text(sep)}, quote '', header 'false', mode 'PERMISSIVE') "
        f"LOCATION {sql_text(location)}")
    return spark.table(f"`{database}`.`{name}`")


def key_value_lines(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Render rows as ``key<TAB>v1 v2 ...`` text lines (column ``line``),
    keeping the key for output placement."""
    rendered = F.concat_ws(" ", *[F.col(v).cast("string") for v in values])
    return df.select(F.col(key), F.concat_ws("\t", F.col(key), rendered).alias("line"))


def write_sorted_text_parts(df: DataFrame, path: str, key: str, parts: int,
                            line: str = "line") -> None:
    """Write ``line`` as ``parts`` text files, rows hash-placed by ``key`` and
    sorted by it within each file.  Fails if ``path`` exists."""
    (df.repartition(parts, F.col(key))
       .sortWithinPartitions(F.col(key))
       .select(line)
       .write.mode("errorifexists").text(path))


def write_text_lines(df: DataFrame, path: str, line: str = "line", separator: str = "\n") -> None:
    """Write one string column as text lines; fails if ``path`` exists.
    Values that hold line breaks need a ``separator`` of their own."""
    df.select(line).write.mode("errorifexists").text(path, lineSep=separator)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write rejected rows to a new parquet table; fails if it exists."""
    df.write.mode("errorifexists").parquet(path)
