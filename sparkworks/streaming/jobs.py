"""Streaming versions of the batch jobs.

Each job reads a folder that files keep arriving in (parquet files with the
batch table's columns), keeps its aggregate in Spark's state store, and
upserts changed keys into a keyed result table (:mod:`.keyed_table`).  The
checkpoint folder holds the progress: stopping and restarting a job resumes
at the first file not yet committed and neither loses nor repeats input.
Rejected input goes to a quarantine folder through Spark's file sink, which
commits each micro-batch exactly once.

``start_*`` functions return the running queries; :func:`run_until_caught_up`
processes everything present and stops, which is how batch schedulers drive
them.  After the input is processed, each table equals its batch job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkworks.plans.cells import rejection_reason, resolve_cells
from sparkworks.plans.text_index import word_tokens
from sparkworks.plans.traffic import FIRST_MS, LAST_MS, parse_flow_lines
from sparkworks.streaming.compacted_table import CompactedTable
from sparkworks.streaming.keyed_table import batch_writer, create_keyed_table, read_keyed_table

FLOW_LINES_SCHEMA = "log_file STRING, line_no BIGINT, line STRING"
DOC_FILES_SCHEMA = "path STRING, content STRING"
RATINGS_SCHEMA = "userid BIGINT, movieid BIGINT, rate DOUBLE, times STRING"
MUTATIONS_SCHEMA = ("seq BIGINT, op STRING, row_key STRING, family STRING, qualifier STRING, "
                    "value STRING, ts TIMESTAMP")

TOTALS_SCHEMA = "subscriber STRING, up BIGINT, down BIGINT, total BIGINT"
WORDS_SCHEMA = "word STRING, n BIGINT"
MOVIES_SCHEMA = "movieid BIGINT, ratings BIGINT, valued BIGINT, value_sum DOUBLE"
# How far a log line's time may lie ahead of the clock.
AHEAD_MS = 86_400_000
HOURLY_SCHEMA = "hour TIMESTAMP, lines BIGINT, up BIGINT, down BIGINT, total BIGINT"
CELL_LOG_SCHEMA = "kind STRING, row_key STRING, family STRING, qualifier STRING, value STRING, seq BIGINT"


@dataclass
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress."""
    source: str
    table: str
    checkpoint: str
    quarantine: str | None = None


def _source(spark: SparkSession, path: str, schema: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(path))


def _upsert(agg: DataFrame, paths: StreamPaths, name: str, available_now: bool) -> StreamingQuery:
    create_keyed_table(agg.sparkSession, paths.table, agg.schema)
    writer = (agg.writeStream.outputMode("update").queryName(name)
              .option("checkpointLocation", f"{paths.checkpoint}/table")
              .foreachBatch(batch_writer(paths.table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _quarantine(rows: DataFrame, paths: StreamPaths, name: str, available_now: bool) -> StreamingQuery:
    writer = (rows.writeStream.format("parquet").outputMode("append").queryName(name)
              .option("checkpointLocation", f"{paths.checkpoint}/quarantine"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(paths.quarantine)


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish, raising their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


# ---------------------------------------------------------------------------
# Traffic totals per subscriber.

def _totals(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reason").isNull()).groupBy("subscriber")
            .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
            .withColumn("total", F.col("up") + F.col("down")))


def start_traffic_totals_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1,
                                available_now: bool = True) -> list[StreamingQuery]:
    parsed = parse_flow_lines(_source(spark, paths.source, FLOW_LINES_SCHEMA, files_per_batch))
    queries = [_upsert(_totals(parsed), paths, "traffic_totals", available_now)]
    if paths.quarantine:
        bad = parsed.where(F.col("reason").isNotNull()).select("log_file", "line_no", "reason", "line")
        queries.append(_quarantine(bad, paths, "traffic_bad_lines", available_now))
    return queries


def read_traffic_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed_table(spark, table, TOTALS_SCHEMA, ["subscriber"])


def compacted_traffic_totals(spark: SparkSession, path: str) -> CompactedTable:
    return CompactedTable(spark, path, TOTALS_SCHEMA, ["subscriber"])


def start_compacted_traffic_totals_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1,
                                          available_now: bool = True) -> list[StreamingQuery]:
    """Like :func:`start_traffic_totals_stream`, into a table that can be folded
    to one row per subscriber at any time (``compacted_traffic_totals(...).compact()``)."""
    table = compacted_traffic_totals(spark, paths.table)
    table.create()
    parsed = parse_flow_lines(_source(spark, paths.source, FLOW_LINES_SCHEMA, files_per_batch))
    writer = (_totals(parsed).writeStream.outputMode("update").queryName("compacted_traffic_totals")
              .option("checkpointLocation", f"{paths.checkpoint}/table").foreachBatch(table.write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return [writer.start()]


# ---------------------------------------------------------------------------
# Hourly traffic with an event-time watermark.

def start_traffic_hourly_stream(spark: SparkSession, paths: StreamPaths, lateness: str = "2 hours",
                                files_per_batch: int = 1,
                                available_now: bool = True) -> list[StreamingQuery]:
    """Hourly totals by event time.  Lines whose time is older than the
    watermark (largest time seen minus ``lateness``) when they arrive are
    left out; an hour's row keeps updating until the watermark passes it,
    after which its state is dropped.

    A time outside the years 1 to 9999, or more than ``AHEAD_MS`` ahead of the
    clock, would end the stream or move the watermark past all other lines.
    Such lines are not counted and go to the quarantine folder."""
    parsed = parse_flow_lines(_source(spark, paths.source, FLOW_LINES_SCHEMA, files_per_batch))
    latest = F.least(F.lit(LAST_MS), F.unix_millis(F.current_timestamp()) + AHEAD_MS)
    given = parsed.where(F.col("reason").isNull() & F.col("ts_ms").isNotNull())
    usable = F.col("ts_ms").between(F.lit(FIRST_MS), latest)
    timed = given.withColumn("event_time", F.when(usable, F.timestamp_millis(F.when(usable, F.col("ts_ms"))))).where(
        F.col("event_time").isNotNull())
    hourly = (timed.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
              .select(F.col("w.start").alias("hour"), "lines", "up", "down",
                      (F.col("up") + F.col("down")).alias("total")))
    queries = [_upsert(hourly, paths, "traffic_hourly", available_now)]
    if paths.quarantine:
        bad = given.where(~usable).select("log_file", "line_no", F.lit("bad_time").alias("reason"), "line")
        queries.append(_quarantine(bad, paths, "traffic_bad_times", available_now))
    return queries


def read_traffic_hourly(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed_table(spark, table, HOURLY_SCHEMA, ["hour"])


# ---------------------------------------------------------------------------
# Word counts.

def start_word_count_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1,
                            available_now: bool = True) -> list[StreamingQuery]:
    docs = _source(spark, paths.source, DOC_FILES_SCHEMA, files_per_batch)
    counts = word_tokens(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return [_upsert(counts, paths, "word_count", available_now)]


def read_word_count(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed_table(spark, table, WORDS_SCHEMA, ["word"])


# ---------------------------------------------------------------------------
# Per-movie rating count and mean.

def start_movie_ratings_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1,
                               available_now: bool = True) -> list[StreamingQuery]:
    ratings = _source(spark, paths.source, RATINGS_SCHEMA, files_per_batch)
    per_movie = ratings.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("ratings"), F.count("rate").alias("valued"),
        F.sum("rate").alias("value_sum"))
    return [_upsert(per_movie, paths, "movie_ratings", available_now)]


def read_movie_ratings(spark: SparkSession, table: str) -> DataFrame:
    t = read_keyed_table(spark, table, MOVIES_SCHEMA, ["movieid"])
    return t.select("movieid", "ratings",
                    F.when(F.col("valued") > 0, F.col("value_sum") / F.col("valued")).alias("avg_rating"))


# ---------------------------------------------------------------------------
# Cell table upserts.

def start_cells_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Merge arriving mutations into the cell table.  The state keeps, per
    cell, the last put and, per row, the last delete; both are maxima over
    seq, so arrival order and redeliveries do not change the result."""
    log = _source(spark, paths.source, MUTATIONS_SCHEMA, files_per_batch)
    checked = log.withColumn("reason", rejection_reason())
    valid = checked.where(F.col("reason").isNull())
    kind = F.when(F.col("op") == F.lit("put"), F.lit("put")).otherwise(F.lit("delete"))
    keyed = valid.select(
        kind.alias("kind"), "row_key",
        F.when(F.col("op") == F.lit("put"), F.col("family")).alias("family"),
        F.when(F.col("op") == F.lit("put"), F.col("qualifier")).alias("qualifier"),
        "value", "seq")
    latest = keyed.groupBy("kind", "row_key", "family", "qualifier").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))
    queries = [_upsert(latest, paths, "cells", available_now)]
    if paths.quarantine:
        bad = checked.where(F.col("reason").isNotNull()).select(
            "seq", "op", "row_key", "family", "qualifier", "reason")
        queries.append(_quarantine(bad, paths, "cells_rejected", available_now))
    return queries


def read_cells(spark: SparkSession, table: str) -> DataFrame:
    """The cell table as of the last committed micro-batch."""
    t = read_keyed_table(spark, table, CELL_LOG_SCHEMA, ["kind", "row_key", "family", "qualifier"])
    puts = t.where(F.col("kind") == F.lit("put")).select("row_key", "family", "qualifier", "value", "seq")
    deletes = (t.where(F.col("kind") == F.lit("delete"))
               .select("row_key", F.col("seq").alias("deleted_seq")))
    return resolve_cells(puts, deletes)
