"""Traffic totals from raw network log lines.

Input: one row per raw log line, ``(log_file, line_no, line)``.  A line has
tab-separated fields: 0 epoch milliseconds, 1 subscriber, 4 host, 5 site
category, 8 up bytes, 9 down bytes (the others are not used).

Parsing rules shared by every job here: one leading U+FEFF is ignored; the
line is split on single tabs with trailing empty fields dropped; a blank
line or one with fewer than 10 fields is skipped; fields 8 and 9 must be
decimal integers (sign and surrounding spaces allowed), otherwise the line is
bad.  Bad lines are dropped, or fail the job with ``on_bad='fail'``.

Every job is a scan, one projection, a partial aggregate inside each task
and one exchange.  A subscriber holding a tenth of all lines is therefore
summed inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.functions.text import (is_blank, null_if_empty, split_drop_trailing,
                                       strict_long, strip_bom)
from sparkworks.operators import top_k
from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table
from sparkworks.sources.text import key_value_lines, write_sorted_text_parts

MIN_FIELDS = 10
HOUR_MS = 3_600_000
# Silence that ends a subscriber's visit.
IDLE_MS = 1_800_000
DAY_MS = 86_400_000
# Arrivals and departures are put in order within slots of ten minutes.
SLOT_MS = 600_000
# The years 1 to 9999 in epoch milliseconds.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def parse_flow_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add parsed columns to raw log lines.

    Adds ``subscriber``, ``host``, ``category``, ``ts_ms``, ``up``, ``down``
    and ``reason`` (null for a counted line, else 'blank', 'short' or
    'bad_number').

    The line is split once per row.  The parsed values come out of a
    one-element ``inline`` generator: Catalyst does not push later filters
    below a generator, so a filter on ``reason`` is applied to the parsed
    values instead of being rewritten into repeated copies of the split.
    """
    staged = lines.withColumn("_body", strip_bom(line_col))
    staged = staged.withColumn("_fields", split_drop_trailing(F.col("_body"), "\t"))
    f = F.col("_fields")
    parsed = F.struct(
        F.get(f, 1).alias("subscriber"),
        null_if_empty(F.get(f, 4)).alias("host"),
        null_if_empty(F.get(f, 5)).alias("category"),
        strict_long(F.get(f, 0)).alias("ts_ms"),
        strict_long(F.get(f, 8)).alias("up"),
        strict_long(F.get(f, 9)).alias("down"),
        F.size(f).alias("_n_fields"),
        is_blank("_body").alias("_blank"))
    out = staged.select(*lines.columns, F.inline(F.array(parsed)))
    reason = (F.when(F.col("_blank"), F.lit("blank"))
              .when(F.col("_n_fields") < MIN_FIELDS, F.lit("short"))
              .when(F.col("up").isNull() | F.col("down").isNull(), F.lit("bad_number")))
    return out.withColumn("reason", reason).drop("_n_fields", "_blank")


def counted_lines(lines: DataFrame, on_bad: str = "drop", line_col: str = "line") -> DataFrame:
    """Parsed lines that the totals count.

    ``on_bad='drop'`` skips lines whose byte fields are not integers;
    ``on_bad='fail'`` stops the job at the first such line.
    """
    if on_bad not in ("drop", "fail"):
        raise ValueError("on_bad must be 'drop' or 'fail'")
    parsed = parse_flow_lines(lines, line_col)
    reason = F.col("reason")
    if on_bad == "drop":
        return parsed.where(reason.isNull())
    keep = (F.when(reason == F.lit("bad_number"),
                   F.raise_error(F.concat(F.lit("bad number in log line: "), F.col(line_col)))
                   .cast("boolean"))
            .otherwise(reason.isNull()))
    return parsed.where(keep)


def _byte_sums(prefix_lines: bool = False) -> list:
    sums = [F.sum("up").alias("up"), F.sum("down").alias("down")]
    return ([F.count(F.lit(1)).alias("lines")] if prefix_lines else []) + sums


def _with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total", F.col("up") + F.col("down"))


def traffic_totals(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    """Up, down and total bytes per subscriber over every counted line."""
    return _with_total(counted_lines(lines, on_bad).groupBy("subscriber").agg(*_byte_sums()))


def traffic_bad_lines(lines: DataFrame) -> DataFrame:
    """Every line the totals do not count, with the reason, repeats kept."""
    return (parse_flow_lines(lines).where(F.col("reason").isNotNull())
            .select("log_file", "line_no", "reason", "line"))


def traffic_top_subscribers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` subscribers with the largest total, ranked; ties by name."""
    ranked = top_k(traffic_totals(lines),
                   [F.col("total").desc(), F.col("subscriber").asc()], k, rank_col="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"),
                         "subscriber", "up", "down", "total")


def traffic_by_host(lines: DataFrame) -> DataFrame:
    """Counted lines and byte totals per host (empty host is null)."""
    return _with_total(counted_lines(lines).groupBy("host").agg(*_byte_sums(True)))


def traffic_by_category(lines: DataFrame) -> DataFrame:
    """Counted lines, distinct subscribers and byte totals per category.

    Reduced first per (category, subscriber), so the distinct count is a
    plain count of the second aggregate's input rows.
    """
    per_pair = (counted_lines(lines).groupBy("category", "subscriber")
                .agg(*_byte_sums(True)))
    return _with_total(per_pair.groupBy("category").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("subscribers"),
        F.sum("up").alias("up"), F.sum("down").alias("down")))


MAX_MS = (2**63 - 1) // 1000 - HOUR_MS


def traffic_hourly(lines: DataFrame) -> DataFrame:
    """Counted lines and bytes per UTC hour of each line's own event time;
    lines whose time field is not an integer are left out, and times that no
    timestamp can hold share a null hour."""
    timed = counted_lines(lines).where(F.col("ts_ms").isNotNull())
    begin = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(HOUR_MS))
    hour = F.timestamp_millis(F.when(F.col("ts_ms").between(-MAX_MS, MAX_MS), begin))
    return _with_total(timed.groupBy(hour.alias("hour")).agg(*_byte_sums(True)))


def traffic_sessions(lines: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Visits of each subscriber: lines less than or exactly ``idle_ms`` after
    the one before belong together.  Lines without a time in the years 1 to
    9999 are left out.

    Lines of one subscriber in one slot of ``idle_ms`` always share a visit, so
    they are summed inside each task first; only the slots, at most 48 a day
    with the default, are put in order.
    """
    timed = counted_lines(lines).where(F.col("ts_ms").between(FIRST_MS, LAST_MS))
    slots = (timed.groupBy("subscriber", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(idle_ms))).alias("_slot"))
             .agg(F.min("ts_ms").alias("_first"), F.max("ts_ms").alias("_last"), *_byte_sums(True)))
    in_order = Window.partitionBy("subscriber").orderBy("_slot")
    idle = F.col("_first") - F.lag("_last").over(in_order)
    visits = (slots.withColumn("_starts", F.coalesce(idle > idle_ms, F.lit(True)).cast("bigint"))
              .withColumn("_visit", F.sum("_starts").over(in_order)))
    return _with_total(visits.groupBy("subscriber", "_visit").agg(
        F.timestamp_millis(F.min("_first")).alias("started"),
        F.timestamp_millis(F.max("_last")).alias("ended"),
        F.sum("lines").alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down")).drop("_visit"))


def traffic_peak_subscribers(lines: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Per UTC day: the most subscribers online in one millisecond, the first
    time this many were, and the number of visits on that day.

    A visit is open from its first to its last line and counts on every day it
    touches.  Arrivals and departures are summed per slot first; a slot then
    starts from the total of the day's earlier slots, so that no task has to put
    a whole day in order.
    """
    visits = traffic_sessions(lines, idle_ms).select(F.unix_millis("started").alias("_from"), F.unix_millis("ended").alias("_to"))
    day = lambda ms: F.floor(F.col(ms) / DAY_MS)
    begin = F.col("_day") * DAY_MS
    daily = (visits.select("_from", "_to", F.explode(F.sequence(day("_from"), day("_to"))).alias("_day"))
             .select("_day", F.greatest(F.col("_from") - begin, F.lit(0)).alias("_in"),
                     F.when(F.col("_to") - begin < DAY_MS - 1, F.col("_to") - begin + 1).alias("_out")))
    steps = (daily.select("_day", F.inline(F.array(
                F.struct(F.col("_in").alias("_at"), F.lit(1).alias("_step"), F.lit(1).alias("_visit")),
                F.struct(F.col("_out").alias("_at"), F.lit(-1).alias("_step"), F.lit(0).alias("_visit")))))
             .where(F.col("_at").isNotNull())
             .groupBy("_day", F.floor(F.col("_at") / SLOT_MS).alias("_slot"), "_at")
             .agg(F.sum("_step").alias("_step"), F.sum("_visit").alias("_visits")))
    path = work_dir(lines.sparkSession, "online-steps")
    steps.write.parquet(path)       # used twice, and small beside the lines
    steps = lines.sparkSession.read.parquet(path)
    earlier = Window.partitionBy("_day").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (steps.groupBy("_day", "_slot").agg(F.sum("_step").alias("_sum"))
             .select("_day", "_slot", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    online = F.col("_before") + F.sum("_step").over(Window.partitionBy("_day", "_slot").orderBy("_at"))
    peak = F.max(F.struct(F.col("_online"), (-F.col("_at")).alias("_early")))
    return (steps.join(slots, ["_day", "_slot"]).withColumn("_online", online)
            .groupBy("_day").agg(peak.alias("_peak"), F.sum("_visits").alias("sessions"))
            .select(F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), F.col("_peak._online").alias("subscribers"),
                    F.timestamp_millis(begin - F.col("_peak._early")).alias("peak_at"), "sessions"))


def traffic_subscribers_per_host_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscribers per host (HyperLogLog++)."""
    return counted_lines(lines).groupBy("host").agg(
        F.approx_count_distinct("subscriber", rsd).alias("subscribers"))


def traffic_file_audit(lines: DataFrame) -> DataFrame:
    """Per log file: rows, distinct line numbers, counted rows, and whether
    the file was delivered more than once."""
    parsed = parse_flow_lines(lines)
    per_line = parsed.groupBy("log_file", "line_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("reason").isNull().cast("bigint")).alias("counted"))
    return (per_line.groupBy("log_file")
            .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("line_numbers"),
                 F.sum("counted").alias("counted"))
            .withColumn("repeated", F.col("rows") > F.col("line_numbers")))


def traffic_totals_text(lines: DataFrame) -> DataFrame:
    """Totals as the job's text lines: subscriber, tab, 'up down total'."""
    return key_value_lines(traffic_totals(lines), "subscriber",
                           ["up", "down", "total"]).select("line")


def write_traffic_totals(lines: DataFrame, path: str, parts: int = 2,
                         on_bad: str = "drop") -> None:
    """The whole traffic job's output: totals written as key/value text in
    ``parts`` files, hash-placed and sorted by subscriber.  Fails if
    ``path`` exists."""
    rendered = key_value_lines(traffic_totals(lines, on_bad), "subscriber",
                               ["up", "down", "total"])
    write_sorted_text_parts(rendered, path, "subscriber", parts)


# ---------------------------------------------------------------------------
# Runners over a folder of stored tables: (spark, base_dir) -> DataFrame.

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flow_lines")


def run_traffic_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_sessions(_lines(spark, base_dir))


def run_traffic_peak_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_peak_subscribers(_lines(spark, base_dir))


def run_traffic_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_totals(_lines(spark, base_dir))


def run_traffic_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_bad_lines(_lines(spark, base_dir))


def run_traffic_top_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_top_subscribers(_lines(spark, base_dir))


def run_traffic_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_by_host(_lines(spark, base_dir))


def run_traffic_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_by_category(_lines(spark, base_dir))


def run_traffic_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_hourly(_lines(spark, base_dir))


def run_traffic_subscribers_per_host_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_subscribers_per_host_approx(_lines(spark, base_dir))


def run_traffic_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_file_audit(_lines(spark, base_dir))


def run_traffic_totals_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_totals_text(_lines(spark, base_dir))


# ---------------------------------------------------------------------------
# Single operators of the traffic job over the stored log lines.

def run_filter_non_blank(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir)
    return lines.where(~is_blank(strip_bom("line")))


def run_filter_min_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with at least 10 tab-separated fields (trailing empties not counted)."""
    lines = _lines(spark, base_dir)
    return lines.where(F.size(split_drop_trailing(strip_bom("line"), "\t")) >= MIN_FIELDS)


def run_project_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields 1, 8 and 9 of every line long enough to have them."""
    fields = split_drop_trailing(strip_bom("line"), "\t")
    return (_lines(spark, base_dir).select(fields.alias("f"))
            .where(F.size("f") >= MIN_FIELDS)
            .select(F.get("f", 1).alias("subscriber"), F.get("f", 8).alias("up_text"),
                    F.get("f", 9).alias("down_text")))


def run_parse_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte fields parsed strictly; a bad field gives null."""
    return run_project_fields(spark, base_dir).select(
        "subscriber", strict_long("up_text").alias("up"), strict_long("down_text").alias("down"))


def run_sum_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element-wise sum of the (up, down) vector per subscriber."""
    return counted_lines(_lines(spark, base_dir)).groupBy("subscriber").agg(*_byte_sums())


def run_partition_and_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals hash-placed in 2 partitions by subscriber, each sorted by it."""
    return (traffic_totals(_lines(spark, base_dir)).repartition(2, "subscriber")
            .sortWithinPartitions("subscriber"))


def run_sink_key_value_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the totals as key/value text in 2 sorted parts to a new folder
    below the checkpoint root and read the lines back."""
    out = work_dir(spark, "traffic-text")
    write_traffic_totals(_lines(spark, base_dir), out, parts=2)
    return spark.read.text(out).select(F.col("value").alias("line"))
