import os
import random

import pytest
from pyspark.sql import functions as F

from sparkworks.plans import traffic as T
from sparkworks.plans import traffic_sql as S
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows, text_parts

CASES = [
    ("traffic_totals", T.run_traffic_totals, S.TRAFFIC_TOTALS_SQL, False),
    ("traffic_bad_lines", T.run_traffic_bad_lines, S.TRAFFIC_BAD_LINES_SQL, False),
    ("traffic_top_subscribers", T.run_traffic_top_subscribers, S.TRAFFIC_TOP_SUBSCRIBERS_SQL, True),
    ("traffic_by_host", T.run_traffic_by_host, S.TRAFFIC_BY_HOST_SQL, False),
    ("traffic_by_category", T.run_traffic_by_category, S.TRAFFIC_BY_CATEGORY_SQL, False),
    ("traffic_hourly", T.run_traffic_hourly, S.TRAFFIC_HOURLY_SQL, False),
    ("traffic_file_audit", T.run_traffic_file_audit, S.TRAFFIC_FILE_AUDIT_SQL, False),
    ("traffic_totals_text", T.run_traffic_totals_text, S.TRAFFIC_TOTALS_TEXT_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, ordered):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql), ordered=ordered)


def _lines(spark, rows):
    return spark.createDataFrame(
        [("f", i, line) for i, line in enumerate(rows)], "log_file string, line_no bigint, line string")


def _line(sub, up, down, host="", tail=("200",)):
    return "\t".join(["1363157985066 ", sub, "ap", "ip", host, "", "1", "1", up, down, *tail])


def test_edge_lines(spark):
    rows = [
        "\ufeff" + _line("111", "10", "20"),          # BOM kept off the first field
        "",                                          # blank
        " \t ",                                      # whitespace only
        "a\tb\tc",                                   # short
        _line("111", "5", "6", tail=()),             # exactly ten fields: counted
        _line("222", "1", "", tail=("",)),           # fields 9-10 empty: short
        _line("222", "NaN", "3"),                    # bad number
        _line("222", " 7", "+8 "),                   # padded and signed: counted
        _line("333", "2000000000", "2000000000"),
        _line("333", "2000000000", "2000000000"),    # sums past 2^31
    ]
    df = _lines(spark, rows)
    got = {r.subscriber: (r.up, r.down, r.total) for r in T.traffic_totals(df).collect()}
    assert got == {"111": (15, 26, 41), "222": (7, 8, 15), "333": (4000000000, 4000000000, 8000000000)}
    bad = sorted((r.line_no, r.reason) for r in T.traffic_bad_lines(df).collect())
    assert bad == [(1, "blank"), (2, "blank"), (3, "short"), (5, "short"), (6, "bad_number")]
    assert len(bad) + sum(1 for r in T.counted_lines(df).collect()) == len(rows)


def test_fail_on_bad_numbers(spark):
    df = _lines(spark, [_line("1", "x", "2")])
    with pytest.raises(Exception):
        T.traffic_totals(df, on_bad="fail").collect()
    assert T.traffic_totals(_lines(spark, [_line("1", "3", "2")]), on_bad="fail").count() == 1


def test_text_output_two_sorted_parts(spark, sf001, tmp_path):
    out = str(tmp_path / "totals")
    lines = spark.read.parquet(os.path.join(sf001, "flow_lines.parquet"))
    T.write_traffic_totals(lines, out, parts=2)
    parts = text_parts(out)
    assert 1 <= len(parts) <= 2
    written = []
    for p in parts:
        keys = [ln.split("\t", 1)[0] for ln in open(p, encoding="utf-8").read().splitlines()]
        assert keys == sorted(keys, key=lambda s: s.encode("utf-8"))
        written += keys
    assert len(written) == T.traffic_totals(lines).count()
    with pytest.raises(Exception):
        T.write_traffic_totals(lines, out, parts=2)


def test_partition_count_does_not_matter(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "flow_lines.parquet"))
    a = spark_rows(T.traffic_totals(lines.repartition(1)))
    b = spark_rows(T.traffic_totals(lines.repartition(13)))
    assert_same_rows(a, b)
    assert all(r[3] == r[1] + r[2] for r in a)


def test_most_subscribers_online_at_once(spark):
    rng = random.Random(11)
    day, idle = T.DAY_MS, T.IDLE_MS
    # Visits from before 1970, over midnight, of a single line, and one that ends as another starts.
    lines = {f"s{i}": [rng.randrange(-day, 2 * day) for _ in range(40)] for i in range(12)}
    lines |= {"night": list(range(day - 3 * idle, day + 3 * idle, idle)), "a": [5 * day, 5 * day + 10], "b": [5 * day + 10, 5 * day + 11], "c": [5 * day + 11],
              "d": [7 * day - 1], "e": [7 * day]}
    visits = []
    for times in lines.values():
        times = sorted(times)
        cuts = [0] + [i for i in range(1, len(times)) if times[i] - times[i - 1] > idle] + [len(times)]
        visits += [(times[a], times[b - 1]) for a, b in zip(cuts, cuts[1:])]
    want = []
    for d in range(-1, 8):
        here = [(max(a, d * day), min(b, d * day + day - 1)) for a, b in visits if a < d * day + day and b >= d * day]
        if here:
            online, at = max((sum(a <= t <= b for a, b in here), -t) for t, _ in here)
            want.append((d, online, -at, len(here)))
    raw = [(f"{t} \t{s}" + "\tx" * 6 + "\t1\t2\t200",) for s, ts in lines.items() for t in ts]
    rng.shuffle(raw)
    got = T.traffic_peak_subscribers(spark.createDataFrame(raw, "line string")).select(
        F.unix_date("day"), "subscribers", F.unix_millis("peak_at"), "sessions")
    assert sorted(map(tuple, got.collect())) == want
