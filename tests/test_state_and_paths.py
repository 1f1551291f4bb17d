"""Stored cell states across batches, path rules at roots, file readers with
small buffers, visits, keyword search and folder reports."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from sparkworks.functions.paths import is_at_or_under, qualify, rebase
from sparkworks.plans import cells as C
from sparkworks.plans import manifest as M
from sparkworks.plans import text_index as X
from sparkworks.plans import traffic as T

LOG = "seq bigint, op string, row_key string, family string, qualifier string, value string"


def _random_log(seed, n=60):
    rng = random.Random(seed)
    log = []
    for seq in range(n):
        key = rng.choice("AB")
        log.append((seq, "delete", key, None, None, None) if rng.random() < 0.2
                   else (seq, "put", key, "info", rng.choice("xy"), str(seq)))
    return log


def test_late_redelivery_does_not_revive_a_deleted_row(spark):
    first = [(5, "put", "A", "info", "class", "1"), (10, "delete", "A", None, None, None)]
    state = C.merge_mutations(spark.createDataFrame(first, LOG))
    again = C.merge_mutations(spark.createDataFrame(first[:1], LOG), base=state)
    assert C.stored_cells(again).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_with_redeliveries_equal_one_batch(spark, seed):
    log = _random_log(seed)
    rng = random.Random(seed)
    delivered = log + rng.sample(log, 20)
    rng.shuffle(delivered)
    state = None
    for part in range(3):
        state = C.merge_mutations(spark.createDataFrame(delivered[part::3], LOG), base=state)
    want = sorted(map(tuple, C.apply_mutations(spark.createDataFrame(log, LOG)).collect()))
    assert sorted(map(tuple, C.stored_cells(state).collect())) == want


def test_history_against_replay(spark):
    log = _random_log(3)
    want = {}
    for seq, op, key, family, qualifier, value in log:
        ends = [s for s, o, k, f, q, _ in log
                if s > seq and k == key and (o == "delete" or (f, q) == (family, qualifier))]
        if op == "put":
            want[seq] = (value, min(ends, default=None))
    history = C.cell_history(spark.createDataFrame(log + log[:9], LOG)).collect()
    assert len(history) == len(want)
    assert {r.seq: (r.value, r.end_seq) for r in history} == want


def test_history_open_rows_are_the_current_cells(spark, sf001):
    history = C.run_cells_history(spark, sf001).where("end_seq IS NULL").select(*C.CELL_COLUMNS)
    current = C.run_cells_apply_mutations(spark, sf001).select(*C.CELL_COLUMNS)
    assert sorted(map(tuple, history.collect())) == sorted(map(tuple, current.collect()))


def test_keys_reach_the_scan(spark, sf001):
    plan = C.run_cells_get_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "In(row_key" in plan


def test_class_scores(spark):
    rows = [("a", "info", "class", " 3 "), ("a", "score", "understanding", "80"), ("b", "info", "class", "3"),
            ("b", "score", "understanding", "x"), ("c", "score", "programming", "50"), ("d", "info", "Class", "3")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string")
    got = {tuple(r) for r in C.class_scores(cells).collect()}
    assert got == {(3, 2, 80.0, None), (None, 2, None, 50.0)}


def test_paths_at_bare_roots(spark):
    p = spark.createDataFrame([("s3://a/x/y",)], "p string")
    got = p.select(rebase("p", "s3://a/x", "s3://b/").alias("to_root"), rebase("p", "s3://a/", "/b").alias("from_root"),
                   is_at_or_under("p", "s3://a/").alias("under"), is_at_or_under("p", "s3://a/x/yy").alias("other"),
                   qualify(F.lit("rel"), "hdfs://n:1/", "/home").alias("full")).first()
    assert tuple(got) == ("s3://b/x/y", "/b/x/y", True, False, "hdfs://n:1/home/rel")


def test_visits_against_a_walk_through_the_lines(spark):
    rng = random.Random(7)
    idle = T.IDLE_MS
    times = {"s1": [0, idle, 2 * idle + 1, 2 * idle + 1], "s2": [rng.randrange(40 * idle) for _ in range(60)]}
    lines = [(f"{t} \t{s}" + "\tx" * 6 + "\t1\t2\t200",) for s, ts in times.items() for t in ts]
    want = []
    for subscriber, ts in times.items():
        visit = []
        for t in sorted(ts) + [None]:
            if visit and (t is None or t - visit[-1] > idle):
                want.append((subscriber, visit[0], visit[-1], len(visit), len(visit), 2 * len(visit), 3 * len(visit)))
                visit = []
            visit.append(t)
    rng.shuffle(lines)
    got = T.traffic_sessions(spark.createDataFrame(lines, "line string")).select(
        "subscriber", F.unix_millis("started"), F.unix_millis("ended"), "lines", "up", "down", "total")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_search_against_plain_scores(spark, sf001):
    docs = defaultdict(list)
    table = X._docs(spark, sf001)
    for r in table.collect():
        docs[r.path.rsplit("/", 1)[-1]] += r.content.split(" ")
    counts = {doc: Counter(words) for doc, words in docs.items()}
    want = []
    for search in X.SEARCHES:
        found = []
        for doc, words in counts.items():
            held = [w for w in set(search.split(" ")) if words[w]]
            score = sum(words[w] * math.log(len(docs) / sum(1 for c in counts.values() if c[w])) for w in held)
            if held:
                found.append((-round(score, 6), doc, len(held)))
        want += [(search, i + 1, doc, held) for i, (_, doc, held) in enumerate(sorted(found)[:10])]
    got = X.index_search(table, X.SEARCHES).drop("score").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_first_entry_of_folders(spark):
    rows = [("h://a/", 1), ("h://a/d", 2), ("h://a/d/b", 3), ("h://a/d/B", 4), ("plain", 5)]
    got = M.folder_first_entry(spark.createDataFrame(rows, "path string, mtime_ms bigint"))
    assert sorted(map(tuple, got.collect())) == [("h://a", "h://a/d", 2), ("h://a/d", "h://a/d/B", 4)]
