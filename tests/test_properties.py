"""Property tests: Spark jobs against brute-force Python versions on random
inputs.  Each example holds many independent cases run as one Spark job."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkworks.functions.text import split_drop_trailing, strict_long, whitespace_tokens
from sparkworks.operators import latest_per_key, top_k
from sparkworks.plans import cells as C

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# --- cell table: aggregate resolution equals sequential replay -------------

mutation = st.tuples(
    st.sampled_from(["put", "put", "put", "delete", "PUT"]),
    st.sampled_from(["r1", "r2", None]),
    st.sampled_from(["info", "score", "extra", None]),
    st.sampled_from(["class", "student_id", None]),
    st.sampled_from(["v1", "v2", "", " v ", None]))
logs = st.lists(st.lists(mutation, min_size=1, max_size=12), min_size=20, max_size=40)


def _replay(log):
    cells = {}
    for seq, op, row, fam, qual, val in sorted({m[0]: m for m in log}.values()):
        if op == "delete" and row is not None:
            cells = {k: v for k, v in cells.items() if k[0] != row}
        elif (op == "put" and row is not None and fam in ("info", "score")
              and qual is not None and val is not None):
            cells[(row, fam, qual)] = (val, seq)
    return {(k[0], k[1], k[2], v[0], v[1]) for k, v in cells.items()}


@SETTINGS
@given(logs, st.randoms())
def test_cells_match_sequential_replay(spark, cases, rnd):
    rows, want = [], set()
    for case, muts in enumerate(cases):
        log = []
        for i, (op, row, fam, qual, val) in enumerate(muts):
            key = None if row is None else f"c{case}-{row}"
            log.append((case * 1000 + i, op, key, fam, qual, val))
        log += [m for m in log if rnd.random() < 0.3]        # redeliveries
        rnd.shuffle(log)
        rows += log
        want |= _replay(log)
    df = spark.createDataFrame(rows, "seq bigint, op string, row_key string, family string, "
                                     "qualifier string, value string")
    got = {tuple(r) for r in C.apply_mutations(df).collect()}
    assert got == want


# --- tokenisers ------------------------------------------------------------

texts = st.lists(st.text(alphabet=[" ", "\t", "\n", "\r", "\f", "a", "B", "é", "\ufeff", ","], max_size=12),
                 min_size=30, max_size=60)


def _java_split(s, sep):
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(texts)
def test_tokenisers_match_reference(spark, items):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "i int, t string")
    got = df.select("i", whitespace_tokens("t").alias("ws"), split_drop_trailing("t", " ").alias("sp"),
                    split_drop_trailing("t", "\t").alias("tab")).collect()
    for r in got:
        t = items[r.i]
        assert r.ws == re.findall(r"[^ \t\n\r\f]+", t)
        assert r.sp == _java_split(t, " ")
        assert r.tab == _java_split(t, "\t")


numbers = st.lists(st.one_of(st.integers(-10**20, 10**20).map(str),
                             st.text(alphabet=" +-0123456789.,xk", max_size=8)),
                   min_size=30, max_size=60)


@SETTINGS
@given(numbers)
def test_strict_long_matches_reference(spark, items):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "i int, t string")
    for r in df.select("i", strict_long("t").alias("v")).collect():
        t = items[r.i]
        m = re.fullmatch(r" *([+-]?[0-9]+) *", t)
        want = int(m.group(1)) if m and -2**63 <= int(m.group(1)) < 2**63 else None
        assert r.v == want


# --- latest row per key and top-k ------------------------------------------

keyed = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(0, 3), st.text("xy", max_size=2)),
                 min_size=1, max_size=80)


@SETTINGS
@given(keyed)
def test_latest_per_key_and_top_k(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b int, v string").repartition(3)
    got = {r.k: (r.a, r.b, r.v) for r in latest_per_key(df, ["k"], [F.col("a"), F.col("b"), F.col("v")]).collect()}
    want = {}
    for k, a, b, v in rows:
        if k not in want or (a, b, v) > want[k]:
            want[k] = (a, b, v)
    assert got == want
    top = [tuple(r) for r in top_k(df, [F.col("a").desc(), F.col("b").asc(), F.col("k").asc(), F.col("v").asc()], 5).collect()]
    assert top == sorted(rows, key=lambda r: (-r[1], r[2], r[0], r[3]))[:5]


# --- path expansion ----------------------------------------------------------

paths = st.lists(st.lists(st.sampled_from(["a", "b c", "+", "é", "x.y"]), min_size=1, max_size=5)
                 .map(lambda segs: "/root/" + "/".join(segs)), min_size=5, max_size=30)


@SETTINGS
@given(paths)
def test_path_expansion_matches_reference(spark, items):
    from sparkworks.functions.paths import ancestors, folders_between
    df = spark.createDataFrame([(i, p) for i, p in enumerate(items)], "i int, p string")
    rows = df.select("i", ancestors("p").alias("anc"),
                     folders_between("p", "/root", F.lit(False)).alias("up"),
                     folders_between("p", "/root", F.lit(True)).alias("with_self")).collect()
    for r in rows:
        p = items[r.i]
        cuts = [i for i, ch in enumerate(p) if ch == "/"]
        assert r.anc == [p[:i] for i in cuts]
        rel = p[len("/root/"):].split("/")
        below = [("/root/" + "/".join(rel[:d]), d) for d in range(1, len(rel) + 1)]
        assert [(x.dir, x.depth) for x in r.up] == below[:-1]
        assert [(x.dir, x.depth) for x in r.with_self] == below
