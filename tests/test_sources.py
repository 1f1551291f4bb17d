import os

import pytest
from pyspark.sql import functions as F

from sparkworks.functions.paths import qualify, rebase, strip_trailing_slash
from sparkworks.functions.text import utf8_bytes, utf8_text
from sparkworks.plans import ratings as R
from sparkworks.plans import text_index as X
from sparkworks.plans import traffic as T
from sparkworks.sources import text as S
from tests.compare import text_parts


def test_text_lines_crlf_and_bom(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.dat").write_bytes("\ufeff1 \t111\r\nsecond\r\nlast".encode("utf-8"))
    lines = [r.line for r in S.scan_text_lines(spark, str(folder)).collect()]
    assert [ln.lstrip("\ufeff") for ln in lines] == ["1 \t111", "second", "last"]
    parsed = T.parse_flow_lines(spark.createDataFrame([(lines[0],)], "line string")).first()
    assert parsed.subscriber == "111" and parsed.ts_ms == 1


def test_delimited_scan_round_trip(spark, tmp_path):
    folder = str(tmp_path / "films")
    rows = [(1, "A, The (1999)", "Drama|War"), (2, 'Say "hi" (2001)', None)]
    df = spark.createDataFrame(rows, "movieid bigint, moviename string, movietype string")
    df.select(F.concat_ws("::", F.col("movieid").cast("string"), "moviename",
                          F.coalesce("movietype", F.lit(""))).alias("line")).write.text(folder)
    back = S.scan_delimited(spark, folder, R.RATING_TABLE_SCHEMAS["films"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_key_value_text_and_fail_if_exists(spark, tmp_path):
    out = str(tmp_path / "kv")
    df = spark.createDataFrame([("k2", 1, 2), ("k1", 3, 4)], "k string, a bigint, b bigint")
    S.write_sorted_text_parts(S.key_value_lines(df, "k", ["a", "b"]), out, "k", parts=2)
    lines = sorted(ln for p in text_parts(out) for ln in open(p).read().splitlines())
    assert lines == ["k1\t3 4", "k2\t1 2"]
    with pytest.raises(Exception):
        S.write_text_lines(S.key_value_lines(df, "k", ["a"]), out)


def test_word_count_job_writes_text(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "0").write_text("it is what it is")
    (src / "1").write_text("\ufeffwhat\tis it\n")
    (src / ".hidden").write_text("it")
    out = str(tmp_path / "out")
    X.run_word_count_job(spark, str(src), out)
    got = dict(ln.split("\t") for p in text_parts(out) for ln in open(p).read().splitlines())
    assert got == {"it": "4", "is": "3", "what": "2"}


def test_quarantine_tables(spark, tmp_path):
    bad = T.traffic_bad_lines(spark.createDataFrame([("f", 1, "x")], "log_file string, line_no bigint, line string"))
    path = str(tmp_path / "bad")
    S.write_quarantine(bad, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("f", 1, "short", "x")]
    with pytest.raises(Exception):
        S.write_quarantine(bad, path)


def test_path_helpers(spark):
    df = spark.createDataFrame([("/a/src/x",), ("rel/y",), ("hdfs://h:1/",), ("/a/src/",)], "p string")
    got = df.select(qualify("p", "hdfs://nn:8020", "/user/me").alias("q"),
                    strip_trailing_slash("p").alias("s")).collect()
    assert [r.q for r in got] == ["hdfs://nn:8020/a/src/x", "hdfs://nn:8020/user/me/rel/y", "hdfs://h:1/", "hdfs://nn:8020/a/src/"]
    assert [r.s for r in got] == ["/a/src/x", "rel/y", "hdfs://h:1/", "/a/src"]
    r = spark.createDataFrame([("/a/src/x/y",)], "p string").select(rebase("p", "/a/src", "/b").alias("d")).first()
    assert r.d == "/b/src/x/y"
    t = spark.createDataFrame([("héllo ✓",)], "t string").select(utf8_text(utf8_bytes("t")).alias("t")).first()
    assert t.t == "héllo ✓"


def test_delimited_numbers_and_missing_fields(spark, tmp_path):
    folder = tmp_path / "viewers"
    folder.mkdir()
    (folder / "part").write_text("1::F::25::3::01234\n2::M::35::7::12345-6789\n3:: M::::::\n4::f\n")
    got = sorted(tuple(r) for r in S.scan_delimited(spark, str(folder), R.RATING_TABLE_SCHEMAS["viewers"]).collect())
    assert got == [(1, "F", 25, 3, 1234), (2, "M", 35, 7, None), (3, " M", None, None, None),
                   (4, "f", None, None, None)]
