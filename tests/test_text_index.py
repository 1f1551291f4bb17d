import os

import pytest

from sparkworks.functions.text import split_drop_trailing, whitespace_tokens
from sparkworks.plans import text_index as X
from sparkworks.plans import text_index_sql as S
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows, text_parts

CASES = [
    ("word_count", X.run_word_count, S.WORD_COUNT_SQL, False),
    ("term_frequency", X.run_term_frequency, S.TERM_FREQUENCY_SQL, False),
    ("inverted_index", X.run_inverted_index, S.INVERTED_INDEX_SQL, False),
    ("inverted_index_text", X.run_inverted_index_text, S.INVERTED_INDEX_TEXT_SQL, False),
    ("document_frequency", X.run_document_frequency, S.DOCUMENT_FREQUENCY_SQL, False),
    ("top_words", X.run_top_words, S.TOP_WORDS_SQL, True),
    ("file_headers", X.run_file_headers, S.FILE_HEADERS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, ordered):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql), ordered=ordered)


def _docs(spark, rows):
    return spark.createDataFrame(rows, "path string, content string")


SMALL = [("/in/0", "it is what it is"), ("/in/1", "what is it"), ("/in/2", "it is a banana")]


def test_small_index_by_hand(spark):
    lines = sorted(r.line for r in X.inverted_index_text(_docs(spark, SMALL)).collect())
    assert lines == ["a:(2,1)", "banana:(2,1)", "is:(0,2),(1,1),(2,1)",
                     "it:(0,2),(1,1),(2,1)", "what:(0,1),(1,1)"]
    counts = {r.word: r.n for r in X.word_count(_docs(spark, SMALL)).collect()}
    assert counts == {"it": 4, "is": 4, "what": 2, "a": 1, "banana": 1}


@pytest.mark.parametrize("text,ws,sp", [
    (" a  b  ", ["a", "b"], ["", "a", "", "b"]),
    ("a\nb c", ["a", "b", "c"], ["a\nb", "c"]),
    ("It it,", ["It", "it,"], ["It", "it,"]),
    ("", [], [""]),
    ("  ", [], []),
])
def test_tokenisers(spark, text, ws, sp):
    row = spark.createDataFrame([(text,)], "t string").select(
        whitespace_tokens("t").alias("ws"), split_drop_trailing("t", " ").alias("sp")).first()
    assert row.ws == ws and row.sp == sp


def test_same_base_name_is_one_doc(spark):
    df = _docs(spark, [("/a/README.txt", "x y"), ("/b/README.txt", "x")])
    got = {(r.word, r.doc, r.tf) for r in X.term_frequency(df).collect()}
    assert got == {("x", "README.txt", 2), ("y", "README.txt", 1)}


def test_top_words_approx_within_bounds(spark, sf001):
    exact = {r.word: r.n for r in X.run_word_count(spark, sf001).collect()}
    approx = X.run_top_words_approx(spark, sf001).collect()
    c20 = sorted(exact.values(), reverse=True)[19]
    assert len(approx) == 20
    for r in approx:
        assert abs(r.n - exact[r.word]) <= 0.01 * exact[r.word]
        assert exact[r.word] >= 0.99 * c20
    must = {w for w, n in exact.items() if n > 1.01 * c20}
    assert must <= {r.word for r in approx}


def test_distinct_words_approx(spark, sf001):
    exact = X.run_word_count(spark, sf001).count()
    est = X.run_distinct_words_approx(spark, sf001).first().words
    assert abs(est - exact) <= 0.02 * exact


def test_merge_files_parts_in_order(spark, sf001, tmp_path):
    docs = spark.read.parquet(os.path.join(sf001, "doc_files.parquet"))
    target = str(tmp_path / "merged")
    lines = X.merge_files(docs, target, parts=8)
    want = duck_rows(duck(sf001), S.FILE_LINES_SQL)
    assert_same_rows(spark_rows(lines), want)
    ordered = sorted(want, key=lambda r: (r[0].encode("utf-8"), r[1]))
    parts = text_parts(target)
    assert len(parts) == 8
    data = b"".join(open(p, "rb").read() for p in parts)
    assert data == b"".join((r[2] + "\n").encode("utf-8") for r in ordered)


def _files(spark, **texts):
    return spark.createDataFrame([(f"/d/{n}", t) for n, t in texts.items()], "path string, content string")


def test_merged_lines_are_not_broadcast(spark, tmp_path):
    rows = X.merge_files(_files(spark, a="1\n2", b="3"), str(tmp_path / "merged"), parts=2)
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 3


def test_index_job_keeps_words_with_line_breaks_whole(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "f").write_bytes(b"a\nb::c\\::a\nb::x\r::")
    settings = tmp_path / "settings.json"
    settings.write_text('{"input": "%s", "output": "%s", "delimiter": "::"}' % (tmp_path / "in", tmp_path / "out"))
    X.run_inverted_index_job(spark, str(settings))
    text = "".join(open(p, newline="").read() for p in text_parts(str(tmp_path / "out")))
    assert sorted(text.split("\n")) == ["", "a\\nb:(f,2)", "c\\\\:(f,1)", "x\\r:(f,1)"]


def test_inverted_index_job_from_settings(spark, tmp_path):
    src = tmp_path / "input"
    src.mkdir()
    for name, text in [("0", "it is what it is"), ("1", "what is it"), ("2", "it is a banana")]:
        (src / name).write_text(text)
    settings = tmp_path / "settings.json"
    out = tmp_path / "out"
    settings.write_text('{"input": "%s", "output": "%s", "delimiter": " "}' % (src, out))
    X.run_inverted_index_job(spark, str(settings))
    lines = sorted(open(p).read() for p in text_parts(str(out)))
    got = sorted(ln for chunk in lines for ln in chunk.splitlines())
    assert got == ["a:(2,1)", "banana:(2,1)", "is:(0,2),(1,1),(2,1)",
                   "it:(0,2),(1,1),(2,1)", "what:(0,1),(1,1)"]
    with pytest.raises(Exception):
        X.run_inverted_index_job(spark, str(settings))
