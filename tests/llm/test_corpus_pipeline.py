import os

import numpy as np

import corpus_pipeline as C
from sparkworks.llm.subword_sampling import Vocabulary

PROSE = "the quiet river number {0} bends past {0} old mills where nobody worked in year {0} for many months and days"


def test_stages_run_in_order_and_keep_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = docs.count()
    for name, stage in C.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= left, name
        left = docs.count()
    samples = C.STAGES[-1][1](spark, docs, sf0001).collect()
    assert {r.doc_id for r in samples} == {r.doc_id for r in docs.collect()}
    assert all(r.round_trip for r in samples)


def test_run_on_odd_documents(spark, tmp_path):
    # Made-up rows: copies, nulls, junk and a benchmark passage.
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60)) + " prose", "en", None, 5) for i in range(8)]
    rows += [(20, rows[0][1], None, "s", 1), (21, None, None, None, None), (22, "", "en", "s", 0), (23, "### ||| " * 30, "en", "s", 9),
             (24, PROSE.format(7), "en", "s", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, PROSE.format(7))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = C.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == set(range(8))
    # The result is what a model trains on: piece ids that spell the text.
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {i: text for i, text, *_ in rows}
    assert all(vocabulary.decode(np.frombuffer(r.ids, "<u4").astype(np.int64)) == texts[r.doc_id] for r in got)


def test_a_document_delivered_again_keeps_its_text(spark, tmp_path):
    text = " ".join(f"word{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "something else")], "doc_id long, text string")
    once = C.near_duplicates(spark, docs, str(tmp_path))
    left = C.passages(spark, once, str(tmp_path)).collect()
    assert sorted(map(tuple, left)) == [(1, text), (2, "something else")]
