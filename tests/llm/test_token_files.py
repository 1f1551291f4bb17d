import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkworks.llm import token_files as T
from sparkworks.llm.elias_fano import EliasFano

# Made-up texts for the tests.
TEXTS = ["Plain words, and MORE words.", None, "", "  \t\n ", "it's 12 o'clock 🎉 naïve É́ ñ",
         "a<|endoftext|>b <|startoftext|>", "tab\tvt\x0bnbsp zwj‍ end　x", "word " * 5000,
         "Plain words, and MORE words.", "ΑΣ ΟΔΟΣ. İstanbul"]


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-2**62, 2**62), max_size=700), st.integers(0, 60))
def test_elias_fano_round_trip_and_select(values, shift):
    values = np.sort(np.array(values, np.int64) >> shift)
    coded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert coded.values().tolist() == values.tolist()
    assert [coded.select(i) for i in range(len(values))] == values.tolist()


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(EliasFano.encode(ends).to_bytes()) * 8 / len(ends) < 2.3 + np.log2(ends[-1] / len(ends))


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(max_size=60) | st.text(alphabet="aB'é́s <|\n12>", max_size=60), max_size=6))
def test_word_encoder_equals_the_tokenizer(tokenizer_path, texts):
    import pyarrow as pa
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_path)
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    got = [(ids.tolist(), counts.tolist()) for ids, counts in T._encoder(tokenizer_path).encode(pa.array(texts, pa.string()))]
    want = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert sum((g[0] for g in got), []) == sum(want, [])
    assert sum((g[1] for g in got), []) == [len(w) for w in want]


def test_files_hold_every_document_in_order(spark, tmp_path, tokenizer_path):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_path)
    rows = [(7 * i - 20, t, i) for i, t in enumerate(TEXTS)] + [(None, "no id", 0), (1, TEXTS[0], 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    folder = f"file://{tmp_path}/out"
    T.write_token_files(docs, folder, tokenizer_path)
    got = T.read_token_files(spark, folder).orderBy("start").collect()
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for row, (doc_id, text, _) in zip(got, want, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [T.END_ID]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_single_document_is_read_by_position(spark, tmp_path, tokenizer_path):
    docs = spark.createDataFrame([(i, "w " * i) for i in range(300)], "doc_id long, text string").coalesce(1)
    manifest = T.write_token_files(docs, f"file://{tmp_path}/out", tokenizer_path).collect()
    shard = T.Shard(manifest[0]["path"])
    assert len(shard.ids(5, 6)) == shard.doc_ids.select(5) + 1


def test_empty_table(spark, tmp_path, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    T.write_token_files(docs, f"file://{tmp_path}/out", tokenizer_path)
    assert T.read_token_files(spark, f"file://{tmp_path}/out").count() == 0


def test_stored_documents_match_the_tokenizer(spark, sf0001, tokenizer_path):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_path)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    got = T.run_token_files(spark, sf0001).orderBy("start").collect()
    start = 0
    for row, doc in zip(got, docs, strict=True):
        ids = np.array(plain.encode(doc.text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
