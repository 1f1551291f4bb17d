import hashlib
import random
from collections import Counter

import pytest

from sparkworks.llm import passage_dedup as P


def by_hand(texts, length):
    """Kept bytes and number of removed runs, from counts of all strings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        out.append((bytes(b for b, g in zip(d, gone) if not g), runs))
    return out


def passages(seed):
    """Made-up texts that share passages, with edits, odd rows and periods."""
    rng = random.Random(seed)
    words = ["alpha", "bèta", "gam", "de", "epsilon,", "zeta\n", "eta", "🎉"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(100)) for _ in range(n))
    shared = [prose(rng.randint(20, 70)) for _ in range(6)]
    texts = [None, "", "short", "short", "ab" * 300, "a" * 199, "b" * 200, "c" * 201, "ab" * 90 + "x" + "ab" * 101]
    for _ in range(50):
        parts = [prose(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            part = list(rng.choice(shared))
            for _ in range(rng.randint(0, 2)):
                part[rng.randrange(len(part))] = rng.choice("xyzé")
            cut = rng.randrange(len(part) // 2)
            parts += ["".join(part)[cut:], prose(rng.randint(0, 30))]
        texts.append("".join(parts))
    return texts + texts[9:14]


@pytest.mark.parametrize("seed,length,shard", [(1, 200, 4 << 20), (2, 200, 3000), (3, 64, 1500)])
def test_equals_counting_every_string(spark, seed, length, shard):
    texts = passages(seed)
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(4)
    got = {r.row.doc_id: r for r in P.remove_passages(docs, length, shard).collect()}
    for i, (kept, runs) in enumerate(by_hand(texts, length)):
        assert (bytes(got[i].kept), len(got[i].removed)) == (kept, runs), i
        assert got[i].n_bytes - got[i].n_removed == len(kept)


def test_no_task_holds_all_text_around_a_common_footer(spark, monkeypatch):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    footer = noise(150)
    texts = [noise(150) + footer + noise(150) for _ in range(120)]
    texts += [texts[0][60:420] + noise(50), texts[1][100:330] + noise(50)]
    search = P._repeated_ranges

    def bounded(length, shard_bytes):
        inner = search(length, shard_bytes)

        def run(table):
            assert sum(len(p) for p in table.column("piece").to_pylist()) < 4 * shard_bytes
            return inner(table)
        return run

    monkeypatch.setattr(P, "_repeated_ranges", bounded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.row.doc_id: bytes(r.kept) for r in P.remove_passages(docs, 200, 3000).collect()}
    assert got == {i: kept for i, (kept, _) in enumerate(by_hand(texts, 200))}


def test_stored_query_on_small_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    want = by_hand([d.text for d in docs], P.LENGTH)
    got = {r.doc_id: r for r in P.run_passage_dedup(spark, sf0001).collect()}
    for doc, (kept, runs) in zip(docs, want):
        assert (got[doc.doc_id].kept_sha256, got[doc.doc_id].n_spans) == (hashlib.sha256(kept).hexdigest(), runs)


def test_documents_lose_passages_and_keep_their_columns(spark):
    passage = "é" * 150
    docs = spark.createDataFrame([(1, f"one {passage}a", 155, "x"), (2, f"two {passage}b", 155, "y"), (3, passage, 150, "z"),
                                  (4, None, 0, "n"), (5, "clean \uFFFD", 7, "c")],
                                 "doc_id long, text string, n_chars long, row string")
    got = P.without_passages(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [
        (1, "onea", 4, "x"), (2, "twob", 4, "y"), (4, "", 0, "n"), (5, "clean \uFFFD", 7, "c")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert P.remove_passages(docs).count() == 0


def test_segments_of_a_long_text_join_up(monkeypatch):
    import numpy as np
    data = np.random.default_rng(5).integers(97, 100, 5000).astype(np.uint8)
    whole = P.key_runs(data, np.array([5000]))
    monkeypatch.setattr(P, "SEGMENT", 700)
    cut = P.key_runs(data, np.array([5000]))
    assert np.repeat(whole[2], whole[1]).tolist() == np.repeat(cut[2], cut[1]).tolist()
