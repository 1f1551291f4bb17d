import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from sparkworks.llm import subword_sampling as S

# Made-up texts, some with characters that no piece covers.
TEXTS = ["A quiet river.", None, "", " ", "  two  spaces ", "tab\tnew\nline é ñ 🎉漢字", "x", "a" * 300, "é" * 100,
         "word " * 3000, "▁ odd", "A quiet river."]


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def all_segmentations(vocabulary, data):
    """Every way to spell the bytes of one word, with its weight."""
    if not data:
        return {(): 1.0}
    out = {}
    for i, piece in enumerate(vocabulary.pieces):
        if piece and data.startswith(piece) and i not in vocabulary.byte_ids:
            for rest, weight in all_segmentations(vocabulary, data[len(piece):]).items():
                out[(i, *rest)] = weight * vocabulary.chances[i]
    return out


def draw(lattice, text, key, k):
    data, starts, ends, hashes, _ = S.split_words(np.frombuffer(text.encode(), np.uint8), np.array([len(text.encode())]))
    nodes = lattice.words(data, starts, ends, hashes)
    path, counts = lattice.draw(nodes, S.mix(np.arange(len(nodes), dtype=np.uint64) + np.uint64(key * 1000)))
    found, = S.run_together(lattice, [S.top_segmentations(lattice, nodes, path, counts, key * 7919, k)])
    return [(tuple(S._piece_ids(lattice, data, p).tolist()), log, inclusion) for p, log, inclusion in found]


def test_frequencies_follow_sampling_without_replacement(model):
    lattice = S.Lattice(S.Vocabulary(model))
    first = all_segmentations(lattice.vocabulary, b" the")
    second = all_segmentations(lattice.vocabulary, b" on")
    weights = {a + b: x * y for a, x in first.items() for b, y in second.items()}
    total = sum(weights.values())
    chances = {s: w / total for s, w in weights.items()}
    pairs, included, runs = Counter(), Counter(), 6000
    for key in range(1, runs + 1):
        found = draw(lattice, "the on", key, 2)
        assert len({s for s, *_ in found}) == 2
        for s, log, inclusion in found:
            assert abs(np.exp(log) - chances[s]) < 1e-9
            included[s] += 1 / inclusion
        pairs[found[0][0], found[1][0]] += 1
    for (a, b), times in pairs.items():
        want = chances[a] * chances[b] / (1 - chances[a])
        assert abs(times / runs - want) < 5 * np.sqrt(want / runs) + 1e-3
    # Weighted by inclusion, every frequent segmentation counts once per run.
    top = max(chances, key=chances.get)
    assert abs(included[top] / runs - 1) < 0.05


def test_pieces_may_stand_anywhere_in_a_long_word(model):
    lattice = S.Lattice(S.Vocabulary(model))
    vocabulary, word = lattice.vocabulary, " " + "international" * 120
    chances = {p: c for i, (p, c) in enumerate(zip(vocabulary.pieces, vocabulary.chances)) if p and i not in vocabulary.byte_ids}
    total = [-np.inf] * len(word) + [0.0]         # logarithm of all spellings from a place on
    for i in reversed(range(len(word))):
        total[i] = np.logaddexp.reduce([np.log(chances[p]) + total[i + n] for n in range(1, 30)
                                        if (p := word[i:i + n].encode()) in chances and i + n <= len(word) and len(p) == n])
    found = draw(lattice, word[1:], 5, 4)
    assert len({s for s, *_ in found}) == 4
    for ids, log, _ in found:
        assert b"".join(vocabulary.pieces[i] for i in ids).decode() == word
        assert abs(log - (np.log(vocabulary.chances[list(ids)]).sum() - total[0])) < 1e-6


def test_few_segmentations_give_few_samples(model):
    lattice = S.Lattice(S.Vocabulary(model))
    every = all_segmentations(lattice.vocabulary, b" on")
    found = draw(lattice, "on", 3, 50)
    assert {s for s, *_ in found} == set(every) and len(found) == len(every)


def test_every_sample_decodes_to_its_text(spark, model):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "no id", 0), (0, TEXTS[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sample int")
    samples = S.sample_segmentations(docs, model, k=3)
    got = S.decode_segmentations(samples, model).collect()
    texts = {i: (t or "").replace("▁", "▁") for i, t, _ in rows}
    assert all(r.text == texts[r.doc_id] for r in got)
    assert {r.doc_id for r in got} == set(texts)
    assert all(0 < r.inclusion <= 1 and r.log_prob <= 1e-9 for r in got)
    distinct = samples.select("doc_id", "ids").distinct().count()
    assert distinct == samples.where("doc_id IS NULL OR doc_id > 0").count() + 3
    again = S.sample_segmentations(docs.repartition(5), model, k=3)
    key = lambda df: sorted((str(r.doc_id), r.sample, bytes(r.ids)) for r in df.collect())
    assert key(again) == key(samples)


def test_sampled_documents_hold_their_pieces(spark, model):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = S.sampled_documents(docs, model).collect()
    vocabulary = S.Vocabulary(model)
    assert {r.doc_id for r in rows} == set(range(len(TEXTS))) and all(r.round_trip for r in rows)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").astype(np.int64)
        assert len(ids) == r.n_pieces and (vocabulary.decode(ids) if len(ids) else "") == (TEXTS[r.doc_id] or "")


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert S.sampled_documents(docs, model).count() == 0


def test_memory_for_many_new_words(model):
    lattice = S.Lattice(S.Vocabulary(model))
    # Made-up words of random letters, nearly all different.
    letters = np.random.default_rng(1).integers(97, 123, 1_000_000).astype(np.uint8)
    letters[::8] = 32
    data, starts, ends, hashes, _ = S.split_words(letters, np.array([len(letters)]))
    tracemalloc.start()
    try:
        nodes = lattice.words(data, starts, ends, hashes)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60 * len(letters)
    # Words built in different parts are whole.
    path, counts = lattice.draw(nodes, S.mix(np.arange(len(nodes), dtype=np.uint64)))
    assert S._piece_ids(lattice, data, path).size >= len(nodes)
    assert lattice.vocabulary.decode(S._piece_ids(lattice, data, path)) == data.tobytes()[1:].decode()
