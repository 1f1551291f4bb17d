import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkworks.llm import token_alignment as A

# Made-up texts, some of which imitate special tokens.
TEXTS = ["Plain words, and MORE words.", None, "", "  \t\n ", "a<|endoftext|>b </s><s> <unk> <0x41>", "naïve É́ 🎉 東京 数据 ▁x",
         "tab\tnbsp  zwj‍  end　x", "it's 12345 o'clock... e-mail@example.invalid", "Plain words, and MORE words.",
         "x", "\x00\x07", "line\r\nbreak\n\n\nagain  ", "unbelievablyinterconnected " * 40]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_hand(files, rows):
    """Groups from sets of ends, links from all pairs of overlapping ranges."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = A.byte_alphabet()
    docs = []
    for _, text in rows:
        left = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        right = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in left]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in right]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            docs.append(([], [], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        groups, begin = [], 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            groups.append(tuple(",".join(str(i) for i, e in zip(ids, ends) if begin < e <= cut)
                                for ids, ends in ((left, ends_a), (right, ends_b))))
            begin = cut
        links = [(x, y) for x, p, q in zip(left, [0, *ends_a], ends_a) for y, r, s in zip(right, [0, *ends_b], ends_b)
                 if max(p, r) < min(q, s)]
        docs.append((left, right, groups, links))
    times = Counter(link for *_, links in docs for link in links)
    top = {}
    for (_, y), n in times.items():
        top[y] = max(n, top.get(y, 0))
    out = []
    for (doc_id, _), (left, right, groups, links) in zip(rows, docs):
        text = ";".join("|".join(g) for g in groups)
        out.append((doc_id, len(left), len(right), len(groups), len(links), sum(times[x] == top[x[1]] for x in links),
                    sum(times[x] for x in links), sha256(text.encode()).hexdigest() if text else ""))
    return sorted(out, key=str)


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_uncommon_ends(a, b):
    a, b = (np.array(sorted(x | {61})) for x in (a, b))
    own_a, at_b, at_a, own_b = A.uncommon_ends(a, b)
    assert [int(a[i]) for i in own_a] == sorted(set(a.tolist()) - set(b.tolist()))
    assert [int(b[j]) for j in own_b] == sorted(set(b.tolist()) - set(a.tolist()))
    assert at_b == np.searchsorted(b, a[own_a]).tolist() and at_a == np.searchsorted(a, b[own_b]).tolist()


def test_documents_equal_those_aligned_by_hand(spark, tmp_path, files):
    rows = list(enumerate(TEXTS)) + [(None, TEXTS[0]), (3, TEXTS[5])]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, links int, block int").repartition(3)
    aligned = A.aligned_documents(docs, *files, f"{tmp_path}/a", groups=True)
    pairs = A.block_pairs(aligned, files[1])
    got = A.scored_documents(aligned, pairs, A.translation_table(pairs))
    want = by_hand(files, rows)
    assert sorted(map(tuple, got.collect()), key=str) == want
    texts = {r.groups_sha256: r.groups for r in aligned.where("pairs IS NULL").collect()}
    assert all(sha256(g.encode()).hexdigest() == h for h, g in texts.items() if h)


def test_empty_table_and_table_without_tokens(spark, tmp_path, files):
    for name, rows in (("none", []), ("blank", [(1, None), (2, "")])):
        aligned = A.aligned_documents(spark.createDataFrame(rows, "doc_id long, text string"), *files, f"{tmp_path}/{name}")
        pairs = A.block_pairs(aligned, files[1])
        got = A.scored_documents(aligned, pairs, A.translation_table(pairs)).collect()
        assert sorted(map(tuple, got)) == [(i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows]


SPACED = st.text(alphabet=" \t\n\u00a0\u2009\u3000\u0085\x1fa1'é.▁”かs", max_size=30) | st.text(max_size=30)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(SPACED, max_size=5))
def test_spans_encode_like_whole_texts(files, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    encoders, a, b = A._encoders(*files), Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    spaced = [b" " + t.encode() if t else b"" for t in texts]
    ids_a, n_a, ids_b, n_b = encoders.encode(np.frombuffer(b"".join(spaced), np.uint8), np.array([len(t) for t in spaced], np.int64))
    want = [[a.encode(" " + t, add_special_tokens=False).ids if t else [] for t in texts], [b.encode(t) for t in texts]]
    for ids, counts, rows in ((ids_a, n_a, want[0]), (ids_b, n_b, want[1])):
        assert ids.tolist() == sum(rows, []) and counts.tolist() == [len(r) for r in rows]
