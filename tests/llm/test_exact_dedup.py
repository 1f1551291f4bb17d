import random
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from sparkworks.llm import exact_dedup as D
from sparkworks.llm.cuckoo_filter import CuckooFilter

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_hand(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    top = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    out = []
    for doc_id, text in rows:
        t = (text or "").translate(LOWER)
        out.append((doc_id, top[t], len(groups[t]), doc_id == top[t], sha256(t.encode()).hexdigest()))
    return sorted(out, key=str)


# Made-up rows: copies, texts that differ in case, nulls, a long text, repeated rows.
ROWS = ([(i, f"text {i % 40}") for i in range(300)] + [(400 + i, "Copy of A") for i in range(200)]
        + [(1000, "É a"), (1001, "é a"), (1002, "É A"), (1003, None), (1004, ""), (None, ""), (None, "alone"), (None, "Alone"),
           (1005, " "), (1006, "long " * 200_000), (1007, "LONG " * 200_000), (3, "text 3"), (3, "TEXT 3")])


def found(docs, index):
    return sorted(map(tuple, D.copies_of(docs, index).collect()), key=str)


def test_groups_equal_those_found_by_hand(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in ROWS], "doc_id long, text string, copies int, digest string").repartition(6)
    index = D.update_index(docs, f"{tmp_path}/index")
    assert found(docs, index) == by_hand(ROWS)
    kept = D.without_copies(docs, index)
    assert kept.columns == docs.columns
    stays = {(keep_id, digest) for _, keep_id, _, _, digest in by_hand(ROWS)}
    got = [(r.doc_id, sha256((r.text or "").translate(LOWER).encode()).hexdigest()) for r in kept.collect()]
    assert sorted(got, key=str) == sorted(stays, key=str)


def test_batches_give_the_index_of_one_batch_and_withdrawn_texts_count_as_new(spark, tmp_path):
    first, second = ROWS[:350], ROWS[350:]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    D.update_index(frame(first), f"{tmp_path}/1")
    both = D.update_index(frame(second), f"{tmp_path}/2", previous=f"{tmp_path}/1")
    assert found(frame(ROWS), both) == by_hand(ROWS)
    gone = [(None, "COPY of a"), (None, "never met"), (9, "text 7")]
    after = D.update_index(frame([(5, "Copy of a")]), f"{tmp_path}/3", previous=f"{tmp_path}/2", withdrawn=frame(gone))
    assert found(frame([(5, "Copy of a"), (7, "text 7"), (8, "text 8")]), after) == sorted(
        [(5, 5, 1, True, sha256(b"copy of a").hexdigest()), (8, 288, 8, False, sha256(b"text 8").hexdigest())], key=str)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert found(docs, D.update_index(docs, f"{tmp_path}/index")) == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), unique=True, max_size=220), st.randoms())
def test_filter_never_misses_a_live_key(keys, rng):
    marks = CuckooFilter(64)
    added = []
    for key in keys:
        if not marks.add(key):
            return
        added.append(key)
    gone = {k for k in added if rng.random() < 0.5}
    for key in gone:
        marks.remove(key)
    restored = CuckooFilter(marks=marks.to_bytes())
    assert all(k in restored for k in added if k not in gone)


def test_filter_errs_rarely_and_grows_from_stored_digests():
    rng = random.Random(3)
    bucket = D.Bucket(0)
    texts = [str(rng.random()).encode() for _ in range(5000)]
    for text in texts:
        bucket.add(sha256(text).digest(), text, 1, 1)
    assert len(bucket.live) == 5000 and bucket.filter.buckets >= 5000 / 4
    assert all(bucket._key(sha256(t).digest()) in bucket.filter for t in texts)
    assert sum(rng.getrandbits(64) in bucket.filter for _ in range(50_000)) < 30
    for text in texts:
        bucket.withdraw(sha256(text).digest(), text)
    assert not any(bucket.filter.to_bytes())
