import random

import pytest

from sparkworks.llm import decontamination as D
from tests.llm.test_ngram_join import shingles

ITEMS = "item_id long, text string"


def by_hand(docs, items, contained=D.CONTAINED):
    found = []
    for doc_id, text in docs:
        own, words = shingles(text), (text or "").lower().split()
        for item_id, item in items:
            wanted, short = shingles(item), (item or "").lower().split()
            if 0 < len(short) < 5:
                if any(words[i:i + len(short)] == short for i in range(len(words))):
                    found.append((doc_id, item_id, 1))
            elif wanted and len(wanted & own) >= contained * len(wanted):
                found.append((doc_id, item_id, len(wanted & own)))
    return sorted(found, key=str)


@pytest.mark.parametrize("per_pass", [1000, 7])
def test_every_item_is_found_in_long_documents(spark, per_pass):
    # Made-up items of 2 to 400 words, some of them edited, inside long texts.
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choices([f"w{i}" for i in range(5000)], k=n))
    items = [(i, prose(rng.choice([2, 3, 4, 5, 9, 14, 30, 59, 400]))) for i in range(30)] + [(30, None), (31, ""), (2, "a b c")]
    docs = [(i, prose(rng.randint(0, 60))) for i in range(20)] + [(90, None), (91, ""), (92, "A b  c"), (None, items[4][1])]
    for i in range(60):
        words = items[i % 30][1].split()
        for _ in range(rng.randint(0, 1 + len(words) // 30)):
            words[rng.randrange(len(words))] = "edited"
        docs.append((100 + i, f"{prose(rng.randint(0, 4000))} {' '.join(words)} {prose(rng.randint(0, 3000))}"))
    got = D.find_items(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                       spark.createDataFrame(items, ITEMS), per_pass=per_pass).collect()
    assert sorted(((r.doc_id, r.item_id, r.shared) for r in got), key=str) == by_hand(docs, items)


def test_clean_documents_keep_their_columns(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"x {item} y", 5), (2, "clean text", 6), (None, item, 7), (1, "also clean", 8), (9, None, 9)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, item)], ITEMS)
    kept = D.without_items(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.item_id for r in kept.collect()) == [6, 8, 9]
    assert D.find_items(docs, items.limit(0)).count() == 0
    assert D.find_items(docs.limit(0), items).count() == 0


def test_searching_many_documents_takes_little_memory():
    import tracemalloc

    import pyarrow as pa
    # Made-up words; 4 MB of text in 800 documents.
    texts = [" ".join(f"w{i * k % 9973}" for k in range(900)) for i in range(1, 801)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(800)), "text": texts})
    search = D._find(D.Items([1], [" ".join(texts[6].split()[:40])]), 0.75)
    tracemalloc.start()
    found = [r for b in search(iter([batch])) for r in b.column("doc_id").to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [6] and peak < 100 << 20
