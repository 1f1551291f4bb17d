import random
import re

import pyarrow as pa
import pytest

from sparkworks.llm import ngram_join as J
from sparkworks.llm.components import connected_components
from sparkworks.llm.word_hash import text_chunks

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows, percent=75):
    """Sizes and components from all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    lists = {}
    for i, s in enumerate(sets):
        for x in s:
            lists.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in lists[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both) and group[i] != group[j]:
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return sorted(((d, len(s), least.get(g, d)) for (d, _), s, g in zip(rows, sets, group)), key=str)


def near_copies(seed, families, copies):
    """Made-up texts: families of edited copies around shared passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    common = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.randint(3, 160))
        if rng.random() < 0.5:
            base = common + base
        for _ in range(rng.randint(1, copies)):
            text = list(base)
            for _ in range(rng.randint(0, 1 + len(text) // 30)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            texts.append(" ".join(text))
    return texts


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = J.similar_documents(docs, **options).select("doc_id", "n_shingles", "component_id").collect()
    return sorted(map(tuple, got), key=str)


@pytest.mark.parametrize("seed,block,ties", [(1, 2000, 16), (2, 4, 1), (3, 3, 2)])
def test_components_equal_all_pairs(spark, seed, block, ties):
    texts = near_copies(seed, 60, 9) + [None, "", " \n", "one", "One", "a b c d", "a  B\tc d", "a b c", "a b c d e f"]
    rows = list(enumerate(texts)) + [(None, texts[0]), (3, texts[3]), (None, None)]
    assert found(spark, rows, block=block, ties=ties) == by_hand(rows)


def test_long_chain_of_edits_in_small_blocks(spark):
    words = [f"x{i}" for i in range(260)]
    rows = [(i, " ".join(words[i:i + 60])) for i in range(0, 200, 4)]
    assert found(spark, rows, block=3, ties=1) == by_hand(rows)
    assert len({c for *_, c in by_hand(rows)}) == 1


def test_no_search_grows_with_a_family_of_unlinked_texts(spark, monkeypatch):
    template = [f"t{i}" for i in range(60)]
    own = lambda i: [f"o{i}x{k}" for k in range(20)]
    rows = [(i, " ".join(template + own(i // 2 if i < 20 else i))) for i in range(300)]
    rows = [(i, f"{text} end{i}") for i, text in rows]
    largest, search = [], J._search

    def watched(blocks, percent):
        keys = [c for c in ("family", "block", "batch") if c in blocks.columns]
        largest.append(blocks.groupBy(*keys).count().agg({"count": "max"}).collect()[0][0])
        return search(blocks, percent)

    monkeypatch.setattr(J, "_search", watched)
    assert found(spark, rows, percent=70, block=20, ties=2) == by_hand(rows, 70)
    assert len(largest) == 2 and max(largest) < 80


def test_shingles_of_a_text_of_millions_of_words_are_counted_exactly():
    half = " ".join(map(str, range(2_500_000)))
    _, _, sizes, _ = J.shingle_sets(next(text_chunks(pa.array([f"{half} {half}"]))))
    # Both halves have the same shingles; four more cross the middle.
    assert sizes.tolist() == [2_500_000 - 4 + 4]


def test_threshold_is_met_exactly(spark):
    words = [f"y{i}" for i in range(200)]
    rows = [(i, " ".join(words[:n + 4])) for i, n in enumerate([75, 100, 56, 134, 42])]
    assert found(spark, rows) == by_hand(rows)


def test_empty_table_and_one_per_group(spark):
    schema = "doc_id long, text string, component long, size int"
    docs = spark.createDataFrame([(5, "a b c", 1, 2), (3, "A b c", 3, 4), (None, "a b c", 5, 6), (9, None, 7, 8)], schema)
    kept = J.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [3, 9]
    assert J.similar_documents(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_and_unnamed_copies(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "A b c"), (None, "a b c"), (None, "d e f"), (None, "d e f"), (1, "g h i"),
            (2, "x y z"), (3, "x y z"), (3, "other words"), (None, None), (None, None)]
    kept = J.one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(((r.doc_id, (r.text or "").lower()) for r in kept), key=str) == sorted(
        [(1, "a b c"), (None, "d e f"), (1, "g h i"), (2, "x y z"), (3, "other words"), (None, ""), (None, "")], key=str)


def test_components_of_a_random_graph(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    group = {n: n for e in edges for n in e}
    for _ in range(len(group)):
        changed = False
        for a, b in edges:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
        if not changed:
            break
    loops = {a for a, b in edges if a == b} - {n for a, b in edges if a != b for n in (a, b)}
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {n: g for n, g in group.items() if n not in loops}
