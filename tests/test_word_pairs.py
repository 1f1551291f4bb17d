import math
from collections import Counter

import pytest

from sparkworks.plans.word_pairs import WORD_PAIRS_SQL, run_word_pairs, word_pairs
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def by_hand(texts, k):
    pairs = Counter()
    for text in texts:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        pairs.update(zip(words, words[1:]))
    total, a, b = sum(pairs.values()), Counter(), Counter()
    for (x, y), n in pairs.items():
        a[x] += n
        b[y] += n
    found = []
    for (x, y), n in pairs.items():
        p, q = a[x], b[y]
        if n * total > p * q:
            cells = [(n, p * q), (p - n, p * (total - q)), (q - n, (total - p) * q), (total - p - q + n, (total - p) * (total - q))]
            found.append((-round(2 * sum(o * math.log(o * total / e) for o, e in cells if o), 3), x, y, n))
    return [(i + 1, x, y, n) for i, (_, x, y, n) in enumerate(sorted(found)[:k])]


def test_pairs_by_hand(spark):
    texts = ["New York is not New\nJersey", "new York  New York", None, "", "one", "\t\n", "a a a a", "New York is not New\nJersey"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n long")
    got = word_pairs(docs, 7).collect()
    assert [tuple(r)[:4] for r in got] == by_hand(texts, 7)


def test_no_pairs(spark):
    assert word_pairs(spark.createDataFrame([("one",), (None,)], "text string")).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_stored_documents(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(run_word_pairs(spark, base)), duck_rows(duck(base), WORD_PAIRS_SQL), ordered=True)
