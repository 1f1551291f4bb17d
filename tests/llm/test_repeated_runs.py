import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkworks.llm import repeated_runs as R


def by_hand(words):
    """Every run by trying all periods."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and not any(a <= i and j + q <= a + l and q % p == 0 for a, l, p in found):
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping(rng):
    """Made-up words with loops, some inside others."""
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.choice("abc" if rng.random() < 0.5 else "abcdefghijkl") for _ in range(rng.choice([1, 1, 2, 3, 5, 9, 17]))]
        if rng.random() < 0.3:
            unit = unit * 4 + [rng.choice("xyz")]
        words += (unit * 9)[: rng.randint(1, 6 * len(unit))]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_those_of_all_periods(seed):
    rng = random.Random(seed)
    for _ in range(250):
        texts = [t for t in (looping(rng) for _ in range(rng.randint(1, 4))) if t]
        if not texts:
            continue
        flat = [w for t in texts for w in t]
        last = np.zeros(len(flat), bool)
        last[np.cumsum([len(t) for t in texts]) - 1] = True
        start, stop, period = R.word_runs(np.unique(flat, return_inverse=True)[1], last)
        want, before = [], 0
        for t in texts:
            want += [(before + a, before + a + l, q) for a, l, q in by_hand(t)]
            before += len(t)
        assert sorted(zip(start.tolist(), stop.tolist(), period.tolist())) == sorted(want)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab", min_size=1, max_size=60))
def test_two_letters(text):
    start, stop, period = R.word_runs(np.unique(list(text), return_inverse=True)[1], np.arange(len(text)) == len(text) - 1)
    assert sorted(zip(start.tolist(), (stop - start).tolist(), period.tolist())) == sorted(by_hand(text))


def test_report_and_collapsed_texts(spark):
    rng = random.Random(11)
    texts = [rng.choice([" ", "\n", " \t "]).join(looping(rng)) for _ in range(120)]
    texts += [None, "", " \n", "a", "a a a a a", "a a a a a a", " A a A a A a A a ", "É é É é É é É é", "東京 " * 7,
              "ein langer Text " * 30_000, "x y " * 6, "a a a a a a b a a a a a a"]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)] + [(None, "b c " * 5, 1, 2), (3, texts[3], 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, n_words int").repartition(5)
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = by_hand(words) if len(words) < 50_000 else [(0, len(words), 3)]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{l},{q}\n" for a, l, q in runs)
        want.append((doc_id, len(runs), *best, best[1] and 1000 * best[1] // best[2],
                     sha256(lines.encode()).hexdigest(), sha256(collapsed(words, runs).encode()).hexdigest()))
    assert sorted(map(tuple, R.run_report(docs).collect()), key=str) == sorted(want, key=str)
    assert R.run_report(docs.limit(0)).count() == 0
