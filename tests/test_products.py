import numpy as np

from sparkworks.functions.products import LargestProducts


def test_best_products_equal_a_ranking_of_all():
    rnd = np.random.default_rng(3)
    for rows in (1, 64, 65, 700, 5000):
        vectors = rnd.normal(size=(rows, 4)).astype(np.float32)
        vectors[rnd.random(rows) < 0.3] = vectors[0]          # many equal products
        queries = rnd.normal(size=(20, 4)).astype(np.float32)
        found = LargestProducts(vectors)
        for query, bounds in zip(queries, found.bounds(queries)):
            without = rnd.random(rows) < rnd.choice([0, 0.5, 0.99, 1])
            products = sum(vectors[:, i] * query[i] for i in range(4))
            left = np.flatnonzero(~without)
            expected = left[np.lexsort((left, -products[left]))[:10]]
            got, scores = found.best(query, bounds, 10, without)
            assert got.tolist() == expected.tolist() and scores.tolist() == products[expected].tolist()


def test_most_vectors_are_ruled_out_unseen(monkeypatch):
    rnd = np.random.default_rng(4)
    found, seen = LargestProducts(rnd.normal(size=(50_000, 4))), []
    scored = LargestProducts._scored
    monkeypatch.setattr(LargestProducts, "_scored", lambda self, query, cells, without: seen.append(len(cells) * 64) or scored(self, query, cells, without))
    queries = rnd.normal(size=(100, 4)).astype(np.float32)
    for query, bounds in zip(queries, found.bounds(queries)):
        found.best(query, bounds, 10, np.zeros(50_000, bool))
    assert sum(seen) < 0.1 * 100 * 50_000
