"""Search for the largest inner products of vectors, in numpy.

Vectors are laid out in cells of near neighbours.  The largest product that a
query can have with anything in a cell follows from the cell's bounding box,
so only cells that may hold one of the best vectors are looked into.  The
result is the same as that of comparing all of them.
"""

from __future__ import annotations

import numpy as np

CELL = 64
# Cells looked into before the others are ruled out.
FIRST_CELLS = 16


def _near_order(vectors: np.ndarray, size: int) -> np.ndarray:
    """Row numbers so that each run of ``size`` rows holds near neighbours:
    halves at the widest column, again and again."""
    order, todo = np.arange(len(vectors)), [(0, len(vectors))]
    while todo:
        start, end = todo.pop()
        if end - start <= size:
            continue
        own = vectors[order[start:end]]
        widest = np.argmax(own.max(axis=0) - own.min(axis=0))
        half = -(-(end - start) // (2 * size)) * size
        order[start:end] = order[start:end][np.argpartition(own[:, widest], half)]
        todo += [(start, start + half), (start + half, end)]
    return order


class LargestProducts:
    """Finds the rows of ``vectors`` with the largest products with a query.
    Products are summed in order in 32 bits, as MLlib does; of equal ones, the earlier
    row is better."""

    def __init__(self, vectors: np.ndarray):
        vectors = np.asarray(vectors, np.float32)
        self._order = _near_order(vectors, CELL)
        self._vectors = vectors[self._order]
        starts = np.arange(0, len(vectors), CELL)
        self._low, self._high = (f.reduceat(self._vectors, starts, axis=0).astype(float) for f in (np.minimum, np.maximum))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and cell, a number that no product in the cell exceeds."""
        queries = queries.astype(float)
        most = np.maximum(queries, 0) @ self._high.T + np.minimum(queries, 0) @ self._low.T
        # Each product and sum is rounded, so a bound has to lie a little higher.
        rounding = queries.shape[1] * 2.0 ** -23 * np.abs(queries) @ np.maximum(np.abs(self._low), np.abs(self._high)).T
        return np.nextafter((most + rounding).astype(np.float32), np.float32(np.inf))

    def _scored(self, query: np.ndarray, cells: np.ndarray, without: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = (cells[:, None] * CELL + np.arange(CELL)).ravel()
        places = places[places < len(self._order)]
        rows = self._order[places]
        left = ~without[rows]
        return rows[left], np.cumsum(self._vectors[places[left]] * query, axis=1)[:, -1]

    def best(self, query: np.ndarray, bounds: np.ndarray, k: int, without: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows, products) of the ``k`` best rows, best first, leaving out those
        marked in ``without``; ``bounds`` is the query's row of :meth:`bounds`."""
        first = FIRST_CELLS
        while first < len(bounds):
            cells = np.argpartition(bounds, -first)[-first:]
            rows, products = self._scored(query, cells, without)
            if len(rows) >= k:
                least = np.partition(products, -k)[-k]
                more = bounds >= least
                more[cells] = False
                if more.any():
                    others = self._scored(query, np.flatnonzero(more), without)
                    rows, products = np.concatenate([rows, others[0]]), np.concatenate([products, others[1]])
                break
            first *= 4
        else:
            rows, products = self._scored(query, np.arange(len(bounds)), without)
        if len(rows) > k:
            near = products >= np.partition(products, -k)[-k]
            rows, products = rows[near], products[near]
        best = np.lexsort((rows, -products))[:k]
        return rows[best], products[best]
