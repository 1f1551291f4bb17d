"""Find benchmark items inside training documents.

A test item of thirty words inside a document of twenty thousand has next to
no similarity with the whole document, so documents are compared in windows of
the items' own size:

1. Items are partitioned by their number of shingles, in powers of two.
2. For each size in use, a document is covered with windows twice that size
   that overlap by half, so every passage of that size lies inside one.  The
   windows' MinHash values come from block minima that larger sizes reuse.
3. A window that shares any MinHash value with an item makes the document a
   candidate.  With 64 values, an item of which three quarters are present is
   missed less than once in 100,000 times.
4. Candidates are verified on the exact share of the item's shingles that the
   document contains.

Items go to the executors in blocks of a fixed number; a larger benchmark takes
more passes over the documents.

An item of fewer than five words has no shingle.  It is found wherever its
words stand in a row.

Defined results: null and empty texts match nothing; repeated items or
documents give repeated rows; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.word_hash import SHINGLE, Words, shingles_of, text_chunks, words_of
from sparkworks.sources.tables import read_table

CONTAINED = 0.75
HASHES = 64
SMALLEST = 8             # shingles in the smallest size class
ITEMS_PER_PASS = 20_000
CHUNK_BYTES = 1 << 20    # text searched at once; 64 hash values a shingle take room
HITS = "doc_id BIGINT, item_id BIGINT, shared BIGINT, containment DOUBLE"

_FACTORS = np.random.default_rng(9).integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)


def size_class(size: int) -> int:
    """0 for up to ``SMALLEST`` shingles, one more for each doubling."""
    return max(0, (size - 1).bit_length() - (SMALLEST - 1).bit_length())


class Items:
    """Distinct shingles of some items and their MinHash values by size."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids: list[int | None] = []
        self.shingles: list[np.ndarray] = []
        words: list[int] = []
        for chunk in text_chunks(pa.array(texts, pa.string())):
            found = words_of(chunk)
            hashes, rows, _ = shingles_of(found, len(chunk.ends))
            for row in np.unique(rows):
                self.ids.append(ids[chunk.first + row])
                self.shingles.append(np.unique(hashes[rows == row]))
                words.append(int((found.rows == row).sum()))
        # Short items by their number of words: hash of the words and item.
        self.short = {n: [(self.shingles[i][0], i) for i, m in enumerate(words) if m == n] for n in set(words) if n < SHINGLE}
        classes = np.array([size_class(len(s)) if n >= SHINGLE else -1 for s, n in zip(self.shingles, words)], np.int64)
        least = np.array([(s[:, None] * _FACTORS).min(axis=0) for s in self.shingles], np.uint64).reshape(-1, HASHES)
        # Per size class, and per hash function: its items' values in order, and whose they are.
        self.by_class = {int(c): [(np.sort(least[classes == c, k]), np.flatnonzero(classes == c)[np.argsort(
            least[classes == c, k], kind="stable")]) for k in range(HASHES)] for c in np.unique(classes[classes >= 0])}

    def in_a_row(self, words: Words, n_rows: int) -> Iterator[tuple[int, int]]:
        """(row, item number) where a row has all words of a short item in a row."""
        for width, items in self.short.items():
            hashes, rows, _ = shingles_of(words, n_rows, width)
            order = np.argsort([h for h, _ in items])
            wanted = np.array([items[i][0] for i in order], np.uint64)
            first = np.searchsorted(wanted, hashes)
            hit = np.flatnonzero(np.append(wanted, np.uint64(0))[first] == hashes)
            hit = hit[first[hit] < len(wanted)]
            last = np.searchsorted(wanted, hashes[hit], "right")
            yield from {(int(rows[h]), items[order[i]][1]) for h, a, b in zip(hit, first[hit], last) for i in range(a, b)}


def _block_starts(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First entry of each block of ``size`` entries, no block crossing rows,
    and the number of blocks per row."""
    blocks = -(-counts // size)
    first = np.cumsum(counts) - counts
    inner = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.repeat(first, blocks) + inner * size, blocks


def candidates(items: Items, hashes: np.ndarray, counts: np.ndarray) -> set[tuple[int, int]]:
    """(row, item number) of all windows that share a MinHash value with an
    item.  ``counts`` has the number of shingles per row, each at least 1."""
    starts, blocks = _block_starts(counts, SMALLEST)
    least = np.empty((HASHES, len(starts)), np.uint64)
    for k in range(HASHES):
        least[k] = np.minimum.reduceat(hashes * _FACTORS[k], starts)
    found: set[tuple[int, int]] = set()
    for level in range(max(items.by_class, default=-1) + 1):
        if level:
            starts, blocks = _block_starts(blocks, 2)
            least = np.minimum.reduceat(least, starts, axis=1)
        if level in items.by_class:
            row = np.repeat(np.arange(len(blocks)), blocks)
            for k, (values, owners) in enumerate(items.by_class[level]):
                # A window's value is that of one of its two blocks.
                first = np.searchsorted(values, least[k])
                hit = np.flatnonzero(values[np.minimum(first, len(values) - 1)] == least[k])
                last = np.searchsorted(values, least[k][hit], "right")
                for block, a, b in zip(hit, first[hit], last):
                    found.update((int(row[block]), int(i)) for i in owners[a:b])
    return found


def _find(items: Items, contained: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column("doc_id"), []
            for texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                words = words_of(texts)
                hashes, rows, _ = shingles_of(words, len(texts.ends))
                if not len(hashes):
                    continue
                out += [(ids[texts.first + row].as_py(), items.ids[item], 1, 1.0)
                        for row, item in sorted(items.in_a_row(words, len(texts.ends)))]
                own, counts = np.unique(rows, return_counts=True)
                ends = np.cumsum(counts)
                for row, item in sorted(candidates(items, hashes, counts)):
                    wanted = items.shingles[item]
                    shared = int(np.isin(wanted, hashes[ends[row] - counts[row]: ends[row]]).sum())
                    if shared >= contained * len(wanted):
                        out.append((ids[texts.first + int(own[row])].as_py(), items.ids[item], shared, shared / len(wanted)))
            if out:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 [c.split()[0] for c in HITS.split(", ")])
    return run


def find_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED,
               per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """(doc_id, item_id, shared, containment) for every document that contains
    at least ``contained`` of an item's shingles."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    passes = max(1, -(-items.count() // per_pass))
    found = []
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).select("item_id", "text").collect()
        block = Items([r.item_id for r in part], [r.text for r in part])
        found.append(texts.mapInArrow(_find(block, contained), HITS))
    return reduce(DataFrame.union, found)


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents in which no item is found.  They are known by their text, so
    that rows without an id go too, and rows that share one don't."""
    keyed = docs.withColumn("_text_id", F.xxhash64("text"))
    hits = find_items(keyed.select(F.col("_text_id").alias("doc_id"), "text"), items).select(F.col("doc_id").alias("_text_id")).distinct()
    return keyed.join(hits, "_text_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def run_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return find_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
