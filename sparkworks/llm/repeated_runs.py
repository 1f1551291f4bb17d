"""Runs of repeated words, as loops of a text generator leave them.

A run is a stretch of words with smallest period q (words q apart are equal)
that holds at least four periods and six words and that no neighbouring word
extends.  All words after a run's first period can be dropped.

Runs are computed on a grammar of the text:

1. Every five words of a run stand in it at least twice.  Words outside all
   repeated five-word windows of their text are in no run; they cut the rest
   into segments.
2. Re-Pair replaces repeated pairs of symbols by new symbols, the most frequent
   first, until none repeats.  All pairs that don't overlap a more frequent one
   (by powers of two) are replaced in one round, for many texts at once.  What
   is left of a segment is paired up in the same way to one symbol.
3. A run lies whole in the expansion of some symbol and crosses the boundary
   between its two parts.  Each symbol's boundary is examined once.
4. The runs found are moved to all places where the symbol stands, and intervals
   inside others of the same period are dropped.

Periods are proposed by the distance to the next equal string.  For a period q
and a power of two m with m/2 < q <= m, the strings of m words that start in one
period are all different, so the distance is q in a run and nowhere less.

Words are compared by 64-bit hashes; A-Z and a-z differ.  Defined results: a
null or empty text has no words and no runs; rows with a null id and repeated
rows are treated like others; an empty table gives an empty result.  Other
columns don't matter, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.word_hash import Texts, Words, mix, shingles_of, text_chunks, words_of

WINDOW = 5          # words; every window of this size in a run repeats in it
PERIODS = 4
LEAST = 6

RUNS = "doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed BINARY"


def _inside_repeats(words: Words, n_rows: int) -> np.ndarray:
    """Whether each word stands in a window that its text holds twice."""
    hashes, rows, first = shingles_of(words, n_rows, WINDOW)
    names = mix(hashes ^ mix(rows.astype(np.uint64)))
    order = np.argsort(names)
    same = names[order[1:]] == names[order[:-1]]
    change = np.zeros(len(words.hashes) + WINDOW + 1, np.int32)
    for repeated in (order[1:][same], order[:-1][same]):
        change[first[repeated]] = 1
    starts = np.cumsum(change)
    starts[WINDOW:] -= starts[:-WINDOW].copy()
    return starts[:len(words.hashes)] > 0


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


class Symbols:
    """Nonterminals in order of their making and all places where they stand."""

    def __init__(self, words: np.ndarray, last: np.ndarray):
        """``words`` are numbered from 0; ``last`` marks each segment's end."""
        self.places: list[tuple[np.ndarray, ...]] = []     # symbol, start, boundary and end, in words
        symbols, starts, closed = words, np.arange(len(words)), last
        made = int(words.max()) + 1 if len(words) else 0
        least = 2
        while not closed.all():
            keys = symbols[:-1] * made + symbols[1:]
            pairs, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
            frequent = np.where(counts >= least, np.frexp(counts.astype(float))[1], 0)[which]
            frequent[closed[:-1]] = 0
            if not frequent.any():
                # No pair repeats: from here on, pair up what is left.
                least = 1
                continue
            by_chance = mix(pairs.astype(np.uint64) + np.uint64(made)) >> np.uint64(8)
            order = np.append(np.where(frequent > 0, (frequent.astype(np.uint64) << np.uint64(56)) | by_chance[which],
                                       np.uint64(0)), np.uint64(0))
            # A pair of equal symbols can overlap itself; every second one counts.
            opens = np.append(True, order[1:] != order[:-1])
            at = np.arange(len(order))
            first = np.maximum.accumulate(np.where(opens, at, 0))
            group = np.cumsum(opens) - 1
            heads = order[opens]
            top = (heads > 0) & (heads > np.append(np.uint64(0), heads[:-1])) & (heads > np.append(heads[1:], np.uint64(0)))
            chosen = np.flatnonzero(top[group] & ((at - first) % 2 == 0))
            ends = np.append(starts[1:], len(words))
            new = made + _ranks(which[chosen])
            self.places.append((new, starts[chosen], starts[chosen + 1], ends[chosen + 1]))
            symbols, closed = symbols.copy(), closed.copy()
            symbols[chosen], closed[chosen] = new, closed[chosen + 1]
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            symbols, starts, closed = symbols[stay], starts[stay], closed[stay]
            made = int(new.max()) + 1


def _across(words: np.ndarray, segment_end: np.ndarray, first: np.ndarray, cut: np.ndarray, end: np.ndarray) -> list[tuple]:
    """(number, start, end, period) of the runs that cross ``cut`` within
    ``first`` to ``end``, for each numbered boundary."""
    found = set()
    n, size, names = len(words), 1, words
    longest = int((end - first).max(initial=0))
    while size // 2 < longest / PERIODS:
        order = np.argsort(names, kind="stable")
        follows = np.flatnonzero(names[order[1:]] == names[order[:-1]])
        distance = np.zeros(n, np.int64)
        distance[order[follows]] = order[follows + 1] - order[follows]
        some = np.flatnonzero(end - first >= max(LEAST, PERIODS * (size // 2 + 1)))
        for back in range(PERIODS + 1):
            # One of these starts has its string and the next equal one in the run.
            at = cut[some] - (back * size) // 2
            inside = at >= first[some]
            number, at = some[inside], at[inside]
            inside = at < end[number]
            number, at = number[inside], at[inside]
            period = distance[at]
            fits = (2 * period > size) & (period <= size) & (at + period + size <= end[number])
            found.update(zip(number[fits].tolist(), period[fits].tolist(), at[fits].tolist()))
        # Strings of twice the size; those that leave their segment equal nothing.
        whole = np.arange(n) + 2 * size <= segment_end
        joined = np.where(whole, names, 0) * (n + 1) + np.append(names[size:], np.zeros(min(size, n), np.int64))
        names = np.where(whole, _ranks(joined), n + np.arange(n))
        names = _ranks(names)
        size *= 2
    runs = set()
    for number, period, at in found:
        a, b, c = int(first[number]), int(cut[number]), int(end[number])
        differ = np.flatnonzero(words[a: c - period] != words[a + period: c])
        k = int(np.searchsorted(differ, at - a))
        start = int(differ[k - 1]) + 1 if k else 0
        stop = (int(differ[k]) if k < len(differ) else c - period - a) + period
        if stop - start >= max(LEAST, PERIODS * period) and start < b - a < stop:
            runs.add((number, start, stop, period))
    return sorted(runs)


def word_runs(words: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in segments of numbered words;
    ``last`` marks the final word of each segment."""
    none = np.zeros(0, np.int64)
    places = Symbols(words, last).places
    if not places:
        return none, none, none
    symbol, start, cut, end = (np.concatenate(x) for x in zip(*places))
    long = end - start >= LEAST
    symbol, start, cut, end = symbol[long], start[long], cut[long], end[long]
    order = np.argsort(symbol, kind="stable")
    symbol, start, cut, end = symbol[order], start[order], cut[order], end[order]
    once = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1])) if len(symbol) else none
    closes = np.flatnonzero(last)
    segment_end = closes[np.searchsorted(closes, np.arange(len(words)))] + 1
    runs = _across(words, segment_end, start[once], cut[once], end[once])
    if not runs:
        return none, none, none
    number, begin, stop, period = np.array(runs, np.int64).T
    # Every place of a symbol has its runs.
    times = np.diff(np.append(once, len(symbol)))[number]
    place = np.repeat(once[number] - np.cumsum(times) + times, times) + np.arange(int(times.sum()))
    begin, stop, period = start[place] + np.repeat(begin, times), start[place] + np.repeat(stop, times), np.repeat(period, times)
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    reach = np.maximum.accumulate(stop + _ranks(period) * (len(words) + 1))
    keep = np.append(True, reach[1:] > reach[:-1])
    return begin[keep], stop[keep], period[keep]


def _collapsed(texts: Texts, words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kept words of each text joined by one space, and where each text ends."""
    word = np.flatnonzero(kept)
    followed = np.append(words.rows[word[1:]] == words.rows[word[:-1]], False) if len(word) else kept
    change = np.zeros(len(texts.data) + 1, np.int8)
    change[words.starts[word]] += 1
    change[words.ends[word]] -= 1
    take = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data = texts.data.copy()
    spaces = words.ends[word[followed]]
    take[spaces], data[spaces] = True, 32
    return data[take], np.append(0, np.cumsum(take))[texts.ends]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entry = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            n = len(texts.ends)
            words = words_of(texts, lower=False)
            counts = np.bincount(words.rows, minlength=n)
            before = np.cumsum(counts) - counts
            part = np.flatnonzero(_inside_repeats(words, n))
            rows = words.rows[part]
            last = np.append((part[1:] != part[:-1] + 1) | (rows[1:] != rows[:-1]), True) if len(part) else part > 0
            start, stop, period = word_runs(_ranks(words.hashes[part]), last)
            length, start = stop - start, part[start]
            order = np.lexsort((period, start))
            start, length, period = start[order], length[order], period[order]
            row = words.rows[start]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            data, ends = _collapsed(texts, words, np.cumsum(change[:-1]) == 0)
            runs = pa.StructArray.from_arrays([pa.array(start - before[row]), pa.array(length), pa.array(period)], fields=list(entry))
            cuts = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
            kept = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(texts.first, n), pa.array(counts), pa.ListArray.from_arrays(pa.array(cuts), runs),
                 kept.cast(pa.binary())], ["doc_id", "n_words", "runs", "collapsed"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, ``runs`` (first word from 0, length and period, in that
    order) and ``collapsed`` (the text's words without those after each run's
    first period, joined by one space) of every document."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_found, RUNS)
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equals the first, then the shortest
    period.  Null without runs."""
    order = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"),
                                                 (-r["period"]).alias("period"), r["length"].alias("length")))
    return F.array_max(order)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all
    runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    digest = F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256)
    return (repeated_runs(docs).withColumn("best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"), digest.alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
