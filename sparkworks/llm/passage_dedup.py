"""Removal of repeated passages: every byte inside a string of ``length``
bytes that also starts anywhere else in the corpus.

Whole-corpus suffix arrays do not fit a cluster's tasks, so strings are first
sent where their equals are:

1. A string's key is the smallest hash among its 100-byte substrings, so equal
   strings have equal keys, wherever they stand.  Neighbouring strings mostly
   share one; such a run is one record.
2. Keys are counted by shuffling records.  Runs whose key occurs nowhere else
   cannot repeat and end here, which is most of the corpus.
3. The text under the other runs is cut out.  Equal pieces are counted once.
4. Pieces are dealt to shards by key.  A suffix array and the lengths that
   neighbours in it have in common give the strings that repeat in a shard; a
   shard above a size limit is split, and its parts look each other's strings
   up by binary search.  A key with more text than a shard holds, such as that
   of a common footer, has its strings counted by 128-bit hashes instead, which
   spread over all tasks.
5. Found ranges go back to the documents, which lose them.

Equal texts are handled as one and count as often as they occur, so a document
that is a copy of another loses every byte it has in strings of ``length``.

Defined results: null texts are empty; texts shorter than ``length`` stay
whole; repeated rows are copies of each other; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.packed_rows import packed, unpacked
from sparkworks.llm.suffix_array import common_prefixes, suffix_array
from sparkworks.llm.word_hash import mix, text_chunks
from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table

LENGTH = 200
GRAM = 100                # substrings whose smallest hash is a string's key
SEGMENT = 1 << 20
BUCKET_BYTES = 100 << 20  # text per bucket while keys are counted
SHARD_BYTES = 4 << 20     # text of one suffix array

RUNS = "part INT, text_a BINARY, text_b BINARY, first BINARY, count BINARY, key BINARY"
PIECES = "text_a BIGINT, text_b BIGINT, first BIGINT, count INT, key BIGINT, piece BINARY, name BINARY"
FOUND = "name BINARY, ranges ARRAY<INT>"
STRINGS = "name BINARY, at INT, string_a BIGINT, string_b BIGINT"

_PLACE = np.uint64(2 * SEGMENT - 1)
_BYTE, _OTHER = np.random.default_rng(77).integers(1, 2**63, (2, 256), dtype=np.uint64)


def _gram_hashes(data: np.ndarray, length: int, values: np.ndarray = _BYTE) -> np.ndarray:
    """Hash of the ``length`` bytes from each position, by doubling."""
    n = len(data) - length + 1
    hashes, width, factor = values[data], 1, 0x9E3779B97F4A7C15
    total, covered, shift = np.zeros(n, np.uint64), 0, 1
    while True:
        if length & width:
            total += hashes[covered: covered + n] * np.uint64(shift)
            covered += width
            shift = shift * factor % 2**64
        if covered == length:
            return mix(total)
        hashes = hashes[:-width] + hashes[width:] * np.uint64(factor)
        width, factor = 2 * width, factor * factor % 2**64


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def key_runs(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one key: first start, number and key.  Runs
    do not cross the texts that end at ``ends``."""
    gram = length // 2
    found = []
    for at in range(0, max(0, len(data) - length + 1), SEGMENT):
        part = data[at: at + SEGMENT + length - 1]
        hashes = _gram_hashes(part, gram)
        # The low bits hold the place, so that the first of equal hashes wins and
        # equal strings that overlap belong to different runs.
        place = np.arange(len(hashes), dtype=np.uint64)
        least = _window_least((hashes & ~_PLACE) | place, length - gram + 1)
        starts = np.arange(len(least))
        at_least = (least & _PLACE).astype(np.int64)
        text = np.searchsorted(ends, at + starts, "right")
        whole = ends[text] >= at + starts + length
        opens = np.ones(len(starts), bool)
        opens[1:] = (at_least[1:] != at_least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(opens)
        count = np.diff(np.append(first, len(starts)))
        keep = whole[first]
        found.append((at + first[keep], count[keep], hashes[at_least[first[keep]]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _runs(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("text_a").to_numpy(), batch.column("text_b").to_numpy()
            for texts in text_chunks(batch.column("text"), 16 << 20):
                first, count, key = key_runs(texts.data, texts.ends, length)
                row = np.searchsorted(texts.ends, first, "right")
                yield packed((key % np.uint64(buckets)).astype(np.int64), buckets, {
                    "text_a": a[texts.first + row], "text_b": b[texts.first + row],
                    "first": first - texts.starts[row], "count": count.astype(np.uint8), "key": key})
    return run


def _repeated_keys(buckets: int):
    """Runs whose key other runs have too, regrouped by text."""
    def run(table: pa.Table) -> pa.Table:
        a, b = unpacked(table, "text_a", np.int64), unpacked(table, "text_b", np.int64)
        first, count = unpacked(table, "first", np.int64), unpacked(table, "count", np.uint8)
        key = unpacked(table, "key", np.uint64)
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        listed = np.zeros(len(key), bool)
        listed[order[1:]] |= same
        listed[order[:-1]] |= same
        some = np.flatnonzero(listed)
        # Equal texts sent equal records; one of them is enough.
        order = some[np.lexsort((first[some], b[some], a[some], key[some]))]
        differ = np.ones(len(order), bool)
        differ[1:] = (first[order[1:]] != first[order[:-1]]) | (a[order[1:]] != a[order[:-1]]) | (
            b[order[1:]] != b[order[:-1]]) | (key[order[1:]] != key[order[:-1]])
        order = order[differ]
        _, which, times = np.unique(key[order], return_inverse=True, return_counts=True)
        order = order[times[which] > 1] if len(order) else order
        part = (a[order].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        return pa.Table.from_batches([packed(part, buckets, {
            "text_a": a[order], "text_b": b[order], "first": first[order], "count": count[order], "key": key[order]})])
    return run


def _by_text(table: pa.Table) -> pa.Table:
    """One row per text with its runs."""
    a, b = unpacked(table, "text_a", np.int64), unpacked(table, "text_b", np.int64)
    first, count = unpacked(table, "first", np.int64), unpacked(table, "count", np.uint8)
    key = unpacked(table, "key", np.uint64)
    order = np.lexsort((first, b, a))
    a, b, first, count, key = a[order], b[order], first[order], count[order], key[order]
    cuts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else a
    ends = np.append(cuts[1:], len(a))
    pieces = lambda x: pa.array([x[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary())
    return pa.table({"text_a": a[cuts], "text_b": b[cuts], "first": pieces(first), "count": pieces(count), "key": pieces(key)})


def _cut(length: int):
    """The text under each run, with a digest that names it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b
        for batch in batches:
            out: list[list] = [[] for _ in range(7)]
            for row in batch.to_pylist():
                data = row["text"].encode()
                runs = zip(np.frombuffer(row["first"], np.int64).tolist(), row["count"],
                           np.frombuffer(row["key"], np.uint64).view(np.int64).tolist())
                for first, count, key in runs:
                    piece = data[first: first + count + length - 1]
                    for column, value in zip(out, (row["text_a"], row["text_b"], first, count, key, piece,
                                                   blake2b(piece, digest_size=16).digest())):
                        column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)],
                                             [c.split()[0] for c in PIECES.split(", ")])
    return run


class Shard:
    """Suffix array over some pieces; only starts of whole strings count."""

    def __init__(self, pieces: list[bytes], length: int):
        self.length = length
        self.text = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces])
        self.ends = np.cumsum(sizes)
        self.piece = np.repeat(np.arange(len(pieces)), sizes)
        order, place = suffix_array(self.text)
        shared = common_prefixes(self.text, order, place)
        whole = self.ends[self.piece[order]] - order >= length
        # Strings of one group are neighbours with ``length`` bytes in common.
        self._group = np.cumsum(shared < length)[whole]
        self.starts = order[whole]

    def repeated(self) -> np.ndarray:
        """Starts of strings that occur at least twice in this shard."""
        if not len(self.starts):
            return self.starts
        _, which, times = np.unique(self._group, return_inverse=True, return_counts=True)
        return self.starts[times[which] > 1]

    def _strings(self, starts: np.ndarray) -> np.ndarray:
        return self.text[starts[:, None] + np.arange(self.length)]

    def also_in(self, other: Shard, step: int = 20_000) -> np.ndarray:
        """Starts of strings that the other shard has too, by binary search."""
        hits = [np.zeros(0, np.int64)]
        for at in range(0, len(self.starts) if len(other.starts) else 0, step):
            own = self.starts[at: at + step]
            wanted = self._strings(own)
            low, high = np.zeros(len(own), np.int64), np.full(len(own), len(other.starts))
            while (low < high).any():
                middle = (low + high) // 2
                there = other._strings(other.starts[np.minimum(middle, len(other.starts) - 1)])
                differ = there != wanted
                column = differ.argmax(axis=1)
                row = np.arange(len(own))
                less = (there[row, column] < wanted[row, column]) & (low < high)
                high = np.where(less | (low >= high), high, middle)
                low = np.where(less, middle + 1, low)
            found = other._strings(other.starts[np.minimum(low, len(other.starts) - 1)])
            hits.append(own[(found == wanted).all(axis=1) & (low < len(other.starts))])
        return np.concatenate(hits)


def _repeated_ranges(length: int, shard_bytes: int):
    """Per piece, the ranges of starts whose strings stand elsewhere too."""
    def run(table: pa.Table) -> pa.Table:
        key, names = table.column("key").to_numpy(), table.column("name").to_pylist()
        times = table.column("times").to_numpy()
        _, which, kinds = np.unique(key, return_inverse=True, return_counts=True)
        out = {i: [0, len(table.column("piece")[int(i)].as_py()) - length + 1] for i in np.flatnonzero(times > 1)}
        # Among pieces of one kind per key there is nothing else to compare.
        mixed = np.flatnonzero(kinds[which] > 1)
        mixed = mixed[np.argsort(key[mixed], kind="stable")]
        pieces = table.column("piece").take(pa.array(mixed)).to_pylist()
        part = np.cumsum([len(p) for p in pieces]) // shard_bytes if pieces else np.zeros(0, int)
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if pieces else part
        shards = [Shard(pieces[a:b], length) for a, b in zip(cuts, np.append(cuts[1:], len(pieces)))]
        spans = [set(key[mixed[a:b]].tolist()) for a, b in zip(cuts, np.append(cuts[1:], len(pieces)))]
        for n, shard in enumerate(shards):
            hits = [shard.repeated()] + [shard.also_in(other) for m, other in enumerate(shards)
                                         if m != n and spans[m] & spans[n]]
            starts = np.unique(np.concatenate(hits))
            owner = shard.piece[starts] if len(starts) else starts
            begin = np.append(0, shard.ends)[owner]
            breaks = np.flatnonzero(np.append(True, (np.diff(starts) > 1) | (owner[1:] != owner[:-1]))) if len(starts) else starts
            for a, b in zip(breaks, np.append(breaks[1:], len(starts))):
                i = int(mixed[cuts[n] + owner[a]])
                if times[i] == 1:
                    out.setdefault(i, []).extend([int(starts[a] - begin[a]), int(starts[b - 1] - begin[a] + 1)])
        return pa.table({"name": pa.array([names[i] for i in out], pa.binary()),
                         "ranges": pa.array(list(out.values()), pa.list_(pa.int32()))})
    return run


def _strings(length: int):
    """Two hashes of every string in a piece and where it starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("piece").cast(pa.large_binary()), 1 << 20):
                hashes = [_gram_hashes(texts.data, length, values).view(np.int64) for values in (_BYTE, _OTHER)]
                at = np.arange(len(hashes[0]))
                row = np.searchsorted(texts.ends, at, "right")
                whole = texts.ends[row] - at >= length
                at, row = at[whole], row[whole]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("name").take(pa.array(texts.first + row)), pa.array(at - texts.starts[row], pa.int32()),
                     *(pa.array(h[whole]) for h in hashes)], [c.split()[0] for c in STRINGS.split(", ")])
    return run


def _spread_ranges(pieces: DataFrame, length: int) -> DataFrame:
    """What ``_repeated_ranges`` finds, without bringing a key's pieces together."""
    path = work_dir(pieces.sparkSession, "strings")
    pieces.select("name", "piece").mapInArrow(_strings(length), STRINGS).write.parquet(path)
    strings = pieces.sparkSession.read.parquet(path)
    repeated = strings.groupBy("string_a", "string_b").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    starts = (strings.join(repeated, ["string_a", "string_b"], "left_semi")
              .groupBy("name").agg(F.sort_array(F.collect_list("at")).alias("at")))
    at = F.col("at")
    opens = F.filter(at, lambda x, i: F.coalesce(F.get(at, i - 1) != x - 1, F.lit(True)))
    closes = F.filter(at, lambda x, i: F.coalesce(F.get(at, i + 1) != x + 1, F.lit(True)))
    runs = starts.select("name", F.flatten(F.zip_with(opens, closes, lambda a, b: F.array(a, b + 1))).alias("ranges"))
    whole = F.array(F.lit(0), F.octet_length("piece") - length + 1)
    return runs.union(pieces.where("times > 1").select("name", whole.alias("ranges")))


def _text_names():
    """Two hashes and the length name a text."""
    return [F.xxhash64("text").alias("text_a"),
            (F.hash("text").cast("long") * (1 << 31) + F.octet_length("text")).alias("text_b")]


def repeated_ranges(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(text_a, text_b, starts, ends, whole): for each text with repeated
    strings the byte ranges they cover, or ``whole`` for one that occurs more
    than once and is at least ``length`` bytes long."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") >= length).select(
        *_text_names(), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    buckets = max(8, -(-total // BUCKET_BYTES) * 4)
    by_text = (texts.mapInArrow(_runs(length, buckets), RUNS)
               .groupBy("part").applyInArrow(_repeated_keys(buckets), RUNS)
               .groupBy("part").applyInArrow(_by_text, "text_a BIGINT, text_b BIGINT, first BINARY, count BINARY, key BINARY"))
    once = texts.groupBy("text_a", "text_b").agg(F.first("text").alias("text"))
    path = work_dir(spark, "passages")
    once.join(by_text, ["text_a", "text_b"]).mapInArrow(_cut(length), PIECES).write.parquet(path)
    pieces = spark.read.parquet(path)
    distinct = pieces.groupBy("name").agg(F.first("key").alias("key"), F.first("piece").alias("piece"),
                                          F.count(F.lit(1)).alias("times"))
    volume = pieces.agg(F.sum(F.octet_length("piece"))).collect()[0][0] or 0
    shards = max(8, -(-volume // shard_bytes))
    large = (distinct.groupBy("key").agg(F.sum(F.octet_length("piece")).alias("bytes"))
             .where(F.col("bytes") > shard_bytes).select("key").checkpoint())
    found = (distinct.join(large, "key", "left_anti").withColumn("shard", F.pmod("key", F.lit(shards)))
             .groupBy("shard").applyInArrow(_repeated_ranges(length, shard_bytes), FOUND))
    if not large.isEmpty():
        found = found.union(_spread_ranges(distinct.join(large, "key", "left_semi"), length))
    span = F.col("ranges")
    at = F.sequence(F.lit(0), F.size(span) - 2, F.lit(2))
    hits = pieces.drop("piece", "key").join(found, "name").select("text_a", "text_b", F.explode(F.transform(at, lambda i: F.struct(
        (F.col("first") + F.get(span, i)).alias("a"), (F.col("first") + F.get(span, i + 1) + length - 1).alias("b")))).alias("r"))
    ranges = hits.groupBy("text_a", "text_b").agg(F.collect_list("r").alias("ranges"))
    copies = texts.groupBy("text_a", "text_b").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    return (ranges.join(copies, ["text_a", "text_b"], "full")
            .select("text_a", "text_b", F.col("times").isNotNull().alias("whole"),
                    F.when(F.col("times").isNull(), F.col("ranges.a")).alias("starts"),
                    F.when(F.col("times").isNull(), F.col("ranges.b")).alias("ends")))


def merged_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of ranges as maximal runs in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    opens = np.append(True, starts[1:] > ends[:-1])
    return list(zip(starts[opens].tolist(), ends[np.append(np.flatnonzero(opens)[1:] - 1, len(ends) - 1)].tolist()))


def _remove(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans, sizes = [], [], [], []
            columns = (batch.column(c).to_pylist() for c in ("text", "whole", "starts", "ends"))
            for text, whole, starts, ends in zip(*columns):
                data = (text or "").encode()
                runs = [(0, len(data))] if whole else merged_ranges(np.array(starts), np.array(ends)) if starts else []
                at, parts = 0, []
                for a, b in runs:
                    parts.append(data[at:a])
                    at = b
                parts.append(data[at:])
                kept.append(b"".join(parts))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append([{"first": a, "last": b} for a, b in runs])
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kind),
                 pa.array(kept, pa.binary())], names)
    return run


def remove_passages(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``row`` (a struct of the input row without its text), n_bytes,
    n_removed, ``removed`` (maximal byte ranges) and ``kept`` (the bytes left)
    of every document."""
    ranges = repeated_ranges(docs, length, shard_bytes)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    rows = docs.select(row, F.coalesce("text", F.lit("")).alias("text")).select("row", "text", *_text_names())
    joined = rows.join(ranges, ["text_a", "text_b"], "left").select("row", "text", "whole", "starts", "ends")
    schema = (f"row {joined.schema['row'].dataType.simpleString()}, n_bytes BIGINT, n_removed BIGINT, "
              "removed ARRAY<STRUCT<first: BIGINT, last: BIGINT>>, kept BINARY")
    return joined.mapInArrow(_remove(["row", "n_bytes", "n_removed", "removed", "kept"]), schema)


def without_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut out of their texts and
    ``n_chars``, where there is such a column, counted anew.  A character that
    is cut in two goes as a whole, documents left without a word go too, and
    null texts come back empty."""
    whole = F.col("kept").cast("string")
    cut = F.translate(F.make_valid_utf8(whole), "\uFFFD", "")
    found = remove_passages(docs, length).select(
        "row", "n_removed", F.when(F.col("n_removed") > 0, cut).otherwise(whole).alias("left"))
    new = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return (found.where((F.col("n_removed") == 0) | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
            .select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]))


def run_passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each stored document loses to repeated passages."""
    found = remove_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
