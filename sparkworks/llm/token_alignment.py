"""Which tokens of two tokenizers cover the same text.

Both tokenizers encode a space and the text.  Byte offsets where tokens of both
end cut the tokens into groups; mostly a group holds one token of each.  Tokens
whose bytes overlap are linked, and links are counted over the whole corpus, which
gives a translation table between the vocabularies.

The ends of each tokenizer's tokens form an ascending array.  Alignment keeps a
shift between the two arrays and compares slices of doubling length at that
shift, so it jumps over stretches of one-to-one groups.  Where the ends differ,
it walks to the next common end and carries on with the new shift.

Tasks count links in blocks of texts.  A block's distinct pairs, not its links,
are summed over the corpus; each block then gets the sums of its own pairs back
and scores its documents with them, so nothing that grows with the corpus is held
in one place.

Defined results: null and empty texts, and texts that either tokenizer can't give
back byte by byte, have no tokens; rows with a null id and repeated rows are
treated like others; an empty table gives an empty result.  Other columns don't
matter, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.word_hash import range_hashes, text_chunks
from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table

PART = 1 << 20            # bytes of text aligned at once
CACHED_SPANS = 1_000_000
BLOCK_BYTES = 8 << 20     # text whose links are counted together

COUNTS = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT"
ALIGNED = f"block BIGINT, doc_id BIGINT, {COUNTS}, groups_sha256 STRING, groups STRING, links BINARY, pairs BINARY, times BINARY"
PAIRS = "block BIGINT, slot INT, a INT, b INT, times BIGINT"
SCORED = f"doc_id BIGINT, {COUNTS}, n_best BIGINT, count_sum BIGINT, groups_sha256 STRING"


def byte_alphabet() -> dict[str, int]:
    """Characters by which byte-level vocabularies write bytes: printable
    Latin-1 characters stand for themselves, others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Pieces:
    """Bytes and decimal number of every token id."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens])
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        self._first = np.cumsum(self.lengths) - self.lengths
        # Seven digits at most, in the lower bytes of one number.
        self.digits = np.array([int.from_bytes(b"%d" % i, "little") for i in range(len(tokens))], np.uint64)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        skipped = np.cumsum(lengths) - lengths
        return self._data[np.repeat(self._first[ids] - skipped, lengths) + np.arange(int(lengths.sum()))]


class Encoders:
    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")    # Spark has a task for every core
        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True
        alphabet = byte_alphabet()
        tokens = [b""] * self._a.get_vocab_size()
        for token, i in self._a.get_vocab().items():
            tokens[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        self.a = Pieces(tokens)
        self._b = SentencePieceProcessor(model_file=pieces)
        names = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self.b = Pieces([bytes([int(name[3:5], 16)]) if self._b.is_byte(i) else name.replace("▁", " ").encode()
                         for i, name in enumerate(names)])
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces that reach over a space into the next word aren't supported")
        self._space = self._b.piece_to_id("▁")
        self._forget()

    def _forget(self) -> None:
        self._known, self._slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._stores = [(np.zeros(0, np.int32), np.zeros(1, np.int64))] * 2

    def _learn(self, hashes: np.ndarray, spans: list[str]) -> None:
        # The model puts the first space there itself.
        rows = ([e.ids for e in self._a.encode_batch_fast(spans, add_special_tokens=False)],
                [r or [self._space] for r in self._b.encode([s[1:] for s in spans], num_threads=1)])
        slots = np.arange(len(spans)) + len(self._stores[0][1]) - 1
        self._stores = [(np.concatenate([ids, np.fromiter((i for r in new for i in r), np.int32)]),
                         np.concatenate([ends, ends[-1] + np.cumsum([len(r) for r in new])]))
                        for (ids, ends), new in zip(self._stores, rows)]
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known)
        self._known, self._slot = known[order], np.concatenate([self._slot, slots])[order]

    def encode(self, data: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Ids of all texts by both tokenizers, each with the number per text.
        ``data`` holds the texts, a space before each.  Every different span
        from one space to the next is encoded once."""
        ends = np.cumsum(sizes)
        starts = np.union1d(np.flatnonzero(divides(data)), (ends - sizes)[sizes > 0])
        hashes, first, which = np.unique(range_hashes(data, starts), return_index=True, return_inverse=True)
        if len(self._known) > CACHED_SPANS:
            self._forget()
        at = np.searchsorted(self._known, hashes)
        new = np.append(self._known, np.uint64(0))[at] != hashes
        new |= at == len(self._known)
        if new.any():
            stops = np.append(starts[1:], len(data))
            self._learn(hashes[new], [data[starts[i]: stops[i]].tobytes().decode() for i in first[new]])
            at = np.searchsorted(self._known, hashes)
        slots, text, out = self._slot[at][which], np.searchsorted(ends, starts, "right"), []
        for ids, cuts in self._stores:
            lengths = cuts[slots + 1] - cuts[slots]
            skipped = np.cumsum(lengths) - lengths
            out += [ids[np.repeat(cuts[slots] - skipped, lengths) + np.arange(int(lengths.sum()))].astype(np.int64),
                    np.bincount(text, weights=lengths, minlength=len(sizes)).astype(np.int64)]
        return out


def divides(data: np.ndarray) -> np.ndarray:
    """Whether no token of either kind reaches from before a byte to after it:
    at a space, unless the character before it may be white space too, of which
    Unicode has more kinds."""
    lead = np.concatenate([np.zeros(3, np.uint8), data])
    one, two, three = lead[2:-1], lead[1:-2], lead[:-3]
    plain = (one > 32) & (one < 127)
    return (data == 32) & (plain | ((one > 127) & (two != 0xC2) & ((three < 0xE1) | (three > 0xE3) | (two < 128))))


@lru_cache(maxsize=2)
def _encoders(byte_level: str, pieces: str) -> Encoders:
    return Encoders(byte_level, pieces)


def uncommon_ends(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int], list[int], list[int]]:
    """Tokens whose end the other side lacks, each with the other side's token
    at that place: first those of ``a``, then those of ``b``.  Both are ascending
    ends and have the last one in common."""
    left, right = a.astype(np.int32).tobytes(), b.astype(np.int32).tobytes()
    a, b = a.tolist(), b.tolist()
    own_a, at_b, at_a, own_b = [], [], [], []
    number, n, m = int.from_bytes, len(a), len(b)
    i = j = 0
    while i < n:
        step = 16
        while i < n:
            if i + step > n or j + step > m:
                step = min(n - i, m - j)
            # Slices as numbers: the highest bit that differs shows how far they agree.
            differ = number(left[4 * i: 4 * (i + step)], "big") ^ number(right[4 * j: 4 * (j + step)], "big")
            if differ:
                agree = step - (differ.bit_length() + 31) // 32
                i, j = i + agree, j + agree
                break
            i, j, step = i + step, j + step, 2 * step
        if i >= n:
            break
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                own_a.append(i)
                at_b.append(j)
                i += 1
                x = a[i]
            else:
                at_a.append(i)
                own_b.append(j)
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
    return own_a, at_b, at_a, own_b


@dataclass
class Aligned:
    """Some texts: per text the numbers of tokens, groups and links and the
    groups in words; and all links in order."""
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[bytes]
    a: np.ndarray
    b: np.ndarray


def _given_back(pieces: Pieces, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each text's tokens join to its bytes."""
    text = np.repeat(np.arange(len(counts)), counts)
    same = np.bincount(text, weights=pieces.lengths[ids], minlength=len(counts)).astype(np.int64) == sizes
    whole = np.repeat(same, sizes)
    differ = pieces.joined(ids[same[text]]) != data[whole]
    same[np.repeat(np.arange(len(sizes)), sizes)[whole][differ]] = False
    return same


def align(encoders: Encoders, texts: list[str]) -> Aligned:
    spaced = [b" " + t.encode() if t else b"" for t in texts]
    sizes = np.array([len(t) for t in spaced])
    data = np.frombuffer(b"".join(spaced), np.uint8)
    ids_a, n_a, ids_b, n_b = encoders.encode(data, sizes)
    good = (_given_back(encoders.a, ids_a, n_a, data, sizes) & _given_back(encoders.b, ids_b, n_b, data, sizes) & (sizes > 0))
    ids_a, ids_b = ids_a[np.repeat(good, n_a)], ids_b[np.repeat(good, n_b)]
    n_a, n_b = n_a * good, n_b * good
    own_a, at_b, at_a, own_b = (np.array(x, np.int64) for x in uncommon_ends(
        np.cumsum(encoders.a.lengths[ids_a]), np.cumsum(encoders.b.lengths[ids_b])))
    common_a, common_b = np.ones(len(ids_a), bool), np.ones(len(ids_b), bool)
    common_a[own_a], common_b[own_b] = False, False
    last_a, last_b = np.flatnonzero(common_a), np.flatnonzero(common_b)
    group_a, group_b = np.cumsum(common_a) - common_a, np.cumsum(common_b) - common_b
    # Links in order: each one is the next token of one side, or of both.
    i, j = np.concatenate([own_a, at_a, last_a]), np.concatenate([at_b, own_b, last_b])
    place = i + j - group_a[i]
    a, b = np.empty(len(i), np.int64), np.empty(len(i), np.int64)
    a[place], b[place] = ids_a[i], ids_b[j]
    # Groups in words: a number and its separator are eight bytes.
    words = np.zeros(len(ids_a) + len(ids_b), np.uint64)
    high = lambda common, mark: np.where(common, ord(mark), ord(",")).astype(np.uint64) << np.uint64(56)
    words[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = encoders.a.digits[ids_a] | high(common_a, "|")
    words[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = encoders.b.digits[ids_b] | high(common_b, ";")
    ends = np.cumsum(n_a + n_b)
    groups = [words[e - n: e].tobytes().translate(None, b"\0")[:-1] for e, n in zip(ends.tolist(), (n_a + n_b).tolist())]
    n_groups = np.diff(np.append(0, np.cumsum(common_a))[np.cumsum(n_a)], prepend=0)
    return Aligned(n_a, n_b, n_groups, n_a + n_b - n_groups, groups, a, b)


def _block(number: int, parts: list[tuple[pa.Array, Aligned]], width: int, whole: bool) -> pa.RecordBatch:
    """A row for each text, and one with the block's pairs and their number."""
    codes = np.concatenate([p.a * width + p.b for _, p in parts])
    pairs, which, times = np.unique(codes, return_inverse=True, return_counts=True)
    # Frequent pairs get small numbers, which compress well.
    order = np.argsort(-times, kind="stable")
    slots = np.empty(len(pairs), np.int32)
    slots[order] = np.arange(len(pairs))
    links = slots[which].tobytes()
    counts = [np.concatenate([getattr(p, c) for _, p in parts]) for c in ("n_a", "n_b", "n_groups", "n_links")]
    ends = np.append(0, np.cumsum(counts[-1])) * 4
    texts = [g for _, p in parts for g in p.groups]
    n = len(texts)
    some = lambda values, kind: pa.array([*values, None], kind)
    return pa.RecordBatch.from_arrays(
        [pa.array([number] * (n + 1)), pa.concat_arrays([*(ids for ids, _ in parts), pa.nulls(1, pa.int64())]),
         *(some(c.tolist(), pa.int64()) for c in counts), some([sha256(g).hexdigest() if g else "" for g in texts], pa.string()),
         some([g.decode() if whole else None for g in texts], pa.string()),
         some([links[x:y] for x, y in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary()),
         pa.array([None] * n + [pairs[order].tobytes()], pa.binary()), pa.array([None] * n + [times[order].tobytes()], pa.binary())],
        [c.split()[0] for c in ALIGNED.split(", ")])


def _aligned(byte_level: str, pieces: str, whole: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoders = _encoders(byte_level, pieces)
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for texts in text_chunks(batch.column("text"), PART):
                rows = batch.slice(texts.first, len(texts.ends))
                held.append((rows.column("doc_id"), align(encoders, [t or "" for t in rows.column("text").to_pylist()])))
                size += len(texts.data)
                if size >= BLOCK_BYTES:
                    yield _block(number, held, len(encoders.b.lengths), whole)
                    number, held, size = number + 1, [], 0
        if held:
            yield _block(number, held, len(encoders.b.lengths), whole)
    return run


def aligned_documents(docs: DataFrame, byte_level: str, pieces: str, path: str, groups: bool = False) -> DataFrame:
    """Align every text, write the result to the new folder ``path`` and return
    it.  ``byte_level`` is a byte-level BPE file, ``pieces`` a SentencePiece model.
    With ``groups`` the column of that name lists each text's groups as
    ``a1,a2|b1;a3|b2,b3``.  Rows with ``pairs`` describe blocks, not documents."""
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(_aligned(byte_level, pieces, groups), ALIGNED).write.parquet(path))
    return docs.sparkSession.read.schema(ALIGNED).parquet(path)


def _unpacked(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, times in zip(*(c.to_pylist() for c in batch.columns)):
                codes = np.frombuffer(pairs, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), block)), pa.array(np.arange(len(codes), dtype=np.int32)),
                     pa.array((codes // width).astype(np.int32)), pa.array((codes % width).astype(np.int32)),
                     pa.array(np.frombuffer(times, np.int64))], [c.split()[0] for c in PAIRS.split(", ")])
    return run


def block_pairs(aligned: DataFrame, pieces: str) -> DataFrame:
    """(block, slot, a, b, times): the different pairs of every block."""
    from sentencepiece import SentencePieceProcessor
    width = SentencePieceProcessor(model_file=pieces).vocab_size()
    return aligned.where("pairs IS NOT NULL").select("block", "pairs", "times").mapInArrow(_unpacked(width), PAIRS)


def translation_table(pairs: DataFrame) -> DataFrame:
    """(a, b, times, best): how often two ids are linked in the corpus, and
    whether no other ``a`` is linked more often with this ``b``."""
    counts = pairs.groupBy("a", "b").agg(F.sum("times").alias("times"))
    top = counts.groupBy("b").agg(F.max("times").alias("top"))
    return counts.join(top, "b").select("a", "b", "times", (F.col("times") == F.col("top")).alias("best"))


def _scored(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    slot = pairs.column("slot").to_numpy()
    times, best = np.zeros((2, len(slot)), np.int64)
    times[slot], best[slot] = pairs.column("times").to_numpy(), pairs.column("best").to_numpy()
    sums = [[int(values[np.frombuffer(links, np.int32)].sum()) for links in docs.column("links").to_pylist()]
            for values in (best, times)]
    return pa.table([*(docs.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
                     *(pa.array(s, pa.int64()) for s in sums), docs.column("groups_sha256")],
                    [c.split()[0] for c in SCORED.split(", ")])


def scored_documents(aligned: DataFrame, pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Per document its numbers of tokens, groups and links, ``n_best`` (links
    that are the most frequent of their ``b``), ``count_sum`` (corpus-wide counts
    summed over its links) and a digest of its groups."""
    own = pairs.select("block", "slot", "a", "b").join(table, ["a", "b"]).select("block", "slot", "times", "best")
    docs = aligned.where("pairs IS NULL").select("block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links")
    return docs.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(_scored, SCORED)


def run_token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align two public tokenizers on every stored document."""
    byte_level, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = aligned_documents(read_table(spark, base_dir, "documents"), byte_level, pieces, work_dir(spark, "aligned"))
    pairs = block_pairs(aligned, pieces)
    return scored_documents(aligned, pairs, translation_table(pairs))
