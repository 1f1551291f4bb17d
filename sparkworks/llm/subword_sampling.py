"""Sampled subword segmentations of whole documents, without repeats.

A SentencePiece vocabulary allows many segmentations of a text.  Training on
sampled ones makes a model robust to spelling.  For each document this draws
``k`` different segmentations by the Gumbel top-k rule: every segmentation has
a log probability plus Gumbel noise, and the ``k`` highest sums win.

The lattice of all segmentations is searched best first.  The best one of a set
of segmentations is drawn from the lattice; the rest of the set is then split
by the place where a segmentation first differs from it, each part gets its own
highest perturbed value below that of the whole, and the best part is next.
The next value after the ``k``-th gives each result's inclusion score: the
chance that a sample of this size holds it.

Pieces start at word boundaries or inside words, so lattices are built once
per distinct word.  Models that store merge ranks instead of probabilities get
probabilities falling with rank.  Noise is a hash of the row's key, the sample
and the place, so results do not depend on partitioning.

Defined results: a null or empty text has one segmentation, without pieces; a
text with fewer than ``k`` segmentations gives fewer rows; rows with equal ids
and texts get equal samples (a null id counts as 0); an empty table gives an
empty result.
"""

from __future__ import annotations

import os
from collections.abc import Generator, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.word_hash import mix, text_chunks
from sparkworks.sources.tables import read_table

SAMPLES = 2
FLATTEN = 50.0           # added to a piece's rank before its probability is taken
CACHED_BYTES = 1_500_000
BUILT_BYTES = 1 << 16     # of new words whose lattices are built at once
ENCODED = "doc_id BIGINT, sample INT, n_pieces BIGINT, log_prob DOUBLE, inclusion DOUBLE, ids BINARY, text_crc BIGINT"
DECODED = "doc_id BIGINT, sample INT, n_pieces BIGINT, log_prob DOUBLE, inclusion DOUBLE, text STRING, text_crc BIGINT"
CHECKED = "doc_id BIGINT, sample INT, n_pieces BIGINT, log_prob DOUBLE, inclusion DOUBLE, ids BINARY, round_trip BOOLEAN"

_SPACE = 0x20
_JUMP_BITS = 19
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Pieces as bytes, their probabilities, and all their beginnings by hash."""

    def __init__(self, path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.pieces = [b""] * n
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        weights = 1 / (np.arange(n) + FLATTEN)
        self.chances = weights / weights.sum()
        beginnings: dict[int, int] = {}
        for i in range(n):
            if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                continue
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            self.pieces[i] = piece
            if b" " in piece.lstrip(b" "):
                continue  # would cross from one word into the next
            value = 0
            for at, byte in enumerate(piece):
                value = (value * int(_FACTOR) + int(_BYTE[byte])) % 2**64
                if at + 1 < len(piece):
                    beginnings.setdefault(value, -1)
            beginnings[value] = i
        for byte, i in enumerate(self.byte_ids):
            self.pieces[i] = bytes([byte])
        self.hashes = np.array(sorted(beginnings), np.uint64)
        self.ids = np.array([beginnings[int(h)] for h in self.hashes])
        # Where each run of hashes with equal first bits begins, and the longest run.
        tops = (self.hashes >> np.uint64(64 - _JUMP_BITS)).astype(np.int64)
        self.jump = np.minimum(np.searchsorted(tops, np.arange(1 << _JUMP_BITS)), len(tops) - 1)
        self.crowd = int(np.bincount(tops).max())
        self.sizes = np.array([len(p) for p in self.pieces])
        self.bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.logs = np.log(self.chances)
        self.byte_log = float(self.logs.min())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes begin a piece, and the piece's id or -1."""
        at = self.jump[hashes >> np.uint64(64 - _JUMP_BITS)]
        for _ in range(self.crowd):
            at = np.minimum(at + (self.hashes[at] < hashes), len(self.hashes) - 1)
        return self.hashes[at] == hashes, self.ids[at]

    def decode(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        first = (np.cumsum(self.sizes) - self.sizes)[ids]
        at = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return self.bytes[at].tobytes()[1:].decode("utf-8", "replace")


class Lattice:
    """Segmentation lattices of the distinct words met so far.  A node is a byte
    of a word.  Vocabularies of up to 32,768 pieces fit the stored ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # Made once and filled in place: arrays that are replaced as they grow leave
        # holes in a worker's memory.  Pages that are never filled take none.
        kinds = {"first": np.int64, "end": np.int32, "piece": np.int32, "chance": np.float64, "sum": np.float32}
        self._room = {name: np.empty(4 * CACHED_BYTES, kind) for name, kind in kinds.items()}
        self._forget()

    def _forget(self) -> None:
        self.known, self.start = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.end, self.piece = self._room["end"][:0], self._room["piece"][:0]
        self.chance, self.sum = self._room["chance"][:0], self._room["sum"][:0]  # given the node; summed over its edges
        self.first = self._room["first"][:1]             # of each node's edges
        self.first[0] = 0

    def _append(self, **added: np.ndarray) -> None:
        for name, values in added.items():
            old = getattr(self, name)
            size = len(old) + len(values)
            if size > len(self._room[name]):
                self._room[name] = np.empty(2 * size, old.dtype)
                self._room[name][:len(old)] = old
            self._room[name][len(old): size] = values
            setattr(self, name, self._room[name][:size])

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """First node of each word."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.first) > CACHED_BYTES:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            # In parts, as building takes many times the memory of the words.
            sizes = np.cumsum(ends[first[new]] - starts[first[new]])
            parts = np.split(new, np.flatnonzero(np.diff(sizes // BUILT_BYTES)) + 1)
            for part in parts:
                self._add(data, starts[first[part]], ends[first[part]], distinct[part])
        return self.start[np.searchsorted(self.known, distinct)][which]

    def _add(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        sizes = ends - starts
        last = np.cumsum(sizes)
        text = data[np.repeat(starts - (last - sizes), sizes) + np.arange(last[-1])]
        left = (np.repeat(last, sizes) - np.arange(len(text))).astype(np.int32)
        found = []
        opens = np.flatnonzero((text & 0xC0) != 0x80)
        width = np.diff(np.append(opens, len(text)))
        at, value, covered = opens, np.zeros(len(opens), np.uint64), np.zeros(len(text), bool)
        length = 0
        while len(at):
            value = value * _FACTOR + _BYTE[text[at + length]]
            length += 1
            begins, piece = self.vocabulary.find(value)
            full = begins & (piece >= 0)
            found.append((at[full], at[full] + length, piece[full]))
            covered[at[full][width[np.searchsorted(opens, at[full])] == length]] = True
            on = begins & (left[at] > length)
            at, value = at[on], value[on]
        # A character that is no piece is spelled in bytes.
        spelled = ~covered[opens]
        found.append((opens[spelled], opens[spelled] + width[spelled], -width[spelled]))
        # Longest pieces first: they are mostly the likeliest.
        start, end, piece = (np.concatenate(x) for x in zip(*found[::-1]))
        log = np.where(piece >= 0, self.vocabulary.logs[piece], self.vocabulary.byte_log * (end - start))
        # Weight of all segmentations from a node on, from the words' ends back;
        # as a logarithm, since that of a long word is too small for a float.
        weight = np.full(len(text) + 1, -np.inf)
        closes = left[start] == end - start
        order = np.argsort(left[start], kind="stable")
        cuts = np.searchsorted(left[start[order]], np.arange(1, left.max() + 2))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = order[a:b]
            np.logaddexp.at(weight, start[own], log[own] + np.where(closes[own], 0.0, weight[end[own]]))
        chance = np.exp(log + np.where(closes, 0.0, weight[end]) - weight[start])
        order = np.argsort(start, kind="stable")
        start, end, piece, chance, closes = (x[order] for x in (start, end, piece, chance, closes))
        first = np.searchsorted(start, np.arange(len(text) + 1))
        total = np.cumsum(chance)
        total -= np.append(0, total)[first[start]]
        nodes, edges = len(self.first) - 1, len(self.end)
        self._append(end=np.where(closes, -1, end + nodes), piece=piece, chance=np.minimum(chance, 1.0), sum=total,
                     first=first[1:] + edges)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known, self.start = known[order], np.concatenate([self.start, nodes + last - sizes])[order]

    def draw(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from each node to its word's end: all edges in order,
        and the number of edges per node."""
        steps, who = [], np.arange(len(nodes))
        counts = np.zeros(len(nodes), np.int64)
        while len(who):
            chance = (mix(seeds[who] + np.uint64((len(steps) + 1) * int(_FACTOR) % 2**64)) >> np.uint64(11)) * 2.0**-53
            edge, last = self.first[nodes], self.first[nodes + 1] - 1
            further = np.flatnonzero((chance >= self.sum[edge]) & (edge < last))
            while len(further):
                edge[further] += 1
                further = further[(chance[further] >= self.sum[edge[further]]) & (edge[further] < last[further])]
            steps.append((who, edge))
            counts[who] += 1
            on = self.end[edge] >= 0
            who, nodes = who[on], self.end[edge][on]
        begin = np.cumsum(counts) - counts
        path = np.empty(counts.sum(), np.int64)
        for step, (own, edge) in enumerate(steps):
            path[begin[own] + step] = edge
        return path, counts


def _gumbel_below(limit: float, log_mass: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Highest perturbed value of sets with these masses, given that it is
    below ``limit``."""
    uniform = ((mix(seeds) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
    with np.errstate(over="ignore", divide="ignore"):
        return -np.logaddexp(-limit, np.log(-np.log(uniform)) - log_mass)


Found = list[tuple[np.ndarray, float, float]]
Draw = Generator[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], Found]


def top_segmentations(lattice: Lattice, words: np.ndarray, path: np.ndarray, counts: np.ndarray, key: int,
                      k: int) -> Draw:
    """(edges, log probability, inclusion) of ``k`` different segmentations of
    the text with these word nodes.  ``path`` is the first one, drawn freely,
    with ``counts`` edges per word.

    Yields the nodes from which it needs random paths, with their seeds, and is
    sent the paths, so that many texts can be served by one draw."""
    def seeds(n: int, salt: int) -> np.ndarray:
        return np.arange(n, dtype=np.uint64) * _FACTOR + np.uint64((key + salt * 0xA24BAED4963EE407) % 2**64)

    out: Found = []
    limit = float(_gumbel_below(np.inf, np.zeros(1), seeds(1, 1))[0])
    # Parts still to search: highest value, path it branches from, place, edges ruled out there.
    parts: list[tuple[float, np.ndarray, np.ndarray, int, list[int]]] = []
    fixed, barred = 0, []
    while True:
        chance = lattice.chance[path]
        logs = np.log(chance)
        before = np.cumsum(logs) - logs
        out.append((path, float(before[-1] + logs[-1]) if len(path) else 0.0, limit))
        # What is left of this part: other edges at the place itself, or at any later one.
        others = 1 - chance[fixed:]
        if len(others) and barred:
            others[0] -= lattice.chance[barred].sum()
        edges = path[fixed:]
        with np.errstate(divide="ignore"):
            masses = before[fixed:] + np.log(np.where(others > 1e-12, others, 0))
        highest = _gumbel_below(limit, masses, seeds(len(edges), 2 * len(out)))
        wanted = k + 2 - len(out)
        for i in np.argpartition(-highest, wanted)[:wanted] if len(highest) > wanted else range(len(highest)):
            if masses[i] > -np.inf:
                parts.append((float(highest[i]), path, counts, fixed + int(i), [*(barred if i == 0 else []), int(edges[i])]))
        parts.sort(key=lambda p: -p[0])
        if len(out) == k or not parts:
            break
        limit, source, source_counts, fixed, barred = parts.pop(0)
        path, counts = yield from _branch(lattice, words, source, source_counts, fixed, barred, seeds(len(words) + 1, 2 * len(out) + 1))
    least = parts[0][0] if parts else -np.inf
    return [(edges, log, float(-np.expm1(-np.exp(min(log - least, 50.0))))) for edges, log, _ in out]


def _branch(lattice: Lattice, words: np.ndarray, path: np.ndarray, counts: np.ndarray, place: int, barred: list[int],
            seeds: np.ndarray) -> Generator:
    """A random path that follows ``path`` up to ``place`` and takes none of the
    barred edges there."""
    ends = np.cumsum(counts)
    word = int(np.searchsorted(ends, place, "right"))
    node = int(np.searchsorted(lattice.first, barred[0], "right")) - 1
    edges = np.array([e for e in range(lattice.first[node], lattice.first[node + 1]) if e not in barred])
    total = np.cumsum(lattice.chance[edges])
    uniform = float(mix(seeds[-1:])[0] >> np.uint64(11)) * 2.0**-53
    edge = edges[min(int(np.searchsorted(total, uniform * total[-1], "right")), len(edges) - 1)]
    end = lattice.end[edge]
    nodes = np.append([end] if end >= 0 else [], words[word + 1:]).astype(np.int64)
    rest, rest_counts = yield nodes, seeds[:len(nodes)]
    own = place - (ends[word] - counts[word]) + 1 + (int(rest_counts[0]) if end >= 0 else 0)
    return (np.concatenate([path[:place], [edge], rest]),
            np.concatenate([counts[:word], [own], rest_counts[1:] if end >= 0 else rest_counts]))


def run_together(lattice: Lattice, searches: list[Draw]) -> list[Found]:
    """Results of all searches; each round draws for all of them at once."""
    results: list[Found] = [[] for _ in searches]
    sent: dict[int, tuple | None] = dict.fromkeys(range(len(searches)))
    while sent:
        asked = {}
        for i, answer in sent.items():
            try:
                asked[i] = searches[i].send(answer)
            except StopIteration as end:
                results[i] = end.value
        if not asked:
            break
        nodes, seeds = (np.concatenate(x) for x in zip(*asked.values()))
        path, counts = lattice.draw(nodes, seeds)
        last = np.cumsum([len(n) for n, _ in asked.values()])
        edges = np.append(0, np.cumsum(counts))
        sent = {i: (path[edges[b - len(n)]: edges[b]], counts[b - len(n): b]) for (i, (n, _)), b in zip(asked.items(), last)}
    return results


def split_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The texts with a space before each non-empty one, and the words in them
    (bytes, starts, ends, hashes, text): spaces and what follows them."""
    starts = np.append(0, ends[:-1])
    some = ends > starts
    text = np.insert(data, starts[some], _SPACE)
    begins = starts[some] + np.arange(some.sum())
    space = text == _SPACE
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[begins] = True
    first = np.flatnonzero(opens)
    sizes = np.diff(np.append(first, len(text)))
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(int(sizes.max(initial=1)), _FACTOR)))
    place = np.arange(len(text)) - np.repeat(first, sizes)
    hashes = mix(np.add.reduceat(_BYTE[text] * powers[place], first) + sizes.astype(np.uint64)) if len(first) else np.zeros(0, np.uint64)
    owner = np.flatnonzero(some)[np.searchsorted(begins, first, "right") - 1] if len(first) else first
    return text, first, first + sizes, hashes, owner


@lru_cache(maxsize=2)
def _lattice(path: str) -> Lattice:
    return Lattice(Vocabulary(path))


def _piece_ids(lattice: Lattice, data: np.ndarray, path: np.ndarray) -> np.ndarray:
    """Ids of a path's pieces; spelled characters become one id per byte."""
    ids = lattice.piece[path].astype(np.int64)
    spelled = ids < 0
    if not spelled.any():
        return ids
    sizes = np.where(spelled, -ids, lattice.vocabulary.sizes[ids])
    at = (np.cumsum(sizes) - sizes)[spelled]
    counts = np.where(spelled, sizes, 1)
    out, slots = np.repeat(ids, counts), (np.cumsum(counts) - counts)[spelled]
    for k in range(4):
        more = sizes[spelled] > k
        out[slots[more] + k] = lattice.vocabulary.byte_ids[data[at[more] + k]]
    return out


def _encode(model: str, k: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for batch in batches:
            keys = batch.column("doc_id").fill_null(0).to_numpy()
            for texts in text_chunks(batch.column("text"), 1 << 18):
                n = len(texts.ends)
                data, starts, ends, hashes, owner = split_words(texts.data, texts.ends)
                nodes = lattice.words(data, starts, ends, hashes) if len(starts) else starts
                base = mix(keys[texts.first: texts.first + n].astype(np.uint64) + np.uint64(seed))
                cuts = np.searchsorted(owner, np.arange(n + 1))
                inner = np.arange(len(owner)) - cuts[owner]
                path, counts = lattice.draw(nodes, base[owner] + inner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
                edges = np.append(0, np.cumsum(counts))[cuts]
                found = run_together(lattice, [top_segmentations(
                    lattice, nodes[cuts[i]: cuts[i + 1]], path[edges[i]: edges[i + 1]], counts[cuts[i]: cuts[i + 1]],
                    int(base[i]), k) for i in range(n)])
                rows: list[tuple] = []
                for i in range(n):
                    text = data[starts[cuts[i]]: ends[cuts[i + 1] - 1]] if cuts[i] < cuts[i + 1] else data[:0]
                    for sample, (chosen, log, inclusion) in enumerate(found[i], 1):
                        ids = _piece_ids(lattice, text, chosen)
                        rows.append((texts.first + i, sample, len(ids), log, inclusion, ids.astype("<u4").tobytes()))
                row, *columns = zip(*rows)
                taken = pa.array(row)
                kinds = [pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(taken), *[pa.array(c, t) for c, t in zip(columns, kinds)],
                     batch.column("text_crc").take(taken)], [c.split()[0] for c in ENCODED.split(", ")])
    return run


def _decode(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _lattice(model).vocabulary
        for batch in batches:
            texts = [vocabulary.decode(np.frombuffer(i, "<u4").astype(np.int64)) for i in batch.column("ids").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("ids"), "text", pa.array(texts, pa.string()))
    return run


def _keyed_texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.crc32(text).alias("text_crc"))


def sample_segmentations(docs: DataFrame, model: str, k: int = SAMPLES, seed: int = 0) -> DataFrame:
    """``k`` rows per document: its id, sample (1 to k, best perturbed value
    first), n_pieces, log_prob, inclusion, ids (little-endian unsigned 32-bit
    integers) and text_crc, the crc32 of the text."""
    return _keyed_texts(docs).mapInArrow(_encode(model, k, seed), ENCODED)


def decode_segmentations(samples: DataFrame, model: str) -> DataFrame:
    """The same rows with the text that the ids spell instead of the ids."""
    return samples.mapInArrow(_decode(model), DECODED)


def sampled_documents(docs: DataFrame, model: str) -> DataFrame:
    """Samples of every document with their piece ids, each decoded again;
    ``round_trip`` says whether that gave the document's text."""
    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in _encode(model, SAMPLES, 0)(batches):
            decoded, = _decode(model)(iter([encoded]))
            same = [crc32(t.encode()) == c for t, c in zip(decoded.column("text").to_pylist(), encoded.column("text_crc").to_pylist())]
            yield pa.RecordBatch.from_arrays([*encoded.columns[:-1], pa.array(same)], [c.split()[0] for c in CHECKED.split(", ")])

    # One Python process per task does both; two steps would hold two.
    return _keyed_texts(docs).mapInArrow(round_trip, CHECKED)


def run_subword_sampling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled segmentations of all stored documents."""
    return sampled_documents(read_table(spark, base_dir, "documents"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
