"""Similarity join of documents on five-word shingles (Jaccard 0.75).

The join is exact and finds its pairs by counting shared shingles:

1. Documents with the same shingles form one class and count once.
2. Inverted lists are built by shuffling shingles to buckets.  Only shingles of
   two or more classes can link anything.  A class needs three quarters of its
   shingles among them, or it has no partner; most documents end here.
3. What is left is cut into families: classes that share one of their rarest
   shingles.  A linked pair always shares one of these.
4. Inside a family, each class searches the others for the required overlap
   (DivideSkip): short inverted lists are merged and counted, and only classes
   that could still reach the overlap are looked up in the long lists by binary
   search.
5. Links are joined to components.

Small families are searched many at a time, large ones in blocks.  A few members go to every block to tie
the blocks together; afterwards only members outside the family's largest
component still have to meet the other blocks, so a huge group of near copies
costs about as much as its members, not their pairs.  They visit each block in
batches, so that no task's share grows with the family.

Defined results: null and empty texts have no shingles and stay alone; rows
with a null id take part but never name a component; repeated rows are copies
of each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.components import connected_components
from sparkworks.llm.packed_rows import packed, unpacked
from sparkworks.llm.word_hash import Texts, Words, mix, shingles_of, text_chunks, words_of
from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table

PERCENT = 75            # of the union that a linked pair shares
BUCKET_SHINGLES = 2_000_000
BLOCK = 2000            # classes that one task searches against each other
MERGED = 100            # entries of an inverted list that is always merged
TIES = 16               # family members that go to every block

SETS = "doc_id BIGINT, text_id BIGINT, n_shingles BIGINT, class_id BIGINT"
POSTINGS = "part INT, classes BINARY, sizes BINARY, tokens BINARY"
SHARED = f"{POSTINGS}, counts BINARY"
CLASSES = "class_id BIGINT, size BIGINT, tokens BINARY, rare ARRAY<BIGINT>"


def needed(size, percent: int = PERCENT):
    """Smallest overlap that a set of ``size`` needs with any partner."""
    return -(-percent * size // 100)


def shingle_sets(texts: Texts, words: Words | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a chunk ordered by row, their rows, the number per
    row and a 64-bit name for each row's set.  ``words`` are the chunk's, where
    they are known."""
    n = len(texts.ends)
    hashes, rows, _ = shingles_of(words_of(texts) if words is None else words, n)
    coarse = (rows.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))
    order = np.argsort(coarse)
    same = coarse[order[1:]] == coarse[order[:-1]]
    if (same & (hashes[order[1:]] != hashes[order[:-1]])).any():
        # Different shingles may share the leading bits and stand mixed.
        order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[fresh], rows[fresh]
    sizes = np.bincount(rows, minlength=n)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0x5DEECE66D)), out=sums[1:])
    last = np.cumsum(sizes)
    names = mix((sums[last] - sums[last - sizes]) + sizes.astype(np.uint64)).view(np.int64)
    return hashes, rows, sizes, names


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            _, _, sizes, names = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(texts.first, len(sizes)) for c in ("doc_id", "text_id")]
                + [pa.array(sizes), pa.array(names, mask=sizes == 0)], [c.split()[0] for c in SETS.split(", ")])


def _postings(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                hashes, rows, sizes, names = shingle_sets(texts)
                # Copies within a chunk would only repeat the same entries.
                once = np.zeros(len(sizes), bool)
                once[np.unique(names, return_index=True)[1]] = True
                keep = once[rows]
                hashes, rows = hashes[keep], rows[keep]
                bucket = ((hashes & np.uint64(0xFFFFFF)) * np.uint64(buckets)) >> np.uint64(24)
                yield packed(bucket.astype(np.int64), buckets,
                             {"classes": names[rows], "sizes": sizes[rows].astype(np.uint32), "tokens": hashes})
    return run


def _shared(buckets: int):
    """Of a bucket's inverted lists, the entries of lists with two classes or
    more, regrouped by class."""
    def run(table: pa.Table) -> pa.Table:
        classes, sizes = unpacked(table, "classes", np.int64), unpacked(table, "sizes", np.uint32)
        tokens = unpacked(table, "tokens", np.uint64)
        order = np.argsort(tokens, kind="stable")
        same = tokens[order[1:]] == tokens[order[:-1]]
        listed = np.zeros(len(tokens), bool)
        listed[order[1:]] |= same
        listed[order[:-1]] |= same
        classes, sizes, tokens = classes[listed], sizes[listed], tokens[listed]
        order = np.lexsort((classes, tokens))
        classes, sizes, tokens = classes[order], sizes[order], tokens[order]
        fresh = np.ones(len(tokens), bool)
        fresh[1:] = (tokens[1:] != tokens[:-1]) | (classes[1:] != classes[:-1])
        classes, sizes, tokens = classes[fresh], sizes[fresh], tokens[fresh]
        _, which, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        counts = counts[which] if len(tokens) else counts
        keep = counts > 1
        classes = classes[keep]
        return pa.Table.from_batches([packed(
            (classes.view(np.uint64) % np.uint64(buckets)).astype(np.int64), buckets,
            {"classes": classes, "sizes": sizes[keep], "tokens": tokens[keep],
             "counts": np.minimum(counts[keep], 2**32 - 1).astype(np.uint32)})])
    return run


def _partnered(percent: int):
    """Classes whose shared shingles reach the overlap they need, with the
    shingles and those of the rarest that every partner shares one of."""
    def run(table: pa.Table) -> pa.Table:
        classes, sizes = unpacked(table, "classes", np.int64), unpacked(table, "sizes", np.uint32)
        tokens, counts = unpacked(table, "tokens", np.uint64), unpacked(table, "counts", np.uint32)
        order = np.lexsort((tokens, counts, classes))
        cuts = np.flatnonzero(np.append(True, classes[order[1:]] != classes[order[:-1]])) if len(order) else order
        rows = []
        for a, b in zip(cuts, np.append(cuts[1:], len(order))):
            own = order[a:b]
            size = int(sizes[own[0]])
            if b - a >= needed(size, percent):
                # Shingles of this class alone are rarer still and come first.
                rare = b - a - needed(size, percent) + 1
                rows.append((int(classes[own[0]]), size, np.sort(tokens[own]).tobytes(), tokens[own[:rare]].view(np.int64)))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                    [c.split()[0] for c in CLASSES.split(", ")])
    return run


class Search:
    """Inverted lists over some sets, searched for a required overlap."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        tokens = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.argsort(tokens, kind="stable")
        self._owners = owners[order]
        self._tokens, self._first = np.unique(tokens[order], return_index=True)
        self._last = np.append(self._first[1:], len(tokens))

    def partners(self, tokens: np.ndarray, size: int, percent: int = PERCENT) -> np.ndarray:
        """Numbers of the sets linked with a set of ``size`` that has ``tokens``
        (ascending) in common with others."""
        at = np.minimum(np.searchsorted(self._tokens, tokens), len(self._tokens) - 1)
        at = at[self._tokens[at] == tokens]
        first, last = self._first[at], self._last[at]
        order = np.argsort(last - first, kind="stable")
        first, last = first[order], last[order]
        least = needed(size, percent)
        if len(first) < least:
            return np.zeros(0, np.int64)
        # As in DivideSkip: the longest lists are left out of the merge, and
        # more of them the higher the required overlap is.  Short ones are merged
        # in less time than a look-up takes.
        skipped = int(least / (0.01 * np.log2(max(int((last - first)[-1]), 2)) + 1))
        split = max(len(first) - min(skipped, least - 1), int(((last - first) <= MERGED).sum()))
        lengths = last[:split] - first[:split]
        begins = np.repeat(first[:split] - (np.cumsum(lengths) - lengths), lengths)
        merged = self._owners[begins + np.arange(len(begins))]
        counts = np.bincount(merged, minlength=len(self.sizes))
        found = np.flatnonzero(counts >= least - (len(first) - split))
        overlap = counts[found]
        for a, b in zip(first[split:], last[split:]):
            place = np.minimum(np.searchsorted(self._owners[a:b], found), b - a - 1)
            overlap = overlap + (self._owners[a:b][place] == found)
        return found[100 * overlap >= percent * (size + self.sizes[found] - overlap)]


def _links(percent: int):
    """Links within one block: each class with the first one it hangs on to.
    Only classes marked ``seeks`` search, and links within one known component
    add nothing."""
    def run(table: pa.Table) -> pa.Table:
        ids, sizes = table.column("class_id").to_numpy(), table.column("size").to_numpy()
        known, seeks = table.column("component").to_numpy(), table.column("seeks").to_pylist()
        sets = [np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()]
        search = Search(sets, sizes)
        label = np.unique(known, return_inverse=True)[1]
        for i in np.flatnonzero(seeks):
            met = np.unique(label[search.partners(sets[i], int(sizes[i]), percent)])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
        roots = np.unique(label, return_index=True)[1][np.unique(label, return_inverse=True)[1]]
        return pa.table({"a": ids, "b": ids[roots]})
    return run


def _search(blocks: DataFrame, percent: int) -> DataFrame:
    # Small families share a block, as each group costs a task some time of its own.
    family = F.when(F.col("block") < 0, F.lit(0)).otherwise(F.col("family")).alias("family")
    return (blocks.select(family, "block", "batch", "class_id", "size", "tokens", "component", "seeks")
            .groupBy("family", "block", "batch").applyInArrow(_links(percent), "a BIGINT, b BIGINT").where("a != b"))


def _labelled(classes: DataFrame, links: DataFrame, name: str) -> DataFrame:
    labels = connected_components(links).select(F.col("node").alias("class_id"), F.col("component").alias(name))
    return classes.join(labels, "class_id", "left").withColumn(name, F.coalesce(name, "class_id"))


def link_classes(classes: DataFrame, percent: int = PERCENT, block: int = BLOCK, ties: int = TIES) -> DataFrame:
    """(a, b) links that connect all classes connected by overlaps."""
    spark = classes.sparkSession
    listed = classes.select("class_id", F.explode("rare").alias("token"))
    first = listed.groupBy("token").agg(F.min("class_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = listed.join(first, "token").select(F.col("class_id").alias("a"), "b")
    families = _labelled(classes.drop("rare"), near, "family")
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = -(-classes.count() // block) or 1
    path = work_dir(spark, "families")
    # Blocks are dealt by a hash; members with the smallest hashes tie them together.
    spread = F.pmod(F.xxhash64("class_id"), F.lit(1 << 40))
    (families.join(sizes, "family").withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
     .withColumn("block", F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("family"), F.lit(shared)))
                 .otherwise(F.pmod(spread, F.col("blocks"))).cast("int"))
     .withColumn("tie", (F.col("blocks") > 1) & (spread < F.lit(float(ties << 40)) / F.col("members")))
     .write.parquet(path))
    members = spark.read.parquet(path)
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def others(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("own", F.col("block")).withColumn("block", every).where("block != own").drop("own"))

    alone = members.withColumns({"component": F.col("class_id"), "seeks": F.lit(True), "batch": F.lit(0)})
    links = _search(alone.union(others(alone.where("tie"))), percent).checkpoint()
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    # Members outside their family's largest component meet all its blocks.
    joined = _labelled(large, links, "component")
    counts = joined.groupBy("family", "component").count()
    main = (counts.groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                         (F.sum("count") - F.max("count")).alias("seeking")).where("seeking > 0")
            .withColumn("batches", F.ceil(F.col("seeking") / block).cast("int")))
    placed = joined.join(main, "family").withColumn("seeks", F.col("component") != F.col("main")).drop("main", "seeking")
    visitors = others(placed.where("seeks")).withColumn(
        "batch", F.pmod(F.xxhash64("class_id", F.lit(1)), F.col("batches")).cast("int"))
    # A block's own members have searched each other; they wait for every batch.
    hosts = placed.withColumns({"seeks": F.lit(False), "batch": F.explode(F.sequence(F.lit(0), F.col("batches") - 1))})
    return links.union(_search(hosts.unionByName(visitors), percent)).checkpoint()


def _grouped(docs: DataFrame, percent: int, block: int, ties: int) -> DataFrame:
    """doc_id, text_id (a hash of the text), n_shingles, class_id and component
    of every row; texts without words have no component."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    path = work_dir(spark, "shingle-sets")
    texts.mapInArrow(_sets, SETS).write.parquet(path)
    sets = spark.read.parquet(path)
    total = sets.agg(F.sum("n_shingles")).collect()[0][0] or 0
    buckets = max(8, -(-total // BUCKET_SHINGLES))
    partnered = (texts.select("text").mapInArrow(_postings(buckets), POSTINGS)
                 .groupBy("part").applyInArrow(_shared(buckets), SHARED)
                 .groupBy("part").applyInArrow(_partnered(percent), CLASSES))
    found = work_dir(spark, "shingle-classes")
    partnered.write.parquet(found)
    classes = spark.read.schema(CLASSES).parquet(found)
    return _labelled(sets, link_classes(classes, percent, block, ties), "component")


def similar_documents(docs: DataFrame, percent: int = PERCENT, block: int = BLOCK, ties: int = TIES) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id among the documents
    that links lead to, itself included) and class_id (equal for documents with
    equal shingles) of every document."""
    named = _grouped(docs, percent, block, ties)
    # Copies are reduced to one minimum per task before they meet.
    least = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "class_id")


def _row_key(text_id: Column) -> Column:
    """Orders rows by id, those without one last; equal only for rows that
    share id and text."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), text_id.alias("text_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """Exactly one row of each component: the one with the smallest id, and any
    one of those that share id and text.  Rows without words all stay."""
    rows = (_grouped(docs, PERCENT, BLOCK, TIES).where("component IS NOT NULL")
            .select("component", _row_key(F.col("text_id")).alias("_key")))
    # Kept apart from the join, so that Spark can split a large component there.
    first = rows.groupBy("component").agg(F.min("_key").alias("first")).checkpoint()
    path = work_dir(docs.sparkSession, "copies")
    (rows.join(first, "component").groupBy("_key", (F.col("_key") != F.col("first")).alias("gone"))
     .agg(F.count(F.lit(1)).alias("times")).where("gone OR times > 1").write.parquet(path))
    copies = docs.sparkSession.read.parquet(path)
    keyed = docs.withColumn("_key", _row_key(F.xxhash64("text")))
    repeated = keyed.join(copies.where("NOT gone"), "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(copies, "_key", "left_anti").union(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])


def run_ngram_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle counts and similarity components of all stored documents."""
    return similar_documents(read_table(spark, base_dir, "documents"))
