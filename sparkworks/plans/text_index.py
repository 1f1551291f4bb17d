"""Word counts and inverted indexes over a folder of text files.

Input: one row per file, ``(path, content)``.

Two tokenisers, one per job:

* word counts split on runs of space, tab, LF, CR and form feed after
  dropping one leading U+FEFF (:func:`~sparkworks.functions.text.whitespace_tokens`);
* the inverted index splits the content as is on each single space, keeping
  leading and inner empty tokens and dropping trailing ones, so LF, CR and
  tabs stay inside tokens (:func:`~sparkworks.functions.text.split_drop_trailing`).
  A file is known by its base name; files sharing one are one document.

All counting is ``explode`` followed by a hash aggregate with map-side
partial results, so the skewed head of the vocabulary is summed inside each
task before the shuffle.  The storable form of the index is
:func:`term_frequency` (one row per word and document).  The nested form
(:func:`inverted_index`) gathers one posting per document into a word's
row; that row is the output's own shape and grows with the number of
documents holding the word, so the postings are built last, from already
reduced (word, doc, tf) rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.functions.paths import name_of
from sparkworks.functions.text import (first_line, is_blank, one_line, split_drop_trailing,
                                       strip_bom, whitespace_tokens)
from sparkworks.operators import top_k
from sparkworks.sources.tables import read_table
from sparkworks.sources.text import write_text_lines

# Ends an index line in text output: words of the index can hold line breaks.
RECORD_END = "\x1e\n"

# Searches of the stored keyword query.
SEARCHES = ("café résumé", "東京 数据", "tor ka shi", "an")


def base_name(path) -> F.Column:
    """Text after the last '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def word_tokens(docs: DataFrame, content: str = "content") -> DataFrame:
    """One row per whitespace token: (path, word).

    The content is cut into lines first; LF is a separator, so no token
    crosses a cut, and no single array has to hold a whole long file's
    tokens.
    """
    lines = docs.select("path", F.explode(F.split(strip_bom(content), "\n", -1)).alias("_line"))
    return lines.select("path", F.explode(whitespace_tokens("_line")).alias("word"))


def index_tokens(docs: DataFrame, content: str = "content") -> DataFrame:
    """One row per single-space token, keyed by base name: (doc, word)."""
    return docs.select(base_name("path").alias("doc"),
                       F.explode(split_drop_trailing(F.col(content), " ")).alias("word"))


def word_count(docs: DataFrame) -> DataFrame:
    """Occurrences of each whitespace token across all files."""
    return word_tokens(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def term_frequency(docs: DataFrame) -> DataFrame:
    """Occurrences of each single-space token per document: (word, doc, tf)."""
    return index_tokens(docs).groupBy("word", "doc").agg(F.count(F.lit(1)).alias("tf"))


def postings_from_tf(tf: DataFrame) -> DataFrame:
    """Gather (doc, tf) postings per word, sorted by doc."""
    return tf.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("doc", "tf"))).alias("postings"))


def inverted_index(docs: DataFrame) -> DataFrame:
    """For each token, the documents holding it and its count in each."""
    return postings_from_tf(term_frequency(docs))


def render_postings(index: DataFrame) -> DataFrame:
    """Index rows as text: ``word:(doc,tf),(doc,tf)``."""
    pairs = F.transform("postings", lambda p: F.concat(
        F.lit("("), p["doc"], F.lit(","), p["tf"].cast("string"), F.lit(")")))
    return index.select(F.concat(F.col("word"), F.lit(":"), F.array_join(pairs, ",")).alias("line"))


def inverted_index_text(docs: DataFrame) -> DataFrame:
    return render_postings(inverted_index(docs))


def index_search(docs: DataFrame, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best documents for each search: (query, rank, doc, matched,
    score).

    A document scores tf * ln(documents / documents with the word), summed over
    the search's words that it holds; scores equal to six decimals go by name.
    Only tokens that some search names are counted.
    """
    wanted = [(search, word) for search in searches for word in sorted(set(search.split(" ")) - {""})]
    terms = docs.sparkSession.createDataFrame(wanted, "query string, word string")
    named = index_tokens(docs).where(F.col("word").isin(*{word for _, word in wanted}))
    tf = named.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    documents = docs.select(F.count_distinct(base_name("path"))).scalar()
    weighted = tf.join(df, "word").withColumn("weight", F.col("tf") * F.ln(documents / F.col("df")))
    scored = (weighted.join(terms, "word").groupBy("query", "doc")
              .agg(F.count(F.lit(1)).cast("int").alias("matched"), F.sum("weight").alias("score")))
    best_first = Window.partitionBy("query").orderBy(F.round("score", 6).desc(), F.col("doc"))
    return (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query", "rank", "doc", "matched", "score"))


def document_frequency(docs: DataFrame) -> DataFrame:
    """Files containing each whitespace token, and its total occurrences."""
    per_file = word_tokens(docs).groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("n"))


def top_words(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent whitespace tokens, ranked; ties by word."""
    ranked = top_k(word_count(docs), [F.col("n").desc(), F.col("word").asc()], k,
                   rank_col="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "n")


def top_words_approx(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens with their counts.

    Partial aggregation already collapses a Zipf-shaped vocabulary inside
    each task, so exact counts cost one shuffle of per-task distinct words;
    the counts returned are exact, which meets any error allowance.
    """
    return top_k(word_count(docs), [F.col("n").desc(), F.col("word").asc()], k)


def distinct_words_approx(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct tokens (one HyperLogLog++ sketch per
    task, merged; no shuffle of the words themselves)."""
    return word_tokens(docs).agg(F.approx_count_distinct("word", rsd).alias("words"))


def file_headers(docs: DataFrame) -> DataFrame:
    """First line of each file (up to the first LF or CR), null when blank."""
    head = first_line("content")
    return docs.select("path", F.when(~is_blank(head), head).alias("header"))


def file_lines(docs: DataFrame) -> DataFrame:
    """Lines of each file split on LF, without the empty piece after a
    final LF (a CR before LF stays): (path, pos, line)."""
    content = F.col("content")
    pieces = F.split(content, "\n", -1)
    keep = F.when(content.endswith("\n") | (content == F.lit("")),
                  F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return docs.select("path", F.posexplode(keep).alias("pos", "line")).select(
        "path", F.col("pos").cast("bigint").alias("pos"), "line")


def merge_files(docs: DataFrame, target: str, parts: int = 8) -> DataFrame:
    """Compact many small files into ``parts`` text files ordered by path then
    line position across the parts, and return the written lines with their
    file and position: (path, pos, line).

    An existing ``target`` is replaced as a whole once the new parts are
    complete; its old version is kept beside it under a hidden name.
    """
    from sparkworks.session import work_dir
    from sparkworks.sources.filesystem import FolderSwap, read_part_lines
    spark = docs.sparkSession
    swap = FolderSwap(target, uuid.uuid4().hex[:12])
    swap.recover()
    path = work_dir(spark, "merged-lines")
    # The id counts a partition's rows in its lower 33 bits.
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    (file_lines(docs).repartitionByRange(parts, "path", "pos").sortWithinPartitions("path", "pos")
     .select("path", "pos", "line", F.spark_partition_id().alias("part"), number.alias("number")).write.parquet(path))
    ordered = spark.read.parquet(path)
    (ordered.select("part", "number", "line").repartitionById(parts, F.col("part")).sortWithinPartitions("number")
     .select("line").write.mode("errorifexists").text(swap.next))
    swap.finish()
    from sparkworks.plans.transfer import list_tree
    written = (list_tree(spark, [target]).where(name_of("path").startswith("part-")).select("path").repartition(parts)
               .mapInPandas(read_part_lines, "part INT, number BIGINT, line STRING"))
    # Spark takes the lines to be as small as the list of parts and would broadcast them.
    return written.hint("merge").join(ordered.drop("line"), ["part", "number"]).select("path", "pos", "line")


def word_count_lines(docs: DataFrame) -> DataFrame:
    """Word counts rendered as ``word<TAB>n`` text lines."""
    return word_count(docs).select(
        F.concat_ws("\t", F.col("word"), F.col("n").cast("string")).alias("line"))


def _every_file(spark: SparkSession, folder: str) -> DataFrame:
    from sparkworks.plans.transfer import scan_all_files
    return scan_all_files(spark, folder)


def run_word_count_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Count words of every file below ``input_dir`` (hidden and empty files
    included); write ``word<TAB>n`` lines to ``output_dir``, which must not
    exist.  Files are read in pieces, so their length does not matter."""
    from sparkworks.plans.transfer import scan_file_pieces
    # A byte-order mark counts as one only at the start of a file; the space
    # keeps it in its word elsewhere.
    content = F.when(F.col("pos") == 0, F.col("content")).otherwise(F.concat(F.lit(" "), "content"))
    pieces = scan_file_pieces(spark, input_dir).withColumn("content", content)
    write_text_lines(word_count_lines(pieces), output_dir)


def read_settings(spark: SparkSession, settings_path: str) -> dict:
    """Job settings from a small JSON file: ``input``, ``output`` and
    ``delimiter`` (read through Spark so any file system works)."""
    row = spark.read.option("multiLine", "true").json(settings_path).first()
    settings = row.asDict() if row is not None else {}
    missing = [k for k in ("input", "output") if not settings.get(k)]
    if missing:
        raise ValueError(f"settings lack {missing}")
    settings.setdefault("delimiter", " ")
    return settings


def run_inverted_index_job(spark: SparkSession, settings_path: str) -> None:
    """The inverted-index job driven by a settings file: reads every file
    of ``input`` whole, keyed by base name, splits on ``delimiter`` and
    writes one ``word:(doc,tf),...`` line per word to ``output``, which
    must not exist.  Line breaks inside words are written as ``\\n`` and
    ``\\r``, backslashes as ``\\\\``."""
    settings = read_settings(spark, settings_path)
    docs = _every_file(spark, settings["input"])
    tokens = docs.select(base_name("path").alias("doc"),
                         F.explode(split_drop_trailing(F.col("content"),
                                                       settings["delimiter"])).alias("word"))
    tf = tokens.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("tf"))
    lines = render_postings(postings_from_tf(tf)).select(one_line("line").alias("line"))
    write_text_lines(lines, settings["output"])


# ---------------------------------------------------------------------------
# Runners over a folder of stored tables: (spark, base_dir) -> DataFrame.

def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "doc_files")


def run_index_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return index_search(_docs(spark, base_dir), SEARCHES)


def run_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(_docs(spark, base_dir))


def run_inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return inverted_index(_docs(spark, base_dir))


def run_inverted_index_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return inverted_index_text(_docs(spark, base_dir))


def run_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return term_frequency(_docs(spark, base_dir))


def run_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return document_frequency(_docs(spark, base_dir))


def run_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words(_docs(spark, base_dir))


def run_top_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words_approx(_docs(spark, base_dir))


def run_distinct_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_words_approx(_docs(spark, base_dir))


def run_file_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_headers(_docs(spark, base_dir))


def run_merge_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact every stored file into eight ordered parts in a new folder
    below the checkpoint root; returns the merged lines."""
    from sparkworks.session import work_dir
    return merge_files(_docs(spark, base_dir), work_dir(spark, "merged"), parts=8)


# ---------------------------------------------------------------------------
# Single text operators over the stored files.

def run_explode_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per whitespace token with its file."""
    return word_tokens(_docs(spark, base_dir))


def run_collect_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return inverted_index(_docs(spark, base_dir))


def run_tokenize_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    return _docs(spark, base_dir).select("path", whitespace_tokens(strip_bom("content")).alias("tokens"))


def run_split_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    return _docs(spark, base_dir).select("path", split_drop_trailing("content", " ").alias("tokens"))


def run_format_array(spark: SparkSession, base_dir: str) -> DataFrame:
    return inverted_index_text(_docs(spark, base_dir))


def run_utf8_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content to UTF-8 bytes and back, with a flag that nothing changed."""
    from sparkworks.functions.text import utf8_bytes, utf8_text
    docs = _docs(spark, base_dir).select("path", "content", utf8_bytes("content").alias("data"))
    back = utf8_text("data")
    return docs.select("path", F.length("data").alias("bytes"), (back == F.col("content")).alias("same"))


def run_sink_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the index lines to a new folder below the checkpoint root and
    read the written text back line by line."""
    from sparkworks.session import work_dir
    out = work_dir(spark, "index-text")
    write_text_lines(inverted_index_text(_docs(spark, base_dir)), out, separator=RECORD_END)
    return spark.read.text(out, lineSep=RECORD_END).select(F.col("value").alias("line"))
