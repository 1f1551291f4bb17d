"""Rule-based quality filter, run as a short-circuit cascade.

Every document gets the base counts (words, symbols, repeated lines, words in
repeated five-word windows).  Documents that pass the base limits then go
through further rules one after another, and the first rule that rejects a
document ends its evaluation.  The order matters for cost only: each rule is
timed on a bounded sample, its rejection share is measured there, and the
rules run by rejections per second, best first.

All of it is Catalyst expressions in one narrow pass over the text: no
shuffle, no Python workers, and a document's cost is near linear in length.

Defined results: a null text counts as a text without words; texts with fewer
than ten words fail the base limits; repeated rows are judged one by one; an
empty table gives an empty result with the same columns.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
UNSPACED = r"[\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SAMPLE_ROWS = 2000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A named rejection test over ``text``, ``words`` and the base counts."""
    name: str
    rejects: Callable[[], Column]


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times inside ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _covered(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice."""
    def positions(pairs: Column) -> Column:
        def repeated(k: Column) -> Column:
            here = F.get(pairs, k)["h"]
            return (F.coalesce(here == F.get(pairs, k - 1)["h"], F.lit(False))
                    | F.coalesce(here == F.get(pairs, k + 1)["h"], F.lit(False)))
        order = F.sequence(F.lit(0), F.size(pairs) - 1)
        return F.sort_array(F.transform(F.filter(order, repeated), lambda k: F.get(pairs, k)["i"]))

    def total(starts: Column) -> Column:
        # Each window adds the words up to the next repeated window's start.
        steps = F.transform(starts, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _bind(_bind(pairs, positions), total)


def repeated_window_words(words: Column) -> Column:
    """Number of words inside five-word windows found twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    # Words are hashed once; a window's hash combines five of those.
    hashes = _bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_bind(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
        .otherwise(_covered(h))))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``_text``, ``_words`` and the base counts beside ``_row``, a
    struct of the input row (so no input column can clash)."""
    split = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
             .withColumn("_text", F.coalesce(F.col("_row")[text], F.lit(""))))
    # The generator keeps the word array from being split again for each use.
    worded = split.select("_row", "_text", F.explode(F.array(
        F.array_remove(F.split("_text", SPACE), ""))).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD))
    length = F.length("_text")
    return worded.select(
        "_row", "_text", "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(_without(F.col("_text"), SPACE_CHARS)).cast("long").alias("word_chars"),
        (length - F.length(_without(F.col("_text"), SYMBOLS))).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("_words")).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or too much of the text repeats itself."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _words_over(share: float, test: Callable[[Column], Column]) -> Column:
    """More than ``share`` of the words pass ``test``."""
    return F.size(F.filter("_words", test)) > share * F.col("n_words")


RULES: tuple[Rule, ...] = (
    # Markup and separators: more than one symbol in ten words.
    Rule("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    # Shouting: words wholly in capitals are rare in ordinary prose.
    Rule("capitals", lambda: _words_over(0.3, lambda w: (w == F.upper(w)) & (w != F.lower(w)))),
    # Number tables and separators: most words hold no letter of any script.
    # Only words without a cased letter need the slower search for others.
    Rule("not_letters", lambda: _words_over(0.5, lambda w: (F.upper(w) == F.lower(w)) & ~w.rlike(r"\p{L}"))),
    # Repeated lines make up more than 60 percent of all lines.
    Rule("repeated_lines", lambda: 100 * F.col("n_dup_lines") > 60 * F.size(F.split("_text", "\n"))),
    # Stuttering: more than three in ten words repeat the word before them.
    Rule("stutter", lambda: 10 * F.size(F.filter(
        F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", 2, F.size("_words")).alias("b")),
        lambda p: p["a"] == p["b"])) > 3 * F.col("n_words")),
    # Mean word length no prose has: joined words or scattered letters.  Letters
    # of scripts written without spaces do not make a word long.
    Rule("word_length", lambda: (((F.col("word_chars") > 15 * F.col("n_words"))
                                  & (F.length(F.regexp_replace("_text", UNSPACED, "")) > 15 * F.col("n_words")))
                                 | (F.col("word_chars") < 2 * F.col("n_words")))),
)


@dataclass(frozen=True)
class RuleEstimate:
    name: str
    seconds: float
    rejected: float

    @property
    def rank(self) -> float:
        return self.rejected / max(self.seconds, 1e-6)


def sampled(docs: DataFrame, text: str, rows: int) -> DataFrame:
    """The texts of about ``rows`` random documents.

    Every task picks its share, and the few picked texts are spread evenly, so that
    neither a task nor the number of later tasks grows with the documents.
    """
    share = min(1.0, rows / max(docs.count(), 1))
    return (docs.select(F.col(f"`{text}`")).sample(share, seed=1)
            .repartition(docs.sparkSession.sparkContext.defaultParallelism))


def estimate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                   sample_rows: int = SAMPLE_ROWS) -> list[RuleEstimate]:
    """Time each rule and measure its rejection share on a random sample of about
    ``sample_rows`` documents, of which those that pass the base limits count."""
    sample = with_counts(sampled(docs, text, sample_rows), text).where(~base_failed()).cache()
    try:
        rows = max(sample.count(), 1)
        estimates = []
        for rule in rules:
            check = sample.agg(F.count_if(rule.rejects()))
            check.collect()  # compiles the generated code, so that the timed run measures the rule
            began = time.perf_counter()
            hits = check.collect()[0][0]
            estimates.append(RuleEstimate(rule.name, time.perf_counter() - began, hits / rows))
        return estimates
    finally:
        sample.unpersist()


def order_rules(estimates: Sequence[RuleEstimate], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """Most rejections per second first; ties keep the declared order."""
    rank = {e.name: e.rank for e in estimates}
    return sorted(rules, key=lambda r: -rank[r.name])


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``_row``, the base counts, ``base_failed``, ``kept`` and
    ``rejected_by`` (the first rule that rejected the document, 'base' for
    the base limits, null if kept)."""
    verdict = F.when(F.col("base_failed"), F.lit("base"))
    for rule in rules:
        verdict = verdict.when(rule.rejects(), F.lit(rule.name))
    return (with_counts(docs, text).withColumn("base_failed", base_failed())
            .select("_row", *COUNTS, "base_failed", verdict.alias("rejected_by"))
            .withColumn("kept", F.col("rejected_by").isNull()))


def filter_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents the cascade keeps, with their own columns."""
    judged = judge(docs, order_rules(estimate_rules(docs, text=text)), text)
    return judged.where("kept").select("_row.*")


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every stored document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    judged = judge(docs, order_rules(estimate_rules(docs)))
    return judged.select("_row.doc_id", *COUNTS, "base_failed", "kept", "rejected_by")
