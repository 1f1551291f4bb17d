"""Training conversations out of reply trees.

A reply tree has a root message and any number of answers to each message.
Every root-to-leaf path is one possible conversation.  Paths are enumerated by
repeated self-joins that double their reach, so a tree of depth ``d`` takes
``log2(d)`` rounds; each round is written before the next one starts.  Branches
of a tree are ranked by score, and each chosen path becomes one text:

    <|im_start|>role\\ntext<|im_end|>\\n ...

Control strings inside texts are escaped: every ``<|`` gets a backslash
between its characters (``<\\|``), and one that already has backslashes gets
one more.  Roles are URL-encoded.  Both can be undone exactly.

Defined results: null texts and roles are empty; a null tree id is a tree of
its own; messages whose parent is missing count as roots; messages on a cycle
belong to no path; repeated rows of a thread are repeated messages; an empty
table gives no conversations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
DIGESTS = ("conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, "
           "loss_sha256 STRING, formatted_chars BIGINT")


def escape(text):
    """Column of texts without control strings; undone by :func:`unescape`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def thread_tree(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as reply trees without branches: each
    row answers the one before it.  Equal turns are put in order of role and
    text."""
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    tree = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree")
    numbered = (turns.select(tree, "conv_id", "turn", "role", "text")
                .withColumn("node", F.row_number().over(order).cast("long")))
    return numbered.select("tree", "conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                           "role", "text", F.lit(0.0).alias("score"))


def leaf_paths(nodes: DataFrame) -> DataFrame:
    """(tree, leaf, node, up): each leaf's path, ``up`` steps above the leaf.

    ``nodes`` has (tree, node, parent).  After round k the paths reach 2^k
    steps up, and the hop table leads 2^k steps up from every message."""
    checkpoint_root(nodes.sparkSession)
    links = nodes.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    hops = links.where("parent IS NOT NULL").join(known, ["tree", "parent"], "left_semi").select(
        "tree", "node", F.col("parent").alias("above")).checkpoint()
    parents = hops.select("tree", F.col("above").alias("node"))
    paths = (nodes.join(parents, ["tree", "node"], "left_anti")
             .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")).checkpoint())
    largest = nodes.groupBy("tree").count().agg(F.max("count")).collect()[0][0] or 0
    reach = 1
    # A path longer than its tree runs in a circle.
    while reach <= largest and not hops.isEmpty():
        further = paths.join(hops, ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("up") + reach).alias("up"))
        paths = paths.union(further).checkpoint()
        next_hops = hops.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        hops = hops.join(next_hops, ["tree", "above"]).select(
            "tree", "node", F.col("top").alias("above")).checkpoint()
        reach *= 2
    if hops.isEmpty():
        return paths
    circling = hops.select("tree", F.col("node").alias("leaf")).distinct()
    return paths.join(circling, ["tree", "leaf"], "left_anti")


def format_trees(nodes: DataFrame, branches: int | None = None, learn_role: str = "assistant") -> DataFrame:
    """One row per chosen path: conv_id, branch (1 is the best), score,
    n_turns, text, and ``loss``: the ranges (first, last + 1, in characters of
    ``text``) that a model learns, which are the texts of ``learn_role``.

    ``nodes`` has (tree, conv_id, node, parent, role, text, score).  A path's
    score is the mean score of its messages (null: 0), ties go to the smaller
    leaf.  ``branches`` keeps that many best paths of each tree; None keeps all.
    """
    messages = nodes.select(
        "tree", "node", "conv_id", F.coalesce("score", F.lit(0.0)).alias("score"),
        F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"), (F.coalesce("role", F.lit("")) == learn_role).alias("learn"))
    path = ["tree", "leaf"]
    before = Window.partitionBy(*path).orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    tail = F.lit(f"{END}\n")
    placed = (leaf_paths(nodes).join(messages, ["tree", "node"])
              .withColumn("piece", F.concat("head", "body", tail))
              .withColumn("first", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head")))
    turns = F.sort_array(F.collect_list(F.struct(
        (-F.col("up")).alias("at"), "piece", "learn", "first", (F.col("first") + F.length("body")).alias("last"))))
    joined = placed.groupBy(*path).agg(F.first("conv_id").alias("conv_id"), F.avg("score").alias("score"),
                                       turns.alias("turns"))
    ranked = joined if branches is None else _best(joined, branches)
    branch = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    return ranked.select(
        "conv_id", branch.alias("branch"), "score", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.col("turns.piece"), "").alias("text"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["first"], t["last"])).alias("loss"))


def _best(paths: DataFrame, branches: int) -> DataFrame:
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    return paths.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= branches).drop("_rank")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    from urllib.parse import unquote_plus
    return [(unquote_plus(role), unescape(body)) for role, body in _TURN.findall(text)]


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, text, loss in zip(batch["conv_id"], batch["text"], batch["loss"]):
            turns = read_turns(text)
            learnt = "".join(unescape(text[first:last]) for first, last in (tuple(x.values()) for x in loss))
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                         hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in DIGESTS.split(", ")]).astype({"conv_id": "Int64"})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a trainer would read back from formatted conversations: number and
    digest of the turns, length and digest of the learnt text."""
    return formatted.select("conv_id", "text", "loss").mapInPandas(_digest, DIGESTS)
