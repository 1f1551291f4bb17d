"""Prepare a document table for training: filter, deduplicate, decontaminate
and encode.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; the result is
written and read again before the next stage.  All stages but the last return
the columns of the documents they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkworks.llm import decontamination, ngram_join, passage_dedup, quality_rules, subword_sampling
from sparkworks.session import work_dir
from sparkworks.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.filter_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return ngram_join.one_per_group(docs)


def passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages that repeat in the corpus."""
    return passage_dedup.without_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, read_table(spark, base_dir, "benchmark"))


def segment(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sampled subword segmentations of what is left."""
    return subword_sampling.sampled_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", passages),
    ("decontamination", decontaminate),
    ("segmentation", segment),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
