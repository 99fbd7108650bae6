"""Prepares a document corpus for training a language model, stage by stage.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result to shared storage and reads it back, so a stage can be
looked at, and a lost executor repeats no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakecurate.llm import byte_bpe, decontaminate, repeated_text, simhash, toxicity
from lakecurate.llm.tables import saved
from lakecurate.session import Tables

PASSAGE_BYTES = 250  # about fifty words


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    return toxicity.without_toxic(docs, Tables(spark, tables_dir).read("labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.keep_one_of_each_group(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of some fifty words or more that stand more than once are cut out of their documents."""
    return repeated_text.without_repeated_text(docs, PASSAGE_BYTES)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages go."""
    return decontaminate.without_contaminated(docs, Tables(spark, tables_dir).read("benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of what is left, encoded and decoded again."""
    return byte_bpe.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = Tables(spark, tables_dir).read("documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
