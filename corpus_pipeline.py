"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the folder
of the input tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flatload.llm import language, mixing, packing, repeats, simhash
from flatload.llm.tables import read_table, written


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, by what the labelled documents teach."""
    return language.keep_identified(docs, read_table(spark, base_dir, "documents", "doc_id", "text", "lang"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has."""
    return repeats.cut_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for, in training order."""
    return mixing.mix_documents(docs, mixing.alternating_schedules(docs), 1.5)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
