"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is stored
as Parquet and read again as the next stage's documents.  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.llm.exact_dedup import new_index, without_copies
from weekcast.llm.language import in_known_language
from weekcast.llm.minhash import without_near_duplicates
from weekcast.llm.mixing import mixed_documents
from weekcast.llm.packing import pack_documents
from weekcast.llm.rows import documents, stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any of the labelled languages."""
    return in_known_language(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return without_copies(docs, new_index(spark))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target sizes."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix and place it in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = documents(spark, data_dir)
    for i, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES):
            docs = stored(docs, "stage-" + name.replace(" ", "-"))
    return docs
