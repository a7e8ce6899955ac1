"""Turn raw documents into packed training sequences.

Each stage takes (spark, documents, data_dir) and returns a table that is written
and read again before the next one.  All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareloom.llm.language import recognised_documents
from wareloom.llm.mixture import mix_documents
from wareloom.llm.packing import pack_documents
from wareloom.llm.simhash import one_per_group
from wareloom.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as texts without letters."""
    return recognised_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources meet their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into full training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
