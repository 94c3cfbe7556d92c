"""From raw documents to training tokens: filter, de-duplicate, decontaminate, mix and pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read
again as the documents of the next one.  All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.llm import decontamination, mixing, packing, quality, simhash
from tablescope.llm.common import read_documents, staged


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language or hold a toxic passage."""
    return quality.accepted(docs, quality.trusted_documents(spark, data_dir), quality.toxic_documents(spark, data_dir))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.first_of_groups(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the source weights ask for."""
    return mixing.mixed(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files; returns where each document lies in them."""
    return packing.token_output(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("tokens", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
