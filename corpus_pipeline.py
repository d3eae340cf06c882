"""From raw documents to token ids for training.

Every stage takes (spark, docs, base) and returns a DataFrame; ``run`` writes each
result to the shared checkpoint folder, where the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import language_id, near_duplicates, pieces, private_data, source_mix
from shoplens.llm.corpus import documents
from shoplens.session import stored


def known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents in no language that the labels teach."""
    return language_id.in_known_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def without_private_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts."""
    return private_data.without_private_data(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights."""
    return source_mix.mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the token ids of every text."""
    return pieces.encoded(docs, pieces.read_model())


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", without_near_duplicates),
    ("PII", without_private_data),
    ("mixing sources", mixed_sources),
    ("SentencePiece", tokenized),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, base)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base))
    return docs
