"""The corpus pipeline: from raw documents to token ids, in five stages over whole tables.

Each stage reads what the one before it kept. ``run`` writes every stage as Parquet, so a later failure never
repeats an earlier stage's work, and returns the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import bpe, language, mixing, personal_data, simhash
from tarmac.llm.queries import byte_bpe_path, documents
from tarmac.session import fresh_location


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Identifies the language of every text, and drops null texts and texts without a letter."""
    return language.identified_documents(docs, language.fit_language_network(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest doc_id."""
    return simhash.without_near_duplicates(docs, shingle=4, most_bits=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal_data.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources have their target shares."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces the texts by their token ids."""
    return bpe.encode_documents(docs, byte_bpe_path()).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = documents(spark, sf_dir)
    place = fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
