"""The corpus jobs over the stored tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import alignment, bpe, language, lines, mixing, personal_data, quality, repeats, search, simhash, token_counts
from tarmac.session import shared_root


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def byte_bpe_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces_path() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes and decodes every text; returns digests of the ids and of the decoded text."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    done = bpe.decode_documents(bpe.encode_documents(docs, byte_bpe_path()), byte_bpe_path())
    return done.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str, folds: int = 5) -> DataFrame:
    """The predicted language of every document. One fold of documents is held out of the training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == 0
    docs = documents(spark, sf_dir).select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    network = language.fit_language_network(docs.where("not held_out"))
    found = language.predicted_language(F.col("text"), network)
    return docs.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the smallest doc_id among its near duplicates."""
    found = simhash.near_duplicates(documents(spark, sf_dir), shingle=4, most_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in every document: counts of the standard formats, their digest, and all spans found."""
    found = personal_data.find_personal_data(documents(spark, sf_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("standard", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("standard"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document once passages that occur earlier are removed, as sizes and a digest."""
    done = repeats.without_repeats(documents(spark, sf_dir))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return done.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document enter the mix of sources."""
    return mixing.mix_sources(documents(spark, sf_dir))


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 512) -> DataFrame:
    """The tokens of every document, and whether they exceed ``limit``."""
    sized = documents(spark, sf_dir).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = token_counts.count_tokens(sized, byte_bpe_path(), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics of every document, the fixed length and repetition limits, and the learned rules' verdict."""
    shared_root(spark)
    statistics = quality.text_statistics(documents(spark, sf_dir)).checkpoint()
    rules = quality.fit_quality_rules(statistics, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality.passes(rules)).alias("kept"),
    )


def benchmark_hits(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search.search(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), k)


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document once lines that an earlier document has are dropped, as counts and a digest."""
    done = lines.without_shared_lines(documents(spark, sf_dir))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def tokenizer_correspondence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of the byte-level vocabulary and of the sentencepiece model correspond in every document."""
    return alignment.align_tokenizers(documents(spark, sf_dir), byte_bpe_path(), pieces_path())
