"""One entry point per corpus job; each takes the session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    lm_scoring,
    quality_rules,
    secret_scan,
    simhash,
    token_shards,
    web_archive,
    whitening,
)
from fareway.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def index_token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id shards, then look each one up through the index."""
    shards = token_shards.write_token_shards(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return token_shards.read_token_digests(spark, shards)


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents, by pattern and by entropy."""
    return secret_scan.secret_digests(read_table(spark, root, "documents"))


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by fixed rules and by their likeness to documents labelled good."""
    docs = read_table(spark, root, "documents")
    good = read_table(spark, root, "labels").where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
    trusted = quality_rules.trusted_documents(docs, good)
    return quality_rules.apply_rules(docs, quality_rules.learn_ratios(trusted, docs))


def encode_byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into byte-level BPE ids and decode them again, as digests."""
    return byte_bpe.encode_documents(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), keep_ids=False)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents and group those whose fingerprints nearly agree."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents from a model learned on four fifths of them."""
    docs = read_table(spark, root, "documents").withColumn("held_out", language_id.held_out(5))
    model = language_id.train(docs.where(~F.col("held_out")))
    found = language_id.identify(docs, model)
    return found.select("doc_id", language_id.held_out(5).alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store all pages in ZIP-packaged web archives and read every record back."""
    archives = web_archive.write_archives(read_table(spark, root, "pages"))
    return web_archive.read_archives(spark, archives)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in any document, with how much of each is there."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all documents that repeat or resemble a line kept elsewhere."""
    return line_dedup.duplicate_lines(read_table(spark, root, "documents"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by language models learned on nine tenths of them."""
    docs = read_table(spark, root, "documents")
    found = lm_scoring.score(docs, docs.where(~language_id.held_out(10)), _tokenizer("byte_bpe_50k.json"))
    return found.withColumn("held_out", language_id.held_out(10))


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by their whole text, white space aside, and name the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of all embeddings on their leading principal components."""
    return whitening.whiten(read_table(spark, root, "embeddings"))
