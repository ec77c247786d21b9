"""From raw documents to token ids: five stages, each over all that the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from fareway.llm.storage import stored
from fareway.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that have no language because they hold no letters. All others stay,
    also when no document is labelled and so no language is known. Documents without a
    ``lang`` take the predicted one."""
    model = spark.sparkContext.broadcast(language_id.train(docs))
    found = docs.select(F.struct(*docs.columns).alias("row"), language_id.predicted(F.col("text"), model).alias("found"))
    lang = F.coalesce("row.lang", F.nullif("found.lang_pred", F.lit(language_id.UNDETERMINED))).alias("lang")
    return found.where("found.has_letters").select(*(lang if name == "lang" else F.col(f"row.`{name}`") for name in docs.columns))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that repeat or resemble a line of an earlier document."""
    return line_dedup.drop_duplicate_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id, or any one
    if several rows have this id or none has an id."""
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "corpus-pipeline")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")  # unique, rows without an id last
    groups = simhash.near_duplicates(rows.select(place.alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id.row") == F.col("component_id.row")).select("doc_id.row")
    return rows.join(first, "row", "left_semi").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaking(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn texts into byte-level BPE ids."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next begins."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus-pipeline")
    return docs
