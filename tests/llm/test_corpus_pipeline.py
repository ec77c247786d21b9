"""Which documents the pipeline's stages keep, also when labels or ids are missing."""

from __future__ import annotations

import corpus_pipeline
from fareway.llm import decontamination

COLUMNS = "doc_id long, text string, lang string"


def test_unlabelled_documents_pass_language_identification(spark):
    rows = [(1, "some words", None), (2, "123 !?", None), (3, None, None), (None, "no id here", None), (1, "45", None)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert {tuple(row) for row in kept.collect()} == {rows[0], rows[3]}


def test_unlabelled_documents_take_the_predicted_language(spark):
    texts = {"en": "the cat and the dog went home", "fr": "le chat et le chien sont ici"}
    rows = [(i, texts[lang], lang) for i, lang in enumerate(["en", "fr"] * 10)]
    asked = [(50, "the dog and the cat", None), (51, "le chien et le chat", None), (52, "le chien et le chat", "en")]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows + asked, COLUMNS), "")
    assert {row["doc_id"]: row["lang"] for row in kept.where("doc_id >= 50").collect()} == {50: "en", 51: "fr", 52: "en"}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    texts = [" ".join(f"{name}{n}" for n in range(40)) for name in ("red", "blue", "green", "grey")]
    rows = [(7, texts[0], "a"), (3, texts[0], "b"), (None, texts[0], "c"), (5, texts[1], "a"), (5, texts[1], "a")]
    rows += [(None, texts[2], "a"), (None, texts[2], "a"), (None, texts[3], "a"), (5, texts[3] + " more words here", "b")]
    kept = corpus_pipeline.remove_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    found = [tuple(row) for row in kept.collect()]
    assert [row for row in found if row[1] == texts[0]] == [rows[1]]
    assert [row for row in found if row[1] == texts[1]] == [rows[3]]
    assert [row for row in found if row[1] == texts[2]] == [rows[5]]


def test_leaks_go_row_by_row(spark):
    item = " ".join(f"word{n}" for n in range(40)) + "."
    rows = [(None, item, "a"), (None, "clean", "a"), (1, item, "a"), (1, "clean too", "a")]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.drop_leaking(spark.createDataFrame(rows, COLUMNS), bench)
    assert {tuple(row) for row in kept.collect()} == {rows[1], rows[3]}
