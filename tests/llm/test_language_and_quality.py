"""Language identification by held-out accuracy, and quality rules against plain counting."""

from __future__ import annotations

import random
import re

import numpy as np

from fareway.llm import language_id, quality_rules

# Made-up syllables of three invented languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["ción", "los", "que", "ado"]}


def made_up_text(rng, lang, words=30, syllables=4):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, syllables))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "katomi", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 5 != 0"))
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows if i % 5 == 0)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert found[900]["lang_pred"] == "und" and found[901]["lang_pred"] == "aa"


def test_texts_without_letters_and_an_empty_model(spark):
    model = language_id.LanguageModel(["aa"], {(0, "ka"): [3]})
    assert [model.predict(t)[0] for t in (None, "", "123 ²½ !?", "日本", "ka")] == ["und", "und", "und", "aa", "aa"]
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.train(empty).predict("ka") == ("und", 0.0)
    assert language_id.identify(empty, model).count() == 0


def plain_repeats(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_measures_equal_plain_counting(spark):
    texts = [None, "", "a b c", "one two three four five six seven eight nine ten", "a b c d e f " * 5, "x y\nx y\n\n\nx y\n z #$%|<&>*", "é ö　ü\x1c k " * 4, "a b c d e a b c d e a", "w " * 50_000]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    for row in quality_rules.apply_rules(docs, np.zeros(64)).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeats = plain_repeats(words) if len(words) < 1000 else len(words)
        measured = [row[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        assert measured == [len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats]
        assert row["base_failed"] == (len(words) < 10 or 100 * repeats > 20 * len(words)) == (not row["kept"])


def test_texts_unlike_the_trusted_ones_are_dropped(spark):
    rng = random.Random(2)
    good = [(i, made_up_text(rng, "aa", 600, 2)) for i in range(40)]
    junk = [(100 + i, " ".join(f"zz{rng.randrange(40)} %%" for _ in range(40))) for i in range(20)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    ratios = quality_rules.log_ratios(quality_rules.corpus_counts(docs.where("doc_id < 20")), quality_rules.corpus_counts(docs))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(docs, ratios).collect()}
    assert kept == {i: i < 100 for i in kept}
    assert quality_rules.apply_rules(docs.limit(0), ratios).count() == 0


def test_rare_junk_is_told_apart_in_a_large_corpus(spark):
    rng = random.Random(3)
    good = [(i, " ".join(f"w{rng.randrange(200)}" for _ in range(10_000))) for i in range(100)]
    junk = [(1000 + i, " ".join(f"%{rng.randrange(50_000)}" for _ in range(500))) for i in range(20)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    ratios = quality_rules.learn_ratios(docs.where("doc_id < 1000"), docs)
    assert len(ratios) > quality_rules.BUCKETS
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(docs, ratios).collect()}
    assert kept == {i: i < 1000 for i in kept}


def test_trusted_documents_are_bounded_and_picked_by_id(spark):
    docs = spark.createDataFrame([(n % 2000, "text") for n in range(2500)] + [(None, "x")], "doc_id long, text string")
    ids = docs.select("doc_id").where("doc_id < 1000")
    assert quality_rules.trusted_documents(docs, ids).count() == 1500
    few = [sorted(row.doc_id for row in quality_rules.trusted_documents(table, ids, most=300).collect()) for table in (docs, docs.repartition(9))]
    assert few[0] == few[1] and 200 < len(set(few[0])) < 400
    assert quality_rules.trusted_documents(docs, ids.where("false")).count() == 0
