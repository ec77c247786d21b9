"""The word baseline against plain counting, and the attention model against its own definition."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np

from fareway.llm import attention_lm, lm_scoring


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_scores_equal_plain_counting_and_the_model_beats_chance(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 30)  # so that both ways to count are used
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["The", "cat", "É", "sat", "on", f"w{i}"], k=rng.randrange(60))) for i in range(60)]
    rows = [(i, t, 1.0) for i, t in enumerate([None, "", "new words only", *texts, "the " * 30_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    training = docs.where("doc_id % 4 != 2")
    found = {r["doc_id"]: r for r in lm_scoring.score(docs, training, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()}
    counts = Counter(w for i, t, _ in rows if i % 4 != 2 for w in plain_words(t))
    total = sum(counts.values())
    for i, text, _ in rows:
        words, row = plain_words(text), found[i]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9, abs_tol=1e-9)
        assert -30 * len(words) < row["score"] < 0


def test_words_have_the_same_subwords_alone_and_together():
    subwords = lm_scoring.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = [b"\n", *(w.encode() for w in ("one", "\xa0", "tail\xa0", "\u2003\u2003x", "été", "1,234.5", "it's", "<|endoftext|>", "\x01")), b"\n", b"end", b"\n"]
    ids, sizes = subwords.of(words)
    alone = [subwords.of([word])[0].tolist() for word in words]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == alone
    assert alone[0] == [subwords.size - 1] and alone[1] == subwords.encoder.tokenizer.encode(" one").ids


def test_windows_score_each_class_once():
    texts = [np.arange(n) % 100 for n in (1, 15, 16, 17, 50)]
    windows, targets, owners = attention_lm.layout(texts)
    for n, text in enumerate(texts):
        asked = targets[owners == n].ravel()
        assert asked[asked >= 0].tolist() == text.tolist()
        read = windows[owners == n][:, attention_lm.STEP :].ravel()[: len(text)]
        assert read.tolist() == [attention_lm.START, *text[:-1].tolist()]


def test_probabilities_sum_to_one_and_ignore_what_comes_later():
    shares = np.random.default_rng(3).random(150) ** 4 + 1e-6
    model = attention_lm.AttentionModel(shares / shares.sum())
    text = np.random.default_rng(1).integers(0, 150, 40)
    windows, targets, _ = attention_lm.layout([text])
    asked = np.full_like(targets, -1)
    for trained in (False, True):
        found = []
        for subword in range(150):
            asked[1, 3] = subword
            found.append(math.exp(model.log_probabilities(windows, asked)[1]))
        assert abs(sum(found) - 1) < 1e-4
        assert trained or np.allclose(found, shares / shares.sum(), rtol=1e-3)
        model.train(np.tile(windows, (50, 1)), np.tile(targets, (50, 1)))
    before = model.log_probabilities(windows, asked)[1]
    windows[1, attention_lm.STEP + 4 :] = 5
    assert abs(model.log_probabilities(windows, asked)[1] - before) < 1e-5


def test_texts_score_alike_alone_and_together():
    model = attention_lm.AttentionModel(np.full(100, 0.01))
    model.parts["fork"] += np.random.default_rng(5).random(model.parts["fork"].shape, np.float32)
    texts = [np.arange(n) % 100 for n in (16, 1, 33, 32, 47)]
    windows, targets, owners = attention_lm.layout(texts)
    together = np.bincount(owners, model.log_probabilities(windows, targets))
    assert np.allclose(together, [model.log_probabilities(*attention_lm.layout([text])[:2]).sum() for text in texts], rtol=1e-5)


def test_gradients_equal_small_differences_and_training_lowers_the_loss(monkeypatch):
    monkeypatch.setattr(attention_lm, "BUSY", 5)  # so that both ways to reach a fork are used
    model = attention_lm.AttentionModel(np.arange(1, 21) / 210)
    rng = np.random.default_rng(2)
    model.parts = {name: part.astype(np.float64) + rng.normal(size=part.shape) / 10 for name, part in model.parts.items()}
    windows, targets, _ = attention_lm.layout([np.arange(300) % 17])
    slopes = model.gradients(windows, targets)[1]
    for name, part in model.parts.items():
        whole = np.zeros_like(part)
        whole[slopes[name][0]] = slopes[name][1]
        for at in rng.integers(0, part.shape, (8, part.ndim)).tolist():
            losses = []
            for step in (1e-4, -2e-4):
                part[tuple(at)] += step
                losses.append(model.gradients(windows, targets)[0])
            part[tuple(at)] += 1e-4
            assert abs((losses[0] - losses[1]) / 2e-4 - whole[tuple(at)]) < 1e-5
    before = model.gradients(windows, targets)[0]
    for _ in range(300):
        model.train(windows, targets)
    assert model.gradients(windows, targets)[0] < before / 4


def test_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm_scoring.score(docs.limit(0), docs, path).count() == 0
    assert lm_scoring.score(docs, docs.limit(0), path).first()["n_known"] == 0


def vocabulary_of(docs):
    counts = lm_scoring.count_words(docs)
    return lm_scoring.Vocabulary(counts, *counts.selectExpr("sum(n)", "count(*)").first())


def test_windows_come_from_all_positions_and_grow_with_the_corpus(spark):
    sizes = []
    for n in (20, 80):
        docs = spark.createDataFrame([(i, "start " * 3_000 + f"end{i} " * 3_000) for i in range(n)], "doc_id long, text string")
        vocabulary = vocabulary_of(docs)
        start = vocabulary.find([b"start"])[0][0]
        windows, asked = vocabulary.windows([row["text"] for row in docs.collect()])
        sizes.append(len(asked))
        assert (asked >= 0).sum() == n * 6_001 and (asked == start).sum() == n * 3_000
        assert ((windows == attention_lm.START).sum(axis=1) <= 1).all()
    assert sizes[1] == 4 * sizes[0]


def test_parts_go_on_from_the_first_fit_and_file_layout_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FIRST_WINDOWS", 300)
    monkeypatch.setattr(lm_scoring, "PART_WINDOWS", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["one two", "three four five", f"w{i}"], k=400))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = [
        {row["doc_id"]: row["score"] for row in lm_scoring.score(own, own, path).collect()}
        for own in (docs.coalesce(1), docs.repartition(5))
    ]
    assert all(math.isclose(scores[0][i], scores[1][i], rel_tol=1e-4) for i in range(60))

    vocabulary = vocabulary_of(docs)
    sample = vocabulary.windows([text for _, text in rows])
    found = []
    for first in (0, 300, len(sample[0])):  # no fit, the first alone, all parts
        model = attention_lm.AttentionModel(vocabulary.totals / vocabulary.totals.sum())
        if first:
            own = docs if first > 300 else docs.where("doc_id < 10")
            fitted = lm_scoring.fit(model, own, vocabulary)
            assert fitted == len(vocabulary.windows([row["text"] for row in own.collect()])[0])
        found.append(model.log_probabilities(*sample).sum())
    assert found[0] < found[1] < found[2]


def test_every_window_of_a_large_corpus_fits_the_weights_once(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FIRST_WINDOWS", 1_000)
    monkeypatch.setattr(lm_scoring, "PART_WINDOWS", 20_000)
    docs = spark.range(600).selectExpr("id AS doc_id", "repeat(concat('a b w', id, ' '), 500) AS text")
    vocabulary = vocabulary_of(docs)
    model = attention_lm.AttentionModel(vocabulary.totals / vocabulary.totals.sum())
    assert lm_scoring.fit(model, docs, vocabulary) == 600 * math.ceil(1_501 / attention_lm.STEP)


def test_new_words_are_spelled(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "one two one"), (2, "one house"), (3, "one xqzjvkwpfgh")], "doc_id long, text string")
    found = {row["doc_id"]: row for row in lm_scoring.score(docs, docs.where("doc_id = 1"), path).collect()}
    assert found[2]["base_score"] == found[3]["base_score"] and found[3]["score"] < found[2]["score"] < 0


def test_a_prediction_weighs_few_ways():
    model = attention_lm.AttentionModel(np.full(lm_scoring.CELLS, 1 / lm_scoring.CELLS))
    assert sum(part.shape[-2] for part in model.parts.values() if part.shape[-1] == attention_lm.WIDTH + 1) <= 100
