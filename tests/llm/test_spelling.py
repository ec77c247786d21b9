"""Spelling variants agree with a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fareway.llm import spelling


def distance_one(a: str, b: str) -> bool:
    shorter = {a[:i] + a[i + 1 :] for i in range(len(a))}
    return b in shorter or a in {b[:i] + b[i + 1 :] for i in range(len(b))} or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def brute_force(counts: Counter) -> list[tuple]:
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in words if abs(len(word) - len(other)) < 2 and distance_one(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None
    rows = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return sorted(rows)


def made_up_words(seed: int) -> Counter:
    """Invented words from few syllables, many of them one letter apart."""
    draw = random.Random(seed)
    syllables = ["tion", "eau", "ment", "ra", "é", "on", "ß", "ab"]
    counts = Counter()
    for _ in range(150):
        word = "".join(draw.choices(syllables, k=draw.randint(2, 4)))
        counts[word] += draw.choice([5, 30, 800])
        for _ in range(3):
            at = draw.randrange(len(word))
            counts[word[:at] + draw.choice(["", "x", word[at] + "a"]) + word[at + 1 :]] += draw.choice([2, 5, 6, 40])
    return counts


@pytest.mark.parametrize("places, block", [(20_000, 5_000), (10, 5_000), (40, 7)])
def test_matches_comparing_all_words(spark, monkeypatch, places, block):
    monkeypatch.setattr(spelling, "PLACES", places)
    monkeypatch.setattr(spelling, "BLOCK", block)
    counts = made_up_words(places + block)
    rows = [(n, " ".join([word] * times)) for n, (word, times) in enumerate(counts.items())]
    docs = spark.createDataFrame([*((*row, 0) for row in rows), (None, None, 1), (5, "", 1)], "doc_id long, text string, n int")
    found = spelling.group_spellings(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == brute_force(counts)


def test_words_are_runs_of_latin_letters_and_only_ascii_is_lower_cased(spark):
    docs = spark.createDataFrame([(1, "Ändern-ändern ÄNDERN " * 5), (1, "x" * 50_000 + " " + "x" * 50_001)] + [(2, "x" * 50_000)] * 4, "doc_id long, text string")
    found = {row.word: row.n for row in spelling.group_spellings(docs).collect()}
    assert found == {"Ändern": 10, "ändern": 5, "x" * 50_000: 5}


def test_long_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, f"{'ab' * 9_000} " * 40 + f"{'ab' * 9_000}c " * 5)], "doc_id long, text string")
    forms = {len(row.word): (row.form and len(row.form), row.n_near) for row in spelling.group_spellings(docs).collect()}
    assert forms == {18_000: (None, 1), 18_001: (18_000, 1)}
    assert spelling.group_spellings(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        spelling.group_spellings(docs, shortest=5)


def test_every_edit_leaves_one_of_the_chosen_grams(spark):
    counts = made_up_words(1)
    for frequent in ({}, {word[i : i + size]: 9 for word in counts for size in (2, 3, 4) for i in range(len(word) - size + 1)}):
        for word in (word for word in counts if len(word) >= 6):
            bits, most, lists = spelling.lists_of(word, frequent, 1)
            for at in range(len(word)):
                for other in (word[:at] + word[at + 1 :], word[:at] + "q" + word[at:], word[:at] + "q" + word[at + 1 :], word + "q"):
                    if len(other) >= 6:
                        assert {x[:2] for x in lists} & {x[:2] for x in spelling.lists_of(other, frequent, 1)[2]}


def test_only_words_with_alike_ends_are_compared_by_character(monkeypatch):
    words = sorted(made_up_words(3))
    compared, plain = [], spelling.one_edit_apart
    monkeypatch.setattr(spelling, "one_edit_apart", lambda a, b: compared.append((a, b)) or plain(a, b))
    sizes, zeros, held = np.array([len(word) for word in words]), np.zeros(len(words), np.int64), np.array(words, object)
    found = {(a, b) for a, _, b, _ in spelling._pairs([zeros, zeros, sizes, zeros.view(np.uint64), zeros, held, zeros])}
    assert found == {(a, b) for a, b in combinations(words, 2) if distance_one(a, b)}
    assert len(compared) < 2 * len(found)
