"""Benchmark items that leak into training texts.

The test items form a small inverted index with BM25 weights. Every passage of every text
is a query against it. A weight is divided by the score that a leak of its item must reach
at least, so one threshold of 1 holds for all items, and no item that the check below
would confirm can score lower. Items lie in blocks. For each word a block keeps the
highest weight it gives any item, and a block is scored only if these bounds, summed over
the passage's words, reach the threshold (block-max WAND).

What is retrieved is then checked word by word: the passage must hold at least
``OVERLAP`` of the five-word shingles of the item's question, and of its answer. Where the
answer is only taken to be the last sentence, as much of the whole item will do: a short
sentence loses too many shingles with a single changed word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import stored
from fareway.llm.text import map_texts

SHINGLE_WORDS = 5
OVERLAP = 0.8
BLOCK_ITEMS = 8
#: Items in one index. More items make more indexes, and every passage asks each of them.
INDEX_ITEMS = 2_000
_K1, _B = 1.2, 0.75
# Lower-cases A-Z and turns ASCII punctuation and control characters into spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence is both."""
    parts = [part for part in re.split(r"(?<=[.?!:])\s+|\n+", text.strip()) if words_of(part)]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """Runs of ``size`` words; a shorter text is one run."""
    return set(zip(*(words[i:] for i in range(min(size, len(words)))))) if words else set()


class BenchmarkIndex:
    """An inverted index over items, given as (id, question, answer). With ``whole``, items
    are also recognised by their question and answer taken together."""

    def __init__(self, items: list[tuple[int, str, str]], whole: bool = False):
        joined = lambda q, a: words_of(q) if q == a else words_of(q) + words_of(a)
        # Items of like length lie together: their bounds are then close to each other.
        kept = sorted(((len(w := joined(q, a)), i, q, a, w) for i, q, a in items), key=lambda x: x[:2])
        kept = [item for item in kept if item[0]]
        self.ids = [i for _, i, _, _, _ in kept]
        self.parts = [(shingles(words_of(q)), shingles(words_of(a))) for _, _, q, a, _ in kept]
        self.wholes = [shingles(words) if whole else set() for *_, words in kept]
        counts = [Counter(words) for *_, words in kept]
        holders = Counter(word for count in counts for word in count)
        mean = sum(item[0] for item in kept) / max(1, len(kept))
        self.terms = {word: n for n, word in enumerate(holders)}
        blocks = math.ceil(len(kept) / BLOCK_ITEMS)
        self.bounds = np.zeros((len(self.terms), blocks), np.float32)
        self.rows = np.zeros((len(self.terms), blocks), np.int32)  # a term's row in a block; 0 holds no weights
        self.weights = []
        for block in range(blocks):
            own = counts[block * BLOCK_ITEMS : (block + 1) * BLOCK_ITEMS]
            places = {word: n + 1 for n, word in enumerate(dict.fromkeys(word for count in own for word in count))}
            weights = np.zeros((len(places) + 1, len(own)), np.float32)
            for at, count in enumerate(own):
                length = sum(count.values())
                score = {
                    word: math.log(1 + (len(kept) - holders[word] + 0.5) / (holders[word] + 0.5)) * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * length / mean))
                    for word, n in count.items()
                }
                item = block * BLOCK_ITEMS + at
                needed = min(self._least(score, self.parts[item]), self._least(score, (self.wholes[item],)))
                for word, weight in score.items():
                    weights[places[word], at] = min(1.0, weight / needed) if needed > 0 else 1.0
            terms = [self.terms[word] for word in places]
            self.rows[terms, block] = list(places.values())
            self.bounds[terms, block] = weights[1:].max(axis=1)
            self.weights.append(weights)
        longest = max((item[0] for item in kept), default=1)
        self.passage, self.step = 3 * longest, 3 * longest - math.ceil(1.5 * longest)

    @staticmethod
    def _least(score: dict[bytes, float], parts: tuple[set, ...]) -> float:
        """The lowest score of a passage that overlaps enough. A word is lost only with all
        the shingles that hold it, so at most as many words are lost as shingles may be,
        and at worst these weigh most."""
        lost = sum(len(part) - math.ceil(OVERLAP * len(part)) for part in parts)
        return sum(score.values()) - sum(sorted(score.values(), reverse=True)[:lost])

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that a passage of these distinct terms scores 1 or more, and the scores."""
        found = []
        for block in np.flatnonzero(self.bounds[terms].sum(axis=0) >= 0.999):
            scores = self.weights[block][self.rows[terms, block]].sum(axis=0)
            found += [(int(block) * BLOCK_ITEMS + int(at), float(scores[at])) for at in np.flatnonzero(scores >= 0.999)]
        return found

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """Confirmed items of a text: BM25 share, question overlap and answer overlap."""
        words = words_of(text)
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        confirmed: dict[int, tuple[float, float, float]] = {}
        if not len(self.ids) or not (terms >= 0).any():
            return confirmed
        for start in range(0, max(1, len(words) - (self.passage - self.step)), self.step):
            own = np.unique(terms[start : start + self.passage])
            own = own[own >= 0]
            held: dict[int, set] = {}
            for item, score in self.search(own) if len(own) else []:
                overlaps = []
                for part in (*self.parts[item], self.wholes[item]):
                    size = len(next(iter(part))) if part else 1
                    if size not in held:
                        held[size] = set(zip(*(words[start + i : start + self.passage] for i in range(size))))
                    overlaps.append(len(part & held[size]) / max(1, len(part)))
                if min(overlaps[:2]) >= OVERLAP or overlaps[2] >= OVERLAP:
                    result = (score, *overlaps[:2])
                    confirmed[self.ids[item]] = max(result, confirmed.get(self.ids[item], result))
        return confirmed


def build_indexes(items: DataFrame) -> list[BenchmarkIndex]:
    """Index ``item_id`` and ``text`` (or ``question`` and ``answer``), ``INDEX_ITEMS`` at a time.
    Items without words can't be recognised and match nothing."""
    split = {"question", "answer"} <= set(items.columns)
    columns = ["item_id", "question", "answer"] if split else ["item_id", "text"]
    indexes, part = [], []
    for row in items.select(*columns).toLocalIterator():
        part.append((row[0], row[1] or "", row[2] or "") if split else (row[0], *question_and_answer(row[1] or "")))
        if len(part) == INDEX_ITEMS:
            indexes.append(BenchmarkIndex(part, whole=not split))
            part = []
    return indexes + [BenchmarkIndex(part, whole=not split)] if part else indexes


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and test item that it holds: ``doc_id``, ``item_id``, ``score``,
    ``question_overlap``, ``answer_overlap``. Documents without leaks give no row, nor do
    null texts. Repeated rows each give their own; other columns are ignored."""
    spark = docs.sparkSession
    shared = [spark.sparkContext.broadcast(index) for index in build_indexes(items)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for n, text in enumerate(batch["text"]):
                for index in shared:
                    for item, scores in index.value.leaks(text.as_py()).items():
                        at.append(n)
                        found.append((item, *scores))
            if found:
                columns = [pa.array(c, k) for c, k in zip(zip(*found), [pa.int64(), *[pa.float64()] * 3])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(at)), *columns], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    schema = "item_id long, score double, question_overlap double, answer_overlap double"
    return map_texts(docs, search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def drop_leaking(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns. Each row is judged by
    itself, whether its ``doc_id`` is missing, repeated or neither."""
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "decontamination")
    leaking = find_leaks(rows.select(F.col("row").alias("doc_id"), "text"), items).select(F.col("doc_id").alias("row")).distinct()
    return rows.join(leaking, "row", "left_anti").select(*docs.columns)
