"""Language identification by word frequency, backing off to character n-grams.

The model knows, for each language, the log frequency of its commonest words and of
character n-grams of one to four letters. A known word scores by its own frequency in each
language. An unseen word scores by its longest n-grams that the model knows: four letters
first, then three, two and one. A text's language is the one with the highest sum.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.text import by_size, map_texts

UNDETERMINED = "und"
LONGEST_GRAM = 4
#: Bounds of the model: labelled documents it learns from, and words or n-grams it keeps of
#: each length for each language.
TRAINING_DOCUMENTS = 20_000
KEPT_ENTRIES = 20_000
_MEMO_ENTRIES = 200_000
#: Words counted before they are passed on; each brings several n-grams.
_MOST_COUNTS = 100_000
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters, lower-cased."""
    return _WORD.findall(text.lower())


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word, with its borders marked."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def has_letters(text: str | None) -> bool:
    """Whether a text holds any letter, so that it can have a language."""
    return any(map(str.isalpha, text or ""))


class LanguageModel:
    """Log frequencies by language. ``entries`` maps a word (length 0) or an n-gram (its
    length) to its counts, one for each of ``languages``."""

    def __init__(self, languages: list[str], entries: dict[tuple[int, str], list[int]]):
        self.languages = languages
        self.places: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
        sizes = np.array([size for size, _ in entries], np.int64)
        counts = np.array(list(entries.values()), np.float64).reshape(len(entries), len(languages))
        totals = np.ones((LONGEST_GRAM + 1, len(languages)))
        np.add.at(totals, sizes, counts)
        self.known = np.log((counts + 0.5) / totals[sizes])
        for place, (size, entry) in enumerate(entries):
            self.places[size][entry] = place
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def word(self, word: str) -> np.ndarray:
        """Log frequency of a word in each language, or of its longest known n-grams."""
        if (place := self.places[0].get(word)) is not None:
            return self.known[place]
        for size in range(LONGEST_GRAM, 0, -1):
            places = self.places[size]
            if found := [places[gram] for gram in grams(word, size) if gram in places]:
                return self.known[found].mean(axis=0)
        return np.zeros(len(self.languages))

    def _learn(self, words: set[str]) -> None:
        """Remember the scores of words that were not met before."""
        new = [word for word in words if word not in self.rows]
        if len(self.rows) + len(new) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros((len(self.scores) + len(new), len(self.languages)))])
        for word in new:
            self.scores[len(self.rows)] = self.word(word)
            self.rows[word] = len(self.rows)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the probability; ``und`` and 0.0 for a
        text without letters, and for every text if the model knows no language
        (``has_letters`` tells the two apart). Ties go to the language first in order."""
        if not self.languages or not has_letters(text):
            return UNDETERMINED, 0.0
        words = words_of(text)
        if len(self.rows) > _MEMO_ENTRIES:
            self.rows.clear()
        self._learn(set(words))
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        total = self.scores[rows].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], 1 / float(np.exp(np.maximum(total - total[best], -700)).sum())


def train(labelled: DataFrame, *, documents: int = TRAINING_DOCUMENTS, kept: int = KEPT_ENTRIES) -> LanguageModel:
    """Learn from ``text`` and ``lang``. At most about ``documents`` rows are used, picked by
    a hash of the text; the model's size is bounded by ``kept``. Rows lacking either are left out."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = min(1.0, documents / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                counts.update((lang, word) for word in words_of(text.as_py()))
            if len(counts) > _MOST_COUNTS:
                yield from _counted(counts)
                counts.clear()
        yield from _counted(counts)

    found = map_texts(picked, count, "lang string, size int, entry string, n long", "lang")
    summed = found.groupBy("lang", "size", "entry").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "entry")
    top = summed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= kept).collect()
    languages = sorted({row["lang"] for row in top})
    entries: dict[tuple[int, str], list[int]] = {}
    for row in top:
        entries.setdefault((row["size"], row["entry"]), [0] * len(languages))[languages.index(row["lang"])] = row["n"]
    return LanguageModel(languages, entries)


def _counted(counts: Counter) -> Iterator[pa.RecordBatch]:
    total: Counter = Counter()
    for (lang, word), n in counts.items():
        total[lang, 0, word] += n
        for size in range(1, LONGEST_GRAM + 1):
            for gram in grams(word, size):
                total[lang, size, gram] += n
    if total:
        lang, size, entry = zip(*total)
        columns = [pa.array(lang), pa.array(size, pa.int32()), pa.array(entry), pa.array(total.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "entry", "n"])


def predicted(text: Column, model: Broadcast) -> Column:
    """``lang_pred``, ``score`` (0 to 1) and ``has_letters`` of each text. Only the texts travel
    to Python; all other columns of the rows stay where they are."""

    @F.arrow_udf("lang_pred string, score double, has_letters boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = [(*model.value.predict(text.as_py()), has_letters(text.as_py())) for text in texts]
        columns = zip(*found) if found else ((), (), ())
        kinds = [pa.string(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang_pred", "score", "has_letters"])

    return predict.asNondeterministic()(text.cast("string"))  # so that a filter on the result doesn't predict again


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``has_letters``, from the
    text alone. Repeated rows each give a row; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", predicted(F.col("text"), shared).alias("found")).select("doc_id", "found.*")


def held_out(parts: int) -> Column:
    """One document in ``parts``, told by the CRC-32 of its id written as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 0, F.lit(False))
