"""Scoring texts by a word-frequency baseline and by a causal self-attention model.

Both read a text as its words, A-Z lower-cased, and one end mark, and learn from every word of
all training texts. The attention model reads and predicts the cells that words lie in. The most
frequent words have cells of their own; each other word shares one with some others, and has its
share of the cell's count. A word that training doesn't have is spelled in subwords.

The weights are fitted on all windows of all training texts: first on some texts in one place,
then on all others in parallel parts of a fixed size, and the mean of the weights is taken. Texts
are dealt to parts by document and content, so neither the files' layout nor the cluster's size
changes a score.

Counts of common words travel to all tasks: those with at least one in ``COMMON_WORDS`` of
all tokens, of which there can't be more than that many. All other words meet their counts
in a join. Common words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.attention_lm import STEP, AttentionModel, layout
from fareway.llm.storage import stored
from fareway.llm.text import by_size, lower_words, map_texts
from fareway.llm.token_shards import id_width, text_encoder

COMMON_WORDS = 1_000_000
#: Cells of words that the attention model tells apart, at most.
CELLS = 16_384
#: Windows of the first fit, and of each part that goes on from it, on average.
FIRST_WINDOWS, PART_WINDOWS = 32_000, 250_000
#: Weights that are averaged together.
_SLICE = 8_192
_PLACES = 1 << 62
_MEMO_WORDS = 300_000
_END = b"\n"  # no word holds white space


def word_key(word: bytes) -> int:
    found = xxhash.xxh3_64_intdigest(word)
    return found - (1 << 64) if found >> 63 else found


class Subwords:
    """Subword ids of words, each with the space before it. The id behind the vocabulary's
    last stands for the end mark."""

    def __init__(self, tokenizer_file: str):
        self.width = id_width(tokenizer_file)
        self.encoder = text_encoder(tokenizer_file, self.width)
        self.size = len(self.encoder.sizes) + 1

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        plain = [word for word in words if word != _END]
        ids, sizes = self._joined(plain) if plain else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        if len(plain) < len(words):
            at = np.flatnonzero([word == _END for word in words])
            at -= np.arange(len(at))
            ids = np.insert(ids, np.r_[0, np.cumsum(sizes)][at], self.size - 1)
            sizes = np.insert(sizes, at, 1)
        return ids, sizes

    def _joined(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words in one call and cut the ids where the words' bytes end."""
        text = (b" " + b" ".join(words)).decode()
        ids = np.array(self.encoder.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
        ends, borders = np.cumsum(self.encoder.sizes[ids]), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        cuts = np.searchsorted(ends, borders)
        if len(ids) and cuts[-1] < len(ends) and (ends[cuts] == borders).all():
            return ids, np.diff(cuts + 1, prepend=0)
        found = self.encoder.encode([" " + word.decode() for word in words])  # not a byte-level vocabulary
        self.encoder.memo.clear()  # callers remember what they need
        return np.frombuffer(b"".join(found), f"<u{self.width}").astype(np.int32), np.array([len(own) // self.width for own in found])


class Vocabulary:
    """The cells of all words, the counts of the common ones, and the number of tokens (0.1 more
    for each word, and 0.1 for new ones) in each cell."""

    def __init__(self, words: DataFrame, tokens: int, distinct: int):
        often = F.col("n") * COMMON_WORDS >= tokens
        common = words.where(often).select("key", "n").toArrow().sort_by("key")
        self.common, self.numbers = common["key"].to_numpy(), common["n"].to_numpy()
        self.size = max(2, min(CELLS, distinct))
        self.cells = self.common % self.size
        first = np.lexsort((self.common, -self.numbers))[: self.size]
        self.cells[first] = np.arange(len(first))
        others = words.where(~often).groupBy(F.pmod("key", F.lit(self.size)).alias("cell")).agg(F.sum(F.col("n") + 0.1).alias("n")).toArrow()
        self.totals = 0.1 + np.bincount(self.cells, self.numbers + 0.1, self.size)
        self.totals[others["cell"].to_numpy()] += others["n"].to_numpy()
        self.forget()

    def forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.met = np.zeros((2, 0), np.int64)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each word, and its count if it is common, else 0. Each word is looked up
        once in a task."""
        if len(self.rows) > _MEMO_WORDS:
            self.forget()
        if new := list(set(words).difference(self.rows)):
            keys = np.fromiter(map(word_key, new), np.int64, len(new))
            cells, counts = keys % self.size, np.zeros(len(new), np.int64)
            if len(self.common):
                at = np.minimum(np.searchsorted(self.common, keys), len(self.common) - 1)
                often = self.common[at] == keys
                cells[often], counts[often] = self.cells[at[often]], self.numbers[at[often]]
            self.met = np.concatenate([self.met, [cells, counts]], axis=1)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        cells, counts = self.met[:, np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]
        return cells, counts

    def windows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All windows of some texts: the cells that are read and those that are asked."""
        words = [_words(text) for text in texts]
        cells, _ = self.find(list(chain.from_iterable(words)))
        return layout(np.split(cells, np.cumsum([len(own) for own in words])[:-1]))[:2]


def _words(text: str) -> list[bytes]:
    return [*lower_words(text.encode()), _END]


def count_words(training: DataFrame) -> DataFrame:
    """Every distinct word of the training texts: ``word``, its ``key`` and count ``n``, stored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in chain(batches, [None]):
            for text in batch["text"] if batch else ():
                counts.update(_words(text.as_py() or ""))
            if counts and (batch is None or len(counts) > _MEMO_WORDS):
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(map(word_key, counts), pa.int64()), pa.array(counts.values(), pa.int64())], ["word", "key", "n"])
                counts.clear()

    return stored(map_texts(training, count, "word binary, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n")), "lm-scoring")


def count_subwords(words: DataFrame, tokenizer_file: str) -> np.ndarray:
    """How often each subword occurs in the words counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(tokenizer_file)
        total = np.zeros(subwords.size)
        for batch in batches:
            if len(batch):
                ids, sizes = subwords.of(batch["word"].to_pylist())
                total += np.bincount(ids, np.repeat(batch["n"].to_numpy(), sizes), subwords.size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["subword", "n"])

    found = words.select("word", "n").mapInArrow(count, "subword long, n long").groupBy("subword").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(Subwords(tokenizer_file).size)
    counts[found["subword"].to_numpy()] = found["n"].to_numpy()
    return counts


def fit(model: AttentionModel, training: DataFrame, vocabulary: Vocabulary) -> int:
    """Fit the attention weights on all windows of the training texts; returns their number. The texts of the lowest
    places, about ``FIRST_WINDOWS``, give the start. Tasks go on from there, each once through
    its own part of the others, and Spark takes the mean of what they find, so that one set of
    weights reaches the driver."""
    windows = vocabulary.totals.sum() / STEP
    border = int(_PLACES * min(1.0, FIRST_WINDOWS / windows))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = training.select(F.pmod(F.xxhash64("doc_id", text), F.lit(_PLACES)).alias("doc_id"), text.alias("text"))
    first = placed.where(F.col("doc_id") < border).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    fitted = 0
    for batch in first.to_batches():
        for _, texts in by_size(batch):
            own, asked = vocabulary.windows(texts)
            model.train(own, asked)
            fitted += len(asked)
    if border == _PLACES:
        return fitted
    shared = training.sparkSession.sparkContext.broadcast((model, vocabulary))
    parts = math.ceil(windows / PART_WINDOWS)

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, vocabulary = shared.value
        own, seen = start.copy(), 0
        for batch in batches:
            for _, texts in by_size(batch):
                windows, asked = vocabulary.windows(texts)
                own.train(windows, asked)
                seen += len(asked)
        if seen:
            weights = np.concatenate([part.ravel() for part in own.parts.values()])
            slices = [weights[i : i + _SLICE].tobytes() for i in range(0, len(weights), _SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(slices))), pa.array(slices), pa.array([seen] * len(slices))], ["slice", "weights", "seen"])

    def average(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("seen", "ascending"), ("weights", "ascending")])
        seen, total = rows["seen"].to_numpy(), 0.0
        for n, weights in zip(seen, rows["weights"]):
            total = total + np.frombuffer(weights.as_buffer(), np.float32) * (n / seen.sum())
        return pa.table({"slice": rows["slice"][:1], "weights": [total.astype(np.float32).tobytes()], "seen": [seen.sum()]})

    dealt = placed.where(F.col("doc_id") >= border).repartitionById(parts, F.pmod("doc_id", F.lit(parts)).cast("int"))
    found = dealt.sortWithinPartitions("doc_id", "text").mapInArrow(go_on, "slice long, weights binary, seen long")
    mean = found.groupBy("slice").applyInArrow(average, "slice long, weights binary, seen long").toArrow().sort_by("slice")
    if len(mean):
        weights = np.frombuffer(b"".join(mean["weights"].to_pylist()), np.float32)
        ends = np.cumsum([part.size for part in model.parts.values()])
        model.parts = {name: own.reshape(part.shape) for (name, part), own in zip(model.parts.items(), np.split(weights, ends[:-1]))}
        fitted += mean["seen"][0].as_py()
    return fitted


def spelling(subwords: np.ndarray, words: int) -> tuple[np.ndarray, float]:
    """The log10 probability of each subword as a word's next one, and what a word's last subword
    has besides, from the subwords' counts and the number of words they come from."""
    last = (words + 1) / (subwords.sum() + 2)
    return np.log10((subwords + 0.1) / (subwords + 0.1).sum()) + math.log10(1 - last), math.log10(last / (1 - last))


def score(docs: DataFrame, training: DataFrame, tokenizer_file: str) -> DataFrame:
    """Score every whole text of ``docs``, learning from ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens that training
    has), ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score`` (the
    model), both log10 probabilities. A null text counts as empty and is one end mark.
    ``doc_id`` identifies a row: rows that repeat it together with the text score alike.
    Other columns are ignored. Without training texts every word is unknown.
    """
    counts = count_words(training)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = Vocabulary(counts, tokens, distinct)
    model = AttentionModel(vocabulary.totals / vocabulary.totals.sum())
    fit(model, training, vocabulary)
    model.squares = {}  # only training needs them
    vocabulary.forget()
    shared = docs.sparkSession.sparkContext.broadcast((model, vocabulary))
    floor = math.log10(tokens + 0.1 * (distinct + 1))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, vocabulary = shared.value
        within = np.log10(vocabulary.totals)
        for batch in batches:
            for ids, texts in by_size(batch):
                split = [_words(text) for text in texts]
                words, sizes = list(chain.from_iterable(split)), [len(own) for own in split]
                cells, often = vocabulary.find(words)
                n, owners, seen = len(texts), np.repeat(np.arange(len(texts)), sizes), often > 0
                common = np.bincount(owners, np.where(seen, np.log10(often + 0.1), 0.0), n)
                rare = np.r_[0, np.cumsum(np.bincount(owners[~seen], minlength=n))].astype(np.int32)
                others = pa.ListArray.from_arrays(pa.array(rare), pa.array([words[i] for i in np.flatnonzero(~seen)], pa.binary()))
                windows, asked, parts = layout(np.split(cells, np.cumsum(sizes)[:-1]))
                found = np.bincount(parts, model.log_probabilities(windows, asked), n) / math.log(10) - np.bincount(owners, within[cells], n)
                columns = [np.array(sizes), np.bincount(owners[seen], minlength=n), common]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch["doc_id"].type), *map(pa.array, columns), others, pa.array(found)],
                    ["doc_id", "n_tokens", "n_common", "common", "rare", "cells"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_common long, common double, rare array<binary>, cells double"
    scored = stored(map_texts(docs, judge, schema).withColumn("row", F.monotonically_increasing_id()), "lm-scoring")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rest = rare.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rest"))
    likely, last = spelling(count_subwords(counts, tokenizer_file), tokens)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(tokenizer_file)
        for batch in batches:
            if len(batch):
                ids, sizes = subwords.of(batch["word"].to_pylist())
                sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), likely[ids], len(sizes)) + last
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array(sums)], ["row", "spelled"])

    new = rare.where("n is null").select("row", "word").mapInArrow(spell, "row long, spelled double")
    spelled = new.groupBy("row").agg(F.sum("spelled").alias("spelled"))
    every = F.col("common") + F.coalesce("rest", F.lit(0.0))
    return scored.join(rest, "row", "left").join(spelled, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (every - F.col("n_tokens") * F.lit(floor)).alias("base_score"),
        (every + F.col("cells") + F.coalesce("spelled", F.lit(0.0))).alias("score"),
    )
