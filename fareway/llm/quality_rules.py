"""Quality rules for documents, and a likelihood ratio against a trusted set.

Words and word pairs are hashed into buckets, more of them the larger the trusted set is, so
that rare n-grams don't fade among common ones. Two multinomials over the buckets are
estimated: one from trusted documents, one from the raw corpus. A document's
score is the mean, over its own n-grams, of the log ratio of the two. Dividing by the
number of n-grams makes short and long documents comparable, and one threshold decides
every document, so the same document always gets the same verdict.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.text import map_texts

#: Buckets for a small trusted set, and the most there are. The latter bounds what tasks send
#: and hold: 4 MB.
BUCKETS, MOST_BUCKETS = 1 << 14, 1 << 19
#: N-grams of the trusted set for each bucket. With fewer, clean documents that aren't in the
#: trusted set score low; with more, junk scores like common text.
NGRAMS_A_BUCKET = 16
#: Documents whose mean log ratio is lower are not kept. Toxic documents written in ordinary
#: words score like clean ones, so most of them are kept.
THRESHOLD = -0.2
#: Most trusted documents that the ratios are learned from. This bounds the ids sent to all tasks.
MOST_TRUSTED = 250_000
#: Weight of the corpus in the trusted shares.
PRIOR = 0.1
WINDOW_WORDS = 5
_MEMO_ENTRIES = 600_000
_NOT_SYMBOLS = re.compile(r"[^#*$%&|<>]+")


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = zlib.crc32(word)
        return found


_HASHES = _Hashes()


def ngram_buckets(words: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every word and of every pair of neighbouring words."""
    if len(_HASHES) > _MEMO_ENTRIES:
        _HASHES.clear()
    single = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    pairs = (single[:-1] * np.uint64(0x9E3779B1) + single[1:]) * np.uint64(0x85EBCA77) >> np.uint64(16)
    return (np.concatenate([single, pairs]) % np.uint64(buckets)).astype(np.int64)


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``size`` words that the text holds more than once."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = np.zeros(len(words) + 1, np.int64)
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered[at] += 1
            covered[at + size if at + size <= len(words) else -1] -= 1
    return int((np.cumsum(covered[:-1]) > 0).sum())


def duplicate_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip("\t\n\v\f\r ")]
    return len(lines) - len(set(lines))


def corpus_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts. Tasks send sums of a fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, ngram_buckets((text.as_py() or "").encode().split(), buckets), 1)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counted = map_texts(docs, count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return total


def log_ratios(trusted: np.ndarray, raw: np.ndarray, prior: float = PRIOR) -> np.ndarray:
    """Log ratio of each bucket's share in the trusted set and in the corpus. The trusted
    shares are drawn towards the corpus by ``prior`` times the trusted set's own weight, so
    what the trusted set happens to lack counts against a text only to a limit."""
    corpus = np.maximum(raw, 1) / max(1, raw.sum())
    size = max(1, trusted.sum())
    return np.log((trusted / size + prior * corpus) / ((1 + prior) * corpus))


def trusted_documents(docs: DataFrame, ids: DataFrame, most: int = MOST_TRUSTED) -> DataFrame:
    """The documents whose ``doc_id`` is among ``ids``. Of more than ``most`` ids, about that many
    count, picked by a hash of the id. The ids go to the documents, so no text is shuffled."""
    ids = ids.select("doc_id").distinct()
    found = ids.count()
    few = ids if found <= most else ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * most // found)
    return docs.join(F.broadcast(few), "doc_id", "left_semi")


def learn_ratios(trusted: DataFrame, docs: DataFrame) -> np.ndarray:
    """Log ratios of trusted documents to all, over as many buckets as the trusted ones fill well."""
    counts = corpus_counts(trusted, MOST_BUCKETS)
    wanted = 1 << round(math.log2(max(1, counts.sum()) / NGRAMS_A_BUCKET)) if counts.sum() > NGRAMS_A_BUCKET else 1
    buckets = min(MOST_BUCKETS, max(BUCKETS, wanted))
    # Both numbers are powers of two, so buckets that fall together lie ``buckets`` apart.
    return log_ratios(counts.reshape(-1, buckets).sum(axis=0), corpus_counts(docs, buckets))


def apply_rules(docs: DataFrame, ratios: np.ndarray, *, threshold: float = THRESHOLD) -> DataFrame:
    """Measure and judge every whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 10 words, or over a fifth of them in
    repeated windows), ``kept`` (not failed, and a log ratio of ``threshold`` or more) and
    ``log_ratio`` (0 without words). Null texts have no words and fail. Repeated rows each
    give a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for scalar in batch["text"]:
                text = scalar.as_py() or ""
                words = text.encode().split()
                n, repeats = len(words), repeated_words(words)
                score = float(shared.value[ngram_buckets(words, len(shared.value))].mean()) if n else 0.0
                failed = n < 10 or 100 * repeats > 20 * n
                symbols = len(_NOT_SYMBOLS.sub("", text))
                rows.append((n, len(b"".join(words).decode()), symbols, duplicate_lines(text), repeats, failed, not failed and score >= threshold, score))
            names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"]
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *names])

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, log_ratio double"
    return map_texts(docs, judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")
