"""Spelling variants: rare words that differ in one character from a frequent one.

Similar words are found through an index of grams of variable length. A gram dictionary holds
the frequent grams; from each of its places a word yields the shortest gram that isn't frequent,
up to ``LONGEST`` characters, so that common syllables don't make long lists of words. One edit
changes only the grams that cover its place. If it can affect ``k`` of a word's grams, some other
one remains among the ``k + 1`` rarest, so the word needs to be listed under those only. Within a
list, words that lack more of each other's grams than an edit can affect are left out, and the
rest is compared by the letters at both ends, and at last character by character.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import stored
from fareway.llm.text import by_size, map_texts

SHORTEST_WORD = 6
LEAST_COUNT = 5
#: How many times as frequent as a word its form must be.
RATIO = 5
#: Characters of a gram. With the longest two shorter than the shortest word, no single edit
#: affects all grams of a word.
SHORTEST, LONGEST = 2, 4
#: A gram is frequent if more than one in this many places holds it. Of each length there are
#: fewer frequent grams than that, which bounds the dictionary that all tasks hold.
PLACES = 20_000
#: Words of a list that are compared in one task; longer lists are cut into such blocks.
BLOCK = 5_000
_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_MOST_COUNTS = 300_000


def _counted(chunks: Iterator[Counter], name: str) -> Iterator[pa.RecordBatch]:
    """Sums of counters, passed on whenever they have grown large."""
    total = Counter()
    for chunk in chunks:
        total.update(chunk)
        if len(total) > _MOST_COUNTS:
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], [name, "n"])
            total = Counter()
    yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], [name, "n"])


def count_words(docs: DataFrame, *, shortest: int = SHORTEST_WORD, least: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words of ``shortest`` letters or more that occur ``least`` times
    or more. A word is a run of Latin letters; only A-Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text for batch in batches for _, some in by_size(batch) for text in some)
        found = (_WORD.findall(text.encode().lower().decode()) for text in texts)
        yield from _counted((Counter(word for word in words if len(word) >= shortest) for words in found), "word")

    return map_texts(docs, count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_grams(words: DataFrame) -> tuple[dict[str, int], int]:
    """The gram dictionary, with the number of places that hold each gram, and the number up to
    which grams count as rare."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (word.as_py() for batch in batches for word in batch["word"])
        sizes = range(SHORTEST, LONGEST + 1)
        yield from _counted((Counter(word[at : at + size] for size in sizes for at in range(len(word) - size + 1)) for word in found), "gram")

    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    rare = max(1, places // PLACES)
    counts = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row["gram"]: row["n"] for row in counts.where(F.col("n") > rare).collect()}, rare


def grams(word: str, frequent: dict[str, int]) -> list[tuple[int, int]]:
    """Start and end of the gram from each place of a word."""
    found = []
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(word) and end - start < LONGEST and word[start:end] in frequent:
            end += 1
        found.append((start, end))
    return found


def affected(word: str, places: list[tuple[int, int]], frequent: dict[str, int]) -> int:
    """How many of a word's grams one edit can change at most."""
    change = [0] * (len(word) + 1)
    for start, end in places:
        change[start] += 1
        change[end] -= 1
    most = covering = 0
    for step in change:
        covering += step
        most = max(most, covering)
    # A letter added to the word prolongs the frequent grams at its end.
    growing = sum(end == len(word) and end - start < LONGEST and word[start:end] in frequent for start, end in places[-LONGEST:])
    return max(most, growing)


def lists_of(word: str, frequent: dict[str, int], rare: int) -> tuple[int, int, list[tuple[str, int, int]]]:
    """What the index needs of a word: a bit set of its grams, how many of them an edit can
    affect, and the lists it belongs to. A list is named by a gram and its distance from the
    word's start or (negative) end, as an edit shifts only what lies behind it."""
    places = grams(word, frequent)
    most = affected(word, places, frequent)
    # Equal grams are ranked by place, as an edit leaves the order of what it doesn't change.
    ranked = sorted((frequent.get(word[a:b], 0), word[a:b], a, b) for a, b in places)
    bits = 0
    for _, gram, _, _ in ranked:
        bits |= 1 << (zlib.crc32(gram.encode()) & 63)
    chosen = [(gram, at, 1 + max(n, rare) // BLOCK) for n, gram, a, b in ranked[: most + 1] for at in (a, b - len(word) - 1)]
    return bits, most, chosen


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a != b and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _ends(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first eight letters of each word and, from its end, the last eight, a byte a letter."""
    sides = words, [word[::-1] for word in words]
    return tuple(np.array(side, "U8").view(np.uint32).astype(np.uint8).view(np.uint64) for side in sides)


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters two ends share before they first differ."""
    apart = a ^ b
    return np.bitwise_count((apart & -apart) - np.uint64(1)) >> 3


def _pairs(columns: list[np.ndarray]) -> Iterator[tuple[str, int, str, int]]:
    """Near words in a run of rows sorted by list. Rows one apart are compared first, then those
    two apart, and so on while any two belong to the same list."""
    keys, sides, sizes, bits, most, words, counts = columns
    begins, ends = _ends(words)
    left, step = np.arange(len(keys)), 0
    while len(left):
        step += 1
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        right = left + step
        near = (np.abs(sizes[left] - sizes[right]) <= 1) & ((sides[left] != sides[right]) | (sides[left] == 0))
        i, j = left[near], right[near]
        alike = (np.bitwise_count(bits[i] & ~bits[j]) <= most[i]) & (np.bitwise_count(bits[j] & ~bits[i]) <= most[j])
        i, j = i[alike], j[alike]
        # What lies before and behind an edit is the same in both words.
        shared = np.minimum(sizes[i], sizes[j]) - (sizes[i] == sizes[j])
        alike = _alike(begins[i], begins[j]) + _alike(ends[i], ends[j]) >= np.minimum(shared, 8)
        for a, b in zip(i[alike].tolist(), j[alike].tolist()):
            if one_edit_apart(words[a], words[b]):
                yield words[a], counts[a], words[b], counts[b]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both directions: ``word``, ``near`` and ``near_n``."""
    frequent, rare = frequent_grams(words)
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                bits, most, chosen = lists_of(word, shared.value, rare)
                own = zlib.crc32(word.encode())
                for gram, at, blocks in chosen:
                    for other in range(blocks):
                        low, high = sorted((own % blocks, other))
                        key = xxhash.xxh64_intdigest(f"{gram} {at} {low} {high}") - 2**63
                        side = 0 if low == high else 1 if own % blocks == low else 2
                        rows.append((key, side, len(word), bits - 2**63, most, word, n))
            kinds = [pa.int64(), pa.int8(), pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _runs(batches):
            found = list(_pairs(columns))
            both = found + [(c, d, a, b) for a, b, c, d in found]
            a, _, b, n = zip(*both) if both else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.string()), pa.array(b, pa.string()), pa.array(n, pa.int64())], ["word", "near", "near_n"])

    names = ["key", "side", "size", "bits", "most", "word", "n"]
    listed = words.select("word", "n").mapInArrow(index, "key long, side byte, size int, bits long, most int, word string, n long")
    pairs = listed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "word string, near string, near_n long")
    return pairs.dropDuplicates(["word", "near"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, cut so that no list is divided."""
    rest = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        columns[3] = (columns[3].astype(np.int64) ^ np.int64(-(2**63))).view(np.uint64)
        columns = columns if rest is None else [np.concatenate(pair) for pair in zip(rest, columns)]
        if not len(columns[0]):
            continue
        end = int(np.searchsorted(columns[0], columns[0][-1]))
        yield [column[:end] for column in columns]
        rest = [column[end:] for column in columns]
    if rest is not None:
        yield rest


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from a word over forms of forms. Every round
    doubles the distance covered, and counts grow with each step, so there are few."""
    reached, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(reached.join(ahead, "root", "left"), "spelling")
        moved = bool(joined.where("further is not null").head(1))
        reached = joined.select("word", F.coalesce("further", "root").alias("root"))
    return reached


def group_spellings(docs: DataFrame, *, shortest: int = SHORTEST_WORD, least: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """The form that every word of the texts is a variant of.

    Returns ``word``, ``form`` (the most frequent word one edit away, if it is at least ``ratio``
    times as frequent; of equals the first by code points; else null), ``root`` (the last form
    reached by following forms, or the word itself), ``n``, ``n_near`` (words one edit away) and
    ``form_n``. Only words of ``shortest`` letters and ``least`` occurrences or more take part. Null
    texts have no words. Repeated rows count; ``doc_id`` and other columns are ignored.
    """
    if shortest < LONGEST + 2:
        raise ValueError(f"words must have at least {LONGEST + 2} letters for the index to be exact")
    words = stored(count_words(docs, shortest=shortest, least=least), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = stored(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "spelling")
    formed = words.join(near, "word", "left").withColumn("is_form", -F.col("best.n") >= ratio * F.col("n"))
    formed = formed.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("if(is_form, best.near, null)").alias("form"), F.expr("if(is_form, -best.n, null)").alias("form_n"))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
