"""Near-duplicate lines across documents: of each group of similar lines one stays.

Lines are compared by their character shingles, with case and outer white space set aside. A
line's signature holds the smallest of its shingles' hashes under each of 24 permutations, and
every three of them make a band. Two lines of similarity 0.8 share a band in 99.7 % of cases. All
lines that share a band are compared by the exact Jaccard similarity of their shingles, but only
until they are joined: a line that lies in another's group already isn't compared with it again,
so a large group of near copies takes few comparisons a line. A distributed union-find turns the
links into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.components import connected_components
from fareway.llm.storage import stored
from fareway.llm.text import by_size

SHINGLE = 8
SIMILARITY = 0.8
BANDS, ROWS = 8, 3
#: Characters of the lines that are compared in one step; larger bands are cut into such blocks.
BLOCK_CHARS = 2_000_000
_WHITE = " \t\r\f\v"
#: Behind each text, so that every character begins a shingle, however short the text is.
_END = "\0" * (SHINGLE - 1)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_PERMUTATIONS = np.random.default_rng(8).integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def lines_of(docs: DataFrame) -> DataFrame:
    """Every line with text in it: ``doc_id``, ``line_no`` (from 0), its normalised ``text``
    and the hash of that, ``line``."""
    cut = docs.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "raw"))
    normal = cut.select("doc_id", "line_no", F.lower(F.btrim("raw", F.lit(_WHITE))).alias("text"))
    return normal.where("text != ''").withColumn("line", F.xxhash64("text"))


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles of some texts, none of them empty, and where each text's begin."""
    codes = np.frombuffer((_END.join(text.replace("\0", "\1") for text in texts) + _END).encode("utf-32-le"), "<u4").astype(np.uint64)
    two = codes[:-1] * _MIX[0] + codes[1:]
    four = two[:-2] * _MIX[1] + two[2:]
    eight = (four[:-4] * _MIX[2] + four[4:])[codes[: 1 - SHINGLE] != 0]
    eight ^= eight >> np.uint64(32)
    eight *= _MIX[3]
    starts = np.cumsum([0, *map(len, texts[:-1])])
    return eight ^ (eight >> np.uint64(29)), starts


def bands(texts: list[str]) -> np.ndarray:
    """The bands of each text, a row per text."""
    hashes, starts = shingle_hashes(texts)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(short * factor, starts) for factor in _PERMUTATIONS]).astype(np.uint64)
    found = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(texts), axis=1)
    for row in range(ROWS):
        found = (found ^ (found >> np.uint64(31))) * _MIX[row] + least[row::ROWS]
    return (found ^ (found >> np.uint64(30))).T.copy()


def _band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``band``, ``line`` and ``size`` for each band of each line. Copies in a batch count once."""
    for batch in batches:
        _, first = np.unique(batch["doc_id"].to_numpy(), return_index=True)
        for lines, texts in by_size(batch.take(pa.array(first))):
            repeated = [np.repeat(np.array(column), BANDS) for column in (lines, [len(text) for text in texts])]
            yield pa.RecordBatch.from_arrays([pa.array(bands(texts).ravel().view(np.int64)), *map(pa.array, repeated)], ["band", "line", "size"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``block`` and ``line`` for all lines that share a band with another one, from rows sorted
    by band and line. Bands with the same lines give the same block."""
    rest = [np.zeros(0, np.int64)] * 3
    for batch in _with_end(batches):
        columns = rest if batch is None else [np.concatenate([old, new.to_numpy()]) for old, new in zip(rest, batch.columns)]
        if not len(columns[0]):
            continue
        new = np.r_[True, (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])]
        columns = [column[new] for column in columns]
        end = len(columns[0]) if batch is None else int(np.searchsorted(columns[0], columns[0][-1]))
        rest = [column[end:] for column in columns]
        band, line, size = (column[:end] for column in columns)
        if not end:
            continue
        starts = np.flatnonzero(np.r_[True, band[1:] != band[:-1]])
        counts = np.diff(np.r_[starts, end])
        mixed = line.view(np.uint64) * _MIX[0]
        same = np.add.reduceat((mixed ^ (mixed >> np.uint64(32))) * _MIX[1], starts)
        blocks = 1 + np.add.reduceat(size.astype(np.int64), starts) // BLOCK_CHARS
        spread = lambda values: np.repeat(values, counts)
        one = (spread(counts) > 1) & (spread(blocks) == 1)
        found = [(spread(same)[one], line[one])]
        for group in np.flatnonzero((blocks > 1) & (counts > 1)):
            lines = line[starts[group] : starts[group] + counts[group]]
            own = lines.view(np.uint64) * _MIX[2] % np.uint64(blocks[group])
            for other in range(blocks[group]):
                low, high = np.minimum(own, np.uint64(other)), np.maximum(own, np.uint64(other))
                found.append((same[group] + low * _MIX[2] + high * _MIX[3], lines))
        block, members = (np.concatenate(column) for column in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(members)], ["block", "line"])


def links(texts: list[str]) -> list[tuple[int, int]]:
    """Pairs of similar texts that join the same groups as all pairs of similar texts do."""
    hashes, starts = shingle_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.r_[starts, len(hashes)]))
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    fresh = np.r_[True, hashes[1:] != hashes[:-1]]
    once = fresh | np.r_[True, owner[1:] != owner[:-1]]
    number, owner = (np.cumsum(fresh) - 1)[once], owner[once]
    by_text = np.argsort(owner, kind="stable")
    number, sizes = number[by_text], np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(np.r_[0, sizes[:-1]])
    marked, group, found = np.zeros(int(fresh.sum()), bool), np.arange(len(texts)), []
    for at in range(len(texts) - 1):
        if (group == group[0]).all():
            break
        own = number[starts[at] : starts[at] + sizes[at]]
        marked[own] = True
        common = np.add.reduceat(marked[number], starts, dtype=np.int64)
        marked[own] = False
        for other in np.flatnonzero((common >= SIMILARITY * (sizes + sizes[at] - common)) & (group != group[at])):
            if group[other] != group[at]:
                found.append((at, int(other)))
                group[group == group[other]] = group[at]
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a``, ``b`` among the lines of each block, from rows sorted by block."""
    block, lines, texts = None, [], []
    for batch in _with_end(batches):
        rows = [(None, None, None)] if batch is None else zip(*(column.to_pylist() for column in batch.columns))
        pairs = []
        for own, line, text in rows:
            if own != block:
                pairs += [(lines[i], lines[j]) for i, j in links(texts)] if len(texts) > 1 else []
                block, lines, texts = own, [], []
            lines.append(line)
            texts.append(text)
        a, b = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, and None when there are no more."""
    yield from batches
    yield None


def similar_lines(lines: DataFrame) -> DataFrame:
    """``line`` and ``component`` for all lines similar to another one."""
    banded = lines.select(F.col("line").alias("doc_id"), "text").mapInArrow(_band, "band long, line long, size long")
    ordered = banded.repartition("band").sortWithinPartitions("band", "line")
    members = stored(ordered.mapInArrow(_members, "block long, line long").distinct(), "line-dedup")
    texts = lines.select("line", "text").join(members.select("line").distinct(), "line", "left_semi").dropDuplicates(["line"])
    together = members.join(texts, "line").select("block", "line", "text").repartition("block").sortWithinPartitions("block")
    return connected_components(together.mapInArrow(_compare, "a long, b long"), "a", "b").withColumnRenamed("node", "line")


def duplicate_lines(docs: DataFrame) -> DataFrame:
    """Per document with text: ``doc_id``, ``lines`` (with text in them) and ``dropped``, the
    numbers of those that repeat or resemble a line kept elsewhere.

    Of each group the line of the smallest ``doc_id``, then the smallest number, stays. Blank
    lines are no duplicates. Documents without ``doc_id`` are not compared. Rows that share a
    ``doc_id`` give one row; where they hold the same lines, none of them is dropped for another.
    Other columns are ignored.
    """
    lines = lines_of(docs.where("doc_id is not null"))
    placed = lines.select("doc_id", "line_no", "line").join(similar_lines(lines), "line", "left")
    placed = stored(placed.select("doc_id", "line_no", F.coalesce("component", "line").alias("group")), "line-dedup")
    at = F.struct("doc_id", "line_no")
    first = placed.groupBy("group").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1").select("group", "first")
    marked = placed.join(first, "group", "left").withColumn("again", F.col("first").isNotNull() & (at != F.col("first")))
    return marked.groupBy("doc_id").agg(F.count("*").alias("lines"), F.sort_array(F.collect_set(F.when(F.col("again"), F.col("line_no")))).alias("dropped"))


def without_lines(text: Column, numbers: Column) -> Column:
    """A text without the lines whose numbers are given, in time that grows with its length."""
    kept = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
    join = lambda lines: F.array_join(F.transform(kept(lines), lambda number: lines[number]), "\n")
    cut = F.transform(F.array(F.split(text, "\n")), join)[0]  # the text is split once, not for each line
    return F.when(F.size(numbers) > 0, cut).otherwise(text)


def drop_duplicate_lines(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, their texts without the dropped lines. A text
    may end up empty; no document is dropped, and null texts stay null. Rows that share a
    ``doc_id`` but not the text are told apart; equal rows keep the same lines."""
    text = F.col("text").cast("string")
    own = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64(text).alias("text")))
    found = duplicate_lines(docs.select(own.alias("doc_id"), text.alias("text"))).where(F.size("dropped") > 0)
    found = found.select("doc_id.*", "dropped").alias("found")
    same = (F.col("docs.doc_id") == F.col("found.doc_id")) & (F.xxhash64(F.col("docs.text").cast("string")) == F.col("found.text"))
    joined = docs.alias("docs").join(found, same, "left")
    kept = without_lines(F.col("docs.text").cast("string"), F.col("found.dropped")).alias("text")
    return joined.select(*(kept if name == "text" else F.col(f"docs.`{name}`") for name in docs.columns))
