"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter.

A fingerprint has 64 bits in a ring of four segments of 16. If two fingerprints differ in
at most ``distance`` bits, some segment starts a chain in which every prefix keeps to its
share of the differences: the first segment differs in at most ``distance / 4`` bits, the
first two together in at most ``distance / 2``, and so on round the ring. For up to three
bits this means an equal segment followed by one that differs in at most one bit, so one
half of that next segment is equal too. Segment and half together are the key by which
candidates meet: 24 equal bits instead of the 16 that the plain pigeonhole rule gives.
The remaining prefixes of the chain then prune candidates before all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.components import connected_components
from fareway.llm.storage import stored
from fareway.llm.text import lower_words, map_texts

SHINGLE_WORDS = 3
DISTANCE = 3
#: Fingerprints compared at once; groups that share a key are cut into blocks of this size.
BLOCK = 2_000


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included. A text with fewer
    words is one shingle; a text without words has fingerprint zero."""
    found = lower_words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found])
    begins = np.concatenate([[0], ends[:-1]]).tolist()
    lasts = (ends - 1).tolist()[min(words, len(found)) - 1 :]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(begins, lasts)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 50_000):
        ones += np.unpackbits(hashes[i : i + 50_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint((text.as_py() or "").encode(), words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return map_texts(docs, compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def close_pairs(left: np.ndarray, right: np.ndarray, segment: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two blocks whose fingerprints keep to the chain's budgets from
    ``segment`` on and differ in at most ``distance`` bits altogether."""
    turn = np.uint64(16 * segment)
    ring = [(x >> turn) | (x << (np.uint64(64) - turn)) if segment else x for x in (left, right)]
    i, j = np.divmod(np.arange(len(left) * len(right)), len(right))
    for segments in (2, 3, 4):
        mask = np.uint64(2 ** (16 * segments) - 1)
        near = np.bitwise_count((ring[0][i] ^ ring[1][j]) & mask) <= distance * segments // 4
        i, j = i[near], j[near]
    return i, j


def spanning_links(values: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs do, one fewer than they are."""
    root = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    kept = []
    for a, b in zip(values[0][i].tolist(), values[1][j].tolist()):
        if (x := find(a)) != (y := find(b)):
            root[x] = y
            kept.append((a, b))
    return kept


def link_fingerprints(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``bits`` within ``distance``.

    Fingerprints meet by key. Keys held by one fingerprint drop out; a key held by many is
    cut into blocks, and every two blocks are compared in a task's memory of their own, so
    no group has to fit into one task. Each comparison passes on a spanning forest of its
    links, never all pairs.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the keys are exact for distances of 0 to 3 bits")
    bits = F.col("bits")
    segment = [F.shiftrightunsigned(bits, 16 * k).bitwiseAND(0xFFFF) for k in range(4)]
    keys = [
        F.struct(
            F.lit(k).alias("segment"),
            (segment[k] * 512 + half * 256 + F.shiftright(segment[(k + 1) % 4], 8 * half).bitwiseAND(0xFF)).alias("value"),
        )
        for k in range(4)
        for half in (0, 1)
    ]
    keyed = distinct.select("bits", F.explode(F.array(*keys)).alias("key")).select("bits", "key.*")
    counts = keyed.groupBy("segment", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(counts, ["segment", "value"])
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    placed = (
        shared.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bits", "segment", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")
    )
    group = ["segment", "value", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, low, high, values, owner in _groups(batches, group):
            sides = (values[owner == low], values[owner == high])
            found = []
            for at in range(0, len(sides[0]), 500):
                part = sides[0][at : at + 500]
                found += spanning_links((part, sides[1]), *close_pairs(part, sides[1], segment, distance))
            if found:
                pairs = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    ordered = placed.repartition(*group).sortWithinPartitions(*group)
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def _groups(batches: Iterator[pa.RecordBatch], names: list[str]):
    """Groups of a sorted stream of batches: segment, block numbers, fingerprints, owners."""
    rest = None
    for batch in batches:
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in (*names, "bits", "own")]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        size = len(columns[0])
        new = np.zeros(size, bool)
        for column in columns[:4]:
            new[1:] |= column[1:] != column[:-1]
        borders = [0, *np.flatnonzero(new).tolist()]
        for a, b in zip(borders, borders[1:]):
            if b - a > 1:
                yield _group(columns, a, b)
        rest = [column[borders[-1] :] for column in columns]
    if rest is not None and len(rest[0]) > 1:
        yield _group(rest, 0, len(rest[0]))


def _group(columns: list[np.ndarray], a: int, b: int) -> tuple:
    segment, _, low, high, bits, own = columns
    return int(segment[a]), int(low[a]), int(high[a]), bits[a:b].view(np.uint64), own[a:b]


def near_duplicates(docs: DataFrame, *, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over fingerprints that differ in ``distance`` bits or fewer.

    Null and wordless texts have fingerprint zero and link like any other. Repeated rows
    each give a row. A row without a ``doc_id`` gets the component of its fingerprint and
    never names one, unless no member has an id. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, words), "simhash")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash")
    components = connected_components(link_fingerprints(distinct.select("bits"), distance), "a", "b")
    linked = distinct.join(components.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, "component").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
