"""Token-id shards with constant-time access by document key.

A shard is one binary file: the ids of its documents back to back, then an index. The
index is a minimal perfect hash over the shard's keys. Each key hashes to one slot, which
stores a fingerprint of the key and where the document's ids begin and end, so a reader
fetches one document without searching and notices keys that the shard does not hold.

    payload     ids as little-endian unsigned 16- or 32-bit integers
    keys        int64, ascending          (for reading the shard in order)
    slots       fingerprint uint32, begin uint64, end uint64   (one per key)
    levels      bit arrays of the hash
    footer      JSON: id width and where each part lies; its length as uint32; magic

The hash takes keys level by level: a level has two bits a key, a bit is set where exactly
one key falls, and keys that collide go on to the next level. The slot of a key is the
number of set bits before its own.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import attempt_name, open_to_read, open_to_write, shared_folder
from fareway.llm.text import CHUNK, by_size, map_texts

MAGIC = b"TOKSHRD1"
END_OF_DOCUMENT = 2
_SLOT = np.dtype([("fingerprint", "<u4"), ("begin", "<u8"), ("end", "<u8")])
_MEMO_ENTRIES = 1_000_000


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys (the splitmix finaliser)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash of distinct integer keys onto 0 .. n-1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = []  # per level: set bits before each byte, all earlier levels included
        total = 0
        for bits in levels:
            counts = np.bitwise_count(bits).astype(np.int64)
            self.before.append(total + np.cumsum(counts) - counts)
            total += int(counts.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 8 * (len(keys) // 4 + 1)
            place = mix(keys, len(levels)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[place.astype(np.int64)]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for keys outside the set."""
        found = np.full(len(keys), -1, np.int64)
        open_keys = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = (mix(keys[open_keys], level) % np.uint64(8 * len(bits))).astype(np.int64)
            byte, bit = place >> 3, (place & 7).astype(np.uint8)
            hit = (bits[byte] >> bit) & 1 == 1
            below = np.bitwise_count(bits[byte] & ((np.uint8(1) << bit) - np.uint8(1)))
            found[open_keys[hit]] = (self.before[level][byte] + below)[hit]
            open_keys = open_keys[~hit]
        return found


def write_shard(address: str, documents: Iterator[tuple[int, bytes]], width: int) -> tuple[int, int]:
    """Write (key, id bytes) pairs, given in ascending key order, as one shard. Documents
    that repeat a key lie together and are read together. Returns documents and ids."""
    keys, ends, at = [], [], 0
    with open_to_write(address) as out:
        for key, ids in documents:
            out.write(ids)
            at += len(ids)
            keys.append(key)
            ends.append(at)
        all_keys, end = np.array(keys, np.int64), np.array(ends, np.uint64)
        distinct, first, repeats = np.unique(all_keys, return_index=True, return_counts=True)
        hashed = PerfectHash.build(distinct)
        slots = np.zeros(len(distinct), _SLOT)
        own = hashed.slots(distinct)
        slots["fingerprint"][own] = (mix(distinct, 1000) >> np.uint64(32)).astype(np.uint32)
        slots["begin"][own] = np.concatenate([[0], end[:-1]]).astype(np.uint64)[first] if len(end) else []
        slots["end"][own] = end[first + repeats - 1] if len(end) else []
        footer = {"width": width, "payload": at, "documents": len(keys), "slots": len(slots), "levels": [len(x) for x in hashed.levels]}
        for part in (all_keys, end, slots, *hashed.levels):
            out.write(part.tobytes())
        tail = json.dumps(footer).encode()
        out.write(tail + len(tail).to_bytes(4, "little") + MAGIC)
    return len(keys), at // width


class ShardReader:
    """Reads single documents of a shard by key; only the index is held in memory."""

    def __init__(self, address: str):
        self.file = open_to_read(address)
        size = self.file.size()
        self.file.seek(size - 12)
        length, magic = int.from_bytes(self.file.read(4), "little"), self.file.read(8)
        if magic != MAGIC:
            raise ValueError(f"{address} is not a token shard")
        self.file.seek(size - 12 - length)
        footer = json.loads(self.file.read(length))
        self.width = footer["width"]
        self.file.seek(footer["payload"])
        self.keys = np.frombuffer(self.file.read(8 * footer["documents"]), "<i8")
        self.ends = np.frombuffer(self.file.read(8 * footer["documents"]), "<u8")
        self.table = np.frombuffer(self.file.read(_SLOT.itemsize * footer["slots"]), _SLOT)
        self.hash = PerfectHash([np.frombuffer(self.file.read(n), np.uint8) for n in footer["levels"]])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte ranges of the keys' ids; -1 for keys that the shard does not hold."""
        slots = self.hash.slots(keys)
        if not len(self.table):
            return slots, slots
        rows = self.table[slots]
        known = (slots >= 0) & (rows["fingerprint"] == (mix(keys, 1000) >> np.uint64(32)).astype(np.uint32))
        return np.where(known, rows["begin"].astype(np.int64), -1), np.where(known, rows["end"].astype(np.int64), -1)

    def ids(self, key: int) -> np.ndarray | None:
        """The ids stored under ``key``, or None."""
        begin, end = self.find(np.array([key], np.int64))
        return None if begin[0] < 0 else np.frombuffer(self.read(int(begin[0]), int(end[0])), f"<u{self.width}")

    def read(self, begin: int, end: int) -> bytes:
        self.file.seek(begin)
        return self.file.read(end - begin)


class _ChunkIds:
    """Ids of texts, encoding each distinct chunk once per worker process."""

    def __init__(self, tokenizer_file: str, width: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.width, self.memo = width, {}
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a byte-level token has a character a byte
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(self, texts: list[str]) -> list[bytes]:
        chunks = [CHUNK.findall(text) for text in texts]
        if len(self.memo) > _MEMO_ENTRIES:
            self.memo.clear()
        known = self.memo
        new = [chunk for chunk in set().union(*chunks) if chunk not in known]
        words = [chunk for chunk in new if chunk[0] == " " and chunk.strip()]
        self._learn_joined(words)
        rest = [chunk for chunk in new if chunk not in known]
        for chunk, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[chunk] = np.array(found.ids, f"<u{self.width}").tobytes()
        return [b"".join(map(known.__getitem__, own)) for own in chunks]

    def _learn_joined(self, words: list[str]) -> None:
        """Encode words that each begin with a space in one call, which costs half of a call
        each, and cut the ids where the words' bytes end. No token crosses such a border."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, np.int64)
        ends = np.cumsum(self.sizes[ids])
        borders = np.cumsum([len(word.encode()) for word in words])
        cuts = np.searchsorted(ends, borders)
        if not len(ids) or cuts[-1] >= len(ends) or (ends[cuts] != borders).any():
            return  # not a byte-level vocabulary: the words are encoded one by one
        raw, cuts = ids.astype(f"<u{self.width}").tobytes(), ((cuts + 1) * self.width).tolist()
        self.memo.update((word, raw[a:b]) for word, a, b in zip(words, [0, *cuts], cuts))


_ENCODERS: dict[tuple[str, int], _ChunkIds] = {}


def text_encoder(tokenizer_file: str, width: int) -> _ChunkIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
    key = (tokenizer_file, width)
    if key not in _ENCODERS:
        _ENCODERS[key] = _ChunkIds(tokenizer_file, width)
    return _ENCODERS[key]


def id_width(tokenizer_file: str) -> int:
    """Bytes an id takes: two while the vocabulary fits."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 2**16 else 4


def write_token_shards(
    docs: DataFrame, tokenizer_file: str, *, end_id: int = END_OF_DOCUMENT, shards: int | None = None
) -> list[dict]:
    """Encode every text and write the ids as shards in ascending ``doc_id`` order.

    A null text counts as empty: it holds the end id alone. Documents that share a
    ``doc_id`` are all written, side by side. Rows without a ``doc_id`` have no key and
    are left out. Other columns are ignored. Returns one entry per shard (its address,
    documents, ids, and the ids of all shards before it), in key order.
    """
    spark = docs.sparkSession
    width, folder = id_width(tokenizer_file), shared_folder(spark, "token-shards")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, width)
        end = end_id.to_bytes(width, "little")
        firsts = []

        def documents():
            for batch in batches:
                firsts[:] = firsts or [batch["doc_id"][0].as_py()]
                for keys, texts in by_size(batch):
                    for key, ids in zip(keys, encoder.encode(texts)):
                        yield key, ids + end

        address = f"{folder}/{attempt_name('ids', '.tok')}"
        n, ids = write_shard(address, documents(), width)
        if n:
            yield pa.RecordBatch.from_pylist([{"first": firsts[0], "address": address, "documents": n, "ids": ids}])

    keyed = docs.where(F.col("doc_id").isNotNull()).withColumn("doc_id", F.col("doc_id").cast("long"))
    count = shards or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = keyed.select("doc_id", "text").repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id")
    written = map_texts(ranged, write, "first long, address string, documents long, ids long").collect()
    written.sort(key=lambda row: row["first"])
    starts = accumulate((row["ids"] for row in written), initial=0)
    return [row.asDict() | {"start": start} for row, start in zip(written, starts)]


def read_token_digests(spark, shards: list[dict]) -> DataFrame:
    """Look up every document of the shards through their index. Per document: its key,
    the ids before it in the whole set, its number of ids, and the CRC-32 of the ids as
    little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, start in zip(batch["address"].to_pylist(), batch["start"].to_pylist()):
                shard = ShardReader(address)
                width = shard.width
                begin, end = shard.find(shard.keys)
                if (begin < 0).any():
                    raise ValueError(f"{address}: its index misses keys that it stores")
                # a repeated key's range holds all its documents: take each one's own part
                own_end = shard.ends.astype(np.int64)
                own_begin = np.maximum(begin, np.concatenate([[0], own_end[:-1]]))
                own_end = np.minimum(end, own_end)
                rows = []
                for key, a, b in zip(shard.keys.tolist(), own_begin.tolist(), own_end.tolist()):
                    ids = np.frombuffer(shard.read(a, b), f"<u{width}").astype("<u4")
                    rows.append((key, start + a // width, len(ids), zlib.crc32(ids)))
                for i in range(0, len(rows), 10_000):
                    columns = zip(*rows[i : i + 10_000])
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not shards:
        return spark.createDataFrame([], schema)
    listed = spark.createDataFrame([(s["address"], s["start"]) for s in shards], "address string, start long")
    return listed.repartition(len(shards)).mapInArrow(read, schema)
