"""Byte-level BPE encoding by backtracking, and decoding.

A text is cut by the vocabulary's split pattern and each piece is encoded alone. Instead
of merging pairs step by step, the encoder takes the longest vocabulary token at each
position and checks it against the token before it: two tokens may stand side by side if
merging their joined bytes gives these two tokens again. A sequence whose neighbours are
all compatible is exactly what step-by-step merging gives. If no token fits, the encoder
steps back and tries a shorter one; a position found to lead nowhere is never tried again,
so the work stays linear in the piece's length.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import weakref
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from fareway.llm.text import CHUNK, map_texts

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MEMO_ENTRIES = 300_000
_NEVER = 1 << 60


def parse_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes and ranks from lines of a rank file (base64 token, space, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class _Chunks(dict):
    """Ids of chunks and of the pieces in them, encoded when first asked for."""

    def __init__(self, codec: ByteBpe):
        self.codec = weakref.proxy(codec)  # in a cycle, both would outlive their use

    def __missing__(self, chunk: str) -> bytes:
        pieces = self.codec.split.findall(chunk)
        found = b"".join([self.get(piece) or self.learn(piece) for piece in pieces])
        self[chunk] = found
        return found

    def learn(self, piece: str) -> bytes:
        ids = self.codec.encode_piece(piece.encode())
        self[piece] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.chunks = _Chunks(self)

    def merge(self, data: bytes) -> list[bytes]:
        """Step-by-step merging by lowest rank, for the short strings of the pair test."""
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < _NEVER:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get(parts[at - 1] + parts[at], _NEVER)
            if at < len(ranks):
                ranks[at] = self.ranks.get(parts[at] + parts[at + 1], _NEVER)
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens side by side."""
        pair = (left, right)
        if (known := self.compatible.get(pair)) is None:
            if len(self.compatible) > _MEMO_ENTRIES:
                self.compatible.clear()
            a, b = self.tokens[left], self.tokens[right]
            known = self.compatible[pair] = self.merge(a + b) == [a, b]
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        starts: list[list[tuple[int, int]]] = [[] for _ in piece]
        for last, match in self.automaton.iter(piece.decode("latin-1")):
            starts[last + 1 - match[0]].append(match)  # by rising length
        size, at = len(piece), 0
        usable = bytearray(b"\1") * (size + 1)
        path: list[tuple[int, int, int]] = []  # rank, length, candidates not yet tried
        left = len(starts[0])
        while at < size:
            before = path[-1][0] if path else None
            options = starts[at]
            while left:
                left -= 1
                length, rank = options[left]
                if usable[at + length] and (before is None or self.fits(before, rank)):
                    path.append((rank, length, left))
                    at += length
                    left = len(starts[at]) if at < size else 0
                    break
            else:
                if not path:
                    raise ValueError("the ranks lack a single byte that the text holds")
                usable[at] = 0
                _, length, left = path.pop()
                at -= length
        return [rank for rank, _, _ in path]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if len(self.chunks) > _MEMO_ENTRIES:
            self.chunks.clear()
        return b"".join(map(self.chunks.__getitem__, CHUNK.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class SharedCodec:
    """A codec as it travels to tasks: it's built where it is first used. As a broadcast value it
    serves all tasks of its job in a process, and frees its memory when other work begins there."""

    def __init__(self, lines: list[str], pattern: str):
        self.lines, self.pattern = lines, pattern

    @cached_property
    def codec(self) -> ByteBpe:
        return ByteBpe(parse_ranks(self.lines), self.pattern)


def read_rank_lines(spark: SparkSession, rank_file: str) -> list[str]:
    """The lines of a rank file. A vocabulary has a fixed size, about a megabyte."""
    with open(rank_file, encoding="ascii") as lines:
        return lines.read().splitlines()


def encode_documents(docs: DataFrame, rank_file: str, *, pattern: str = SPLIT, keep_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text. Per document: ``doc_id``, ``n_tokens``, SHA-256
    of the ids and of the decoded bytes, and (``keep_ids``) the ids as an array.

    A null text counts as empty and has no ids. Repeated rows, and rows without a
    ``doc_id``, each give a row of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(SharedCodec(read_rank_lines(spark, rank_file), pattern))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value.codec
        for batch in batches:
            counts, ids_sha, text_sha, ids = [], [], [], []
            for text in batch["text"]:
                found = codec.encode(text.as_py() or "")
                counts.append(len(found) // 4)
                ids_sha.append(hashlib.sha256(found).hexdigest())
                text_sha.append(hashlib.sha256(codec.decode(found)).hexdigest())
                if keep_ids:
                    ids.append(np.frombuffer(found, "<u4").astype(np.int32))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, encode, schema + ", ids array<int>" * keep_ids)
