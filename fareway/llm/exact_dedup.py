"""Exact duplicates among documents, found by Grace hash tables.

Spark deals the texts out by hash, and every task puts its share into a hash table. Texts
that find no room in the table go to spill files by further bits of their hash, and each of
these files is then handled in the same way, until what is left fits. The table is Python's
``dict``: it has open addressing and compares whole texts, so equal hashes alone never make
two texts equal.

Copies that lie in the same batch of rows fall together before anything is shuffled. However
many copies a text has, a task therefore meets it once a batch at most, and the rows
themselves are never gathered by text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import attempt_name, open_to_read, open_to_write, remove_file, shared_folder, stored

#: Bytes of different texts that a table may hold.
TABLE_BYTES = 96 << 20
#: Spill files that a table's overflow is dealt to.
FANOUT = 16
#: What an entry of the table takes besides its text.
_ENTRY_BYTES = 300
_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_SPACES = re.compile(b"  +")


def normalise(text: bytes) -> bytes:
    """The text with every run of ASCII white space replaced by one space."""
    text = text.translate(_TO_SPACE)
    return _SPACES.sub(b" ", text) if b"  " in text else text


def _order(doc_id, row: int) -> tuple:
    """Smallest id first, rows without an id last, and one fixed order among equal ids."""
    return (doc_id is None, doc_id if doc_id is not None else 0, row)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows, and let equal texts of a batch share one entry that holds the text."""
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        ids, entries, first = batch["doc_id"].to_pylist(), [], {}
        for at, text in enumerate(batch["text"]):
            own = first.setdefault(normalise(text.as_py() or b""), [at, 0, at])  # its entry, copies, smallest
            own[1] += 1
            own[2] = min(own[2], at, key=lambda i: _order(ids[i], i))
            entries.append(own[0])
        texts, copies, least = ([None] * len(ids) for _ in range(3))
        for text, (at, n, smallest) in first.items():
            texts[at], copies[at], least[at] = text, n, smallest
        columns = [
            batch["doc_id"],
            pa.array(range(row, row + len(ids)), pa.int64()),
            pa.array([row + at for at in entries], pa.int64()),
            pa.array(texts, pa.binary()),
            pa.array(copies, pa.int64()),
            pa.array([None if at is None else ids[at] for at in least], batch["doc_id"].type),
            pa.array([None if at is None else row + at for at in least], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "entry", "text", "n", "keep_id", "keep_row"])
        row += len(ids)


def _groups(batches: Iterator[pa.RecordBatch], folder: str, table_bytes: int, level: int = 0) -> Iterator[pa.RecordBatch]:
    """The group of every entry: the row that stays, the number of rows and the text's digest."""
    table, held, spills = {}, 0, {}
    for batch in batches:
        overflow = {}
        for at, (entry, text, n, keep_id, keep_row) in enumerate(zip(*(column.to_pylist() for column in batch.columns))):
            group = table.get(text)
            if group is None:
                size = len(text) + _ENTRY_BYTES
                if table and held + size > table_bytes:  # all later copies are refused as well
                    overflow.setdefault(xxhash.xxh64_intdigest(text, level) % FANOUT, []).append(at)
                    continue
                held += size
                group = table[text] = [keep_id, keep_row, 0, []]
            if _order(keep_id, keep_row) < _order(*group[:2]):
                group[:2] = keep_id, keep_row
            group[2] += n
            group[3].append(entry)
        for bucket, rows in overflow.items():
            if bucket not in spills:
                address = f"{folder}/{attempt_name(f'spill-{level}-{bucket}', '.arrow')}"
                stream = open_to_write(address)
                spills[bucket] = address, stream, pa.ipc.new_stream(stream, batch.schema)
            spills[bucket][2].write_batch(batch.take(pa.array(rows)))
    for _, stream, writer in spills.values():
        writer.close()
        stream.close()
    rows = []
    for text, (keep_id, keep_row, n, entries) in table.items():
        digest = hashlib.sha256(text).hexdigest()
        for entry in entries:
            rows.append((entry, keep_id, keep_row, n, digest))
            if len(rows) == 10_000:
                yield _batch(rows, batch.schema)
                rows = []
    if rows:
        yield _batch(rows, batch.schema)
    table.clear()
    for address, _, _ in spills.values():
        with open_to_read(address) as file:
            yield from _groups(pa.ipc.open_stream(file), folder, table_bytes, level + 1)
        remove_file(address)


def _batch(rows: list[tuple], read: pa.Schema) -> pa.RecordBatch:
    kinds = {"entry": pa.int64(), "keep_id": read.field("keep_id").type, "keep_row": pa.int64(), "group_size": pa.int64(), "text_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))


def exact_duplicates(docs: DataFrame, *, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group documents whose texts are equal but for the length and kind of white space.

    Returns a row per document: ``doc_id``, ``keep_id`` (the ``doc_id`` of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). The row with
    the smallest ``doc_id`` stays; of several rows with that id, exactly one does. Rows without
    an id stay only if no copy has one, and ``keep_id`` is then null. Null texts count as empty,
    and empty texts are equal to each other. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    schema = f"doc_id {kind}, row long, entry long, text binary, n long, keep_id {kind}, keep_row long"
    rows = stored(texts.mapInArrow(_combine, schema), "exact-dedup")
    folder = shared_folder(docs.sparkSession, "exact-dedup")
    entries = rows.where("text is not null").select("entry", "text", "n", "keep_id", "keep_row").repartition("text")
    schema = f"entry long, keep_id {kind}, keep_row long, group_size long, text_sha256 string"
    groups = entries.mapInArrow(lambda batches: _groups(batches, folder, table_bytes), schema)
    joined = rows.select("doc_id", "row", "entry").join(groups, "entry")
    return joined.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, *, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The documents without those whose ``doc_id`` names a copy that does not stay. The ids
    must be unique; rows without an id stay."""
    copies = exact_duplicates(docs, table_bytes=table_bytes).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
