"""Cutting texts into words and space-led chunks, and running functions over text batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space by the Unicode property, which is what the tokenizers' \s means.
_SPACE = "\t-\r \x85\xa0  -     　"

# An optional space with the non-space run behind it, or white space alone. Tokenizers that
# let a token begin with at most one space never join text across these chunks, so each
# distinct chunk needs encoding only once.
CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and all else untouched."""
    return text.lower().split()


def map_texts(
    docs: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str, *more: str
) -> DataFrame:
    """Run ``function`` over Arrow batches of ``doc_id``, ``text`` and the columns in ``more``."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *more).mapInArrow(function, schema)


def by_size(batch: pa.RecordBatch, most: int = 1_000_000) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts (null: empty) of a batch in runs of about ``most`` characters, so that
    what a function makes of a run stays small however long the texts are."""
    keys, texts, size = [], [], 0
    for key, text in zip(batch["doc_id"], batch["text"]):
        keys.append(key.as_py())
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= most:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts
