"""Tables and binary files that jobs keep in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fareway.session import run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back. Later steps start
    from the files, so a lost executor costs no recomputation of what came before."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for binary files, as an address every executor can open."""
    path = run_folder(spark, purpose)
    return path if "://" in path else path.replace("file:/", "file:///", 1) if path.startswith("file:/") else f"file://{path}"


def attempt_name(stem: str, suffix: str) -> str:
    """A file name no other attempt of the same task uses. Readers take only files that
    a finished task reported, so leftovers of failed attempts are never read."""
    context = TaskContext.get()
    part = context.partitionId() if context else 0
    return f"{stem}-{part:06d}-{uuid.uuid4().hex[:12]}{suffix}"


def open_to_write(address: str):
    """A binary stream that creates ``address`` and its folder."""
    store, path = fs.FileSystem.from_uri(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_to_read(address: str):
    """A seekable binary file."""
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)


def remove_file(address: str) -> None:
    """Delete a file that this task wrote itself."""
    store, path = fs.FileSystem.from_uri(address)
    store.delete_file(path)
