"""Landed files: headed CSV extracts, CSV to Parquet, partitioned writes, manifests.

These are the file-level counterparts of the line-table parser in ``extracts``.
``read_csv`` reads headed CSV files of one column layout with Spark's CSV reader
(doubled quotes inside quoted fields, quoted commas and apostrophes survive); files
of mixed layouts are better landed as lines and parsed by header name per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fareway.session import configure, run_folder
from fareway.sources.tables import checked_broadcast, long_keys, rebalanced

# Markers of a missing value in non-text columns of the extracts.
NULL_MARKERS = ("", "NA")
CORRUPT_COLUMN = "_corrupt_record"


def _csv_reader(spark: SparkSession, schema: StructType | None = None):
    reader = spark.read.option("header", True).option("escape", '"').option("quote", '"').option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema).option("columnNameOfCorruptRecord", CORRUPT_COLUMN).option("enforceSchema", False)
    return reader


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, *, keep_corrupt: bool = False) -> DataFrame:
    """Read headed CSV files.

    Without ``schema`` every column is text, exactly as written (an empty field is
    ``''``). With ``schema`` columns are matched by header name and typed: text
    columns keep empty fields as ``''`` and ``NA`` as ``'NA'``; other columns read an
    empty field or ``NA`` as NULL and a value that does not parse as NULL. Columns of
    the files that the schema does not name are kept as text, after the schema's.
    A line with the wrong number of fields is dropped, or returned with its raw text
    in ``_corrupt_record`` when ``keep_corrupt``.
    """
    configure(spark)
    header = _csv_reader(spark).csv(path)
    names = header.columns
    text = StructType([StructField(n, StringType(), True) for n in names] + [StructField(CORRUPT_COLUMN, StringType(), True)])
    df = _csv_reader(spark, text).csv(path)
    wanted = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    cols = []
    for name in names:
        dtype = wanted.get(name, StringType())
        c = F.col(f"`{name}`")
        if isinstance(dtype, StringType):
            cols.append(F.coalesce(c, F.lit("")).alias(name))
        else:
            cols.append(F.when(~c.isin(list(NULL_MARKERS)), F.trim(c)).try_cast(dtype).alias(name))
    for name, dtype in wanted.items():
        if name not in names:
            cols.append(F.lit(None).cast(dtype).alias(name))
    ordered = [n for n in wanted] + [n for n in names if n not in wanted]
    # Spark only fills the corrupt-record column when it is read, so keep it in the scan.
    out = df.select(*cols, F.col(CORRUPT_COLUMN))
    if not keep_corrupt:
        out = out.where(F.col(CORRUPT_COLUMN).isNull())
    return out.select(*ordered, *([CORRUPT_COLUMN] if keep_corrupt else []))


def write_partitioned(df: DataFrame, root: str, keys: tuple[str, ...] = ("year", "month")) -> None:
    """Write under ``key=value`` folders (values as written, e.g. ``month=2``), replacing
    only the partitions present in ``df``; ``rebalance`` spreads heavy partitions."""
    configure(df.sparkSession)
    (
        rebalanced(df, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(root)
    )


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: StructType | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Convert headed CSV files to Parquet, keeping every column; returns the written
    data read back. Without ``keys`` ``dst`` must not exist yet; with ``keys`` the
    output is partitioned by them and only the partitions present are replaced."""
    df = read_csv(spark, src, schema)
    if keys:
        write_partitioned(df, dst, keys)
        return long_keys(spark.read.parquet(dst), list(keys))
    df.write.parquet(dst)
    return spark.read.parquet(dst)


def landed_file_manifest(spark: SparkSession, root: str, glob: str = "*.parquet") -> DataFrame:
    """Data files of a ``year=/month=`` table with their partition and row count, from
    the file metadata of one scan (``file_path, year, month, rows``)."""
    df = spark.read.option("pathGlobFilter", glob).parquet(root)
    out = df.groupBy(F.col("_metadata.file_path").alias("file_path"), "year", "month").agg(F.count(F.lit(1)).alias("rows"))
    return long_keys(out, ["year", "month"])


def _numbered_lines(whole: DataFrame) -> DataFrame:
    """Whole-file rows (``value``, file metadata) -> one row per line with its number.
    A final line break does not start another line; CR before LF is dropped."""
    lines = whole.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.posexplode(F.split(F.regexp_replace(F.col("value"), "\\r?\\n$", ""), "\\r?\\n", -1)).alias("_pos", "line"),
    )
    return lines.select("file_name", (F.col("_pos") + 1).cast("long").alias("line_number"), "line")


def read_extract_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Landed CSV extract files as lines (``file_name, line_number, line``), the layout
    the extract parser and ingest read.

    A large file is read in splits by several tasks. The text is stored once, in columns, with
    each line's place in its split; running sums over the splits' line counts then give exact
    line numbers, however long the file is.
    """
    configure(spark)
    text = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(path)
    stored = f"{run_folder(spark, 'extract-lines')}/lines"
    text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    ).write.parquet(stored)
    lines = spark.read.parquet(stored)
    splits = lines.groupBy("file", "split").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = lines.join(checked_broadcast(shifts), ["file", "split"])
    return numbered.select("file_name", (F.col("row") + F.col("shift")).alias("line_number"), "line")


def read_extract_file_stream(spark: SparkSession, path: str, glob: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV extract files landing under ``path`` as a stream of lines; each file arrives
    whole in one micro-batch, with its header."""
    configure(spark)
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _numbered_lines(reader.text(path, wholetext=True))
