"""Landing monthly CSV extracts as a partitioned raw trip table.

One lazy plan parses every requested month at once (no per-month loop):

1. the span ``[start, end)`` is cut into whole calendar months; a trailing partial
   month is no window;
2. lines of files whose name falls on a window are split and typed by header name
   (``fareway.sources.extracts``); malformed lines go to a quarantine table;
3. a record belongs to its file's window only if its start lies inside the window;
4. a window holding more than ``cap`` rows keeps its first ``cap`` rows by start time,
   then trip id; the per-window counts and drops are reported;
5. rows are written under ``year=Y/month=M`` with dynamic partition overwrite, so a
   rerun replaces exactly the span's months and leaves every other month untouched,
   and a restart after a failed run rewrites each window once.

The text is parsed once: every line of the span's files, with its typed columns
and its quarantine columns, is written as Parquet into the run's folder, and the
cap, the raw table and the quarantine read that copy.

The cap never sorts a whole month in one task. A per-window count decides which
windows are over the cap at all; rows of those windows are ranked by a range
partitioning on (start, trip id), a sort inside each partition and per-partition
offsets, so the work spreads evenly however the rows of a month are distributed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from fareway.session import configure, run_folder
from fareway.sources.extracts import extra_header_columns, file_month, parse_all, split_lines
from fareway.sources.files import write_partitioned
from fareway.sources.schemas import EXTRACT_TRIP_FIELDS
from fareway.sources.tables import MAX_BROADCAST_ROWS, long_keys, partition_keys, path_exists, register_table

# Rows the source delivers at most per monthly extract.
DEFAULT_CAP = 3_000_000

CAP_REPORT_SCHEMA = StructType(
    [
        StructField("year", LongType(), False),
        StructField("month", LongType(), False),
        StructField("rows", LongType(), False),
        StructField("kept", LongType(), False),
        StructField("overflow", LongType(), False),
    ]
)


def month_windows(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Whole calendar months ``[m, m+1)`` inside ``[start, end)``.

    ``start`` must be the first day of a month; a trailing partial month is dropped.
    """
    if isinstance(start, dt.datetime):
        start = start.date()
    if isinstance(end, dt.datetime):
        end = end.date()
    if start.day != 1:
        raise ValueError(f"span start {start} is not the first day of a month")
    out = []
    cur = start
    while True:
        nxt = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
        if nxt > end:
            break
        out.append((cur, nxt))
        cur = nxt
    return out


def windows_frame(spark: SparkSession, windows: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """The windows as a small relation: ``year, month, window_start, window_end``."""
    rows = [(w0.year, w0.month, w0, w1) for w0, w1 in windows]
    schema = StructType(
        [
            StructField("year", LongType(), False),
            StructField("month", LongType(), False),
            StructField("window_start", DateType(), False),
            StructField("window_end", DateType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def landed_span(lines: DataFrame) -> tuple[dt.date, dt.date]:
    """The first day of the earliest month that has a file, and the day after the latest
    one's last. Without files the span is empty."""
    year, month = file_month(F.col("file_name"))
    months = year * 12 + month - 1
    low, high = lines.agg(F.min(months), F.max(months)).first()
    if low is None:
        return dt.date(1970, 1, 1), dt.date(1970, 1, 1)
    return tuple(dt.date(int(n) // 12, int(n) % 12 + 1, 1) for n in (low, high + 1))


def extract_range(df: DataFrame, start_col: str = "trip_start_timestamp") -> DataFrame:
    """Keep records starting inside their window ``[window_start, window_end)``; a NULL
    start is inside no window."""
    ts = F.col(start_col)
    return df.where((ts >= F.col("window_start").cast("timestamp")) & (ts < F.col("window_end").cast("timestamp")))


def window_lines(lines: DataFrame, windows: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every data line of the windows' files, parsed once: typed columns, the window
    (``year, month, window_start, window_end``) and the quarantine columns
    (``malformed, fields, expected_fields``). ``windows`` is a small relation (one
    row per month of the span) and is broadcast."""
    year, month = file_month(F.col("file_name"))
    tagged = lines.withColumns({"year": year, "month": month}).join(F.broadcast(windows), ["year", "month"], "left_semi")
    split = split_lines(tagged.drop("year", "month"))
    split = split.withColumns({"year": file_month(F.col("file_name"))[0], "month": file_month(F.col("file_name"))[1]})
    parsed = parse_all(split, keep=("file_name", "line_number", "year", "month"), extra_columns=extra_columns)
    return parsed.join(F.broadcast(windows), ["year", "month"], "inner")


def split_window_lines(parsed: DataFrame, extra_columns: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Records starting inside their window, and the malformed lines, of parsed lines."""
    columns = RAW_OUTPUT_COLUMNS[:-2] + list(extra_columns) + ["year", "month"]
    records = extract_range(parsed.where(~F.col("malformed"))).select(*columns, "file_name", "line_number")
    bad = parsed.where(F.col("malformed")).select(
        "file_name", "line_number", "fields", "expected_fields", "year", "month"
    )
    return records, bad


# Rows per range partition when ranking the rows of months over the cap.
RANK_PARTITION_ROWS = 2_000_000


def cap_rows_per_window(
    records: DataFrame, cap: int | None = DEFAULT_CAP, rows_per_partition: int = RANK_PARTITION_ROWS, over_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Apply the per-window row cap; returns ``(kept rows, report)``.

    The report has one row per window holding rows: ``year, month, rows, kept,
    overflow``. Rows are counted per window first (a tiny result, one row per month);
    windows under the cap pass untouched and nothing is sorted.

    Rows of windows over the cap get their exact rank by start time, then trip id,
    without gathering a window in one task: they are range-partitioned on that order
    (about ``rows_per_partition`` rows per task), sorted within each partition and
    numbered there; the first number and row count of every (partition, window) form
    a small table whose running sums turn local numbers into ranks in the window. The
    numbered rows are stored once and both steps read that copy: range partitioning
    samples its bounds anew in each run, so numbers of two runs would not match.

    With ``over_path``, the rows over the cap are written there by year and month, so
    that none is lost. ``cap=None`` keeps all rows.
    """
    spark = records.sparkSession
    counts = [(r["year"], r["month"], r["rows"]) for r in records.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows")).collect()]
    report = spark.createDataFrame(
        [(y, m, n, n if cap is None else min(n, cap), 0 if cap is None else max(0, n - cap)) for y, m, n in counts], CAP_REPORT_SCHEMA
    )
    over = [(y, m) for y, m, n in counts if cap is not None and n > cap]
    if not over:
        return records, report

    over_rows = sum(n for _, _, n in counts if n > cap)
    over_df = F.broadcast(spark.createDataFrame(over, "year long, month long"))
    order = [F.col("year"), F.col("month"), F.asc_nulls_last("trip_start_timestamp"), F.asc_nulls_last("trip_id")]
    in_over = records.join(over_df, ["year", "month"], "left_semi")
    parts = max(1, -(-over_rows // rows_per_partition))
    numbered = (
        in_over.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    )
    numbered_path = run_folder(spark, "ingest-cap")
    numbered.write.parquet(numbered_path)
    numbered = spark.read.schema(numbered.schema).parquet(numbered_path)
    per_part = numbered.groupBy("_part", "year", "month").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("year", "month").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One offset row per (range partition, window). Range partitions are contiguous in
    # (year, month) order, so there are at most parts + windows such rows: a bound
    # known before running anything, which decides whether the offsets are broadcast.
    offsets = offsets.select("_part", "year", "month", "_first", "_offset")
    if parts + len(over) <= MAX_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    ranked = numbered.join(offsets, ["_part", "year", "month"])
    rank = F.col("_offset") + (F.col("_id") - F.col("_first")) + 1
    kept_over = ranked.where(rank <= cap).select(*records.columns)
    if over_path:
        write_partitioned(ranked.where(rank > cap).select(*records.columns), over_path)
    under = records.join(over_df, ["year", "month"], "left_anti")
    return under.unionByName(kept_over), report


@dataclass
class IngestResult:
    table: DataFrame  # the registered raw table, read back
    cap_report: DataFrame  # per-window rows, kept and overflow
    quarantine: DataFrame  # malformed lines of the ingested files
    path: str
    run_id: str = ""


RAW_OUTPUT_COLUMNS = [n for n, _ in EXTRACT_TRIP_FIELDS] + ["year", "month"]


def ingest_trip_extracts(
    spark: SparkSession,
    lines: DataFrame,
    start: dt.date,
    end: dt.date,
    root: str,
    *,
    cap: int | None = DEFAULT_CAP,
    table_name: str = "taxi_raw",
) -> IngestResult:
    """Land the extracts of the span's whole months as a partitioned raw table.

    ``root`` holds ``data/`` (the raw table, ``year=Y/month=M`` folders, month not
    zero-padded; header columns beyond the known raw schema are kept as text),
    ``quarantine/run=<id>/`` (this run's malformed lines with file name and line
    number, by month), ``cap_report/run=<id>/`` (this run's per-window counts) and
    ``over_cap/run=<id>/`` (this run's rows over the cap, if any). A month of the span
    that gets no rows reads as empty afterwards, whatever it held before.
    """
    configure(spark)
    windows = month_windows(start, end)
    import time

    run_id = f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    data_path = f"{root}/data"
    # Quarantine and cap report are kept per run, so each run's are exactly its own.
    bad_path, report_path = f"{root}/quarantine/run={run_id}", f"{root}/cap_report/run={run_id}"
    if windows:
        wdf = windows_frame(spark, windows)
        # Parse the text once into a Parquet copy in this run's folder; the window
        # counts, the cap, the raw table and the quarantine all read that copy.
        extras = tuple(extra_header_columns(lines))
        parsed_path = f"{root}/_parsed/{uuid.uuid4().hex}"
        try:
            window_lines(lines, wdf, extras).write.parquet(parsed_path)
            records, bad = split_window_lines(spark.read.parquet(parsed_path), extras)
            kept, report = cap_rows_per_window(records, cap, over_path=f"{root}/over_cap/run={run_id}")
            columns = RAW_OUTPUT_COLUMNS[:-2] + list(extras) + ["year", "month"]
            write_partitioned(kept.select(*columns), data_path)
            write_partitioned(bad, bad_path)
            write_partitioned(report, report_path)
        finally:
            # The parsed copy was made by this run; it goes whether or not the run succeeded.
            _remove_own_folder(spark, parsed_path)
    else:
        report = spark.createDataFrame([], CAP_REPORT_SCHEMA)
    table = _read_back(spark, table_name, data_path)
    if windows and _exists(spark, data_path):
        filled = {(r["year"], r["month"]) for r in report.collect()}
        emptied = [w for w in windows if (w[0].year, w[0].month) not in filled]
        table = _empty_months(spark, table, table_name, data_path, [(w[0].year, w[0].month) for w in emptied])
    quarantine = _read_or_empty(spark, bad_path, "file_name string, line_number long, fields long, expected_fields long, year long, month long")
    return IngestResult(table=table, cap_report=report, quarantine=quarantine, path=root, run_id=run_id)


def _read_back(spark: SparkSession, name: str, path: str) -> DataFrame:
    if not _exists(spark, path):
        from fareway.sources.schemas import EXTRACT_TRIP_SCHEMA

        return spark.createDataFrame([], EXTRACT_TRIP_SCHEMA)
    if not partition_keys(spark, path):  # no span has produced rows yet
        from fareway.sources.schemas import EXTRACT_TRIP_SCHEMA

        return spark.createDataFrame([], EXTRACT_TRIP_SCHEMA)
    table = register_table(spark, name, path)
    rest = [c for c in table.columns if c not in ("year", "month")]
    return long_keys(table, ["year", "month"]).select(*rest, "year", "month")


def _empty_months(spark: SparkSession, table: DataFrame, name: str, path: str, months: list[tuple[int, int]]) -> DataFrame:
    """Overwrite re-ingested months that got no rows with nothing. Writing partitions
    replaces only months that have rows, so these would keep their earlier ones."""
    held = [(y, m) for y, m in months if _exists(spark, f"{path}/year={y}/month={m}")]
    nothing = spark.createDataFrame([], table.drop("year", "month").schema)
    for year, month in held:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (year={year}, month={month}) SELECT * FROM {{nothing}}", nothing=nothing)
    return _read_back(spark, name, path) if held else table


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned side table; a run that wrote no rows leaves no files."""
    if partition_keys(spark, path):
        return long_keys(spark.read.parquet(path), ["year", "month"])
    return spark.createDataFrame([], schema)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created (never a path given by the caller)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


__all__ = [
    "DEFAULT_CAP",
    "IngestResult",
    "month_windows",
    "windows_frame",
    "extract_range",
    "window_lines",
    "split_window_lines",
    "cap_rows_per_window",
    "ingest_trip_extracts",
]
