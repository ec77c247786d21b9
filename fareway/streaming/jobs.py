"""Streaming versions of ingest, staging and the running counters.

Every query keeps its progress (and, for aggregations, its state) in a checkpoint
folder, so a stop and restart neither loses nor repeats input:

* staging appends to a file sink, which commits each micro-batch exactly once
  through its own log;
* running counters run in complete mode; each micro-batch stores the whole current
  result as a new snapshot named by its batch id, and readers take the newest
  complete one, so replaying a batch after a restart changes nothing;
* extract ingest writes each micro-batch under ``year=Y/month=M/batch=N`` with
  dynamic partition overwrite, so a replayed batch replaces its own folders only;
* the watermarked hourly count appends finished hours to a file sink and drops
  rows arriving after the watermark has passed their hour.

State stays bounded by the output: months, days x taxis, area pairs, or one row
of null counts. On a cluster, set ``spark.sql.streaming.stateStore.providerClass``
to the RocksDB provider so that large state (days x taxis) lives off-heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from fareway.functions.expressions import month_start, to_day
from fareway.operators.filters import filter_years
from fareway.plans.models import dim_areas, fact_trips, stage_trips
from fareway.session import configure
from fareway.sources.extracts import extra_header_columns, file_month, parse_all, split_lines
from fareway.sources.schemas import EXTRACT_LINE_SCHEMA, EXTRACT_TRIP_FIELDS, RAW_TRIP_SCHEMA
from fareway.sources.tables import long_keys

Trigger = dict  # keyword arguments of DataStreamWriter.trigger


def read_raw_stream(spark: SparkSession, path: str, *, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip files landing under ``path`` as a stream (schema fixed up front)."""
    configure(spark)
    reader = spark.readStream.schema(RAW_TRIP_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_extract_stream(spark: SparkSession, path: str, *, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed extracts as a stream of line files (``file_name, line_number, line``);
    each landed file holds whole extracts, so a micro-batch sees every header it needs."""
    configure(spark)
    reader = spark.readStream.schema(EXTRACT_LINE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(writer, checkpoint: str, trigger: Trigger | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


SNAPSHOT_PREFIX = "snapshot-"


def _snapshot_result(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch writer of complete-mode results: each micro-batch stores the whole
    current result as a new snapshot folder named by its batch id. A batch replayed
    after a restart finds its complete snapshot and skips it (complete results are
    the same for the same batch), or writes beside a partial one; nothing is deleted."""

    def write(batch: DataFrame, batch_id: int) -> None:
        from fareway.sources.tables import path_exists

        spark = batch.sparkSession
        target = f"{path}/{SNAPSHOT_PREFIX}{batch_id:012d}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        if path_exists(spark, target):
            import uuid

            target = f"{target}-{uuid.uuid4().hex[:8]}"
        out = transform(batch) if transform else batch
        out.write.parquet(target)

    return write


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot written by a running counter at ``path``."""
    from fareway.sources.tables import _fs_path, path_exists

    fs, hpath = _fs_path(spark, path)
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(hpath) if st.getPath().getName().startswith(SNAPSHOT_PREFIX)
    )
    for name in reversed(names):
        if path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{path}/{name}")
    raise FileNotFoundError(f"no complete result snapshot under {path}")


# ------------------------------------------------------------------ staging


def start_stage_trips(raw_stream: DataFrame, mapping: DataFrame, out: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Stage raw rows as they arrive against the static company lookup; the staged
    rows are appended to a Parquet file sink at ``out``."""
    staged = stage_trips(raw_stream, mapping)
    return _start(staged.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def staged_fact_stream(raw_stream: DataFrame, mapping: DataFrame, areas: DataFrame) -> DataFrame:
    """Raw stream -> staged and named rows, as the fact table holds them."""
    return fact_trips(stage_trips(raw_stream, mapping), dim_areas(areas))


# ------------------------------------------------------------------ running counters


def start_trips_per_month(fact_stream: DataFrame, out: str, checkpoint: str, since: int = 2019, trigger: Trigger | None = None) -> StreamingQuery:
    """Monthly trip counts kept current; late rows for old months still count."""
    counts = filter_years(fact_stream, since).groupBy(month_start("pickup_datetime").alias("month")).agg(
        F.count("trip_id").alias("trips")
    )
    return _start(counts.writeStream.outputMode("complete").foreachBatch(_snapshot_result(out)), checkpoint, trigger)


def start_active_taxis_per_day(fact_stream: DataFrame, out: str, checkpoint: str, since: int = 2019, trigger: Trigger | None = None) -> StreamingQuery:
    """Exact distinct taxis per day kept current. The state remembers each
    (day, taxi) pair once and counts pairs per day; late rows still count."""
    pairs = filter_years(fact_stream, since).select(to_day("pickup_datetime").alias("date"), "taxi_id").dropDuplicates(["date", "taxi_id"])
    counts = pairs.groupBy("date").agg(F.count(F.lit(1)).alias("taxis"))
    return _start(counts.writeStream.outputMode("complete").foreachBatch(_snapshot_result(out)), checkpoint, trigger)


def start_route_counts(fact_stream: DataFrame, out: str, checkpoint: str, year: int = 2023, trigger: Trigger | None = None) -> StreamingQuery:
    """Route counts (pickup and dropoff area names) of one year kept current."""
    counts = filter_years(fact_stream, year, year).groupBy("pickup_community_area_name", "dropoff_community_area_name").agg(
        F.count("trip_id").alias("route_trips")
    )
    return _start(counts.writeStream.outputMode("complete").foreachBatch(_snapshot_result(out)), checkpoint, trigger)


def start_raw_null_counts(raw_stream: DataFrame, out: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """NULLs per raw column kept current: one state row of counters, unpivoted to one
    output row per column when each micro-batch stores the result."""
    cols = raw_stream.columns
    counters = raw_stream.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )

    def unpivot(batch: DataFrame) -> DataFrame:
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        return batch.select(F.expr(f"stack({len(cols)}, {stack}) AS (column_name, null_rows)"), F.col("_total").alias("total_rows")).select(
            "column_name", F.col("null_rows").cast(LongType()), F.col("total_rows").cast(LongType())
        )

    return _start(counters.writeStream.outputMode("complete").foreachBatch(_snapshot_result(out, unpivot)), checkpoint, trigger)


def start_hourly_trips_watermarked(fact_stream: DataFrame, out: str, checkpoint: str, lateness: str = "2 hours", trigger: Trigger | None = None) -> StreamingQuery:
    """Trips per pickup hour, emitted once the watermark (latest pickup seen minus
    ``lateness``) passes the end of the hour; rows arriving after that are dropped.
    Output columns: ``hour_start, hour_end, trips``; state holds only open hours."""
    hourly = (
        fact_stream.withWatermark("pickup_datetime", lateness)
        .groupBy(F.window("pickup_datetime", "1 hour").alias("w"))
        .agg(F.count("trip_id").alias("trips"))
        .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "trips")
    )
    return _start(hourly.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


# ------------------------------------------------------------------ extract ingest

INGEST_COLUMNS = [n for n, _ in EXTRACT_TRIP_FIELDS] + ["year", "month"]


def parse_batch(lines: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every data line of one micro-batch of whole extract files, parsed once, with the
    ``year`` and ``month`` its file is named for."""
    year, month = file_month(F.col("file_name"))
    split = split_lines(lines).withColumns({"year": year, "month": month}).where(F.col("year").isNotNull())
    return parse_all(split, keep=("file_name", "line_number", "year", "month"), extra_columns=extra_columns)


def batch_records(parsed: DataFrame, extra_columns: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Records and malformed lines of a parsed micro-batch. A record is kept when it starts
    inside the month its file is named for; no cap applies."""
    start = F.col("trip_start_timestamp")
    window_start = F.make_timestamp(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    inside = (start >= window_start) & (start < F.add_months(window_start, 1).cast("timestamp"))
    records = parsed.where(~F.col("malformed") & inside).select(*INGEST_COLUMNS[:-2], *extra_columns, "year", "month")
    bad = parsed.where("malformed").select("file_name", "line_number", "fields", "expected_fields", "year", "month")
    return records, bad


def start_ingest_extracts(line_stream: DataFrame, root: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Ingest extract files continuously into ``root/data`` (raw table) and
    ``root/quarantine`` (malformed lines), both under ``year=/month=/batch=``. Header
    columns beyond the known ones are kept as text."""

    def write(batch: DataFrame, batch_id: int) -> None:
        extras = tuple(extra_header_columns(batch))
        parsed = parse_batch(batch, extras).persist()
        try:
            for df, sub in zip(batch_records(parsed, extras), ("data", "quarantine")):
                (
                    df.withColumn("batch", F.lit(batch_id).cast(LongType()))
                    .hint("rebalance", "year", "month")
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("year", "month", "batch")
                    .parquet(f"{root}/{sub}")
                )
        finally:
            parsed.unpersist()

    return _start(line_stream.writeStream.foreachBatch(write), checkpoint, trigger)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The stream-ingested raw table, without its batch folders. Columns that only some
    batches had are NULL in the others."""
    table = long_keys(spark.read.option("mergeSchema", True).parquet(f"{root}/data"), ["year", "month"])
    extras = [c for c in table.columns if c not in (*INGEST_COLUMNS, "batch")]
    return table.select(*INGEST_COLUMNS[:-2], *extras, "year", "month")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, surfacing its error if it failed."""
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


__all__ = [
    "read_raw_stream",
    "read_extract_stream",
    "start_stage_trips",
    "staged_fact_stream",
    "start_trips_per_month",
    "start_active_taxis_per_day",
    "start_route_counts",
    "start_raw_null_counts",
    "start_hourly_trips_watermarked",
    "parse_batch",
    "batch_records",
    "start_ingest_extracts",
    "read_ingested",
    "run_to_end",
    "read_result",
]
