"""Streams: micro-batches and restarts give the batch answer, each input once."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fareway.plans import reports, warehouse
from fareway.plans.audits import raw_null_counts
from fareway.sources.extracts import parse_extract_lines
from fareway.sources.tables import read_company_spellings, read_community_areas, read_raw_trips
from fareway.streaming import jobs as S
from tests.compare import _norm


def _land(table, column, values, folder):
    """Write one Parquet file per value of ``column`` into ``folder``."""
    for v in values:
        part = table.filter(pc.equal(table[column], v))
        pq.write_table(part, f"{folder}/part-{str(v).replace('.', '_')}.parquet")


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


def test_streams_survive_restart_and_match_batch(spark, odd, workdir):
    raw = pq.read_table(f"{odd}/taxi_trips.parquet")
    years = sorted(set(raw["year"].to_pylist()))
    landing = f"{workdir}/landing"
    import os

    os.makedirs(landing)
    mapping, areas = read_company_spellings(spark, odd), read_community_areas(spark, odd)
    outs = {}

    def run_all():
        stream = S.read_raw_stream(spark, landing, max_files_per_trigger=1)
        fact_stream = S.staged_fact_stream(stream, mapping, areas)
        S.run_to_end(S.start_stage_trips(stream, mapping, f"{workdir}/staged", f"{workdir}/ck_stage"))
        S.run_to_end(S.start_trips_per_month(fact_stream, f"{workdir}/tpm", f"{workdir}/ck_tpm"))
        S.run_to_end(S.start_active_taxis_per_day(fact_stream, f"{workdir}/atd", f"{workdir}/ck_atd"))
        S.run_to_end(S.start_route_counts(fact_stream, f"{workdir}/routes", f"{workdir}/ck_routes"))
        S.run_to_end(S.start_raw_null_counts(stream, f"{workdir}/nulls", f"{workdir}/ck_nulls"))

    half = len(years) // 2
    _land(raw, "year", years[:half], landing)
    run_all()
    _land(raw, "year", years[half:], landing)
    run_all()  # restart on the same checkpoints with the remaining files

    fact = warehouse.fact_from_tables(spark, odd)
    assert _rows(spark.read.parquet(f"{workdir}/staged")) == _rows(warehouse.staged_from_tables(spark, odd))
    assert _rows(S.read_result(spark, f"{workdir}/tpm")) == _rows(reports.trips_per_month(fact))
    assert _rows(S.read_result(spark, f"{workdir}/atd")) == _rows(reports.active_taxis_per_day(fact).drop("rolling_avg_taxis_30"))
    routes = reports.route_matrix(fact).where("year = 2023").drop("year").withColumnRenamed("trips", "route_trips")
    assert _rows(S.read_result(spark, f"{workdir}/routes")) == _rows(routes)
    assert _rows(S.read_result(spark, f"{workdir}/nulls")) == _rows(raw_null_counts(read_raw_trips(spark, odd)))


def test_watermark_drops_rows_arriving_after_their_hour_closed(spark, workdir):
    import datetime as dt
    import os

    from tests.rows import areas_frame, mapping_frame, raw_frame, trip

    landing = f"{workdir}/landing"
    os.makedirs(landing)
    batches = [
        [trip(start=dt.datetime(2023, 1, 1, 8, 0)), trip(start=dt.datetime(2023, 1, 1, 8, 30))],
        [trip(start=dt.datetime(2023, 1, 1, 12, 0))],  # moves the watermark to 10:00
        [trip(start=dt.datetime(2023, 1, 1, 8, 45)), trip(start=dt.datetime(2023, 1, 1, 11, 0))],  # 8:45 is too late
        [trip(start=dt.datetime(2023, 1, 1, 16, 0))],
    ]
    for i, rows in enumerate(batches):
        raw_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{workdir}/tmp{i}")
        src = [f for f in os.listdir(f"{workdir}/tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{workdir}/tmp{i}/{src}", f"{landing}/b{i}.parquet")
        stream = S.read_raw_stream(spark, landing)
        fact_stream = S.staged_fact_stream(stream, mapping_frame(spark), areas_frame(spark))
        S.run_to_end(S.start_hourly_trips_watermarked(fact_stream, f"{workdir}/hourly", f"{workdir}/ck"))
    got = sorted((r["hour_start"].hour, r["trips"]) for r in spark.read.parquet(f"{workdir}/hourly").collect())
    assert got == [(8, 2), (11, 1), (12, 1)]


def test_stream_ingest_restart_counts_each_file_once(spark, sf001, workdir):
    import os

    lines = pq.read_table(f"{sf001}/extract_lines.parquet")
    files = sorted(set(lines["file_name"].to_pylist()))
    landing = f"{workdir}/landing"
    os.makedirs(landing)

    def run():
        stream = S.read_extract_stream(spark, landing, max_files_per_trigger=3)
        S.run_to_end(S.start_ingest_extracts(stream, f"{workdir}/raw", f"{workdir}/ck"))

    _land(lines, "file_name", files[:25], landing)
    run()
    run()  # nothing new: no batch may be repeated
    _land(lines, "file_name", files[25:], landing)
    run()
    got = S.read_ingested(spark, f"{workdir}/raw")
    parsed = parse_extract_lines(spark.read.parquet(f"{sf001}/extract_lines.parquet"))
    parsed = parsed.withColumns({
        "year": F.substring("file_name", 12, 4).cast("long"),
        "month": F.substring("file_name", 17, 2).cast("long"),
    }).where((F.year("trip_start_timestamp") == F.col("year")) & (F.month("trip_start_timestamp") == F.col("month")))
    assert _rows(got) == _rows(parsed.select(*got.columns))


def test_stream_ingest_keeps_columns_that_only_some_files_have(spark, workdir):
    import os

    import pyarrow as pa

    os.makedirs(f"{workdir}/landing")
    start = "2023-03-01T08:15:00.000"
    lines = [("taxi_trips_2023_03_1.csv", ["trip_id,trip_start_timestamp", f"a,{start}"]),
             ("taxi_trips_2023_03_2.csv", ["trip_id,trip_start_timestamp,note", f"b,{start},late", "c"])]
    for name, texts in lines:
        rows = {"file_name": [name] * len(texts), "line_number": list(range(1, len(texts) + 1)), "line": texts}
        _land(pa.table(rows), "file_name", [name], f"{workdir}/landing")
        S.run_to_end(S.start_ingest_extracts(S.read_extract_stream(spark, f"{workdir}/landing"), f"{workdir}/raw", f"{workdir}/ck"))
    got = S.read_ingested(spark, f"{workdir}/raw")
    assert sorted(tuple(r) for r in got.select("trip_id", F.coalesce("note", F.lit("-"))).collect()) == [("a", "-"), ("b", "late")]
    assert spark.read.parquet(f"{workdir}/raw/quarantine").count() == 1
