"""Ingest: month windows, cap, partition layout, reruns and re-ingest."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fareway.sources.extracts import parse_extract_lines
from fareway.sources.ingest import ingest_trip_extracts, month_windows
from fareway.sources.schemas import EXTRACT_LINE_SCHEMA
from fareway.sources.tables import read_extract_lines

# Made-up extract files for the tests: a short header and one-line trips.
HEADER = "trip_id,taxi_id,trip_start_timestamp,trip_end_timestamp,fare,company"


def _lines(spark, files):
    rows = []
    for name, data in files.items():
        rows.append((name, 1, HEADER))
        rows += [(name, i + 2, line) for i, line in enumerate(data)]
    return spark.createDataFrame(rows, EXTRACT_LINE_SCHEMA)


def _line(tid, start):
    return f"{tid},T1,{start},{start},10.0,Alpha Cab"


def test_month_windows():
    assert month_windows(dt.date(2019, 1, 1), dt.date(2019, 3, 15)) == [
        (dt.date(2019, 1, 1), dt.date(2019, 2, 1)),
        (dt.date(2019, 2, 1), dt.date(2019, 3, 1)),
    ]
    assert month_windows(dt.date(2019, 1, 1), dt.date(2019, 1, 20)) == []
    with pytest.raises(ValueError):
        month_windows(dt.date(2019, 1, 15), dt.date(2019, 3, 1))


def test_windows_boundaries_and_cap(spark, workdir):
    files = {
        "taxi_trips_2019_01_a.csv": [
            _line("j1", "2019-01-03T10:00:00.000"),
            _line("j2", "2019-01-02T10:00:00.000"),
            _line("j3", "2019-01-02T10:00:00.000"),
            _line("j-late", "2019-02-01T00:00:00.000"),  # starts outside its file's month
        ],
        "taxi_trips_2019_02_a.csv": [_line("f1", "2019-02-01T00:00:00.000")],
        "taxi_trips_2019_03_a.csv": [_line("m1", "2019-03-02T00:00:00.000")],
    }
    result = ingest_trip_extracts(spark, _lines(spark, files), dt.date(2019, 1, 1), dt.date(2019, 3, 15), f"{workdir}/raw", cap=2)
    got = sorted((r["year"], r["month"], r["trip_id"]) for r in result.table.collect())
    assert got == [(2019, 1, "j2"), (2019, 1, "j3"), (2019, 2, "f1")]
    report = sorted(tuple(r) for r in result.cap_report.collect())
    assert report == [(2019, 1, 3, 2, 1), (2019, 2, 1, 1, 0)]
    assert sorted(os.listdir(f"{workdir}/raw/data/year=2019")) == ["month=1", "month=2"]


def test_cap_breaks_ties_by_trip_id(spark, workdir):
    files = {"taxi_trips_2019_01_a.csv": [_line(t, "2019-01-02T10:00:00.000") for t in ["c", "a", "b", "d"]]}
    result = ingest_trip_extracts(spark, _lines(spark, files), dt.date(2019, 1, 1), dt.date(2019, 2, 1), f"{workdir}/raw", cap=3)
    assert sorted(r["trip_id"] for r in result.table.collect()) == ["a", "b", "c"]


def test_ingest_equals_parse_inside_windows(spark, sf001, workdir):
    lines = read_extract_lines(spark, sf001)
    result = ingest_trip_extracts(spark, lines, dt.date(2018, 1, 1), dt.date(2024, 1, 1), f"{workdir}/raw")
    parsed = parse_extract_lines(lines).collect()
    expected = 0
    for r in parsed:
        y, m = int(r["file_name"][11:15]), int(r["file_name"][16:18])
        s = r["trip_start_timestamp"]
        expected += s is not None and (s.year, s.month) == (y, m)
    assert result.table.count() == expected
    assert result.quarantine.count() > 0


def test_reingest_replaces_only_its_months_and_is_idempotent(spark, workdir):
    first = {
        "taxi_trips_2019_01_a.csv": [_line("j1", "2019-01-03T10:00:00.000")],
        "taxi_trips_2019_02_a.csv": [_line("f1", "2019-02-03T10:00:00.000")],
    }
    root = f"{workdir}/raw"
    ingest_trip_extracts(spark, _lines(spark, first), dt.date(2019, 1, 1), dt.date(2019, 3, 1), root)
    second = {
        "taxi_trips_2019_01_a.csv": [_line("j-new", "2019-01-04T10:00:00.000")],
        "taxi_trips_2019_02_a.csv": [_line("f-new", "2019-02-04T10:00:00.000"), _line("f-new2", "2019-02-05T10:00:00.000")],
    }
    for _ in range(2):
        result = ingest_trip_extracts(spark, _lines(spark, second), dt.date(2019, 2, 1), dt.date(2019, 3, 1), root)
        got = sorted(r["trip_id"] for r in result.table.collect())
        assert got == ["f-new", "f-new2", "j1"]


def test_cap_rank_spans_many_range_partitions(spark):
    """Ranks stay exact when a capped month is spread over many range partitions,
    including one start instant that holds most of the month."""
    import random

    from fareway.sources.ingest import cap_rows_per_window
    from fareway.sources.schemas import EXTRACT_TRIP_SCHEMA

    rng = random.Random(7)
    base = dt.datetime(2019, 1, 1)
    rows = []
    for i in range(3000):
        hot = i % 3 != 0
        start = base + dt.timedelta(hours=5) if hot else base + dt.timedelta(minutes=rng.randrange(40_000))
        rows.append({"trip_id": f"{rng.randrange(10**6):06d}", "trip_start_timestamp": start, "year": 2019, "month": 1})
    rows += [{"trip_id": f"f{i}", "trip_start_timestamp": base.replace(month=2), "year": 2019, "month": 2} for i in range(10)]
    names = EXTRACT_TRIP_SCHEMA.fieldNames()
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], EXTRACT_TRIP_SCHEMA)
    kept, report = cap_rows_per_window(df, cap=1234, rows_per_partition=97)
    got = sorted((r["trip_start_timestamp"], r["trip_id"]) for r in kept.where("month = 1").collect())
    want = sorted((r["trip_start_timestamp"], r["trip_id"]) for r in rows if r["month"] == 1)[:1234]
    assert got == want
    assert kept.where("month = 2").count() == 10
    assert sorted(tuple(r) for r in report.collect()) == [(2019, 1, 3000, 1234, 1766), (2019, 2, 10, 10, 0)]


def test_unknown_extra_column_is_kept(spark, workdir):
    header = HEADER + ",dispatch_note"
    rows = [("taxi_trips_2019_01_a.csv", 1, header), ("taxi_trips_2019_01_a.csv", 2, _line("e1", "2019-01-03T10:00:00.000") + ",hello"),
            ("taxi_trips_2019_02_a.csv", 1, HEADER), ("taxi_trips_2019_02_a.csv", 2, _line("e2", "2019-02-03T10:00:00.000"))]
    lines = spark.createDataFrame(rows, EXTRACT_LINE_SCHEMA)
    result = ingest_trip_extracts(spark, lines, dt.date(2019, 1, 1), dt.date(2019, 3, 1), f"{workdir}/raw")
    got = {r["trip_id"]: r["dispatch_note"] for r in result.table.collect()}
    assert got == {"e1": "hello", "e2": None}
    assert result.table.columns[-3:] == ["dispatch_note", "year", "month"]


def test_span_without_whole_month_writes_nothing(spark, workdir):
    files = {"taxi_trips_2019_01_a.csv": [_line("j1", "2019-01-03T10:00:00.000")]}
    result = ingest_trip_extracts(spark, _lines(spark, files), dt.date(2019, 1, 1), dt.date(2019, 1, 20), f"{workdir}/raw")
    assert result.table.count() == 0 and result.cap_report.count() == 0


def test_cap_keeps_exactly_the_first_rows_each_time(spark, workdir):
    """Enough stored rows that range partitioning samples its bounds."""
    from pyspark.sql import functions as F

    from fareway.sources.ingest import cap_rows_per_window

    path = f"{workdir}/many"
    start = F.timestamp_seconds(F.lit(1_546_300_800) + F.pmod(F.xxhash64("id"), F.lit(50_000)))
    made = spark.range(600_000).select(F.sha1(F.col("id").cast("string")).alias("trip_id"), start.alias("trip_start_timestamp"), F.lit(2019).cast("long").alias("year"), F.lit(1).cast("long").alias("month"))
    made.write.parquet(path)
    rows = spark.read.parquet(path)
    digest = lambda df: tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(trip_id))")).first())
    want = digest(rows.orderBy("trip_start_timestamp", "trip_id").limit(200_000))
    for run in range(3):
        over = f"{workdir}/over{run}"
        kept, _ = cap_rows_per_window(rows, cap=200_000, rows_per_partition=50_000, over_path=over)
        assert digest(kept) == want
        assert spark.read.parquet(over).count() == 400_000
    assert cap_rows_per_window(rows, cap=None)[0].count() == 600_000


def test_month_without_good_rows_reads_as_empty_and_extra_columns_stay(spark, workdir):
    header = HEADER + ",dispatch_note"
    first = [("taxi_trips_2019_01_a.csv", 1, HEADER), ("taxi_trips_2019_01_a.csv", 2, _line("j1", "2019-01-03T10:00:00.000")),
             ("taxi_trips_2019_02_a.csv", 1, header), ("taxi_trips_2019_02_a.csv", 2, _line("f1", "2019-02-03T10:00:00.000") + ",hello"),
             ("taxi_trips_2019_03_a.csv", 1, HEADER), ("taxi_trips_2019_03_a.csv", 2, _line("m1", "2019-03-03T10:00:00.000"))]
    root = f"{workdir}/raw"
    ingest_trip_extracts(spark, spark.createDataFrame(first, EXTRACT_LINE_SCHEMA), dt.date(2019, 1, 1), dt.date(2019, 4, 1), root)
    again = _lines(spark, {"taxi_trips_2019_01_a.csv": [_line("late", "2019-05-03T10:00:00.000")], "taxi_trips_2019_03_a.csv": [_line("m2", "2019-03-04T10:00:00.000")]})
    ingest_trip_extracts(spark, again, dt.date(2019, 1, 1), dt.date(2019, 2, 1), root)
    result = ingest_trip_extracts(spark, again, dt.date(2019, 3, 1), dt.date(2019, 4, 1), root)
    assert {r["trip_id"]: r["dispatch_note"] for r in result.table.collect()} == {"f1": "hello", "m2": None}
