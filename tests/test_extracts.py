"""CSV extract parsing checked against Python's csv module, line by line."""

from __future__ import annotations

import csv
import datetime as dt

import pyarrow.parquet as pq

from fareway.sources.extracts import file_manifest, malformed_lines, parse_extract_lines, split_lines
from fareway.sources.schemas import EXTRACT_TRIP_FIELDS, EXTRACT_LINE_SCHEMA
from fareway.sources.tables import read_extract_lines
from pyspark.sql import types as T


def _expected(lines_rows):
    """Brute force: parse every line with the csv module and the header of its file."""
    headers = {f: next(csv.reader([l])) for f, n, l in lines_rows if n == 1}
    good, bad = {}, {}
    for f, n, l in lines_rows:
        if n == 1:
            continue
        if l.count('"') % 2 == 1:
            bad[(f, n)] = (None, len(headers[f]))
            continue
        fields = next(csv.reader([l])) if l else [""]
        if len(fields) != len(headers[f]):
            bad[(f, n)] = (len(fields), len(headers[f]))
            continue
        rec = dict(zip(headers[f], fields))
        out = {}
        for name, dtype in EXTRACT_TRIP_FIELDS:
            v = rec.get(name)
            if isinstance(dtype, T.StringType):
                out[name] = v
            elif v is None or v in ("", "NA"):
                out[name] = None
            elif isinstance(dtype, T.TimestampType):
                out[name] = dt.datetime.fromisoformat(v)
            elif isinstance(dtype, T.LongType):
                out[name] = int(v)
            else:
                out[name] = float(v)
        good[(f, n)] = out
    return good, bad


def test_parse_matches_csv_module(spark, sf001):
    table = pq.read_table(f"{sf001}/extract_lines.parquet").to_pylist()
    rows = [(r["file_name"], r["line_number"], r["line"]) for r in table]
    good, bad = _expected(rows)
    lines = read_extract_lines(spark, sf001)
    got = {(r["file_name"], r["line_number"]): r.asDict() for r in parse_extract_lines(lines).collect()}
    assert set(got) == set(good)
    for key, want in good.items():
        have = got[key]
        for name, _ in EXTRACT_TRIP_FIELDS:
            assert have[name] == want[name], (key, name, have[name], want[name])
    got_bad = {(r["file_name"], r["line_number"]): (r["fields"], r["expected_fields"]) for r in malformed_lines(split_lines(lines)).collect()}
    assert got_bad == bad
    assert len(bad) > 0


def test_quoting_nulls_and_extra_columns(spark):
    header = "trip_id,taxi_id,trip_start_timestamp,fare,company,payment_type,meter_status"
    # Made-up lines: a quoted comma, doubled quotes, NA in text and number columns,
    # an empty text field, an open quote and a short line.
    lines = [
        ("taxi_trips_2023_01_x.csv", 1, header),
        ("taxi_trips_2023_01_x.csv", 2, 'a1,T1,2023-01-05T08:15:00.000,12.50,"Sparrow Taxi, Inc.",Cash,ok'),
        ("taxi_trips_2023_01_x.csv", 3, '"a2","NA","2023-01-05T09:00:00.000","NA","The ""Gamma"" Co","",'),
        ("taxi_trips_2023_01_x.csv", 4, 'a3,T3,2023-01-05T09:00:00.000,1,"open,Cash,ok'),
        ("taxi_trips_2023_01_x.csv", 5, "a4,T4,2023-01-05T09:00:00.000,1"),
        ("taxi_trips_2023_01_x.csv", 6, "<html><body>upstream timeout</body></html>"),
    ]
    df = spark.createDataFrame(lines, EXTRACT_LINE_SCHEMA)
    got = {r["trip_id"]: r for r in parse_extract_lines(df).collect()}
    assert set(got) == {"a1", "a2"}
    assert got["a1"]["company"] == "Sparrow Taxi, Inc." and got["a1"]["fare"] == 12.5 and got["a1"]["meter_status"] == "ok"
    assert got["a1"]["trip_start_timestamp"] == dt.datetime(2023, 1, 5, 8, 15)
    assert got["a2"]["taxi_id"] == "NA" and got["a2"]["fare"] is None
    assert got["a2"]["company"] == 'The "Gamma" Co' and got["a2"]["payment_type"] == "" and got["a2"]["meter_status"] == ""
    assert got["a2"]["trip_miles"] is None
    bad = {r["line_number"]: (r["fields"], r["expected_fields"]) for r in malformed_lines(split_lines(df)).collect()}
    assert bad == {4: (None, 7), 5: (4, 7), 6: (1, 7)}


def test_manifest(spark):
    lines = [
        ("taxi_trips_2023_01_b1.csv", 1, "h"), ("taxi_trips_2023_01_b1.csv", 2, "x"), ("taxi_trips_2023_01_b1.csv", 3, "bad"),
        ("taxi_trips_2023_11_b2.csv", 1, "h"),
        ("notes.txt", 1, "h"), ("notes.txt", 2, "x"),
    ]
    df = spark.createDataFrame(lines, EXTRACT_LINE_SCHEMA)
    got = sorted(tuple(r) for r in file_manifest(df).collect())
    assert got == [("taxi_trips_2023_01_b1.csv", 2023, 1, 2), ("taxi_trips_2023_11_b2.csv", 2023, 11, 0)]
