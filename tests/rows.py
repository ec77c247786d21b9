"""Small hand-built raw tables for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareway.sources.schemas import COMMUNITY_AREAS_SCHEMA, COMPANY_SPELLINGS_SCHEMA, RAW_TRIP_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)


def nanos(ts: dt.datetime) -> int:
    delta = ts - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000_000 + delta.microseconds * 1000


_counter = [0]


def trip(**overrides) -> dict:
    """One valid raw trip (taxi T1, 2023-01-01 08:00-08:15, 900 s, 2.5 miles, areas
    8 -> 32, fare 10, total 12.75, Cash, a mapped company) with fields replaced."""
    _counter[0] += 1
    start = overrides.pop("start", dt.datetime(2023, 1, 1, 8, 0))
    end = overrides.pop("end", start + dt.timedelta(minutes=15))
    row = {
        "trip_id": f"trip-{_counter[0]:06d}",
        "taxi_id": "T1",
        "trip_start_timestamp": nanos(start) if start is not None else None,
        "trip_end_timestamp": nanos(end) if end is not None else None,
        "trip_seconds": 900,
        "trip_miles": 2.5,
        "pickup_census_tract": None,
        "dropoff_census_tract": None,
        "pickup_community_area": 8,
        "dropoff_community_area": 32,
        "fare": 10.0,
        "tips": 1.75,
        "tolls": 0.0,
        "extras": 1.0,
        "trip_total": 12.75,
        "payment_type": "Cash",
        "company": "Alpha Cab",
        "pickup_centroid_latitude": 41.5,
        "pickup_centroid_longitude": -87.5,
        "pickup_centroid_location": "POINT (-87.5 41.5)",
        "dropoff_centroid_latitude": 41.75,
        "dropoff_centroid_longitude": -87.75,
        "dropoff_centroid_location": "POINT (-87.75 41.75)",
        "year": None,
        "month": None,
    }
    row.update(overrides)
    if row["year"] is None:
        row["year"] = start.year if start is not None else 2023
    if row["month"] is None:
        row["month"] = start.month if start is not None else 1
    return row


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = RAW_TRIP_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_TRIP_SCHEMA)


# Made-up lookups: three companies (one with two spellings) and areas 0..77.
COMPANIES = [
    ("Alpha Cab", "Alpha"),
    ("Alpha Cab, Inc.", "Alpha"),
    ("Beta Taxi", "Beta"),
    ('The "Gamma" Co', "Gamma"),
]


def mapping_frame(spark: SparkSession, rows=COMPANIES) -> DataFrame:
    return spark.createDataFrame(rows, COMPANY_SPELLINGS_SCHEMA)


def areas_frame(spark: SparkSession) -> DataFrame:
    rows = [(0, "outside_city")] + [(n, f"Area {n}") for n in range(1, 78)]
    return spark.createDataFrame(rows, COMMUNITY_AREAS_SCHEMA)
