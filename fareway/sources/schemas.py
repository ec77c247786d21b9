"""Schemas of the raw, lookup, staging and fact relations.

Money, miles and coordinates are exact ``decimal(38,9)`` from staging on; area ids,
seconds, years and months are 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)

# Raw trips as the partitioned raw table exposes them: times are epoch nanoseconds.
RAW_TRIP_FIELDS = [
    ("trip_id", T.StringType()),
    ("taxi_id", T.StringType()),
    ("trip_start_timestamp", T.LongType()),
    ("trip_end_timestamp", T.LongType()),
    ("trip_seconds", T.LongType()),
    ("trip_miles", T.DoubleType()),
    ("pickup_census_tract", T.LongType()),
    ("dropoff_census_tract", T.LongType()),
    ("pickup_community_area", T.LongType()),
    ("dropoff_community_area", T.LongType()),
    ("fare", T.DoubleType()),
    ("tips", T.DoubleType()),
    ("tolls", T.DoubleType()),
    ("extras", T.DoubleType()),
    ("trip_total", T.DoubleType()),
    ("payment_type", T.StringType()),
    ("company", T.StringType()),
    ("pickup_centroid_latitude", T.DoubleType()),
    ("pickup_centroid_longitude", T.DoubleType()),
    ("pickup_centroid_location", T.StringType()),
    ("dropoff_centroid_latitude", T.DoubleType()),
    ("dropoff_centroid_longitude", T.DoubleType()),
    ("dropoff_centroid_location", T.StringType()),
]
PARTITION_FIELDS = [("year", T.LongType()), ("month", T.LongType())]

RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS + PARTITION_FIELDS]
)

# Columns a landed CSV extract may carry beyond the raw trip columns.
EXTRA_EXTRACT_FIELDS = [("meter_status", T.StringType())]

# Raw trips as ingest produces them from CSV text: times are parsed timestamps.
EXTRACT_TRIP_FIELDS = [
    (n, T.TimestampType() if n in ("trip_start_timestamp", "trip_end_timestamp") else t)
    for n, t in RAW_TRIP_FIELDS
] + EXTRA_EXTRACT_FIELDS
EXTRACT_TRIP_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EXTRACT_TRIP_FIELDS + PARTITION_FIELDS]
)
TEXT_COLUMNS = frozenset(n for n, t in EXTRACT_TRIP_FIELDS if isinstance(t, T.StringType))

EXTRACT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_number", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

COMMUNITY_AREAS_SCHEMA = T.StructType(
    [T.StructField("number", T.LongType(), True), T.StructField("name", T.StringType(), True)]
)
COMPANY_SPELLINGS_SCHEMA = T.StructType(
    [
        T.StructField("company_name_old", T.StringType(), True),
        T.StructField("company_name_new", T.StringType(), True),
    ]
)

STAGING_FIELDS = [
    ("trip_id", T.StringType()),
    ("taxi_id", T.StringType()),
    ("pickup_community_area_id", T.LongType()),
    ("dropoff_community_area_id", T.LongType()),
    ("pickup_year", T.LongType()),
    ("pickup_month", T.LongType()),
    ("pickup_datetime", T.TimestampType()),
    ("dropoff_datetime", T.TimestampType()),
    ("trip_seconds", T.LongType()),
    ("trip_miles", MONEY),
    ("company_name", T.StringType()),
    ("fare_amount", MONEY),
    ("tips_amount", MONEY),
    ("tolls_amount", MONEY),
    ("extras_amount", MONEY),
    ("total_amount", MONEY),
    ("payment_type", T.StringType()),
    ("pickup_latitude", MONEY),
    ("pickup_longitude", MONEY),
    ("dropoff_latitude", MONEY),
    ("dropoff_longitude", MONEY),
]
STAGING_COLUMNS = [n for n, _ in STAGING_FIELDS]


def _fact_columns() -> list[str]:
    cols: list[str] = []
    for name in STAGING_COLUMNS:
        cols.append(name)
        if name in ("pickup_community_area_id", "dropoff_community_area_id"):
            cols.append(name.replace("_id", "_name"))
    return cols


FACT_COLUMNS = _fact_columns()

# Partition column of the stored fact table: first day of the pickup month.
FACT_PARTITION_COLUMN = "pickup_month_start"

DIMENSION_COLUMNS = ["community_area_id", "community_area_name"]

# Payment types the data checks accept, exactly as spelled (case-sensitive).
ACCEPTED_PAYMENT_TYPES = (
    "Cash",
    "Credit Card",
    "Dispute",
    "Mobile",
    "No Charge",
    "Prcard",
    "Prepaid",
    "Unknown",
)
