"""The warehouse models: staging, area dimension and trip fact.

``fact_trips(stage_trips(raw, mapping), dim_areas(areas))`` is one lazy plan: the
scan, the staging filters, the broadcast company lookup, the two broadcast area
lookups and the projection run in a single stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from fareway.functions.expressions import (
    default_area,
    month_first_day,
    nanos_to_timestamp,
    recode_payment,
    to_int64,
    to_numeric,
)
from fareway.operators.filters import drop_incomplete, drop_unknown_taxis, drop_zero_totals
from fareway.operators.joins import attach_area_names, canonicalize_company
from fareway.sources.schemas import FACT_COLUMNS, FACT_PARTITION_COLUMN, STAGING_COLUMNS

# Raw columns staging reads; everything else (census tracts, location text, extra
# extract columns) is pruned from the scan.
STAGING_INPUT_COLUMNS = [
    "trip_id", "taxi_id", "trip_start_timestamp", "trip_end_timestamp", "trip_seconds", "trip_miles",
    "pickup_community_area", "dropoff_community_area", "fare", "tips", "tolls", "extras", "trip_total",
    "payment_type", "company", "pickup_centroid_latitude", "pickup_centroid_longitude",
    "dropoff_centroid_latitude", "dropoff_centroid_longitude", "year", "month",
]


def trip_time(df: DataFrame, col: str):
    """Raw trip times arrive as epoch nanoseconds (landed raw table) or as parsed
    timestamps (CSV ingest); both become microsecond timestamps."""
    if isinstance(df.schema[col].dataType, TimestampType):
        return F.col(col)
    return nanos_to_timestamp(col)


def stage_trips(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Filter, type and canonicalise raw trips into the 21 staging columns.

    Repeated rows and trip ids all stay (no deduplication). The company lookup is an
    inner join, so trips with an unmapped or NULL company are dropped.
    """
    kept = drop_unknown_taxis(drop_zero_totals(drop_incomplete(raw.select(*STAGING_INPUT_COLUMNS))))
    joined = canonicalize_company(kept, mapping)
    seconds = to_int64("trip_seconds", from_float=not isinstance(raw.schema["trip_seconds"].dataType, LongType))
    return joined.select(
        F.col("trip_id"),
        F.col("taxi_id"),
        default_area("pickup_community_area").alias("pickup_community_area_id"),
        default_area("dropoff_community_area").alias("dropoff_community_area_id"),
        F.col("year").cast(LongType()).alias("pickup_year"),
        F.col("month").cast(LongType()).alias("pickup_month"),
        trip_time(raw, "trip_start_timestamp").alias("pickup_datetime"),
        trip_time(raw, "trip_end_timestamp").alias("dropoff_datetime"),
        seconds.alias("trip_seconds"),
        to_numeric("trip_miles").alias("trip_miles"),
        F.col("company_name"),
        to_numeric("fare").alias("fare_amount"),
        to_numeric("tips").alias("tips_amount"),
        to_numeric("tolls").alias("tolls_amount"),
        to_numeric("extras").alias("extras_amount"),
        to_numeric("trip_total").alias("total_amount"),
        recode_payment("payment_type").alias("payment_type"),
        to_numeric("pickup_centroid_latitude").alias("pickup_latitude"),
        to_numeric("pickup_centroid_longitude").alias("pickup_longitude"),
        to_numeric("dropoff_centroid_latitude").alias("dropoff_latitude"),
        to_numeric("dropoff_centroid_longitude").alias("dropoff_longitude"),
    )


def dim_areas(areas: DataFrame) -> DataFrame:
    """The area dimension: ``number, name`` renamed to ``community_area_id, community_area_name``."""
    return areas.select(
        F.col("number").cast(LongType()).alias("community_area_id"),
        F.col("name").alias("community_area_name"),
    )


def fact_trips(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged trips with pickup and dropoff area names (23 columns). An id missing from
    the dimension keeps its trip with a NULL name; the row count equals staging's."""
    return attach_area_names(staged, dim).select(*FACT_COLUMNS)


def with_fact_partition(fact: DataFrame) -> DataFrame:
    """Add the stored fact table's partition column: the first day of the pickup month."""
    return fact.withColumn(FACT_PARTITION_COLUMN, month_first_day("pickup_datetime"))


def dev_sample(staged: DataFrame, enabled: bool = False, n: int = 100) -> DataFrame:
    """Development-run limit: everything when disabled, else the ``n`` rows with the
    smallest trip ids. The ordered limit keeps a per-task top-n before one small merge."""
    if not enabled:
        return staged
    return staged.orderBy(F.col("trip_id").asc()).limit(n)


__all__ = [
    "STAGING_COLUMNS",
    "stage_trips",
    "dim_areas",
    "fact_trips",
    "with_fact_partition",
    "dev_sample",
]
