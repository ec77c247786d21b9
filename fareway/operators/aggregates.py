"""Grouped counts, distinct counts and re-aggregations.

Plain counts and sums aggregate partially on the map side before the shuffle, so a
key holding a large share of rows (one company, one area) is combined per task and
never reaches one reducer as raw rows. Exact distinct counts aggregate on
``(keys, taxi_id)`` first, which bounds each group by its number of taxis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.expressions import packed, size_bucket


def count_trips(df: DataFrame, keys: Sequence[str | Column], alias: str = "trips", id_col: str = "trip_id") -> DataFrame:
    """Count non-NULL trip ids per group."""
    return df.groupBy(*keys).agg(F.count(id_col).alias(alias))


def count_active_taxis(df: DataFrame, keys: Sequence[str | Column], alias: str = "taxis", taxi_col: str = "taxi_id") -> DataFrame:
    """Exact number of distinct taxis per group."""
    return df.groupBy(*keys).agg(F.count_distinct(packed(taxi_col)).alias(alias))


def count_taxis_and_trips(
    df: DataFrame,
    keys: Sequence[str],
    taxis_alias: str = "active_taxis",
    trips_alias: str = "trips",
    taxi_col: str = "taxi_id",
    id_col: str = "trip_id",
) -> DataFrame:
    """Distinct taxis and trips per group in one pass.

    Rows are first combined per ``(keys, taxi)``; the second aggregation counts those
    pairs (the distinct taxis) and sums their trips. Both stages combine map-side.
    """
    keys = list(keys)
    per_taxi = df.groupBy(*keys, taxi_col).agg(F.count(id_col).alias("_trips"))
    return per_taxi.groupBy(*keys).agg(
        F.count(F.col(taxi_col)).alias(taxis_alias),
        F.sum("_trips").cast("long").alias(trips_alias),
    )


def mean_of_counts(df: DataFrame, outer: Sequence[str], inner: Sequence[str], alias: str = "avg_trips", id_col: str = "trip_id") -> DataFrame:
    """Count rows per ``(outer, inner)`` group, then average those counts per outer
    group (an unweighted mean; inner groups without rows do not count)."""
    counted = df.groupBy(*outer, *inner).agg(F.count(id_col).alias("_n"))
    return counted.groupBy(*outer).agg(F.avg("_n").alias(alias))


def bucket_totals(df: DataFrame, value: str, bucket_alias: str = "company_size", bounds=None, keys: Sequence[str] = (), count_col: str = "company_name", sum_alias: str = "taxis", count_alias: str = "companies") -> DataFrame:
    """Label each row by size bucket of ``value`` and re-aggregate per bucket with a sum
    of ``value`` and a count of ``count_col``. Empty buckets are absent."""
    bucket = size_bucket(value) if bounds is None else size_bucket(value, bounds)
    return (
        df.withColumn(bucket_alias, bucket)
        .groupBy(*keys, bucket_alias)
        .agg(F.sum(value).cast("long").alias(sum_alias), F.count(count_col).alias(count_alias))
    )
