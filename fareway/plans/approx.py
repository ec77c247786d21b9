"""Approximate versions of the fleet and route reports.

Distinct taxis come from HyperLogLog++ sketches (``approx_count_distinct``): each
group keeps a fixed-size sketch, so memory no longer grows with the number of
distinct taxis, and sketches merge map-side. Heavy-hitter routes come from a
frequent-items sketch (``approx_top_k``) per pickup area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from fareway.functions.expressions import size_bucket, time_part, to_day
from fareway.operators.filters import filter_years
from fareway.operators.joins import attach_area_names

# Relative standard error of the distinct-count sketches: 1% keeps estimates well
# inside a 5% tolerance.
DEFAULT_RSD = 0.01


def approx_active_taxis_per_day(fact: DataFrame, since: int = 2019, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct taxis per day; the set of dates is exact."""
    return (
        filter_years(fact, since)
        .groupBy(to_day("pickup_datetime").alias("date"))
        .agg(F.approx_count_distinct("taxi_id", rsd).cast(DoubleType()).alias("taxis_estimate"))
    )


def approx_active_taxis_by_company_year(fact: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Exact trips and estimated distinct taxis per company and pickup year."""
    return fact.groupBy("company_name", time_part("pickup_datetime", "year").alias("year")).agg(
        F.count("trip_id").alias("trips"),
        F.approx_count_distinct("taxi_id", rsd).cast(DoubleType()).alias("taxis_estimate"),
    )


def approx_fleet_size_distribution(fact: DataFrame, year: int = 2023, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Fleet-size buckets from estimated distinct taxis per company.

    Columns: ``company_size`` (label of the estimate), ``taxis_estimate`` (sum of the
    companies' estimates) and ``companies``. A company close to a bucket bound may
    land in the neighbouring bucket.
    """
    per_company = filter_years(fact, year, year).groupBy("company_name").agg(
        F.approx_count_distinct("taxi_id", rsd).alias("taxis_estimate")
    )
    return (
        per_company.withColumn("company_size", size_bucket("taxis_estimate"))
        .groupBy("company_size")
        .agg(
            F.sum("taxis_estimate").cast(LongType()).alias("taxis_estimate"),
            F.count("company_name").alias("companies"),
        )
    )


def approx_top_routes(fact: DataFrame, dim: DataFrame, year: int = 2023, k: int = 3, max_items: int = 10_000) -> DataFrame:
    """The ``k`` busiest dropoff areas per pickup area from a frequent-items sketch.

    Each pickup area keeps one sketch of dropoff area ids (bounded by ``max_items``
    tracked items) next to an exact area total. Counts are estimates; ties follow
    the sketch. Columns: pickup and dropoff area names, ``route_trips_estimate``,
    ``area_trips`` and ``rank``.
    """
    kept = filter_years(fact, year, year)
    sketched = kept.groupBy("pickup_community_area_name").agg(
        F.count("trip_id").alias("area_trips"),
        F.call_function("approx_top_k", F.col("dropoff_community_area_id"), F.lit(k), F.lit(max_items)).alias("_top"),
    )
    exploded = sketched.select(
        "pickup_community_area_name", "area_trips", F.posexplode("_top").alias("_pos", "_item")
    ).select(
        "pickup_community_area_name",
        F.col("_item.item").cast(LongType()).alias("dropoff_community_area_id"),
        F.col("_item.count").cast(LongType()).alias("route_trips_estimate"),
        "area_trips",
        (F.col("_pos") + 1).cast(LongType()).alias("rank"),
    )
    named = attach_area_names(exploded, dim, pairs=(("dropoff_community_area_id", "dropoff_community_area_name"),))
    return named.select(
        "pickup_community_area_name", "dropoff_community_area_name", "route_trips_estimate", "area_trips", "rank"
    )
