"""Reports over the trip fact table.

Every report is a function ``fact -> DataFrame``. They read only the columns they
need, so the scan is pruned; year filters are timestamp ranges (and month-partition
ranges on the stored fact), so they push down. Aggregations run before any window,
so every window partition holds at most one row per day, month, area or company.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from fareway.functions.expressions import (
    keep_or_others,
    month_first_day,
    month_start,
    packed,
    percent_change,
    ratio,
    time_part,
    to_day,
    weekday_name,
)
from fareway.operators.aggregates import bucket_totals, count_taxis_and_trips, mean_of_counts
from fareway.operators.filters import filter_companies, filter_years
from fareway.operators.windows import group_total, rolling_mean, top_k_per_group

# The ten companies the share and comparison reports single out, as listed by the
# business (a fixed list, not a computed top ten).
LISTED_COMPANIES = (
    "Meridian Cab Association",
    "Lakefront Taxi",
    "Northstar Cab Association",
    "Bluebird Taxi Services",
    "Crescent Cab Corp",
    "Sparrow Taxi",
    "Citywide Taxi Services",
    "Harborline Cab Co",
    "Westgate Taxi Services",
    "Keystone Cab Assoc",
)

PICKUP_NAME = "pickup_community_area_name"
DROPOFF_NAME = "dropoff_community_area_name"


def _year() -> Column:
    return time_part("pickup_datetime", "year")


# --------------------------------------------------------------------------- volume


def trips_per_month(fact: DataFrame, since: int = 2019) -> DataFrame:
    """Monthly trip volume: ``month`` (first instant, timestamp), ``trips``."""
    kept = filter_years(fact, since)
    return kept.groupBy(month_start("pickup_datetime").alias("month")).agg(F.count("trip_id").alias("trips"))


def trips_per_month_by_company(fact: DataFrame, since: int = 2019) -> DataFrame:
    """Monthly trip volume per canonical company."""
    kept = filter_years(fact, since)
    return kept.groupBy(month_start("pickup_datetime").alias("month"), "company_name").agg(
        F.count("trip_id").alias("trips")
    )


def daily_trips_rolling(fact: DataFrame, since: int = 2019, rows: int = 30) -> DataFrame:
    """Daily trips with a trailing ``rows``-row mean."""
    daily = filter_years(fact, since).groupBy(to_day("pickup_datetime").alias("date")).agg(F.count("trip_id").alias("trips"))
    return rolling_mean(daily, "trips", "date", rows, alias=f"rolling_avg_trips_{rows}")


def citywide_hourly_profile(fact: DataFrame, since: int = 2019) -> DataFrame:
    """Trips by weekday and hour for the whole city, with each cell's share."""
    kept = filter_years(fact, since)
    cells = kept.groupBy(weekday_name("pickup_datetime").alias("weekday"), time_part("pickup_datetime", "hour").alias("hour")).agg(
        F.count("trip_id").alias("trips")
    )
    total = group_total(cells, [], "trips", "_total")
    return total.select("weekday", "hour", "trips", ratio("trips", "_total").alias("share"))


# --------------------------------------------------------------------------- fleet


def active_taxis_per_day(fact: DataFrame, since: int = 2019, rows: int = 30) -> DataFrame:
    """Distinct taxis per day (exact) with a trailing ``rows``-row mean."""
    daily = (
        filter_years(fact, since)
        .groupBy(to_day("pickup_datetime").alias("date"))
        .agg(F.count_distinct(packed("taxi_id")).alias("taxis"))
    )
    return rolling_mean(daily, "taxis", "date", rows, alias=f"rolling_avg_taxis_{rows}")


def trips_per_taxi_per_day(fact: DataFrame, since: int = 2019, rows: int = 30) -> DataFrame:
    """Unweighted mean of trips per active taxi per day, with a trailing mean."""
    kept = filter_years(fact, since).select(to_day("pickup_datetime").alias("date"), packed("taxi_id").alias("taxi_id"), "trip_id")
    daily = mean_of_counts(kept, ["date"], ["taxi_id"], alias="avg_trips")
    return rolling_mean(daily, "avg_trips", "date", rows, alias=f"rolling_avg_trips_{rows}")


def monthly_active_taxis(fact: DataFrame, since: int = 2019) -> DataFrame:
    """Distinct taxis and trips per calendar month, and trips per taxi."""
    kept = filter_years(fact, since).select(month_first_day("pickup_datetime").alias("month"), "taxi_id", "trip_id")
    out = count_taxis_and_trips(kept, ["month"], taxis_alias="taxis", trips_alias="trips")
    return out.select("month", "taxis", "trips", ratio("trips", "taxis").alias("trips_per_taxi"))


def active_taxis_rolling_by_company(fact: DataFrame, since: int = 2019, rows: int = 30) -> DataFrame:
    """Daily distinct taxis per company with a trailing mean within each company."""
    daily = (
        filter_years(fact, since)
        .groupBy("company_name", to_day("pickup_datetime").alias("date"))
        .agg(F.count_distinct("taxi_id").alias("taxis"))
    )
    return rolling_mean(daily, "taxis", "date", rows, alias=f"rolling_avg_taxis_{rows}", partition_by=["company_name"])


def active_taxis_by_company_year(fact: DataFrame) -> DataFrame:
    """Distinct taxis and trips per company and pickup year."""
    base = fact.select("company_name", _year().alias("year"), "taxi_id", "trip_id")
    return count_taxis_and_trips(base, ["company_name", "year"])


def fleet_size_distribution(fact: DataFrame, year: int = 2023) -> DataFrame:
    """Companies of one year bucketed by their number of distinct taxis."""
    per_company = filter_years(fact, year, year).groupBy("company_name").agg(F.count_distinct("taxi_id").alias("taxis"))
    return bucket_totals(per_company, "taxis")


def fleet_size_distribution_by_year(fact: DataFrame) -> DataFrame:
    """Fleet-size buckets for every pickup year."""
    per_company = fact.groupBy(_year().alias("year"), "company_name").agg(F.count_distinct("taxi_id").alias("taxis"))
    return bucket_totals(per_company, "taxis", keys=["year"]).select("year", "company_size", "taxis", "companies")


def taxis_in_multiple_companies(fact: DataFrame) -> DataFrame:
    """Taxis that drove for two or more companies within a pickup year."""
    per_taxi = fact.groupBy(_year().alias("year"), "taxi_id").agg(
        F.count_distinct("company_name").alias("companies"), F.count("trip_id").alias("trips")
    )
    return per_taxi.where(F.col("companies") >= 2)


def busiest_taxis_per_month(fact: DataFrame, since: int = 2019, k: int = 5) -> DataFrame:
    """The ``k`` taxis with most trips per month (ties by taxi id, byte order)."""
    per_taxi = (
        filter_years(fact, since)
        .groupBy(month_first_day("pickup_datetime").alias("month"), "taxi_id")
        .agg(F.count("trip_id").alias("trips"))
    )
    ranked = top_k_per_group(per_taxi, ["month"], [F.desc("trips"), F.asc("taxi_id")], k, rank_alias="rank", keep_rank=True)
    return ranked.select("month", F.col("rank").cast(LongType()).alias("rank"), "taxi_id", "trips")


# --------------------------------------------------------------------------- companies


def company_trip_share(fact: DataFrame, year: int | None = 2023, companies: Sequence[str] = LISTED_COMPANIES, since: int | None = None) -> DataFrame:
    """Monthly trip share of the listed companies, all others folded into ``Others``.

    Rows are grouped by the folded label (not the raw company), so each month has at
    most one ``Others`` row; the month total comes from a window over the (at most
    eleven) label rows of the month.
    """
    kept = filter_years(fact, year, year) if since is None else filter_years(fact, since)
    per_label = kept.groupBy(
        month_first_day("pickup_datetime").alias("month"), keep_or_others("company_name", companies).alias("company_name")
    ).agg(F.count("trip_id").alias("trips"))
    with_total = group_total(per_label, ["month"], "trips", "_month_trips")
    return with_total.select("month", "company_name", "trips", ratio("trips", "_month_trips").alias("trip_share"))


def company_trip_share_all_months(fact: DataFrame, since: int = 2019, companies: Sequence[str] = LISTED_COMPANIES) -> DataFrame:
    """Monthly listed-company shares for every month from ``since`` on."""
    return company_trip_share(fact, None, companies, since=since)


def company_year_comparison(fact: DataFrame, years: tuple[int, int] = (2022, 2023), companies: Sequence[str] = LISTED_COMPANIES) -> DataFrame:
    """Fleet and trips of listed companies active in both years (one scan, no join)."""
    y0, y1 = years
    kept = filter_companies(filter_years(fact, y0, y1), companies)
    per_taxi = kept.groupBy("company_name", _year().alias("year"), "taxi_id").agg(F.count("trip_id").alias("_n"))
    s0, s1 = str(y0)[-2:], str(y1)[-2:]
    out = per_taxi.groupBy("company_name").agg(
        F.count_if(F.col("year") == y0).alias(f"active_taxis_{s0}"),
        F.count_if(F.col("year") == y1).alias(f"active_taxis_{s1}"),
        F.sum(F.when(F.col("year") == y0, F.col("_n")).otherwise(0)).cast(LongType()).alias(f"total_trips_{s0}"),
        F.sum(F.when(F.col("year") == y1, F.col("_n")).otherwise(0)).cast(LongType()).alias(f"total_trips_{s1}"),
    )
    return out.where((F.col(f"total_trips_{s0}") > 0) & (F.col(f"total_trips_{s1}") > 0))


def _growth(fact: DataFrame, key: str, years: tuple[int, int], prefix: str) -> DataFrame:
    y0, y1 = years
    kept = filter_years(fact, y0, y1).where(F.col(key).isNotNull())
    per_key = kept.groupBy(key).agg(
        F.count_if(_year() == y0).alias(f"{prefix}{y0}"),
        F.count_if(_year() == y1).alias(f"{prefix}{y1}"),
    )
    both = per_key.where((F.col(f"{prefix}{y0}") > 0) & (F.col(f"{prefix}{y1}") > 0))
    return both.withColumn("yoy", percent_change(f"{prefix}{y0}", f"{prefix}{y1}")).orderBy(F.desc("yoy"), F.asc(key))


def company_yoy_growth(fact: DataFrame, years: tuple[int, int] = (2022, 2023)) -> DataFrame:
    """Trips per company in two years with whole-percent growth, largest first."""
    return _growth(fact, "company_name", years, "trips_")


def top_companies_per_year(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with most trips per pickup year, with taxis and share."""
    base = fact.select("company_name", _year().alias("year"), "taxi_id", "trip_id")
    per_company = count_taxis_and_trips(base, ["company_name", "year"], taxis_alias="taxis", trips_alias="trips")
    with_total = group_total(per_company, ["year"], "trips", "_year_trips")
    ranked = top_k_per_group(with_total, ["year"], [F.desc("trips"), F.asc("company_name")], k, rank_alias="rank", keep_rank=True)
    return ranked.select(
        "year", F.col("rank").cast(LongType()).alias("rank"), "company_name", "trips", "taxis",
        ratio("trips", "_year_trips").alias("share"),
    )


def company_revenue_by_year(fact: DataFrame) -> DataFrame:
    """Exact yearly trip totals and money per company."""
    return fact.groupBy("company_name", _year().alias("year")).agg(
        F.count("trip_id").alias("trips"),
        F.sum("total_amount").alias("total_sum"),
        F.sum("tips_amount").alias("tips_sum"),
        F.avg(F.col("total_amount").cast(DoubleType())).alias("avg_total"),
    )


def payment_mix_by_company(fact: DataFrame, year: int = 2023) -> DataFrame:
    """Trips per company and payment type in one year; NULL payment is a group."""
    return filter_years(fact, year, year).groupBy("company_name", "payment_type").agg(F.count("trip_id").alias("trips"))


# --------------------------------------------------------------------------- areas and routes


def top_routes(fact: DataFrame, year: int = 2023, k: int = 3) -> DataFrame:
    """The ``k`` busiest dropoff areas per pickup area, with route and area totals.

    Ties go to the dropoff name in ascending order, NULL last. Output is sorted by
    area total, route total, then pickup and dropoff name.
    """
    routes = filter_years(fact, year, year).groupBy(PICKUP_NAME, DROPOFF_NAME).agg(F.count("trip_id").alias("route_trips"))
    with_total = group_total(routes, [PICKUP_NAME], "route_trips", "area_trips")
    top = top_k_per_group(with_total, [PICKUP_NAME], [F.desc("route_trips"), F.asc_nulls_last(DROPOFF_NAME)], k)
    return top.select(PICKUP_NAME, DROPOFF_NAME, "route_trips", F.col("area_trips").cast(LongType()).alias("area_trips")).orderBy(
        F.desc("area_trips"), F.desc("route_trips"), F.asc_nulls_last(PICKUP_NAME), F.asc_nulls_last(DROPOFF_NAME)
    )


def top_routes_by_month(fact: DataFrame, since: int = 2019, k: int = 3) -> DataFrame:
    """The ``k`` busiest dropoff areas per pickup area in every month."""
    routes = (
        filter_years(fact, since)
        .groupBy(month_first_day("pickup_datetime").alias("month"), PICKUP_NAME, DROPOFF_NAME)
        .agg(F.count("trip_id").alias("route_trips"))
    )
    with_total = group_total(routes, ["month", PICKUP_NAME], "route_trips", "area_trips")
    top = top_k_per_group(with_total, ["month", PICKUP_NAME], [F.desc("route_trips"), F.asc_nulls_last(DROPOFF_NAME)], k)
    return top.select("month", PICKUP_NAME, DROPOFF_NAME, "route_trips", F.col("area_trips").cast(LongType()).alias("area_trips"))


def route_matrix(fact: DataFrame) -> DataFrame:
    """Trips for every pickup/dropoff area pair in every pickup year."""
    return fact.groupBy(_year().alias("year"), PICKUP_NAME, DROPOFF_NAME).agg(F.count("trip_id").alias("trips"))


def area_yoy_growth(fact: DataFrame, years: tuple[int, int] = (2022, 2023)) -> DataFrame:
    """Pickup trips per named area in two years with whole-percent growth."""
    return _growth(fact, PICKUP_NAME, years, "area_trips_")


def dropoff_area_yoy_growth(fact: DataFrame, years: tuple[int, int] = (2022, 2023)) -> DataFrame:
    """Dropoff trips per named area in two years with whole-percent growth."""
    return _growth(fact, DROPOFF_NAME, years, "area_trips_")


def area_yoy_growth_all_years(fact: DataFrame) -> DataFrame:
    """Growth per named pickup area for every pair of consecutive years.

    The previous year's count comes from ``lag`` over each area's yearly rows (a
    handful per area) instead of a self-join.
    """
    per_year = fact.where(F.col(PICKUP_NAME).isNotNull()).groupBy(_year().alias("year"), PICKUP_NAME).agg(F.count("trip_id").alias("trips"))
    w = Window.partitionBy(PICKUP_NAME).orderBy("year")
    prev = per_year.withColumn("_prev_year", F.lag("year").over(w)).withColumn("trips_prev", F.lag("trips").over(w))
    both = prev.where(F.col("_prev_year") == F.col("year") - 1)
    return both.select("year", PICKUP_NAME, "trips_prev", "trips", percent_change("trips_prev", "trips").alias("yoy"))


def top_pickup_areas_per_year(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest named pickup areas per year; share is of all the year's trips."""
    per_area = fact.groupBy(_year().alias("year"), PICKUP_NAME).agg(F.count("trip_id").alias("trips"))
    with_total = group_total(per_area, ["year"], "trips", "_year_trips").where(F.col(PICKUP_NAME).isNotNull())
    ranked = top_k_per_group(with_total, ["year"], [F.desc("trips"), F.asc(PICKUP_NAME)], k, rank_alias="rank", keep_rank=True)
    return ranked.select("year", F.col("rank").cast(LongType()).alias("rank"), PICKUP_NAME, "trips", ratio("trips", "_year_trips").alias("share"))


def area_trip_share_per_month(fact: DataFrame, year: int = 2023) -> DataFrame:
    """Each pickup area's share of the month's trips in one year."""
    per_area = filter_years(fact, year, year).groupBy(month_first_day("pickup_datetime").alias("month"), PICKUP_NAME).agg(
        F.count("trip_id").alias("trips")
    )
    with_total = group_total(per_area, ["month"], "trips", "_month_trips")
    return with_total.select("month", PICKUP_NAME, "trips", ratio("trips", "_month_trips").alias("trip_share"))


def area_trip_averages(fact: DataFrame) -> DataFrame:
    """Mean distance, duration and fare per pickup area and year (NULLs skipped)."""
    return fact.groupBy(PICKUP_NAME, _year().alias("year")).agg(
        F.count("trip_id").alias("trips"),
        F.avg(F.col("trip_miles").cast(DoubleType())).alias("avg_miles"),
        F.avg(F.col("trip_seconds").cast(DoubleType())).alias("avg_seconds"),
        F.avg(F.col("fare_amount").cast(DoubleType())).alias("avg_fare"),
    )


def same_area_trips(fact: DataFrame) -> DataFrame:
    """Per pickup area and year, trips ending in the area where they began."""
    out = fact.groupBy(PICKUP_NAME, _year().alias("year")).agg(
        F.count("trip_id").alias("area_trips"),
        F.count_if(F.col("dropoff_community_area_id") == F.col("pickup_community_area_id")).alias("same_area_trips"),
    )
    return out.withColumn("share", ratio("same_area_trips", "area_trips"))


def outside_city_share_per_month(fact: DataFrame, since: int = 2019) -> DataFrame:
    """Monthly share of trips starting or ending outside the city (area 0)."""
    out = filter_years(fact, since).groupBy(month_first_day("pickup_datetime").alias("month")).agg(
        F.count("trip_id").alias("trips"),
        F.count_if(F.col("pickup_community_area_id") == 0).alias("outside_pickups"),
        F.count_if(F.col("dropoff_community_area_id") == 0).alias("outside_dropoffs"),
    )
    return out.withColumns(
        {"pickup_share": ratio("outside_pickups", "trips"), "dropoff_share": ratio("outside_dropoffs", "trips")}
    )


# --------------------------------------------------------------------------- heatmaps and payments


def pickup_heatmap(fact: DataFrame, year: int = 2023) -> DataFrame:
    """Trips by pickup area, weekday and hour; empty cells are absent."""
    return _heatmap(fact, PICKUP_NAME, year)


def dropoff_heatmap(fact: DataFrame, year: int = 2023) -> DataFrame:
    """Trips by dropoff area, weekday and hour of pickup."""
    return _heatmap(fact, DROPOFF_NAME, year)


def _heatmap(fact: DataFrame, area: str, year: int) -> DataFrame:
    return filter_years(fact, year, year).groupBy(
        area, weekday_name("pickup_datetime").alias("weekday"), time_part("pickup_datetime", "hour").alias("hour")
    ).agg(F.count("trip_id").alias("trips"))


def payment_mix(fact: DataFrame, year: int = 2023) -> DataFrame:
    """Trips by pickup area and payment type; NULL name and NULL payment are groups."""
    return filter_years(fact, year, year).groupBy(PICKUP_NAME, "payment_type").agg(F.count("trip_id").alias("area_trips"))


def payment_mix_by_month(fact: DataFrame, since: int = 2019) -> DataFrame:
    """Monthly trips per payment type, with each type's share of the month."""
    per_type = filter_years(fact, since).groupBy(month_first_day("pickup_datetime").alias("month"), "payment_type").agg(
        F.count("trip_id").alias("trips")
    )
    with_total = group_total(per_type, ["month"], "trips", "_month_trips")
    return with_total.select("month", "payment_type", "trips", ratio("trips", "_month_trips").alias("share"))


def revenue_per_month(fact: DataFrame, since: int = 2019) -> DataFrame:
    """Monthly exact decimal money totals."""
    return filter_years(fact, since).groupBy(month_first_day("pickup_datetime").alias("month")).agg(
        F.count("trip_id").alias("trips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("tips_amount").alias("tips_sum"),
        F.sum("tolls_amount").alias("tolls_sum"),
        F.sum("extras_amount").alias("extras_sum"),
        F.sum("total_amount").alias("total_sum"),
    )


# The ten standard reports, run with their defaults by the report refresh.
STANDARD_REPORTS = {
    "trips_per_month": trips_per_month,
    "active_taxis_per_day": active_taxis_per_day,
    "trips_per_taxi_per_day": trips_per_taxi_per_day,
    "fleet_size_distribution": fleet_size_distribution,
    "company_trip_share": company_trip_share,
    "company_year_comparison": company_year_comparison,
    "top_routes": top_routes,
    "area_yoy_growth": area_yoy_growth,
    "pickup_heatmap": pickup_heatmap,
    "payment_mix": payment_mix,
}


def taxi_utilisation(fact: DataFrame, since: int = 2019) -> DataFrame:
    """Per taxi and calendar month: days with trips, trips, hours on trips, exact
    distance and revenue, to spot idle or overloaded taxis.

    ``trip_hours`` sums reported trip seconds (NULLs skipped) over 3600.
    """
    kept = filter_years(fact, since)
    return kept.groupBy(month_first_day("pickup_datetime").alias("month"), "taxi_id").agg(
        F.count_distinct(to_day("pickup_datetime")).alias("active_days"),
        F.count("trip_id").alias("trips"),
        (F.sum("trip_seconds").cast(DoubleType()) / F.lit(3600.0)).alias("trip_hours"),
        F.sum("trip_miles").alias("miles_sum"),
        F.sum("total_amount").alias("total_sum"),
    )


def company_active_days(fact: DataFrame) -> DataFrame:
    """Per company and pickup year: days with at least one trip, trips, and trips per
    active day (how evenly a company operates through the year)."""
    out = fact.groupBy("company_name", _year().alias("year")).agg(
        F.count_distinct(to_day("pickup_datetime")).alias("active_days"),
        F.count("trip_id").alias("trips"),
    )
    return out.withColumn("trips_per_active_day", ratio("trips", "active_days"))


# Thresholds of the trip anomaly counts: a fare at or above this many dollars is
# extreme, and reported seconds may differ from the timestamps by up to one
# 15-minute grid step before they count as disagreeing.
EXTREME_FARE = 1000
DURATION_TOLERANCE_SECONDS = 900


def trip_anomalies_per_month(fact: DataFrame, since: int = 2019, extreme_fare: int = EXTREME_FARE, tolerance: int = DURATION_TOLERANCE_SECONDS) -> DataFrame:
    """Per pickup month: trips, and how many look wrong in each way — zero distance,
    negative fare, extreme fare, zero duration (no seconds; the times lie on a coarse grid and say less), and reported
    seconds disagreeing with the timestamps by more than ``tolerance``. One scan."""
    elapsed = F.col("dropoff_datetime").cast("long") - F.col("pickup_datetime").cast("long")
    return filter_years(fact, since).groupBy(month_first_day("pickup_datetime").alias("month")).agg(
        F.count("trip_id").alias("trips"),
        F.count_if(F.col("trip_miles") == 0).alias("zero_miles"),
        F.count_if(F.col("fare_amount") < 0).alias("negative_fare"),
        F.count_if(F.col("fare_amount") >= extreme_fare).alias("extreme_fare"),
        F.count_if(F.col("trip_seconds") == 0).alias("zero_duration"),
        F.count_if(F.abs(F.col("trip_seconds") - elapsed) > tolerance).alias("duration_mismatch"),
    )


def area_trip_averages_by_month(fact: DataFrame, since: int = 2019) -> DataFrame:
    """Mean distance, duration and fare per pickup area and calendar month (NULLs
    skipped, a NULL name is a group), to show seasonal change in trip length."""
    return filter_years(fact, since).groupBy(month_first_day("pickup_datetime").alias("month"), PICKUP_NAME).agg(
        F.count("trip_id").alias("trips"),
        F.avg(F.col("trip_miles").cast(DoubleType())).alias("avg_miles"),
        F.avg(F.col("trip_seconds").cast(DoubleType())).alias("avg_seconds"),
        F.avg(F.col("fare_amount").cast(DoubleType())).alias("avg_fare"),
    )


def tip_rate_by_payment_and_area(fact: DataFrame) -> DataFrame:
    """Tips as a share of fares per year, pickup area and payment type. Both sums take only
    trips whose tips are known, so that unknown tips don't count as none."""
    known = F.col("tips_amount").isNotNull()
    total = lambda name: F.sum(F.when(known, F.col(name))).cast("decimal(38,9)")
    out = fact.groupBy(_year().alias("year"), PICKUP_NAME, "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), total("fare_amount").alias("fare_sum"), total("tips_amount").alias("tips_sum")
    )
    return out.withColumn("tip_rate", F.when(F.col("fare_sum") != 0, F.col("tips_sum").cast("double") / F.col("fare_sum").cast("double")))


def trip_speed_outliers(fact: DataFrame, highest: int = 100) -> DataFrame:
    """Trips per month and company whose speed is impossible: over ``highest`` miles an hour,
    negative, or covered in no time. Miles x 3600 is compared with seconds x ``highest``,
    which is exact. Trips of 0 miles are never outliers."""
    miles, seconds = F.col("trip_miles").cast("decimal(28,9)"), F.col("trip_seconds").cast("decimal(19,0)")
    fast = (seconds > 0) & (miles * 3600 > seconds * highest)
    backward = (miles < 0) & (seconds > 0) | (miles > 0) & (seconds < 0)
    reversed_fast = (miles < 0) & (seconds < 0) & (-miles * 3600 > -seconds * highest)
    outlier = (miles != 0) & ((seconds == 0) | fast | backward | reversed_fast)
    out = fact.groupBy(month_first_day("pickup_datetime").alias("month"), "company_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(outlier).alias("speed_outliers"),
        F.count_if(outlier & (seconds <= 0)).alias("timeless_outliers"),
    )
    return out.withColumn("share", ratio("speed_outliers", "trips"))
