"""Report edge cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from fareway.plans import reports as R
from fareway.plans.models import dim_areas, fact_trips, stage_trips
from tests.rows import areas_frame, mapping_frame, raw_frame, trip


def fact(spark, rows, mapping=None):
    m = mapping_frame(spark, mapping) if mapping else mapping_frame(spark)
    return fact_trips(stage_trips(raw_frame(spark, rows), m), dim_areas(areas_frame(spark)))


def test_trips_per_month_starts_in_2019(spark):
    rows = [trip(start=dt.datetime(2018, 12, 31, 23, 45)), trip(start=dt.datetime(2019, 1, 1, 0, 0))]
    out = R.trips_per_month(fact(spark, rows)).collect()
    assert [(r["month"], r["trips"]) for r in out] == [(dt.datetime(2019, 1, 1), 1)]


def test_active_taxis_rolling_counts_rows_not_days(spark):
    rows = [trip(taxi_id=f"A{i}", start=dt.datetime(2023, 1, 1, 8)) for i in range(2)]
    rows += [trip(taxi_id=f"B{i}", start=dt.datetime(2023, 6, 1, 8)) for i in range(4)]
    out = R.active_taxis_per_day(fact(spark, rows)).orderBy("date").collect()
    assert [r["rolling_avg_taxis_30"] for r in out] == [2.0, 3.0]


def test_active_taxis_rolling_frame_of_thirty_rows(spark):
    rows = []
    for day in range(1, 32):
        rows += [trip(taxi_id=f"T{i}", start=dt.datetime(2023, 1, day, 8)) for i in range(day)]
    out = R.active_taxis_per_day(fact(spark, rows)).orderBy("date").collect()
    assert out[-1]["taxis"] == 31
    assert out[-1]["rolling_avg_taxis_30"] == 16.5


def test_trips_per_taxi_is_an_unweighted_mean(spark):
    d1, d2 = dt.datetime(2023, 1, 1, 8), dt.datetime(2023, 1, 2, 8)
    rows = [trip(taxi_id="A", start=d1)] + [trip(taxi_id="B", start=d1)] * 3 + [trip(taxi_id="C", start=d2)] * 5
    out = R.trips_per_taxi_per_day(fact(spark, rows)).orderBy("date").collect()
    assert [(r["avg_trips"], r["rolling_avg_trips_30"]) for r in out] == [(2.0, 2.0), (5.0, 3.5)]


def test_fleet_size_buckets(spark):
    sizes = [10, 11, 100, 101, 250, 251, 500, 501]
    mapping = [(f"Raw {n}", f"Co {n}") for n in sizes]
    rows = [trip(company=f"Raw {n}", taxi_id=f"{n}-{i}") for n in sizes for i in range(n)]
    out = {r["company_size"]: (r["taxis"], r["companies"]) for r in R.fleet_size_distribution(fact(spark, rows, mapping)).collect()}
    assert out == {"1 - 10": (10, 1), "11 - 100": (111, 2), "101 - 250": (351, 2), "251 - 500": (751, 2), "500+": (501, 1)}


def test_company_share_folds_others_once(spark):
    mapping = [("L", "Meridian Cab Association"), ("U1", "Unlisted One"), ("U2", "Unlisted Two")]
    rows = [trip(company="L"), trip(company="L"), trip(company="U1"), trip(company="U2")]
    out = sorted((r["company_name"], r["trips"], r["trip_share"]) for r in R.company_trip_share(fact(spark, rows, mapping)).collect())
    assert out == [("Meridian Cab Association", 2, 0.5), ("Others", 2, 0.5)]


def test_company_year_comparison_needs_both_years(spark):
    mapping = [("L", "Lakefront Taxi"), ("M", "Meridian Cab Association")]
    rows = [trip(company="L", start=dt.datetime(2023, 3, 1, 8)),
            trip(company="M", start=dt.datetime(2022, 3, 1, 8), taxi_id="x"),
            trip(company="M", start=dt.datetime(2023, 3, 1, 8), taxi_id="x"),
            trip(company="M", start=dt.datetime(2023, 3, 1, 9), taxi_id="y")]
    out = [tuple(r) for r in R.company_year_comparison(fact(spark, rows, mapping)).collect()]
    assert out == [("Meridian Cab Association", 1, 2, 1, 2)]


def test_top_routes_keeps_three_with_area_total(spark):
    rows = []
    for dropoff, n in ((1, 5), (2, 3), (3, 2), (4, 2)):
        rows += [trip(pickup_community_area=8, dropoff_community_area=dropoff)] * n
    out = [(r["dropoff_community_area_name"], r["route_trips"], r["area_trips"]) for r in R.top_routes(fact(spark, rows)).collect()]
    assert out == [("Area 1", 5, 12), ("Area 2", 3, 12), ("Area 3", 2, 12)]


def test_area_growth_rounding_and_order(spark):
    rows = []
    for area, (a, b) in {1: (40, 63), 2: (8, 9), 3: (8, 7)}.items():
        rows += [trip(pickup_community_area=area, start=dt.datetime(2022, 5, 1, 8))] * a
        rows += [trip(pickup_community_area=area, start=dt.datetime(2023, 5, 1, 8))] * b
    rows += [trip(pickup_community_area=4, start=dt.datetime(2023, 5, 1, 8))]
    rows += [trip(pickup_community_area=99, start=dt.datetime(2022, 5, 1, 8)), trip(pickup_community_area=99, start=dt.datetime(2023, 5, 1, 8))]
    out = [(r["pickup_community_area_name"], r["yoy"]) for r in R.area_yoy_growth(fact(spark, rows)).collect()]
    assert out == [("Area 1", 57.0), ("Area 2", 13.0), ("Area 3", -13.0)]


def test_heatmap_weekday_and_hour_in_utc(spark):
    out = R.pickup_heatmap(fact(spark, [trip(start=dt.datetime(2023, 1, 1, 0, 15))])).collect()
    assert [(r["weekday"], r["hour"]) for r in out] == [("Sun", 0)]


def test_payment_mix_after_recode(spark):
    rows = [trip(payment_type="Pcard"), trip(payment_type="Prcard"), trip(payment_type=None, trip_total=5.0)]
    out = {r["payment_type"]: r["area_trips"] for r in R.payment_mix(fact(spark, rows)).collect()}
    assert out == {"Prcard": 2, None: 1}


def test_busiest_taxis_tie_break_and_no_gaps(spark):
    rows = [trip(taxi_id=t) for t in ["b", "a", "c", "c", "d", "e", "f"]]
    out = [(r["rank"], r["taxi_id"], r["trips"]) for r in R.busiest_taxis_per_month(fact(spark, rows)).orderBy("rank").collect()]
    assert out == [(1, "c", 2), (2, "a", 1), (3, "b", 1), (4, "d", 1), (5, "e", 1)]


def test_all_years_growth_needs_consecutive_years(spark):
    rows = [trip(start=dt.datetime(2019, 5, 1, 8))] * 4 + [trip(start=dt.datetime(2021, 5, 1, 8))] * 2 + [trip(start=dt.datetime(2022, 5, 1, 8))] * 3
    out = [(r["year"], r["trips_prev"], r["trips"], r["yoy"]) for r in R.area_yoy_growth_all_years(fact(spark, rows)).collect()]
    assert out == [(2022, 2, 3, 50.0)]


def test_shares_sum_to_one(spark, sf001):
    from fareway.plans.warehouse import fact_from_tables
    from pyspark.sql import functions as F

    f = fact_from_tables(spark, sf001)
    sums = R.company_trip_share(f).groupBy("month").agg(F.sum("trip_share").alias("s"), F.count_if(F.col("company_name") == "Others").alias("o")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 and r["o"] <= 1 for r in sums)
    heat = R.pickup_heatmap(f).agg(F.sum("trips")).first()[0]
    mix = R.payment_mix(f).agg(F.sum("area_trips")).first()[0]
    assert heat == mix


def test_anomalies_count_trips_of_no_seconds(spark):
    start = dt.datetime(2023, 1, 1, 8)
    rows = [trip(trip_seconds=0), trip(end=start, start=start, trip_seconds=300), trip(trip_miles=0.0), trip(fare=-1.0), trip(fare=1000.0)]
    row = R.trip_anomalies_per_month(fact(spark, rows)).first()
    assert (row["trips"], row["zero_duration"], row["zero_miles"], row["negative_fare"], row["extreme_fare"]) == (5, 1, 1, 1, 1)


def test_tip_rate_takes_only_known_tips(spark):
    rows = [trip(fare=10.0, tips=2.0), trip(fare=30.0, tips=None), trip(fare=0.0, tips=1.0, payment_type="Credit Card"), trip(tips=None, payment_type="Mobile")]
    out = {r["payment_type"]: (r["trips"], r["fare_sum"], r["tips_sum"], r["tip_rate"]) for r in R.tip_rate_by_payment_and_area(fact(spark, rows)).collect()}
    assert out == {"Cash": (2, 10, 2, 0.2), "Credit Card": (1, 0, 1, None), "Mobile": (1, None, None, None)}


def test_speed_outliers_at_the_limit(spark):
    cases = [(5.0, 180), (5.01, 180), (1.0, 0), (0.0, 0), (-1.0, 60), (1.0, -60), (None, 0), (1.0, None)]
    row = R.trip_speed_outliers(fact(spark, [trip(trip_miles=m, trip_seconds=s) for m, s in cases])).first()
    assert row["speed_outliers"] == 4 and row["timeless_outliers"] == 2 and row["trips"] == row["speed_outliers"] / row["share"]


def test_growth_reports_worked_out_by_hand(spark):
    at = lambda year: dt.datetime(year, 5, 1, 8)
    rows = [trip(start=at(2022))] * 2 + [trip(start=at(2023))] * 3 + [trip(start=at(2023), company="Beta Taxi", dropoff_community_area=7)]
    table = fact(spark, rows)
    for report, name in ((R.company_yoy_growth, "Alpha"), (R.dropoff_area_yoy_growth, "Area 32")):
        grown = [tuple(r) for r in report(table).collect() if name in tuple(r)]
        assert len(grown) == 1 and {2, 3, 50} <= set(grown[0])
