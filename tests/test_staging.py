"""Staging and fact edge cases, each changing one valid trip."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fareway.operators.quality import FACT_CHECKS, STAGING_CHECKS, model_check_counts
from fareway.plans.models import dev_sample, dim_areas, fact_trips, stage_trips
from fareway.sources.schemas import FACT_COLUMNS, STAGING_COLUMNS
from tests.rows import areas_frame, mapping_frame, raw_frame, trip


def staged(spark, rows):
    return stage_trips(raw_frame(spark, rows), mapping_frame(spark))


def fact(spark, rows):
    return fact_trips(staged(spark, rows), dim_areas(areas_frame(spark)))


def test_valid_trip_is_kept_with_exact_money(spark):
    out = staged(spark, [trip()]).collect()
    assert len(out) == 1
    r = out[0]
    assert r["total_amount"] == Decimal("12.750000000")
    assert r["pickup_datetime"] == dt.datetime(2023, 1, 1, 8, 0)
    assert r["company_name"] == "Alpha"
    assert r["pickup_year"] == 2023 and r["pickup_month"] == 1
    assert list(staged(spark, [trip()]).columns) == STAGING_COLUMNS


def test_nanosecond_start_becomes_microsecond_timestamp(spark):
    r = staged(spark, [trip(trip_start_timestamp=1672560000000000000)]).collect()[0]
    assert r["pickup_datetime"] == dt.datetime(2023, 1, 1, 8, 0)


@pytest.mark.parametrize("col", ["trip_start_timestamp", "trip_end_timestamp", "fare", "trip_seconds", "trip_miles"])
def test_incomplete_trips_drop(spark, col):
    assert staged(spark, [trip(**{col: None})]).count() == 0


@pytest.mark.parametrize("change", [{"trip_seconds": 0}, {"trip_miles": 0.0}, {"fare": -1.0}])
def test_zero_and_negative_values_pass(spark, change):
    assert staged(spark, [trip(**change)]).count() == 1


@pytest.mark.parametrize("col", ["tips", "tolls", "extras", "pickup_centroid_latitude", "dropoff_centroid_longitude"])
def test_optional_columns_may_be_null(spark, col):
    assert staged(spark, [trip(**{col: None})]).count() == 1


@pytest.mark.parametrize(
    "total,payment,kept",
    [
        (0.0, "Cash", False),
        (0.0, None, False),
        (0.0, "No Charge", True),
        (None, "Cash", False),
        (None, None, False),
        (None, "No Charge", True),
        (5.0, None, True),
    ],
)
def test_zero_total_filter_is_three_valued(spark, total, payment, kept):
    assert staged(spark, [trip(trip_total=total, payment_type=payment)]).count() == (1 if kept else 0)


def test_payment_recode(spark):
    rows = [trip(payment_type="Pcard"), trip(payment_type="Barter"), trip(payment_type=None)]
    got = sorted((r["payment_type"] or "") for r in staged(spark, rows).collect())
    assert got == ["", "Barter", "Prcard"]


@pytest.mark.parametrize("taxi,kept", [("NA", False), (None, False), ("na", True), ("", True)])
def test_unknown_taxi_sentinel(spark, taxi, kept):
    assert staged(spark, [trip(taxi_id=taxi)]).count() == (1 if kept else 0)


@pytest.mark.parametrize("company", [None, "Unmapped Cab", "ALPHA CAB", "Alpha Cab "])
def test_company_lookup_is_exact_and_filters(spark, company):
    assert staged(spark, [trip(company=company)]).count() == 0


def test_company_with_quotes_and_commas_maps(spark):
    rows = [trip(company='The "Gamma" Co'), trip(company="Alpha Cab, Inc.")]
    assert sorted(r["company_name"] for r in staged(spark, rows).collect()) == ["Alpha", "Gamma"]


def test_area_defaults_and_names(spark):
    rows = [trip(pickup_community_area=None), trip(pickup_community_area=99)]
    out = sorted(fact(spark, rows).collect(), key=lambda r: r["pickup_community_area_id"])
    assert out[0]["pickup_community_area_id"] == 0 and out[0]["pickup_community_area_name"] == "outside_city"
    assert out[1]["pickup_community_area_id"] == 99 and out[1]["pickup_community_area_name"] is None
    assert out[1]["dropoff_community_area_name"] == "Area 32"


def test_fact_keeps_every_staged_row_and_column_order(spark):
    rows = [trip(trip_id="same")] * 3 + [trip()]
    f = fact(spark, rows)
    assert f.columns == FACT_COLUMNS
    assert f.count() == staged(spark, rows).count() == 4


def test_checks_on_edge_rows(spark):
    rows = [trip(trip_id="dup"), trip(trip_id="dup"), trip(trip_id="dup"),
            trip(pickup_community_area=99), trip(payment_type="Barter"),
            trip(trip_total=None, payment_type="No Charge")]
    s = staged(spark, rows)
    dim = dim_areas(areas_frame(spark))
    checks = {(r["column_name"], r["check_name"]): r["failures"] for r in model_check_counts("staging", s, STAGING_CHECKS, {"dimension": dim}).collect()}
    assert checks[("trip_id", "unique")] == 1
    assert checks[("payment_type", "accepted_values")] == 1
    assert checks[("total_amount", "not_null")] == 1
    assert checks[("pickup_community_area_id", "relationships")] == 1
    assert checks[("dropoff_community_area_id", "relationships")] == 0
    assert len(checks) == 17
    f = fact_trips(s, dim)
    fchecks = {(r["column_name"], r["check_name"]): r["failures"] for r in model_check_counts("fact", f, FACT_CHECKS, {"dimension": dim}).collect()}
    assert len(fchecks) == 19
    assert fchecks[("pickup_community_area_name", "not_null")] == 1


def test_dev_sample(spark):
    rows = [trip(trip_id=f"t{i:03d}") for i in range(10)]
    s = staged(spark, rows)
    assert dev_sample(s).count() == 10
    assert sorted(r["trip_id"] for r in dev_sample(s, True, 3).collect()) == ["t000", "t001", "t002"]
    assert dev_sample(s, True, 100).count() == 10
