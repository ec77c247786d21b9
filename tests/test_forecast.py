"""The demand forecast: a full grid, no look ahead, and fewer errors than the plain forecast."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareway.plans.forecast import forecast_area_demand
from fareway.plans.warehouse import dimension_from_tables, fact_from_tables

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("month", [dt.date(2023, 12, 1), dt.date(2022, 2, 1)])
def test_beats_the_mean_of_the_last_four_weekdays(spark, sf001, month):
    fact = fact_from_tables(spark, sf001)
    picked = fact.select(F.col("pickup_community_area_id").alias("area"), F.to_date("pickup_datetime").alias("date")).collect()
    counts = Counter((r.area, r.date) for r in picked)
    rows = forecast_area_demand(fact, dimension_from_tables(spark, sf001), month).collect()
    days = {r.date for r in rows}
    assert len(rows) == 78 * len(days) and min(days) == month and (max(days) + DAY).day == 1
    errors, plain_errors = 0.0, 0.0
    for r in rows:
        assert r.trips == counts[r.pickup_community_area_id, r.date] and 0 <= r.forecast < float("inf")
        last = next(month - n * DAY for n in range(1, 8) if (month - n * DAY).weekday() == r.date.weekday())
        plain = sum(counts[r.pickup_community_area_id, last - 7 * n * DAY] for n in range(4)) / 4
        errors += (r.forecast - r.trips) ** 2
        plain_errors += (plain - r.trips) ** 2
    assert errors < plain_errors


def test_later_pickups_change_nothing(spark, sf001):
    fact, dimension, month = fact_from_tables(spark, sf001), dimension_from_tables(spark, sf001), dt.date(2023, 6, 1)
    known = fact.where(F.col("pickup_datetime") < F.lit(month))
    key = lambda df: sorted((r.pickup_community_area_id, r.date, round(r.forecast, 9)) for r in df.collect())
    assert key(forecast_area_demand(fact, dimension, month)) == key(forecast_area_demand(known, dimension, month))
    assert all(r.forecast == r.trips == 0 for r in forecast_area_demand(known.where("false"), dimension, month).collect())
