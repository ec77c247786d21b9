"""Forecasts of the demand for taxis per pickup area and day.

For every area and weekday two estimates are taken from the four weeks before a month: the mean
of its last four such weekdays, and the area's daily mean times the whole city's pattern of
weekdays. The first knows the area's own pattern but rests on four days only; the second rests
on many. Their best mix is measured on the months before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.expressions import timestamp_literal, to_day

#: Earlier months on which the mix of the two estimates is measured.
PAST_MONTHS = 6


def _months_before(month: dt.date, n: int) -> dt.date:
    at = month.year * 12 + month.month - 1 - n
    return dt.date(at // 12, at % 12 + 1, 1)


def forecast_area_demand(fact: DataFrame, dimension: DataFrame, month: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Forecast and actual trips for every area of the dimension and every day of ``month``.

    The forecast uses pickups before the month only. Repeated rows of the fact count.
    """
    month = month.replace(day=1)
    first, end = _months_before(month, PAST_MONTHS), _months_before(month, -1)
    since = timestamp_literal(dt.datetime.combine(first - dt.timedelta(days=28), dt.time()))
    picked = fact.where((F.col("pickup_datetime") >= since) & (F.col("pickup_datetime") < timestamp_literal(dt.datetime.combine(end, dt.time()))))
    daily = picked.groupBy(F.col("pickup_community_area_id").alias("area"), to_day("pickup_datetime").alias("date")).agg(F.count("*").alias("trips"))

    areas = dimension.select(F.col("community_area_id").alias("area"), F.col("community_area_name").alias("name"))
    days = F.sequence(F.lit(first - dt.timedelta(days=28)), F.lit(end - dt.timedelta(days=1)))
    grid = areas.withColumn("date", F.explode(days)).join(daily, ["area", "date"], "left").fillna(0, ["trips"])
    grid = grid.withColumn("month", F.trunc("date", "month")).withColumn("weekday", F.weekday("date"))

    # The four weeks before each month hold every weekday four times.
    coming = F.add_months("month", 1)
    before = grid.where(F.col("date") >= F.date_sub(coming, 28)).withColumn("month", coming)
    weekly = before.groupBy("month", "area", "weekday").agg((F.sum("trips") / 4).alias("own"))
    total = lambda *keys: F.sum("own").over(Window.partitionBy("month", *keys))
    shared = F.coalesce(F.try_divide(total("area") * total("weekday"), total()), F.lit(0.0))
    estimates = weekly.select("month", "area", "weekday", "own", shared.alias("shared"))

    rows = grid.where(F.col("month") >= F.lit(first)).join(estimates, ["month", "area", "weekday"])
    apart = F.col("own") - F.col("shared")
    fit = rows.where(F.col("month") < F.lit(month)).agg(F.sum((F.col("trips") - F.col("shared")) * apart), F.sum(apart * apart)).first()
    weight = min(1.0, max(0.0, fit[0] / fit[1])) if fit[1] else 1.0
    return rows.where(F.col("month") == F.lit(month)).select(
        F.col("area").alias("pickup_community_area_id"),
        F.col("name").alias("pickup_community_area_name"),
        "date",
        (F.col("shared") + weight * apart).alias("forecast"),
        "trips",
    )
