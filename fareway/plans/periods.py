"""How many taxis were active in any period, answered from stored daily summaries.

A summary holds, for each day and company, the number of trips and a sketch of the taxis. Sketches
can be merged, so a taxi that drives on several days or for several companies counts once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.functions.expressions import to_day

#: Size of a sketch as a power of two. The standard error is 0.8 %, so that estimates are within
#: 5 % of the exact number also over thousands of periods and companies.
SKETCH_SIZE = 14


def daily_taxi_summaries(fact: DataFrame) -> DataFrame:
    """``date``, ``company_name``, ``trips`` and ``taxis`` (a sketch of the taxi ids)."""
    days = fact.groupBy(to_day("pickup_datetime").alias("date"), "company_name")
    # Sketches skip empty text, but the empty id counts as a taxi; its hash isn't skipped.
    return days.agg(F.count("*").alias("trips"), F.hll_sketch_agg(F.xxhash64("taxi_id"), SKETCH_SIZE).alias("taxis"))


def years_to_date(summaries: DataFrame, since: int = 2019) -> list[tuple[dt.date, dt.date]]:
    """For every month with trips from ``since`` on, the period from 1 January to its last day."""
    months = summaries.select(F.last_day("date").alias("last")).distinct().where(F.year("last") >= since)
    return [(row.last.replace(month=1, day=1), row.last) for row in months.orderBy("last").collect()]


def active_taxis(summaries: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Trips and estimated taxis per period and company, and for all companies together
    (``company_name`` null). A period is its first and last date, both included."""
    if not periods:
        periods = [(dt.date(1970, 1, 2), dt.date(1970, 1, 1))]  # holds no day
    known = F.array(*(F.struct(F.lit(first).alias("first_date"), F.lit(last).alias("last_date")) for first, last in dict.fromkeys(periods)))
    holding = F.filter(known, lambda period: F.col("date").between(period["first_date"], period["last_date"]))
    merged = lambda rows, *keys: rows.groupBy("first_date", "last_date", *keys).agg(F.sum("trips").alias("trips"), F.hll_union_agg("taxis").alias("taxis"))
    placed = summaries.withColumn("period", F.explode(holding)).select("period.*", "company_name", "trips", "taxis")
    companies = merged(placed, "company_name")
    city = merged(companies).withColumn("company_name", F.lit(None).cast("string"))
    return companies.unionByName(city).select("first_date", "last_date", "company_name", "trips", F.hll_sketch_estimate("taxis").cast("double").alias("taxis_estimate"))
