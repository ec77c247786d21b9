"""Active taxis of any period are close to the exact numbers, and trips are exact."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from fareway.plans import jobs
from fareway.plans.warehouse import fact_from_tables


def test_periods_match_exact_counts(spark, sf001):
    days = fact_from_tables(spark, sf001).groupBy(F.to_date("pickup_datetime").alias("date"), "company_name", "taxi_id").count().collect()

    def exact(periods):
        taxis, trips = defaultdict(set), defaultdict(int)
        for first, last in periods:
            for r in days:
                if first <= r.date <= last:
                    for company in (r.company_name, None):
                        taxis[first, last, company].add(r.taxi_id)
                        trips[first, last, company] += r["count"]
        return {key: (trips[key], len(taxis[key])) for key in taxis}

    overlapping = [(dt.date(2019, 3, 5), dt.date(2019, 3, 5)), (dt.date(2019, 1, 1), dt.date(2022, 6, 30)), (dt.date(2000, 1, 1), dt.date(2000, 2, 1))]
    months = {(r.date.replace(month=1, day=1), (r.date.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)) for r in days if r.date.year >= 2019}
    for periods, given in ((overlapping, overlapping), (months, None)):
        found = {(r.first_date, r.last_date, r.company_name): r for r in jobs.active_taxis_any_period(spark, sf001, given).collect()}
        expected = exact(periods)
        assert found.keys() == expected.keys()
        for key, (trips, taxis) in expected.items():
            assert found[key].trips == trips and abs(found[key].taxis_estimate - taxis) <= 0.05 * taxis
    assert jobs.active_taxis_any_period(spark, sf001, []).count() == 0
