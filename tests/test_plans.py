"""Physical plans: pushdown, pruning, broadcast lookups and no Python in the hot path."""

from __future__ import annotations

from fareway.plans import jobs


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_fact_plan_is_one_stage_with_pushdown_and_broadcasts(spark, sf001):
    df = jobs.stage_trips(spark, sf001)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(taxi_id), IsNotNull(trip_start_timestamp)" in plan
    assert "Exchange hashpartitioning" not in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "census_tract" not in read_schema and "location" not in read_schema


def test_reports_prune_columns_and_stay_in_the_jvm(spark, sf001):
    for name in ("trips_per_month", "top_routes", "payment_mix", "company_trip_share", "active_taxis_per_day"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "pickup_centroid_location" not in plan, name
        assert plan.count("BroadcastHashJoin") >= 1, name


def test_stored_fact_prunes_partitions(spark, sf001):
    from fareway.plans.reports import payment_mix
    from fareway.plans.warehouse import read_fact

    stored = jobs.build_trip_fact(spark, sf001)
    path = stored.inputFiles()[0].split("/pickup_month_start=")[0]
    plan = _plan(payment_mix(read_fact(spark, path)))
    assert "PartitionFilters: [isnotnull(pickup_month_start" in plan
    assert "pickup_month_start#" in plan and ">= 2023-01-01)" in plan
    assert "GreaterThanOrEqual(pickup_datetime,2023-01-01 00:00:00.0)" in plan


def test_year_bounded_reports_push_the_range_into_the_raw_scan(spark, sf001):
    plan = _plan(jobs.pickup_heatmap(spark, sf001))
    assert "GreaterThanOrEqual(trip_start_timestamp,1672531200000000000)" in plan
    assert "LessThan(trip_start_timestamp,1704067200000000000)" in plan
    plan = _plan(jobs.trips_per_month(spark, sf001))
    assert "GreaterThanOrEqual(trip_start_timestamp,1546300800000000000)" in plan
