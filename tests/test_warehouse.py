"""Warehouse build gating, lookups, quality report, report refresh and approximations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareway.operators.quality import quality_report
from fareway.plans import approx, jobs, reports
from fareway.plans.refresh import refresh_reports
from fareway.plans.warehouse import CheckFailed, build_warehouse, fact_from_tables, load_company_mapping, read_fact
from tests.rows import areas_frame, mapping_frame, raw_frame, trip


def test_clean_build_writes_fact(spark, workdir):
    raw = raw_frame(spark, [trip(), trip(), trip(pickup_community_area=None)])
    build = build_warehouse(spark, raw, mapping_frame(spark), areas_frame(spark), workdir)
    assert sorted(tuple(r) for r in build.summary.collect()) == [("dimension", True, 0), ("fact", True, 0), ("staging", True, 0)]
    assert read_fact(spark, f"{workdir}/fact").count() == 3
    assert build.checks.count() == 40
    from fareway.sources.tables import read_table_version

    assert read_table_version(spark, f"{workdir}/checks").count() == 40


def test_failed_staging_check_blocks_fact(spark, workdir):
    good = raw_frame(spark, [trip()])
    build_warehouse(spark, good, mapping_frame(spark), areas_frame(spark), workdir)
    dirty = raw_frame(spark, [trip(trip_id="dup"), trip(trip_id="dup"), trip(payment_type="Barter")])
    build = build_warehouse(spark, dirty, mapping_frame(spark), areas_frame(spark), workdir)
    summary = {r["model"]: (r["written"], r["failed_checks"]) for r in build.summary.collect()}
    assert summary == {"staging": (True, 2), "dimension": (True, 0), "fact": (False, None)}
    # the earlier fact table stays in place, by path and by name
    assert read_fact(spark, f"{workdir}/fact").count() == 1
    assert spark.table("fact_trips").count() == 1
    with pytest.raises(CheckFailed):
        build_warehouse(spark, dirty, mapping_frame(spark), areas_frame(spark), workdir, raise_on_failure=True)


def test_failed_checks_are_named_and_fail_a_command_line_run(spark, odd, caplog):
    from fareway.__main__ import main

    with pytest.raises(CheckFailed, match="staging.trip_id unique"):
        main(["build_warehouse", odd])
    caplog.clear()
    summary = {r["model"]: r["written"] for r in jobs.build_warehouse(spark, odd).collect()}
    assert summary == {"staging": True, "dimension": True, "fact": False}
    assert "staging.payment_type accepted_values" in caplog.text


def test_a_dimension_with_failed_checks_is_not_published(spark, workdir):
    from fareway.plans.models import dim_areas
    from fareway.plans.warehouse import write_checked_dimension

    areas = areas_frame(spark)
    write_checked_dimension(dim_areas(areas), workdir, "areas_checked")
    with pytest.raises(CheckFailed, match="dimension.community_area_id unique: 78"):
        write_checked_dimension(dim_areas(areas.union(areas)), workdir, "areas_checked")
    assert spark.table("areas_checked").count() == 78


def test_a_failed_renaming_leaves_the_earlier_table(spark, workdir):
    from fareway.sources import tables

    tables.write_table(spark.range(3), workdir, "renamed")
    with pytest.raises(Exception):
        tables._rename_over(spark, "no_such_table", "renamed")
    assert spark.table("renamed").count() == 3


def test_violations_are_listed_per_check(spark):
    from fareway.operators import quality

    rows = spark.createDataFrame([("a", 1), ("a", None), ("b", 7), (None, 1)], "name string, area long")
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    assert [r["name"] for r in quality.check_unique(rows, "name").collect()] == ["a"]
    assert quality.check_not_null(rows, "area").count() == 1
    assert [r["name"] for r in quality.check_accepted_values(rows, "name", ["a"]).collect()] == ["b"]
    assert [r["area"] for r in quality.check_relationship(rows, "area", parent, "id").collect()] == [7]


def test_company_lookup_validation(spark, workdir):
    ok = load_company_mapping(mapping_frame(spark), f"{workdir}/ok", "mapping_ok")
    assert ok.count() == 4
    with pytest.raises(CheckFailed):
        load_company_mapping(mapping_frame(spark, [("A", "x"), ("A", "y")]), f"{workdir}/dup", "mapping_dup")
    with pytest.raises(CheckFailed):
        load_company_mapping(mapping_frame(spark, [("A", None)]), f"{workdir}/null", "mapping_null")


def test_quality_report_on_real_tables(spark, sf001):
    out = jobs.quality_report(spark, sf001).collect()
    assert len(out) == 40
    assert {r["model"] for r in out} == {"staging", "dimension", "fact"}
    failing = {(r["model"], r["column_name"], r["check_name"]) for r in out if not r["passed"]}
    # the raw data repeats trip ids and carries payment types outside the accepted list
    assert ("staging", "trip_id", "unique") in failing
    assert ("staging", "payment_type", "accepted_values") in failing
    assert not any(m == "dimension" for m, _, _ in failing)


def test_refresh_keeps_previous_version_of_failed_report(spark, sf001, workdir):
    fact = fact_from_tables(spark, sf001)
    first = {r["report"]: r["rows"] for r in refresh_reports(fact, workdir).collect()}
    assert first["trips_per_month"] == reports.trips_per_month(fact).count()
    assert len(first) == 10

    def broken(_):
        raise RuntimeError("made-up failure for the test")

    second = {r["report"]: r["rows"] for r in refresh_reports(fact, workdir, {"trips_per_month": broken}).collect()}
    assert second["trips_per_month"] == first["trips_per_month"]


def test_approximations_within_five_percent(spark, sf001):
    fact = fact_from_tables(spark, sf001)
    exact = {r["date"]: r["taxis"] for r in reports.active_taxis_per_day(fact).collect()}
    est = {r["date"]: r["taxis_estimate"] for r in approx.approx_active_taxis_per_day(fact).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    exact_cy = {(r["company_name"], r["year"]): r["active_taxis"] for r in reports.active_taxis_by_company_year(fact).collect()}
    est_cy = {(r["company_name"], r["year"]): r["taxis_estimate"] for r in approx.approx_active_taxis_by_company_year(fact).collect()}
    assert set(exact_cy) == set(est_cy)
    assert all(abs(est_cy[k] - exact_cy[k]) <= 0.05 * exact_cy[k] for k in exact_cy)
    ids = jobs.approx_distinct_trip_ids_per_month(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet").groupBy("year", "month").agg(F.count_distinct("trip_id").alias("n"))
    exact_ids = {(r["year"], r["month"]): r["n"] for r in raw.collect()}
    assert all(abs(r["trip_ids_estimate"] - exact_ids[(r["year"], r["month"])]) <= 0.05 * exact_ids[(r["year"], r["month"])] for r in ids)


def test_approximate_top_routes_find_the_heavy_hitters(spark, sf001):
    fact = fact_from_tables(spark, sf001)
    exact = reports.top_routes(fact, k=1).collect()
    est = approx.approx_top_routes(fact, jobs.dimension_from_tables(spark, sf001), k=3).where("rank = 1").collect()
    top_exact = {r["pickup_community_area_name"]: r["route_trips"] for r in exact}
    top_est = {r["pickup_community_area_name"]: r["route_trips_estimate"] for r in est}
    assert set(top_exact) == set(top_est)
    assert all(top_est[k] == top_exact[k] for k in top_exact)


def test_quality_report_counts_kinds(spark):
    from fareway.plans.models import dim_areas, fact_trips, stage_trips

    staged = stage_trips(raw_frame(spark, [trip()]), mapping_frame(spark))
    dim = dim_areas(areas_frame(spark))
    out = quality_report(staged, dim, fact_trips(staged, dim)).collect()
    kinds = {}
    for r in out:
        kinds[r["check_name"]] = kinds.get(r["check_name"], 0) + 1
    assert kinds == {"unique": 4, "not_null": 30, "accepted_values": 2, "relationships": 4}
    assert all(r["passed"] for r in out)


def test_staging_checks_read_staging_and_not_the_fact(spark):
    from fareway.plans.models import dim_areas, fact_trips, stage_trips

    staged = stage_trips(raw_frame(spark, [trip(trip_id="a"), trip(trip_id="a"), trip(trip_id="b")]), mapping_frame(spark))
    dim = dim_areas(areas_frame(spark))
    fact = fact_trips(staged, dim).where("trip_id = 'b'")
    failures = {(r["model"], r["column_name"], r["check_name"]): r["failures"] for r in quality_report(staged, dim, fact).collect()}
    assert failures["staging", "trip_id", "unique"] == 1
    assert failures["fact", "trip_id", "unique"] == 0
