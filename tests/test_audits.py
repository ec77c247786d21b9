"""Raw audits on hand-built rows."""

from __future__ import annotations

import datetime as dt

from fareway.plans import audits
from tests.rows import mapping_frame, raw_frame, trip


def test_copies_versus_revisions(spark):
    base = trip(trip_id="r1")
    rows = [base, dict(base), dict(base, fare=12.0, trip_total=14.75, year=2023, month=3), trip(trip_id="c1"), trip(trip_id="c1")]
    rows[4].update({k: rows[3][k] for k in rows[3] if k != "trip_id"})
    raw = raw_frame(spark, rows)
    dup = {r["trip_id"]: (r["rows"], r["distinct_rows"]) for r in audits.raw_duplicate_trip_ids(raw).collect()}
    assert dup == {"r1": (3, 2), "c1": (2, 1)}
    rev = audits.revised_trip_versions(raw).collect()
    assert [(r["trip_id"], r["versions"], r["rows"], r["first_filed"], r["last_filed"], r["fare_max"]) for r in rev] == [
        ("r1", 2, 3, 202301, 202303, 12.0)
    ]


def test_rejection_reasons_in_rule_order(spark):
    rows = [
        trip(trip_id="inc", fare=None, taxi_id="NA"),
        trip(trip_id="zero", trip_total=0.0, payment_type="Cash", taxi_id="NA"),
        trip(trip_id="nullpay", trip_total=0.0, payment_type=None),
        trip(trip_id="taxi", taxi_id=None, company="Nobody"),
        trip(trip_id="co", company="Nobody"),
        trip(trip_id="kept"),
    ]
    got = {r["trip_id"]: r["reason"] for r in audits.staging_rejects(raw_frame(spark, rows), mapping_frame(spark)).collect()}
    assert got == {"inc": "incomplete", "zero": "zero_total", "nullpay": "zero_total", "taxi": "unknown_taxi", "co": "unmapped_company"}


def test_misfiled_and_cap(spark):
    rows = [trip(start=dt.datetime(2019, 1, 20, 8), year=2019, month=3), trip(start=dt.datetime(2018, 12, 31, 23), year=2019, month=1), trip()]
    got = sorted(tuple(r) for r in audits.misfiled_trips(raw_frame(spark, rows)).collect())
    assert got == [(2019, 1, 2018, 12, 1, 1), (2019, 3, 2019, 1, 1, 2)]
    cap = sorted(tuple(r) for r in audits.month_cap_overflow(raw_frame(spark, [trip(), trip(), trip(start=dt.datetime(2023, 2, 1, 8))]), cap=1).collect())
    assert cap == [(2023, 1, 2, 1, 1), (2023, 2, 1, 1, 0)]


def test_rows_of_repeated_ids_are_picked(spark):
    rows = [trip(trip_id="a"), trip(trip_id="a"), trip(trip_id="b"), trip(trip_id="c", fare=3.0), trip(trip_id="c")]
    raw = raw_frame(spark, rows)
    assert sorted(r["trip_id"] for r in audits.rows_of_repeated_ids(raw).collect()) == ["a", "a", "c", "c"]
    dup = {tuple(r) for r in audits.exact_duplicate_raw_rows(raw).collect()}
    assert dup == {(2023, 1, 5, 4, 1)}
