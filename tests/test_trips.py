"""Latest versions, shifts and moves, against plain versions over the same made-up trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from fareway.plans import trips
from fareway.plans.models import dim_areas, fact_trips, stage_trips
from fareway.plans.trips import latest_versions, next_pickup_moves, taxi_shifts
from tests.rows import areas_frame, mapping_frame, raw_frame, trip

HOURS = dt.timedelta(hours=1)


def fact_of(spark, rows):
    return fact_trips(stage_trips(raw_frame(spark, rows), mapping_frame(spark)), dim_areas(areas_frame(spark)))


def at(hour, minute=0, day=1):
    return dt.datetime(2023, 1, day, hour, minute)


@pytest.fixture(scope="module")
def many_trips():
    """Trips of a few taxis over some days: overlapping, empty, backward, repeated and revised."""
    draw = random.Random(4)
    rows = []
    for n in range(400):
        start = at(0) + dt.timedelta(minutes=15 * draw.randrange(96 * 12))
        end = start + dt.timedelta(minutes=15 * draw.choice([0, 1, 1, 2, 3, 9, 30, -2]))
        rows.append(trip(trip_id=f"t{draw.randrange(330)}", taxi_id=draw.choice(["A", "B", "", "na", "a"]), start=start, end=end,
                         pickup_community_area=draw.choice([8, 32, 76, None, 99]), dropoff_community_area=draw.choice([8, 32, 99])))
    return rows + rows[:40]


def test_latest_version_wins_and_is_one_whole_row(spark):
    rows = [
        trip(trip_id="a", fare=10.0, year=2023, month=3), trip(trip_id="a", fare=10.0, year=2023, month=3), trip(trip_id="a", fare=9.0, year=2023, month=4),
        trip(trip_id="b", payment_type=None, tips=5.0, trip_total=1.0), trip(trip_id="b", payment_type="Cash", tips=None),
        trip(trip_id="c", taxi_id="Z"), trip(trip_id="c", taxi_id="é"), trip(trip_id="C"),
    ]
    fact = fact_of(spark, rows)
    latest = latest_versions(fact)
    assert latest.columns == fact.columns
    found = {r.trip_id: r for r in latest.collect()}
    assert set(found) == {"a", "b", "c", "C"}
    assert found["a"].fare_amount == 9 and found["b"].tips_amount == 5 and found["b"].payment_type is None and found["c"].taxi_id == "é"
    assert sorted(latest_versions(latest.repartition(3)).collect()) == sorted(latest.collect())


def test_shifts_of_the_documented_example(spark):
    rows = [trip(start=at(8), end=at(9)), trip(start=at(8, 30), end=at(9, 15)), trip(start=at(13, 15), end=at(13, 30)), trip(start=at(17, 45), end=at(18))]
    found = sorted(tuple(r) for r in taxi_shifts(fact_of(spark, rows)).collect())
    assert found == [("T1", at(8), at(13, 30), 3, 5400), ("T1", at(17, 45), at(18), 1, 900)]


def test_shifts_match_a_plain_version(spark, many_trips):
    fact = fact_of(spark, many_trips)
    taxis = defaultdict(list)
    for r in fact.collect():
        taxis[r.taxi_id].append((r.pickup_datetime, max(r.pickup_datetime, r.dropoff_datetime), r.trip_id))
    expected = []
    for taxi, trips in taxis.items():
        shifts = []
        for start, end, trip_id in sorted(trips):
            if not shifts or start - shifts[-1][1] > 4 * HOURS:
                shifts.append([start, end, set(), set()])
            shift = shifts[-1]
            shift[1] = max(shift[1], end)
            shift[2].add(trip_id)
            shift[3] |= {start + n * HOURS / 4 for n in range((end - start) // (HOURS / 4))}
        expected += [(taxi, start, end, len(ids), 900 * len(quarters)) for start, end, ids, quarters in shifts]
    assert sorted(tuple(r) for r in taxi_shifts(fact.repartition(6)).collect()) == sorted(expected)


def test_moves_match_a_plain_version(spark, many_trips):
    trips = latest_versions(fact_of(spark, many_trips))
    taxis = defaultdict(list)
    for r in trips.collect():
        taxis[r.taxi_id].append((r.pickup_datetime, r.dropoff_datetime, r.trip_id, r.pickup_community_area_name, r.dropoff_community_area_name))
    waits = defaultdict(list)
    for rows in taxis.values():
        rows.sort(key=lambda row: row[:3])
        for before, after in zip(rows, rows[1:]):
            if dt.timedelta(0) <= after[0] - before[1] <= 4 * HOURS:
                waits[before[4], after[3]].append((after[0] - before[1]).total_seconds() / 60)
    found = {(r.from_area, r.to_area): r for r in next_pickup_moves(trips.repartition(5)).collect()}
    assert found.keys() == waits.keys()
    for (origin, area), minutes in waits.items():
        row = found[origin, area]
        total = sum(len(values) for key, values in waits.items() if key[0] == origin)
        assert row.moves == len(minutes) and row.share == pytest.approx(len(minutes) / total)
        assert row.mean_wait_minutes == pytest.approx(sum(minutes) / len(minutes))


def test_empty_fact(spark):
    fact = fact_of(spark, [trip()]).where("false")
    assert latest_versions(fact).count() == taxi_shifts(fact).count() == next_pickup_moves(fact).count() == 0


def test_many_repeated_ids_give_the_same_results(spark, many_trips, monkeypatch):
    fact = fact_of(spark, many_trips)
    few = [sorted(map(str, f(fact).collect())) for f in (latest_versions, taxi_shifts)]
    monkeypatch.setattr(trips, "MOST_REPEATED", 0)
    assert few == [sorted(map(str, f(fact).collect())) for f in (latest_versions, taxi_shifts)]


def test_only_repeated_trips_are_brought_together(spark):
    rows = [trip(trip_id=f"t{n}") for n in range(50)] + [trip(trip_id="t7", fare=9.0)]
    plan = latest_versions(fact_of(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
    assert latest_versions(fact_of(spark, rows)).count() == 50
