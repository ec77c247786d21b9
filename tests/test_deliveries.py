"""Adding deliveries to a stored fact gives the same table as building it from all trips."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareway.plans import warehouse
from fareway.plans.models import dim_areas, fact_trips, stage_trips
from fareway.plans.warehouse import add_delivery, write_fact
from fareway.sources.schemas import FACT_COLUMNS
from fareway.sources.tables import partition_folders
from tests.rows import areas_frame, mapping_frame, raw_frame, trip
from tests.test_trips import at


@pytest.fixture()
def name(spark):
    name = f"fact_{uuid.uuid4().hex[:8]}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def fact_of(spark, rows):
    return fact_trips(stage_trips(raw_frame(spark, rows), mapping_frame(spark)), dim_areas(areas_frame(spark)))


def rows_of(df):
    return Counter(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def of_month(month, *days):
    """Trips delivered in one month, picked up in the months given."""
    return [trip(trip_id=f"{month}-{n}", start=at(8).replace(month=picked), year=2023, month=month) for n, picked in enumerate(days)]


def test_order_repeats_and_changes_of_deliveries(spark, workdir, name):
    january, february, march = of_month(1, 1, 1), of_month(2, 2, 1, 2), of_month(3, 3, 1)
    write_fact(fact_of(spark, february), f"{workdir}/fact", name)
    add = lambda rows, month: add_delivery(fact_of(spark, rows), 2023, month, f"{workdir}/added", name)
    for rows, month in ((march, 3), (january, 1), (march, 3), (january + january[:1], 1), (january, 1)):
        added = add(rows, month)
    assert rows_of(added) == rows_of(fact_of(spark, january + february + march))
    before = partition_folders(spark.table(name), "pickup_month_start")
    changed = of_month(3, 3, 3)
    assert rows_of(add(changed, 3)) == rows_of(fact_of(spark, january + february + changed))
    after = partition_folders(spark.table(name), "pickup_month_start")
    assert before["2023-02-01"] == after["2023-02-01"] and before["2023-01-01"] != after["2023-01-01"]
    assert rows_of(add([trip(taxi_id="NA")], 3)) == rows_of(fact_of(spark, january + february))
    assert set(partition_folders(spark.table(name), "pickup_month_start")) == {"2023-01-01", "2023-02-01"}
    assert spark.table(name).where(F.col("pickup_month_start") == "2023-02-01").count() == 2
    with pytest.raises(ValueError):
        add(february, 3)


def test_a_failed_run_leaves_the_earlier_fact(spark, workdir, name, monkeypatch):
    write_fact(fact_of(spark, of_month(1, 1)), f"{workdir}/fact", name)

    def broken(*_):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(warehouse, "replace_partitions", broken)
    with pytest.raises(RuntimeError):
        add_delivery(fact_of(spark, of_month(2, 1, 2)), 2023, 2, f"{workdir}/added", name)
    assert spark.table(name).count() == 1
