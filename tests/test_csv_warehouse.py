"""From a folder of CSV files to the stored fact and reports."""

from __future__ import annotations

import datetime as dt
import os

from fareway.plans import jobs
from fareway.plans.reports import STANDARD_REPORTS

HEADER = "trip_id,taxi_id,trip_start_timestamp,trip_end_timestamp,trip_seconds,trip_miles,pickup_community_area,dropoff_community_area,fare,trip_total,payment_type,company"


def line(trip_id, month, company, taxi="T1"):
    return f'{trip_id},{taxi},2023-{month:02d}-05T08:00:00.000,2023-{month:02d}-05T08:15:00.000,900,2.5,8,,10,12,Cash,{company}'


def test_csv_folder_becomes_fact_and_reports(spark, workdir):
    files = {
        "extracts/taxi_trips_2023_01_a.csv": [HEADER, line("t1", 1, '"Say ""Cab"", Inc."'), line("t1", 1, '"Say ""Cab"", Inc."'), line("late", 2, " Plain"), "broken", line("open", 1, '"Plain')],
        "extracts/taxi_trips_2023_01_b.csv": [HEADER, line("t2", 1, " Plain"), line("t3", 1, "Plain"), line("t4", 1, " Plain", "NA")],
        "extracts/taxi_trips_2023_02_a.csv": [HEADER, line("t5", 2, "")],
        "company_spellings.csv": ["company_name_old,company_name_new", '"Say ""Cab"", Inc.",Say', '" Plain","Plain  Co, ltd"', '"",Nameless'],
        "community_areas.csv": ["number,name", "0,outside_city", '8,"O\'Hare, North"'],
    }
    os.makedirs(f"{workdir}/extracts")
    for name, lines in files.items():
        with open(f"{workdir}/{name}", "w") as out:
            out.write("\n".join(lines) + "\n")
    fact = jobs.csv_folder_to_warehouse(spark, workdir).collect()
    assert sorted((r.trip_id, r.company_name, r.pickup_month) for r in fact) == [("t1", "Say", 1), ("t1", "Say", 1), ("t2", "Plain  Co, ltd", 1), ("t5", "Nameless", 2)]
    assert {(r.pickup_community_area_name, r.dropoff_community_area_name) for r in fact} == {("O'Hare, North", "outside_city")}
    assert {r.month.month: r.trips for r in spark.table("report_trips_per_month").collect()} == {1: 3, 2: 1}
    assert all(spark.catalog.tableExists(f"report_{name}") for name in STANDARD_REPORTS)
    assert spark.table("taxi_raw").count() == 6 and spark.table("staged_trips").count() == 4
    later = jobs.csv_folder_to_warehouse(spark, workdir, start=dt.date(2023, 2, 1), end=dt.date(2023, 3, 1))
    assert [r.trip_id for r in later.collect()] == ["t5"]
