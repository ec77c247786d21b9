"""The reusable operators on small made-up relations."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareway.functions.expressions import packed, unpacked
from fareway.sources.tables import rebalanced
from fareway.operators.aggregates import bucket_totals, count_active_taxis, count_taxis_and_trips, count_trips, mean_of_counts
from fareway.operators.filters import filter_companies, filter_years, project_rename
from fareway.operators.joins import join_group_total, join_periods
from fareway.operators.windows import group_total, rank_in_group, rolling_mean, sort_desc, top_k_per_group


def _trips(spark):
    rows = [
        ("t1", "A", "x", 2022), ("t2", "A", "x", 2022), ("t3", "B", "x", 2023),
        ("t4", "A", "y", 2023), ("t5", "C", "y", 2023), (None, "C", "y", 2023),
    ]
    return spark.createDataFrame(rows, "trip_id string, taxi_id string, company_name string, year long")


def test_counts(spark):
    df = _trips(spark)
    assert {(r["company_name"], r["trips"]) for r in count_trips(df, ["company_name"]).collect()} == {("x", 3), ("y", 2)}
    assert {(r["company_name"], r["taxis"]) for r in count_active_taxis(df, ["company_name"]).collect()} == {("x", 2), ("y", 2)}
    both = {(r["company_name"], r["active_taxis"], r["trips"]) for r in count_taxis_and_trips(df, ["company_name"]).collect()}
    assert both == {("x", 2, 3), ("y", 2, 2)}
    avg = {r["company_name"]: r["avg_trips"] for r in mean_of_counts(df, ["company_name"], ["taxi_id"]).collect()}
    assert avg == {"x": 1.5, "y": 1.0}


def test_buckets_and_periods(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 11), ("c", 600)], "company_name string, taxis long")
    got = {(r["company_size"], r["taxis"], r["companies"]) for r in bucket_totals(sizes, "taxis").collect()}
    assert got == {("1 - 10", 10, 1), ("11 - 100", 11, 1), ("500+", 600, 1)}
    y0 = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n0 long")
    y1 = spark.createDataFrame([("a", 5), ("c", 6), (None, 7)], "k string, n1 long")
    assert [tuple(r) for r in join_periods(y0, y1, ["k"]).collect()] == [("a", 5, 1)]
    totals = spark.createDataFrame([("a", 10)], "k string, total long")
    assert [tuple(r) for r in join_group_total(y0, totals, ["k"]).collect()] == [("a", 1, 10)]


def test_windows(spark):
    df = spark.createDataFrame([("p", "d1", 5), ("p", "d2", 3), ("p", "d3", 3), ("q", "d1", 1)], "k string, d string, n long")
    top = {(r["k"], r["d"]) for r in top_k_per_group(df, ["k"], [F.desc("n"), F.asc("d")], 2).collect()}
    assert top == {("p", "d1"), ("p", "d2"), ("q", "d1")}
    ranks = {(r["k"], r["d"]): r["rn"] for r in rank_in_group(df, ["k"], [F.desc("n"), F.asc("d")]).collect()}
    assert ranks[("p", "d3")] == 3
    totals = {(r["k"], r["d"]): r["t"] for r in group_total(df, ["k"], "n", "t").collect()}
    assert totals[("p", "d2")] == 11 and totals[("q", "d1")] == 1
    rolled = {(r["k"], r["d"]): r["m"] for r in rolling_mean(df, "n", "d", rows=2, alias="m", partition_by=["k"]).collect()}
    assert rolled == {("p", "d1"): 5.0, ("p", "d2"): 4.0, ("p", "d3"): 3.0, ("q", "d1"): 1.0}
    assert [r["n"] for r in sort_desc(df, ["n"]).collect()][:1] == [5]


def test_filters(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.datetime(2021, 12, 31, 23, 59), "x"), (dt.datetime(2022, 1, 1), "y"), (dt.datetime(2023, 12, 31, 23, 59), "x"), (dt.datetime(2024, 1, 1), "x")],
        "pickup_datetime timestamp, company_name string",
    )
    assert filter_years(df, 2022, 2023).count() == 2
    assert filter_years(df, 2022).count() == 3
    assert filter_companies(df, ["x"]).count() == 3
    assert project_rename(df, {"c": "company_name"}).columns == ["c"]


def test_texts_are_packed_without_loss(spark):
    texts = ["", "0", "00", "ab", "AB", "aB", "abc", "é", "ab\n", "\x01", "\x00ab", "zz", "ab" * 64, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed("t").alias("p"))
    rows = df.select("t", "p", unpacked("p").alias("back")).collect()
    assert [r.back for r in rows] == [r.t for r in rows] == texts
    assert len({bytes(r.p) for r in rows if r.p is not None}) == len(texts) - 1
    assert len(rows[-2].p) == 65


def test_ids_move_as_bytes_before_a_write(spark):
    df = spark.createDataFrame([("ab12", "T1", 1), (None, "cd", 2)], "trip_id string, taxi_id string, month int")
    moved = rebalanced(df, "month")
    assert sorted(moved.collect(), key=lambda r: r.month) == df.collect() and moved.columns == df.columns
    plan = moved._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex(trip_id" in plan[plan.index("RebalancePartitions"):]
