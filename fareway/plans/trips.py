"""What single trips tell together: their latest versions, taxis' shifts and the way to the next fare.

A few taxi ids, such as the empty one, can hold a large share of all trips. Trips are therefore
put in order within each taxi's days first; only what a day leaves open, a few rows, is then
followed from day to day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.expressions import packed, ratio, to_day, unpacked
from fareway.sources.schemas import FACT_COLUMNS
from fareway.sources.tables import checked_broadcast

LONGEST_BREAK = dt.timedelta(hours=4)
LONGEST_WAIT = dt.timedelta(hours=4)
#: Repeated trip ids that are sent to all tasks at most, as one number each.
MOST_REPEATED = 3_000_000


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _repeated(fact: DataFrame) -> DataFrame:
    """``key``, the hashes of all trip ids that more than one row has. Few other ids share one."""
    return fact.groupBy(F.xxhash64("trip_id").alias("key")).agg(F.count("*").alias("n")).where("n > 1").select("key")


def latest_versions(fact: DataFrame) -> DataFrame:
    """One row per trip id, the version delivered last. Versions of one delivery are compared
    column by column in the order of the fact's columns; the greater value wins, and null is the
    lowest. The order is total, so neither copies nor the order of rows change the result.

    Most trips have one version. Only rows whose trip id repeats are brought together, unless
    there are too many such ids to tell all tasks."""
    repeated = _repeated(fact)
    if repeated.count() > MOST_REPEATED:
        return _latest(fact)
    keyed = fact.select(*FACT_COLUMNS, F.xxhash64("trip_id").alias("key"))
    single, several = (keyed.join(F.broadcast(repeated), "key", how).select(*FACT_COLUMNS) for how in ("left_anti", "left_semi"))
    return single.union(_latest(several))


def _latest(fact: DataFrame) -> DataFrame:
    version = F.struct("pickup_year", "pickup_month", F.struct(*FACT_COLUMNS).alias("trip"))
    return fact.groupBy("trip_id").agg(F.max(version).alias("latest")).select("latest.trip.*")


def _chained(rows: DataFrame, keys: list[str], longest_gap: int) -> DataFrame:
    """Chain intervals (``start``, ``end``) that begin at most ``longest_gap`` after all earlier
    ones have ended. Adds ``chain``, the start of the chain, and ``reached``, the latest end before."""
    earlier = Window.partitionBy(*keys).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.col("reached").isNull() | (F.col("start") - F.col("reached") > longest_gap)
    return rows.withColumn("reached", F.max("end").over(earlier)).withColumn("chain", F.max(F.when(opens, F.col("start"))).over(so_far))


def taxi_shifts(fact: DataFrame, longest_break: dt.timedelta = LONGEST_BREAK) -> DataFrame:
    """Each taxi's shifts: trips that overlap or follow each other within ``longest_break``.

    ``occupied_seconds`` counts the time covered by any trip once. A trip that ends before it
    starts is an instant at its pickup.
    """
    start = F.unix_micros("pickup_datetime")
    # A trip id that no other row has counts where it stands; only the others need comparing.
    repeated = checked_broadcast(_repeated(fact), MOST_REPEATED).withColumn("repeats", F.lit(True))
    trips = fact.where("taxi_id is not null").withColumn("key", F.xxhash64("trip_id")).join(repeated, "key", "left").select(
        packed("taxi_id").alias("taxi_id"),
        F.when(F.col("repeats"), packed("trip_id")).alias("trip_id"),
        (F.col("repeats").isNull() & F.col("trip_id").isNotNull()).cast("long").alias("single"),
        to_day("pickup_datetime").alias("day"),
        start.alias("start"),
        F.greatest(start, F.unix_micros("dropoff_datetime")).alias("end"),
    )
    # Trips of one day without idle time between them form a stretch; stretches form shifts.
    stretched = _chained(trips, ["taxi_id", "day"], 0).select("taxi_id", "day", F.col("chain").alias("stretch"), "trip_id", "single", "end")
    stretches = stretched.groupBy("taxi_id", "day", F.col("stretch").alias("start")).agg(F.max("end").alias("end"), F.sum("single").alias("single"))
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))
    placed = _chained(stretches, ["taxi_id"], _micros(longest_break)).select("taxi_id", "start", "end", F.col("chain").alias("shift"), added.alias("occupied"), "single")
    times = placed.groupBy("taxi_id", "shift").agg(F.max("end").alias("end"), F.sum("occupied").alias("occupied"), F.sum("single").alias("single"))
    members = stretched.where("trip_id is not null").select("taxi_id", F.col("stretch").alias("start"), "trip_id").join(placed.select("taxi_id", "start", "shift"), ["taxi_id", "start"])
    counted = members.groupBy("taxi_id", "shift").agg(F.count_distinct("trip_id").alias("others"))
    return times.join(counted, ["taxi_id", "shift"], "left").select(
        unpacked("taxi_id").alias("taxi_id"),
        F.timestamp_micros("shift").alias("shift_start"),
        F.timestamp_micros("end").alias("shift_end"),
        (F.col("single") + F.coalesce("others", F.lit(0))).alias("trips"),
        F.expr("occupied div 1000000").alias("occupied_seconds"),
    )


def next_pickup_moves(trips: DataFrame, longest_wait: dt.timedelta = LONGEST_WAIT) -> DataFrame:
    """How taxis get from one area's dropoffs to the next pickup, and how long they wait for it.

    ``trips`` holds each trip once (``latest_versions``). A taxi's trip and the one right after it
    make a move if the taxi is free by then and waits at most ``longest_wait``.
    """
    order = ["pickup_datetime", "dropoff_datetime", "trip_id"]
    following = F.struct(F.col("pickup_datetime").alias("at"), F.col("pickup_community_area_name").alias("to_area"))
    rows = trips.select("taxi_id", to_day("pickup_datetime").alias("day"), *order, "pickup_community_area_name", F.col("dropoff_community_area_name").alias("from_area"))
    rows = rows.withColumns({name: packed(name) for name in ("taxi_id", "trip_id")}).repartition("taxi_id", "day").withColumn("trip_id", unpacked("trip_id"))  # ids sort as texts
    in_day = Window.partitionBy("taxi_id", "day").orderBy(*order)
    rows = rows.withColumn("next", F.lead(following).over(in_day)).withColumn("first", F.row_number().over(in_day) == 1)
    # The last trip of a day is followed by the first trip of the taxi's next day with trips.
    ends = rows.where("first or next is null")
    across = ends.withColumn("later", F.lead(following).over(Window.partitionBy("taxi_id").orderBy(*order))).where("next is null")
    pairs = rows.where("next is not null").select("from_area", "dropoff_datetime", "next").union(across.select("from_area", "dropoff_datetime", "later"))
    wait: Column = F.unix_micros("next.at") - F.unix_micros("dropoff_datetime")
    moves = pairs.select("from_area", "next.to_area", wait.alias("wait")).where(F.col("wait").between(0, _micros(longest_wait)))
    counted = moves.groupBy("from_area", "to_area").agg(F.count("*").alias("moves"), (F.sum("wait") / F.count("*") / 60_000_000).alias("mean_wait_minutes"))
    return counted.withColumn("share", ratio("moves", F.sum("moves").over(Window.partitionBy("from_area"))))
