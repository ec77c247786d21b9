"""Audits of the raw trip table: what staging would drop, and what looks wrong.

All of them read the raw table directly, so they run before (and independently of)
the models. Each is one or two aggregations; none sorts a partition month or
collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fareway.functions.expressions import nanos_to_timestamp
from fareway.operators.filters import complete_condition, known_taxi_condition, zero_total_condition
from fareway.sources.schemas import ACCEPTED_PAYMENT_TYPES
from fareway.sources.tables import checked_broadcast


def raw_null_counts(raw: DataFrame) -> DataFrame:
    """NULLs per raw column, and the total row count, from a single scan.

    An empty string or ``NA`` is a value, not a NULL.
    """
    cols = raw.columns
    agg = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return agg.select(F.expr(f"stack({len(cols)}, {stack}) AS (column_name, null_rows)"), F.col("_total").alias("total_rows")).select(
        "column_name", F.col("null_rows").cast(LongType()), F.col("total_rows").cast(LongType())
    )


def rows_of_repeated_ids(raw: DataFrame) -> DataFrame:
    """The raw rows whose trip id occurs more than once. Only these can be copies or
    revisions of another row, so only they are grouped on every column afterwards."""
    repeated = raw.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("trip_id")
    return raw.join(repeated, "trip_id", "left_semi")


def raw_duplicate_trip_ids(raw: DataFrame) -> DataFrame:
    """Trip ids held by two or more rows, with how many of those rows differ.

    Rows of repeated ids are collapsed to distinct whole rows with a count (NULLs
    compare equal in grouping), then counted per trip id; only repeated ids survive.
    """
    distinct_rows = rows_of_repeated_ids(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("trip_id").agg(
        F.sum("_copies").cast(LongType()).alias("rows"), F.count(F.lit(1)).cast(LongType()).alias("distinct_rows")
    )
    return per_id.where(F.col("rows") >= 2)


def exact_duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Per partition month: rows, distinct rows and the repeats between them.

    Identical rows share their trip id, so repeats can only sit among rows of
    repeated ids: every month's rows are counted on a narrow scan, and only rows of
    repeated ids are grouped on every column to count their repeats.
    """
    rows = raw.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = rows_of_repeated_ids(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    repeats = distinct_rows.groupBy("year", "month").agg(F.sum(F.col("_copies") - 1).alias("duplicate_rows"))
    out = rows.join(repeats, ["year", "month"], "left").fillna(0, ["duplicate_rows"])
    return out.select(
        "year", "month", F.col("rows").cast(LongType()),
        (F.col("rows") - F.col("duplicate_rows")).cast(LongType()).alias("distinct_rows"),
        F.col("duplicate_rows").cast(LongType()),
    )


def raw_unknown_payment_types(raw: DataFrame, accepted=ACCEPTED_PAYMENT_TYPES) -> DataFrame:
    """Non-NULL payment types outside the accepted set (exact case), with row counts."""
    return (
        raw.where(F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(list(accepted)))
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unmapped_company_spellings(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Non-NULL raw company spellings the lookup does not map (exact, no trimming)."""
    counts = raw.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("rows"))
    known = checked_broadcast(mapping.select(F.col("company_name_old").alias("company")))
    return counts.join(known, "company", "left_anti")


def unknown_area_ids(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Non-NULL pickup and dropoff area numbers without a lookup entry, per role."""
    roles = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_community_area").cast(LongType()).alias("area_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_community_area").cast(LongType()).alias("area_id")),
            )
        ).alias("r")
    ).select("r.role", "r.area_id")
    counts = roles.where(F.col("area_id").isNotNull()).groupBy("role", "area_id").agg(F.count(F.lit(1)).alias("rows"))
    known = checked_broadcast(areas.select(F.col("number").cast(LongType()).alias("area_id")))
    return counts.join(known, "area_id", "left_anti").select("role", "area_id", "rows")


def rejection_reason():
    """The first staging rule a raw row fails, or NULL when staging keeps it (without
    the company lookup, which needs a join)."""
    return (
        F.when(~complete_condition(), F.lit("incomplete"))
        .when(~F.coalesce(zero_total_condition(), F.lit(False)), F.lit("zero_total"))
        .when(~F.coalesce(known_taxi_condition(), F.lit(False)), F.lit("unknown_taxi"))
    )


def staging_rejects(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every raw row staging drops, with the first rule it fails: ``incomplete``,
    ``zero_total``, ``unknown_taxi`` or ``unmapped_company``. Repeated rows repeat."""
    known = checked_broadcast(mapping.select(F.col("company_name_old").alias("_known")).distinct())
    tagged = raw.select("trip_id", "year", "month", "company", rejection_reason().alias("_rule")).join(
        known, F.col("company") == F.col("_known"), "left"
    )
    reason = F.coalesce(F.col("_rule"), F.when(F.col("_known").isNull(), F.lit("unmapped_company")))
    return tagged.select("trip_id", F.col("year").cast(LongType()), F.col("month").cast(LongType()), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def month_cap_overflow(raw: DataFrame, cap: int = 3_000_000) -> DataFrame:
    """Per raw partition month: rows, how many a per-extract cap keeps, and the overflow."""
    counts = raw.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
    kept = F.least(F.col("rows"), F.lit(cap).cast(LongType()))
    return counts.select("year", "month", "rows", kept.alias("kept"), (F.col("rows") - kept).alias("overflow"))


def misfiled_trips(raw: DataFrame) -> DataFrame:
    """Raw rows filed under a partition month other than their start month."""
    start = nanos_to_timestamp("trip_start_timestamp")
    tagged = raw.where(F.col("trip_start_timestamp").isNotNull()).select(
        F.col("year").cast(LongType()).alias("year"),
        F.col("month").cast(LongType()).alias("month"),
        F.year(start).cast(LongType()).alias("start_year"),
        F.month(start).cast(LongType()).alias("start_month"),
    )
    out = tagged.where((F.col("year") != F.col("start_year")) | (F.col("month") != F.col("start_month")))
    out = out.groupBy("year", "month", "start_year", "start_month").agg(F.count(F.lit(1)).alias("rows"))
    return out.withColumn(
        "months_late", (F.col("year") * 12 + F.col("month")) - (F.col("start_year") * 12 + F.col("start_month"))
    )


def monthly_load_reconciliation(raw: DataFrame, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Per raw partition month: raw, staged and fact rows, and rows staging rejected.

    Staged and fact counts are keyed by ``pickup_year, pickup_month`` (the partition
    keys carried through), so the three counts line up month by month.
    """
    r = raw.groupBy(F.col("year").cast(LongType()).alias("year"), F.col("month").cast(LongType()).alias("month")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    s = staged.groupBy(F.col("pickup_year").alias("year"), F.col("pickup_month").alias("month")).agg(
        F.count(F.lit(1)).alias("staged_rows")
    )
    f = fact.groupBy(F.col("pickup_year").alias("year"), F.col("pickup_month").alias("month")).agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    out = r.join(s, ["year", "month"], "left").join(f, ["year", "month"], "left")
    out = out.fillna(0, ["staged_rows", "fact_rows"])
    return out.select(
        "year", "month", "raw_rows", "staged_rows", "fact_rows", (F.col("raw_rows") - F.col("staged_rows")).alias("rejected_rows")
    )


def approx_distinct_trip_ids_per_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per raw partition month: exact rows and an estimate of distinct trip ids
    (HyperLogLog++; standard error ``rsd``), to spot repeated deliveries cheaply."""
    return raw.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trip_id", rsd).cast("double").alias("trip_ids_estimate"),
    )


def revised_trip_versions(raw: DataFrame) -> DataFrame:
    """Trip ids delivered in more than one version (rows that differ in any column).

    Per such trip id: ``versions`` (distinct rows), ``rows``, the first and last
    partition month that delivered it (``year * 100 + month``), and the spread of
    fare and trip total across its rows. Exact copies alone do not make a revision.
    """
    distinct_rows = rows_of_repeated_ids(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("trip_id").agg(
        F.count(F.lit(1)).cast(LongType()).alias("versions"),
        F.sum("_copies").cast(LongType()).alias("rows"),
        F.min(F.col("year") * 100 + F.col("month")).cast(LongType()).alias("first_filed"),
        F.max(F.col("year") * 100 + F.col("month")).cast(LongType()).alias("last_filed"),
        F.min("fare").alias("fare_min"),
        F.max("fare").alias("fare_max"),
        F.min("trip_total").alias("total_min"),
        F.max("trip_total").alias("total_max"),
    )
    return per_id.where(F.col("versions") >= 2)


def late_rows_by_company(raw: DataFrame) -> DataFrame:
    """Raw rows filed under another month than their start month, per raw company
    spelling (NULL is a group) and months late (negative: filed early), next to the
    spelling's total rows — which suppliers deliver late and by how much."""
    start = nanos_to_timestamp("trip_start_timestamp")
    late = (F.col("year") * 12 + F.col("month")) - (F.year(start) * 12 + F.month(start))
    tagged = raw.select("company", F.when(F.col("trip_start_timestamp").isNotNull(), late).cast(LongType()).alias("months_late"))
    totals = tagged.groupBy("company").agg(F.count(F.lit(1)).alias("company_rows"))
    misfiled = tagged.where(F.col("months_late") != 0).groupBy("company", "months_late").agg(F.count(F.lit(1)).alias("rows"))
    # Both sides are aggregates (a row per spelling); NULL spellings join null-safely.
    joined = misfiled.join(totals, misfiled["company"].eqNullSafe(totals["company"]), "inner")
    return joined.select(
        misfiled["company"], "months_late", "rows", "company_rows",
        (F.col("rows").cast("double") / F.col("company_rows")).alias("share"),
    )
