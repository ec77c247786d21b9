"""Data checks kept current as deliveries arrive, without checking earlier trips again.

Two tables are stored. One holds what each delivery's own trips show: the failures that can be
counted row by row, and the payment types outside the accepted ones. The other holds its trip ids,
bucketed by id, so that repeats across deliveries are found bucket by bucket without a shuffle. A
delivery that comes again replaces its own part of both. The results follow from these tables, so
the order of deliveries makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.operators.quality import FACT_CHECKS, STAGING_CHECKS, ModelChecks
from fareway.plans.models import fact_trips
from fareway.session import configure
from fareway.sources.tables import checked_broadcast, write_table

#: Buckets of trip ids; each is read by one task.
BUCKETS = 64
DELIVERY = ["year", "month"]
CHECK = ["model", "column_name", "check_name"]


def _findings(model: str, rows: DataFrame, checks: ModelChecks, deliveries: DataFrame, dimension: DataFrame) -> DataFrame:
    """For each delivery and check of one model the failures counted row by row, and a row for
    each value outside the accepted ones (``value``). Uniqueness isn't counted here."""
    counts = {}
    for column, (_, key) in checks.relationships.items():
        parents = checked_broadcast(dimension.select(F.col(key).alias(f"_{column}")).distinct())
        rows = rows.join(parents, F.col(column) == F.col(f"_{column}"), "left")
        counts[column, "relationships"] = F.count_if(F.col(column).isNotNull() & F.col(f"_{column}").isNull())
    counts |= {(column, "not_null"): F.count_if(F.col(column).isNull()) for column in checks.not_null}
    outside = {column: F.collect_set(F.when(~F.col(column).isin(list(values)), F.col(column))) for column, values in checks.accepted_values.items()}
    keyed = rows.groupBy(F.col("pickup_year").alias("year"), F.col("pickup_month").alias("month"))
    none = F.array().cast("array<string>")
    found = keyed.agg(
        F.array(*(F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), n.alias("n"), none.alias("values")) for (column, check), n in counts.items())).alias("counted"),
        F.array(*(F.struct(F.lit(column).alias("column_name"), F.lit("accepted_values").alias("check_name"), F.lit(0).cast("long").alias("n"), values.alias("values")) for column, values in outside.items())).alias("listed"),
    )
    found = found.select(*DELIVERY, F.inline(F.concat("counted", "listed")))
    names = [*counts, *((column, "accepted_values") for column in outside), *((column, "unique") for column in checks.unique)]
    all_checks = F.array(*(F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name")) for column, check in names))
    complete = deliveries.select(*DELIVERY, F.inline(all_checks)).join(found, [*DELIVERY, "column_name", "check_name"], "left")
    return complete.select(F.lit(model).alias("model"), "column_name", "check_name", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("values", none).alias("values"), *DELIVERY)


def _put(df: DataFrame, name: str, path: str, bucketed: bool = False) -> None:
    """Store the deliveries in ``df``, in place of what table ``name`` holds of them."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        mode = "spark.sql.sources.partitionOverwriteMode"  # inserting takes it from the session only
        before = spark.conf.get(mode)
        spark.conf.set(mode, "dynamic")
        try:
            df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
        finally:
            spark.conf.set(mode, before)
        return
    writer = df.write.format("parquet").partitionBy(*DELIVERY).option("path", path)
    (writer.bucketBy(BUCKETS, "trip_id") if bucketed else writer).saveAsTable(name)


def check_deliveries(staged: DataFrame, deliveries: DataFrame, dimension: DataFrame, path: str, name: str = "delivery_checks") -> DataFrame:
    """Check the staged trips of some deliveries and bring the stored results up to date.

    ``deliveries`` lists their ``year`` and ``month``, also of those without staged trips. Returns
    the stored results of all deliveries so far: ``year``, ``month``, the check, ``new_failures``
    (those this delivery adds to the ones before it in calendar order) and ``failures`` (all up to
    it). Everything is stored under ``path`` and registered under names that begin with ``name``.
    """
    spark = configure(staged.sparkSession)
    parts = [("staging", staged, STAGING_CHECKS), ("fact", fact_trips(staged, dimension), FACT_CHECKS)]
    first, second = (_findings(model, rows, checks, deliveries, dimension) for model, rows, checks in parts)
    _put(first.unionByName(second), f"{name}_findings", f"{path}/findings")
    ids = staged.groupBy("trip_id", F.col("pickup_year").alias("year"), F.col("pickup_month").alias("month")).agg(F.count("*").alias("copies"))
    # A row without an id stands for the delivery, so that one without trips replaces its earlier ids too.
    marks = deliveries.select(F.lit(None).cast("string").alias("trip_id"), *DELIVERY, F.lit(0).cast("long").alias("copies"))
    _put(ids.unionByName(marks).repartition(BUCKETS, "trip_id"), f"{name}_trip_ids", f"{path}/trip_ids", bucketed=True)
    write_table(delivery_results(spark, name), f"{path}/results", name)
    return spark.table(name)


def repeated_ids(ids: DataFrame) -> DataFrame:
    """``year``, ``month`` and ``n``, the trip ids that occur for the second time in a delivery."""
    seen = F.sort_array(F.collect_list(F.struct(*DELIVERY, "copies")))
    trips = ids.where("trip_id is not null").groupBy("trip_id").agg(F.sum("copies").alias("rows"), seen.alias("seen")).where("rows > 1")
    second = F.when(F.get("seen", F.lit(0))["copies"] > 1, F.get("seen", F.lit(0))).otherwise(F.get("seen", F.lit(1)))
    return trips.select(second.alias("at")).groupBy("at.year", "at.month").agg(F.count("*").alias("n"))


def delivery_results(spark: SparkSession, name: str) -> DataFrame:
    """The results of all checks per delivery, from the stored tables."""
    findings = spark.table(f"{name}_findings")
    earliest = F.min(F.struct(*DELIVERY)).alias("at")
    values = findings.select(*CHECK, *DELIVERY, F.explode("values").alias("value")).groupBy(*CHECK, "value").agg(earliest)
    models = F.array(*(F.struct(F.lit(model).alias("model"), F.lit("trip_id").alias("column_name"), F.lit("unique").alias("check_name")) for model in ("staging", "fact")))
    repeats = repeated_ids(spark.table(f"{name}_trip_ids")).select("year", "month", "n", F.inline(models))
    parts = findings.select(*DELIVERY, *CHECK, "n").unionByName(values.select("at.*", *CHECK, F.lit(1).cast("long").alias("n"))).unionByName(repeats)
    new = parts.groupBy(*DELIVERY, *CHECK).agg(F.sum("n").alias("new_failures"))
    so_far = Window.partitionBy(*CHECK).orderBy(*DELIVERY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = [F.col(key).cast("long").alias(key) for key in DELIVERY]
    return new.select(*keys, *CHECK, "new_failures", F.sum("new_failures").over(so_far).alias("failures"))
