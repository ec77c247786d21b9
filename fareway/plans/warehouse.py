"""Building the models from the input tables, lazily or as stored tables.

``build_warehouse`` materialises the models in dependency order and checks each
one before anything is built on it: the fact table is written only when the
staging and dimension checks all pass, so a bad upstream never replaces a good
fact table.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from fareway.operators.filters import raw_start_in_years
from fareway.operators.quality import (
    DIMENSION_CHECKS,
    FACT_CHECKS,
    STAGING_CHECKS,
    model_check_counts,
)
from fareway.plans.models import dim_areas, fact_trips, stage_trips, with_fact_partition
from fareway.plans.refresh import refresh_reports
from fareway.session import configure
from fareway.sources.files import read_extract_files
from fareway.sources.ingest import ingest_trip_extracts, landed_span
from fareway.sources.schemas import (
    COMMUNITY_AREAS_SCHEMA,
    COMPANY_SPELLINGS_SCHEMA,
    DIMENSION_COLUMNS,
    FACT_COLUMNS,
    FACT_PARTITION_COLUMN,
    STAGING_COLUMNS,
)
from fareway.sources.tables import (
    load_seed,
    materialize_view,
    read_community_areas,
    read_company_spellings,
    read_raw_trips,
    read_table_version,
    rebalanced,
    register_table,
    replace_partitions,
    write_table,
)

log = logging.getLogger(__name__)


class CheckFailed(RuntimeError):
    """A model failed a blocking data check."""


def failed_checks(report: list) -> list[str]:
    """The failed checks of a check report, each as model, column, check and number of failures."""
    return [f"{r['model']}.{r['column_name']} {r['check_name']}: {r['failures']}" for r in report if not r["passed"]]


def staged_from_tables(spark: SparkSession, root: str, years: tuple[int, int | None] | None = None) -> DataFrame:
    """Staging over the raw trips and company lookup found in ``root``.

    ``years`` (first, last or None) restricts the raw scan to trips starting in those
    pickup years; reports that filter by year anyway pass it so the scan skips the
    rest of the raw table.
    """
    raw = read_raw_trips(spark, root)
    if years is not None:
        raw = raw_start_in_years(raw, *years)
    return stage_trips(raw, read_company_spellings(spark, root))


def dimension_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The area dimension over the area lookup found in ``root``."""
    return dim_areas(read_community_areas(spark, root))


def fact_from_tables(spark: SparkSession, root: str, years: tuple[int, int | None] | None = None) -> DataFrame:
    """The trip fact as one lazy plan over the tables in ``root`` (no shuffle),
    optionally restricted to trips starting in ``years`` (see ``staged_from_tables``)."""
    return fact_trips(staged_from_tables(spark, root, years), dimension_from_tables(spark, root))


# ------------------------------------------------------------------ lookups


def validate_company_mapping(mapping: DataFrame) -> DataFrame:
    """Violations of the company lookup: NULL fields or repeated raw spellings.
    Returns one row per problem: ``company_name_old, problem``."""
    nulls = mapping.where(F.col("company_name_old").isNull() | F.col("company_name_new").isNull()).select(
        "company_name_old", F.lit("null field").alias("problem")
    )
    dups = (
        mapping.where(F.col("company_name_old").isNotNull())
        .groupBy("company_name_old")
        .count()
        .where(F.col("count") > 1)
        .select("company_name_old", F.lit("repeated spelling").alias("problem"))
    )
    return nulls.unionByName(dups)


def load_company_mapping(mapping: DataFrame, path: str, name: str = "company_mapping") -> DataFrame:
    """Validate the spelling lookup (unique, non-NULL raw spelling; non-NULL canonical
    name) and store it as a lookup table. Nothing is written when validation fails."""
    problems = validate_company_mapping(mapping)
    if found := problems.count():
        first = [tuple(r) for r in problems.orderBy("company_name_old", "problem").limit(20).collect()]
        raise CheckFailed(f"company lookup is invalid: {found} problems, the first of them {first}")
    write_table(mapping.select("company_name_old", "company_name_new").coalesce(1), path, name)
    return mapping.sparkSession.table(name)


def read_fact(spark: SparkSession, path: str, keep_partition: bool = True) -> DataFrame:
    """Read the newest version of a stored fact table (``write_fact``); the month
    partition column lets year filters prune whole months."""
    df = read_table_version(spark, path)
    return df if keep_partition else df.select(*FACT_COLUMNS)


# ------------------------------------------------------------------ stored models


def write_dimension(dim: DataFrame, path: str, name: str = "dim_community_areas") -> DataFrame:
    """Rebuild the area dimension table in full (a few dozen rows: one file)."""
    write_table(dim.select(*DIMENSION_COLUMNS).coalesce(1), path, name)
    return dim.sparkSession.table(name)


def write_fact(fact: DataFrame, path: str, name: str = "fact_trips") -> DataFrame:
    """Rebuild the fact table in full, partitioned by the first day of the pickup
    month. ``rebalanced`` lets adaptive execution split a heavy month over several
    tasks and files instead of sending it to one writer."""
    out = rebalanced(with_fact_partition(fact.select(*FACT_COLUMNS)), FACT_PARTITION_COLUMN)
    write_table(out, path, name, partition_by=[FACT_PARTITION_COLUMN])
    return fact.sparkSession.table(name)


def write_checked_dimension(dim: DataFrame, path: str, name: str = "dim_community_areas") -> DataFrame:
    """Store the area dimension and publish it under its name only if all its checks pass."""
    spark = dim.sparkSession
    version = write_table(dim.select(*DIMENSION_COLUMNS).coalesce(1), path)
    if failed := failed_checks(model_check_counts("dimension", spark.read.parquet(version), DIMENSION_CHECKS).collect()):
        raise CheckFailed(f"the area dimension was not published, as checks failed: {failed}")
    return register_table(spark, name, version)


def add_delivery(rows: DataFrame, year: int, month: int, path: str, name: str = "fact_trips") -> DataFrame:
    """Put the fact rows of one delivery into the stored fact table ``name``, in place of what
    it holds of that delivery already.

    Only pickup months that have rows of this delivery, now or before, are written anew, under
    ``path``; the table's name then moves to the new set of months. A failed run leaves the
    earlier table readable. Read the table by its name afterwards, as its months lie in several
    folders.
    """
    spark = rows.sparkSession
    incoming = spark.read.parquet(write_table(with_fact_partition(rows.select(*FACT_COLUMNS)), f"{path}/delivery"))
    stored = spark.table(name)
    own = (F.col("pickup_year") == year) & (F.col("pickup_month") == month)
    if incoming.where(~own).head(1):
        raise ValueError(f"the rows must all belong to the delivery of {year}-{month:02d}")
    months = incoming.select(FACT_PARTITION_COLUMN).union(stored.where(own).select(FACT_PARTITION_COLUMN)).distinct()
    touched = [row[0] for row in months.collect()]
    if not touched:
        return stored
    kept = stored.where(F.col(FACT_PARTITION_COLUMN).isin(touched) & ~own)
    written = write_table(rebalanced(kept.unionByName(incoming), FACT_PARTITION_COLUMN), f"{path}/months", partition_by=[FACT_PARTITION_COLUMN])
    return replace_partitions(spark, name, FACT_PARTITION_COLUMN, written, {str(day) for day in touched})


def build_from_csv(spark: SparkSession, folder: str, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """From CSV files to the finished reports; returns the stored fact.

    ``folder`` holds ``extracts/`` (the monthly files) and the lookups ``company_spellings.csv``
    and ``community_areas.csv``. The raw trips of the span's whole months (by default all that
    have a file), the malformed lines, the fact and the ten standard reports are stored under
    ``root`` and registered as tables.
    """
    configure(spark)
    lines = read_extract_files(spark, f"{folder}/extracts")
    first, last = landed_span(lines)
    raw = ingest_trip_extracts(spark, lines, start or first, end or last, f"{root}/raw", cap=None).table
    mapping = load_company_mapping(load_seed(spark, f"{folder}/company_spellings.csv", COMPANY_SPELLINGS_SCHEMA), f"{root}/company_mapping")
    dim = write_checked_dimension(dim_areas(load_seed(spark, f"{folder}/community_areas.csv", COMMUNITY_AREAS_SCHEMA)), f"{root}/dimension")
    staged = materialize_view(stage_trips(raw, mapping), "staged_trips")  # to look into by name
    fact = write_fact(fact_trips(staged, dim), f"{root}/fact")
    refresh_reports(fact, f"{root}/reports")
    return fact


# ------------------------------------------------------------------ the full build

WAREHOUSE_SCHEMA = StructType(
    [
        StructField("model", StringType(), False),
        StructField("written", BooleanType(), False),
        StructField("failed_checks", LongType(), True),
    ]
)


@dataclass
class WarehouseBuild:
    summary: DataFrame  # model, written, failed_checks
    checks: DataFrame  # the check report of every model that was checked
    root: str


def build_warehouse(spark: SparkSession, raw: DataFrame, mapping: DataFrame, areas: DataFrame, root: str, *, raise_on_failure: bool = False) -> WarehouseBuild:
    """Build lookups, staging, dimension and fact in order, checking each model.

    The check results and a per-model summary are stored under ``root/checks`` and
    ``root/build_summary``. Staging and the dimension are always written. The fact is written only when
    both have no failed check; otherwise the previous fact table (if any) stays in
    place. With ``raise_on_failure`` a failed check also fails the run.
    """
    configure(spark)
    lookup = load_company_mapping(mapping, f"{root}/company_mapping", "company_mapping")
    staged_path, dim_path, fact_path = f"{root}/staging", f"{root}/dimension", f"{root}/fact"
    # Staging is stored so that its checks and the fact build read it once.
    write_table(stage_trips(raw, lookup), staged_path, "stg_trips")
    staged = spark.table("stg_trips")
    dim = write_dimension(dim_areas(areas), dim_path)
    parents = {"dimension": dim}
    staging_checks = model_check_counts("staging", staged, STAGING_CHECKS, parents).collect()
    dim_checks = model_check_counts("dimension", dim, DIMENSION_CHECKS).collect()
    failed = {
        "staging": sum(1 for r in staging_checks if not r["passed"]),
        "dimension": sum(1 for r in dim_checks if not r["passed"]),
    }
    all_checks = list(staging_checks) + list(dim_checks)
    rows = [("staging", True, failed["staging"]), ("dimension", True, failed["dimension"])]
    if failed["staging"] == 0 and failed["dimension"] == 0:
        fact = write_fact(fact_trips(staged.select(*STAGING_COLUMNS), dim), fact_path)
        fact_checks = model_check_counts("fact", fact, FACT_CHECKS, parents).collect()
        all_checks += list(fact_checks)
        rows.append(("fact", True, sum(1 for r in fact_checks if not r["passed"])))
    else:
        rows.append(("fact", False, None))
    summary = spark.createDataFrame(rows, WAREHOUSE_SCHEMA)
    checks = spark.createDataFrame(all_checks, "model string, column_name string, check_name string, failures long, passed boolean")
    # The check results are stored beside the models, where a failed build is inspected.
    write_table(checks.coalesce(1), f"{root}/checks", "warehouse_checks")
    write_table(summary.coalesce(1), f"{root}/build_summary", "warehouse_build")
    if broken := failed_checks(all_checks):
        message = f"warehouse checks failed: {'; '.join(broken)}"
        log.warning(message)
        if raise_on_failure:
            raise CheckFailed(message)
    return WarehouseBuild(summary=summary, checks=checks, root=root)
