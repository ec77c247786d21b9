"""Data-quality checks and the per-model check report.

Each check counts its violations and passes when the count is 0:

* ``unique``          - distinct non-NULL values that occur twice or more
* ``not_null``        - rows where the column is NULL
* ``accepted_values`` - distinct non-NULL values outside the accepted set (exact case)
* ``relationships``   - non-NULL rows whose value has no parent key

For one model, all ``not_null``, ``accepted_values`` and ``relationships`` counts
come from a single scan with one aggregation (the parent lookups are broadcast
when proven small); each ``unique`` check adds one grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from fareway.sources.schemas import ACCEPTED_PAYMENT_TYPES
from fareway.sources.tables import checked_broadcast

REPORT_SCHEMA = StructType(
    [
        StructField("model", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("check_name", StringType(), False),
        StructField("failures", LongType(), False),
        StructField("passed", BooleanType(), False),
    ]
)


@dataclass
class ModelChecks:
    """The declared checks of one model."""

    unique: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    accepted_values: dict[str, Sequence[str]] = field(default_factory=dict)
    # column -> (parent relation name, parent key column)
    relationships: dict[str, tuple[str, str]] = field(default_factory=dict)

    def count(self) -> int:
        return len(self.unique) + len(self.not_null) + len(self.accepted_values) + len(self.relationships)


_STAGING_NOT_NULL = [
    "trip_id", "taxi_id", "pickup_community_area_id", "dropoff_community_area_id", "pickup_year",
    "pickup_month", "pickup_datetime", "dropoff_datetime", "trip_seconds", "trip_miles",
    "company_name", "fare_amount", "total_amount",
]
_AREA_PARENTS = {
    "pickup_community_area_id": ("dimension", "community_area_id"),
    "dropoff_community_area_id": ("dimension", "community_area_id"),
}

STAGING_CHECKS = ModelChecks(
    unique=["trip_id"],
    not_null=list(_STAGING_NOT_NULL),
    accepted_values={"payment_type": ACCEPTED_PAYMENT_TYPES},
    relationships=dict(_AREA_PARENTS),
)
DIMENSION_CHECKS = ModelChecks(
    unique=["community_area_id", "community_area_name"],
    not_null=["community_area_id", "community_area_name"],
)
FACT_CHECKS = ModelChecks(
    unique=["trip_id"],
    not_null=_STAGING_NOT_NULL + ["pickup_community_area_name", "dropoff_community_area_name"],
    accepted_values={"payment_type": ACCEPTED_PAYMENT_TYPES},
    relationships=dict(_AREA_PARENTS),
)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Violations: one row per non-NULL value occurring more than once."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Violations: the rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Violations: one row per distinct non-NULL value outside ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col).count()


def check_relationship(df: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Violations: the non-NULL rows whose ``col`` matches no ``parent.key``."""
    keys = checked_broadcast(parent.select(F.col(key).alias("_parent_key")).distinct())
    return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def model_check_counts(model: str, df: DataFrame, checks: ModelChecks, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Failures of every check of one model as rows of ``REPORT_SCHEMA``."""
    parents = parents or {}
    spark = df.sparkSession
    rows_exprs = []  # (column, check, aggregate expression)
    scan = df
    for i, (col, (parent_name, key)) in enumerate(checks.relationships.items()):
        flag = f"_has_parent_{i}"
        keys = checked_broadcast(
            parents[parent_name].select(F.col(key).alias(f"_pk_{i}")).distinct().withColumn(flag, F.lit(True))
        )
        scan = scan.join(keys, F.col(col) == F.col(f"_pk_{i}"), "left")
        rows_exprs.append((col, "relationships", F.count_if(F.col(col).isNotNull() & F.col(flag).isNull())))
    for col in checks.not_null:
        rows_exprs.append((col, "not_null", F.count_if(F.col(col).isNull())))
    for col, values in checks.accepted_values.items():
        outside = F.when(F.col(col).isNotNull() & ~F.col(col).isin(list(values)), F.col(col))
        rows_exprs.append((col, "accepted_values", F.count_distinct(outside)))

    parts = []
    if rows_exprs:
        agg = scan.agg(*[e.cast(LongType()).alias(f"_c{i}") for i, (_, _, e) in enumerate(rows_exprs)])
        stack_args = ", ".join(
            f"'{col}', '{check}', _c{i}" for i, (col, check, _) in enumerate(rows_exprs)
        )
        parts.append(
            agg.select(F.expr(f"stack({len(rows_exprs)}, {stack_args}) as (column_name, check_name, failures)"))
        )
    for col in checks.unique:
        dup = check_unique(df.select(col), col).agg(F.count(F.lit(1)).cast(LongType()).alias("failures"))
        parts.append(dup.select(F.lit(col).alias("column_name"), F.lit("unique").alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(model).alias("model"),
        F.col("column_name").cast(StringType()).alias("column_name"),
        F.col("check_name").cast(StringType()).alias("check_name"),
        F.col("failures").cast(LongType()).alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def quality_report(staging: DataFrame, dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """All declared checks of the three models (40 rows)."""
    parents = {"dimension": dimension}
    return (
        model_check_counts("staging", staging, STAGING_CHECKS, parents)
        .unionByName(model_check_counts("dimension", dimension, DIMENSION_CHECKS))
        .unionByName(model_check_counts("fact", fact, FACT_CHECKS, parents))
    )
