"""Equi-joins of the models and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.sources.tables import checked_broadcast


def canonicalize_company(trips: DataFrame, mapping: DataFrame, raw_col: str = "company", out_col: str = "company_name") -> DataFrame:
    """Replace the raw company spelling by its canonical name.

    This is an exact, case-sensitive inner lookup, so it also filters: a trip whose
    company is NULL or unmapped is dropped. The lookup is broadcast when its size is
    proven small, which keeps the (possibly skewed) trip side from shuffling.
    """
    lookup = checked_broadcast(
        mapping.select(F.col("company_name_old").alias("_company_old"), F.col("company_name_new").alias(out_col))
    )
    return trips.join(lookup, F.col(raw_col) == F.col("_company_old"), "inner").drop("_company_old")


def attach_area_names(
    trips: DataFrame,
    areas: DataFrame,
    pairs: Sequence[tuple[str, str]] = (
        ("pickup_community_area_id", "pickup_community_area_name"),
        ("dropoff_community_area_id", "dropoff_community_area_name"),
    ),
) -> DataFrame:
    """Left-join the area dimension once per (id column, name column) pair. An id
    without a dimension row keeps its trip with a NULL name.

    Every join broadcasts the same dimension relation, so the plan builds one
    broadcast and reuses it for the pickup and the dropoff side.
    """
    dim = checked_broadcast(areas.select("community_area_id", "community_area_name"))
    out = trips
    for i, (id_col, name_col) in enumerate(pairs):
        side = dim.alias(f"_dim{i}")
        out = (
            out.join(side, F.col(id_col) == F.col(f"_dim{i}.community_area_id"), "left")
            .withColumnRenamed("community_area_name", name_col)
            .drop(F.col(f"_dim{i}.community_area_id"))
        )
    return out


def join_group_total(parts: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach a per-group total to each row of the group (inner join on ``keys``)."""
    return parts.join(totals, list(keys), "inner")


def join_periods(earlier: DataFrame, later: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join of two per-period aggregates; keys absent from either side vanish.
    Equality on NULL keys is never true, so NULL keys vanish too."""
    return later.join(earlier, list(keys), "inner")
