"""Window functions, sorts and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_mean(df: DataFrame, value: str, order: str, rows: int = 30, alias: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Trailing mean over this row and up to ``rows - 1`` earlier rows (rows, not
    calendar days; early rows use shorter frames).

    Without ``partition_by`` the window runs in one task, so it must follow an
    aggregation that bounds the input (one row per day).
    """
    w = Window.orderBy(order) if not partition_by else Window.partitionBy(*partition_by).orderBy(order)
    w = w.rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(alias or f"rolling_avg_{value}_{rows}", F.avg(F.col(value).cast("double")).over(w))


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], alias: str = "rn") -> DataFrame:
    """Number rows per group in the given order (1, 2, 3, ... without gaps)."""
    return df.withColumn(alias, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def group_total(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Repeat the whole-group sum of ``value`` on every row of the group."""
    return df.withColumn(alias, F.sum(value).over(Window.partitionBy(*keys)))


def sort_desc(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Global descending sort."""
    return df.orderBy(*[F.desc(c) for c in cols])


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 3, rank_alias: str = "rn", keep_rank: bool = False) -> DataFrame:
    """Keep the first ``k`` rows per group. ``row_number() <= k`` lets Spark insert a
    partial per-task group limit before the shuffle, so each group's reducer sees at
    most ``k`` rows per upstream task."""
    ranked = rank_in_group(df, keys, order, rank_alias).where(F.col(rank_alias) <= k)
    return ranked if keep_rank else ranked.drop(rank_alias)
