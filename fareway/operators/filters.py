"""Row filters of staging and the reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.expressions import year_range

# Raw columns a trip needs to be usable: both times, the fare, duration and distance.
REQUIRED_RAW_COLUMNS = ("trip_start_timestamp", "trip_end_timestamp", "fare", "trip_seconds", "trip_miles")

# Sentinel the source uses for an unknown taxi.
UNKNOWN_TAXI = "NA"


def complete_condition(cols: Iterable[str] = REQUIRED_RAW_COLUMNS) -> Column:
    cond = None
    for c in cols:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return cond


def drop_incomplete(df: DataFrame, cols: Iterable[str] = REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Keep rows where every required column is non-NULL. Zero and negative values
    pass, and NaN is not treated as missing."""
    return df.where(complete_condition(cols))


def zero_total_condition(total: str = "trip_total", payment: str = "payment_type") -> Column:
    """``NOT (total = 0 AND payment <> 'No Charge')`` under three-valued logic: a row
    passes only when this is TRUE, so NULL total or payment can drop a row."""
    return ~((F.col(total) == 0) & (F.col(payment) != F.lit("No Charge")))


def drop_zero_totals(df: DataFrame, total: str = "trip_total", payment: str = "payment_type") -> DataFrame:
    """Drop zero-total trips unless they were free rides (``No Charge``)."""
    return df.where(zero_total_condition(total, payment))


def known_taxi_condition(col: str = "taxi_id", sentinel: str = UNKNOWN_TAXI) -> Column:
    return F.col(col) != F.lit(sentinel)


def drop_unknown_taxis(df: DataFrame, col: str = "taxi_id", sentinel: str = UNKNOWN_TAXI) -> DataFrame:
    """Drop the unknown-taxi sentinel; NULL ids drop with it, other spellings stay."""
    return df.where(known_taxi_condition(col, sentinel))


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, order and rename columns: ``{new_name: old_name_or_expression}``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def filter_years(df: DataFrame, first: int, last: int | None = None, ts: str = "pickup_datetime", partition_col: str | None = "pickup_month_start") -> DataFrame:
    """Keep pickup years ``first``..``last`` (open-ended when ``last`` is None).

    The filter is a half-open timestamp range, which Parquet can push down. When the
    relation carries the fact table's month partition column, the same range is
    stated on it too so that whole month folders are pruned.
    """
    cond = year_range(ts, first, last)
    if partition_col and partition_col in df.columns:
        lo = F.to_date(F.lit(f"{first:04d}-01-01"))
        part = F.col(partition_col) >= lo
        if last is not None:
            part = part & (F.col(partition_col) < F.to_date(F.lit(f"{last + 1:04d}-01-01")))
        cond = cond & part
    return df.where(cond)


def filter_companies(df: DataFrame, companies: Iterable[str], col: str = "company_name") -> DataFrame:
    """Keep rows of the listed companies (exact match)."""
    return df.where(F.col(col).isin(list(companies)))


def raw_start_in_years(df: DataFrame, first: int, last: int | None = None, col: str = "trip_start_timestamp") -> DataFrame:
    """Keep raw trips whose start falls in pickup years ``first``..``last``, stated on
    the raw column itself so the Parquet scan can skip row groups.

    Raw starts are epoch nanoseconds (or parsed timestamps). Staging turns nanoseconds
    into microseconds by dividing toward zero, so for years after 1970 ``year(pickup)``
    lies in the range exactly when the nanosecond value does; for earlier years the
    rows pass unfiltered and the report's own filter decides.
    """
    import calendar
    import datetime as _dt

    from pyspark.sql.types import TimestampType

    if first <= 1970:
        return df
    if isinstance(df.schema[col].dataType, TimestampType):
        return df.where(year_range(col, first, last))

    def nanos(year: int) -> int:
        return calendar.timegm(_dt.datetime(year, 1, 1).timetuple()) * 1_000_000_000

    cond = F.col(col) >= F.lit(nanos(first))
    if last is not None:
        cond = cond & (F.col(col) < F.lit(nanos(last + 1)))
    return df.where(cond)
