"""Column -> Column helpers: casts, recodes, calendar parts, buckets and ratios.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from fareway.sources.schemas import MONEY

__all__ = [
    "to_int64",
    "to_numeric",
    "default_area",
    "nanos_to_timestamp",
    "recode_payment",
    "size_bucket",
    "keep_or_others",
    "month_start",
    "month_first_day",
    "to_day",
    "packed",
    "unpacked",
    "time_part",
    "weekday_name",
    "ratio",
    "percent_change",
    "year_range",
    "timestamp_literal",
    "FLEET_SIZE_BOUNDS",
]

# Upper bounds (inclusive) of the fleet-size labels: 1 - 10, 11 - 100, 101 - 250,
# 251 - 500, and 500+ above the last bound.
FLEET_SIZE_BOUNDS = (10, 100, 250, 500)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int64(c: Column | str, *, from_float: bool = False) -> Column:
    """Cast to a 64-bit integer; floats round half away from zero first."""
    c = _col(c)
    return (F.round(c, 0) if from_float else c).cast(LongType())


def to_numeric(c: Column | str) -> Column:
    """Cast to an exact ``decimal(38,9)``; doubles round half-up to 9 decimals."""
    return _col(c).cast(MONEY)


def packed(c: Column | str) -> Column:
    """A text as bytes, for rows that move between tasks. Lower-case hex digits, as in trip and
    taxi ids, take half their length. Equal texts give equal bytes and others don't, but bytes
    sort differently. ``unpacked`` gives the text back."""
    c = _col(c)
    digits = F.unhex(c)
    return F.when(F.lower(F.hex(digits)) == c, F.concat(F.lit(b"\x01"), digits)).otherwise(F.concat(F.lit(b"\x00"), c.cast("binary")))


def unpacked(c: Column | str) -> Column:
    """The text that ``packed`` made bytes of."""
    c = _col(c)
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def default_area(c: Column | str, default: int = 0) -> Column:
    """A missing community area becomes ``default`` (0 means outside the city)."""
    return F.coalesce(_col(c).cast(LongType()), F.lit(default).cast(LongType()))


def nanos_to_timestamp(c: Column | str) -> Column:
    """Epoch nanoseconds to a microsecond timestamp, dividing by 1000 toward zero."""
    nanos = _col(c).cast(LongType())
    # SQL ``div`` is exact 64-bit integral division that truncates toward zero;
    # ``/`` would go through a double and lose precision at nanosecond magnitudes.
    micros = F.call_function("div", nanos, F.lit(1000).cast(LongType()))
    return F.timestamp_micros(micros)


def recode_payment(c: Column | str) -> Column:
    """The older spelling ``Pcard`` becomes ``Prcard``; everything else, NULL included, stays."""
    c = _col(c)
    return F.when(c == F.lit("Pcard"), F.lit("Prcard")).otherwise(c)


def size_bucket(c: Column | str, bounds: Sequence[int] = FLEET_SIZE_BOUNDS) -> Column:
    """Label a count by inclusive upper bounds: ``1 - 10``, ``11 - 100``, ... ``500+``."""
    c = _col(c)
    expr = None
    lower = 1
    for bound in bounds:
        label = F.lit(f"{lower} - {bound}")
        expr = F.when(c <= bound, label) if expr is None else expr.when(c <= bound, label)
        lower = bound + 1
    return expr.otherwise(F.lit(f"{bounds[-1]}+"))


def keep_or_others(c: Column | str, keep: Iterable[str], other: str = "Others") -> Column:
    """Keep listed values (exact match); fold the rest, NULL included, into ``other``."""
    c = _col(c)
    keep = list(keep)
    return F.when(c.isin(keep), c).otherwise(F.lit(other))


def month_start(ts: Column | str) -> Column:
    """First instant of the timestamp's month, still a timestamp."""
    return F.date_trunc("month", _col(ts))


def month_first_day(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC)."""
    return F.to_date(_col(ts))


def time_part(ts: Column | str, part: str) -> Column:
    """``year``, ``month`` or ``hour`` (0-23) of a timestamp, as a 64-bit integer."""
    fn = {"year": F.year, "month": F.month, "hour": F.hour, "day": F.dayofmonth}[part]
    return fn(_col(ts)).cast(LongType())


def weekday_name(ts: Column | str) -> Column:
    """English three-letter weekday, ``Mon`` to ``Sun``."""
    return F.date_format(_col(ts), "EEE")


def ratio(part: Column | str, total: Column | str) -> Column:
    """True division of two counts as a double."""
    return _col(part).cast(DoubleType()) / _col(total).cast(DoubleType())


def percent_change(old: Column | str, new: Column | str) -> Column:
    """Growth in whole percent: ``(new - old) / old * 100`` in doubles, divided first,
    then rounded half away from zero; the result stays a double."""
    old_d = _col(old).cast(DoubleType())
    new_d = _col(new).cast(DoubleType())
    return F.round((new_d - old_d) / old_d * F.lit(100.0), 0) + F.lit(0.0)


def year_range(ts: Column | str, first: int, last: int | None = None) -> Column:
    """Half-open timestamp range for pickup years ``first`` .. ``last`` (open-ended when
    ``last`` is None). A range, unlike ``year(ts) = y``, pushes into the Parquet scan."""
    ts = _col(ts)
    cond = ts >= timestamp_literal(_dt.datetime(first, 1, 1))
    if last is not None:
        cond = cond & (ts < timestamp_literal(_dt.datetime(last + 1, 1, 1)))
    return cond


def timestamp_literal(value: _dt.datetime) -> Column:
    """A timestamp literal read in the session time zone, independent of the local
    zone of the Python process."""
    return F.expr(f"TIMESTAMP'{value:%Y-%m-%d %H:%M:%S}'")
