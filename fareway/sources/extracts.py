"""Parsing landed CSV extracts held as text lines.

Input is one row per line (``file_name, line_number, line``); line 1 of each file is
its header. Parsing runs entirely on built-in expressions:

* a line is split on commas outside double quotes: with a comma put in front of the
  line, every field is one forward match of "a comma, then any run of characters
  other than comma and quote, or of quoted segments"; a doubled quote inside quotes
  is a literal. Matching runs once over each line;
* a line whose quote count is odd ends inside an open quote and does not parse;
* each data line is joined to its file's header, so fields are read by header name
  and files with extra or reordered columns all land in one raw schema;
* a line whose field count differs from its header's is malformed and goes to the
  quarantine instead.

The header relation has one row per file. It is broadcast while its row count is
proven small; beyond that the join shuffles, and adaptive execution splits the
partitions of very large files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from fareway.sources.schemas import EXTRACT_TRIP_FIELDS
from fareway.sources.tables import checked_broadcast

# One field of a line that has a comma put in front: the comma, then a run of plain
# characters and quoted segments (inside which commas and doubled quotes are text).
# Possessive quantifiers: once a run is matched it is never re-split, so a line costs
# one forward pass.
FIELD_PATTERN = r',((?:[^,"]++|"(?:[^"]++|"")*+")*+)'

# Extract file names: taxi_trips_YYYY_MM_<batch>.csv, YYYY-MM being the month requested.
EXTRACT_NAME_PATTERN = r"^taxi_trips_(\d{4})_(\d{2})_[^/]+\.csv$"

# Markers of a missing value in non-text columns.
NULL_MARKERS = ("", "NA")

MAX_BROADCAST_FILES = 200_000


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """The unquoted fields of a CSV line, or NULL when the line ends inside a quote."""
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1), _unquote)
    # Lines without any quote (most lines of files that quote only where needed)
    # take a plain split on commas.
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).when(quote_count(line) % 2 == 0, quoted)


def file_month(file_name: Column) -> tuple[Column, Column]:
    """Year and month named by an extract file (NULL when the name does not match)."""
    matches = file_name.rlike(EXTRACT_NAME_PATTERN)
    year = F.when(matches, F.regexp_extract(file_name, EXTRACT_NAME_PATTERN, 1).cast(LongType()))
    month = F.when(matches, F.regexp_extract(file_name, EXTRACT_NAME_PATTERN, 2).cast(LongType()))
    return year, month


def _position_column(name: str) -> str:
    return f"_pos_{name}"


def split_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fields and its file's header.

    Columns: ``file_name, line_number, line, fields, header`` plus, per raw column,
    its 1-based position in the file's header (0 when absent). Positions are
    worked out once per file on the header side, so each data line only indexes
    its field array. ``fields`` is NULL for a line ending inside an open quote.
    """
    parsed = lines.select("file_name", "line_number", "line", split_fields(F.col("line")).alias("fields"))
    headers = parsed.where(F.col("line_number") == 1).select("file_name", F.col("fields").alias("header"))
    headers = headers.select(
        "file_name",
        "header",
        *[F.array_position(F.col("header"), F.lit(name)).cast("int").alias(_position_column(name)) for name, _ in EXTRACT_TRIP_FIELDS],
    )
    headers = checked_broadcast(headers, MAX_BROADCAST_FILES)
    data = parsed.where(F.col("line_number") != 1)
    return data.join(headers, "file_name", "inner")


def malformed_condition() -> Column:
    return F.col("fields").isNull() | F.col("header").isNull() | (F.size("fields") != F.size("header"))


def malformed_lines(split: DataFrame) -> DataFrame:
    """Quarantine: data lines that do not parse as a record of their file's header.
    Columns: ``file_name, line_number, fields, expected_fields``."""
    return split.where(malformed_condition()).select(
        "file_name",
        F.col("line_number").cast(LongType()).alias("line_number"),
        F.when(F.col("fields").isNotNull(), F.size("fields")).cast(LongType()).alias("fields"),
        F.size("header").cast(LongType()).alias("expected_fields"),
    )


def _field(name: str) -> Column:
    pos = F.col(_position_column(name))
    # try_element_at: a malformed line may be shorter than its header.
    return F.when(pos > 0, F.try_element_at(F.col("fields"), F.greatest(pos, F.lit(1))))


def _field_by_name(name: str) -> Column:
    # Columns outside the known raw schema have no precomputed header position.
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("fields"), F.greatest(pos, F.lit(1))))


def _typed(name: str, dtype) -> Column:
    raw = _field(name)
    if isinstance(dtype, StringType):
        return raw.alias(name)
    value = F.when(~raw.isin(list(NULL_MARKERS)), F.trim(raw))
    if isinstance(dtype, TimestampType):
        # Zoneless text such as 2023-03-01T08:15:00.000, read in the session zone (UTC).
        return value.try_cast(TimestampType()).alias(name)
    return value.try_cast(dtype).alias(name)


def parse_records(split: DataFrame, keep: tuple[str, ...] = ("file_name", "line_number")) -> DataFrame:
    """Typed trip records of the well-formed data lines, read by header name.

    Text columns keep empty fields as ``''`` and ``NA`` as ``'NA'``; other columns
    read an empty field or ``NA`` as NULL. A column missing from a file's header
    (``meter_status`` in most files) is NULL.
    """
    good = split.where(~malformed_condition())
    return good.select(*keep, *[_typed(name, dtype) for name, dtype in EXTRACT_TRIP_FIELDS])


def extra_header_columns(lines: DataFrame) -> list[str]:
    """Header names of the landed files beyond the known raw columns, in name order.
    Reads only the header lines and returns a handful of names to the driver."""
    known = {name for name, _ in EXTRACT_TRIP_FIELDS} | {"year", "month"}
    headers = lines.where(F.col("line_number") == 1).select(F.explode(split_fields(F.col("line"))).alias("name"))
    names = [r["name"] for r in headers.distinct().collect()]
    return sorted(n for n in names if n not in known and n)


def parse_all(split: DataFrame, keep: tuple[str, ...] = ("file_name", "line_number"), extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every data line once: typed columns for well-formed lines, and the quarantine
    columns ``malformed``, ``fields`` and ``expected_fields`` for all of them, so one
    pass over the text feeds both the records and the quarantine. ``extra_columns``
    are further header names carried as text (NULL in files without them)."""
    bad = malformed_condition()
    extras = [F.when(~bad, _field_by_name(name)).alias(name) for name in extra_columns]
    return split.select(
        *keep,
        *[F.when(~bad, _typed(name, dtype)).alias(name) for name, dtype in EXTRACT_TRIP_FIELDS],
        *extras,
        bad.alias("malformed"),
        F.when(F.col("fields").isNotNull(), F.size("fields")).cast(LongType()).alias("fields"),
        F.size("header").cast(LongType()).alias("expected_fields"),
    )


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """All well-formed data lines of all files as typed records, without month
    windows or caps; ``file_name`` and ``line_number`` identify the source line."""
    rec = parse_records(split_lines(lines))
    return rec.withColumn("line_number", F.col("line_number").cast(LongType()))


def file_manifest(lines: DataFrame) -> DataFrame:
    """One row per extract file whose name matches the extract pattern, with the
    month it covers and how many lines follow its header."""
    year, month = file_month(F.col("file_name"))
    per_file = lines.groupBy("file_name").agg(F.count_if(F.col("line_number") != 1).alias("data_lines"))
    return per_file.select("file_name", year.alias("year"), month.alias("month"), "data_lines").where(
        F.col("year").isNotNull()
    )
