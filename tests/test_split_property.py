"""Property: any row written by a CSV writer splits back into its fields."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareway.sources.extracts import split_fields

# Made-up field text: letters, digits, spaces, commas, quotes and apostrophes.
FIELD = st.text(alphabet=st.sampled_from(list('ab Z9,"\'-.')), max_size=8)
ROW = st.lists(FIELD, min_size=1, max_size=6)


def _write(row, quote_all):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL, lineterminator="").writerow(row)
    return buf.getvalue()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(ROW, st.booleans()), min_size=1, max_size=40))
def test_split_round_trips_csv_rows(spark, rows):
    lines = [(i, _write(row, quote_all)) for i, (row, quote_all) in enumerate(rows)]
    df = spark.createDataFrame(lines, "i long, line string").select("i", split_fields(F.col("line")).alias("f"))
    got = {r["i"]: r["f"] for r in df.collect()}
    for i, (row, _) in enumerate(rows):
        # A single empty field is written as an empty line, which reads as one empty field.
        assert got[i] == row, (lines[i], got[i], row)
