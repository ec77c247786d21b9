"""CSV files to Parquet and back, partitioned writes and file manifests."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from fareway.sources.files import csv_to_parquet, landed_file_manifest, read_csv, write_partitioned
from fareway.sources.tables import long_keys

# Made-up extract rows: quoted commas, doubled quotes, an apostrophe, NA markers,
# an empty text field, an unknown extra column and a short (malformed) line.
CSV_TEXT = '''trip_id,taxi_id,fare,company,area_name,meter_status,year,month
t1,NA,NA,"Sparrow Taxi, Inc.",Sailor's Landing,ok,2019,1
t2,T2,12.50,"The ""Harborline"" Cab Co","Heron Point, Lower",,2019,2
t3,,7,Plain Co,x,reset,2019,2
t4,T4,1
'''

SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("taxi_id", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("company", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("month", T.LongType()),
    T.StructField("tips", T.DoubleType()),
])


def _write(folder, text=CSV_TEXT, name="extract.csv"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)
    return folder


def test_read_csv_keeps_text_and_maps_null_markers(spark, workdir):
    src = _write(f"{workdir}/csv")
    got = {r["trip_id"]: r for r in read_csv(spark, src, SCHEMA).collect()}
    assert set(got) == {"t1", "t2", "t3"}
    assert got["t1"]["taxi_id"] == "NA" and got["t1"]["fare"] is None
    assert got["t1"]["company"] == "Sparrow Taxi, Inc." and got["t1"]["area_name"] == "Sailor's Landing"
    assert got["t2"]["company"] == 'The "Harborline" Cab Co' and got["t2"]["fare"] == 12.5
    assert got["t2"]["meter_status"] == "" and got["t3"]["taxi_id"] == ""
    assert got["t1"]["tips"] is None
    assert list(read_csv(spark, src, SCHEMA).columns) == [f.name for f in SCHEMA.fields] + ["area_name", "meter_status"]
    corrupt = read_csv(spark, src, SCHEMA, keep_corrupt=True).where("_corrupt_record IS NOT NULL").collect()
    assert [r["trip_id"] for r in corrupt] == ["t4"]


def test_csv_round_trip_through_partitioned_parquet(spark, workdir):
    src = _write(f"{workdir}/csv")
    out = csv_to_parquet(spark, src, f"{workdir}/pq", SCHEMA, keys=("year", "month"))
    assert sorted(os.listdir(f"{workdir}/pq/year=2019")) == ["month=1", "month=2"]
    got = {r["trip_id"]: r for r in out.collect()}
    assert got["t2"]["company"] == 'The "Harborline" Cab Co' and got["t2"]["area_name"] == "Heron Point, Lower"
    assert got["t1"]["month"] == 1 and isinstance(got["t1"]["year"], int)


def test_rewrite_replaces_only_present_months(spark, workdir):
    src = _write(f"{workdir}/csv")
    root = f"{workdir}/pq"
    csv_to_parquet(spark, src, root, SCHEMA, keys=("year", "month"))
    feb = read_csv(spark, _write(f"{workdir}/feb", "trip_id,taxi_id,fare,company,year,month\nt9,T9,3,Plain Co,2019,2\n"), SCHEMA)
    write_partitioned(feb, root)
    got = sorted((r["year"], r["month"], r["trip_id"]) for r in long_keys(spark.read.parquet(root), ["year", "month"]).collect())
    assert got == [(2019, 1, "t1"), (2019, 2, "t9")]
    manifest = landed_file_manifest(spark, root).collect()
    assert sorted((r["year"], r["month"], r["rows"]) for r in manifest) == [(2019, 1, 1), (2019, 2, 1)]
    assert all(r["file_path"].endswith(".parquet") for r in manifest)


def _land_extracts_as_csv(root, folder, names):
    """Write the named extract files of a line table out as CSV files."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{root}/extract_lines.parquet").to_pylist()
    os.makedirs(folder, exist_ok=True)
    by_file = {}
    for r in table:
        by_file.setdefault(r["file_name"], []).append((r["line_number"], r["line"]))
    for name in names:
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(by_file[name])) + "\n")
    return sorted(by_file)


def test_extract_files_read_back_as_the_line_table(spark, sf001, workdir):
    from fareway.sources.files import read_extract_files

    names = _land_extracts_as_csv(sf001, f"{workdir}/landed", [])
    _land_extracts_as_csv(sf001, f"{workdir}/landed", names)
    got = sorted(tuple(r) for r in read_extract_files(spark, f"{workdir}/landed").collect())
    want = sorted(tuple(r) for r in spark.read.parquet(f"{sf001}/extract_lines.parquet").collect())
    assert got == want


def test_stream_ingest_of_csv_files(spark, sf001, workdir):
    from fareway.sources.extracts import parse_extract_lines
    from fareway.sources.files import read_extract_file_stream
    from fareway.streaming import jobs as S
    from pyspark.sql import functions as F

    names = _land_extracts_as_csv(sf001, f"{workdir}/landed", [])
    _land_extracts_as_csv(sf001, f"{workdir}/landed", names[:30])

    def run():
        stream = read_extract_file_stream(spark, f"{workdir}/landed", max_files_per_trigger=7)
        S.run_to_end(S.start_ingest_extracts(stream, f"{workdir}/raw", f"{workdir}/ck"))

    run()
    _land_extracts_as_csv(sf001, f"{workdir}/landed", names[30:])
    run()
    got = S.read_ingested(spark, f"{workdir}/raw")
    parsed = parse_extract_lines(spark.read.parquet(f"{sf001}/extract_lines.parquet")).withColumns({
        "year": F.substring("file_name", 12, 4).cast("long"),
        "month": F.substring("file_name", 17, 2).cast("long"),
    }).where((F.year("trip_start_timestamp") == F.col("year")) & (F.month("trip_start_timestamp") == F.col("month")))
    assert got.count() == parsed.count()
    assert got.exceptAll(parsed.select(*got.columns)).count() == 0


def test_seed_keeps_empty_text_and_reads_quotes(spark, workdir):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from fareway.sources.tables import load_seed

    path = f"{workdir}/areas.csv"
    with open(path, "w") as out:
        out.write('number,name\n1,"North, ""old"""\n2,\n,O\'Hare\n')
    schema = StructType([StructField("number", LongType()), StructField("name", StringType())])
    assert [tuple(r) for r in load_seed(spark, path, schema).collect()] == [(1, 'North, "old"'), (2, ""), (None, "O'Hare")]


def test_long_extract_files_are_read_in_splits(spark, workdir):
    from fareway.sources.files import read_extract_files

    rows = {"a.csv": [f"{n},é{'x' * (n % 90)}\r" * (n % 7 > 0) for n in range(3000)], "b.csv": ["only"], "c.csv": []}
    for name, lines in rows.items():
        _write(f"{workdir}/long", "\n".join(lines), name)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        found = read_extract_files(spark, f"{workdir}/long").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(name, n + 1, line.rstrip("\r")) for name, lines in rows.items() for n, line in enumerate(lines)]
    assert sorted(tuple(r) for r in found) == sorted(expected)
