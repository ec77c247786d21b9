"""Reading the input tables and writing models as tables.

Every writer takes an explicit destination path. Tables are registered as external
tables over those paths, so nothing lands in a machine-local warehouse folder.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from fareway.functions.expressions import packed, unpacked
from fareway.session import configure, table_path

# Lookups are broadcast only while they stay below this many rows. Both shipped
# lookups have under a hundred rows; beyond the bound the join falls back to a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``; ``columns`` prunes the scan."""
    configure(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """The raw trip table (``taxi_trips``)."""
    return read_table(spark, root, "taxi_trips")


def read_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV extracts, one row per text line (``extract_lines``)."""
    return read_table(spark, root, "extract_lines")


def read_community_areas(spark: SparkSession, root: str) -> DataFrame:
    """The area lookup (``community_areas``: number, name)."""
    return read_table(spark, root, "community_areas")


def read_company_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The company spelling lookup (``company_spellings``: company_name_old, company_name_new)."""
    return read_table(spark, root, "company_spellings")


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a headed lookup CSV. Quoted fields may hold commas, apostrophes and doubled
    quotes; empty text stays empty text rather than NULL."""
    configure(spark)
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    # The reader turns empty fields of every type into NULL.
    texts = [field.name for field in schema if isinstance(field.dataType, StringType)]
    return rows.fillna("", texts) if texts else rows


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup for broadcast only when its row count, taken anew each time, is
    within the bound. Above it the planner picks a shuffle join; the result is the same."""
    return F.broadcast(df) if df.count() <= max_rows else df


def rebalanced(df: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each key together before they are written, heavy keys in several tasks.
    Trip and taxi ids, most of a row's size, move as bytes."""
    ids = [name for name in ("trip_id", "taxi_id") if name in df.columns and name not in keys]
    moved = df.withColumns({name: packed(name) for name in ids}).hint("rebalance", *keys)
    return moved.withColumns({name: unpacked(name) for name in ids})


VERSION_PREFIX = "version-"


def new_version_path(root: str) -> str:
    """A new version folder under ``root``; names sort by creation time."""
    import time

    return f"{root.rstrip('/')}/{VERSION_PREFIX}{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, root: str, name: str | None = None, *, partition_by: list[str] | None = None) -> str:
    """Rebuild a stored table in full: write it as a new version under ``root`` and,
    once the write has succeeded, point the table name at that version.

    Nothing is deleted: a failed rebuild leaves the earlier version in place and
    registered, and readers by path pick the newest complete version
    (``latest_version``). Returns the version's path.
    """
    configure(df.sparkSession)
    path = new_version_path(root)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if name:
        register_table(df.sparkSession, name, path, recover_partitions=bool(partition_by))
    return path


def latest_version(spark: SparkSession, root: str) -> str:
    """The newest complete version folder of a table written by ``write_table``, or
    ``root`` itself when it holds no versions (a plain Parquet folder)."""
    fs, hpath = _fs_path(spark, root)
    if not fs.exists(hpath):
        return root
    versions = sorted(
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith(VERSION_PREFIX)
    )
    for name in reversed(versions):
        candidate = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return root


def read_table_version(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest complete version of a table written by ``write_table``."""
    return spark.read.parquet(latest_version(spark, root))


def partition_keys(spark: SparkSession, path: str) -> list[str]:
    """The keys of the ``key=value`` folders under ``path``, outermost first."""
    fs, at = _fs_path(spark, path)
    keys = []
    while at is not None and fs.exists(at):
        folders = [st.getPath() for st in fs.listStatus(at) if st.isDirectory() and "=" in st.getPath().getName()]
        at = folders[0] if folders else None
        keys += [at.getName().split("=")[0]] if folders else []
    return keys


def register_table(spark: SparkSession, name: str, path: str, *, recover_partitions: bool = True) -> DataFrame:
    """Register Parquet folders in place as an external table.

    Partition keys come from the ``key=value`` folder names, and the columns are those of
    all files together, so a column that only earlier months have stays readable. The table
    is first registered under a name of its own; only when that has worked does ``name``
    move to it, so after a failure the earlier table is still there under its name. A managed table of that
    name is refused, since dropping it would delete its data."""
    known = spark.catalog.tableExists(name)
    if known and (spark.catalog.getTable(name).tableType or "").upper() == "MANAGED":
        raise ValueError(f"table {name} is a managed table; choose another name")
    keys = partition_keys(spark, path) if recover_partitions else []
    fields = spark.read.option("mergeSchema", True).parquet(path).schema.fields
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{k}`' for k in keys)})" if keys else ""
    new = f"{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {new} ({columns}) USING parquet {parts} LOCATION '{path}'")
    try:
        if keys:
            spark.catalog.recoverPartitions(new)
    except Exception:
        spark.sql(f"DROP TABLE {new}")
        raise
    return _rename_over(spark, new, name)


def _rename_over(spark: SparkSession, new: str, name: str) -> DataFrame:
    """Give table ``new`` the name of an external table, which is dropped afterwards (its files
    stay). If the renaming fails, the earlier table gets its name back."""
    old = f"{name}_{uuid.uuid4().hex[:12]}" if spark.catalog.tableExists(name) else None
    if old:
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    except Exception:
        if old:
            spark.sql(f"ALTER TABLE {old} RENAME TO {name}")
        raise
    if old:
        spark.sql(f"DROP TABLE {old}")
    return spark.table(name)


def partition_folders(table: DataFrame, key: str) -> dict[str, str]:
    """The folder of every value of the innermost partition key, from the table's list of files."""
    folders = {unquote(file).rpartition("/")[0] for file in table.inputFiles()}
    return {folder.rpartition(f"/{key}=")[2]: folder for folder in folders}


def replace_partitions(spark: SparkSession, name: str, key: str, path: str, replaced: set[str]) -> DataFrame:
    """Point the partitions ``replaced`` of table ``name`` to the folders that ``path`` holds for
    them; those without a folder there become empty. All other partitions stay where they are.
    Readers see either the earlier table or the new one, and no file is deleted."""
    table = spark.table(name)
    folders = {value: folder for value, folder in partition_folders(table, key).items() if value not in replaced}
    if partition_keys(spark, path):
        folders |= partition_folders(spark.read.parquet(path), key)
    new = f"{name}_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
    spark.sql(f"CREATE TABLE {new} ({columns}) USING parquet PARTITIONED BY (`{key}`) LOCATION '{path}'")
    if folders:
        parts = " ".join(f"PARTITION (`{key}`='{value}') LOCATION '{folder}'" for value, folder in sorted(folders.items()))
        spark.sql(f"ALTER TABLE {new} ADD {parts}")
    return _rename_over(spark, new, name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a model for this session without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def long_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Partition keys discovered from folder names are inferred as int; make them long."""
    return df.withColumns({k: F.col(k).cast(LongType()) for k in keys if k in df.columns})


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Where to point a file stream at table ``name`` in ``root``: the table's folder
    when it is a folder of files, else ``root`` with a glob matching the one file."""
    path = table_path(root, name)
    if is_directory(spark, path):
        return path, None
    return root, f"{name}.parquet"
