"""Rebuilding the standard reports as stored tables.

Each report is written to a new version folder and the table name is pointed at it
only after the write succeeded, so a report that fails keeps its earlier stored
version readable under the same name; nothing is deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fareway.plans.reports import STANDARD_REPORTS
from fareway.sources.tables import write_table

log = logging.getLogger(__name__)

REFRESH_SCHEMA = StructType([StructField("report", StringType(), False), StructField("rows", LongType(), True)])


def refresh_reports(
    fact: DataFrame,
    root: str,
    reports: Mapping[str, Callable[[DataFrame], DataFrame]] = STANDARD_REPORTS,
    table_prefix: str = "report_",
) -> DataFrame:
    """Write every report as its own table under ``root`` and list stored row counts.

    A report whose build fails is logged and keeps the earlier stored table (if any);
    its ``rows`` then counts that earlier version, or is NULL when there is none.
    """
    spark: SparkSession = fact.sparkSession
    rows = []
    for name, build in reports.items():
        table = f"{table_prefix}{name}"
        try:
            write_table(build(fact), f"{root}/{name}", table)
        except Exception as exc:  # keep the earlier version and go on with the rest
            log.error("report %s failed, keeping the stored version: %s", name, exc)
        rows.append((name, spark.table(table).count() if spark.catalog.tableExists(table) else None))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
