"""One entry point per job, each taking ``(spark, tables_root)``.

``tables_root`` is a folder holding the input tables as ``<name>.parquet``:
``taxi_trips`` (raw trips), ``extract_lines`` (landed CSV extracts as lines),
``community_areas`` and ``company_spellings`` (the lookups). Reports build the
fact table as one lazy plan over those tables; jobs that write (ingest, models,
report refresh) write under a new folder in the cluster's shared checkpoint
folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareway.operators.quality import quality_report as _quality_report
from fareway.plans import approx, audits, reports, trips
from fareway.plans.forecast import forecast_area_demand as _forecast_area_demand
from fareway.plans.models import dev_sample, fact_trips
from fareway.plans.refresh import refresh_reports as _refresh_reports
from fareway.plans.periods import active_taxis, daily_taxi_summaries, years_to_date
from fareway.plans.trips import latest_versions
from fareway.plans.warehouse import (
    build_from_csv,
    build_warehouse as _build_warehouse,
    dimension_from_tables,
    fact_from_tables,
    load_company_mapping as _load_company_mapping,
    staged_from_tables,
    write_checked_dimension,
    write_fact,
)
from fareway.session import configure, run_folder
from fareway.sources import ingest
from fareway.sources.extracts import file_manifest, malformed_lines, parse_extract_lines, split_lines
from fareway.sources.files import write_partitioned
from fareway.sources.schemas import FACT_COLUMNS
from fareway.streaming import jobs as streams
from fareway.sources.tables import (
    long_keys,
    stream_location,
    read_community_areas,
    read_company_spellings,
    read_extract_lines,
    read_raw_trips,
    register_table,
    write_table,
)

# Pickup years the year-bounded reports read; stated on the raw scan as well.
SINCE_2019 = (2019, None)
YEAR_2023 = (2023, 2023)
YEARS_2022_2023 = (2022, 2023)


def _fact(spark: SparkSession, root: str, years: tuple[int, int | None] | None = None) -> DataFrame:
    configure(spark)
    return fact_from_tables(spark, root, years)


# ------------------------------------------------------------------ standard reports


def trips_per_month(spark, root):
    """Monthly trip volume: ``month`` (first instant, timestamp), ``trips``."""
    return reports.trips_per_month(_fact(spark, root, SINCE_2019))


def active_taxis_per_day(spark, root):
    """Distinct taxis per day (exact) with a trailing ``rows``-row mean."""
    return reports.active_taxis_per_day(_fact(spark, root, SINCE_2019))


def trips_per_taxi_per_day(spark, root):
    """Unweighted mean of trips per active taxi per day, with a trailing mean."""
    return reports.trips_per_taxi_per_day(_fact(spark, root, SINCE_2019))


def fleet_size_distribution(spark, root):
    """Companies of one year bucketed by their number of distinct taxis."""
    return reports.fleet_size_distribution(_fact(spark, root, YEAR_2023))


def company_trip_share(spark, root):
    """Monthly trip share of the listed companies, all others folded into ``Others``."""
    return reports.company_trip_share(_fact(spark, root, YEAR_2023))


def company_year_comparison(spark, root):
    """Fleet and trips of listed companies active in both years (one scan, no join)."""
    return reports.company_year_comparison(_fact(spark, root, YEARS_2022_2023))


def top_routes(spark, root):
    """The ``k`` busiest dropoff areas per pickup area, with route and area totals."""
    return reports.top_routes(_fact(spark, root, YEAR_2023))


def area_yoy_growth(spark, root):
    """Pickup trips per named area in two years with whole-percent growth."""
    return reports.area_yoy_growth(_fact(spark, root, YEARS_2022_2023))


def pickup_heatmap(spark, root):
    """Trips by pickup area, weekday and hour; empty cells are absent."""
    return reports.pickup_heatmap(_fact(spark, root, YEAR_2023))


def payment_mix(spark, root):
    """Trips by pickup area and payment type; NULL name and NULL payment are groups."""
    return reports.payment_mix(_fact(spark, root, YEAR_2023))


# ------------------------------------------------------------------ further reports


def trips_per_month_by_company(spark, root):
    """Monthly trip volume per canonical company."""
    return reports.trips_per_month_by_company(_fact(spark, root, SINCE_2019))


def monthly_active_taxis(spark, root):
    """Distinct taxis and trips per calendar month, and trips per taxi."""
    return reports.monthly_active_taxis(_fact(spark, root, SINCE_2019))


def active_taxis_by_company_year(spark, root):
    """Distinct taxis and trips per company and pickup year."""
    return reports.active_taxis_by_company_year(_fact(spark, root))


def company_yoy_growth(spark, root):
    """Trips per company in two years with whole-percent growth, largest first."""
    return reports.company_yoy_growth(_fact(spark, root, YEARS_2022_2023))


def fleet_size_distribution_by_year(spark, root):
    """Fleet-size buckets for every pickup year."""
    return reports.fleet_size_distribution_by_year(_fact(spark, root))


def daily_trips_rolling(spark, root):
    """Daily trips with a trailing ``rows``-row mean."""
    return reports.daily_trips_rolling(_fact(spark, root, SINCE_2019))


def route_matrix(spark, root):
    """Trips for every pickup/dropoff area pair in every pickup year."""
    return reports.route_matrix(_fact(spark, root))


def top_routes_by_month(spark, root):
    """The ``k`` busiest dropoff areas per pickup area in every month."""
    return reports.top_routes_by_month(_fact(spark, root, SINCE_2019))


def top_pickup_areas_per_year(spark, root):
    """The ``k`` busiest named pickup areas per year; share is of all the year's trips."""
    return reports.top_pickup_areas_per_year(_fact(spark, root))


def top_companies_per_year(spark, root):
    """The ``k`` companies with most trips per pickup year, with taxis and share."""
    return reports.top_companies_per_year(_fact(spark, root))


def dropoff_heatmap(spark, root):
    """Trips by dropoff area, weekday and hour of pickup."""
    return reports.dropoff_heatmap(_fact(spark, root, YEAR_2023))


def citywide_hourly_profile(spark, root):
    """Trips by weekday and hour for the whole city, with each cell's share."""
    return reports.citywide_hourly_profile(_fact(spark, root, SINCE_2019))


def payment_mix_by_month(spark, root):
    """Monthly trips per payment type, with each type's share of the month."""
    return reports.payment_mix_by_month(_fact(spark, root, SINCE_2019))


def payment_mix_by_company(spark, root):
    """Trips per company and payment type in one year; NULL payment is a group."""
    return reports.payment_mix_by_company(_fact(spark, root, YEAR_2023))


def revenue_per_month(spark, root):
    """Monthly exact decimal money totals."""
    return reports.revenue_per_month(_fact(spark, root, SINCE_2019))


def company_revenue_by_year(spark, root):
    """Exact yearly trip totals and money per company."""
    return reports.company_revenue_by_year(_fact(spark, root))


def area_trip_averages(spark, root):
    """Mean distance, duration and fare per pickup area and year (NULLs skipped)."""
    return reports.area_trip_averages(_fact(spark, root))


def taxis_in_multiple_companies(spark, root):
    """Taxis that drove for two or more companies within a pickup year."""
    return reports.taxis_in_multiple_companies(_fact(spark, root))


def busiest_taxis_per_month(spark, root):
    """The ``k`` taxis with most trips per month (ties by taxi id, byte order)."""
    return reports.busiest_taxis_per_month(_fact(spark, root, SINCE_2019))


def outside_city_share_per_month(spark, root):
    """Monthly share of trips starting or ending outside the city (area 0)."""
    return reports.outside_city_share_per_month(_fact(spark, root, SINCE_2019))


def same_area_trips(spark, root):
    """Per pickup area and year, trips ending in the area where they began."""
    return reports.same_area_trips(_fact(spark, root))


def area_yoy_growth_all_years(spark, root):
    """Growth per named pickup area for every pair of consecutive years."""
    return reports.area_yoy_growth_all_years(_fact(spark, root))


def dropoff_area_yoy_growth(spark, root):
    """Dropoff trips per named area in two years with whole-percent growth."""
    return reports.dropoff_area_yoy_growth(_fact(spark, root, YEARS_2022_2023))


def area_trip_share_per_month(spark, root):
    """Each pickup area's share of the month's trips in one year."""
    return reports.area_trip_share_per_month(_fact(spark, root, YEAR_2023))


def company_trip_share_all_months(spark, root):
    """Monthly listed-company shares for every month from ``since`` on."""
    return reports.company_trip_share_all_months(_fact(spark, root, SINCE_2019))


def active_taxis_rolling_by_company(spark, root):
    """Daily distinct taxis per company with a trailing mean within each company."""
    return reports.active_taxis_rolling_by_company(_fact(spark, root, SINCE_2019))


def taxi_utilisation(spark, root):
    """Per taxi and calendar month: days with trips, trips, hours on trips, exact"""
    return reports.taxi_utilisation(_fact(spark, root, SINCE_2019))


def company_active_days(spark, root):
    """Per company and pickup year: active days, trips and trips per active day."""
    return reports.company_active_days(_fact(spark, root))


def trip_anomalies_per_month(spark, root):
    """Per pickup month: trips with zero distance, odd fares, zero or inconsistent duration."""
    return reports.trip_anomalies_per_month(_fact(spark, root, SINCE_2019))


def area_trip_averages_by_month(spark, root):
    """Mean distance, duration and fare per pickup area and month from 2019 on."""
    return reports.area_trip_averages_by_month(_fact(spark, root, SINCE_2019))


def tip_rate_by_payment_and_area(spark, root):
    """Tips as a share of fares per year, pickup area and payment type."""
    return reports.tip_rate_by_payment_and_area(_fact(spark, root))


def trip_speed_outliers(spark, root):
    """Trips of impossible speed per month and company."""
    return reports.trip_speed_outliers(_fact(spark, root))


def late_rows_by_company(spark, root):
    """Misfiled raw rows per company spelling and months late, with the spelling's total."""
    return audits.late_rows_by_company(read_raw_trips(spark, root))


def revised_trip_versions(spark, root):
    """Trip ids delivered in more than one version (rows that differ in any column)."""
    return audits.revised_trip_versions(read_raw_trips(spark, root))


# ------------------------------------------------------------------ approximate reports


def approx_active_taxis_per_day(spark, root):
    """Estimated distinct taxis per day; the set of dates is exact."""
    return approx.approx_active_taxis_per_day(_fact(spark, root, SINCE_2019))


def approx_active_taxis_by_company_year(spark, root):
    """Exact trips and estimated distinct taxis per company and pickup year."""
    return approx.approx_active_taxis_by_company_year(_fact(spark, root))


def approx_fleet_size_distribution(spark, root):
    """Fleet-size buckets from estimated distinct taxis per company."""
    return approx.approx_fleet_size_distribution(_fact(spark, root, YEAR_2023))


def approx_top_routes(spark, root):
    """The ``k`` busiest dropoff areas per pickup area from a frequent-items sketch."""
    return approx.approx_top_routes(_fact(spark, root, YEAR_2023), dimension_from_tables(spark, root))


def approx_distinct_trip_ids_per_month(spark, root):
    """Per raw partition month: exact rows and an estimate of distinct trip ids"""
    return audits.approx_distinct_trip_ids_per_month(read_raw_trips(spark, root))


# ------------------------------------------------------------------ raw audits


def raw_null_counts(spark, root):
    """NULLs per raw column, and the total row count, from a single scan."""
    return audits.raw_null_counts(read_raw_trips(spark, root))


def raw_duplicate_trip_ids(spark, root):
    """Trip ids held by two or more rows, with how many of those rows differ."""
    return audits.raw_duplicate_trip_ids(read_raw_trips(spark, root))


def exact_duplicate_raw_rows(spark, root):
    """Per partition month: rows, distinct rows and the repeats between them."""
    return audits.exact_duplicate_raw_rows(read_raw_trips(spark, root))


def raw_unknown_payment_types(spark, root):
    """Non-NULL payment types outside the accepted set (exact case), with row counts."""
    return audits.raw_unknown_payment_types(read_raw_trips(spark, root))


def unmapped_company_spellings(spark, root):
    """Non-NULL raw company spellings the lookup does not map (exact, no trimming)."""
    return audits.unmapped_company_spellings(read_raw_trips(spark, root), read_company_spellings(spark, root))


def unknown_area_ids(spark, root):
    """Non-NULL pickup and dropoff area numbers without a lookup entry, per role."""
    return audits.unknown_area_ids(read_raw_trips(spark, root), read_community_areas(spark, root))


def staging_rejects(spark, root):
    """Rejected raw rows, written where an operator can inspect them, read back."""
    rejects = audits.staging_rejects(read_raw_trips(spark, root), read_company_spellings(spark, root))
    path = f"{run_folder(spark, 'staging_rejects')}/rejects"
    rejects.write.partitionBy("year", "month").parquet(path)
    return long_keys(spark.read.parquet(path), ["year", "month"]).select("trip_id", "year", "month", "reason")


def month_cap_overflow(spark, root):
    """Per raw partition month: rows, how many a per-extract cap keeps, and the overflow."""
    return audits.month_cap_overflow(read_raw_trips(spark, root))


def misfiled_trips(spark, root):
    """Raw rows filed under a partition month other than their start month."""
    return audits.misfiled_trips(read_raw_trips(spark, root))


def monthly_load_reconciliation(spark, root):
    """Raw, staged and fact rows per raw partition month, and staging's rejects."""
    configure(spark)
    raw = read_raw_trips(spark, root)
    return audits.monthly_load_reconciliation(raw, staged_from_tables(spark, root), fact_from_tables(spark, root))


# ------------------------------------------------------------------ extracts and ingest


def extract_file_manifest(spark, root):
    """Every landed extract file with the month it covers and its data line count."""
    return file_manifest(read_extract_lines(spark, root))


def malformed_extract_lines(spark, root):
    """Extract lines that do not parse as a record of their file's header."""
    return malformed_lines(split_lines(read_extract_lines(spark, root)))


def parse_extract_csv(spark, root):
    """All well-formed extract lines as typed trip records, read by header name."""
    return parse_extract_lines(read_extract_lines(spark, root))


def ingest_trip_extracts(spark, root, start: dt.date | None = None, end: dt.date | None = None, cap: int | None = ingest.DEFAULT_CAP):
    """Land every extract month of the span as the partitioned raw table. Without a start or
    an end, the span reaches to the first or the last month that has a file."""
    out = run_folder(spark, "ingest")
    lines = read_extract_lines(spark, root)
    first, last = (start, end) if start and end else ingest.landed_span(lines)
    result = ingest.ingest_trip_extracts(spark, lines, start or first, end or last, out, cap=cap)
    return result.table


def reingest_months(spark, root, first_span=(dt.date(2018, 1, 1), dt.date(2023, 1, 1)), second_span=(dt.date(2022, 7, 1), dt.date(2024, 1, 1))):
    """Ingest one span, then a second overlapping span twice over the same table; the
    second span's months are replaced, the others stay, and the rerun changes nothing."""
    out = run_folder(spark, "reingest")
    lines = read_extract_lines(spark, root)
    ingest.ingest_trip_extracts(spark, lines, *first_span, out, table_name="taxi_raw_reingest")
    ingest.ingest_trip_extracts(spark, lines, *second_span, out, table_name="taxi_raw_reingest")
    result = ingest.ingest_trip_extracts(spark, lines, *second_span, out, table_name="taxi_raw_reingest")
    return result.table


def land_raw_partitions(spark, root):
    """Write the raw trips as year=/month= folders, register them, and read them back."""
    raw = read_raw_trips(spark, root)
    path = f"{run_folder(spark, 'raw')}/taxi_trips"
    write_partitioned(raw, path)
    table = register_table(spark, "taxi_trips_landed", path)
    return long_keys(table, ["year", "month"]).select(*raw.columns)


# ------------------------------------------------------------------ models


def load_company_mapping(spark, root):
    """Validate the company spelling lookup and store it as a lookup table."""
    path = f"{run_folder(spark, 'lookups')}/company_mapping"
    return _load_company_mapping(read_company_spellings(spark, root), path)


def stage_trips(spark, root):
    """Filter, type and canonicalise raw trips into the 21 staging columns."""
    configure(spark)
    return staged_from_tables(spark, root)


def dev_sample_staging(spark, root, enabled: bool = False, n: int = 100):
    """Staging, or only its ``n`` smallest trip ids when the development limit is enabled."""
    configure(spark)
    return dev_sample(staged_from_tables(spark, root), enabled, n)


def build_area_dimension(spark, root):
    """Write the area dimension table; fails, and publishes nothing, when an id or name is NULL or repeated."""
    configure(spark)
    return write_checked_dimension(dimension_from_tables(spark, root), f"{run_folder(spark, 'models')}/dimension")


def build_trip_fact(spark, root):
    """Write the fact table partitioned by pickup month and read it back."""
    configure(spark)
    stored = write_fact(fact_from_tables(spark, root), f"{run_folder(spark, 'models')}/fact")
    return stored.select(*FACT_COLUMNS)


def build_warehouse(spark, root, raise_on_failure: bool = False):
    """Build lookups, staging, dimension and fact in order with their checks; one row per model.
    Failed checks are logged by name; with ``raise_on_failure`` they also fail the run, after all
    models are built."""
    tables = read_raw_trips(spark, root), read_company_spellings(spark, root), read_community_areas(spark, root)
    return _build_warehouse(spark, *tables, run_folder(spark, "warehouse"), raise_on_failure=raise_on_failure).summary


def csv_folder_to_warehouse(spark, root, start: dt.date | None = None, end: dt.date | None = None):
    """From a folder of CSV extracts and CSV lookups to raw table, fact and standard reports.
    Here the folder holds ``extracts/``, ``company_spellings.csv`` and ``community_areas.csv``."""
    return build_from_csv(spark, root, run_folder(spark, "csv-warehouse"), start, end).select(*FACT_COLUMNS)


def deduplicated_trip_fact(spark, root):
    """Write the fact with each trip once, in the version delivered last, and read it back."""
    latest = latest_versions(_fact(spark, root))
    return write_fact(latest, f"{run_folder(spark, 'models')}/latest", name="fact_trips_latest").select(*FACT_COLUMNS)


def taxi_shifts(spark, root):
    """Each taxi's shifts: trips without a break of over 4 hours, with the time occupied."""
    return trips.taxi_shifts(_fact(spark, root))


def next_pickup_moves(spark, root):
    """Where taxis find their next fare after a dropoff, and how long they wait."""
    return trips.next_pickup_moves(latest_versions(_fact(spark, root)))


def forecast_area_demand(spark, root, month: dt.date = dt.date(2023, 12, 1)):
    """Forecast and actual trips per pickup area and day of a month."""
    return _forecast_area_demand(_fact(spark, root), dimension_from_tables(spark, root), month)


def active_taxis_any_period(spark, root, periods: list[tuple[dt.date, dt.date]] | None = None):
    """Trips and estimated taxis per company for any periods, by default each year to date, from
    stored daily summaries."""
    path = write_table(daily_taxi_summaries(_fact(spark, root)), f"{run_folder(spark, 'taxi-summaries')}/daily", "daily_taxi_summaries")
    summaries = spark.read.parquet(path)
    return active_taxis(summaries, years_to_date(summaries) if periods is None else periods)


def quality_report(spark, root):
    """The 40 declared checks of staging, dimension and fact, with failures per check. Staging is
    stored once, and both models are checked from there."""
    configure(spark)
    staged = spark.read.parquet(write_table(staged_from_tables(spark, root), f"{run_folder(spark, 'quality')}/staging"))
    dim = dimension_from_tables(spark, root)
    return _quality_report(staged, dim, fact_trips(staged, dim))


def refresh_reports(spark, root):
    """Store the fact once (partitioned by pickup month), then rebuild the ten standard
    reports over the stored copy, so each report reads only its months and columns."""
    from fareway.plans.warehouse import read_fact

    configure(spark)
    base = run_folder(spark, "reports")
    write_fact(fact_from_tables(spark, root), f"{base}/fact", name="fact_trips_reporting")
    return _refresh_reports(read_fact(spark, f"{base}/fact"), f"{base}/reports")


# ------------------------------------------------------------------ streams
#
# Each stream job reads its input table as a file stream, runs until every file
# present has been processed (an available-now trigger), and returns the stored
# result read back. Checkpoints live beside the output, so calling the start_*
# functions again with the same folders resumes where the last run stopped.


def _raw_stream(spark, root, max_files_per_trigger=None):
    path, glob = stream_location(spark, root, "taxi_trips")
    return streams.read_raw_stream(spark, path, glob=glob, max_files_per_trigger=max_files_per_trigger)


def _fact_stream(spark, root):
    return streams.staged_fact_stream(_raw_stream(spark, root), read_company_spellings(spark, root), read_community_areas(spark, root))


def stream_stage_trips(spark, root):
    """Stage raw trips as they arrive, appending to an exactly-once file sink."""
    base = run_folder(spark, "stream_stage_trips")
    q = streams.start_stage_trips(_raw_stream(spark, root), read_company_spellings(spark, root), f"{base}/staged", f"{base}/checkpoint")
    streams.run_to_end(q)
    return spark.read.parquet(f"{base}/staged")


def stream_trips_per_month(spark, root):
    """Monthly trip counts from 2019 on, kept current over a stream of raw trips."""
    base = run_folder(spark, "stream_trips_per_month")
    streams.run_to_end(streams.start_trips_per_month(_fact_stream(spark, root), f"{base}/result", f"{base}/checkpoint"))
    return streams.read_result(spark, f"{base}/result")


def stream_active_taxis_per_day(spark, root):
    """Exact distinct taxis per day from 2019 on, kept current over a stream of raw trips."""
    base = run_folder(spark, "stream_active_taxis_per_day")
    streams.run_to_end(streams.start_active_taxis_per_day(_fact_stream(spark, root), f"{base}/result", f"{base}/checkpoint"))
    return streams.read_result(spark, f"{base}/result")


def stream_route_counts(spark, root):
    """Route counts of 2023 per pickup and dropoff area, kept current over a stream."""
    base = run_folder(spark, "stream_route_counts")
    streams.run_to_end(streams.start_route_counts(_fact_stream(spark, root), f"{base}/result", f"{base}/checkpoint"))
    return streams.read_result(spark, f"{base}/result")


def stream_raw_null_counts(spark, root):
    """NULLs per raw column, kept current over a stream of raw trips."""
    base = run_folder(spark, "stream_raw_null_counts")
    streams.run_to_end(streams.start_raw_null_counts(_raw_stream(spark, root), f"{base}/result", f"{base}/checkpoint"))
    return streams.read_result(spark, f"{base}/result")


def stream_hourly_trips_watermarked(spark, root):
    """Trips per pickup hour, finalised behind a 2-hour watermark; later rows are dropped."""
    base = run_folder(spark, "stream_hourly_trips")
    streams.run_to_end(streams.start_hourly_trips_watermarked(_fact_stream(spark, root), f"{base}/hourly", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/hourly")


def stream_ingest_extracts(spark, root):
    """Ingest landed extract files as they arrive; each file lands once across restarts."""
    base = run_folder(spark, "stream_ingest_extracts")
    path, glob = stream_location(spark, root, "extract_lines")
    lines = streams.read_extract_stream(spark, path, glob=glob)
    streams.run_to_end(streams.start_ingest_extracts(lines, f"{base}/raw", f"{base}/checkpoint"))
    return streams.read_ingested(spark, f"{base}/raw")
