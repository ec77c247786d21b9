"""SQL statements of the raw-table audits' results (see ``fareway.plans.reports_sql``)."""

from __future__ import annotations

from fareway.plans.reports_sql import FACT_CTE

ACCEPTED_PAYMENTS_SQL = "('Cash', 'Credit Card', 'Dispute', 'Mobile', 'No Charge', 'Prcard', 'Prepaid', 'Unknown')"

RAW_COLUMNS = (
    "trip_id", "taxi_id", "trip_start_timestamp", "trip_end_timestamp", "trip_seconds", "trip_miles",
    "pickup_census_tract", "dropoff_census_tract", "pickup_community_area", "dropoff_community_area",
    "fare", "tips", "tolls", "extras", "trip_total", "payment_type", "company",
    "pickup_centroid_latitude", "pickup_centroid_longitude", "pickup_centroid_location",
    "dropoff_centroid_latitude", "dropoff_centroid_longitude", "dropoff_centroid_location", "year", "month",
)

RAW_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_rows, count(*) AS total_rows FROM taxi_trips"
    for c in RAW_COLUMNS
)

RAW_DUPLICATE_TRIP_IDS_SQL = """
SELECT trip_id, count(*) AS rows, count(DISTINCT t) AS distinct_rows
FROM (SELECT trip_id, taxi_trips AS t FROM taxi_trips) GROUP BY trip_id HAVING count(*) >= 2
"""

EXACT_DUPLICATE_RAW_ROWS_SQL = """
SELECT year, month, count(*) AS rows, count(DISTINCT t) AS distinct_rows, count(*) - count(DISTINCT t) AS duplicate_rows
FROM (SELECT year, month, taxi_trips AS t FROM taxi_trips) GROUP BY year, month
"""

RAW_UNKNOWN_PAYMENT_TYPES_SQL = f"""
SELECT payment_type, count(*) AS rows FROM taxi_trips
WHERE payment_type IS NOT NULL AND payment_type NOT IN {ACCEPTED_PAYMENTS_SQL} GROUP BY 1
"""

UNMAPPED_COMPANY_SPELLINGS_SQL = """
SELECT company, count(*) AS rows FROM taxi_trips
WHERE company IS NOT NULL AND company NOT IN (SELECT company_name_old FROM company_spellings) GROUP BY 1
"""

UNKNOWN_AREA_IDS_SQL = """
SELECT 'pickup' AS role, pickup_community_area AS area_id, count(*) AS rows FROM taxi_trips
WHERE pickup_community_area IS NOT NULL AND pickup_community_area NOT IN (SELECT number FROM community_areas) GROUP BY 1, 2
UNION ALL
SELECT 'dropoff' AS role, dropoff_community_area AS area_id, count(*) AS rows FROM taxi_trips
WHERE dropoff_community_area IS NOT NULL AND dropoff_community_area NOT IN (SELECT number FROM community_areas) GROUP BY 1, 2
"""

STAGING_REJECTS_SQL = """
SELECT trip_id, year, month,
       CASE
         WHEN trip_start_timestamp IS NULL OR trip_end_timestamp IS NULL OR fare IS NULL
              OR trip_seconds IS NULL OR trip_miles IS NULL THEN 'incomplete'
         WHEN (NOT (trip_total = 0 AND payment_type <> 'No Charge')) IS NOT TRUE THEN 'zero_total'
         WHEN (taxi_id <> 'NA') IS NOT TRUE THEN 'unknown_taxi'
         ELSE 'unmapped_company'
       END AS reason
FROM taxi_trips t
WHERE NOT (
    trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND fare IS NOT NULL
    AND trip_seconds IS NOT NULL AND trip_miles IS NOT NULL
    AND (NOT (trip_total = 0 AND payment_type <> 'No Charge')) IS TRUE
    AND (taxi_id <> 'NA') IS TRUE
    AND EXISTS (SELECT 1 FROM company_spellings m WHERE m.company_name_old = t.company)
)
"""

MONTH_CAP_OVERFLOW_SQL = """
SELECT year, month, count(*) AS rows, least(count(*), 3000000) AS kept, count(*) - least(count(*), 3000000) AS overflow
FROM taxi_trips GROUP BY 1, 2
"""

MISFILED_TRIPS_SQL = """
WITH s AS (
    SELECT year, month, make_timestamp(trip_start_timestamp // 1000) AS start FROM taxi_trips
    WHERE trip_start_timestamp IS NOT NULL
)
SELECT year, month, year(start) AS start_year, month(start) AS start_month, count(*) AS rows,
       (year * 12 + month) - (year(start) * 12 + month(start)) AS months_late
FROM s WHERE year <> year(start) OR month <> month(start) GROUP BY 1, 2, 3, 4
"""

MONTHLY_LOAD_RECONCILIATION_SQL = FACT_CTE + """
, r AS (SELECT year, month, count(*) AS raw_rows FROM taxi_trips GROUP BY 1, 2),
  s AS (SELECT pickup_year AS year, pickup_month AS month, count(*) AS staged_rows FROM staged GROUP BY 1, 2),
  f AS (SELECT pickup_year AS year, pickup_month AS month, count(*) AS fact_rows FROM fact GROUP BY 1, 2)
SELECT r.year, r.month, r.raw_rows, coalesce(s.staged_rows, 0) AS staged_rows, coalesce(f.fact_rows, 0) AS fact_rows,
       r.raw_rows - coalesce(s.staged_rows, 0) AS rejected_rows
FROM r LEFT JOIN s USING (year, month) LEFT JOIN f USING (year, month)
"""

EXTRACT_FILE_MANIFEST_SQL = r"""
SELECT file_name,
       CAST(regexp_extract(file_name, '^taxi_trips_(\d{4})_(\d{2})_[^/]+\.csv$', 1) AS BIGINT) AS year,
       CAST(regexp_extract(file_name, '^taxi_trips_(\d{4})_(\d{2})_[^/]+\.csv$', 2) AS BIGINT) AS month,
       count_if(line_number <> 1) AS data_lines
FROM extract_lines WHERE regexp_matches(file_name, '^taxi_trips_(\d{4})_(\d{2})_[^/]+\.csv$') GROUP BY 1
"""

REVISED_TRIP_VERSIONS_SQL = """
WITH d AS (
    SELECT taxi_trips AS t, trip_id, year, month, fare, trip_total, count(*) AS copies
    FROM taxi_trips GROUP BY ALL
)
SELECT trip_id, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS rows,
       min(year * 100 + month) AS first_filed, max(year * 100 + month) AS last_filed,
       min(fare) AS fare_min, max(fare) AS fare_max, min(trip_total) AS total_min, max(trip_total) AS total_max
FROM d GROUP BY trip_id HAVING count(*) >= 2
"""

LATE_ROWS_BY_COMPANY_SQL = """
WITH t AS (
    SELECT company,
           CASE WHEN trip_start_timestamp IS NOT NULL THEN
               (year * 12 + month) - (year(make_timestamp(trip_start_timestamp // 1000)) * 12
                                      + month(make_timestamp(trip_start_timestamp // 1000)))
           END AS months_late
    FROM taxi_trips
), totals AS (SELECT company, count(*) AS company_rows FROM t GROUP BY 1)
SELECT m.company, m.months_late, m.rows, totals.company_rows, CAST(m.rows AS DOUBLE) / totals.company_rows AS share
FROM (SELECT company, months_late, count(*) AS rows FROM t WHERE months_late <> 0 GROUP BY 1, 2) m
JOIN totals ON m.company IS NOT DISTINCT FROM totals.company
"""
