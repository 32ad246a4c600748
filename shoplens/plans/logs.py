"""Log jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import logs as LG
from shoplens.session import job_path
from shoplens.sources import logs as SL
from shoplens.sources.tables import Tables

DB_LOG_DIR = "/var/log/postgresql/"
PROXY_LOG_DIR = "/var/log/proxy/"
SINK_RANGE = ("2026-03-03", "2026-03-04")


def db_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).log_lines.where(F.col("file").startswith(DB_LOG_DIR))


def proxy_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).log_lines.where(F.col("file").startswith(PROXY_LOG_DIR))


def logs_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return SL.logs_ingest(Tables(spark, folder).log_records, job_path(spark, "logs", folder))


def logs_daily_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean logs by day, then read back only the partitions of a two-day range."""
    path = job_path(spark, "logs_daily", folder)
    SL.write_daily(SL.clean_logs(Tables(spark, folder).log_records).select(*SL.LOG_COLUMNS), path)
    back = SL.read_day_range(spark, path, *SINK_RANGE)
    return back.select("day", "service", "severity", "body", "trace_id")


def log_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    records = SL.records_of_service(Tables(spark, folder).log_records, "payments")
    return LG.log_severity_counts(SL.clean_logs(records), "payments")


def recent_logs(spark: SparkSession, folder: str) -> DataFrame:
    return LG.recent_logs(Tables(spark, folder).log_records, "checkout", 100)


def db_log_extract(spark: SparkSession, folder: str) -> DataFrame:
    return SL.db_log_extract(db_lines(spark, folder))


def access_log_extract(spark: SparkSession, folder: str) -> DataFrame:
    return SL.access_log_extract(proxy_lines(spark, folder))


def lock_wait_summary(spark: SparkSession, folder: str) -> DataFrame:
    return LG.lock_wait_summary(SL.db_log_extract(db_lines(spark, folder)))


def route_classify(spark: SparkSession, folder: str) -> DataFrame:
    parsed = SL.access_log_extract(proxy_lines(spark, folder)).where(F.col("parsed"))
    return LG.route_classify(parsed)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SEVERITY = """CASE upper(trim(severity_text))
      WHEN 'TRACE' THEN 'TRACE' WHEN 'DEBUG' THEN 'DEBUG' WHEN 'INFO' THEN 'INFO' WHEN 'WARN' THEN 'WARN'
      WHEN 'ERROR' THEN 'ERROR' WHEN 'FATAL' THEN 'FATAL' WHEN 'WARNING' THEN 'WARN' WHEN 'INFORMATION' THEN 'INFO'
      ELSE CASE WHEN severity_number BETWEEN 1 AND 4 THEN 'TRACE' WHEN severity_number BETWEEN 5 AND 8 THEN 'DEBUG'
                WHEN severity_number BETWEEN 9 AND 12 THEN 'INFO' WHEN severity_number BETWEEN 13 AND 16 THEN 'WARN'
                WHEN severity_number BETWEEN 17 AND 20 THEN 'ERROR' WHEN severity_number BETWEEN 21 AND 24 THEN 'FATAL'
           END END"""

LOG_SEVERITY_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT ts, observed_ts, service_name, severity_text, severity_number, body, trace_id, span_id,
                  list_sort(map_entries(attributes)) AS a, list_sort(map_entries(resource)) AS r,
                  resource['service.name'] AS rs FROM log_records)
SELECT {_SEVERITY} AS severity, count(*) AS n FROM d WHERE coalesce(service_name, rs) = 'payments' GROUP BY 1
"""

RECENT_LOGS_SQL = """
WITH d AS (SELECT DISTINCT observed_ts AT TIME ZONE 'UTC' AS observed_ts, ts AT TIME ZONE 'UTC' AS ts, severity_text,
                  body, trace_id
           FROM log_records WHERE service_name = 'checkout')
SELECT row_number() OVER (ORDER BY observed_ts DESC, body, ts DESC NULLS LAST, severity_text NULLS LAST,
                          trace_id NULLS LAST) AS rank, *
FROM d ORDER BY rank LIMIT 100
"""

LOCK_WAIT_SUMMARY_SQL = r"""
WITH l AS (SELECT value FROM log_lines WHERE starts_with(file, '/var/log/postgresql/')),
m AS (SELECT regexp_extract(value, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?) (\S+) \[([0-9]+)\] ([^@ ]*)@(\S*) ([A-Z0-9]+): +(.*)$', 9) AS msg,
             regexp_extract(value, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)', 1) || ' ' ||
             regexp_extract(value, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)', 2) AS tstext
      FROM l WHERE regexp_matches(value, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?) (\S+) \[([0-9]+)\] ([^@ ]*)@(\S*) ([A-Z0-9]+): +(.*)$')),
w AS (SELECT trim(msg) AS msg, CAST(tstext AS TIMESTAMP) AS ts FROM m
      WHERE regexp_matches(trim(msg), 'process ([0-9]+) still waiting for (\S+) on (.+) after ([0-9.]+) ms'))
SELECT regexp_extract(msg, 'process ([0-9]+) still waiting for (\S+) on (.+) after ([0-9.]+) ms', 2) AS lock_type,
       regexp_extract(msg, 'process ([0-9]+) still waiting for (\S+) on (.+) after ([0-9.]+) ms', 3) AS lock_object,
       count(*) AS waits,
       max(CAST(regexp_extract(msg, 'process ([0-9]+) still waiting for (\S+) on (.+) after ([0-9.]+) ms', 4) AS DOUBLE))
         AS max_wait_ms,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM w GROUP BY 1, 2
"""
