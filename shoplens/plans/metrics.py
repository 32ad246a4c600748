"""Metric jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import metrics as M
from shoplens.sources.tables import Tables

CALLS_METRIC = "span_calls_total"
DURATION_METRIC = "span_duration_ms"
WEEK_SECONDS = 7 * 24 * 3600
LABEL_RANGE = ("2026-03-03 00:00:00", "2026-03-04 00:00:00")

# Relabelling applied by the series_relabel job: keep shop metrics, name the
# service label, and copy Kubernetes labels to short names.
RELABEL_RULES = [
    {"action": "keep", "source_labels": ["__name__"], "regex": "(span|db|container|process)_.*"},
    {"action": "replace", "source_labels": ["service_name"], "regex": "(.+)", "target_label": "service",
     "replacement": "$1"},
    {"action": "labelmap", "regex": "k8s_(.+)", "replacement": "$1"},
]


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).metric_points


def counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    return M.counter_rate(_points(spark, folder))


def _call_increases(spark: SparkSession, folder: str) -> DataFrame:
    return M.counter_rate(_points(spark, folder).where(F.col("metric") == CALLS_METRIC))


def series_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return M.series_aggregate(_call_increases(spark, folder))


def topk_series(spark: SparkSession, folder: str) -> DataFrame:
    return M.topk_series(_call_increases(spark, folder), 7)


def apm_table(spark: SparkSession, folder: str) -> DataFrame:
    return M.apm_table(_call_increases(spark, folder), WEEK_SECONDS, 7)


def histogram_quantile(spark: SparkSession, folder: str) -> DataFrame:
    return M.histogram_quantile(_points(spark, folder), DURATION_METRIC)


def mean_latency(spark: SparkSession, folder: str) -> DataFrame:
    return M.mean_latency(_points(spark, folder), DURATION_METRIC)


def gauge_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return M.gauge_rollup(_points(spark, folder))


def series_latest(spark: SparkSession, folder: str) -> DataFrame:
    return M.series_latest(_points(spark, folder))


def series_select(spark: SparkSession, folder: str) -> DataFrame:
    """Call-counter series of services matching ``bas.*|fx`` that are not errors."""
    return M.series_select(_points(spark, folder), CALLS_METRIC,
                           [("service_name", "=~", "bas.*|fx"), ("status_code", "!=", "STATUS_CODE_ERROR")])


def label_values(spark: SparkSession, folder: str) -> DataFrame:
    return M.label_values(_points(spark, folder), "service_name", *LABEL_RANGE)


def exemplar_traces(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.exemplar_traces(t.metric_points, t.spans, DURATION_METRIC)


def resource_promote(spark: SparkSession, folder: str) -> DataFrame:
    return M.resource_promote(_points(spark, folder))


def series_relabel(spark: SparkSession, folder: str) -> DataFrame:
    return M.series_relabel(_points(spark, folder), RELABEL_RULES).select("metric", "labels", "ts", "value")


def filesystem_usage(spark: SparkSession, folder: str) -> DataFrame:
    return M.filesystem_usage(_points(spark, folder))


def memory_percent(spark: SparkSession, folder: str) -> DataFrame:
    return M.memory_percent(_points(spark, folder), 300)


def restart_increase(spark: SparkSession, folder: str) -> DataFrame:
    return M.restart_increase(_points(spark, folder))


def growth_rate(spark: SparkSession, folder: str) -> DataFrame:
    return M.growth_rate(_points(spark, folder))


def largest_relations(spark: SparkSession, folder: str) -> DataFrame:
    return M.largest_relations(_points(spark, folder), 10)


def db_health_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return M.db_health_ratios(_points(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UTC_HOUR = "date_trunc('hour', ts AT TIME ZONE 'UTC')"
_COUNTER_DELTAS = """
p AS (SELECT metric, list_sort(map_entries(labels)) AS series, ts, max(value) AS value
      FROM metric_points WHERE kind = 'counter' AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
d AS (SELECT *, lag(value) OVER (PARTITION BY metric, series ORDER BY ts) AS prev FROM p),
inc AS (SELECT metric, series, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour,
               sum(CASE WHEN value < prev THEN value ELSE value - prev END) AS increase
        FROM d WHERE prev IS NOT NULL GROUP BY ALL)
"""

COUNTER_RATE_SQL = f"""
WITH {_COUNTER_DELTAS}
SELECT metric, series, hour, increase, increase / 3600 AS rate FROM inc
"""

SERIES_AGGREGATE_SQL = f"""
WITH {_COUNTER_DELTAS}
SELECT hour, coalesce(map_from_entries(series)['service_name'], '') AS service_name, sum(increase) AS increase,
       sum(increase) / 3600 AS rate, count(*) AS series
FROM inc WHERE metric = 'span_calls_total' GROUP BY ALL
"""

GAUGE_ROLLUP_SQL = f"""
WITH p AS (SELECT metric, list_sort(map_entries(labels)) AS series, labels, ts, max(value) AS value
           FROM metric_points WHERE kind = 'gauge' AND value IS NOT NULL AND NOT isnan(value)
           GROUP BY metric, series, labels, ts)
SELECT metric, coalesce(labels['service_name'], '') AS service_name, {_UTC_HOUR} AS hour, count(*) AS n,
       max(value) AS max_value, avg(value) AS mean_value, sum(value) AS sum_value,
       min(value) FILTER (WHERE value > 0) AS logmin
FROM p GROUP BY metric, service_name, hour
"""

SERIES_LATEST_SQL = """
SELECT metric, list_sort(map_entries(labels)) AS series, arg_max(ts AT TIME ZONE 'UTC', (ts, value)) AS ts,
       arg_max(value, (ts, value)) AS value
FROM metric_points WHERE kind IN ('counter', 'gauge') AND value IS NOT NULL AND NOT isnan(value)
GROUP BY metric, series
"""

SERIES_SELECT_SQL = """
SELECT metric, list_sort(map_entries(labels)) AS series, count(*) AS points
FROM metric_points
WHERE metric = 'span_calls_total' AND regexp_full_match(coalesce(labels['service_name'], ''), 'bas.*|fx')
  AND coalesce(labels['status_code'], '') <> 'STATUS_CODE_ERROR'
GROUP BY ALL
"""

LABEL_VALUES_SQL = """
WITH p AS (SELECT metric, list_sort(map_entries(labels)) AS series, labels['service_name'] AS value FROM metric_points
           WHERE ts >= TIMESTAMPTZ '2026-03-03 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-04 00:00:00+00')
SELECT value, count(DISTINCT (metric, series)) AS series, count(*) AS samples FROM p
WHERE value IS NOT NULL AND value <> '' GROUP BY value
"""

GROWTH_RATE_SQL = f"""
WITH h AS (SELECT list_sort(map_entries(labels)) AS series, {_UTC_HOUR} AS hour, max(value) AS hmax
           FROM metric_points WHERE metric = 'db_database_size_bytes' AND value IS NOT NULL AND NOT isnan(value)
           GROUP BY ALL),
l AS (SELECT *, lag(hour) OVER w AS ph, lag(hmax) OVER w AS pv FROM h WINDOW w AS (PARTITION BY series ORDER BY hour))
SELECT series, hour, hmax, (hmax - pv) / (epoch(hour) - epoch(ph)) * 3600 AS growth_per_hour,
       (hmax - pv) / (epoch(hour) - epoch(ph)) * 3600 > 500000000 AS fast
FROM l WHERE ph IS NOT NULL
"""

FILESYSTEM_USAGE_SQL = """
WITH p AS (SELECT list_sort(map_entries(labels)) AS series, labels, ts, value FROM metric_points
           WHERE metric = 'filesystem_usage_bytes' AND value IS NOT NULL AND NOT isnan(value)
             AND NOT coalesce(regexp_full_match(labels['mountpoint'], '/(dev|proc|sys|run)(/.*)?'), false)
             AND NOT coalesce(labels['type'] IN ('proc', 'sysfs', 'tmpfs', 'devtmpfs', 'overlay'), false)),
l AS (SELECT series, any_value(labels) AS labels, arg_max(value, (ts, value)) AS value FROM p GROUP BY series)
SELECT labels['mountpoint'] AS mountpoint, labels['state'] AS state, sum(value) AS bytes, count(*) AS series
FROM l GROUP BY ALL
"""

TOPK_SERIES_SQL = f"""
WITH {_COUNTER_DELTAS},
t AS (SELECT series, sum(increase) AS increase FROM inc WHERE metric = 'span_calls_total' GROUP BY series)
SELECT series, increase,
       row_number() OVER (ORDER BY increase DESC,
                          array_to_string(list_transform(series, lambda e: e.key || '=' || e.value), ',')) AS rank
FROM t ORDER BY rank LIMIT 7
"""

APM_TABLE_SQL = f"""
WITH {_COUNTER_DELTAS},
e AS (SELECT map_from_entries(series)['service_name'] AS service_name, map_from_entries(series)['span_name'] AS span_name,
             sum(increase) / 604800 AS call_rate,
             coalesce(sum(increase) FILTER (WHERE map_from_entries(series)['status_code'] = 'STATUS_CODE_ERROR'), 0)
               / 604800 AS error_rate
      FROM inc WHERE metric = 'span_calls_total' GROUP BY ALL),
c AS (SELECT service_name, span_name FROM e ORDER BY call_rate DESC, service_name, span_name LIMIT 7),
r AS (SELECT service_name, span_name FROM e ORDER BY error_rate DESC, service_name, span_name LIMIT 7)
SELECT e.service_name, e.span_name, call_rate, error_rate,
       EXISTS (SELECT 1 FROM c WHERE c.service_name IS NOT DISTINCT FROM e.service_name
                                 AND c.span_name IS NOT DISTINCT FROM e.span_name) AS in_top_calls,
       EXISTS (SELECT 1 FROM r WHERE r.service_name IS NOT DISTINCT FROM e.service_name
                                 AND r.span_name IS NOT DISTINCT FROM e.span_name) AS in_top_errors
FROM e WHERE in_top_calls OR in_top_errors
"""

RESTART_INCREASE_SQL = """
WITH p AS (SELECT labels['k8s_pod_name'] AS pod, (ts AT TIME ZONE 'UTC')::DATE AS day, ts, value
           FROM metric_points WHERE metric = 'pod_container_restarts' AND value IS NOT NULL AND NOT isnan(value)),
d AS (SELECT pod, day, max(value) AS dmax, arg_min(value, (ts, value)) AS first_value FROM p GROUP BY ALL),
l AS (SELECT *, lag(dmax) OVER (PARTITION BY pod ORDER BY day) AS prev FROM d)
SELECT pod, day, dmax, CASE WHEN prev IS NULL THEN dmax - first_value ELSE greatest(0, dmax - prev) END AS increase,
       increase < 3 AS slo_ok
FROM l
"""

MEMORY_PERCENT_SQL = """
WITH p AS (SELECT labels['k8s_pod_name'] AS pod,
                  make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS step, metric, ts, value
           FROM metric_points
           WHERE metric IN ('container_memory_working_set_bytes', 'container_memory_limit_bytes',
                            'container_memory_available_bytes', 'container_memory_utilization')
             AND value IS NOT NULL AND NOT isnan(value)),
l AS (SELECT pod, step, metric, arg_max(value, (ts, value)) AS v FROM p GROUP BY ALL),
w AS (SELECT pod, step,
             max(v) FILTER (WHERE metric = 'container_memory_working_set_bytes') AS ws,
             max(v) FILTER (WHERE metric = 'container_memory_limit_bytes') AS lim,
             max(v) FILTER (WHERE metric = 'container_memory_available_bytes') AS avail,
             max(v) FILTER (WHERE metric = 'container_memory_utilization') AS util
      FROM l GROUP BY ALL),
r AS (SELECT pod, step,
             CASE WHEN ws IS NOT NULL AND lim IS NOT NULL AND lim > 0 THEN 100 * ws / lim
                  WHEN ws IS NOT NULL AND avail IS NOT NULL AND ws + avail > 0 THEN 100 * ws / (ws + avail)
                  WHEN util IS NOT NULL THEN 100 * util END AS percent,
             CASE WHEN ws IS NOT NULL AND lim IS NOT NULL AND lim > 0 THEN 'limit'
                  WHEN ws IS NOT NULL AND avail IS NOT NULL AND ws + avail > 0 THEN 'available'
                  WHEN util IS NOT NULL THEN 'utilization' END AS source
      FROM w)
SELECT pod, step, percent, source, percent > 90 AS near_limit FROM r WHERE percent IS NOT NULL
"""

LARGEST_RELATIONS_SQL = f"""
WITH s AS (SELECT list_sort(map_entries(labels)) AS series, any_value(labels['relation']) AS relation,
                  arg_max(value, (ts, value)) AS v
           FROM metric_points WHERE metric = 'db_relation_size_bytes' AND value IS NOT NULL AND NOT isnan(value)
           GROUP BY series),
r AS (SELECT relation, max(v) AS size_bytes FROM s WHERE relation IS NOT NULL GROUP BY relation),
top AS (SELECT *, row_number() OVER (ORDER BY size_bytes DESC, relation) AS rank FROM r ORDER BY rank LIMIT 10),
{_COUNTER_DELTAS.strip().replace("kind = 'counter'", "kind = 'counter' AND metric = 'db_index_scans_total'")},
sc AS (SELECT map_from_entries(series)['relation'] AS relation, sum(increase) AS scans FROM inc GROUP BY 1)
SELECT top.relation, size_bytes, rank, (ends_with(top.relation, '_idx') OR ends_with(top.relation, '_pkey')) AS is_index,
       (ends_with(top.relation, '_idx') OR ends_with(top.relation, '_pkey')) AND coalesce(sc.scans, 0) = 0
         AS never_scanned
FROM top LEFT JOIN sc ON sc.relation = top.relation
"""

DB_HEALTH_RATIOS_SQL = f"""
WITH {_COUNTER_DELTAS.strip().replace("kind = 'counter'", "kind = 'counter' AND metric IN ('db_blocks_hit_total', 'db_blocks_read_total', 'db_rows_fetched_total', 'db_rows_returned_total')")},
c AS (SELECT hour, sum(increase) FILTER (WHERE metric = 'db_blocks_hit_total') AS hit,
             sum(increase) FILTER (WHERE metric = 'db_blocks_read_total') AS rd,
             sum(increase) FILTER (WHERE metric = 'db_rows_fetched_total') AS fetched,
             sum(increase) FILTER (WHERE metric = 'db_rows_returned_total') AS returned FROM inc GROUP BY hour),
g AS (SELECT {_UTC_HOUR} AS hour, max(value) FILTER (WHERE metric = 'db_connections') AS conn,
             max(value) FILTER (WHERE metric = 'db_max_connections') AS max_conn
      FROM metric_points WHERE metric IN ('db_connections', 'db_max_connections')
        AND value IS NOT NULL AND NOT isnan(value) GROUP BY 1),
a AS (SELECT coalesce(c.hour, g.hour) AS hour, hit, rd, fetched, returned, conn, max_conn
      FROM c FULL OUTER JOIN g ON c.hour = g.hour)
SELECT hour,
       CASE WHEN hit + rd <> 0 THEN 100 * hit / (hit + rd) END AS cache_hit_pct,
       CASE WHEN max_conn <> 0 THEN conn / max_conn END AS conn_usage,
       CASE WHEN returned <> 0 THEN fetched / returned END AS efficiency
FROM a
"""

def _histogram_deltas_sql(needs: str) -> str:
    """Histogram deltas per series over the points where ``needs`` holds."""
    return f"""
h AS (SELECT DISTINCT ON (series, ts) list_sort(map_entries(labels)) AS series, labels, ts, count, sum,
             bucket_counts, bounds
      FROM metric_points WHERE metric = '{DURATION_METRIC}' AND kind = 'histogram' AND {needs}
      ORDER BY series, ts, count DESC, sum DESC),
d AS (SELECT *, lag(count) OVER w AS pc, lag(sum) OVER w AS ps, lag(bucket_counts) OVER w AS pb,
             coalesce(bounds, max(bounds) OVER (PARTITION BY series)) AS series_bounds
      FROM h WINDOW w AS (PARTITION BY series ORDER BY ts)),
x AS (SELECT series, labels, {_UTC_HOUR} AS hour, series_bounds AS bounds,
             CASE WHEN count < pc THEN count ELSE count - pc END AS d_count,
             CASE WHEN count < pc THEN sum ELSE sum - ps END AS d_sum,
             CASE WHEN count < pc THEN bucket_counts
                  ELSE list_transform(range(1, len(bucket_counts) + 1), lambda i: bucket_counts[i] - coalesce(pb[i], 0))
             END AS d_buckets
      FROM d WHERE pc IS NOT NULL)
"""


def _bucket_quantile_sql(q: float, name: str) -> str:
    """The histogram rule over a cumulative list ``cs`` and finite bounds ``bs``."""
    r = f"({q} * total)"
    i = f"list_position(list_transform(cs, lambda v: v >= {r}), true)"
    return (f"CASE WHEN total <= 0 THEN NULL WHEN {i} > len(bs) THEN bs[len(bs)] "
            f"WHEN {i} = 1 THEN bs[1] * {r} / cs[1] "
            f"ELSE bs[{i} - 1] + (bs[{i}] - bs[{i} - 1]) * ({r} - cs[{i} - 1]) / (cs[{i}] - cs[{i} - 1]) END AS {name}")


HISTOGRAM_QUANTILE_SQL = f"""
WITH {_histogram_deltas_sql("count IS NOT NULL AND bucket_counts IS NOT NULL")},
b AS (SELECT labels['service_name'] AS service_name, hour, bounds, unnest(d_buckets) AS n,
             unnest(range(1, len(d_buckets) + 1)) AS i FROM x),
per AS (SELECT service_name, hour, i, sum(n) AS n, any_value(bounds) AS bounds FROM b GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY service_name, hour ORDER BY i) AS c FROM per),
g AS (SELECT service_name, hour, list(c ORDER BY i) AS cs, any_value(bounds) AS bs, max_by(c, i) AS total
      FROM c GROUP BY ALL)
SELECT service_name, hour, total, {_bucket_quantile_sql(0.5, "p50")}, {_bucket_quantile_sql(0.95, "p95")},
       {_bucket_quantile_sql(0.99, "p99")}, {_bucket_quantile_sql(0.999, "p999")}
FROM g
"""

MEAN_LATENCY_SQL = f"""
WITH {_histogram_deltas_sql("count IS NOT NULL AND sum IS NOT NULL AND NOT isnan(sum)")}
SELECT hour, labels['service_name'] AS service_name, labels['span_name'] AS span_name,
       sum(d_count) AS count_increase, CASE WHEN sum(d_count) <> 0 THEN sum(d_sum) / sum(d_count) END AS mean
FROM x GROUP BY ALL
"""

EXEMPLAR_TRACES_SQL = f"""
WITH e AS (SELECT list_sort(map_entries(labels)) AS series, unnest(exemplars) AS e FROM metric_points
           WHERE metric = '{DURATION_METRIC}'),
f AS (SELECT series, e.ts AS ts, e.value AS value, e.trace_id AS trace_id, e.span_id AS span_id,
             date_trunc('minute', e.ts AT TIME ZONE 'UTC') AS minute FROM e),
best AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY series, minute
                                                     ORDER BY ts DESC, value DESC NULLS LAST, span_id ASC NULLS LAST) = 1),
s AS (SELECT DISTINCT ON (trace_id, span_id) trace_id, span_id, service_name, name FROM spans)
SELECT best.series, best.minute, best.trace_id, best.span_id, best.value, s.trace_id IS NOT NULL AS found,
       s.service_name, s.name
FROM best LEFT JOIN s ON s.trace_id = best.trace_id AND s.span_id = best.span_id
"""
