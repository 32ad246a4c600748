"""Span and trace jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import predicates as P
from shoplens.operators import latency_summaries as LS
from shoplens.operators import shop_counters
from shoplens.operators import traces as TR
from shoplens.session import job_path, write_run
from shoplens.sources.logs import clean_logs, records_with_span
from shoplens.sources.orders import traced_payloads
from shoplens.sources.tables import Tables

# Time range of the span filter report.
FILTER_RANGE = ("2026-03-03 00:00:00", "2026-03-05 00:00:00")


def span_name_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return TR.span_name_normalize(Tables(spark, folder).spans)


def span_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute metric table, written for the dashboards and alerts that read it."""
    return write_run(TR.span_metrics(Tables(spark, folder).spans), job_path(spark, "span_metrics", folder))


def worst_p95_services(spark: SparkSession, folder: str) -> DataFrame:
    return TR.worst_p95_services(TR.span_metrics(Tables(spark, folder).spans))


def histogram_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return TR.histogram_buckets(Tables(spark, folder).spans)


def latency_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return TR.latency_heatmap(Tables(spark, folder).spans)


def latency_trailing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles over the last 24 hours for every hour, from a stored table of minute summaries."""
    stored = write_run(LS.minute_summaries(Tables(spark, folder).spans), job_path(spark, "latency_summaries", folder))
    return LS.trailing_percentiles(stored)


def endpoint_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return TR.endpoint_leaders(Tables(spark, folder).spans)


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return TR.latency_percentiles(Tables(spark, folder).spans)


def latency_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return TR.latency_percentiles_approx(Tables(spark, folder).spans)


def success_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return TR.success_ratio(Tables(spark, folder).spans)


def dns_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    return TR.dns_error_rate(Tables(spark, folder).spans)


def http_status_rates(spark: SparkSession, folder: str) -> DataFrame:
    return TR.http_status_rates(Tables(spark, folder).spans)


def span_health(spark: SparkSession, folder: str) -> DataFrame:
    return TR.span_health(Tables(spark, folder).spans)


def slow_statements(spark: SparkSession, folder: str) -> DataFrame:
    return TR.slow_statements(Tables(spark, folder).spans)


def event_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return TR.event_breakdown(Tables(spark, folder).spans)


def event_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Failing payment and checkout spans, mailer spans excluded, over two days."""
    condition = P.all_of(
        P.isin("service_name", ["payments", "checkout"]),
        P.any_of(P.eq("status_code", "ERROR"), P.ne("attributes.rpc.grpc.status_code", "0")),
        P.not_(P.starts_with("name", "shop.Mailer")),
    )
    return TR.event_filter(Tables(spark, folder).spans, condition, *FILTER_RANGE)


def attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    return TR.attribute_profile(Tables(spark, folder).spans)


def attribute_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    return TR.attribute_cardinality_approx(Tables(spark, folder).spans)


def service_graph(spark: SparkSession, folder: str) -> DataFrame:
    return TR.service_graph(Tables(spark, folder).spans)


def trace_durations(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trace_durations(Tables(spark, folder).spans)


def retention_trim(spark: SparkSession, folder: str) -> DataFrame:
    return TR.retention_trim(Tables(spark, folder).spans, 25_000)


def trace_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty newest traces with a failed payment span."""
    failed_payment = (F.col("service_name") == "payments") & (F.col("status_code") == "ERROR")
    return TR.trace_search(Tables(spark, folder).spans, F.coalesce(failed_payment, F.lit(False)), 20)


def trace_dead_ends(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trace_dead_ends(Tables(spark, folder).spans)


def trace_context_inherit(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trace_context_inherit(Tables(spark, folder).spans)


def order_queue_lag(spark: SparkSession, folder: str) -> DataFrame:
    return TR.order_queue_lag(Tables(spark, folder).spans)


def trace_logs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return TR.trace_logs(t.spans, clean_logs(records_with_span(t.log_records)), 20)


def service_from_pod(spark: SparkSession, folder: str) -> DataFrame:
    return TR.service_from_pod(Tables(spark, folder).spans)


def resource_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return TR.resource_upsert(Tables(spark, folder).spans).select("trace_id", "span_id", "resource")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what some jobs return, over the raw tables as
# views under their own names; tests compare the jobs with them.

_SPANS = "SELECT DISTINCT ON (trace_id, span_id) * FROM spans"
_HOUR = "make_timestamp((start_ns // 1000) - ((start_ns // 1000) % 3600000000))"
_MINUTE = "make_timestamp((start_ns // 1000) - ((start_ns // 1000) % 60000000))"
_DUR = "((end_ns - start_ns) / 1e6)"

SPAN_NAME_NORMALIZE_SQL = f"""
WITH s AS ({_SPANS}), n AS (SELECT trace_id, span_id, name, split_part(name, '?', 1) AS stripped FROM s)
SELECT trace_id, span_id, name,
       CASE WHEN regexp_full_match(stripped, 'GET /api/products/[^/]+') THEN 'GET /api/products/{{productId}}'
            ELSE stripped END AS normalized
FROM n
"""

LATENCY_HEATMAP_SQL = f"""
WITH s AS ({_SPANS}), d AS (SELECT {_HOUR} AS hour, {_DUR} AS d FROM s)
SELECT hour,
       CASE WHEN d <= 5 THEN 5.0 WHEN d <= 10 THEN 10.0 WHEN d <= 25 THEN 25.0 WHEN d <= 50 THEN 50.0
            WHEN d <= 75 THEN 75.0 WHEN d <= 100 THEN 100.0 WHEN d <= 250 THEN 250.0 WHEN d <= 500 THEN 500.0
            WHEN d <= 750 THEN 750.0 WHEN d <= 1000 THEN 1000.0 WHEN d <= 2500 THEN 2500.0
            WHEN d <= 5000 THEN 5000.0 WHEN d <= 7500 THEN 7500.0 WHEN d <= 10000 THEN 10000.0
            ELSE 'Infinity'::DOUBLE END AS band,
       count(*) AS n
FROM d GROUP BY ALL
"""

SUCCESS_RATIO_SQL = f"""
WITH s AS ({_SPANS})
SELECT service_name, {_HOUR} AS hour, count(*) AS total, count(*) FILTER (WHERE status_code <> 'ERROR') AS ok,
       ok / total AS ratio
FROM s GROUP BY ALL
"""

DNS_ERROR_RATE_SQL = f"""
WITH s AS ({_SPANS}),
e AS (SELECT {_HOUR} AS hour,
             coalesce(contains(lower(status_message), 'no such host') OR contains(lower(status_message), 'lookup '), false)
             OR coalesce(contains(lower(attributes['error.message']), 'no such host')
                         OR contains(lower(attributes['error.message']), 'lookup '), false) AS dns
      FROM s WHERE attributes['rpc.system'] IS NOT NULL OR attributes['http.request.method'] IS NOT NULL
             OR list_contains(map_keys(attributes), 'rpc.system') OR list_contains(map_keys(attributes), 'http.request.method'))
SELECT hour, count(*) AS eligible, count(*) FILTER (WHERE dns) AS dns_errors, dns_errors / eligible AS rate,
       rate BETWEEN 0.2 AND 0.8 AS partial
FROM e GROUP BY ALL
"""

HTTP_STATUS_RATES_SQL = f"""
WITH s AS ({_SPANS}),
r AS (SELECT {_MINUTE} AS minute, TRY_CAST(attributes['http.response.status_code'] AS INTEGER) AS st
      FROM s WHERE parent_span_id IS NULL AND list_contains(map_keys(attributes), 'http.response.status_code'))
SELECT minute, count(*) AS requests, count(*) FILTER (WHERE st = 200) AS accepted,
       count(*) FILTER (WHERE st = 429) AS rate_limited, count(*) FILTER (WHERE st >= 500) AS failed
FROM r GROUP BY ALL
"""

SPAN_HEALTH_SQL = f"""
WITH s AS ({_SPANS}),
d AS (SELECT trace_id, span_id, {_DUR} AS d, status_code = 'ERROR' AS err,
             coalesce(status_message, attributes['error.message']) AS txt FROM s)
SELECT trace_id, span_id, d AS duration_ms,
       CASE WHEN d <= 100 THEN 'healthy' WHEN d <= 1000 THEN 'degraded' ELSE 'critical' END AS band,
       CASE WHEN coalesce(contains(lower(txt), 'too many clients'), false) THEN 'too_many_clients'
            WHEN d > 30000 THEN 'lock' WHEN d > 1000 THEN 'slow' ELSE 'other' END AS class,
       CASE WHEN d < 100 AND NOT err THEN 100 WHEN d < 1000 THEN 50 ELSE 0 END AS score
FROM d
"""

EVENT_BREAKDOWN_SQL = f"""
WITH s AS ({_SPANS})
SELECT {_HOUR} AS hour, service_name, status_code, attributes['error.message'] AS error_message, count(*) AS n
FROM s GROUP BY ALL
"""

EVENT_FILTER_SQL = f"""
WITH s AS ({_SPANS})
SELECT trace_id, span_id, service_name, name FROM s
WHERE make_timestamp(start_ns // 1000) >= TIMESTAMP '2026-03-03 00:00:00'
  AND make_timestamp(start_ns // 1000) < TIMESTAMP '2026-03-05 00:00:00'
  AND service_name IN ('payments', 'checkout')
  AND (status_code = 'ERROR' OR coalesce(attributes['rpc.grpc.status_code'] <> '0', true))
  AND NOT starts_with(name, 'shop.Mailer')
"""

SERVICE_GRAPH_SQL = f"""
WITH s AS ({_SPANS})
SELECT p.service_name AS client, c.service_name AS server, count(*) AS calls,
       count(*) FILTER (WHERE c.status_code = 'ERROR') AS errors
FROM s c JOIN s p ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
WHERE p.service_name IS NOT NULL AND c.service_name IS NOT NULL AND p.service_name <> c.service_name
GROUP BY ALL
"""

TRACE_DEAD_ENDS_SQL = f"""
WITH s AS ({_SPANS}),
dead AS (SELECT * FROM s x WHERE status_code = 'ERROR'
         AND NOT EXISTS (SELECT 1 FROM s c WHERE c.trace_id = x.trace_id AND c.parent_span_id = x.span_id)),
t AS (SELECT trace_id, span_id, service_name, coalesce(status_message, attributes['error.message']) AS text FROM dead)
SELECT trace_id, span_id, service_name, text,
       CASE WHEN coalesce(contains(lower(text), 'no such host') OR contains(lower(text), 'lookup '), false) THEN 'dns'
            WHEN coalesce(regexp_matches(text, '(^|[^0-9])([0-9]{{1,3}}\\.){{3}}[0-9]{{1,3}}([^0-9]|$)'), false) THEN 'service_down'
            ELSE 'other' END AS cause
FROM t
"""

ORDER_QUEUE_LAG_SQL = f"""
WITH s AS ({_SPANS}),
p AS (SELECT trace_id, span_id, start_ns FROM s WHERE kind = 'PRODUCER' AND name = 'orders publish'),
c AS (SELECT * FROM s WHERE kind = 'CONSUMER')
SELECT p.trace_id, p.span_id, count(c.span_id) AS deliveries,
       count(c.span_id) FILTER (WHERE c.service_name = 'ledger') AS ledger_deliveries,
       count(c.span_id) FILTER (WHERE c.service_name = 'fraud') AS fraud_deliveries,
       (min(c.start_ns) - p.start_ns) / 1e6 AS first_delay_ms, count(c.span_id) = 0 AS unconsumed
FROM p LEFT JOIN c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
GROUP BY p.trace_id, p.span_id, p.start_ns
"""

SERVICE_FROM_POD_SQL = f"""
WITH s AS ({_SPANS}), p AS (SELECT trace_id, span_id, service_name, resource['k8s.pod.name'] AS pod FROM s)
SELECT trace_id, span_id, pod,
       coalesce(service_name,
                CASE WHEN regexp_full_match(pod, '.*-[a-z0-9]{{6,10}}-[a-z0-9]{{5}}')
                     THEN regexp_extract(pod, '^(.*)-[a-z0-9]{{6,10}}-[a-z0-9]{{5}}$', 1)
                     WHEN regexp_full_match(pod, '.*-[0-9]+') THEN regexp_extract(pod, '^(.*)-[0-9]+$', 1)
                     ELSE pod END) AS service,
       service_name IS NULL AND pod IS NOT NULL AS derived
FROM p
"""

RETENTION_TRIM_SQL = f"""
WITH s AS ({_SPANS}),
t AS (SELECT trace_id, max(start_ns) AS tt FROM s GROUP BY trace_id ORDER BY tt DESC, trace_id DESC LIMIT 25000)
SELECT s.trace_id, s.span_id FROM s JOIN t USING (trace_id)
"""

TRACE_SEARCH_SQL = f"""
WITH s AS ({_SPANS}),
q AS (SELECT trace_id, min(start_ns) AS tt FROM s GROUP BY trace_id
      HAVING bool_or(service_name = 'payments' AND status_code = 'ERROR')),
top AS (SELECT trace_id, row_number() OVER (ORDER BY tt DESC, trace_id DESC) AS trace_rank FROM q
        ORDER BY tt DESC, trace_id DESC LIMIT 20)
SELECT s.trace_id, s.span_id, s.service_name, s.name, s.status_code, s.start_ns, top.trace_rank
FROM s JOIN top USING (trace_id)
"""

LATENCY_PERCENTILES_SQL = f"""
WITH s AS ({_SPANS}), d AS (SELECT service_name, {_HOUR} AS hour, {_DUR} AS d FROM s),
c AS (SELECT service_name, hour, d, count(*) AS k FROM d GROUP BY ALL),
r AS (SELECT *, sum(k) OVER (PARTITION BY service_name, hour ORDER BY d ROWS UNBOUNDED PRECEDING) AS cum,
             sum(k) OVER (PARTITION BY service_name, hour) AS n FROM c),
q AS (SELECT service_name, hour, min(d) FILTER (WHERE cum / n >= 0.5) AS p50,
             min(d) FILTER (WHERE cum / n >= 0.95) AS p95, min(d) FILTER (WHERE cum / n >= 0.99) AS p99
      FROM r GROUP BY ALL),
st AS (SELECT service_name, hour, count(*) AS n, max(d) AS max_ms, stddev_samp(d) AS stddev_ms FROM d GROUP BY ALL)
SELECT st.service_name, st.hour, n, p50, p95, p99, max_ms, stddev_ms
FROM st JOIN q ON st.service_name IS NOT DISTINCT FROM q.service_name AND st.hour = q.hour
"""

ATTRIBUTE_PROFILE_SQL = f"""
WITH s AS ({_SPANS}), total AS (SELECT count(*) AS t FROM s),
e AS (SELECT unnest(map_keys(attributes)) AS key, unnest(map_values(attributes)) AS value FROM s)
SELECT key, count(*) AS spans, count(*) / (SELECT t FROM total) AS fill_rate, count(DISTINCT value) AS distinct_values
FROM e GROUP BY key
"""

TRACE_DURATIONS_SQL = f"""
WITH s AS ({_SPANS}),
o AS (SELECT c.trace_id, count(*) AS orphans FROM s c
      WHERE c.parent_span_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM s p WHERE p.trace_id = c.trace_id AND p.span_id = c.parent_span_id)
      GROUP BY c.trace_id),
r AS (SELECT trace_id, arg_min(name, span_id) AS root_name FROM s WHERE parent_span_id IS NULL GROUP BY trace_id)
SELECT s.trace_id, count(*) AS spans, count(DISTINCT service_name) AS services, any_value(r.root_name) AS root_name,
       min(start_ns) AS start_ns, (max(end_ns) - min(start_ns)) / 1e6 AS duration_ms,
       count(*) FILTER (WHERE status_code = 'ERROR') AS errors, coalesce(any_value(o.orphans), 0) AS orphans
FROM s LEFT JOIN r USING (trace_id) LEFT JOIN o USING (trace_id)
GROUP BY s.trace_id
"""


def flag_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Payment spans tagged with the payment-failure flag value in force at their start."""
    t = Tables(spark, folder)
    payments = t.spans.where(F.col("service_name") == "payments")
    return TR.flag_asof(payments, t.flag_changes, "paymentFailure", "0")


def trace_assert(spark: SparkSession, folder: str) -> DataFrame:
    """Every trace checked against the shop's rule table, orders of the topic included."""
    t = Tables(spark, folder)
    return TR.trace_assert(t.spans, t.trace_rules, traced_payloads(t.order_records))


def business_counters(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return shop_counters.business_counters(t.shop_calls, t.spans)


TRACE_LOGS_SQL = f"""
WITH s AS ({_SPANS}),
l AS (SELECT DISTINCT ts, observed_ts, service_name, severity_text, severity_number, body, trace_id, span_id,
             list_sort(map_entries(attributes)) AS a, list_sort(map_entries(resource)) AS r FROM log_records),
g AS (SELECT nullif(trace_id, '') AS trace_id, nullif(span_id, '') AS span_id,
             coalesce(ts, observed_ts) AT TIME ZONE 'UTC' AS time, severity_text FROM l)
SELECT s.trace_id, s.span_id, count(*) AS logs,
       count(*) FILTER (WHERE upper(g.severity_text) IN ('ERROR', 'FATAL')) AS errors,
       min(g.time) AS first_log, max(g.time) AS last_log
FROM s JOIN g ON g.trace_id = s.trace_id AND g.span_id = s.span_id
WHERE g.time >= make_timestamp(s.start_ns // 1000) - INTERVAL 20 MINUTE
  AND g.time <= make_timestamp(s.end_ns // 1000) + INTERVAL 20 MINUTE
GROUP BY s.trace_id, s.span_id
"""

# Latency bucket bounds in milliseconds, as written in the SQL below.
_MS_BOUNDS_SQL = [5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000]
_NORMALIZED = ("CASE WHEN regexp_full_match(split_part(name, '?', 1), 'GET /api/products/[^/]+') "
               "THEN 'GET /api/products/{productId}' ELSE split_part(name, '?', 1) END")
_CUMULATIVE = ", ".join([f"count(*) FILTER (WHERE d <= {b})" for b in _MS_BOUNDS_SQL] + ["count(*)"])

SPAN_METRICS_SQL = f"""
WITH s AS ({_SPANS}),
n AS (SELECT {_MINUTE} AS bucket, service_name, {_NORMALIZED} AS span_name, kind, status_code, {_DUR} AS d FROM s)
SELECT bucket, service_name, span_name, kind, status_code, count(*) AS calls, sum(d) AS duration_sum_ms,
       [{_CUMULATIVE}] AS buckets
FROM n GROUP BY ALL
"""

WORST_P95_SERVICES_SQL = f"""
WITH m AS ({SPAN_METRICS_SQL}),
per AS (SELECT service_name, sum(calls) AS calls,
               [{", ".join(f"sum(buckets[{i}])" for i in range(1, 16))}] AS cum
        FROM m WHERE service_name IS NOT NULL GROUP BY service_name),
u AS (SELECT service_name, calls, 0.95 * calls AS r, unnest(cum) AS c, unnest(range(1, 16)) AS i FROM per),
b AS (SELECT *, coalesce(lag(c) OVER (PARTITION BY service_name ORDER BY i), 0) AS below FROM u),
f AS (SELECT service_name, min(i) AS i FROM b WHERE c >= r GROUP BY service_name),
p AS (SELECT b.service_name, b.calls,
             CASE WHEN b.i = 15 THEN 10000.0
                  ELSE [0, {", ".join(map(str, _MS_BOUNDS_SQL))}][b.i]
                       + ([{", ".join(map(str, _MS_BOUNDS_SQL))}][b.i] - [0, {", ".join(map(str, _MS_BOUNDS_SQL))}][b.i])
                         * (b.r - b.below) / (b.c - b.below) END AS p95_ms
      FROM b JOIN f USING (service_name, i))
SELECT service_name, p95_ms, calls, row_number() OVER (ORDER BY p95_ms DESC, service_name) AS rank
FROM p QUALIFY rank <= 7
"""

HISTOGRAM_BUCKETS_SQL = f"""
WITH s AS ({_SPANS}), v AS (SELECT service_name, {_HOUR} AS hour, (end_ns - start_ns) / 1e9 AS v FROM s),
le AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                      'Infinity'::DOUBLE]) AS le)
SELECT v.service_name, v.hour, le.le, count(*) FILTER (WHERE v.v <= le.le) AS count, sum(v.v) AS sum_s
FROM v CROSS JOIN le GROUP BY v.service_name, v.hour, le.le
"""

SLOW_STATEMENTS_SQL = f"""
WITH s AS ({_SPANS}),
d AS (SELECT attributes['db.statement'] AS statement, {_DUR} AS d FROM s
      WHERE list_contains(map_keys(attributes), 'db.statement') AND {_DUR} > 100),
c AS (SELECT statement, d, cume_dist() OVER (PARTITION BY statement ORDER BY d) AS cd FROM d),
per AS (SELECT statement, count(*) AS n, min(d) FILTER (WHERE cd >= 0.95) AS p95, max(d) AS max_ms
        FROM c GROUP BY statement)
SELECT statement, n, p95, max_ms, row_number() OVER (ORDER BY max_ms DESC, statement) AS rank
FROM per QUALIFY rank <= 10
"""

ENDPOINT_LEADERS_SQL = f"""
WITH s AS ({_SPANS}),
d AS (SELECT {_HOUR} AS hour, service_name, {_NORMALIZED} AS name, {_DUR} AS d, status_code FROM s WHERE service_name IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour, service_name, name ORDER BY d) AS place,
             count(*) OVER (PARTITION BY hour, service_name, name) AS n FROM d),
v AS (SELECT hour, 'calls' AS ranking, service_name, name, count(*)::DOUBLE AS value FROM d GROUP BY ALL
      UNION ALL
      SELECT hour, 'errors', service_name, name, count(*) FROM d WHERE status_code = 'ERROR' GROUP BY ALL
      UNION ALL
      SELECT hour, 'p95', service_name, name, min(d) FILTER (WHERE place >= ceil(n * 95 / 100)) FROM r GROUP BY ALL)
SELECT hour, ranking, row_number() OVER (PARTITION BY hour, ranking ORDER BY value DESC, service_name, name) AS rank, service_name, name, value
FROM v QUALIFY rank <= 7
"""
