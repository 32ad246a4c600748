"""Reports over several tables of a folder, and the reference SQL of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import ledger as L
from shoplens.operators import reports as R
from shoplens.plans.cluster import POD_CRASH_SUMMARY_SQL
from shoplens.plans.ledger import LEDGER_SQL
from shoplens.plans.traces import LATENCY_PERCENTILES_SQL, SPAN_NAME_NORMALIZE_SQL
from shoplens.sources.cluster import k8s_object_flatten
from shoplens.sources.orders import order_ingest
from shoplens.sources.tables import Tables


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders, units and revenue in euros per product category."""
    t = Tables(spark, folder)
    return R.sales_report(L.build_ledger(L.only_payload(order_ingest(t.order_records), "items")), t.products, t.exchange_rates)


def product_companions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five products most often ordered together with each product."""
    return R.product_companions(L.build_ledger(L.only_payload(order_ingest(Tables(spark, folder).order_records), "items")))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sessions that viewed, filled a cart and ordered, synthetic traffic apart."""
    return R.session_funnel(Tables(spark, folder).spans)


def self_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each service's own time per endpoint, outside the calls it waits for."""
    return R.self_time(Tables(spark, folder).spans)


def flag_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Every service in the hour before and after each feature-flag change."""
    t = Tables(spark, folder)
    return R.flag_impact(t.flag_changes, t.spans)


def alert_board(spark: SparkSession, folder: str) -> DataFrame:
    """All windows in which a runbook trigger is in breach."""
    t = Tables(spark, folder)
    return R.alert_board(t.spans, t.metric_points, k8s_object_flatten(t.cluster_objects))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the reports return, over the raw tables as
# views under their own names; tests compare the reports with them.

_SPANS = "SELECT DISTINCT ON (trace_id, span_id) * FROM spans"
_START = "make_timestamp(start_ns // 1000)"

SALES_REPORT_SQL = f"""
WITH {LEDGER_SQL},
c AS (SELECT id, unnest(list_distinct(categories)) AS category FROM products),
p AS (SELECT order_id, day, coalesce(quantity, 0) AS quantity, category,
             coalesce(quantity, 0) * (coalesce((cost->>'units')::BIGINT, 0) + coalesce((cost->>'nanos')::BIGINT, 0) / 1e9)
               / per_eur AS revenue
      FROM lines LEFT JOIN c ON c.id = product_id LEFT JOIN exchange_rates ON currency_code = cost->>'currencyCode')
SELECT day, category, count(DISTINCT order_id) AS orders, sum(quantity) AS units, coalesce(sum(revenue), 0) AS revenue_eur,
       count(*) FILTER (WHERE revenue IS NULL) AS unpriced
FROM p GROUP BY ALL
"""

PRODUCT_COMPANIONS_SQL = f"""
WITH {LEDGER_SQL},
sold AS (SELECT product_id, count(*) AS n FROM lines WHERE product_id IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
          FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id, row_number() OVER (PARTITION BY p.product_id ORDER BY together DESC, c.n, companion_id) AS rank,
       companion_id, together, together * (SELECT count(*) FROM orders_in) / (s.n * c.n) AS lift
FROM pairs p JOIN sold s ON s.product_id = p.product_id JOIN sold c ON c.product_id = companion_id
QUALIFY rank <= 5
"""

SESSION_FUNNEL_SQL = f"""
WITH s AS ({_SPANS}),
q AS (SELECT attributes['session.id'] AS session, coalesce(attributes['synthetic_request'] = 'true', false) AS synthetic,
             start_ns AS t, attributes['http.request.method'] AS method, attributes['url.path'] AS path,
             attributes['http.response.status_code'] AS status
      FROM s WHERE parent_span_id IS NULL AND attributes['session.id'] IS NOT NULL),
v AS (SELECT session, synthetic, min(t) AS t FROM q WHERE path LIKE '/api/products/%' GROUP BY ALL),
c AS (SELECT session, synthetic, min(q.t) AS t FROM q JOIN v USING (session, synthetic)
      WHERE method = 'POST' AND path = '/api/cart' AND q.t >= v.t GROUP BY ALL),
o AS (SELECT session, synthetic, min(q.t) AS t FROM q JOIN c USING (session, synthetic)
      WHERE method = 'POST' AND path = '/api/checkout' AND status = '200' AND q.t >= c.t GROUP BY ALL),
a AS (SELECT session, synthetic, make_timestamp(min(t) // 1000)::DATE AS day FROM q GROUP BY ALL)
SELECT day, synthetic, count(*) AS sessions, count(v.t) AS viewed, count(c.t) AS carted, count(o.t) AS ordered,
       count(o.t) / count(*) AS conversion
FROM a LEFT JOIN v USING (session, synthetic) LEFT JOIN c USING (session, synthetic) LEFT JOIN o USING (session, synthetic)
GROUP BY ALL
"""

SELF_TIME_SQL = f"""
WITH s AS (SELECT * FROM ({_SPANS}) WHERE end_ns >= start_ns),
k AS (SELECT p.trace_id, p.span_id, greatest(c.start_ns, p.start_ns) AS b, least(c.end_ns, p.end_ns) AS e
      FROM s p JOIN s c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id),
g AS (SELECT trace_id, span_id, b, e, max(e) OVER (PARTITION BY trace_id, span_id ORDER BY b, e
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
      FROM k WHERE e > b),
u AS (SELECT trace_id, span_id, sum(greatest(0, e - greatest(b, coalesce(reached, b)))) AS covered FROM g GROUP BY ALL),
n AS ({SPAN_NAME_NORMALIZE_SQL}),
root AS (SELECT trace_id, arg_min(n.normalized, span_id) AS endpoint FROM s JOIN n USING (trace_id, span_id)
         WHERE parent_span_id IS NULL GROUP BY ALL),
f AS (SELECT endpoint, service_name, count(DISTINCT trace_id) AS traces, count(*) AS spans,
             sum(end_ns - start_ns - coalesce(covered, 0)) AS own
      FROM s LEFT JOIN u USING (trace_id, span_id) LEFT JOIN root USING (trace_id) GROUP BY ALL)
SELECT endpoint, service_name, traces, spans, own / 1e6 AS self_ms,
       own / nullif(sum(own) OVER (PARTITION BY endpoint), 0) AS share
FROM f
"""

FLAG_IMPACT_SQL = f"""
WITH s AS ({_SPANS}),
v AS (SELECT flag, ts, default_variant, state, CASE WHEN state = 'ENABLED' THEN variants[default_variant] END AS value
      FROM flag_changes
      QUALIFY row_number() OVER (PARTITION BY flag, ts ORDER BY default_variant DESC NULLS LAST, state DESC,
                                 value DESC NULLS LAST) = 1),
h AS (SELECT flag, ts, value AS to_value, lag(value) OVER (PARTITION BY flag ORDER BY ts) AS from_value,
             row_number() OVER (PARTITION BY flag ORDER BY ts) AS n FROM v),
c AS (SELECT * FROM h WHERE n > 1 AND from_value IS DISTINCT FROM to_value),
m AS (SELECT flag, ts, service_name AS service, from_value, to_value, start_ns // 1000 >= epoch_us(ts) AS later,
             status_code = 'ERROR' AS failed, (end_ns - start_ns) / 1e6 AS d
      FROM c JOIN s ON start_ns // 1000 >= epoch_us(ts) - 3600000000 AND start_ns // 1000 < epoch_us(ts) + 3600000000
      WHERE service_name IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY flag, ts, service, later ORDER BY d) AS place,
             count(*) OVER (PARTITION BY flag, ts, service, later) AS size FROM m)
SELECT flag, ts, service, from_value, to_value, count(*) FILTER (WHERE NOT later) AS spans_before,
       count(*) FILTER (WHERE later) AS spans_after, avg(failed::INT) FILTER (WHERE NOT later) AS error_rate_before,
       avg(failed::INT) FILTER (WHERE later) AS error_rate_after,
       min(d) FILTER (WHERE NOT later AND place / size >= 0.95) AS p95_before,
       min(d) FILTER (WHERE later AND place / size >= 0.95) AS p95_after
FROM w GROUP BY ALL
"""

_LATENCY_BY_MINUTE = LATENCY_PERCENTILES_SQL.replace("3600000000", "60000000")
_PODS_BY_FIVE_MINUTES = POD_CRASH_SUMMARY_SQL.replace("date_trunc('hour', ", "time_bucket(INTERVAL 5 MINUTE, ")

ALERT_BOARD_SQL = f"""
WITH l AS ({_LATENCY_BY_MINUTE}), k AS ({_PODS_BY_FIVE_MINUTES}), s AS ({_SPANS}),
d AS (SELECT service_name, date_trunc('minute', {_START}) AS hour,
             avg((coalesce(regexp_matches(lower(status_message), 'no such host|lookup '), false)
                  OR coalesce(regexp_matches(lower(attributes['error.message']), 'no such host|lookup '), false))::INT) AS rate
      FROM s WHERE list_has_any(map_keys(attributes), ['rpc.system', 'http.request.method']) GROUP BY ALL),
p AS (SELECT labels['k8s_pod_name'] AS pod, time_bucket(INTERVAL 10 MINUTE, ts AT TIME ZONE 'UTC') AS hour,
             max(value) - min(value) AS more
      FROM metric_points WHERE metric = 'pod_container_restarts' AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
b AS (SELECT 'tail_latency' AS rule, service_name AS subject, hour, 'warning' AS severity, p99 AS value, 1 AS width FROM l
      WHERE p99 > 3000 AND p50 < 500
      UNION ALL SELECT 'latency_variance', service_name, hour, 'warning', stddev_ms, 1 FROM l WHERE stddev_ms > 1500
      UNION ALL SELECT 'dns_partial', service_name, hour, 'warning', rate, 1 FROM d WHERE rate BETWEEN 0.2 AND 0.8
      UNION ALL SELECT 'oom_kill', pod, hour, 'critical', oom_kills, 5 FROM k WHERE oom_kills > 0
      UNION ALL SELECT 'crash_loop', pod, hour, 'critical', backoffs, 5 FROM k WHERE backoffs > 0 AND max_restarts > 5
      UNION ALL SELECT 'restart_rate', pod, hour, 'warning', more, 10 FROM p WHERE more > 3),
g AS (SELECT *, hour - to_minutes(width) IS DISTINCT FROM lag(hour) OVER (PARTITION BY rule, subject ORDER BY hour) AS opens
      FROM b WHERE subject IS NOT NULL)
SELECT rule, subject, hour AS window_start, severity, value,
       max(hour) FILTER (WHERE opens) OVER (PARTITION BY rule, subject ORDER BY hour) AS since
FROM g
"""
