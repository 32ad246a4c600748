"""Cluster and pod-health jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cluster as K
from shoplens.sources import cluster as SC
from shoplens.sources.tables import Tables


def k8s_object_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return SC.k8s_object_flatten(Tables(spark, folder).cluster_objects)


def pod_crash_summary(spark: SparkSession, folder: str) -> DataFrame:
    return K.pod_crash_summary(SC.k8s_object_flatten(Tables(spark, folder).cluster_objects))


def crash_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return K.crash_recovery(SC.k8s_object_flatten(Tables(spark, folder).cluster_objects))


def crash_context(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.crash_context(SC.k8s_object_flatten(t.cluster_objects), t.metric_points, t.spans, 10)


def pod_enrich(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.pod_enrich(t.spans, SC.pod_versions(t.cluster_objects))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs return, over the raw tables as
# views under their own names; tests compare the jobs with them.

def _node_condition(kind: str) -> str:
    return (f"CASE WHEN json_type(o, '$.status.conditions') = 'ARRAY' THEN list_filter("
            f"CAST(o->'status'->'conditions' AS JSON[]), lambda x: (x->>'type') = '{kind}')[1]->>'status' END")


K8S_OBJECT_FLATTEN_SQL = f"""
WITH d AS (SELECT DISTINCT ts, body FROM cluster_objects),
p AS (SELECT ts, json_valid(body) AS parse_ok, CASE WHEN json_valid(body) THEN body::JSON -> '$.object' END AS o FROM d),
k AS (SELECT ts, parse_ok, o, o->>'kind' AS kind FROM p),
c AS (SELECT *, unnest(CASE WHEN kind = 'Pod' AND json_type(o, '$.status.containerStatuses') = 'ARRAY'
                                 AND json_array_length(o, '$.status.containerStatuses') > 0
                            THEN CAST(o->'status'->'containerStatuses' AS JSON[]) ELSE [NULL::JSON] END) AS c FROM k)
SELECT ts, parse_ok, kind,
       CASE WHEN kind = 'Event' THEN o->>'reason' END AS reason,
       CASE WHEN kind = 'Event' THEN o->>'type' END AS event_type,
       CASE WHEN kind = 'Event' THEN o->>'note' END AS note,
       CASE WHEN kind = 'Event' THEN o->'regarding'->>'name' WHEN kind = 'Pod' THEN o->'metadata'->>'name' END AS pod,
       CASE WHEN kind = 'Event' THEN coalesce(o->'regarding'->>'namespace', o->'metadata'->>'namespace')
            WHEN kind = 'Pod' THEN o->'metadata'->>'namespace' END AS namespace,
       CASE WHEN kind = 'Pod' THEN o->'metadata'->>'uid' END AS uid,
       CASE WHEN kind = 'Pod' THEN o->'status'->>'phase' END AS phase,
       CASE WHEN kind = 'Pod' THEN c->>'name' END AS container,
       CASE WHEN kind = 'Pod' THEN TRY_CAST(c->>'restartCount' AS INTEGER) END AS restarts,
       CASE WHEN kind = 'Pod' THEN TRY_CAST(c->>'ready' AS BOOLEAN) END AS ready,
       CASE WHEN kind = 'Pod' AND c IS NOT NULL THEN
            CASE WHEN coalesce(json_type(c, '$.state.running'), 'NULL') <> 'NULL' THEN 'Running'
                 ELSE coalesce(c->'state'->'terminated'->>'reason', c->'state'->'waiting'->>'reason') END END AS state,
       CASE WHEN kind = 'Pod' THEN c->'lastState'->'terminated'->>'reason' END AS last_reason,
       CASE WHEN kind = 'Pod' THEN TRY_CAST(c->'lastState'->'terminated'->>'exitCode' AS INTEGER) END AS last_exit_code,
       CASE WHEN kind = 'Node' THEN o->'metadata'->>'name' END AS node,
       CASE WHEN kind = 'Node' THEN {_node_condition("Ready")} END AS node_ready,
       CASE WHEN kind = 'Node' THEN {_node_condition("MemoryPressure")} END AS memory_pressure,
       CASE WHEN kind = 'Node' THEN {_node_condition("DiskPressure")} END AS disk_pressure
FROM c
"""

POD_CRASH_SUMMARY_SQL = f"""
WITH f AS ({K8S_OBJECT_FLATTEN_SQL}),
r AS (SELECT *, kind = 'Pod' AND container IS NOT NULL AS is_c FROM f
      WHERE parse_ok AND pod IS NOT NULL AND kind IN ('Event', 'Pod'))
SELECT pod, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour,
       count(*) FILTER (WHERE kind = 'Event' AND reason = 'OOMKilling')
         + count(*) FILTER (WHERE is_c AND last_reason = 'OOMKilled') AS oom_kills,
       count(*) FILTER (WHERE kind = 'Event' AND reason = 'BackOff')
         + count(*) FILTER (WHERE is_c AND state = 'CrashLoopBackOff') AS backoffs,
       count(*) FILTER (WHERE kind = 'Event' AND reason = 'Killing') AS kills,
       max(restarts) FILTER (WHERE is_c) AS max_restarts,
       coalesce(list_sort(list(DISTINCT last_exit_code) FILTER (WHERE is_c AND last_exit_code IS NOT NULL)), [])
         AS exit_codes
FROM r GROUP BY ALL
"""

CRASH_RECOVERY_SQL = f"""
WITH f AS ({K8S_OBJECT_FLATTEN_SQL}),
e AS (SELECT pod, ts, reason FROM f WHERE parse_ok AND kind = 'Event' AND pod IS NOT NULL),
k AS (SELECT e.pod, e.ts,
             (SELECT min(s.ts) FROM e s WHERE s.pod = e.pod AND s.reason = 'Started' AND s.ts > e.ts) AS next_start
      FROM e WHERE e.reason IN ('Killing', 'OOMKilling', 'BackOff'))
SELECT pod, count(*) AS kills, count(next_start) AS recovered,
       avg(epoch_us(next_start) - epoch_us(ts)) / 1e6 AS mean_ttr_s, max(epoch_us(next_start) - epoch_us(ts)) / 1e6 AS max_ttr_s
FROM k GROUP BY pod
"""

_PARSED_OBJECTS = """
d AS (SELECT DISTINCT ts, body FROM cluster_objects),
k AS (SELECT ts, body::JSON -> '$.object' AS o FROM d WHERE json_valid(body))
"""

POD_ENRICH_SQL = f"""
WITH {_PARSED_OBJECTS},
v AS (SELECT DISTINCT o->'status'->>'podIP' AS ip, epoch_us(ts) AS vts, o->'metadata'->>'name' AS name,
             o->'metadata'->>'namespace' AS namespace, o->'metadata'->>'uid' AS uid,
             o->'metadata'->'labels'->>'app.kubernetes.io/name' AS workload, o->'spec'->>'nodeName' AS node
      FROM k WHERE (o->>'kind') = 'Pod' AND (o->'status'->>'podIP') IS NOT NULL),
s AS (SELECT DISTINCT ON (trace_id, span_id) trace_id, span_id, resource['k8s.pod.ip'] AS ip, start_ns // 1000 AS st
      FROM spans),
j AS (SELECT s.trace_id, s.span_id, v.*,
             row_number() OVER (PARTITION BY s.trace_id, s.span_id
                                ORDER BY v.vts DESC NULLS LAST, v.name DESC NULLS LAST, v.uid DESC NULLS LAST) AS rn
      FROM s LEFT JOIN v ON v.ip = s.ip AND v.vts <= s.st)
SELECT trace_id, span_id, name AS pod_name, namespace, workload, node, vts IS NOT NULL AS matched FROM j WHERE rn = 1
"""

CRASH_CONTEXT_SQL = f"""
WITH f AS ({K8S_OBJECT_FLATTEN_SQL}),
c AS (SELECT DISTINCT pod, ts, reason FROM f
      WHERE parse_ok AND kind = 'Event' AND pod IS NOT NULL AND reason IN ('Killing', 'OOMKilling', 'BackOff')),
m AS (SELECT labels['k8s_pod_name'] AS pod, epoch_us(ts) AS mts, value FROM metric_points
      WHERE metric = 'container_memory_utilization' AND value IS NOT NULL AND NOT isnan(value)),
mm AS (SELECT c.pod, c.ts, c.reason, m.value,
              row_number() OVER (PARTITION BY c.pod, c.ts, c.reason ORDER BY m.mts DESC, m.value DESC) AS rn
       FROM c JOIN m ON m.pod = c.pod AND m.mts > epoch_us(c.ts) - 600000000 AND m.mts <= epoch_us(c.ts)),
s AS (SELECT DISTINCT ON (trace_id, span_id) resource['k8s.pod.name'] AS pod, start_ns // 1000 AS st, status_code
      FROM spans),
ss AS (SELECT c.pod, c.ts, c.reason, make_timestamp(max(s.st)) AS last_span_start, count(*) AS spans,
              count(*) FILTER (WHERE s.status_code = 'ERROR') AS errors
       FROM c JOIN s ON s.pod = c.pod AND s.st > epoch_us(c.ts) - 600000000 AND s.st <= epoch_us(c.ts)
       GROUP BY ALL)
SELECT c.pod, c.ts, c.reason, mm.value AS memory, ss.last_span_start, coalesce(ss.spans, 0) AS spans,
       ss.errors / ss.spans AS error_rate,
       CASE WHEN mm.value IS NOT NULL OR ss.spans IS NOT NULL
            THEN coalesce(mm.value > 0.9, false) OR coalesce(ss.errors / ss.spans > 0.1, false) END AS suspect
FROM c LEFT JOIN (SELECT * FROM mm WHERE rn = 1) mm USING (pod, ts, reason) LEFT JOIN ss USING (pod, ts, reason)
"""
