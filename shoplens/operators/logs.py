"""Log analytics over cleaned log records and parsed log files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ranking import top_k


def log_severity_counts(logs: DataFrame, service: str) -> DataFrame:
    """Record count per normalized severity (null included) for one service."""
    return logs.where(F.col("service") == service).groupBy("severity").agg(F.count(F.lit(1)).alias("n"))


def recent_logs(log_records: DataFrame, service: str, n: int = 100) -> DataFrame:
    """A service's ``n`` newest records by observed time (ties: body, then record time)."""
    cols = ["observed_ts", "ts", "severity_text", "body", "trace_id"]
    rows = log_records.where(F.col("service_name") == service).select(*cols).distinct()
    return top_k(rows, n, [F.col("observed_ts").desc(), F.col("body").asc(), F.col("ts").desc_nulls_last(),
                           F.col("severity_text").asc_nulls_last(), F.col("trace_id").asc_nulls_last()]
                 ).select("rank", *cols)


def lock_wait_summary(db_lines: DataFrame) -> DataFrame:
    """Count, longest wait and first and last time of lock waits by lock type and object."""
    return (db_lines.where(F.col("lock_type").isNotNull())
            .groupBy("lock_type", "lock_object")
            .agg(F.count(F.lit(1)).alias("waits"), F.max("wait_ms").alias("max_wait_ms"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


# Proxy routes in order, first match wins: (match, path, cluster, redirect, prefix rewrite).
PROXY_ROUTES = [
    ("exact", "/loadgen", None, "/loadgen/", None),
    ("prefix", "/loadgen/", "loadgen", None, "/"),
    ("prefix", "/otlp-http/", "collector_http", None, "/"),
    ("exact", "/jaeger", None, "/jaeger/", None),
    ("prefix", "/jaeger/", "jaeger", None, None),
    ("exact", "/grafana", None, "/grafana/", None),
    ("prefix", "/grafana/", "grafana", None, None),
    ("prefix", "/images/", "image-provider", None, "/"),
    ("prefix", "/flagservice/", "flagservice", None, "/"),
    ("prefix", "/feature", "flagd-ui", None, "/"),
    ("prefix", "/", "frontend", None, None),
]


def route_classify(requests: DataFrame, routes=PROXY_ROUTES) -> DataFrame:
    """Label each request path with its first matching route, cluster or redirect and rewritten path."""
    path = F.col("path")
    route = F.lit(None).cast("int")
    cluster = F.lit(None).cast("string")
    redirect = F.lit(None).cast("string")
    rewritten = path
    for i, (kind, match, clu, red, rewrite) in reversed(list(enumerate(routes, start=1))):
        hit = (path == match) if kind == "exact" else path.startswith(match)
        hit = F.coalesce(hit, F.lit(False))
        new_path = (F.concat(F.lit(rewrite), F.substring(path, len(match) + 1, 1 << 30))
                    if rewrite is not None else path)
        route = F.when(hit, F.lit(i)).otherwise(route)
        cluster = F.when(hit, F.lit(clu).cast("string")).otherwise(cluster)
        redirect = F.when(hit, F.lit(red).cast("string")).otherwise(redirect)
        rewritten = F.when(hit, new_path).otherwise(rewritten)
    return requests.select("file", "line_no", "path", route.alias("route"), cluster.alias("cluster"),
                           redirect.alias("redirect"), rewritten.alias("rewritten_path"))
