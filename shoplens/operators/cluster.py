"""Pod health: crash summaries, recovery times, crash context and pod enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.joins import asof_join
from shoplens.functions.series import usable
from shoplens.functions.time import HOUR, bucket, ns_to_ts

KILL_REASONS = ("Killing", "OOMKilling", "BackOff")


def pod_crash_summary(flat: DataFrame, step_seconds: int = HOUR) -> DataFrame:
    """OOM kills, back-offs, kill events, max restarts and exit codes per pod and step."""
    rows = flat.where(F.col("parse_ok") & F.col("pod").isNotNull() & F.col("kind").isin("Event", "Pod"))
    is_event = F.col("kind") == "Event"
    is_container = (F.col("kind") == "Pod") & F.col("container").isNotNull()
    return rows.groupBy("pod", bucket("ts", step_seconds).alias("hour")).agg(
        (F.count_if(is_event & (F.col("reason") == "OOMKilling"))
         + F.count_if(is_container & (F.col("last_reason") == "OOMKilled"))).alias("oom_kills"),
        (F.count_if(is_event & (F.col("reason") == "BackOff"))
         + F.count_if(is_container & (F.col("state") == "CrashLoopBackOff"))).alias("backoffs"),
        F.count_if(is_event & (F.col("reason") == "Killing")).alias("kills"),
        F.max(F.when(is_container, F.col("restarts"))).alias("max_restarts"),
        F.array_sort(F.collect_set(F.when(is_container, F.col("last_exit_code")))).alias("exit_codes"))


def crash_recovery(flat: DataFrame) -> DataFrame:
    """Pair each kill with the pod's next start (strictly later); downtime per pod.

    The next start is looked for within the hour, then among the first starts
    of later hours, so no task holds all events of a pod that restarts all
    the time.
    """
    us = F.unix_micros("ts")
    ev = flat.where(F.col("parse_ok") & (F.col("kind") == "Event") & F.col("pod").isNotNull()
                    & F.col("reason").isin(*KILL_REASONS, "Started")).select(
        "pod", "reason", us.alias("us"), bucket("ts", HOUR).alias("hour"),
        F.when(F.col("reason") == "Started", us).alias("start"))
    within = Window.partitionBy("pod", "hour").orderBy("us").rangeBetween(1, Window.unboundedFollowing)
    later = Window.partitionBy("pod").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = ev.where(F.col("hour").isNotNull()).groupBy("pod", "hour").agg(F.min("start").alias("first")).select(
        "pod", "hour", F.min("first").over(later).alias("later_start"))
    kills = (ev.withColumn("same_hour", F.min("start").over(within)).where(F.col("reason") != "Started")
             .join(hours, ["pod", "hour"], "left")
             .withColumn("_next_start", F.coalesce("same_hour", "later_start")))
    ttr = (F.col("_next_start") - F.col("us")) / F.lit(1e6)
    return kills.groupBy("pod").agg(
        F.count(F.lit(1)).alias("kills"), F.count("_next_start").alias("recovered"),
        F.avg(ttr).alias("mean_ttr_s"), F.max(ttr).alias("max_ttr_s"))


def _window_join(events: DataFrame, facts: DataFrame, key: str, lookback_s: int) -> DataFrame:
    """Facts of the same key with time in ``(event ts - lookback, event ts]``.

    Facts are bucketed by the lookback length, each event probes the two
    buckets its window touches, and the join runs on ``(key, bucket)``.
    """
    step = lookback_s * 1_000_000
    fb = facts.withColumn("_b", F.unix_micros("_fts") - F.pmod(F.unix_micros("_fts"), F.lit(step)))
    e_us = F.unix_micros("ts")
    lo = e_us - F.lit(step)
    probes = events.withColumn("_b", F.explode(F.array_distinct(F.array(
        lo - F.pmod(lo, F.lit(step)), e_us - F.pmod(e_us, F.lit(step))))))
    j = probes.join(fb, [key, "_b"])
    return j.where((F.unix_micros("_fts") > lo) & (F.unix_micros("_fts") <= e_us)).drop("_b")


def crash_context(flat: DataFrame, points: DataFrame, spans: DataFrame, lookback_minutes: int = 10,
                  memory_metric: str = "container_memory_utilization") -> DataFrame:
    """For each crash event: last memory reading, last span and error rate in the lookback.

    ``suspect`` is null when neither a reading nor a span is there to judge by.
    """
    lookback_s = lookback_minutes * 60
    crashes = (flat.where(F.col("parse_ok") & (F.col("kind") == "Event") & F.col("reason").isin(*KILL_REASONS)
                          & F.col("pod").isNotNull())
               .select("pod", "ts", "reason").distinct())
    mem = (points.where((F.col("metric") == memory_metric) & usable("value"))
           .select(F.try_element_at("labels", F.lit("k8s_pod_name")).alias("pod"), F.col("ts").alias("_fts"),
                   "value"))
    mem_j = (_window_join(crashes, mem, "pod", lookback_s)
             .groupBy("pod", "ts", "reason").agg(F.max(F.struct("_fts", "value")).alias("_m")))
    sp = spans.select("trace_id", "span_id", F.try_element_at("resource", F.lit("k8s.pod.name")).alias("pod"),
                      ns_to_ts("start_ns").alias("_fts"), "status_code")
    # Copies of a span are dropped after the join, among the spans before a crash alone.
    sp_j = (_window_join(crashes, sp, "pod", lookback_s).dropDuplicates(["pod", "ts", "reason", "trace_id", "span_id"])
            .groupBy("pod", "ts", "reason").agg(
                F.max("_fts").alias("last_span_start"), F.count(F.lit(1)).alias("spans"),
                F.count_if(F.col("status_code") == "ERROR").alias("_errors")))
    keys = ["pod", "ts", "reason"]
    j = crashes.join(mem_j, keys, "left").join(sp_j, keys, "left")
    memory = F.col("_m.value")
    error_rate = F.col("_errors") / F.col("spans")
    return j.select(*keys, memory.alias("memory"), "last_span_start",
                    F.coalesce("spans", F.lit(0)).cast("bigint").alias("spans"), error_rate.alias("error_rate"),
                    F.greatest(memory > 0.9, error_rate > 0.1).alias("suspect"))


def pod_enrich(spans: DataFrame, versions: DataFrame) -> DataFrame:
    """Namespace, workload, node and pod name of each span's pod, by IP at the span's time.

    IPs are reused by later pods, so this is an as-of join: the pod version
    with that IP and the latest time at or before the span start.
    """
    s = (spans.dropDuplicates(["trace_id", "span_id"])
         .select("trace_id", "span_id", F.try_element_at("resource", F.lit("k8s.pod.ip")).alias("ip"),
                 ns_to_ts("start_ns").alias("_start")))
    v = versions.select("ip", F.col("ts").alias("_vts"), F.col("name").alias("pod_name"), "namespace", "uid",
                        "workload", "node")
    j = asof_join(s, v, ["ip"], "_start", "_vts", ["pod_name", "namespace", "uid", "workload", "node"],
                  [F.col("pod_name"), F.col("uid")])
    return j.select("trace_id", "span_id", "pod_name", "namespace", "workload", "node",
                    F.col("_valid_from").isNotNull().alias("matched"))
