"""Metric series analytics: counter increases, histogram merges, gauges and selection.

A series is a metric plus its label set, keyed by the sorted label pairs.
Per-series windows (``lag`` over a series' own samples) are bounded by the
scrape interval and the time range, not by the data volume; everything that
crosses series is a partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import histogram as H
from shoplens.functions.ranking import top_k
from shoplens.functions.series import label, render_series, series_key, series_labels, usable
from shoplens.functions.time import HOUR, MINUTE, bucket

SERIES = ["metric", "series"]


def with_series(points: DataFrame) -> DataFrame:
    return points.withColumn("series", series_key("labels"))


def one_point_per_time(points: DataFrame) -> DataFrame:
    """Usable samples, one per series and time: the largest value wins."""
    return (with_series(points).where(usable("value"))
            .groupBy("metric", "series", "ts").agg(F.max("value").alias("value")))


# ---------------------------------------------------------------- counters

def counter_deltas(points: DataFrame) -> DataFrame:
    """Per-sample counter deltas, assigned to the later sample.

    ``v - prev``, or ``v`` when the counter went down (a process restart).
    A series' first sample has no delta.
    """
    p = one_point_per_time(points.where(F.col("kind") == "counter"))
    w = Window.partitionBy(*SERIES).orderBy("ts")
    prev = F.lag("value").over(w)
    return (p.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
            .withColumn("delta", F.when(F.col("value") < F.col("_prev"), F.col("value"))
                        .otherwise(F.col("value") - F.col("_prev")))
            .drop("_prev"))


def counter_rate(points: DataFrame, step_seconds: int = HOUR) -> DataFrame:
    """Per-series increase and per-second rate per step, reset-corrected, no extrapolation."""
    d = counter_deltas(points)
    return (d.groupBy("metric", "series", bucket("ts", step_seconds).alias("hour"))
            .agg(F.sum("delta").alias("increase"))
            .withColumn("rate", F.col("increase") / F.lit(float(step_seconds))))


def series_aggregate(increases: DataFrame, by: str = "service_name", step_seconds: int = HOUR) -> DataFrame:
    """Sum per-series increases by one label at each step (missing label is the empty string)."""
    return (increases.groupBy("hour", label(by, series_labels("series"), "").alias(by))
            .agg(F.sum("increase").alias("increase"), F.count(F.lit(1)).alias("series"))
            .withColumn("rate", F.col("increase") / F.lit(float(step_seconds)))
            .select("hour", by, "increase", "rate", "series"))


def topk_series(increases: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` series with the largest total increase over the whole range."""
    totals = increases.groupBy("series").agg(F.sum("increase").alias("increase"))
    ranked = top_k(totals, k, [F.col("increase").desc(), render_series("series").asc()])
    return ranked.select("series", "increase", "rank")


def apm_table(increases: DataFrame, range_seconds: float, k: int = 7,
              error_status: str = "STATUS_CODE_ERROR") -> DataFrame:
    """The top ``k`` endpoints by call rate joined with the top ``k`` by error rate."""
    labels = series_labels("series")
    is_error = F.coalesce(F.try_element_at(labels, F.lit("status_code")) == error_status, F.lit(False))
    per_endpoint = (increases.groupBy(F.try_element_at(labels, F.lit("service_name")).alias("service_name"),
                                      F.try_element_at(labels, F.lit("span_name")).alias("span_name"))
                    .agg((F.sum("increase") / F.lit(float(range_seconds))).alias("call_rate"),
                         (F.coalesce(F.sum(F.when(is_error, F.col("increase"))), F.lit(0.0))
                          / F.lit(float(range_seconds))).alias("error_rate")))
    ties = [F.col("service_name").asc(), F.col("span_name").asc()]
    top_calls = top_k(per_endpoint, k, [F.col("call_rate").desc(), *ties], "_rc")
    top_errors = top_k(per_endpoint, k, [F.col("error_rate").desc(), *ties], "_re")
    a = top_calls.select(F.col("service_name").alias("_s1"), F.col("span_name").alias("_n1"),
                         F.col("call_rate").alias("_c1"), F.col("error_rate").alias("_e1"))
    b = top_errors.select(F.col("service_name").alias("_s2"), F.col("span_name").alias("_n2"),
                          F.col("call_rate").alias("_c2"), F.col("error_rate").alias("_e2"))
    both = a.join(b, F.col("_s1").eqNullSafe(F.col("_s2")) & F.col("_n1").eqNullSafe(F.col("_n2")), "full_outer")
    in_calls = F.col("_c1").isNotNull()
    in_errors = F.col("_c2").isNotNull()
    return both.select(
        F.when(in_calls, F.col("_s1")).otherwise(F.col("_s2")).alias("service_name"),
        F.when(in_calls, F.col("_n1")).otherwise(F.col("_n2")).alias("span_name"),
        F.coalesce("_c1", "_c2").alias("call_rate"),
        F.coalesce("_e1", "_e2").alias("error_rate"),
        in_calls.alias("in_top_calls"),
        in_errors.alias("in_top_errors"),
    ).orderBy(F.col("call_rate").desc())


# ---------------------------------------------------------------- histograms

def histogram_deltas(points: DataFrame, metric: str,
                     needs: tuple[str, ...] = ("count", "bucket_counts")) -> DataFrame:
    """Per-sample deltas of a cumulative histogram's buckets, sum and count.

    A count below the previous count is a reset: the point's own values are
    its deltas. Deltas belong to the later point; the first point has none.
    Points lacking any column of ``needs`` are not usable samples and are
    skipped, so deltas run between the usable points on either side; a point
    without bounds takes its series' bounds.
    """
    h = with_series(points.where((F.col("metric") == metric) & (F.col("kind") == "histogram")))
    for c in needs:
        h = h.where(F.col(c).isNotNull() & (~F.isnan(c) if c == "sum" else F.lit(True)))
    one = (h.groupBy("metric", "series", "ts")
           .agg(F.max(F.struct("count", "sum", "bucket_counts", "bounds")).alias("_p"))
           .select("metric", "series", "ts", "_p.*"))
    w = Window.partitionBy(*SERIES).orderBy("ts")
    prev_count, prev_sum, prev_buckets = (F.lag(c).over(w) for c in ("count", "sum", "bucket_counts"))
    series_bounds = F.max("bounds").over(Window.partitionBy(*SERIES))
    staged = (one.withColumn("_pc", prev_count).withColumn("_ps", prev_sum).withColumn("_pb", prev_buckets)
              .withColumn("bounds", F.coalesce("bounds", series_bounds))
              .where(F.col("_pc").isNotNull()))
    reset = F.col("count") < F.col("_pc")
    return staged.select(
        "metric", "series", "ts", "bounds",
        F.when(reset, F.col("count")).otherwise(F.col("count") - F.col("_pc")).alias("d_count"),
        F.when(reset, F.col("sum")).otherwise(F.col("sum") - F.col("_ps")).alias("d_sum"),
        F.when(reset, F.col("bucket_counts")).otherwise(
            F.zip_with("bucket_counts", "_pb", lambda a, b: a - F.coalesce(b, F.lit(0)))).alias("d_buckets"))


def bucket_rows(deltas: DataFrame, time_col: str = "ts") -> DataFrame:
    """One row per histogram bucket of each delta: ``(le, delta)``, +Inf last."""
    les = F.concat(F.col("bounds"), F.array(F.lit(float("inf"))))
    return deltas.select("*", F.inline(F.arrays_zip(les.alias("le"), F.col("d_buckets").alias("n"))))


def merge_buckets(rows: DataFrame, group_cols: list[str], qs: dict[str, float]) -> DataFrame:
    """Sum bucket deltas per group and bound, cumulate over bounds and estimate quantiles.

    Only the bucket sums of a group (one per bound) are collected, never the
    samples themselves.
    """
    per_le = rows.groupBy(*group_cols, "le").agg(F.sum("n").alias("n"))
    per_group = per_le.groupBy(*group_cols).agg(F.array_sort(F.collect_list(F.struct("le", "n"))).alias("_h"))
    counts = F.transform("_h", lambda e: e["n"])
    finite = F.filter(F.transform("_h", lambda e: e["le"]), lambda x: ~F.isnan(x) & (x < F.lit(float("inf"))))
    cum = H.cumulate(counts)
    out = per_group.select(*group_cols, cum.alias("_cum"), finite.alias("_bounds"))
    return out.select(*group_cols, F.get("_cum", F.size("_cum") - 1).cast("bigint").alias("total"),
                      *[H.quantile(F.col("_cum"), F.col("_bounds"), q).alias(name) for name, q in qs.items()])


def histogram_quantile(points: DataFrame, metric: str, by: str = "service_name",
                       step_seconds: int = HOUR,
                       qs: dict[str, float] | None = None) -> DataFrame:
    """Quantiles of a histogram metric per label and step, merged over series."""
    qs = qs or {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p999": 0.999}
    d = histogram_deltas(points, metric)
    rows = bucket_rows(d).select(label(by, series_labels("series")).alias(by),
                                 bucket("ts", step_seconds).alias("hour"), "le", "n")
    return merge_buckets(rows, [by, "hour"], qs)


def mean_latency(points: DataFrame, metric: str = "span_duration_ms", step_seconds: int = HOUR) -> DataFrame:
    """Mean per endpoint and step: increase of the sum over increase of the count."""
    d = histogram_deltas(points, metric, ("count", "sum"))
    labels = series_labels("series")
    agg = d.groupBy(bucket("ts", step_seconds).alias("hour"),
                    F.try_element_at(labels, F.lit("service_name")).alias("service_name"),
                    F.try_element_at(labels, F.lit("span_name")).alias("span_name")).agg(
        F.sum("d_count").cast("bigint").alias("count_increase"), F.sum("d_sum").alias("_sum"))
    return agg.select("hour", "service_name", "span_name", "count_increase",
                      F.when(F.col("count_increase") != 0, F.col("_sum") / F.col("count_increase")).alias("mean"))


# ---------------------------------------------------------------- gauges and latest values

def gauge_rollup(points: DataFrame, by: str = "service_name", step_seconds: int = HOUR) -> DataFrame:
    """Max, mean, sum and smallest positive value of gauges per metric, label and step."""
    p = one_point_per_time(points.where(F.col("kind") == "gauge"))
    return (p.groupBy("metric", label(by, series_labels("series"), "").alias(by),
                      bucket("ts", step_seconds).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("max_value"),
                 F.avg("value").alias("mean_value"), F.sum("value").alias("sum_value"),
                 F.min(F.when(F.col("value") > 0, F.col("value"))).alias("logmin")))


def series_latest(points: DataFrame, kinds=("counter", "gauge")) -> DataFrame:
    """Latest usable value of every series (largest value on a time tie).

    ``max(struct(ts, value))`` is an ordinary mergeable aggregate, so no
    series is ever sorted.
    """
    p = with_series(points.where(F.col("kind").isin(*kinds)).where(usable("value")))
    return (p.groupBy("metric", "series").agg(F.max(F.struct("ts", "value")).alias("_l"))
            .select("metric", "series", "_l.ts", "_l.value"))


def series_select(points: DataFrame, metric: str, matchers: list[tuple[str, str, str]]) -> DataFrame:
    """Series of ``metric`` whose labels satisfy every matcher, with their point counts.

    A matcher is ``(label, op, value)`` with op ``=``, ``!=``, ``=~`` or ``!~``;
    regular expressions match the whole value and a missing label is ``""``.
    """
    p = points.where(F.col("metric") == metric)
    for name, op, value in matchers:
        v = label(name, "labels", "")
        if op == "=":
            p = p.where(v == value)
        elif op == "!=":
            p = p.where(v != value)
        elif op == "=~":
            p = p.where(v.rlike(f"^(?:{value})$"))
        elif op == "!~":
            p = p.where(~v.rlike(f"^(?:{value})$"))
        else:
            raise ValueError(f"unknown matcher operator {op!r}")
    return with_series(p).groupBy("metric", "series").agg(F.count(F.lit(1)).alias("points"))


def label_values(points: DataFrame, name: str, start: str, end: str) -> DataFrame:
    """Distinct non-empty values of a label in ``[start, end)`` with series and sample counts."""
    p = (with_series(points)
         .where((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp")))
         .withColumn("value", label(name)).where(F.col("value").isNotNull() & (F.col("value") != "")))
    per_series = p.groupBy("value", "metric", "series").agg(F.count(F.lit(1)).alias("_n"))
    return per_series.groupBy("value").agg(F.count(F.lit(1)).alias("series"),
                                           F.sum("_n").cast("bigint").alias("samples"))


# ---------------------------------------------------------------- exemplars

def exemplar_traces(points: DataFrame, spans: DataFrame, metric: str = "span_duration_ms",
                    step_seconds: int = MINUTE) -> DataFrame:
    """The latest exemplar per series and step, joined to its span."""
    ex = (with_series(points.where(F.col("metric") == metric))
          .select("series", F.explode("exemplars").alias("e"))
          .select("series", "e.*")
          .withColumn("minute", bucket("ts", step_seconds)))
    w = Window.partitionBy("series", "minute").orderBy(
        F.col("ts").desc(), F.col("value").desc(), F.col("span_id").asc_nulls_last())
    best = ex.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    sp = spans.select("trace_id", "span_id", "service_name", "name", F.lit(True).alias("_found"))
    # Copies of a span are dropped after the join, among the exemplars' spans alone.
    j = best.join(sp, ["trace_id", "span_id"], "left").dropDuplicates(["series", "minute"])
    return j.select("series", "minute", "trace_id", "span_id", "value",
                    F.coalesce("_found", F.lit(False)).alias("found"), "service_name", "name")


# ---------------------------------------------------------------- naming and relabelling

# Resource attributes copied to labels, and the unit suffixes added to metric names.
PROMOTED_RESOURCE_KEYS = ["service.name", "k8s.pod.name", "k8s.pod.uid"]
UNIT_SUFFIXES = {"By": "_bytes", "s": "_seconds", "ms": "_milliseconds"}


def resource_promote(points: DataFrame, keys=PROMOTED_RESOURCE_KEYS) -> DataFrame:
    """Copy resource attributes to labels (existing labels win) and add store-style name suffixes."""
    labels = F.coalesce(F.col("labels"), F.create_map().cast("map<string,string>"))
    candidates = F.map_from_arrays(
        F.array(*[F.lit(k.replace(".", "_")) for k in keys]),
        F.array(*[F.try_element_at(F.col("resource"), F.lit(k)) for k in keys]))
    added = F.map_filter(candidates, lambda k, v: v.isNotNull() & ~F.array_contains(F.map_keys(labels), k))
    name = F.col("metric")
    for unit, suffix in UNIT_SUFFIXES.items():
        name = F.when((F.col("unit") == unit) & ~name.endswith(suffix), F.concat(name, F.lit(suffix))).otherwise(name)
    name = F.when((F.col("kind") == "counter") & ~name.endswith("_total"), F.concat(name, F.lit("_total"))).otherwise(name)
    return points.select(name.alias("metric"), F.map_concat(labels, added).alias("labels"), "ts", "value")


def _rule_source(labels: Column, metric: Column, sources: list[str], sep: str = ";") -> Column:
    parts = [metric if s == "__name__" else F.coalesce(F.try_element_at(labels, F.lit(s)), F.lit(""))
             for s in sources]
    return F.concat_ws(sep, *parts)


def series_relabel(df: DataFrame, rules: list[dict]) -> DataFrame:
    """Apply ordered ``keep``, ``drop``, ``replace`` and ``labelmap`` rules to a labelled table.

    Rules follow the usual relabelling semantics: source labels are joined
    with ``;``, regular expressions match the whole text, ``$1`` in a
    replacement names a capture group, a non-matching ``replace`` leaves
    the labels unchanged and one that yields an empty value removes the
    target label. Null labels count as an empty label set.
    """
    out = df.withColumn("labels", F.coalesce(F.col("labels"), F.create_map().cast("map<string,string>")))
    for rule in rules:
        action = rule["action"]
        regex = f"^(?:{rule.get('regex', '(.*)')})$"
        labels = F.col("labels")
        if action in ("keep", "drop"):
            src = _rule_source(labels, F.col("metric"), rule["source_labels"])
            cond = F.coalesce(src.rlike(regex), F.lit(False))
            out = out.where(cond if action == "keep" else ~cond)
        elif action == "replace":
            src = _rule_source(labels, F.col("metric"), rule["source_labels"])
            target = rule["target_label"]
            value = F.regexp_replace(src, regex, rule.get("replacement", "$1"))
            cleared = F.map_filter(labels, lambda k, _v: k != F.lit(target))
            updated = F.when(value == "", cleared).otherwise(
                F.map_concat(cleared, F.create_map(F.lit(target), value)))
            out = out.withColumn("labels", F.when(src.rlike(regex), updated).otherwise(labels))
        elif action == "labelmap":
            replacement = rule.get("replacement", "$1")
            copied = F.transform_keys(F.map_filter(labels, lambda k, _v: k.rlike(regex)),
                                      lambda k, _v: F.regexp_replace(k, regex, replacement))
            kept = F.map_filter(labels, lambda k, _v: ~F.array_contains(F.map_keys(copied), k))
            out = out.withColumn("labels", F.map_concat(kept, copied))
        else:
            raise ValueError(f"unknown relabel action {action!r}")
    return out


# ---------------------------------------------------------------- infrastructure

PSEUDO_MOUNTS = r"^/(dev|proc|sys|run)(/.*)?$"
PSEUDO_FS_TYPES = ["proc", "sysfs", "tmpfs", "devtmpfs", "overlay"]


def filesystem_usage(points: DataFrame, metric: str = "filesystem_usage_bytes",
                     mount_excludes: str = PSEUDO_MOUNTS, type_excludes=PSEUDO_FS_TYPES) -> DataFrame:
    """Usage by mount point and state from each real filesystem series' latest value."""
    p = points.where(F.col("metric") == metric)
    mount = label("mountpoint")
    fstype = label("type")
    p = p.where(~F.coalesce(mount.rlike(mount_excludes), F.lit(False))
                & ~F.coalesce(fstype.isin(*type_excludes), F.lit(False)))
    latest = series_latest(p, kinds=("gauge", "counter", "sum"))
    labels = series_labels("series")
    return (latest.groupBy(F.try_element_at(labels, F.lit("mountpoint")).alias("mountpoint"),
                           F.try_element_at(labels, F.lit("state")).alias("state"))
            .agg(F.sum("value").alias("bytes"), F.count(F.lit(1)).alias("series")))


MEMORY_METRICS = {
    "container_memory_working_set_bytes": "ws",
    "container_memory_limit_bytes": "lim",
    "container_memory_available_bytes": "avail",
    "container_memory_utilization": "util",
}


def memory_percent(points: DataFrame, step_seconds: int = 300, pod_label: str = "k8s_pod_name") -> DataFrame:
    """Memory use per pod and step from the first usable of three formulas.

    working set / limit, else working set / (working set + available), else
    utilization; each input is the metric's value at the latest time in the
    step. One conditional aggregate pivots the metrics, no join.
    """
    p = (points.where(F.col("metric").isin(*MEMORY_METRICS)).where(usable("value"))
         .select(label(pod_label).alias("pod"), bucket("ts", step_seconds).alias("step"), "metric", "ts", "value"))
    latest = p.groupBy("pod", "step", "metric").agg(F.max(F.struct("ts", "value")).alias("_l"))
    wide = latest.groupBy("pod", "step").agg(*[
        F.max(F.when(F.col("metric") == m, F.col("_l.value"))).alias(short)
        for m, short in MEMORY_METRICS.items()])
    by_limit = F.col("ws").isNotNull() & F.col("lim").isNotNull() & (F.col("lim") > 0)
    by_avail = F.col("ws").isNotNull() & F.col("avail").isNotNull() & ((F.col("ws") + F.col("avail")) > 0)
    percent = (F.when(by_limit, 100 * F.col("ws") / F.col("lim"))
               .when(by_avail, 100 * F.col("ws") / (F.col("ws") + F.col("avail")))
               .when(F.col("util").isNotNull(), 100 * F.col("util")))
    source = (F.when(by_limit, "limit").when(by_avail, "available")
              .when(F.col("util").isNotNull(), "utilization"))
    return (wide.select("pod", "step", percent.alias("percent"), source.alias("source"))
            .where(F.col("percent").isNotNull())
            .withColumn("near_limit", F.col("percent") > 90))


def restart_increase(points: DataFrame, metric: str = "pod_container_restarts",
                     pod_label: str = "k8s_pod_name", max_per_day: float = 3) -> DataFrame:
    """Daily increase of each pod's restart count and the fewer-than-three-a-day objective."""
    from shoplens.functions.time import utc_day
    p = (points.where((F.col("metric") == metric) & usable("value"))
         .select(label(pod_label).alias("pod"), utc_day("ts").alias("day"), "ts", "value"))
    daily = p.groupBy("pod", "day").agg(F.max("value").alias("dmax"),
                                        F.min(F.struct("ts", "value")).alias("_first"))
    prev = F.lag("dmax").over(Window.partitionBy("pod").orderBy("day"))
    inc = F.when(F.col("_prev").isNull(), F.col("dmax") - F.col("_first.value")).otherwise(
        F.greatest(F.lit(0.0), F.col("dmax") - F.col("_prev")))
    return (daily.withColumn("_prev", prev)
            .select("pod", "day", "dmax", inc.alias("increase"))
            .withColumn("slo_ok", F.col("increase") < F.lit(float(max_per_day))))


def growth_rate(points: DataFrame, metric: str = "db_database_size_bytes", step_seconds: int = HOUR,
                fast_per_hour: float = 500_000_000) -> DataFrame:
    """Signed change per hour of each series' per-step maximum."""
    p = with_series(points.where((F.col("metric") == metric) & usable("value")))
    steps = p.groupBy("series", bucket("ts", step_seconds).alias("hour")).agg(F.max("value").alias("hmax"))
    w = Window.partitionBy("series").orderBy("hour")
    hours = (F.unix_micros("hour") - F.unix_micros(F.col("_ph"))) / F.lit(3600e6)
    return (steps.withColumn("_ph", F.lag("hour").over(w)).withColumn("_pv", F.lag("hmax").over(w))
            .where(F.col("_ph").isNotNull())
            .select("series", "hour", "hmax", ((F.col("hmax") - F.col("_pv")) / hours).alias("growth_per_hour"))
            .withColumn("fast", F.col("growth_per_hour") > F.lit(float(fast_per_hour))))


def largest_relations(points: DataFrame, k: int = 10, size_metric: str = "db_relation_size_bytes",
                      scans_metric: str = "db_index_scans_total") -> DataFrame:
    """The ``k`` largest tables and indexes by latest size; indexes never scanned are marked."""
    sizes = series_latest(points.where(F.col("metric") == size_metric), kinds=("gauge", "counter"))
    per_rel = (sizes.withColumn("relation", F.try_element_at(series_labels("series"), F.lit("relation")))
               .where(F.col("relation").isNotNull())
               .groupBy("relation").agg(F.max("value").alias("size_bytes")))
    best = top_k(per_rel, k, [F.col("size_bytes").desc(), F.col("relation").asc()])
    scans = (counter_deltas(points.where(F.col("metric") == scans_metric))
             .withColumn("relation", F.try_element_at(series_labels("series"), F.lit("relation")))
             .groupBy("relation").agg(F.sum("delta").alias("_scans")))
    j = best.join(scans, "relation", "left")
    is_index = F.col("relation").endswith("_idx") | F.col("relation").endswith("_pkey")
    return j.select("relation", "size_bytes", "rank", is_index.alias("is_index"),
                    (is_index & (F.col("_scans").isNull() | (F.col("_scans") == 0))).alias("never_scanned"))


DB_COUNTERS = {"db_blocks_hit_total": "hit", "db_blocks_read_total": "read",
               "db_rows_fetched_total": "fetched", "db_rows_returned_total": "returned"}
DB_GAUGES = {"db_connections": "conn", "db_max_connections": "max_conn"}


def db_health_ratios(points: DataFrame, step_seconds: int = HOUR) -> DataFrame:
    """Cache hit %, connection usage and query efficiency per step; zero denominators give null."""
    inc = (counter_rate(points.where(F.col("metric").isin(*DB_COUNTERS)), step_seconds)
           .select("hour", "metric", F.col("increase").alias("v"), F.lit("counter").alias("_k")))
    gauges = (points.where(F.col("metric").isin(*DB_GAUGES) & usable("value"))
              .select(bucket("ts", step_seconds).alias("hour"), "metric", F.col("value").alias("v"),
                      F.lit("gauge").alias("_k")))
    both = inc.unionByName(gauges)
    aggs = [F.sum(F.when(F.col("metric") == m, F.col("v"))).alias(s) for m, s in DB_COUNTERS.items()]
    aggs += [F.max(F.when(F.col("metric") == m, F.col("v"))).alias(s) for m, s in DB_GAUGES.items()]
    wide = both.groupBy("hour").agg(*aggs)

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den.isNotNull() & (den != 0), num / den)

    return wide.select(
        "hour",
        ratio(100 * F.col("hit"), F.col("hit") + F.col("read")).alias("cache_hit_pct"),
        ratio(F.col("conn"), F.col("max_conn")).alias("conn_usage"),
        ratio(F.col("fetched"), F.col("returned")).alias("efficiency"))
