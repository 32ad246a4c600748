"""Span and trace analytics.

Every operator first keeps one row per ``(trace_id, span_id)``: exporters may
send a span twice and the copies are identical. Joins between spans always
use ``(trace_id, span_id)`` as the key, which spreads even a runaway trace
across all tasks; per-trace results use partial aggregation, so a huge trace
is combined map-side before its single reducer sees it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import histogram as H
from shoplens.functions import text as T
from shoplens.functions.quantiles import exact_quantiles
from shoplens.functions.ranking import top_k, top_k_per_group
from shoplens.functions.time import HOUR, MINUTE, duration_ms, ns_bucket, ns_to_ts
from shoplens.session import checkpoint_dir, materialize

SPAN_KEY = ["trace_id", "span_id"]


def dedupe_spans(spans: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per ``(trace_id, span_id)``; re-exported copies are identical.

    Because copies are identical, a row filter ``where`` keeps or drops all
    copies of a span alike, so it runs before the de-duplication: it reaches
    the scan and cuts what the de-duplication shuffles.
    """
    if where is not None:
        spans = spans.where(where)
    return spans.dropDuplicates(SPAN_KEY)


def attr(key: str, col: str = "attributes") -> Column:
    return F.try_element_at(F.col(col), F.lit(key))


# ---------------------------------------------------------------- names

# Name rules applied in order before aggregation: strip the query string,
# then collapse product pages to one templated name.
PRODUCT_PATH_PATTERN = r"^GET /api/products/[^/]+$"
PRODUCT_PATH_TEMPLATE = "GET /api/products/{productId}"


def normalized_name(name: Column) -> Column:
    stripped = F.substring_index(name, "?", 1)
    return F.when(stripped.rlike(PRODUCT_PATH_PATTERN), F.lit(PRODUCT_PATH_TEMPLATE)).otherwise(stripped)


def span_name_normalize(spans: DataFrame) -> DataFrame:
    """Each span's name as given and normalized (query stripped, product ids templated)."""
    return dedupe_spans(spans).select(*SPAN_KEY, "name", normalized_name(F.col("name")).alias("normalized"))


# ---------------------------------------------------------------- span metrics

def span_metrics(spans: DataFrame, step_seconds: int = MINUTE,
                 bounds_ms: list[float] = H.MS_BOUNDS) -> DataFrame:
    """Calls, duration sum and cumulative duration buckets per step, service,
    normalized name, kind and status.

    The bucket counts are plain conditional counts, so the whole table is one
    partially aggregated ``groupBy``; it is the mergeable form every latency
    dashboard and alert reads.
    """
    s = dedupe_spans(spans)
    d = duration_ms()
    return (s.groupBy(ns_bucket("start_ns", step_seconds).alias("bucket"), "service_name",
                      normalized_name(F.col("name")).alias("span_name"), "kind", "status_code")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum(d).alias("duration_sum_ms"),
                 F.array(*H.cumulative_counts(d, bounds_ms)).alias("buckets")))


def merged_bucket_quantile(metrics: DataFrame, group_cols: list[str], q: float,
                           bounds_ms: list[float] = H.MS_BOUNDS, out: str = "p_ms") -> DataFrame:
    """Sum span-metric buckets over everything but ``group_cols`` and apply the quantile rule."""
    n = len(bounds_ms) + 1
    agg = metrics.groupBy(*group_cols).agg(
        F.sum("calls").alias("calls"),
        *[F.sum(F.get(F.col("buckets"), i)).alias(f"_b{i}") for i in range(n)])
    cum = F.array(*[F.col(f"_b{i}") for i in range(n)])
    return agg.select(*group_cols, "calls",
                      H.quantile(cum, H.bounds_literal(bounds_ms), q).alias(out))


def worst_p95_services(metrics: DataFrame, k: int = 7, q: float = 0.95,
                       bounds_ms: list[float] = H.MS_BOUNDS) -> DataFrame:
    """The ``k`` services with the largest merged-histogram p95, ranked."""
    per_service = merged_bucket_quantile(metrics.where(F.col("service_name").isNotNull()),
                                         ["service_name"], q, bounds_ms, "p95_ms")
    ranked = top_k(per_service, k, [F.col("p95_ms").desc_nulls_last(), F.col("service_name").asc()])
    return ranked.select("service_name", "p95_ms", "calls", "rank")


def histogram_buckets(spans: DataFrame, step_seconds: int = HOUR,
                      bounds_s: list[float] = H.SECONDS_BOUNDS) -> DataFrame:
    """Cumulative, upper-inclusive duration histogram in seconds per service and step.

    One row per bound plus +Inf for every group; ``sum_s`` repeats on each row.
    """
    s = dedupe_spans(spans)
    v = (F.col("end_ns") - F.col("start_ns")) / F.lit(1e9)
    les = F.array(*[F.lit(float(b)) for b in bounds_s], F.lit(float("inf")))
    grouped = s.groupBy("service_name", ns_bucket("start_ns", step_seconds).alias("hour")).agg(
        F.array(*H.cumulative_counts(v, bounds_s)).alias("_counts"), F.sum(v).alias("sum_s"))
    return grouped.select("service_name", "hour", "sum_s",
                          F.inline(F.arrays_zip(les.alias("le"), F.col("_counts").alias("count")))
                          ).select("service_name", "hour", "le", "count", "sum_s")


def latency_heatmap(spans: DataFrame, step_seconds: int = HOUR,
                    bounds_ms: list[float] = H.MS_BOUNDS) -> DataFrame:
    """Span counts per step and latency band (the smallest bound the duration fits)."""
    s = dedupe_spans(spans)
    return (s.groupBy(ns_bucket("start_ns", step_seconds).alias("hour"),
                      H.band(duration_ms(), bounds_ms).alias("band"))
            .agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- latency statistics

def latency_percentiles(spans: DataFrame, step_seconds: int = HOUR) -> DataFrame:
    """Exact count, p50, p95, p99, max and sample standard deviation per service and step."""
    s = dedupe_spans(spans).select(
        "service_name", ns_bucket("start_ns", step_seconds).alias("hour"), duration_ms().alias("d"))
    # Written once: the statistics and each step of the quantiles read it.
    s = materialize(s, "latency-spans")
    keys = ["service_name", "hour"]
    stats = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("d").alias("max_ms"),
                                 F.stddev_samp("d").alias("stddev_ms"))
    qs = exact_quantiles(s, keys, "d", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    joined = stats.join(qs, [stats[k].eqNullSafe(qs[k]) for k in keys])
    return joined.select(stats["service_name"], stats["hour"], "n", "p50", "p95", "p99", "max_ms",
                         "stddev_ms")


def endpoint_leaders(spans: DataFrame, k: int = 7, step_seconds: int = HOUR) -> DataFrame:
    """The ``k`` busiest, most failing and slowest endpoints of every step.

    An endpoint is a service with a normalized span name. Ties go by service and name.
    """
    endpoint = ["hour", "service_name", "name"]
    timed = dedupe_spans(spans, F.col("service_name").isNotNull()).select(
        ns_bucket("start_ns", step_seconds).alias("hour"), "service_name", normalized_name(F.col("name")).alias("name"), duration_ms().alias("ms"), "status_code")
    # Written once: the counts and each step of the quantiles read it.
    timed = materialize(timed, "endpoint-spans")
    counts = timed.groupBy(*endpoint).agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status_code") == "ERROR").alias("errors"))
    values = F.array(*[F.struct(F.lit(c).alias("ranking"), F.col(c).cast("double").alias("value")) for c in ("calls", "errors")])
    counted = counts.select(*endpoint, F.explode(values).alias("v")).select(*endpoint, "v.*").where(F.col("value") > 0)
    slow = exact_quantiles(timed, endpoint, "ms", {"value": 0.95}).select(*endpoint, F.lit("p95").alias("ranking"), "value")
    order = [F.col("value").desc(), F.col("service_name"), F.col("name")]
    return top_k_per_group(counted.unionByName(slow), k, ["hour", "ranking"], order).select("hour", "ranking", "rank", "service_name", "name", "value")


def latency_percentiles_approx(spans: DataFrame, step_seconds: int = HOUR,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95, p99 with exact count and max, in one mergeable aggregate.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries map-side, so memory stays flat however large a group is.
    Its rank error is at most ``n / accuracy``.
    """
    s = dedupe_spans(spans).select(
        "service_name", ns_bucket("start_ns", step_seconds).alias("hour"), duration_ms().alias("d"))
    agg = s.groupBy("service_name", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        F.max("d").alias("max_ms"))
    return agg.select("service_name", "hour", "n", F.get("_q", 0).alias("p50"),
                      F.get("_q", 1).alias("p95"), F.get("_q", 2).alias("p99"), "max_ms")


def success_ratio(spans: DataFrame, step_seconds: int = HOUR, strict_ok: bool = False) -> DataFrame:
    """Share of spans that did not fail per service and step.

    A span succeeds unless its status is ERROR (services that only set a
    status on failure leave successes UNSET); ``strict_ok`` counts only OK.
    """
    ok = (F.col("status_code") == "OK") if strict_ok else (F.col("status_code") != "ERROR")
    agg = dedupe_spans(spans).groupBy(
        "service_name", ns_bucket("start_ns", step_seconds).alias("hour")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("ok"))
    return agg.withColumn("ratio", F.col("ok") / F.col("total"))


def dns_error_rate(spans: DataFrame, step_seconds: int = HOUR, by: Sequence[str] = ()) -> DataFrame:
    """Share of HTTP or RPC spans whose error text has name-resolution wording, per step and column in ``by``.

    Spans that are neither HTTP nor RPC stay out of the denominator.
    """
    eligible = (F.map_contains_key("attributes", F.lit("rpc.system"))
                | F.map_contains_key("attributes", F.lit("http.request.method")))
    dns = T.has_dns_wording(F.col("status_message")) | T.has_dns_wording(attr("error.message"))
    # Judged before the de-duplication, which then moves a flag instead of texts and attributes.
    s = dedupe_spans(spans.withColumn("_dns", dns), F.coalesce(eligible, F.lit(False)))
    agg = (s
           .groupBy(*by, ns_bucket("start_ns", step_seconds).alias("hour"))
           .agg(F.count(F.lit(1)).alias("eligible"), F.count_if("_dns").alias("dns_errors")))
    rate = F.col("dns_errors") / F.col("eligible")
    return agg.withColumn("rate", rate).withColumn("partial", rate.between(0.2, 0.8))


def http_status_rates(spans: DataFrame, step_seconds: int = MINUTE) -> DataFrame:
    """Accepted (200), rate-limited (429) and failed (>= 500) root requests per step."""
    s = dedupe_spans(spans, F.col("parent_span_id").isNull()
                     & F.coalesce(F.map_contains_key("attributes", F.lit("http.response.status_code")), F.lit(False)))
    return (s.withColumn("_status", F.expr("try_cast(try_element_at(attributes, 'http.response.status_code') as int)"))
            .groupBy(ns_bucket("start_ns", step_seconds).alias("minute"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("_status") == 200).alias("accepted"),
                 F.count_if(F.col("_status") == 429).alias("rate_limited"),
                 F.count_if(F.col("_status") >= 500).alias("failed")))


def span_health(spans: DataFrame) -> DataFrame:
    """Latency band, failure class and health score of every span."""
    s = dedupe_spans(spans)
    d = duration_ms()
    err = F.col("status_code") == "ERROR"
    text = T.error_text()
    band = F.when(d <= 100, "healthy").when(d <= 1000, "degraded").otherwise("critical")
    cls = (F.when(F.coalesce(F.lower(text).contains("too many clients"), F.lit(False)), "too_many_clients")
           .when(d > 30000, "lock").when(d > 1000, "slow").otherwise("other"))
    score = F.when((d < 100) & ~err, 100).when(d < 1000, 50).otherwise(0)
    return s.select(*SPAN_KEY, d.alias("duration_ms"), band.alias("band"), cls.alias("class"),
                    score.cast("int").alias("score"))


def slow_statements(spans: DataFrame, min_ms: float = 100.0, k: int = 10) -> DataFrame:
    """Top ``k`` database statements by longest duration among spans slower than ``min_ms``."""
    has_statement = F.coalesce(F.map_contains_key("attributes", F.lit("db.statement")), F.lit(False))
    s = (dedupe_spans(spans, has_statement & (duration_ms() > F.lit(min_ms)))
         .select(attr("db.statement").alias("statement"), duration_ms().alias("d")))
    stats = s.groupBy("statement").agg(F.count(F.lit(1)).alias("n"), F.max("d").alias("max_ms"))
    best = top_k(stats, k, [F.col("max_ms").desc(), F.col("statement").asc()])
    # Exact p95 only for the k survivors: a semi join keeps the sort small.
    chosen = s.join(F.broadcast(best.select("statement")), "statement", "left_semi")
    qs = exact_quantiles(chosen, ["statement"], "d", {"p95": 0.95})
    return best.join(qs, "statement").select("statement", "n", "p95", "max_ms", "rank")


def event_breakdown(spans: DataFrame, step_seconds: int = HOUR) -> DataFrame:
    """Span counts per step, service, status and error message; null is its own group."""
    return (dedupe_spans(spans)
            .groupBy(ns_bucket("start_ns", step_seconds).alias("hour"), "service_name", "status_code",
                     attr("error.message").alias("error_message"))
            .agg(F.count(F.lit(1)).alias("n")))


def event_filter(spans: DataFrame, condition: Column, start=None, end=None,
                 columns: list[str] | None = None) -> DataFrame:
    """Spans matching ``condition`` (see ``functions.predicates``) with start in ``[start, end)``."""
    # Limits in the column's own unit reach the scan.
    for limit, within in ((start, Column.__ge__), (end, Column.__lt__)):
        if limit is not None:
            condition = within(F.col("start_ns"), F.unix_micros(F.lit(limit).cast("timestamp")) * 1000) & condition
    s = dedupe_spans(spans, condition)
    return s.select(*(columns or ["trace_id", "span_id", "service_name", "name"]))


# ---------------------------------------------------------------- attributes

def _attribute_entries(spans: DataFrame) -> DataFrame:
    return dedupe_spans(spans).select(F.explode("attributes").alias("key", "value"))


def attribute_profile(spans: DataFrame) -> DataFrame:
    """Attribute keys with the number of spans having them, fill rate and exact cardinality."""
    s = dedupe_spans(spans)
    total = s.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    per_key = (s.select(F.explode("attributes").alias("key", "value"))
               .groupBy("key").agg(F.count(F.lit(1)).alias("spans"),
                                   F.count_distinct("value").alias("distinct_values"))
               .withColumn("_one", F.lit(1)))
    return (per_key.join(F.broadcast(total), "_one")
            .select("key", "spans", (F.col("spans") / F.col("_total")).alias("fill_rate"),
                    "distinct_values"))


def attribute_cardinality_approx(spans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct values per attribute key (HyperLogLog++), exact span counts."""
    return (_attribute_entries(spans).groupBy("key")
            .agg(F.count(F.lit(1)).alias("spans"),
                 F.approx_count_distinct("value", rsd).alias("distinct_values")))


# ---------------------------------------------------------------- trace structure

def _parents(s: DataFrame) -> DataFrame:
    """Span ids renamed to join children on ``(trace_id, parent_span_id)``."""
    return s.select("trace_id", F.col("span_id").alias("parent_span_id"))


def service_graph(spans: DataFrame) -> DataFrame:
    """Caller-to-callee service edges with call and error counts."""
    s = dedupe_spans(spans)
    parents = s.select("trace_id", F.col("span_id").alias("parent_span_id"),
                       F.col("service_name").alias("client"))
    edges = s.join(parents, ["trace_id", "parent_span_id"]).select(
        "client", F.col("service_name").alias("server"), "status_code")
    return (edges.where(F.col("client").isNotNull() & F.col("server").isNotNull()
                        & (F.col("client") != F.col("server")))
            .groupBy("client", "server")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("status_code") == "ERROR").alias("errors")))


def trace_durations(spans: DataFrame) -> DataFrame:
    """Per trace: spans, services, root name, start, wall-clock duration, errors and orphans."""
    s = dedupe_spans(spans)
    orphans = (s.where(F.col("parent_span_id").isNotNull())
               .join(_parents(s), ["trace_id", "parent_span_id"], "left_anti")
               .groupBy("trace_id").agg(F.count(F.lit(1)).alias("orphans")))
    root = F.when(F.col("parent_span_id").isNull(), F.struct("span_id", "name"))
    per_trace = s.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_distinct("service_name").alias("services"),
        F.min(root).alias("_root"),
        F.min("start_ns").alias("start_ns"),
        F.max("end_ns").alias("_end"),
        F.count_if(F.col("status_code") == "ERROR").alias("errors"))
    return (per_trace.join(orphans, "trace_id", "left")
            .select("trace_id", "spans", "services", F.col("_root.name").alias("root_name"),
                    "start_ns", ((F.col("_end") - F.col("start_ns")) / F.lit(1e6)).alias("duration_ms"),
                    "errors", F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans")))


def retention_trim(spans: DataFrame, max_traces: int = 25_000) -> DataFrame:
    """Every span of the newest ``max_traces`` traces (by latest span start); traces are kept whole."""
    # Copies of a span leave each trace's latest start unchanged, so only the kept spans are de-duplicated.
    newest = (spans.groupBy("trace_id").agg(F.max("start_ns").alias("_t"))
              .orderBy(F.col("_t").desc(), F.col("trace_id").desc()).limit(max_traces)
              .select("trace_id"))
    return dedupe_spans(spans.select("trace_id", "span_id").join(newest, "trace_id"))


def trace_search(spans: DataFrame, condition: Column, n: int = 20) -> DataFrame:
    """All spans of the ``n`` newest traces (by first span start) holding a span matching ``condition``."""
    # A minimum and a maximum are the same with or without copies; only the returned spans are de-duplicated.
    per_trace = spans.groupBy("trace_id").agg(F.min("start_ns").alias("_t"),
                                              F.max(condition.cast("int")).alias("_hit"))
    chosen = top_k(per_trace.where(F.col("_hit") == 1), n,
                   [F.col("_t").desc(), F.col("trace_id").desc()], "trace_rank").select("trace_id", "trace_rank")
    return dedupe_spans(spans.join(chosen, "trace_id")).select(
        "trace_id", "span_id", "service_name", "name", "status_code", "start_ns", "trace_rank")


def trace_dead_ends(spans: DataFrame) -> DataFrame:
    """Failed spans without children, classified as DNS failure, service down or other."""
    children = spans.where(F.col("parent_span_id").isNotNull()).select(
        "trace_id", F.col("parent_span_id").alias("span_id")).distinct()
    dead = dedupe_spans(spans, F.col("status_code") == "ERROR").join(children, SPAN_KEY, "left_anti")
    text = T.error_text()
    cause = F.when(T.has_dns_wording(text), "dns").when(T.has_ipv4(text), "service_down").otherwise("other")
    return dead.select(*SPAN_KEY, "service_name", text.alias("text"), cause.alias("cause"))


def trace_context_inherit(spans: DataFrame, session_key: str = "session.id",
                          synthetic_key: str = "synthetic_request") -> DataFrame:
    """Root, depth and inherited session id and synthetic flag of every span.

    Pointer jumping: each span keeps a pointer ``up`` into its ancestry and
    the values seen between itself and that pointer; each round replaces the
    pointer by the pointer's own pointer, doubling the distance covered, so a
    trace of depth D needs about log2(D) rounds, and spans that have arrived rest. Every round is an equi-join
    on ``(trace_id, span_id)`` and its result is checkpointed to the shared
    checkpoint folder, which bounds lineage and survives executor loss. A
    span whose parent is null or missing is a root. No path is longer than the
    trace has spans: what is unresolved once that distance is covered sits on
    or below a parent cycle and gets null root and depth.
    """
    s = dedupe_spans(spans).select(
        "trace_id", "span_id", "parent_span_id",
        attr(session_key).alias("_sess"), attr(synthetic_key).alias("_syn"))
    spark = s.sparkSession
    checkpoint_dir(spark)
    known = s.select("trace_id", F.col("span_id").alias("parent_span_id"), F.lit(True).alias("_has"))
    state = (s.join(known, ["trace_id", "parent_span_id"], "left")
             .select("trace_id", "span_id",
                     F.when(F.col("_has"), F.col("parent_span_id")).alias("up"),
                     F.when(F.col("_has"), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
                     F.when(F.col("_has"), F.lit(None).cast("string")).otherwise(F.col("span_id")).alias("root"),
                     "_sess", "_syn"))
    state = state.checkpoint(eager=True)
    going = F.col("up").isNotNull()
    settled, moving = state.where(~going), state.where(going)
    # Only traces with unresolved spans matter for how far there can be to go.
    sizes = state.groupBy("trace_id").agg(F.count(F.lit(1)).alias("n"), F.max(going).alias("open"))
    longest = sizes.where("open").agg(F.max("n")).first()[0] or 0
    for _ in range(int(longest).bit_length()):
        look = settled.unionByName(moving).select(
            "trace_id", F.col("span_id").alias("up"), F.col("up").alias("_up2"), F.col("dist").alias("_d2"),
            F.col("root").alias("_r2"), F.col("_sess").alias("_s2"), F.col("_syn").alias("_y2"))
        # Every pointer leads to a known span, so only the spans still on their way are joined and written.
        moved = (moving.join(look, ["trace_id", "up"])
                 .select("trace_id", "span_id", F.col("_up2").alias("up"), (F.col("dist") + F.col("_d2")).alias("dist"),
                         F.col("_r2").alias("root"), F.coalesce("_sess", "_s2").alias("_sess"), F.coalesce("_syn", "_y2").alias("_syn"))
                 ).checkpoint(eager=True)
        settled, moving = settled.unionByName(moved.where(~going)), moved.where(going)
        if moving.isEmpty():
            break
    state = settled.unionByName(moving)
    cyclic = F.col("up").isNotNull()
    return state.select(
        "trace_id", "span_id",
        F.when(cyclic, F.lit(None).cast("string")).otherwise(F.col("root")).alias("root_span_id"),
        F.when(cyclic, F.lit(None).cast("int")).otherwise(F.col("dist").cast("int")).alias("depth"),
        F.col("_sess").alias("session_id"),
        F.coalesce(F.col("_syn") == "true", F.lit(False)).alias("synthetic"))


def order_queue_lag(spans: DataFrame, publish_name: str = "orders publish") -> DataFrame:
    """Each order publish span with its deliveries, per-consumer counts and first queue delay.

    Consumers are pre-aggregated per parent before the join, so a message
    delivered many times joins as a single row.
    """
    s = dedupe_spans(spans, F.col("kind").isin("PRODUCER", "CONSUMER"))
    pubs = s.where((F.col("kind") == "PRODUCER") & (F.col("name") == publish_name)).select(
        "trace_id", "span_id", F.col("start_ns").alias("_pub_start"))
    cons = (s.where((F.col("kind") == "CONSUMER") & F.col("parent_span_id").isNotNull())
            .groupBy("trace_id", F.col("parent_span_id").alias("span_id"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(F.col("service_name") == "ledger").alias("ledger_deliveries"),
                 F.count_if(F.col("service_name") == "fraud").alias("fraud_deliveries"),
                 F.min("start_ns").alias("_first")))
    j = pubs.join(cons, SPAN_KEY, "left")
    deliveries = F.coalesce("deliveries", F.lit(0)).cast("bigint")
    return j.select(*SPAN_KEY, deliveries.alias("deliveries"),
                    F.coalesce("ledger_deliveries", F.lit(0)).cast("bigint").alias("ledger_deliveries"),
                    F.coalesce("fraud_deliveries", F.lit(0)).cast("bigint").alias("fraud_deliveries"),
                    ((F.col("_first") - F.col("_pub_start")) / F.lit(1e6)).alias("first_delay_ms"),
                    (deliveries == 0).alias("unconsumed"))


def trace_logs(spans: DataFrame, logs: DataFrame, slack_minutes: int = 20) -> DataFrame:
    """Per span, the logs of the same trace and span within ``slack`` of its time span.

    ``logs`` must carry ``time`` (record time, else observed time),
    ``trace_id``, ``span_id`` and ``severity_text``. The join is on the two
    ids, with the time window as a residual condition.
    """
    s = dedupe_spans(spans).select(
        *SPAN_KEY,
        (ns_to_ts(F.col("start_ns")) - F.expr(f"INTERVAL {slack_minutes} MINUTES")).alias("_lo"),
        (ns_to_ts(F.col("end_ns")) + F.expr(f"INTERVAL {slack_minutes} MINUTES")).alias("_hi"))
    lg = logs.select("trace_id", "span_id", "time", "severity_text")
    j = s.join(lg, SPAN_KEY).where((F.col("time") >= F.col("_lo")) & (F.col("time") <= F.col("_hi")))
    return j.groupBy(*SPAN_KEY).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.upper(F.col("severity_text")).isin("ERROR", "FATAL")).alias("errors"),
        F.min("time").alias("first_log"), F.max("time").alias("last_log"))


# ---------------------------------------------------------------- resources

DEPLOYMENT_SUFFIX = r"^(.*)-[a-z0-9]{6,10}-[a-z0-9]{5}$"
ORDINAL_SUFFIX = r"^(.*)-[0-9]+$"


def service_from_pod_name(pod: Column) -> Column:
    """Service name from a pod name: strip a deployment suffix, else an ordinal, else keep it."""
    return (F.when(pod.rlike(DEPLOYMENT_SUFFIX), F.regexp_extract(pod, DEPLOYMENT_SUFFIX, 1))
            .when(pod.rlike(ORDINAL_SUFFIX), F.regexp_extract(pod, ORDINAL_SUFFIX, 1))
            .otherwise(pod))


def service_from_pod(spans: DataFrame) -> DataFrame:
    """Fill a missing service name from the span's pod name."""
    s = dedupe_spans(spans)
    pod = attr("k8s.pod.name", "resource")
    derived = F.col("service_name").isNull() & pod.isNotNull()
    return s.select(*SPAN_KEY, pod.alias("pod"),
                    F.coalesce(F.col("service_name"), service_from_pod_name(pod)).alias("service"),
                    derived.alias("derived"))


def set_map_key(m: Column, key: str, value: Column, when: Column | None = None) -> Column:
    """``m`` with ``key`` set to ``value``; unchanged when ``when`` is false."""
    updated = F.map_concat(F.map_filter(m, lambda k, _v: k != F.lit(key)),
                           F.create_map(F.lit(key), value))
    return updated if when is None else F.when(when, updated).otherwise(m)


# Resource actions in order: (key, literal value) or (key, ("resource"|"column", source)).
DEFAULT_RESOURCE_ACTIONS = [
    ("deployment.environment", "production"),
    ("service.namespace", "shop"),
    ("host.name", ("resource", "k8s.pod.name")),
    ("service.name", ("column", "service_name")),
]


def resource_upsert(df: DataFrame, actions=DEFAULT_RESOURCE_ACTIONS, col: str = "resource") -> DataFrame:
    """Apply ordered set actions to a resource map; a missing source changes nothing."""
    m = F.coalesce(F.col(col), F.create_map().cast("map<string,string>"))
    for key, source in actions:
        if isinstance(source, tuple):
            kind, name = source
            if kind == "resource":
                present = F.coalesce(F.map_contains_key(F.col(col), F.lit(name)), F.lit(False))
                m = set_map_key(m, key, F.try_element_at(F.col(col), F.lit(name)), present)
            else:
                m = set_map_key(m, key, F.col(name), F.col(name).isNotNull())
        else:
            m = set_map_key(m, key, F.lit(source))
    return df.withColumn(col, m)


# ---------------------------------------------------------------- feature flags

def flag_asof(spans: DataFrame, flag_changes: DataFrame, flag: str, default: str = "0") -> DataFrame:
    """Tag each span with the value of ``flag`` in force at its start.

    The change in force is the latest at or before the span start (ties:
    greatest default variant, then greatest state); its value is
    ``variants[default_variant]`` when the flag is enabled and the variant
    exists, else ``default``. This is an as-of join on the flag and the
    minute, so the spans of one flag are spread over tasks.
    """
    from shoplens.functions.joins import asof_join

    s = dedupe_spans(spans).select(*SPAN_KEY, ns_to_ts("start_ns").alias("_start"), F.lit(flag).alias("flag"))
    changes = flag_changes.where(F.col("flag") == flag)
    enabled = F.col("state") == "ENABLED"
    value = F.when(enabled, F.try_element_at("variants", F.col("default_variant")))
    changes = changes.select("flag", F.col("ts").alias("_cts"), "default_variant", "state", value.alias("_value"))
    j = asof_join(s, changes, ["flag"], "_start", "_cts", ["_value"],
                  [F.col("default_variant"), F.col("state")], bucket_seconds=MINUTE)
    return j.select(*SPAN_KEY, F.coalesce(F.col("_value"), F.lit(default)).alias("value"))


# ---------------------------------------------------------------- trace assertions

def trace_assert(spans: DataFrame, rules: DataFrame, orders: DataFrame) -> DataFrame:
    """Check every trace against rules about the request that it serves.

    A rule (``rule_id``, ``path``, ``selector``, ``attribute``,
    ``json_path``, ``op``, ``expected``) is for traces whose root request
    path starts with ``path``. Its selector names attributes, or the columns
    ``name`` and ``kind``, that a span must carry. With an attribute, every
    selected span must pass the comparison, and one at least must be there;
    without, the number of selected spans must. A rule with a JSON path is
    about the orders of the trace (``orders``: trace_id, value as JSON text)
    and is for traces with an order only. A missing value passes no comparison.
    """
    s = dedupe_spans(spans)
    path = F.min(F.when(F.col("parent_span_id").isNull(), F.struct("span_id", attr("url.path").alias("path"))))["path"]
    roots = s.groupBy("trace_id").agg(path.alias("_path")).where(F.col("_path").isNotNull())
    facts = F.map_concat(F.map_filter(F.coalesce("attributes", F.create_map().cast("map<string,string>")),
                                      lambda k, _: ~k.isin("name", "kind")),
                         F.create_map(F.lit("name"), F.col("name"), F.lit("kind"), F.col("kind")))
    on_spans = rules.where(F.col("json_path").isNull())
    carried = F.forall(F.map_entries("selector"), lambda e: F.coalesce(
        F.try_element_at(F.col("_facts"), e["key"]) == e["value"], F.lit(False)))
    # The rules are few; spans meet them by condition, not by key.
    selected = (s.select("trace_id", facts.alias("_facts")).join(on_spans, carried)
                .select("trace_id", "rule_id", F.try_element_at("_facts", F.col("attribute")).alias("_actual"), "op", "expected"))
    applicable = (roots.join(rules, F.startswith("_path", "path"))
                  .select("trace_id", "rule_id", "attribute", "json_path", "op", "expected"))
    ordered = (applicable.where(F.col("json_path").isNotNull()).join(orders, "trace_id")
               .select("trace_id", "rule_id", F.call_function("get_json_object", F.col("value"), F.col("json_path")).alias("_actual"),
                       "op", "expected"))
    found = (selected.unionByName(ordered).groupBy("trace_id", "rule_id")
             .agg(F.count(F.lit(1)).alias("matched"), F.bool_and(_compared(F.col("_actual"))).alias("_all")))
    j = applicable.join(found, ["trace_id", "rule_id"], "left").where(F.col("json_path").isNull() | F.col("matched").isNotNull())
    matched = F.coalesce("matched", F.lit(0))
    counts = F.col("attribute").isNull() & F.col("json_path").isNull()
    passed = F.when(counts, _compared(matched.cast("string"))).otherwise(F.coalesce("_all", F.lit(False)))
    return j.select("trace_id", "rule_id", matched.alias("matched"), passed.alias("passed"))


def _compared(actual: Column) -> Column:
    """Whether ``actual`` stands in the relation ``op`` to ``expected``; ``>=`` compares numbers."""
    expected = F.col("expected")
    holds = (F.when(F.col("op") == "=", actual == expected).when(F.col("op") == "!=", actual != expected)
             .when(F.col("op") == "contains", F.contains(actual, expected))
             .when(F.col("op") == ">=", actual.try_cast("double") >= expected.try_cast("double")))
    return F.coalesce(holds, F.lit(False))
