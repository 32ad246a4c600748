"""Reports that combine several tables: sales, companions, sessions, self time, flag impact and the alert board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.quantiles import exact_quantiles
from shoplens.functions.ranking import top_k_per_group
from shoplens.functions.sequence import running_by_sequence
from shoplens.functions.series import label, usable
from shoplens.functions.time import HOUR, MINUTE, bucket, bucket_micros, duration_ms, ns_to_micros, ns_to_ts, utc_day
from shoplens.operators.cluster import pod_crash_summary
from shoplens.operators.ledger import Ledger
from shoplens.operators.traces import SPAN_KEY, attr, dedupe_spans, dns_error_rate, latency_percentiles, normalized_name
from shoplens.session import materialize

# Children of one parent are swept in stretches of this length, so a parent with
# very many children is spread over tasks.
SWEEP_NS = MINUTE * 1_000_000_000


# ---------------------------------------------------------------- sales

def sales_report(ledger: Ledger, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Orders, units and revenue in euros per UTC day and product category.

    A line counts in every category of its product, and under null if the
    product is unknown or has none. Lines without a known currency are
    counted in ``unpriced`` and add no revenue.
    """
    categories = F.array_distinct(F.array_compact("categories"))
    known = products.select(F.col("id").alias("product_id"), F.when(F.size(categories) > 0, categories).alias("categories"))
    lines = (ledger.orderitem.join(ledger.order.select("order_id", utc_day("arrived").alias("day")), "order_id")
             .join(known, "product_id", "left")
             .join(rates.withColumnRenamed("currency_code", "item_cost_currency_code"), "item_cost_currency_code", "left"))
    quantity = F.coalesce("quantity", F.lit(0)).cast("bigint")
    cost = F.coalesce("item_cost_units", F.lit(0)) + F.coalesce("item_cost_nanos", F.lit(0)) / F.lit(1e9)
    return (lines.select("order_id", "day", quantity.alias("quantity"), (quantity * cost / F.col("per_eur")).alias("revenue"),
                         F.explode_outer("categories").alias("category"))
            .groupBy("day", "category")
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("quantity").alias("units"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue_eur"),
                 F.count_if(F.col("revenue").isNull()).alias("unpriced")))


def product_companions(ledger: Ledger, k: int = 5) -> DataFrame:
    """The ``k`` products most often ordered together with each product.

    ``lift`` compares how often two products meet with how often they would
    by chance. Pairs are counted once and then read in both directions.
    """
    held = ledger.orderitem.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    other = held.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = (held.join(other, "order_id").where(F.col("product_id") < F.col("companion_id"))
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("together")))
    pairs = materialize(pairs, "product-pairs")
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"),
                                          F.col("product_id").alias("companion_id"), "together"))
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    both = both.join(sold.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders")),
                     "companion_id")
    best = top_k_per_group(both, k, ["product_id"],
                           [F.col("together").desc(), F.col("companion_orders"), F.col("companion_id")])
    lift = F.col("together") * F.lit(float(ledger.order.count())) / (F.col("orders") * F.col("companion_orders"))
    return best.join(sold, "product_id").select("product_id", "rank", "companion_id", "together", lift.alias("lift"))


# ---------------------------------------------------------------- sessions

def session_funnel(spans: DataFrame) -> DataFrame:
    """Sessions per day that viewed a product, then filled a cart, then placed an order.

    Every step is a minimum or maximum over a session's requests, which
    copies of a span don't change, so spans need no de-duplication and a busy
    session is combined before it is shuffled.
    """
    path, method = attr("url.path"), attr("http.request.method")
    start = F.col("start_ns")
    requests = (spans.where(F.col("parent_span_id").isNull())
                .select(attr("session.id").alias("session"),
                        F.coalesce(attr("synthetic_request") == "true", F.lit(False)).alias("synthetic"), "start_ns",
                        F.startswith(path, F.lit("/api/products/")).alias("view"),
                        ((method == "POST") & (path == "/api/cart")).alias("cart"),
                        ((method == "POST") & (path == "/api/checkout")
                         & (attr("http.response.status_code") == "200")).alias("order"))
                .where(F.col("session").isNotNull()))
    keys = ["session", "synthetic"]
    sessions = requests.groupBy(*keys).agg(
        F.min(start).alias("first"), F.min(F.when(F.col("view"), start)).alias("first_view"),
        F.max(F.when(F.col("order"), start)).alias("last_order"))
    carts = (requests.where("cart").join(sessions.select(*keys, "first_view"), keys)
             .where(start >= F.col("first_view")).groupBy(*keys).agg(F.min(start).alias("first_cart")))
    steps = sessions.join(carts, keys, "left")
    return (steps.groupBy(utc_day(ns_to_ts("first")).alias("day"), "synthetic")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("first_view").alias("viewed"),
                 F.count("first_cart").alias("carted"),
                 F.count_if(F.col("last_order") >= F.col("first_cart")).alias("ordered"))
            .withColumn("conversion", F.col("ordered") / F.col("sessions")))


# ---------------------------------------------------------------- self time

def covered_time(spans: DataFrame) -> DataFrame:
    """Nanoseconds of each parent span that its children cover, overlaps counted once."""
    parents = spans.select("trace_id", F.col("span_id").alias("parent_span_id"),
                           F.col("start_ns").alias("from"), F.col("end_ns").alias("to"))
    inside = (spans.where(F.col("parent_span_id") != F.col("span_id"))
              .select("trace_id", "parent_span_id", "start_ns", "end_ns").join(parents, ["trace_id", "parent_span_id"])
              .select("trace_id", "parent_span_id", F.greatest("start_ns", "from").alias("begin"),
                      F.least("end_ns", "to").alias("end"))
              .where(F.col("end") > F.col("begin"))
              .groupBy("trace_id", "parent_span_id", "begin").agg(F.max("end").alias("end")))
    swept = running_by_sequence(inside, ["trace_id", "parent_span_id"], "begin",
                                max_before={"reached": F.col("end")}, chunk_size=SWEEP_NS)
    new = F.greatest(F.col("end") - F.greatest("begin", "reached"), F.lit(0))
    return swept.groupBy("trace_id", F.col("parent_span_id").alias("span_id")).agg(F.sum(new).alias("covered"))


def self_time(spans: DataFrame) -> DataFrame:
    """Per endpoint and service: traces, spans, and time outside the calls that a span waits for.

    The endpoint is the normalized name of the trace's root span. Spans are
    summed per trace and service before they meet their root, so a runaway
    trace joins as a few rows.
    """
    s = materialize(dedupe_spans(spans, F.col("end_ns") >= F.col("start_ns"))
                    .select(*SPAN_KEY, "parent_span_id", "service_name", "name", "start_ns", "end_ns"), "self-time-spans")
    own = F.col("end_ns") - F.col("start_ns") - F.coalesce("covered", F.lit(0))
    per_trace = (s.join(covered_time(s), SPAN_KEY, "left").groupBy("trace_id", "service_name")
                 .agg(F.count(F.lit(1)).alias("spans"), F.sum(own).alias("own")))
    roots = (s.where(F.col("parent_span_id").isNull()).groupBy("trace_id")
             .agg(normalized_name(F.min(F.struct("span_id", "name"))["name"]).alias("endpoint")))
    grouped = (per_trace.join(roots, "trace_id", "left").groupBy("endpoint", "service_name")
               .agg(F.count(F.lit(1)).alias("traces"), F.sum("spans").alias("spans"), F.sum("own").alias("own")))
    total = F.sum("own").over(Window.partitionBy("endpoint"))
    return grouped.select("endpoint", "service_name", "traces", "spans", (F.col("own") / F.lit(1e6)).alias("self_ms"),
                          F.when(total != 0, F.col("own") / total).alias("share"))


# ---------------------------------------------------------------- feature flags

def flag_value_changes(flag_changes: DataFrame) -> DataFrame:
    """Rows at which a flag's value differs from the one before: flag, ts, from_value, to_value.

    The value is the default variant's while the flag is enabled, else null.
    A flag's first row sets its value and is no change.
    """
    value = F.when(F.col("state") == "ENABLED", F.try_element_at("variants", F.col("default_variant")))
    settled = (flag_changes.groupBy("flag", "ts")
               .agg(F.max(F.struct("default_variant", "state", value.alias("value")))["value"].alias("to_value")))
    history = Window.partitionBy("flag").orderBy("ts")
    return (settled.withColumn("from_value", F.lag("to_value").over(history))
            .withColumn("n", F.row_number().over(history))
            .where((F.col("n") > 1) & ~F.col("from_value").eqNullSafe(F.col("to_value"))).drop("n"))


def flag_impact(flag_changes: DataFrame, spans: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Traffic, error rate and p95 latency of every service before and after each flag change.

    Spans meet changes by time bucket. Those near no change go first, then
    copies of a span: a span near several changes is still one row there.
    """
    changes = materialize(flag_value_changes(flag_changes), "flag-changes")
    length = window_seconds * 1_000_000
    at = F.unix_micros("ts")
    near = F.explode(F.array(*[bucket_micros(at + F.lit(k * length), window_seconds) for k in (-1, 0, 1)]))
    windows = changes.select("flag", "ts", near.alias("near"))
    started = ns_to_micros("start_ns")
    s = (spans.where(F.col("service_name").isNotNull())
         .select(*SPAN_KEY, F.col("service_name").alias("service"), "status_code", started.alias("started"),
                 duration_ms().alias("d"), bucket_micros(started, window_seconds).alias("bucket")))
    within = ((F.col("bucket") == F.col("near")) & (F.col("started") >= at - F.lit(length))
              & (F.col("started") < at + F.lit(length)))
    met = (dedupe_spans(s.join(windows, within, "left_semi")).join(windows, within)
           .select("flag", "ts", "service", (F.col("started") >= at).alias("after"), "status_code", "d"))
    met = materialize(met, "flag-windows")
    keys = ["flag", "ts", "service"]
    stats = met.groupBy(*keys, "after").agg(F.count(F.lit(1)).alias("spans"),
                                            (F.count_if(F.col("status_code") == "ERROR") / F.count(F.lit(1))).alias("error_rate"))
    slow = exact_quantiles(met, [*keys, "after"], "d", {"p95": 0.95})
    # Null-safe, as plain equality would filter one of the two joins in the quantiles, and they couldn't share a shuffle.
    sides = stats.join(slow, [stats[k].eqNullSafe(slow[k]) for k in (*keys, "after")]).select(stats["*"], "p95")

    def side(column: str, after: bool) -> Column:
        return F.max(F.when(F.col("after") == after, F.col(column)))

    measured = sides.groupBy(*keys).agg(*[
        (F.coalesce(side(c, after), F.lit(0)) if c == "spans" else side(c, after)).alias(f"{c}_{name}")
        for c in ("spans", "error_rate", "p95") for name, after in (("before", False), ("after", True))])
    return measured.join(changes, ["flag", "ts"]).select(
        *keys, "from_value", "to_value", "spans_before", "spans_after", "error_rate_before", "error_rate_after",
        "p95_before", "p95_after")


# ---------------------------------------------------------------- alert board

def alert_board(spans: DataFrame, points: DataFrame, cluster_objects: DataFrame) -> DataFrame:
    """Every window in which a runbook trigger is in breach, and since when.

    Latency and name-resolution triggers are judged per service and minute,
    kills and crash loops per pod and five minutes, restarts per pod and ten.
    ``cluster_objects`` are flattened watch records.
    """
    named = spans.where(F.col("service_name").isNotNull())
    latency = latency_percentiles(named, MINUTE)
    dns = dns_error_rate(named, MINUTE, ["service_name"])
    pods = pod_crash_summary(cluster_objects, 5 * MINUTE)
    restarts = (points.where((F.col("metric") == "pod_container_restarts") & usable("value"))
                .groupBy(label("k8s_pod_name").alias("pod"), bucket("ts", 10 * MINUTE).alias("hour"))
                .agg((F.max("value") - F.min("value")).alias("more")).where(F.col("pod").isNotNull()))

    def rule(name: str, severity: str, minutes: int, value: Column, breach: Column) -> Column:
        fired = F.struct(F.lit(name).alias("rule"), F.lit(severity).alias("severity"), F.lit(minutes).alias("minutes"),
                         value.cast("double").alias("value"))
        return F.when(breach, fired)

    def fired(measures: DataFrame, subject: str, *rules: Column) -> DataFrame:
        return (measures.select(F.col(subject).alias("subject"), F.col("hour").alias("window_start"),
                                F.explode(F.array_compact(F.array(*rules))).alias("r"))
                .select("subject", "window_start", "r.*"))

    breaches = (
        fired(latency, "service_name",
              rule("tail_latency", "warning", 1, F.col("p99"), (F.col("p99") > 3000) & (F.col("p50") < 500)),
              rule("latency_variance", "warning", 1, F.col("stddev_ms"), F.col("stddev_ms") > 1500))
        .unionByName(fired(dns, "service_name", rule("dns_partial", "warning", 1, F.col("rate"), F.col("partial"))))
        .unionByName(fired(pods, "pod",
                           rule("oom_kill", "critical", 5, F.col("oom_kills"), F.col("oom_kills") > 0),
                           rule("crash_loop", "critical", 5, F.col("backoffs"),
                                (F.col("backoffs") > 0) & (F.col("max_restarts") > 5))))
        .unionByName(fired(restarts, "pod", rule("restart_rate", "warning", 10, F.col("more"), F.col("more") > 3))))
    # Windows of an unbroken run lie one window length apart: their number minus their place is the same.
    by_time = Window.partitionBy("rule", "subject").orderBy("window_start")
    number = (F.unix_timestamp("window_start") / (F.col("minutes") * 60)).cast("bigint")
    runs = breaches.withColumn("run", number - F.row_number().over(by_time))
    since = F.min("window_start").over(Window.partitionBy("rule", "subject", "run"))
    return runs.select("rule", "subject", "window_start", "severity", "value", since.alias("since"))
