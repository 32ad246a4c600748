"""Alert rules as rows of data, judged together over one long table of measures.

A measure is a number for a subject (a pod, a service) at a step of time. A
rule names one or more measures, the range each must lie in to be a breach,
and how long the breach must hold. All rules are judged in one pass: measures
meet the conditions that name them, and each rule's run of breaches follows
per subject. Steps without a measure are never made up, so a subject that
lives for an hour costs an hour's rows however long the range is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.series import label, usable
from shoplens.functions.time import HOUR, MINUTE, bucket, ceil_bucket, duration_ms, ns_bucket
from shoplens.operators.cluster import pod_crash_summary
from shoplens.operators.metrics import counter_deltas, growth_rate
from shoplens.operators.traces import attr, dedupe_spans, dns_error_rate, http_status_rates, latency_percentiles


@dataclass(frozen=True)
class Condition:
    """``measure`` breaches ``rule`` while it is above ``above`` and below ``below``, where they are set.

    A rule with several conditions is breached when all are. A breach is
    pending until it has lasted ``hold`` steps of ``step`` seconds.
    """
    rule: str
    measure: str
    above: float | None = None
    below: float | None = None
    hold: int = 0
    step: int = MINUTE


@dataclass(frozen=True)
class Part:
    """A metric that a measure divides (``over``) or divides by (``under``), over a trailing window of minutes.

    ``state`` restricts a metric to series with this label state.
    """
    measure: str
    metric: str
    over: bool
    under: bool = False
    window: int = 1
    state: str | None = None


POD_PARTS = [
    Part("memory use", "container_memory_utilization", over=True),
    Part("gc pause ms", "process_gc_pause_ms_total", over=True),
    Part("cache hit ratio", "db_blocks_hit_total", over=True, under=True, window=5),
    Part("cache hit ratio", "db_blocks_read_total", over=False, under=True, window=5),
    Part("connection use", "db_connections", over=True),
    Part("connection use", "db_max_connections", over=False, under=True),
    Part("query efficiency", "db_rows_fetched_total", over=True, window=5),
    Part("query efficiency", "db_rows_returned_total", over=False, under=True, window=5),
    Part("disk use", "filesystem_usage_bytes", over=True, under=True, state="used"),
    Part("disk use", "filesystem_usage_bytes", over=False, under=True, state="free"),
]

POD_RULES = [
    Condition("memory", "memory use", above=0.9, hold=2),
    Condition("gc", "gc pause ms", above=500),
    Condition("cache", "cache hit ratio", below=0.85, hold=5),
    Condition("connections", "connection use", above=0.9),
    Condition("efficiency", "query efficiency", below=0.1),
    Condition("disk", "disk use", above=0.85),
]

SHOP_RULES = [
    Condition("rate_limited", "rate limited", above=50, hold=2),
    Condition("server_errors", "server errors", above=10, hold=2),
    Condition("tail_latency", "p99 ms", above=3000),
    Condition("tail_latency", "p50 ms", below=500),
    Condition("latency_variance", "stddev ms", above=1500),
    Condition("dns_partial", "dns error rate", above=0.2, below=0.8),
    Condition("table_lock", "hanging statements", above=5, hold=2),
    Condition("oom_kill", "oom kills", above=0, step=5 * MINUTE),
    Condition("pod_killed", "kills", above=0, step=5 * MINUTE),
    Condition("crash_loop", "back-offs", above=0, step=5 * MINUTE),
    Condition("crash_loop", "restarts", above=5, step=5 * MINUTE),
    Condition("database_growth", "growth per hour", above=500_000_000, step=HOUR),
]


def pod_measures(points: DataFrame, parts: list[Part], pod: str = "k8s_pod_name") -> DataFrame:
    """(measure, subject, t, value) each minute from metric points, however late or out of order they are.

    At minute t a part takes the points in (t - window, t]: of a gauge the
    largest value, of a counter (``_total``) the sum of its deltas. A measure
    with a part missing, or that would divide by zero, has no row.
    """
    spark = points.sparkSession
    needed = points.where(F.col("metric").isin(*{p.metric for p in parts}) & usable("value") & label(pod).isNotNull())
    counter = F.col("metric").endswith("_total")
    deltas = counter_deltas(needed.where(counter).withColumn("kind", F.lit("counter"))).select(
        "metric", F.map_from_entries("series").alias("labels"), "ts", F.col("delta").alias("value"))
    # A minute's points are reduced to one row before windows overlap.
    minutes = (needed.where(~counter).select("metric", "labels", "ts", "value").unionByName(deltas)
               .groupBy("metric", label("state").alias("state"), label(pod).alias("subject"), ceil_bucket("ts", MINUTE).alias("minute"))
               .agg(F.max("value").alias("largest"), F.sum("value").alias("summed")))
    table = F.broadcast(spark.createDataFrame(
        [(i, p.measure, p.metric, p.over, p.under, p.window, p.state) for i, p in enumerate(parts)],
        "part int, measure string, part_metric string, over boolean, under boolean, window int, part_state string"))
    sizes = {m: sum(p.measure == m for p in parts) for m in {p.measure for p in parts}}
    divided = {p.measure for p in parts if p.under}
    taken = (minutes.join(table, (F.col("metric") == F.col("part_metric")) & (F.col("part_state").isNull() | (F.col("state") == F.col("part_state"))))
             .select("part", "measure", "over", "under", "subject", "metric", "largest", "summed",
                     F.explode(F.transform(F.sequence(F.lit(0), F.col("window") - 1),
                                           lambda k: F.col("minute") + F.make_dt_interval(F.lit(0), F.lit(0), k))).alias("t"))
             .groupBy("part", "measure", "over", "under", "subject", "metric", "t").agg(F.max("largest").alias("largest"), F.sum("summed").alias("summed")))
    value = F.when(F.col("metric").endswith("_total"), F.col("summed")).otherwise(F.col("largest"))
    whole = taken.groupBy("measure", "subject", "t").agg(
        F.count(F.lit(1)).alias("parts"), F.sum(F.when(F.col("over"), value)).alias("over"), F.sum(F.when(F.col("under"), value)).alias("under"))
    complete = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("measure")] == F.col("parts")
    result = F.when(~F.col("measure").isin(*divided), F.col("over")).when(F.col("under") != 0, F.col("over") / F.col("under"))
    return whole.where(complete).select("measure", "subject", "t", result.alias("value")).where(F.col("value").isNotNull())


def long_measures(rows: DataFrame, subject: Column, t: str, **measures: str) -> DataFrame:
    """Columns of ``rows`` as (measure, subject, t, value); each keyword names a column, its value the measure."""
    each = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(column).cast("double").alias("value")) for column, name in measures.items()])
    return rows.select(subject.alias("subject"), F.col(t).alias("t"), F.explode(each).alias("m")).select("m.measure", "subject", "t", "m.value")


def shop_measures(spans: DataFrame, points: DataFrame, cluster_objects: DataFrame) -> DataFrame:
    """What SHOP_RULES judge: requests, latency and name resolution by minute, pods by five minutes, databases by hour.

    ``cluster_objects`` are flattened watch records.
    """
    named = spans.where(F.col("service_name").isNotNull())
    hanging = dedupe_spans(spans, (attr("db.system") == "postgresql") & (duration_ms() > 30_000)).groupBy(
        ns_bucket("start_ns", MINUTE).alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    growth = growth_rate(points).groupBy(label("service_name", F.map_from_entries("series"), "database").alias("database"), "hour").agg(
        F.max("growth_per_hour").alias("growth"))
    parts = [
        long_measures(http_status_rates(spans), F.lit("front end"), "minute", rate_limited="rate limited", failed="server errors"),
        long_measures(latency_percentiles(named, MINUTE), F.col("service_name"), "hour", p99="p99 ms", p50="p50 ms", stddev_ms="stddev ms"),
        long_measures(dns_error_rate(named, MINUTE, ["service_name"]), F.col("service_name"), "hour", rate="dns error rate"),
        long_measures(hanging, F.lit("database"), "minute", n="hanging statements"),
        long_measures(pod_crash_summary(cluster_objects, 5 * MINUTE), F.col("pod"), "hour",
                      oom_kills="oom kills", kills="kills", backoffs="back-offs", max_restarts="restarts"),
        long_measures(growth, F.col("database"), "hour", growth="growth per hour"),
    ]
    return reduce(DataFrame.unionByName, parts)


def rule_breaches(measures: DataFrame, conditions: list[Condition]) -> DataFrame:
    """(rule, subject, t, breach, hold, step) where every measure of a rule is there."""
    table = measures.sparkSession.createDataFrame(
        [(c.rule, c.measure, *(None if x is None else float(x) for x in (c.above, c.below)), c.hold, c.step, sum(d.rule == c.rule for d in conditions)) for c in conditions],
        "rule string, measure string, above double, below double, hold bigint, step bigint, needed int")
    met = F.coalesce(F.col("value") > F.col("above"), F.lit(True)) & F.coalesce(F.col("value") < F.col("below"), F.lit(True))
    judged = (measures.where(F.col("value").isNotNull() & F.col("subject").isNotNull()).join(F.broadcast(table), "measure")
              .groupBy("rule", "subject", "t", "hold", "step", "needed").agg(F.count(F.lit(1)).alias("found"), F.min(met).alias("breach")))
    return judged.where(F.col("found") == F.col("needed")).drop("found", "needed")


def rule_changes(measures: DataFrame, conditions: list[Condition]) -> DataFrame:
    """(rule, subject, t, from_state, to_state): one row a change of state, each subject starting from Normal.

    A breach is Pending until its unbroken run has held, then Firing. A rule is
    judged from the first to the last step at which any subject has its
    measures; a step at which a subject lacks them is NoData.
    """
    breaches = rule_breaches(measures, conditions)
    by_time = Window.partitionBy("rule", "subject").orderBy("t")
    at = F.unix_micros("t")
    step = F.col("step") * 1_000_000
    follows = F.coalesce(at - F.lag(at).over(by_time) == step, F.lit(False))
    begins = F.col("breach") & ~(follows & F.lag("breach").over(by_time))
    since = F.last(F.when(begins, at), ignorenulls=True).over(by_time)
    held = F.when(~F.col("breach"), "Normal").when(at - since >= F.col("hold") * step, "Firing").otherwise("Pending")
    states = breaches.select("*", follows.alias("follows"), held.alias("state"))
    ends = breaches.groupBy("rule").agg(F.min("t").alias("rule_first"), F.max("t").alias("rule_last"))
    states = (states.withColumn("before", F.lag("state").over(by_time)).withColumn("next", F.lead("t").over(by_time))
              .join(F.broadcast(ends), "rule"))

    def change(t: Column, old: Column, new: Column) -> Column:
        return F.struct(t.alias("t"), old.alias("from_state"), new.alias("to_state"))

    no_data, normal = F.lit("NoData"), F.lit("Normal")
    after = F.timestamp_micros(at + step)
    late = F.col("before").isNull() & (F.col("t") > F.col("rule_first"))
    # A gap is NoData from the step after its first side on; the other side comes out of NoData.
    old = F.when(F.col("before").isNull() & ~late, normal).when(F.col("follows"), F.col("before")).otherwise(no_data)
    gap = F.coalesce(F.col("next") > after, after <= F.col("rule_last"))
    changes = F.array(F.when(late, change(F.col("rule_first"), normal, no_data)),
                      F.when(old != F.col("state"), change(F.col("t"), old, F.col("state"))),
                      F.when(gap, change(after, F.col("state"), no_data)))
    return states.select("rule", "subject", F.explode(F.array_compact(changes)).alias("c")).select("rule", "subject", "c.*")


def table_locks(spans: DataFrame, db_log: DataFrame, slow_ms: float = 30_000, more_than: int = 5, hold: int = 2) -> DataFrame:
    """Minutes with hanging database statements or lock waits, and whether the table-lock alert fires in them.

    A minute is in breach while over ``more_than`` statements hang; every
    minute of an unbroken run of ``hold`` minutes or more fires. ``db_log`` are
    extracted database log lines.
    """
    statements = dedupe_spans(spans, (attr("db.system") == "postgresql") & (duration_ms() > slow_ms)).select(
        ns_bucket("start_ns", MINUTE).alias("minute"), duration_ms().alias("ms"), F.lit(None).cast("double").alias("wait_ms"), F.lit(None).cast("string").alias("object"))
    waits = db_log.where(F.col("lock_type").isNotNull() & F.col("ts").isNotNull()).select(
        bucket("ts", MINUTE).alias("minute"), F.lit(None).cast("double").alias("ms"), F.col("wait_ms").cast("double"), F.col("lock_object").alias("object"), F.lit(1).alias("line"))
    minutes = statements.withColumn("line", F.lit(0)).unionByName(waits).groupBy("minute").agg(
        F.count_if(F.col("line") == 0).alias("statements"), F.max("ms").alias("longest_ms"), F.count_if(F.col("line") == 1).alias("waits"),
        F.max("wait_ms").alias("max_wait_ms"), F.array_sort(F.collect_set("object")).alias("objects"))
    breach = minutes.where(F.col("statements") > more_than).select(F.col("minute").alias("at"), (F.unix_timestamp("minute") / MINUTE).cast("bigint").alias("number"))
    # Few minutes hold so many hanging statements, so one task orders them.
    run = F.col("number") - F.row_number().over(Window.orderBy("number"))
    firing = (breach.withColumn("run", run).withColumn("length", F.count(F.lit(1)).over(Window.partitionBy("run")))
              .where(F.col("length") >= hold).select("at", F.lit(True).alias("fires")))
    return minutes.join(firing, F.col("minute") == F.col("at"), "left").select(
        "minute", "statements", "longest_ms", "waits", "max_wait_ms", "objects", F.coalesce("fires", F.lit(False)).alias("firing"))
