"""Streaming jobs: order ledger and counter, span metrics, sliding quantiles, late samples,
live carts, alert transitions, database log files and catalog enrichment.

Each job takes an input stream (or folder), output and checkpoint
locations, runs what is available and returns the job's result table as a
batch DataFrame read from what the stream wrote.
"""

from __future__ import annotations

import io
import sys
import time

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shoplens.functions import histogram as H
from shoplens.functions.series import series_key
from shoplens.functions.time import MINUTE, duration_ms, ns_bucket, ns_to_ts, utc_day
from shoplens.operators import alerts as A
from shoplens.operators import commerce as C
from shoplens.operators import ledger as L
from shoplens.operators.traces import normalized_name
from shoplens.sources import logs as SL
from shoplens.sources import orders as O
from shoplens.streaming.common import earlier_batches, path_exists, run_available, write_batch


# ---------------------------------------------------------------- order topic

def stream_order_count(records: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Running count of consumed records, redeliveries and corrupt records included.

    The count is Spark's stateful aggregate, kept in the checkpoint; every
    batch rewrites the single result row.
    """
    spark = records.sparkSession
    counts = records.groupBy().agg(F.count(F.lit(1)).alias("records"))

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_path)

    run_available(counts, "stream_order_count", checkpoint, sink, "complete")
    if not path_exists(spark, out_path):
        return spark.createDataFrame([(0,)], "records bigint")
    return spark.read.parquet(out_path).select(F.col("records").cast("bigint"))


def stream_order_ledger(records: DataFrame, ledger_path: str, checkpoint: str) -> DataFrame:
    """Load the ledger from the topic stream, whatever the order in which its records arrive.

    Each micro-batch adds its first deliveries and rejected payloads to
    folders of its own, without reading the ledger; a batch replayed after a
    crash overwrites them. The earliest delivery of an order wins on reading.
    """
    spark = records.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        L.ledger_add_batch(O.order_ingest(batch), ledger_path, batch_id)

    run_available(records, "stream_order_ledger", checkpoint, sink)
    return L.order_view(L.read_ledger(spark, ledger_path))


# ---------------------------------------------------------------- spans

def _dedupe_new(batch: DataFrame, keys: list[str], seen_path: str, batch_id: int,
                day_col: str) -> DataFrame:
    """Rows of this batch whose key no earlier batch had; the batch's keys are recorded by day."""
    spark = batch.sparkSession
    # Kept, because every query on it would read the source and drop the repeats again.
    fresh = unique = batch.dropDuplicates(keys).persist()
    seen = earlier_batches(spark, seen_path, batch_id, unique.select(*keys, day_col).schema)
    if seen is not None:
        # Only the days this batch touches are read back (partition pruning);
        # a batch spans few days, so the list is small.
        days = [r[0] for r in unique.select(day_col).distinct().collect()]
        seen = seen.where(F.col(day_col).isin(days))
        fresh = unique.join(seen.select(*keys, day_col), [*keys, day_col], "left_anti").persist()
    write_batch(fresh.select(*keys, day_col), seen_path, batch_id, [day_col])
    if fresh is not unique:
        unique.unpersist()
    return fresh


SPAN_METRIC_KEYS = ["bucket", "service_name", "span_name", "kind", "status_code"]


def _summed_metrics(parts: DataFrame, n: int) -> DataFrame:
    merged = parts.groupBy(*SPAN_METRIC_KEYS).agg(F.sum("calls").alias("calls"), F.sum("duration_sum_ms").alias("duration_sum_ms"),
                                                  *[F.sum(F.get("buckets", i)).alias(f"_b{i}") for i in range(n)])
    return merged.select(*SPAN_METRIC_KEYS, "calls", "duration_sum_ms", F.array(*[F.col(f"_b{i}") for i in range(n)]).alias("buckets"))


def stream_span_metrics(spans: DataFrame, out_path: str, checkpoint: str,
                        bounds_ms: list[float] = H.MS_BOUNDS, lateness_minutes: int = 10) -> DataFrame:
    """Tumbling one-minute span metrics from the span stream, repeats counted once, nothing late dropped.

    A minute closes once spans ``lateness_minutes`` newer have arrived. It is
    then written once, to ``minutes``; what later spans add to it goes to
    ``revisions``. Minutes, revisions and what is still open add up to the
    metrics of all spans, whatever their order. Each micro-batch writes under
    its own id, from what it and earlier ones hold, so one that is run again
    changes nothing.
    """
    spark = spans.sparkSession
    seen_path, part_path = f"{out_path}/_seen", f"{out_path}/partials"
    # A micro-batch reads all columns of its stream, so only those in use are in it.
    keyed = spans.select("trace_id", "span_id", "service_name", "name", "kind", "status_code", "start_ns", "end_ns",
                         utc_day(ns_to_ts("start_ns")).alias("_day"))
    n = len(bounds_ms) + 1
    minute = ns_bucket("start_ns", MINUTE)

    def newest(rows: DataFrame, time: Column) -> int | None:
        return rows.agg(F.max(F.unix_micros(time))).first()[0]

    def closed_by(newest_us: int | None) -> Column:
        until = F.timestamp_micros(F.lit(newest_us)) - F.make_dt_interval(mins=F.lit(lateness_minutes))
        return F.coalesce(F.col("bucket") <= until, F.lit(False))

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = _dedupe_new(batch, ["trace_id", "span_id"], seen_path, batch_id, "_day")
        d = duration_ms()
        write_batch(fresh.groupBy(minute.alias("bucket"), "service_name",
                                  normalized_name(F.col("name")).alias("span_name"), "kind", "status_code").agg(
            F.count(F.lit(1)).alias("calls"), F.sum(d).alias("duration_sum_ms"),
            F.array(*H.cumulative_counts(d, bounds_ms)).alias("buckets")), part_path, batch_id)
        arrived = newest(fresh, minute)
        fresh.unpersist()
        parts = spark.read.parquet(part_path).where(F.col("batch_id") <= batch_id)
        before = newest(parts.where(F.col("batch_id") < batch_id), F.col("bucket"))
        now = max((us for us in (before, arrived) if us is not None), default=None)
        was_closed = closed_by(before)
        write_batch(_summed_metrics(parts.where(~was_closed & closed_by(now)), n), f"{out_path}/minutes", batch_id)
        write_batch(parts.where((F.col("batch_id") == batch_id) & was_closed).drop("batch_id"), f"{out_path}/revisions", batch_id)

    run_available(keyed, "stream_span_metrics", checkpoint, sink)
    # Each partial row went into a closed minute or a revision, or its minute is open: the partials alone hold all of them.
    return _summed_metrics(spark.read.parquet(part_path), n)


def stream_sliding_quantile(spans: DataFrame, out_path: str, checkpoint: str, q: float = 0.95,
                            range_minutes: int = 5, bounds_s: list[float] = H.SECONDS_BOUNDS) -> DataFrame:
    """Sliding p95 per route over ``range`` minutes, one window per minute, from root spans.

    Windows ``[m, m + range)`` are Spark's sliding ``window`` expression.
    Each micro-batch writes per-window bucket counts of its new spans; the
    result sums them and applies the histogram quantile rule.
    """
    spark = spans.sparkSession
    seen_path, part_path = f"{out_path}/_seen", f"{out_path}/partials"
    roots = (spans.where(F.col("parent_span_id").isNull())
             .select("trace_id", "span_id", "name", "start_ns", "end_ns", utc_day(ns_to_ts("start_ns")).alias("_day")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = _dedupe_new(batch, ["trace_id", "span_id"], seen_path, batch_id, "_day")
        v = (F.col("end_ns") - F.col("start_ns")) / F.lit(1e9)
        w = F.window(ns_to_ts("start_ns"), f"{range_minutes} minutes", "1 minute")
        partial = fresh.groupBy(w.start.alias("window_start"), normalized_name(F.col("name")).alias("route")).agg(
            F.array(*H.cumulative_counts(v, bounds_s)).alias("counts"))
        write_batch(partial, part_path, batch_id)

    run_available(roots, "stream_sliding_quantile", checkpoint, sink)
    n = len(bounds_s) + 1
    parts = spark.read.parquet(part_path)
    merged = parts.groupBy("window_start", "route").agg(*[F.sum(F.get("counts", i)).alias(f"_b{i}") for i in range(n)])
    cum = F.array(*[F.col(f"_b{i}") for i in range(n)])
    return merged.select("window_start", "route", F.col(f"_b{n - 1}").alias("n"),
                         H.quantile(cum, H.bounds_literal(bounds_s), q).alias("p95_s"))


# ---------------------------------------------------------------- metric points

def stream_late_samples(points: DataFrame, out_path: str, checkpoint: str,
                        tolerance: str = "30 minutes") -> DataFrame:
    """Accept points up to ``tolerance`` out of order and keep one point per series and time.

    The watermark bounds the deduplication state; points older than the
    watermark are dropped, as a store with an out-of-order window does.
    """
    spark = points.sparkSession
    accepted = (points.withColumn("series", series_key("labels"))
                .withWatermark("ts", tolerance)
                .dropDuplicatesWithinWatermark(["metric", "series", "ts"])
                .select("metric", "kind", "series", "ts", "value"))
    run_available(accepted, "stream_late_samples", checkpoint, sink_path=out_path)
    return spark.read.parquet(out_path)


def stream_alert_state(points: DataFrame, metric: str, out_path: str, checkpoint: str,
                       threshold: float, hold_s: int = 60, keep_s: int = 120) -> DataFrame:
    """Alert state transitions from the metric stream.

    Each micro-batch appends its points of ``metric`` under its batch id and
    re-evaluates the alert over everything stored, so a late point still
    changes the evaluations it belongs to and no point is dropped. The
    evaluation grid marks steps without data as NoData. The transitions
    table is rewritten as a whole, so a restart never emits one twice.
    """
    spark = points.sparkSession
    store, out = f"{out_path}/points", f"{out_path}/transitions"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("metric") == metric), store, batch_id)
        stored = spark.read.parquet(store).drop("batch_id")
        grid = A.histogram_alert_measure(stored, metric)
        A.transitions(A.alert_states(grid, threshold, hold_s, keep_s)).write.mode("overwrite").parquet(out)

    run_available(points, "stream_alert_state", checkpoint, sink)
    if not path_exists(spark, out):
        return spark.createDataFrame([], "t timestamp, from_state string, to_state string")
    return spark.read.parquet(out)


# ---------------------------------------------------------------- carts

CART_OUT_SCHEMA = ("user_id string, position int, product_id string, quantity long, "
                   "last_event_us long, last_write_us long, tombstone boolean")


def _replay_cart(user_id: str, writes: pd.DataFrame, ttl_s: int, last_event_us: int) -> pd.DataFrame:
    """Cart lines of one user's writes (all since the last empty), applied in sequence order."""
    w = writes.sort_values("seq").reset_index(drop=True)
    # The cart begins after its last emptying, or at the last write that follows a gap longer than the TTL.
    emptied = w["action"] == "empty"
    expired = (w["ts_us"].diff() > ttl_s * 1_000_000) & ~emptied
    adds = w.iloc[max([0, *(w.index[emptied][-1:] + 1), *w.index[expired][-1:]]):]
    adds = adds[(adds["action"] == "add") & adds["product_id"].notna()]
    last_write = int(w["ts_us"].iloc[-1]) if len(w) else None
    if adds.empty or last_write is None:
        return _tombstone(user_id, last_event_us)
    grouped = adds.groupby("product_id", sort=False).agg(quantity=("quantity", "sum"), first=("seq", "min"))
    grouped = grouped.sort_values("first").reset_index()
    return pd.DataFrame({"user_id": user_id, "position": range(1, len(grouped) + 1),
                         "product_id": grouped["product_id"], "quantity": grouped["quantity"].astype("int64"),
                         "last_event_us": last_event_us, "last_write_us": last_write, "tombstone": False})


def _tombstone(user_id: str, last_event_us) -> pd.DataFrame:
    return pd.DataFrame([{"user_id": user_id, "position": None, "product_id": None, "quantity": None,
                          "last_event_us": last_event_us, "last_write_us": None, "tombstone": True}])


def stream_cart_state(events: DataFrame, out_path: str, checkpoint: str,
                      ttl_minutes: int = C.CART_TTL_MINUTES, lateness_days: int = 30) -> DataFrame:
    """Live carts from the cart event stream, kept as keyed state per user.

    The state of a user holds the writes since their last ``empty`` (earlier
    writes can no longer matter), so it is bounded by one cart's activity;
    events are applied in sequence order whatever order they arrive in, up
    to ``lateness_days`` behind the newest. Once no event so old can come any
    more, an expired cart's state is cleared by an event-time timeout. Every batch emits each touched user's current cart; the result
    keeps each user's latest emission and drops carts whose last write is
    older than the TTL at the newest event time seen.
    """
    spark = events.sparkSession
    ttl_s = ttl_minutes * 60
    ttl_us = ttl_s * 1_000_000
    ev = (events.withColumn("action", F.lower(F.trim("action")))
          .withColumn("product_id", F.upper(F.trim("product_id")))
          .withColumn("quantity", F.col("quantity").cast("long"))
          .withColumn("ts_us", F.unix_micros("ts"))
          .withWatermark("ts", f"{lateness_days} days")
          .select("user_id", "seq", "ts", "ts_us", "action", "product_id", "quantity"))
    cols = ["seq", "ts_us", "action", "product_id", "quantity"]

    def update(key, batches, state):
        (user_id,) = key
        if state.hasTimedOut:
            state.remove()
            yield _tombstone(user_id, None)
            return
        frames = [b[cols] for b in batches]
        last_event = max(int(b["ts_us"].max()) for b in frames if len(b)) if frames else None
        stored_last = None
        if state.exists:
            stored_json, stored_last = state.get
            frames.insert(0, pd.read_json(io.StringIO(stored_json), orient="records", dtype=False))
        if stored_last is not None:
            last_event = max(last_event or stored_last, stored_last)
        w = pd.concat(frames, ignore_index=True)
        w = w[w["action"].isin(["add", "empty"])].drop_duplicates("seq").sort_values("seq")
        if (w["action"] == "empty").any():
            w = w[w["seq"] >= w.loc[w["action"] == "empty", "seq"].max()]
        if w.empty:
            state.update(("[]", last_event))
            yield _tombstone(user_id, last_event)
            return
        last_write = int(w["ts_us"].iloc[-1])
        expiry_ms = (last_write + ttl_us) // 1000 + 1
        if expiry_ms <= state.getCurrentWatermarkMs():
            state.remove()
        else:
            state.update((w[cols].to_json(orient="records"), last_event))
            state.setTimeoutTimestamp(expiry_ms)
        yield _replay_cart(user_id, w, ttl_s, last_event)

    # Ship this module's helpers with the state function, so Python workers
    # need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    carts = ev.groupBy("user_id").applyInPandasWithState(
        update, CART_OUT_SCHEMA, "writes string, last_event long", "update", GroupStateTimeout.EventTimeTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    run_available(carts, "stream_cart_state", checkpoint, sink, "update")
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], "user_id string, position int, product_id string, quantity bigint")
    emitted = spark.read.parquet(out_path)
    latest = emitted.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    current = emitted.join(latest, ["user_id", "batch_id"]).where(~F.col("tombstone"))
    # The newest event time seen, and each user's last write, decide expiry.
    horizon = emitted.agg(F.max("last_event_us").alias("_h")).withColumn("_one", F.lit(1))
    return (current.withColumn("_one", F.lit(1))
            .join(F.broadcast(horizon), "_one")
            .where(F.col("_h") - F.col("last_write_us") <= F.lit(ttl_us))
            .select("user_id", "position", "product_id", F.col("quantity").cast("bigint")))


# ---------------------------------------------------------------- files

def stream_db_logs(spark: SparkSession, log_dir: str, out_path: str, checkpoint: str,
                   resource: dict[str, str] | None = None, file_from_path=None) -> DataFrame:
    """Follow a folder of completed database log files, extract fields and stamp the resource.

    Spark's file source picks up each completed file once and records it in
    the checkpoint. Files are read whole, split into numbered lines and
    parsed; the table is written partitioned by day. ``file_from_path`` maps
    a file's path to the ``file`` value (default: the path below
    ``log_dir``).
    """
    resource = resource or {"service_name": "orders-db", "namespace": "shop"}
    root = log_dir.rstrip("/")
    files = (spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
             .load(root).select(F.col("_metadata.file_path").alias("_path"), "value"))
    if file_from_path is None:
        def file_from_path(path):
            return F.regexp_replace(F.regexp_replace(path, "^file:", ""), f"^{root}", "")
    body = F.regexp_replace("value", "\n$", "")
    lines = files.select(file_from_path(F.col("_path")).alias("file"),
                         F.posexplode(F.split(body, "\n")).alias("_pos", "value"))
    lines = lines.select("file", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "value")
    parsed = SL.db_log_extract(lines)
    for k, v in resource.items():
        parsed = parsed.withColumn(k, F.lit(v))
    parsed = parsed.withColumn("day", utc_day("ts"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id, ["day"])

    run_available(parsed, "stream_db_logs", checkpoint, sink)
    return spark.read.parquet(out_path).select(
        "file", "line_no", "parsed", "ts", "pid", "level", "message", "lock_type", "wait_ms", "duration_ms",
        *resource.keys())


def stream_catalog_enrich(events: DataFrame, load_catalog, out_path: str, checkpoint: str,
                          reload_seconds: float = 10.0) -> DataFrame:
    """Enrich cart additions with product name and price from a periodically reloaded catalog.

    ``load_catalog()`` returns the current catalog DataFrame; it is called
    again when the loaded copy is older than ``reload_seconds`` at the start
    of a micro-batch. The catalog is cached on the executors between
    reloads. Sequence numbers already enriched by an earlier batch are
    skipped.
    """
    spark = events.sparkSession
    holder: dict = {}

    def catalog() -> DataFrame:
        now = time.monotonic()
        if "df" not in holder or now - holder["at"] > reload_seconds:
            if "df" in holder:
                holder["df"].unpersist()
            holder["df"] = load_catalog().select("id", "name", "price_units").cache()
            holder["at"] = now
        return holder["df"]

    adds = (events.where(F.lower(F.trim("action")) == "add").select("seq", "product_id"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["seq"])
        earlier = earlier_batches(spark, out_path, batch_id)
        if earlier is not None:
            fresh = fresh.join(earlier.select("seq"), "seq", "left_anti")
        enriched = C.product_lookup(fresh, catalog()).select("seq", "product_id", "status", "name", "price_units")
        write_batch(enriched, out_path, batch_id)

    run_available(adds, "stream_catalog_enrich", checkpoint, sink)
    if "df" in holder:
        holder["df"].unpersist()
    return spark.read.parquet(out_path).select("seq", "product_id", "status", "name", "price_units")
