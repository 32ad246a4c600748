"""Tables of several part files, loads that stop half way, damaged log lines, parent cycles and gaps in time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shoplens.operators.cluster import crash_recovery
from shoplens.operators.commerce import cart_state
from shoplens.operators.traces import span_metrics, trace_context_inherit
from shoplens.plans import streaming
from shoplens.sources.tables import SCHEMAS, read_table
from shoplens.streaming import common, jobs


@pytest.mark.parametrize("backwards", [False, True])
def test_streams_of_files_in_any_order_equal_the_batch_jobs(spark, odd_dir, tmp_path, backwards):
    # One file a micro-batch; the first has no row that the sliding quantile takes.
    def files(name, time):
        rows = read_table(spark, odd_dir, name)
        parts = [rows.where(f"pmod({time}, 2) = {n}") for n in (0, 1)]
        if name == "spans":
            parts.insert(0, rows.where("parent_span_id IS NOT NULL").limit(50))
        for part in reversed(parts) if backwards and name != "spans" else parts:
            part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        return common.table_stream(spark, str(tmp_path), name, 1)

    def rows(df):
        return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)

    events, spans = files("cart_events", "floor(unix_seconds(ts) / 7200)"), files("spans", "start_ns div 60000000000")
    last = read_table(spark, odd_dir, "cart_events").agg(F.max("ts").cast("string")).first()[0]
    live = jobs.stream_cart_state(events, f"{tmp_path}/carts", f"{tmp_path}/c1")
    columns = ["user_id", "position", "product_id", "quantity"]
    assert rows(live.select(columns)) == rows(cart_state(read_table(spark, odd_dir, "cart_events"), last).select(columns))
    metrics = jobs.stream_span_metrics(spans, f"{tmp_path}/metrics", f"{tmp_path}/c2")
    assert rows(metrics) == rows(span_metrics(read_table(spark, odd_dir, "spans")))
    closed = spark.read.parquet(f"{tmp_path}/metrics/minutes")
    keys = jobs.SPAN_METRIC_KEYS
    assert closed.count() == closed.select(keys).distinct().count() > 0 and spark.read.parquet(f"{tmp_path}/metrics/revisions").count() > 0
    sliding = jobs.stream_sliding_quantile(spans, f"{tmp_path}/sliding", f"{tmp_path}/c3")
    assert rows(sliding) == rows(streaming.stream_sliding_quantile(spark, odd_dir))


def test_span_metrics_stream_reads_each_span_once(spark, tmp_path, monkeypatch):
    # Made-up spans in three files: the second repeats one span of the first and has others an hour later,
    # the third is late and has no new minute. Ids and times may be missing.
    minute = 60_000_000_000
    row = "SELECT {} AS trace_id, {} AS span_id, 'cart' AS service_name, 'GET /api/products/A?x=1' AS name, " \
          "'SERVER' AS kind, 'OK' AS status_code, {} AS start_ns, {} AS end_ns"

    def file(*rows):
        spans = spark.sql(" UNION ALL ".join(row.format(t, s, at, f"{at} + 5000000") for t, s, at in rows))
        missing = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in spark.createDataFrame([], SCHEMAS["spans"]).schema
                   if f.name not in spans.columns]
        spans.selectExpr("*", *missing).coalesce(1).write.mode("append").parquet(f"{tmp_path}/spans.parquet")

    file(("'a'", "'1'", 5 * minute), ("'a'", "'1'", 5 * minute), ("'a'", "'2'", 5 * minute + 1), ("NULL", "'3'", 6 * minute))
    file(("'a'", "'1'", 5 * minute), ("'b'", "'1'", 65 * minute), ("'b'", "'2'", "CAST(NULL AS BIGINT)"))
    file(("'c'", "'1'", 5 * minute), ("'c'", "'2'", 64 * minute))
    progress = []

    def run(stream, name, checkpoint, sink):
        assert not {"attributes", "resource", "events"} & set(stream.columns)
        query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        progress.extend(query.recentProgress)

    monkeypatch.setattr(jobs, "run_available", run)
    got = jobs.stream_span_metrics(common.table_stream(spark, str(tmp_path), "spans", 1), f"{tmp_path}/out", f"{tmp_path}/c")
    assert sum(p["numInputRows"] for p in progress) == 9
    assert all("/partials/" in f for f in got.inputFiles())

    def calls(df):
        return sorted(((r[0], r[1]) for r in df.select((F.unix_seconds("bucket") / 60).cast("int"), "calls").collect()), key=repr)

    assert calls(got) == sorted([(5, 3), (6, 1), (64, 1), (65, 1), (None, 1)], key=repr)
    assert calls(spark.read.parquet(f"{tmp_path}/out/minutes")) == [(5, 2), (6, 1)]
    assert calls(spark.read.parquet(f"{tmp_path}/out/revisions")) == [(5, 1)]


def test_parent_cycles_end(spark):
    rows = [("t", "a", "a"), ("t", "b", "a"), ("t", "c", None), ("t", "d", "c"), ("u", "x", "y"), ("u", "y", "x"), ("u", "z", "gone")]
    full = spark.createDataFrame([], SCHEMAS["spans"])
    spans = full.unionByName(spark.createDataFrame(rows, "trace_id string, span_id string, parent_span_id string"), allowMissingColumns=True)
    found = {r.span_id: (r.root_span_id, r.depth) for r in trace_context_inherit(spans).collect()}
    assert found == {"a": (None, None), "b": (None, None), "c": ("c", 0), "d": ("c", 1), "x": (None, None), "y": (None, None), "z": ("z", 0)}


def test_kills_pair_with_the_next_start_in_any_later_hour(spark):
    # Made-up events of one pod: two kills share a start three hours on, one is restarted at once, the last never.
    events = [("10:59:00", "Killing"), ("11:30:00", "OOMKilling"), ("14:00:00", "Started"), ("14:00:00", "BackOff"),
              ("14:00:30", "Started"), ("16:00:00", "Killing")]
    flat = spark.createDataFrame([("p", f"2026-03-02 {t}", r) for t, r in events], "pod string, at string, reason string").select(
        "pod", "reason", F.to_timestamp("at").alias("ts"), F.lit(True).alias("parse_ok"), F.lit("Event").alias("kind"))
    assert [tuple(r) for r in crash_recovery(flat).collect()] == [("p", 4, 3, (10860 + 9000 + 30) / 3, 10860.0)]
