"""Results of ingest jobs, approximate reports and streams, on small hand-worked tables (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens.operators import commerce as C
from shoplens.operators import traces as TR
from shoplens.plans import commerce, streaming, traces
from shoplens.sources.tables import SCHEMAS, read_table
from shoplens.streaming import jobs as J

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
T0_NS = int(T0.replace(tzinfo=dt.UTC).timestamp()) * 10**9


def rows_of(spark, table, rows):
    """Rows given as dicts, all other columns of the table null."""
    types = {f.name: f for f in spark.createDataFrame([], SCHEMAS[table]).schema.fields}
    return spark.createDataFrame([tuple(r.get(c) for c in types) for r in rows], SCHEMAS[table])


def test_shipping_costs_quantity_times_the_owners_rate(spark):
    carts = spark.createDataFrame([("u", 2), ("u", 3), ("v", 1)], "user_id string, quantity int")
    got = {r.user_id: r for r in C.shipping_quote(carts).collect()}
    assert {u: r.total_quantity for u, r in got.items()} == {"u": 5, "v": 1}
    for r in got.values():
        assert r.cost_cents == r.per_item_cents * r.total_quantity
        assert r.units * 100 + r.nanos / 10**7 == r.cost_cents and r.currency == "USD"


def test_published_orders_hold_the_lines_that_were_placed(spark, small_dir):
    placed = {r.request_id: r for r in commerce.order_checkout(spark, small_dir).where("status = 'placed'").collect()}
    published = commerce.order_publish(spark, small_dir).collect()
    assert sorted(r.request_id for r in published) == sorted(placed) != []
    for r in published:
        assert len(json.loads(bytes(r.value) if isinstance(r.value, bytearray) else r.value)["items"]) == placed[r.request_id].lines


def test_approximate_reports_stay_near_the_exact_ones(spark, small_dir):
    exact = {(r.service_name, r.hour): r for r in traces.latency_percentiles(spark, small_dir).collect()}
    rough = {(r.service_name, r.hour): r for r in traces.latency_percentiles_approx(spark, small_dir).collect()}
    assert rough.keys() == exact.keys()
    spans = TR.dedupe_spans(read_table(spark, small_dir, "spans"))
    durations = spans.groupBy("service_name", F.date_trunc("hour", F.timestamp_micros((F.col("start_ns") / 1000).cast("bigint"))).alias("hour")).agg(
        F.sort_array(F.collect_list((F.col("end_ns") - F.col("start_ns")) / 1e6)).alias("d"))
    for r in durations.collect():
        got = rough[r.service_name, r.hour]
        assert (got.n, got.max_ms) == (len(r.d), pytest.approx(r.d[-1]))
        assert got.p95 == pytest.approx(r.d[-(-95 * len(r.d) // 100) - 1])
    counts = {r.key: r for r in traces.attribute_profile(spark, small_dir).collect()}
    for r in traces.attribute_cardinality_approx(spark, small_dir).collect():
        assert r.spans == counts[r.key].spans
        assert r.distinct_values == pytest.approx(counts[r.key].distinct_values, rel=0.05, abs=1)


def test_resource_keeps_keys_whose_source_is_missing(spark):
    df = spark.createDataFrame([({"a": "1", "b": "2"},), ({"b": "2"},), (None,)], "resource map<string,string>")
    actions = [("env", "live"), ("b", ("resource", "a"))]
    assert [r.resource for r in TR.resource_upsert(df, actions).collect()] == [
        {"a": "1", "b": "1", "env": "live"}, {"b": "2", "env": "live"}, {"env": "live"}]


def test_catalog_stream_enriches_each_addition_once(spark, odd_dir):
    adds = (read_table(spark, odd_dir, "cart_events").where(F.lower(F.trim("action")) == "add").select("seq", "product_id").dropDuplicates(["seq"]))
    want = C.product_lookup(adds, read_table(spark, odd_dir, "products")).select("seq", "status", "name", "price_units")
    for _ in range(2):
        got = streaming.stream_catalog_enrich(spark, odd_dir).select(*want.columns)
        assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
        assert got.count() == adds.count()


def test_sliding_quantile_counts_a_span_in_every_window_that_holds_it(spark, tmp_path):
    root = {"trace_id": "a" * 32, "span_id": "1" * 16, "name": "GET /", "start_ns": T0_NS, "end_ns": T0_NS + 10**6}
    child = root | {"span_id": "2" * 16, "parent_span_id": "1" * 16}
    rows_of(spark, "spans", [root, root, child]).write.parquet(f"{tmp_path}/spans.parquet")
    got = streaming.stream_sliding_quantile(spark, str(tmp_path)).orderBy("window_start").collect()
    assert [(r.window_start, r.n) for r in got] == [(T0 - dt.timedelta(minutes=m), 1) for m in (4, 3, 2, 1, 0)]


def test_late_samples_of_later_batches_are_dropped(spark, tmp_path):
    def arrive(*minutes):
        points = [{"metric": "m", "kind": "gauge", "labels": {"a": "1"}, "ts": T0 + dt.timedelta(minutes=m), "value": float(m)} for m in minutes]
        rows_of(spark, "metric_points", points).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(SCHEMAS["metric_points"]).parquet(f"{tmp_path}/in")
        return sorted(r.value for r in J.stream_late_samples(stream, f"{tmp_path}/out", f"{tmp_path}/state").collect())

    assert arrive(0, 100, 100) == [0.0, 100.0]
    assert arrive(69, 71, 100, 101) == [0.0, 71.0, 100.0, 101.0]
