"""Hand-checked cases for the shared rules: quantiles, counters, money, cards, names and log lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions import histogram as H
from shoplens.operators import metrics as M
from shoplens.operators import traces as TR


def test_histogram_quantile_rule(spark):
    df = spark.createDataFrame([([2, 8, 10, 10], [10.0, 50.0, 100.0])], "cum array<bigint>, b array<double>")
    row = df.select(H.quantile(F.col("cum"), F.col("b"), 0.5).alias("p50"),
                    H.quantile(F.col("cum"), F.col("b"), 0.95).alias("p95"),
                    H.quantile(F.col("cum"), F.col("b"), 1.0).alias("p100")).first()
    assert row.p50 == 30.0
    assert row.p95 == 87.5
    empty = spark.createDataFrame([([0, 0, 0], [1.0, 2.0])], "cum array<bigint>, b array<double>")
    assert empty.select(H.quantile(F.col("cum"), F.col("b"), 0.5)).first()[0] is None


def test_histogram_quantile_in_inf_bucket_returns_last_bound(spark):
    df = spark.createDataFrame([([1, 1, 10], [1.0, 2.0])], "cum array<bigint>, b array<double>")
    assert df.select(H.quantile(F.col("cum"), F.col("b"), 0.99)).first()[0] == 2.0


def test_counter_increase_corrects_resets(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [("c", "counter", "1", {"a": "1"}, {}, t0 + dt.timedelta(seconds=10 * i), v)
            for i, v in enumerate([10.0, 15.0, 3.0, 7.0])]
    # Made-up points: a repeated sample, a NaN and a null that must be skipped.
    rows += [("c", "counter", "1", {"a": "1"}, {}, t0 + dt.timedelta(seconds=10), 15.0),
             ("c", "counter", "1", {"a": "1"}, {}, t0 + dt.timedelta(seconds=35), float("nan")),
             ("c", "counter", "1", {"a": "1"}, {}, t0 + dt.timedelta(seconds=36), None)]
    df = spark.createDataFrame(rows, "metric string, kind string, unit string, labels map<string,string>, "
                                     "resource map<string,string>, ts timestamp, value double")
    out = M.counter_rate(df, 60).collect()
    assert len(out) == 1
    assert out[0].increase == 12.0
    assert abs(out[0].rate - 0.2) < 1e-12


def test_span_name_rules(spark):
    df = spark.createDataFrame([("GET /api/products/X?currencyCode=USD",), ("get /api/products/X",),
                                ("GET /api/products/X/reviews",), ("POST /api/cart?x=1?y=2",)], "name string")
    out = [r[0] for r in df.select(TR.normalized_name(F.col("name"))).collect()]
    assert out == ["GET /api/products/{productId}", "get /api/products/X", "GET /api/products/X/reviews",
                   "POST /api/cart"]


def test_service_from_pod_name(spark):
    df = spark.createDataFrame([("checkout-5d8f7c9b6d-x2k4p",), ("postgresql-0",), ("flagd",), (None,)], "pod string")
    out = [r[0] for r in df.select(TR.service_from_pod_name(F.col("pod"))).collect()]
    assert out == ["checkout", "postgresql", "flagd", None]


def test_currency_conversion_golden(spark):
    from shoplens.operators.commerce import convert_money
    # Units per euro of the two currencies in the shop's published rate list.
    rates = spark.createDataFrame([("EUR", 1.0), ("USD", 1.1305), ("CAD", 1.5128)], "currency_code string, per_eur double")
    df = spark.createDataFrame([("USD", 330, 750_000_000)], "cur string, u bigint, n int")
    row = convert_money(df, rates, "cur", "u", "n", F.lit("CAD"), "x").first()
    assert row.x_units == 442
    assert row.x_nanos >= 599_380_800
    same = convert_money(df, rates, "cur", "u", "n", F.lit("USD"), "x").first()
    assert (same.x_units, same.x_nanos) == (330, 750_000_000)
    unknown = convert_money(df, rates, "cur", "u", "n", F.lit("XXX"), "x").first()
    assert unknown.x_units is None
