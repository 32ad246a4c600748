"""Shop business counters per time bucket, from answered service calls and request spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import HOUR, bucket, ns_bucket
from shoplens.operators.traces import attr, dedupe_spans, normalized_name

DIMS = "map<string,string>"


def _dims(**values: Column) -> Column:
    """Entries with a value, as sorted JSON text that can be grouped."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in values.items()])) if values else F.lit("{}")


def call_counters(calls: DataFrame, step_seconds: int = HOUR) -> DataFrame:
    """Counters of successful calls: (hour, counter, dims as JSON, value).

    Copies of a call count once; calls that failed or whose outcome was lost
    don't count. Currency codes are upper-cased, and an empty one is none.
    """
    c = calls.where("ok").dropDuplicates(["call_id"])
    currency = _dims(currency=F.nullif(F.upper("currency_code"), F.lit("")))
    ads = _dims(request=F.col("ad_request_type"), response=F.col("ad_response_type"))
    one = F.lit(1).cast("double")

    def counter(operation: str, name: str, dims: Column, value: Column) -> Column:
        return F.when(F.col("operation") == operation,
                      F.struct(F.lit(name).alias("counter"), dims.alias("_d"), value.cast("double").alias("value")))

    counted = F.array(
        counter("ads", "ad_requests", ads, one), counter("charge", "payments", currency, one),
        counter("convert", "conversions", currency, one), counter("recommend", "recommendation_requests", _dims(), one),
        counter("recommend", "products_recommended", _dims(), F.coalesce(F.array_size("product_ids"), F.lit(0))),
        counter("quote", "shipping_quotes", _dims(), one),
        counter("quote", "items_quoted", _dims(), F.coalesce("number_of_items", F.lit(0))))
    return (c.select(bucket("ts", step_seconds).alias("hour"), F.explode(F.array_compact(counted)).alias("n"))
            .groupBy("hour", "n.counter", "n._d").agg(F.sum("n.value").alias("value")))


def business_counters(calls: DataFrame, spans: DataFrame, step_seconds: int = HOUR) -> DataFrame:
    """Long table ``(hour, counter, dims, value)``: ad requests by type, payments and conversions by
    currency, recommendations, quotes and API requests by method, route and status."""
    with_method = F.coalesce(F.map_contains_key("attributes", F.lit("http.request.method")), F.lit(False))
    route = F.regexp_extract(normalized_name(F.col("name")), r"^\S+ (\S+)", 1)
    api = (dedupe_spans(spans, F.col("parent_span_id").isNull() & with_method)
           .groupBy(ns_bucket("start_ns", step_seconds).alias("hour"), F.lit("api_requests").alias("counter"),
                    _dims(method=attr("http.request.method"), route=route, status=attr("http.response.status_code")).alias("_d"))
           .agg(F.count(F.lit(1)).cast("double").alias("value")))
    return (call_counters(calls, step_seconds).unionByName(api)
            .select("hour", "counter", F.from_json("_d", DIMS).alias("dims"), "value"))
