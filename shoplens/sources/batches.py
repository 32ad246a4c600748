"""Telemetry as a collector delivers it: nested JSON batches, one a line, with typed attributes.

A batch groups spans, metrics or log records by the resource they come from.
The readers return rows of the flat tables (spans, metric_points, log_records),
so every job takes either. Times are decimal text in nanoseconds; a list or map
that a batch leaves out is empty. A line that is no JSON batch gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import ns_to_ts

EVENTS = "array<struct<ts:timestamp,name:string,attributes:map<string,string>>>"
# An attribute's value is an object with one field, which names its type.
ATTRIBUTES = "array<struct<key:string,value:variant>>"
RESOURCE = f"resource:struct<attributes:{ATTRIBUTES}>"
EXEMPLAR = "struct<timeUnixNano:string,asDouble:double,traceId:string,spanId:string>"
POINT = (f"struct<attributes:{ATTRIBUTES},timeUnixNano:string,asDouble:double,count:string,sum:double,"
         f"bucketCounts:array<string>,explicitBounds:array<double>,exemplars:array<{EXEMPLAR}>>")
POINTS = f"struct<dataPoints:array<{POINT}>>"
LAYOUTS = {
    "spans": (
        f"resourceSpans array<struct<{RESOURCE},scopeSpans:array<struct<spans:array<struct<traceId:string,spanId:string,"
        "parentSpanId:string,serviceName:string,name:string,kind:string,startTimeUnixNano:string,endTimeUnixNano:string,"
        f"status:struct<code:string,message:string>,attributes:{ATTRIBUTES},"
        f"events:array<struct<timeUnixNano:string,name:string,attributes:{ATTRIBUTES}>>>>>>>>"),
    "metrics": (
        f"resourceMetrics array<struct<{RESOURCE},scopeMetrics:array<struct<metrics:array<struct<name:string,unit:string,"
        f"sum:{POINTS},gauge:{POINTS},histogram:{POINTS}>>>>>>"),
    "logRecords": (
        f"resourceLogs array<struct<{RESOURCE},scopeLogs:array<struct<logRecords:array<struct<timeUnixNano:string,"
        "observedTimeUnixNano:string,severityNumber:int,severityText:string,serviceName:string,body:variant,traceId:string,"
        f"spanId:string,attributes:{ATTRIBUTES}>>>>>>"),
}


def value_text(value: Column) -> Column:
    """A typed value as text: numbers and truth values as written, lists and maps as JSON, none as null."""
    simple = [F.try_variant_get(value, f"$.{kind}Value", "string") for kind in ("string", "int", "double", "bool", "bytes")]
    return F.coalesce(*simple, *[F.to_json(F.try_variant_get(value, f"$.{kind}.values", "variant")) for kind in ("arrayValue", "kvlistValue")])


def attribute_map(attributes: Column) -> Column:
    return F.coalesce(F.map_from_entries(F.transform(attributes, lambda a: F.struct(a["key"], value_text(a["value"])))),
                      F.create_map().cast("map<string,string>"))


def _nanos(text: Column) -> Column:
    return text.cast("bigint")


def _time(text: Column) -> Column:
    return ns_to_ts(_nanos(text))


def _records(spark: SparkSession, path: str, item: str) -> DataFrame:
    """(resource, r): the innermost records of all batches under ``path``."""
    schema = LAYOUTS[item]
    outer = schema.split(" ", 1)[0]
    batches = spark.read.text(path).select(F.from_json("value", schema).alias("b"))
    groups = batches.select(F.explode(f"b.{outer}").alias("g"))
    scope = outer.replace("resource", "scope")
    return (groups.select(attribute_map(F.col("g.resource.attributes")).alias("resource"), F.explode(f"g.{scope}").alias("s"))
            .select("resource", F.explode(f"s.{item}").alias("r")))


def read_spans(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the spans table from trace batches."""
    r = F.col("r")
    events = F.transform(r["events"], lambda e: F.struct(
        _time(e["timeUnixNano"]).alias("ts"), e["name"].alias("name"), attribute_map(e["attributes"]).alias("attributes")))
    return _records(spark, path, "spans").select(
        r["traceId"].alias("trace_id"), r["spanId"].alias("span_id"), r["parentSpanId"].alias("parent_span_id"),
        r["serviceName"].alias("service_name"), r["name"].alias("name"), F.regexp_replace(r["kind"], "^SPAN_KIND_", "").alias("kind"),
        F.regexp_replace(r["status"]["code"], "^STATUS_CODE_", "").alias("status_code"), r["status"]["message"].alias("status_message"),
        _nanos(r["startTimeUnixNano"]).alias("start_ns"), _nanos(r["endTimeUnixNano"]).alias("end_ns"),
        attribute_map(r["attributes"]).alias("attributes"), "resource", F.coalesce(events, F.array().cast(EVENTS)).alias("events"))


def read_metric_points(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the metric_points table from metric batches."""
    r = F.col("r")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), r[field]["dataPoints"].alias("points"))
                      for kind, field in (("counter", "sum"), ("gauge", "gauge"), ("histogram", "histogram"))])
    p = F.col("p")
    exemplars = F.transform(p["exemplars"], lambda e: F.struct(
        _time(e["timeUnixNano"]).alias("ts"), e["asDouble"].alias("value"), e["traceId"].alias("trace_id"), e["spanId"].alias("span_id")))
    return (_records(spark, path, "metrics").select("resource", r["name"].alias("metric"), r["unit"].alias("unit"), F.explode(kinds).alias("k"))
            .select("resource", "metric", "unit", "k.kind", F.explode("k.points").alias("p"))
            .select("metric", "kind", "unit", attribute_map(p["attributes"]).alias("labels"), "resource", _time(p["timeUnixNano"]).alias("ts"),
                    p["asDouble"].alias("value"), p["explicitBounds"].alias("bounds"), p["bucketCounts"].cast("array<bigint>").alias("bucket_counts"),
                    p["count"].cast("bigint").alias("count"), p["sum"].alias("sum"), exemplars.alias("exemplars")))


def read_log_records(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the log_records table from log batches."""
    r = F.col("r")
    return _records(spark, path, "logRecords").select(
        _time(r["timeUnixNano"]).alias("ts"), _time(r["observedTimeUnixNano"]).alias("observed_ts"), r["serviceName"].alias("service_name"),
        r["severityText"].alias("severity_text"), r["severityNumber"].alias("severity_number"), value_text(r["body"]).alias("body"),
        r["traceId"].alias("trace_id"), r["spanId"].alias("span_id"), attribute_map(r["attributes"]).alias("attributes"), "resource")
