"""The order topic: publishing placed orders and decoding topic records.

Records use the column layout of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, headers) with a JSON value, so the same code
reads a broker or a folder of records written in that layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_TOPIC = "orders"

MONEY_JSON = "struct<currencyCode:string,units:bigint,nanos:int>"
ORDER_JSON_SCHEMA = (
    "struct<orderId:string,shippingTrackingId:string,"
    f"shippingCost:{MONEY_JSON},"
    "shippingAddress:struct<streetAddress:string,city:string,state:string,country:string,zipCode:string>,"
    f"items:array<struct<item:struct<productId:string,quantity:int>,cost:{MONEY_JSON}>>>"
)
ITEM_TYPE = "array<struct<product_id:string,quantity:int,currency:string,units:bigint,nanos:int>>"
TRACEPARENT = r"^00-([0-9a-fA-F]{32})-([0-9a-fA-F]{16})-([0-9a-fA-F]{2})$"


def _traceparent(headers: Column) -> Column:
    first = F.get(F.filter(headers, lambda h: h["key"] == F.lit("traceparent")), 0)
    return first["value"].cast("string")


def order_ingest(records: DataFrame) -> DataFrame:
    """Decode topic records; undecodable payloads stay as reject rows with ``error``.

    A record decodes when its value is a JSON object with a non-empty
    ``orderId``. Trace and parent span ids come from the first
    ``traceparent`` header; a malformed header gives nulls.
    """
    parsed = records.select(
        "partition", "offset", "timestamp", "headers",
        F.from_json(F.col("value").cast("string"), ORDER_JSON_SCHEMA).alias("o"))
    ok = F.coalesce(F.col("o.orderId").isNotNull() & (F.col("o.orderId") != ""), F.lit(False))
    tp = _traceparent(F.col("headers"))
    tp_ok = F.coalesce(tp.rlike(TRACEPARENT), F.lit(False))

    def keep(expr: Column, dtype: str) -> Column:
        return F.when(ok, expr).otherwise(F.lit(None)).cast(dtype)

    items = F.transform(F.col("o.items"), lambda e: F.struct(
        e["item"]["productId"].alias("product_id"), e["item"]["quantity"].alias("quantity"),
        e["cost"]["currencyCode"].alias("currency"), e["cost"]["units"].alias("units"),
        e["cost"]["nanos"].alias("nanos")))
    return parsed.select(
        "partition", "offset", "timestamp", ok.alias("ok"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("bad payload")).alias("error"),
        keep(F.col("o.orderId"), "string").alias("order_id"),
        keep(F.col("o.shippingTrackingId"), "string").alias("tracking_id"),
        keep(F.col("o.shippingCost.currencyCode"), "string").alias("shipping_currency"),
        keep(F.col("o.shippingCost.units"), "bigint").alias("shipping_units"),
        keep(F.col("o.shippingCost.nanos"), "int").alias("shipping_nanos"),
        keep(F.col("o.shippingAddress.streetAddress"), "string").alias("street_address"),
        keep(F.col("o.shippingAddress.city"), "string").alias("city"),
        keep(F.col("o.shippingAddress.state"), "string").alias("state"),
        keep(F.col("o.shippingAddress.country"), "string").alias("country"),
        keep(F.col("o.shippingAddress.zipCode"), "string").alias("zip_code"),
        keep(items, ITEM_TYPE).alias("items"),
        keep(F.when(tp_ok, F.lower(F.regexp_extract(tp, TRACEPARENT, 1))), "string").alias("trace_id"),
        keep(F.when(tp_ok, F.lower(F.regexp_extract(tp, TRACEPARENT, 2))), "string").alias("parent_span_id"),
    )


def traced_payloads(records: DataFrame) -> DataFrame:
    """(trace_id, value) of the records that name their trace: the payload as JSON text."""
    trace = F.lower(F.regexp_extract(_traceparent(F.col("headers")), TRACEPARENT, 1))
    return records.select(trace.alias("trace_id"), F.col("value").cast("string").alias("value")).where(F.col("trace_id") != "")


INGEST_COLUMNS = ["partition", "offset", "timestamp", "ok", "error", "order_id", "tracking_id",
                  "shipping_currency", "shipping_units", "shipping_nanos", "city", "state", "country",
                  "zip_code", "items", "trace_id", "parent_span_id"]


def order_normalize(decoded: DataFrame) -> DataFrame:
    """Split decoded orders into one long table of order, orderitem and shipping rows.

    Redelivered records give repeated rows and a product listed twice gives
    two orderitem rows: this is the raw split, before any key is enforced.
    Each record expands into its rows in one pass (one scan of the topic).
    """
    d = decoded.where(F.col("ok"))
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("bigint")
    null_i = F.lit(None).cast("int")

    def row(entity: str, product_id: Column, quantity: Column, currency: Column, units: Column, nanos: Column,
            shipped: bool) -> Column:
        place = ["tracking_id", "street_address", "city", "state", "country", "zip_code"]
        return F.struct(F.lit(entity).alias("entity"), F.col("order_id").alias("order_id"),
                        product_id.cast("string").alias("product_id"), quantity.cast("int").alias("quantity"),
                        currency.cast("string").alias("currency"), units.cast("bigint").alias("units"),
                        nanos.cast("int").alias("nanos"),
                        *[(F.col(c) if shipped else null_s).cast("string").alias(c) for c in place])

    order = row("order", null_s, null_i, null_s, null_l, null_i, False)
    items = F.transform(F.coalesce(F.col("items"), F.array().cast(ITEM_TYPE)), lambda i: row(
        "orderitem", i["product_id"], i["quantity"], i["currency"], i["units"], i["nanos"], False))
    shipping = row("shipping", null_s, null_i, F.col("shipping_currency"), F.col("shipping_units"),
                   F.col("shipping_nanos"), True)
    return d.select(F.inline(F.concat(F.array(order), items, F.array(shipping))))


def _uuid_from(key: Column) -> Column:
    h = F.md5(key)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def order_ids(request_id: Column, seed: str = "order") -> tuple[Column, Column]:
    """Stable order and tracking ids derived from the request id."""
    return (_uuid_from(F.concat(F.lit(seed + ":"), request_id)),
            F.substring(F.md5(F.concat(F.lit("tracking:"), request_id)), 1, 16))


def order_publish(placed: DataFrame, topic: str = ORDER_TOPIC) -> DataFrame:
    """Turn placed orders into topic records: JSON value and a ``traceparent`` header.

    ``placed`` carries ``request_id``, ``currency``, ``address``, ``_lines``
    (position, product_id, quantity, converted unit units and nanos) and the
    converted shipping cost ``_ship_units`` / ``_ship_nanos``.
    """
    order_id, tracking_id = order_ids(F.col("request_id"))
    cur = F.col("currency")
    lines = F.array_sort(F.col("_lines"))
    items = F.transform(lines, lambda e: F.struct(
        F.struct(e["product_id"].alias("productId"), e["quantity"].alias("quantity")).alias("item"),
        F.struct(cur.alias("currencyCode"), e["unit_units"].alias("units"), e["unit_nanos"].alias("nanos")).alias("cost")))
    order = F.struct(
        order_id.alias("orderId"), tracking_id.alias("shippingTrackingId"),
        F.struct(cur.alias("currencyCode"), F.col("_ship_units").alias("units"),
                 F.col("_ship_nanos").alias("nanos")).alias("shippingCost"),
        F.struct(F.col("address.street_address").alias("streetAddress"), F.col("address.city").alias("city"),
                 F.col("address.state").alias("state"), F.col("address.country").alias("country"),
                 F.col("address.zip_code").alias("zipCode")).alias("shippingAddress"),
        items.alias("items"))
    trace = F.md5(F.concat(F.lit("trace:"), F.col("request_id")))
    span = F.substring(F.md5(F.concat(F.lit("span:"), F.col("request_id"))), 1, 16)
    header = F.struct(F.lit("traceparent").alias("key"),
                      F.concat(F.lit("00-"), trace, F.lit("-"), span, F.lit("-01")).cast("binary").alias("value"))
    return placed.select("request_id", F.lit(topic).alias("topic"), F.to_json(order).cast("binary").alias("value"),
                         F.array(header).alias("headers"), order_id.alias("order_id"), "ts")


def as_topic_records(published: DataFrame, partitions: int = 8) -> DataFrame:
    """Published records in the topic's column layout with a partition and offset.

    The partition is a hash of the order id; the offset is the request's
    time in microseconds with a hash suffix, unique and stable on rerun.
    """
    part = F.pmod(F.xxhash64("order_id"), F.lit(partitions)).cast("int")
    offset = F.unix_micros("ts") * F.lit(1000) + F.pmod(F.xxhash64("request_id"), F.lit(1000))
    return published.select(F.lit(None).cast("binary").alias("key"), "value", "topic", part.alias("partition"),
                            offset.alias("offset"), F.col("ts").alias("timestamp"), "headers")
