"""Catalog, cart and checkout jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import commerce as C
from shoplens.session import job_path, write_run
from shoplens.sources import orders as O
from shoplens.sources.tables import Tables

CART_AS_OF = "2026-03-05 12:00:00"
PRICE_CURRENCY = "EUR"
CARD_AS_OF = (2026, 3)
SEARCH_TEXT = "Scope"


def catalog_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_table_scan(Tables(spark, folder).products)


def catalog_search(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_search(Tables(spark, folder).products, SEARCH_TEXT, "literal")


def catalog_list(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_list(Tables(spark, folder).products, 20)


def catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_stats(Tables(spark, folder).products)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.category_counts(Tables(spark, folder).products)


def cart_additions(events: DataFrame) -> DataFrame:
    """Add events, one per sequence number, with the product id as given."""
    return (events.dropDuplicates(["seq"]).where(F.lower(F.trim("action")) == "add")
            .select("seq", "product_id"))


def product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.product_lookup(cart_additions(t.cart_events), t.products).select(
        "seq", "product_id", "status", "name", "price_units")


def currency_convert(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.currency_convert(t.products, t.exchange_rates)


def _carts(spark: SparkSession, folder: str) -> DataFrame:
    return C.cart_state(Tables(spark, folder).cart_events, CART_AS_OF)


def cart_state(spark: SparkSession, folder: str) -> DataFrame:
    return _carts(spark, folder)


def cart_priced(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.cart_priced(_carts(spark, folder), t.products, t.exchange_rates, PRICE_CURRENCY)


def shipping_quote(spark: SparkSession, folder: str) -> DataFrame:
    return C.shipping_quote(_carts(spark, folder))


def cart_context_keys(spark: SparkSession, folder: str) -> DataFrame:
    return C.cart_context_keys(_carts(spark, folder), Tables(spark, folder).products)


def payment_screen(spark: SparkSession, folder: str) -> DataFrame:
    return C.payment_screen(Tables(spark, folder).checkout_requests, *CARD_AS_OF)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    requests = C.requests_from_spans(t.spans, "/api/recommendations", "productIds")
    return C.recommend_products(requests, t.products, 5)


def ads_select(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    requests = C.requests_from_spans(t.spans, "/api/data", "contextKeys")
    return C.ads_select(requests, t.ads, 2)


CHECKOUT_COLUMNS = ["request_id", "status", "currency", "lines", "items_total", "shipping", "total"]


def place_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run checkout over every request, write the result table and return it (read back)."""
    t = Tables(spark, folder)
    result = C.order_checkout(t.checkout_requests, t.cart_events, t.products, t.exchange_rates, *CARD_AS_OF)
    return write_run(result, job_path(spark, "checkout", folder))


def publish_placed(spark: SparkSession, folder: str, placed: DataFrame) -> DataFrame:
    """Publish placed orders to the order-topic folder and return the written records."""
    records = O.as_topic_records(O.order_publish(placed.where(F.col("status") == "placed")))
    return write_run(records, job_path(spark, "order_topic", folder))


def order_checkout(spark: SparkSession, folder: str) -> DataFrame:
    """Place orders (card screened first), publish the placed ones and report each request's status."""
    placed = place_orders(spark, folder)
    publish_placed(spark, folder, placed)
    return placed.select(*CHECKOUT_COLUMNS)


def order_publish(spark: SparkSession, folder: str) -> DataFrame:
    placed = place_orders(spark, folder)
    published = O.order_publish(placed.where(F.col("status") == "placed"))
    write_run(O.as_topic_records(published), job_path(spark, "order_topic", folder))
    return published.select("request_id", "topic", "value", "headers")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CATALOG_TABLE_SCAN_SQL = """
SELECT id, name, description, picture,
       {'currency_code': price_currency_code, 'units': price_units, 'nanos': price_nanos} AS price, categories
FROM products
"""

CATALOG_SEARCH_SQL = """
SELECT id, name, row_number() OVER (ORDER BY name, id) AS rank FROM products
WHERE contains(lower(name), lower('Scope')) OR coalesce(contains(lower(description), lower('Scope')), false)
"""

CATALOG_LIST_SQL = """
SELECT id, upper(name) AS name_upper, coalesce(length(description), 0) AS description_length, price_units,
       coalesce(len(categories), 0) AS category_count,
       row_number() OVER (ORDER BY coalesce(length(description), 0) DESC,
                          price_units::DECIMAL(38,0) * 1000000000 + price_nanos, id) AS rank
FROM products ORDER BY rank LIMIT 20
"""

CATALOG_STATS_SQL = """
SELECT count(*) FILTER (WHERE price_units > 0) AS n, avg(price_units) FILTER (WHERE price_units > 0) AS avg_units,
       sum(price_units) FILTER (WHERE price_units > 0) AS sum_units,
       min(price_units) FILTER (WHERE price_units > 0) AS min_units,
       max(price_units) FILTER (WHERE price_units > 0) AS max_units,
       count(DISTINCT categories) AS distinct_category_lists
FROM products
"""

CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT id, unnest(list_distinct(categories)) AS category FROM products)
SELECT category, count(*) AS products, row_number() OVER (ORDER BY count(*) DESC, category) AS rank
FROM c WHERE category IS NOT NULL GROUP BY category
"""

PRODUCT_LOOKUP_SQL = """
WITH a AS (SELECT DISTINCT ON (seq) seq, product_id FROM cart_events WHERE lower(trim(action)) = 'add')
SELECT a.seq, a.product_id, CASE WHEN p.id IS NULL THEN 'NotFound' ELSE 'OK' END AS status, p.name, p.price_units
FROM a LEFT JOIN products p ON p.id = a.product_id
"""

CURRENCY_CONVERT_SQL = """
WITH pairs AS (SELECT p.id, p.price_currency_code AS cur, p.price_units AS u, p.price_nanos AS n,
                      f.per_eur AS fr, t.currency_code AS to_currency, t.per_eur AS tr
               FROM products p JOIN exchange_rates f ON f.currency_code = p.price_currency_code
               CROSS JOIN exchange_rates t),
x AS (SELECT *, (u + n / 1e9) / fr * tr AS x FROM pairs)
SELECT id, to_currency,
       CASE WHEN cur = to_currency THEN u ELSE trunc(x)::BIGINT END AS units,
       CASE WHEN cur = to_currency THEN n ELSE trunc((x - trunc(x)) * 1e9)::INTEGER END AS nanos
FROM x
"""

CART_STATE_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) seq, ts, user_id, lower(trim(action)) AS action,
                  upper(trim(product_id)) AS product_id, quantity FROM cart_events),
w AS (SELECT * FROM e WHERE action IN ('add', 'empty') AND ts <= TIMESTAMPTZ '2026-03-05 12:00:00+00'),
l AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY seq) AS pts FROM w),
b AS (SELECT user_id, max(seq) FILTER (WHERE action = 'empty' OR ts - pts > INTERVAL 60 MINUTE) AS start,
             arg_max(ts, seq) AS last_ts FROM l GROUP BY user_id),
live AS (SELECT * FROM b WHERE TIMESTAMPTZ '2026-03-05 12:00:00+00' - last_ts <= INTERVAL 60 MINUTE),
a AS (SELECT w.user_id, w.product_id, sum(w.quantity) AS quantity, min(w.seq) AS first
      FROM w JOIN live USING (user_id)
      WHERE w.action = 'add' AND w.product_id IS NOT NULL AND (live.start IS NULL OR w.seq >= live.start)
      GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY first) AS position, product_id, quantity FROM a
"""

CART_PRICED_SQL = f"""
WITH c AS ({CART_STATE_SQL}),
x AS (SELECT c.user_id, c.position, c.product_id, c.quantity, p.price_currency_code AS cur, p.price_units AS u,
             p.price_nanos AS n, f.per_eur AS fr, t.per_eur AS tr
      FROM c JOIN products p ON p.id = c.product_id
      LEFT JOIN exchange_rates f ON f.currency_code = p.price_currency_code
      LEFT JOIN exchange_rates t ON t.currency_code = '{PRICE_CURRENCY}'),
y AS (SELECT *, (u + n / 1e9) / fr * tr AS xv FROM x),
z AS (SELECT *,
             CASE WHEN fr IS NULL OR tr IS NULL THEN NULL WHEN cur = '{PRICE_CURRENCY}' THEN u
                  ELSE trunc(xv)::BIGINT END AS uu,
             CASE WHEN fr IS NULL OR tr IS NULL THEN NULL WHEN cur = '{PRICE_CURRENCY}' THEN n
                  ELSE trunc((xv - trunc(xv)) * 1e9)::INTEGER END AS nn FROM y),
v AS (SELECT *, uu::HUGEINT * 1000000000 + nn AS unit_n FROM z)
SELECT user_id, position, product_id, quantity, unit_n::DECIMAL(38, 0) * 0.000000001 AS unit_price,
       (unit_n * quantity)::DECIMAL(38, 0) * 0.000000001 AS line_total,
       (sum(unit_n * quantity) OVER (PARTITION BY user_id))::DECIMAL(38, 0) * 0.000000001 AS cart_total
FROM v
"""

CART_CONTEXT_KEYS_SQL = f"""
WITH c AS ({CART_STATE_SQL}),
e AS (SELECT c.user_id, c.position, unnest(p.categories) AS cat, generate_subscripts(p.categories, 1) AS k
      FROM c JOIN products p ON p.id = c.product_id),
f AS (SELECT user_id, cat, min(position * 1000000 + k) AS o FROM e WHERE cat IS NOT NULL GROUP BY ALL),
u AS (SELECT DISTINCT user_id FROM c)
SELECT u.user_id, coalesce(list(f.cat ORDER BY f.o) FILTER (WHERE f.cat IS NOT NULL), []) AS keys
FROM u LEFT JOIN f USING (user_id) GROUP BY u.user_id
"""

# Card screening as of March 2026: digits only, Luhn, brand by prefix and length.
PAYMENT_SCREEN_SQL = """
WITH r AS (SELECT request_id, credit_card AS c, regexp_replace(credit_card.number, '[ -]', '', 'g') AS d
           FROM checkout_requests),
l AS (SELECT *, coalesce(regexp_full_match(d, '[0-9]+'), false) AS digits_only FROM r),
k AS (SELECT *,
             CASE WHEN digits_only THEN list_sum(list_transform(range(1, length(d) + 1), lambda i:
                  CASE WHEN i % 2 = 0 THEN (2 * substr(reverse(d), i, 1)::INT) // 10 + (2 * substr(reverse(d), i, 1)::INT) % 10
                       ELSE substr(reverse(d), i, 1)::INT END)) % 10 = 0 ELSE false END AS luhn,
             CASE WHEN NOT digits_only THEN NULL
                  WHEN left(d, 1) = '4' AND length(d) IN (13, 16, 19) THEN 'visa'
                  WHEN length(d) = 16 AND (left(d, 2)::INT BETWEEN 51 AND 55 OR left(d, 4)::INT BETWEEN 2221 AND 2720)
                       THEN 'mastercard'
                  WHEN length(d) = 15 AND left(d, 2) IN ('34', '37') THEN 'amex'
                  WHEN length(d) = 16 AND (left(d, 4) = '6011' OR left(d, 2) = '65') THEN 'discover' END AS b
      FROM l),
v AS (SELECT *, digits_only AND luhn AND b IS NOT NULL AS valid FROM k)
SELECT request_id,
       CASE WHEN c IS NULL THEN 'missing' WHEN NOT valid THEN 'invalid'
            WHEN b NOT IN ('visa', 'mastercard') THEN 'unsupported'
            WHEN coalesce(c.expiration_year * 12 + c.expiration_month < 2026 * 12 + 3, false) THEN 'expired'
            ELSE 'accepted' END AS status,
       CASE WHEN c IS NULL OR NOT valid THEN NULL ELSE b END AS brand,
       CASE WHEN c IS NULL THEN NULL ELSE right(d, 4) END AS last4
FROM v
"""
