"""Catalog, carts, pricing, shipping, payment screening, checkout, ads and recommendations.

Remote calls of a web shop become joins here: a cart line looks its product
up with an equi-join on the product id, prices are converted with a join to
the exchange-rate dimension, and checkout joins requests to their carts.
Random choices (shipping rates, fallback ads, recommendations) are drawn
from a seeded hash of the request, so reruns and retried tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money as MN
from shoplens.functions.cards import screen
from shoplens.functions.joins import asof_join
from shoplens.functions.sequence import hash_order_index, running_by_sequence
from shoplens.session import materialize

CART_TTL_MINUTES = 60
WRITE_ACTIONS = ("add", "empty")


# ---------------------------------------------------------------- catalog

def catalog_table_scan(products: DataFrame) -> DataFrame:
    """Flat catalog rows with the three price columns nested into one money value."""
    return products.select(
        "id", "name", "description", "picture",
        MN.money_struct(F.col("price_currency_code"), F.col("price_units"), F.col("price_nanos")).alias("price"),
        "categories")


def catalog_search(products: DataFrame, query: str, mode: str = "literal") -> DataFrame:
    """Products whose name or description contains ``query``, ranked by name then id.

    ``literal`` ignores case and treats ``%`` and ``_`` as plain characters;
    ``ilike`` and ``like`` treat them as wildcards (``like`` is case-sensitive).
    """
    name, desc = F.col("name"), F.col("description")
    if mode == "literal":
        q = F.lower(F.lit(query))
        cond = F.lower(name).contains(q) | F.coalesce(F.lower(desc).contains(q), F.lit(False))
    elif mode == "ilike":
        cond = name.ilike(f"%{query}%") | F.coalesce(desc.ilike(f"%{query}%"), F.lit(False))
    elif mode == "like":
        cond = name.like(f"%{query}%") | F.coalesce(desc.like(f"%{query}%"), F.lit(False))
    else:
        raise ValueError(f"unknown search mode {mode!r}")
    hits = products.where(cond).select("id", "name")
    # Matches are few; a window over the matches orders them.
    return hits.withColumn("rank", F.row_number().over(Window.orderBy("name", "id")).cast("int"))


def catalog_list(products: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` products by description length (desc), price, then id."""
    from shoplens.functions.ranking import top_k
    enriched = products.select(
        "id", F.upper("name").alias("name_upper"),
        F.coalesce(F.char_length("description"), F.lit(0)).cast("int").alias("description_length"),
        "price_units", "price_nanos",
        F.coalesce(F.size("categories"), F.lit(0)).cast("int").alias("category_count"))
    enriched = enriched.withColumn("category_count", F.greatest(F.col("category_count"), F.lit(0)))
    price = MN.to_nanos(F.col("price_units"), F.col("price_nanos"))
    ranked = top_k(enriched, n, [F.col("description_length").desc(), price.asc(), F.col("id").asc()])
    return ranked.select("id", "name_upper", "description_length", "price_units", "category_count", "rank")


def catalog_stats(products: DataFrame) -> DataFrame:
    """Count, mean, sum, min and max of positive prices; distinct category lists (order matters)."""
    pos = F.col("price_units") > 0
    return products.agg(
        F.count_if(pos).alias("n"),
        F.avg(F.when(pos, F.col("price_units"))).alias("avg_units"),
        F.sum(F.when(pos, F.col("price_units"))).cast("bigint").alias("sum_units"),
        F.min(F.when(pos, F.col("price_units"))).alias("min_units"),
        F.max(F.when(pos, F.col("price_units"))).alias("max_units"),
        F.count_distinct("categories").alias("distinct_category_lists"))


def category_counts(products: DataFrame) -> DataFrame:
    """Products per category (a repeated category counts once), ranked largest first."""
    per = (products.select("id", F.explode(F.array_distinct("categories")).alias("category"))
           .where(F.col("category").isNotNull())
           .groupBy("category").agg(F.count(F.lit(1)).alias("products")))
    return per.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("products").desc(), F.col("category").asc())).cast("int"))


def product_lookup(requests: DataFrame, products: DataFrame, id_col: str = "product_id") -> DataFrame:
    """Exact-id product lookup: status OK with name and price, else NotFound."""
    p = products.select(F.col("id").alias("_pid"), "name", "price_units")
    j = requests.join(p, requests[id_col] == p["_pid"], "left")
    return j.withColumn("status", F.when(F.col("_pid").isNotNull(), "OK").otherwise("NotFound")).drop("_pid")


# ---------------------------------------------------------------- carts

def clean_cart_events(events: DataFrame) -> DataFrame:
    """One row per sequence number, lower-case action, trimmed upper-case product id."""
    return (events.dropDuplicates(["seq"])
            .withColumn("action", F.lower(F.trim("action")))
            .withColumn("product_id", F.upper(F.trim("product_id"))))


def _cart_lines(adds: DataFrame, keys: list[str]) -> DataFrame:
    lines = adds.groupBy(*keys, "product_id").agg(F.sum("quantity").cast("bigint").alias("quantity"),
                                                  F.min("seq").alias("_first"))
    position = F.row_number().over(Window.partitionBy(*keys).orderBy("_first")).cast("int")
    return lines.withColumn("position", position).drop("_first")


def cart_state(events: DataFrame, as_of: str, ttl_minutes: int = CART_TTL_MINUTES) -> DataFrame:
    """Each user's cart at ``as_of``: one row per line ``(user_id, position, product_id, quantity)``.

    Writes (add, empty) up to ``as_of`` apply in sequence order; ``empty``
    clears the cart, a gap longer than the TTL between consecutive writes
    starts a new cart, and a cart whose last write is older than the TTL at
    ``as_of`` has expired. Reads never renew a cart.
    """
    ttl_s = ttl_minutes * 60
    ev = (clean_cart_events(events)
          .where(F.col("action").isin(*WRITE_ACTIONS) & (F.col("ts") <= F.lit(as_of).cast("timestamp"))))
    ev = running_by_sequence(ev, ["user_id"], "seq", previous={"_prev_ts": F.col("ts")})
    gap = (F.unix_micros("ts") - F.unix_micros("_prev_ts")) > F.lit(ttl_s * 1_000_000)
    boundary = (F.col("action") == "empty") | F.coalesce(gap, F.lit(False))
    per_user = ev.groupBy("user_id").agg(
        F.max(F.when(boundary, F.col("seq"))).alias("_start"),
        F.max(F.struct("seq", "ts")).alias("_last"))
    live = per_user.where((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("_last.ts"))
                          <= F.lit(ttl_s * 1_000_000))
    adds = (ev.where((F.col("action") == "add") & F.col("product_id").isNotNull())
            .join(live.select("user_id", "_start"), "user_id")
            .where(F.col("_start").isNull() | (F.col("seq") >= F.col("_start"))))
    return _cart_lines(adds, ["user_id"]).select("user_id", "position", "product_id", "quantity")


def carts_at(requests: DataFrame, events: DataFrame, ttl_minutes: int = CART_TTL_MINUTES,
             key: str = "request_id") -> DataFrame:
    """Cart lines of each request's user as of the request's own time ``ts``.

    Each user's writes are split into epochs at every ``empty``. A request
    at time T only needs the writes after the latest ``empty`` with time at
    or before T, up to the last epoch that holds any write at or before T.
    Those epochs are found with two as-of joins over epoch summaries, and the
    request joins its user's writes on ``(user, epoch)``, so a user with a
    long history is never paired whole with each of their requests.
    Returns ``(key, user_id, position, product_id, quantity)``.
    """
    ttl_us = ttl_minutes * 60 * 1_000_000
    ev = clean_cart_events(events).where(F.col("action").isin(*WRITE_ACTIONS))
    ev = running_by_sequence(ev, ["user_id"], "seq",
                             running_max={"_epoch": F.when(F.col("action") == "empty", F.col("seq"))})
    ev = ev.withColumn("_epoch", F.coalesce("_epoch", F.lit(-1).cast("bigint")))
    # Both tables feed several branches below; each is computed once.
    ev = materialize(ev.select("user_id", "seq", "ts", "action", "product_id", "quantity", "_epoch"), "cart_writes")
    epochs = ev.groupBy("user_id", "_epoch").agg(F.min("ts").alias("_min_ts"))
    w_user = Window.partitionBy("user_id")
    epochs = (epochs
              .withColumn("_idx", F.row_number().over(w_user.orderBy("_epoch")))
              .withColumn("_suffix_min", F.min("_min_ts").over(
                  w_user.orderBy(F.col("_epoch").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    epochs = materialize(epochs, "cart_epochs")
    empties = ev.where(F.col("action") == "empty").select("user_id", "ts", "seq")
    empties = empties.withColumn("_active", F.max("seq").over(
        w_user.orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    req = requests.select(key, "user_id", F.col("ts").alias("_t"))
    # Latest empty in force at T (largest sequence among empties at or before T).
    req = asof_join(req, empties.select("user_id", F.col("ts").alias("_ets"), "_active"),
                    ["user_id"], "_t", "_ets", ["_active"], [F.col("_active")])
    req = req.withColumn("_start_epoch", F.coalesce("_active", F.lit(-1).cast("bigint"))).drop("_active", "_valid_from")
    # Last epoch holding a write at or before T (suffix minimum is monotone in the epoch index).
    req = asof_join(req, epochs.select("user_id", F.col("_suffix_min").alias("_sm"), F.col("_idx").alias("_last_idx")),
                    ["user_id"], "_t", "_sm", ["_last_idx"], [F.col("_last_idx")]).drop("_valid_from")
    start_idx = epochs.select("user_id", F.col("_epoch").alias("_start_epoch"), F.col("_idx").alias("_first_idx"))
    req = req.join(start_idx, ["user_id", "_start_epoch"], "left")
    req = materialize(req.withColumn("_first_idx", F.coalesce("_first_idx", F.lit(1))), "cart_request_bounds")
    scan = (req.where(F.col("_last_idx").isNotNull() & (F.col("_last_idx") >= F.col("_first_idx")))
            .select(key, "user_id", "_t", "_start_epoch",
                    F.explode(F.sequence("_first_idx", "_last_idx")).alias("_idx")))
    ev_idx = ev.join(epochs.select("user_id", "_epoch", "_idx"), ["user_id", "_epoch"])
    seen = (scan.join(ev_idx, ["user_id", "_idx"])
            .where((F.col("ts") <= F.col("_t")) & (F.col("seq") >= F.col("_start_epoch"))))
    w_req = Window.partitionBy(key).orderBy("seq")
    seen = seen.withColumn("_prev_ts", F.lag("ts").over(w_req))
    gap = (F.unix_micros("ts") - F.unix_micros("_prev_ts")) > F.lit(ttl_us)
    boundary = (F.col("action") == "empty") | F.coalesce(gap, F.lit(False))
    # Per-request cart start and last write, on the partitioning the lag already made.
    w_all = Window.partitionBy(key)
    seen = (seen.withColumn("_start", F.max(F.when(boundary, F.col("seq"))).over(w_all))
            .withColumn("_last_ts", F.max(F.struct("seq", "ts")).over(w_all).getField("ts")))
    live = (F.unix_micros("_t") - F.unix_micros("_last_ts")) <= F.lit(ttl_us)
    adds = seen.where((F.col("action") == "add") & F.col("product_id").isNotNull() & live
                      & (F.col("_start").isNull() | (F.col("seq") >= F.col("_start"))))
    return _cart_lines(adds, [key, "user_id"]).select(key, "user_id", "position", "product_id", "quantity")


# ---------------------------------------------------------------- prices

def rates_dimension(rates: DataFrame) -> DataFrame:
    """The exchange-rate table (a fixed list of currencies) marked for broadcast."""
    return F.broadcast(rates.select("currency_code", "per_eur"))


def convert_money(df: DataFrame, rates: DataFrame, currency: str, units: str, nanos: str,
                  to_currency: Column, prefix: str) -> DataFrame:
    """Add ``{prefix}_units`` and ``{prefix}_nanos`` converted into ``to_currency``.

    ``amount / rate[from] * rate[to]`` in doubles, truncated toward zero to
    units and nanos; the same currency returns the amount unchanged and an
    unsupported currency gives nulls.
    """
    r = rates_dimension(rates)
    src = r.select(F.col("currency_code").alias(f"_{prefix}_from"), F.col("per_eur").alias(f"_{prefix}_fr"))
    dst = r.select(F.col("currency_code").alias(f"_{prefix}_to"), F.col("per_eur").alias(f"_{prefix}_tr"))
    out = (df.withColumn(f"_{prefix}_target", to_currency)
           .join(src, F.col(currency) == F.col(f"_{prefix}_from"), "left")
           .join(dst, F.col(f"_{prefix}_target") == F.col(f"_{prefix}_to"), "left"))
    x = MN.convert_double(MN.as_double(units, nanos), F.col(f"_{prefix}_fr"), F.col(f"_{prefix}_tr"))
    same = F.col(currency) == F.col(f"_{prefix}_target")
    supported = F.col(f"_{prefix}_fr").isNotNull() & F.col(f"_{prefix}_tr").isNotNull()
    out = (out.withColumn(f"{prefix}_units", F.when(same & supported, F.col(units).cast("bigint"))
                          .when(supported, MN.truncated_units(x)))
           .withColumn(f"{prefix}_nanos", F.when(same & supported, F.col(nanos).cast("int"))
                       .when(supported, MN.truncated_nanos(x))))
    return out.drop(f"_{prefix}_from", f"_{prefix}_fr", f"_{prefix}_to", f"_{prefix}_tr", f"_{prefix}_target")


def currency_convert(products: DataFrame, rates: DataFrame) -> DataFrame:
    """Every catalog price in every supported currency (rates are a small fixed table)."""
    targets = F.broadcast(rates.select(F.col("currency_code").alias("to_currency")))
    supported = products.join(rates_dimension(rates).select(F.col("currency_code").alias("price_currency_code")),
                              "price_currency_code", "left_semi")
    # Every product in every currency: the output is products x currencies by
    # definition; the currency side is the fixed rate table, broadcast.
    pairs = (supported.select("id", "price_currency_code", "price_units", "price_nanos")
             .withColumn("_one", F.lit(1))
             .join(targets.withColumn("_one", F.lit(1)), "_one").drop("_one"))
    conv = convert_money(pairs, rates, "price_currency_code", "price_units", "price_nanos",
                         F.col("to_currency"), "conv")
    return conv.select("id", "to_currency", F.col("conv_units").alias("units"), F.col("conv_nanos").alias("nanos"))


def cart_priced(carts: DataFrame, products: DataFrame, rates: DataFrame, currency: str,
                keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Cart lines of known products priced in ``currency`` with exact line and cart totals."""
    p = products.select(F.col("id").alias("product_id"), "price_currency_code", "price_units", "price_nanos")
    lines = carts.join(p, "product_id")
    lines = convert_money(lines, rates, "price_currency_code", "price_units", "price_nanos",
                          F.lit(currency), "unit")
    unit_n = MN.to_nanos(F.col("unit_units"), F.col("unit_nanos"))
    line_n = (unit_n * F.col("quantity").cast(MN.NANOS)).cast("decimal(38,0)")
    w = Window.partitionBy(*keys)
    return lines.select(
        *keys, "position", "product_id", F.col("quantity").cast("bigint").alias("quantity"),
        MN.nanos_to_decimal(unit_n).alias("unit_price"),
        MN.nanos_to_decimal(line_n).alias("line_total"),
        MN.nanos_to_decimal(F.sum(line_n).over(w)).alias("cart_total"))


# ---------------------------------------------------------------- shipping and payment

SHIPPING_MIN_CENTS = 4000
SHIPPING_STEP_CENTS = 10
SHIPPING_CHOICES = 601  # 40.00 to 100.00 USD in steps of 0.10


def per_item_cents(key: Column, seed: int = 0) -> Column:
    """A per-item shipping rate between 40.00 and 100.00 USD, fixed for the key."""
    return (F.lit(SHIPPING_MIN_CENTS)
            + F.lit(SHIPPING_STEP_CENTS) * F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(SHIPPING_CHOICES))).cast("int")


def shipping_quote(carts: DataFrame, seed: int = 0, key: str = "user_id") -> DataFrame:
    """One USD quote per cart: total quantity times a per-item rate drawn per cart owner."""
    q = carts.groupBy(key).agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    cents = per_item_cents(F.col(key), seed)
    cost = (cents.cast("bigint") * F.col("total_quantity")).cast("bigint")
    units = F.when(cost >= 0, F.floor(cost / 100)).otherwise(F.ceil(cost / 100)).cast("bigint")
    return q.select(key, "total_quantity", cents.alias("per_item_cents"), cost.alias("cost_cents"),
                    F.lit("USD").alias("currency"), units.alias("units"),
                    ((cost - units * 100) * 10_000_000).cast("int").alias("nanos"))


def payment_screen(requests: DataFrame, as_of_year: int, as_of_month: int) -> DataFrame:
    """Card status, brand and last four digits per checkout request; the number never leaves."""
    s = screen(F.col("credit_card"), as_of_year, as_of_month)
    return requests.select("request_id", s["status"].alias("status"), s["brand"].alias("brand"),
                           s["last4"].alias("last4"))


# ---------------------------------------------------------------- checkout

def order_checkout(requests: DataFrame, events: DataFrame, products: DataFrame, rates: DataFrame,
                   as_of_year: int, as_of_month: int, seed: int = 0) -> DataFrame:
    """Place orders: cart at request time, prices in the user's currency, shipping, card, total.

    Checks apply in order: unknown currency, unknown product, card not
    accepted, else placed. Rejected requests keep their line count and have
    null amounts. Returns one row per request, plus ``_lines`` (the priced
    cart lines) and ``_shipping`` money for publishing.
    """
    req = requests.withColumn("currency", F.upper(F.trim("user_currency")))
    carts = carts_at(req.select("request_id", "user_id", "ts"), events)
    p = products.select(F.col("id").alias("product_id"), "price_currency_code", "price_units", "price_nanos")
    lines = (carts.join(req.select("request_id", "currency"), "request_id")
             .join(p, "product_id", "left"))
    lines = convert_money(lines, rates, "price_currency_code", "price_units", "price_nanos", F.col("currency"), "unit")
    unit_n = MN.to_nanos(F.col("unit_units"), F.col("unit_nanos"))
    per_req = lines.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.count_if(F.col("price_units").isNull()).alias("_unknown"),
        F.sum(unit_n * F.col("quantity").cast(MN.NANOS)).cast("decimal(38,0)").alias("_items_n"),
        F.sum("quantity").cast("bigint").alias("_qty"),
        F.array_sort(F.collect_list(F.struct(
            "position", "product_id", F.col("quantity").cast("int").alias("quantity"),
            "unit_units", "unit_nanos"))).alias("_lines"))
    known = rates_dimension(rates).select(F.col("currency_code").alias("currency"), F.lit(True).alias("_known_cur"))
    card = screen(F.col("credit_card"), as_of_year, as_of_month)
    base = (req.join(per_req, "request_id", "left").join(known, "currency", "left")
            .withColumn("_card", card["status"]))
    qty = F.coalesce("_qty", F.lit(0).cast("bigint"))
    cents = (per_item_cents(F.col("user_id"), seed).cast("bigint") * qty)
    ship_units = F.when(cents >= 0, F.floor(cents / 100)).otherwise(F.ceil(cents / 100)).cast("bigint")
    base = (base.withColumn("_ship_cur", F.lit("USD")).withColumn("_ship_units", ship_units)
            .withColumn("_ship_nanos", ((cents - ship_units * 100) * 10_000_000).cast("int")))
    base = convert_money(base, rates, "_ship_cur", "_ship_units", "_ship_nanos", F.col("currency"), "ship")
    status = (F.when(F.col("_known_cur").isNull() | (F.coalesce(F.col("currency"), F.lit("")) == ""), "unknown_currency")
              .when(F.coalesce(F.col("_unknown"), F.lit(0)) > 0, "unknown_product")
              .when(F.col("_card") != "accepted", F.concat(F.lit("card_"), F.col("_card")))
              .otherwise("placed"))
    items_n = F.coalesce(F.col("_items_n"), F.lit(0).cast("decimal(38,0)"))
    ship_n = MN.to_nanos(F.col("ship_units"), F.col("ship_nanos"))
    placed = status == "placed"
    return base.select(
        "request_id", status.alias("status"), "currency",
        F.coalesce("lines", F.lit(0)).cast("int").alias("lines"),
        F.when(placed, MN.nanos_to_decimal(items_n)).alias("items_total"),
        F.when(placed, MN.nanos_to_decimal(ship_n)).alias("shipping"),
        F.when(placed, MN.nanos_to_decimal(items_n + ship_n)).alias("total"),
        "user_id", "ts", "address",
        F.coalesce("_lines", F.array().cast(
            "array<struct<position:int,product_id:string,quantity:int,unit_units:bigint,unit_nanos:int>>")).alias("_lines"),
        F.col("ship_units").alias("_ship_units"), F.col("ship_nanos").alias("_ship_nanos"))


# ---------------------------------------------------------------- requests read from spans

def _query_param(target: Column, name: str) -> Column:
    """Value of a query parameter of a request target (null when absent)."""
    query = F.when(F.instr(target, "?") > 0, F.regexp_extract(target, r"^[^?]*\?(.*)$", 1))
    raw = F.regexp_extract(query, f"(^|&){name}=([^&]*)", 2)
    present = F.coalesce(query.rlike(f"(^|&){name}="), F.lit(False))
    return F.when(present, F.coalesce(F.try_url_decode(raw), raw))


def requests_from_spans(spans: DataFrame, path: str, param: str) -> DataFrame:
    """Root request spans (one row per span) for ``path`` with the raw value of ``param``."""
    s = spans.where(F.col("parent_span_id").isNull()).dropDuplicates(["trace_id", "span_id"])
    target = F.regexp_extract(F.col("name"), r"^\S+ (\S+)", 1)
    on_path = F.substring_index(target, "?", 1) == F.lit(path)
    return s.where(on_path).select("trace_id", "span_id", _query_param(target, param).alias("param"))


def recommend_products(requests: DataFrame, products: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Up to ``k`` distinct catalog products per request, excluding the requested ids.

    The catalog gets a dense index in seeded-hash order. Each request starts
    at a hashed offset and reads ``k`` plus the number of its excluded ids
    consecutive positions (wrapping around), which always leaves ``k``
    survivors when the catalog has them; only those candidates are joined,
    never requests times catalog.
    """
    catalog = products.select("id").distinct()
    indexed = hash_order_index(catalog, "id", seed, "idx")
    size = indexed.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    req = (requests.where(F.col("param").isNotNull())
           .withColumn("requested", F.transform(F.split("param", ","), lambda x: F.trim(x))))
    present = (req.select("trace_id", "span_id", F.explode(F.array_distinct("requested")).alias("id"))
               .join(indexed.select("id"), "id")
               .groupBy("trace_id", "span_id").agg(F.count(F.lit(1)).alias("_m")))
    req = (req.join(present, ["trace_id", "span_id"], "left")
           .withColumn("_m", F.coalesce("_m", F.lit(0)).cast("bigint"))
           .withColumn("_one", F.lit(1)).join(F.broadcast(size), "_one"))
    start = F.pmod(F.xxhash64("trace_id", "span_id", F.lit(seed)), F.col("_n"))
    take = F.least(F.col("_n"), F.col("_m") + F.lit(k))
    cands = (req.where(F.col("_n") > 0)
             .select("trace_id", "span_id", "requested", "_n", "_m", start.alias("_start"),
                     F.explode(F.sequence(F.lit(0).cast("bigint"), take - 1)).alias("_step"))
             .withColumn("idx", F.pmod(F.col("_start") + F.col("_step"), F.col("_n"))))
    picked = (cands.join(indexed, "idx")
              .where(~F.array_contains("requested", F.col("id"))))
    chosen = picked.groupBy("trace_id", "span_id").agg(
        F.array_sort(F.collect_list(F.struct("_step", "id"))).alias("_c"),
        F.first("_n").alias("_n"), F.first("_m").alias("_m"))
    rec = F.slice(F.transform("_c", lambda e: e["id"]), 1, k)
    out = chosen.select("trace_id", "span_id", rec.alias("recommended"))
    everyone = requests.where(F.col("param").isNotNull()).select("trace_id", "span_id")
    out = everyone.join(out, ["trace_id", "span_id"], "left")
    empty = F.array().cast("array<string>")
    rec_col = F.coalesce("recommended", empty)
    return out.select("trace_id", "span_id", rec_col.alias("recommended"), F.size(rec_col).cast("int").alias("n"))


def ads_select(requests: DataFrame, ads: DataFrame, fallback: int = 2, seed: int = 0) -> DataFrame:
    """All ads of each context key in key order (no cap, repeats kept), else random ads.

    The ads table is a small fixed dimension and is broadcast. Fallback ads
    are drawn with replacement from a seeded hash of the request.
    """
    ad = F.broadcast(ads.select("ad_id", "category"))
    req = requests.withColumn("_keys", F.filter(F.split(F.coalesce("param", F.lit("")), ","), lambda x: x != ""))
    keyed = req.select("trace_id", "span_id", F.posexplode("_keys").alias("_pos", "category"))
    matched = (keyed.join(ad, "category")
               .groupBy("trace_id", "span_id")
               .agg(F.array_sort(F.collect_list(F.struct("_pos", "ad_id"))).alias("_m")))
    # The ads table is a small fixed list, so one ordered window numbers it.
    indexed = F.broadcast(ads.select("ad_id").withColumn(
        "_idx", (F.row_number().over(Window.orderBy("ad_id")) - 1).cast("bigint")))
    n_ads = ads.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    draws = (req.select("trace_id", "span_id", F.explode(F.sequence(F.lit(0), F.lit(fallback - 1))).alias("_draw"))
             .withColumn("_one", F.lit(1)).join(F.broadcast(n_ads), "_one")
             .withColumn("_idx", F.pmod(F.xxhash64("trace_id", "span_id", "_draw", F.lit(seed)), F.col("_n")))
             .join(indexed, "_idx")
             .groupBy("trace_id", "span_id")
             .agg(F.array_sort(F.collect_list(F.struct("_draw", "ad_id"))).alias("_r")))
    j = req.join(matched, ["trace_id", "span_id"], "left").join(draws, ["trace_id", "span_id"], "left")
    targeted = F.size("_keys") > 0
    hit = F.col("_m").isNotNull()
    ads_col = F.when(hit, F.transform("_m", lambda e: e["ad_id"])).otherwise(
        F.transform(F.coalesce("_r", F.array().cast("array<struct<_draw:int,ad_id:bigint>>")), lambda e: e["ad_id"]))
    return j.select("trace_id", "span_id",
                    F.when(targeted, "TARGETED").otherwise("NOT_TARGETED").alias("request_type"),
                    F.when(hit, "TARGETED").otherwise("RANDOM").alias("response_type"),
                    F.size(ads_col).cast("int").alias("n_ads"), ads_col.alias("ads"))


def cart_context_keys(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct categories of each cart's products, line by line, first occurrence kept."""
    p = products.select(F.col("id").alias("product_id"), "categories")
    lines = carts.join(p, "product_id", "left")
    per_user = lines.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("position", F.coalesce("categories", F.array().cast("array<string>"))
                                             .alias("c")))).alias("_l"))
    keys = F.array_distinct(F.filter(F.flatten(F.transform("_l", lambda e: e["c"])), lambda x: x.isNotNull()))
    return per_user.select("user_id", keys.alias("keys"))
