"""Checkout compared with a request-by-request Python replay over the same tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import commerce as C
from shoplens.sources.tables import read_table
from tests.test_bruteforce import _events, replay_cart

AS_OF = (2026, 3)


def _convert(units, nanos, src, dst, rates):
    """The euro cross-rate conversion in doubles, truncated toward zero; None when unsupported."""
    if src not in rates or dst not in rates:
        return None
    if src == dst:
        return units, nanos
    x = (float(units) + float(nanos) / 1e9) / rates[src] * rates[dst]
    whole = int(x)
    return whole, int((x - float(whole)) * 1e9)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_checkout_matches_replay(spark, odd_dir, small_dir, which):
    folder = odd_dir if which == "odd" else small_dir
    requests = read_table(spark, folder, "checkout_requests")
    events_df = read_table(spark, folder, "cart_events")
    products_df = read_table(spark, folder, "products")
    rates_df = read_table(spark, folder, "exchange_rates")
    got = {r.request_id: r for r in C.order_checkout(requests, events_df, products_df, rates_df, *AS_OF).collect()}

    events = _events(spark, folder)
    products = {p.id: (p.price_currency_code, p.price_units, p.price_nanos) for p in products_df.collect()}
    rates = {r.currency_code: r.per_eur for r in rates_df.collect()}
    cards = {r.request_id: r.status for r in C.payment_screen(requests, *AS_OF).collect()}
    cents = {r.user_id: r.c for r in requests.select("user_id", C.per_item_cents(F.col("user_id")).alias("c"))
             .distinct().collect()}

    reqs = requests.collect()
    assert set(got) == {r.request_id for r in reqs}
    for r in reqs:
        cart = replay_cart(events, r.user_id, r.ts)
        currency = r.user_currency.strip().upper() if r.user_currency is not None else None
        if not currency or currency not in rates:
            status = "unknown_currency"
        elif any(pid not in products for pid in cart):
            status = "unknown_product"
        elif cards[r.request_id] != "accepted":
            status = "card_" + cards[r.request_id]
        else:
            status = "placed"
        row = got[r.request_id]
        assert (row.status, row.currency, row.lines) == (status, currency, len(cart)), r.request_id
        if status != "placed":
            assert row.items_total is None and row.shipping is None and row.total is None
            continue
        items = 0
        for pid, (_, qty) in cart.items():
            units, nanos = _convert(products[pid][1], products[pid][2], products[pid][0], currency, rates)
            items += (units * 10**9 + nanos) * qty
        ship_cents = cents[r.user_id] * sum(q for _, q in cart.values())
        ship_units = abs(ship_cents) // 100 * (1 if ship_cents >= 0 else -1)
        ship_nanos = (ship_cents - ship_units * 100) * 10_000_000
        su, sn = _convert(ship_units, ship_nanos, "USD", currency, rates)
        shipping = su * 10**9 + sn
        assert row.items_total == Decimal(items) / Decimal(10**9), r.request_id
        assert row.shipping == Decimal(shipping) / Decimal(10**9), r.request_id
        assert row.total == Decimal(items + shipping) / Decimal(10**9), r.request_id
