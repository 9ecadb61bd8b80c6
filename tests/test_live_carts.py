"""Test live cart jobs against a sequential reference model, and expiry rules against fixed examples."""

import random
from datetime import datetime
from decimal import Decimal
from itertools import accumulate
from unittest.mock import patch

import pytest

from tests.models.storefront import Storefront
from tests.shops import at
from tests.support import assert_rows, parametrize_jobs, rows, stored_tables
from tillflow.operators import live_carts
from tillflow.plans import carts
from tillflow.sources.shop import open_shop

CATALOGUE = {
    "accounts": [{}],
    "products": [{}, {}, {}],
    "product_storage": [{"product_id": product} for product in (1, 2, 3)],
}


def request(
    op: str, seconds: float, product: int | None = None, quantity: int = 1, **overrides
) -> dict:
    return {
        "op": op,
        "ts": at(seconds),
        "customer_id": 1,
        "product_id": product,
        "quantity": quantity,
    } | overrides


@pytest.mark.parametrize(
    ("job", "op", "answers"),
    [
        ("cart_remove", "cart_remove", "cart_remove"),
        ("cart_read_through", "cart_read", "cart_read"),
        ("cart_load_on_login", "cart_load", "cart_load"),
        ("cart_checkout", "checkout", "ordered"),
    ],
)
def test_responses_match_reference_model(run, op, answers):
    assert_rows(run.result, Storefront(run.shop).replay(op).answers[answers])


@parametrize_jobs("abandoned_carts")
def test_abandoned_carts_match_reference_model(run):
    model = Storefront(run.shop).replay("checkout")
    for customer in list(model.carts):
        model.expire(customer, datetime.max)
    assert_rows(run.result, model.answers["abandoned"])


@parametrize_jobs("cart_sync")
def test_synced_carts_match_reference_model(run):
    assert_rows(run.result, Storefront(run.shop).replay("cart_sync").stored_lines())


@parametrize_jobs("stream_cart_state")
def test_streaming_cart_state_matches_reference_model(run):
    model = Storefront(run.shop).replay(on_time_only=True)
    expected = [
        (
            customer,
            product,
            units,
            units * model.products[product].price,
            cart.expires_at,
        )
        for customer, cart in model.carts.items()
        for product, units in cart.items.items()
    ]
    assert_rows(run.result, expected)


def test_remove_refreshes_ttl_only_when_item_exists(spark, make_shop):
    requests = [
        request("cart_add", 0, 1),
        request("cart_add", 0, 2),
        request("cart_remove", 179, 1),
        request("cart_remove", 358, 1),
        request("cart_remove", 359, 2),
        request("cart_remove", 360),
    ]
    result = carts.cart_remove(spark, make_shop(**CATALOGUE, app_requests=requests))
    assert rows(result.drop("customer_id")) == [
        (3, "removed", 1, at(359)),
        (4, "no_item", 1, at(359)),
        (5, "no_cart", 0, None),
        (6, "cleared", 0, None),
    ]


def test_emptied_live_cart_overrides_stored_cart_until_expiry(spark, make_shop):
    requests = [
        request("cart_add", 0, 1),
        request("cart_remove", 10, 1),
        request("cart_read", 189),
        request("cart_read", 190),
    ]
    shop = make_shop(
        **CATALOGUE,
        customer_products=[{"product_id": 2, "quantity": 3}],
        app_requests=requests
    )
    assert rows(carts.cart_read_through(spark, shop)) == [
        (3, 1, "live", 0, 0),
        (4, 1, "stored", 1, Decimal("30.00")),
    ]


def test_gap_equal_to_ttl_starts_new_cart(spark, make_shop):
    shop = make_shop(
        **CATALOGUE,
        app_requests=[request("cart_add", seconds, 1) for seconds in (0, 100, 280, 280)]
    )
    assert rows(carts.cart_lifetimes(spark, shop)) == [
        (1, at(0), at(280), 2),
        (1, at(280), at(460), 2),
    ]


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize(
    "ops",
    [["cart_add", "cart_add", "cart_remove", "cart_read"], ["cart_read"]],
    ids=["shopping", "polling"],
)
def test_splitting_hot_customer_key_preserves_results(spark, make_shop, ops):
    requests = [request(ops[i % len(ops)], 7 * i, 1 + i % 3) for i in range(40)]
    shop = make_shop(
        **CATALOGUE, customer_products=[{"quantity": 2}], app_requests=requests
    )
    assert_rows(
        carts.cart_read_through(spark, shop),
        Storefront(shop).replay("cart_read").answers["cart_read"],
    )


def test_checkout_publishes_order_stock_and_remaining_cart(spark, make_shop, out):
    duplicate_selections = [
        {"product_id": 1, "quantity": 1},
        {"product_id": 1, "quantity": 999},
    ]
    requests = [
        request("cart_add", 0, 1, 2),
        request("cart_add", 1, 2),
        request("checkout", 2, selections=duplicate_selections),
        request("checkout", 3, selections=[{"product_id": 0, "quantity": 1}]),
        request("checkout", 4, selections=[{"product_id": 3, "quantity": 999}]),
        request("checkout", 5, selections=duplicate_selections, customer_id=None),
    ]
    carts.cart_checkout(
        spark,
        make_shop(**CATALOGUE, shop_orders=[{"order_id": 7}], app_requests=requests),
        out,
    )

    published = open_shop(spark, out)
    assert rows(published["shop_orders"].where("order_id > 7")) == [
        (8, at(2), 1, "processing", None, None)
    ]
    assert rows(published["order_detail"]) == [
        (1, 8, 1, 3, Decimal("10.00"), None, Decimal("30.00"))
    ]
    assert rows(published["order_totals"], "order_id", "total_amount") == [
        (8, Decimal("30.00"))
    ]
    assert rows(published["product_storage"], "product_id", "inventory") == [
        (1, 97),
        (2, 100),
        (3, 100),
    ]
    assert rows(published["live_carts"], "product_id", "quantity", "expires_at") == [
        (2, 1, at(182))
    ]
    assert rows(published["refused"], "request_id", "reason") == [
        (4, "no_selection"),
        (5, "nothing_in_cart"),
        (6, "unknown_customer"),
    ]


def test_fold_converges_in_two_passes_under_continuous_polling(
    spark, make_shop, split_hot_keys
):
    times = list(accumulate(random.Random(1).choices([7, 7, 7, 8], k=6000)))
    opened_at = None
    expected = []
    for request_id, second in enumerate(times, start=1):
        opened_at = (
            second if opened_at is None or second >= opened_at + 180 else opened_at
        )
        expected.append((request_id, "new" if opened_at == second else "live"))
    shop = make_shop(
        app_requests=[
            {"op": "cart_read", "customer_id": 1, "ts": at(second)} for second in times
        ]
    )
    with stored_tables("tillflow.operators.folding") as boundary_states:
        assert (
            rows(carts.cart_read_through(spark, shop), "request_id", "origin")
            == expected
        )
    assert boundary_states[0].count() >= 20 and len(boundary_states) <= 3


def test_add_only_visits_skip_python_fold(spark, make_shop):
    add_requests = [request("cart_add", second, 1) for second in (0, 100, 279)]
    mixed_requests = [
        request("cart_add", 459, 1),
        request("cart_add", 460, 2),
        request("cart_remove", 461, 1),
    ]
    with patch.object(live_carts, "fold", wraps=live_carts.fold) as fold_spy:
        abandoned = carts.abandoned_carts(
            spark, make_shop(**CATALOGUE, app_requests=add_requests + mixed_requests)
        )
    assert fold_spy.call_args.args[0].rows().count() == len(mixed_requests)
    assert rows(abandoned, "expired_at", "n_items", "units") == [
        (at(459), 1, 3),
        (at(641), 1, 1),
    ]
