"""Tests for request log jobs with hand-computed expected results. All credentials are fake."""

from datetime import date
from decimal import Decimal

from tests.shops import at
from tests.support import assert_rows, rows
from tillflow.plans import carts, sessions, traffic

LOGIN = {"op": "login", "username": "user", "password_hashed": "made-up-hash"}


def add(product: int | None, quantity: int | None, **overrides) -> dict:
    return {
        "op": "cart_add",
        "customer_id": 1,
        "product_id": product,
        "quantity": quantity,
    } | overrides


def test_cart_quote_requires_stock_row_and_allows_full_inventory(spark, make_shop):
    requests = [
        add(None, 0),
        add(2, 1),
        add(1, 91),
        add(1, 90),
        add(1, 90, customer_id=None),
    ]
    shop = make_shop(
        products=[{}, {}],
        product_storage=[{}, {"inventory": -10}],
        app_requests=requests,
    )
    assert rows(carts.cart_quote(spark, shop), "request_id", "outcome", "total") == [
        (1, "bad_quantity", None),
        (2, "product_not_found", None),
        (3, "not_enough_inventory", None),
        (4, "ok", 900),
        (5, "ok", 900),
    ]


def test_item_keeps_first_price_until_cart_expires(spark, make_shop):
    prices = [(50, 7), (359, 8), (359, -1)]
    shop = make_shop(
        products=[{}],
        product_storage=[{}],
        app_requests=[
            add(1, units, ts=at(second))
            for second, units in [(0, 1), (179, 2), (300, 999), (359, 4)]
        ],
        db_calls=[
            {"op": "set_price", "product_id": 1, "ts": at(ts), "amount": Decimal(price)}
            for ts, price in prices
        ],
    )
    expected = [(1, at(0), 1, 3, 10, 30, at(359)), (1, at(359), 1, 4, 8, 32, at(539))]
    assert rows(carts.cart_add_first_price(spark, shop)) == expected


def test_login_resolves_to_lowest_account_id_with_matching_credentials(
    spark, make_shop
):
    logins = [
        LOGIN | {"username": ""},
        LOGIN | {"username": "user "},
        LOGIN | {"password_hashed": None},
        LOGIN | {"username": "USER@example.org"},
        LOGIN | {"asked_role": "ADMIN"},
    ]
    shop = make_shop(
        accounts=[{"password_hashed": "other"}, {"user_role": "Admin"}, {}],
        app_requests=logins,
    )
    assert rows(sessions.login_outcomes(spark, shop)) == [
        (1, "missing_identifier", None, None, None),
        (2, "unknown_user", None, None, None),
        (3, "wrong_password", None, None, None),
        (4, "ok", 2, "admin", True),
        (5, "ok", 2, "admin", False),
    ]


def test_checkout_converts_only_after_cart_add_and_before_session_expiry(
    spark, make_shop
):
    offsets_by_token = {"a": (1, 179), "b": (1, 180), "c": (9, 8), "d": (180, 181)}
    requests = [
        LOGIN | {"op": op, "token": token, "ts": at(offset)}
        for token, offsets in offsets_by_token.items()
        for op, offset in zip(
            ("login", "cart_add", "checkout"), (0, *offsets), strict=True
        )
    ]
    funnel_df = sessions.session_funnel(
        spark, make_shop(accounts=[{}], app_requests=requests)
    )
    assert rows(funnel_df) == [(date(2025, 1, 1), 4, 3, 1, 0.25)]


def test_mean_latency_includes_only_finite_timings(spark, make_shop):
    timings = [
        *(("warm-up_DB_v2b", seconds) for seconds in (0.0, 3.0, float("inf"))),
        ("idle", None),
        (None, 9.0),
    ]
    requests = [
        {"op": "lookup", "scenario": scenario, "elapsed_s": seconds}
        for scenario, seconds in timings
    ]
    result = traffic.latency_by_scenario(spark, make_shop(app_requests=requests))
    assert rows(result) == [
        ("idle", "Idle", 1, 0, 0.0),
        ("warm-up_DB_v2b", "Warm-Up Db V2B", 3, 2, 1.5),
    ]


def test_cache_speedup_is_mean_of_ratios(spark, make_shop):
    timings = {"login": [8.0, float("nan"), 3.0, 1.0, 99.0], "lookup": [1.0, 1.5, 0.0]}
    requests = [
        {"op": op, "elapsed_s": seconds}
        for op, durations in timings.items()
        for seconds in durations
    ]
    assert_rows(
        traffic.cache_speedup(spark, make_shop(app_requests=requests)),
        [(3, 4.0, 2.5 / 3, 5.0)],
    )
