"""Tests for the billing, delivery, payment, order status and review jobs and their output tables."""

from datetime import date, datetime
from decimal import Decimal

from tests.shops import at
from tests.support import rows
from tillflow.plans import fulfilment
from tillflow.sources.shop import open_shop

ARRIVAL_DATE = date(2024, 6, 5)

SHOP = {
    "shop_orders": [{}] * 4,
    "bills": [
        {"order_id": order_id, "status": status}
        for order_id, status in enumerate(
            ["paid", "pending", None, "canceled"], start=1
        )
    ],
    "deliveries": [
        {"order_id": order_id, "delivered_date": delivered_date}
        for order_id, delivered_date in enumerate(
            [ARRIVAL_DATE, None, ARRIVAL_DATE], start=1
        )
    ],
}


def test_bill_stays_paid_when_order_status_update_is_rejected(spark, make_shop, out):
    calls = [
        {"op": "complete_payment", "order_id": order_id}
        for order_id in (1, 2, 3, 4, 9, 3)
    ]
    result_df = fulfilment.complete_payments(
        spark, make_shop(**SHOP, db_calls=calls), out
    )
    assert rows(result_df, "call_id", "outcome", "order_result") == [
        (1, "already_paid", None),
        (2, "paid", "undelivered"),
        (3, "paid", "received"),
        (4, "not_payable", None),
        (5, "no_bill", None),
        (6, "already_paid", None),
    ]
    snapshot = open_shop(spark, out)
    assert rows(snapshot["bills"], "bill_id", "status", "paid_date") == [
        (1, "paid", None),
        (2, "paid", at(2)),
        (3, "paid", at(3)),
        (4, "canceled", None),
    ]
    assert rows(snapshot["shop_orders"].where("status = 'received'"), "order_id") == [
        (3,)
    ]
    assert rows(snapshot["refused"], "call_id") == [(1,), (4,), (5,), (6,)]


def test_closing_order_requires_payment_and_delivery(spark, make_shop, out):
    status_updates = [
        (1, "received"),
        (2, "received"),
        (3, "DELIVERED"),
        (4, "received"),
        (1, "processing"),
        (1, "processing"),
    ]
    calls = [
        {"op": "set_status", "order_id": order_id, "status": status}
        for order_id, status in status_updates
    ]
    result_df = fulfilment.update_order_status(
        spark, make_shop(**SHOP, db_calls=calls), out
    )
    assert [outcome for _, outcome in rows(result_df, "call_id", "outcome")] == [
        "changed",
        "unpaid",
        "changed",
        "no_delivery",
        "changed",
        "unchanged",
    ]
    snapshot = open_shop(spark, out)
    assert rows(
        snapshot["shop_orders"].where("status != 'processing'"), "order_id", "status"
    ) == [(3, "delivered")]
    assert rows(snapshot["refused"], "call_id", "reason") == [
        (2, "unpaid"),
        (4, "no_delivery"),
    ]


def test_bill_defaults_apply_to_missing_fields_but_not_explicit_nulls(
    spark, make_shop, out
):
    due_field = '"due_date": "2025-01-31 10:00:00"'
    # The malformed payloads are synthetic test data.
    expected_outcomes = {
        f'{{"transaction_id": "A", {due_field}}}': "inserted",
        f'{{"transaction_id": 5, "transaction_id": "B", {due_field}, "payment_method": null, "status": "PAID"}}': "inserted",
        f'{{"transaction_id": "a", {due_field}}}': "duplicate",
        f'{{"transaction_id": 5, {due_field}}}': "bad_value",
        f'{{"transaction_id": {{"a": 1, "a": 2}}, {due_field}}}': "bad_value",
        f'{{"transaction_id": "C", {due_field}, "status": ["paid"]}}': "bad_value",
        '{"transaction_id": "C", "due_date": "2025-02-29 10:00:00"}': "bad_value",
        '{"transaction_id": "C", "due_date": "2025-01-31T10:00:00"}': "bad_value",
        '{"transaction_id": "C", "due_date": null, "status": 1}': "missing_value",
        f'{{"Transaction_Id": "C", {due_field}}}': "missing_value",
        f'{{"transaction_id": "C", {due_field}}} and more': "bad_json",
        f'[{{"transaction_id": "C", {due_field}}}]': "bad_json",
    }
    calls = [
        {"op": "insert_bill", "order_id": 1, "body": payload}
        for payload in expected_outcomes
    ]
    result_df = fulfilment.append_bills(spark, make_shop(**SHOP, db_calls=calls), out)
    assert rows(result_df, "call_id", "outcome") == list(
        enumerate(expected_outcomes.values(), start=1)
    )
    assert rows(open_shop(spark, out)["bills"])[4:] == [
        (5, 1, "A", at(1), datetime(2025, 1, 31, 10), None, "cash_on_delivery", None),
        (6, 1, "B", at(2), datetime(2025, 1, 31, 10), "paid", None, None),
    ]


def test_append_deliveries_rounds_price_normalizes_carrier_and_counts_discount_usage(
    spark, make_shop, out
):
    payloads = [
        '{"shipping_address": "", "price_delivery": 1.005}',
        '{"shipping_address": "1 Road", "price_delivery": 1e3, "carrier": "vnpost", "estimated_date": "2025-01-09"}',
        '{"shipping_address": "1 Road", "price_delivery": 99999999.991}',
        '{"shipping_address": "1 Road", "price_delivery": -0.001}',
    ]
    calls = [
        {"op": "insert_delivery", "order_id": 1, "discount_id": 1, "body": payload}
        for payload in payloads
    ]
    fulfilment.append_deliveries(
        spark, make_shop(**SHOP, discounts=[{"usagecount": 5}], db_calls=calls), out
    )
    snapshot = open_shop(spark, out)
    assert rows(snapshot["deliveries"])[3:] == [
        (4, 1, "", "GHTK", None, None, Decimal("1.01"), 1),
        (5, 1, "1 Road", "VNPost", date(2025, 1, 9), None, 1000, 1),
    ]
    assert rows(snapshot["discounts"], "usagecount") == [(7,)]
    assert rows(snapshot["refused"], "call_id", "reason") == [
        (3, "bad_value"),
        (4, "bad_value"),
    ]


def test_rejected_review_does_not_block_resubmission(spark, make_shop, out):
    reviews = [(1, 9), (1, 4), (1, 5), (2, 5)]
    calls = [
        {
            "op": "add_review",
            "user_id": 1,
            "product_id": product_id,
            "rating": rating,
            "body": "fine",
        }
        for product_id, rating in reviews
    ]
    orders = [{"status": "Delivered"}, {}]
    order_lines = [{}, {"order_id": 2, "product_id": 2}]
    fulfilment.accept_reviews(
        spark,
        make_shop(
            shop_orders=orders,
            order_detail=order_lines,
            customer_products=[{}],
            db_calls=calls,
        ),
        out,
    )
    snapshot = open_shop(spark, out)
    assert rows(snapshot["customer_products"])[1:] == [
        (2, "review", 1, 1, 4, "fine", None, at(2))
    ]
    assert rows(snapshot["refused"], "call_id", "reason") == [
        (1, "bad_rating"),
        (3, "duplicate"),
        (4, "not_purchased"),
    ]
