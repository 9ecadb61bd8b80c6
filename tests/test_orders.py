"""Test pricing rules, order creation, line changes and their published tables on a small dataset."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.models.base import (
    by_id,
    line_subtotal,
    subtract_discount,
    read_ordered_log,
    get_discount_amount,
)
from tests.shops import at
from tests.support import assert_rows, parametrize_jobs, rows
from tillflow.operators.orders import parse_basket
from tillflow.plans import orders, pricing
from tillflow.sources.shop import open_shop


def code(discount_type: str, min_value: int, amount: int | None, **overrides) -> dict:
    amounts = {
        "min_value_apply": Decimal(min_value),
        "max_discount": amount and Decimal(amount),
    }
    return {"type_discount": f"Discount on {discount_type}"} | amounts | overrides


SHOP = {
    "accounts": [{}],
    "products": [
        {"price": Decimal("999.99")},
        {"price": Decimal("249.99"), "category_id": 3},
    ],
    "product_storage": [{"inventory": 3}, {"product_id": 2, "inventory": 50}],
    "discounts": [
        code("order", 100, 50, usagelimit=3),
        code("delivery", 0, 20),
        code("categories", 500, 150, category_id=1),
        code("order", 0, None),
    ],
}


def make_order_call(*items: tuple[int, int], **overrides) -> dict:
    basket = [
        {"product_id": product, "quantity": quantity} for product, quantity in items
    ]
    return {
        "op": "create_order",
        "user_id": 1,
        "status": "Processing",
        "body": json.dumps(basket),
    } | overrides


def test_category_discount_applies_once_per_line_in_matching_category(spark, make_shop):
    lines = [{"quantity": 2}, {"product_id": 2, "quantity": 3}, {"product_id": None}]
    shop = make_shop(
        **SHOP, order_detail=[line | {"discount_product_id": 3} for line in lines]
    )
    assert rows(
        pricing.reprice_order_lines(spark, shop),
        "line_id",
        "discount_amount",
        "new_subtotal",
    ) == [
        (1, 150, Decimal("1849.98")),
        (2, 0, Decimal("749.97")),
        (3, 0, None),
    ]
    assert (
        rows(
            pricing.reprice_order_lines(spark, shop, clock=at(10**8)), "discount_amount"
        )
        == [(0,)] * 3
    )


def test_order_discount_requires_min_value_matching_type_and_nonempty_order(
    spark, make_shop
):
    cases = [("100.00", 1), ("99.99", 1), ("500.00", 2), ("500.00", 4)]
    shop = make_shop(
        **SHOP,
        shop_orders=[
            {"discount_order_id": discount_id} for _, discount_id in [*cases, (None, 4)]
        ],
        order_detail=[
            {"order_id": order_id, "subtotal": Decimal(amount)}
            for order_id, (amount, _) in enumerate(cases, start=1)
        ],
    )
    totals = rows(pricing.order_totals(spark, shop), "order_id", "total_amount")
    assert totals == [(1, 50), (2, Decimal("99.99")), (3, 500), (4, None), (5, 0)]


def test_delivery_discount_can_exceed_fee(spark, make_shop):
    shop = make_shop(**SHOP, shop_orders=[{}], deliveries=[{"delivery_discount": 2}])
    assert rows(
        pricing.delivery_discounts(spark, shop), "discount_amount", "net_fee"
    ) == [(20, -10)]


def test_loyalty_points_are_rounded_down_per_order(spark, make_shop):
    amounts = ["500000.00", "9999.99", "9999.99", "-0.01"]
    lines = [
        {"order_id": order_id, "subtotal": Decimal(amount)}
        for order_id, amount in enumerate(amounts, start=1)
    ]
    shop = make_shop(
        accounts=[{"customer_info": {"loyalty_points": 100}}],
        shop_orders=[{}] * 4,
        order_detail=lines,
    )
    points = rows(pricing.loyalty_points(spark, shop), "order_id", "points", "balance")
    assert points == [(1, 50, 150), (2, 0, 150), (3, 0, 150), (4, -1, 149)]


def test_usage_limit_of_three_allows_two_redemptions_but_counts_all(
    spark, make_shop, out
):
    shop = make_shop(**SHOP, shop_orders=[{"discount_order_id": 1}] * 4)
    assert rows(
        pricing.discount_redemptions(spark, shop), "use_no", "within_limit"
    ) == [
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    ]
    for _ in range(2):
        pricing.discount_usage_counters(spark, shop, out)
    assert rows(open_shop(spark, out)["discounts"], "discount_id", "usagecount") == [
        (1, 4),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_parse_basket_accepts_only_arrays_of_items_with_integer_fields(spark):
    # The malformed payloads are synthetic test data.
    valid = {
        "[]": [],
        ' [{"quantity": 2, "product_id": 7, "note": {"a": 1, "a": 2}}]\n': [
            {"product_id": 7, "quantity": 2}
        ],
        '[{"product_id": "x", "product_id": 9223372036854775807, "quantity": -1}]': [
            {"product_id": 2**63 - 1, "quantity": -1}
        ],
    }
    invalid_quantities = [
        '"2"',
        "2.0",
        "2e0",
        "true",
        "null",
        "[2]",
        "2147483648",
        "02",
        "NaN",
    ]
    invalid = [
        f'[{{"product_id": 7, "quantity": {value}}}]' for value in invalid_quantities
    ]
    invalid += [
        None,
        "",
        "null",
        "[null]",
        "[[]]",
        "[{}]",
        "[] []",
        "[],[]",
        "[]]",
        '{"product_id": 7, "quantity": 2}',
    ]
    invalid += [
        "[{'product_id': 7, 'quantity': 2}]",
        '[{"product_id": 7, "quantity": 2}, 3]',
        '[{"product_id": 7, "quantity": 2},]',
    ]
    bodies = spark.createDataFrame(
        [(body,) for body in [*valid, *invalid]], "body string"
    )
    assert dict(
        rows(bodies.select("body", parse_basket(col("body"))))
    ) == valid | dict.fromkeys(invalid)


def test_order_creation_is_atomic(spark, make_shop, out):
    calls = [
        make_order_call((1, 2), (2, 1), discount_id=1),
        make_order_call((2, 1), (2, 1), discount_id=1),
        make_order_call(discount_id=1),
        make_order_call((1, 2), discount_id=1),
    ]
    shop = make_shop(
        **SHOP,
        shop_orders=[{"order_id": 10}],
        order_detail=[{"line_id": 20}],
        db_calls=calls,
    )
    for _ in range(2):
        result = orders.create_orders(spark, shop, out)

    assert rows(result) == [
        (1, "created", 11, 2, Decimal("2199.97")),
        (2, "duplicate_product", None, None, None),
        (3, "created", 12, 0, 0),
        (4, "created", 13, 1, Decimal("1999.98")),
    ]
    published = open_shop(spark, out)
    assert rows(published["shop_orders"], "order_id", "status") == [
        (order_id, "processing") for order_id in (10, 11, 12, 13)
    ]
    assert rows(published["order_detail"], "line_id", "order_id", "product_id") == [
        (20, 1, 1),
        (21, 11, 1),
        (22, 11, 2),
        (23, 13, 1),
    ]
    assert rows(published["product_storage"], "product_id", "inventory") == [
        (1, 0),
        (2, 49),
    ]
    assert rows(published["shortfalls"], "line_id", "units_short") == [(23, 1)]
    assert rows(published["discounts"].where("discount_id = 1"), "usagecount") == [(3,)]
    assert rows(published["refused"], "call_id", "reason") == [(2, "duplicate_product")]


def test_large_subtotal_widens_decimal_type(spark, make_shop, out):
    products = [{"price": Decimal("99999999.99")}]
    existing_lines = [{"subtotal": Decimal("1.25")}]
    orders.create_orders(
        spark,
        make_shop(
            accounts=[{}],
            products=products,
            order_detail=existing_lines,
            db_calls=[make_order_call((1, 10**9))],
        ),
        out,
    )
    assert rows(open_shop(spark, out)["order_detail"], "subtotal") == [
        (Decimal("1.25"),),
        (Decimal("99999999990000000.00"),),
    ]


def test_inserted_lines_update_order_total_and_stock(spark, make_shop, out):
    call = {
        "op": "insert_line",
        "order_id": 1,
        "product_id": 1,
        "quantity": 2,
        "discount_id": 3,
        "amount": Decimal(1),
    }
    existing_tables = {
        "shop_orders": [{"discount_order_id": 1}, {}],
        "order_detail": [{"product_id": 2, "subtotal": Decimal("249.99")}],
    }
    orders.insert_order_lines(
        spark, make_shop(**SHOP, **existing_tables, db_calls=[call, call]), out
    )
    published = open_shop(spark, out)
    assert rows(published["order_detail"].where("line_id > 1")) == [
        (2, 1, 1, 2, Decimal("999.99"), 3, Decimal("1849.98"))
    ]
    assert rows(published["order_totals"], "order_id", "total_amount") == [
        (1, Decimal("2049.97"))
    ]
    assert rows(published["product_storage"], "product_id", "inventory") == [
        (1, 1),
        (2, 50),
    ]
    assert rows(published["refused"], "call_id", "reason") == [(2, "duplicate")]


@pytest.mark.parametrize(
    ("job", "call", "lines", "totals"),
    [
        (
            orders.order_totals_after_delete,
            {"op": "delete_line"},
            [(2, 2), (3, 3)],
            [0, 10, 10],
        ),
        (
            orders.order_totals_after_update,
            {"op": "update_line", "order_id": 2, "amount": Decimal(7)},
            [(1, 2), (2, 2), (3, 3)],
            [0, 17, 10],
        ),
    ],
)
def test_line_changes_are_merged_into_published_totals(
    spark, make_shop, tmp_path, out, job, call, lines, totals
):
    existing_lines = [
        {"order_id": order_id, "subtotal": Decimal(10)} for order_id in (1, 2, 3)
    ]
    shop = make_shop(
        shop_orders=[{}] * 3,
        order_detail=existing_lines,
        db_calls=[call | {"line_id": 1}],
    )
    pricing.order_totals(spark, shop, str(tmp_path / "totalled"))
    job(spark, str(tmp_path / "totalled"), out)
    published = open_shop(spark, out)
    assert rows(published["order_detail"], "line_id", "order_id") == lines
    assert rows(published["order_totals"], "order_id", "total_amount") == list(
        enumerate(totals, start=1)
    )


@parametrize_jobs("stream_order_totals")
def test_streaming_totals_match_sequential_replay(run):
    stored_orders, products, discounts = (
        by_id(run.shop, table) for table in ("shop_orders", "products", "discounts")
    )
    lines = {
        line_id: (line.order_id, line.subtotal)
        for line_id, line in by_id(run.shop, "order_detail").items()
    }
    changed_at = {}
    for call in read_ordered_log(
        run.shop, "db_calls", "insert_line", "update_line", "delete_line"
    ):
        old_line, has_valid_keys = (
            lines.get(call.line_id),
            call.order_id in stored_orders and call.line_id is not None,
        )
        if (
            call.op == "insert_line"
            and has_valid_keys
            and not old_line
            and (call.quantity or 0) > 0
        ):
            lines[call.line_id] = (
                call.order_id,
                line_subtotal(
                    products.get(call.product_id), discounts.get(call.discount_id), call
                ),
            )
        elif call.op == "update_line" and has_valid_keys and old_line:
            lines[call.line_id] = (call.order_id, call.amount)
        elif call.op == "delete_line" and old_line:
            del lines[call.line_id]
        else:
            continue
        changed_at |= {
            line[0]: call.ts
            for line in (old_line, lines.get(call.line_id))
            if line and line[0] in stored_orders
        }

    subtotals = defaultdict(Decimal)
    for order_id, subtotal in lines.values():
        subtotals[order_id] += subtotal or 0
    expected = [
        (
            order_id,
            subtotals[order_id],
            subtract_discount(
                subtotals[order_id],
                get_discount_amount(
                    discounts.get(stored_orders[order_id].discount_order_id),
                    "order",
                    subtotals[order_id],
                    ts,
                ),
            ),
        )
        for order_id, ts in changed_at.items()
    ]
    assert_rows(run.result, expected)
