"""Tests for reports and dashboards on small datasets with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import assert_rows, rows
from tillflow.plans import pricing, ranking, reports, stock
from tillflow.sources.shop import open_shop

JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)


def received(day: str = "06-01", **overrides) -> dict:
    return {
        "status": "received",
        "order_date": datetime.fromisoformat(f"2024-{day}"),
    } | overrides


def line(
    order_id: int, subtotal: str | None = None, price: str | None = None, **overrides
) -> dict:
    amounts = {
        "subtotal": subtotal and Decimal(subtotal),
        "unit_price": price and Decimal(price),
    }
    return {"order_id": order_id} | amounts | overrides


def code(amount: str | None, applies_to: str = "order", **overrides) -> dict:
    return {
        "type_discount": f"discount ON {applies_to}",
        "max_discount": amount and Decimal(amount),
    } | overrides


def test_revenue_report_counts_each_order_once_per_grain(spark, make_shop):
    shop = make_shop(
        products=[{}, {"category_id": 2}],
        shop_orders=[
            received(),
            received("07-31", status="RECEIVED"),
            received(status="received "),
        ],
        order_detail=[
            line(1, "15", "10", quantity=2),
            line(1, "-1", None, product_id=2),
            line(2, None, "3", product_id=99),
            line(3, "1000", "1000"),
        ],
    )
    assert rows(reports.revenue_report(spark, shop)) == [
        ("all", None, None, 2, 4, 23, 14),
        ("category", JUNE, 1, 1, 2, 20, 15),
        ("category", JUNE, 2, 1, 1, 0, -1),
        ("category", JULY, None, 1, 1, 3, 0),
        ("month", JUNE, None, 1, 3, 20, 14),
        ("month", JULY, None, 1, 1, 3, 0),
    ]


def test_customer_report_computes_loyalty_points_per_order(spark, make_shop):
    shop = make_shop(
        accounts=[
            {"customer_info": {"loyalty_points": 50}},
            {"user_role": "CUSTOMER"},
            {"user_role": "Employee"},
        ],
        discounts=[code("100"), code(None)],
        shop_orders=[
            received(),
            received(),
            received(discount_order_id=1),
            received("07-02", discount_order_id=2),
            {},
        ],
        order_detail=[
            line(1, "19999"),
            line(2, "19999"),
            line(3, "40"),
            line(4, "90000"),
            line(5, "90000"),
        ],
    )
    assert rows(reports.customer_report(spark, shop)) == [
        (1, "Some One", 4, 39_938, 1, datetime(2024, 6, 1), datetime(2024, 7, 2)),
        (2, "Some One", 0, 0, 0, None, None),
    ]


def test_inventory_report_uses_unadjusted_stock_levels(spark, make_shop):
    shop = make_shop(
        products=[{}, {"price": Decimal(1)}],
        warehouses=[{"capacity": 100}, {"capacity": 0}, {}],
        product_storage=[
            {},
            {"inventory": 55},
            {"product_id": 2, "inventory": -5},
            {"product_id": 9, "storage_id": 2},
        ],
    )
    expected = [
        (1, "Town", 1, 150, 1545, 1.5),
        (2, "Town", 0, 0, 0, None),
        (3, "Town", 0, 0, 0, 0.0),
    ]
    assert rows(reports.inventory_report(spark, shop)) == expected


def test_sales_mart_prorates_discounts_to_the_cent(spark, make_shop, out):
    shop = make_shop(
        accounts=[{}, {"customer_info": None}],
        products=[{}, {"category_id": 7}],
        categories=[{}],
        discounts=[code("1"), code("0.05", min_value_apply=Decimal(-9)), code(None)],
        shop_orders=[
            {"discount_order_id": 1},
            {"discount_order_id": 2, "customer_id": 2},
            {"discount_order_id": 3},
        ],
        order_detail=[
            *(line(1, amount) for amount in ("1", "1", "-2", "4")),
            *(line(2, amount, product_id=2) for amount in (None, "-3")),
            line(3, "8", product_id=9),
            line(9, "8"),
        ],
    )
    facts = rows(
        reports.build_sales_mart(spark, shop, out).drop(
            "order_id", "order_day", "quantity", "line_amount"
        )
    )
    assert [
        (*fact[:4], *(amount and float(amount) for amount in fact[4:]))
        for fact in facts
    ] == [
        (1, 1, 1, "things", 0.17, 0.83),
        (2, 1, 1, "things", 0.17, 0.83),
        (3, 1, 1, "things", 0, -2),
        (4, 1, 1, "things", 0.66, 3.34),
        (5, None, 2, None, 0.03, -0.03),
        (6, None, 2, None, 0.02, -3.02),
        (7, 1, None, None, None, None),
    ]
    mart = open_shop(spark, out)
    assert rows(mart["date_dimension"]) == [
        (JUNE, "Sat", date(2024, 5, 27), JUNE, 2, 2024)
    ]
    assert rows(mart["product_dimension"]) == [
        (1, "thing", 1, "things"),
        (2, "thing", 7, None),
    ]
    assert rows(mart["customer_dimension"]) == [(1, "Some One")]
    assert rows(mart["lines_without_order"], "line_id") == [(8,)]


def test_customer_cohorts_use_calendar_months(spark, make_shop):
    orders = [
        received("06-30"),
        received("07-01"),
        received("07-02"),
        received(customer_id=2),
        {"customer_id": 3},
    ]
    shop = make_shop(
        shop_orders=orders, order_detail=[line(1, "5"), line(2, "7"), line(2, None)]
    )
    assert rows(reports.customer_cohorts(spark, shop)) == [
        (JUNE, 0, 2, 2, 1.0, 5),
        (JUNE, 1, 2, 1, 0.5, 7),
    ]


def test_unpaid_order_is_aged_by_earliest_open_bill(spark, make_shop):
    def make_bill(order_id: int, status: str | None, due_date: str) -> dict:
        return {
            "order_id": order_id,
            "status": status,
            "due_date": datetime.fromisoformat(due_date),
        }

    bills = [
        *(
            make_bill(1, "PENDING", "2024-12-02 23:00"),
            make_bill(1, None, "2024-12-20"),
            make_bill(1, "canceled", "2024-01-01"),
        ),
        *(make_bill(2, None, "2024-12-01"), make_bill(3, "pending", "2025-01-01")),
        *(make_bill(4, "pending", "2024-01-01"), make_bill(4, "paid", "2024-01-01")),
    ]
    shop = make_shop(
        shop_orders=[{}] * 4, bills=bills, order_detail=[line(1, "1", "4", quantity=2)]
    )
    expected = [(1, "1_30", 1, 8, 30), (1, "31_60", 1, 0, 31), (1, "not_due", 1, 0, 0)]
    assert rows(reports.overdue_bills(spark, shop)) == expected


def test_carrier_on_time_rate_requires_delivered_and_estimated_dates(spark, make_shop):
    def make_delivery(delivered_day: int, estimated_day: int | None) -> dict:
        dates = {
            "delivered_date": date(2024, 6, delivered_day),
            "estimated_date": estimated_day and date(2024, 6, estimated_day),
        }
        return {"carrier": "VNPost"} | dates

    deliveries = [
        make_delivery(2, 2),
        make_delivery(3, 2),
        make_delivery(6, None),
        make_delivery(30, None),
        {},
        {"order_id": 9},
    ]
    assert rows(
        reports.carrier_performance(
            spark, make_shop(shop_orders=[{}], deliveries=deliveries)
        )
    ) == [
        ("unknown", JUNE, 1, 0, 0, None, None, 10),
        ("vnpost", JUNE, 4, 4, 1, 0.5, 3.5, 40),
    ]


def test_product_scorecard_verifies_reviews_and_wishlists_against_purchases(
    spark, make_shop
):
    reviews = [
        {"kind": "review", "customer_id": author, "rating": rating}
        for author, rating in enumerate([9, 5, 2])
    ]
    shop = make_shop(
        products=[{}, {}],
        shop_orders=[received(), {"status": "Delivered"}, {"customer_id": 2}],
        order_detail=[line(1, quantity=2), line(2, quantity=3), line(3)],
        customer_products=[
            *reviews,
            {"kind": "wish"},
            {"kind": "wish", "customer_id": 2},
            {"quantity": 4},
            {},
        ],
    )
    assert rows(reports.product_scorecard(spark, shop)) == [
        (1, 5, 1, 3, 1, 3.5, 2, 1, 4),
        (2, *[0] * 4, None, 0, 0, 0),
    ]


def test_weekly_best_sellers_compare_only_with_previous_calendar_week(spark, make_shop):
    sales = [(1, 1, 1), (1, 2, 5), (1, 3, 5), (1, 4, 9), (2, 1, 7), (3, 1, 2)]
    shop = make_shop(
        products=[{}] * 4,
        shop_orders=[received("06-02 23:59"), received("06-03"), received("06-17")],
        order_detail=[
            line(order_id, product_id=product_id, quantity=units)
            for order_id, product_id, units in sales
        ],
    )
    assert rows(
        ranking.weekly_category_best_sellers(spark, shop).drop("category_id")
    ) == [
        (date(2024, 5, 27), 1, 4, 9, 0),
        (date(2024, 5, 27), 2, 2, 5, 0),
        (date(2024, 5, 27), 3, 3, 5, 0),
        (date(2024, 6, 3), 1, 1, 7, 1),
        (date(2024, 6, 17), 1, 1, 2, 0),
    ]


def test_payable_amount_can_be_negative_or_null(spark, make_shop):
    shop = make_shop(
        discounts=[code("50"), code("4", "delivery"), code(None, "delivery")],
        shop_orders=[{"discount_order_id": 1}, {"discount_order_id": 1}, {}],
        order_detail=[line(1, "18", "10", quantity=2)],
        deliveries=[
            {"delivery_discount": 2},
            {"delivery_discount": 1},
            {"order_id": 3, "delivery_discount": 3},
        ],
    )
    expected = [
        (1, 20, 18, 50, 20, 4, -16),
        (2, 0, 0, 0, 0, 0, 0),
        (3, 0, 0, 0, 10, None, None),
    ]
    assert rows(pricing.order_payable_breakdown(spark, shop)) == expected


def test_line_that_exactly_depletes_stock_is_not_a_shortfall(spark, make_shop):
    shop = make_shop(
        product_storage=[
            {"inventory": 5},
            {"inventory": -9},
            {"product_id": 2, "inventory": 1},
        ],
        shop_orders=[received("07-01"), {}],
        order_detail=[
            line(1, price="3", quantity=2),
            line(2, quantity=5),
            line(1),
            line(1, product_id=2),
            line(9),
        ],
    )
    assert rows(stock.stock_shortfalls(spark, shop)) == [
        (1, 5, 8, 3, 2, 1, datetime(2024, 7, 1), 6)
    ]


def test_demand_window_starts_exactly_four_weeks_before_as_of_time(spark, make_shop):
    shop = make_shop(
        products=[{}, {}],
        product_storage=[{}],
        shop_orders=[
            received("12-03 23:59:59"),
            received("12-04"),
            {"order_date": datetime(2025, 1, 1)},
        ],
        order_detail=[
            line(1, quantity=60),
            line(2, quantity=30),
            line(3, quantity=99),
            line(1, product_id=2),
        ],
    )
    assert_rows(stock.restock_alerts(spark, shop), [(1, 1, 10, 30, 28 / 3, 20)])
