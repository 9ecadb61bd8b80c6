"""Tests for views and audits on small datasets with hand-computed results. All personal data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.shops import LONG_AGO
from tests.support import rows, settings
from tillflow.plans import accounts, fulfilment, integrity, views

JOB = {"department": "IT", "internal_id": 7, "hire_date": LONG_AGO}
GRANT = {"admin_level": "support", "granted_date": LONG_AGO}


@pytest.fixture
def shop(make_shop) -> str:
    return make_shop(
        accounts=[
            {
                "user_role": "CUSTOMER",
                "customer_info": {"address": 'Đường "1"\n', "dob": date(1990, 2, 3)},
            },
            {"user_role": "employee", "fullname": "Clerk", "employee_info": JOB},
            {
                "user_role": "Admin",
                "customer_info": None,
                "employee_info": JOB,
                "admin_info": GRANT,
            },
            {"user_role": "Admin"},
            {"user_role": "Customer "},
            {"email": ""},
        ],
        products=[{}],
        discounts=[
            {
                "discount_code": "OFF",
                "type_discount": "Discount on order",
                "max_discount": Decimal(2),
            }
        ],
        shop_orders=[
            {"employee_id": 2, "discount_order_id": 1},
            {"customer_id": 3, "employee_id": 1},
            {},
        ],
        order_detail=[
            {
                "quantity": 2,
                "unit_price": Decimal(4),
                "subtotal": Decimal(7),
                "discount_product_id": 1,
            },
            {"product_id": None, "unit_price": Decimal(5), "subtotal": Decimal(5)},
            {"order_id": 2},
            {"order_id": 3},
        ],
        bills=[{}, {}, {"order_id": 2}, {"order_id": 3}, {"order_id": 9}],
        customer_products=[
            {"kind": "review", "rating": 9, "content": "", "entry_date": LONG_AGO},
            {"kind": "review", "customer_id": 77},
            {"kind": "review", "product_id": 9},
            {"kind": "wish"},
        ],
    )


def test_role_profiles_use_record_matching_user_role(spark, shop):
    assert rows(
        accounts.role_profiles(spark, shop), "user_id", "user_role", "extra_info"
    ) == [
        (1, "customer", '{"dob":"1990-02-03","address":"Đường \\"1\\"\\n"}'),
        (2, "employee", '{"department":"IT","internal_id":7}'),
        (3, "admin", '{"admin_level":"support"}'),
        (4, "admin", None),
        (5, "customer ", None),
        (6, "customer", '{"dob":null,"address":null}'),
    ]


def test_directories_require_role_and_matching_record(spark, shop):
    assert rows(
        views.customer_directory(spark, shop), "customer_id", "email", "date_of_birth"
    ) == [
        (1, "user@example.org", date(1990, 2, 3)),
        (6, "", None),
    ]
    staff = views.staff_directory(spark, shop).drop(
        "username", "fullname", "created_date", "updated_date"
    )
    assert rows(staff) == [
        (2, "Employee", *JOB.values(), None, None),
        (3, "Admin", None, None, None, *GRANT.values()),
    ]


def test_order_total_includes_lines_excluded_from_view(spark, shop):
    date_and_status = (datetime(2024, 6, 1), "processing")
    address = 'Đường "1"\n'
    assert rows(views.order_full_info(spark, shop)) == [
        (1, 1, *date_and_status, 10, 1, address, "Clerk", "thing", 2, 4, "OFF"),
        (4, 3, *date_and_status, 0, 1, address, None, "thing", 1, None, None),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_order_lines_keep_unmatched_references_and_fan_out_on_duplicate_keys(
    spark, make_shop, broadcast_limit
):
    shop = make_shop(
        accounts=[
            {},
            {"fullname": "Clerk"},
            {"user_id": 2, "fullname": "Twin"},
            {"user_id": None},
        ],
        products=[{}],
        discounts=[
            {"discount_id": key, "discount_code": code}
            for key, code in [(1, "A"), (1, "B"), (None, "C")]
        ],
        shop_orders=[
            {},
            {"employee_id": 2},
            {"employee_id": 9},
            {"order_id": 3, "employee_id": 9},
            {"order_id": None},
        ],
        order_detail=[
            *({"discount_product_id": discount_id} for discount_id in (None, 1, 9)),
            *({"order_id": order_id} for order_id in (2, 3, None)),
            {"line_id": 1},
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert rows(
            views.order_full_info(spark, shop),
            "line_id",
            "employee_name",
            "discount_applied",
        ) == [
            *[(1, None, None)] * 2,
            (2, None, "A"),
            (2, None, "B"),
            (3, None, None),
            (4, "Clerk", None),
            (4, "Twin", None),
            *[(5, None, None)] * 2,
        ]


def test_bill_summary_reports_full_gross_amount_on_each_bill(spark, shop):
    summary = rows(
        views.bill_summary(spark, shop), "bill_id", "employee_name", "total_bill_amount"
    )
    assert summary == [(1, "Clerk", 13), (2, "Clerk", 13), (3, "Some One", None)]


def test_product_reviews_preserve_stored_values(spark, shop):
    assert rows(views.product_reviews(spark, shop)) == [
        (1, 1, "thing", 9, "", LONG_AGO),
        (1, 77, "thing", *[None] * 3),
    ]


def test_account_foreign_keys_require_matching_role_record(spark, shop):
    assert rows(integrity.check_foreign_keys(spark, shop)) == [
        ("bills", 5, "order_id", 9),
        ("customer_products", 2, "customer_id", 77),
        ("customer_products", 3, "product_id", 9),
        ("shop_orders", 2, "customer_id", 3),
        ("shop_orders", 2, "employee_id", 1),
    ]


def test_order_status_audit_uses_first_bill_and_first_delivery(spark, make_shop):
    delivered = {"delivered_date": date(2024, 6, 2)}
    bills = [
        (2, "paid"),
        (3, "pending"),
        (3, "paid"),
        (4, "PAID"),
        (5, None),
        (6, "paid"),
    ]
    shop = make_shop(
        shop_orders=[
            {"status": status}
            for status in [
                *["Received"] * 4,
                "processing",
                "delivered",
                "processing",
                "",
            ]
        ],
        bills=[{"order_id": order_id, "status": status} for order_id, status in bills],
        deliveries=[
            {"order_id": 4},
            *({"order_id": order_id} | delivered for order_id in (3, 4, 5, 6)),
        ],
    )
    assert rows(fulfilment.order_status_audit(spark, shop)) == [
        (1, "received", "no_bill", 0, 0),
        (2, "received", "no_delivery", 1, 0),
        (3, "received", "unpaid", 2, 1),
        (4, "received", "undelivered", 1, 2),
        (5, "processing", "ready", 1, 1),
    ]


def test_row_rules_count_code_points_and_ignore_case_but_not_whitespace(
    spark, make_shop
):
    shop = make_shop(
        accounts=[
            {"username": "🧺" * 30, "sex": "MALE"},
            {"username": "x" * 31, "employee_info": {"department": ""}},
        ],
        bills=[{"status": None}, {"status": "paid "}],
        product_storage=[{"inventory": 0}, {"inventory": -1}],
        customer_products=[{"kind": "wish", "rating": 6, "quantity": 0}],
    )
    assert rows(integrity.check_row_rules(spark, shop)) == [
        ("accounts", 2, "department", "enum"),
        ("accounts", 2, "username", "length"),
        ("bills", 2, "status", "enum"),
        ("customer_products", 1, "quantity", "check"),
        ("customer_products", 1, "rating", "check"),
        ("product_storage", 2, "inventory", "check"),
    ]


def test_unique_key_check_flags_duplicate_empty_strings_but_not_nulls(spark, make_shop):
    shop = make_shop(
        accounts=[{"username": name} for name in ("Én", "en", "én ", "éN")],
        discounts=[{"discount_code": code} for code in (None, None, "", "")],
        order_detail=[
            {"product_id": product_id} for product_id in (None, None, 2, 2, 2)
        ],
    )
    expected = [
        ("accounts", "én", 2, 1, 4),
        ("discounts", "", 2, 3, 4),
        ("order_detail", "1,2", 3, 3, 5),
    ]
    assert rows(integrity.check_unique_keys(spark, shop)) == expected


def test_bulk_append_check_validates_new_and_existing_rows_together(spark, make_shop):
    put_call = {
        "op": "put_product",
        "amount": Decimal(10**12),
        "product_args": {"product_name": ""},
    }
    shop = make_shop(
        accounts=[{"employee_info": JOB | {"hire_date": None}}],
        categories=[{}],
        products=[{}],
        discounts=[{}, {"category_id": 8}],
        customer_products=[{}, {"kind": "wish"}],
        db_calls=[
            put_call | {"product_id": 1, "category_id": 8},
            *[{"op": "insert_line", "order_id": 1, "quantity": -1}] * 2,
            {"op": "add_to_cart", "user_id": 1, "product_id": 1},
            *[{"op": "add_review", "product_id": 1}] * 2,
        ],
    )
    assert rows(integrity.check_bulk_append(spark, shop)) == [
        ("accounts", "export", 1, "not_null", "hire_date"),
        ("customer_products", "call", 4, "unique", "product_id"),
        ("customer_products", "call", 5, "not_null", "customer_id"),
        ("customer_products", "call", 6, "not_null", "customer_id"),
        ("customer_products", "export", 1, "not_null", "entry_date"),
        ("customer_products", "export", 1, "unique", "product_id"),
        ("discounts", "export", 2, "foreign_key", "category_id"),
        ("order_detail", "call", 2, "not_null", "line_id"),
        ("order_detail", "call", 3, "not_null", "line_id"),
        ("products", "call", 1, "foreign_key", "category_id"),
        ("products", "call", 1, "primary_key", "product_id"),
        ("products", "export", 1, "primary_key", "product_id"),
    ]
