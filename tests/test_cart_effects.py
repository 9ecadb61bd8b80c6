"""Tests that cart replay accounts for earlier sales and looks up stock only for requests those sales can affect."""

from unittest.mock import patch

from tests.support import rows
from tillflow.replay.ledger import Ledger
from tillflow.replay.visits import compute_cart_effects


def test_looks_up_stock_only_for_requests_after_product_sale(spark):
    # Customers 1 and 2 both check out the last unit of product 2. The others each add a distinct product.
    requests_df = spark.range(1, 500).selectExpr(
        "id", "posexplode(IF(id < 3, array('add', 'order'), array('add')))"
    )
    steps_df = requests_df.selectExpr(
        *(f"id AS {column}" for column in ("customer_id", "request_id", "turn")),
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS ts",
        "pos AS step_no",
        "col AS action",
        "greatest(id, 2) AS product_id",
        "IF(col = 'add', 1L, NULL) AS quantity",
        "10.00 AS price",
        "1L AS available",
    )
    stored_carts_df = spark.sql(
        "SELECT 2L AS customer_id, 2L AS product_id, 5L AS quantity"
    )
    with patch.object(
        Ledger, "look_up", autospec=True, side_effect=Ledger.look_up
    ) as lookup_spy:
        effects_df = compute_cart_effects(steps_df, stored_carts_df)
    assert rows(effects_df, "customer_id", "product_id", "action", "quantity") == [
        (1, 2, "order", 1)
    ]
    assert [rows(call.args[1], "request_id") for call in lookup_spy.call_args_list] == [
        [(2,), (2,)]
    ]
