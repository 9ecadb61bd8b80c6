"""Test that full-log replays match applying the log entries sequentially."""

from collections import Counter
from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.models.database import Database
from tests.models.storefront import Storefront
from tests.support import assert_rows, parametrize_jobs, rows, stored_tables
from tillflow.model.schema import TABLE_SCHEMAS
from tillflow.operators.stored_carts import get_cart_lines
from tillflow.plans.replay import replay_database_calls
from tillflow.replay import database
from tillflow.replay.ledger import Ledger
from tillflow.replay.statuses import compute_received_line_deltas
from tillflow.sources.shop import Shop, open_shop


@parametrize_jobs("replay_database_calls")
def test_database_replay_matches_reference_model(run):
    model = Database(run.shop)
    assert_rows(run.result, model.outcomes)

    after = run.after
    for table in TABLE_SCHEMAS:
        # Ignore entry_id: the job assigns new IDs to reviews first, but the reference model does not.
        actual_df = after[table].drop("entry_id")
        assert_rows(actual_df, model.rows(table, actual_df.columns))
    total_columns = ["order_id", "total_amount"]
    assert_rows(
        after["order_totals"].select(total_columns),
        model.rows("shop_orders", total_columns),
    )
    assert_rows(after["shortfalls"], model.shortfalls)
    assert (
        after["customer_products"]
        .groupBy("entry_id")
        .count()
        .where("count > 1")
        .isEmpty()
    )


@parametrize_jobs("storefront_visit_replay")
def test_visit_replay_matches_reference_model(spark, run):
    model = Storefront(run.shop, uses_stock=True)
    visits = model.replay_visits()
    order_values = Counter()
    for request_id, *_, subtotal in model.answers["ordered"]:
        order_values[request_id] += subtotal

    assert_rows(
        run.result.select(["visit_id", "n_cart_requests", "n_orders", "order_value"]),
        [
            (
                visit_id,
                len(request_ids),
                len(order_values.keys() & request_ids),
                sum(order_values[request_id] for request_id in request_ids),
            )
            for visit_id, request_ids in visits.items()
        ],
    )
    before = open_shop(spark, run.shop)
    after = run.after
    new_lines = (
        after["order_detail"]
        .join(before["order_detail"], "line_id", "left_anti")
        .join(after["shop_orders"], "order_id")
    )
    assert_rows(
        new_lines.select(
            "product_id", "customer_id", "quantity", "unit_price", "subtotal"
        ),
        [item[1:] for item in model.answers["ordered"]],
    )
    assert_rows(get_cart_lines(after["customer_products"]), model.stored_lines())
    assert_rows(
        after["product_storage"].select("stock_id", "inventory"),
        [
            (stock.stock_id, stock.inventory)
            for stock_rows in model.shelves.values()
            for stock in stock_rows
        ],
    )


def test_interrupted_replay_resumes_after_last_completed_stage(
    spark, make_shop, out, monkeypatch
):
    def fail_stage(*_):
        raise RuntimeError("stopped by the test")

    order_call = {
        "op": "create_order",
        "user_id": 1,
        "status": "processing",
        "body": '[{"product_id": 1, "quantity": 2}]',
    }
    bill_json = '{"transaction_id": "A", "due_date": "2025-01-31 00:00:00"}'
    update_call = {
        "op": "update_line",
        "line_id": 2,
        "order_id": 50,
        "amount": Decimal(1),
    }
    scenario = [
        ({"op": "set_price", "product_id": 1, "amount": Decimal(7)}, "updated"),
        (order_call, "created"),
        (order_call, "created"),
        ({"op": "delete_user", "user_id": 1}, "blocked"),
        ({"op": "insert_bill", "order_id": 1, "body": bill_json}, "inserted"),
        ({"op": "rekey_order", "order_id": 1, "new_order_id": 50}, "rekeyed"),
        ({"op": "delete_order", "order_id": 50}, "blocked"),
        (update_call, "duplicate"),
        ({"op": "complete_payment", "order_id": 50}, "paid"),
        ({"op": "delete_category", "category_id": 1}, "deleted"),
        (order_call, "unknown_product"),
        (update_call, "updated"),
    ]
    shop = make_shop(
        accounts=[{}], products=[{}], db_calls=[call for call, _ in scenario]
    )
    stages = database.STAGES
    monkeypatch.setattr(database, "STAGES", (*stages[:2], fail_stage))
    with pytest.raises(RuntimeError, match="stopped by the test"):
        replay_database_calls(spark, shop, out)
    assert Shop.latest(spark, out) is None

    monkeypatch.setattr(database, "STAGES", (fail_stage, fail_stage, *stages[2:]))
    result = replay_database_calls(spark, shop, out)
    assert [outcome for *_, outcome in rows(result)] == [
        outcome for _, outcome in scenario
    ]
    after = open_shop(spark, out)
    assert rows(after["order_detail"], "order_id", "product_id", "subtotal") == [
        (50, None, 1),
        (50, None, 14),
    ]
    assert rows(after["bills"], "order_id", "status") == [(50, "paid")]


def test_long_rekey_chains_converge_in_few_passes_without_reprocessing_unrelated_calls(
    spark, make_shop
):
    def make_rekey_call(old_id: int, new_id: int) -> dict:
        return {"op": "rekey_product", "product_id": old_id, "new_product_id": new_id}

    chained_calls = [
        make_rekey_call(1, 1001),
        *(make_rekey_call(i, i + 1) for i in range(1001, 2000)),
    ]
    chained_calls.insert(
        500, {"op": "set_price", "product_id": 1500, "amount": Decimal(7)}
    )
    cyclic_calls = [make_rekey_call(2, 9), make_rekey_call(9, 2)] * 500
    unrelated_calls = [
        {"op": "set_price", "product_id": product, "amount": Decimal(1)}
        for product in range(5000, 9000)
    ]
    shop = open_shop(
        spark,
        make_shop(
            products=[{}, {}],
            db_calls=[*chained_calls, *cyclic_calls, *unrelated_calls],
        ),
    )

    with patch.object(
        Ledger, "look_up", autospec=True, side_effect=Ledger.look_up
    ) as lookup_spy:
        rekey_outcomes = database.catalogue_stage(shop, None)["catalogue_calls"].where(
            "op = 'rekey_product'"
        )
    pass_inputs = [
        call.args[1] for call in lookup_spy.call_args_list if "old" in call.args[3]
    ]
    assert len(pass_inputs) <= 10
    assert all(calls.count() <= 2001 for calls in pass_inputs[1:])
    assert rows(
        rekey_outcomes.groupBy("outcome", "old.handle", "old.price").count()
    ) == [
        ("rekeyed", 1, 7, 500),
        ("rekeyed", 1, 10, 500),
        ("rekeyed", 2, 10, 1000),
    ]


def test_hot_order_line_changes_do_not_fan_out_across_status_changes(
    spark, split_hot_keys
):
    # Events repeat in a cycle of four: add a line, close the order, remove the line, reopen the order.
    events = spark.range(4000).selectExpr(
        "1 AS order_id", "id AS turn", "IF(id % 4 < 2, 1, -1) AS step"
    )
    line_changes = events.where("turn % 2 = 0").selectExpr(
        "*", "step AS lines", "2 AS customer_id", "3 AS product_id"
    )
    with stored_tables("tillflow.replay.statuses") as materialized:
        deltas = compute_received_line_deltas(
            line_changes, events.where("turn % 2 = 1").toDF("order_id", "at", "closed")
        )
    expected = [
        delta for seq in range(0, 4000, 4) for delta in ((seq + 1, 1), (seq + 2, -1))
    ]
    assert rows(deltas, "turn", "received") == expected
    assert [table.count() for table in materialized] == [4000]
