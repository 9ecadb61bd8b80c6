"""Tests that chaining jobs neither reapplies log entries nor propagates stale data."""

from decimal import Decimal

from tests.shops import write_table
from tests.support import rows
from tillflow.plans import carts, integrity, orders, pricing, search, transfer
from tillflow.sources.shop import open_shop

ORDER = {
    "op": "create_order",
    "user_id": 1,
    "status": "processing",
    "body": '[{"product_id": 1, "quantity": 2}]',
}


def test_applies_only_unprocessed_calls_from_updated_log(spark, make_shop, tmp_path):
    first_dir, attached_dir, second_dir = (
        str(tmp_path / name) for name in ("first", "attached", "second")
    )
    orders.create_orders(
        spark,
        make_shop(accounts=[{}], products=[{}], product_storage=[{}], db_calls=[ORDER]),
        first_dir,
    )
    assert open_shop(spark, first_dir).new_calls(None).isEmpty()

    write_table(tmp_path / "logs" / "db_calls.parquet", "db_calls", [ORDER, ORDER])
    assert rows(
        transfer.attach_logs(spark, first_dir, attached_dir, str(tmp_path / "logs"))
    ) == [("db_calls", 2)]
    assert rows(
        orders.create_orders(spark, attached_dir, second_dir), "call_id", "order_id"
    ) == [(2, 2)]
    assert rows(open_shop(spark, second_dir)["product_storage"], "inventory") == [(96,)]


def test_jobs_are_idempotent_when_rerun_on_own_output(spark, make_shop, tmp_path):
    shop_dir = make_shop(
        accounts=[{}],
        products=[{}],
        product_storage=[{}],
        db_calls=[{"op": "add_to_cart", "user_id": 1, "product_id": 1, "quantity": 3}],
        app_requests=[
            {
                "op": "checkout",
                "customer_id": 1,
                "selections": [{"product_id": 1, "quantity": 5}],
            }
        ],
    )
    for step, job in enumerate([carts.cart_accumulate, carts.cart_checkout] * 2):
        job(spark, shop_dir, shop_dir := str(tmp_path / str(step)))
    snapshot = open_shop(spark, shop_dir)
    assert (
        rows(snapshot["customer_products"], "quantity"),
        rows(snapshot["order_detail"], "quantity"),
    ) == ([(3,)], [(5,)])


def test_cascades_leave_no_stale_order_totals_or_index_postings(
    spark, make_shop, tmp_path
):
    shop_dir = make_shop(
        products=[{"product_name": "red lamp"}, {"product_name": "tall lamp"}, {}],
        shop_orders=[{}, {}],
        order_detail=[{"order_id": 2, "subtotal": Decimal(5)}],
        db_calls=[
            {"op": "delete_order", "order_id": 1},
            {"op": "delete_product", "product_id": 1},
            {"op": "rekey_order", "order_id": 2, "new_order_id": 20},
        ],
    )
    jobs = [
        pricing.order_totals,
        search.search_index_build,
        integrity.cascade_delete,
        integrity.cascade_rekey,
    ]
    for step, job in enumerate(jobs):
        job(spark, shop_dir, shop_dir := str(tmp_path / str(step)))
    assert rows(
        open_shop(spark, shop_dir)["order_totals"], "order_id", "total_amount"
    ) == [(20, 5)]
    assert rows(search.search_natural(spark, shop_dir, "lamp"), "product_id") == [(2,)]
