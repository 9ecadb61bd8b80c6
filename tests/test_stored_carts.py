"""Tests for adding to stored carts, overwriting them, and publishing them as documents."""

from tests.shops import LONG_AGO, at, write_shop
from tests.support import rows
from tillflow.plans import carts
from tillflow.sources.shop import open_shop

SHOP = {
    "accounts": [{}],
    "products": [{}, {}],
    "product_storage": [{}, {"product_id": 2}],
    "customer_products": [{"quantity": 2, "entry_date": LONG_AGO}, {"kind": "wish"}],
}
ENTRY_COLUMNS = ("entry_id", "kind", "product_id", "quantity", "entry_date")


def test_add_to_cart_increments_stored_quantity_exactly_once(spark, make_shop, out):
    calls = [
        {"op": "add_to_cart", "user_id": 1, "product_id": product_id, "quantity": 3}
        for product_id in (1, 2, 9)
    ]
    shop = make_shop(**SHOP, db_calls=calls)
    for _ in range(2):
        carts.cart_accumulate(spark, shop, out)
    snapshot = open_shop(spark, out)
    assert rows(snapshot["customer_products"], *ENTRY_COLUMNS) == [
        (1, "cart", 1, 5, at(1)),
        (2, "wish", 1, None, None),
        (3, "cart", 2, 3, at(2)),
    ]
    assert rows(snapshot["refused"], "call_id", "reason") == [(3, "unknown_product")]


def test_cart_sync_overwrites_stored_quantity_without_deleting_entries(
    spark, make_shop, out
):
    ops = ["cart_add", "cart_sync", "cart_sync", "cart_remove", "cart_sync"]
    requests = [
        {"op": op, "customer_id": 1, "product_id": 1, "quantity": 3} for op in ops
    ]
    carts.cart_sync(spark, make_shop(**SHOP, app_requests=requests), out)
    assert rows(open_shop(spark, out)["customer_products"], *ENTRY_COLUMNS) == [
        (1, "cart", 1, 3, at(2)),
        (2, "wish", 1, None, None),
    ]


def test_cart_documents_are_upserted_by_key_and_retained_until_expiry(
    spark, tmp_path, out
):
    def publish(name: str, entries: list[dict], seconds: int) -> list[tuple]:
        shop = write_shop(tmp_path / name, products=[{}], customer_products=entries)
        return rows(
            carts.publish_cart_documents(spark, shop, out, at(seconds)),
            "cache_key",
            "cart_items.quantity",
        )

    assert publish("a", [{"quantity": 1}, {"customer_id": 2}], 0) == [
        ("cart:1", [1]),
        ("cart:2", [None]),
    ]
    assert publish("b", [{"quantity": 5}], 179) == [("cart:1", [5]), ("cart:2", [None])]
    assert publish("c", [], 180) == [("cart:1", [5])]
