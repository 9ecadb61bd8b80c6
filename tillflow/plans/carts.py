"""Jobs that process live and stored carts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tillflow.functions.amounts import to_money
from tillflow.functions.clock import timestamp_lit
from tillflow.model.policy import CART_TTL, EXPORT_TIME
from tillflow.operators import checkout, live_carts, stored_carts
from tillflow.operators.catalogue import with_effective_price
from tillflow.operators.changes import accepted, align_to_schema, get_rejected_calls
from tillflow.operators.live_carts import ITEM_KEY
from tillflow.operators.pricing import with_total
from tillflow.operators.relational import REQUEST_ORDER, join_aggregate, union_all
from tillflow.operators.timeline import Timeline
from tillflow.operators.views import entries
from tillflow.plans.orders import build_stock_changes, build_totals_upsert
from tillflow.sources import documents
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import Shop, mark_applied, open_shop
from tillflow.sources.snapshots import Append, Change, Snapshot, Upsert

CART_DOCUMENT_SCHEMA = (
    f"user_id bigint, items {stored_carts.CART_ITEMS_TYPE}, last_updated timestamp_ntz"
)


def _get_product_offers(shop: Shop) -> DataFrame:
    return live_carts.get_product_offers(shop["products"], shop["product_storage"])


def _validate_and_price_adds(shop: Shop) -> DataFrame:
    return live_carts.validate_and_price_adds(
        shop.requests("cart_add", *ITEM_KEY, "quantity"), _get_product_offers(shop)
    )


def _build_cart_steps(shop: Shop, *extra_ops: str) -> DataFrame:
    """Build the cart steps for all add and remove requests, plus those for `extra_ops`."""
    requests = shop.requests(
        ["cart_add", "cart_remove", *extra_ops], *live_carts.CART_ARGUMENTS
    )
    return live_carts.build_cart_steps(requests, _get_product_offers(shop))


def _replay_with_stored_carts(shop: Shop, op: str) -> Timeline:
    stored_lines = entries(shop["customer_products"], "cart")
    return live_carts.replay(
        live_carts.with_stored_carts(
            _build_cart_steps(shop, op), stored_lines, shop["products"]
        )
    )


def _replay_for_customers(shop: Shop, op: str) -> Timeline:
    return live_carts.replay(
        live_carts.drop_non_customer_writes(
            _build_cart_steps(shop, op), shop["accounts"]
        )
    )


def build_order_changes(
    shop: Shop, new_orders: DataFrame, items: DataFrame
) -> dict[str, Change]:
    """Build the table changes for checkouts: new orders, their lines and totals, and stock deductions."""
    lines = checkout.new_lines(items, new_orders, shop["order_detail"])
    return {
        "shop_orders": Append(align_to_schema(shop["shop_orders"], new_orders)),
        "order_detail": Append(align_to_schema(shop["order_detail"], lines)),
        "order_totals": build_totals_upsert(
            with_total(new_orders, shop["discounts"], col("ts"))
        ),
        **build_stock_changes(shop, lines),
    }


def build_cart_upsert(customer_products: DataFrame, changed_lines: DataFrame) -> Upsert:
    """Build an upsert of changed cart lines into customer_products, leaving other entries unchanged."""
    return Upsert(
        stored_carts.build_cart_entries(customer_products, changed_lines), ["entry_id"]
    )


def cart_quote(spark: SparkSession, input_dir: str) -> DataFrame:
    """Price each add-to-cart request, or reject it for an invalid quantity, missing product or insufficient stock."""
    total = to_money(col("price") * col("quantity")).alias("total")
    quotes = _validate_and_price_adds(open_shop(spark, input_dir))
    return quotes.select(
        "request_id",
        "product_id",
        "quantity",
        "outcome",
        "product_name",
        "price",
        total,
    )


def cart_add_first_price(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build live carts from add requests. Each item keeps the price of its first add, even if the catalogue changes."""
    shop = open_shop(spark, input_dir)
    outcome = when(col("customer_id").isNull(), "missing_customer").otherwise(
        col("outcome")
    )
    validated = materialize(
        _validate_and_price_adds(shop)
        .drop("product_name")
        .withColumn("outcome", outcome)
    )
    adds = materialize(
        with_effective_price(
            accepted(validated, "ok"), shop.calls("set_price", "product_id", "amount")
        )
    )
    return shop.publish(
        output_dir,
        cart_items=live_carts.get_items_at_first_price(adds),
        refused=get_rejected_calls(validated, "ok", id_column="request_id"),
    )["cart_items"]


def cart_remove(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply remove requests to live carts and return the outcome of each."""
    return live_carts.build_remove_responses(
        live_carts.replay(_build_cart_steps(open_shop(spark, input_dir)))
    )


def cart_read_through(spark: SparkSession, input_dir: str) -> DataFrame:
    """Serve each cart read from the live cart, falling back to the stored cart and then to a new empty cart."""
    return live_carts.build_read_responses(
        _replay_with_stored_carts(open_shop(spark, input_dir), "cart_read")
    )


def cart_load_on_login(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace a customer's live cart with the stored cart after login, unless the stored cart is empty."""
    return live_carts.build_load_responses(
        _replay_with_stored_carts(open_shop(spark, input_dir), "cart_load")
    )


def cart_lifetimes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the intervals in which each cart was active. Every accepted add or load refreshes its TTL."""
    shop = open_shop(spark, input_dir)
    stored_lines = entries(shop["customer_products"], "cart").join(
        shop["products"], "product_id", "left_semi"
    )
    cart_owners = stored_lines.select("customer_id").distinct()
    loads = join_aggregate(
        shop.requests("cart_load", "customer_id"),
        cart_owners,
        "customer_id",
        "left_semi",
    )
    writes = (
        union_all([accepted(_validate_and_price_adds(shop), "ok"), loads])
        .select("customer_id", *REQUEST_ORDER)
        .dropna()
    )
    return live_carts.compute_lifetimes(live_carts.with_opened_at(materialize(writes)))


def abandoned_carts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the live carts that expired with items still in them, and their value."""
    return live_carts.abandoned(
        _replay_for_customers(open_shop(spark, input_dir), "checkout").rows()
    )


def cart_checkout(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check out live carts: add the selections, then order the full cart quantity of each selected product.

    Publishes the new orders, updated stock, remaining carts and empty checkouts. Returns the
    ordered items.
    """
    shop = open_shop(spark, input_dir)
    steps = materialize(_replay_for_customers(shop, "checkout").rows())
    # Checkouts already applied by an earlier job still clear their carts, but don't create duplicate orders.
    ordered_items = shop.unapplied("app_requests", live_carts.ordered_items(steps))
    items = checkout.price_items(ordered_items.withColumn("quantity", col("added")))
    new_orders = checkout.build_new_orders(items, shop["shop_orders"])
    checkouts = shop.unapplied(
        "app_requests", shop.requests("checkout", "customer_id", "selections")
    )
    return shop.publish(
        output_dir,
        **build_order_changes(shop, new_orders, items),
        live_carts=live_carts.get_latest_carts(steps),
        **mark_applied(checkouts, "app_requests"),
        refused=checkout.find_empty_checkouts(checkouts, new_orders, shop["accounts"]),
        ordered_items=items.drop("ts"),
    )["ordered_items"]


def cart_sync(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write live carts back to the stored carts, overwriting quantities and never deleting a line."""
    shop = open_shop(spark, input_dir)
    customer_products = shop["customer_products"]
    steps = materialize(
        live_carts.with_last_sync(_replay_for_customers(shop, "cart_sync"))
    )
    writes = live_carts.get_synced_items(steps).withColumnRenamed("added", "quantity")
    changed_lines = materialize(
        stored_carts.overwrite_quantities(
            writes, stored_carts.get_cart_lines(customer_products)
        )
    )
    published = shop.publish(
        output_dir,
        customer_products=build_cart_upsert(customer_products, changed_lines),
    )
    return stored_carts.get_cart_lines(published["customer_products"])


def cart_accumulate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert add-to-cart calls into the stored carts, incrementing the quantity of existing lines."""
    shop = open_shop(spark, input_dir)
    customer_products = shop["customer_products"]
    calls = shop.new_calls("add_to_cart", "user_id", "product_id", "quantity")
    validated = stored_carts.validate_additions(
        calls, shop["accounts"], shop["products"]
    )
    changed_lines = materialize(
        stored_carts.increment_quantities(
            accepted(validated, "accepted"),
            stored_carts.get_cart_lines(customer_products),
        )
    )
    published = shop.publish(
        output_dir,
        customer_products=build_cart_upsert(customer_products, changed_lines),
        **mark_applied(validated),
        refused=get_rejected_calls(validated, "accepted"),
    )
    lines = stored_carts.get_cart_lines(published["customer_products"])
    return lines.join(
        changed_lines.select(*ITEM_KEY, "effect"), ITEM_KEY, "left"
    ).fillna("kept", ["effect"])


def publish_cart_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Publish each stored cart at current prices as a document with a TTL, then read back and return the documents.

    Unexpired documents from previous runs are retained unless a new document has the same key.
    """
    shop = open_shop(spark, input_dir)
    customer_id = col("customer_id")
    carts = documents.to_documents(
        stored_carts.get_cart_contents(shop["customer_products"], shop["products"]),
        key=documents.cache_key("cart", customer_id),
        value=struct(
            customer_id.alias("user_id"),
            "items",
            timestamp_lit(as_of).alias("last_updated"),
        ),
        expires_at=timestamp_lit(as_of + CART_TTL),
    )
    previous_snapshot = output_dir and Snapshot.latest(spark, output_dir)
    if previous_snapshot and "cart_documents" in previous_snapshot:
        carts = documents.upsert_documents(
            previous_snapshot["cart_documents"], carts, as_of
        )
    published = shop.publish(output_dir, cart_documents=carts)["cart_documents"]
    return documents.read_documents(published, CART_DOCUMENT_SCHEMA, as_of).select(
        col("value.user_id").alias("customer_id"),
        "cache_key",
        col("value.items").alias("cart_items"),
        "value.last_updated",
        "expires_at",
    )
