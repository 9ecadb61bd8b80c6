"""Jobs that create orders and insert, update or delete order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.functions.amounts import to_money
from tillflow.operators import order_lines, orders, pricing, stock
from tillflow.operators.changes import (
    accepted,
    align_to_schema,
    assign_ids,
    null_unless_accepted,
    get_rejected_calls,
    get_updated_rows,
)
from tillflow.operators.discounts import increment_usage_counters
from tillflow.operators.relational import CALL_ORDER
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import Shop, mark_applied, open_shop
from tillflow.sources.snapshots import Append, Change, Upsert


def build_stock_changes(shop: Shop, new_lines: DataFrame) -> dict[str, Change]:
    """Allocate warehouse stock to new lines in id order, and return the stock level upsert and any shortfalls."""
    allocation = materialize(
        stock.allocate(new_lines, shop["product_storage"], ["line_id"])
    )
    return {
        "product_storage": Upsert(stock.get_closing_levels(allocation), ["stock_id"]),
        "shortfalls": stock.shortfalls(allocation),
    }


def build_totals_upsert(totals: DataFrame) -> Upsert:
    """Build an upsert of the given totals into `order_totals`, leaving other orders unchanged."""
    return Upsert(totals.select(*pricing.TOTALS_COLUMNS), ["order_id"])


def create_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create orders from JSON baskets, with priced lines, totals, discount usage and stock movements.

    Each order is created or rejected atomically. Returns each call's outcome.
    """
    shop = open_shop(spark, input_dir)
    calls = shop.new_calls(
        "create_order", "user_id", "employee_id", "status", "discount_id", "body"
    )
    validated = materialize(
        orders.validate_orders(
            calls, shop["accounts"], shop["products"], shop["discounts"]
        )
    )
    new_orders = assign_ids(
        accepted(validated, "created"), shop["shop_orders"], CALL_ORDER
    )
    items = orders.basket_lines(new_orders, shop["products"], ["order_id"])
    new_lines = assign_ids(items, shop["order_detail"], ["order_id", "item_no"])
    totals = materialize(orders.compute_new_order_totals(new_orders, shop["discounts"]))
    amounts = totals.select(
        "call_id", "order_id", col("n_lines").cast("int"), "total_amount"
    )
    return shop.publish(
        output_dir,
        shop_orders=Append(align_to_schema(shop["shop_orders"], new_orders)),
        order_detail=Append(align_to_schema(shop["order_detail"], new_lines)),
        order_totals=build_totals_upsert(totals),
        discounts=Upsert(
            increment_usage_counters(
                shop["discounts"], new_orders, "discount_order_id"
            ),
            ["discount_id"],
        ),
        **build_stock_changes(shop, new_lines),
        **mark_applied(validated),
        refused=get_rejected_calls(validated, "created"),
        outcomes=validated.select("call_id", "outcome").join(
            amounts, "call_id", "left"
        ),
    )["outcomes"]


def insert_order_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add priced lines to existing orders, then update those orders' totals and the stock levels.

    Lines are assigned the table's next ids, ignoring any caller-supplied id. Returns each call's outcome and amounts.
    """
    shop = open_shop(spark, input_dir)
    existing_lines = shop["order_detail"]
    discounts = shop["discounts"]
    calls = shop.new_calls(
        "insert_line", "order_id", "product_id", "quantity", "discount_id"
    )
    validated = materialize(
        order_lines.validate_inserts(
            calls, shop["shop_orders"], existing_lines, shop["products"], discounts
        )
    )
    inserted = assign_ids(accepted(validated, "inserted"), existing_lines, CALL_ORDER)
    new_lines = align_to_schema(existing_lines, inserted)
    affected_orders = order_lines.get_affected_orders(inserted)
    totals = materialize(
        pricing.recompute_totals(
            affected_orders,
            shop["shop_orders"],
            existing_lines.unionByName(new_lines),
            discounts,
        )
    )
    amount_columns = null_unless_accepted(
        "inserted", "unit_price", "discount_amount", "subtotal"
    )
    return shop.publish(
        output_dir,
        order_detail=Append(new_lines),
        order_totals=build_totals_upsert(totals),
        **build_stock_changes(shop, new_lines),
        **mark_applied(validated),
        refused=get_rejected_calls(validated, "inserted"),
        outcomes=validated.withColumn("subtotal", to_money("subtotal")).select(
            "call_id", "outcome", *amount_columns
        ),
    )["outcomes"]


def order_totals_after_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge order line updates and recompute totals for the affected orders only."""
    shop = open_shop(spark, input_dir)
    calls = shop.new_calls("update_line", "line_id", "order_id", "amount")
    updates = materialize(
        order_lines.get_valid_updates(calls, shop["shop_orders"], shop["order_detail"])
    )
    draft = shop.draft(output_dir)
    updated_lines = get_updated_rows(
        shop["order_detail"], order_lines.get_latest_updates(updates)
    )
    lines = draft.write("order_detail", Upsert(updated_lines, ["line_id"]))
    affected_orders = order_lines.get_orders_affected_by_updates(updates)
    totals = materialize(
        pricing.recompute_totals(
            affected_orders, shop["shop_orders"], lines, shop["discounts"]
        )
    )
    draft.commit(order_totals=build_totals_upsert(totals), **mark_applied(calls))
    return totals.select(
        "order_id", "changed_at", "n_lines", "line_sum", "total_amount"
    )


def order_totals_after_delete(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete order lines and recompute totals for the affected orders only."""
    shop = open_shop(spark, input_dir)
    calls = shop.new_calls("delete_line", "line_id")
    deleted_lines = materialize(
        order_lines.get_deleted_lines(calls, shop["order_detail"])
    )
    draft = shop.draft(output_dir)
    lines = draft.write(
        "order_detail",
        Upsert(shop["order_detail"].limit(0), deleted_lines.select("line_id")),
    )
    affected_orders = order_lines.get_affected_orders(deleted_lines).withColumnRenamed(
        "n_changes", "n_deleted"
    )
    totals = materialize(
        pricing.recompute_totals(
            affected_orders, shop["shop_orders"], lines, shop["discounts"]
        )
    )
    draft.commit(order_totals=build_totals_upsert(totals), **mark_applied(calls))
    return totals.select(
        "order_id", "changed_at", "n_deleted", "n_lines", "line_sum", "total_amount"
    )
