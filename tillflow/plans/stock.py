"""Jobs that check and allocate warehouse stock for order lines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.clock import timestamp_lit
from tillflow.model.policy import EXPORT_TIME
from tillflow.operators import stock
from tillflow.operators.orders import join_order_lines
from tillflow.sources.shop import open_shop

# Period of demand that the stock on hand should cover.
STOCK_COVERAGE_PERIOD = timedelta(days=28)


def inventory_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check for each order line whether the total stock across all warehouses covers its quantity."""
    shop = open_shop(spark, input_dir)
    requests = shop["order_detail"].select("line_id", "product_id", "quantity")
    return stock.check_inventory(requests, shop["product_storage"])


def allocate_inventory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate stock to order lines chronologically, highest-stock warehouse first, and return the picks.

    Also publishes the closing stock and the unfilled lines.
    """
    shop = open_shop(spark, input_dir)
    lines = join_order_lines(shop["shop_orders"], shop["order_detail"])
    draft = shop.draft(output_dir)
    allocation = draft.write(
        "allocation",
        stock.allocate(lines, shop["product_storage"], stock.ALLOCATION_ORDER),
    )
    draft.commit(
        product_storage=stock.compute_closing_stock(
            shop["product_storage"], allocation
        ),
        shortfalls=stock.shortfalls(allocation),
    )
    return stock.get_picks(allocation).select(
        "line_id", "stock_id", "product_id", "storage_id", "taken", "inventory_after"
    )


def stock_shortfalls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each oversold product with its stockout time and its unfilled line count, units and value."""
    shop = open_shop(spark, input_dir)
    return stock.find_oversold_products(
        join_order_lines(shop["shop_orders"], shop["order_detail"]),
        shop["product_storage"],
    )


def restock_alerts(
    spark: SparkSession, input_dir: str, clock: datetime = EXPORT_TIME
) -> DataFrame:
    """List the products whose remaining stock covers less than four weeks of their recent demand."""
    shop = open_shop(spark, input_dir)
    lines = join_order_lines(shop["shop_orders"], shop["order_detail"])
    return stock.build_restock_alerts(
        shop["products"],
        shop["product_storage"],
        lines,
        timestamp_lit(clock),
        STOCK_COVERAGE_PERIOD,
    )
