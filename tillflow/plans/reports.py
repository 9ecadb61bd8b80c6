"""Jobs that refresh the dashboard tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.clock import timestamp_lit
from tillflow.model.policy import EXPORT_TIME
from tillflow.model.rules import CLOSED_STATUSES
from tillflow.operators import pricing, reports, sales_mart, views
from tillflow.operators.orders import join_order_lines, filter_by_status
from tillflow.plans.ranking import get_received_order_lines
from tillflow.sources.shop import open_shop


def revenue_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the revenue table: sales by month and category, with monthly and grand totals."""
    shop = open_shop(spark, input_dir)
    report = reports.compute_revenue(get_received_order_lines(shop), shop["products"])
    return shop.publish(output_dir, revenue_report=report)["revenue_report"]


def build_sales_mart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a line-level fact table that sums to each order's total, with product, customer and date dimensions.

    Orphaned order lines are written to `lines_without_order`. Returns the fact table.
    """
    shop = open_shop(spark, input_dir)
    lines = shop["order_detail"]
    orders = shop["shop_orders"]
    products = sales_mart.product_dimension(shop["products"], shop["categories"])
    customers = sales_mart.customer_dimension(shop["accounts"])
    draft = shop.draft(output_dir)
    facts = draft.write(
        "sales_facts",
        sales_mart.sales_facts(lines, orders, shop["discounts"], products, customers),
    )
    draft.commit(
        product_dimension=products,
        customer_dimension=customers,
        date_dimension=sales_mart.date_dimension(facts),
        lines_without_order=lines.join(orders, "order_id", "left_anti").select(
            lines.columns
        ),
    )
    return facts


def customer_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the customer table: received orders, spend and earned points per customer."""
    shop = open_shop(spark, input_dir)
    totals = pricing.order_totals(
        filter_by_status(shop["shop_orders"], "received"),
        shop["order_detail"],
        shop["discounts"],
    )
    report = reports.summarize_customer_activity(
        views.customer_directory(shop["accounts"]), totals
    )
    return shop.publish(output_dir, customer_report=report)["customer_report"]


def inventory_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the inventory table: stock, value and utilisation per warehouse."""
    shop = open_shop(spark, input_dir)
    report = reports.compute_warehouse_usage(
        shop["warehouses"], shop["product_storage"], shop["products"]
    )
    return shop.publish(output_dir, inventory_report=report)["inventory_report"]


def approx_buyer_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and category, with subtotals for each dimension and a grand total."""
    shop = open_shop(spark, input_dir)
    return reports.estimate_distinct_buyers(
        get_received_order_lines(shop), shop["products"]
    )


def customer_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute cohort retention and spend, grouping customers by the month of their first received order."""
    shop = open_shop(spark, input_dir)
    return reports.compute_cohort_retention(
        filter_by_status(shop["shop_orders"], "received"), shop["order_detail"]
    )


def overdue_bills(
    spark: SparkSession, input_dir: str, clock: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute aged receivables: each customer's unpaid orders by how long their bills are overdue."""
    shop = open_shop(spark, input_dir)
    return reports.compute_aged_receivables(
        shop["shop_orders"], shop["bills"], shop["order_detail"], timestamp_lit(clock)
    )


def carrier_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly carrier metrics: shipments, lateness, transit time and fees."""
    shop = open_shop(spark, input_dir)
    return reports.compute_monthly_carrier_metrics(
        shop["deliveries"], shop["shop_orders"]
    )


def product_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each product's sales, ratings, verified reviews, wishlist entries and stored-cart demand."""
    shop = open_shop(spark, input_dir)
    purchases = join_order_lines(
        shop["shop_orders"], shop["order_detail"], *CLOSED_STATUSES
    )
    return reports.build_product_scorecard(
        shop["products"], purchases, shop["customer_products"]
    )
