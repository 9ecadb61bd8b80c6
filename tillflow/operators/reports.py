"""Report tables for the revenue, customer, inventory and logistics dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    months_between,
    percentile,
    row_number,
    try_divide,
    when,
)

from tillflow.functions.amounts import (
    to_money,
    zero_if_null,
    calculate_loyalty_points,
    sum_or_zero,
)
from tillflow.functions.checks import (
    is_not_true,
    first_matching_case,
    holds,
    is_in_enum,
)
from tillflow.functions.clock import trunc_to_month
from tillflow.model.rules import RANGES
from tillflow.operators.pricing import compute_gross_amount, compute_line_sums
from tillflow.operators.relational import union_all
from tillflow.operators.sizing import estimate_num_partitions
from tillflow.sources.scratch import materialize

# Inclusive upper bound, in days overdue, of each age band. Anything older is `over_90`.
AGE_BANDS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}

# A HyperLogLog sketch with 2^14 buckets has a relative standard error of about 0.8%.
SKETCH_LOG2_BUCKETS = 14


def compute_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by month and category, by month, and overall.

    `net` is after line discounts and before order discounts. The partition count for counting distinct orders scales
    with the input size. Each order is first aggregated to one row per category, and only the first of those rows
    contributes to the monthly order count.
    """
    lines_with_month = lines.withColumn(
        "order_month", trunc_to_month(col("order_date"))
    )
    sales = lines_with_month.join(
        products.select("product_id", "category_id"), "product_id", "left"
    )
    num_partitions = estimate_num_partitions(sales)
    group_cols = ["order_month", "category_id"]
    sum_exprs = [
        sum_or_zero("units").alias("units"),
        *(to_money(sum_or_zero(name)).alias(name) for name in ("gross", "net")),
    ]
    is_first = (
        row_number().over(
            Window.partitionBy("order_id", "order_month").orderBy("category_id")
        )
        == 1
    )
    category_sales = materialize(
        sales.repartition(num_partitions, "order_id", "category_id")
        .groupBy("order_id", *group_cols)
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(compute_gross_amount()).alias("gross"),
            F.sum("subtotal").alias("net"),
        )
        .repartition(num_partitions, "order_id")
        .withColumn("is_first", is_first)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_orders"),
            *sum_exprs,
            count_if("is_first").alias("n_first")
        )
    )
    rollup_exprs = [sum_or_zero("n_first").alias("n_orders"), *sum_exprs]
    grains = {
        "category": category_sales.drop("n_first"),
        "month": category_sales.groupBy("order_month").agg(*rollup_exprs),
        "all": category_sales.agg(*rollup_exprs),
    }
    return union_all(
        df.select(lit(grain).alias("grain"), "*") for grain, df in grains.items()
    )


def estimate_distinct_buyers(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a month and category cube. Totals merge the per-group HyperLogLog sketches."""
    sales = lines.join(products.select("product_id", "category_id"), "product_id")
    sketches = sales.groupBy(
        trunc_to_month(col("order_date")).alias("order_month"), "category_id"
    ).agg(
        count("*").alias("n_lines"),
        hll_sketch_agg("customer_id", SKETCH_LOG2_BUCKETS).alias("sketch"),
    )
    totals = sketches.cube("order_month", "category_id").agg(
        get(lit(["cell", "month", "category", "all"]), grouping_id().cast("int")).alias(
            "grain"
        ),
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )
    return totals.select("grain", "order_month", "category_id", "n_lines", "buyers")


def summarize_customer_activity(
    customers: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Aggregate orders, spend and earned loyalty points per customer. Points are rounded down per order."""
    activity = order_totals.groupBy("customer_id").agg(
        count("*").alias("n_orders"),
        F.sum("total_amount").alias("spend"),
        F.sum(calculate_loyalty_points(col("total_amount"))).alias("points"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    joined = customers.select("customer_id", "fullname").join(
        activity, "customer_id", "left"
    )
    return joined.withColumns(
        {name: zero_if_null(name) for name in ("n_orders", "spend", "points")}
    )


def compute_cohort_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and net revenue for each cohort, defined by first order month."""
    order_month = col("order_month")
    cohort_month = col("cohort_month")
    # Both windows have at most one row per month in each partition, however many orders a customer has.
    active_months = (
        orders.join(compute_line_sums(lines), "order_id", "left")
        .groupBy("customer_id", trunc_to_month(col("order_date")).alias("order_month"))
        .agg(F.sum("line_sum").alias("net"))
        .withColumn(
            "cohort_month", F.min(order_month).over(Window.partitionBy("customer_id"))
        )
    )
    cohort_activity = (
        active_months.groupBy(
            cohort_month,
            months_between(order_month, cohort_month).cast("int").alias("months_since"),
        )
        .agg(count("*").alias("n_active"), to_money(sum_or_zero("net")).alias("net"))
        .withColumn(
            "cohort_size",
            first("n_active").over(
                Window.partitionBy(cohort_month).orderBy("months_since")
            ),
        )
    )
    retention = (col("n_active") / col("cohort_size")).alias("retention")
    return cohort_activity.select(
        cohort_month, "months_since", "cohort_size", "n_active", retention, "net"
    )


def compute_warehouse_usage(
    warehouses: DataFrame, stock: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute stock levels, stock value and capacity utilisation per warehouse, excluding unknown products."""
    stock_totals = (
        stock.join(products.select("product_id", "price"), "product_id")
        .groupBy("storage_id")
        .agg(
            count_distinct(when(col("inventory") > 0, col("product_id"))).alias(
                "n_products"
            ),
            F.sum("inventory").alias("units"),
            F.sum(col("inventory") * col("price")).alias("stock_value"),
        )
    )
    return warehouses.join(stock_totals, "storage_id", "left").select(
        "storage_id",
        "city",
        zero_if_null("n_products").alias("n_products"),
        zero_if_null("units").alias("units"),
        to_money(zero_if_null("stock_value")).alias("stock_value"),
        when(col("capacity") > 0, zero_if_null("units") / col("capacity")).alias(
            "utilisation"
        ),
    )


def compute_aged_receivables(
    orders: DataFrame, bills: DataFrame, lines: DataFrame, as_of: Column
) -> DataFrame:
    """Aggregate outstanding orders, those with an open bill and no paid bill, by customer and age band."""
    is_open = col("status").isNull() | is_in_enum("status", "pending")
    outstanding = (
        bills.groupBy("order_id")
        .agg(
            F.min(when(is_open, col("due_date"))).alias("due"),
            bool_or(is_in_enum("status", "paid")).alias("paid"),
        )
        .where(col("due").isNotNull() & is_not_true(col("paid")))
    )
    days_overdue = datediff(as_of.cast("date"), col("due").cast("date"))
    age_band = first_matching_case(
        **{name: days_overdue <= max_days for name, max_days in AGE_BANDS.items()}
    ).otherwise("over_90")
    receivables = outstanding.join(orders, "order_id").join(
        compute_line_sums(lines), "order_id", "left"
    )
    return receivables.groupBy("customer_id", age_band.alias("age_band")).agg(
        count("*").alias("n_orders"),
        to_money(sum_or_zero("gross")).alias("amount_owed"),
        F.max(days_overdue).alias("oldest_days"),
    )


def compute_monthly_carrier_metrics(
    deliveries: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute shipment counts, late deliveries, transit time and fees per carrier and month.

    The exact median is computed from a histogram of transit days, to avoid buffering all of a group's shipments.
    """
    is_late = col("delivered_date") > col("estimated_date")
    histogram = (
        deliveries.join(orders, "order_id")
        .groupBy(
            coalesce(lower("carrier"), lit("unknown")).alias("carrier"),
            trunc_to_month(col("order_date")).alias("order_month"),
            datediff("delivered_date", col("order_date").cast("date")).alias("days"),
        )
        .agg(
            count("*").alias("n"),
            count_if(is_late).alias("n_late"),
            count(is_late).alias("n_dated"),
            F.sum("price_delivery").alias("fees"),
        )
    )
    return histogram.groupBy("carrier", "order_month").agg(
        F.sum("n").alias("n_shipments"),
        sum_or_zero(when(col("days").isNotNull(), col("n"))).alias("n_delivered"),
        F.sum("n_late").alias("n_late"),
        try_divide(F.sum("n_late"), F.sum("n_dated")).alias("late_share"),
        percentile("days", 0.5, col("n")).alias("median_days"),
        to_money(F.sum("fees")).alias("fees"),
    )


def build_product_scorecard(
    products: DataFrame, purchases: DataFrame, customer_products: DataFrame
) -> DataFrame:
    """Aggregate sales, reviews, wishlist entries and saved-cart demand per product.

    Reviews and wishlist entries from customers who bought the product are also counted separately.
    """
    kind = col("kind")
    has_purchased = col("bought")
    has_valid_rating = (kind == "review") & col("rating").between(
        *RANGES["customer_products"]["rating"]
    )
    rating = when(has_valid_rating, col("rating"))
    sales = purchases.select("product_id", "customer_id", col("quantity").alias("sold"))
    per_customer = (
        union_all([sales, customer_products])
        .groupBy("product_id", "customer_id")
        .agg(
            F.sum("sold").alias("sold"),
            holds(count("sold") > 0).alias("bought"),
            count_if(kind == "review").alias("reviews"),
            F.sum(rating).alias("stars"),
            count(rating).alias("ratings"),
            count_if(kind == "wish").alias("wishes"),
            F.sum(when(kind == "cart", col("quantity"))).alias("in_cart"),
        )
    )
    per_product = per_customer.groupBy("product_id").agg(
        F.sum("sold").alias("units_sold"),
        count_if(has_purchased).alias("n_buyers"),
        F.sum("reviews").alias("n_reviews"),
        F.sum(when(has_purchased, col("reviews"))).alias("n_verified"),
        try_divide(F.sum("stars"), F.sum("ratings")).alias("mean_rating"),
        F.sum("wishes").alias("n_wishes"),
        F.sum(when(has_purchased, col("wishes"))).alias("n_wishes_bought"),
        F.sum("in_cart").alias("cart_units"),
    )
    count_cols = [
        name
        for name in per_product.columns
        if name not in ("product_id", "mean_rating")
    ]
    return (
        products.select("product_id")
        .join(per_product, "product_id", "left")
        .fillna(0, count_cols)
    )
