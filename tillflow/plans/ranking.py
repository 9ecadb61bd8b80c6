"""Jobs that rank products by sales. Only received orders count as sales."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.model.policy import DEFAULT_LIST_LENGTH, EXPORT_TIME
from tillflow.operators import baskets, ranking
from tillflow.operators.orders import join_order_lines
from tillflow.sources.shop import Shop, open_shop
from tillflow.sources.snapshots import Snapshot


def get_received_order_lines(shop: Shop) -> DataFrame:
    """Return the lines of received orders."""
    return join_order_lines(shop["shop_orders"], shop["order_detail"], "received")


def _rank_best_sellers(shop: Shop) -> DataFrame:
    return ranking.rank_best_sellers(
        ranking.compute_sales_counts(get_received_order_lines(shop)), shop["products"]
    )


def trending_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = EXPORT_TIME,
) -> DataFrame:
    """Rank the 100 best sellers, publish them as an expiring snapshot, and return the published ranking."""
    shop = open_shop(spark, input_dir)
    published = shop.publish(
        output_dir,
        ranking=ranking.build_ranking_documents(_rank_best_sellers(shop), clock),
    )
    return ranking.read_ranking(published["ranking"], clock)


def current_best_sellers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    clock: datetime = EXPORT_TIME,
    count: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Read the top `count` entries of the ranking published in `output_dir`, rebuilding it if missing or expired."""
    published = Snapshot.latest(spark, output_dir)
    if (
        not (published and "ranking" in published)
        or ranking.read_ranking(published["ranking"], clock).isEmpty()
    ):
        trending_products(spark, input_dir, output_dir, clock)
        published = Snapshot.latest(spark, output_dir)
    return ranking.read_ranking(published["ranking"], clock, count)


def trending_top_n(spark: SparkSession, input_dir: str) -> DataFrame:
    """Serve every logged best-seller request from a snapshot that is rebuilt whenever it has expired."""
    shop = open_shop(spark, input_dir)
    responses = ranking.serve_requests(
        shop.requests("trending", "quantity"), _rank_best_sellers(shop)
    )
    return responses.select(
        "request_id",
        "position",
        "product_id",
        "product_name",
        "price",
        "sales_count",
        "built_at",
    )


def weekly_category_best_sellers(
    spark: SparkSession, input_dir: str, count: int = 3
) -> DataFrame:
    """Rank each category's best sellers per week, including their sales in the previous week."""
    shop = open_shop(spark, input_dir)
    return ranking.rank_weekly_best_sellers(
        get_received_order_lines(shop), shop["products"], count
    )


def bought_together(spark: SparkSession, input_dir: str, count: int = 5) -> DataFrame:
    """For each product, find the products most frequently bought in the same order."""
    return baskets.get_top_copurchases(
        get_received_order_lines(open_shop(spark, input_dir)), count
    )
