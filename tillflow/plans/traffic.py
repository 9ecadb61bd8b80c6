"""Jobs that summarise the storefront's request log."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import traffic
from tillflow.sources.shop import open_shop


def latency_by_scenario(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean request latency per traffic scenario."""
    return traffic.compute_scenario_means(
        open_shop(spark, input_dir).requests(None, "scenario", "elapsed_s")
    )


def approx_latency_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail latency of each op per traffic scenario."""
    return traffic.estimate_scenario_quantiles(
        open_shop(spark, input_dir).requests(None, "scenario", "elapsed_s")
    )


def cache_speedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much faster a cached session lookup is than a database login."""
    return traffic.compute_lookup_speedup(
        open_shop(spark, input_dir).requests(["login", "lookup"], "elapsed_s")
    )


def approx_top_search_terms(
    spark: SparkSession, input_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find the most frequent search terms, with approximate counts.

    The default threshold reports every term that accounts for at least 0.5% of all occurrences, and none below 0.4%.
    """
    searches = open_shop(spark, input_dir).requests(
        ["search", "search_boolean"], "search_text"
    )
    return traffic.find_frequent_terms(searches, min_share)
