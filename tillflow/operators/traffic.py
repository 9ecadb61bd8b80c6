"""Statistics over the storefront's request log: latency, search terms and volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    translate,
    when,
)

from tillflow.functions.amounts import finite_or_null, zero_if_null
from tillflow.functions.clock import trunc_to_hour, interval_lit
from tillflow.functions.text import extract_terms, title_case
from tillflow.model.policy import LATE_ARRIVAL_THRESHOLD
from tillflow.operators.relational import REQUEST_ORDER
from tillflow.operators.timeline import Timeline, running_count

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Capacity of the frequent-items sketch. This bounds each count's error at 0.03% of all occurrences.
MAX_TRACKED_TERMS = 10_000


def is_late() -> Column:
    """Check whether a row was logged more than `LATE_ARRIVAL_THRESHOLD` after its event time."""
    return col("logged_at") > col("ts") + interval_lit(LATE_ARRIVAL_THRESHOLD)


def _filter_timed_requests(requests: DataFrame) -> DataFrame:
    return requests.where(finite_or_null(col("elapsed_s")).isNotNull())


def compute_scenario_means(requests: DataFrame) -> DataFrame:
    """Average each scenario's finite latencies, defaulting to 0 if there are none, and add a chart label."""
    seconds = finite_or_null(col("elapsed_s"))
    return (
        requests.dropna(subset="scenario")
        .groupBy("scenario")
        .agg(
            title_case(translate("scenario", "_", " ")).alias("label"),
            count("*").alias("n_requests"),
            count(seconds).alias("n_timed"),
            zero_if_null(avg(seconds)).alias("mean_seconds"),
        )
    )


def estimate_scenario_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate median and tail latencies per op and scenario using mergeable sketches."""
    estimates = percentile_approx(
        "elapsed_s", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    grouped = (
        _filter_timed_requests(requests)
        .dropna(subset="scenario")
        .groupBy("op", "scenario")
    )
    return grouped.agg(
        count("*").alias("n_timed"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def compute_lookup_speedup(requests: DataFrame) -> DataFrame:
    """Pair the n-th timed login with the n-th timed lookup and compute the speedup as the mean latency ratio."""
    ranked = (
        Timeline.of(_filter_timed_requests(requests), ["op"], REQUEST_ORDER)
        .running(n=running_count())
        .rows()
    )
    pivot_exprs = [
        F.max(when(col("op") == op, col("elapsed_s"))).alias(op)
        for op in ("login", "lookup")
    ]
    login, lookup = col("login"), col("lookup")
    return (
        ranked.groupBy("n")
        .agg(*pivot_exprs)
        .dropna()
        .agg(
            count("*").alias("n_pairs"),
            avg(login).alias("mean_login"),
            avg(lookup).alias("mean_cache"),
            avg(when(lookup > 0, login / lookup)).alias("mean_speedup"),
        )
    )


def find_frequent_terms(searches: DataFrame, min_share: float) -> DataFrame:
    """Return the terms estimated to make up at least `min_share` of all occurrences, counting each once per search.

    Each task keeps a fixed-size sketch, so the full vocabulary is never shuffled.
    """
    occurrences = searches.select(
        explode(array_distinct(extract_terms("search_text"))).alias("term")
    )
    top_terms = call_function(
        "approx_top_k", col("term"), lit(int(1 / min_share) + 1), lit(MAX_TRACKED_TERMS)
    )
    estimates = occurrences.agg(top_terms.alias("leaders"), count("*").alias("n_total"))
    term_counts = estimates.select(
        inline("leaders").alias("term", "n_searches"), "n_total"
    )
    return term_counts.where(col("n_searches") >= min_share * col("n_total"))


def compute_hourly_volume(requests: DataFrame) -> DataFrame:
    """Count requests, late arrivals and distinct customers per hour and op."""
    return requests.groupBy(trunc_to_hour(col("ts")).alias("hour_start"), "op").agg(
        count("*").alias("n_requests"),
        count_if(is_late()).alias("n_late"),
        count_distinct("customer_id").alias("n_customers"),
    )
