"""Compute and publish the best-seller ranking, and serve it from a cached snapshot with a TTL."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    desc,
    explode,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring_index,
    when,
)

from tillflow.functions.amounts import zero_if_null
from tillflow.functions.clock import (
    MICROSECOND,
    from_micros,
    timestamp_lit,
    to_micros,
    trunc_to_week,
)
from tillflow.model.policy import DEFAULT_LIST_LENGTH, RANKING_SIZE, RANKING_TTL
from tillflow.operators.relational import get_top_n_per_group, union_all
from tillflow.operators.timeline import Timeline, latest
from tillflow.sources.documents import cache_key, read_documents, to_documents
from tillflow.sources.scratch import materialize, working_tables

DOCUMENT_SCHEMA = (
    "name string, price decimal(10,2), description string, sales_count bigint"
)


def compute_sales_counts(lines: DataFrame) -> DataFrame:
    """Compute units sold and line count per product."""
    by_product = lines.dropna(subset="product_id").groupBy("product_id")
    return by_product.agg(
        F.sum("quantity").alias("sales_count"), count("*").alias("n_lines")
    )


def apply_sales_deltas(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Return updated sales counts for the products on added (`sign` = 1) or retracted (`sign` = -1) lines."""
    sign = col("sign").cast("bigint")
    by_product = lines.dropna(subset="product_id").groupBy("product_id")
    deltas = by_product.agg(
        F.sum(sign * col("quantity")).alias("units"), F.sum(sign).alias("lines")
    )
    return deltas.join(sales, "product_id", "left").select(
        "product_id",
        (zero_if_null("sales_count") + col("units")).alias("sales_count"),
        (zero_if_null("n_lines") + col("lines")).alias("n_lines"),
    )


def _leaders(sales: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` rows by sales with their `position`, breaking ties by lowest product ID."""
    entry = struct(
        (-col("sales_count")).alias("rank"),
        "product_id",
        struct(*sales.columns).alias("row"),
    )
    top_entries = (
        sales.orderBy(desc("sales_count"), "product_id")
        .limit(top_n)
        .agg(sort_array(collect_list(entry)).alias("top"))
    )
    return top_entries.select(posexplode("top")).select(
        "col.row.*", (col("pos") + 1).alias("position")
    )


def rank_best_sellers(
    sales: DataFrame, products: DataFrame, top_n: int = RANKING_SIZE
) -> DataFrame:
    """Rank known products by sales. Names and descriptions are joined only for the `top_n` products."""
    matched_sales = sales.select("product_id", "sales_count").join(
        products, "product_id", "left_semi"
    )
    details = products.select("product_id", "product_name", "price", "description")
    return details.join(broadcast(_leaders(matched_sales, top_n)), "product_id")


def build_ranking_documents(
    ranking: DataFrame, built_at: datetime, ttl: timedelta = RANKING_TTL
) -> DataFrame:
    """Build one cache document per ranked product, with its sales count as `score`."""
    value = struct(
        col("product_name").alias("name"), "price", "description", "sales_count"
    )
    key = cache_key("product", col("product_id"))
    score = col("sales_count").alias("score")
    return to_documents(ranking, key, value, timestamp_lit(built_at + ttl), score)


def read_ranking(
    documents: DataFrame, as_of: datetime, top_n: int = RANKING_SIZE
) -> DataFrame:
    """Return the `top_n` entries of a published ranking, or no rows if it has expired."""
    entries = read_documents(documents, DOCUMENT_SCHEMA, as_of).select(
        substring_index("cache_key", ":", -1).cast("bigint").alias("product_id"),
        "cache_key",
        col("value.name").alias("product_name"),
        "value.price",
        "value.description",
        "value.sales_count",
        "expires_at",
    )
    return _leaders(entries, top_n).select(
        "product_id", "position", *entries.columns[1:]
    )


def compute_rebuild_times(requests: DataFrame, ttl: timedelta) -> DataFrame:
    """Compute cache rebuild times in microseconds: the first request, then the first request after each expiry.

    Uses pointer doubling: each request time links to the next rebuild, assuming a rebuild at that time. Each
    self-join doubles the pointer distance and the resolved part of the chain, so the iteration count is logarithmic
    in the number of rebuilds.
    """
    with working_tables(requests.sparkSession) as retain:
        request_times = materialize(
            requests.select(to_micros(col("ts")).alias("at")).distinct()
        )
        arrivals = request_times.select(
            (-col("at")).alias("backwards"), col("at").alias("arrival")
        )
        expiries = request_times.select(
            (-col("at") - ttl // MICROSECOND).alias("backwards"), "at"
        )
        events = union_all([arrivals, expiries]).withColumn("cache", lit(0))
        timeline = Timeline.of(materialize(events), ["cache"], ["backwards", "at"])
        pointers = materialize(
            timeline.running(to=latest(col("arrival")))
            .rows()
            .select("at", "to")
            .dropna()
        )
        rebuilds = request_times.orderBy("at").limit(1)
        while not pointers.isEmpty():
            rebuilds = materialize(
                rebuilds.union(rebuilds.join(pointers, "at").select("to"))
            )
            pointers = materialize(
                pointers.toDF("at", "via")
                .join(pointers.toDF("via", "to"), "via")
                .select("at", "to")
            )
        return retain(rebuilds)


def serve_requests(
    requests: DataFrame, ranking: DataFrame, ttl: timedelta = RANKING_TTL
) -> DataFrame:
    """Return the top `quantity` ranking entries for each request, with the serving snapshot's `built_at`."""
    ttl_micros = ttl // MICROSECOND
    requested_at = to_micros(col("ts"))
    built_at = col("at")

    def to_bucket(micros: Column) -> Column:
        return micros - pmod(micros, lit(ttl_micros))

    # A snapshot spans at most two TTL-sized time buckets, so bucketing turns the range join into an equi-join.
    snapshots = compute_rebuild_times(requests, ttl).withColumn(
        "slot", explode(array(to_bucket(built_at), to_bucket(built_at) + ttl_micros))
    )
    served = (
        requests.withColumn("slot", to_bucket(requested_at))
        .join(snapshots, "slot")
        .where((built_at <= requested_at) & (requested_at < built_at + ttl_micros))
    )
    limit = least(coalesce("quantity", lit(DEFAULT_LIST_LENGTH)), lit(RANKING_SIZE))
    entries = served.where(limit > 0).select(
        "request_id",
        from_micros(built_at).alias("built_at"),
        explode(sequence(lit(1), limit)).alias("position"),
    )
    return entries.join(
        broadcast(ranking.where(col("position") <= RANKING_SIZE)), "position"
    )


def rank_weekly_best_sellers(
    lines: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` best sellers per category and week, with their units sold in the previous calendar week."""
    weekly_sales = lines.groupBy(
        "product_id", trunc_to_week(col("order_date")).alias("week_start")
    ).agg(F.sum("quantity").alias("units"))
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    is_consecutive = lag("week_start").over(product_window) == date_sub("week_start", 7)
    week_over_week = weekly_sales.withColumn(
        "previous_units",
        zero_if_null(when(is_consecutive, lag("units").over(product_window))),
    )
    categorised = week_over_week.join(
        products.select("product_id", "category_id"), "product_id"
    )
    top_sellers = get_top_n_per_group(
        categorised, ["week_start", "category_id"], [desc("units"), "product_id"], top_n
    )
    return top_sellers.select(
        "week_start", "category_id", "position", "product_id", "units", "previous_units"
    )
