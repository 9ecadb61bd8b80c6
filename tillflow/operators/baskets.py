"""Market basket analysis: exact co-purchase counts without enumerating the product pairs of large baskets.

In a small basket, each product co-occurs with a bounded number of partners. These are shuffled as one array, which is
exploded into pairs only in the task that counts them. Three optimizations avoid pair explosion in large baskets:

- A pair must share at least two baskets, so candidate generation can skip each product's largest basket. That basket
  is only probed afterwards for each candidate partner.
- Products in the same set of large baskets form an equivalence class and share the same partners there. Each class
  is processed once, and only its few lowest ids can reach a top-N list on large baskets alone.
- Class pairs are partitioned into tiles, each of which counts in memory and emits only its top partners. Exact counts
  are then computed only for the pairs that can still reach the top N.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    col,
    collect_set,
    count,
    desc,
    every,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    xxhash64,
)

from tillflow.functions.amounts import zero_if_null, sum_or_zero
from tillflow.operators.relational import (
    repartition_for_fan_out,
    join_aggregate,
    get_top_n_per_group,
    union_all,
)
from tillflow.operators.sizing import shuffle_partitions
from tillflow.sources.scratch import materialize

# Minimum number of baskets that a product pair must share.
MIN_COOCCURRENCES = 2

# Maximum size of a basket that is exploded into pairs. Affects performance only, never the result.
MAX_SMALL_BASKET_SIZE = 200

# Chunk size: the maximum number of lines collected into one array, regardless of order size.
STRETCH_LINES = 100_000

# Approximate maximum number of co-occurrences that one task counts in memory.
TASK_MEETINGS = 250_000

# Approximate maximum number of rows on each side of a tile.
TILE_ROWS = 4_000_000

PRODUCT_PAIR_KEY = ["product_id", "partner_id"]
CLASS_PAIR_KEY = ["class", "partner_class"]


def get_top_copurchases(
    lines: DataFrame, top_n: int, max_small_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return each product's `top_n` partners by number of shared orders, with confidence and lift."""
    small_baskets, large_items = _split_baskets_by_size(
        lines.select("order_id", "product_id").dropna(), max_small_size
    )
    size = array_size("basket").cast("bigint")
    n_small, n_cooccurrences = small_baskets.agg(
        count("*"), sum_or_zero(size * (size - 1) / 2)
    ).first()
    n_large = large_items.select("order_id").distinct().count()
    n_baskets = n_small + n_large

    small_items = _members(small_baskets)
    aggregations = count("*").alias("baskets"), F.sum(array_size("higher")).alias(
        "meetings"
    )
    product_stats = materialize(
        union_all([small_items, large_items]).groupBy("product_id").agg(*aggregations)
    )
    pair_counts = _count_cooccurrences(small_items, product_stats, n_cooccurrences)
    if n_large:
        pair_counts = _add_large_basket_counts(pair_counts, large_items, top_n)

    frequent_pairs = pair_counts.where(col("n_together") >= MIN_COOCCURRENCES)
    top_pairs = get_top_n_per_group(
        frequent_pairs, ["product_id"], [desc("n_together"), "partner_id"], top_n
    )
    support = product_stats.select("product_id", "baskets")
    top_pairs = top_pairs.join(support, "product_id")
    top_pairs = join_aggregate(
        top_pairs, support.toDF("partner_id", "partner_baskets"), "partner_id"
    )
    confidence = col("n_together") / col("baskets")
    lift = (
        col("n_together")
        * float(n_baskets)
        / (col("baskets").cast("double") * col("partner_baskets"))
    )
    return top_pairs.select(
        "product_id",
        "position",
        "partner_id",
        "n_together",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _split_baskets_by_size(
    lines: DataFrame, max_small_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return small baskets as sorted arrays, and large baskets as one row per product with the basket's `size`.

    Lines already partitioned by order are collected in chunks without a shuffle. Only orders that span several
    chunks or exceed `max_small_size` are exploded and shuffled.
    """
    basket = sort_array(collect_set("product_id")).alias("basket")
    # Sorting keeps an order's lines contiguous and makes chunk boundaries deterministic across task retries.
    chunk_id = floor(monotonically_increasing_id() / STRETCH_LINES)
    chunked_lines = lines.sortWithinPartitions("order_id", "product_id").withColumn(
        "stretch", chunk_id
    )
    chunks = materialize(
        chunked_lines.groupBy("order_id", "stretch").agg(basket).drop("stretch")
    )

    is_single_small_chunk = (count("*") == 1) & every(
        array_size("basket") <= max_small_size
    )
    orders_to_regroup = materialize(
        chunks.groupBy("order_id")
        .agg(is_single_small_chunk.alias("is_done"))
        .where(~col("is_done"))
    )
    items = chunks.join(orders_to_regroup, "order_id", "left_semi").select(
        "order_id", explode("basket").alias("product_id")
    )
    items = materialize(items.distinct())
    large_orders = materialize(
        items.groupBy("order_id")
        .agg(count("*").alias("size"))
        .where(col("size") > max_small_size)
    )
    regrouped = (
        items.join(large_orders, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(basket)
    )
    small_baskets = chunks.join(orders_to_regroup, "order_id", "left_anti").unionByName(
        regrouped
    )
    return materialize(small_baskets), items.join(large_orders, "order_id")


def _members(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per product, with an array of the `higher` product ids in the same basket."""
    items = baskets.select(
        "order_id", "basket", posexplode("basket").alias("at", "product_id")
    )
    higher_ids = F.slice("basket", col("at") + 2, F.size("basket"))
    return items.select("order_id", "product_id", higher_ids.alias("higher"))


def _count_cooccurrences(
    items: DataFrame, product_stats: DataFrame, n_cooccurrences: float
) -> DataFrame:
    """Count the small baskets shared by each product pair.

    Partner arrays are partitioned by product, so the counts are final without shuffling pairs. To avoid skew, hot
    products, whose co-occurrences (`meetings`) would fill over a quarter of a shuffle partition, are partitioned by
    order instead and their partial counts are summed.
    """
    n_partitions = shuffle_partitions(items.sparkSession)
    n_tasks = max(n_partitions, math.ceil(n_cooccurrences / TASK_MEETINGS))
    hot_products = materialize(
        product_stats.where(
            col("meetings") > n_cooccurrences / n_partitions / 4
        ).select("product_id")
    )
    partner_arrays = items.where(array_size("higher") > 0)
    by_product = partner_arrays.join(
        hot_products, "product_id", "left_anti"
    ).repartition(n_tasks, "product_id")
    by_order = repartition_for_fan_out(
        partner_arrays.join(hot_products, "product_id", "left_semi"), "order_id"
    )
    pair = col("product_id").alias("low"), explode("higher").alias("high")
    counts = union_all(
        df.select(*pair).groupBy("low", "high").count() for df in (by_product, by_order)
    )
    symmetric_pairs = stack(lit(2), "low", "high", "high", "low").alias(
        *PRODUCT_PAIR_KEY
    )
    return counts.select(symmetric_pairs, col("count").alias("n_together"))


def _add_large_basket_counts(
    small_counts: DataFrame, large_items: DataFrame, top_n: int
) -> DataFrame:
    """Add large-basket co-occurrences to the pair counts, including pairs that can rank on large baskets alone."""
    classes = materialize(_assign_equivalence_classes(large_items))
    basket_classes = materialize(
        large_items.join(classes, "product_id").select("order_id", "class").distinct()
    )

    # Keep `top_n + 1` candidates at each step, because self-pairs are filtered out later.
    representatives = get_top_n_per_group(
        classes.toDF("partner_id", "partner_class"),
        ["partner_class"],
        ["partner_id"],
        top_n + 1,
    )
    representatives = representatives.select(
        "partner_id", col("partner_class.id").alias("partner_class_id")
    )
    class_partners = join_aggregate(
        _get_top_partner_classes(basket_classes, top_n + 1),
        representatives,
        "partner_class_id",
        "inner",
    )
    top_partners = get_top_n_per_group(
        class_partners, ["class_id"], [desc("n_large"), "partner_id"], top_n + 1
    )
    class_members = classes.select("product_id", col("class.id").alias("class_id"))
    candidates = join_aggregate(
        class_members,
        top_partners.select("class_id", "partner_id"),
        "class_id",
        "inner",
    )

    pairs = union_all(
        [
            small_counts,
            candidates.where(col("product_id") != col("partner_id")).select(
                *PRODUCT_PAIR_KEY
            ),
        ]
    )
    pairs_with_classes = materialize(
        pairs.groupBy(*PRODUCT_PAIR_KEY)
        .agg(F.sum("n_together").alias("n_ordinary"))
        .join(classes, "product_id", "left")
        .join(classes.toDF("partner_id", "partner_class"), "partner_id", "left")
    )
    large_counts = _count_shared_baskets(
        pairs_with_classes.select(*CLASS_PAIR_KEY).dropna().distinct(), basket_classes
    )
    pair_counts = join_aggregate(pairs_with_classes, large_counts, CLASS_PAIR_KEY)
    return pair_counts.select(
        *PRODUCT_PAIR_KEY,
        (zero_if_null("n_ordinary") + zero_if_null("n_large")).alias("n_together"),
    )


def _assign_equivalence_classes(items: DataFrame) -> DataFrame:
    """Assign each product a `class` struct: its large-basket count, lowest product `id` and `largest` basket."""
    # Compare products by a 128-bit hash of their basket ids, so the ids never have to be collected.
    hashes = [
        bit_xor(xxhash64(lit(salt), "order_id")).alias(salt) for salt in ("low", "high")
    ]
    largest_basket = max_by("order_id", struct("size", "order_id")).alias("largest")
    signatures = items.groupBy("product_id").agg(
        struct(count("*").alias("n_baskets"), largest_basket, *hashes).alias("of")
    )
    with_class_id = join_aggregate(
        signatures,
        signatures.groupBy("of").agg(F.min("product_id").alias("id")),
        "of",
        "inner",
    )
    return with_class_id.select(
        "product_id", struct("of.n_baskets", "id", "of.largest").alias("class")
    )


def _get_top_partner_classes(basket_classes: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` partner classes per class and tile by shared large baskets, breaking ties by lowest id."""
    n_buckets = max(
        math.isqrt(shuffle_partitions(basket_classes.sparkSession)) + 1,
        math.ceil(basket_classes.count() / TILE_ROWS),
    )
    bucket = pmod(xxhash64("class.id"), lit(n_buckets)).cast("int")
    replicated = basket_classes.withColumn(
        "other", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    without_largest = replicated.where(col("order_id") != col("class.largest"))
    probe_side = without_largest.select(
        (bucket * n_buckets + col("other")).alias("tile"),
        "class.id",
        "class.largest",
        "order_id",
    )
    build_side = replicated.select(
        col("other") * n_buckets + bucket, "order_id", "class.id"
    ).toDF("tile", "basket", "id")

    def rank_tile_partners(probe_table: pa.Table, build_table: pa.Table) -> pa.Table:
        classes_by_basket = _group_sorted_values(build_table, "basket", "id")
        largest_by_class = dict(
            zip(
                probe_table["id"].to_pylist(),
                probe_table["largest"].to_pylist(),
                strict=True,
            )
        )
        empty_ids = np.empty(0, np.int64)
        results = [np.empty((3, 0), np.int64)]
        for class_id, baskets in _group_sorted_values(
            probe_table, "id", "order_id"
        ).items():
            partner_ids, n_large = np.unique(
                np.concatenate(
                    [classes_by_basket.get(basket, empty_ids) for basket in baskets]
                ),
                return_counts=True,
            )
            ids_in_largest = classes_by_basket.get(
                largest_by_class[class_id], empty_ids
            )
            n_large += np.searchsorted(
                ids_in_largest, partner_ids, "right"
            ) - np.searchsorted(ids_in_largest, partner_ids, "left")
            top_indices = np.argsort(-n_large, kind="stable")[:top_n]
            results.append(
                np.stack(
                    [
                        np.full(len(top_indices), class_id),
                        partner_ids[top_indices],
                        n_large[top_indices],
                    ]
                )
            )
        return pa.table(
            list(np.hstack(results)), ["class_id", "partner_class_id", "n_large"]
        )

    tiles = [
        side.repartitionById(n_buckets**2, "tile").groupBy("tile")
        for side in (probe_side, build_side)
    ]
    return (
        tiles[0]
        .cogroup(tiles[1])
        .applyInArrow(
            rank_tile_partners, "class_id long, partner_class_id long, n_large long"
        )
    )


def _group_sorted_values(
    table: pa.Table, key: str, value: str
) -> dict[int, np.ndarray]:
    table = table.sort_by([(key, "ascending"), (value, "ascending")])
    keys, offsets = np.unique(table[key].to_numpy(), return_index=True)
    return dict(
        zip(keys.tolist(), np.split(table[value].to_numpy(), offsets[1:]), strict=False)
    )


def _count_shared_baskets(
    class_pairs: DataFrame, basket_classes: DataFrame
) -> DataFrame:
    """Count the large baskets shared by each class pair as `n_large`, probing from the class with fewer baskets."""
    ordered_pairs = class_pairs.withColumns(
        {"fewer": least(*CLASS_PAIR_KEY), "more": greatest(*CLASS_PAIR_KEY)}
    )
    shared = ordered_pairs.join(basket_classes.toDF("order_id", "fewer"), "fewer")
    shared = shared.join(
        basket_classes.toDF("order_id", "more"), ["order_id", "more"], "left_semi"
    )
    return shared.groupBy(*CLASS_PAIR_KEY).agg(count("*").alias("n_large"))
