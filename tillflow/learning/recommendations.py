"""Product recommendations from a category-mixture model.

A product's score for a customer is P(category | customer) * P(product | category). The first factor comes from the
customer's purchase history, smoothed towards the global category distribution; the second is the product's share of
its category's buyers. The ranking within a category is therefore the same for all customers, so the exact top N can be
found among the top products in the customer's categories and overall, without scoring every customer-product pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    least,
    lit,
    sequence,
)

from tillflow.operators.relational import (
    repartition_for_fan_out,
    join_aggregate,
    with_global_row_number,
    get_top_n_per_group,
    union_all,
)
from tillflow.operators.timeline import Timeline, running_count
from tillflow.sources.scratch import materialize

# Smoothing pseudo-count: the global category distribution has the weight of this many customer purchases.
PRIOR_PURCHASES = 3.0

USER_ITEM_COLUMNS = ["customer_id", "product_id"]

# Rank ranges are split across tasks in chunks of this size to avoid skew from customers with very many purchases.
RANKS_PER_ROW = 10_000


class Recommender:
    """Category-mixture model fitted on purchases `(customer_id, product_id, category_id)`."""

    def __init__(self, purchases: DataFrame):
        self._bought = materialize(
            purchases.select(*USER_ITEM_COLUMNS, "category_id").distinct()
        )
        buyer_counts = self._bought.groupBy("product_id", "category_id").agg(
            count("*").alias("buyers")
        )
        ranked_df = with_global_row_number(
            buyer_counts.withColumn("rarity", -col("buyers")),
            ["rarity", "product_id"],
            "shop_rank",
        )
        by_category = Timeline.of(ranked_df, ["category_id"], ["shop_rank"]).running(
            category_rank=running_count()
        )
        self._products = materialize(by_category.rows().drop("rarity"))
        self._tastes = materialize(
            self._bought.groupBy("customer_id", "category_id").agg(
                count("*").alias("own")
            )
        )
        self._customers = self._tastes.groupBy("customer_id").agg(
            F.sum("own").alias("own")
        )

    def _leaders(
        self,
        purchase_counts: DataFrame,
        group_cols: list[str],
        rank_col: str,
        top_n: int,
    ) -> DataFrame:
        """Generate scored candidates. Taking the top `own + top_n` ranks leaves enough once purchases are excluded."""
        first_rank = col("first_rank")
        max_rank = col("own") + top_n
        chunks = purchase_counts.withColumn(
            "first_rank", explode(sequence(lit(1), max_rank, lit(RANKS_PER_ROW)))
        )
        ranks = explode(
            sequence(first_rank, least(first_rank + RANKS_PER_ROW - 1, max_rank))
        )
        ranks_df = repartition_for_fan_out(
            chunks, "customer_id", "first_rank", *group_cols
        ).withColumn(rank_col, ranks)
        candidates = join_aggregate(
            ranks_df, self._products, [*group_cols, rank_col], "inner"
        )
        return candidates.select(
            *USER_ITEM_COLUMNS, (col("per_buyer") * col("buyers")).alias("score")
        )

    def _best_unbought(self, candidates: list[DataFrame], top_n: int) -> DataFrame:
        by_user_item = union_all(
            [*candidates, self._bought.select(*USER_ITEM_COLUMNS)]
        ).groupBy(*USER_ITEM_COLUMNS)
        scored_df = by_user_item.agg(
            F.max("score").alias("score"),
            every(col("score").isNotNull()).alias("is_new"),
        )
        return get_top_n_per_group(
            scored_df.where("is_new"),
            ["customer_id"],
            [desc("score"), "product_id"],
            top_n,
        )

    def popular_lists(self, top_n: int) -> DataFrame:
        """Return the popularity baseline: each customer's `top_n` unpurchased products with the most buyers."""
        customers = self._customers.withColumn("per_buyer", lit(1))
        return self._best_unbought(
            [self._leaders(customers, [], "shop_rank", top_n)], top_n
        )

    def recommend(self, top_n: int) -> DataFrame:
        """Return the `top_n` highest-scoring unpurchased products for each customer."""
        prior = lit(PRIOR_PURCHASES / max(self._bought.count(), 1))
        category_totals = self._tastes.groupBy("category_id").agg(
            F.sum("own").alias("category_buyers")
        )
        affinities = join_aggregate(self._tastes, category_totals, "category_id")
        affinities = affinities.withColumn(
            "per_buyer", col("own") / col("category_buyers") + prior
        )
        candidates = [
            self._leaders(affinities, ["category_id"], "category_rank", top_n),
            self._leaders(
                self._customers.withColumn("per_buyer", prior), [], "shop_rank", top_n
            ),
        ]
        top_products = self._best_unbought(candidates, top_n).join(
            self._customers, "customer_id"
        )
        probability = col("score") / (col("own") + PRIOR_PURCHASES)
        return top_products.select(
            "customer_id", "position", "product_id", probability.alias("score")
        )

    def hit_counts(
        self, holdout_purchases: DataFrame, **rankings: DataFrame
    ) -> DataFrame:
        """Count known customers who bought a product new to them in the holdout, and those with a hit per ranking."""
        new_purchases = (
            holdout_purchases.select(*USER_ITEM_COLUMNS)
            .distinct()
            .join(self._bought, USER_ITEM_COLUMNS, "left_anti")
        )
        test_df = join_aggregate(
            new_purchases, self._customers, "customer_id", "left_semi"
        ).withColumn("source", lit("tested"))
        ranking_dfs = [
            df.select(*USER_ITEM_COLUMNS, lit(name).alias("source"))
            for name, df in rankings.items()
        ]
        by_user_item = union_all([test_df, *ranking_dfs]).groupBy(*USER_ITEM_COLUMNS)
        flags = by_user_item.agg(
            *(
                bool_or(col("source") == name).alias(name)
                for name in ["tested", *rankings]
            )
        )
        hits = (
            flags.where("tested")
            .groupBy("customer_id")
            .agg(*(bool_or(name).alias(name) for name in rankings))
        )
        return hits.agg(
            count("*").alias("n_tested"),
            *(count_if(name).alias(f"{name}_hits") for name in rankings),
        )
