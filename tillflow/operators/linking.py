"""Grouping of accounts linked by a shared email or address.

The groups are the connected components of a graph, computed with the alternating star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in the longest chain's length,
and the algorithm uses only min aggregations and joins, so a component of any size stays distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    lower,
    posexplode,
    stack,
    trim,
    when,
)

from tillflow.functions.text import non_empty
from tillflow.operators.relational import join_aggregate
from tillflow.sources.scratch import materialize

LINKING_COLUMNS = ("email", "customer_info.address")


def build_shared_value_edges(accounts: DataFrame) -> DataFrame:
    """Link each account to the lowest ID with the same email or address, forming a star to avoid all-pairs edges."""
    normalized_values = array(
        *(non_empty(lower(trim(name))) for name in LINKING_COLUMNS)
    )
    account_values = accounts.select(
        col("user_id").alias("high"),
        posexplode(normalized_values).alias("kind", "value"),
    ).dropna()
    value_stats = account_values.groupBy("kind", "value").agg(
        F.min("high").alias("low"), count("*").alias("n_holders")
    )
    shared_values = join_aggregate(
        account_values,
        value_stats.where(col("n_holders") > 1),
        ["kind", "value"],
        "inner",
    )
    return shared_values.where(col("high") != col("low")).select("high", "low")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = join_aggregate(
        edges, _get_min_neighbours(edges).toDF("low", "lowest"), "low"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    joined_df = join_aggregate(edges, _get_min_neighbours(edges), "high", "inner")
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        stack(lit(2), "high", lit(True), "low", lit(False)).alias("node", "is_high")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("is_high").alias("is_high")
    )
    return degrees.where(col("is_high") & (col("degree") > 1)).isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given `(high, low)` edges, return one edge from each non-root node to its component's root (the lowest ID)."""
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def group_linked_accounts(accounts: DataFrame) -> DataFrame:
    """Return each account's `group_id` (the group's lowest ID) and `group_size`. Unlinked accounts have size 1."""
    roots = find_component_roots(build_shared_value_edges(accounts)).toDF(
        "user_id", "group_id"
    )
    group_sizes = roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    account_groups = (
        accounts.select("user_id")
        .join(roots, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    return (
        join_aggregate(account_groups, group_sizes, "group_id")
        .select("user_id", "group_id", "group_size")
        .fillna(1, ["group_size"])
    )
