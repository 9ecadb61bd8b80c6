"""Full-text search over product names and descriptions, using a postings table as the inverted index.

A product's TF-IDF score is the sum of `tf * log10(n_products / df) ** 2` over the query terms it contains.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    log10,
    size,
)

from tillflow.functions.amounts import zero_if_null, sum_or_zero
from tillflow.functions.text import extract_signed_terms, extract_terms
from tillflow.operators.relational import (
    repartition_for_fan_out,
    join_aggregate,
    union_all,
)
from tillflow.operators.timeline import Timeline, running_count
from tillflow.sources.scratch import materialize

POSTING_KEY = ["term", "product_id"]

# Scores that are equal when rounded to this many decimal places are treated as ties.
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class InvertedIndex:
    """Postings, document frequencies (`df`) and catalogue size, stored separately so that updates touch few rows."""

    postings: DataFrame
    term_counts: DataFrame
    n_products: int


def postings(products: DataFrame, term_filter: DataFrame | None = None) -> DataFrame:
    """Compute term frequencies (`tf`) over each product's name and description, limited to `term_filter` if given."""
    documents = products.select(
        "product_id", concat_ws(" ", "product_name", "description").alias("text")
    )
    # Once the documents are partitioned by product, counting their terms needs no further shuffle.
    occurrences = repartition_for_fan_out(documents, "product_id").select(
        explode(extract_terms("text")).alias("term"), "product_id"
    )
    term_frequencies = occurrences.groupBy(*POSTING_KEY).agg(count("*").alias("tf"))
    if term_filter is None:
        return term_frequencies
    return join_aggregate(
        term_frequencies, term_filter.select("term").distinct(), "term", "left_semi"
    )


def term_counts(postings_df: DataFrame) -> DataFrame:
    """Compute each term's document frequency (`df`): the number of products that contain it."""
    return postings_df.groupBy("term").agg(count("*").alias("df"))


def diff_postings(stored_postings: DataFrame, updated_products: DataFrame) -> DataFrame:
    """Return the postings of `updated_products` whose term frequency changed, treating a missing posting as 0."""
    old_postings = stored_postings.join(
        updated_products, "product_id", "left_semi"
    ).withColumnRenamed("tf", "old_tf")
    combined = union_all(
        [old_postings, postings(updated_products).withColumnRenamed("tf", "new_tf")]
    )
    term_frequencies = combined.groupBy(*POSTING_KEY).agg(
        *(sum_or_zero(name).alias(name) for name in ("old_tf", "new_tf"))
    )
    return term_frequencies.where(col("old_tf") != col("new_tf"))


def update_document_frequencies(
    stored_frequencies: DataFrame, posting_changes: DataFrame
) -> DataFrame:
    """Return the updated document frequency (`df`) of each changed term, which may be 0."""
    delta = count_if(col("old_tf") == 0) - count_if(col("new_tf") == 0)
    term_deltas = (
        posting_changes.groupBy("term")
        .agg(delta.alias("gained"))
        .join(stored_frequencies, "term", "left")
    )
    return term_deltas.select("term", (zero_if_null("df") + col("gained")).alias("df"))


def _get_distinct_queries(requests: DataFrame) -> DataFrame:
    return requests.select("search_text").dropna().distinct()


def parse_plain_terms(requests: DataFrame) -> DataFrame:
    """Return the distinct terms of each distinct search query."""
    return _get_distinct_queries(requests).withColumn(
        "term", explode(array_distinct(extract_terms("search_text")))
    )


def parse_boolean_terms(requests: DataFrame) -> DataFrame:
    """Parse terms like `parse_plain_terms`, adding `required` and `excluded` flags and the query's `n_required`."""
    signed_terms = col("signed")
    queries = _get_distinct_queries(requests).withColumn(
        "signed", array_distinct(extract_signed_terms("search_text"))
    )
    return queries.withColumn(
        "term", explode(array_distinct(extract_terms("search_text")))
    ).select(
        "search_text",
        "term",
        array_contains(signed_terms, concat(lit("+"), "term")).alias("required"),
        array_contains(signed_terms, concat(lit("-"), "term")).alias("excluded"),
        size(F.filter(signed_terms, lambda term: term.startswith("+"))).alias(
            "n_required"
        ),
    )


def _hits(index: InvertedIndex, query_terms: DataFrame) -> DataFrame:
    """Return one row per query term and matching product, with its score contribution as `weight`.

    When Spark can broadcast the query terms, aggregating by query and product needs no further shuffle.
    """
    idf_squared = F.pow(log10(index.n_products / col("df")), 2)
    weighted_terms = query_terms.join(index.term_counts, "term").withColumn(
        "rarity", idf_squared
    )
    hits = repartition_for_fan_out(index.postings, "product_id").join(
        materialize(weighted_terms), "term"
    )
    return hits.withColumn("weight", col("tf") * col("rarity"))


def _compute_score() -> Column:
    return F.sum("weight").alias("score")


def search_natural_language(index: InvertedIndex, query_terms: DataFrame) -> DataFrame:
    """Return the products matching any term of each query, with `position` ranking them by descending relevance."""
    scored = materialize(
        _hits(index, query_terms)
        .groupBy("search_text", "product_id")
        .agg(_compute_score())
    )
    with_sort_key = scored.withColumn("rank", -F.round("score", SCORE_DECIMALS))
    ranked = Timeline.of(
        with_sort_key, ["search_text"], ["rank", "product_id"]
    ).running(position=running_count())
    return ranked.rows().select("search_text", "product_id", "position", "score")


def boolean_matches(index: InvertedIndex, query_terms: DataFrame) -> DataFrame:
    """Return the products that match at least one term of a query, all required terms and no excluded terms."""
    is_match = (count_if("required") == F.max("n_required")) & ~bool_or("excluded")
    scored = (
        _hits(index, query_terms)
        .groupBy("search_text", "product_id")
        .agg(_compute_score(), is_match.alias("qualifies"))
    )
    return scored.where("qualifies").drop("qualifies")
