"""Jobs that build and maintain the full-text index and run logged search queries against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.operators import catalogue, search
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import Shop, open_shop
from tillflow.sources.snapshots import Draft, Upsert


def _write_index(
    draft: Draft, products: DataFrame, query_terms: DataFrame | None = None
) -> search.InvertedIndex:
    # Sort the files by term so that searches can skip most row groups.
    postings = draft.write(
        "postings",
        search.postings(products, query_terms).sortWithinPartitions(
            *search.POSTING_KEY
        ),
    )
    return search.InvertedIndex(
        postings,
        draft.write("term_counts", search.term_counts(postings)),
        products.count(),
    )


def _read_published_index(shop: Shop) -> search.InvertedIndex | None:
    if "postings" not in shop:
        return None
    return search.InvertedIndex(
        shop["postings"], shop["term_counts"], shop["indexed_products"].count()
    )


def _get_or_build_index(shop: Shop, query_terms: DataFrame) -> search.InvertedIndex:
    """Return the published index, or build a temporary one for just the query terms if the input has none."""
    return _read_published_index(shop) or _write_index(
        shop.draft(None), shop["products"], query_terms
    )


def search_index_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the full-text index over product names and descriptions.

    To use the index, pass this job's output directory as the input of a search job. Catalogue changes are only
    indexed by running `search_index_update`.
    """
    shop = open_shop(spark, input_dir)
    draft = shop.draft(output_dir)
    index = _write_index(draft, shop["products"])
    draft.commit(indexed_products=shop["products"].select("product_id"))
    n_products = lit(index.n_products).cast("bigint")
    return index.postings.join(index.term_counts, "term").withColumn(
        "n_products", n_products
    )


def search_index_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the logged product records into the index and return the changed postings.

    The text of unchanged products is not read, unless the input has no index yet and one must be built first.
    """
    shop = open_shop(spark, input_dir)
    draft = shop.draft(output_dir)
    index = _read_published_index(shop)
    if index is None:
        index = _write_index(draft, shop["products"])
        draft.write("indexed_products", shop["products"].select("product_id"))
    valid_puts = catalogue.parse_changes(
        shop.calls("put_product", *catalogue.CHANGE_ARGUMENTS)
    ).where(col("flaw").isNull())
    changed_products = materialize(
        catalogue.get_latest_changes(valid_puts).select("product_id", "record.*")
    )
    posting_changes = materialize(
        search.diff_postings(index.postings, changed_products)
    )
    doc_frequencies = materialize(
        search.update_document_frequencies(index.term_counts, posting_changes)
    )
    postings = posting_changes.select(*search.POSTING_KEY, col("new_tf").alias("tf"))
    draft.commit(
        postings=Upsert(
            postings.where(col("tf") > 0), postings.select(*search.POSTING_KEY)
        ),
        term_counts=Upsert(
            doc_frequencies.where(col("df") > 0), doc_frequencies.select("term")
        ),
        indexed_products=Upsert(changed_products.select("product_id"), ["product_id"]),
    )
    return posting_changes.join(
        doc_frequencies.withColumnRenamed("df", "new_df"), "term"
    )


def _get_search_requests(shop: Shop, op: str, text: str | None) -> DataFrame:
    if text is None:
        return shop["app_requests"].where(col("op") == op)
    return shop.spark.range(1).select(lit(text).alias("search_text"))


def search_natural(
    spark: SparkSession, input_dir: str, text: str | None = None
) -> DataFrame:
    """Run all logged natural-language queries, or only `text` if given, and rank the results by relevance."""
    shop = open_shop(spark, input_dir)
    query_terms = search.parse_plain_terms(_get_search_requests(shop, "search", text))
    return search.search_natural_language(
        _get_or_build_index(shop, query_terms), query_terms
    )


def search_boolean(
    spark: SparkSession, input_dir: str, text: str | None = None
) -> DataFrame:
    """Run all logged boolean queries (`+term` is required, `-term` is excluded), or only `text` if given."""
    shop = open_shop(spark, input_dir)
    query_terms = search.parse_boolean_terms(
        _get_search_requests(shop, "search_boolean", text)
    )
    return search.boolean_matches(_get_or_build_index(shop, query_terms), query_terms)
