"""Jobs that each apply one text operator, with production settings, to a full table in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    crc32,
    length,
    lit,
    octet_length,
    sort_array,
    when,
)

from tillflow.llm.decontamination import find_contamination
from tillflow.llm.html_text import extract_main_text
from tillflow.llm.jaccard_join import find_near_duplicate_components
from tillflow.llm.language_id import fit_languages, identify_languages
from tillflow.llm.license_rules import RULES
from tillflow.llm.licenses import find_licenses, word_count
from tillflow.llm.mixing import assign_cyclic_weights, mix_sources
from tillflow.llm.tables import join_by_document, read_table
from tillflow.llm.tasks import small_batches
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.sources.scratch import materialize, new_scratch_path

CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 2

# The simplest detection rules. Their matches are reported separately, as a baseline unaffected by linking or suppression.
BASE_SECRET_KINDS = ("assign", "access", "hex")
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with its length in code points."""
    pages = extract_main_text(read_table(spark, input_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context window."""
    return count_tokens(
        read_table(spark, input_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to token files in id order, then read the files back and return their listing."""
    output_dir = output_dir or new_scratch_path(spark)
    write_token_files(
        read_table(spark, input_dir, "documents"),
        output_dir,
        EOS_TOKEN_ID,
        tokenizer_path,
    )
    return token_file_listing(spark, output_dir)


def token_file_listing(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each document's offset and length in the token files, with a checksum of its decoded token ids."""
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A third are `held_out` from training so that accuracy can be measured."""
    in_test_fold = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", in_test_fold
    )
    predictions = identify_languages(docs, fit_languages(docs.where(~col("held_out"))))
    with small_batches(spark):
        return materialize(
            predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")
        )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return documents containing an exact or edited copy of a benchmark item, with the item and its position."""
    return find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.75."""
    return find_near_duplicate_components(read_table(spark, input_dir, "documents"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, input_dir, "documents")
    report = mix_sources(docs, assign_cyclic_weights(docs)).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's licenses, their maximum confidence, and the positions of baseline phrase matches."""
    docs = read_table(spark, input_dir, "documents")
    is_base = col("rule").isin(
        [rule.number for rule in RULES if rule.pattern in BASE_LICENSE_PHRASES]
    )
    base_start = when(is_base, col("start").cast("bigint"))

    def concat_distinct(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    matches = find_licenses(docs).where(is_base | ~col("suppressed"))
    match_summary = matches.groupBy("doc_id").agg(
        count_if(is_base).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        concat_distinct(when(is_base, col("label"))).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        F.max("confidence").alias("score"),
    )
    report = join_by_document(
        docs.select("doc_id", word_count().alias("n_words")), match_summary
    )
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
