"""Corpus preparation pipeline: language filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the last
return documents, which are materialized so that losing an executor recomputes at most part of one stage. Every stage
processes texts of any length without truncation, passes extra columns through regardless of their names, and returns
empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.jaccard_join import drop_near_duplicates
from tillflow.llm.language_id import drop_unknown_languages, fit_languages
from tillflow.llm.mixing import assign_cyclic_weights, mix_sources
from tillflow.llm.queries import EOS_TOKEN_ID, token_file_listing
from tillflow.llm.tables import read_table
from tillflow.llm.token_files import input_file_order, write_token_files
from tillflow.session import build_session
from tillflow.sources.scratch import materialize, new_scratch_path, working_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents and drop documents that match none of them.

    Null and empty texts have no language and are dropped. A null `lang` only excludes a row from training. Duplicate
    rows are either all kept or all dropped.
    """
    return drop_unknown_languages(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Only one row is kept per id. Null or blank texts and rows with a null id never count as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the `benchmark` table.

    Null and empty texts are kept, and null or empty items match nothing. Rows with the same id, including null, are
    dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample the sources to cyclic weights of 1, 2 and 3, then shuffle them into shards.

    A document appears up to three times with its original id. A null source is treated as a separate source, and null
    and blank texts are never sampled. Rows with the same source and id are sampled together.
    """
    return mix_sources(docs, assign_cyclic_weights(docs)).apply(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files in their mixed order and return a listing read back from those files.

    Every row is written, including duplicates and rows with a null id. A null or empty text yields only the EOS token.
    """
    output_dir = output_dir or new_scratch_path(spark)
    write_token_files(docs, output_dir, EOS_TOKEN_ID, order=input_file_order())
    return token_file_listing(spark, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Without `output_dir`, output is deleted when the application exits."""
    *preprocessing_stages, (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark)
    with working_tables(spark):
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return encode(spark, docs, sf_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token files")
    options = parser.parse_args()
    listing = run(
        build_session("corpus pipeline"), options.input_dir, options.output_dir
    )
    listing.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
