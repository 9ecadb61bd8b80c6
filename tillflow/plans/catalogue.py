"""Jobs that maintain, flatten, export and import the product catalogue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillflow.functions.clock import timestamp_lit
from tillflow.model.schema import TABLE_SCHEMAS
from tillflow.operators import catalogue, history
from tillflow.operators.changes import accepted, get_rejected_calls
from tillflow.operators.relational import union_all
from tillflow.sources import exchange
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import mark_applied, open_shop
from tillflow.sources.snapshots import Upsert


def product_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each product's free-form JSON specification into one row per attribute."""
    return catalogue.explode_attributes(open_shop(spark, input_dir)["products"])


def merge_catalogue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert product records and price changes into the catalogue in chronological order."""
    shop = open_shop(spark, input_dir)
    calls = shop.new_calls(["put_product", "set_price"], *catalogue.CHANGE_ARGUMENTS)
    validated = materialize(catalogue.validate_changes(calls, shop["products"]))
    applied = accepted(validated, "applied")
    affected_products = shop["products"].join(
        applied.select("product_id").distinct(), "product_id", "left_semi"
    )
    merged = materialize(catalogue.merge(affected_products, applied))
    published = shop.publish(
        output_dir,
        products=Upsert(merged.drop("effect"), ["product_id"]),
        **mark_applied(validated),
        refused=get_rejected_calls(validated, "applied"),
    )
    effects = merged.select("product_id", "effect")
    return (
        published["products"]
        .join(effects, "product_id", "left")
        .fillna("kept", ["effect"])
    )


def catalogue_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each product's version history with validity periods (SCD Type 2), starting from the stored catalogue."""
    shop = open_shop(spark, input_dir)
    calls = shop.new_calls(history.CHANGE_OPS, *catalogue.CHANGE_ARGUMENTS)
    return shop.publish(
        output_dir,
        product_history=history.build_version_history(shop["products"], calls),
    )["product_history"]


def catalogue_as_of(spark: SparkSession, input_dir: str, clock: datetime) -> DataFrame:
    """Return the catalogue as of `clock`, using the published history if the input has one."""
    shop = open_shop(spark, input_dir)
    versions = (
        shop["product_history"]
        if "product_history" in shop
        else catalogue_history(spark, input_dir)
    )
    return history.in_force(versions, timestamp_lit(clock))


def catalogue_file_exchange(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue as CSV and JSON Lines, then reload and return both. The round trip is lossless.

    The export paths are recorded in the snapshot's notes as `csv_dir` and `json_dir`.
    """
    shop = open_shop(spark, input_dir)
    draft = shop.draft(output_dir)
    reloaded_exports = []
    for file_format in exchange.FORMATS:
        export_dir = draft.notes[f"{file_format}_dir"] = draft.path(
            f"products.{file_format}"
        )
        exchange.write_files(shop["products"], export_dir, file_format)
        records = exchange.read_files(
            spark, export_dir, TABLE_SCHEMAS["products"], file_format
        )
        reloaded_exports.append(
            records.select(lit(file_format).alias("file_format"), "*")
        )
    valid_records, corrupt_records = exchange.split_corrupt_records(
        materialize(union_all(reloaded_exports))
    )
    draft.commit(
        quarantine=corrupt_records.select("file_format", exchange.CORRUPT_RECORD_COLUMN)
    )
    return valid_records
