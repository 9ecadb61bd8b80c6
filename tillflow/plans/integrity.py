"""Jobs that load the shop's tables, check their constraints, and cascade deletes and key updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, when

from tillflow.functions.amounts import sum_or_zero
from tillflow.model.rules import ENUMS
from tillflow.model.schema import CATEGORY_SCHEMAS, TABLE_SCHEMAS, primary_key
from tillflow.operators import cascades, integrity
from tillflow.operators.changes import accepted, align_to_schema, assign_ids, refused
from tillflow.operators.relational import union_all
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import Shop, mark_applied, open_shop
from tillflow.sources.snapshots import Change


def check_row_rules(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every value that violates a declared length, check or enum constraint."""
    shop = open_shop(spark, input_dir)
    return shop.publish(
        output_dir, broken_rules=integrity.find_row_rule_violations(shop)
    )["broken_rules"]


def check_unique_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate business keys before unique constraints are enabled."""
    shop = open_shop(spark, input_dir)
    return shop.publish(output_dir, repeated_keys=integrity.repeated_keys(shop))[
        "repeated_keys"
    ]


def check_foreign_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every foreign key reference whose parent row is missing."""
    shop = open_shop(spark, input_dir)
    return shop.publish(output_dir, orphans=integrity.orphans(shop))["orphans"]


def check_bulk_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate appending the logged products, order lines, reviews and cart lines unvalidated, and audit the result.

    Reports missing values, duplicate primary keys, unknown categories, and duplicate review, wishlist and cart entries.
    """
    shop = open_shop(spark, input_dir)

    def load_calls(ops: str | list[str], *columns: str) -> DataFrame:
        return shop.new_calls(ops, *columns).withColumns(
            {"origin": lit("call"), "row_id": col("call_id")}
        )

    tables = {
        name: shop[name].withColumns(
            {"origin": lit("export"), "row_id": col(primary_key(name))}
        )
        for name in TABLE_SCHEMAS | CATEGORY_SCHEMAS
    }
    products = load_calls(
        "put_product",
        "product_id",
        "category_id",
        "amount",
        "product_args.product_name",
    )
    entries = load_calls(
        ["add_review", "add_to_cart"], "user_id", "product_id"
    ).withColumns(
        {
            "kind": when(col("op") == "add_review", "review").otherwise("cart"),
            "customer_id": col("user_id"),
            "entry_date": col("ts"),
        }
    )
    new_rows = {
        "products": products.withColumnRenamed("amount", "price"),
        "order_detail": load_calls(
            "insert_line", "line_id", "order_id", "product_id", "quantity"
        ),
        "customer_products": assign_ids(
            entries, shop["customer_products"], ["call_id"]
        ),
    }
    tables |= {
        name: tables[name].unionByName(align_to_schema(tables[name], df))
        for name, df in new_rows.items()
    }
    return shop.publish(
        output_dir, append_findings=integrity.find_constraint_violations(tables)
    )["append_findings"]


def load_shop_database(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an export: quarantine invalid rows and publish the rest with normalized enum values.

    Quarantining a parent row doesn't cascade to its children. Returns each table's row counts, as written.
    """
    shop = open_shop(spark, input_dir)
    violations = materialize(integrity.find_invalid_rows(shop))
    valid_rows = {
        table: integrity.get_valid_rows(table, shop[table], violations)
        for table in TABLE_SCHEMAS
    }
    changes = shop.without_derived_tables() | {
        table: integrity.normalize_enums(table, df) for table, df in valid_rows.items()
    }
    changes["quarantine"] = union_all(
        integrity.build_quarantine_rows(table, shop[table], violations)
        for table in TABLE_SCHEMAS
    )
    if "order_totals" in shop:
        changes["order_totals"] = integrity.get_valid_rows(
            "shop_orders", shop["order_totals"], violations
        )
    published = shop.publish(output_dir, **changes)

    def count_rows(table: str, df: DataFrame, metric_name: str) -> DataFrame:
        return df.agg(lit(table).alias("table_name"), count("*").alias(metric_name))

    # An unfiltered count needs only the Parquet footers, so just the enum columns are rescanned.
    counts = [
        published["quarantine"]
        .groupBy("table_name")
        .agg(count("*").alias("rows_quarantined")),
        *(
            count_rows(table, published[table], "rows_loaded")
            for table in TABLE_SCHEMAS
        ),
        *(
            count_rows(
                table,
                valid_rows[table].where(integrity.needs_enum_normalization(table)),
                "rows_respelled",
            )
            for table in ENUMS
        ),
    ]
    metrics = {
        name: sum_or_zero(name)
        for name in ("rows_quarantined", "rows_loaded", "rows_respelled")
    }
    metrics = {
        "rows_read": metrics["rows_quarantined"] + metrics["rows_loaded"]
    } | metrics
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(*(total.alias(name) for name, total in metrics.items()))
    )


def _build_cascade_changes(
    shop: Shop, validated: DataFrame, success_outcome: str, blocked_column: str
) -> dict[str, Change]:
    """Build the table changes for successful requests, plus an `effects` table listing affected and blocked rows.

    Order changes cascade to stored totals. Other derived tables, such as the search index, are dropped as stale.
    """
    validated = materialize(validated)
    accepted_requests = accepted(validated, success_outcome)
    [parent_tables] = accepted_requests.agg(collect_set("table_name")).first()
    table_cascades = {
        name: cascades.TableCascade(name, shop[name], accepted_requests, parent_tables)
        for name in TABLE_SCHEMAS
    }
    affected = {
        name: cascade for name, cascade in table_cascades.items() if cascade.keys
    }
    blocked = accepted(validated, "blocked").select(
        *cascades.ROW_KEY,
        lit(blocked_column).alias("column_name"),
        col("outcome").alias("effect"),
        lit(None).cast("bigint").alias("new_value"),
    )
    changes = shop.without_derived_tables() | {
        name: cascade.next_rows() for name, cascade in affected.items()
    }
    if "order_totals" in shop:
        totals_cascade = cascades.TableCascade(
            "shop_orders", shop["order_totals"], accepted_requests, ["shop_orders"]
        )
        changes["order_totals"] = totals_cascade.next_rows()
    return changes | {
        "effects": union_all(
            [blocked, *(cascade.effects() for cascade in affected.values())]
        ),
        "refused": refused(validated, success_outcome).withColumnRenamed(
            "outcome", "reason"
        ),
    }


def _load_requests(
    shop: Shop, ops: Sequence[str], requests_dir: str | None
) -> tuple[DataFrame, dict[str, Change]]:
    """Return the requests and the changes that mark their source calls, if any, as applied."""
    if requests_dir is None:
        calls = shop.new_calls(ops, *cascades.ID_ARGUMENTS)
        return cascades.parse_requests(calls), mark_applied(calls)
    return (
        shop.spark.read.schema(
            "table_name string, row_id bigint, new_id bigint"
        ).parquet(requests_dir),
        {},
    )


def cascade_delete(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Bulk delete users, orders, products, discount codes and categories. Returns what was deleted, nulled or blocked.

    Requests come from the call log or, if `requests_dir` is set, from its Parquet rows `(table_name, row_id)`, which
    may also reference warehouses.
    """
    shop = open_shop(spark, input_dir)
    requests, applied_markers = _load_requests(shop, cascades.DELETE_OPS, requests_dir)
    changes = _build_cascade_changes(
        shop, cascades.validate_deletes(requests, shop), "deleted", blocked_column=""
    )
    return shop.publish(output_dir, **changes, **applied_markers)["effects"].select(
        *cascades.ROW_KEY, "effect", "column_name"
    )


def cascade_rekey(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Bulk update user, product, order and discount ids. Returns each changed value and each blocked id.

    Requests come from the call log or, if `requests_dir` is set, from its Parquet rows `(table_name, row_id, new_id)`,
    which may also reference warehouses and categories. Only user id updates can be blocked.
    """
    shop = open_shop(spark, input_dir)
    requests, applied_markers = _load_requests(shop, cascades.REKEY_OPS, requests_dir)
    changes = _build_cascade_changes(
        shop,
        cascades.validate_rekeys(requests, shop),
        "rekeyed",
        primary_key("accounts"),
    )
    return shop.publish(output_dir, **changes, **applied_markers)["effects"]
