"""Replay order line inserts, updates and deletes, and compute the resulting order totals.

In this module, `order_id` holds an order's handle and `product_id` holds a product's tenure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tillflow.functions.amounts import zero_if_null
from tillflow.functions.checks import is_not_true, first_matching_case, holds
from tillflow.operators.changes import accepted, update_rows
from tillflow.operators.discounts import with_line_discount
from tillflow.operators.order_lines import get_line_error
from tillflow.operators.pricing import (
    compute_gross_amount,
    compute_line_sums,
    with_total,
)
from tillflow.operators.relational import union_all
from tillflow.operators.sieve import transform_matching_rows, filter_by_keys
from tillflow.replay.identities import CATALOGUE_LEDGER, get_lookup_field
from tillflow.replay.ledger import (
    EXPORT_TURN,
    MAX_TURN,
    Ledger,
    build_id_key,
    when_outcome_in,
)

# Facts keyed by line id. `until` is the turn at which the line's order is deleted, and `born` is its insert turn.
# For an (order, product) key, `count` is the number of lines with that pair.
LINE_LEDGER = Ledger(
    present="boolean",
    order_id="bigint",
    until="bigint",
    content="struct<product_id: bigint, born: bigint>",
)


def _line_key() -> Column:
    return build_id_key("line", "line_id")


def _order_product_key(order_id: Column | str, product_id: Column | str) -> Column:
    return build_id_key("pair", order_id, product_id)


def _line_content_struct() -> Column:
    return struct("product_id", "turn")


def read_line_calls(calls: DataFrame) -> DataFrame:
    """Select the line call columns, adding the insert validation error (`flaw`) and the price as of each turn.

    The references in `calls` must already have been looked up.
    """
    return calls.withColumnRenamed("discount_id", "discount_product_id").select(
        "turn",
        "ts",
        "op",
        "line_id",
        "order_id",
        "quantity",
        "amount",
        "product_handle",
        "code_handle",
        get_line_error().alias("flaw"),
        get_lookup_field("product", "tenure").alias("product_id"),
        get_lookup_field("product", "price").alias("unit_price"),
        get_lookup_field("product", "category_id").alias("category_id"),
        get_lookup_field("code", "tenure").alias("code_tenure"),
    )


def resolve_line_calls(
    calls: DataFrame,
    lines: DataFrame,
    order_deletes: DataFrame,
    product_end_turns: DataFrame,
) -> DataFrame:
    """Evaluate line inserts, updates and deletes against `lines`, whose `turn` is their creation turn.

    Line ids are unique. Each (order, product) pair is also unique until the product's tenure ends, as given by
    `product_end_turns`, which nulls the product on its lines. Each result includes its `line` lookup.
    """

    def with_order_end_turn(df: DataFrame) -> DataFrame:
        return df.join(
            order_deletes.toDF("order_id", "until"), "order_id", "left"
        ).fillna(MAX_TURN, ["until"])

    order_fields = {"order_id": col("order_id"), "until": col("until")}
    referenced_lines = with_order_end_turn(
        filter_by_keys(lines, calls.select("line_id"))
    )
    target_order_lines = filter_by_keys(lines, calls.select("order_id"))
    initial_facts = union_all(
        [
            LINE_LEDGER.record(
                referenced_lines,
                LINE_LEDGER.fact(
                    _line_key(),
                    present=True,
                    content=_line_content_struct(),
                    **order_fields
                ),
            ),
            LINE_LEDGER.record(
                target_order_lines,
                LINE_LEDGER.fact(_order_product_key("order_id", "product_id"), count=1),
            ),
            LINE_LEDGER.record(
                product_end_turns,
                LINE_LEDGER.fact(build_id_key("tenure", "tenure"), until=col("until")),
            ),
        ]
    )

    op = col("op")
    line = col("line")
    line_product_id = col("line.content.product_id")
    line_exists = holds(line["present"] & (col("turn") < line["until"]))
    pair_exists = holds(col("pair.count") > 0)
    insert_outcome = coalesce(
        "flaw",
        first_matching_case(duplicate=pair_exists, id_taken=line_exists).otherwise(
            "inserted"
        ),
    )
    has_product = is_not_true(col("lapse.until") < col("turn"))
    update_outcome = first_matching_case(
        unknown_line=~line_exists,
        unknown_order=col("order_id").isNull(),
        duplicate=pair_exists & has_product & (col("order_id") != line["order_id"]),
    ).otherwise("updated")
    delete_outcome = first_matching_case(unknown_line=~line_exists).otherwise("deleted")
    outcome = (
        when(op == "insert_line", insert_outcome)
        .when(op == "update_line", update_outcome)
        .otherwise(delete_outcome)
    )

    new_pair_key = _order_product_key(
        "order_id",
        when(op == "insert_line", col("product_id")).otherwise(line_product_id),
    )
    old_pair_key = _order_product_key(line["order_id"], line_product_id)
    # Calls that only confirm whether a line exists also write `present`, which saves a pass for later calls.
    writes = [
        LINE_LEDGER.fact(
            when_outcome_in(_line_key(), "inserted", "id_taken"), present=True
        ),
        LINE_LEDGER.fact(when(op == "delete_line", _line_key()), present=False),
        LINE_LEDGER.fact(
            when_outcome_in(_line_key(), "inserted"), content=_line_content_struct()
        ),
        LINE_LEDGER.fact(
            when_outcome_in(_line_key(), "inserted", "updated"), **order_fields
        ),
        LINE_LEDGER.fact(when_outcome_in(new_pair_key, "inserted", "updated"), count=1),
        LINE_LEDGER.fact(when_outcome_in(old_pair_key, "updated", "deleted"), count=-1),
    ]
    reads = {
        "line": _line_key(),
        "pair": new_pair_key,
        "lapse": build_id_key("tenure", line_product_id),
    }
    return LINE_LEDGER.settle(
        with_order_end_turn(calls), initial_facts, reads, outcome, writes
    )[0]


def build_discount_usage_facts(redemptions: DataFrame) -> DataFrame:
    """Build facts that count the uses of each discount code, keyed by its handle."""
    return CATALOGUE_LEDGER.record(
        redemptions, CATALOGUE_LEDGER.fact(build_id_key("uses", "code_handle"), count=1)
    )


def price_inserted_lines(
    inserted_lines: DataFrame, discounts: DataFrame, usage_facts: DataFrame
) -> DataFrame:
    """Add `subtotal` to inserted lines, validating each discount code against its usage count at that turn."""
    lines_with_usage = CATALOGUE_LEDGER.look_up(
        inserted_lines, usage_facts, {"uses": build_id_key("uses", "code_handle")}
    )
    keyed_by_handle = lines_with_usage.withColumn(
        "discount_product_id", col("code_handle")
    )
    priced_lines = with_line_discount(
        keyed_by_handle, discounts, compute_gross_amount(), col("ts"), col("uses.count")
    )
    return priced_lines.withColumns(
        {
            "subtotal": compute_gross_amount() - col("discount_amount"),
            "discount_product_id": col("code_tenure"),
        }
    )


def build_final_lines(created_lines: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Drop deleted lines and apply the order and subtotal from each remaining line's latest update."""
    join_keys = ["line_id", "turn"]
    changes = accepted(evaluated, "updated", "deleted")
    by_line = changes.groupBy("line_id", col("line.content.born"))
    latest_changes = by_line.agg(
        max_by(struct("outcome", "order_id", "amount"), "turn").alias("last")
    )
    latest_changes = latest_changes.select("line_id", "born", "last.*").toDF(
        *join_keys, "outcome", "order_id", "subtotal"
    )

    def apply_changes(lines: DataFrame) -> DataFrame:
        remaining_lines = lines.join(
            accepted(latest_changes, "deleted"), join_keys, "left_anti"
        )
        return update_rows(
            remaining_lines,
            accepted(latest_changes, "updated").drop("outcome"),
            join_keys,
        )

    return transform_matching_rows(
        created_lines, changes.select("line_id"), apply_changes
    )


def get_line_count_deltas(created_lines: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Return one row each time a line is added to an order (`lines` is 1) or removed from one (-1)."""
    columns = ["order_id", "product_id", "turn", "ts"]
    changes = accepted(evaluated, "updated", "deleted").withColumn(
        "product_id", col("line.content.product_id")
    )
    additions = union_all(
        [created_lines.select(columns), accepted(changes, "updated").select(columns)]
    )
    removals = changes.withColumn("order_id", col("line.order_id")).select(columns)
    return union_all(
        [additions.withColumn("lines", lit(1)), removals.withColumn("lines", lit(-1))]
    )


def compute_final_totals(
    orders: DataFrame,
    lines: DataFrame,
    line_deltas: DataFrame,
    discounts: DataFrame,
    discount_facts: DataFrame,
) -> DataFrame:
    """Compute each order's total as of its last line change, keeping the exported total if there was none.

    The order's discount code applies only if it still had its id at that change, subject to its usage count then.
    """
    # Look up one turn after the change so that a new order's own use of the code is counted.
    latest_changes = (
        line_deltas.where(col("turn") > EXPORT_TURN)
        .groupBy("order_id")
        .agg((F.max("turn") + 1).alias("turn"), F.max("ts").alias("ts"))
    )
    changed_orders = latest_changes.join(orders, "order_id")
    lookup_keys = {
        "code": build_id_key("discounts", "code_id"),
        "uses": build_id_key("uses", "code_handle"),
    }
    enriched = CATALOGUE_LEDGER.look_up(
        changed_orders, discount_facts, lookup_keys, ["turn", "order_id"]
    ).withColumn("turn", col("turn") - 1)
    # A code that no call affects has no facts, so a null lookup means it is unchanged.
    still_has_code = col("code.until").isNull() | holds(
        get_lookup_field("code", "tenure") == col("discount_order_id")
    )
    discount_state = enriched.select(
        "order_id",
        "ts",
        col("uses.count").alias("uses"),
        still_has_code.alias("has_code"),
    )

    was_changed = col("ts").isNotNull()
    orders_with_sums = orders.join(discount_state, "order_id", "left").join(
        compute_line_sums(lines), "order_id", "left"
    )
    orders_with_sums = orders_with_sums.withColumns(
        {
            "n_lines": zero_if_null("n_lines"),
            "line_sum": when(was_changed, zero_if_null("line_sum")).otherwise(
                col("line_sum")
            ),
            "discount_order_id": when(
                ~was_changed | col("has_code"), col("code_handle")
            ),
        }
    )
    return with_total(
        orders_with_sums, discounts, coalesce("ts", "order_date"), zero_if_null("uses")
    )
