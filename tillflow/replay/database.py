"""Replay all database calls in stages, each of which depends only on earlier stages.

1. `catalogue_stage`: products and discount codes, whose lifecycles depend only on their own calls.
2. `party_stage`: accounts, orders and bills.
3. `paperwork_stage`: new bills and deliveries, and discount code usage.
4. `line_stage`: order lines and their prices.
5. `status_stage`: payments, statuses, reviews, cart additions and stock.

Each stage takes the exported shop and the outputs of earlier stages, and returns its own tables. Rows are identified
by surrogate keys (handles, see `identities`) until `build_final_tables` maps those back to ids.

As with an auto-increment column, a sign-up or order consumes an id even if it is rejected. Orphaned rows in the export
are left unchanged and are not linked to a row that later takes the missing parent's id.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from tillflow.functions.checks import first_matching_case, holds
from tillflow.operators import (
    accounts,
    cascades,
    catalogue,
    fulfilment,
    intake,
    orders,
    stock,
    stored_carts,
)
from tillflow.operators.changes import (
    accepted,
    align_to_schema,
    assign_ids,
    update_rows,
)
from tillflow.operators.discounts import increment_usage_counters
from tillflow.operators.pricing import TOTALS_COLUMNS, compute_gross_amount
from tillflow.operators.relational import CALL_ORDER, with_global_row_number, union_all
from tillflow.operators.sieve import BloomFilter, transform_matching_rows
from tillflow.operators.views import entries
from tillflow.replay import identities, lines, statuses
from tillflow.replay.identities import (
    CATALOGUE_LEDGER,
    PARTY_LEDGER,
    exists,
    get_lookup_field,
)
from tillflow.replay.ledger import EXPORT_TURN, build_id_key
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import Shop
from tillflow.sources.snapshots import Snapshot, upsert_by_keys

Stage = Callable[[Shop, Snapshot], dict[str, DataFrame]]

CALL_HEADER_COLUMNS = ("turn", *CALL_ORDER, "op")
LINE_OPS = ("insert_line", "update_line", "delete_line")

# Outcomes that indicate a call was applied successfully.
SUCCESS_OUTCOMES = (
    "created",
    "inserted",
    "updated",
    "deleted",
    "rekeyed",
    "paid",
    "changed",
    "unchanged",
    "accepted",
)


def _filter_by_ops(calls: DataFrame, *ops: str) -> DataFrame:
    return calls.where(col("op").isin(*ops))


def _read_removal_requests(calls: DataFrame, *entity_types: str) -> DataFrame:
    removal_calls = _filter_by_ops(
        calls,
        *(
            f"{action}_{entity}"
            for action in ("delete", "rekey")
            for entity in entity_types
        ),
    )
    return cascades.parse_requests(
        removal_calls.select(*CALL_HEADER_COLUMNS, *cascades.ID_ARGUMENTS)
    )


def _keys(rows: DataFrame, *keys: Column) -> DataFrame:
    return rows.select(explode(array(*keys)).alias("key"))


def _with_export_turn(table: DataFrame) -> DataFrame:
    return table.withColumn("turn", lit(EXPORT_TURN).cast("bigint"))


def _union_new_rows(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    return table.unionByName(align_to_schema(table, new_rows))


def _apply_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    return transform_matching_rows(
        table, updates.select(table.columns[0]), lambda df: update_rows(df, updates)
    )


def _clear_arguments(calls: DataFrame, **op_by_column: str) -> DataFrame:
    """Set each given argument column to null for calls of its op. Used once no later stage needs the value."""
    return calls.withColumns(
        {name: when(col("op") != op, col(name)) for name, op in op_by_column.items()}
    )


def catalogue_stage(shop: Shop, _: Snapshot) -> dict[str, DataFrame]:
    """Sequence the calls, resolve catalogue calls, and look up the products and discounts that calls and baskets reference."""
    # Duplicate calls land in the same range partition, so one shuffle covers both deduplication and sorting.
    log = shop["db_calls"].drop("logged_at").repartitionByRange(*CALL_ORDER).distinct()
    calls = with_global_row_number(shop.unapplied("db_calls", log), CALL_ORDER, "turn")
    order_calls = _filter_by_ops(calls, "create_order").select(
        *CALL_HEADER_COLUMNS, "user_id", "employee_id", "status", "discount_id", "body"
    )
    order_calls = materialize(orders.parse_order_calls(order_calls))
    items = orders.explode_basket_items(order_calls, CALL_HEADER_COLUMNS)

    product_key = build_id_key("products", "product_id")
    discount_key = build_id_key("discounts", "discount_id")
    target_keys = build_id_key("products", "new_product_id"), build_id_key(
        "discounts", "new_discount_id"
    )
    category_deletes = _filter_by_ops(calls, "delete_category")
    referenced_keys = _keys(calls, product_key, discount_key, *target_keys).union(
        _keys(items, product_key)
    )
    initial_facts = identities.build_initial_catalogue_facts(
        shop, category_deletes, referenced_keys
    )
    changes = catalogue.parse_changes(
        _filter_by_ops(calls, "put_product", "set_price").select(
            *CALL_HEADER_COLUMNS, *catalogue.CHANGE_ARGUMENTS
        )
    )
    changes = identities.with_next_category_delete(changes, category_deletes)
    resolved_calls, facts = identities.resolve_catalogue_calls(
        changes, _read_removal_requests(calls, "product", "discount"), initial_facts
    )

    product_columns = {
        "product_handle": get_lookup_field("product"),
        "product_id": get_lookup_field("product", "tenure"),
        "unit_price": get_lookup_field("product", "price"),
    }
    items = CATALOGUE_LEDGER.look_up(
        items, facts, {"product": product_key}, ["turn", "item_no"]
    ).withColumns(product_columns)
    calls = _clear_arguments(calls.drop("product_args"), body="create_order")
    return {
        "calls": CATALOGUE_LEDGER.look_up(
            calls, facts, {"product": product_key, "code": discount_key}
        ),
        "order_calls": order_calls,
        "basket_lines": items.withColumn("subtotal", compute_gross_amount()).drop(
            "product"
        ),
        "catalogue_calls": resolved_calls,
        "catalogue_facts": facts,
    }


def party_stage(shop: Shop, done: Snapshot) -> dict[str, DataFrame]:
    """Resolve calls that create or remove accounts, orders and bills, and look up each call's account and order."""
    calls = done["calls"]

    def with_target_table(table: str, rows: DataFrame) -> DataFrame:
        return rows.withColumnRenamed(shop[table].columns[0], "row_id").withColumn(
            "table_name", lit(table)
        )

    sign_ups = accounts.parse_sign_ups(
        _filter_by_ops(calls, "create_user").select(*CALL_HEADER_COLUMNS, "user_args")
    )
    order_discounts = _filter_by_ops(calls, "create_order").select(
        "turn", "code", exists("code").alias("known_discount")
    )
    basket_sums = orders.compute_basket_sums(done["basket_lines"])
    order_calls = (
        done["order_calls"]
        .join(order_discounts, "turn")
        .join(basket_sums, "call_id", "left")
    )
    party_calls = materialize(
        union_all(
            [
                with_target_table(
                    "accounts", assign_ids(sign_ups, shop["accounts"], ["turn"])
                ),
                with_target_table(
                    "shop_orders",
                    assign_ids(order_calls, shop["shop_orders"], ["turn"]),
                ),
                with_target_table(
                    "shop_orders",
                    intake.parse_bills(
                        _filter_by_ops(calls, "insert_bill").select(
                            *CALL_HEADER_COLUMNS, "order_id", "body"
                        )
                    ),
                ),
                _read_removal_requests(calls, "user", "order"),
            ]
        )
    )
    lookup_keys = {
        "user": build_id_key("accounts", "user_id"),
        "order": build_id_key("shop_orders", "order_id"),
    }
    referenced_keys = _keys(
        party_calls, *identities.party_lookup_keys().values()
    ).union(_keys(calls, *lookup_keys.values()))
    resolved_calls, facts = identities.resolve_party_calls(
        party_calls, identities.build_initial_party_facts(shop, referenced_keys)
    )
    calls = _clear_arguments(calls, user_args="create_user", body="insert_bill")
    enriched_calls = PARTY_LEDGER.look_up(calls, facts, lookup_keys).withColumns(
        {
            "user_id": get_lookup_field("user"),
            "order_id": get_lookup_field("order"),
            "known_customer": holds(get_lookup_field("user", "is_customer")),
            "known_order": exists("order"),
            "known_product": exists("product"),
            "known_discount": exists("code"),
            "product_handle": get_lookup_field("product"),
            "product_tenure": get_lookup_field("product", "tenure"),
            "code_handle": get_lookup_field("code"),
        }
    )
    return {
        "calls": enriched_calls.drop("user", "order"),
        "party_calls": resolved_calls,
        "party_facts": facts,
    }


def _get_successful_calls(done: Snapshot, op: str, id_column: str) -> DataFrame:
    """Return the successful `party_calls` for `op`, with the handle they reference or create in `id_column`."""
    return accepted(
        _filter_by_ops(done["party_calls"], op), *SUCCESS_OUTCOMES
    ).withColumnRenamed("handle", id_column)


def _get_all_orders(shop: Shop, done: Snapshot) -> DataFrame:
    """Return all orders, including deleted ones, with their `turn` and their discount code's id, handle and `tenure`."""
    discount_id = col("discount_order_id")
    exported_orders = _with_export_turn(shop["shop_orders"]).withColumns(
        {"code_id": discount_id, "code_handle": discount_id}
    )
    foreign_keys = {
        "customer_id": get_lookup_field("customer"),
        "employee_id": get_lookup_field("employee"),
        "discount_order_id": get_lookup_field("code", "tenure"),
        "code_id": discount_id,
        "code_handle": get_lookup_field("code"),
    }
    return _union_new_rows(
        exported_orders,
        _get_successful_calls(done, "create_order", "order_id").withColumns(
            foreign_keys
        ),
    )


def _get_order_deletes(done: Snapshot) -> DataFrame:
    return _get_successful_calls(done, "delete_order", "order_id").select(
        "order_id", "turn"
    )


def _get_new_orders(shop: Shop, done: Snapshot) -> DataFrame:
    return _get_all_orders(shop, done).where(col("turn") > EXPORT_TURN)


def paperwork_stage(shop: Shop, done: Snapshot) -> dict[str, DataFrame]:
    """Validate deliveries, assign ids to new bills and deliveries, and record discount code usage."""
    delivery_calls = intake.parse_deliveries(
        _filter_by_ops(done["calls"], "insert_delivery")
    )
    delivery_calls = materialize(
        delivery_calls.withColumn("outcome", intake.get_delivery_outcome())
    )
    new_deliveries = accepted(delivery_calls, "inserted").withColumn(
        "delivery_discount", col("code_handle")
    )
    return {
        "delivery_calls": delivery_calls.select(*CALL_HEADER_COLUMNS, "outcome"),
        "new_deliveries": assign_ids(new_deliveries, shop["deliveries"], ["turn"]),
        "new_bills": assign_ids(
            _get_successful_calls(done, "insert_bill", "order_id"),
            shop["bills"],
            ["turn"],
        ),
        "code_uses": union_all(
            df.select("turn", "code_handle")
            for df in (_get_new_orders(shop, done), new_deliveries)
        ),
    }


def _assign_line_ids(shop: Shop, done: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return the lines of new orders and the line calls, generating ids for those lines and for inserts without one.

    Callers may supply their own line ids, so generated ids start above both existing and caller-supplied ids.
    """
    calls = _filter_by_ops(done["calls"], *LINE_OPS)
    needs_id = (col("op") == "insert_line") & col("line_id").isNull()
    basket_lines = done["basket_lines"].join(
        _get_new_orders(shop, done).select("turn", "order_id"), "turn"
    )
    reserved_ids = union_all(
        df.select("line_id")
        for df in (shop["order_detail"], _filter_by_ops(calls, "insert_line"))
    )
    lines_with_ids = assign_ids(
        union_all([basket_lines, calls.where(needs_id)]),
        reserved_ids,
        ["turn", "item_no"],
    )
    return (
        _filter_by_ops(lines_with_ids, "create_order").select(
            *basket_lines.columns, "line_id"
        ),
        _filter_by_ops(lines_with_ids, "insert_line")
        .select(calls.columns)
        .union(calls.where(~needs_id)),
    )


def line_stage(shop: Shop, done: Snapshot) -> dict[str, DataFrame]:
    """Resolve order line inserts, updates and deletes, and price the new lines."""
    basket_lines, line_calls = _assign_line_ids(shop, done)
    exported_lines = _with_export_turn(shop["order_detail"])
    base_lines = union_all([exported_lines, basket_lines])
    product_end_turns = identities.get_product_end_turns(
        done["catalogue_calls"], done["catalogue_facts"]
    )
    resolved_calls = lines.resolve_line_calls(
        lines.read_line_calls(line_calls),
        base_lines,
        _get_order_deletes(done),
        product_end_turns,
    )
    usage_facts = lines.build_discount_usage_facts(done["code_uses"])
    new_lines = union_all(
        [
            basket_lines,
            lines.price_inserted_lines(
                accepted(resolved_calls, "inserted"), shop["discounts"], usage_facts
            ),
        ]
    )
    return {
        "line_calls": resolved_calls,
        "new_lines": new_lines.select(*exported_lines.columns, "ts", "product_handle"),
    }


def _get_all_lines(shop: Shop, done: Snapshot) -> DataFrame:
    return union_all([_with_export_turn(shop["order_detail"]), done["new_lines"]])


def status_stage(shop: Shop, done: Snapshot) -> dict[str, DataFrame]:
    """Evaluate payments, status changes and reviews, and allocate warehouse stock to the new lines."""
    calls = done["calls"]
    all_orders = _get_all_orders(shop, done)
    bills_and_deliveries = (
        _union_new_rows(_with_export_turn(shop[name]), done[f"new_{name}"])
        for name in ("bills", "deliveries")
    )
    order_id_filter = BloomFilter.of(
        _filter_by_ops(calls, "complete_payment", "set_status").select("order_id")
    )
    order_summaries = materialize(
        statuses.build_order_summaries(
            *map(order_id_filter.sift, (all_orders, *bills_and_deliveries))
        )
    )
    payments = materialize(
        statuses.evaluate_payments(
            _filter_by_ops(calls, "complete_payment").select(
                *CALL_HEADER_COLUMNS, "order_id"
            ),
            order_summaries,
        )
    )
    status_calls = _filter_by_ops(calls, "set_status").select(
        *CALL_HEADER_COLUMNS, "order_id", "status"
    )
    status_changes = materialize(
        statuses.evaluate_status_changes(status_calls, payments, order_summaries)
    )

    customer_product_key = [
        col("user_id").alias("customer_id"),
        col("product_handle").alias("product_id"),
    ]
    reviews = _filter_by_ops(calls, "add_review").select(
        *CALL_HEADER_COLUMNS, *customer_product_key, "product_tenure", "rating", "body"
    )
    line_deltas = lines.get_line_count_deltas(
        _get_all_lines(shop, done), done["line_calls"]
    )
    stored_reviews = entries(shop["customer_products"], "review")
    reviews = statuses.evaluate_reviews(
        reviews,
        stored_reviews,
        all_orders,
        status_changes,
        _get_order_deletes(done),
        line_deltas,
    )
    cart_additions = _filter_by_ops(calls, "add_to_cart").withColumn(
        "outcome", stored_carts.get_addition_outcome()
    )
    demand = done["new_lines"].withColumn("product_id", col("product_handle"))
    return {
        "payment_calls": payments,
        "status_changes": status_changes,
        "review_calls": reviews,
        "cart_calls": cart_additions.select(
            *CALL_HEADER_COLUMNS, *customer_product_key, "quantity", "outcome"
        ),
        "allocation": stock.allocate(
            demand, shop["product_storage"], ["turn", "line_id"]
        ),
    }


STAGES: tuple[Stage, ...] = (
    catalogue_stage,
    party_stage,
    paperwork_stage,
    line_stage,
    status_stage,
)


def _get_profile_updates(done: Snapshot) -> DataFrame:
    outcome = first_matching_case(
        unknown_user=col("user_id").isNull(), too_long=col("too_long")
    ).otherwise("updated")
    return accounts.parse_profile_updates(
        _filter_by_ops(done["calls"], "update_user")
    ).withColumn("outcome", outcome)


def _build_final_accounts(shop: Shop, done: Snapshot) -> DataFrame:
    new_accounts = accounts.build_new_accounts(
        _get_successful_calls(done, "create_user", "user_id")
    )
    updates = accepted(_get_profile_updates(done), "updated")
    all_accounts = _union_new_rows(shop["accounts"], new_accounts)
    updated_ids = updates.select("user_id")
    return transform_matching_rows(
        all_accounts,
        updated_ids,
        lambda df: accounts.apply_profile_updates(df, updates),
    )


def _build_final_bills(shop: Shop, done: Snapshot) -> DataFrame:
    paid_bills = accepted(done["payment_calls"], "paid").withColumns(
        {"status": lit("paid"), "paid_date": col("ts")}
    )
    return _apply_updates(
        _union_new_rows(shop["bills"], done["new_bills"]),
        paid_bills.select("bill_id", "status", "paid_date"),
    )


def _build_final_entries(shop: Shop, done: Snapshot) -> DataFrame:
    new_reviews = assign_ids(
        accepted(done["review_calls"], "accepted"), shop["customer_products"], ["turn"]
    )
    all_entries = _union_new_rows(
        shop["customer_products"], intake.build_review_entries(new_reviews)
    )
    cart_updates = stored_carts.increment_quantities(
        accepted(done["cart_calls"], "accepted"),
        stored_carts.get_cart_lines(all_entries),
    )
    cart_entries = materialize(
        stored_carts.build_cart_entries(all_entries, materialize(cart_updates))
    )
    upsert_keys = cart_entries.select("entry_id")
    return transform_matching_rows(
        all_entries,
        upsert_keys,
        lambda df: upsert_by_keys(df, upsert_keys, cart_entries),
    )


def _build_final_totals(
    shop: Shop, done: Snapshot, final_lines: DataFrame
) -> DataFrame:
    line_deltas = lines.get_line_count_deltas(
        _get_all_lines(shop, done), done["line_calls"]
    )
    discount_facts = done["catalogue_facts"].unionByName(
        lines.build_discount_usage_facts(done["code_uses"])
    )
    all_orders = _get_all_orders(shop, done).drop("turn")
    totals = lines.compute_final_totals(
        all_orders, final_lines, line_deltas, shop["discounts"], discount_facts
    ).select(*TOTALS_COLUMNS)
    if "order_totals" not in shop:
        return totals
    unchanged_totals = shop["order_totals"].join(
        line_deltas.where(col("turn") > EXPORT_TURN), "order_id", "left_anti"
    )
    return update_rows(totals, unchanged_totals)


def build_final_tables(shop: Shop, done: Snapshot) -> dict[str, DataFrame]:
    """Build the shop's tables as of the last call, including `order_totals` and the `shortfalls` of unfilled lines."""
    usage_counters = increment_usage_counters(
        shop["discounts"], done["code_uses"], "code_handle"
    )
    final_statuses = fulfilment.get_final_statuses(
        accepted(done["status_changes"], "changed")
    )
    tables_with_handles = {
        "accounts": _build_final_accounts(shop, done),
        "products": catalogue.merge(
            shop["products"], accepted(done["catalogue_calls"], "inserted", "updated")
        ),
        "product_storage": stock.compute_closing_stock(
            shop["product_storage"], done["allocation"]
        ),
        "discounts": update_rows(shop["discounts"], usage_counters),
        "shop_orders": _apply_updates(_get_all_orders(shop, done), final_statuses),
        "order_detail": lines.build_final_lines(
            _get_all_lines(shop, done), done["line_calls"]
        ),
        "bills": _build_final_bills(shop, done),
        "deliveries": _union_new_rows(shop["deliveries"], done["new_deliveries"]),
        "customer_products": _build_final_entries(shop, done),
    }
    totals = _build_final_totals(shop, done, tables_with_handles["order_detail"])
    shortfalls = stock.shortfalls(done["allocation"]).join(
        done["calls"].select("turn", "call_id"), "turn"
    )

    id_resolver = identities.FinalIdResolver(
        identities.build_final_id_mapping(
            union_all([done["catalogue_facts"], done["party_facts"]])
        )
    )
    tables = {
        name: id_resolver.put_into(name, df.select(shop[name].columns))
        for name, df in tables_with_handles.items()
    }
    return tables | {
        "order_totals": id_resolver.put_into("shop_orders", totals),
        "shortfalls": shortfalls.select("call_id", "line_id", "units_short"),
    }


def outcomes(done: Snapshot) -> DataFrame:
    """Return every distinct call with its outcome."""
    resolved_calls = [
        done[f"{call_type}_calls"]
        for call_type in (
            "catalogue",
            "party",
            "delivery",
            "line",
            "payment",
            "review",
            "cart",
        )
    ]
    resolved_calls += [
        _filter_by_ops(done["status_changes"], "set_status"),
        _get_profile_updates(done),
    ]
    call_outcomes = union_all(df.select("turn", "outcome") for df in resolved_calls)
    fallback_outcome = first_matching_case(
        unknown_op=col("op") != "delete_category",
        missing_id=col("category_id").isNull(),
    )
    outcome = coalesce("outcome", fallback_outcome.otherwise("deleted"))
    return (
        done["calls"]
        .join(call_outcomes, "turn", "left")
        .select("call_id", "ts", "op", outcome.alias("outcome"))
    )
