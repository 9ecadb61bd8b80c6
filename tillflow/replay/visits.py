"""Replay of complete storefront visits, in which sessions, live carts, stored carts and stock depend on each other.

A cart request is served only if its token's session is active and belongs to the request's customer. A logout
clears the live cart. Loads and reads see what earlier syncs stored, and adds see the stock left by earlier checkouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, max_by, struct, when

from tillflow.functions.amounts import to_money, zero_if_null
from tillflow.functions.checks import first_matching_case, holds
from tillflow.operators import live_carts
from tillflow.operators.live_carts import ADD, ITEM_KEY, LOAD, ORDER, READ, SYNC
from tillflow.operators.relational import REQUEST_ORDER, join_aggregate, union_all
from tillflow.operators.sieve import BloomFilter
from tillflow.operators.timeline import Timeline, latest, position, running_sum
from tillflow.replay.ledger import (
    Ledger,
    MergeOnReadTable,
    TurnBitmap,
    build_id_key,
    find_affected_lookups,
)
from tillflow.sources.scratch import materialize
from tillflow.sources.snapshots import upsert_by_keys

CART_OPS = (
    "cart_add",
    "cart_remove",
    "cart_read",
    "cart_load",
    "cart_sync",
    "checkout",
)

_COUNT_LEDGER = Ledger()
_STEP_KEY_COLUMNS = ("turn", "step_no")


def authorise(requests: DataFrame, session_requests: DataFrame) -> DataFrame:
    """Add `outcome` and `visit_id` (the session's login request id) to each cart request and logout."""
    sessions = session_requests.select(
        "request_id", col("session.request_id").alias("visit_id"), "session.user_id"
    )
    customer_id = when(col("op") == "logout", col("user_id")).otherwise(
        col("customer_id")
    )
    is_session_owner = col("user_id") == customer_id
    outcome = first_matching_case(
        no_session=col("visit_id").isNull(), served=is_session_owner
    ).otherwise("wrong_customer")
    return (
        requests.join(sessions, "request_id", "left")
        .withColumns({"customer_id": customer_id, "outcome": outcome})
        .drop("user_id")
    )


def as_cart_requests(served_requests: DataFrame) -> DataFrame:
    """Return the served requests with each logout converted to a `cart_remove` of the whole cart."""
    is_logout = col("op") == "logout"
    return served_requests.withColumns(
        {
            "op": when(is_logout, "cart_remove").otherwise(col("op")),
            "product_id": when(~is_logout, col("product_id")),
        }
    )


def compute_cart_effects(steps: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Return the items that the steps order (`action` is ORDER) or store (SYNC), each with its `quantity`.

    `request_id` is used as the turn, so it must number the requests sequentially. Steps are replayed speculatively,
    using assumed results for their stock and stored-line lookups, initially taken from the export. A request is
    revalidated only if the effects changed one of its keys before its turn, and a customer is replayed again only if
    an assumed result turns out to be wrong.
    """
    action = col("action")
    turn = col("request_id")
    stock_key = build_id_key("stock", "product_id")
    item_key = build_id_key("item", *ITEM_KEY)
    cart_key = build_id_key("cart", "customer_id")
    lookups = {
        "sold": when(action == ADD, stock_key),
        "stored": when(_reads_whole_cart(), cart_key).otherwise(item_key),
    }
    lookup_keys = explode(array(*lookups.values())).alias("key")
    initial_facts = _COUNT_LEDGER.record(
        stored_lines,
        *(_COUNT_LEDGER.fact(key, count=1) for key in (item_key, cart_key))
    )

    def validate_lookups(candidate_steps: DataFrame, facts: DataFrame) -> DataFrame:
        lookup_result = _step_lookup_result(col("sold.count"), col("stored.count") > 0)
        resolved_steps = _COUNT_LEDGER.look_up(
            candidate_steps, facts, lookups, _STEP_KEY_COLUMNS
        )
        validation_columns = {
            "finding": lookup_result,
            "was_right": lookup_result.eqNullSafe(col("finding")),
        }
        return materialize(
            resolved_steps.withColumns(validation_columns).drop(*lookups)
        )

    def build_facts(effects: DataFrame) -> DataFrame:
        sale_fact = _COUNT_LEDGER.fact(
            when(action == ORDER, stock_key), count=col("quantity")
        )
        sync_facts = (
            _COUNT_LEDGER.fact(when(action == SYNC, key), count=1)
            for key in (item_key, cart_key)
        )
        return _COUNT_LEDGER.record(
            effects.withColumn("turn", turn), sale_fact, *sync_facts
        )

    speculative_steps = MergeOnReadTable(
        materialize(_with_initial_lookup_result(steps, stored_lines)).withColumn(
            "turn", turn
        )
    )
    changed_effects = effects = materialize(
        _replay_cart_steps(speculative_steps.rows(), stored_lines)
    )
    while True:
        affected_turns = TurnBitmap.of(
            find_affected_lookups(
                build_facts(changed_effects),
                speculative_steps.original.select("turn", lookup_keys),
            )
        )
        if affected_turns.is_empty:
            return effects
        affected_steps = materialize(affected_turns.inside(speculative_steps.rows()))
        facts = BloomFilter.of(affected_steps.select(lookup_keys)).sift(
            initial_facts.unionByName(build_facts(effects))
        )
        validated_steps = validate_lookups(affected_steps, materialize(facts))
        stale_customers = validated_steps.where(~col("was_right")).select("customer_id")
        if stale_customers.isEmpty():
            return effects
        speculative_steps, stale_customers = speculative_steps.replacing(
            affected_turns, validated_steps.drop("was_right")
        ), materialize(stale_customers.distinct())
        customer_steps, customer_lines, old_effects = (
            df.join(stale_customers, "customer_id", "left_semi")
            for df in (speculative_steps.rows(), stored_lines, effects)
        )
        new_effects = materialize(_replay_cart_steps(customer_steps, customer_lines))
        changed_effects = materialize(
            new_effects.exceptAll(old_effects).union(old_effects.exceptAll(new_effects))
        )
        effects = materialize(upsert_by_keys(effects, stale_customers, new_effects))


def _reads_whole_cart() -> Column:
    return col("action").isin(LOAD, READ)


def _step_lookup_result(units_sold: Column, is_stored: Column) -> Column:
    """Build a step's lookup result. Stock is reduced to whether it covers an add, so other changes cause no replay."""
    covered_quantity = when(
        col("quantity") <= col("available") - units_sold, col("quantity")
    )
    return struct(
        covered_quantity.alias("available"), holds(is_stored).alias("is_stored")
    )


def _with_initial_lookup_result(steps: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Add each step's lookup result, assuming nothing was sold or stored since the export. This needs no timeline."""
    # A null product represents the whole cart. Wrapping it in a struct makes the join key null-safe.
    stored_keys = stored_lines.select(
        "customer_id", explode(array("product_id", lit(None))).alias("product_id")
    ).distinct()
    line_key = struct("product_id").alias("_line")
    stored_keys = stored_keys.select(
        "customer_id", line_key, lit(True).alias("_is_held")
    )
    is_stored = col("_is_held") & (_reads_whole_cart() | col("product_id").isNotNull())
    joined = join_aggregate(
        steps.select("*", line_key), stored_keys, ["customer_id", "_line"]
    )
    return joined.select(
        *steps.columns, _step_lookup_result(lit(0), is_stored).alias("finding")
    )


def _replay_cart_steps(
    speculative_steps: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    steps = speculative_steps.select(
        *ITEM_KEY, *live_carts.STEP_ORDER, "action", "quantity", "price", "finding.*"
    )
    replayed = materialize(
        live_carts.with_last_sync(
            live_carts.replay(live_carts.reject_unavailable_adds(steps))
        )
    )
    synced_items = live_carts.get_synced_items(replayed).withColumn("action", lit(SYNC))
    ordered_items = live_carts.ordered_items(replayed).select(synced_items.columns)
    effects = _resolve_quantities(
        materialize(union_all([synced_items, ordered_items])), stored_lines
    )
    return effects.where((col("action") == SYNC) | (col("quantity") > 0))


def _resolve_quantities(effects: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Compute each effect's quantity: `added`, plus the quantity stored when the cart opened if `inherits` is true.

    A cart's last sync of an item either increments or resets the stored quantity, so across a customer's carts
    the stored quantity is a running sum since the last reset.
    """
    last_sync = max_by(struct("added", "inherits"), struct(*REQUEST_ORDER))
    final_syncs = (
        effects.where(col("action") == SYNC)
        .groupBy(*ITEM_KEY, "cart_id")
        .agg(last_sync.alias("kept"))
    )
    initial_quantities = stored_lines.select(
        *ITEM_KEY,
        struct(col("quantity").alias("added"), lit(False).alias("inherits")).alias(
            "kept"
        )
    )
    # Nulls sort first, so the exported line precedes all carts and a cart's effects precede its `final_syncs` row.
    timeline = Timeline.of(
        union_all([effects, final_syncs, initial_quantities]),
        ITEM_KEY,
        ["cart_id", "kept", *REQUEST_ORDER],
    )
    with_base_quantity = timeline.running(
        start=latest(when(~col("kept.inherits"), position()))
    ).running(within=["start"], base=running_sum(col("kept.added")))
    quantity = col("added") + when(col("inherits"), col("base")).otherwise(0)
    return (
        with_base_quantity.rows()
        .where(col("kept").isNull())
        .select(*ITEM_KEY, *REQUEST_ORDER, "action", quantity.alias("quantity"))
    )


def summarise_visits(
    session_spans: DataFrame, served_requests: DataFrame, placed_orders: DataFrame
) -> DataFrame:
    """Return one row per session with its start and end times, cart request count, order count and order value."""
    activity = (
        served_requests.where(col("op").isin(*CART_OPS))
        .join(
            placed_orders.select("request_id", "order_id", "line_sum"),
            "request_id",
            "left",
        )
        .groupBy("visit_id")
        .agg(
            count("*").alias("n_cart_requests"),
            count("order_id").alias("n_orders"),
            F.sum("line_sum").alias("order_value"),
        )
    )
    visits = session_spans.withColumnRenamed("request_id", "visit_id").join(
        activity, "visit_id", "left"
    )
    return visits.fillna(0, ["n_cart_requests", "n_orders"]).withColumn(
        "order_value", to_money(zero_if_null("order_value"))
    )
