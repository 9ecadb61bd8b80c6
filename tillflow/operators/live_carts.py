"""Reconstruct live carts (short-lived carts in the storefront cache) from the request log.

A live cart expires when it has not been modified within its TTL. Requests are first flattened into steps. Only
assigning steps to carts is sequential, because a removal refreshes the TTL only if the item is still in the cart;
`CartStateMachine` does this with three integers of state. Quantities and totals are then computed as running sums,
so a cart's contents never need to be collected in one place.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    every,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from tillflow.functions.amounts import to_money, zero_if_null, sum_or_zero
from tillflow.functions.checks import is_not_true, first_matching_case, holds
from tillflow.functions.clock import MICROSECOND, from_micros, interval_lit, to_micros
from tillflow.model.policy import CART_TTL
from tillflow.operators.accounts import get_customer_ids
from tillflow.operators.changes import null_unless_accepted
from tillflow.operators.folding import StateMachine, State, fold
from tillflow.operators.relational import (
    REQUEST_ORDER,
    join_aggregate,
    with_exists_flag,
)
from tillflow.operators.stock import compute_stock_levels
from tillflow.operators.timeline import (
    POSITION_COLUMN,
    Timeline,
    latest,
    position,
    previous_non_null,
    running_sum,
)
from tillflow.sources.scratch import materialize

# Step actions. ORDER removes an item for purchase, and LOOK is a no-op.
ADD = "add"
REMOVE = "remove"
ORDER = "order"
CLEAR = "clear"
LOAD = "load"
READ = "read"
SYNC = "sync"
LOOK = "look"

# Request columns used to build cart steps.
CART_ARGUMENTS = ("customer_id", "product_id", "quantity", "selections")

# Output schema of `get_latest_carts`.
LATEST_CARTS_SCHEMA = """
    customer_id bigint, product_id bigint, quantity bigint, price decimal(10,2), total decimal(38,2),
    expires_at timestamp_ntz"""

STEP_ORDER = (*REQUEST_ORDER, "step_no")
ITEM_KEY = ["customer_id", "product_id"]
CART_KEY = ["customer_id", "cart_id"]


def _is_action(*actions: str) -> Column:
    return col("action").isin(*actions)


def get_product_offers(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Return each product's name, price and `available` units (null if it has no stock rows)."""
    return products.select("product_id", "product_name", "price").join(
        compute_stock_levels(stock), "product_id", "left"
    )


def _get_add_outcome() -> Column:
    return first_matching_case(
        bad_quantity=is_not_true(col("quantity") > 0),
        product_not_found=col("available").isNull(),
        not_enough_inventory=col("quantity") > col("available"),
    ).otherwise("ok")


def validate_and_price_adds(adds: DataFrame, offers: DataFrame) -> DataFrame:
    """Add each request's `outcome`, plus the name and price if accepted. Only the added quantity is validated."""
    validated = join_aggregate(adds, offers, "product_id").withColumn(
        "outcome", _get_add_outcome()
    )
    return validated.select(
        *adds.columns, "outcome", *null_unless_accepted("ok", "product_name", "price")
    )


def with_opened_at(writes: DataFrame, ttl: timedelta = CART_TTL) -> DataFrame:
    """Sessionize TTL-refreshing requests by adding `opened_at`. A gap of at least `ttl` starts a new cart."""
    is_new_cart = is_not_true(col("ts") < col("_earlier") + interval_lit(ttl))
    timeline = Timeline.of(writes, ["customer_id"], REQUEST_ORDER).running(
        _earlier=previous_non_null(col("ts"))
    )
    return (
        timeline.running(opened_at=latest(when(is_new_cart, col("ts"))))
        .rows()
        .drop("_earlier")
    )


def compute_lifetimes(writes: DataFrame, ttl: timedelta = CART_TTL) -> DataFrame:
    """Compute each cart's lifetime from writes that have an `opened_at` column."""
    expires_at = F.max("ts") + interval_lit(ttl)
    return writes.groupBy("customer_id", "opened_at").agg(
        expires_at.alias("expires_at"), count("*").alias("n_writes")
    )


def get_items_at_first_price(adds: DataFrame, ttl: timedelta = CART_TTL) -> DataFrame:
    """Aggregate accepted adds into cart items, pricing each item as of its first add."""
    cart_key = ["customer_id", "opened_at"]
    items = materialize(
        with_opened_at(adds, ttl)
        .groupBy(*cart_key, "product_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            min_by("price", struct(*REQUEST_ORDER)).alias("price"),
            F.max("ts").alias("ts"),
        )
    )
    total = to_money(col("price") * col("quantity")).alias("total")
    items_with_expiry = join_aggregate(items, compute_lifetimes(items, ttl), cart_key)
    return items_with_expiry.select(
        *cart_key, "product_id", "quantity", "price", total, "expires_at"
    )


def get_valid_selections() -> Column:
    """Filter a checkout's selections to those with a positive product ID and quantity."""
    return F.filter(
        "selections", lambda item: (item["product_id"] > 0) & (item["quantity"] > 0)
    )


def flatten_requests(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Flatten cart requests with a non-null customer ID into steps, with each product's `price` and `available` units.

    A checkout expands to an ADD per valid selection, then an ORDER for each. A LOAD is preceded by a LOOK that
    captures the existing cart.
    """

    def make_step(
        action: str, product_id: Column | None = None, quantity: Column | None = None
    ) -> Column:
        product_id = lit(product_id).cast("bigint")
        quantity = lit(quantity).cast("bigint")
        return struct(
            lit(action).alias("action"),
            product_id.alias("product_id"),
            quantity.alias("quantity"),
        )

    op, product_id = col("op"), col("product_id")
    selections = get_valid_selections()
    checkout_steps = concat(
        transform(
            selections,
            lambda item: make_step(ADD, item["product_id"], item["quantity"]),
        ),
        transform(selections, lambda item: make_step(ORDER, item["product_id"])),
    )
    request_steps = (
        when(op == "cart_add", array(make_step(ADD, product_id, col("quantity"))))
        .when(
            op == "cart_remove",
            array(
                when(product_id.isNull(), make_step(CLEAR)).otherwise(
                    make_step(REMOVE, product_id)
                )
            ),
        )
        .when(op == "cart_load", array(make_step(LOOK), make_step(LOAD)))
        .when(op == "cart_read", array(make_step(READ)))
        .when(op == "cart_sync", array(make_step(SYNC)))
        .when(op == "checkout", checkout_steps)
    )
    steps = (
        requests.where(col("customer_id").isNotNull())
        .select(
            "customer_id",
            *REQUEST_ORDER,
            posexplode(request_steps).alias("step_no", "step"),
        )
        .select("customer_id", *STEP_ORDER, "step.*", lit(False).alias("is_stored"))
    )
    return join_aggregate(steps, offers.drop("product_name"), "product_id")


def reject_unavailable_adds(steps: DataFrame) -> DataFrame:
    """Convert ADD steps that fail validation against `available` stock into no-op LOOK steps."""
    action = when(_is_action(ADD) & (_get_add_outcome() != "ok"), LOOK).otherwise(
        col("action")
    )
    return steps.withColumn("action", action).drop("available")


def build_cart_steps(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Build cart steps from requests, validating every add against the same stock snapshot."""
    return reject_unavailable_adds(flatten_requests(requests, offers))


def drop_non_customer_writes(steps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop database writes (ORDER and SYNC steps) that have no matching customer record."""
    flagged = with_exists_flag(
        steps, "customer_id", get_customer_ids(accounts), "_is_customer"
    )
    return flagged.where(col("_is_customer") | ~_is_action(ORDER, SYNC)).drop(
        "_is_customer"
    )


def with_stored_carts(
    steps: DataFrame, stored_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Join stored cart aggregates so that loads and reads can restore a cart. Unknown products are ignored."""
    items = stored_lines.join(products.select("product_id", "price"), "product_id")
    by_item = items.groupBy(*ITEM_KEY).agg(
        sum_or_zero("quantity").alias("stored_quantity")
    )
    by_customer = items.groupBy("customer_id").agg(
        count_distinct("product_id").alias("stored_items"),
        sum_or_zero(col("quantity") * col("price")).alias("stored_value"),
    )
    joined = join_aggregate(
        join_aggregate(steps, by_item, ITEM_KEY), by_customer, "customer_id"
    )
    stored_count = when(_is_action(LOAD, READ), col("stored_items")).otherwise(
        col("stored_quantity")
    )
    return joined.withColumn("is_stored", stored_count.isNotNull())


class CartStateMachine(StateMachine):
    """Track a customer's current cart: its opening position, expiry and whether it was restored from storage."""

    reads = (
        "action",
        "_micros",
        POSITION_COLUMN,
        "_last_add",
        "_last_removal",
        "is_stored",
    )
    writes = ("cart_id", "_expires", "restored", "had_item")

    def __init__(self, ttl: timedelta):
        self.ttl = ttl // MICROSECOND

    def restore(self, state: State) -> None:
        self.opened, self.restored, self.expires = state or (None, None, None)

    def save(self) -> State:
        return [] if self.opened is None else [self.opened, self.restored, self.expires]

    def step(
        self,
        action: str,
        now: int,
        step_pos: int,
        last_add: int,
        last_removal: int,
        is_stored: bool,
    ) -> list[tuple]:
        if self.opened is not None and now >= self.expires:
            self.restore([])
        if action == CLEAR:
            cleared_cart_id = self.opened
            self.restore([])
            return [(cleared_cart_id, None, 0, 0)]

        had_item = action in (ADD, REMOVE, ORDER) and self._holds(
            last_add, last_removal, is_stored
        )
        is_new_cart = (
            is_stored
            if action == LOAD
            else self.opened is None and action in (ADD, READ)
        )
        if is_new_cart:
            self.opened, self.restored = step_pos, int(is_stored and action != ADD)
        if is_new_cart or had_item or action == ADD:
            self.expires = now + self.ttl
        return [(self.opened, self.expires, self.restored, int(had_item))]

    def _holds(self, last_add: int, last_removal: int, is_stored: bool) -> bool:
        if self.opened is None:
            return False
        if max(last_add, last_removal) >= self.opened:
            return last_add > last_removal
        return bool(self.restored) and is_stored

    def outline(self, block: pa.Table) -> list[int]:
        """Summarize a polling block by mapping each read that could open its first cart to the resulting end state.

        Reads don't refresh the TTL, so a polling client's cart opening times always depend on the initial state. Each
        read links to the first read at or after its expiry, and the chains are resolved by pointer doubling.
        """
        if pc.any(pc.is_in(block["action"], pa.array([ADD, CLEAR]))).as_py():
            return []
        reads = block.filter(pc.field("action") == READ)
        times, positions, is_stored = (
            reads[name].to_numpy() for name in ("_micros", POSITION_COLUMN, "is_stored")
        )
        next_idx = np.searchsorted(times, times + self.ttl)
        last_idx = np.where(next_idx < len(times), next_idx, np.arange(len(times)))
        while (last_idx != last_idx[last_idx]).any():
            last_idx = last_idx[last_idx]
        # A carried-over cart expires within one TTL. Of consecutive reads with the same end state, keep only the last.
        candidate_ends = last_idx[: next_idx[0] + 1] if len(times) else last_idx
        start_idx = np.flatnonzero(np.diff(candidate_ends, append=-1))
        end_idx = last_idx[start_idx]
        return (
            np.column_stack(
                [
                    times[start_idx],
                    positions[end_idx],
                    is_stored[end_idx],
                    times[end_idx] + self.ttl,
                ]
            )
            .ravel()
            .tolist()
        )

    def estimate(
        self, start: State, tried: State, result: State, outline: Sequence[int] = ()
    ) -> State:
        """Estimate the end state from `outline`, or else assume a block that kept its initial cart keeps any other."""
        if outline:
            idx = bisect_left(outline[::4], start[2]) if start else 0
            return list(outline[4 * idx + 1 : 4 * idx + 4]) or start
        if start and tried and result and tried[0] == result[0]:
            return [*start[:2], result[2]]
        return result


def _with_cart_state(steps: Timeline, ttl: timedelta) -> Timeline:
    """Add the `CartStateMachine` output columns.

    No cart survives a gap of `ttl`, so steps are sessionized on that gap. Add-only sessions skip the state machine.
    """
    now = col("_micros")
    ttl_micros = ttl // MICROSECOND
    sessions = replace(steps, split=None).running(_earlier=previous_non_null(now))
    sessions = sessions.running(
        _visit=latest(when(is_not_true(now < col("_earlier") + ttl_micros), position()))
    ).whole
    is_add_only = every(_is_action(ADD, LOOK, SYNC)).over(
        Window.partitionBy("customer_id", "_visit")
    )
    flagged = sessions.withColumn("_only_adds", is_add_only)
    add_only_steps, mixed_steps = (
        flagged.where(col("_only_adds") == flag).select(steps.whole.columns)
        for flag in (True, False)
    )

    is_live = holds(now < col("_expires"))
    add_only_steps = (
        Timeline(steps.key, steps.order, add_only_steps)
        .running(_expires=previous_non_null(when(_is_action(ADD), now + ttl_micros)))
        .running(cart_id=latest(when(_is_action(ADD) & ~is_live, position())))
        .with_columns(
            cart_id=when(_is_action(ADD) | is_live, col("cart_id")),
            _expires=when(_is_action(ADD), now + ttl_micros).when(
                is_live, col("_expires")
            ),
            restored=lit(0),
            had_item=(_is_action(ADD) & (col("_last_add") >= col("cart_id"))).cast(
                "int"
            ),
        )
    )
    folded = fold(replace(steps, whole=mixed_steps), CartStateMachine(ttl))
    return replace(folded, whole=folded.whole.unionByName(add_only_steps.whole))


def replay(steps: DataFrame, ttl: timedelta = CART_TTL) -> Timeline:
    """Replay each customer's steps in order, starting with no cart, and add these columns:

    - `cart_id`: the step's cart, unique per customer, and `opens`, whether the step opened it;
    - `expires_at`: the live cart's expiry after the step, or null if there is no live cart;
    - `restored`: whether the cart was initialized from the stored cart;
    - `had_item`: whether the product was in the cart before the step;
    - `added`: units of the product added since it was last removed from the cart, including this step;
    - `inherits`: whether the product's stored quantity counts in addition to `added`.
    """
    items = Timeline.of(materialize(steps), ["customer_id"], STEP_ORDER).running(
        within=["product_id"],
        _last_add=previous_non_null(when(_is_action(ADD), position())),
        _last_removal=previous_non_null(when(_is_action(REMOVE, ORDER), position())),
    )
    items = items.with_columns(
        _last_add=zero_if_null("_last_add"),
        _last_removal=zero_if_null("_last_removal"),
        _micros=to_micros(col("ts")),
    )
    is_restored = holds(col("restored") == 1)
    carts = _with_cart_state(items, ttl).with_columns(
        opens=holds(position() == col("cart_id")),
        expires_at=from_micros(col("_expires")),
        restored=is_restored,
        had_item=col("had_item") == 1,
        inherits=is_restored & (col("_last_removal") < col("cart_id")),
    )
    added_quantity = running_sum(when(_is_action(ADD), col("quantity")))
    return carts.running(
        within=["cart_id", "product_id", "_last_removal"], added=added_quantity
    ).transform(lambda df: df.drop("_last_add", "_last_removal", "_micros", "_expires"))


def _removes_item() -> Column:
    return _is_action(REMOVE, ORDER) & col("had_item")


def _get_item_count_delta() -> Column:
    return when(_is_action(ADD) & ~col("had_item"), 1).when(_removes_item(), -1)


def _get_quantity_delta(current_quantity: Column) -> Column:
    return when(_is_action(ADD), col("quantity")).when(
        _removes_item(), -current_quantity
    )


def build_remove_responses(replayed: Timeline) -> DataFrame:
    """Return each remove request's outcome and the resulting cart state."""
    is_live = col("expires_at").isNotNull()
    outcome = first_matching_case(
        cleared=_is_action(CLEAR), no_cart=~is_live, no_item=~col("had_item")
    ).otherwise("removed")
    n_items = when(is_live, col("n_items")).otherwise(0).cast("int")
    removes = (
        replayed.running(
            within=["cart_id"], n_items=running_sum(_get_item_count_delta())
        )
        .rows()
        .where(_is_action(REMOVE, CLEAR))
    )
    return removes.select(
        "request_id",
        "customer_id",
        outcome.alias("outcome"),
        n_items.alias("n_items"),
        "expires_at",
    )


def _with_cart_totals(replayed: Timeline) -> DataFrame:
    """Add the running `n_items` and `cart_total` to each step. Requires the columns from `with_stored_carts`."""
    current_quantity = col("added") + zero_if_null(
        when(col("inherits"), col("stored_quantity"))
    )
    is_restore = col("opens") & col("restored")
    totals = replayed.running(
        within=["cart_id"],
        n_items=running_sum(
            when(is_restore, col("stored_items")).otherwise(_get_item_count_delta())
        ),
        cart_total=running_sum(
            when(is_restore, col("stored_value")).otherwise(
                _get_quantity_delta(current_quantity) * col("price")
            )
        ),
    )
    return totals.rows().withColumns(
        {"n_items": col("n_items").cast("int"), "cart_total": to_money("cart_total")}
    )


def build_read_responses(replayed: Timeline) -> DataFrame:
    """Return the cart totals and origin (live, stored or new) for each read request."""
    origin = first_matching_case(live=~col("opens"), stored=col("restored")).otherwise(
        "new"
    )
    reads = _with_cart_totals(replayed).where(_is_action(READ))
    return reads.select(
        "request_id", "customer_id", origin.alias("origin"), "n_items", "cart_total"
    )


def build_load_responses(replayed: Timeline) -> DataFrame:
    """Summarize the live cart before and after each load request."""

    def get_step_value(action: str, col_name: str) -> Column:
        return F.max(when(_is_action(action), col(col_name)))

    loads = (
        _with_cart_totals(replayed)
        .where(_is_action(LOOK, LOAD))
        .groupBy("request_id", "customer_id")
    )
    return loads.agg(
        get_step_value(LOAD, "opens").alias("loaded"),
        get_step_value(LOOK, "n_items").alias("items_before"),
        get_step_value(LOAD, "n_items").alias("items_after"),
        get_step_value(LOAD, "cart_total").alias("cart_total"),
    ).where(col("loaded").isNotNull())


def ordered_items(steps: DataFrame) -> DataFrame:
    """Return the replayed ORDER steps that took effect. For a product selected twice, only the first does."""
    return steps.where(_is_action(ORDER) & col("had_item"))


def abandoned(steps: DataFrame) -> DataFrame:
    """Return carts that expired while non-empty. Expects steps replayed without stored carts."""
    quantity_delta = _get_quantity_delta(col("added"))
    carts = (
        steps.where(col("cart_id").isNotNull())
        .groupBy(*CART_KEY)
        .agg(
            F.max("expires_at").alias("expired_at"),
            F.sum(_get_item_count_delta()).cast("int").alias("n_items"),
            F.sum(quantity_delta).alias("units"),
            to_money(F.sum(quantity_delta * col("price"))).alias("cart_value"),
            bool_or(_is_action(CLEAR)).alias("cleared"),
        )
    )
    return carts.where(~col("cleared") & (col("n_items") > 0)).drop(
        "cart_id", "cleared"
    )


def get_latest_carts(steps: DataFrame) -> DataFrame:
    """Return each customer's cart items after their last step. Expects steps replayed without stored carts."""
    latest_state = max_by(struct("cart_id", "expires_at"), struct(*STEP_ORDER))
    live_carts = (
        steps.groupBy("customer_id")
        .agg(latest_state.alias("last"))
        .select("customer_id", "last.*")
        .dropna()
    )
    items = steps.groupBy(*CART_KEY, "product_id", "price").agg(
        F.sum(_get_quantity_delta(col("added"))).alias("quantity")
    )
    live_items = items.where(col("quantity") > 0).join(live_carts, CART_KEY)
    total = to_money(col("quantity") * col("price")).alias("total")
    return live_items.select(*ITEM_KEY, "quantity", "price", total, "expires_at")


def build_restore_steps(carts: DataFrame, ttl: timedelta = CART_TTL) -> DataFrame:
    """Convert `get_latest_carts` output into ADD steps so that a replay can resume from that state."""
    return carts.select(
        *ITEM_KEY,
        "quantity",
        "price",
        (col("expires_at") - interval_lit(ttl)).alias("ts"),
        col("product_id").alias("step_no"),
        lit(ADD).alias("action"),
        lit(False).alias("is_stored"),
    )


def with_last_sync(replayed: Timeline) -> DataFrame:
    """Add `last_sync`, the position of the latest sync strictly before each step, or 0 if there is none."""
    return (
        replayed.running(
            last_sync=previous_non_null(when(_is_action(SYNC), position()))
        )
        .rows()
        .fillna(0, ["last_sync"])
    )


def get_synced_items(steps: DataFrame) -> DataFrame:
    """Return the items written by syncs, with `added` and `inherits` as of the first sync after each change.

    Later syncs would rewrite the same values and are omitted, so the result has at most one row per add.
    """
    sync_key = [*CART_KEY, "last_sync"]
    latest_state = max_by(struct("action", "added", "inherits"), struct(*STEP_ORDER))
    items = (
        steps.where(_is_action(ADD, REMOVE, ORDER))
        .groupBy(*sync_key, "product_id")
        .agg(latest_state.alias("last"))
    )
    syncs = steps.where(_is_action(SYNC)).select(*sync_key, *REQUEST_ORDER)
    synced_items = items.where(col("last.action") == ADD).join(syncs, sync_key)
    return synced_items.select(
        *ITEM_KEY, "cart_id", *REQUEST_ORDER, "last.added", "last.inherits"
    )
