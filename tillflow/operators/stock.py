"""Warehouse stock: availability, allocation to order lines, overselling and restocking."""

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from datetime import timedelta
from itertools import batched, chain
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tillflow.functions.amounts import to_money, zero_if_null, sum_or_zero
from tillflow.functions.clock import interval_lit
from tillflow.operators.changes import update_rows
from tillflow.operators.folding import StateMachine, State, fold
from tillflow.operators.relational import join_aggregate, union_all
from tillflow.operators.timeline import Timeline, latest, running_sum
from tillflow.sources.scratch import materialize

# Sort order for allocating stock to stored order lines.
ALLOCATION_ORDER = ("order_date", "line_id")


def compute_stock_levels(stock: DataFrame) -> DataFrame:
    """Return the total inventory per product as `available`."""
    return stock.groupBy("product_id").agg(F.sum("inventory").alias("available"))


def _filter_in_stock(stock: DataFrame) -> DataFrame:
    return stock.where(col("inventory") > 0)


def with_available(df: DataFrame, stock: DataFrame) -> DataFrame:
    """Add each product's total inventory as `available`, defaulting to 0 if it has no stock rows."""
    return join_aggregate(df, compute_stock_levels(stock), "product_id").withColumn(
        "available", zero_if_null("available")
    )


def check_inventory(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Add `available` and `in_stock`. Each request is checked independently against the full inventory."""
    in_stock = col("available") >= col("quantity")
    return with_available(requests, stock).select(
        *requests.columns, "available", in_stock.alias("in_stock")
    )


def get_demand_lines(lines: DataFrame) -> DataFrame:
    """Return the order lines with a product ID and a positive quantity."""
    return lines.where(col("product_id").isNotNull() & (col("quantity") > 0))


class LargestStockAllocator(StateMachine):
    """Allocate one product's stock to order lines, largest stock row first, breaking ties by lowest ID.

    The ranking changes after every line, so demand cannot be pre-aggregated: from 100 and 150, two lines of 60 leave
    40 and 90, but one line of 120 leaves 100 and 30. The state has one entry per stock row, i.e. one per warehouse.
    """

    reads = ("_is_shelf", "_units", "_stock_id", "_storage_id")
    writes = ("stock_id", "storage_id", "taken", "inventory_after", "units_short")

    def restore(self, state: State) -> None:
        self.asked, self.pack_size, *flat_heap = state or [0, 0]
        # A heap of (-inventory, stock_id, storage_id). It is saved sorted, which preserves the heap invariant.
        self.shelves = list(batched(flat_heap, 3))

    def save(self) -> State:
        return [self.asked, self.pack_size, *chain.from_iterable(sorted(self.shelves))]

    def step(
        self, is_stock_row: bool, units: int, stock_id: int, storage_id: int
    ) -> list[tuple]:
        if is_stock_row:
            heapq.heappush(self.shelves, (-units, stock_id, storage_id))
            return []
        self.asked += units
        self.pack_size = gcd(self.pack_size, units)
        return self._serve(units)

    def _serve(self, units_needed: int) -> list[tuple]:
        heap, allocations = self.shelves, []
        while heap:
            neg_inventory, stock_id, storage_id = heap[0]
            remaining = -neg_inventory - units_needed
            if remaining > 0:
                heapq.heapreplace(heap, (-remaining, stock_id, storage_id))
                return [
                    *allocations,
                    (stock_id, storage_id, units_needed, remaining, None),
                ]
            heapq.heappop(heap)
            allocations.append((stock_id, storage_id, -neg_inventory, 0, None))
            units_needed = -remaining
            if not units_needed:
                return allocations
        return [*allocations, (None, None, None, None, units_needed)]

    def estimate(
        self,
        start: State,
        prev_start: State,
        prev_end: State,
        outline: Sequence[int] = (),
    ) -> State:
        """Estimate a block's end state by assuming demand in equal-sized packs, which levels the largest stock rows."""
        prior_demand = prev_start[0] if prev_start else 0
        if prior_demand == start[0] and prior_demand:
            return prev_end
        self.restore(start)
        demand = prev_end[0] - prior_demand
        self.asked += demand
        self.pack_size = pack_size = gcd(self.pack_size, prev_end[1])
        if demand and self.shelves:

            def get_drawdown(inventory: int, level: int) -> int:
                return min(
                    inventory, max(0, -((level - inventory) // pack_size) * pack_size)
                )

            def get_total_drawdown(level: int) -> int:
                return sum(get_drawdown(-entry[0], level) for entry in self.shelves)

            level = bisect_left(
                range(-self.shelves[0][0]),
                True,
                key=lambda level: get_total_drawdown(level) <= demand,
            )
            remaining_demand = demand - get_total_drawdown(level)
            levelled = (
                (neg_inventory + get_drawdown(-neg_inventory, level), *ids)
                for neg_inventory, *ids in self.shelves
            )
            self.shelves = sorted(entry for entry in levelled if entry[0])
            while remaining_demand > 0 and self.shelves:
                self._serve(min(pack_size, remaining_demand))
                remaining_demand -= pack_size
        return self.save()


def allocate(
    lines: DataFrame, stock: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Allocate each product's stock to its order lines, sorted by `order_cols`.

    Each line produces one row per stock row it uses, plus one with `units_short` if it isn't fully allocated. The
    result has `product_id`, `order_cols` and the output columns of `LargestStockAllocator`. Only lines with multiple
    candidate stock rows go through that state machine. The rest only need a running sum.
    """
    demand = get_demand_lines(lines).select(
        "product_id", *order_cols, col("quantity").alias("_units")
    )
    supply = _filter_in_stock(stock).select(
        "product_id", lit(True), "inventory", "stock_id", "storage_id"
    )
    # Stock rows have nulls in the sort columns, so they sort before the product's order lines.
    events = union_all(
        [demand, supply.toDF("product_id", *LargestStockAllocator.reads)]
    )
    events = materialize(
        events.fillna({"_is_shelf": False, "_stock_id": 0, "_storage_id": 0})
    )

    is_stock_row = col("_is_shelf")
    units = col("_units")
    aggregates = {
        "_left": running_sum(when(is_stock_row, units).otherwise(-units)),
        "_n_shelves": running_sum(is_stock_row.cast("int")),
        "_shelf": latest(when(is_stock_row, struct("_stock_id", "_storage_id"))),
    }
    timeline = Timeline.of(events, ["product_id"], [*order_cols, "_stock_id"]).running(
        **aggregates
    )
    needs_allocator = is_stock_row | (
        (col("_n_shelves") > 1) & (col("_left") + units > 0)
    )
    multi_source = fold(
        timeline.transform(lambda df: df.where(needs_allocator).drop(*aggregates)),
        LargestStockAllocator(),
    )
    single_source = (
        timeline.rows()
        .where(~needs_allocator)
        .select("product_id", *order_cols, inline(_allocate_single_source()))
    )
    return (
        multi_source.rows()
        .drop(*LargestStockAllocator.reads)
        .unionByName(single_source)
    )


def _allocate_single_source() -> Column:
    """Build an array of a line's pick from its product's only stock row and its shortfall, omitting either if zero."""

    def build_record(**values: Column) -> Column:
        return struct(
            *(
                lit(values.get(name)).cast("bigint").alias(name)
                for name in LargestStockAllocator.writes
            )
        )

    balance = col("_left")
    units = col("_units")
    stock_row = col("_shelf")
    shortfall = least(units, greatest(-balance, lit(0)))
    pick = build_record(
        stock_id=stock_row["_stock_id"],
        storage_id=stock_row["_storage_id"],
        taken=units - shortfall,
        inventory_after=balance + shortfall,
    )
    return array_compact(
        array(
            when(shortfall < units, pick),
            when(shortfall > 0, build_record(units_short=shortfall)),
        )
    )


def get_picks(allocation: DataFrame) -> DataFrame:
    """Return the units allocated to each order line from each stock row."""
    return allocation.where(col("stock_id").isNotNull()).drop("units_short")


def shortfalls(allocation: DataFrame) -> DataFrame:
    """Return the order lines that were not fully allocated, with their `units_short`."""
    return allocation.where(col("stock_id").isNull()).drop(
        "stock_id", "storage_id", "taken", "inventory_after"
    )


def get_closing_levels(allocation: DataFrame) -> DataFrame:
    """Return the remaining `inventory` of each stock row used by the allocation."""
    return (
        get_picks(allocation)
        .groupBy("stock_id", "product_id", "storage_id")
        .agg(F.min("inventory_after").alias("inventory"))
    )


def compute_closing_stock(stock: DataFrame, allocation: DataFrame) -> DataFrame:
    """Return the full stock table with the allocation applied."""
    return update_rows(stock, get_closing_levels(allocation))


def find_oversold_products(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Report when each oversold product ran out of stock, and its unmet demand.

    The quantity allocated to a line doesn't depend on which warehouse supplies it, so a running sum is enough.
    """
    demand = get_demand_lines(lines).select(
        "product_id", *ALLOCATION_ORDER, "quantity", "unit_price"
    )
    timeline = Timeline.of(demand, ["product_id"], ALLOCATION_ORDER).running(
        asked=running_sum(col("quantity"))
    )
    excess_demand = col("asked") - col("available")
    short_lines = with_available(timeline.rows(), _filter_in_stock(stock)).where(
        excess_demand > 0
    )
    return short_lines.groupBy("product_id").agg(
        F.max("available").alias("opening_stock"),
        F.max("asked").alias("demand"),
        F.max(excess_demand).alias("units_short"),
        count("*").alias("lines_short"),
        min_by("line_id", "asked").alias("first_short_line"),
        F.min("order_date").alias("first_short_date"),
        to_money(
            sum_or_zero(least("quantity", excess_demand) * col("unit_price"))
        ).alias("value_short"),
    )


def build_restock_alerts(
    products: DataFrame,
    stock: DataFrame,
    lines: DataFrame,
    as_of: Column,
    lookback: timedelta,
) -> DataFrame:
    """Return the products whose remaining stock is below their demand in the `lookback` period before `as_of`."""
    is_recent = col("order_date") >= as_of - interval_lit(lookback)
    demand = (
        get_demand_lines(lines)
        .where(col("order_date") < as_of)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(when(is_recent, col("quantity"))).alias("recent_units"),
        )
    )
    demand_with_stock = demand.join(products, "product_id").join(
        compute_stock_levels(_filter_in_stock(stock)), "product_id", "left"
    )
    remaining = greatest(zero_if_null("available") - col("units"), lit(0))
    recent_units = col("recent_units")
    return demand_with_stock.where(remaining < recent_units).select(
        "product_id",
        "category_id",
        remaining.alias("stock_left"),
        "recent_units",
        (lookback.days * remaining / recent_units).alias("days_of_cover"),
        (recent_units - remaining).alias("reorder_units"),
    )
