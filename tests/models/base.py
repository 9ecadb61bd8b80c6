"""Shared helpers for the reference models: ordered logs, discount codes and stock allocation."""

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

from tests.support import read_records


def read_ordered_log(
    data_dir: str, log_name: str, *ops: str, on_time_only: bool = False
) -> list[SimpleNamespace]:
    """Return deduplicated log entries in event-time order, filtered to `ops` if any are given."""
    id_column = "call_id" if log_name == "db_calls" else "request_id"
    entries = {
        (row.ts, getattr(row, id_column)): row
        for row in read_records(data_dir, log_name)
        if not ops or row.op in ops
    }
    sorted_entries = (entries[key] for key in sorted(entries))
    return [
        row
        for row in sorted_entries
        if not on_time_only or row.logged_at - row.ts <= timedelta(hours=1)
    ]


def by_id(data_dir: str, table: str) -> dict[int, SimpleNamespace]:
    return {
        next(iter(vars(row).values())): row for row in read_records(data_dir, table)
    }


def lower_or_none(text: str | None) -> str | None:
    return None if text is None else text.lower()


def subtract_discount(
    amount: Decimal | None, discount: Decimal | None
) -> Decimal | None:
    return None if amount is None or discount is None else amount - discount


def get_discount_amount(
    discount: SimpleNamespace | None,
    discount_type: str,
    amount: Decimal | None,
    now: datetime,
) -> Decimal | None:
    is_applicable = (
        discount is not None
        and lower_or_none(discount.type_discount) == f"discount on {discount_type}"
        and discount.is_active
        and discount.usagecount < discount.usagelimit
        and discount.start_date <= now <= discount.end_date
        and None not in (amount, discount.min_value_apply)
        and discount.min_value_apply <= amount
    )
    return discount.max_discount if is_applicable else Decimal(0)


def line_subtotal(
    product: SimpleNamespace | None,
    discount: SimpleNamespace | None,
    call: SimpleNamespace,
) -> Decimal | None:
    if product is None:
        return None
    gross = call.quantity * product.price
    return subtract_discount(
        gross,
        get_discount_amount(
            (
                discount
                if discount and discount.category_id == product.category_id
                else None
            ),
            "categories",
            gross,
            call.ts,
        ),
    )


def allocate_stock(
    stock_rows: Iterable[SimpleNamespace], quantity: int
) -> Iterator[tuple[SimpleNamespace | None, int]]:
    """Deduct stock, highest inventory first, yielding (row, units). Any shortfall is yielded as (None, units)."""
    for stock_row in sorted(stock_rows, key=lambda row: (-row.inventory, row.stock_id)):
        allocated = min(quantity, stock_row.inventory)
        if allocated > 0:
            stock_row.inventory -= allocated
            quantity -= allocated
            yield stock_row, allocated
    if quantity:
        yield None, quantity
