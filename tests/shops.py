"""Builders for small shop datasets. All names, addresses and password hashes here are synthetic test data."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.model.policy import EXPORT_TIME
from tillflow.model.schema import LOG_SCHEMAS, SCHEMAS, primary_key

LONG_AGO = datetime(2024, 1, 1)

# Default values for columns that a test omits. IDs increment from 1, and log rows are one second apart.
DEFAULTS = {
    "accounts": {
        "username": "user",
        "password_hashed": "made-up-hash",
        "user_role": "Customer",
        "created_date": LONG_AGO,
        "updated_date": LONG_AGO,
        "fullname": "Some One",
        "sex": "Other",
        "email": "user@example.org",
        "customer_info": {},
    },
    "products": {"product_name": "thing", "price": Decimal("10.00"), "category_id": 1},
    "warehouses": {
        "city": "Town",
        "capacity": 1000,
        "manager_id": 1,
        "create_at": LONG_AGO,
        "update_at": LONG_AGO,
    },
    "product_storage": {"product_id": 1, "storage_id": 1, "inventory": 100},
    "discounts": {
        "min_value_apply": Decimal(0),
        "start_date": LONG_AGO,
        "end_date": datetime(2026, 1, 1),
        "usagecount": 0,
        "usagelimit": 100,
        "is_active": True,
    },
    "shop_orders": {
        "order_date": datetime(2024, 6, 1),
        "customer_id": 1,
        "status": "processing",
    },
    "order_detail": {"order_id": 1, "product_id": 1, "quantity": 1},
    "bills": {
        "order_id": 1,
        "transaction_id": "T",
        "create_date": LONG_AGO,
        "due_date": LONG_AGO,
    },
    "deliveries": {
        "order_id": 1,
        "shipping_address": "1 Road, Town",
        "price_delivery": Decimal("10.00"),
    },
    "customer_products": {"kind": "cart", "customer_id": 1, "product_id": 1},
    "categories": {"category_name": "things"},
    "app_requests": {},
    "db_calls": {},
}


def at(seconds: float) -> datetime:
    """Return the export timestamp offset by `seconds`."""
    return EXPORT_TIME + timedelta(seconds=seconds)


def write_table(path: Path, table_name: str, partial_rows: list[dict]) -> None:
    """Fill in defaults and write the rows as one Parquet file with the table's declared schema."""
    full_rows = []
    for row_number, row in enumerate(partial_rows, start=1):
        row = {primary_key(table_name): row_number} | DEFAULTS[table_name] | row
        if table_name in LOG_SCHEMAS:
            row.setdefault("logged_at", row.setdefault("ts", at(row_number)))
        full_rows.append(row)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            full_rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_shop(folder: Path, **tables: list[dict]) -> str:
    """Write a shop export with the given rows and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)
