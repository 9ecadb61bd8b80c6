"""Sequential database model. Foreign keys are object references, so child rows stay linked when a parent id changes."""

import json
from collections import defaultdict
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import count
from types import SimpleNamespace

from tests.models.base import (
    line_subtotal,
    lower_or_none,
    subtract_discount,
    read_ordered_log,
    allocate_stock,
    get_discount_amount,
)
from tests.support import read_records
from tillflow.model import rules
from tillflow.model.policy import MAX_PRICE
from tillflow.model.schema import TABLE_SCHEMAS, primary_key

TABLE_BY_KIND = {
    "user": "accounts",
    "order": "shop_orders",
    "product": "products",
    "discount": "discounts",
}
FOREIGN_KEYS_BY_TABLE = {
    table: [key for key in rules.FOREIGN_KEYS if key.table == table]
    for table in TABLE_SCHEMAS
}


class Row:
    """A row compared by identity. Unset columns default to None."""

    def __init__(self, **values):
        vars(self).update(values)

    def __getattr__(self, name):
        return None


class CallRejectedError(Exception):
    pass


def require(condition, reason: str) -> None:
    if not condition:
        raise CallRejectedError(reason)


def normalize_enum(value, allowed_values: tuple[str, ...]) -> str | None:
    return next(
        (
            entry
            for entry in allowed_values
            if isinstance(value, str) and entry.lower() == value.lower()
        ),
        None,
    )


def parse_json_body(body: str | None, expected_type: type):
    value = None
    with suppress(ValueError, TypeError):
        value = json.loads(body, parse_float=Decimal)
    require(isinstance(value, expected_type), "bad_json")
    return value


def parse_datetime(text, pattern: str) -> datetime:
    with suppress(ValueError, TypeError):
        if datetime.strptime(text, pattern).strftime(pattern) == text:
            return datetime.strptime(text, pattern)
    raise CallRejectedError("bad_value")


def choice(
    body: dict, name: str, allowed_values: tuple[str, ...], default: str | None = None
) -> str | None:
    value = body.get(name, default)
    require(value is None or normalize_enum(value, allowed_values), "bad_value")
    return normalize_enum(value, allowed_values)


class Database:
    def __init__(self, data_dir: str):
        self.tables = {
            table: {
                getattr(row, primary_key(table)): Row(**vars(row))
                for row in read_records(data_dir, table)
            }
            for table in TABLE_SCHEMAS
        }
        for key in rules.FOREIGN_KEYS:
            for row in self.tables[key.table].values():
                parent_id = getattr(row, key.column)
                setattr(
                    row, key.column, self.tables[key.parent].get(parent_id, parent_id)
                )
        self.seen_under = defaultdict(set)
        for table, rows in self.tables.items():
            for row in rows.values():
                self.index(table, row)
        for order in self.tables["shop_orders"].values():
            order.total_amount = 0
            if self.children("order_detail", "order_id", order):
                self.retotal(order, order.order_date)

        calls = read_ordered_log(data_dir, "db_calls")
        used_ids = {table: [*rows] for table, rows in self.tables.items()}
        used_ids["order_detail"] += [
            call.line_id
            for call in calls
            if call.op == "insert_line" and call.line_id is not None
        ]
        self.ids = {
            table: count(max(ids, default=0) + 1) for table, ids in used_ids.items()
        }
        self.shortfalls = []
        self.outcomes = [
            (call.call_id, call.ts, call.op, self.apply(call)) for call in calls
        ]

    def rows(self, table: str, columns: list[str]) -> list[tuple]:
        parent_keys = {
            key.column: primary_key(key.parent) for key in FOREIGN_KEYS_BY_TABLE[table]
        }

        def get_column_value(row: Row, column: str):
            value = getattr(row, column)
            return (
                getattr(value, parent_keys[column]) if isinstance(value, Row) else value
            )

        return [
            tuple(get_column_value(row, column) for column in columns)
            for row in self.tables[table].values()
        ]

    def apply(self, call: SimpleNamespace) -> str:
        operation, _, kind = call.op.partition("_")
        for name, table in TABLE_BY_KIND.items():
            setattr(call, name, self.tables[table].get(getattr(call, f"{name}_id")))
        try:
            if operation in ("delete", "rekey") and kind in TABLE_BY_KIND:
                return self.remove(
                    TABLE_BY_KIND[kind],
                    getattr(call, f"{kind}_id"),
                    operation,
                    getattr(call, f"new_{kind}_id"),
                )
            return (
                getattr(self, call.op)(call) if hasattr(self, call.op) else "unknown_op"
            )
        except CallRejectedError as error:
            return str(error)

    def index(self, table: str, row: Row) -> Row:
        for key in FOREIGN_KEYS_BY_TABLE[table]:
            self.seen_under[table, key.column, getattr(row, key.column)].add(row)
        return row

    def children(self, table: str, column: str, parent) -> list[Row]:
        candidates = () if parent is None else self.seen_under[table, column, parent]
        return [
            row
            for row in candidates
            if not row.is_deleted and getattr(row, column) == parent
        ]

    def drop(self, table: str, row: Row) -> None:
        self.tables[table].pop(getattr(row, primary_key(table))).is_deleted = True

    def insert(self, table: str, row_id: int | None = None, **values) -> Row:
        row_id = next(self.ids[table]) if row_id is None else row_id
        return self.index(
            table,
            self.tables[table].setdefault(
                row_id, Row(**{primary_key(table): row_id}, **values)
            ),
        )

    def remove(
        self,
        table: str,
        row_id: int | None,
        operation: str = "delete",
        new_id: int | None = None,
    ) -> str:
        rows = self.tables[table]
        is_delete = operation == "delete"
        require(row_id is not None and (is_delete or new_id is not None), "missing_id")
        require(row_id in rows, "unknown_id")
        require(is_delete or new_id not in rows, "new_id_taken")
        dependents = [
            (key, key.on_delete if is_delete else key.on_update, child)
            for key in rules.FOREIGN_KEYS
            if key.parent == table
            for child in self.children(key.table, key.column, rows[row_id])
        ]
        unresolved_refs = self.children(
            "shop_orders", "customer_id", row_id
        ) + self.children("warehouses", "manager_id", row_id)
        require(table != "accounts" or not unresolved_refs, "blocked")
        require(
            all(action is not rules.RESTRICT for _, action, _ in dependents), "blocked"
        )
        for key, action, child in dependents:
            if action is rules.SET_NULL:
                setattr(child, key.column, None)
            elif is_delete:
                self.drop(key.table, child)
        if is_delete:
            self.drop(table, rows[row_id])
            return "deleted"
        setattr(rows.setdefault(new_id, rows.pop(row_id)), primary_key(table), new_id)
        return "rekeyed"

    def retotal(self, order, now: datetime) -> None:
        if isinstance(order, Row):
            line_sum = sum(
                line.subtotal or 0
                for line in self.children("order_detail", "order_id", order)
            )
            discount = (
                order.discount_order_id
                if isinstance(order.discount_order_id, Row)
                else None
            )
            order.total_amount = subtract_discount(
                line_sum, get_discount_amount(discount, "order", line_sum, now)
            )

    def add_line(
        self,
        call,
        order: Row,
        product: Row | None,
        quantity: int,
        line_id: int | None = None,
        **values,
    ) -> None:
        price = product and product.price
        line = self.insert(
            "order_detail",
            line_id,
            order_id=order,
            product_id=product,
            quantity=quantity,
            unit_price=price,
            **values,
        )
        self.retotal(order, call.ts)
        for stock_row, units in allocate_stock(
            self.children("product_storage", "product_id", product),
            quantity if product else 0,
        ):
            if stock_row is None:
                self.shortfalls.append((call.call_id, line.line_id, units))

    def entry(self, kind: str, call) -> Row | None:
        entries = self.children("customer_products", "customer_id", call.user)
        return next(
            (
                entry
                for entry in entries
                if entry.kind == kind and entry.product_id == call.product
            ),
            None,
        )

    def change_status(self, order: Row, status: str) -> str:
        if order.status.lower() == status:
            return "unchanged"
        if status != "processing":
            bills, deliveries = (
                self.children(table, "order_id", order)
                for table in ("bills", "deliveries")
            )
            require(bills, "no_bill")
            require(deliveries, "no_delivery")
            require(
                lower_or_none(min(bills, key=lambda bill: bill.bill_id).status)
                in (None, "paid"),
                "unpaid",
            )
            require(
                min(
                    deliveries, key=lambda delivery: delivery.delivery_id
                ).delivered_date,
                "undelivered",
            )
        order.status = status
        return "changed"

    def delete_category(self, call) -> str:
        require(call.category_id is not None, "missing_id")
        for table in ("products", "discounts"):
            for row_id in [
                row_id
                for row_id, row in self.tables[table].items()
                if row.category_id == call.category_id
            ]:
                self.remove(table, row_id)
        return "deleted"

    def put_product(self, call) -> str:
        product_args = Row(**call.product_args or {})
        require(call.product_id is not None, "missing_product")
        require(call.amount is not None and 0 <= call.amount <= MAX_PRICE, "bad_price")
        require(
            None not in (call.category_id, product_args.product_name), "missing_value"
        )
        require(len(product_args.product_name) <= 255, "too_long")
        vars(self.insert("products", call.product_id)).update(
            vars(product_args), price=call.amount, category_id=call.category_id
        )
        return "updated" if call.product else "inserted"

    def set_price(self, call) -> str:
        require(call.product_id is not None, "missing_product")
        require(call.amount is not None and 0 <= call.amount <= MAX_PRICE, "bad_price")
        require(call.product, "unknown_product")
        call.product.price = call.amount
        return "updated"

    def create_user(self, call) -> str:
        user_args = Row(**call.user_args or {})
        user_id = next(self.ids["accounts"])
        for name in ("username", "password_hashed", "fullname", "email"):
            require(getattr(user_args, name), f"missing_{name.removesuffix('_hashed')}")
        require(
            all(
                account.username.lower() != user_args.username.lower()
                for account in self.tables["accounts"].values()
            ),
            "username_taken",
        )
        role = normalize_enum(user_args.user_role, rules.ROLES)
        sex = normalize_enum(user_args.sex, rules.SEXES)
        require(role, "bad_role")
        required_fields = {
            "Customer": ["dob"],
            "Employee": ["department", "internal_id", "hire_date"],
            "Admin": ["admin_level", "granted_date"],
        }
        require(
            all(getattr(user_args, name) is not None for name in required_fields[role]),
            "missing_role_field",
        )
        user_args.department, user_args.admin_level = normalize_enum(
            user_args.department, rules.DEPARTMENTS
        ), normalize_enum(user_args.admin_level, rules.ADMIN_LEVELS)
        role_info = {name: getattr(user_args, name) for name in required_fields[role]}
        require(
            sex
            and None not in role_info.values()
            and len(user_args.password_hashed) <= 60,
            "bad_value",
        )
        require(
            max(map(len, (user_args.username, user_args.fullname, user_args.email)))
            <= 30,
            "bad_value",
        )
        if role == "Customer":
            require(len(user_args.address or "") <= 255, "bad_value")
            role_info = {"address": user_args.address, **role_info, "loyalty_points": 0}
        require(user_id not in self.tables["accounts"], "id_taken")
        values = vars(user_args) | {
            "user_role": role,
            "sex": sex,
            f"{role.lower()}_info": role_info,
        }
        self.insert(
            "accounts", user_id, created_date=call.ts, updated_date=call.ts, **values
        )
        return "created"

    def update_user(self, call) -> str:
        updates = {
            name: value
            for name, value in (call.user_args or {}).items()
            if name in ("fullname", "email") and value is not None
        }
        require(call.user, "unknown_user")
        require(all(len(value) <= 30 for value in updates.values()), "too_long")
        if any(getattr(call.user, name) != value for name, value in updates.items()):
            vars(call.user).update(updates, updated_date=call.ts)
        return "updated"

    def create_order(self, call) -> str:
        order_id = next(self.ids["shop_orders"])
        employee = self.tables["accounts"].get(call.employee_id)
        require(lower_or_none(call.status) in rules.ORDER_STATUSES, "bad_status")
        require(call.user and call.user.customer_info, "unknown_customer")
        require(
            call.employee_id is None or employee and employee.employee_info,
            "unknown_employee",
        )
        require(call.discount_id is None or call.discount, "unknown_discount")
        basket = parse_json_body(call.body, list)
        require(
            all(
                isinstance(item, dict)
                and type(item.get("product_id")) is type(item.get("quantity")) is int
                for item in basket
            ),
            "bad_json",
        )
        require(all(item["quantity"] > 0 for item in basket), "bad_quantity")
        require(
            all(item["product_id"] in self.tables["products"] for item in basket),
            "unknown_product",
        )
        require(
            len({item["product_id"] for item in basket}) == len(basket),
            "duplicate_product",
        )
        require(order_id not in self.tables["shop_orders"], "id_taken")
        references = {
            "customer_id": call.user,
            "employee_id": employee,
            "discount_order_id": call.discount,
        }
        order = self.insert(
            "shop_orders",
            order_id,
            order_date=call.ts,
            status=call.status.lower(),
            total_amount=0,
            **references,
        )
        if call.discount:
            call.discount.usagecount += 1
        for item in basket:
            product = self.tables["products"][item["product_id"]]
            self.add_line(
                call,
                order,
                product,
                item["quantity"],
                subtotal=item["quantity"] * product.price,
            )
        return "created"

    def holds(self, order: Row, product) -> bool:
        return product is not None and any(
            line.product_id == product
            for line in self.children("order_detail", "order_id", order)
        )

    def insert_line(self, call) -> str:
        line_id = (
            next(self.ids["order_detail"]) if call.line_id is None else call.line_id
        )
        require((call.quantity or 0) > 0, "bad_quantity")
        require(call.order, "unknown_order")
        require(call.product_id is None or call.product, "unknown_product")
        require(call.discount_id is None or call.discount, "unknown_discount")
        require(not self.holds(call.order, call.product), "duplicate")
        require(line_id not in self.tables["order_detail"], "id_taken")
        subtotal = line_subtotal(call.product, call.discount, call)
        self.add_line(
            call,
            call.order,
            call.product,
            call.quantity,
            line_id,
            discount_product_id=call.discount,
            subtotal=subtotal,
        )
        return "inserted"

    def update_line(self, call) -> str:
        line = self.tables["order_detail"].get(call.line_id)
        require(line, "unknown_line")
        require(call.order, "unknown_order")
        require(
            line.order_id == call.order or not self.holds(call.order, line.product_id),
            "duplicate",
        )
        previous_order, line.order_id, line.subtotal = (
            line.order_id,
            call.order,
            call.amount,
        )
        self.index("order_detail", line)
        self.retotal(previous_order, call.ts)
        self.retotal(call.order, call.ts)
        return "updated"

    def delete_line(self, call) -> str:
        line = self.tables["order_detail"].get(call.line_id)
        require(line, "unknown_line")
        self.drop("order_detail", line)
        self.retotal(line.order_id, call.ts)
        return "deleted"

    def insert_bill(self, call) -> str:
        body = parse_json_body(call.body, dict)
        transaction_id = body.get("transaction_id")
        require(None not in (transaction_id, body.get("due_date")), "missing_value")
        require(
            isinstance(transaction_id, str) and len(transaction_id) <= 255, "bad_value"
        )
        values = {
            "due_date": parse_datetime(body["due_date"], "%Y-%m-%d %H:%M:%S"),
            "status": choice(body, "status", rules.BILL_STATUSES),
            "payment_method": choice(
                body, "payment_method", rules.PAYMENT_METHODS, "cash_on_delivery"
            ),
        }
        require(call.order, "unknown_order")
        require(
            all(
                bill.transaction_id.lower() != transaction_id.lower()
                for bill in self.tables["bills"].values()
            ),
            "duplicate",
        )
        self.insert(
            "bills",
            order_id=call.order,
            transaction_id=transaction_id,
            create_date=call.ts,
            **values,
        )
        return "inserted"

    def insert_delivery(self, call) -> str:
        body = parse_json_body(call.body, dict)
        address, fee, estimated_date = (
            body.get(name)
            for name in ("shipping_address", "price_delivery", "estimated_date")
        )
        require(None not in (address, fee), "missing_value")
        require(
            isinstance(address, str)
            and len(address) <= 100
            and type(fee) in (int, Decimal)
            and 0 <= fee <= MAX_PRICE,
            "bad_value",
        )
        values = {
            "price_delivery": Decimal(fee).quantize(Decimal("0.01"), ROUND_HALF_UP),
            "estimated_date": (
                None
                if estimated_date is None
                else parse_datetime(estimated_date, "%Y-%m-%d").date()
            ),
            "carrier": choice(body, "carrier", rules.CARRIERS, "GHTK"),
        }
        require(call.order, "unknown_order")
        require(call.discount_id is None or call.discount, "unknown_discount")
        self.insert(
            "deliveries",
            order_id=call.order,
            shipping_address=address,
            delivery_discount=call.discount,
            **values,
        )
        if call.discount:
            call.discount.usagecount += 1
        return "inserted"

    def complete_payment(self, call) -> str:
        bills = self.children("bills", "order_id", call.order)
        require(bills, "no_bill")
        require(len(bills) == 1, "multiple_bills")
        require(lower_or_none(bills[0].status) != "paid", "already_paid")
        require(
            lower_or_none(bills[0].status) not in ("canceled", "refunded"),
            "not_payable",
        )
        bills[0].status, bills[0].paid_date = "paid", call.ts
        with suppress(CallRejectedError):
            self.change_status(call.order, "received")
        return "paid"

    def set_status(self, call) -> str:
        require(call.order, "unknown_order")
        require(lower_or_none(call.status) in rules.ORDER_STATUSES, "bad_status")
        return self.change_status(call.order, call.status.lower())

    def add_review(self, call) -> str:
        closed_orders = [
            order
            for order in self.children("shop_orders", "customer_id", call.user)
            if order.status.lower() in rules.CLOSED_STATUSES
        ]
        require(
            any(self.holds(order, call.product) for order in closed_orders),
            "not_purchased",
        )
        require(call.rating is None or 1 <= call.rating <= 5, "bad_rating")
        require(not self.entry("review", call), "duplicate")
        values = {"rating": call.rating, "content": call.body, "entry_date": call.ts}
        self.insert(
            "customer_products",
            kind="review",
            customer_id=call.user,
            product_id=call.product,
            **values,
        )
        return "accepted"

    def add_to_cart(self, call) -> str:
        require((call.quantity or 0) > 0, "bad_quantity")
        require(call.user and call.user.customer_info, "unknown_customer")
        require(call.product, "unknown_product")
        line = self.entry("cart", call) or self.insert(
            "customer_products",
            kind="cart",
            customer_id=call.user,
            product_id=call.product,
        )
        line.quantity, line.entry_date = (line.quantity or 0) + call.quantity, call.ts
        return "accepted"
