"""Generate a small, skewed, random shop dataset in which otherwise rare collisions are common.

Ids have low cardinality and a third of all foreign keys reference id 1. Timestamps are coarse-grained, so ties and
events exactly at an expiry time are frequent. Nulls, orphaned ids, inconsistent casing and malformed JSON are injected
deliberately. All names, addresses and password hashes are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.shops import at
from tillflow.model import rules

WORDS = [
    "red",
    "Red",
    "lamp",
    "đèn",
    "dèn",
    "ab",
    "x_1",
    "wool-hat",
    "🧺",
    "LAMP",
    "tea",
    "cup,",
    '"tin"',
    "a\r\nb",
]
ENTITY_COUNTS = {
    "user": 14,
    "product": 12,
    "discount": 8,
    "order": 40,
    "line": 120,
    "storage": 4,
    "category": 4,
}

CALL_OP_WEIGHTS = {
    "create_user": 4,
    "update_user": 3,
    "create_order": 10,
    "complete_payment": 8,
    "set_status": 10,
    "add_review": 8,
    "add_to_cart": 4,
    "insert_line": 10,
    "update_line": 6,
    "delete_line": 4,
    "insert_bill": 5,
    "insert_delivery": 4,
    "put_product": 4,
    "set_price": 4,
    "delete_user": 1,
    "delete_order": 2,
    "delete_product": 0.4,
    "delete_discount": 0.2,
    "delete_category": 0.15,
    "rekey_user": 2,
    "rekey_order": 2,
    "rekey_product": 1,
    "rekey_discount": 0.7,
    "vacuum": 0.2,
}

REQUEST_OP_WEIGHTS = {
    "login": 10,
    "lookup": 6,
    "logout": 2,
    "cart_add": 16,
    "cart_remove": 9,
    "cart_read": 6,
    "cart_load": 3,
    "cart_sync": 5,
    "checkout": 5,
    "search": 1,
    "search_boolean": 2,
    "trending": 3,
    "LOGIN": 0.3,
}


class RandomShopGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        entry_keys = {
            (
                self.choice(["review", "wish", "cart"]),
                self.id("user"),
                self.id("product"),
            )
            for _ in range(70)
        }
        return {
            "accounts": [
                self.account(user_id) for user_id in range(1, ENTITY_COUNTS["user"] + 1)
            ],
            "products": [self.product() for _ in range(ENTITY_COUNTS["product"])],
            "warehouses": [self.warehouse() for _ in range(ENTITY_COUNTS["storage"])],
            "product_storage": [self.stock_row() for _ in range(36)],
            "discounts": [
                self.discount(index) for index in range(ENTITY_COUNTS["discount"])
            ],
            "shop_orders": [self.order() for _ in range(ENTITY_COUNTS["order"])],
            "order_detail": [self.line() for _ in range(ENTITY_COUNTS["line"])],
            "bills": [self.bill() for _ in range(40)],
            "deliveries": [self.delivery() for _ in range(70)],
            "customer_products": [self.entry(*key) for key in sorted(entry_keys)],
            "categories": [
                {"category_name": name} for name in (' lamps, "red" ', "", "đèn")
            ],
            "app_requests": self.log(
                "request_id", 1500, REQUEST_OP_WEIGHTS, self.request
            ),
            "db_calls": self.log("call_id", 900, CALL_OP_WEIGHTS, self.call),
        }

    def mostly(self, common_value, *edge_cases):
        return (
            common_value if self.random() < 0.9 else self.choice(edge_cases or [None])
        )

    def id(self, entity: str) -> int:
        return (
            1
            if self.random() < 1 / 3
            else self.randint(0, ENTITY_COUNTS[entity] * 6 // 5 + 1)
        )

    def optional_id(self, entity: str) -> int | None:
        return self.choice([None, self.id(entity)])

    def enum(self, allowed_values: tuple[str, ...], *edge_cases) -> str | None:
        value = self.choice(allowed_values)
        return self.mostly(
            self.mostly(value, value.upper(), value.lower()),
            f" {value}",
            "",
            *edge_cases,
        )

    def amount(self) -> Decimal:
        return Decimal(
            self.mostly(
                self.choice(["50.00", "100.00", "9999.99", "10000.00", "25000.50"]),
                "0",
                "-0.01",
            )
        )

    def quantity(self, *edge_cases) -> int | None:
        return self.mostly(self.randint(1, 4), 0, -1, 60, *edge_cases)

    def text(self, max_words: int = 6) -> str:
        return " ".join(self.choices(WORDS, k=self.randint(0, max_words)))

    def past(self) -> datetime:
        return at(0) - timedelta(
            days=self.randint(0, 120), hours=self.choice([0, 0, 13])
        )

    def name(self, user_id: int) -> str:
        return self.mostly(
            f"user{user_id}",
            f"USER{user_id}",
            f"user{user_id}@example.org",
            "",
            "n" * 31,
        )

    def email(self, user_id: int) -> str:
        return self.mostly(
            f"user{user_id}@example.org",
            "USER1@example.org",
            " user2@example.org ",
            "",
            "e" * 31,
        )

    def role_fields(self) -> dict[str, dict]:
        address = self.mostly(f"{self.id('order')} Road", None, "", "a" * 256)
        return {
            "customer_info": {
                "address": address,
                "dob": self.mostly(date(1990, 1, 15)),
                "loyalty_points": self.mostly(5, None, -1),
            },
            "employee_info": {
                "department": self.enum(rules.DEPARTMENTS, None),
                "internal_id": self.mostly(7, 0, None),
                "hire_date": self.mostly(self.past()),
            },
            "admin_info": {
                "admin_level": self.enum(rules.ADMIN_LEVELS, None),
                "granted_date": self.mostly(self.past()),
            },
        }

    def account(self, user_id: int) -> dict:
        probabilities = {
            "customer_info": 1 if user_id == 1 else 0.8,
            "employee_info": 0.7,
            "admin_info": 0.5,
        }
        role_structs = {
            name: fields if self.random() < probabilities[name] else None
            for name, fields in self.role_fields().items()
        }
        return role_structs | {
            "username": self.name(user_id) if user_id > 1 else "user1",
            "email": self.email(user_id),
            "password_hashed": f"made-up-{user_id % 2}",
            "user_role": self.enum(rules.ROLES),
            "fullname": self.text(2),
            "sex": self.enum(rules.SEXES),
        }

    def product(self) -> dict:
        details = [
            '{"a": 1, "A": null, "a": "x y"}',
            '{"box": {"w": 1, "h": ["é", true]}}',
            "{}",
            "[1]",
            '{"a": ',
            None,
        ]
        return {
            "product_name": self.text(2),
            "description": self.mostly(self.text()),
            "price": self.amount(),
            "category_id": self.id("category"),
            "detail": self.choice(details),
        }

    def warehouse(self) -> dict:
        return {
            "city": self.choice(["Town", "town"]),
            "capacity": self.choice([0, 90]),
            "manager_id": self.id("user"),
        }

    def stock_row(self) -> dict:
        inventory = self.mostly(self.choice([3, 10, 10, 25, 60]), 0, -2)
        return {
            "product_id": self.id("product"),
            "storage_id": self.id("storage"),
            "inventory": inventory,
        }

    def discount(self, index: int) -> dict:
        return {
            "discount_code": self.mostly(
                self.choice(["SAVE", "save", "FREE"]), None, "FAR-TOO-LONG"
            ),
            "min_value_apply": self.mostly(self.choice([Decimal(0), Decimal(100)])),
            "max_discount": self.mostly(self.amount()),
            "type_discount": self.enum((rules.DISCOUNT_TYPES[index % 3],), None),
            "end_date": self.mostly(at(86400), at(0), at(6000)),
            "usagecount": self.randint(0, 2),
            "category_id": self.mostly(self.id("category")),
            "usagelimit": self.choice([2, 6, 12, 100]),
            "is_active": self.mostly(True, False),
        }

    def order(self) -> dict:
        return {
            "order_date": self.past(),
            "customer_id": self.id("user"),
            "status": self.enum((*rules.ORDER_STATUSES, "received")),
            "employee_id": self.mostly(self.id("user")),
            "discount_order_id": self.optional_id("discount"),
        }

    def line(self) -> dict:
        return {
            "order_id": self.id("order"),
            "product_id": self.mostly(self.id("product")),
            "quantity": self.quantity(),
            "unit_price": self.mostly(self.amount()),
            "discount_product_id": self.optional_id("discount"),
            "subtotal": self.mostly(self.amount()),
        }

    def transaction(self) -> str:
        return f"{self.choice('Tt')}{self.id('line')}"

    def bill(self) -> dict:
        return {
            "order_id": self.id("order"),
            "transaction_id": self.transaction(),
            "due_date": self.past() + timedelta(days=7),
            "status": self.enum((*rules.BILL_STATUSES, "pending", "paid"), None, None),
            "payment_method": self.enum(rules.PAYMENT_METHODS, None),
        }

    def delivery(self) -> dict:
        return {
            "order_id": self.id("order"),
            "carrier": self.enum(rules.CARRIERS, None),
            "estimated_date": self.mostly(self.past().date()),
            "delivered_date": self.mostly(self.mostly(self.past().date())),
            "price_delivery": self.amount(),
            "delivery_discount": self.optional_id("discount"),
        }

    def entry(self, kind: str, customer_id: int, product_id: int) -> dict:
        values = {
            "rating": self.mostly(self.randint(0, 6)),
            "content": self.mostly(self.text()),
            "quantity": self.quantity(None),
        }
        return {
            "kind": kind,
            "customer_id": customer_id,
            "product_id": product_id,
            "entry_date": self.mostly(self.past()),
        } | values

    def log(
        self, id_column: str, n_rows: int, op_weights: dict[str, float], make_payload
    ) -> list[dict]:
        """Generate about six hours of out-of-order events, including late arrivals and duplicates."""
        events = []
        for event_id, op in enumerate(
            self.choices(list(op_weights), list(op_weights.values()), k=n_rows), start=1
        ):
            ts = at(30 * self.randint(0, 720) + self.mostly(0, 0.0015))
            delay = timedelta(
                seconds=self.mostly(self.choice([1, 600, 3600]), 3601, 20000, -5000)
            )
            events.append(
                {id_column: event_id, "ts": ts, "logged_at": ts + delay, "op": op}
                | make_payload(op, ts)
            )
        return events + self.sample(events, n_rows // 20)

    def request(self, op: str, ts: datetime) -> dict:
        user_id = self.mostly(
            self.choice(
                [1, 2 + (ts.hour * 4 + ts.minute // 15) % ENTITY_COUNTS["user"]]
            ),
            self.id("user"),
        )
        row = {"token": self.mostly(f"token-{user_id}", "", None, "token-1")}
        if op in ("login", "lookup", "logout"):
            row["scenario"] = self.mostly(
                self.choice(["warm-up_DB_v2b", "50%_token"]), None, ""
            )
            row["elapsed_s"] = self.mostly(
                self.random(), None, 0.0, float("nan"), float("inf")
            )
        else:
            row["customer_id"] = self.mostly(user_id, user_id, None)
        if op == "login":
            row |= self.choice(
                [
                    {"username": self.name(user_id)},
                    {
                        "email": self.email(user_id),
                        "username": self.mostly("", "user1"),
                    },
                ]
            )
            row["password_hashed"] = self.choice(
                [f"made-up-{user_id % 2}"] * 4 + ["wrong", None]
            )
            row["asked_role"] = self.enum(rules.ROLES, None)
        elif op in ("cart_add", "cart_remove", "trending"):
            row |= self.item()
        elif op == "checkout":
            row["selections"] = self.mostly(
                [self.mostly(self.item()) for _ in range(self.randint(0, 3))]
            )
        elif op.startswith("search"):
            row["search_text"] = self.mostly(
                " ".join(
                    self.choice(["", "+", "-"]) + word
                    for word in self.text(3).split(" ")
                )
            )
        return row

    def item(self) -> dict:
        return {
            "product_id": self.mostly(self.id("product")),
            "quantity": self.quantity(None),
        }

    def body(self, payload: dict | list) -> str | None:
        if isinstance(payload, dict):
            payload = {
                name: self.mostly(value, value, None, 7.5)
                for name, value in payload.items()
                if self.random() < 0.95
            }
        text = json.dumps(payload)
        return self.mostly(
            text, text[:-1], text + " x", text.replace('"', "'"), "[3]", "{}", "", None
        )

    def call(self, op: str, _: datetime) -> dict:
        row = {
            f"{entity}_id": self.mostly(self.id(entity))
            for entity in ("user", "order", "line", "product", "category")
        }
        row |= {
            f"new_{entity}_id": self.mostly(self.randint(1, 2 * ENTITY_COUNTS[entity]))
            for entity in ("user", "order", "product", "discount")
        }
        row |= {
            "employee_id": self.mostly(self.optional_id("user")),
            "discount_id": self.mostly(self.mostly(self.id("discount"))),
            "status": self.enum(rules.ORDER_STATUSES, None),
            "quantity": self.quantity(None),
            "amount": self.mostly(self.amount(), None, Decimal("100000000.00")),
            "rating": self.mostly(self.randint(1, 5), None, 0, 6),
            "body": self.text(),
            "product_args": self.mostly(
                {
                    "product_name": self.mostly(self.text(2), None, "n" * 256),
                    "description": self.mostly(self.text()),
                }
            ),
        }
        if op.endswith("_user"):
            user_id = self.randint(1, 3 * ENTITY_COUNTS["user"])
            fields = {
                name: value
                for record in self.role_fields().values()
                for name, value in record.items()
            }
            row["user_args"] = self.mostly(
                self.account(user_id)
                | fields
                | {"fullname": self.mostly(self.choice(["Ann", "ann"]))}
            )
        elif op == "create_order":
            row["body"] = self.body([self.item() for _ in range(self.randint(0, 2))])
        elif op == "insert_bill":
            due_date = self.mostly(
                "2025-01-31 10:00:00",
                "2025-02-30 10:00:00",
                "2025-01-31",
                "2025-01-31 24:00:00",
            )
            row["body"] = self.body(self.bill() | {"due_date": due_date})
        elif op == "insert_delivery":
            row["body"] = self.body(
                {
                    "shipping_address": self.mostly("1 Road", "a" * 101),
                    "price_delivery": self.mostly(
                        self.choice([0, 12.345, 99999999.99]), -1, "5", 1e8
                    ),
                    "carrier": self.enum(rules.CARRIERS),
                    "estimated_date": self.mostly(
                        "2025-01-09", "2025-1-9", "2025-02-30"
                    ),
                }
            )
        return row
