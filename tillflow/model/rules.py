"""Constraints on the shop's tables. Nested struct fields are written as `struct.field`."""

from dataclasses import dataclass
from enum import Enum

# Allowed enum values in their canonical spelling. Stored values are matched case-insensitively.
ROLES = ("Customer", "Employee", "Admin")
SEXES = ("Female", "Male", "Other")
DEPARTMENTS = ("sales", "support", "warehouse", "IT", "finance")
ADMIN_LEVELS = ("super_admin", "moderator", "support")
ORDER_STATUSES = ("delivered", "received", "processing")
BILL_STATUSES = ("pending", "paid", "canceled", "refunded")
PAYMENT_METHODS = ("credit_card", "paypal", "bank_transfer", "cash_on_delivery")
CARRIERS = ("GHTK", "J&T Express", "Ninja Van", "VNPost", "Shopee Express")
DISCOUNT_TYPES = ("Discount on order", "Discount on delivery", "Discount on categories")

ORDER_CODE, DELIVERY_CODE, CATEGORY_CODE = DISCOUNT_TYPES

# Statuses of an order whose goods have reached the customer.
CLOSED_STATUSES = ("delivered", "received")

# Default values for columns omitted on insert.
DEFAULTS = {
    "bills": {"payment_method": "cash_on_delivery"},
    "deliveries": {"carrier": "GHTK"},
}
DEFAULT_CART_QUANTITY = 1

# Columns that default to the insert timestamp.
INSERT_TIMESTAMP_COLUMNS = {
    "accounts": ("created_date", "updated_date"),
    "warehouses": ("create_at", "update_at"),
    "discounts": ("start_date",),
    "bills": ("create_date",),
}

# NOT NULL columns, besides the primary key. A nested field is required only when its struct is non-null.
REQUIRED_COLUMNS = {
    "accounts": (
        *(
            "username",
            "password_hashed",
            "user_role",
            "created_date",
            "updated_date",
            "fullname",
            "sex",
            "email",
        ),
        *(
            "employee_info.department",
            "employee_info.internal_id",
            "employee_info.hire_date",
        ),
        *("admin_info.admin_level", "admin_info.granted_date"),
    ),
    "products": ("product_name", "price", "category_id"),
    "warehouses": ("city", "capacity", "manager_id", "create_at", "update_at"),
    "product_storage": ("product_id", "storage_id", "inventory"),
    "discounts": ("start_date", "end_date", "usagecount", "usagelimit", "is_active"),
    "shop_orders": ("order_date", "customer_id", "status"),
    "order_detail": ("order_id", "quantity"),
    "bills": ("order_id", "transaction_id", "create_date", "due_date"),
    "deliveries": ("order_id", "shipping_address", "price_delivery"),
    "customer_products": ("kind", "customer_id", "product_id"),
    "categories": ("category_name",),
}

# Entries of these kinds require an `entry_date`. Entries are unique per kind, customer and product.
TIMESTAMPED_ENTRY_KINDS = ("review", "cart")
ENTRY_KEY = ("kind", "customer_id", "product_id")

ENUMS = {
    "accounts": {
        "user_role": ROLES,
        "sex": SEXES,
        "employee_info.department": DEPARTMENTS,
        "admin_info.admin_level": ADMIN_LEVELS,
    },
    "discounts": {"type_discount": DISCOUNT_TYPES},
    "shop_orders": {"status": ORDER_STATUSES},
    "bills": {"status": BILL_STATUSES, "payment_method": PAYMENT_METHODS},
    "deliveries": {"carrier": CARRIERS},
}

# Maximum string lengths, in code points.
MAX_LENGTHS = {
    "accounts": {
        "username": 30,
        "password_hashed": 60,
        "fullname": 30,
        "email": 30,
        "customer_info.address": 255,
    },
    "products": {"product_name": 255},
    "warehouses": {"city": 255},
    "discounts": {"discount_code": 10},
    "bills": {"transaction_id": 255},
    "deliveries": {"shipping_address": 100},
}

# Inclusive (min, max) bounds. None means no upper bound.
RANGES = {
    "accounts": {"customer_info.loyalty_points": (0, None)},
    "products": {"price": (0, None)},
    "warehouses": {"capacity": (1, None)},
    "product_storage": {"inventory": (0, None)},
    "discounts": {"min_value_apply": (0, None), "max_discount": (0, None)},
    "order_detail": {"quantity": (1, None)},
    "deliveries": {"price_delivery": (0, None)},
    "customer_products": {"rating": (1, 5), "quantity": (1, None)},
}

# Unique keys besides the primary key. Strings are compared case-insensitively.
BUSINESS_KEYS = {
    "accounts": ("username",),
    "product_storage": ("product_id", "storage_id"),
    "discounts": ("discount_code",),
    "order_detail": ("order_id", "product_id"),
    "bills": ("transaction_id",),
}


class ReferentialAction(Enum):
    """The action applied to a foreign key when its parent row is deleted or rekeyed."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    RESTRICT = "restrict"


CASCADE, SET_NULL, RESTRICT = ReferentialAction


@dataclass(frozen=True)
class ForeignKey:
    """A reference to the primary key of `parent`. If `record` is set, that struct must be non-null in the parent."""

    table: str
    column: str
    parent: str
    on_delete: ReferentialAction
    on_update: ReferentialAction
    record: str | None = None


FOREIGN_KEYS = (
    ForeignKey(
        "warehouses",
        "manager_id",
        "accounts",
        RESTRICT,
        RESTRICT,
        record="employee_info",
    ),
    ForeignKey("product_storage", "product_id", "products", CASCADE, CASCADE),
    ForeignKey("product_storage", "storage_id", "warehouses", CASCADE, CASCADE),
    ForeignKey(
        "shop_orders",
        "customer_id",
        "accounts",
        RESTRICT,
        RESTRICT,
        record="customer_info",
    ),
    ForeignKey(
        "shop_orders",
        "employee_id",
        "accounts",
        SET_NULL,
        CASCADE,
        record="employee_info",
    ),
    ForeignKey("shop_orders", "discount_order_id", "discounts", SET_NULL, SET_NULL),
    ForeignKey("order_detail", "order_id", "shop_orders", CASCADE, CASCADE),
    ForeignKey("order_detail", "product_id", "products", SET_NULL, SET_NULL),
    ForeignKey("order_detail", "discount_product_id", "discounts", SET_NULL, SET_NULL),
    ForeignKey("bills", "order_id", "shop_orders", RESTRICT, CASCADE),
    ForeignKey("deliveries", "order_id", "shop_orders", CASCADE, CASCADE),
    ForeignKey("deliveries", "delivery_discount", "discounts", SET_NULL, CASCADE),
    ForeignKey(
        "customer_products",
        "customer_id",
        "accounts",
        CASCADE,
        CASCADE,
        record="customer_info",
    ),
    ForeignKey("customer_products", "product_id", "products", CASCADE, CASCADE),
)

# Deletes and rekeys cascade through these keys by id alone, because an export may omit the categories table.
CATEGORIES = "categories"
CATEGORY_KEYS = (
    ForeignKey("products", "category_id", CATEGORIES, CASCADE, CASCADE),
    ForeignKey("discounts", "category_id", CATEGORIES, CASCADE, CASCADE),
)
