"""The schema of the shop's operational database and its mapping to the exported tables."""

from dataclasses import dataclass, field

from tillflow.model.schema import primary_key


@dataclass(frozen=True)
class DatabaseTable:
    """A table in the operational database, with primary key `id`.

    It maps to the exported table `home`: as the struct column `record`, as the rows of one `kind`, or else directly.
    `renamed` maps exported column names to database column names, and `without` lists exported columns that it lacks.
    """

    home: str
    record: str | None = None
    kind: str | None = None
    renamed: dict[str, str] = field(default_factory=dict)
    without: tuple[str, ...] = ()

    @property
    def names(self) -> dict[str, str]:
        """The mapping from exported to database names for all renamed columns, including the primary key."""
        return {primary_key(self.home): "id"} | self.renamed


DATABASE_TABLES = {
    "user": DatabaseTable(
        "accounts",
        renamed={"user_role": "role"},
        without=("customer_info", "employee_info", "admin_info"),
    ),
    "customers": DatabaseTable("accounts", record="customer_info"),
    "employee": DatabaseTable("accounts", record="employee_info"),
    "admin": DatabaseTable("accounts", record="admin_info"),
    "categories": DatabaseTable("categories", renamed={"category_name": "name"}),
    "products": DatabaseTable("products", renamed={"product_name": "name"}),
    "storage": DatabaseTable("warehouses"),
    "product_storage": DatabaseTable("product_storage"),
    "discount": DatabaseTable("discounts", renamed={"is_active": "isActive"}),
    "orders": DatabaseTable("shop_orders", renamed={"order_date": "date"}),
    "order_detail": DatabaseTable("order_detail"),
    "bill": DatabaseTable("bills"),
    "delivery": DatabaseTable("deliveries"),
    "reviews": DatabaseTable(
        "customer_products",
        kind="review",
        renamed={"entry_date": "date"},
        without=("kind", "quantity"),
    ),
    "wish_list": DatabaseTable(
        "customer_products",
        kind="wish",
        without=("kind", "rating", "content", "quantity", "entry_date"),
    ),
    "shopping_cart": DatabaseTable(
        "customer_products",
        kind="cart",
        renamed={"entry_date": "date"},
        without=("kind", "rating", "content"),
    ),
}

# Exported tables that map to multiple database tables.
SPLIT_TABLES = {
    table.home for table in DATABASE_TABLES.values() if table.record or table.kind
}
