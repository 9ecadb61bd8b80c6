"""Reference model of the storefront that processes requests sequentially."""

from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from types import SimpleNamespace

from tests.models.base import by_id, read_ordered_log, allocate_stock
from tests.support import read_records

TTL = timedelta(seconds=180)


@dataclass
class Cart:
    items: Counter
    expires_at: datetime


class Storefront:
    """Handles cart requests and records responses. With `uses_stock`, checkouts reduce the stock for later adds."""

    def __init__(self, input_dir: str, uses_stock: bool = False):
        self.folder = input_dir
        self.uses_stock = uses_stock
        self.accounts = by_id(input_dir, "accounts")
        self.products = by_id(input_dir, "products")
        self.shelves = defaultdict(list)
        for stock_row in read_records(input_dir, "product_storage"):
            self.shelves[stock_row.product_id].append(stock_row)
        self.stored = defaultdict(dict)
        for line in read_records(input_dir, "customer_products"):
            if line.kind == "cart":
                self.stored[line.customer_id][line.product_id] = (
                    line.quantity,
                    line.entry_date,
                )
        self.carts: dict[int, Cart] = {}
        self.answers = defaultdict(list)

    def replay(self, *ops: str, on_time_only: bool = False) -> "Storefront":
        for request in read_ordered_log(
            self.folder,
            "app_requests",
            "cart_add",
            "cart_remove",
            *ops,
            on_time_only=on_time_only,
        ):
            if request.customer_id is not None:
                self.serve(request)
        return self

    def serve(self, request: SimpleNamespace) -> None:
        self.expire(request.customer_id, request.ts)
        response = getattr(self, request.op)(
            request, self.carts.get(request.customer_id)
        )
        if response:
            self.answers[request.op].append(
                (request.request_id, request.customer_id, *response)
            )

    def expire(self, customer_id: int, now: datetime) -> None:
        cart = self.carts.get(customer_id)
        if cart and now >= cart.expires_at:
            del self.carts[customer_id]
            if cart.items:
                self.answers["abandoned"].append(
                    (
                        customer_id,
                        cart.expires_at,
                        len(cart.items),
                        cart.items.total(),
                        self.value(cart),
                    )
                )

    def value(self, cart: Cart | None):
        return (
            sum(
                self.products[product_id].price * quantity
                for product_id, quantity in cart.items.items()
            )
            if cart
            else 0
        )

    def is_customer(self, customer_id: int) -> bool:
        return (
            customer_id in self.accounts
            and self.accounts[customer_id].customer_info is not None
        )

    def stored_items(self, customer_id: int) -> Counter:
        return Counter(
            {
                product_id: quantity or 0
                for product_id, (quantity, _) in self.stored[customer_id].items()
                if product_id in self.products
            }
        )

    def stored_lines(self) -> list[tuple]:
        return [
            (customer_id, product_id, *line)
            for customer_id, lines in self.stored.items()
            for product_id, line in lines.items()
        ]

    def add(
        self, request: SimpleNamespace, product_id: int | None, quantity: int | None
    ) -> None:
        if product_id in self.products and 0 < (quantity or 0) <= sum(
            stock_row.inventory for stock_row in self.shelves[product_id]
        ):
            cart = self.carts.setdefault(
                request.customer_id, Cart(Counter(), request.ts)
            )
            cart.items[product_id] += quantity
            cart.expires_at = request.ts + TTL

    def cart_add(self, request, _):
        self.add(request, request.product_id, request.quantity)

    def cart_remove(self, request, cart):
        if request.product_id is None:
            self.carts.pop(request.customer_id, None)
            return "cleared", 0, None
        if cart is None:
            return "no_cart", 0, None
        if cart.items.pop(request.product_id, None) is None:
            return "no_item", len(cart.items), cart.expires_at
        cart.expires_at = request.ts + TTL
        return "removed", len(cart.items), cart.expires_at

    def cart_read(self, request, cart):
        origin = "live"
        if cart is None:
            cart = self.carts[request.customer_id] = Cart(
                self.stored_items(request.customer_id), request.ts + TTL
            )
            origin = "stored" if cart.items else "new"
        return origin, len(cart.items), self.value(cart)

    def cart_load(self, request, cart):
        n_items_before = len(cart.items) if cart else 0
        items = self.stored_items(request.customer_id)
        if items:
            cart = self.carts[request.customer_id] = Cart(items, request.ts + TTL)
        return (
            bool(items),
            n_items_before,
            len(cart.items) if cart else 0,
            self.value(cart),
        )

    def cart_sync(self, request, cart):
        if cart and self.is_customer(request.customer_id):
            lines = self.stored[request.customer_id]
            for product_id, quantity in cart.items.items():
                if product_id not in lines or (lines[product_id][0] or 0) != quantity:
                    lines[product_id] = (quantity, request.ts)

    def checkout(self, request, _):
        valid_selections = [
            item
            for item in request.selections or []
            if item and min(item["product_id"] or 0, item["quantity"] or 0) > 0
        ]
        for item in valid_selections:
            self.add(request, **item)
        cart = self.carts.get(request.customer_id)
        for product_id in (item["product_id"] for item in valid_selections):
            if (
                cart
                and product_id in cart.items
                and self.is_customer(request.customer_id)
            ):
                quantity, price, cart.expires_at = (
                    cart.items.pop(product_id),
                    self.products[product_id].price,
                    request.ts + TTL,
                )
                if quantity > 0:
                    self.answers["ordered"].append(
                        (
                            request.request_id,
                            product_id,
                            request.customer_id,
                            quantity,
                            price,
                            quantity * price,
                        )
                    )
                if quantity > 0 and self.uses_stock:
                    list(allocate_stock(self.shelves[product_id], quantity))

    def account_for(self, login: SimpleNamespace) -> int | None:
        username = (login.username or login.email or "").lower()
        email = (login.email or login.username or "").lower()
        matching_user_ids = (
            account.user_id
            for account in self.accounts.values()
            if account.password_hashed == login.password_hashed
            and (account.username.lower() == username or account.email.lower() == email)
        )
        return min(matching_user_ids, default=None) if username else None

    def replay_visits(self) -> dict[int, list[int]]:
        """Replay the full log with session checks. Return the authorized cart request IDs by login request ID."""
        sessions, visits = {}, {}
        for request in read_ordered_log(self.folder, "app_requests"):
            login, user_id = sessions.get(request.token, (None, None))
            is_active = login is not None and request.ts < login.ts + TTL
            if (
                request.op == "login"
                and request.token
                and (user_id := self.account_for(request)) is not None
            ):
                sessions[request.token], visits[request.request_id] = (
                    request,
                    user_id,
                ), []
            elif request.op == "logout" and is_active:
                del sessions[request.token]
                self.carts.pop(user_id, None)
            elif (
                request.op.startswith(("cart_", "checkout"))
                and is_active
                and request.customer_id == user_id
            ):
                visits[login.request_id].append(request.request_id)
                self.serve(request)
        return visits
