"""Point-in-time id resolution for accounts, orders, products and discount codes across creates, deletes and rekeys.

Ids can change and be reused, so each row is tracked by `handle`, an immutable surrogate key. A `tenure` identifies
the period in which a row has one particular id. Foreign keys that are set to null on a rekey store the tenure, and
those that cascade store the handle. Both equal the original id for exported rows, so the snapshot needs no id
mapping on load.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    lower,
    max_by,
    nullif,
    struct,
    when,
)

from tillflow.functions.checks import first_matching_case, holds
from tillflow.model import rules
from tillflow.model.schema import primary_key
from tillflow.operators import cascades
from tillflow.operators.orders import get_order_outcome
from tillflow.operators.relational import join_aggregate, union_all
from tillflow.operators.sieve import BloomFilter
from tillflow.replay.ledger import (
    EXPORT_TURN,
    MAX_TURN,
    Ledger,
    filter_facts_by_keys,
    build_id_key,
    build_name_key,
    when_outcome_in,
)
from tillflow.replay.rekey_chains import RekeyChains
from tillflow.sources.scratch import materialize
from tillflow.sources.snapshots import Snapshot

# `until` is the turn at which the id stops being valid.
_IDENTITY_FIELD_TYPES = {"until": "bigint", "handle": "bigint", "tenure": "bigint"}

# Products and discount codes. Product facts also store the price and category.
CATALOGUE_LEDGER = Ledger(
    **_IDENTITY_FIELD_TYPES, price="decimal(10,2)", category_id="bigint"
)
CATALOGUE_FIELDS = ("price", "category_id")

# Accounts and orders. For an account id, `count` is the number of referencing orders and warehouses, which block
# deletes and rekeys. For a username or transaction id, it is the number of rows using that value.
PARTY_LEDGER = Ledger(
    **_IDENTITY_FIELD_TYPES,
    name_key="string",
    is_customer="boolean",
    is_employee="boolean",
    owner="bigint",
    billed="boolean",
)
PARTY_FIELDS = ("name_key", "is_customer", "is_employee", "owner", "billed")


def exists(lookup_col: str) -> Column:
    """Return whether the id looked up in `lookup_col` is in use at the row's turn."""
    return holds(col("turn") < col(lookup_col)["until"])


def get_lookup_field(lookup_col: str, field_name: str = "handle") -> Column:
    """Return a field of the lookup result, or null if the id is not in use at the row's turn."""
    return when(exists(lookup_col), col(lookup_col)[field_name])


def _generate_surrogate_id() -> Column:
    """Derive a handle or tenure from the row's turn, using a large negative offset to avoid real ids."""
    return col("turn") - MAX_TURN - MAX_TURN


def _old_key() -> Column:
    return build_id_key(col("table_name"), "row_id")


def _new_key() -> Column:
    return build_id_key(col("table_name"), "new_id")


def _transaction_key() -> Column:
    return build_name_key("transaction", lower("transaction_id"))


def _removal_outcome(blocked: Column) -> Column:
    is_rekey = col("op").isin(*cascades.REKEY_OPS)
    return first_matching_case(
        missing_id=col("row_id").isNull() | (is_rekey & col("new_id").isNull()),
        unknown_id=~exists("old"),
        new_id_taken=exists("new"),
        blocked=blocked,
        rekeyed=is_rekey,
    ).otherwise("deleted")


def _build_removal_facts(ledger: Ledger, fields: tuple[str, ...]) -> list[Column]:
    """Build the facts that release the old id on a delete or rekey, and copy a rekeyed row to its new id.

    Unknown ids are also marked as released, which saves an evaluation pass for later calls.
    """
    released_key = when(
        ~exists("new"), when_outcome_in(_old_key(), "deleted", "rekeyed", "unknown_id")
    )
    copied_fields = {
        name: when_outcome_in(col("old")[name], "rekeyed")
        for name in ("until", "handle", *fields)
    }
    return [
        ledger.fact(released_key, until=EXPORT_TURN),
        ledger.fact(
            when_outcome_in(_new_key(), "rekeyed"),
            tenure=_generate_surrogate_id(),
            **copied_fields,
        ),
    ]


def _build_rekey_chains(calls: DataFrame, fields: tuple[str, ...]) -> RekeyChains:
    removals = calls.where(col("op").isin(*cascades.DELETE_OPS, *cascades.REKEY_OPS))
    key_changes = removals.select(
        "turn", _old_key().alias("source"), _new_key().alias("target")
    )
    return RekeyChains(key_changes, carried=("until", "handle", *fields))


def _build_initial_fact(ledger: Ledger, table: str, **values) -> Column:
    row_id = col(primary_key(table))
    return ledger.fact(
        build_id_key(table, row_id),
        **{"until": MAX_TURN, "handle": row_id, "tenure": row_id} | values,
    )


def build_initial_catalogue_facts(
    snapshot: Snapshot, category_deletes: DataFrame, referenced_keys: DataFrame
) -> DataFrame:
    """Build facts for exported products and discount codes that a call references or a category delete removes."""
    first_deletes = category_deletes.groupBy("category_id").agg(
        F.min("turn").alias("until")
    )

    def build_table_facts(table: str, **values: Column) -> DataFrame:
        rows_with_expiry = join_aggregate(snapshot[table], first_deletes, "category_id")
        return CATALOGUE_LEDGER.record(
            rows_with_expiry,
            _build_initial_fact(
                CATALOGUE_LEDGER,
                table,
                until=coalesce("until", lit(MAX_TURN)),
                **values,
            ),
        )

    facts = build_table_facts(
        "products", price=col("price"), category_id=col("category_id")
    ).unionByName(build_table_facts("discounts"))
    has_category_delete = col("until") < MAX_TURN
    return facts.where(has_category_delete).unionByName(
        filter_facts_by_keys(facts.where(~has_category_delete), referenced_keys)
    )


def build_initial_party_facts(
    snapshot: Snapshot, referenced_keys: DataFrame
) -> DataFrame:
    """Build facts for the exported accounts, orders, usernames and transaction ids that a call references."""
    normalized_username = lower("username")
    role_flags = {
        f"is_{role}": col(f"{role}_info").isNotNull()
        for role in ("customer", "employee")
    }
    facts = [
        PARTY_LEDGER.record(
            snapshot["accounts"],
            _build_initial_fact(
                PARTY_LEDGER, "accounts", name_key=normalized_username, **role_flags
            ),
            PARTY_LEDGER.fact(build_name_key("username", normalized_username), count=1),
        ),
        PARTY_LEDGER.record(
            snapshot["shop_orders"],
            _build_initial_fact(PARTY_LEDGER, "shop_orders", owner=col("customer_id")),
            PARTY_LEDGER.fact(build_id_key("accounts", "customer_id"), count=1),
        ),
        PARTY_LEDGER.record(
            snapshot["warehouses"],
            PARTY_LEDGER.fact(build_id_key("accounts", "manager_id"), count=1),
        ),
        PARTY_LEDGER.record(
            snapshot["bills"], PARTY_LEDGER.fact(_transaction_key(), count=1)
        ),
        PARTY_LEDGER.record(
            snapshot["bills"].join(snapshot["shop_orders"], "order_id", "left_semi"),
            PARTY_LEDGER.fact(build_id_key("shop_orders", "order_id"), billed=True),
        ),
    ]
    return filter_facts_by_keys(union_all(facts), referenced_keys)


def with_next_category_delete(
    changes: DataFrame, category_deletes: DataFrame
) -> DataFrame:
    """Add `until` to each product upsert: the turn of its category's next delete, found by a reversed as-of lookup."""
    ledger = Ledger(until="bigint")
    negated_turn = {"turn": -col("turn")}
    category_key = build_id_key("category", "category_id")
    delete_facts = ledger.record(
        category_deletes.withColumns(negated_turn),
        ledger.fact(category_key, until=-col("turn")),
    )
    enriched = ledger.look_up(
        changes.withColumns(negated_turn), delete_facts, {"next": category_key}
    ).withColumns(negated_turn)
    upsert_values = {
        "until": coalesce("next.until", lit(MAX_TURN)),
        "category_id": col("category_id"),
    }
    is_upsert = col("op") == "put_product"
    return enriched.withColumns(
        {name: when(is_upsert, value) for name, value in upsert_values.items()}
    ).drop("next")


def resolve_catalogue_calls(
    changes: DataFrame, removals: DataFrame, initial_facts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Evaluate product upserts and price changes together with deletes and rekeys of products and discount codes."""
    op = col("op")
    outcome = (
        when(
            op == "put_product",
            coalesce(
                "flaw", first_matching_case(updated=exists("old")).otherwise("inserted")
            ),
        )
        .when(
            op == "set_price",
            coalesce(
                "flaw",
                first_matching_case(updated=exists("old")).otherwise("unknown_product"),
            ),
        )
        .otherwise(_removal_outcome(blocked=lit(False)))
    )
    surrogate_id = when_outcome_in(_generate_surrogate_id(), "inserted")
    values = {name: col(name) for name in ("until", *CATALOGUE_FIELDS)}
    # Recording a price for an unused id is safe: the next product to use that id overwrites it.
    is_valid_change = op.isin("put_product", "set_price") & col("flaw").isNull()
    change_fact = CATALOGUE_LEDGER.fact(
        when(is_valid_change, _old_key()),
        handle=surrogate_id,
        tenure=surrogate_id,
        **values,
    )
    calls = union_all(
        [
            changes.withColumns(
                {"table_name": lit("products"), "row_id": col("product_id")}
            ),
            removals,
        ]
    )
    writes = [change_fact, *_build_removal_facts(CATALOGUE_LEDGER, CATALOGUE_FIELDS)]
    chains = _build_rekey_chains(calls, CATALOGUE_FIELDS)
    evaluated, facts = CATALOGUE_LEDGER.settle(
        calls,
        initial_facts,
        {"old": _old_key(), "new": _new_key()},
        outcome,
        writes,
        chains,
    )
    return (
        evaluated.withColumn(
            "product_id", coalesce(surrogate_id, get_lookup_field("old"))
        ),
        facts,
    )


def get_product_end_turns(evaluated: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the end turn (`until`) of each product tenure ended by a delete, rekey or category delete."""
    tenure_starts = facts.where(col("key.space") == "products").select(
        "tenure", "turn", "until"
    )
    until = coalesce(
        when_outcome_in(col("turn"), "deleted", "rekeyed"),
        when_outcome_in(col("until"), "updated"),
    )
    tenure_updates = evaluated.where(col("table_name") == "products").select(
        "old.tenure", "turn", until
    )
    tenure_ends = (
        tenure_starts.union(tenure_updates)
        .dropna()
        .groupBy("tenure")
        .agg(max_by("until", "turn").alias("until"))
    )
    return tenure_ends.where(col("until") < MAX_TURN)


def party_lookup_keys() -> dict[str, Column]:
    """Return the lookup keys needed to evaluate sign-ups, orders, bills, deletes and rekeys."""
    return {
        "old": _old_key(),
        "new": _new_key(),
        "customer": build_id_key("accounts", "customer_id"),
        "employee": build_id_key("accounts", "employee_id"),
        "rivals": coalesce(build_name_key("username", "name_key"), _transaction_key()),
    }


def resolve_party_calls(
    calls: DataFrame, initial_facts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Evaluate sign-ups, orders and bills together with deletes and rekeys of accounts and orders.

    These calls are mutually dependent: an order requires its customer to exist and blocks that customer's deletion,
    and a bill does the same for its order. `row_id` is the reserved id for a sign-up or order, and the order id for
    a bill.
    """
    op = col("op")
    is_duplicate = col("rivals.count") > 0
    create_outcome = first_matching_case(id_taken=exists("old")).otherwise("created")
    order_outcome = get_order_outcome(
        known_customer=holds(get_lookup_field("customer", "is_customer")),
        known_employee=holds(get_lookup_field("employee", "is_employee")),
    )
    bill_outcome = first_matching_case(
        unknown_order=~exists("old"), duplicate=is_duplicate
    ).otherwise("inserted")
    outcome = (
        when(
            op == "create_user",
            coalesce(
                "gap",
                first_matching_case(username_taken=is_duplicate),
                "flaw",
                create_outcome,
            ),
        )
        .when(
            op == "create_order",
            coalesce(nullif(order_outcome, lit("created")), create_outcome),
        )
        .when(op == "insert_bill", coalesce("flaw", bill_outcome))
        .otherwise(
            _removal_outcome(
                blocked=(col("old.count") > 0)
                | ((op == "delete_order") & col("old.billed"))
            )
        )
    )
    role = col("user_role")
    writes = [
        PARTY_LEDGER.fact(
            when_outcome_in(_old_key(), "created"),
            until=MAX_TURN,
            handle=_generate_surrogate_id(),
            tenure=_generate_surrogate_id(),
            name_key=col("name_key"),
            is_customer=role == "Customer",
            is_employee=role == "Employee",
            owner=col("customer_id"),
        ),
        PARTY_LEDGER.fact(when_outcome_in(_old_key(), "inserted"), billed=True),
        PARTY_LEDGER.fact(when_outcome_in(_old_key(), "rekeyed"), billed=False),
        PARTY_LEDGER.fact(
            when_outcome_in(party_lookup_keys()["rivals"], "created", "inserted"),
            count=1,
        ),
        PARTY_LEDGER.fact(
            when_outcome_in(party_lookup_keys()["customer"], "created"), count=1
        ),
        PARTY_LEDGER.fact(
            when_outcome_in(build_name_key("username", "old.name_key"), "deleted"),
            count=-1,
        ),
        PARTY_LEDGER.fact(
            when_outcome_in(build_id_key("accounts", "old.owner"), "deleted"), count=-1
        ),
        *_build_removal_facts(PARTY_LEDGER, PARTY_FIELDS),
    ]
    evaluated, facts = PARTY_LEDGER.settle(
        calls,
        initial_facts,
        party_lookup_keys(),
        outcome,
        writes,
        _build_rekey_chains(calls, PARTY_FIELDS),
    )
    return (
        evaluated.withColumn(
            "handle",
            coalesce(
                when_outcome_in(_generate_surrogate_id(), "created"),
                get_lookup_field("old"),
            ),
        ),
        facts,
    )


def build_final_id_mapping(facts: DataFrame) -> DataFrame:
    """Map each tenure to its handle and `final_id`, which is null if the tenure ends during the replay."""

    def last_non_null(col_name: str) -> Column:
        return max_by(col_name, when(col(col_name).isNotNull(), col("turn")))

    active_tenures = facts.groupBy("key").agg(
        when(last_non_null("until") == MAX_TURN, last_non_null("tenure")).alias(
            "holder"
        )
    )
    final_id = when(col("holder") == col("tenure"), col("key.id"))
    tenures = join_aggregate(facts.dropna(subset="tenure"), active_tenures, "key")
    return tenures.select(
        col("key.space").alias("table_name"),
        "handle",
        "tenure",
        final_id.alias("final_id"),
    )


class FinalIdResolver:
    """Resolves handles and tenures to final ids using the output of `build_final_id_mapping`.

    Most already equal their final id and skip the join.
    """

    def __init__(self, id_mapping: DataFrame):
        id_mapping = materialize(id_mapping)
        surrogate_cols = ("handle", "tenure")
        exploded = id_mapping.select(
            "table_name", explode(array(*surrogate_cols)).alias("token"), "final_id"
        )
        self._moved = BloomFilter.of(
            exploded.where(~equal_null("token", "final_id")).drop("final_id")
        )
        self._ends = materialize(
            self._moved.split(
                id_mapping, *([col("table_name"), col(name)] for name in surrogate_cols)
            )[0]
        )

    def put_into(self, table: str, df: DataFrame) -> DataFrame:
        """Replace handles and tenures with final ids, dropping the row or nulling the key if its parent is gone."""
        foreign_keys = [
            key
            for key in cascades.get_foreign_keys(table, cascades.TARGET_TABLES.values())
            if key.column in df.columns
        ]
        candidates, unchanged = self._moved.split(
            df, *([lit(key.parent), col(key.column)] for key in foreign_keys)
        )
        return unchanged.unionByName(reduce(self._follow, foreign_keys, candidates))

    def _follow(self, df: DataFrame, foreign_key: rules.ForeignKey) -> DataFrame:
        surrogate_col = (
            "tenure" if foreign_key.on_update is rules.SET_NULL else "handle"
        )
        parents = self._ends.where(col("table_name") == foreign_key.parent).groupBy(
            col(surrogate_col).alias(foreign_key.column)
        )
        df = join_aggregate(
            df,
            parents.agg(struct(F.max("final_id").alias("id")).alias("end")),
            foreign_key.column,
        )
        resolved = col("end")
        if foreign_key.on_delete is rules.CASCADE:
            df = df.where(resolved.isNull() | resolved["id"].isNotNull())
        return df.withColumn(
            foreign_key.column,
            when(resolved.isNull(), col(foreign_key.column)).otherwise(resolved["id"]),
        ).drop("end")
