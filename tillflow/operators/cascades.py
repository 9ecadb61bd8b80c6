"""Bulk deletes and primary key updates (rekeys) that enforce CASCADE, SET NULL and RESTRICT foreign key actions.

A request identifies a row by `table_name` and `row_id`, and a rekey also has a `new_id`. Accepted requests become the
`parent_changes` to propagate, where a null `new_id` means a delete. All requests are validated against the original
snapshot, and prices are not recalculated.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from tillflow.functions.checks import any_of, first_matching_case, holds
from tillflow.model import rules
from tillflow.model.schema import primary_key
from tillflow.operators.integrity import get_row_identifier
from tillflow.operators.relational import join_aggregate, union_all
from tillflow.sources.scratch import materialize
from tillflow.sources.snapshots import Snapshot

# Target tables of logged delete and rekey calls, keyed by the suffix of the operation name.
TARGET_TABLES = {
    "user": "accounts",
    "order": "shop_orders",
    "product": "products",
    "discount": "discounts",
}

DELETE_OPS = (*(f"delete_{entity}" for entity in TARGET_TABLES), "delete_category")
REKEY_OPS = tuple(f"rekey_{entity}" for entity in TARGET_TABLES)
ID_ARGUMENTS = (
    *(f"{prefix}{entity}_id" for prefix in ("", "new_") for entity in TARGET_TABLES),
    "category_id",
)

ROW_KEY = ["table_name", "row_id"]


def parse_requests(calls: DataFrame) -> DataFrame:
    """Normalize the id arguments of delete and rekey calls into `table_name`, `row_id` and `new_id`."""
    tables = TARGET_TABLES | {"category": rules.CATEGORIES}

    def select_by_entity(values: dict[str, Column]) -> Column:
        entity = substring_index("op", "_", -1)
        return coalesce(
            *(when(entity == name, value) for name, value in values.items())
        )

    request_columns = {
        "table_name": select_by_entity(
            {entity: lit(table) for entity, table in tables.items()}
        ),
        "row_id": select_by_entity({entity: col(f"{entity}_id") for entity in tables}),
        "new_id": when(
            col("op").isin(*REKEY_OPS),
            select_by_entity(
                {entity: col(f"new_{entity}_id") for entity in TARGET_TABLES}
            ),
        ),
    }
    return calls.withColumns(request_columns).drop(*ID_ARGUMENTS)


def get_foreign_keys(table: str, parents: Collection[str]) -> list[rules.ForeignKey]:
    """Return the table's foreign keys to `parents`, treating its primary key as a cascading self-reference."""
    self_reference = rules.ForeignKey(
        table, primary_key(table), table, rules.CASCADE, rules.CASCADE
    )
    keys = (self_reference, *rules.FOREIGN_KEYS, *rules.CATEGORY_KEYS)
    return [key for key in keys if key.table == table and key.parent in parents]


def _get_referenced_rows(
    snapshot: Snapshot, keys: Iterable[rules.ForeignKey]
) -> DataFrame:
    return union_all(
        snapshot[key.table].select(lit(key.parent), key.column).toDF(*ROW_KEY)
        for key in keys
    ).distinct()


def _get_parent_rows(snapshot: Snapshot) -> DataFrame:
    """Return the keys of all rows that a request can target. A category exists if any row references it."""
    tables = dict.fromkeys(key.parent for key in rules.FOREIGN_KEYS)
    categories = _get_referenced_rows(snapshot, rules.CATEGORY_KEYS)
    return union_all(
        [
            *(snapshot[table].select(*get_row_identifier(table)) for table in tables),
            categories,
        ]
    )


def _with_constraint_flags(
    requests: DataFrame, snapshot: Snapshot, restrict_keys: Iterable[rules.ForeignKey]
) -> DataFrame:
    """Add `is_known` (the row exists), `is_restricted` (a RESTRICT key references it) and `is_taken` (`new_id` exists)."""
    requested_ids = requests.select(
        "table_name", explode(array("row_id", "new_id")).alias("row_id")
    ).distinct()
    existing_ids = materialize(
        join_aggregate(_get_parent_rows(snapshot), requested_ids, ROW_KEY, "left_semi")
    )
    restricted_ids = _get_referenced_rows(snapshot, restrict_keys)
    for flag, id_column, rows in [
        ("is_known", "row_id", existing_ids),
        ("is_taken", "new_id", existing_ids),
        (
            "is_restricted",
            "row_id",
            restricted_ids.join(existing_ids, ROW_KEY, "left_semi"),
        ),
    ]:
        flagged = rows.toDF("table_name", id_column).withColumn(flag, lit(True))
        requests = join_aggregate(
            requests, flagged, ["table_name", id_column]
        ).withColumn(flag, holds(col(flag)))
    return requests


def validate_deletes(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each existing row targeted directly or through its category, with outcome `deleted` or `blocked`."""
    is_category = col("table_name") == rules.CATEGORIES
    categories = (
        requests.where(is_category)
        .select(col("row_id").alias("category_id"))
        .distinct()
    )
    category_members = [
        join_aggregate(snapshot[key.table], categories, key.column, "left_semi").select(
            *get_row_identifier(key.table)
        )
        for key in rules.CATEGORY_KEYS
    ]
    targets = union_all(
        [requests.where(~is_category).select(*ROW_KEY), *category_members]
    ).distinct()
    targets = materialize(targets.withColumn("new_id", lit(None).cast("bigint")))
    flagged = _with_constraint_flags(
        targets,
        snapshot,
        [key for key in rules.FOREIGN_KEYS if key.on_delete is rules.RESTRICT],
    )
    outcome = first_matching_case(blocked=col("is_restricted")).otherwise("deleted")
    return flagged.where("is_known").select(*targets.columns, outcome.alias("outcome"))


def validate_rekeys(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add each rekey's `outcome`. Requests that conflict on an old or new id are all rejected."""
    validation_error = first_matching_case(
        missing_id=col("row_id").isNull() | col("new_id").isNull(),
        unknown_id=~col("is_known"),
        new_id_taken=col("is_taken"),
    )
    flagged = _with_constraint_flags(
        requests,
        snapshot,
        [key for key in rules.FOREIGN_KEYS if key.on_update is rules.RESTRICT],
    )
    flagged = materialize(flagged.withColumn("flaw", validation_error))
    candidates = flagged.where(col("flaw").isNull())
    for id_column in ("row_id", "new_id"):
        request_counts = candidates.groupBy("table_name", id_column).agg(
            count("*").alias(f"n_{id_column}")
        )
        flagged = join_aggregate(flagged, request_counts, ["table_name", id_column])
    rejection_reason = first_matching_case(
        conflict=greatest("n_row_id", "n_new_id") > 1, blocked=col("is_restricted")
    )
    return flagged.select(
        *requests.columns,
        coalesce("flaw", rejection_reason.otherwise("rekeyed")).alias("outcome"),
    )


class TableCascade:
    """Propagates deletes and rekeys from the `parents` tables to one table, which is unaffected if `keys` is empty."""

    def __init__(
        self,
        table: str,
        rows: DataFrame,
        parent_changes: DataFrame,
        parents: Collection[str],
    ):
        self.keys = [
            key
            for key in get_foreign_keys(table, parents)
            if {key.on_delete, key.on_update} != {rules.RESTRICT}
        ]
        self._table, self._columns = table, rows.columns
        for key in self.keys:
            parent_change = struct("new_id").alias(f"_fate_{key.column}")
            key_changes = parent_changes.where(col("table_name") == key.parent).select(
                col("row_id").alias(key.column), parent_change
            )
            rows = rows.join(key_changes, key.column, "left")
        self._rows = rows

    @staticmethod
    def _fate(key: rules.ForeignKey) -> Column:
        return col(f"_fate_{key.column}")

    def _new_value(self, key: rules.ForeignKey) -> Column:
        return (
            self._fate(key)["new_id"]
            if key.on_update is rules.CASCADE
            else lit(None).cast("bigint")
        )

    def _is_deleted(self) -> Column:
        parent_changes = [
            self._fate(key) for key in self.keys if key.on_delete is rules.CASCADE
        ]
        return any_of(
            change.isNotNull() & change["new_id"].isNull() for change in parent_changes
        )

    def next_rows(self) -> DataFrame:
        """Return the table with the deletes and key updates applied."""
        values = {
            key.column: when(self._fate(key).isNull(), col(key.column)).otherwise(
                self._new_value(key)
            )
            for key in self.keys
        }
        return (
            self._rows.where(~self._is_deleted())
            .withColumns(values)
            .select(self._columns)
        )

    def effects(self) -> DataFrame:
        """Return a change log with one record per deleted row and one per changed column of each remaining row."""

        def build_effect(column: str, effect_type: Column, value: Column) -> Column:
            return struct(
                lit(column).alias("column_name"),
                effect_type.alias("effect"),
                value.alias("new_value"),
            )

        def build_update_effect(key: rules.ForeignKey) -> Column:
            value = self._new_value(key)
            effect_type = first_matching_case(nulled=value.isNull()).otherwise(
                "rekeyed"
            )
            return when(
                self._fate(key).isNotNull(),
                build_effect(key.column, effect_type, value),
            )

        deletion = array(build_effect("", lit("deleted"), lit(None).cast("bigint")))
        effects = when(self._is_deleted(), deletion).otherwise(
            array_compact(array(*map(build_update_effect, self.keys)))
        )
        affected_rows = self._rows.where(
            any_of(self._fate(key).isNotNull() for key in self.keys)
        )
        return affected_rows.select(*get_row_identifier(self._table), inline(effects))
