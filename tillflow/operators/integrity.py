"""Data quality checks that validate full tables against the shop's declared constraints."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    sort_array,
    struct,
    to_json,
    when,
)

from tillflow.functions.checks import (
    any_of,
    is_in_enum,
    is_out_of_range,
    normalize_enum,
)
from tillflow.model import rules
from tillflow.model.schema import TABLE_SCHEMAS, primary_key
from tillflow.operators.relational import join_aggregate, union_all
from tillflow.sources.scratch import materialize
from tillflow.sources.snapshots import Snapshot


def get_row_identifier(table: str) -> list[Column]:
    """Return the `table_name` and `row_id` columns that identify a row in a multi-table report."""
    return [lit(table).alias("table_name"), col(primary_key(table)).alias("row_id")]


def _iter_row_rules(table: str) -> Iterator[tuple[str, str, Column]]:
    """Yield (column, rule name, violation condition) for each of a table's row-level rules."""
    for column, max_length in rules.MAX_LENGTHS.get(table, {}).items():
        yield column, "length", length(column) > max_length
    for column, bounds in rules.RANGES.get(table, {}).items():
        yield column, "check", is_out_of_range(col(column), bounds)
    for column, allowed_values in rules.ENUMS.get(table, {}).items():
        yield column, "enum", ~is_in_enum(column, *allowed_values)


def find_row_rule_violations(snapshot: Snapshot) -> DataFrame:
    """Find values that violate a length, check or enum rule, scanning each table once. Nulls always pass."""

    def build_violation(column: str, rule: str) -> Column:
        return struct(
            lit(column.split(".")[-1]).alias("column_name"),
            lit(rule).alias("rule_name"),
        )

    def find_table_violations(table: str) -> DataFrame:
        violations = [
            when(is_violated, build_violation(column, rule))
            for column, rule, is_violated in _iter_row_rules(table)
        ]
        invalid_df = snapshot[table].where(
            any_of(is_violated for *_, is_violated in _iter_row_rules(table))
        )
        return invalid_df.select(
            *get_row_identifier(table), inline(array_compact(array(*violations)))
        )

    return union_all(map(find_table_violations, TABLE_SCHEMAS))


def repeated_keys(snapshot: Snapshot) -> DataFrame:
    """Find duplicate business keys. Keys that contain a null are never treated as duplicates."""

    def find_duplicate_keys(table: str, columns: tuple[str, ...]) -> DataFrame:
        df = snapshot[table].dropna(subset=list(columns))
        id_column = primary_key(table)
        lowercase_keys = {
            name: lower(name)
            for name, data_type in df.dtypes
            if name in columns and data_type == "string"
        }
        aggregates = [
            count("*").alias("n_rows"),
            F.min(id_column).alias("first_id"),
            F.max(id_column).alias("last_id"),
        ]
        duplicates = (
            df.withColumns(lowercase_keys)
            .groupBy(*columns)
            .agg(*aggregates)
            .where(col("n_rows") > 1)
        )
        label_columns = [
            lit(table).alias("table_name"),
            concat_ws(",", *columns).alias("key_value"),
        ]
        return duplicates.select(*label_columns, "n_rows", "first_id", "last_id")

    return union_all(
        find_duplicate_keys(table, columns)
        for table, columns in rules.BUSINESS_KEYS.items()
    )


def orphans(snapshot: Snapshot) -> DataFrame:
    """Find foreign key references with no matching parent row. Null foreign keys are allowed.

    Only distinct references are shuffled, in a single aggregation with the parent keys. The few unmatched keys are
    materialized, then joined back to the referencing rows in a second scan.
    """
    parents = list(dict.fromkeys((fk.parent, fk.record) for fk in rules.FOREIGN_KEYS))

    def build_reference(fk: rules.ForeignKey) -> Column:
        parent_index = lit(parents.index((fk.parent, fk.record))).alias("parent")
        return struct(
            parent_index,
            lit(fk.column).alias("column_name"),
            col(fk.column).alias("missing_id"),
        )

    def get_references(table: str) -> DataFrame:
        reference_array = array(
            *(build_reference(fk) for fk in rules.FOREIGN_KEYS if fk.table == table)
        )
        return (
            snapshot[table]
            .select(*get_row_identifier(table), inline(reference_array))
            .dropna(subset="missing_id")
        )

    def get_parent_ids(table: str, record_column: str | None) -> DataFrame:
        df = (
            snapshot[table]
            if record_column is None
            else snapshot[table].where(col(record_column).isNotNull())
        )
        return df.select(
            lit(parents.index((table, record_column))), primary_key(table), lit(True)
        )

    join_keys = ["parent", "missing_id"]
    references = union_all(
        map(get_references, dict.fromkeys(fk.table for fk in rules.FOREIGN_KEYS))
    )
    key_dfs = [
        references.select(*join_keys, lit(False)),
        *(get_parent_ids(*parent) for parent in parents),
    ]
    grouped_keys = union_all(df.toDF(*join_keys, "exists") for df in key_dfs).groupBy(
        *join_keys
    )
    missing_keys = materialize(
        grouped_keys.agg(bool_or("exists").alias("exists")).where(~col("exists"))
    )
    return references.join(missing_keys, join_keys, "left_semi").select(
        "table_name", "row_id", "column_name", "missing_id"
    )


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find the not-null, primary key, unique entry and category foreign key violations that unvalidated inserts allow.

    Every table must have `origin` and `row_id` columns, which identify its rows in the report.
    """

    def build_violations(
        table: str, df: DataFrame, rule: str, column: Column | str
    ) -> DataFrame:
        report_df = df.select(lit(table), "origin", "row_id", lit(rule), lit(column))
        return report_df.toDF(
            "table_name", "origin", "row_id", "rule_name", "column_name"
        )

    duplicate_entries = _find_duplicates(tables["customer_products"], rules.ENTRY_KEY)
    violations = [
        build_violations(
            "customer_products", duplicate_entries, "unique", rules.ENTRY_KEY[-1]
        )
    ]
    for table, df in tables.items():
        violations.append(
            build_violations(
                table, df, "not_null", explode(_get_null_required_columns(table))
            )
        )
        violations.append(
            build_violations(
                table,
                _find_duplicates(df, [primary_key(table)]),
                "primary_key",
                primary_key(table),
            )
        )
    for fk in rules.CATEGORY_KEYS:
        unmatched_df = (
            tables[fk.table]
            .dropna(subset=fk.column)
            .join(tables[fk.parent], fk.column, "left_anti")
        )
        violations.append(
            build_violations(fk.table, unmatched_df, "foreign_key", fk.column)
        )
    return union_all(violations)


def _get_null_required_columns(table: str) -> Column:
    """Return an array of the unqualified names of required columns that are null in a row."""
    required_when = {
        column: col(column.split(".")[0]).isNotNull() if "." in column else lit(True)
        for column in (primary_key(table), *rules.REQUIRED_COLUMNS[table])
    }
    if table == "customer_products":
        required_when["entry_date"] = col("kind").isin(*rules.TIMESTAMPED_ENTRY_KINDS)
    names = (
        when(is_required & col(column).isNull(), column.split(".")[-1])
        for column, is_required in required_when.items()
    )
    return array_compact(array(*names))


def _find_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. Keys that contain a null are never treated as duplicates."""
    return join_aggregate(
        df, df.groupBy(*key).count().where(col("count") > 1), key, "left_semi"
    )


def find_invalid_rows(snapshot: Snapshot) -> DataFrame:
    """Return one record per row that violates a row-level rule or foreign key, listing violations in `broken_rules`."""
    violations = union_all(
        [
            find_row_rule_violations(snapshot),
            orphans(snapshot).withColumn("rule_name", lit("foreign_key")),
        ]
    )
    violated_rules = sort_array(collect_list(struct("column_name", "rule_name")))
    return violations.groupBy("table_name", "row_id").agg(
        violated_rules.alias("broken_rules")
    )


def _get_table_violations(table: str, violations: DataFrame) -> DataFrame:
    return violations.where(col("table_name") == table).select(
        col("row_id").alias(primary_key(table)), "broken_rules"
    )


def get_valid_rows(table: str, df: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the rows of a table that have no violations."""
    return df.join(
        _get_table_violations(table, violations), primary_key(table), "left_anti"
    )


def build_quarantine_rows(
    table: str, df: DataFrame, violations: DataFrame
) -> DataFrame:
    """Return a table's invalid rows, each serialized as a JSON `record` alongside the rules it violates."""
    invalid_df = df.join(_get_table_violations(table, violations), primary_key(table))
    record = to_json(
        struct(*df.columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return invalid_df.select(
        *get_row_identifier(table), "broken_rules", record.alias("record")
    )


def needs_enum_normalization(table: str) -> Column:
    """Return whether any of the row's enum values differs from its canonical spelling."""
    return any_of(
        ~col(column).isin(*allowed_values)
        for column, allowed_values in rules.ENUMS.get(table, {}).items()
    )


def normalize_enums(table: str, df: DataFrame) -> DataFrame:
    """Normalize enum values to their canonical spelling. Unrecognized values are left unchanged."""
    for column, allowed_values in rules.ENUMS.get(table, {}).items():
        value = coalesce(normalize_enum(column, allowed_values), column)
        root_column, _, field = column.partition(".")
        df = df.withColumn(
            root_column, col(root_column).withField(field, value) if field else value
        )
    return df
