"""The shop's tables and logs, read with their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.model.schema import CATEGORY_SCHEMAS, SCHEMAS, primary_key
from tillflow.session import apply_defaults
from tillflow.sources.folders import Folder
from tillflow.sources.snapshots import Append, Change, Draft, Snapshot

# Changes that drop the tables containing password hashes, so that a snapshot does not even reference them.
DROP_CREDENTIAL_TABLES = dict.fromkeys(["accounts", "app_requests", "db_calls"])

# Maps each log to the table that tracks the ids of its processed entries, whether applied or rejected.
APPLIED_TABLE_BY_LOG = {"db_calls": "applied_calls", "app_requests": "applied_requests"}


def get_distinct_log_entries(
    log: DataFrame, ops: str | Sequence[str] | None, *columns: str
) -> DataFrame:
    """Return the deduplicated entries for `ops`, with their id, `ts`, `op` and `columns`. None selects every op.

    Logs deliver some rows twice. Duplicates match in every column, so it is safe to drop them after the projection.
    """
    if ops is not None:
        log = log.where(col("op").isin([ops] if isinstance(ops, str) else list(ops)))
    return log.select(log.columns[0], "ts", "op", *columns).distinct()


@dataclass(frozen=True)
class Shop(Snapshot):
    """A consistent snapshot of the shop. `shop["products"]` reads a table."""

    input_dir: str | None = None

    def draft(self, output_dir: str | None) -> Draft[Self]:
        if (
            output_dir is not None
            and Folder(self.spark, output_dir).path == self.input_dir
        ):
            raise ValueError(
                "the output folder must differ from the input, or a rerun would apply the log twice"
            )
        return super().draft(output_dir)

    def calls(self, ops: str | Sequence[str] | None, *columns: str) -> DataFrame:
        """Return the deduplicated database calls for the given ops."""
        return get_distinct_log_entries(self["db_calls"], ops, *columns)

    def requests(self, ops: str | Sequence[str] | None, *columns: str) -> DataFrame:
        """Return the deduplicated storefront requests for the given ops."""
        return get_distinct_log_entries(self["app_requests"], ops, *columns)

    def new_calls(self, ops: str | Sequence[str] | None, *columns: str) -> DataFrame:
        """Return the deduplicated database calls for the given ops that have not yet been applied to this shop."""
        return self.unapplied("db_calls", self.calls(ops, *columns))

    def unapplied(self, log_name: str, entries: DataFrame) -> DataFrame:
        """Return the entries of the given log whose ids no previous job has recorded with `mark_applied`."""
        if APPLIED_TABLE_BY_LOG[log_name] not in self:
            return entries
        return entries.join(
            self[APPLIED_TABLE_BY_LOG[log_name]], primary_key(log_name), "left_anti"
        ).select(entries.columns)

    def without_derived_tables(self) -> dict[str, Change]:
        """Return changes that drop the derived tables of previous jobs, for use by a job that makes them stale.

        Order totals are retained, as a restored total may not be derivable from order lines. The job must keep them
        up to date itself.
        """
        return dict.fromkeys(
            self.tables.keys()
            - {*SCHEMAS, *APPLIED_TABLE_BY_LOG.values(), "order_totals"}
        )


def mark_applied(entries: DataFrame, log_name: str = "db_calls") -> dict[str, Change]:
    """Return the change that marks log entries as processed, so that downstream jobs skip them."""
    return {
        APPLIED_TABLE_BY_LOG[log_name]: Append(entries.select(primary_key(log_name)))
    }


def empty_shop(spark: SparkSession) -> Shop:
    """Return a shop with empty tables and logs."""
    tables = {
        name: {"schema": " ".join(schema.split()), "paths": []}
        for name, schema in SCHEMAS.items()
    }
    return Shop(apply_defaults(spark), tables)


def open_shop(spark: SparkSession, input_dir: str) -> Shop:
    """Open an export (one `<table>.parquet` per table) or the output folder of a previous job."""
    folder = Folder(spark, input_dir)
    declared_tables = empty_shop(spark).tables
    exported_names = (
        name
        for name in declared_tables
        if name not in CATEGORY_SCHEMAS or folder.has(f"{name}.parquet")
    )
    exported_tables = declared_tables | {
        name: declared_tables[name] | {"paths": [folder / f"{name}.parquet"]}
        for name in exported_names
    }
    return replace(
        Shop.latest(spark, input_dir) or Shop(spark, exported_tables),
        input_dir=folder.path,
    )
