"""Job output as snapshots: sets of Parquet tables that are committed atomically.

Each run writes its tables to a new version folder and then adds a manifest that lists them. Readers use the
latest version that has a manifest, so an interrupted run has no visible effect and can safely be retried.
Nothing is overwritten or deleted. Unchanged tables are referenced at their existing paths.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Self
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.folders import Folder
from tillflow.sources.scratch import new_scratch_path

MANIFEST = "_manifest.json"
VERSION_PATTERN = "v" + "[0-9]" * 8 + "-*"

# A table is compacted with a full rewrite once it has accumulated more than this many upserts.
MAX_UPSERTS = 8

# Once this many appended parts are in the same tier, they are compacted into one part in the next tier.
MERGED_APPENDS = 8

# Independent tables are written concurrently, so that one table's straggler tasks don't leave the cluster idle.
CONCURRENT_WRITES = 6


@dataclass(frozen=True)
class Append:
    """Append rows to a table without rewriting its existing rows. The new rows may widen its numeric types."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Delete a table's rows that match `keys` and insert `rows`, without rewriting the other rows.

    If `keys` is a list of column names, the key values are taken from `rows`.
    """

    rows: DataFrame
    keys: DataFrame | list[str]


@dataclass(frozen=True)
class CreateEmpty:
    """Create an empty table."""

    schema: str

    @classmethod
    def like(cls, rows: DataFrame) -> CreateEmpty:
        """Return a change that creates an empty table with the schema of `rows`."""
        return cls(serialize_schema(rows))


@dataclass(frozen=True)
class SchemaProjection:
    """Read the files of a table already written by the draft using a different schema. Missing columns are null."""

    table: str
    schema: str


# A plain DataFrame replaces the entire table, and None drops it from the snapshot.
Change = DataFrame | Append | Upsert | CreateEmpty | SchemaProjection | None


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of named tables, with metadata (`notes`) from the run that created it.

    `tables` maps each name to its `schema`, the Parquet `paths` that hold its rows, and the `upserts` to apply
    to them in order.
    """

    spark: SparkSession
    tables: Mapping[str, dict] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def version(cls, spark: SparkSession, folder: str, version: str) -> Self:
        """Load a specific committed version from an output folder."""
        return cls(
            spark,
            **json.loads(Folder(spark, folder).read_text(f"{version}/{MANIFEST}")),
        )

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Self | None:
        """Load the latest committed version from an output folder, or return None if there is none."""
        root = Folder(spark, folder)
        for version in reversed(root.names(VERSION_PATTERN)):
            if root.has(f"{version}/{MANIFEST}"):
                return cls.version(spark, folder, version)
        return None

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        table = self.tables[name]
        rows = self.spark.read.schema(table["schema"]).parquet(*table["paths"])
        for upsert in table.get("upserts", []):
            keys = self.spark.read.schema(upsert["key_schema"]).parquet(upsert["keys"])
            updates = self.spark.read.schema(table["schema"]).parquet(upsert["rows"])
            rows = upsert_by_keys(rows, keys, updates)
        return rows

    def draft(self, output_dir: str | None) -> Draft[Self]:
        """Start the next snapshot. Without `output_dir`, it is kept in scratch storage until the application exits."""
        return Draft(
            self, Folder(self.spark, output_dir or new_scratch_path(self.spark))
        )

    def publish(self, output_dir: str | None, **changes: Change) -> Self:
        """Write and commit the next snapshot in one step."""
        return self.draft(output_dir).commit(**changes)


class Draft[S: Snapshot]:
    """A snapshot being written, invisible to readers until `commit`."""

    def __init__(self, base: S, folder: Folder):
        existing_versions = folder.names(VERSION_PATTERN)
        version_number = int(existing_versions[-1][1:9]) + 1 if existing_versions else 1
        self.version = f"v{version_number:08d}-{uuid4().hex[:8]}"
        self.notes: dict[str, Any] = {}
        self._base = base
        self._folder = folder
        self._tables = dict(base.tables)

    def path(self, name: str) -> str:
        """Return a path in the draft's version folder, for output that is not a Parquet table."""
        return self._folder / f"{self.version}/{name}"

    def write(self, name: str, change: Change) -> DataFrame:
        """Write a change immediately and read the table back, so that derived results match the stored data."""
        self._apply(name, change)
        return self._read(name)

    def commit(self, **changes: Change) -> S:
        """Write the remaining tables and atomically publish the snapshot."""
        spark = self._base.spark
        run_concurrently(
            spark,
            (partial(self._apply, name, change) for name, change in changes.items()),
        )
        manifest = {"tables": self._tables, "notes": self.notes}
        self._folder.create_text(
            f"{self.version}/{MANIFEST}", json.dumps(manifest, indent=1)
        )
        return type(self._base)(spark, **manifest)

    def _apply(self, name: str, change: Change) -> None:
        table_metadata = self._tables.get(name, {})
        upserts = table_metadata.get("upserts", [])
        match change:
            case None:
                self._tables.pop(name, None)
            case CreateEmpty(schema):
                self._tables[name] = {"schema": schema, "paths": []}
            case SchemaProjection(table, schema):
                self._tables[name] = self._tables[table] | {
                    "schema": " ".join(schema.split())
                }
            case Append(rows) | Upsert(rows) if not table_metadata.get("paths"):
                self._apply(name, rows)
            case Append(rows) if upserts:
                self._apply(name, self._read(name).unionByName(rows))
            case Append(rows):
                self._append(name, table_metadata, rows)
            case Upsert(rows, keys):
                upserts = [*upserts, self._save_upsert(name, rows, keys)]
                self._tables[name] = table_metadata | {
                    "schema": serialize_schema(rows),
                    "upserts": upserts,
                }
                if len(upserts) > MAX_UPSERTS:
                    self._apply(name, self._read(name))
            case rows:
                self._tables[name] = {
                    "schema": serialize_schema(rows),
                    "paths": [self._save(name, rows)],
                }

    def _append(self, name: str, earlier: dict, rows: DataFrame) -> None:
        """Append rows with tiered compaction, so the part count grows logarithmically with the number of appends."""
        n_appends = earlier.get("n_appends", 0) + 1
        schema = serialize_schema(rows)
        paths = earlier["paths"]
        n_retained_parts, counter = len(paths), n_appends
        while counter % MERGED_APPENDS == 0:
            n_retained_parts = n_retained_parts - (MERGED_APPENDS - 1)
            counter = counter // MERGED_APPENDS
        if n_retained_parts < len(paths):
            rows = (
                self._base.spark.read.schema(schema)
                .parquet(*paths[n_retained_parts:])
                .unionByName(rows)
            )
        paths = [*paths[:n_retained_parts], self._save(name, rows)]
        self._tables[name] = {"schema": schema, "paths": paths, "n_appends": n_appends}

    def _read(self, name: str) -> DataFrame:
        return Snapshot(self._base.spark, self._tables)[name]

    def _save_upsert(
        self, name: str, rows: DataFrame, keys: DataFrame | list[str]
    ) -> dict[str, str]:
        path = self._save(f"{name}.upsert", rows)
        if isinstance(keys, list):
            return {
                "rows": path,
                "keys": path,
                "key_schema": serialize_schema(rows.select(keys)),
            }
        return {
            "rows": path,
            "keys": self._save(f"{name}.keys", keys),
            "key_schema": serialize_schema(keys),
        }

    def _save(self, name: str, rows: DataFrame) -> str:
        path = self.path(f"{name}.parquet")
        rows.write.parquet(path)
        return path


def upsert_by_keys(table: DataFrame, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Return `table` with the rows matching `keys` removed and `rows` appended."""
    return (
        table.join(keys, keys.columns, "left_anti")
        .select(table.columns)
        .unionByName(rows)
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def serialize_schema(rows: DataFrame) -> str:
    """Return the schema of `rows` as a DDL string that Spark readers accept."""
    return ", ".join(f"{name} {data_type}" for name, data_type in rows.dtypes)
