"""Keyed state changes (facts) ordered by log position (`turn`), with as-of lookups."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    bit_or,
    broadcast,
    col,
    concat,
    equal_null,
    explode,
    inline,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from tillflow.functions.checks import any_of
from tillflow.operators.relational import join_aggregate, union_all
from tillflow.operators.sieve import (
    BROADCAST_WORDS,
    BloomFilter,
    get_bit_mask,
    filter_by_keys,
)
from tillflow.operators.timeline import Timeline, latest, running_sum
from tillflow.sources.scratch import materialize

# Sentinel turns: one for rows in the exported snapshot, and an upper bound that no log reaches.
EXPORT_TURN = 0
MAX_TURN = 2**62

# Typical logs converge within this many passes.
PLAIN_PASSES = 4

# All key namespaces share one schema, so a single sort serves all of a call's lookups.
_KEY_FIELDS = {
    "id": "bigint",
    "second_id": "bigint",
    "name": "string",
    "space": "string",
}


def build_id_key(namespace: str | Column, *ids: Column | str) -> Column:
    """Build a namespaced key from one or two ids. The key is null if any id is null."""
    return _key(
        space=lit(namespace),
        **dict(zip(("id", "second_id")[: len(ids)], ids, strict=True)),
    )


def build_name_key(namespace: str, name: Column | str) -> Column:
    """Build a namespaced key from a name. The key is null if the name is null."""
    return _key(space=lit(namespace), name=name)


def _key(**key_parts: Column | str) -> Column:
    key_cols = {
        name: col(part) if isinstance(part, str) else part
        for name, part in key_parts.items()
    }
    fields = (
        lit(key_cols.get(name)).cast(data_type).alias(name)
        for name, data_type in _KEY_FIELDS.items()
    )
    return when(~any_of(part.isNull() for part in key_cols.values()), struct(*fields))


def when_outcome_in(value: Column, *outcomes: str) -> Column:
    """Return `value` if the call's outcome is in `outcomes`, otherwise null."""
    return when(col("outcome").isin(*outcomes), value)


@dataclass(frozen=True)
class TurnBitmap:
    """A set of turns stored as a bitmap with 64 turns per row.

    It is small enough to broadcast even for a long log, which avoids shuffling the log's wide rows.
    """

    words: DataFrame
    is_empty: bool

    @classmethod
    def of(cls, df: DataFrame) -> TurnBitmap:
        """Build a bitmap from the `turn` column of `df`."""
        turn = col("turn")
        by_word = df.groupBy(shiftright(turn, 6).alias("_word"))
        words = materialize(by_word.agg(bit_or(get_bit_mask(turn)).alias("_bits")))
        n_words = words.count()
        return cls(
            broadcast(words) if n_words <= BROADCAST_WORDS else words, n_words == 0
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose turn is in the bitmap."""
        return self._join(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose turn is not in the bitmap."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        turn = col("turn")
        is_member = (shiftright(turn, 6) == col("_word")) & (
            get_bit_mask(turn).bitwiseAND(col("_bits")) != 0
        )
        return df.join(self.words, is_member, how)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A materialized base table plus replacement rows, merged by turn on read. Only the replacements are rewritten."""

    original: DataFrame
    newer: DataFrame | None = None
    turns: TurnBitmap | None = None

    def rows(self) -> DataFrame:
        """Return the base table with all replacements applied."""
        return (
            self.original
            if self.newer is None
            else self.turns.outside(self.original).unionByName(self.newer)
        )

    def replacing(self, turns: TurnBitmap, updates: DataFrame) -> MergeOnReadTable:
        """Return a table with the rows at `turns` replaced by `updates`, which must be at those same turns."""
        if self.newer is not None:
            updates = materialize(turns.outside(self.newer).unionByName(updates))
            turns = TurnBitmap.of(updates)
        return MergeOnReadTable(self.original, updates, turns)


class Ledger:
    """Defines a fact schema and the operations to record and query facts.

    Each fact has a key and a turn. The fields it sets stay in effect until a later fact overwrites them, and its
    `count`, if any, is added to the key's running total.
    """

    def __init__(self, **field_types: str):
        self._fields = field_types | {"count": "bigint"}

    def fact(self, key: Column, **values) -> Column:
        """Build a fact struct. Facts with a null key are dropped when recorded."""
        fields = (
            lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in self._fields.items()
        )
        return struct(key.alias("key"), *fields)

    def record(self, df: DataFrame, *facts: Column) -> DataFrame:
        """Emit the facts for each row at its `turn`, or at `EXPORT_TURN` if `df` has no such column."""
        turn = (
            col("turn")
            if "turn" in df.columns
            else lit(EXPORT_TURN).cast("bigint").alias("turn")
        )
        return df.select(turn, inline(array(*facts))).dropna(subset="key")

    def condense(self, facts: DataFrame) -> DataFrame:
        """Aggregate to one fact per key and turn, then materialize. A hot key can have many facts at `EXPORT_TURN`."""
        agg_exprs = (
            (F.sum if name == "count" else F.max)(name).alias(name)
            for name in self._fields
        )
        return materialize(facts.groupBy("turn", "key").agg(*agg_exprs))

    def look_up(
        self,
        df: DataFrame,
        facts: DataFrame,
        keys: Mapping[str, Column],
        row_id_cols: Sequence[str] = ("turn",),
    ) -> DataFrame:
        """As-of join `df` to `facts`, adding one struct per named key with its state just before the row's `turn`."""
        lookups = df.select(
            *row_id_cols, posexplode(array(*keys.values())).alias("slot", "key")
        )
        events = union_all([facts, lookups.dropna(subset="key")]).withColumn(
            "is_fact", col("slot").isNull()
        )
        running_aggs = {
            name: (running_sum if name == "count" else latest)(col(name))
            for name in self._fields
        }
        # Spark sorts by plain columns much faster than by a struct.
        timeline = Timeline.of(
            events.select("*", "key.*").drop("key"),
            list(_KEY_FIELDS),
            ["turn", "is_fact"],
        )
        lookup_results = timeline.running(**running_aggs).rows().where(~col("is_fact"))
        pivoted = lookup_results.groupBy(*row_id_cols).agg(
            *(
                any_value(when(col("slot") == slot, struct(*self._fields)), True).alias(
                    name
                )
                for slot, name in enumerate(keys)
            )
        )
        return df.drop(*keys).join(pivoted, list(row_id_cols), "left")

    def settle(
        self,
        calls: DataFrame,
        initial_facts: DataFrame,
        reads: Mapping[str, Column],
        outcome: Column,
        writes: Sequence[Column],
        speculate: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Evaluate interdependent calls to a fixed point.

        Returns the calls with their `outcome`, and `initial_facts` combined with the facts that the calls write.

        The first pass evaluates all calls against `initial_facts`. Each later pass re-evaluates only the stale calls,
        which read a key whose facts have changed before their turn, using just the facts for their keys. This repeats
        until no stale calls remain. Calls read only earlier turns, so the result matches sequential evaluation.

        Each pass propagates a change one step along a dependency chain. If `PLAIN_PASSES` are not enough to converge,
        `speculate` receives the calls from before and after each further pass and predicts the final lookup results
        for some of them. Predictions are re-evaluated, so they affect only the number of passes.
        """
        read_keys = array(*reads.values()).alias("reads")
        trace = struct(
            read_keys,
            F.filter(array(*writes), lambda fact: fact["key"].isNotNull()).alias(
                "writes"
            ),
        )
        null_struct = lit(None).cast(
            f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in self._fields.items())}>"
        )
        initial_facts = self.condense(initial_facts)

        def evaluate(enriched: DataFrame) -> DataFrame:
            evaluated = enriched.withColumnRenamed("_trace", "_before").withColumn(
                "outcome", outcome
            )
            return materialize(evaluated.withColumn("_trace", trace))

        def get_all_facts(df: DataFrame) -> DataFrame:
            return initial_facts.unionByName(
                df.select("turn", inline("_trace.writes")).dropna(subset="key")
            )

        empty_writes = F.slice(array(self.fact(build_id_key(""))), 1, 0).alias("writes")
        initial_calls = calls.withColumns(dict.fromkeys(reads, null_struct)).withColumn(
            "_trace", struct(read_keys, empty_writes)
        )
        evaluated = evaluate(self.look_up(initial_calls, initial_facts, reads))
        current, predictions = MergeOnReadTable(evaluated.drop("_before")), []
        for pass_no in count(2):
            previous = current.rows()
            stale_turns = TurnBitmap.of(
                union_all(
                    [
                        _find_changed_turns(previous, evaluated),
                        *(predicted.select("turn") for predicted in predictions),
                    ]
                )
            )
            if stale_turns.is_empty:
                return previous.drop("_trace"), get_all_facts(previous)
            stale_calls = materialize(stale_turns.inside(previous))
            facts = BloomFilter.of(
                stale_calls.select(explode("_trace.reads").alias("key"))
            ).sift(get_all_facts(previous))
            evaluated = evaluate(self.look_up(stale_calls, materialize(facts), reads))
            current = current.replacing(stale_turns, evaluated.drop("_before"))
            predictions = (
                [evaluate(speculate(previous, current.rows()))]
                if speculate and pass_no > PLAIN_PASSES
                else []
            )
            for predicted in predictions:
                current = current.replacing(
                    TurnBitmap.of(predicted), predicted.drop("_before")
                )
                evaluated = evaluated.unionByName(predicted)


def filter_facts_by_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the facts whose key appears in `keys`."""
    return filter_by_keys(facts, keys.select("key"))


def find_affected_lookups(changes: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the lookups `(turn, key, ...)` that occur after a change `(turn, key)` to the same key."""
    first_changes = changes.groupBy("key").agg(F.min("turn").alias("_since"))
    lookups = BloomFilter.of(changes.select("key")).sift(lookups)
    return (
        join_aggregate(lookups, first_changes, "key", "inner")
        .where(col("turn") > col("_since"))
        .drop("key", "_since")
    )


def _find_changed_turns(calls: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Return the turns of calls whose input facts or lookup keys changed in the latest evaluation."""
    current_writes = col("_trace.writes")
    previous_writes = col("_before.writes")
    changed_keys = concat(
        array_except(current_writes, previous_writes),
        array_except(previous_writes, current_writes),
    )["key"]
    changes = evaluated.select("turn", explode(changed_keys).alias("key"))
    affected_turns = find_affected_lookups(
        changes, calls.select("turn", explode("_trace.reads").alias("key"))
    )
    return affected_turns.union(
        evaluated.where(~equal_null("_trace.reads", "_before.reads")).select("turn")
    )
