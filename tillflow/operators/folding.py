"""Sequential stateful processing per key, for rules that window functions cannot express.

Non-skewed keys are streamed through their task one Arrow batch at a time. The blocks of a hot key are replayed
speculatively in parallel, each from an estimate of the previous block's end state. Estimates are corrected and the
affected blocks replayed until every block's start state equals its predecessor's end state, so the result matches a
sequential pass. Each pass resolves at least one more block. Stock levels and carts quickly become independent of
their initial state, so they converge in about three passes. For state that always depends on its initial value, the
state machine can summarize a block's effect on any start state in `outline`, which makes the first estimates exact.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, equal_null, lit, row_number
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import LongType, StructField, StructType

from tillflow.operators.relational import get_top_n_per_group
from tillflow.operators.timeline import (
    BLOCK_COLUMN,
    POSITION_COLUMN,
    HotKeyBlocks,
    Timeline,
)
from tillflow.sources.scratch import materialize

State = list[int]

# After this many passes, progressively fewer blocks run speculatively, to limit wasted work when convergence is slow.
FULL_PASSES = 4

_KEY_START_COLUMN = "_starts_key"


class StateMachine(ABC):
    """Per-key state machine. Its input columns (`reads`) must not be null, and its outputs (`writes`) are `bigint`."""

    reads: tuple[str, ...]
    writes: tuple[str, ...]

    @abstractmethod
    def restore(self, state: State) -> None:
        """Restore a saved state. An empty list represents the initial state, before a key's first row."""

    @abstractmethod
    def save(self) -> State:
        """Serialize the current state. Equal states must produce equal lists."""

    @abstractmethod
    def step(self, *values) -> Iterable[tuple]:
        """Process one input row and emit a tuple of `writes` values for each output row it produces."""

    @abstractmethod
    def estimate(
        self, start: State, tried: State, result: State, outline: Sequence[int] = ()
    ) -> State:
        """Estimate a block's end state from `start`, given that a run starting from `tried` ended in `result`.

        A poor estimate causes extra passes but never affects correctness.
        """

    def outline(self, block: pa.Table) -> list[int]:
        """Return an optional summary of a block's sorted rows for use by `estimate`."""
        return []


def fold(timeline: Timeline, machine: StateMachine) -> Timeline:
    """Run the state machine over each key's rows in order."""
    folded_blocks = timeline.split and _fold_blocks(
        timeline.split, timeline.key, machine
    )
    return replace(timeline, whole=_fold_keys(timeline, machine), split=folded_blocks)


def _fold_keys(timeline: Timeline, machine: StateMachine) -> DataFrame:
    def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _run_state_machine(machine, batch, _as_list(batch[_KEY_START_COLUMN]))

    key_window = Window.partitionBy(*timeline.key).orderBy(*timeline.order)
    df = timeline.whole.withColumn(
        _KEY_START_COLUMN, row_number().over(key_window) == 1
    )
    df = df.sortWithinPartitions(*timeline.key, *timeline.order)
    return df.mapInArrow(replay_batches, _build_output_schema(df, machine)).drop(
        _KEY_START_COLUMN
    )


def _fold_blocks(
    blocks: HotKeyBlocks, key: tuple[str, ...], machine: StateMachine
) -> HotKeyBlocks:
    def replay_block(block: pa.Table, block_state: pa.Table) -> pa.Table:
        machine.restore(block_state["start"][0].as_py())
        return _run_state_machine(
            machine, block.sort_by(POSITION_COLUMN), [False] * len(block)
        )

    blocks = blocks.holding(blocks.stored())
    cogrouped = _cogroup_blocks(
        blocks, _resolve_start_states(blocks, key, machine), key
    )
    return blocks.holding(
        cogrouped.applyInArrow(replay_block, _build_output_schema(blocks.rows, machine))
    )


def _cogroup_blocks(
    blocks: HotKeyBlocks, states_df: DataFrame, key: tuple[str, ...]
) -> PandasCogroupedOps:
    return (
        blocks.spread(blocks.rows)
        .groupBy(BLOCK_COLUMN, *key)
        .cogroup(blocks.spread(states_df).groupBy(BLOCK_COLUMN, *key))
    )


def _resolve_start_states(
    blocks: HotKeyBlocks, key: tuple[str, ...], machine: StateMachine
) -> DataFrame:
    """Return one row per key and block with its exact `start` state.

    Each row also records the start state (`tried`) and end state (`result`) of the block's most recent run.
    """

    def evaluate_block(block: pa.Table, block_state: pa.Table) -> pa.Table:
        rows = block_state.to_pylist()
        block = block.sort_by(POSITION_COLUMN)
        for row in rows:
            machine.restore(row["start"])
            for values in _values(block, machine):
                machine.step(*values)
            row |= {
                "tried": row["start"],
                "result": machine.save(),
                "outline": machine.outline(block),
            }
        return pa.Table.from_pylist(rows, block_state.schema)

    def propagate_states(block_states: pa.Table) -> pa.Table:
        rows = block_states.sort_by(BLOCK_COLUMN).to_pylist()
        state = []
        for row in rows:
            row["start"] = state
            has_result = state == row["tried"]
            state = (
                row["result"]
                if has_result
                else machine.estimate(
                    state, row["tried"], row["result"], row["outline"]
                )
            )
        return pa.Table.from_pylist(rows, block_states.schema)

    input_df = blocks.rows.select(
        *dict.fromkeys([BLOCK_COLUMN, *key, POSITION_COLUMN, *machine.reads])
    )
    null_array = lit(None).cast("array<bigint>")
    empty_array = array().cast("array<bigint>")
    initial_columns = {
        "start": empty_array,
        "tried": null_array,
        "result": null_array,
        "outline": null_array,
    }
    states_df = (
        input_df.select(BLOCK_COLUMN, *key).distinct().withColumns(initial_columns)
    )
    for pass_no in count(1):
        states_df = materialize(states_df)
        stale_df = states_df.where(~equal_null("start", "tried"))
        if stale_df.isEmpty():
            break
        max_blocks = math.ceil(blocks.count * FULL_PASSES / pass_no)
        selected_df = (
            get_top_n_per_group(stale_df, key, [BLOCK_COLUMN], max_blocks).drop(
                "position"
            )
            if max_blocks < blocks.count
            else stale_df
        )
        cogrouped = _cogroup_blocks(
            blocks.holding(input_df.join(selected_df, BLOCK_COLUMN, "left_semi")),
            selected_df,
            key,
        )
        updated_df = cogrouped.applyInArrow(
            evaluate_block, states_df.schema
        ).unionByName(states_df.exceptAll(selected_df))
        states_df = updated_df.groupBy(*key).applyInArrow(
            propagate_states, states_df.schema
        )
    return states_df


def _run_state_machine[Rows: (pa.RecordBatch, pa.Table)](
    machine: StateMachine, rows: Rows, is_key_start: list[bool]
) -> Rows:
    """Run the state machine over `rows` and return the emitted rows with its output columns appended."""
    source_indices, outputs = [], []
    for index, values in enumerate(_values(rows, machine)):
        if is_key_start[index]:
            machine.restore([])
        for output in machine.step(*values):
            source_indices.append(index)
            outputs.append(output)
    result = rows.take(pa.array(source_indices, pa.int64()))
    for index, name in enumerate(machine.writes):
        result = result.append_column(
            name, pa.array([output[index] for output in outputs], pa.int64())
        )
    return result


def _values(rows: pa.RecordBatch | pa.Table, machine: StateMachine) -> Iterator[tuple]:
    return zip(*(_as_list(rows[name]) for name in machine.reads), strict=True)


def _as_list(column: pa.Array | pa.ChunkedArray) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()


def _build_output_schema(rows: DataFrame, machine: StateMachine) -> StructType:
    return StructType(
        [*rows.schema, *(StructField(name, LongType()) for name in machine.writes)]
    )
