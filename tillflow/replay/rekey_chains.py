"""Speculative evaluation of rekey chains, so that a row rekeyed n times does not need n passes.

Two rekeys are linked when the source id of the second is the target id of the first. Links depend only on the log,
and chain ids are assigned by pointer doubling. The values that a rekey reads from its old id are then propagated down
the whole chain at once, field by field, stopping at the first rekey that read an independent value.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, stack, struct, when

from tillflow.functions.checks import is_not_true, holds
from tillflow.operators.timeline import Timeline, latest, previous_non_null
from tillflow.sources.scratch import materialize


class RekeyChains:
    """Groups key changes `(turn, source, target)` into chains.

    Rekeys copy the `carried` fields from source to target. Deletes have a null target.
    """

    def __init__(self, key_changes: DataFrame, carried: tuple[str, ...]):
        self._moves, self._carried = key_changes, carried

    @cached_property
    def _links(self) -> DataFrame:
        """One row per rekey, with the first turn of its chain as `chain`.

        `was_vacated` is true if the previous change to the rekey's target id released that id.
        """
        endpoints = stack(lit(2), "source", lit(False), "target", lit(True)).alias(
            "key", "arrives"
        )
        events = self._moves.select(
            "turn", col("target").isNotNull().alias("is_rekey"), endpoints
        ).dropna()
        previous_event = previous_non_null(struct("turn", "arrives"))
        rekey_events = (
            Timeline.of(events, ["key"], ["turn", "arrives"])
            .running(last=previous_event)
            .rows()
            .where("is_rekey")
        )
        is_target = col("arrives")
        previous_is_target = col("last.arrives")
        links = rekey_events.groupBy("turn").agg(
            coalesce(
                F.max(when(~is_target & previous_is_target, col("last.turn"))),
                col("turn"),
            ).alias("chain"),
            holds(bool_or(is_target & ~previous_is_target)).alias("was_vacated"),
        )
        links = materialize(links.withColumn("moved", col("chain") != col("turn")))
        while not links.where("moved").isEmpty():
            ancestor_links = links.join(
                links.select(col("turn").alias("chain"), col("chain").alias("further")),
                "chain",
            )
            pointer_updates = {
                "moved": col("further") != col("chain"),
                "chain": col("further"),
            }
            links = materialize(
                ancestor_links.withColumns(pointer_updates).drop("further")
            )
        return links.drop("moved")

    def __call__(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Return the rekeys downstream of one whose lookup result just changed, with predicted `old` and `new`."""
        source_exists = col("turn") < col("old.until")
        source_values = struct(
            *(
                when(source_exists, col("old")[name]).alias(name)
                for name in self._carried
            )
        )
        previous_pass = before.select(
            "turn",
            source_values.alias("had_seen"),
            (col("outcome") == "rekeyed").alias("had_moved"),
        )
        linked_rekeys = materialize(
            after.join(self._links, "turn").join(previous_pass, "turn")
        )

        outcome = col("outcome")
        can_propagate = outcome.isin("rekeyed", "unknown_id") | (
            (outcome == "new_id_taken") & col("was_vacated")
        )
        timeline = Timeline.of(linked_rekeys, ["chain"], ["turn"]).running(
            giver=previous_non_null(
                struct("had_seen", "had_moved", can_propagate.alias("hands_on"))
            ),
            is_stirred=previous_non_null(when(source_values != col("had_seen"), True)),
        )
        is_missing_upstream_row = ~col("giver.had_moved") & is_not_true(source_exists)
        prediction_aggs = {}
        for name in self._carried:
            is_inherited = col("giver.hands_on") & (
                is_missing_upstream_row
                | source_values[name].eqNullSafe(col("giver.had_seen")[name])
            )
            prediction_aggs[f"guess_{name}"] = latest(
                when(
                    is_not_true(is_inherited),
                    struct(source_values[name].alias("value")),
                )
            )

        predicted_old = col("old")
        for name in self._carried:
            predicted_old = predicted_old.withField(name, col(f"guess_{name}.value"))
        predicted_new = col("new").withField(
            "until", when(~col("was_vacated"), col("new.until"))
        )
        downstream_rekeys = (
            timeline.running(**prediction_aggs).rows().where("is_stirred")
        )
        return downstream_rekeys.withColumns(
            {"old": predicted_old, "new": predicted_new}
        ).select(after.columns)
