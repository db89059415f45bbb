"""Markov chain absorption probabilities computed from transition counts."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from haulview.functions.shipping import shipped_with_tasks


def absorption_probabilities(
    moves_df: DataFrame, group: str, ends: Mapping[str, int]
) -> DataFrame:
    """Return the total ``move_count`` and absorption probabilities per group and source ``state``.

    ``moves_df`` has ``group``, ``state``, ``next_state`` and ``move_count``; ``ends`` maps output
    columns to absorbing states. Spark pre-aggregates to one count per state pair, so each task
    solves only a group's small transition table, regardless of input size.
    """
    transitions = (
        moves_df.where(~F.col("state").isin(*ends.values()))
        .groupBy(group, "state", "next_state")
        .agg(F.sum("move_count").alias("move_count"))
    )
    base_fields = [transitions.schema[name] for name in (group, "state", "move_count")]
    schema = StructType(
        base_fields + [StructField(name, DoubleType()) for name in ends]
    )

    def solve(table: pa.Table) -> pa.Table:
        return _solve_group(table, group, ends)

    return transitions.groupBy(group).applyInArrow(solve, schema)


@shipped_with_tasks
def _solve_group(
    transitions: pa.Table, group: str, ends: Mapping[str, int]
) -> pa.Table:
    columns = (
        transitions[name].to_pylist() for name in ("state", "next_state", "move_count")
    )
    transition_probs = _eliminate_cycles(zip(*columns, strict=True))
    result = transitions.group_by([group, "state"]).aggregate([("move_count", "sum")])
    result = result.rename_columns({"move_count_sum": "move_count"})
    for name, absorbing_state in ends.items():
        absorption_probs = defaultdict(float, {absorbing_state: 1.0})
        for state, outgoing in reversed(transition_probs.items()):
            absorption_probs[state] = sum(
                prob * absorption_probs[next_state]
                for next_state, prob in outgoing.items()
            )
        clipped_probs = [
            min(absorption_probs[state], 1.0) for state in result["state"].to_pylist()
        ]
        result = result.append_column(name, pa.array(clipped_probs, pa.float64()))
    return result


def _eliminate_cycles(
    transitions: Iterable[tuple[int, int, int]],
) -> dict[int, dict[int, float]]:
    """Return an equivalent acyclic chain in which states lead only to later or terminal states.

    States are eliminated one at a time, passing their outgoing transitions to their predecessors.
    No subtraction is used, so an unreachable absorbing state has a probability of exactly 0.
    """
    weights = defaultdict(Counter)
    predecessors = defaultdict(set)
    for state, next_state, count in sorted(transitions):
        weights[state][next_state] += count
        predecessors[next_state].add(state)

    transition_probs = {}
    for state in sorted(weights, key=lambda s: len(weights[s]) * len(predecessors[s])):
        del weights[state][state]
        out_weight = weights[state].total()
        transition_probs[state] = {
            next_state: count / out_weight
            for next_state, count in weights[state].items()
        }
        for prev_state in (
            predecessors[state] - transition_probs.keys()
            if transition_probs[state]
            else ()
        ):
            in_weight = weights[prev_state].pop(state)
            for next_state, prob in transition_probs[state].items():
                weights[prev_state][next_state] += in_weight * prob
                predecessors[next_state].add(prev_state)
    return transition_probs
