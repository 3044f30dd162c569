"""Absorption probabilities for a Markov chain built from observed state transitions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.operators.salting import salted_join
from weekledger.sources.scratch import materialize

# Systems with up to this many states are solved on the driver as one matrix of at most 8 MB.
MAX_MATRIX_STATES = 1000


def absorption_probabilities(
    counts_df: DataFrame, goal: str, max_matrix_states: int = MAX_MATRIX_STATES
) -> DataFrame:
    """Return the probability (`chance`) of reaching `goal` from each source `state`.

    `counts_df` holds the number of `source` to `target` transitions in `weight`; a null target
    marks the end of a walk. Until the system fits in one small matrix, Spark eliminates the least
    connected states by substituting them into their neighbours' equations. Their probabilities
    are then recovered by back-substitution. The solution is exact with or without elimination.
    """
    transitions_df = _to_transition_probabilities(
        counts_df.where(F.col("source") != goal)
    )
    eliminated_dfs = []
    while (
        states := _try_collect_source_states(transitions_df, max_matrix_states)
    ) is None:
        outgoing_df, transitions_df = _eliminate_states(
            transitions_df, _select_states_to_eliminate(transitions_df)
        )
        eliminated_dfs.append(outgoing_df)

    probabilities_df = _solve_linear_system(transitions_df, [*states, goal], goal)
    for outgoing_df in reversed(eliminated_dfs):
        solved_df = probabilities_df.withColumnRenamed("state", "target")
        probability = F.sum(F.col("weight") * F.coalesce("chance", F.lit(0.0))).alias(
            "chance"
        )
        joined_df = salted_join(outgoing_df, solved_df, ["target"], ["source"], "left")
        derived_df = joined_df.groupBy(F.col("source").alias("state")).agg(probability)
        probabilities_df = materialize(probabilities_df.unionByName(derived_df))
    return probabilities_df


def _to_transition_probabilities(transitions_df: DataFrame) -> DataFrame:
    """Normalise each source's weights to sum to 1, dropping self-loops (they don't affect absorption)."""
    outgoing_df = transitions_df.where(~F.col("source").eqNullSafe(F.col("target")))
    weights_df = materialize(
        outgoing_df.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    totals_df = weights_df.groupBy("source").agg(F.sum("weight").alias("total"))
    probability = (F.col("weight") / F.col("total")).alias("weight")
    return materialize(
        salted_join(weights_df, totals_df, ["source"], ["target"]).select(
            "source", "target", probability
        )
    )


def _try_collect_source_states(
    transitions_df: DataFrame, max_states: int
) -> list[str] | None:
    """Collect the sorted distinct source states, or return None if there are over `max_states`."""
    rows = transitions_df.select("source").distinct().take(max_states + 1)
    return sorted(row.source for row in rows) if len(rows) <= max_states else None


def _select_states_to_eliminate(transitions_df: DataFrame) -> DataFrame:
    """Select an independent set of states with locally minimal in-degree * out-degree."""
    endpoints_df = transitions_df.unpivot([], ["source", "target"], "end", "state")
    in_degree = F.count_if(F.col("end") == "target")
    out_degree = F.count_if(F.col("end") == "source")
    ranks_df = materialize(
        endpoints_df.groupBy("state")
        .agg((in_degree * out_degree).alias("paths"), (out_degree > 0).alias("is_left"))
        .where("is_left")
        .select(
            "state",
            F.struct("paths", F.xxhash64("state").alias("lot"), "state").alias("rank"),
        )
    )
    ranked_df = salted_join(
        transitions_df, ranks_df.toDF("source", "source_rank"), ["source"], ["target"]
    )
    ranked_df = salted_join(
        ranked_df, ranks_df.toDF("target", "target_rank"), ["target"], ["source"]
    )
    excluded_df = ranked_df.select(
        F.greatest("source_rank", "target_rank")["state"].alias("state")
    )
    return materialize(
        ranks_df.select("state").join(excluded_df.distinct(), "state", "left_anti")
    )


def _eliminate_states(
    transitions_df: DataFrame, states_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the given states' outgoing transitions and the reduced chain that bypasses them."""
    outgoing_df = materialize(
        salted_join(
            transitions_df,
            states_df.toDF("source"),
            ["source"],
            ["target"],
            "left_semi",
        )
    )
    remaining_df = salted_join(
        transitions_df, states_df.toDF("source"), ["source"], ["target"], "left_anti"
    )
    next_hops_df = outgoing_df.select(
        F.col("source").alias("target"), F.struct("target", "weight").alias("onward")
    )
    rerouted_df = salted_join(
        remaining_df, next_hops_df, ["target"], ["source"], "left"
    ).select(
        "source",
        F.when(F.col("onward").isNull(), F.col("target"))
        .otherwise(F.col("onward.target"))
        .alias("target"),
        (F.col("weight") * F.coalesce("onward.weight", F.lit(1.0))).alias("weight"),
    )
    return outgoing_df, _to_transition_probabilities(rerouted_df)


def _solve_linear_system(
    transitions_df: DataFrame, states: list[str], goal: str
) -> DataFrame:
    """Solve the absorption equations on the driver. The caller must check that `states` is small."""
    state_index = {state: index for index, state in enumerate(states)}
    matrix = np.zeros((len(states), len(states)))
    for row in transitions_df.where(F.col("target").isin(states)).collect():
        matrix[state_index[row.source], state_index[row.target]] = row.weight

    # Exclude states that cannot reach the goal so that their probability is exactly 0.
    is_goal = np.arange(len(states)) == state_index[goal]
    can_reach_goal, frontier = is_goal.copy(), is_goal
    while frontier.any():
        frontier = matrix[:, frontier].any(axis=1) & ~can_reach_goal
        can_reach_goal |= frontier
    probabilities = np.zeros(len(states))
    coefficients = (
        np.eye(can_reach_goal.sum()) - matrix[np.ix_(can_reach_goal, can_reach_goal)]
    )
    probabilities[can_reach_goal] = np.linalg.solve(
        coefficients, is_goal[can_reach_goal].astype(float)
    ).clip(0, 1)
    return transitions_df.sparkSession.createDataFrame(
        pa.table({"state": states, "chance": probabilities})
    )
