"""Absorbing Markov chains, given as transitions: `source`, `target`, `weight` and the target's `reward`."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

_STATES_PER_TASK = 64
_TOLERANCE = 1e-14


def compute_removal_rewards(transitions: DataFrame, start_state: str) -> DataFrame:
    """Compute the expected reward from `start_state` with (`base`) and without (`removed`) each target `state`.

    Entering a removed state ends the walk. A state's absorption probability is 1 minus the sum of its outgoing
    weights, and every walk must terminate. States are partitioned into blocks. Each task holds the sparse
    transition matrix (one row per source and target pair) and iteratively solves for one vector per state.
    """
    num_blocks = 1 + transitions.select("target").distinct().count() // _STATES_PER_TASK

    def solve_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([("target", "ascending"), ("source", "ascending")])
        states, state_indices = np.unique(
            [table["source"].to_numpy(), table["target"].to_numpy()],
            return_inverse=True,
        )
        (source, target), weights = (
            state_indices.reshape(2, -1),
            table["weight"].to_numpy(),
        )
        rewards = np.zeros(len(states))
        rewards[target] = table["reward"].to_numpy()

        def compute_reward_without(state: int) -> float:
            masked_weights = np.where(target == state, 0, weights)
            visits = _solve_expected_visits(
                lambda x: np.bincount(target, masked_weights * x[source], len(states)),
                states == start_state,
            )
            return visits @ rewards

        block_states = np.unique(target)[table["block"][0].as_py() :: num_blocks]
        removal_rewards = np.array(
            [compute_reward_without(state) for state in block_states], float
        )
        return pa.table(
            {
                "state": states[block_states],
                "base": np.full(len(block_states), compute_reward_without(-1)),
                "removed": removal_rewards,
            }
        )

    replicated = transitions.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    by_block = replicated.repartitionById(num_blocks, "block").groupBy("block")
    return by_block.applyInArrow(
        solve_block, "state string, base double, removed double"
    )


def _solve_expected_visits(
    step: Callable[[np.ndarray], np.ndarray], initial: np.ndarray
) -> np.ndarray:
    """Solve for the expected visit counts, `initial + step(initial) + step(step(initial)) + ...`.

    Summing the series takes as many iterations as the longest walks have steps. GMRES (Saad and Schultz, 1986)
    needs at most one iteration per state.
    """
    basis = [initial.astype(float)]
    columns = []
    left_null_vector = np.ones(1)
    while len(columns) < len(initial):
        vector, column = basis[-1] - step(basis[-1]), np.zeros(len(basis))
        basis_matrix = np.array(basis)
        for _ in range(2):
            coefficients = np.einsum("ij,j", basis_matrix, vector)
            vector, column = (
                vector - np.einsum("i,ij", coefficients, basis_matrix),
                column + coefficients,
            )
        norm = np.linalg.norm(vector)
        projection = left_null_vector @ column
        columns.append(np.append(column, norm))
        # Update the Hessenberg matrix's unit left null vector. The magnitude of its first entry is the residual norm.
        left_null_vector = np.append(norm * left_null_vector, -projection) / np.hypot(
            norm, projection
        )
        if abs(left_null_vector[0]) < _TOLERANCE:
            break
        basis.append(vector / norm)
    hessenberg = np.column_stack(
        [np.pad(column, (0, len(columns) + 1 - len(column))) for column in columns]
    )
    coefficients = np.linalg.lstsq(hessenberg, np.eye(1, len(hessenberg))[0])[0]
    return np.einsum("i,ij", coefficients, np.array(basis[: len(coefficients)]))
