"""Minimum-cost repair of speaker order using rank-convergence parallel Viterbi.

Based on Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank
convergence" (2014). Rows are split into chunks regardless of conversation boundaries. Costs are
computed backwards, so each chunk depends on the next chunk's cost vector. Chunks start from
speculative vectors instead: runs from different vectors soon differ only by a constant offset,
which does not affect the optimal path. Fix-up passes then recompute each chunk from its
neighbour's vector until only the offsets change.

Some sequences never converge, such as a long run of one speaker or of rows that must be deleted.
Fix-up passes therefore use each chunk's min-plus matrix instead of its rows, and double the stride
each time. Typical data needs one pass, and the worst case needs a logarithmic number.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    left,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortgauge.llm.tasks import each
from cohortgauge.sources.scratch import staged

# The state tracks the last speaker. A conversation may only end in START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
_STATE_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER}
_STATE_AFTER |= {(USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_TURNS_TO_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

# Each row is encoded as a symbol: the index of its role's initial in this string, plus bit flags.
_INITIALS = "?sua"
_TRUNCATED, _UNUSABLE, _ENDS = 4, 8, 16

Vector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type, plus the penalty for a ``truncated`` row that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"every edit but keeping must cost at least 1: {self}")


def symbol(role: Column, truncated: Column, unusable: Column, ends: Column) -> Column:
    """Encode a row's role and flags as an integer. ``ends`` marks a conversation's last row."""
    role_index = array_position(lit(list(_INITIALS[1:])), left(role, lit(1)))
    flags = {_TRUNCATED: truncated, _UNUSABLE: unusable, _ENDS: ends}
    return sum(
        (when(is_set, flag).otherwise(0) for flag, is_set in flags.items()), role_index
    )


def find_min_cost_edits(
    rows: DataFrame, costs: EditCosts, chunk_rows: int
) -> DataFrame:
    """Return the minimum-cost edits as ``place``, ``step``, ``edit``, ``new_role`` and ``cost``.

    ``rows`` must have one ``symbol`` per consecutive ``place``, starting at 0. ``step`` orders each
    row's edits: any inserts before it, the edit to the row itself, then any inserts that complete
    its conversation. Ties are broken by the alphabetical order of the edit codes.
    """
    sorted_symbols = sort_array(collect_list(struct("place", "symbol")))["symbol"]
    chunks = rows.groupBy(expr(f"place DIV {chunk_rows} AS chunk"))
    chunks = staged(chunks.agg(sorted_symbols.cast("array<byte>").alias("symbols")))
    matrix_ddl = "matrix array<array<long>>"

    cost_matrices = _map_chunks(chunks, costs, _Lattice.cost_matrix, matrix_ddl)
    chunks = _propagate_boundary_vectors(
        chunks, cost_matrices, "after", neighbour=1, guess=(0,) * len(STATES)
    )
    state_matrices = _map_chunks(chunks, costs, _Lattice.state_matrix, matrix_ddl)
    chunks = _propagate_boundary_vectors(
        chunks,
        state_matrices,
        "entry",
        neighbour=-1,
        guess=_build_biased_vector(START, 1),
    )
    edits = _map_chunks(
        chunks,
        costs,
        _Lattice.edits,
        "row int, step int, edit string, new_role string, cost long",
    )
    return edits.withColumn("place", expr(f"chunk * {chunk_rows} + row")).drop(
        "chunk", "row"
    )


def _map_chunks(
    chunks: DataFrame, costs: EditCosts, method: Callable, output_ddl: str
) -> DataFrame:
    """Apply a ``_Lattice`` method to each chunk, passing the columns after ``chunk`` as arguments."""
    schema = StructType.fromDDL(f"chunk long, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lattice = _Lattice(costs)
        for batch in batches:
            for chunk_id, *args in zip(*map(each, batch.columns)):
                rows = [(chunk_id, *row) for row in method(lattice, *args)]
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return chunks.mapInArrow(process_partition, schema)


def _propagate_boundary_vectors(
    chunks: DataFrame, matrices: DataFrame, name: str, neighbour: int, guess: Vector
) -> DataFrame:
    """Iterate to convergence, then add the vector of each chunk's ``neighbour`` as column ``name``."""
    guess_sql = f"array({', '.join(f'{cost}L' for cost in guess)})"
    state = staged(
        matrices.withColumn("vector", expr(_min_plus_product_sql(guess_sql)))
    )
    matrix_product_sql = f"array({', '.join(_min_plus_product_sql(f'further[{column}]') for column in STATES)})"
    convergence_sql = " AND ".join(
        f"rerun[{n}] - rerun[0] = vector[{n}] - vector[0]" for n in STATES
    )
    stride = neighbour
    while True:
        shifted = state.select(col("chunk") - stride, "matrix", "vector")
        recomputed = state.join(
            shifted.toDF("chunk", "further", "start"), "chunk", "left"
        ).selectExpr(
            "chunk",
            "vector",
            f"nvl2(start, {_min_plus_product_sql('start')}, vector) AS rerun",
            f"nvl2(further, {matrix_product_sql}, matrix) AS matrix",
        )
        recomputed = recomputed.withColumn("has_converged", expr(convergence_sql))
        state = staged(
            recomputed.selectExpr("chunk", "matrix", "rerun AS vector", "has_converged")
        )
        if state.where("NOT has_converged").isEmpty():
            break
        stride *= 2
    boundary_vectors = state.select(col("chunk") - neighbour, "vector").toDF(
        "chunk", name
    )
    joined = chunks.join(boundary_vectors, "chunk", "left")
    return joined.withColumn(name, coalesce(name, expr(guess_sql)))


def _min_plus_product_sql(vector: str) -> str:
    """Build SQL for the min-plus product of the column-major ``matrix`` and a vector."""
    rows = (
        ", ".join(f"matrix[{n}][{row}] + {vector}[{n}]" for n in STATES)
        for row in STATES
    )
    return f"array({', '.join(f'least({sums})' for sums in rows)})"


def _build_biased_vector(state: int, margin: int) -> Vector:
    return tuple(0 if other == state else margin for other in STATES)


class _Way(NamedTuple):
    """A transition over one row: the resulting state and its edits as (code, new role, cost)."""

    state: int
    edits: tuple[tuple[str, str | None, int], ...] = ()

    def then(self, edit: str, cost: int, state: int, role: str | None = None) -> "_Way":
        return _Way(state, (*self.edits, (edit, role, cost)))

    def then_due_speaker(self, edit: str, cost: int) -> "_Way":
        role = "assistant" if self.state == USER else "user"
        return self.then(edit, cost, _STATE_AFTER[self.state, role[0]], role)

    def then_inserts(self, count: int, cost: int) -> "_Way":
        return (
            self.then_due_speaker("I", cost).then_inserts(count - 1, cost)
            if count
            else self
        )


def _iter_transitions(costs: EditCosts, state: int, row: int) -> Iterator[_Way]:
    """Yield every candidate transition for a row.

    At most two inserts are tried, since a third would return to the state after the first.
    """
    penalty = costs.truncated if row & _TRUNCATED else 0
    for n_inserts in range(3):
        prefix = _Way(state).then_inserts(n_inserts, costs.insert)
        yield prefix.then("D", costs.delete, prefix.state)
        if not row & _UNUSABLE:
            yield prefix.then_due_speaker("R", costs.rerole + penalty)
            if (
                transition_key := (prefix.state, _INITIALS[row % len(_INITIALS)])
            ) in _STATE_AFTER:
                yield prefix.then("K", penalty, _STATE_AFTER[transition_key])


def _best_way(
    costs: EditCosts, state: int, row: int, after: Vector
) -> tuple[int, _Way]:
    """Return the minimum cost from ``state`` and its transition, given the costs ``after`` the row."""
    candidates = []
    for transition in _iter_transitions(costs, state, row):
        if row & _ENDS:
            transition = _Way(
                START,
                transition.then_inserts(
                    _TURNS_TO_END[transition.state], costs.insert
                ).edits,
            )
        edit_codes, _, edit_costs = zip(*transition.edits)
        candidates.append(
            (sum(edit_costs) + after[transition.state], edit_codes, transition)
        )
    cost, _, transition = min(candidates)
    return cost, transition


class _Lattice:
    """Viterbi passes within a chunk. Steps are memoised, as few distinct normalised vectors occur."""

    def __init__(self, costs: EditCosts):
        self._best_way = cache(partial(_best_way, costs))
        self._step_back = cache(self._step_back)
        # Upper bound on the cost difference between any two states.
        self._margin = 2 * costs.insert + costs.delete

    def cost_matrix(self, rows: list[int]) -> Iterator[tuple]:
        """Yield the cost matrix from one speculative backward run per state, merging converged runs."""
        runs = {_build_biased_vector(state, self._margin): [state] for state in STATES}
        offsets = [0] * len(STATES)
        for row in reversed(rows):
            previous_runs, runs = runs, {}
            for after, states in previous_runs.items():
                vector, offset = self._step_back(row, after)
                runs.setdefault(vector, []).extend(states)
                for state in states:
                    offsets[state] += offset
        ends = {state: vector for vector, states in runs.items() for state in states}
        yield ([[cost + offsets[state] for cost in ends[state]] for state in STATES],)

    def state_matrix(self, rows: list[int], after: list[int]) -> Iterator[tuple]:
        """Yield the matrix mapping each entry state to its exit state along the optimal path."""
        exit_states = list(STATES)
        for row, costs in self._with_costs_after(rows, after):
            exit_states = [
                self._best_way(state, row, costs)[1].state for state in exit_states
            ]
        yield ([_build_biased_vector(state, 1) for state in exit_states],)

    def edits(
        self, rows: list[int], after: list[int], entry: list[int]
    ) -> Iterator[tuple]:
        """Yield the edits along the optimal path, starting from the zero-cost state in ``entry``."""
        state = entry.index(0)
        for row_index, (row, costs) in enumerate(self._with_costs_after(rows, after)):
            _, (state, edits) = self._best_way(state, row, costs)
            yield from ((row_index, step, *edit) for step, edit in enumerate(edits))

    def _with_costs_after(
        self, rows: list[int], after: list[int]
    ) -> Iterator[tuple[int, Vector]]:
        vectors = [tuple(after)]
        for row in reversed(rows[1:]):
            vectors.append(self._step_back(row, vectors[-1])[0])
        return zip(rows, reversed(vectors))

    def _step_back(self, row: int, after: Vector) -> tuple[Vector, int]:
        """Return the normalised cost vector before a row and the offset subtracted from it."""
        vector = [self._best_way(state, row, after)[0] for state in STATES]
        return tuple(cost - min(vector) for cost in vector), min(vector)
