"""Bin-pack pieces into as few sequences as possible using linear grouping.

The algorithm follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in
linear time" (1981). It needs only a histogram of piece lengths and represents all sequences with
the same layout as one ``Lot``, so the plan's size depends on the sequence length, not the corpus
size. Spark computes the histogram, ranks the pieces and maps each rank to a slot.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from cohortgauge.llm.configurations import find_optimal_configurations
from cohortgauge.llm.rows import with_row_number, get_temp_column_names
from cohortgauge.llm.tasks import CachedBroadcast


class Lot(NamedTuple):
    """A batch of ``size`` sequences with the same (length, repeats) runs and ``free`` capacity."""

    free: int
    size: int
    runs: tuple[tuple[int, int], ...] = ()

    def filled(self, size: int, length: int, repeats: int) -> "Lot":
        """Return ``size`` of these sequences, each with ``repeats`` more pieces of ``length``."""
        run = ((length, repeats),) if repeats else ()
        return Lot(self.free - length * repeats, size, self.runs + run)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    length: str = "length",
    ties: Sequence[str] = (),
    groupings: Sequence[tuple[int, float]] = ((512, 1 / 3), (256, 1 / 4)),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Each entry in ``groupings`` is a group count and the fraction of ``capacity`` up to which a
    piece counts as small. The entry that needs the fewest sequences is used. More groups waste less
    space but take longer to plan.

    Pieces of equal length are assigned slots in order of the ``ties`` columns, and duplicate rows
    each get their own slot. A length that is null or outside 1 to ``capacity`` raises
    ``ValueError``. All other columns are passed through, so keep the input narrow. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input returns an empty DataFrame.
    """
    rank_col, slot_col = get_temp_column_names(pieces, "rank", "slot")
    ranked = with_row_number(pieces, [length, *ties], rank_col)
    valid_length = when(col(length).between(1, capacity), col(length))
    counts = dict(ranked.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no {length} from 1 to {capacity}")
    plans = (plan_lots(counts, capacity, *grouping) for grouping in groupings)
    best_plan = min(plans, key=lambda lots: sum(lot.size for lot in lots))
    broadcast_slots = CachedBroadcast(pieces.sparkSession, _build_slot_table(best_plan))

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        first_ranks, runs = broadcast_slots.value
        run_idx = np.searchsorted(first_ranks, ranks, side="right") - 1
        piece_length, first_sequence, first_offset, repeats, _ = runs[run_idx].T
        sequence_idx, piece_idx = np.divmod(
            ranks.to_numpy() - first_ranks[run_idx], repeats
        )
        columns = [
            first_sequence + sequence_idx,
            first_offset + piece_idx * piece_length,
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    output_columns = {name: col(slot_col)[name] for name in ("sequence_id", "offset")}
    return (
        ranked.withColumn(slot_col, assign_slots(rank_col))
        .withColumns(output_columns)
        .drop(rank_col, slot_col)
    )


def plan_lots(
    counts: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Lot]:
    """Plan sequences that hold exactly the number of pieces of each length given in ``counts``."""
    large_counts = {
        size: n
        for size, n in counts.items()
        if small_fraction * capacity < size < capacity
    }
    lots = (
        list(
            _pack_by_configuration(
                _build_linear_groups(large_counts, n_groups), capacity
            )
        )
        if large_counts
        else []
    )
    # Small and full-length pieces remain, plus a few from rounding down fractional sequence counts.
    remaining = Counter(counts)
    for lot in lots:
        for length, repeats in lot.runs:
            remaining[length] -= lot.size * repeats
    return _pack_best_fit(lots, remaining, capacity)


def _build_linear_groups(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, deque[list[int]]]:
    """Split pieces into equal-sized groups of [length, count] entries, keyed by maximum length."""
    group_size = -(-sum(counts.values()) // n_groups)
    groups = defaultdict(deque)
    free_slots = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_length, free_slots = length, group_size
            n_assigned = min(count, free_slots)
            groups[rounded_length].append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _pack_by_configuration(
    groups: Mapping[int, deque[list[int]]], capacity: int
) -> Iterator[Lot]:
    """Solve for the rounded lengths and yield the whole sequences with actual lengths restored."""
    sizes = np.array(sorted(groups))
    demands = np.array([sum(count for _, count in groups[size]) for size in sizes])
    for configuration, n_sequences in zip(
        *find_optimal_configurations(sizes, demands, capacity)
    ):
        lots = [Lot(capacity, int(n_sequences + 1e-6))]
        for size in np.repeat(sizes, configuration)[::-1]:
            lots = [
                sublot
                for lot in lots
                for sublot in _assign_group_pieces(lot, groups[size])
            ]
        yield from (lot for lot in lots if lot.runs)


def _assign_group_pieces(lot: Lot, group: deque[list[int]]) -> Iterator[Lot]:
    """Assign the next piece in ``group`` to each sequence in ``lot``, consuming the group."""
    n_remaining = lot.size
    while n_remaining and group:
        length, count = group.popleft()
        n_assigned = min(n_remaining, count)
        if n_assigned < count:
            group.appendleft([length, count - n_assigned])
        n_remaining -= n_assigned
        yield lot.filled(n_assigned, length, 1)
    if n_remaining:
        yield lot._replace(size=n_remaining)


def _pack_best_fit(
    lots: list[Lot], counts: Mapping[int, int], capacity: int
) -> list[Lot]:
    """Add pieces using best-fit decreasing, opening a new sequence when none has enough space."""
    lots = sorted(lots)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            best_fit_idx = bisect_left(lots, (length,))
            lot = (
                lots.pop(best_fit_idx)
                if best_fit_idx < len(lots)
                else Lot(capacity, count)
            )
            # A sequence that receives a piece remains the best fit until another no longer fits.
            repeats = lot.free // length
            n_assigned = min(count, lot.size * repeats)
            n_full, remainder = divmod(n_assigned, repeats)
            n_partial = int(remainder > 0)
            splits = (
                (n_full, repeats),
                (n_partial, remainder),
                (lot.size - n_full - n_partial, 0),
            )
            for sublot in (
                lot.filled(size, length, n_added) for size, n_added in splits
            ):
                if sublot.size and sublot.runs:
                    insort(lots, sublot)
            count -= n_assigned
    return lots


def _build_slot_table(lots: list[Lot]) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each run's first piece and a table of all runs by ascending length.

    Each row is (length, first sequence, offset, repeats per sequence, number of sequences).
    """
    runs = []
    first_sequence = 0
    for lot in lots:
        offset = 0
        for length, repeats in lot.runs:
            runs.append((length, first_sequence, offset, repeats, lot.size))
            offset += length * repeats
        first_sequence += lot.size
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    n_slots = table[:, 3] * table[:, 4]
    return np.cumsum(n_slots) - n_slots, table
