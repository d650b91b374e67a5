"""Recurrences: values that depend on their own previous value, which Spark windows cannot express.

Spark shuffles and sorts the bars. Each task then streams its rows through Arrow in blocks of
complete series and vectorizes across the series in a block, one NumPy operation per time step.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_ROWS = 250_000


class SeriesBlock:
    """A batch of concatenated series, each in time order. Missing values are NaN."""

    def __init__(self, position: np.ndarray, states: np.ndarray | None = None):
        """Initialize the block from ``position``, each row's 0-based index within its series.

        ``states`` holds, for each row, None or a state saved by :meth:`final_states`. A series
        restarts at a row with a saved state, and each :meth:`smooth` call resumes from that state.
        """
        if np.any((position > 0) & (np.diff(position, prepend=-1) != 1)):
            raise ValueError("a recurrence needs whole series in time order")
        self._rows = np.arange(len(position))
        self._place = position
        self._resumed = (
            self._rows[:0] if states is None else np.flatnonzero(pd.notna(states))
        )
        self._given = np.stack(states[self._resumed]) if len(self._resumed) else None
        is_start = position == 0
        is_start[self._resumed] = True
        self._start = np.maximum.accumulate(self._rows * is_start)
        self._position = self._rows - self._start
        self._is_last = np.append(position[1:] == 0, True)
        self._reached: list[np.ndarray] = []

    def shift(self, values: np.ndarray, periods: int = 1) -> np.ndarray:
        """Return the value ``periods`` rows earlier in the same series."""
        return np.where(self._position >= periods, np.roll(values, periods), np.nan)

    def lag(
        self, values: np.ndarray, periods: int, default: float = np.nan
    ) -> np.ndarray:
        """Like :meth:`shift`, but also look back past a row where the series resumes from state."""
        return np.where(self._place >= periods, np.roll(values, periods), default)

    def running_count(self, flags: np.ndarray) -> np.ndarray:
        """Return the cumulative count of flagged rows per series, including the current row."""
        total = np.cumsum(flags)
        return total - (total - flags)[self._start]

    def fill_forward(self, values: np.ndarray) -> np.ndarray:
        """Forward-fill missing values within each series."""
        source_idx = np.maximum.accumulate(
            np.where(np.isnan(values), self._start, self._rows)
        )
        return values[source_idx]

    def has_next(self) -> np.ndarray:
        """Return whether each row is followed by another row of the same series."""
        return np.append(self._position[1:] > 0, False)

    def fold(
        self, step: Callable[..., np.ndarray], initial: np.ndarray, *inputs: np.ndarray
    ) -> np.ndarray:
        """Scan each series: ``initial`` on its first row, then ``step(previous, *row_inputs)``."""
        order, step_slices = self._lockstep
        state = initial[order]
        columns = [values[order] for values in inputs]
        for previous, current in step_slices:
            state[current] = step(
                state[previous], *[values[current] for values in columns]
            )
        result = np.empty_like(state)
        result[order] = state
        return result

    def smooth(self, values: np.ndarray, alpha: float, warm_up: int = 1) -> np.ndarray:
        """Apply exponential smoothing, seeded with the first value.

        A missing value carries the average forward but still decays its weight. The result is NaN
        until ``warm_up`` values have been observed.
        """
        is_valid = ~np.isnan(values)
        increments, last_valid_idx = is_valid.astype(float), np.where(
            is_valid, self._rows, np.nan
        )
        saved_average, increments[self._resumed], rows_since_valid = (
            self._next_given_state()
        )
        last_valid_idx[self._resumed] = self._resumed - rows_since_valid
        counts, last_valid_idx = self.running_count(increments), self.fill_forward(
            last_valid_idx
        )
        is_update = is_valid & (counts > 1)
        decay_steps = self._rows - self.shift(last_valid_idx)
        old_weight = np.power(
            1 - alpha, decay_steps, out=1.0 - is_valid, where=is_update
        )
        new_weight = np.where(is_update, alpha, is_valid)
        weighted = np.where(is_valid, new_weight * values, 0.0)
        weighted[self._resumed] = saved_average
        averages = self.fold(
            _update_weighted_average,
            weighted,
            old_weight,
            weighted,
            old_weight + new_weight,
        )
        self._reached += [
            field[self._is_last]
            for field in (averages, counts, self._rows - last_valid_idx)
        ]
        return np.where(counts >= warm_up, averages, np.nan)

    def final_states(self) -> pa.Array:
        """Return the state on the last row of each series: three numbers per :meth:`smooth` call.

        They are the unrounded average, the observation count, and the rows since the last one.
        """
        offsets = np.append(0, np.cumsum(self._is_last)) * len(self._reached)
        states = np.column_stack(self._reached).ravel()
        return pa.ListArray.from_arrays(offsets, states, mask=pa.array(~self._is_last))

    def _next_given_state(self) -> np.ndarray:
        offset = len(self._reached)
        return (
            np.empty((3, 0))
            if self._given is None
            else self._given[:, offset : offset + 3].T
        )

    @functools.cached_property
    def _lockstep(self) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
        """The time-major row order and the (previous, current) slices for each time step.

        Longer series come first, so the active series are always a prefix of the previous step.
        """
        starts = np.flatnonzero(self._position == 0)
        longest_first = starts[np.argsort(-np.diff(starts, append=len(self._rows)))]
        active_counts = np.bincount(self._position)
        offsets = np.cumsum(active_counts) - active_counts
        time_step = np.repeat(np.arange(len(active_counts)), active_counts)
        order = longest_first[self._rows - offsets[time_step]] + time_step
        bounds = zip(offsets.tolist(), offsets[1:].tolist(), active_counts[1:].tolist())
        return order, [
            (slice(prev, prev + n), slice(curr, curr + n)) for prev, curr, n in bounds
        ]


@dataclass(frozen=True)
class Recurrence:
    """A UDF step whose ``compute(block, *inputs)`` returns one array per column in ``outputs``.

    Inputs are numeric table columns or outputs of an earlier recurrence. Outputs are doubles, with
    NaN converted to null. For a masked array, only the masked entries become null.
    """

    inputs: tuple[str, ...]
    outputs: tuple[str, ...]
    compute: Callable[..., Sequence[np.ndarray]]


def run_recurrences(
    recurrences: Sequence[Recurrence],
    position: Column,
    block_rows: int = BLOCK_ROWS,
    state: str | None = None,
) -> Column:
    """Return a struct column with the outputs of all ``recurrences``, computed in one UDF pass.

    ``position`` is the ``row_number`` of the window that has just sorted the rows. Only it and the
    inputs are serialized to Python. Any window after this pass requires another shuffle.

    ``state`` names a column of saved smoothing states to resume from, as in :class:`SeriesBlock`.
    If it is given, the struct includes the updated states under the same name.
    """
    outputs = [name for recurrence in recurrences for name in recurrence.outputs]
    inputs = sorted(
        {name for recurrence in recurrences for name in recurrence.inputs}
        - set(outputs)
    )
    output_types = dict.fromkeys(outputs, "double")
    if state:
        inputs.append(state)
        output_types[state] = "array<double>"

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in output_types.items()))
    def recurrence_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for positions, *columns in _rebatch_by_series(batches, block_rows):
            arrays = dict(zip(inputs, columns))
            block = SeriesBlock(positions - 1, arrays.get(state))
            for recurrence in recurrences:
                results = recurrence.compute(
                    block, *(arrays[name] for name in recurrence.inputs)
                )
                arrays.update(zip(recurrence.outputs, results, strict=True))
            fields = [_to_double_array(arrays[name]) for name in outputs]
            if state:
                fields.append(block.final_states())
            yield pa.StructArray.from_arrays(fields, list(output_types))

    # Results depend on neighbouring rows, so mark the UDF nondeterministic to block filter pushdown.
    return recurrence_udf.asNondeterministic()(position, *inputs)


def _to_double_array(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(float), from_pandas=not np.ma.isMaskedArray(values))


def _update_weighted_average(
    average: np.ndarray, kept: np.ndarray, added: np.ndarray, total: np.ndarray
):
    return (kept * average + added) / total


def _rebatch_by_series(
    batches: Iterator[tuple[pa.Array, ...]], block_rows: int
) -> Iterator[list[np.ndarray]]:
    """Regroup batches into blocks of about ``block_rows`` rows without splitting a series."""
    buffer: list[list[np.ndarray]] = []
    buffered_rows = 0
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch]
        starts = np.flatnonzero(columns[0] == 1)
        if len(starts) and buffered_rows + starts[-1] >= block_rows:
            buffer.append([column[: starts[-1]] for column in columns])
            yield [np.concatenate(chunks) for chunks in zip(*buffer)]
            buffer, buffered_rows, columns = (
                [],
                0,
                [column[starts[-1] :] for column in columns],
            )
        buffer.append(columns)
        buffered_rows += len(columns[0])
    if buffered_rows:
        yield [np.concatenate(chunks) for chunks in zip(*buffer)]
