"""Indicators for trade entries and exits. Each depends on the indicators listed before it.

They run in the same pass as the averages they read, which avoids an extra shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.readings import STOP_ATR_MULTIPLE, TARGET_ATR_MULTIPLE
from candlemill.operators.indicators import Indicator
from candlemill.operators.recurrence import Recurrence
from candlemill.operators.windows import Rolling


@dataclass(frozen=True)
class MacdCrossovers(Indicator):
    """The rounded MACD histogram lagged by ``rows``, and a golden cross flag. Requires ``Macd``.

    A golden cross is a positive histogram whose previous non-zero value was negative.
    """

    rows: int = 1

    def recurrence(self) -> Recurrence:
        offset = self.rows

        def compute(block, macd, signal):
            histogram = _round_to_cents(macd - signal)
            last_nonzero = block.fill_forward(
                np.where(histogram == 0, np.nan, histogram)
            )
            return block.shift(histogram, offset), (histogram > 0) & (
                block.shift(last_nonzero) < 0
            )

        return Recurrence(
            ("_macd", "_macd_signal"), ("_earlier_hist", "_golden_cross"), compute
        )

    def results(self) -> dict[str, Column]:
        return {
            "earlier_hist": F.col("_earlier_hist"),
            "golden_cross": F.col("_golden_cross") > 0,
        }


@dataclass(frozen=True)
class TrailingStop(Indicator):
    """A stop below the close that only rises until triggered, then resets. Requires ``Atr``."""

    atrs: float = STOP_ATR_MULTIPLE

    def recurrence(self) -> Recurrence:
        atr_multiple = self.atrs

        def update_stop(stop, close, candidate):
            return np.where(close <= stop, candidate, np.fmax(stop, candidate))

        def compute(block, close, atr):
            candidate = _round_to_cents(close - atr_multiple * _round_to_cents(atr))
            stop = block.fold(update_stop, candidate, close, candidate)
            stop_hit = close <= block.shift(stop)
            return stop, stop_hit, 1 + block.running_count(stop_hit)

        return Recurrence(("close", "_atr"), ("_trail", "_stopped", "_leg"), compute)

    def results(self) -> dict[str, Column]:
        return {
            "stop_price": F.col("_trail"),
            "stopped": F.col("_stopped") > 0,
            "leg_no": F.col("_leg").cast("bigint"),
        }


@dataclass(frozen=True)
class FirstExit(Indicator):
    """The exit of the trade opened on each golden cross. Requires ``Atr`` and ``MacdCrossovers``.

    All open trades advance one bar at a time until they hit their stop or target, so the cost
    scales with the holding period and no self-join is needed. If a bar hits both levels, the stop
    takes precedence.
    """

    stop_atrs: float = STOP_ATR_MULTIPLE
    target_atrs: float = TARGET_ATR_MULTIPLE

    def windows(self, rolling: Rolling) -> dict[str, Column]:
        return {"_day": F.unix_date("date")}

    def recurrence(self) -> Recurrence:
        stop_multiple = self.stop_atrs
        target_multiple = self.target_atrs

        def compute(block, is_entry, close, atr, high, low, day):
            stop = _round_to_cents(close - stop_multiple * _round_to_cents(atr))
            target = _round_to_cents(close + target_multiple * _round_to_cents(atr))
            was_stopped, exit_day, sessions_held = np.full((3, len(close)), np.nan)
            has_next = block.has_next()
            entry_idx = np.flatnonzero(is_entry & (_round_to_cents(atr) > 0) & has_next)
            offset = 1
            while len(entry_idx):
                current_idx = entry_idx + offset
                stop_hit = (low[current_idx] > 0) & (
                    low[current_idx] <= stop[entry_idx]
                )
                is_exit = stop_hit | (high[current_idx] >= target[entry_idx])
                was_stopped[entry_idx[is_exit]] = stop_hit[is_exit]
                exit_day[entry_idx[is_exit]] = day[current_idx[is_exit]]
                sessions_held[entry_idx[is_exit]] = offset
                entry_idx = entry_idx[~is_exit & has_next[current_idx]]
                offset = offset + 1
            return stop, target, was_stopped, exit_day, sessions_held

        return Recurrence(
            ("_golden_cross", "close", "_atr", "high", "low", "_day"),
            ("_stop", "_target", "_was_stopped", "_exit_day", "_held"),
            compute,
        )

    def results(self) -> dict[str, Column]:
        was_stopped = F.col("_was_stopped") > 0
        return {
            "stop_price": F.col("_stop"),
            "target_price": F.col("_target"),
            "outcome": F.when(was_stopped, "stop")
            .when(~was_stopped, "target")
            .otherwise("open"),
            "exit_date": F.date_from_unix_date(F.col("_exit_day").cast("int")),
            "sessions_held": F.col("_held").cast("bigint"),
        }


def _round_to_cents(values: np.ndarray) -> np.ndarray:
    """Round as ``round_indicator`` does, so trades are evaluated against the published values."""
    return np.rint(values * 100) / 100 + 0.0
