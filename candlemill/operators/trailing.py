"""NumPy rolling aggregates for rows that already go through the recurrence pass.

They round at the same steps as ``windows.Rolling``, so results are bit-identical, but
are vectorized over a block of series. Missing values are NaN; results that can themselves be NaN
use a mask instead.
"""

import functools

import numpy as np

from candlemill.functions.numeric import SUBUNITS_PER_CENT
from candlemill.operators.recurrence import SeriesBlock
from candlemill.operators.windows import largest_block_width


def count(block: SeriesBlock, values: np.ndarray, window_size: int) -> np.ndarray:
    """Count the non-missing values in the last ``window_size`` rows."""
    return integer_sum(block, ~np.isnan(values), window_size)


def integer_sum(block: SeriesBlock, values: np.ndarray, window_size: int) -> np.ndarray:
    """Sum the last ``window_size`` integers. The result is independent of summation order."""
    if window_size == 1:
        return values.astype(np.int64)
    half_sum = integer_sum(block, values, window_size // 2)
    oldest_value = block.lag(values, window_size - 1, 0) if window_size % 2 else 0
    return half_sum + block.lag(half_sum, window_size // 2, 0) + oldest_value


def total(block: SeriesBlock, values: np.ndarray, window_size: int) -> np.ndarray:
    """Sum the values in the last ``window_size`` rows, returning 0 if all are missing."""
    values, width = np.where(np.isnan(values), 0.0, values), largest_block_width(
        window_size
    )
    partial_sum = sum(block.lag(values, offset, 0) for offset in reversed(range(width)))
    covered = window_size - window_size % width
    remainder = (
        block.lag(total(block, values, window_size - covered), covered, 0)
        if covered < window_size
        else 0
    )
    return sum(
        (
            block.lag(partial_sum, offset, 0)
            for offset in reversed(range(0, covered, width))
        ),
        remainder,
    )


def rolling_max(block: SeriesBlock, values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the maximum of the last ``window_size`` rows from two possibly overlapping halves."""
    if window_size == 1:
        return values
    half_max = rolling_max(block, values, window_size - window_size // 2)
    return np.fmax(half_max, block.lag(half_max, window_size // 2))


def deviation(block: SeriesBlock, values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the rolling population standard deviation using Welford's algorithm."""

    def update_moments(moments: tuple, offset: int) -> tuple:
        n, mean, m2 = moments
        value = block.lag(values, offset)
        is_present = ~np.isnan(value)
        n = n + is_present
        delta = np.where(is_present, value - mean, 0.0)
        mean_delta = delta / np.maximum(n, 1)
        return n, mean + mean_delta, m2 + delta * (delta - mean_delta)

    n, _, m2 = functools.reduce(
        update_moments, reversed(range(window_size)), (0.0, 0.0, 0.0)
    )
    return np.ma.array(np.sqrt(m2 / np.maximum(n, 1)), mask=n == 0)


def exact_mean(
    cents: np.ndarray, subunits: np.ndarray, price_count: np.ndarray
) -> np.ndarray:
    """Compute the equivalent of ``numeric.exact_mean`` on NumPy arrays."""
    remainder = subunits % (SUBUNITS_PER_CENT // 2)
    total_cents = (
        cents + (subunits - remainder) / SUBUNITS_PER_CENT + np.sign(remainder) / 4
    )
    return np.ma.array(
        np.rint(total_cents / np.maximum(price_count, 1)) / 100 + 0.0,
        mask=price_count == 0,
    )
