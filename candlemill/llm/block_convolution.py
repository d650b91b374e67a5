"""Exact matching of integer blocks within windows using number-theoretic transforms (NTT).

A block matches at a shift if and only if the sum of squared differences there is zero. The cross
term of that sum is a convolution, which the NTT computes for all shifts at once, modulo a prime and
without rounding error. If the sum is divisible by primes whose product exceeds it, it must be zero.
"""

import numpy as np

MAX_BLOCK_SIZE = 2**23

# Primes that have roots of unity of order 2**24, each mapped to a primitive root.
_PRIMITIVE_ROOTS = {167_772_161: 3, 469_762_049: 3, 754_974_721: 11}
# Number of values transformed per batch, chosen to keep the working arrays in the CPU cache.
_VALUES_PER_PASS = 2**14


def find_occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask where ``[i, s]`` is true if ``blocks[i]`` occurs in ``windows[i]`` at ``s``.

    The block length must be a power of two and the window length twice that. The shift ``s`` is
    less than the block length. Values must be between 0 and 2**31.
    """
    n_blocks, block_size = blocks.shape
    if block_size > MAX_BLOCK_SIZE:
        raise ValueError(f"a block may have at most {MAX_BLOCK_SIZE} values")
    max_sum = block_size * int(max(blocks.max(initial=0), windows.max(initial=0))) ** 2
    is_match = np.ones((n_blocks, block_size), bool)
    candidate_rows = np.arange(n_blocks)
    modulus = 1
    for prime in _PRIMITIVE_ROOTS:
        roots = _roots_of_unity(2 * block_size, prime)
        batch_size = max(_VALUES_PER_PASS // block_size, 1)
        for start in range(0, len(candidate_rows), batch_size):
            rows = candidate_rows[start : start + batch_size]
            sums = _squared_differences(blocks[rows].T, windows[rows].T, roots, prime)
            is_match[rows] &= sums.T == 0
        candidate_rows = np.unique(np.flatnonzero(is_match) // block_size)
        modulus = modulus * prime
        if modulus > max_sum:
            break
    return is_match


def _squared_differences(
    blocks: np.ndarray, windows: np.ndarray, roots: np.ndarray, prime: int
) -> np.ndarray:
    """Sum the squared differences per shift, mod ``prime``. Each column is a block/window pair."""
    block_size = len(blocks)
    windows = _reduce_modulo(windows.astype(np.int64, order="C"), prime)
    reversed_blocks = np.zeros_like(windows)
    reversed_blocks[:block_size] = blocks[::-1]
    blocks = _reduce_modulo(reversed_blocks[:block_size], prime)
    product = _number_theoretic_transform(
        reversed_blocks, roots, prime
    ) * _number_theoretic_transform(windows, roots, prime)
    # Applying the NTT twice reverses all values but the first and scales them by the length.
    scaled_convolution = _number_theoretic_transform(
        _reduce_modulo(product, prime), roots, prime
    )[1 - block_size - np.arange(block_size)]
    squares = _reduce_modulo(windows * windows, prime)
    prefix_sums = squares.cumsum(axis=0) - squares
    block_square_sums = _reduce_modulo(blocks * blocks, prime).sum(axis=0)
    return _reduce_modulo(
        block_square_sums
        + prefix_sums[block_size:]
        - prefix_sums[:block_size]
        - scaled_convolution * pow(block_size, -1, prime),
        prime,
    )


def _number_theoretic_transform(
    columns: np.ndarray, roots: np.ndarray, prime: int
) -> np.ndarray:
    """Compute the NTT of each column with Stockham butterflies, which need no bit reversal.

    Sums are reduced lazily. They grow by one prime per stage, so products still fit in 63 bits.
    """
    size, n_columns = columns.shape
    stage = columns.reshape(1, size * n_columns)
    while (stage_size := len(stage)) < size:
        half = stage.shape[1] // 2
        even, odd = stage[:, :half], stage[:, half:]
        if stage_size > 1:
            odd = _reduce_modulo(odd * roots[:: size // (2 * stage_size), None], prime)
        stage = np.empty((2 * stage_size, half), np.int64)
        np.add(even, odd, out=stage[:stage_size])
        np.subtract(even, odd, out=stage[stage_size:])
    return _reduce_modulo(stage, prime)


def _roots_of_unity(order: int, prime: int) -> np.ndarray:
    """Return the first ``order // 2`` powers of a root of this order, as centered residues."""
    root = pow(_PRIMITIVE_ROOTS[prime], (prime - 1) // order, prime)
    powers = np.ones(1, np.int64)
    while len(powers) < order // 2:
        powers = np.concatenate(
            [powers, powers * pow(root, len(powers), prime) % prime]
        )
    return np.where(powers > prime // 2, powers - prime, powers)


def _reduce_modulo(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce modulo ``prime`` in place. NumPy vectorizes floor division, but not ``%``."""
    multiples = values // prime
    multiples *= prime
    values -= multiples
    return values
