"""Detect periodic runs: spans of text in which a word sequence repeats consecutively.

At each scale (1, 2, 4, ...) the words are split into blocks of that size, and a convolution finds
where each block recurs at a distance of one to two block sizes (``block_convolution``). A run with
a period in that range contains two adjacent blocks that recur one period later and at no shorter
distance. That match seeds the run, whose boundaries are then less than one block away.

A text of n words takes O(n log^2 n) time regardless of its content, and no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.block_convolution import find_occurrences
from candlemill.llm.columns import bind_once, prefix_scan, sanitized_text
from candlemill.llm.tables import unique_column_name
from candlemill.llm.words import Ragged, iter_slices, split_words

# With fewer repeats, a run is not guaranteed to contain two complete recurring blocks.
MIN_REPEATS = 4

_RUN_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
# Matches a word with its leading whitespace, or the text's trailing whitespace.
_SPACED_WORD_PATTERN = r"\s*+\S+|\s+"


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = 6
) -> DataFrame:
    """Add ``runs`` and ``collapsed_text``, in which each run is reduced to its first period.

    A run is a maximal periodic span of words, reported with its smallest ``period``. Its ``length``
    is at least ``min_words`` words and ``min_repeats`` periods, and its ``start`` is a 0-based word
    index. Runs may overlap or nest, and are sorted by start, then period. Words are compared
    exactly, and the remaining words are joined with a single space.

    Null or empty text yields no runs and an empty ``collapsed_text``. Rows are processed
    independently, so duplicates are preserved and empty input yields empty output. Long texts are
    searched in full for every period, using about 100 bytes of memory per word; the transform
    supports up to 67 million words.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"a run must repeat at least {MIN_REPEATS} times")

    @F.arrow_udf(_RUN_RESULT_SCHEMA)
    def detect_runs_udf(texts: pa.Array) -> pa.Array:
        batches = (texts[batch_slice] for batch_slice in iter_slices(texts))
        return pa.concat_arrays(
            [
                _detect_and_collapse_runs(batch, min_repeats, min_words)
                for batch in batches
            ]
        )

    temp_col = unique_column_name(docs, "found")
    output_cols = {
        "runs": F.col(temp_col)["runs"],
        "collapsed_text": F.col(temp_col)["collapsed"],
    }
    return (
        docs.withColumn(temp_col, detect_runs_udf(sanitized_text()))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def collapse_runs(text: Column, runs: Column) -> Column:
    """Collapse each run in ``text`` to its first period, preserving the remaining whitespace.

    Retains the same words as ``collapsed_text``. Words are removed together with their leading
    whitespace, so text without runs, including null or empty text, is unchanged. Each word is
    visited at most once, even when runs overlap.
    """

    def to_removal_range(run: Column) -> Column:
        first = run["start"] + run["period"]
        end = run["start"] + run["length"]
        return F.struct(first.cast("int").alias("first"), end.cast("int").alias("end"))

    def remove_ranges(words: Column, ranges: Column) -> Column:
        starts = F.array_prepend(prefix_scan(ranges["end"], F.greatest), 0)
        ends = F.array_append(ranges["first"], F.size(words))

        def slice_words(start: Column, end: Column) -> Column:
            return F.when(
                end > start, F.transform(F.sequence(start, end - 1), lambda i: words[i])
            )

        return F.array_join(
            F.flatten(F.array_compact(F.zip_with(starts, ends, slice_words))), ""
        )

    tokens = F.regexp_extract_all(text, F.lit(_SPACED_WORD_PATTERN), 0)
    sorted_ranges = F.sort_array(F.transform(runs, to_removal_range))
    collapsed = bind_once(
        tokens,
        lambda words: bind_once(
            sorted_ranges, lambda ranges: remove_ranges(words, ranges)
        ),
    )
    return F.when(F.size(runs) > 0, collapsed).otherwise(text)


def locate_runs(words: Ragged, min_repeats: int, min_words: int) -> np.ndarray:
    """Return sorted (start, end, period) rows, with positions indexing the flattened ``words``."""
    lengths = words.lengths()
    first_sentinel = words.values.max(initial=0) + 1
    # Terminate each text with a unique sentinel so that runs cannot cross text boundaries.
    tokens = np.insert(
        words.values, words.offsets[1:], first_sentinel + np.arange(len(lengths))
    )
    positions = np.insert(
        np.arange(len(words.values)), words.offsets[1:], words.offsets[1:]
    )
    text_lengths = np.repeat(lengths, lengths + 1)
    runs_by_scale = [np.empty((0, 3), np.int64)]
    block_size = 1
    while (
        can_fit_run := text_lengths >= max(min_words, min_repeats * block_size)
    ).any():
        tokens = tokens[can_fit_run]
        positions = positions[can_fit_run]
        text_lengths = text_lengths[can_fit_run]
        starts, ends, periods = _find_candidate_runs(tokens, block_size)
        is_long_enough = ends - starts >= np.maximum(min_words, min_repeats * periods)
        runs_by_scale.append(
            np.column_stack([positions[starts], positions[ends], periods])[
                is_long_enough
            ]
        )
        block_size *= 2
    runs = np.concatenate(runs_by_scale)
    # Larger scales find the same run at multiples of its period. Deduplicate, keeping the first.
    runs = runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find_candidate_runs(
    tokens: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and periods of the candidate runs seeded at ``block_size``."""
    padding = (
        tokens.max()
        + 1
        + np.arange(3 * block_size + -len(tokens) % block_size, dtype=tokens.dtype)
    )
    tokens = np.concatenate([padding[:block_size], tokens, padding[block_size:]])
    distances = _seed_distances(tokens, block_size)
    # Adjacent seeds with the same distance belong to the same run.
    first_seeds = np.flatnonzero((distances > 0) & (np.diff(distances, prepend=0) != 0))
    last_seeds = np.flatnonzero((distances > 0) & (np.diff(distances, append=0) != 0))
    starts = first_seeds * block_size
    ends = (last_seeds + 2) * block_size
    periods = distances[first_seeds]

    def match_lengths(origins: np.ndarray, direction: int) -> np.ndarray:
        indices = origins[:, None] + direction * np.arange(block_size)
        return (tokens[indices] != tokens[indices + periods[:, None]]).argmax(axis=1)

    return (
        starts - match_lengths(starts - 1, -1) - block_size,
        ends + match_lengths(ends, 1) + periods - block_size,
        periods,
    )


def _seed_distances(tokens: np.ndarray, block_size: int) -> np.ndarray:
    """Return the shortest distance at which each block and its successor both recur, or 0.

    Every adjacent pair includes an even-indexed block, so an odd-indexed block is convolved only
    if one of its neighbours recurs.
    """
    windows = sliding_window_view(tokens, 2 * block_size)[block_size::block_size]
    blocks = tokens.reshape(-1, block_size)[: len(windows)]
    matches = np.zeros(blocks.shape, bool)
    matches[::2] = find_occurrences(blocks[::2], windows[::2])
    even_indices = np.flatnonzero(matches) // block_size
    odd_indices = np.union1d(even_indices - 1, even_indices + 1)
    matches[odd_indices] = find_occurrences(blocks[odd_indices], windows[odd_indices])
    pairs, shifts = np.divmod(np.flatnonzero(matches[:-1] & matches[1:]), block_size)
    is_nearest = np.diff(pairs, prepend=-1) > 0
    distances = np.zeros(len(blocks), np.int64)
    distances[pairs[is_nearest]] = block_size + shifts[is_nearest]
    return distances


def _detect_and_collapse_runs(
    texts: pa.Array, min_repeats: int, min_words: int
) -> pa.Array:
    vocabulary, words = split_words(texts)
    starts, ends, periods = locate_runs(words, min_repeats, min_words).T
    text_starts = words.offsets[words.offsets.searchsorted(starts, side="right") - 1]
    fields = [starts - text_starts, ends - starts, periods]
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])

    def count_by_position(positions: np.ndarray) -> np.ndarray:
        return np.bincount(positions, minlength=len(words.values) + 1)[:-1]

    retained = words.keep(
        np.cumsum(count_by_position(starts + periods) - count_by_position(ends)) == 0
    )
    retained_words = pa.ListArray.from_arrays(
        retained.offsets, vocabulary.cast(pa.string()).take(retained.values)
    )
    runs_per_text = pa.ListArray.from_arrays(starts.searchsorted(words.offsets), runs)
    return pa.StructArray.from_arrays(
        [runs_per_text, pc.binary_join(retained_words, " ")], ["runs", "collapsed"]
    )
