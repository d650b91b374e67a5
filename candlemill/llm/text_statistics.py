"""Exact character, word, line and repetition counts for texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.llm.words import (
    Ragged,
    dictionary_encode_lists,
    from_binary,
    iter_slices,
    split_words,
)

SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_marks",
    "n_digits",
    "n_upper_words",
    "n_plain_words",
    "n_short_words",
    "n_distinct_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over a whole, non-null text. Words are split on ASCII whitespace.

    - ``word_chars``: code points in words. ``n_symbols``, ``n_marks`` and ``n_digits``: characters
      in ``SYMBOLS``, ``!?`` and ``0-9`` respectively.
    - ``n_upper_words``: upper-case words of at least three characters. ``n_plain_words``: alphabetic
      words with optional trailing punctuation. ``n_short_words``: words of up to three characters.
    - ``n_doubled_words``: words equal to the previous word. ``n_repeat_words``: words covered by a
      trigram that occurs more than once in the text, including its first occurrence.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS))
    def count_text(texts: pa.Array) -> pa.Array:
        chunk_counts = [
            _word_counts(texts[chunk]) | _line_counts(texts[chunk])
            for chunk in iter_slices(texts)
        ]
        columns = [
            np.concatenate([counts[name] for counts in chunk_counts])
            for name in STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, STATISTICS)

    return count_text(text)


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    vocabulary, words = split_words(texts)
    word_bytes = from_binary(vocabulary.cast(pa.large_binary()), np.uint8)
    lengths = pc.utf8_length(vocabulary).to_numpy()

    def count_chars(chars: bytes) -> np.ndarray:
        return word_bytes.totals(
            np.isin(np.arange(256), list(chars))[word_bytes.values]
        )

    per_word = {
        "word_chars": lengths,
        "n_symbols": count_chars(SYMBOLS),
        "n_marks": count_chars(b"!?"),
        "n_digits": count_chars(b"0123456789"),
        "n_upper_words": np.asarray(pc.utf8_is_upper(vocabulary)) & (lengths > 2),
        "n_plain_words": np.asarray(
            pc.utf8_is_alpha(pc.ascii_rtrim(vocabulary, ".,;:"))
        ),
        "n_short_words": lengths <= 3,
    }
    totals = {
        name: words.totals(counts[words.values]) for name, counts in per_word.items()
    }
    return {"n_words": words.lengths(), **totals, **_repetition_counts(words)}


def _repetition_counts(words: Ragged) -> dict[str, np.ndarray]:
    """Count repetitions per text. Trigrams are factorized, not hashed, so the counts are exact."""
    text_indices = words.owners()
    unigram_ids = _factorize_pairs(text_indices, words.values)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(unigram_ids[:-2], unigram_ids[1:-1]), unigram_ids[2:]
    )
    # Unigram ids are specific to each text, so a trigram that spans two texts never repeats.
    is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
    in_repeated_trigram = np.zeros(len(unigram_ids), bool)
    for offset in range(3):
        in_repeated_trigram[offset : offset + len(trigram_ids)] |= is_repeated
    return {
        "n_distinct_words": words.totals(_is_first_occurrence(unigram_ids)),
        "n_doubled_words": words.totals(np.diff(unigram_ids, prepend=-1) == 0),
        "n_repeat_words": words.totals(in_repeated_trigram),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    distinct_lines, lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(distinct_lines)).to_numpy() > 0
    )
    lines = lines.keep(has_word[lines.values])
    is_first = _is_first_occurrence(_factorize_pairs(lines.owners(), lines.values))
    return {"n_lines": lines.lengths(), "n_dup_lines": lines.totals(~is_first)}


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair of 31-bit values, in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
