"""Detect benchmark questions in a corpus, including variants with other numbers, names or units.

Token windows (n-grams) are hashed twice, as a template (``question_templates``) and verbatim
ignoring case, then hash-joined with the benchmark's windows. Template windows aligned with an item
at the same offset count only if their slots are filled consistently: values repeated in the item
must also repeat in the document. A bounded-size Bloom filter prunes corpus windows before the join.

Text shared by many items, such as an instruction, is treated as a prompt, not as evidence of
leakage. Only windows with item-specific tokens are joined, so a prompt never causes a cross join.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.columns import fingerprint, sanitized_text
from candlemill.llm.question_templates import (
    TokenizedTexts,
    encode_words,
    read_template,
    read_wording,
)
from candlemill.llm.tables import WorkerState, persist_table, with_lookup
from candlemill.llm.words import WordEncodingCache, hash_windows, iter_slices
from candlemill.operators.joins import BROADCAST_BYTES, broadcast_if_small

# Caps the Bloom filter at 64 MB. A larger benchmark only sends more false positives to the join.
_MAX_FILTER_WORDS = 2**23
# Bit offsets in a window's hash that select its Bloom filter word and three bits in that word.
_WORD_SHIFT = 41
_BIT_SHIFTS = (23, 29, 35)
# A window's position is measured in elements. A slot is one element regardless of its token count.
_WINDOW_SCHEMA = (
    "key binary, n_tokens bigint, first_token bigint, last_token bigint, n_elements bigint, "
    "position bigint, window bigint, verbatim boolean, fillers array<bigint>, words array<bigint>"
)
_ITEM_COLUMNS = ("item_key", "item_id", "family", "n_own", "is_short")


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of ``width`` words or slots must cover ``min_tokens`` item-specific tokens or a
    ``min_coverage`` fraction of them. Tokens in a window shared by more than ``max_sharers`` items
    are not item-specific, unless the item has no others. Items shorter than ``width`` must match in
    full; those under ``shortest_item`` tokens may be common phrases and are reported separately.

    At least ``min_literal_share`` of a template window must be literal words. A template match
    needs ``min_literals`` distinct ones, and ``min_consistency`` of its repeated slots must agree.
    """

    width: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    max_sharers: int = 3
    shortest_item: int = 5
    min_literal_share: float = 0.375
    min_literals: int = 5
    min_consistency: float = 0.75


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add ``contaminated`` and ``n_items``, the number of ``benchmark`` items in each document.

    For the item with the highest coverage, ``item_id`` is its id, ``coverage`` is the fraction of
    its item-specific tokens matched, and ``reparameterized`` is true if template matching found
    tokens that verbatim matching missed. Ties prefer verbatim matches, then the lowest id.
    These are null, 0 and false for a clean document. ``n_short_items`` counts matches of very short
    items, which do not mark a document as contaminated.

    Empty texts on either side match nothing, and items with the same template count once. An empty
    benchmark leaves all documents clean, and empty ``docs`` returns no rows. Very long texts are
    scanned in full, in linear time and memory.
    """
    is_leak = ~F.col("is_short")
    sort_key = F.struct(
        (-F.col("coverage")).alias("gap"), "reparameterized", "item_id", "coverage"
    )
    match_summary = (
        find_contamination_matches(docs, benchmark, rules)
        .groupBy("fingerprint")
        .agg(
            F.count_distinct(F.when(is_leak, F.col("family"))).alias("n_items"),
            F.count_if("is_short").alias("n_short_items"),
            F.min(F.when(is_leak, sort_key)).alias("best"),
        )
        .select("fingerprint", "n_items", "n_short_items", "best.*")
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "contaminated": F.coalesce(match["n_items"] > 0, F.lit(False)),
            "n_items": F.coalesce(match["n_items"], F.lit(0)),
            "item_id": match["item_id"],
            "coverage": F.coalesce(match["coverage"], F.lit(0.0)),
            "reparameterized": F.coalesce(match["reparameterized"], F.lit(False)),
            "n_short_items": F.coalesce(match["n_short_items"], F.lit(0)),
        }

    lookup = broadcast_if_small(persist_table(match_summary))
    return with_lookup(
        docs, fingerprint(sanitized_text()), lookup, build_output_columns
    )


def find_contamination_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per distinct text, keyed by ``fingerprint``, and benchmark item it contains.

    Items with the same template share a ``family``, whose template is matched for just one of them.
    """
    item_windows = persist_table(build_benchmark_index(benchmark, rules))
    estimated_bytes = F.sum(200 + 8 * (2 * rules.width + F.size("own")))
    n_windows, estimated_bytes, widths = item_windows.agg(
        F.count("*"), estimated_bytes, F.collect_set(F.size("fillers"))
    ).first()
    scanner = _Scanner(
        widths, rules.min_literal_share, _build_bloom_filter(item_windows, n_windows)
    )
    index = (
        F.broadcast(item_windows)
        if (estimated_bytes or 0) <= BROADCAST_BYTES
        else item_windows
    )
    window_matches = (
        _hash_windows(docs, scanner)
        .alias("doc")
        .join(index.alias("item"), ["window", "verbatim"])
    )
    matched_tokens = _collect_distinct_elements("covered")
    verbatim_tokens = _collect_distinct_elements(
        F.when(F.col("verbatim"), F.col("covered"))
    )
    return (
        _score_alignments(window_matches)
        .filter(F.col("consistency") >= rules.min_consistency)
        .filter(F.col("verbatim") | (F.col("literals") >= rules.min_literals))
        .groupBy("fingerprint", *_ITEM_COLUMNS)
        .agg(
            F.size(matched_tokens).alias("matched_tokens"),
            F.size(verbatim_tokens).alias("quoted_tokens"),
        )
        .withColumn("coverage", F.col("matched_tokens") / F.col("n_own"))
        .withColumn("reparameterized", F.col("matched_tokens") > F.col("quoted_tokens"))
        .filter(
            (F.col("matched_tokens") >= rules.min_tokens)
            | (F.col("coverage") >= rules.min_coverage)
        )
        .drop("item_key", "n_own", "quoted_tokens")
    )


def build_benchmark_index(
    benchmark: DataFrame, rules: ContaminationRules = ContaminationRules()
) -> DataFrame:
    """Index each item's distinctive windows, with item-specific token positions in ``own``."""
    distinct_texts = benchmark.groupBy(sanitized_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    windows = persist_table(
        _hash_windows(
            distinct_texts, _Scanner(range(1, rules.width + 1), rules.min_literal_share)
        )
        .filter(F.size("fillers") == F.least("n_elements", F.lit(rules.width)))
        .join(
            distinct_texts.select(fingerprint(F.col("text")).alias("key"), "item_id"),
            "key",
        )
    )
    flagged_windows = persist_table(
        _flag_shared_windows(_deduplicate_templates(windows), rules.max_sharers)
    )
    token_positions = F.sequence("first_token", "last_token")
    is_shared = F.col("is_shared")
    shared_tokens = _collect_distinct_elements(F.when(is_shared, token_positions))
    distinctive_tokens = _collect_distinct_elements(
        F.when(~is_shared & F.col("verbatim"), token_positions)
    )
    prompt_tokens = F.when(F.size(shared_tokens) < F.max("n_tokens"), shared_tokens)
    prompts = flagged_windows.groupBy("key").agg(
        prompt_tokens.otherwise(
            F.array_except(shared_tokens, distinctive_tokens)
        ).alias("prompt")
    )
    derived_columns = {
        "own": F.array_except(token_positions, "prompt"),
        "n_own": F.col("n_tokens") - F.size("prompt"),
        "is_short": F.col("n_tokens") < rules.shortest_item,
    }
    index = (
        flagged_windows.filter(~is_shared)
        .join(prompts, "key")
        .withColumns(derived_columns)
    )
    return (
        index.filter(F.size("own") > 0)
        .withColumnRenamed("key", "item_key")
        .drop("prompt")
    )


def _deduplicate_templates(windows: DataFrame) -> DataFrame:
    """Add ``family`` and keep template windows only for the first item in each family."""
    template_hash = F.bit_xor(
        F.when(~F.col("verbatim"), F.xxhash64("window", "position"))
    )
    item_families = windows.groupBy("key", "item_id").agg(
        F.coalesce(template_hash, F.xxhash64("key")).alias("family")
    )
    representatives = item_families.groupBy("family").agg(
        F.min(F.struct("item_id", "key"))["key"].alias("key")
    )
    return (
        windows.join(item_families.drop("item_id"), "key")
        .join(
            representatives.select("key", F.lit(True).alias("is_first")), "key", "left"
        )
        .filter(F.col("verbatim") | F.col("is_first"))
        .drop("is_first")
    )


def _flag_shared_windows(windows: DataFrame, max_item_count: int) -> DataFrame:
    """Add ``is_shared``, exempting each item's rarest verbatim windows so it stays detectable."""
    item_counts = windows.groupBy("window", "verbatim").agg(
        F.count_distinct("key").alias("sharers")
    )
    min_item_count = F.min("sharers").over(Window.partitionBy("key", "verbatim"))
    threshold = F.greatest(
        F.lit(max_item_count), F.when(F.col("verbatim"), min_item_count)
    )
    windows_with_counts = windows.join(item_counts, ["window", "verbatim"])
    return windows_with_counts.withColumn("is_shared", F.col("sharers") > threshold)


def _score_alignments(window_matches: DataFrame) -> DataFrame:
    """Compute the ``covered`` item tokens and slot ``consistency`` per text, item and offset."""
    item_fillers = F.col("item.fillers")
    doc_fillers = F.col("doc.fillers")

    def count_distinct_over_slots(key_func) -> Column:
        slot_keys = F.transform(
            item_fillers, lambda filler, i: F.when(filler != 0, key_func(filler, i))
        )
        return F.size(_collect_distinct_elements(F.array_compact(slot_keys)))

    n_slots = count_distinct_over_slots(lambda _, i: F.col("item.position") + i)
    n_values = count_distinct_over_slots(lambda filler, _: filler)
    n_substitutions = count_distinct_over_slots(
        lambda filler, i: F.xxhash64(filler, doc_fillers[i])
    )
    # Substitutions range from one per value (fully consistent) to one per slot (inconsistent).
    consistency = F.coalesce(
        F.try_divide(n_slots - n_substitutions, n_slots - n_values), F.lit(1.0)
    )
    return window_matches.groupBy(
        F.col("doc.key").alias("fingerprint"),
        *_ITEM_COLUMNS,
        "verbatim",
        (F.col("doc.position") - F.col("item.position")).alias("offset"),
    ).agg(
        _collect_distinct_elements("own").alias("covered"),
        F.size(_collect_distinct_elements(F.array_remove("item.words", 0))).alias(
            "literals"
        ),
        consistency.alias("consistency"),
    )


def _collect_distinct_elements(arrays: Column | str) -> Column:
    """Collect the distinct elements of a group's arrays. The size is bounded by the item length."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    filter_words = np.zeros(
        min(1 << (4 * n_windows).bit_length(), _MAX_FILTER_WORDS), np.int64
    )
    word_index = F.shiftrightunsigned("window", _WORD_SHIFT) % len(filter_words)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_masks = (
        windows.groupBy(word_index).agg(F.bit_or(F.expr(bitmask_sql))).toArrow()
    )
    filter_words[word_masks.column(0).to_numpy()] = word_masks.column(1).to_numpy()
    return filter_words.view(np.uint64)


def _hash_windows(texts: DataFrame, scanner: "_Scanner") -> DataFrame:
    scanner_state = WorkerState(texts.sparkSession, scanner)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = batch.take(
                pc.index_in(batch["key"].unique(), value_set=batch["key"])
            )
            for row_slice in iter_slices(distinct_rows["text"]):
                yield from scanner_state.value.scan(distinct_rows[row_slice])

    keyed_texts = texts.select(
        fingerprint(sanitized_text()).alias("key"), sanitized_text().alias("text")
    )
    return keyed_texts.mapInArrow(hash_texts, _WINDOW_SCHEMA)


@dataclass
class _Scanner:
    """Extracts the text windows that pass the Bloom filter, or all windows if there is none."""

    widths: Sequence[int]
    min_literal_share: float
    bloom: np.ndarray | None = None

    def scan(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = self._memo(batch["text"])
        for verbatim, parse in ((True, read_wording), (False, read_template)):
            tokenized = parse(tokens)
            for width in self.widths:
                yield self._describe(batch["key"], tokenized, width, verbatim)

    @functools.cached_property
    def _memo(self) -> WordEncodingCache:
        return WordEncodingCache(encode_words, np.uint64)

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        if self.bloom is None:
            return np.arange(len(hashes))
        word_indices = (hashes >> np.uint64(_WORD_SHIFT)).view(np.int64) & (
            len(self.bloom) - 1
        )
        filter_words = self.bloom[word_indices]
        might_contain = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SHIFTS:
            might_contain &= filter_words >> (
                hashes >> np.uint64(shift) & np.uint64(63)
            )
        return np.flatnonzero(might_contain)

    def _describe(
        self, keys: pa.Array, tokenized: TokenizedTexts, width: int, verbatim: bool
    ) -> pa.RecordBatch:
        """Build rows for candidate windows that lie within one text and have enough literals."""
        (elements, offsets), token_offsets = tokenized.elements, tokenized.edges
        hashes = hash_windows(elements, width)
        starts = self._candidates(hashes)
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        if verbatim and self.bloom is not None:
            # Deduplicate verbatim windows per document, since one occurrence is enough to match.
            dedup_keys = np.column_stack([text_indices, hashes[starts].view(np.int64)])
            first_indices = np.unique(dedup_keys, axis=0, return_index=True)[1]
            starts = starts[first_indices]
            text_indices = text_indices[first_indices]
        text_start = offsets[text_indices]
        text_end = offsets[text_indices + 1]
        element_indices = starts[:, None] + np.arange(width)
        fillers = tokenized.fillers[element_indices].view(np.int64)
        literal_words = np.where(
            fillers == 0, elements[element_indices].view(np.int64), 0
        )
        filler_offsets = np.arange(len(starts) + 1) * width
        columns = {
            "key": keys.take(text_indices),
            "n_tokens": token_offsets[text_end] - token_offsets[text_start],
            "first_token": token_offsets[starts] - token_offsets[text_start],
            "last_token": token_offsets[starts + width] - token_offsets[text_start] - 1,
            "n_elements": text_end - text_start,
            "position": starts - text_start,
            "window": hashes[starts].view(np.int64),
            "verbatim": np.full(len(starts), verbatim),
            "fillers": pa.ListArray.from_arrays(filler_offsets, fillers.ravel()),
            "words": pa.ListArray.from_arrays(filler_offsets, literal_words.ravel()),
        }
        has_enough_literals = (fillers == 0).sum(
            axis=1
        ) >= self.min_literal_share * width
        return pa.record_batch(columns).filter(
            has_enough_literals & (starts + width <= text_end)
        )
