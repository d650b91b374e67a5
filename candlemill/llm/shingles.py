"""Build shingle sets, reduced to the shingles that occur in more than one distinct text.

Shuffling one row per shingle would move many times the size of the corpus. Instead, the distinct
texts are hashed into partitions of a few megabytes (the ``lot`` column). Each partition counts its
shingles locally and shuffles the packed counts to hash-range buckets, which return the totals
greater than one. A shingle that occurs in every text therefore costs one entry per partition,
which avoids hot keys.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import fingerprint, sanitized_text
from candlemill.llm.words import (
    Ragged,
    from_binary,
    hash_strings,
    hash_windows,
    ragged_ranges,
    split_words,
)

_COUNTS_SCHEMA = "bucket bigint, lot bigint, keys binary, counts binary"
_SETS_SCHEMA = (
    "fingerprint binary, doc_id bigint, copies bigint, node bigint, size bigint, "
    "family bigint, shared binary"
)


def compute_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    ASCII letters are lower-cased. A text with fewer than ``width`` words yields one shingle, and a
    text without words yields none.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    lengths = words.lengths()
    # Zero-pad each text so that a short text still fills one window.
    starts = words.offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(words.values) + width * len(lengths), np.uint64)
    padded[ragged_ranges(starts, lengths).values] = hash_strings(vocabulary)[
        words.values
    ]
    window_starts = ragged_ranges(starts, np.maximum(lengths - width + 1, lengths > 0))
    shingles = Ragged(
        hash_windows(padded, width)[window_starts.values], window_starts.offsets
    )
    for values in shingles.lists():
        values.sort()
    is_first = _is_run_start(shingles.values)
    is_first[shingles.offsets[:-1][lengths > 0]] = True
    return shingles.keep(is_first)


def build_reduced_sets(
    docs_df: DataFrame, width: int, threshold: Fraction, n_partitions: int
) -> DataFrame:
    """Return one row per distinct text, with its lowest ``doc_id``, ``copies`` count and ``node`` id.

    ``size`` is the number of shingles. If a text shares enough shingles to possibly reach
    ``threshold`` with another text, ``shared`` holds them in ascending order of frequency, and
    ``family`` is their minimum hash, which similar texts usually have in common. Otherwise
    ``family`` is null.
    """
    bucket_bits = max(math.floor(math.log2(n_partitions)), 1)

    def count_partition(partition: pa.Table) -> pa.Table:
        return _count_partition_shingles(partition, width, bucket_bits)

    def reduce_partition(partition: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _reduce_partition_sets(
            partition, global_counts, width, bucket_bits, threshold
        )

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    by_partition = (
        texts_df.mapInArrow(
            _combine_duplicates, "text string, doc_id bigint, copies bigint"
        )
        .withColumn("fingerprint", fingerprint(F.col("text")))
        .withColumn("lot", F.pmod(F.xxhash64("fingerprint"), F.lit(n_partitions)))
        .repartition("lot")
        .groupBy("lot", "fingerprint")
        .agg(
            F.first("text").alias("text"),
            F.min("doc_id").alias("doc_id"),
            F.sum("copies").alias("copies"),
        )
        .groupBy("lot")
    )
    partial_counts_df = by_partition.applyInArrow(count_partition, _COUNTS_SCHEMA)
    global_counts_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, _COUNTS_SCHEMA
    )
    return by_partition.cogroup(global_counts_df.groupBy("lot")).applyInArrow(
        reduce_partition, _SETS_SCHEMA
    )


def _combine_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate duplicate texts before the shuffle, so that they do not skew a partition."""
    for batch in batches:
        groups = pa.table(batch).group_by("text", use_threads=False)
        aggregated = groups.aggregate([("doc_id", "min"), ([], "count_all")])
        yield from aggregated.rename_columns(["text", "doc_id", "copies"]).to_batches(
            1000
        )


def _to_bucketed_keys(shingles: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Truncate each shingle hash to a bucket id followed by a 32-bit key.

    Shingles that collide are counted together. A collision can only make a unique shingle appear
    shared, which adds a little work downstream but causes no false negatives.
    """
    return shingles >> np.uint64(32 - bucket_bits)


def _count_partition_shingles(
    partition: pa.Table, width: int, bucket_bits: int
) -> pa.Table:
    bucketed_keys = _to_bucketed_keys(
        compute_shingle_sets(partition["text"].combine_chunks(), width).values,
        bucket_bits,
    )
    bucketed_keys.sort()
    run_starts = np.flatnonzero(_is_run_start(bucketed_keys))
    counts = np.minimum(
        np.diff(run_starts, append=len(bucketed_keys)), 2**16 - 1
    ).astype(np.uint16)
    buckets = (bucketed_keys[run_starts] >> np.uint64(32)).astype(np.int64)
    bucket_offsets = np.append(np.flatnonzero(_is_run_start(buckets)), len(buckets))
    columns = {
        "bucket": buckets[bucket_offsets[:-1]],
        "lot": np.full(len(bucket_offsets) - 1, partition["lot"][0].as_py()),
        "keys": Ragged(
            bucketed_keys[run_starts].astype(np.uint32), bucket_offsets
        ).to_binary(),
        "counts": Ragged(counts, bucket_offsets).to_binary(),
    }
    return pa.table(columns)


def _sum_bucket_counts(tallies: pa.Table) -> pa.Table:
    keys = from_binary(tallies["keys"], np.uint32)
    key_codes = pa.array(keys.values).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_codes, from_binary(tallies["counts"], np.uint16).values)[
        key_codes
    ]
    shared_keys = keys.keep(totals > 1)
    columns = {
        "bucket": tallies["bucket"],
        "lot": tallies["lot"],
        "keys": shared_keys.to_binary(),
        "counts": Ragged(
            totals[totals > 1].astype(np.float32), shared_keys.offsets
        ).to_binary(),
    }
    return pa.table(columns).filter(shared_keys.lengths() > 0)


def _reduce_partition_sets(
    partition: pa.Table,
    global_counts: pa.Table,
    width: int,
    bucket_bits: int,
    threshold: Fraction,
) -> pa.Table:
    partition = partition.sort_by("fingerprint")
    shingles = compute_shingle_sets(partition["text"].combine_chunks(), width)
    frequency = _lookup_counts(
        _to_bucketed_keys(shingles.values, bucket_bits), global_counts
    )
    sizes = shingles.lengths()
    n_shared = shingles.totals(frequency > 1)
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    keep_mask = (frequency > 1) & np.repeat(is_candidate, sizes)
    shared = shingles.keep(keep_mask)
    min_hashes = np.zeros(len(partition), np.int64)
    min_hashes[is_candidate] = shared.values[shared.offsets[:-1][is_candidate]].view(
        np.int64
    )
    frequency_order = np.lexsort((frequency[keep_mask], shared.owners()))
    columns = {
        **{name: partition[name] for name in ("fingerprint", "doc_id", "copies")},
        "node": (partition["lot"][0].as_py() << 32) + np.arange(len(partition)),
        "size": sizes,
        "family": pa.array(min_hashes, mask=~is_candidate),
        "shared": Ragged(shared.values[frequency_order], shared.offsets).to_binary(),
    }
    return pa.table(columns)


def _lookup_counts(bucketed_keys: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each key. Keys missing from ``global_counts`` occur once."""
    keys = from_binary(global_counts["keys"], np.uint32)
    buckets = np.repeat(global_counts["bucket"].to_numpy(), keys.lengths()).astype(
        np.uint64
    )
    indices = pc.index_in(
        bucketed_keys, value_set=pa.array(buckets << np.uint64(32) | keys.values)
    )
    counts = np.append(
        from_binary(global_counts["counts"], np.float32).values, np.float32(1)
    )
    return counts[indices.fill_null(-1).to_numpy()]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
