"""Store token ids as flat binary files that a training job can memory-map.

A token store is a folder with three files per shard, all little-endian and without headers:

- ``shard-N.tokens``: the concatenated token ids of its documents, as unsigned 16- or 32-bit
  integers.
- ``shard-N.offsets``: each document's start offset, then the final end offset, as unsigned 64-bit
  integers.
- ``shard-N.docs``: each document's ``doc_id``, as signed 64-bit integers.

The Parquet table ``manifest`` is written last and lists the shards. A shard's ``base`` is the
number of tokens in all preceding shards, so ``base + offset`` is a corpus-wide position.
"""

import functools
import itertools
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlemill.llm.columns import sanitized_text
from candlemill.llm.tables import WorkerState
from candlemill.llm.words import (
    Ragged,
    WordEncodingCache,
    from_binary,
    from_lists,
    lengths_to_offsets,
    iter_slices,
)
from candlemill.sources import filesystem

_SHARD_FILE_TYPES = ("tokens", "offsets", "docs")
_SHARD_SCHEMA = "shard bigint, id_bytes bigint, n_documents bigint, n_without_id bigint, n_tokens bigint"
_DOC_INDEX_SCHEMA = "doc_id bigint, shard bigint, start bigint, n_tokens bigint"
_IDS_PER_BATCH = 4_000_000
_PUNCTUATION = ".,;:!?#$%&*"
_SPACING_PROBE = " Two  words,\tit's.\n\n3.5 " + "".join(
    f"a{char}b{char * 3} " for char in _PUNCTUATION
)


@dataclass
class TextEncoder:
    """Encodes texts using a ``tokenizers`` tokenizer definition and an end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "TextEncoder":
        """Load the tokenizer definition on the driver, so executors do not need the file."""
        return cls(Path(path).read_text("utf-8"), end_id)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text in full and append ``end_id``. No other special tokens are added."""
        if self._memo:
            ids = self._memo(_separate_punctuation(texts))
        else:
            ids = from_lists(self._ids(texts.to_pylist()), self.dtype)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged(terminated_ids, lengths_to_offsets(ids.lengths() + 1))

    @property
    def dtype(self) -> np.dtype:
        """The token id dtype: unsigned 16-bit if every id fits, otherwise unsigned 32-bit."""
        return np.dtype("<u2" if self._highest_id < 2**16 else "<u4")

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def _highest_id(self) -> int:
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    @functools.cached_property
    def _memo(self) -> WordEncodingCache | None:
        """A per-word cache, or None unless the tokenizer drops whitespace and splits off punctuation."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_SPACING_PROBE, *added_tokens])
        words = _separate_punctuation(pa.array([probe]))[0].as_py().split()
        for tokenize in (self._pieces, self._ids):
            text_tokens, *tokens_per_word = tokenize([probe, *words])
            if text_tokens != list(itertools.chain.from_iterable(tokens_per_word)):
                return None
        return WordEncodingCache(self._ids, self.dtype)

    def _pieces(self, texts: list[str]) -> list[list[str]]:
        """Pre-tokenize each text into the pieces that are tokenized independently."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return [[text] for text in texts]
        return [
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            for text in texts
        ]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def write_token_store(
    docs_df: DataFrame, folder: str, encoder: TextEncoder, n_shards: int | None = None
) -> None:
    """Encode all documents into a new token store, in ascending ``doc_id`` order.

    Every row is a document; an empty text is encoded as just the end-of-document id. Null ids sort
    last, and rows with the same id are ordered by a hash of their text. Empty input produces a store
    with no shards. There is one shard per shuffle partition unless ``n_shards`` is given. Executors
    write with PyArrow, so ``folder`` must be on a shared mount, HDFS or an object store. Long texts
    are encoded in full, in memory linear in their length.
    """
    spark = docs_df.sparkSession
    if filesystem.list_sizes(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    store_uri = filesystem.qualify_path(spark, folder)
    broadcast_encoder = WorkerState(
        spark, TextEncoder(encoder.definition, encoder.end_id)
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in itertools.groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            counts = _write_shard(
                shard_batches, _shard_path(store_uri, shard), broadcast_encoder.value
            )
            yield pa.RecordBatch.from_pylist([{"shard": shard, **counts}])

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    partitioned_df = (
        texts_df.repartitionByRange(n_shards, *sort_keys)
        if n_shards
        else texts_df.repartitionByRange(*sort_keys)
    )
    manifest_df = (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(write_shard, _SHARD_SCHEMA)
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest_df.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read a token store as a DataFrame with one row per document.

    The columns are ``doc_id``, ``shard``, ``start`` (the token count of all preceding documents),
    ``n_tokens``, ``ids_crc32`` (the CRC-32 of the token ids as little-endian 32-bit integers) and,
    if ``with_ids`` is true, ``ids``.
    """
    store_uri = filesystem.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_entry in batch.to_pylist():
                yield from _read_shard(store_uri, manifest_entry, with_ids)

    manifest_df = spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )
    schema = f"{_DOC_INDEX_SCHEMA}, ids_crc32 bigint" + (
        ", ids array<bigint>" if with_ids else ""
    )
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_shards, schema
    )


def load_shard(store_uri: str, shard: int, id_bytes: int) -> tuple[np.ndarray, Ragged]:
    """Load a shard's document ids and token ids, memory-mapping local files and fetching remote ones."""
    fs, path = pyarrow.fs.FileSystem.from_uri(_shard_path(store_uri, shard))

    def load_array(file_type: str, dtype: str) -> np.ndarray:
        if isinstance(fs, pyarrow.fs.LocalFileSystem):
            return np.asarray(np.memmap(f"{path}.{file_type}", dtype, mode="r"))
        with fs.open_input_file(f"{path}.{file_type}") as source:
            return np.frombuffer(source.read_buffer(), dtype)

    offsets = load_array("offsets", "<u8").astype(np.int64)
    return load_array("docs", "<i8"), Ragged(
        load_array("tokens", f"<u{id_bytes}"), offsets
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and following ``_PUNCTUATION`` to reduce cache misses."""
    data, offsets = from_binary(texts.cast(pa.large_binary()), np.uint8)
    punct_positions = (
        np.flatnonzero(
            np.isin(np.arange(256), list(_PUNCTUATION.encode())).take(data[1:])
        )
        + 1
    )
    split_points = punct_positions[
        (data[punct_positions - 1] | 0x20) - np.uint8(ord("a")) < 26
    ]
    spaced = Ragged(
        np.insert(data, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
    )
    return spaced.to_binary().view(pa.string())


def _shard_path(store_uri: str, shard: int) -> str:
    return f"{store_uri}/shard-{shard:06d}"


def _write_shard(
    batches: Iterator[pa.RecordBatch], shard_uri: str, encoder: TextEncoder
) -> dict:
    """Write a shard to per-attempt staging files and rename them, so task retries are idempotent."""
    fs, path = pyarrow.fs.FileSystem.from_uri(shard_uri)
    staging_paths = {
        file_type: f"{path}.{file_type}.{uuid.uuid4().hex}.partial"
        for file_type in _SHARD_FILE_TYPES
    }
    counts = {"n_documents": 0, "n_without_id": 0, "n_tokens": 0}
    with (
        fs.open_output_stream(staging_paths["tokens"]) as tokens_file,
        fs.open_output_stream(staging_paths["offsets"]) as offsets_file,
        fs.open_output_stream(staging_paths["docs"]) as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for rows in (
            batch[chunk] for batch in batches for chunk in iter_slices(batch["text"])
        ):
            ids = encoder.encode(rows["text"])
            tokens_file.write(ids.values.astype(encoder.dtype, copy=False))
            offsets_file.write((counts["n_tokens"] + ids.offsets[1:]).astype("<u8"))
            doc_ids_file.write(rows["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            counts["n_documents"] += len(rows)
            counts["n_without_id"] += rows["doc_id"].null_count
            counts["n_tokens"] += len(ids.values)
    for file_type, staging_path in staging_paths.items():
        fs.move(staging_path, f"{path}.{file_type}")
    return {"id_bytes": encoder.dtype.itemsize, **counts}


def _read_shard(
    store_uri: str, manifest_entry: dict, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    doc_ids, (tokens, offsets) = load_shard(
        store_uri, manifest_entry["shard"], manifest_entry["id_bytes"]
    )
    split_points = np.flatnonzero(np.diff(offsets[:-1] // _IDS_PER_BATCH)) + 1
    for row_indices in np.split(np.arange(len(doc_ids)), split_points):
        batch_offsets = offsets[row_indices[0] : row_indices[-1] + 2]
        ids = Ragged(
            tokens[batch_offsets[0] : batch_offsets[-1]].astype("<u4"),
            batch_offsets - batch_offsets[0],
        )
        columns = {
            "doc_id": pa.array(
                doc_ids[row_indices],
                mask=row_indices >= len(doc_ids) - manifest_entry["n_without_id"],
            ),
            "shard": np.full(len(row_indices), manifest_entry["shard"]),
            "start": manifest_entry["base"] + batch_offsets[:-1],
            "n_tokens": ids.lengths(),
            "ids_crc32": np.fromiter(map(zlib.crc32, ids.lists()), np.int64),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                ids.offsets, ids.values.astype(np.int64)
            )
        yield pa.record_batch(columns)
