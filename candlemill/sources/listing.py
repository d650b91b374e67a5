"""Distributed listing and reading of folders with many small files.

Spark's built-in file sources keep the entire listing on the driver and skip empty files.
"""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.session import materialize
from candlemill.sources import filesystem

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "is_folder": pa.bool_()}
)
_BYTES_PER_TASK = 128 * 1024 * 1024
_BYTES_PER_BATCH = 8 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes readable in the same time.
_FILE_OPEN_COST_BYTES = 256 * 1024


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List the relative ``path`` and ``size`` of each file in ``folder``, including empty files.

    Folders at the same depth are listed in parallel. As in Spark, names that start with a dot or an
    underscore are ignored.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    folder_uri = filesystem.qualify_path(spark, folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder_uri)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = fs.get_file_info(
                pyarrow.fs.FileSelector(posixpath.join(root, parent))
            )
            visible_entries = [
                entry for entry in entries if not entry.base_name.startswith((".", "_"))
            ]
            paths = [
                posixpath.join(parent, entry.base_name) for entry in visible_entries
            ]
            folder_flags = [
                entry.type == pyarrow.fs.FileType.Directory for entry in visible_entries
            ]
            yield pa.record_batch(
                [paths, [entry.size for entry in visible_entries], folder_flags],
                _LISTING_SCHEMA,
            )

    def list_entries(folders: DataFrame) -> DataFrame:
        schema = "path string, size bigint, is_folder boolean"
        return materialize(folders.mapInArrow(list_folders, schema))

    listing = current_level = list_entries(
        spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    )
    while recursive and not current_level.filter("is_folder").isEmpty():
        num_partitions = spark.sparkContext.defaultParallelism
        current_level = list_entries(
            current_level.filter("is_folder").repartition(num_partitions, "path")
        )
        listing = listing.union(current_level)
    return listing.filter(F.col("size").isNotNull() & ~F.col("is_folder")).drop(
        "is_folder"
    )


def with_content(listing: DataFrame, folder: str) -> DataFrame:
    """Read each file in a :func:`list_files` result into a binary ``content`` column."""
    spark = listing.sparkSession
    folder_uri = filesystem.qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), start=1):
                with fs.open_input_file(f"{root}/{path}") as source:
                    contents.append(source.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or files_read == len(batch):
                    rows = batch[files_read - len(contents) : files_read]
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    file_count, total_cost_bytes = listing.agg(
        F.count("*"), F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
    ).first()
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        (total_cost_bytes or 0) // _BYTES_PER_TASK, min(file_count, parallelism), 1
    )
    schema = listing.withColumn("content", F.lit(None).cast("binary")).schema
    return listing.repartition(num_partitions, "path").mapInArrow(read_files, schema)
