"""Hadoop file system operations that Spark's readers and writers do not provide."""

import contextlib
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

from candlemill.session import get_checkpoint_dir

_COPY_BUFFER_BYTES = 1024 * 1024


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List entry names in a fixed number of JVM calls, or return [] if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    # Parse {folder/a,folder/b}; fall back to per-path JVM calls if the folder prefix differs.
    parent = fs.makeQualified(hadoop_path).toString().rstrip("/")
    names = f",{listing[1:-1]}".split(f",{parent}/")[1:]
    return names if len(names) == len(paths) else [path.getName() for path in paths]


def list_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each entry name to its size in bytes, or return {} if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder, or 0 if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def concatenate_files(
    spark: SparkSession, header: bytes, part_paths: Iterable[str], target_path: str
) -> None:
    """Write ``header`` followed by each part file to a new file, using constant memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target_path)
    copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    with contextlib.closing(fs.create(hadoop_path, False)) as output:
        output.write(header)
        for part_path in part_paths:
            with contextlib.closing(fs.open(_path(spark, part_path))) as source:
                copy_bytes(source, output, _COPY_BUFFER_BYTES)


def publish_staged(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename a staged file or folder to its final path so that readers never see partial writes."""
    fs, destination = _resolve_hadoop_path(spark, target_path)
    if fs.exists(destination):
        # Only the FileContext API can overwrite a file atomically.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(_path(spark, staging_path), destination, options)
    elif not fs.rename(_path(spark, staging_path), destination):
        raise OSError(f"could not rename {staging_path} to {target_path}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def remove_files(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Delete the named files written by the caller, in order, then the folder if it is empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    for name in names:
        fs.delete(_path(spark, f"{folder}/{name}"), False)
    if fs.exists(hadoop_path) and not len(fs.listStatus(hadoop_path)):
        fs.delete(hadoop_path, False)


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the checkpoint directory, deleted on application exit."""
    folder = _create_folder(spark, get_checkpoint_dir(spark), "candlemill")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextlib.contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a new temporary folder under ``parent`` and delete it when the context exits."""
    folder = _create_folder(spark, parent, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _create_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _path(spark: SparkSession, path: str):
    return _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
