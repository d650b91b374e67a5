"""A versioned Parquet table with crash-safe writes that a job can overwrite while reading it."""

import math
import re
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.joins import KeyFilter, broadcast_if_small
from candlemill.schemas import column_names, conform_to_schema, empty_dataframe
from candlemill.session import materialize
from candlemill.sources import filesystem
from candlemill.sources.parquet import clustered, read_parquet, write_parquet

# The effect of an upserted row on existing rows with the same key: REPLACE overwrites them, ADD
# appends to them, and DROP is a tombstone that deletes them.
REPLACE, ADD, DROP = "replace", "add", "drop"

# Version number and kind, plus the key columns for an upsert: 00000007-upsert-ticker-date.
# Compaction appends the first version covered and the compaction generation: 00000007-full.1.2.
_VERSION_NAME_PATTERN = re.compile(
    r"(\d+)-(full|append|upsert)((?:-\w+)*)(?:\.(\d+)\.(\d+))?"
)
_SUCCESS_MARKER = "_SUCCESS"


class Version(NamedTuple):
    """A version directory holding the result of writes ``first`` through ``number``."""

    number: int
    fold: int
    kind: str
    key: list[str]
    first: int
    path: str


class VersionedTable:
    """A directory of numbered Parquet versions, each committed by a ``_SUCCESS`` marker.

    Every write adds a version and never modifies existing files. A ``full`` version is a complete
    snapshot. An ``upsert`` or ``append`` version stores only a delta, so small batches are cheap
    to write. Only one writer is supported at a time, but :meth:`fold` may run concurrently with it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = ("ticker",),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._columns = column_names(schema)
        self._upsert_kind = "-".join(["upsert", *key])
        self._own_files: dict[str, dict[str, int]] = {}
        self._obsolete_since: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return bool(self.versions())

    def versions(self) -> list[Version]:
        """Return the active versions, newest first."""
        return _list_active_versions(self.spark, self.path)

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by key. Later writes do not affect it."""
        versions = self.versions()
        if not versions:
            return empty_dataframe(self.spark, self.schema)
        rows = self._marked_rows(versions, versions, key_filter)
        return rows.filter(_is_live()).selectExpr(*self._columns)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._write(rows, "full")

    def upsert(self, rows: DataFrame, effect: Column | None = None) -> DataFrame:
        """Replace all existing rows for each key in ``rows`` and return the written rows.

        ``effect`` selects ``REPLACE``, ``ADD`` or ``DROP`` per key, all in one atomic write.
        """
        rows = rows.withColumn("_effect", F.lit(REPLACE) if effect is None else effect)
        if not self.exists():
            return self.replace(rows.filter(F.col("_effect") != DROP))
        return self._write(rows, self._upsert_kind)

    def start_from(self, seed: DataFrame, rows: DataFrame) -> DataFrame:
        """Bootstrap the table from ``seed`` with ``rows`` upserted, and return the upserted rows.

        The remaining seed keys are written last, so superseded rows are never stored. Until that
        write commits, the table has no full version and does not exist.
        """
        version_number = self._next_number()
        written_df = self._write(rows, self._upsert_kind, version_number + 1)
        upserted_keys = KeyFilter(materialize(written_df.select(*self.key).distinct()))
        self._write(self.clustered(upserted_keys.drop(seed)), "full", version_number)
        return written_df

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` without deduplicating and return the written rows."""
        return self._write(rows, "append" if self.exists() else "full")

    def insert_new(self, rows: DataFrame) -> None:
        """Insert rows whose key is not in the table yet. Skip the write if there are none."""
        rows = materialize(rows)
        if self.exists():
            rows = materialize(
                rows.join(self._rows_with_keys_of(rows), self.key, "left_anti")
            )
        if not rows.isEmpty():
            self.append(rows)

    def update(self, rows: DataFrame) -> None:
        """Upsert only new or changed rows, if any. ``rows`` must have one row per key."""
        rows = materialize(conform_to_schema(rows, self.schema))
        if self.exists():
            rows = materialize(rows.subtract(self._rows_with_keys_of(rows)))
        if not rows.isEmpty():
            self.upsert(rows)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Range-partition ``rows`` by key, using the first non-key column to split skewed keys."""
        non_key_columns = [name for name in self._columns if name not in self.key]
        return clustered(rows, *self.key, *non_key_columns[:1])

    def census(self) -> list[tuple[Version, int, int]]:
        """Return each version with its live and superseded row counts. Only keys are read."""
        versions = self.versions()
        by_version = self._marked_rows(versions, versions).groupBy("_version")
        count_rows = by_version.agg(
            F.count_if(_is_live()), F.count_if(~_is_live())
        ).collect()
        counts = {number: (live, superseded) for number, live, superseded in count_rows}
        return [(version, *counts.get(version.number, (0, 0))) for version in versions]

    def fold(self, source_versions: Sequence[Version]) -> None:
        """Compact consecutive versions, given newest first, into one without superseded rows.

        The result reuses the newest source version's number, so concurrent writes take precedence.
        It is committed only after its rows have been read back and verified against the source.
        """
        newest = source_versions[0]
        oldest = source_versions[-1]
        later_versions = [
            version for version in self.versions() if version.first > newest.number
        ]
        rows = self._marked_rows(source_versions, [*later_versions, *source_versions])
        if oldest.kind == "full" or all(
            version.kind == "append" for version in source_versions
        ):
            kind = oldest.kind
            rows = rows.filter(_is_live()).select(*self._columns)
        else:
            kind = self._upsert_kind
            rows = rows.filter("_stands").select(*self._columns, "_effect")
        all_versions = _list_versions(self.spark, self.path)
        generation = max(v.fold for v in all_versions if v.number == newest.number) + 1
        path = f"{self.path}/{newest.number:08d}-{kind}.{oldest.first}.{generation}"
        write_parquet(self.clustered(rows), path, marked=False)
        if not _have_same_rows(rows, read_parquet(self.spark, _schema_ddl(rows), path)):
            raise OSError(f"{path} does not hold the rows that were written to it")
        filesystem.concatenate_files(self.spark, b"", [], f"{path}/{_SUCCESS_MARKER}")
        self._own_files[path] = filesystem.list_sizes(self.spark, path)

    def obsolete_versions(self) -> list[str]:
        """Return the paths of committed but inactive versions, for a retention policy to delete."""
        # List these first so that a concurrently committed version is not mistaken for obsolete.
        committed = [
            v
            for v in _list_versions(self.spark, self.path)
            if _is_complete(self.spark, v)
        ]
        active = self.versions()
        return [
            version.path for version in committed if active and version not in active
        ]

    def reclaim(self, grace_seconds: float = 0) -> None:
        """Delete obsolete files, limited to those written by this instance.

        In-flight readers get ``grace_seconds`` from the first call that finds the files obsolete.
        Nothing is deleted if a file of an active version is missing or has changed size. Must not
        run concurrently with a write or compaction on this instance.
        """
        now = time.monotonic()
        active_paths = [version.path for version in self.versions()]
        obsolete = [
            path
            for path in self._own_files
            if active_paths and path not in active_paths
        ]
        expired = [
            p
            for p in obsolete
            if now - self._obsolete_since.setdefault(p, now) >= grace_seconds
        ]
        for path in active_paths if expired else ():
            file_sizes = filesystem.list_sizes(self.spark, path)
            if not self._own_files.get(path, {}).items() <= file_sizes.items():
                raise OSError(f"{path} is damaged; older versions are kept")
        for path in expired:
            names = sorted(
                self._own_files.pop(path), key=lambda name: name != _SUCCESS_MARKER
            )
            filesystem.remove_files(self.spark, path, names)
            del self._obsolete_since[path]

    def disk_usage(self) -> tuple[int, int]:
        """Return total rows and bytes of all data files, including obsolete or uncommitted ones."""
        paths = [version.path for version in _list_versions(self.spark, self.path)]
        listings = (filesystem.list_sizes(self.spark, path).items() for path in paths)
        num_bytes = sum(
            size
            for files in listings
            for name, size in files
            if name.startswith("part-")
        )
        reader = self.spark.read.schema(self.schema).option("pathGlobFilter", "part-*")
        return reader.parquet(*paths).count(), num_bytes

    def _next_number(self) -> int:
        return (
            max((v.number for v in _list_versions(self.spark, self.path)), default=0)
            + 1
        )

    def _write(
        self, rows: DataFrame, kind: str, version_number: int | None = None
    ) -> DataFrame:
        path = f"{self.path}/{version_number or self._next_number():08d}-{kind}"
        effect_ddl = ", _effect string" if kind == self._upsert_kind else ""
        write_parquet(conform_to_schema(rows, self.schema + effect_ddl), path)
        self._own_files[path] = filesystem.list_sizes(self.spark, path)
        return read_parquet(self.spark, self.schema, path)

    def _rows_with_keys_of(self, rows: DataFrame) -> DataFrame:
        return self.read(KeyFilter(rows.select(*self.key)))

    def _marked_rows(
        self,
        source_versions: Sequence[Version],
        versions: Sequence[Version],
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Scan ``source_versions``, setting ``_stands`` on rows not superseded by ``versions``."""
        rows = self._scan(source_versions, key_filter)
        upserts = [
            v
            for v in versions
            if v.kind == "upsert" and v.number > source_versions[-1].number
        ]
        if not upserts:
            return rows.withColumn("_stands", F.lit(True))
        superseding_df = self._scan(upserts, key_filter).filter(F.col("_effect") != ADD)
        latest_df = superseding_df.groupBy(*self.key).agg(
            F.max("_version").alias("_newest")
        )
        has_size_bound = key_filter is not None and key_filter.keys.columns == self.key
        latest_df = (
            key_filter.broadcast_if_small(latest_df)
            if has_size_bound
            else broadcast_if_small(latest_df)
        )
        is_current = F.col("_newest").isNull() | (F.col("_version") >= F.col("_newest"))
        return rows.join(latest_df, self.key, "left").withColumn("_stands", is_current)

    def _scan(
        self, versions: Sequence[Version], key_filter: KeyFilter | None
    ) -> DataFrame:
        """Read ``versions`` in a single scan, deriving ``_version`` from each row's file path."""
        paths = (version.path for version in versions)
        rows = read_parquet(self.spark, f"{self.schema}, _effect string", *paths)
        path_expr = "substring_index(_metadata.file_path, '/', -2)"
        versioned_df = rows.selectExpr(
            *self._columns,
            f"bigint(substring_index({path_expr}, '-', 1)) AS _version",
            f"coalesce(_effect, if(contains({path_expr}, '-append'), '{ADD}', '{REPLACE}')) AS _effect",
        )
        return key_filter.keep(versioned_df) if key_filter else versioned_df


def open_table(spark: SparkSession, path: str) -> VersionedTable | None:
    """Open the table at ``path``, inferring its schema and key. Return None if there is none."""
    versions = _list_active_versions(spark, path)
    if not versions:
        return None
    # Infer the schema from the newest version, since a seed may be missing some columns.
    schema = _schema_ddl(spark.read.parquet(versions[0].path).drop("_effect"))
    key = next(
        (v.key for v in versions if v.kind == "upsert"), column_names(schema)[:1]
    )
    return VersionedTable(spark, path, schema, key)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the versioned table at ``path``."""
    table = open_table(spark, path)
    if table is None:
        raise FileNotFoundError(f"{path} holds no complete version")
    return table.read()


def compact_table(spark: SparkSession, path: str) -> bool:
    """Compact all active versions into one full version. Return whether compaction was needed."""
    table = open_table(spark, path)
    versions = table.versions() if table else []
    if len(versions) > 1:
        table.fold(versions)
    return len(versions) > 1


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new full version of the table at ``path`` and return the written rows."""
    return VersionedTable(rows.sparkSession, path, _schema_ddl(rows)).replace(rows)


def _is_live() -> Column:
    return F.expr(f"_stands AND _effect != '{DROP}'")


def _have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same row count and checksum."""
    hashed_dfs = (
        df.select(F.lit(sign).alias("sign"), F.xxhash64("*").alias("hash"))
        for sign, df in ((1, left), (-1, right))
    )
    return not any(
        DataFrame.union(*hashed_dfs).agg(F.sum("sign"), F.bit_xor("hash")).first()
    )


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


def _list_versions(spark: SparkSession, path: str) -> list[Version]:
    """List all versions, committed or not, oldest first."""
    versions = []
    for match in filter(
        None, map(_VERSION_NAME_PATTERN.fullmatch, filesystem.list_names(spark, path))
    ):
        number, kind, key, first, generation = match.groups()
        version_id = int(number), int(generation or 0)
        key = key.split("-")[1:]
        versions.append(
            Version(*version_id, kind, key, int(first or number), f"{path}/{match[0]}")
        )
    return sorted(versions, key=lambda v: (v.number, v.fold, v.kind == "full"))


def _is_complete(spark: SparkSession, version: Version) -> bool:
    return filesystem.exists(spark, f"{version.path}/{_SUCCESS_MARKER}")


def _list_active_versions(spark: SparkSession, path: str) -> list[Version]:
    """List committed versions not replaced by compaction, from newest to the latest full one."""
    active, covered_from = [], math.inf
    for version in reversed(_list_versions(spark, path)):
        if version.number < covered_from and _is_complete(spark, version):
            active.append(version)
            covered_from = version.first
            if version.kind == "full":
                return active
    return []
