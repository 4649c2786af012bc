"""Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A versioned JSON manifest lists the directories that make up
each table, and writing the next manifest commits the transaction atomically. A run that fails
before committing leaves only orphaned directories, so it is safe to retry.

Each directory is labeled with a partition value, such as a date, so that partitions can be read
or overwritten individually.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipewatch.session import empty_dataframe, new_scratch_path
from swipewatch.storage.folders import Folder

DEFAULT_PARTITION = "none"
_PARTITION_COLUMN = "part"
_DATA_DIR = "tables"
_COMPRESSION = "zstd"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed after this transaction began."""


@dataclass(frozen=True)
class WriteResult:
    """The written rows, read back from storage, and their partition values."""

    rows: DataFrame
    labels: list[str]


class Snapshot:
    """A view of the warehouse at a single manifest version."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, manifest: dict
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._marks: dict[str, Any] = manifest.get("marks", {})

    def tables(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._tables)

    def labels(self, table: str) -> list[str]:
        """Return a table's partition values, sorted."""
        return sorted(self._parts(table))

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker, such as the last date a job processed."""
        return self._marks.get(name, default)

    def read(
        self,
        table: str,
        labels: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table, or only the partitions in ``labels``.

        If ``schema`` is provided, a missing table is read as an empty DataFrame.
        """
        if schema is None:
            if table not in self._tables:
                raise KeyError(f"no table {table!r} in {self.root}")
            schema = StructType.fromJson(self._tables[table]["schema"])
        partitions = self._parts(table)
        selected = (
            partitions if labels is None else sorted(set(labels) & set(partitions))
        )
        return self._scan(
            [path for partition in selected for path in partitions[partition]], schema
        )

    def labels_holding(
        self, table: str, keys_df: DataFrame, partition_col: Column
    ) -> list[str]:
        """Return the partitions that contain any key in ``keys_df``, so a merge can skip the rest.

        ``partition_col`` computes each row's partition value. Only the key and partition columns
        are read.
        """
        if not self.labels(table):
            return []
        matched_df = self.read(table).join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )
        return [
            value
            for (value,) in matched_df.select(_partition_value(partition_col))
            .distinct()
            .collect()
        ]

    def unlisted_folders(self) -> list[str]:
        """Return directories not referenced by this snapshot, left by overwrites or failed runs.

        The library never deletes them. They can be removed once no job or reader is running.
        """
        partition_paths = [
            paths for table in self._tables for paths in self._parts(table).values()
        ]
        referenced_paths = set().union(*partition_paths)
        referenced_parents = {posixpath.dirname(path) for path in referenced_paths}

        def list_children(path: str) -> list[str]:
            names = Folder(self.spark, f"{self.root}/{path}").names()
            return [f"{path}/{name}" for name in names if not name.startswith("_")]

        written_paths = [
            path
            for table_dir in list_children(_DATA_DIR)
            for write_dir in list_children(table_dir)
            for path in (
                list_children(write_dir)
                if write_dir in referenced_parents
                else [write_dir]
            )
        ]
        return [
            f"{self.root}/{path}"
            for path in written_paths
            if path not in referenced_paths
        ]

    def _parts(self, table: str) -> dict[str, list[str]]:
        return self._tables[table]["parts"] if table in self._tables else {}

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{path}" for path in paths]
        )


class WriteTransaction(Snapshot):
    """A mutable snapshot that reads its own writes. Other readers see them only after commit.

    Threads may share a transaction as long as they write to different tables.
    """

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist. Raise ``ValueError`` on a schema mismatch."""
        entry = self._tables.setdefault(
            table, {"schema": schema.jsonValue(), "parts": {}}
        )
        existing_schema = StructType.fromJson(entry["schema"]).simpleString()
        if existing_schema != schema.simpleString():
            raise ValueError(
                f"{table} holds {existing_schema}, not {schema.simpleString()}"
            )

    def append(
        self, table: str, df: DataFrame, by: Column | str = DEFAULT_PARTITION
    ) -> WriteResult:
        """Append rows to a table, creating it if needed.

        ``by`` is either a static partition value or an expression that computes one per row.
        """
        self.create(table, df.schema)
        paths = self._write(table, df, by)
        for partition, path in paths.items():
            self._parts(table).setdefault(partition, []).append(path)
        return WriteResult(self._scan(list(paths.values()), df.schema), sorted(paths))

    def replace(
        self,
        table: str,
        df: DataFrame,
        by: Column | str = DEFAULT_PARTITION,
        labels: Collection[str] | None = None,
    ) -> WriteResult:
        """Overwrite a table, or only the partitions in ``labels``."""
        self.drop(table, labels)
        return self.append(table, df, by)

    def consolidate(self, table: str, max_folders: int) -> None:
        """Compact each partition with more than ``max_folders`` directories into one directory."""
        for partition, paths in list(self._parts(table).items()):
            if len(paths) > max_folders:
                self.replace(
                    table,
                    self.read(table, [partition]),
                    by=partition,
                    labels=[partition],
                )

    def move(
        self,
        partition: str,
        source: str,
        target: str,
        schema: StructType,
        to: str | None = None,
    ) -> None:
        """Move a partition to another table, which reads it with ``schema``. No data is copied.

        The partition value is preserved unless ``to`` specifies a new one.
        """
        self.create(target, schema)
        for path in self._parts(source).pop(partition, []):
            self._parts(target).setdefault(to or partition, []).append(path)

    def drop(self, table: str, labels: Collection[str] | None = None) -> None:
        """Remove a table, or the partitions in ``labels``, from the manifest. Files are kept."""
        if labels is None:
            self._tables.pop(table, None)
        for partition in labels or ():
            self._parts(table).pop(partition, None)

    def set_mark(self, name: str, value: Any) -> None:
        """Set a progress marker that is committed atomically with the tables."""
        self._marks[name] = value

    def manifest(self) -> str:
        """Serialize the transaction's current state as a JSON manifest."""
        return json.dumps(
            {"tables": self._tables, "marks": self._marks}, sort_keys=True
        )

    def _write(self, table: str, df: DataFrame, by: Column | str) -> dict[str, str]:
        write_dir = f"{_DATA_DIR}/{table}/{uuid.uuid4().hex}"
        location = f"{self.root}/{write_dir}"
        if isinstance(by, str):
            df.write.option("compression", _COMPRESSION).parquet(location)
            return {by: write_dir}
        output_df = df.withColumn(_PARTITION_COLUMN, _partition_value(by))
        writer = output_df.write.option("compression", _COMPRESSION)
        writer.partitionBy(_PARTITION_COLUMN).parquet(location)
        prefix = f"{_PARTITION_COLUMN}="
        names = [
            name
            for name in Folder(self.spark, location).names()
            if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{write_dir}/{name}" for name in names}


class Warehouse:
    """A directory of tables that supports a single writer at a time.

    If ``root`` is omitted, an empty warehouse is created in the session's shared scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        stems = [name.removesuffix(".json") for name in self._manifests.names()]
        self._known_version = max(
            (int(stem) for stem in stems if stem.isdigit()), default=0
        )

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, isolated from later commits."""
        return Snapshot(self.spark, self.root, *self._latest())

    def read(
        self,
        table: str,
        labels: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read from the latest snapshot."""
        return self.snapshot().read(table, labels, schema)

    def store(
        self, table: str, df: DataFrame, by: Column | str = DEFAULT_PARTITION
    ) -> DataFrame:
        """Overwrite a table, commit, and return the written rows."""
        with self.change() as txn:
            return txn.replace(table, df, by).rows

    def begin(self) -> WriteTransaction:
        """Begin a transaction that takes effect only when passed to ``publish``."""
        return WriteTransaction(self.spark, self.root, *self._latest())

    def publish(self, txn: WriteTransaction) -> None:
        """Commit a transaction atomically."""
        try:
            self._manifests.create_text(_manifest_name(txn.version + 1), txn.manifest())
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root} changed while this run was working"
            ) from exc

    @contextmanager
    def change(self) -> Iterator[WriteTransaction]:
        """Yield a transaction and commit it on exit, unless the block raises or changes nothing."""
        txn = self.begin()
        initial_manifest = txn.manifest()
        yield txn
        if txn.manifest() != initial_manifest:
            self.publish(txn)

    def _latest(self) -> tuple[int, dict]:
        version = self._known_version
        while self._manifests.has(_manifest_name(version + 1)):
            version += 1
        self._known_version = version
        if version == 0:
            return version, {}
        return version, json.loads(self._manifests.read_text(_manifest_name(version)))


def _partition_value(partition_col: Column) -> Column:
    return F.coalesce(partition_col.cast("string"), F.lit(DEFAULT_PARTITION))


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
