"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old files before the new ones exist, and destroys a table that is being
rewritten from itself. So every write goes to a new folder, and a small numbered manifest, written last, lists the
folders that make up the table:

    ROOT/TABLE/data/<unique name>/part-*.parquet
    ROOT/TABLE/versions/7.json

A table may be partitioned by an expression, such as the month, with one folder per partition ("part" in the API).

A job that fails midway leaves an orphaned folder. Each table supports one writer at a time. This module never
deletes data; `unused_folders` lists what a retention job may remove.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from ruckmart.operators.joins import keep_matching, overlay
from ruckmart.operators.rows import union_by_name
from ruckmart.runtime import run_concurrently, scratch_folder
from ruckmart.schemas import FACT_PARTITIONS
from ruckmart.sources.files import Folder

# Each upsert adds a patch that is merged on read. After MAX_PATCHES they are compacted into one or, if they have
# reached MAX_PATCH_SHARE of the table's size, the affected partitions are rewritten.
MAX_PATCHES = 8
MAX_PATCH_SHARE = 0.1

_UNPARTITIONED_KEY = "all"
# Partition value for rows whose partition expression is null.
NULL_PARTITION = -1

# Metadata columns on patch rows: a tombstone flag for deleted keys, and the patch's sequence number.
_PATCH_SCHEMA = StructType(
    [StructField("_deleted", BooleanType()), StructField("_patch", IntegerType())]
)


class ScopeError(ValueError):
    """Raised when a job covering all competitions and seasons targets a table scoped to only one."""


@dataclass(frozen=True)
class _TableVersion:
    """A table manifest: its schema, partition folders and patch folders (oldest first, merged on `key`).

    `partition` is the partition expression. `scope` describes the subset of data the table is limited to, if any.
    """

    schema: dict
    parts: dict[str, str]
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    partition: str | None = None
    scope: str | None = None


def _partition_value(partition: str) -> Column:
    return F.coalesce(F.expr(partition), F.lit(NULL_PARTITION))


def _drop_deleted_rows(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("_deleted").isNull()).drop(*_PATCH_SCHEMA.names)


class Warehouse(Mapping[str, DataFrame]):
    """The tables under one root folder. `warehouse[name]` returns a snapshot that is unaffected by later writes.

    A new table partitioned with `by_key` gets `key_buckets` buckets. Increase it until each has at most a few files.
    """

    def __init__(self, spark: SparkSession, root: str, key_buckets: int = 16) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.key_buckets = key_buckets
        self._folder = Folder(spark, self.root)

    def __contains__(self, name: object) -> bool:
        return self._folder.exists(f"{name}/versions/1.json")

    def __iter__(self) -> Iterator[str]:
        return (
            name
            for name in self._folder.names()
            if name in self and not name.startswith("_")
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self._current(name))

    def read_part(self, name: str, *parts: int) -> DataFrame:
        """Read the given partitions with patches applied, without scanning other partitions."""
        return self._read(name, self._current(name), parts)

    def read_near(
        self, name: str, lookup_df: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the partitions that the rows of `lookup_df` map to. It only needs the partition expression's columns.

        If the table doesn't exist and `like` is given, return an empty DataFrame with the schema of `like`.
        """
        if like is not None and name not in self:
            return like.limit(0)
        version = self._current(name)
        return self._read(name, version, self._parts_of(version, lookup_df))

    def by_key(self, column: str) -> str:
        """Return a hash-bucket partition expression for a table that is looked up by `column`."""
        return f"pmod(xxhash64({column}), {self.key_buckets})"

    def scope_of(self, name: str) -> str | None:
        """Return the table's scope, or None if it is unscoped or doesn't exist."""
        return self._current(name).scope if name in self else None

    def require_unscoped(self, name: str) -> None:
        """Raise `ScopeError` if the table is scoped, to stop a job from mixing other seasons' rows into it."""
        if scope := self.scope_of(name):
            raise ScopeError(
                f"{name} holds only {scope}; build that again, or use another warehouse"
            )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition: str | None = None,
        scope: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from the table itself, and return the table."""
        return self._publish(name, self._write_version(name, rows, partition, scope))

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Like `replace`, but preserve the table's partition expression and scope."""
        version = self._current(name)
        return self.replace(name, rows, version.partition, version.scope)

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        *,
        keep_if_empty: bool = False,
        scope: str | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently, committing only after all writes succeed.

        With `keep_if_empty`, empty input is treated as a failed delivery and an existing table is left unchanged.
        """
        writes = (
            partial(self._write_version, name, rows, scope=scope)
            for name, rows in tables.items()
        )
        snapshots = {}
        for name, version in zip(tables, run_concurrently(self.spark, *writes)):
            keep_existing = (
                keep_if_empty and name in self and self._read(name, version).isEmpty()
            )
            snapshots[name] = (
                self[name] if keep_existing else self._publish(name, version)
            )
        return snapshots

    def replace_parts(
        self, name: str, rows: DataFrame, column: str, only: Sequence[int] | None = None
    ) -> DataFrame:
        """Write `rows` partitioned by an integer column, and return the table.

        With `only`, overwrite just those partitions. The others keep their rows, including upserted ones.
        """
        if only is None:
            return self.replace(name, rows, column)
        rows = rows.where(F.col(column).isin(list(only)))
        if name not in self:
            return self.replace(name, rows, column)
        if (version := self._current(name)).partition != column:
            raise ValueError(f"{name} is not divided by {column}")
        return self._publish(
            name, self._with_parts(name, self._fold(name, version), rows, only)
        )

    def replace_and_set_aside(
        self, name: str, rows: DataFrame, columns: Sequence[str], aside: str
    ) -> DataFrame:
        """Split `rows` on the SQL predicate `aside` in a single write.

        Rows where it is false overwrite the table, projected to `columns`. Rows where it is true are returned.
        """
        staged_version = self._write_version(name, rows, f"int({aside})")
        retained_parts = {
            _UNPARTITIONED_KEY: folder
            for part, folder in staged_version.parts.items()
            if part == "0"
        }
        self._commit(
            name,
            _TableVersion(rows.select(*columns).schema.jsonValue(), retained_parts),
        )
        return self._read(name, staged_version, [1])

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        deleted: DataFrame | None = None,
        partition: str | None = None,
    ) -> DataFrame:
        """Replace all stored rows for each key in `rows`, and delete keys that appear only in `deleted`.

        The operation is idempotent and writes only the changes. Returns `rows` as read back from storage.
        `partition` applies only when the table is first created.
        """
        if name not in self:
            if partition:
                # Rebalance so that each streaming task doesn't write a small file to every partition.
                rows = (
                    rows.withColumn("part", _partition_value(partition))
                    .hint("rebalance", "part")
                    .drop("part")
                )
            return self.replace(name, rows, partition)
        self.require_unscoped(name)
        version = self._current(name)
        if (
            rows.schema.simpleString()
            != StructType.fromJson(version.schema).simpleString()
        ):
            raise ValueError(f"the rows to upsert don't have the columns of {name}")
        if version.patches and version.key != list(key):
            raise ValueError(
                f"{name} has been upserted by {version.key}, not by {list(key)}"
            )
        if len(version.patches) >= MAX_PATCHES:
            version = self._compact(name, version)
        changes = (
            [rows]
            if deleted is None
            else [rows, deleted.select(*key, F.lit(True).alias("_deleted"))]
        )
        folder = self._write(
            name,
            union_by_name(changes).withColumn("_patch", F.lit(len(version.patches))),
        )
        self._commit(
            name, replace(version, key=list(key), patches=[*version.patches, folder])
        )
        return _drop_deleted_rows(self._scan_patches(name, [folder], rows.schema))

    def write_note(self, name: str, content: dict) -> None:
        """Write a small JSON metadata document alongside the tables, superseding any earlier one with that name."""
        self._create_version(f"_{name}", content)

    def read_note(self, name: str) -> dict:
        """Return the latest metadata document with that name, or an empty dict if there is none."""
        return self._latest_version(f"_{name}") if f"_{name}" in self else {}

    def unused_folders(self, name: str) -> list[str]:
        """List data folders the current version doesn't reference. They are safe to delete once no job uses them."""
        version = self._current(name)
        used = {
            folder.split("/")[0]
            for folder in (*version.parts.values(), *version.patches)
        }
        return [
            self._path(name, folder)
            for folder in self._folder.names(f"{name}/data")
            if folder not in used
        ]

    def publish_views(self) -> None:
        """Register every table as a temporary view of the same name for `spark.sql`."""
        for name, rows in self.items():
            rows.createOrReplaceTempView(name)

    def register(self, name: str, database: str) -> None:
        """Register the catalog view `database.name` over the table's current files, for other sessions and BI tools.

        The view can't apply patches, so they are merged into the base files first.
        """
        if (version := self._current(name)).patches:
            self._commit(name, version := self._fold(name, version))
        schema = StructType.fromJson(version.schema)
        columns = ", ".join(f"`{column.name}`" for column in schema)
        nulls = ", ".join(
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in schema
        )
        scans = [
            f"SELECT {columns} FROM parquet.`{self._path(name, folder)}`"
            for folder in version.parts.values()
        ]
        query = " UNION ALL ".join(scans) or f"SELECT {nulls} LIMIT 0"
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")

    def _path(self, name: str, folder: str) -> str:
        return f"{self.root}/{name}/data/{folder}"

    def _write(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        folder = uuid.uuid4().hex
        rows.write.partitionBy(*partition_by).parquet(self._path(name, folder))
        return folder

    def _write_version(
        self,
        name: str,
        rows: DataFrame,
        partition: str | None = None,
        scope: str | None = None,
    ) -> _TableVersion:
        """Write `rows` and return an uncommitted version. Fact tables are always partitioned by date."""
        if not (partition := partition or FACT_PARTITIONS.get(name)):
            return _TableVersion(
                rows.schema.jsonValue(),
                {_UNPARTITIONED_KEY: self._write(name, rows)},
                scope=scope,
            )
        folder = self._write(
            name, rows.withColumn("part", _partition_value(partition)), "part"
        )
        entries = (
            entry
            for entry in self._folder.names(f"{name}/data/{folder}")
            if entry.startswith("part=")
        )
        parts = {entry.removeprefix("part="): f"{folder}/{entry}" for entry in entries}
        return _TableVersion(
            rows.schema.jsonValue(), parts, partition=partition, scope=scope
        )

    def _with_parts(
        self,
        name: str,
        version: _TableVersion,
        rows: DataFrame,
        parts: Sequence[int] | None,
    ) -> _TableVersion:
        """Write `rows` to replace the given partitions (all if None). Return an uncommitted version with no patches."""
        retained_parts = {
            part: folder
            for part, folder in version.parts.items()
            if parts is not None and int(part) not in parts
        }
        staged_version = self._write_version(
            name, rows, version.partition, version.scope
        )
        return replace(staged_version, parts=retained_parts | staged_version.parts)

    def _publish(self, name: str, version: _TableVersion) -> DataFrame:
        self._commit(name, version)
        return self._read(name, version)

    def _parts_of(self, version: _TableVersion, rows: DataFrame) -> list[int] | None:
        """Return the distinct partition values of `rows`, or None if the table is unpartitioned.

        Collecting them is safe because there is at most one per month or bucket.
        """
        if version.partition is None:
            return None
        return [
            part
            for (part,) in rows.select(_partition_value(version.partition))
            .distinct()
            .collect()
        ]

    def _folders(
        self, version: _TableVersion, parts: Sequence[int] | None
    ) -> list[str]:
        return [
            folder
            for part, folder in version.parts.items()
            if parts is None or int(part) in parts
        ]

    def _read(
        self, name: str, version: _TableVersion, parts: Sequence[int] | None = None
    ) -> DataFrame:
        if parts is not None and version.partition is None:
            raise ValueError(f"{name} is not divided into parts")
        base_rows = self._scan(
            name, self._folders(version, parts), StructType.fromJson(version.schema)
        )
        if not version.patches:
            return base_rows
        changes = self._net_changes(name, version)
        upserts = _drop_deleted_rows(changes)
        if parts is not None:
            upserts = upserts.where(
                _partition_value(version.partition).isin(list(parts))
            )
        return overlay(base_rows, upserts, version.key, replaced=changes)

    def _scan(self, name: str, folders: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(self._path(name, folder) for folder in folders)
        )

    def _scan_patches(
        self, name: str, folders: Iterable[str], schema: StructType
    ) -> DataFrame:
        return self._scan(name, folders, StructType([*schema, *_PATCH_SCHEMA]))

    def _net_changes(self, name: str, version: _TableVersion) -> DataFrame:
        """Return each patched key's rows or tombstone from the latest patch that contains it."""
        changes = self._scan_patches(
            name, version.patches, StructType.fromJson(version.schema)
        )
        if len(version.patches) == 1:
            return changes
        latest_patches = changes.groupBy(*version.key).agg(
            F.max("_patch").alias("_patch")
        )
        return keep_matching(
            changes, latest_patches, [*version.key, "_patch"], nulls_match=True
        )

    def _patched_parts(self, name: str, version: _TableVersion) -> list[int] | None:
        """Return the partitions where patches add or remove rows. Only the key and partition columns are read."""
        changes = self._net_changes(name, version)
        stale = keep_matching(
            self._read(name, replace(version, patches=[])),
            changes,
            version.key,
            nulls_match=True,
        )
        return self._parts_of(version, stale.unionByName(_drop_deleted_rows(changes)))

    def _fold(self, name: str, version: _TableVersion) -> _TableVersion:
        """Merge the patches by rewriting the affected partitions, and return the version without committing it."""
        if not version.patches:
            return version
        parts = self._patched_parts(name, version)
        return self._with_parts(name, version, self._read(name, version, parts), parts)

    def _compact(self, name: str, version: _TableVersion) -> _TableVersion:
        """Compact the table to at most one patch, and return the version without committing it."""

        def get_total_size(folders: Iterable[str]) -> int:
            return sum(self._folder.size(f"{name}/data/{folder}") for folder in folders)

        if get_total_size(version.patches) >= MAX_PATCH_SHARE * get_total_size(
            version.parts.values()
        ):
            return self._fold(name, version)
        compacted_patch = self._write(
            name, self._net_changes(name, version).withColumn("_patch", F.lit(0))
        )
        return replace(version, patches=[compacted_patch])

    def _latest_number(self, name: str) -> int:
        """Return the latest version number, or 0 if there is none.

        Version numbers are contiguous, so binary search avoids listing the thousands that a stream can create.
        """
        low, high = 0, 1
        while self._folder.exists(f"{name}/versions/{high}.json"):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.exists(f"{name}/versions/{mid}.json"):
                low = mid
            else:
                high = mid
        return low

    def _latest_version(self, name: str) -> dict:
        version_number = self._latest_number(name)
        if not version_number:
            raise KeyError(f"no table {name} in {self.root}")
        return json.loads(
            self._folder.read_text(f"{name}/versions/{version_number}.json")
        )

    def _create_version(self, name: str, content: dict) -> None:
        self._folder.create_text(
            f"{name}/versions/{self._latest_number(name) + 1}.json", json.dumps(content)
        )

    def _current(self, name: str) -> _TableVersion:
        return _TableVersion(**self._latest_version(name))

    def _commit(self, name: str, version: _TableVersion) -> None:
        self._create_version(name, asdict(version))


def get_or_create_warehouse(
    warehouse: Warehouse | None, spark: SparkSession
) -> Warehouse:
    """Return `warehouse` if given, otherwise an empty one in the cluster's shared scratch folder."""
    return Warehouse(spark, scratch_folder(spark)) if warehouse is None else warehouse
