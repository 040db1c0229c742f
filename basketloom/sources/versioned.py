"""Versioned output tables with atomic commits on plain files.

Each write goes to a new folder under ``data/`` and becomes visible only once ``head.json`` references
it, so a job that fails midway leaves the table unchanged. ``commits/`` stores the commit history.
This module never deletes data; ``superseded`` lists the folders that a retention policy may expire.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import ArrayType, StructType

from basketloom.plans.skew import skew_join
from basketloom.sources import csv_folder, files

# To keep reads cheap, compact this many appends into one folder, and rewrite the table after this many upserts.
COMPACT_AFTER = 24

_WRITE_OPTIONS = {"parquet": {}, "csv": csv_folder.WRITE_OPTIONS}
_READ_OPTIONS = {"parquet": {}, "csv": csv_folder.READ_OPTIONS}


class Commit(NamedTuple):
    """Metadata for one table version: the base ``folders`` and the ``upserts`` to merge into them on ``keys``."""

    version: int
    schema: dict[str, Any]
    folders: Sequence[str]
    upserts: Sequence[str] = ()
    keys: Sequence[str] = ()
    note: Any = None
    n_appends: int = 1
    previous: int | None = None


class VersionedTable:
    """A Parquet or CSV table that supports a single writer and concurrent readers.

    A write with an explicit ``version`` is skipped if the table has already reached that version.
    Streams pass their batch ID, which makes replays idempotent. Appends and upserts must not be
    mixed between two calls to ``replace``. If a ``schema`` is provided, the table reads as empty
    until its first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.file_format = file_format
        self.schema = schema

    def latest(self, before: int | None = None) -> Commit | None:
        """Return the latest commit, optionally before a given version, or None if there is none."""
        commit = self._head()
        while commit and before is not None and commit.version >= before:
            commit = (
                None
                if commit.previous is None
                else self._load(self._commit_path(commit.previous))
            )
        return commit

    def version(self) -> int | None:
        """Return the latest version, or None if nothing has been committed."""
        return commit.version if (commit := self.latest()) else None

    def folders(self, before: int | None = None) -> list[str]:
        """Return the table's data folders, optionally from the snapshot before a given version."""
        return (
            self._paths([*commit.folders, *commit.upserts])
            if (commit := self.latest(before))
            else []
        )

    def superseded(self) -> list[str]:
        """Return the data folders not referenced by the current or previous version. Call only between writes."""
        referenced = {*self.folders(), *self.folders(before=self.version())}
        return sorted(
            {
                entry.path
                for entry in files.list_backwards(self.spark, f"{self.path}/data")
            }
            - referenced
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally from the snapshot before a given version.

        ``matching`` holds distinct values of a subset of the key columns. It filters rows before
        their versions are resolved, so a selective filter keeps the shuffle small.
        """
        if commit := self.latest(before):
            return self._rows_of(commit, matching)
        if self.schema:
            return self.spark.read.schema(self.schema).parquet()
        raise FileNotFoundError(f"no finished table at {self.path}")

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        note: Any = None,
    ) -> VersionedTable:
        """Overwrite the table with ``rows``. ``note`` is arbitrary JSON metadata, kept until the next ``replace``."""
        parent = self.latest()
        if (version := _next_version(parent, version)) is not None:
            self._commit(
                Commit(
                    version,
                    rows.schema.jsonValue(),
                    [self._write(rows, partition_by)],
                    note=note,
                ),
                parent,
            )
        return self

    def append(self, rows: DataFrame, version: int | None = None) -> VersionedTable:
        """Append ``rows`` to the table."""
        if not (parent := self.latest()):
            return self.replace(rows, version)
        if (version := _next_version(parent, version)) is not None:
            folders = [*parent.folders, self._write(rows)]
            n_appends = parent.n_appends + 1
            # Compaction is tiered, so each row is rewritten only a logarithmic number of times.
            carry = n_appends
            while carry % COMPACT_AFTER == 0:
                tier_df = self._scan(
                    folders[-COMPACT_AFTER:], StructType.fromJson(parent.schema), None
                )
                folders[-COMPACT_AFTER:] = [self._write(tier_df)]
                carry //= COMPACT_AFTER
            self._commit(
                parent._replace(version=version, folders=folders, n_appends=n_appends),
                parent,
            )
        return self

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        version: int | None = None,
        deleted: str | None = None,
    ) -> VersionedTable:
        """Upsert ``rows``, which must be unique on ``keys``, replacing all stored rows with the same key.

        ``deleted`` optionally names a boolean column that flags rows to delete; it is not added to the table.
        Except during compaction, only the input rows are written, regardless of table size.
        """
        rows = (
            rows.withColumnRenamed(deleted, "_deleted")
            if deleted
            else rows.selectExpr("*", "false AS _deleted")
        )
        if not (parent := self.latest()):
            return self.replace(rows.filter("NOT _deleted").drop("_deleted"), version)
        if (version := _next_version(parent, version)) is not None:
            folder = self._write(rows.selectExpr("*", f"{version}L AS _version"))
            commit = parent._replace(
                version=version, upserts=[*parent.upserts, folder], keys=keys
            )
            if len(commit.upserts) >= COMPACT_AFTER:
                return self.replace(self._rows_of(commit), version, note=parent.note)
            self._commit(commit, parent)
        return self

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in folders]

    def _scan(
        self, folders: Sequence[str], schema: StructType, matching: DataFrame | None
    ) -> DataFrame:
        rows = self.spark.read.load(
            self._paths(folders),
            self.file_format,
            schema,
            **_READ_OPTIONS[self.file_format],
        )
        return (
            rows
            if matching is None
            else skew_join(rows, matching, matching.columns, "left_semi")
        )

    def _rows_of(self, commit: Commit, matching: DataFrame | None = None) -> DataFrame:
        base = self._scan(commit.folders, StructType.fromJson(commit.schema), matching)
        if not commit.upserts:
            return base
        change_schema = (
            StructType.fromJson(commit.schema)
            .add("_deleted", "boolean")
            .add("_version", "long")
        )
        changes = self._scan(commit.upserts, change_schema, matching)
        # Wrap the join key in a struct to make the comparison null-safe.
        key = struct(*commit.keys).alias("_key")
        value_columns = [name for name in base.columns if name not in commit.keys]
        latest_changes = changes.groupBy(key).agg(
            max_by(struct("_deleted", *value_columns), "_version").alias("_row")
        )
        changed_keys = changes.select(key)
        if any(
            isinstance(field.dataType, ArrayType)
            for field in changed_keys.schema["_key"].dataType
        ):
            # Avoid a broadcast join: Spark chooses one by file size, but arrays are many times larger in memory.
            changed_keys = changed_keys.hint("merge")
        unchanged = skew_join(
            base.select("*", key), changed_keys, ["_key"], "left_anti"
        ).drop("_key")
        return unchanged.unionByName(
            latest_changes.filter("NOT _row._deleted")
            .select("_key.*", "_row.*")
            .drop("_deleted")
        )

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = uuid.uuid4().hex
        writer = rows.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )
        writer.partitionBy(*partition_by).save(*self._paths([folder]))
        return folder

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _load(self, path: str) -> Commit:
        return Commit(**json.loads(files.read_text(self.spark, path)))

    def _head(self) -> Commit | None:
        """Load the commit in ``head.json``. List the history only if that file is missing, as after a failed write."""
        if files.exists(self.spark, head_path := f"{self.path}/head.json"):
            return self._load(head_path)
        history = files.list_backwards(self.spark, f"{self.path}/commits")
        return next(
            (
                self._load(entry.path)
                for entry in history
                if entry.name.endswith(".json")
            ),
            None,
        )

    def _commit(self, commit: Commit, parent: Commit | None) -> None:
        content = json.dumps(
            commit._replace(previous=parent.version if parent else None)._asdict()
        )
        for path in (self._commit_path(commit.version), f"{self.path}/head.json"):
            files.write_text(self.spark, path, content)


def _next_version(parent: Commit | None, requested_version: int | None) -> int | None:
    """Return the version to write, or None if the table has already reached the requested version."""
    next_version = parent.version + 1 if parent else 0
    if requested_version is None:
        return next_version
    return requested_version if requested_version >= next_version else None


def publish(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), note: Any = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the written data."""
    table = VersionedTable(rows.sparkSession, path).replace(
        rows, partition_by=partition_by, note=note
    )
    return table.read().select(*rows.columns)
