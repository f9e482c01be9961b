"""Parquet tables with atomic commits, stored under a single root folder.

Overwriting a Parquet folder deletes it first, so a job can neither read the table it replaces nor
be interrupted safely. Instead, every write goes to a new folder and is then committed by a small
versioned manifest that lists the table's folders::

    <root>/col_claims/data-<id>/part-*.parquet
    <root>/col_claims/_manifests/00000002.json    {"adopted": "...", "20250701T010000": "data-<id>"}

Each manifest entry is a *slice*: one nightly load of history, one feed's quality log rows, or one
micro-batch. Writing an existing slice replaces it, which makes writes idempotent. Files are never
deleted, and only one application may write to a table at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from coverbook.operators.versions import deduplicate_by_key, upsert_by_key
from coverbook.sources.filesystem import FileSystem
from coverbook.sources.scratch import create_scratch_folder
from coverbook.tables import Table

WHOLE_TABLE = "all"
ADOPTED = "adopted"
DELETED = "deleted"
MAX_PATCHES = 16

# Maps slice names to data folders, oldest first. An empty slice needs no folder.
Manifest = Mapping[str, str | None]


def _with_deleted_flag(table: Table) -> Table:
    return Table(table.name, {**table.types, DELETED: "boolean"}, table.key)


class Warehouse:
    """Reads and writes the tables under ``root``. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._commit_lock = Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared directory for the application's lifetime."""
        return cls(spark, create_scratch_folder(spark))

    def slices(self, table: Table) -> Manifest:
        """Return the slices in the table's latest manifest."""
        version = self._version(table)
        return (
            json.loads(self._files.read_text(self._manifest(table, version)))
            if version
            else {}
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot; later writes don't affect the result.

        In a keyed table, a row in a later slice supersedes an earlier row with the same key.
        """
        return self._merged(table, self._folders(table))

    def read_slices(self, table: Table, names: Iterable[str]) -> DataFrame:
        """Read the rows stored in the given slices."""
        slices = self.slices(table)
        return self._scan(table, [slices[name] for name in names if slices[name]])

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register each table as a temporary view with the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def replace(self, table: Table, df: DataFrame, name: str = WHOLE_TABLE) -> None:
        """Overwrite the table with ``df`` as a single slice. ``df`` may read from the table."""
        self._commit(table, {name: self._write(table, df)}, keep_others=False)

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table but preserve its slice names, which track completed writes."""
        empty_slices = dict.fromkeys(self.slices(table))
        self._commit(
            table,
            {**empty_slices, WHOLE_TABLE: self._write(table, df)},
            keep_others=False,
        )

    def clear(self, table: Table) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._commit(table, {}, keep_others=False)

    def adopt(self, table: Table, path: str) -> None:
        """Initialize an empty table from existing Parquet data without moving or modifying it."""
        if self.slices(table):
            raise ValueError(f"{table.name} already holds data")
        self._commit(table, {ADOPTED: self._files.qualify(path)}, keep_others=False)

    def put_slice(self, table: Table, df: DataFrame, name: str) -> None:
        """Add or overwrite the named slice, leaving other slices unchanged."""
        self._commit(table, {name: self._write(table, df)}, keep_others=True)

    def put_slices(
        self, table: Table, df: DataFrame, slice_col: Column, names: Sequence[str]
    ) -> None:
        """Write several slices in a single pass over ``df`` and commit them in order.

        ``slice_col`` gives each row's slice name. A listed slice that receives no rows becomes
        empty. Each listed slice's supplements, named ``<slice name>+<suffix>``, are also emptied.
        """
        folder = self._new_folder(table)
        # Slices are small relative to their source tables, so rebalance to avoid many small files.
        sliced_df = table.conform(df).withColumn("slice", slice_col).hint("rebalance")
        sliced_df.write.partitionBy("slice").parquet(self._locate(table, folder))
        partitions = self._files.partitions_in(self._locate(table, folder), "slice")
        if unlisted := partitions.keys() - set(names):
            raise ValueError(
                f"rows for {table.name} fall into unnamed slices: {sorted(unlisted)}"
            )
        for name in names:
            slice_path = f"{folder}/slice={name}" if name in partitions else None
            supplements = (
                other for other in self.slices(table) if other.startswith(f"{name}+")
            )
            self._commit(
                table,
                {name: slice_path, **dict.fromkeys(supplements)},
                keep_others=True,
            )

    def mark(self, table: Table, names: Iterable[str]) -> None:
        """Add empty slices whose names act as completion markers."""
        self._commit(table, dict.fromkeys(names), keep_others=True)

    def patch(self, table: Table, df: DataFrame, note: str = "") -> None:
        """Upsert rows by key, writing only those rows. Compact the table beyond ``MAX_PATCHES``.

        A row whose optional ``deleted`` column is true is a tombstone that deletes its key.
        ``note`` is committed together with the rows.
        """
        existing_folders = self._folders(table)
        if DELETED in df.columns and not existing_folders:
            df = df.filter(f"NOT {DELETED}")
        folder = self._write(
            _with_deleted_flag(table) if DELETED in df.columns else table, df
        )
        name = f"patch-{self._version(table) + 1} {note}"
        if len(existing_folders) <= MAX_PATCHES:
            self._commit(table, {name: folder}, keep_others=True)
        else:
            markers = {
                marker: None for marker, path in self.slices(table).items() if not path
            }
            compacted_folder = self._write(
                table, self._merged(table, [*existing_folders, folder])
            )
            self._commit(table, {**markers, name: compacted_folder}, keep_others=False)

    def last_note(self, table: Table) -> str:
        """Return the note from the table's last write, or an empty string if it was not a patch."""
        name = next(reversed(self.slices(table)), "")
        return name.partition(" ")[2] if name.startswith("patch-") else ""

    def unused_folders(self) -> list[str]:
        """List folders of replaced or aborted writes for a retention job to expire between runs."""
        unreferenced = []
        for table in (Table(name, {}) for name in self._files.names_in(self.root)):
            referenced = {folder.partition("/")[0] for folder in self._folders(table)}
            for name in self._files.names_in(f"{self.root}/{table.name}"):
                if name.startswith("data-") and name not in referenced:
                    unreferenced.append(self._locate(table, name))
        return unreferenced

    def _folders(self, table: Table) -> list[str]:
        return [folder for folder in self.slices(table).values() if folder]

    def _locate(self, table: Table, folder: str) -> str:
        is_external = ":" in folder
        return folder if is_external else f"{self.root}/{table.name}/{folder}"

    def _manifest(self, table: Table, version: int) -> str:
        return self._locate(table, f"_manifests/{version:08d}.json")

    def _version(self, table: Table) -> int:
        """Find the commit count by exponential search; manifest numbers are consecutive from 1."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest(table, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _new_folder(self, table: Table) -> str:
        """Generate a folder name that is unique per attempt and sorts after all committed ones."""
        return f"data-{self._version(table) + 1:08d}-{uuid4().hex[:12]}"

    def _merged(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not table.key or len(folders) < 2:
            return self._scan(table, folders)
        patches = self._scan(_with_deleted_flag(table), folders[1:]).select(
            "*", "_metadata.file_path"
        )
        latest = deduplicate_by_key(patches, table.key, ["file_path"]).drop("file_path")
        merged = upsert_by_key(
            self._scan(_with_deleted_flag(table), folders[:1]), latest, table.key
        )
        return merged.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_exprs = (f"NULL AS {column}" for column in table.columns)
            return table.conform(self.spark.range(1).selectExpr(*null_exprs).limit(0))
        paths = (self._locate(table, folder) for folder in folders)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = self._new_folder(table)
        table.conform(df).write.parquet(self._locate(table, folder))
        return folder

    def _commit(self, table: Table, slices: Manifest, keep_others: bool) -> None:
        with self._commit_lock:
            manifest = {**self.slices(table), **slices} if keep_others else slices
            path = self._manifest(table, self._version(table) + 1)
            self._files.create_text(path, json.dumps(manifest, indent=1))
