"""A Parquet table store with atomic multi-table commits.

Overwriting Parquet in place is neither atomic across tables nor crash-safe, and it rewrites unchanged rows along
with changed ones. Each change therefore only writes new folders: the new rows, and the keys of the earlier rows
they replace. A small JSON commit file, published last, lists the folders that make up each table. Until then
readers see the previous snapshot, and a failed job leaves only unreferenced folders. A table with missing files
is never served as if it were complete.

A store supports one writer at a time; a second writer that started from the same snapshot fails on commit.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from pitchledger.distributed.scratch import run_concurrently
from pitchledger.sources.filesystem import HadoopFolder, TempFolder
from pitchledger.sources.parquet import ParquetLayout, read_parquet, write_parquet

# Every delta adds a folder, and possibly a join, to each read. Above this limit, all deltas are compacted into
# one, while the base segment (the table's first and largest) is left untouched.
MAX_DELTAS = 12

_COMMITS_FOLDER = "commits"
_REPLACED_KEYS_FOLDER = "replaced_keys"
_DATA_FILE_GLOB = "{*.parquet,*=*/*.parquet}"


class DamagedTableError(RuntimeError):
    """Raised when some of a table's files are missing."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, upsert ``key`` and sort ``order``. Tables marked ``bulky`` are never compacted."""

    name: str
    schema: StructType
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    bulky: bool = False


class TableSegment(NamedTuple):
    """A data folder (``rows``) and a folder of keys deleted from earlier segments (``replaces``). Either may be None."""

    rows: str | None
    replaces: str | None = None


class StoredKeySet(NamedTuple):
    """A persisted set of keys: its folder, a DataFrame that reads it, and its row count."""

    folder: str
    rows: DataFrame
    size: int


class WriteResult(NamedTuple):
    """The written rows, read back from storage, and the metrics observed during the write."""

    rows: DataFrame
    measured: dict[str, Any]


class TableStore:
    """The tables under one root folder, plus JSON ``properties`` that are committed with them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._folder = HadoopFolder(spark, root)
        self._in_transaction = False
        self._commit_no = 0
        self._made: dict[str, TempFolder] = {}
        self.reload()

    def reload(self) -> None:
        """Discard uncommitted changes and load the latest snapshot."""
        # Commit numbers are contiguous, so an exponential search finds the latest without listing them all.
        step = 1
        while step:
            if self._folder.exists(_get_commit_path(self._commit_no + step)):
                self._commit_no, step = self._commit_no + step, step * 2
            else:
                step //= 2
        snapshot = (
            json.loads(self._folder.read_text(_get_commit_path(self._commit_no)))
            if self._commit_no
            else {}
        )
        self._file_counts: dict[str, int] = snapshot.get("file_counts", {})
        self._parts = {
            name: [TableSegment(part["rows"], part["replaces"]) for part in parts]
            for name, parts in snapshot.get("tables", {}).items()
        }
        self.properties: dict[str, Any] = snapshot.get("properties", {})

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Start from the latest snapshot and commit the block's changes on exit, or roll back if it fails.

        A nested transaction joins the outer one.
        """
        if self._in_transaction:
            yield
            return
        self.reload()
        self._in_transaction = True
        try:
            yield
            self._publish()
        except BaseException:
            self.reload()
            raise
        finally:
            self._in_transaction = False

    def has(self, table: TableSpec) -> bool:
        """Return whether the table has been written."""
        return any(part.rows for part in self._parts.get(table.name, []))

    def is_damaged(self, table: TableSpec) -> bool:
        """Return whether any of the table's data files or replaced-key files are missing."""
        return not all(
            map(
                self._is_whole, _get_referenced_folders(self._parts.get(table.name, []))
            )
        )

    def is_intact(self, table: TableSpec) -> bool:
        return self.has(table) and not self.is_damaged(table)

    def hides_rows(self, table: TableSpec) -> bool:
        """Return whether the table's folders may still contain replaced or deleted rows."""
        return any(part.replaces for part in self._parts.get(table.name, [])[1:])

    def read(self, table: TableSpec) -> DataFrame:
        """Return a snapshot of the table, empty if it was never written. Later changes do not affect the result."""
        self._require_whole(table)
        return self._read_parts(table, self._parts.get(table.name, []))

    def salvage(
        self, table: TableSpec, known_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the recoverable rows of a possibly corrupt table, for audits and repairs.

        A delta with missing key files still replaces earlier rows that share a key with its own. Rows that it deleted
        reappear, unless the caller passes the ``known_keys`` that the table should contain.
        """
        parts, has_missing_keys = [], False
        for part in self._parts.get(table.name, []):
            rows_folder, keys_folder = (
                folder if folder and self._open(folder).exists() else None
                for folder in part[:2]
            )
            if part.replaces and not self._is_whole(part.replaces):
                parts = [*parts, TableSegment(None, rows_folder)]
                has_missing_keys = True
            parts.append(TableSegment(rows_folder, keys_folder))
        df = self._read_parts(table, parts)
        return (
            df.join(known_keys, list(table.key), "left_semi")
            if has_missing_keys and known_keys is not None
            else df
        )

    def overwrite(
        self, table: TableSpec, rows: DataFrame, **measures: str
    ) -> WriteResult:
        """Overwrite the table with ``rows``. ``measures`` are aggregates to observe in the same pass."""
        folder, metrics = self._write_rows(table, rows, measures)
        self._set_parts(table, [TableSegment(folder)])
        return WriteResult(self._scan(table.schema, [folder]), metrics)

    def append(
        self,
        table: TableSpec,
        rows: DataFrame,
        delete_keys: StoredKeySet | None = None,
        **measures: str,
    ) -> WriteResult:
        """Append ``rows`` after deleting all existing rows whose key is in ``delete_keys``."""
        folder, metrics = self._write_rows(table, rows, measures)
        self._add_part(
            table,
            TableSegment(
                folder, delete_keys.folder if delete_keys and delete_keys.size else None
            ),
        )
        return WriteResult(self._scan(table.schema, [folder]), metrics)

    def upsert(self, table: TableSpec, rows: DataFrame) -> WriteResult:
        """Insert ``rows``, replacing all existing rows with a matching key."""
        folder, _ = self._write_rows(table, rows, {})
        self._add_part(table, TableSegment(folder, folder))
        return WriteResult(self._scan(table.schema, [folder]), {})

    def replace(
        self, keys: DataFrame, rows: Sequence[tuple[TableSpec, DataFrame]]
    ) -> tuple[StoredKeySet, list[DataFrame]]:
        """Replace the rows matching ``keys`` in each table with the given rows, and return the stored keys and rows.

        All writes run concurrently.
        """
        writes = (
            partial(self._write_rows, table, new_rows, {}) for table, new_rows in rows
        )
        stored_keys, *write_results = run_concurrently(
            self.spark, partial(self.store_keys, keys), *writes
        )
        added_dfs = []
        for (table, _), (folder, _) in zip(rows, write_results):
            self._add_part(
                table,
                TableSegment(folder, stored_keys.folder if stored_keys.size else None),
            )
            added_dfs.append(self._scan(table.schema, [folder]))
        return stored_keys, added_dfs

    def delete(self, table: TableSpec, keys: StoredKeySet) -> None:
        if keys.size:
            self._add_part(table, TableSegment(None, keys.folder))

    def attach(self, table: TableSpec, path: str) -> None:
        """Register existing Parquet data as the table's entire contents. The data is never copied or modified."""
        self._set_parts(table, [TableSegment(HadoopFolder(self.spark, path).uri)])

    def drop(self, table: TableSpec) -> None:
        self._set_parts(table, [])

    def store_keys(self, keys: DataFrame) -> StoredKeySet:
        """Write a set of keys once, for reuse by ``append`` and ``delete`` on any number of tables."""
        folder, metrics = self._write(
            _REPLACED_KEYS_FOLDER, partial(write_parquet, keys, size="count(*)")
        )
        return StoredKeySet(folder, self._scan(keys.schema, [folder]), metrics["size"])

    def unreferenced_folders(self) -> list[str]:
        """List folders left by earlier snapshots and failed jobs. They can be deleted while no job is running."""
        existing = [
            f"{parent}/{name}"
            for parent in (*self._parts, _REPLACED_KEYS_FOLDER)
            for name in self._folder.names(parent)
        ]
        return [self._path(folder) for folder in sorted(set(existing) - self._in_use())]

    def discard_superseded(self) -> None:
        """Delete the folders written by this instance that the latest commit no longer references.

        Nothing else is ever deleted, so a bad path or record cannot cause data loss. Readers of earlier snapshots break.
        """
        if self._in_transaction:
            raise RuntimeError("folders are discarded only outside a transaction")
        self.reload()
        for folder in self._made.keys() - self._in_use():
            self._made.pop(folder).discard()

    def _in_use(self) -> set[str]:
        return {
            folder
            for parts in self._parts.values()
            for folder in _get_referenced_folders(parts)
        }

    def _write_rows(
        self, table: TableSpec, rows: DataFrame, measures: dict[str, str]
    ) -> tuple[str, dict[str, Any]]:
        rows, layout = typed(table, rows), ParquetLayout(table.order)
        return self._write(
            table.name, lambda uri: write_parquet(rows, uri, layout, **measures)
        )

    def _write(self, parent: str, write_fn: Callable[[str], Any]) -> tuple[str, Any]:
        output_folder = TempFolder(self.spark, self._folder.path(parent), "part")
        folder = f"{parent}/{output_folder.uri.rpartition('/')[2]}"
        self._made[folder] = output_folder
        metrics = write_fn(output_folder.uri)
        self._file_counts[folder] = output_folder.count(_DATA_FILE_GLOB)
        return folder, metrics

    def _add_part(self, table: TableSpec, part: TableSegment) -> None:
        base, *deltas = *self._parts.get(table.name, []), part
        if len(deltas) > MAX_DELTAS and not table.bulky:
            deltas = [self._fold(table, deltas)]
        self._set_parts(table, [base, *deltas])

    def _fold(self, table: TableSpec, parts: list[TableSegment]) -> TableSegment:
        self._require_whole(table)
        folder, _ = self._write_rows(
            table, repartition_by_key_range(table, self._read_parts(table, parts)), {}
        )
        key_folders = [part.replaces for part in parts if part.replaces]
        merged_keys_folder = (
            self.store_keys(self._scan_keys(table, key_folders).distinct()).folder
            if key_folders
            else None
        )
        return TableSegment(folder, merged_keys_folder)

    def _set_parts(self, table: TableSpec, parts: list[TableSegment]) -> None:
        if not self._in_transaction:
            raise RuntimeError("tables change only inside a transaction")
        self._parts[table.name] = parts

    def _read_parts(self, table: TableSpec, parts: list[TableSegment]) -> DataFrame:
        """Union the rows of all segments, excluding rows whose key is replaced by a later segment."""
        folders_by_delete_keys = defaultdict(list)
        for position, part in enumerate(parts):
            if part.rows:
                delete_key_folders = tuple(
                    later.replaces for later in parts[position + 1 :] if later.replaces
                )
                folders_by_delete_keys[delete_key_folders].append(part.rows)
        dfs = []
        for delete_key_folders, folders in folders_by_delete_keys.items():
            df = self._scan(table.schema, folders)
            if delete_key_folders:
                df = df.join(
                    self._scan_keys(table, delete_key_folders),
                    list(table.key),
                    "left_anti",
                )
            dfs.append(df.selectExpr(*(f"`{name}`" for name in table.schema.names)))
        return reduce(DataFrame.union, dfs) if dfs else self._scan(table.schema, [])

    def _scan_keys(self, table: TableSpec, folders: Sequence[str]) -> DataFrame:
        return self._scan(
            StructType([table.schema[name] for name in table.key]), folders
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return read_parquet(self.spark, schema, *map(self._path, folders))

    def _path(self, folder: str) -> str:
        """Resolve a folder path. Managed folders are root-relative so the store can move; attached ones are full URIs."""
        return folder if ":" in folder else self._folder.path(folder)

    def _open(self, folder: str) -> HadoopFolder:
        return self._made.get(folder) or HadoopFolder(self.spark, self._path(folder))

    def _is_whole(self, folder: str) -> bool:
        expected_count = self._file_counts.get(folder)
        return (
            self._open(folder).count(_DATA_FILE_GLOB) == expected_count
            if expected_count
            else self._open(folder).exists()
        )

    def _require_whole(self, table: TableSpec) -> None:
        if self.is_damaged(table):
            raise DamagedTableError(
                f"the table {table.name} at {self.root} has lost files"
            )

    def _publish(self) -> None:
        snapshot = {
            "commit_no": self._commit_no + 1,
            "properties": self.properties,
            "tables": {
                name: [part._asdict() for part in parts]
                for name, parts in sorted(self._parts.items())
            },
            "file_counts": {
                folder: self._file_counts.get(folder)
                for folder in sorted(self._in_use())
            },
        }
        self._folder.publish_text(
            _get_commit_path(snapshot["commit_no"]), json.dumps(snapshot, indent=1)
        )
        self._commit_no = snapshot["commit_no"]


def typed(table: TableSpec, rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in table.schema
        )
    )


def repartition_by_key_range(table: TableSpec, rows: DataFrame) -> DataFrame:
    """Range-partition rows by key for well-sized files that lookups can skip. Tables without a key are rebalanced."""
    return (
        rows.repartitionByRange(*table.key, *map(expr, table.order))
        if table.key
        else rows.hint("rebalance")
    )


def _get_referenced_folders(parts: Sequence[TableSegment]) -> set[str]:
    return {folder for part in parts for folder in (part.rows, part.replaces) if folder}


def _get_commit_path(commit_no: int) -> str:
    return f"{_COMMITS_FOLDER}/{commit_no:012d}.json"
