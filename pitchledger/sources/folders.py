"""File-based landing storage, listed and read on the executors.

Spark's ``binaryFile`` source would hold the whole listing on the driver, read every file to access only a few, and
skip empty files and names that start with ``_`` or ``.``. A truncated file would then appear deleted, causing its
match to be deleted too. Instead, paths are ordinary DataFrame rows, and tasks open them through ``pyarrow.fs``.
"""

import logging
import os
import posixpath
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from pitchledger.distributed.batches import batch_by_weight
from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.distributed.sizing import get_parallelism
from pitchledger.functions.expressions import named_columns, union_by_name, with_columns
from pitchledger.operators.documents import with_fingerprint, with_claimed_match_id
from pitchledger.session import with_settings
from pitchledger.sources.filesystem import HadoopFolder, get_arrow_filesystem
from pitchledger.sources.landing import MATCH_FILE_SUFFIX, Batches, batch_ranks

log = logging.getLogger(__name__)

FILES_PER_READ = 64
# Keep Arrow batches small: a worker buffers several at once and retains that memory for later tasks.
BYTES_PER_WRITE = 2 * 2**20
# Object stores have high latency but handle many concurrent requests.
PARALLEL_REQUESTS = 16

_LEVELS_PER_JOB = 3
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    [("path", pa.string()), ("batch_rank", pa.int32()), ("is_folder", pa.bool_())]
)


class BadBatchError(ValueError):
    """Raised when a batch folder would not give every file exactly one stable path."""


class FolderLanding:
    """Landing storage backed by the ``batches`` folders under ``root``. Later or higher-ranked batches take precedence.

    Without a root, each batch is the full path of a folder on any file system. Folders are listed breadth-first, with
    each level distributed across all tasks. Listing a single folder cannot be parallelized, so if one holds many
    millions of files, pass the storage's own ``inventory``, a table with each file's ``source_path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        batches: Batches,
        inventory: DataFrame | None = None,
    ):
        self._spark = spark
        self._inventory = inventory
        self._prefix = "" if root is None else HadoopFolder(spark, root).path("")
        self._ranks = {
            (
                posixpath.normpath(name)
                if self._prefix
                else HadoopFolder(spark, name).uri
            ): rank
            for name, rank in sorted(batch_ranks(batches).items(), key=itemgetter(1))
        }
        for name in self._ranks:
            if name.split("/")[0] in ("", ".", "..") or any(
                name.startswith(f"{other}/") for other in self._ranks
            ):
                raise BadBatchError(
                    f"a batch must be a folder below the root and outside other batches: {name}"
                )

    def listing(self, scratch: ScratchSpace) -> DataFrame:
        """List the match files recursively, returning their ``path`` and ``batch_rank``.

        A missing batch folder only logs a warning. A missing root is an error, since every match would appear deleted.
        """
        if self._prefix and not HadoopFolder(self._spark, self._prefix).exists():
            raise FileNotFoundError(f"there is no landing storage at {self._prefix}")
        if self._inventory is not None:
            return self._from_inventory(
                self._inventory.selectExpr("source_path AS path")
            )
        batch_folders = []
        for name, rank in self._ranks.items():
            if HadoopFolder(self._spark, self._prefix + name).exists():
                batch_folders.append(
                    {"path": name, "batch_rank": rank, "is_folder": True}
                )
            else:
                log.warning("batch folder is missing: %s", self._prefix + name)
        folders_df = self._spark.createDataFrame(
            pa.Table.from_pylist(batch_folders, _ENTRY_SCHEMA)
        )
        listing_dfs = []
        while True:
            entries_df = _expand_folders(folders_df, self._prefix)
            for _ in range(_LEVELS_PER_JOB - 1):
                entries_df = _expand_folders(self._by_path(entries_df), self._prefix)
            entries_df, metrics = scratch.keep_and_measure(
                entries_df, deeper="any(is_folder)"
            )
            listing_dfs.append(entries_df)
            if not metrics["deeper"]:
                return (
                    union_by_name(listing_dfs).where("NOT is_folder").drop("is_folder")
                )
            folders_df = self._by_path(entries_df.where("is_folder"))

    def scan(self, scratch: ScratchSpace | None = None) -> DataFrame:
        """Return the ``path``, ``batch_rank``, ``size_bytes`` and ``sha256`` of every match file."""
        return with_fingerprint(
            self.read(self.listing(scratch or ScratchSpace(self._spark, "listing")))
        ).drop("content")

    def read(self, files: DataFrame) -> DataFrame:
        """Add a ``content`` column for each ``path``; it is null if the file is missing or access is denied."""
        return _read_files(self._by_path(files), self._prefix)

    def claims(self, manifest: DataFrame, scratch: ScratchSpace) -> DataFrame:
        known_files_df = manifest.groupBy(*named_columns(path="source_path")).agg(
            *named_columns(
                known="max_by(struct(sha256, match_id), struct(NOT is_owner, ingested_at))"
            )
        )
        files_df = with_fingerprint(
            self.read(self.listing(scratch).join(known_files_df, "path", "left"))
        )
        changed_content_df = with_columns(
            files_df, content="IF(sha256 <=> known.sha256, NULL, content)"
        )
        claims_df = with_claimed_match_id(changed_content_df).selectExpr(
            "path",
            "batch_rank",
            "sha256",
            "IF(sha256 = known.sha256, known.match_id, claim) AS claim",
        )
        return scratch.keep(claims_df)

    def locate(self, files: DataFrame) -> DataFrame:
        return self._by_presence(files, True)

    def fetch(self, files: DataFrame, file_count: int) -> DataFrame:
        return _read_files(
            files.repartitionByRange(
                max(1, min(file_count, get_parallelism(files))), "claim"
            ),
            self._prefix,
        )

    def missing(self, files: DataFrame) -> DataFrame:
        return self._by_presence(files, False)

    def _by_presence(self, files: DataFrame, should_exist: bool) -> DataFrame:
        prefix = self._prefix

        def filter_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = _StorageClient(prefix)
            for batch in batches:
                exists_mask = client.each(client.is_file, batch["path"].to_pylist())
                yield batch.filter(
                    pc.equal(pa.array(exists_mask, pa.bool_()), should_exist)
                )

        return self._by_path(files).mapInArrow(filter_partition, files.schema)

    def _from_inventory(self, files: DataFrame) -> DataFrame:
        rank_exprs = [
            when(files.path.startswith(f"{name}/"), rank)
            for name, rank in self._ranks.items()
        ]
        ranked_df = files.withColumn(
            "batch_rank", coalesce(*rank_exprs, lit(None).cast("int"))
        )
        return ranked_df.where(
            f"batch_rank IS NOT NULL AND endswith(path, '{MATCH_FILE_SUFFIX}')"
        )

    @staticmethod
    def _by_path(files: DataFrame) -> DataFrame:
        """Repartition by path so that large folders do not cause skew."""
        return files.repartition(get_parallelism(files), "path")


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``path`` under the new folder ``root``. Task retries are idempotent."""
    folder = HadoopFolder(files.sparkSession, root)
    folder.create()
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = get_arrow_filesystem(uri)
        created_dirs = set()
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if ".." in path.split("/"):
                    raise ValueError(f"path leads out of the storage: {path}")
                if (parent := path.rpartition("/")[0]) not in created_dirs:
                    filesystem.create_dir(parent)
                    created_dirs.add(parent)
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    with with_settings(
        files.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BYTES_PER_WRITE)},
    ):
        files.select("path", "content").mapInArrow(
            write_partition, "path string"
        ).write.format("noop").mode("append").save()


class _StorageClient:
    """A per-task file system client that resolves each path to the URI ``prefix + path``."""

    def __init__(self, prefix: str):
        self._prefix = prefix
        self._filesystems: dict[str, fs.FileSystem] = {}

    def each(self, func: Callable[[str], object], paths: list[str]) -> list:
        if all(map(self._is_local, paths)):
            return list(map(func, paths))
        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            return list(pool.map(func, paths))

    def children(self, path: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_folder)`` for each file and subfolder in a folder. Local listings are streamed."""
        filesystem, relative_path = self._locate(path)
        if self._is_local(path):
            with suppress(FileNotFoundError), os.scandir(
                f"/{relative_path}"
            ) as entries:
                yield from (
                    (entry.name, entry.is_dir())
                    for entry in entries
                    if entry.is_dir() or entry.is_file()
                )
        else:
            for entry in filesystem.get_file_info(
                fs.FileSelector(relative_path, allow_not_found=True)
            ):
                yield entry.base_name, not entry.is_file

    def is_file(self, path: str) -> bool:
        filesystem, relative_path = self._locate(path)
        return filesystem.get_file_info(relative_path).is_file

    def read(self, path: str) -> bytes | None:
        """Return the file's content, or None if it is missing or access is denied. Other errors fail the task."""
        filesystem, relative_path = self._locate(path)
        try:
            with filesystem.open_input_file(relative_path) as stream:
                return stream.readall()
        except (FileNotFoundError, PermissionError):
            return None

    def _is_local(self, path: str) -> bool:
        return (self._prefix + path).startswith("file:")

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        root_uri, relative_path = re.fullmatch(
            r"([^:]+:(?://[^/]*)?/)(.*)", self._prefix + path, re.DOTALL
        ).groups()
        if root_uri not in self._filesystems:
            self._filesystems[root_uri] = get_arrow_filesystem(root_uri)
        return self._filesystems[root_uri], relative_path


def _expand_folders(entries_df: DataFrame, prefix: str) -> DataFrame:
    """Replace each folder entry with the match files and subfolders it directly contains."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _StorageClient(prefix)
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"])).cast(_ENTRY_SCHEMA)
            child_entries = (
                {**folder, "path": f"{folder['path']}/{name}", "is_folder": is_folder}
                for folder in batch.filter(batch["is_folder"]).to_pylist()
                for name, is_folder in client.children(folder["path"])
                if is_folder or name.endswith(MATCH_FILE_SUFFIX)
            )
            for chunk in batch_by_weight(
                child_entries, lambda entry: 1, _ENTRIES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)

    return entries_df.mapInArrow(
        expand_partition, "path string, batch_rank int, is_folder boolean"
    )


def _read_files(files: DataFrame, prefix: str) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _StorageClient(prefix)
        for batch in batches:
            for offset in range(0, batch.num_rows, FILES_PER_READ):
                chunk = batch.slice(offset, FILES_PER_READ)
                contents = client.each(client.read, chunk["path"].to_pylist())
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    return files.mapInArrow(
        read_partition, f"{files.schema.toNullable().toDDL()}, content binary"
    )
