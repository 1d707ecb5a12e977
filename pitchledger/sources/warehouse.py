"""The warehouse: three match tables, two player metric tables, and the load metadata tables.

Each table's layout is tuned to its access pattern using built-in Spark features. Match lookups skip row groups via
Bloom filters and dictionaries, per-match metrics are partitioned by season, and the match tables can be bucketed.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from pitchledger import schemas
from pitchledger.distributed.scratch import run_concurrently
from pitchledger.functions.events import CLOCK_ORDER
from pitchledger.functions.expressions import union_by_name, with_columns
from pitchledger.operators.extra_fields import (
    SUPPORTED_TYPES,
    ExtraField,
    merge_extra_fields,
    unpack_extras,
)
from pitchledger.sources.buckets import BucketSpec
from pitchledger.sources.dataset import Dataset, MatchTables
from pitchledger.sources.parquet import (
    ParquetLayout,
    create_empty_df,
    read_parquet,
    limit_split_size,
    write_parquet,
)
from pitchledger.sources.store import (
    StoredKeySet,
    TableSegment,
    TableSpec,
    TableStore,
    typed,
)

log = logging.getLogger(__name__)

MANIFEST_VERSION = 1

_MATCH_KEY_COLUMNS = ("match_id",)
MATCHES = TableSpec(
    "matches", schemas.HEADERS, _MATCH_KEY_COLUMNS, order=_MATCH_KEY_COLUMNS
)
PLAYERS = TableSpec(
    "players",
    schemas.ROSTERS,
    _MATCH_KEY_COLUMNS,
    order=(*_MATCH_KEY_COLUMNS, "player_id"),
)
EVENTS = TableSpec(
    "events",
    schemas.EVENTS,
    _MATCH_KEY_COLUMNS,
    order=(*_MATCH_KEY_COLUMNS, *CLOCK_ORDER),
)
PLAYER_MATCH_STATS = TableSpec(
    "player_match_stats",
    schemas.PLAYER_MATCH_STATS,
    _MATCH_KEY_COLUMNS,
    order=PLAYERS.order,
)
PLAYER_SEASON_STATS = TableSpec(
    "player_season_stats",
    schemas.PLAYER_SEASON_STATS,
    schemas.PLAYER_SEASON_KEY.names,
    order=("-goals", "-xg"),
)
MANIFEST = TableSpec("manifest", schemas.MANIFEST, _MATCH_KEY_COLUMNS)
RUNS = TableSpec("runs", schemas.RUNS)
FILE_REPORTS = TableSpec("file_reports", schemas.FILE_REPORTS)
WARNINGS = TableSpec("warnings", schemas.WARNINGS)
CURRENT_EXPORTS = TableSpec(
    "exports_in_force",
    schemas.struct(schemas.MATCH_KEY, export_id=schemas.LONG),
    _MATCH_KEY_COLUMNS,
)
# Identifies the partition of the per-match metrics that holds each match's rows.
_SEASON_PARTITION_COLUMN = "season_folder"
METRIC_PARTITIONS = TableSpec(
    "metric_folders",
    schemas.struct(schemas.MATCH_KEY, season_folder=schemas.INT),
    _MATCH_KEY_COLUMNS,
    _MATCH_KEY_COLUMNS,
)

MATCH_TABLES = (MATCHES, PLAYERS, EVENTS)
METRIC_TABLES = (PLAYER_MATCH_STATS, PLAYER_SEASON_STATS)
LOAD_TABLES = (MANIFEST, RUNS, FILE_REPORTS, WARNINGS)

# Events need no Bloom filter: a row group has so few matches that its id dictionary is always an exact filter.
_BLOOM_FILTER_TABLES = {table.name for table in (MATCHES, PLAYERS, PLAYER_MATCH_STATS)}
# Seasons are hashed into at most this many partitions, whatever their names. A collision only causes extra reads.
_SEASON_BUCKETS = 1_024
# Rows are colocated by competition within a partition, so tasks can pre-aggregate a player's season before a shuffle.
_SPLITS_PER_PARTITION = 64

# Maps warehouse table names to the dataset tables they can be initialized from.
_DATASET_NAMES = {
    "matches": "match_headers",
    "players": "match_rosters",
    "events": "match_events",
    "manifest": "load_manifest",
    "runs": "load_runs",
}


class EmptyWarehouseError(LookupError):
    """Raised when querying a warehouse that contains no matches."""


@dataclass(frozen=True)
class MatchChange:
    """The change that produced a ``revision`` of the match tables: the deleted match ids and the added rows."""

    revision: int
    dropped: StoredKeySet
    added: MatchTables | None


class Warehouse(TableStore):
    """A warehouse folder. Updates are applied per match: all of a match's rows are replaced atomically."""

    @classmethod
    def attached_to(cls, dataset: Dataset, root: str, *records: TableSpec) -> Self:
        """Create a warehouse that reads a dataset's match tables, and the load tables in ``records``, in place."""
        warehouse = cls(dataset.spark, root)
        with warehouse.transaction():
            for table in (*MATCH_TABLES, *records):
                warehouse.attach(table, dataset.path(_DATASET_NAMES[table.name]))
            warehouse.properties.update(
                revision=warehouse.revision + 1, manifest_version=MANIFEST_VERSION
            )
        return warehouse

    @classmethod
    def copied_from(cls, dataset: Dataset, root: str, *records: TableSpec) -> Self:
        """Like ``attached_to``, but write a sorted and compressed copy of the tables."""
        warehouse = cls.attached_to(dataset, root, *records)
        with limit_split_size(dataset.spark):
            warehouse.rewrite(
                {table: warehouse.read(table) for table in (*MATCH_TABLES, *records)}
            )
        return warehouse

    @property
    def revision(self) -> int:
        """A counter that is incremented when the match tables change."""
        return self.properties.get("revision", 0)

    @property
    def run_count(self) -> int:
        """The number of load runs since the manifest was initialized."""
        return self.properties.get("runs", 0)

    @property
    def match_tables(self) -> MatchTables:
        """The three match tables without extra fields, as the operators expect them."""
        return self.wide_match_tables.core()

    @property
    def wide_match_tables(self) -> MatchTables:
        """The three match tables as returned by ``read``, including extra fields."""
        return MatchTables(*map(self.read, MATCH_TABLES))

    @property
    def salvaged_match_tables(self) -> MatchTables:
        """The recoverable rows of ``wide_match_tables`` when files are missing."""
        return MatchTables(*map(self.salvage, MATCH_TABLES))

    @property
    def match_slices(self) -> list[MatchTables]:
        """``match_tables`` split into slices of complete matches: the bucketed matches, if any, and the rest.

        A union of the two would lose the bucketing, so per-match processing is best run on each slice separately.
        """
        if not self.bucket_count:
            return [self.match_tables]
        bucketed, unbucketed = [], []
        for table in MATCH_TABLES:
            self._require_whole(table)
            base, *deltas = self._parts[table.name]
            bucketed.append(
                self._read_parts(
                    table,
                    [base, *(TableSegment(None, delta.replaces) for delta in deltas)],
                )
            )
            unbucketed.append(self._read_parts(table, deltas))
        return [MatchTables(*bucketed).core(), MatchTables(*unbucketed).core()]

    @property
    def bucket_count(self) -> int:
        """The number of buckets in the last full write of the three match tables, or 0 if any is not bucketed."""
        base_folders = (
            self._parts[table.name][0].rows if self.has(table) else None
            for table in MATCH_TABLES
        )
        return min(self._bucketed.get(folder, 0) for folder in base_folders)

    @property
    def extra_fields(self) -> list[ExtraField]:
        """The extra columns of the match tables, in the order they were added."""
        return [
            ExtraField(**field) for field in self.properties.get("extra_fields", [])
        ]

    @property
    def manifest(self) -> DataFrame:
        """The manifest records, or an empty DataFrame if the manifest is unusable."""
        return (
            self.read(MANIFEST)
            if self.has_usable_manifest()
            else create_empty_df(self.spark, MANIFEST.schema)
        )

    def extra_fields_of(self, table: TableSpec) -> list[ExtraField]:
        return [field for field in self.extra_fields if field.table == table.name]

    def add_fields(self, fields: Iterable[ExtraField]) -> None:
        """Add columns to the match table schemas. Existing rows have null in the new columns."""
        self.properties["extra_fields"] = list(
            map(asdict, merge_extra_fields(self.extra_fields, fields))
        )

    def as_stored(self, tables: MatchTables) -> MatchTables:
        """Conform new rows to the exact columns and types of ``wide_match_tables``."""
        return MatchTables(*map(self._as_stored, MATCH_TABLES, tables))

    def version_of(self, table: TableSpec) -> str:
        """Return a version string that changes whenever the table's rows or schema may have changed."""
        return repr((self._parts.get(table.name, []), self.extra_fields_of(table)))

    def with_season_folder(self, rows: DataFrame) -> DataFrame:
        """Add the partition column of the per-match metrics, derived from ``competition`` and ``season``."""
        num_groups = self.properties.get("competition_groups", 1)
        partition_expr = f"int(pmod(xxhash64(season), {_SEASON_BUCKETS}) * {num_groups} + pmod(xxhash64(competition), {num_groups}))"
        return with_columns(rows, season_folder=partition_expr)

    def match_stats_in(self, folders: DataFrame) -> DataFrame:
        """Read the per-match metrics in the given ``season_folder`` partitions, without opening any other partition.

        Dynamic partition pruning needs a broadcast side with a filter. The number of partitions to broadcast is bounded.
        """
        partitions_df = broadcast(
            folders.where(f"{_SEASON_PARTITION_COLUMN} >= 0")
            .select(_SEASON_PARTITION_COLUMN)
            .distinct()
        )
        partitioned_table = replace(
            PLAYER_MATCH_STATS,
            schema=schemas.struct(PLAYER_MATCH_STATS.schema, season_folder=schemas.INT),
        )
        return (
            self.read(partitioned_table)
            .join(partitions_df, _SEASON_PARTITION_COLUMN, "left_semi")
            .drop(_SEASON_PARTITION_COLUMN)
        )

    def require_matches(self) -> None:
        if self.read(MATCHES).isEmpty():
            raise EmptyWarehouseError(
                f"the warehouse at {self.root} holds no matches; run a load first"
            )

    def replace_matches(
        self, match_ids: DataFrame, added: MatchTables | None = None
    ) -> MatchChange:
        """Delete the given matches from the three tables and insert ``added``, which may contain the same matches."""
        with self.transaction():
            if added is None:
                deleted_keys = self.store_keys(match_ids.select("match_id"))
                for table in MATCH_TABLES:
                    self.delete(table, deleted_keys)
            else:
                deleted_keys, added = self.store_matches(match_ids, added)
            self.count_revision()
        return MatchChange(self.revision, deleted_keys, added)

    def store_matches(
        self, match_ids: DataFrame, added: MatchTables
    ) -> tuple[StoredKeySet, MatchTables]:
        """Like ``replace_matches``, but without incrementing the revision. For changes that do not affect the metrics."""
        deleted_keys, stored_dfs = self.replace(
            match_ids.select("match_id"),
            list(zip(map(self._widened, MATCH_TABLES), added)),
        )
        return deleted_keys, MatchTables(*stored_dfs)

    def overwrite_in_buckets(
        self, table: TableSpec, rows: DataFrame, count: int
    ) -> None:
        """Overwrite a match table with ``rows``, split by match id into ``count`` buckets of one sorted file each."""
        bucket_spec = BucketSpec(count, table.order)
        bucketed_df = bucket_spec.arrange(self._as_stored(table, rows))
        folder, _ = self._write(
            table.name,
            partial(bucket_spec.append, bucketed_df, options=_layout(table).options),
        )
        self._set_parts(table, [TableSegment(folder)])
        self.properties[f"{table.name}_buckets"] = (folder, count)

    def rewrite(self, tables: Mapping[TableSpec, DataFrame]) -> None:
        """Overwrite several tables concurrently in one transaction."""
        with self.transaction():
            run_concurrently(
                self.spark,
                *(
                    partial(self.overwrite, table, rows)
                    for table, rows in tables.items()
                ),
            )

    def write_off_losses(self) -> None:
        """Overwrite corrupt match and metadata tables with their recoverable rows, so that a load can backfill them."""
        metadata_tables = (RUNS, FILE_REPORTS, WARNINGS, CURRENT_EXPORTS)
        recovered = {
            table: self.salvage(table)
            for table in metadata_tables
            if self.is_damaged(table)
        }
        if corrupt_tables := list(filter(self.is_damaged, MATCH_TABLES)):
            known_ids = None
            if self.has_usable_manifest():
                owned_ids = self.manifest.where("is_owner").select("match_id")
                known_ids = owned_ids.union(
                    self.salvage(CURRENT_EXPORTS).select("match_id")
                )
            recovered |= {
                table: self.salvage(table, known_ids) for table in corrupt_tables
            }
            self.count_revision()
        if recovered:
            log.warning(
                "repairing tables that have lost files: %s",
                ", ".join(table.name for table in recovered),
            )
            self.rewrite(recovered)

    def count_revision(self) -> None:
        """Increment the revision of the match tables, which marks the metrics as stale."""
        self.properties["revision"] = self.revision + 1

    def has_usable_manifest(self) -> bool:
        """Return whether the manifest is intact and has the supported version. Unknown fields are ignored."""
        if not self.is_intact(MANIFEST):
            return False
        version = self.properties.get("manifest_version")
        if version != MANIFEST_VERSION:
            log.warning(
                "ignoring a manifest of version %s; this release reads %s",
                version,
                MANIFEST_VERSION,
            )
        return version == MANIFEST_VERSION

    def save_manifest(
        self, records: DataFrame, match_ids: DataFrame | None = None
    ) -> None:
        """Overwrite the manifest, or replace only the records for ``match_ids``."""
        if match_ids is None:
            self.overwrite(MANIFEST, records)
        else:
            # The manifest is used to recover other tables that lose their key files, so its own keys are stored separately.
            (rows_folder, _), (keys_folder, _) = run_concurrently(
                self.spark,
                partial(
                    self._write_rows,
                    MANIFEST,
                    records.join(match_ids, "match_id", "left_semi"),
                    {},
                ),
                partial(self._write, MANIFEST.name, partial(write_parquet, match_ids)),
            )
            self._add_part(MANIFEST, TableSegment(rows_folder, keys_folder))
        self.properties["manifest_version"] = MANIFEST_VERSION

    def record_run(self, run: DataFrame) -> None:
        self.append(RUNS, run)
        self.properties["runs"] = self.run_count + 1

    def forget_loads(self) -> None:
        """Reset the manifest, the run counter and the run history."""
        for table in LOAD_TABLES:
            self.drop(table)
        self.properties["runs"] = 0

    def forget_matches(self) -> None:
        """Truncate the match and metric tables."""
        for table in (
            *MATCH_TABLES,
            *METRIC_TABLES,
            METRIC_PARTITIONS,
            CURRENT_EXPORTS,
        ):
            self.drop(table)
        self.count_revision()

    @property
    def _bucketed(self) -> dict[str, int]:
        """The bucket count of each bucketed folder."""
        return dict(
            filter(
                None,
                (
                    self.properties.get(f"{table.name}_buckets")
                    for table in MATCH_TABLES
                ),
            )
        )

    def _widened(self, table: TableSpec) -> TableSpec:
        missing_fields = {
            f.name: SUPPORTED_TYPES[f.type]
            for f in self.extra_fields_of(table)
            if f.name not in table.schema.names
        }
        return replace(table, schema=schemas.struct(table.schema, **missing_fields))

    def _as_stored(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        return typed(
            self._widened(table), unpack_extras(rows, self.extra_fields_of(table))
        )

    def _read_parts(self, table: TableSpec, parts: list[TableSegment]) -> DataFrame:
        return super()._read_parts(self._widened(table), parts)

    def _write_rows(
        self, table: TableSpec, rows: DataFrame, measures: dict[str, str]
    ) -> tuple[str, dict[str, Any]]:
        rows = self._as_stored(table, rows)
        layout = _layout(table)
        output_df = self.with_season_folder(rows) if layout.partition else rows
        if layout.partition and (
            self.properties.get("competition_groups", 1) > 1 or not self.bucket_count
        ):
            # Without a rebalance, every task would write a small file to every partition, with a few matches per player.
            salted_df = with_columns(
                output_df, _lot=f"pmod(hash(competition), {_SPLITS_PER_PARTITION})"
            )
            output_df = salted_df.hint("rebalance", layout.partition, "_lot").drop(
                "_lot"
            )
        return self._write(
            table.name, lambda uri: write_parquet(output_df, uri, layout, **measures)
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Read each bucketed or partitioned folder separately, since Spark only recognizes its layout that way."""
        scans, plain_folders = [], []
        for folder in folders:
            if num_buckets := self._bucketed.get(folder):
                scans.append(
                    BucketSpec(num_buckets, _MATCH_KEY_COLUMNS).read(
                        self.spark, schema, self._path(folder)
                    )
                )
            elif folder.startswith(f"{PLAYER_MATCH_STATS.name}/"):
                scans.append(
                    read_parquet(self.spark, schema, self._path(folder)).selectExpr(
                        *schema.names
                    )
                )
            else:
                plain_folders.append(folder)
        return union_by_name(
            [*scans, super()._scan(schema, plain_folders)]
            if plain_folders or not scans
            else scans
        )


def _layout(table: TableSpec) -> ParquetLayout:
    partition = (
        _SEASON_PARTITION_COLUMN if table.name == PLAYER_MATCH_STATS.name else None
    )
    return ParquetLayout(
        table.order,
        partition,
        lookup="match_id" if table.name in _BLOOM_FILTER_TABLES else None,
    )
