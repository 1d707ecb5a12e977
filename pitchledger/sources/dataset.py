"""Readers for a dataset, which is a folder with one ``<table>.parquet`` file or folder per input table."""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchledger import schemas
from pitchledger.sources.filesystem import without_wildcards


class MatchTables(NamedTuple):
    """The three flattened tables that together describe matches."""

    headers: DataFrame
    rosters: DataFrame
    events: DataFrame

    def core(self) -> Self:
        """Select only the core schema columns, dropping any extra fields the warehouse has."""
        core_columns = (
            schemas.HEADERS.names,
            schemas.ROSTERS.names,
            schemas.EVENTS.names,
        )
        return self._make(
            df if df.columns == columns else df.select(*columns)
            for df, columns in zip(self, core_columns)
        )


@dataclass(frozen=True)
class Dataset:
    """Lazy readers for the tables in a dataset folder, each with an explicit schema."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def headers(self) -> DataFrame:
        """One row per stored match."""
        return self._read("match_headers", schemas.HEADERS)

    @property
    def rosters(self) -> DataFrame:
        """One row per stored match and rostered player."""
        return self._read("match_rosters", schemas.ROSTERS)

    @property
    def events(self) -> DataFrame:
        """Stored events, which may have duplicate or null keys."""
        return self._read("match_events", schemas.EVENTS)

    @property
    def match_tables(self) -> MatchTables:
        return MatchTables(self.headers, self.rosters, self.events)

    @property
    def exports(self) -> DataFrame:
        """Validated, complete match records pending upsert."""
        return self._read("match_exports", schemas.EXPORTS)

    @property
    def file_versions(self) -> DataFrame:
        """The version history of every file in landing storage; null content marks a deletion."""
        return self._read("match_files", schemas.FILE_VERSIONS)

    @property
    def manifest(self) -> DataFrame:
        """The source files that the stored tables were loaded from."""
        return self._read("load_manifest", schemas.MANIFEST)

    @property
    def storage_listing(self) -> DataFrame:
        """The current file listing of the storage that the manifest references."""
        return self._read("archive_listing", schemas.STORAGE_LISTING)

    def batch_ranks(self) -> dict[str, int]:
        """Return the rank of each batch folder a load scans. This small, fixed-size config table is safe to collect."""
        return dict(self._read("source_batches", schemas.SOURCE_BATCHES).collect())

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            without_wildcards(self.path(table))
        )
