"""Physically remove replaced and deleted matches from storage."""

from dataclasses import dataclass

from pitchledger.jobs.bucketing import bucket_matches
from pitchledger.sources.filesystem import HadoopFolder
from pitchledger.sources.store import repartition_by_key_range
from pitchledger.sources.warehouse import (
    CURRENT_EXPORTS,
    MANIFEST,
    MATCH_TABLES,
    METRIC_PARTITIONS,
    METRIC_TABLES,
    Warehouse,
)

_KEYED_TABLES = (
    *MATCH_TABLES,
    *METRIC_TABLES,
    METRIC_PARTITIONS,
    MANIFEST,
    CURRENT_EXPORTS,
)


@dataclass(frozen=True)
class PurgeSummary:
    """Bytes written and freed by a purge, and bytes remaining in unreferenced folders from earlier runs."""

    written_bytes: int
    freed_bytes: int
    spare_bytes: int
    spare_folders: list[str]

    def __str__(self) -> str:
        freed_text = f"{self.freed_bytes:,} bytes" if self.freed_bytes else "nothing"
        cleanup_hint = (
            f"Replaced and deleted rows stay on disk until you remove the {len(self.spare_folders)} spare folder(s)"
            f" of earlier runs, which hold {self.spare_bytes:,} bytes."
        )
        return f"Wrote {self.written_bytes:,} bytes and freed {freed_text}. {cleanup_hint if self.spare_folders else ''}".strip()


def purge(warehouse: Warehouse) -> PurgeSummary:
    """Compact tables with logically deleted rows, delete superseded folders, and report the space left to reclaim.

    The rewritten tables are committed before anything is deleted, so an interrupted purge loses no live rows.
    The library only deletes folders it wrote in the same run, that is, through this ``warehouse`` instance, so a job
    that loads, merges and purges cleans up after itself. Folders from earlier runs must be deleted manually, and
    until then the warehouse uses more storage than before. Attached data is never modified.
    Bucketed tables stay bucketed.
    """
    warehouse.reload()

    def get_total_bytes() -> int:
        return sum(
            HadoopFolder(warehouse.spark, f"{warehouse.root}/{table.name}").size()
            for table in _KEYED_TABLES
        )

    def get_unreferenced_sizes() -> dict[str, int]:
        return {
            folder: HadoopFolder(warehouse.spark, folder).size()
            for folder in warehouse.unreferenced_folders()
        }

    bytes_before = get_total_bytes()
    if any(map(warehouse.hides_rows, _KEYED_TABLES)):
        with warehouse.transaction():
            if warehouse.bucket_count and any(map(warehouse.hides_rows, MATCH_TABLES)):
                bucket_matches(warehouse, warehouse.bucket_count)
            tables_to_compact = filter(warehouse.hides_rows, _KEYED_TABLES)
            warehouse.rewrite(
                {
                    table: repartition_by_key_range(table, warehouse.read(table))
                    for table in tables_to_compact
                }
            )
    written_bytes = get_total_bytes() - bytes_before
    unreferenced_bytes = sum(get_unreferenced_sizes().values())
    warehouse.discard_superseded()
    remaining_sizes = get_unreferenced_sizes()
    return PurgeSummary(
        written_bytes,
        unreferenced_bytes - sum(remaining_sizes.values()),
        sum(remaining_sizes.values()),
        list(remaining_sizes),
    )
