"""Apply warehouse changes outside a load: upserts from the export feed and deletes based on a storage listing."""

from functools import partial

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace, run_concurrently
from pitchledger.operators.changes import (
    refresh_manifest_records,
    compute_stored_state,
    find_matches_missing_from_source,
)
from pitchledger.operators.corrections import get_latest_exports
from pitchledger.operators.flatten import flatten
from pitchledger.sources.warehouse import (
    CURRENT_EXPORTS,
    MANIFEST,
    MatchChange,
    Warehouse,
)


def upsert_matches(warehouse: Warehouse, exports: DataFrame) -> MatchChange | None:
    """Fully replace each exported match with its latest export. Return None if there are no exports."""
    with ScratchSpace(warehouse.spark, "upsert") as scratch:
        latest_exports, count = scratch.keep_and_count(get_latest_exports(exports))
        return put_in_force(warehouse, latest_exports) if count else None


def put_in_force(warehouse: Warehouse, exports: DataFrame) -> MatchChange:
    """Write one export per match and record it as the current export in the same transaction.

    The manifest is updated with the export's counts and digests so that a load does not treat it as corruption. The
    export therefore stays in effect until the match's source file changes or is deleted. Exports have no extra fields.
    """

    def update_manifest() -> None:
        if warehouse.has_usable_manifest():
            stored_state = compute_stored_state(
                warehouse.as_stored(flatten(exports)), extra_fields=0
            )
            warehouse.upsert(
                MANIFEST, refresh_manifest_records(warehouse.manifest, stored_state)
            )

    with warehouse.transaction():
        change, *_ = run_concurrently(
            warehouse.spark,
            partial(warehouse.replace_matches, exports, flatten(exports)),
            partial(warehouse.upsert, CURRENT_EXPORTS, exports),
            update_manifest,
        )
        return change


def delete_vanished_matches(
    warehouse: Warehouse, listing: DataFrame
) -> MatchChange | None:
    """Delete matches that have no source file left in ``listing``. Return None if there is nothing to delete."""
    missing_matches = find_matches_missing_from_source(warehouse.manifest, listing)
    if missing_matches.isEmpty():
        return None
    with warehouse.transaction():
        change = warehouse.replace_matches(missing_matches)
        warehouse.delete(MANIFEST, change.dropped)
    return change
