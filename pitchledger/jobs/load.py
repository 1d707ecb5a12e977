"""Weekly load job: ingest match files into the match tables, manifest and player metrics.

A load is incremental (only new or changed matches are validated and written), idempotent (a rerun on the same
bytes writes no match data) and fault-tolerant (a bad file is reported, and its match keeps its last good version).
It also reloads any match whose stored rows no longer match the digests recorded in the manifest.
The match tables and manifest are committed atomically, so an interrupted load is safe to rerun.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import (
    CountedDataFrame,
    ScratchSpace,
    run_concurrently,
)
from pitchledger.distributed.sizing import build_range_predicate
from pitchledger.functions.expressions import (
    literal_columns,
    struct_expr,
    union_by_name,
    with_columns,
)
from pitchledger.jobs.metrics import Metrics, refresh_metrics
from pitchledger.operators.changes import (
    IS_FAILURE,
    RECORD_IS_OUTDATED,
    classify_files,
    build_file_report,
    compute_stored_state,
    get_retained_records,
)
from pitchledger.operators.digests import compute_match_digests
from pitchledger.operators.documents import json_parsing_context
from pitchledger.operators.extra_fields import ExtraField, with_extra_fields
from pitchledger.operators.flatten import flatten
from pitchledger.operators.quality import find_match_warnings
from pitchledger.operators.validation import validate
from pitchledger.sources.dataset import MatchTables
from pitchledger.sources.landing import LandingSource
from pitchledger.sources.warehouse import FILE_REPORTS, WARNINGS, MatchChange, Warehouse

log = logging.getLogger(__name__)


class FailedFilesError(RuntimeError):
    """Raised when a load completed but one or more files failed."""


@dataclass(frozen=True)
class LoadRun:
    """Metadata identifying a load: the warehouse run number, the supplier's delivery number and the run timestamp."""

    run_no: int
    delivery: int | None
    run_at: datetime


@dataclass(frozen=True)
class LoadSummary(LoadRun):
    """Summary counts for a load. See the ``file_reports`` and ``warnings`` tables for details."""

    processed: int
    unchanged: int
    shadowed: int
    removed: int
    failed: int
    warnings: int

    @property
    def succeeded(self) -> bool:
        """True if no file failed. Warnings never fail a load."""
        return self.failed == 0

    def raise_on_failure(self) -> None:
        if not self.succeeded:
            raise FailedFilesError(f"{self.failed} file(s) failed in run {self.run_no}")

    def __str__(self) -> str:
        return ", ".join(
            f"{name}: {value}"
            for name, value in asdict(self).items()
            if value is not None
        )


def run_load(
    landing: LandingSource,
    warehouse: Warehouse,
    *,
    full_refresh: bool = False,
    metrics: Metrics = Metrics.IF_STALE,
    delivery: int | None = None,
    only_matches: DataFrame | None = None,
) -> LoadSummary:
    """Sync the warehouse with the landing storage, then refresh the metrics.

    ``full_refresh`` reloads everything as if the warehouse were empty. ``delivery`` is stored with every record
    the run writes. If the caller knows which matches may have changed, it can pass their ids as ``only_matches``,
    along with a landing source that lists only the files claiming those ids. Without ``only_matches``, the load
    also repairs tables with missing data files.
    """
    with json_parsing_context(warehouse.spark), ScratchSpace(
        warehouse.spark, "load"
    ) as scratch, warehouse.transaction():
        if full_refresh:
            warehouse.forget_matches()
        if full_refresh or not warehouse.has_usable_manifest():
            warehouse.forget_loads()
        if only_matches is None:
            warehouse.write_off_losses()
        run = LoadRun(
            warehouse.run_count + 1, delivery, datetime.now(UTC).replace(microsecond=0)
        )
        match_ids = None if only_matches is None else scratch.keep(only_matches)
        changes = _plan_load(
            landing, warehouse, warehouse.wide_match_tables, match_ids, scratch
        )
        match_change, _, summary = run_concurrently(
            warehouse.spark,
            partial(_write_matches, changes, warehouse),
            partial(_write_manifest_records, changes, warehouse, run),
            partial(_write_load_reports, changes, warehouse, run),
        )
    refresh_metrics(warehouse, metrics, match_change)
    log.log(
        logging.INFO if summary.succeeded else logging.WARNING,
        "load finished: %s",
        summary,
    )
    return summary


def preview_load(landing: LandingSource, warehouse: Warehouse) -> DataFrame:
    """Dry-run a load and return its per-file report without modifying the warehouse."""
    scratch = ScratchSpace(warehouse.spark, "load-preview")
    with json_parsing_context(warehouse.spark):
        changes = _plan_load(
            landing, warehouse, warehouse.salvaged_match_tables, None, scratch
        )
    return build_file_report(changes.files, changes.checked, changes.removed.rows)


@dataclass(frozen=True)
class _LoadPlan:
    """The changes a load will apply, materialized in scratch tables so concurrent file changes cannot affect them."""

    files: DataFrame
    checked: DataFrame
    accepted: CountedDataFrame
    removed: CountedDataFrame
    outdated_records: int


def _plan_load(
    landing: LandingSource,
    warehouse: Warehouse,
    stored_tables: MatchTables,
    match_ids: DataFrame | None,
    scratch: ScratchSpace,
) -> _LoadPlan:
    manifest, digests = warehouse.manifest, compute_match_digests(stored_tables)
    if match_ids is not None:
        range_predicate = build_range_predicate(match_ids, "match_id")
        manifest, digests = (
            df.where(range_predicate).join(match_ids, "match_id", "left_semi")
            for df in (manifest, digests)
        )
    files, counts = scratch.keep_and_measure(
        classify_files(landing.claims(manifest, scratch), manifest, digests),
        pending="count_if(status = 'pending')",
        unclaimed="count_if(status = 'unclaimed')",
        outdated_records=f"count_if({RECORD_IS_OUTDATED})",
    )
    pending = CountedDataFrame(files.where("status = 'pending'"), counts["pending"])
    unclaimed = CountedDataFrame(
        files.where("status = 'unclaimed'").select("match_id", "path"),
        counts["unclaimed"],
    )
    (validated_df, accepted), removed = run_concurrently(
        warehouse.spark,
        partial(
            _validate_owner_files, pending, landing, warehouse.extra_fields, scratch
        ),
        partial(_confirm_removals, unclaimed, landing, scratch),
    )
    return _LoadPlan(files, validated_df, accepted, removed, counts["outdated_records"])


def _validate_owner_files(
    pending: CountedDataFrame,
    landing: LandingSource,
    fields: list[ExtraField],
    scratch: ScratchSpace,
) -> tuple[DataFrame, CountedDataFrame]:
    """Validate the pending owner files and return all results along with the valid subset.

    A file modified after the scan may now contain a different match, so it is rejected until the next run.
    """
    files = landing.fetch(
        pending.rows.drop("record", "status").withColumnRenamed("match_id", "claim"),
        pending.size,
    )
    file_changed_fault = struct_expr(
        code="'changed_during_load'",
        location="'$'",
        message="'the file changed while it was loaded'",
    )
    fault_expr = f"IF(sha2(content, 256) = sha256, fault, {file_changed_fault})"
    validated_df = with_extra_fields(
        with_columns(validate(files), fault=fault_expr), fields
    ).drop("content")
    if not pending.size:
        return validated_df.limit(0), CountedDataFrame(validated_df.limit(0), 0)
    validated_df, counts = scratch.keep_and_measure(
        validated_df, valid="count_if(fault IS NULL)"
    )
    return validated_df, CountedDataFrame(
        validated_df.where("fault IS NULL"), counts["valid"]
    )


def _confirm_removals(
    unclaimed: CountedDataFrame, landing: LandingSource, scratch: ScratchSpace
) -> CountedDataFrame:
    """Return unclaimed matches whose file is gone. A file that is unreadable or in another batch keeps its match."""
    if not unclaimed.size:
        return CountedDataFrame(unclaimed.rows.limit(0), 0)
    return scratch.keep_and_count(landing.missing(unclaimed.rows))


def _write_matches(changes: _LoadPlan, warehouse: Warehouse) -> MatchChange | None:
    """Write the accepted matches and delete the existing rows of replaced or removed matches."""
    accepted = changes.accepted
    removed = changes.removed
    if not (accepted.size or removed.size):
        return None
    outdated_ids = (
        accepted.rows.where("has_rows")
        .select("match_id")
        .union(removed.rows.select("match_id"))
    )
    return warehouse.replace_matches(
        outdated_ids, flatten(accepted.rows) if accepted.size else None
    )


def _write_manifest_records(
    changes: _LoadPlan, warehouse: Warehouse, run: LoadRun
) -> None:
    """Rewrite the manifest records of every match that has at least one changed record.

    Counts and digests are computed from the validated documents rather than the written tables. This avoids waiting
    for the table writes, and a row corrupted during the write is detected like any later modification.
    """
    accepted = changes.accepted
    removed = changes.removed
    is_initial_load = not warehouse.has_usable_manifest()
    if not (
        is_initial_load or accepted.size or removed.size or changes.outdated_records
    ):
        return

    changed_ids = accepted.rows.select("match_id").union(
        removed.rows.select("match_id")
    )
    record_dfs = [get_retained_records(changes.files, changed_ids)]
    if accepted.size:
        owner_records = accepted.rows.selectExpr(
            "path AS source_path", "sha256", "match_id"
        )
        owner_records = owner_records.select(
            "*",
            *literal_columns(
                is_owner=True, ingested_in=run.delivery, ingested_at=run.run_at
            ),
        )
        stored_state = compute_stored_state(
            warehouse.as_stored(flatten(accepted.rows)), len(warehouse.extra_fields)
        )
        record_dfs.append(owner_records.join(stored_state, "match_id"))
    affected_ids = changed_ids.union(
        changes.files.where(RECORD_IS_OUTDATED).select("match_id")
    )
    warehouse.save_manifest(
        union_by_name(record_dfs), None if is_initial_load else affected_ids
    )


def _write_load_reports(
    changes: _LoadPlan, warehouse: Warehouse, run: LoadRun
) -> LoadSummary:
    """Write the per-file report, the per-match warnings and the run summary row."""
    run_columns = literal_columns(run_no=run.run_no, delivery=run.delivery)
    report = build_file_report(
        changes.files, changes.checked, changes.removed.rows
    ).select("*", *run_columns)
    warnings = find_match_warnings(changes.accepted.rows).select("*", *run_columns)
    count_exprs = {
        status: f"count_if(status = '{status}')"
        for status in ("processed", "unchanged", "shadowed", "removed")
    }
    report_result, warnings_result = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.append,
            FILE_REPORTS,
            report,
            **count_exprs,
            failed=f"count_if({IS_FAILURE})",
        ),
        partial(warehouse.append, WARNINGS, warnings, warnings="count(*)"),
    )
    summary = LoadSummary(
        **asdict(run), **report_result.measured, **warnings_result.measured
    )
    warehouse.record_run(
        warehouse.spark.range(1, numPartitions=1).select(
            *literal_columns(**asdict(summary))
        )
    )
    return summary
