"""Reload stored matches from their original source files to repair corruption or backfill new columns.

Only the paths recorded in the manifest are read, even if an invalid correction now shadows one of them.
A match is rewritten only if its file still has the recorded checksum and the reloaded rows have the expected digests.
The tables and manifest are updated atomically, so an interrupted job is safe to rerun.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import CountedDataFrame, ScratchSpace
from pitchledger.functions.expressions import named_columns, with_columns
from pitchledger.jobs.metrics import refresh_metrics
from pitchledger.operators.changes import refresh_manifest_records, compute_stored_state
from pitchledger.operators.digests import (
    ALTERED_FLAG_COLUMNS,
    DIGEST_COLUMNS,
    find_altered_matches,
    compute_match_digests,
)
from pitchledger.operators.documents import json_parsing_context
from pitchledger.operators.extra_fields import ExtraField, with_extra_fields
from pitchledger.operators.flatten import flatten
from pitchledger.operators.validation import validate
from pitchledger.sources.dataset import MatchTables
from pitchledger.sources.landing import LandingSource
from pitchledger.sources.warehouse import MANIFEST, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReloadResult:
    """Counts of matches ``due`` for reload and actually ``written``, plus a ``report`` with each match's ``outcome``:

    - ``written``: the match was rewritten from its source file.
    - ``file_changed``: the file at ``source_path`` is missing or its content has changed.
    - ``not_from_file``: the file does not produce the expected rows, e.g. because an export has replaced them.
    """

    report: DataFrame
    due: int
    written: int

    @property
    def left(self) -> int:
        return self.due - self.written

    @property
    def written_ids(self) -> DataFrame:
        return self.report.where("outcome = 'written'").select("match_id")


def reload_corrupted_matches(
    landing: LandingSource, warehouse: Warehouse
) -> ReloadResult:
    """Reload matches whose stored values differ from what was originally written, then refresh the metrics.

    The report also flags the affected tables. Tables with missing data files are repaired too. If nothing is
    corrupted, no source files are read and no data is written.
    """
    spark, change = warehouse.spark, None
    report_scratch = ScratchSpace(spark, "healing")
    with json_parsing_context(spark), ScratchSpace(
        spark, "reread"
    ) as scratch, warehouse.transaction():
        warehouse.write_off_losses()
        corrupted = report_scratch.keep_and_count(
            find_altered_matches(warehouse.wide_match_tables, warehouse.manifest)
        )
        result = _initial_reload_result(corrupted, *ALTERED_FLAG_COLUMNS)
        if corrupted.size:
            # Restore exactly the extra fields each match had before, otherwise its digests would differ.
            matches = scratch.keep(
                _reload_from_source(
                    landing, corrupted, warehouse.extra_fields, "extra_fields"
                )
            )
            result = _judged(
                result,
                warehouse.as_stored(flatten(matches)),
                corrupted.rows,
                report_scratch,
            )
            if result.written:
                verified_matches = matches.join(
                    result.written_ids, "match_id", "left_semi"
                )
                change = warehouse.replace_matches(
                    result.written_ids, flatten(verified_matches)
                )
            log.warning(
                "%d stored matches were altered, and %d were reloaded",
                result.due,
                result.written,
            )
    refresh_metrics(warehouse, change=change)
    return result


def backfill_fields(
    landing: LandingSource, warehouse: Warehouse, fields: Iterable[ExtraField]
) -> ReloadResult:
    """Add columns to the match tables and backfill them for stored matches, whose unchanged files a load would skip.

    Later loads also populate the new columns. No rows are added or removed and no existing values change, so the
    metrics stay up to date. A match that cannot be reloaded keeps nulls and is retried by the next backfill, which
    skips matches that are already populated.
    """
    spark = warehouse.spark
    report_scratch = ScratchSpace(spark, "backfill")
    with json_parsing_context(spark), ScratchSpace(
        spark, "reread"
    ) as scratch, warehouse.transaction():
        warehouse.add_fields(fields)
        target_fields = warehouse.extra_fields
        pending = warehouse.manifest.where(
            f"is_owner AND coalesce(extra_fields, 0) < {len(target_fields)}"
        )
        pending = report_scratch.keep_and_count(pending)
        result = _initial_reload_result(pending)
        if pending.size:
            matches = scratch.keep(_reload_from_source(landing, pending, target_fields))
            result = _judged(
                result,
                flatten(matches).core(),
                compute_match_digests(warehouse.match_tables),
                report_scratch,
            )
            if result.written:
                verified_matches = matches.join(
                    result.written_ids, "match_id", "left_semi"
                )
                _, stored_tables = warehouse.store_matches(
                    result.written_ids, flatten(verified_matches)
                )
                warehouse.upsert(
                    MANIFEST,
                    refresh_manifest_records(
                        warehouse.manifest,
                        compute_stored_state(stored_tables, len(target_fields)),
                    ),
                )
    if result.left:
        log.warning(
            "%d stored matches could not be read again from their files", result.left
        )
    return result


def _reload_from_source(
    landing: LandingSource,
    records: CountedDataFrame,
    fields: list[ExtraField],
    field_count_col: str | None = None,
) -> DataFrame:
    """Read and validate the full match for each manifest record whose file still has the recorded checksum."""
    source_files = records.rows.selectExpr(
        "source_path AS path", "sha256", "match_id AS claim", "extra_fields"
    )
    unchanged_files = landing.fetch(landing.locate(source_files), records.size).where(
        "sha2(content, 256) = sha256"
    )
    return (
        with_extra_fields(validate(unchanged_files), fields, field_count_col)
        .where("fault IS NULL")
        .drop("content")
    )


def _initial_reload_result(
    records: CountedDataFrame, *detail_columns: str
) -> ReloadResult:
    """Build the initial result, in which every match defaults to the ``file_changed`` outcome."""
    report = records.rows.select(
        "match_id",
        "source_path",
        *detail_columns,
        *named_columns(outcome="'file_changed'"),
    )
    return ReloadResult(report, records.size, 0)


def _judged(
    initial_result: ReloadResult,
    reloaded_tables: MatchTables,
    expected_digests: DataFrame,
    report_scratch: ScratchSpace,
) -> ReloadResult:
    """Set the outcome of each reloaded match by comparing its digests with ``expected_digests``."""
    digest_struct_expr = f"struct({', '.join(DIGEST_COLUMNS)})"
    comparison_df = initial_result.report
    for alias, df in (
        ("found", compute_match_digests(reloaded_tables)),
        ("expected", expected_digests),
    ):
        comparison_df = comparison_df.join(
            df.selectExpr("match_id", f"{digest_struct_expr} AS {alias}"),
            "match_id",
            "left",
        )
    outcome_expr = "CASE WHEN found IS NULL THEN outcome WHEN found = expected THEN 'written' ELSE 'not_from_file' END"
    report = with_columns(comparison_df, outcome=outcome_expr).select(
        *initial_result.report.columns
    )
    report, counts = report_scratch.keep_and_measure(
        report, written="count_if(outcome = 'written')"
    )
    return ReloadResult(report, initial_result.due, counts["written"])
