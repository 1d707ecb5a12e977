"""Run warehouse jobs from a shell or a scheduler.

The exit code is 0 on success, 1 if files failed or an audit found a problem, and 2 if a request was refused.
"""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from pitchledger import __version__, schemas
from pitchledger.jobs import catalog, questions, status
from pitchledger.jobs.archive import OldDeliveryError, archive_files, restore_files
from pitchledger.jobs.audit import (
    AuditError,
    audit_contents,
    audit_metrics,
    audit_warehouse,
)
from pitchledger.jobs.bucketing import bucket_matches
from pitchledger.jobs.compaction import compact
from pitchledger.jobs.extracts import PLAYER_DIRECTORY, publish_player_directory
from pitchledger.jobs.load import FailedFilesError, preview_load, run_load
from pitchledger.jobs.merge import delete_vanished_matches, upsert_matches
from pitchledger.jobs.metrics import Metrics, rebuild_metrics, refresh_metrics
from pitchledger.jobs.publishing import publish_season_changes
from pitchledger.jobs.purge import purge
from pitchledger.jobs.repair import repair_tables
from pitchledger.jobs.rereading import backfill_fields, reload_corrupted_matches
from pitchledger.operators.directory import find_players
from pitchledger.operators.extra_fields import BadFieldError, ExtraField
from pitchledger.session import build_session
from pitchledger.sources import exports
from pitchledger.sources.folders import BadBatchError, FolderLanding
from pitchledger.sources.parquet import read_parquet
from pitchledger.sources.store import DamagedTableError, TableStore
from pitchledger.sources.warehouse import EmptyWarehouseError, Warehouse

_OUTPUT_WRITERS = {"csv": exports.write_csv, "json": exports.write_json}
_USER_ERRORS = (
    AnalysisException,
    BadBatchError,
    BadFieldError,
    DamagedTableError,
    EmptyWarehouseError,
    FileNotFoundError,
    OldDeliveryError,
    questions.BadRequestError,
)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pitchledger").setLevel(logging.INFO)
    try:
        options.command(Warehouse(build_session(), options.warehouse), options)
    except (FailedFilesError, AuditError) as error:
        print(error, file=sys.stderr)
        return 1
    except _USER_ERRORS as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load new and changed match files and refresh the player metrics."""
    summary = run_load(
        _build_landing(warehouse, options),
        warehouse,
        full_refresh=options.full_refresh,
        metrics=options.metrics,
        delivery=options.delivery,
    )
    print(summary)
    summary.raise_on_failure()


def _preview(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the files that a load would store, remove or fail, and change nothing."""
    report = preview_load(_build_landing(warehouse, options), warehouse)
    _output_result(
        report.where("status NOT IN ('unchanged', 'shadowed')").orderBy(
            "status", "path"
        ),
        options,
    )


def _merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replace matches by their newest export and refresh the player metrics."""
    change = upsert_matches(
        warehouse, read_parquet(warehouse.spark, schemas.EXPORTS, options.exports)
    )
    refresh_metrics(warehouse, options.metrics, change)
    print(f"merged: {change.dropped.size if change else 0}")


def _prune(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Remove the matches whose files a storage listing no longer has, and refresh the player metrics."""
    listing = read_parquet(warehouse.spark, schemas.STORAGE_LISTING, options.listing)
    if listing.where("source_path IS NOT NULL").isEmpty():
        raise questions.BadRequestError(
            f"{options.listing} lists no source_path, so every match would be removed"
        )
    change = delete_vanished_matches(warehouse, listing)
    refresh_metrics(warehouse, options.metrics, change)
    print(f"removed: {change.dropped.size if change else 0}")


def _metrics(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild both player metric tables."""
    warehouse.require_matches()
    for table, rows in rebuild_metrics(warehouse).items():
        print(f"{table}: {rows} rows")


def _ask(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Answer a standard question."""
    parameters = {name: getattr(options, name) for name in questions.PARAMETERS}
    _output_result(
        questions.answer_question(warehouse, options.question, **parameters), options
    )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a Spark SQL query over matches, players, events, player_match_stats and player_season_stats."""
    _output_result(questions.run_sql(warehouse, options.statement), options)


def _status(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show what the warehouse holds and when it was last loaded."""
    _output_result(status.warehouse_status(warehouse), options)


def _runs(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show what every load did, latest first."""
    _output_result(
        status.run_history(warehouse).orderBy("run_no", ascending=False), options
    )


def _failures(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the files that failed in the latest load."""
    _output_result(status.quarantined_files(warehouse).orderBy("path"), options)


def _warnings(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show what was suspect about the matches that the latest load stored."""
    _output_result(status.last_warnings(warehouse).orderBy("match_id", "code"), options)


def _audit(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Check the stored tables against the manifest, their values against its digests, or the metrics."""
    audit = options.audit(warehouse.spark, warehouse.root)
    _output_result(audit.checks, options)
    audit.raise_on_failure()


def _heal(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Reload the matches whose stored values were altered from their files, and refresh the player metrics."""
    healing = reload_corrupted_matches(_build_landing(warehouse, options), warehouse)
    _output_result(healing.report.orderBy("outcome", "match_id"), options)
    if healing.left:
        raise AuditError(f"{healing.left} altered match(es) could not be reloaded")


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Add columns for new keys of the match files, fill them, and show the matches for which that was not possible."""
    backfill = backfill_fields(
        _build_landing(warehouse, options),
        warehouse,
        map(ExtraField.parse, options.field),
    )
    _output_result(
        backfill.report.where("outcome != 'written'").orderBy("match_id"), options
    )
    print(f"backfilled: {backfill.written}, left: {backfill.left}")


def _catalog(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the saved catalog of each column's type, gaps and range."""
    if options.update:
        catalog.update_catalog(warehouse)
    _output_result(
        catalog.read_catalog(warehouse.spark, warehouse.root).orderBy(
            "table_name", "column_no"
        ),
        options,
    )


def _players(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Look a player up by any spelling of a name."""
    if options.update or not warehouse.has(PLAYER_DIRECTORY):
        warehouse.require_matches()
        publish_player_directory(warehouse, *warehouse.match_tables[:2])
    _output_result(
        find_players(warehouse.read(PLAYER_DIRECTORY), options.name), options
    )


def _bucket(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rewrite the match tables in buckets, so that metric rebuilds shuffle none of them."""
    warehouse.require_matches()
    print(f"buckets: {bucket_matches(warehouse, options.buckets)}")


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Copy the match tables into plain Parquet folders by competition and season."""
    layout = compact(warehouse.wide_match_tables, options.target)
    _output_result(layout.orderBy("table_name", "competition", "season"), options)


def _tidy(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rewrite the tables without their replaced rows, and list the folders of earlier runs that may then be removed."""
    purged = purge(warehouse)
    for folder in purged.spare_folders:
        print(folder)
    print(purged, file=sys.stderr)


def _repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Move doubled, keyless and headerless rows to a quarantine and refresh the player metrics."""
    warehouse.require_matches()
    print(f"quarantined: {repair_tables(warehouse)}")


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append the player seasons that are new, changed or gone to the feed of changes."""
    print(f"published: {publish_season_changes(warehouse, options.delivery)}")


def _archive(archive: TableStore, options: argparse.Namespace) -> None:
    """Keep the match files as they are now in a raw archive."""
    archive_files(_build_landing(archive, options), archive, options.delivery)


def _restore(archive: TableStore, options: argparse.Namespace) -> None:
    """Lay out the files of an archived delivery again."""
    restore_files(archive, options.delivery, options.target)


def _build_landing(store: TableStore, options: argparse.Namespace) -> FolderLanding:
    root, *batches = [None, *options.folders] if options.separate else options.folders
    if not batches:
        raise BadBatchError(
            f"name the batch folders below {root}, or pass --separate to scan it as one"
        )
    inventory = options.inventory and read_parquet(
        store.spark, schemas.STORAGE_LISTING, options.inventory
    )
    return FolderLanding(store.spark, root, batches, inventory)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    """Have the executors write the whole result, or show its first rows."""
    for name, write in _OUTPUT_WRITERS.items():
        if folder := getattr(options, name):
            return write(result, folder)
    result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchledger", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler, has_result: bool = True, store: str = "warehouse", **help_options
    ) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_")
        summary = handler.__doc__
        own = commands.add_parser(
            name, help=summary, description=summary, **help_options
        )
        own.set_defaults(command=handler)
        own.add_argument("warehouse", metavar=store, help=f"the {store} folder")
        if has_result:
            output = own.add_mutually_exclusive_group()
            output.add_argument(
                "--rows", type=int, default=50, help="how many rows to show"
            )
            for kind in _OUTPUT_WRITERS:
                output.add_argument(
                    f"--{kind}",
                    metavar="FOLDER",
                    help=f"write all rows as {kind.upper()} files",
                )
        return own

    load = command(_load, has_result=False)
    archive, restore = (
        command(handler, has_result=False, store="archive")
        for handler in (_archive, _restore)
    )
    backfill = command(_backfill)
    backfill.add_argument(
        "--field",
        action="append",
        default=[],
        metavar="TABLE.COLUMN:TYPE[=PATH]",
        help="a column to add; repeatable",
    )
    for scanning in (load, command(_preview), command(_heal), backfill, archive):
        scanning.add_argument(
            "folders",
            nargs="+",
            help="a landing folder, then the batches in it; later ones win",
        )
        scanning.add_argument(
            "--separate",
            action="store_true",
            help="all folders are batches, wherever they lie",
        )
        scanning.add_argument(
            "--inventory",
            help="a Parquet table of each file's source_path, to save listing them",
        )
    load.add_argument(
        "--full-refresh", action="store_true", help="start from an empty warehouse"
    )
    restore.add_argument("target", help="a new folder for the files")
    for dated in (load, command(_publish, has_result=False), archive, restore):
        needed = dated in (archive, restore)
        dated.add_argument(
            "--delivery",
            type=int,
            required=needed,
            help="the supplier's number for the drop",
        )
    merge = command(_merge, has_result=False)
    prune = command(_prune, has_result=False)
    merge.add_argument(
        "exports", help="a Parquet table of whole matches, each with an export_id"
    )
    prune.add_argument(
        "listing",
        help="a Parquet table with the source_path of every file in the storage",
    )
    for changing in (load, merge, prune):
        changing.add_argument(
            "--metrics", type=Metrics, choices=list(Metrics), default=Metrics.IF_STALE
        )

    listing = "\n".join(
        f"  {name:30}{question.description}"
        for name, question in questions.QUESTIONS.items()
    )
    ask = command(
        _ask,
        epilog=f"questions:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    ask.add_argument("question")
    for parameter in questions.PARAMETERS:
        ask.add_argument(f"--{parameter.replace('_', '-')}", type=int)

    command(_sql).add_argument("statement")
    command(_compact).add_argument("target", help="a new folder for the copy")
    command(_bucket, has_result=False).add_argument(
        "--buckets", type=int, help="by default chosen from the size"
    )
    audits = command(_audit).add_mutually_exclusive_group()
    for name, check in (("contents", audit_contents), ("metrics", audit_metrics)):
        chosen = {
            "dest": "audit",
            "action": "store_const",
            "const": check,
            "default": audit_warehouse,
        }
        audits.add_argument(f"--{name}", **chosen, help=f"check the {name} instead")
    players = command(_players)
    players.add_argument("name")
    for saved in (command(_catalog), players):
        saved.add_argument(
            "--update",
            action="store_true",
            help="bring the saved table up to date first",
        )
    for handler in (_status, _runs, _failures, _warnings):
        command(handler)
    for handler in (_metrics, _repair, _tidy):
        command(handler, has_result=False)
    return parser
