"""Inspect the supplier's files without loading them: file listings, validation results and the rows a load would write."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger.distributed.scratch import ScratchSpace, new_scratch_path
from pitchledger.distributed.sizing import spread
from pitchledger.jobs.archive import archive_files, file_history
from pitchledger.operators import flatten, ownership, quality
from pitchledger.operators.documents import with_claimed_match_id, with_document
from pitchledger.operators.validation import validate
from pitchledger.sources.dataset import Dataset
from pitchledger.sources.folders import FolderLanding, write_files
from pitchledger.sources.store import TableStore
from pitchledger.sources.versions import (
    VersionLanding,
    get_current_files,
    get_current_versions,
    match_files,
    with_content,
    with_path,
)


def restore_storage(data: Dataset, delivery: int | None = None) -> FolderLanding:
    """Materialize the landing storage as files, as of the given delivery (the latest by default)."""
    root = new_scratch_path(data.spark, "landing")
    with ScratchSpace(data.spark, "storage") as scratch:
        write_files(get_current_files(data.file_versions, scratch, delivery), root)
    return FolderLanding(data.spark, root, data.batch_ranks())


def scan_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every match file in the batch folders, with its size and hash."""
    return restore_storage(Dataset(spark, folder)).scan()


def archived_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the landing storage after every delivery and return each path's versions with their validity ranges."""
    dataset = Dataset(spark, folder)
    archive = TableStore(spark, new_scratch_path(spark, "raw-archive"))
    for (delivery,) in sorted(
        dataset.file_versions.select("delivery").distinct().collect()
    ):
        archive_files(restore_storage(dataset, delivery), archive, delivery)
    return file_history(archive)


def resolve_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match id that each file claims and the single owner file of that match."""
    dataset = Dataset(spark, folder)
    return ownership.assign_file_roles(
        VersionLanding.of(dataset.file_versions, dataset.batch_ranks()).current_claims()
    )


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every delivered file version and report the location of its first fault, if any."""
    return validate(_get_delivered_files(Dataset(spark, folder))).selectExpr(
        "version_id", "fault IS NULL AS valid", "fault.*"
    )


def fault_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize validation faults by rule and field, with their counts and first occurrence."""
    return quality.summarize_faults(
        validate(_get_delivered_files(Dataset(spark, folder)))
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect keys in the supplier's files that a load would silently ignore."""
    return quality.detect_schema_drift(
        with_document(_get_delivered_files(Dataset(spark, folder)))
    )


def flatten_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header rows of all loadable matches."""
    return flatten.match_headers(_get_valid_owner_files(Dataset(spark, folder)))


def unnest_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roster rows of all loadable matches."""
    return flatten.match_rosters(_get_valid_owner_files(Dataset(spark, folder)))


def unnest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event rows of all loadable matches, numbered in chronological order."""
    return flatten.extract_numbered_events(
        _get_valid_owner_files(Dataset(spark, folder))
    )


def load_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return data quality warnings for loadable matches: inconsistent scores, acting players, positions and outcomes."""
    return quality.explode_warnings(
        quality.with_warnings(_get_valid_owner_files(Dataset(spark, folder)))
    )


def _get_delivered_files(data: Dataset) -> DataFrame:
    return spread(data.file_versions.where("content IS NOT NULL"), "version_id")


def _get_valid_owner_files(data: Dataset) -> DataFrame:
    """Return the valid owner files as of the last delivery. Owners are selected on narrow rows, and only they are validated."""
    versions = match_files(with_path(data.file_versions), data.batch_ranks())
    claims = with_claimed_match_id(spread(versions, "path")).select(
        "version_id", "path", "deletion", "batch_rank", "claim"
    )
    owners = ownership.select_owner_files(get_current_versions(claims)).select(
        "version_id"
    )
    contents = with_content(
        data.file_versions, *ScratchSpace(data.spark, "owners").keep_and_count(owners)
    )
    return validate(spread(contents, "version_id", sized_by=data.file_versions)).where(
        "fault IS NULL"
    )
