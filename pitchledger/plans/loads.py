"""Load a dataset's landing storage into a new warehouse and return the resulting tables and reports."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from pitchledger.distributed.scratch import new_scratch_path
from pitchledger.functions.expressions import named_columns, union_by_name
from pitchledger.jobs import status
from pitchledger.jobs.audit import audit_warehouse
from pitchledger.jobs.load import LoadSummary, preview_load, run_load
from pitchledger.jobs.publishing import SEASON_CHANGES, publish_season_changes
from pitchledger.jobs.rereading import backfill_fields
from pitchledger.operators.extra_fields import ExtraField
from pitchledger.plans.intake import restore_storage
from pitchledger.schemas import BOOLEAN, INT, LONG, STRING, struct
from pitchledger.sources.dataset import Dataset
from pitchledger.sources.parquet import create_empty_df
from pitchledger.sources.versions import VersionLanding
from pitchledger.sources.warehouse import (
    FILE_REPORTS,
    MANIFEST,
    PLAYER_SEASON_STATS,
    Warehouse,
)

INITIAL_BATCH = "raw"
# Fields that the supplier has added to its files.
NEW_FIELDS = (
    ExtraField("matches", "attendance", "bigint"),
    ExtraField("matches", "venue_name", "string", path="venue.name"),
    ExtraField("players", "shirt", "bigint"),
    ExtraField("events", "body_part", "string"),
)

_SCORE_COLUMNS = ("score_home", "score_away")
_ROW_COUNT_COLUMNS = ("n_players", "n_events")
_DELIVERY_CHECKS_SCHEMA = struct(
    delivery=INT, check_name=STRING, violations=LONG, sample_ids=STRING, passed=BOOLEAN
)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first delivery into an empty warehouse and return the stored matches."""
    inventory = status.match_inventory(_load_first_delivery(Dataset(spark, folder)))
    return inventory.select(
        "match_id",
        "source_path",
        "sha256",
        "competition",
        "season",
        "match_date",
        *_SCORE_COLUMNS,
        *_ROW_COUNT_COLUMNS,
        "player_goals",
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a stale warehouse from the current files and return the stored matches."""
    dataset = Dataset(spark, folder)
    warehouse = _load_first_delivery(dataset)
    run_load(restore_storage(dataset), warehouse, full_refresh=True)
    return status.match_inventory(warehouse).selectExpr(
        "match_id",
        "source_path",
        *_SCORE_COLUMNS,
        *_ROW_COUNT_COLUMNS,
        "stat_rows",
        f"{warehouse.run_count}L AS runs",
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run one load per delivery and return the stored matches, each with the delivery that last wrote it."""
    return get_stored_versions(_load_weekly(spark, folder))


def files_to_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player season stats maintained by the weekly loads."""
    return _load_weekly(spark, folder).read(PLAYER_SEASON_STATS)


def load_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of every file in every weekly load."""
    return (
        _load_weekly(spark, folder)
        .read(FILE_REPORTS)
        .select("delivery", "path", "match_id", "status")
    )


def load_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each weekly load: processed and skipped files, failures, warnings and whether stored data changed."""
    return status.run_history(_load_weekly(spark, folder)).drop("run_no", "run_at")


def quarantine_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files still quarantined after the weekly loads, and whether a valid version of their match is stored."""
    return status.quarantined_files(_load_weekly(spark, folder))


def update_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest after the weekly loads, with the hashes, owners and counts used for incremental loading."""
    manifest = _load_weekly(spark, folder).read(MANIFEST)
    return manifest.selectExpr(
        "source_path AS path",
        "match_id",
        "sha256",
        "is_owner",
        "n_events",
        "n_players",
        "ingested_in",
        "ingested_at",
    )


def load_then_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the warehouse folder after every weekly load and return the check results."""
    warehouse = create_scratch_warehouse(spark)
    audits = [
        audit_warehouse(spark, warehouse.root).checks.selectExpr(
            f"{load.delivery} AS delivery", "*"
        )
        for load in _run_weekly_loads(create_landing(Dataset(spark, folder)), warehouse)
    ]
    return union_by_name([create_empty_df(spark, _DELIVERY_CHECKS_SCHEMA), *audits])


def season_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change feed of player season rows inserted, updated or deleted by each weekly load."""
    warehouse = create_scratch_warehouse(spark)
    for load in _run_weekly_loads(create_landing(Dataset(spark, folder)), warehouse):
        publish_season_changes(warehouse, load.delivery)
    return warehouse.read(SEASON_CHANGES).select(
        *(
            "delivery",
            "player_id",
            "competition",
            "season",
            "change",
            "changed_columns",
        ),
        *("name", "team_id", "matches_played", "minutes", "goals", "xg"),
    )


def backfilled_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly loads, backfill ``NEW_FIELDS`` and return each match with its values for those fields."""
    landing = create_landing(Dataset(spark, folder))
    warehouse = create_scratch_warehouse(spark)
    list(_run_weekly_loads(landing, warehouse))
    backfill_fields(landing, warehouse, NEW_FIELDS)
    headers, rosters, events = warehouse.wide_match_tables

    def aggregate_by_match(
        df: DataFrame, count_column: str, key: str, field: str
    ) -> DataFrame:
        pairs = f"array_sort(collect_list(nvl2({field}, struct({key}, {field}), NULL)))"
        formatted_pairs = f"array_join(transform({pairs}, pair -> concat(pair.{key}, ':', pair.{field})), ',')"
        return df.groupBy("match_id").agg(
            *named_columns(**{count_column: "count(*)", f"{field}s": formatted_pairs})
        )

    return (
        headers.join(
            warehouse.manifest.where("is_owner").select("match_id", "extra_fields"),
            "match_id",
        )
        .join(
            aggregate_by_match(rosters, "n_players", "player_id", "shirt"),
            "match_id",
            "left",
        )
        .join(
            aggregate_by_match(events, "n_events", "event_id", "body_part"),
            "match_id",
            "left",
        )
        .fillna({"n_players": 0, "n_events": 0, "shirts": "", "body_parts": ""})
        .selectExpr(
            *(
                "match_id",
                f"extra_fields = {len(NEW_FIELDS)} AS backfilled",
                "attendance",
                "venue_name",
            ),
            *(*_ROW_COUNT_COLUMNS, "shirts", "body_parts"),
        )
    )


def preview_last_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the last delivery against a warehouse loaded as of the previous delivery."""
    landing = create_landing(Dataset(spark, folder))
    warehouse = create_scratch_warehouse(spark)
    if len(landing.deliveries) > 1:
        run_load(landing.after(landing.deliveries[-2]), warehouse)
    return preview_load(landing, warehouse)


def load_update_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the update batches on top of the initial batch and return the inserted or replaced matches."""
    landing = create_landing(Dataset(spark, folder))
    return (
        _run_two_loads(spark, landing.only(INITIAL_BATCH), landing)
        .where("status = 'processed'")
        .selectExpr(
            "match_id",
            "IF(before IS NULL, 'new', 'replaced') AS change",
            "source_path",
            "concat(before.score_home, '-', before.score_away) AS old_score",
            "concat(score_home, '-', score_away) AS new_score",
            "before.n_events AS old_events",
            "n_events AS new_events",
            "corrected",
        )
    )


def narrower_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report the effect of loading only the initial batch into a full warehouse: originals are restored, nothing is deleted."""
    landing = create_landing(Dataset(spark, folder))
    effect = """
        CASE WHEN status IS NULL THEN 'kept'
             WHEN status = 'unchanged' THEN 'unchanged'
             WHEN before IS NULL THEN 'added'
             ELSE 'restored'
        END AS effect
    """
    matches = _run_two_loads(spark, landing, landing.only(INITIAL_BATCH))
    return matches.selectExpr(
        "match_id", "source_path", effect, *_SCORE_COLUMNS, "n_events"
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_landing(data: Dataset) -> VersionLanding:
    return VersionLanding.of(data.file_versions, data.batch_ranks())


def get_stored_versions(warehouse: Warehouse) -> DataFrame:
    """Return the stored version of each match and the delivery that wrote it."""
    return status.match_inventory(warehouse).select(
        "match_id",
        "source_path",
        "written_in",
        *_SCORE_COLUMNS,
        "corrected",
        *_ROW_COUNT_COLUMNS,
    )


def _load_first_delivery(data: Dataset) -> Warehouse:
    first_delivery = data.file_versions.selectExpr("min(delivery)").first()[0]
    warehouse = create_scratch_warehouse(data.spark)
    run_load(restore_storage(data, first_delivery), warehouse, delivery=first_delivery)
    return warehouse


def _run_weekly_loads(
    landing: VersionLanding, warehouse: Warehouse
) -> Iterator[LoadSummary]:
    for delivery in landing.deliveries:
        yield run_load(landing.after(delivery), warehouse, delivery=delivery)


def _load_weekly(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    list(_run_weekly_loads(create_landing(Dataset(spark, folder)), warehouse))
    return warehouse


def _run_two_loads(
    spark: SparkSession, first: VersionLanding, second: VersionLanding
) -> DataFrame:
    """Run two loads and return the stored matches, with their owner file's ``status`` in the second and their state ``before`` it."""
    warehouse = create_scratch_warehouse(spark)
    run_load(first, warehouse)
    previous_state = status.match_inventory(warehouse).selectExpr(
        "match_id", "struct(score_home, score_away, n_events) AS before"
    )
    run_load(second, warehouse)
    owner_statuses = (
        status.last_file_report(warehouse)
        .where("status IN ('processed', 'unchanged')")
        .select("match_id", "status")
    )
    return (
        status.match_inventory(warehouse)
        .join(owner_statuses, "match_id", "left")
        .join(previous_state, "match_id", "left")
    )
