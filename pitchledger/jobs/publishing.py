"""Change data feed for the season metrics, so a website or dashboard does not have to fetch the full table."""

from pyspark.sql import DataFrame

from pitchledger import schemas
from pitchledger.distributed.skew import last_row_per_key
from pitchledger.functions.expressions import literal_columns
from pitchledger.operators.differences import diff_rows
from pitchledger.sources.store import TableSpec
from pitchledger.sources.warehouse import PLAYER_SEASON_STATS, Warehouse

_CHANGE_METADATA_SCHEMA = schemas.struct(
    publication_no=schemas.LONG,
    delivery=schemas.INT,
    change=schemas.STRING,
    changed_columns=schemas.STRING,
)
SEASON_CHANGES = TableSpec(
    "season_changes",
    schemas.struct(_CHANGE_METADATA_SCHEMA, schemas.PLAYER_SEASON_STATS),
)

_PUBLICATION_COUNT_KEY = "publications"


def publish_season_changes(warehouse: Warehouse, delivery: int | None = None) -> int:
    """Append the diff between the published and current season metrics to the feed, and return the change count.

    The published state is derived from the feed itself, so a rerun publishes nothing and the next run catches up
    on a missed one.
    """
    with warehouse.transaction():
        if not warehouse.has(PLAYER_SEASON_STATS):
            return 0
        publication_no = warehouse.properties[_PUBLICATION_COUNT_KEY] = (
            warehouse.properties.get(_PUBLICATION_COUNT_KEY, 0) + 1
        )
        current_stats = warehouse.read(PLAYER_SEASON_STATS)
        changes = diff_rows(
            read_published_seasons(warehouse), current_stats, PLAYER_SEASON_STATS.key
        )
        feed_df = changes.select(
            "*", *literal_columns(publication_no=publication_no, delivery=delivery)
        )
        return warehouse.append(SEASON_CHANGES, feed_df, changes="count(*)").measured[
            "changes"
        ]


def read_published_seasons(warehouse: Warehouse) -> DataFrame:
    """Return the season metrics snapshot that a consumer gets by replaying the full feed."""
    latest_changes = last_row_per_key(
        warehouse.read(SEASON_CHANGES),
        ", ".join(PLAYER_SEASON_STATS.key),
        ["publication_no"],
    )
    return latest_changes.where("change != 'delete'").select(
        *schemas.PLAYER_SEASON_STATS.names
    )
