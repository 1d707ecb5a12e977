"""A persistent data catalog of the match and metric tables, so that analysts and assistants know what they can query.

It is stored as a small table in the warehouse directory, so it persists across sessions and needs no metastore.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchledger.functions.expressions import literal_columns, union_by_name
from pitchledger.jobs.questions import BadRequestError, register_views
from pitchledger.operators.profiles import PROFILE_SCHEMA, profile_columns
from pitchledger.schemas import STRING, struct
from pitchledger.sources.store import TableSpec
from pitchledger.sources.warehouse import MATCH_TABLES, METRIC_TABLES, Warehouse

CATALOG = TableSpec("catalog", struct(struct(table_name=STRING), PROFILE_SCHEMA))

# Warehouse property that records the last catalogued version of each table.
_CATALOGUED_KEY = "catalogued"


def update_catalog(warehouse: Warehouse) -> list[str]:
    """Profile the tables that changed since they were last catalogued, and return their names.

    Unchanged tables are not scanned, and only the catalog is modified.
    """
    with warehouse.transaction():
        outdated_tables = find_outdated_tables(warehouse)
        table_names = [table.name for table in outdated_tables]
        if outdated_tables:
            profile_dfs = [
                profile_columns(warehouse.read(t)).select(
                    "*", *literal_columns(table_name=t.name)
                )
                for t in outdated_tables
            ]
            unchanged_df = warehouse.salvage(CATALOG).where(
                ~col("table_name").isin(table_names)
            )
            warehouse.overwrite(
                CATALOG, union_by_name([unchanged_df, *profile_dfs]).hint("rebalance")
            )
            versions = {
                table.name: warehouse.version_of(table) for table in outdated_tables
            }
            warehouse.properties[_CATALOGUED_KEY] = (
                warehouse.properties.get(_CATALOGUED_KEY, {}) | versions
            )
    return table_names


def find_outdated_tables(warehouse: Warehouse) -> list[TableSpec]:
    """Return the tables whose catalog entries are missing or stale, using metadata only."""
    catalogued_versions = (
        warehouse.properties.get(_CATALOGUED_KEY, {})
        if warehouse.is_intact(CATALOG)
        else {}
    )
    return [
        t
        for t in (*MATCH_TABLES, *METRIC_TABLES)
        if catalogued_versions.get(t.name) != warehouse.version_of(t)
    ]


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Read the catalog of the warehouse at ``root``, with one row per table and column. No other table is scanned."""
    warehouse = Warehouse(spark, root)
    if not warehouse.has(CATALOG):
        raise BadRequestError(
            f"the warehouse at {root} has no catalog yet; update it first"
        )
    return warehouse.read(CATALOG)


def open_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Like ``read_catalog``, and also register the current data of the catalogued tables as SQL views."""
    catalog_df = read_catalog(spark, root)
    register_views(Warehouse(spark, root))
    return catalog_df
