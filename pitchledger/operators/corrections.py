"""Compare exports from the supplier's feed with the stored matches."""

from pyspark.sql import DataFrame

from pitchledger import schemas
from pitchledger.distributed.skew import last_row_per_key
from pitchledger.functions.expressions import named_columns, coalesce_to_zero
from pitchledger.operators.flatten import flatten
from pitchledger.sources.dataset import MatchTables


def get_latest_exports(exports: DataFrame) -> DataFrame:
    """Deduplicate exports by match, keeping the one with the highest ``export_id``."""
    return last_row_per_key(exports, "match_id", ["export_id"])


def diff_corrections(stored: MatchTables, exports: DataFrame) -> DataFrame:
    """Summarize how each stored match's latest export would change its header, events and roster."""
    incoming = flatten(get_latest_exports(exports))
    compared_columns = [
        column
        for column in schemas.HEADERS.names
        if column not in ("match_id", "corrected")
    ]

    def pack_header(headers: DataFrame, alias: str) -> DataFrame:
        return headers.selectExpr(
            "match_id", f"struct({', '.join(compared_columns)}) AS {alias}"
        )

    headers = pack_header(stored.headers, "old").join(
        pack_header(incoming.headers, "new"), "match_id"
    )
    exported_ids = exports.select("match_id")
    event_changes = _count_row_changes(
        stored.events.join(exported_ids, "match_id", "left_semi"),
        incoming.events,
        "event_id",
        "events",
    )
    player_changes = _count_row_changes(
        stored.rosters.join(exported_ids, "match_id", "left_semi"),
        incoming.rosters,
        "player_id",
        "players",
    )
    return (
        headers.join(event_changes, "match_id", "left")
        .join(player_changes, "match_id", "left")
        .select(
            "match_id",
            *named_columns(
                header_changed="old != new",
                score_changed="old.score_home != new.score_home OR old.score_away != new.score_away",
            ),
            *coalesce_to_zero(*event_changes.columns[1:], *player_changes.columns[1:]),
        )
    )


def _count_row_changes(
    old: DataFrame, new: DataFrame, id_column: str, prefix: str
) -> DataFrame:
    """Count the ids added, removed and changed between ``old`` and ``new`` for each match."""
    combined = old.selectExpr("*", "true AS is_old").unionByName(
        new.selectExpr("*", "false AS is_old")
    )
    row_struct = f"struct({', '.join(old.columns)})"
    count_exprs = {
        f"{prefix}_added": "count_if(NOT in_old)",
        f"{prefix}_removed": "count_if(NOT in_new)",
        f"{prefix}_changed": "count_if(in_old AND in_new AND differs)",
    }
    return (
        combined.where(f"{id_column} IS NOT NULL")
        .groupBy("match_id", id_column)
        .agg(
            *named_columns(
                in_old="any(is_old)",
                in_new="any(NOT is_old)",
                differs=f"min({row_struct}) != max({row_struct})",
            )
        )
        .groupBy("match_id")
        .agg(*named_columns(**count_exprs))
    )
