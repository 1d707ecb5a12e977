"""Flag invalid stored rows for quarantine. Each row gets the first ``reason`` that applies.

- ``null_required``: a key column, or an event's type, is null.
- ``no_header``: the row has no corresponding match header.
- ``exact_copy``: the row duplicates an event row that is kept or quarantined for another reason.
- ``id_conflict``: a different event with the same id comes earlier in play order.
"""

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.distributed.skew import skew_join, replicate_rows
from pitchledger.functions.events import PLAY_ORDER
from pitchledger.functions.expressions import named_columns, union_by_name, with_columns
from pitchledger.operators.audits import find_matches_with_duplicate_ids


def flag_invalid_roster_rows(headers: DataFrame, rosters: DataFrame) -> DataFrame:
    """Add a quarantine ``reason`` to each roster row, null for valid rows."""
    return _flag_invalid_keys(headers, rosters, "match_id IS NULL OR player_id IS NULL")


def flag_invalid_event_rows(
    headers: DataFrame, events: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add a quarantine ``reason`` to each event row. Full rows are compared only in matches with duplicate event ids."""
    flagged = _flag_invalid_keys(
        headers, events, "match_id IS NULL OR event_id IS NULL OR type IS NULL"
    )
    valid_key_rows = flagged.where("reason IS NULL")
    matches_with_duplicates = scratch.keep(
        find_matches_with_duplicate_ids(valid_key_rows)
    )
    distinct_rows = scratch.keep(
        valid_key_rows.join(matches_with_duplicates, "match_id", "left_semi")
        .groupBy(*events.columns)
        .count()
    )

    sort_key = f"struct({', '.join(PLAY_ORDER)})"
    first_occurrences = distinct_rows.groupBy("match_id", "event_id").agg(
        *named_columns(first=f"min({sort_key})")
    )
    deduplicated = skew_join(distinct_rows, first_occurrences, ["match_id", "event_id"])
    parts = [
        flagged.where("reason IS NOT NULL"),
        valid_key_rows.join(matches_with_duplicates, "match_id", "left_anti"),
        with_columns(
            deduplicated, reason=f"IF({sort_key} = first, NULL, 'id_conflict')"
        ),
        with_columns(replicate_rows(distinct_rows, "count - 1"), reason="'exact_copy'"),
    ]
    return union_by_name(part.select(*events.columns, "reason") for part in parts)


def _flag_invalid_keys(
    headers: DataFrame, df: DataFrame, null_condition: str
) -> DataFrame:
    reason = f"CASE WHEN {null_condition} THEN 'null_required' WHEN stored IS NULL THEN 'no_header' END"
    with_header = df.join(
        headers.selectExpr("match_id", "true AS stored"), "match_id", "left"
    )
    return with_header.select(*df.columns, *named_columns(reason=reason))
