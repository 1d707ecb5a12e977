"""Content digests per match and table, used to detect changes to stored values.

A digest is derived from the sum of the row hashes. It is therefore independent of row order and partitioning,
changes when a row is duplicated, and lets each task pre-aggregate to one row per match before the shuffle. It
detects accidental corruption, not deliberate tampering.
"""

from pyspark.sql import DataFrame

from pitchledger.functions.expressions import named_columns, union_by_name
from pitchledger.sources.dataset import MatchTables

# One column name per match table, in ``MatchTables`` order.
DIGEST_COLUMNS = ("header_digest", "roster_digest", "events_digest")
ALTERED_FLAG_COLUMNS = ("header_altered", "roster_altered", "events_altered")
_COUNT_COLUMNS = ("n_headers", "n_players", "n_events")
_CHANGE_FLAG_COLUMNS = ("header_changes", "roster_changes", "events_change")

_EMPTY_DIGEST = "xxhash64(NULL, NULL)"


def compute_match_digests(tables: MatchTables) -> DataFrame:
    """Compute ``DIGEST_COLUMNS``, ``n_headers``, ``n_players`` and ``n_events`` for every match id in any table.

    This takes a single shuffle. All columns are hashed, but nulls do not affect the hash, so appending a column to
    a table does not change the digests of matches where that column is still null.
    """
    hashed_dfs, agg_exprs = [], {}
    for table_index, (df, count_column, digest_column) in enumerate(
        zip(tables, _COUNT_COLUMNS, DIGEST_COLUMNS)
    ):
        # Prefix each value with its column position; otherwise a value could move to an adjacent null column undetected.
        hash_inputs = ", ".join(
            f"nvl2(`{name}`, {position}, NULL), `{name}`"
            for position, name in enumerate(df.columns)
        )
        hashed_dfs.append(
            df.selectExpr(
                "match_id",
                f"{table_index} AS source",
                f"xxhash64({hash_inputs}) AS hash",
            )
        )
        # Sum the high and low 32 bits of the hashes separately to avoid overflow.
        table_hash = f"IF(source = {table_index}, hash, NULL)"
        agg_exprs[count_column] = f"count({table_hash})"
        agg_exprs[digest_column] = (
            f"xxhash64(sum(shiftright({table_hash}, 32)), sum(shiftright(shiftleft({table_hash}, 32), 32)))"
        )
    return (
        union_by_name(hashed_dfs)
        .where("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(*named_columns(**agg_exprs))
    )


def find_altered_matches(stored: MatchTables, manifest: DataFrame) -> DataFrame:
    """Return the manifest's owner records for matches modified since they were written, with a flag per table.

    Missing and added rows count as modifications. Records that predate digests cannot be verified and are skipped.
    """
    owner_records = manifest.where(f"is_owner AND {DIGEST_COLUMNS[0]} IS NOT NULL")
    flagged = _join_stored_digests(owner_records, stored).select(
        *owner_records.columns,
        *named_columns(**_build_mismatch_flags(ALTERED_FLAG_COLUMNS)),
    )
    return flagged.where(" OR ".join(ALTERED_FLAG_COLUMNS))


def detect_changed_tables(stored: MatchTables, incoming: MatchTables) -> DataFrame:
    """Flag whether each ``incoming`` match ``is_new`` and which of its tables differ from the stored ones.

    Only digests are shuffled and compared, so this is a cheap way to detect no-op deliveries.
    """
    joined = _join_stored_digests(compute_match_digests(incoming), stored)
    return joined.select(
        "match_id",
        *named_columns(
            is_new="(now.n_headers > 0) IS NOT TRUE",
            **_build_mismatch_flags(_CHANGE_FLAG_COLUMNS),
        ),
    )


def _join_stored_digests(digests: DataFrame, stored: MatchTables) -> DataFrame:
    return digests.join(
        compute_match_digests(stored).selectExpr("match_id", "struct(*) AS now"),
        "match_id",
        "left",
    )


def _build_mismatch_flags(flag_columns: tuple[str, ...]) -> dict[str, str]:
    return {
        flag: f"{digest} != coalesce(now.{digest}, {_EMPTY_DIGEST})"
        for flag, digest in zip(flag_columns, DIGEST_COLUMNS)
    }
