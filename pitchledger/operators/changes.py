"""Change data capture for loads: classify source files, build the load report and compute the next manifest."""

from pyspark.sql import DataFrame

from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import (
    literal_columns,
    named_columns,
    union_by_name,
    with_columns,
)
from pitchledger.operators.digests import DIGEST_COLUMNS, compute_match_digests
from pitchledger.operators.ownership import select_owner_files
from pitchledger.sources.dataset import MatchTables

IS_FAILURE = "status IN ('unreadable', 'invalid')"
# True for a classified file whose shadowed (non-owner) manifest record must be inserted, updated or deleted.
RECORD_IS_OUTDATED = """
    record.is_owner IS NOT TRUE AND IF(status <=> 'shadowed', NOT sha256 <=> record.sha256, record IS NOT NULL)
"""

_STORED_STATE_COLUMNS = ("n_events", "n_players", *DIGEST_COLUMNS, "extra_fields")


def classify_files(
    claims: DataFrame, manifest: DataFrame, stored_digests: DataFrame
) -> DataFrame:
    """Join scanned files to their manifest ``record`` on ``path`` and ``match_id``, and assign each a ``status``.

    ``stored_digests`` is the output of ``compute_match_digests`` for the stored tables. A record without digests is
    checked against row counts only.

    - ``unreadable``: no match id can be read from the file.
    - ``shadowed``: another file owns the same match.
    - ``unchanged``: the match was loaded from this path with the same content hash, and its stored rows are unmodified.
    - ``pending``: any other owner file. It must be validated and, if it passes, stored.
    - ``unclaimed``: a match was loaded from this path, but no scanned file has its id any more.
    - null: any other record without a scanned file.
    """
    scanned_files = with_columns(
        claims.withColumnRenamed("claim", "match_id"), scanned="true"
    )
    manifest_records = manifest.selectExpr(
        "source_path AS path", "match_id", "struct(* EXCEPT (source_path)) AS record"
    )
    owner_files = select_owner_files(claims).selectExpr(
        "claim AS match_id", "path AS owner_path"
    )
    digest_mismatch_sql = " OR ".join(
        f"{digest} != record.{digest}" for digest in DIGEST_COLUMNS
    )
    status_sql = f"""
        CASE WHEN scanned IS NULL THEN IF(record.is_owner AND owner_path IS NULL, 'unclaimed', NULL)
             WHEN match_id IS NULL THEN 'unreadable'
             WHEN path != owner_path THEN 'shadowed'
             WHEN record.is_owner AND sha256 = record.sha256 AND ({digest_mismatch_sql}) IS NOT TRUE
                  AND n_headers = 1 AND n_players = record.n_players AND n_events = record.n_events THEN 'unchanged'
             ELSE 'pending'
        END
    """
    joined = scanned_files.join(manifest_records, ["path", "match_id"], "full")
    return (
        skew_join(
            joined,
            owner_files.join(stored_digests, "match_id", "left"),
            ["match_id"],
            "left",
        )
        .select(
            *joined.columns,
            *named_columns(has_rows="n_headers IS NOT NULL", status=status_sql),
        )
        .drop("scanned")
    )


def build_file_report(
    files: DataFrame, validation_results: DataFrame, removed_matches: DataFrame
) -> DataFrame:
    """Report the load outcome of each scanned file and removed match, after the pending ``files`` are validated."""
    skipped_files = files.where(
        "status IN ('unreadable', 'shadowed', 'unchanged')"
    ).selectExpr(
        "path",
        "match_id",
        "status",
        "IF(status = 'unreadable', 'unreadable_match_id', NULL) AS code",
        "string(NULL) AS location",
        "IF(status = 'unreadable', 'no match id can be read from the file', NULL) AS message",
    )
    validated_files = validation_results.selectExpr(
        "path",
        "claim AS match_id",
        "IF(fault IS NULL, 'processed', 'invalid') AS status",
        "fault.*",
    )
    return union_by_name(
        [
            skipped_files,
            validated_files,
            removed_matches.selectExpr("path", "match_id", "'removed' AS status"),
        ]
    )


def get_retained_records(files: DataFrame, changed_matches: DataFrame) -> DataFrame:
    """Return the records to carry over to the next manifest, excluding those of files the load has just stored.

    An owner record describes the stored version of its match until the match is replaced or removed, even if the
    file or a later owner has failed. Other shadowed files get their current hash and keep their previous counts.
    """
    still_stored_sql = "(record.is_owner AND changed IS NULL) IS TRUE"
    return (
        files.join(
            changed_matches.selectExpr("match_id", "true AS changed"),
            "match_id",
            "left",
        )
        .where(f"{still_stored_sql} OR status = 'shadowed'")
        .selectExpr(
            "path AS source_path",
            f"IF({still_stored_sql}, record.sha256, sha256) AS sha256",
            "match_id",
            f"{still_stored_sql} AS is_owner",
            "coalesce(record.n_events, 0) AS n_events",
            "coalesce(record.n_players, 0) AS n_players",
            "record.ingested_in",
            "record.ingested_at",
            *(
                f"IF({still_stored_sql}, record.{name}, NULL) AS {name}"
                for name in (*DIGEST_COLUMNS, "extra_fields")
            ),
        )
    )


def compute_stored_state(tables: MatchTables, extra_fields: int) -> DataFrame:
    """Compute the row counts, digests and ``extra_fields`` that the manifest records for each match being written."""
    return (
        compute_match_digests(tables)
        .select("*", *literal_columns(extra_fields=extra_fields))
        .select("match_id", *_STORED_STATE_COLUMNS)
    )


def refresh_manifest_records(manifest: DataFrame, stored_state: DataFrame) -> DataFrame:
    """Return all manifest records of matches rewritten outside a load, with their owner records updated.

    ``stored_state`` is the output of ``compute_stored_state`` for those matches.
    """
    records = manifest.join(
        stored_state.selectExpr("match_id", "struct(*) AS state"), "match_id"
    )
    return with_columns(
        records,
        **{
            name: f"IF(is_owner, state.{name}, {name})"
            for name in _STORED_STATE_COLUMNS
        },
    )


def find_matches_missing_from_source(
    manifest: DataFrame, source_listing: DataFrame
) -> DataFrame:
    """Find matches that have an owner record but none of whose files, owner or shadowed, is in the source listing."""
    return (
        manifest.join(
            source_listing.selectExpr("source_path", "true AS present"),
            "source_path",
            "left",
        )
        .groupBy("match_id")
        .agg(*named_columns(vanished="any(is_owner) AND count(present) = 0"))
        .where("vanished")
        .select("match_id")
    )
