"""Data quality checks that read the stored tables directly instead of relying on what a load reported."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchledger.distributed.scratch import materialize
from pitchledger.distributed.skew import top_n_per_key
from pitchledger.functions.expressions import (
    named_columns,
    coalesce_to_zero,
    union_by_name,
    sum_columns,
    sql_string_list,
)
from pitchledger.operators.matches import score_reconciliation
from pitchledger.sources.dataset import MatchTables

SAMPLE_SIZE = 10


def count_stored_rows(tables: MatchTables) -> DataFrame:
    """Compute ``n_headers``, ``n_players`` and ``n_events`` for each match id in any table, using one shuffle."""
    count_cols = ("n_headers", "n_players", "n_events")
    tagged_dfs = [
        table.selectExpr("match_id", f"{index} AS source")
        for index, table in enumerate(tables)
    ]
    return (
        union_by_name(tagged_dfs)
        .where("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(
            *named_columns(
                **{
                    name: f"count_if(source = {index})"
                    for index, name in enumerate(count_cols)
                }
            )
        )
    )


def find_duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Find matches with duplicate or null event ids, distinguishing exact duplicates from conflicting rows.

    Full rows are compared only for matches whose id counts show duplicates.
    """
    flagged_matches = materialize(
        _aggregate_id_bitmaps(events, null_ids="count_if(event_id IS NULL)")
        .groupBy("match_id")
        .agg(*sum_columns("n_rows", "distinct_ids", "null_ids"))
        .where("n_rows != distinct_ids"),
        "duplicate-ids",
    )
    join_condition = expr("match_id <=> suspect_id")
    matches_with_duplicates = flagged_matches.where(
        "n_rows - null_ids > distinct_ids"
    ).selectExpr("match_id AS suspect_id")
    duplicate_counts = (
        events.where("event_id IS NOT NULL")
        .join(matches_with_duplicates, join_condition, "left_semi")
        .groupBy(*events.columns)
        .count()
        .groupBy("match_id", "event_id")
        .agg(*named_columns(copies="sum(count)", versions="count(*)"))
        .groupBy(*named_columns(suspect_id="match_id"))
        .agg(
            *named_columns(
                repeated_ids="count_if(copies > 1)",
                conflicting_ids="count_if(versions > 1)",
            )
        )
    )
    joined = flagged_matches.join(duplicate_counts, join_condition, "left")
    return joined.select(
        *flagged_matches.columns, *coalesce_to_zero("repeated_ids", "conflicting_ids")
    )


def find_matches_with_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return the ids of matches that have more event rows than distinct event ids."""
    id_counts = (
        _aggregate_id_bitmaps(events)
        .groupBy("match_id")
        .agg(*sum_columns("n_rows", "distinct_ids"))
    )
    return id_counts.where("n_rows != distinct_ids").select("match_id")


def find_manifest_mismatches(tables: MatchTables, manifest: DataFrame) -> DataFrame:
    """Find matches that have an owner record but are not stored, are stored without one, or differ in row counts."""
    manifest_counts = (
        manifest.where("is_owner")
        .groupBy("match_id")
        .agg(
            *named_columns(
                recorded_players="sum(n_players)", recorded_events="sum(n_events)"
            )
        )
    )
    problem_sql = """
        CASE WHEN n_headers = 0 THEN IF(recorded_players IS NOT NULL, 'owned_not_stored', NULL)
             WHEN recorded_players IS NULL THEN 'stored_not_owned'
             WHEN recorded_players != n_players OR recorded_events != n_events THEN 'counts_differ'
        END AS problem
    """
    return (
        manifest_counts.join(count_stored_rows(tables), "match_id", "full")
        .select(
            *manifest_counts.columns,
            *coalesce_to_zero("n_headers", "n_players", "n_events"),
        )
        .selectExpr(
            "match_id",
            problem_sql,
            "recorded_players",
            "recorded_events",
            "n_players AS stored_players",
            "n_events AS stored_events",
        )
        .where("problem IS NOT NULL")
    )


def find_broken_references(tables: MatchTables) -> DataFrame:
    """Count referential integrity violations (rows referencing a missing match, team or player) per match and problem."""
    headers = tables.headers.select("match_id", "home_team_id", "away_team_id")
    # Pre-aggregate events by referenced id so that each id is looked up only once per match.
    actor_counts = tables.events.groupBy("match_id", "team_id", "player_id").count()
    recipient_counts = (
        tables.events.where("recipient_id IS NOT NULL")
        .groupBy("match_id", "recipient_id")
        .count()
    )
    reference_dfs = [
        actor_counts.selectExpr(
            "match_id",
            "stack(2, team_id, count, 0L, player_id, 0L, count) AS (id, as_team, as_actor)",
        ),
        recipient_counts.toDF("match_id", "id", "as_recipient"),
        tables.rosters.selectExpr("match_id", "player_id AS id", "1L AS as_listed"),
    ]
    reference_counts = (
        union_by_name(reference_dfs)
        .where("match_id IS NOT NULL")
        .groupBy("match_id", "id")
        .agg(*sum_columns("as_team", "as_actor", "as_recipient", "as_listed"))
    )
    orphan_checks = {
        "event_without_header": "sum(as_actor)",
        "roster_without_header": "sum(as_listed)",
    }
    match_checks = {
        "header_without_roster": "IF(sum(as_listed) > 0, 0L, 1L)",
        "same_team_twice": "IF(home_team_id = away_team_id, 1L, 0L)",
        "event_team_unknown": "sum(IF(id IN (home_team_id, away_team_id), 0, as_team))",
        "actor_off_roster": "sum(IF(as_listed > 0, 0, as_actor))",
        "recipient_off_roster": "sum(IF(as_listed > 0, 0, as_recipient))",
    }
    return (
        reference_counts.join(headers, "match_id", "full")
        .groupBy(*headers.columns)
        .agg(*named_columns(**orphan_checks, **match_checks))
        .unpivot(
            ["match_id", "home_team_id"],
            [*orphan_checks, *match_checks],
            "problem",
            "n_rows",
        )
        .where(
            f"n_rows > 0 AND (home_team_id IS NULL) = (problem IN ({sql_string_list(orphan_checks)}))"
        )
        .drop("home_team_id")
    )


def check_invariants(tables: MatchTables, manifest: DataFrame) -> DataFrame:
    """Return one row per load invariant, with its violation count and a sample of the smallest failing match ids.

    All checks are evaluated on one row of counts per match, so events are scanned twice rather than once per check.
    """
    match_level_checks = {
        "score_mismatch": "score_mismatch > 0",
        "duplicate_event_id": "n_rows != distinct_ids",
        "owned_not_stored": "owners > 0 AND headers = 0",
        "stored_not_owned": "headers > 0 AND owners = 0 AND match_id IS NOT NULL",
    }
    row_level_checks = ("null_events", "null_players", "null_matches")
    count_exprs = {
        "no_data": "n_rows",
        **{
            check: f"bigint({condition})"
            for check, condition in match_level_checks.items()
        },
        **{check: check for check in row_level_checks},
    }
    check_counts = (
        _compute_match_audit_counts(tables, manifest)
        .select("match_id", *named_columns(**count_exprs))
        .unpivot("match_id", list(count_exprs), "check_name", "amount")
        .where("amount > 0")
    )
    failing_matches = check_counts.where(
        f"check_name IN ({sql_string_list(match_level_checks)}) AND match_id IS NOT NULL"
    )
    samples = top_n_per_key(
        failing_matches, ["check_name"], ["match_id"], SAMPLE_SIZE
    ).selectExpr("check_name", "0L", "match_id")
    all_checks = manifest.sparkSession.sql(
        f"SELECT explode(array({sql_string_list(count_exprs)})), 0L, NULL"
    )
    return (
        check_counts.selectExpr("check_name", "amount", "bigint(NULL) AS sample_id")
        .union(samples)
        .union(all_checks)
        .groupBy("check_name")
        .agg(
            *named_columns(
                violations="IF(check_name = 'no_data', bigint(sum(amount) = 0), sum(amount))",
                sample_ids="array_join(sort_array(collect_list(sample_id)), ',')",
            )
        )
        .selectExpr("*", "violations = 0 AS passed")
    )


def _compute_match_audit_counts(tables: MatchTables, manifest: DataFrame) -> DataFrame:
    """Compute the counts that the invariant checks need for each match id, including the null id."""
    count_dfs = [
        _aggregate_id_bitmaps(
            tables.events,
            null_events="count_if(match_id IS NULL OR event_id IS NULL OR type IS NULL)",
        ),
        score_reconciliation(tables.headers, tables.events)
        .where("NOT reconciles")
        .selectExpr("match_id", "1L AS score_mismatch"),
        tables.headers.selectExpr(
            "match_id", "1L AS headers", "bigint(match_id IS NULL) AS null_matches"
        ),
        tables.rosters.where("match_id IS NULL OR player_id IS NULL").selectExpr(
            "match_id", "1L AS null_players"
        ),
        manifest.where("is_owner").selectExpr("match_id", "1L AS owners"),
    ]
    count_cols = [
        column for df in count_dfs for column in df.columns if column != "match_id"
    ]
    return (
        union_by_name(count_dfs)
        .groupBy("match_id")
        .agg(*sum_columns(*count_cols))
        .select("match_id", *coalesce_to_zero(*count_cols))
    )


def _aggregate_id_bitmaps(events: DataFrame, **aggregates: str) -> DataFrame:
    """Compute ``n_rows`` and ``distinct_ids`` per match and block of 64 event ids.

    Each block's ids are encoded as a 64-bit bitmap. The distinct count stays exact, while each match shuffles
    only a few rows instead of one per event.
    """
    bitmap_sql = "bit_or(shiftleft(1L, CAST(event_id & 63 AS INT)))"
    return (
        events.groupBy("match_id", *named_columns(block="shiftright(event_id, 6)"))
        .agg(
            *named_columns(
                n_rows="count(*)",
                distinct_ids=f"coalesce(bit_count({bitmap_sql}), 0)",
                **aggregates,
            )
        )
        .drop("block")
    )
