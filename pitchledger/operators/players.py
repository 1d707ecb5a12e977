"""Player histories and comparisons for scouting."""

from pyspark.sql import DataFrame

from pitchledger.distributed.ordered import OrderedGroups, with_group_ranks
from pitchledger.functions.expressions import named_columns
from pitchledger.functions.fixed_point import from_fixed_point, to_fixed_point
from pitchledger.operators.metrics import (
    MIN_MINUTES_FOR_RATES,
    PLAYER_SEASON_COLUMNS,
    get_roster_entries,
)

CAREER_ORDER = ("match_date", "match_id")


def compute_player_form(match_stats: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute rolling minutes, goals and xG over each player's last ``window_size`` appearances, including the current one."""
    appearances = match_stats.where("minutes > 0").select(
        "player_id", *CAREER_ORDER, "minutes", "goals", "xg"
    )
    form_xg = from_fixed_point("form_xg")
    return (
        OrderedGroups.of(appearances, ["player_id"], CAREER_ORDER)
        .with_running_totals(appearance_no="1")
        .with_trailing(
            window_size,
            form_minutes="sum(minutes)",
            form_goals="sum(goals)",
            form_xg=f"sum({to_fixed_point('xg')})",
        )
        .rows.selectExpr(
            "player_id",
            "match_id",
            "match_date",
            "CAST(appearance_no AS INT) AS appearance_no",
            "form_minutes",
            "form_goals",
            f"{form_xg} AS form_xg",
            f"IF(form_minutes >= {MIN_MINUTES_FOR_RATES}, 90 * {form_xg} / form_minutes, NULL) AS form_xg_per90",
        )
    )


def compute_player_team_spells(headers: DataFrame, rosters: DataFrame) -> DataFrame:
    """Group a player's consecutive roster entries for one team into spells. Rejoining a team starts a new spell."""
    entries = get_roster_entries(headers, rosters).select(
        "player_id", *CAREER_ORDER, "team_id", "name", "minutes"
    )
    rostered_players = rosters.where("player_id IS NOT NULL")
    return (
        OrderedGroups.of(
            entries, ["player_id"], CAREER_ORDER, sized_by=rostered_players
        )
        .with_adjacent(previous_team_id="lag(team_id)", next_team_id="lead(team_id)")
        .with_running_totals(spell_no="IF(previous_team_id <=> team_id, 0, 1)")
        .rows.groupBy("player_id", "spell_no", "team_id")
        .agg(
            *named_columns(
                first_date="min(match_date)",
                closing="max(struct(match_date, match_id, name, next_team_id))",
                matches="count(*)",
                minutes="sum(minutes)",
            )
        )
        .selectExpr(
            "player_id",
            "CAST(spell_no AS INT) AS spell_no",
            "team_id",
            "closing.name",
            "first_date",
            "closing.match_date AS last_date",
            "matches",
            "minutes",
            "closing.next_team_id",
        )
    )


def compute_player_percentiles(season_stats: DataFrame) -> DataFrame:
    """Compute percentile ranks: the percentage of peers in the same competition and season with a lower per-90 rate."""
    rate_columns = {
        "goals_percentile": "goals_per90",
        "xg_percentile": "xg_per90",
        "tackles_percentile": "tackles_won_per90",
    }
    eligible_players = season_stats.where(f"minutes >= {MIN_MINUTES_FOR_RATES}").select(
        *PLAYER_SEASON_COLUMNS, *rate_columns.values()
    )
    percentile_exprs = {
        name: f"100 * {name} / greatest(group_size - 1, 1)" for name in rate_columns
    }
    ranked = with_group_ranks(
        eligible_players, ["competition", "season"], **rate_columns
    )
    return ranked.select(
        *PLAYER_SEASON_COLUMNS, *named_columns(peers="group_size", **percentile_exprs)
    )
