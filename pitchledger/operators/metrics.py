"""Player metrics per match and per season."""

from pyspark.sql import DataFrame

from pitchledger import schemas
from pitchledger.functions.events import EVENT_COUNTS, EVENT_TOTALS, XG_LIMB_SUMS
from pitchledger.functions.expressions import (
    named_columns,
    coalesce_to_zero,
    sum_columns,
    with_columns,
)
from pitchledger.functions.fixed_point import (
    SCALE_FACTOR,
    from_decimal,
    percentage,
    round_fixed_point,
    round_limbs,
    rounded_ratio,
    to_fixed_point,
)

PLAYER_SEASON_COLUMNS = schemas.PLAYER_SEASON_KEY.names

# Per-90 rates are not meaningful for small samples, so they are null below this many minutes.
MIN_MINUTES_FOR_RATES = 30


def count_player_events(events: DataFrame) -> DataFrame:
    """Aggregate all event totals per match and player, including players not on the roster. Supports batch and streaming."""
    return with_columns(count_player_events_exact(events), xg=from_decimal("xg"))


def count_player_events_exact(events: DataFrame, in_limbs: bool = False) -> DataFrame:
    """Aggregate the same totals as ``count_player_events``, keeping ``xg`` exact for further arithmetic.

    ``xg`` is a decimal, or split into ``XG_LIMB_SUMS`` if ``in_limbs`` is set. It is null if no shot has an xG value.
    """
    agg_exprs = EVENT_COUNTS | XG_LIMB_SUMS if in_limbs else EVENT_TOTALS
    return (
        events.where("match_id IS NOT NULL")
        .groupBy("match_id", "player_id")
        .agg(*named_columns(**agg_exprs))
    )


def get_roster_entries(headers: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return roster rows that have a player id and a header, enriched with the match's competition, season and date."""
    match_info = headers.select("match_id", "competition", "season", "match_date")
    return rosters.where("player_id IS NOT NULL").join(match_info, "match_id")


def player_match_stats(
    headers: DataFrame, rosters: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute finishing, passing, tackling, dribbling and foul statistics for every roster entry.

    Rostered players without events get zeros, and events of players not on the roster are excluded. Events are
    aggregated before the join, so only their totals are shuffled.
    """
    entries = get_roster_entries(headers, rosters)
    entries_with_totals = entries.join(
        count_player_events_exact(events, in_limbs=True),
        ["match_id", "player_id"],
        "left",
    )
    return with_columns(
        entries_with_totals.select(
            *entries.columns, *coalesce_to_zero(*EVENT_COUNTS, *XG_LIMB_SUMS)
        ),
        xg=round_limbs("xg"),
        goals_minus_xg=round_limbs("xg", taken_from="goals"),
        pass_completion_pct=percentage("passes_completed", "passes"),
        tackle_win_pct=percentage("tackles_won", "tackles"),
    ).selectExpr(*schemas.PLAYER_MATCH_STATS.names)


def player_season_stats(match_stats: DataFrame) -> DataFrame:
    """Compute totals, percentages and rates per player, competition and season, with the latest name and team.

    Percentages are ratios of season totals, and ``xg`` is the sum of the published, rounded per-match values.
    """
    totals = match_stats.groupBy(*PLAYER_SEASON_COLUMNS).agg(
        *sum_columns(
            "minutes",
            "goals",
            "shots",
            "passes",
            "passes_completed",
            "tackles",
            "tackles_won",
        ),
        *named_columns(
            latest="max(struct(match_date, match_id, name, team_id))",
            matches_played="count(*)",
            xg=f"sum({to_fixed_point('xg')})",
        ),
    )
    qualifying_minutes = f"IF(minutes >= {MIN_MINUTES_FOR_RATES}, minutes, NULL)"
    return with_columns(
        totals,
        name="latest.name",
        team_id="latest.team_id",
        xg=round_fixed_point("xg", 3),
        goals_minus_xg=round_fixed_point(f"goals * {SCALE_FACTOR} - xg", 3),
        shot_conversion_pct=percentage("goals", "shots"),
        pass_completion_pct=percentage("passes_completed", "passes"),
        tackle_win_pct=percentage("tackles_won", "tackles"),
        goals_per90=rounded_ratio("90 * goals", qualifying_minutes, 3),
        xg_per90=round_fixed_point(f"90 * xg / {qualifying_minutes}", 3),
        tackles_won_per90=rounded_ratio("90 * tackles_won", qualifying_minutes, 3),
    ).selectExpr(*schemas.PLAYER_SEASON_STATS.names)
