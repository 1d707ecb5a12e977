"""Constants and SQL expressions for match events."""

from pitchledger.functions.fixed_point import to_decimal, limb_sums

# Valid outcomes for the five event types, and the position codes accepted without a warning.
OUTCOMES = {
    "pass": ("complete", "incomplete"),
    "shot": ("goal", "saved", "off_target", "blocked"),
    "tackle": ("won", "lost"),
    "dribble": ("complete", "incomplete"),
    "foul": ("committed", "won"),
}
KNOWN_POSITIONS = ("GK", "DF", "MF", "FW", "SUB")

CLOCK_ORDER = ("minute", "second", "event_id")
# Stored events can share a match time and an id. With all columns as tie-breakers, only exact duplicates tie.
PLAY_ORDER = (
    *CLOCK_ORDER,
    "team_id",
    "player_id",
    "x",
    "y",
    "type",
    "outcome",
    "recipient_id",
    "xg",
)

CLOCK_SECOND = "60 * minute + second"
IS_SHOT = "type = 'shot'"
IS_PASS = "type = 'pass'"
IS_GOAL = "(type = 'shot' AND outcome = 'goal')"
IS_COMPLETED_PASS = "(type = 'pass' AND outcome = 'complete')"
IS_ON_BALL = "type IN ('pass', 'shot', 'dribble')"
IS_SUCCESS = "outcome IN ('complete', 'goal', 'won')"

# Aggregates over event rows. Events with a null type are ignored; a null outcome counts only as an attempt.
EVENT_TOTALS = {
    "goals": f"count_if({IS_GOAL})",
    "shots": f"count_if({IS_SHOT})",
    "shots_on_target": f"count_if({IS_SHOT} AND outcome IN ('goal', 'saved'))",
    "xg": f"sum(IF({IS_SHOT}, {to_decimal('xg')}, NULL))",
    "passes": f"count_if({IS_PASS})",
    "passes_completed": f"count_if({IS_COMPLETED_PASS})",
    "tackles": "count_if(type = 'tackle')",
    "tackles_won": "count_if(type = 'tackle' AND outcome = 'won')",
    "dribbles": "count_if(type = 'dribble')",
    "dribbles_completed": "count_if(type = 'dribble' AND outcome = 'complete')",
    "fouls_committed": "count_if(type = 'foul' AND outcome = 'committed')",
    "fouls_won": "count_if(type = 'foul' AND outcome = 'won')",
}
EVENT_COUNTS = {
    name: agg_expr for name, agg_expr in EVENT_TOTALS.items() if name != "xg"
}
XG_LIMB_SUMS = limb_sums("xg", f"IF({IS_SHOT}, xg, NULL)")

# Coordinates range from 0 to 100: x from the acting team's goal to the opponent's, and y across the pitch.
PITCH_LENGTH_M = 105
PITCH_WIDTH_M = 68
FINAL_THIRD_START = "200 / 3"
ZONES_PER_AXIS = 10


def select_event_totals(*names: str) -> dict[str, str]:
    """Return the entries of ``EVENT_TOTALS`` with the given names."""
    return {name: EVENT_TOTALS[name] for name in names}


def zone_index(coordinate: str) -> str:
    """Build SQL that bins a coordinate into a pitch zone from 0 to 9. A value of 100 falls in the last zone."""
    return f"CAST(least(greatest(floor({coordinate} / 10), 0), {ZONES_PER_AXIS - 1}) AS INT)"


def distance_metres(dx: str, dy: str) -> str:
    """Build SQL for the Euclidean distance in metres, given x and y offsets on a standard-size pitch."""
    return f"hypot(({dx}) * {PITCH_LENGTH_M} / 100, ({dy}) * {PITCH_WIDTH_M} / 100)"
