"""Transfer networks: connected components of clubs that share players within a season."""

from pyspark.sql import DataFrame

from pitchledger.distributed.components import connected_components
from pitchledger.distributed.scratch import ScratchSpace
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns
from pitchledger.operators.metrics import get_roster_entries

# Players with at most this many clubs in a season have low enough fan-out to expand into club pairs.
FEW_CLUBS_THRESHOLD = 16

_TEAM_KEY = ["season", "team_id"]
_PLAYER_KEY = ["season", "player_id"]


def find_transfer_components(headers: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return the component id, component size and number of directly linked teams for each season and team."""
    scratch = ScratchSpace(headers.sparkSession, "transfers")
    player_teams = (
        get_roster_entries(headers, rosters)
        .select("season", "team_id", "player_id")
        .distinct()
    )
    club_counts = player_teams.groupBy(*_PLAYER_KEY).agg(
        *named_columns(clubs="count(*)", first_club="min(team_id)")
    )
    player_teams = scratch.keep(skew_join(player_teams, club_counts, _PLAYER_KEY))
    multi_club_players = player_teams.where("clubs > 1")

    # Linking all of a player's clubs to one of them (a star) gives the same components as linking every pair.
    edges = multi_club_players.selectExpr(
        "season", "team_id AS src", "first_club AS dst"
    )
    components = scratch.keep(
        connected_components(edges, ["season"], scratch).withColumnRenamed(
            "node", "team_id"
        )
    )
    components_with_size = skew_join(
        components,
        components.groupBy("season", "component").count(),
        ["season", "component"],
    )
    return (
        player_teams.select(*_TEAM_KEY)
        .distinct()
        .join(components_with_size, _TEAM_KEY, "left")
        .join(_count_direct_links(multi_club_players, scratch), _TEAM_KEY, "left")
        .select(
            *_TEAM_KEY,
            *named_columns(
                network_id="coalesce(component, team_id)",
                network_teams="coalesce(count, 1)",
                linked_teams="coalesce(linked_teams, 0)",
            ),
        )
    )


def _count_direct_links(
    multi_club_players: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Count the other teams that share a player with each team.

    A team's hub is its player with the most clubs (``widest_id``). The hub's clubs are counted rather than enumerated,
    so placeholder ids used by every club never explode into club pairs. Clubs added by the team's other high-degree
    players are counted once per distinct set of those players (hashed as ``crew``), however many teams share that
    set. Only the clubs of low-degree players are enumerated per team.
    """
    hub_players = multi_club_players.groupBy(*_TEAM_KEY).agg(
        *named_columns(
            widest_id="max_by(player_id, struct(clubs, player_id))",
            reach="max(clubs) - 1",
        )
    )
    player_clubs = multi_club_players.selectExpr(*_PLAYER_KEY, "team_id AS club")
    non_hub_players = scratch.keep(
        skew_join(multi_club_players, hub_players, _TEAM_KEY).where(
            "player_id != widest_id"
        )
    )
    player_hub_key = [*_PLAYER_KEY, "widest_id"]
    additional_clubs = scratch.keep(
        skew_join(
            player_clubs,
            non_hub_players.select(*player_hub_key).distinct(),
            _PLAYER_KEY,
        )
        .join(
            player_clubs.withColumnRenamed("player_id", "widest_id"),
            ["season", "widest_id", "club"],
            "left_anti",
        )
        .select(*player_hub_key, "club")
    )

    high_degree_players = non_hub_players.where(f"clubs > {FEW_CLUBS_THRESHOLD}")
    player_set_hashes = high_degree_players.groupBy(*_TEAM_KEY).agg(
        *named_columns(crew="bit_xor(xxhash64(season, widest_id, player_id))")
    )
    player_set_members = (
        skew_join(high_degree_players, player_set_hashes, _TEAM_KEY)
        .select("crew", *player_hub_key)
        .distinct()
    )
    player_set_clubs = (
        skew_join(additional_clubs, player_set_members, player_hub_key)
        .select("crew", "club")
        .distinct()
    )
    high_degree_counts = skew_join(
        player_set_hashes, player_set_clubs.groupBy("crew").count(), ["crew"]
    ).select(*_TEAM_KEY, "count")

    low_degree_links = skew_join(
        non_hub_players.where(f"clubs <= {FEW_CLUBS_THRESHOLD}"),
        additional_clubs,
        player_hub_key,
    ).select(*_TEAM_KEY, "club")
    remaining_links = skew_join(
        low_degree_links.distinct(), player_set_hashes, _TEAM_KEY, "left"
    ).fillna({"crew": 0})
    remaining_links = remaining_links.join(
        player_set_clubs, ["crew", "club"], "left_anti"
    ).selectExpr(*_TEAM_KEY, "1L")
    link_counts = (
        hub_players.select(*_TEAM_KEY, "reach")
        .union(high_degree_counts)
        .union(remaining_links)
    )
    return link_counts.groupBy(*_TEAM_KEY).agg(
        *named_columns(linked_teams="sum(reach)")
    )
