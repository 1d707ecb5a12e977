"""Explicit schemas for all tables. Nothing is inferred, so empty tables and all-null columns keep their types."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DECIMAL = DecimalType(37, 24)
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


MATCH_KEY = struct(match_id=LONG)
PLAYER_SEASON_KEY = struct(player_id=LONG, competition=STRING, season=STRING)

# A complete match as one nested row, as produced by validation and delivered by the export feed.
TEAM = struct(team_id=LONG, name=STRING)
SCORE = struct(home=LONG, away=LONG)
PLAYER = struct(
    player_id=LONG, name=STRING, team_id=LONG, position=STRING, minutes=LONG
)
EVENT = struct(
    event_id=LONG,
    minute=LONG,
    second=LONG,
    team_id=LONG,
    player_id=LONG,
    x=DOUBLE,
    y=DOUBLE,
    type=STRING,
    outcome=STRING,
    recipient_id=LONG,
    xg=DOUBLE,
)
MATCH = struct(
    MATCH_KEY,
    competition=STRING,
    season=STRING,
    match_date=STRING,
    home_team=TEAM,
    away_team=TEAM,
    score=SCORE,
    corrected=BOOLEAN,
    players=ArrayType(PLAYER),
    events=ArrayType(EVENT),
)

# The three flattened match tables.
HEADERS = struct(
    MATCH_KEY,
    competition=STRING,
    season=STRING,
    match_date=STRING,
    home_team_id=LONG,
    home_team_name=STRING,
    away_team_id=LONG,
    away_team_name=STRING,
    score_home=LONG,
    score_away=LONG,
    corrected=BOOLEAN,
)
ROSTERS = struct(MATCH_KEY, PLAYER)
EVENTS = struct(MATCH_KEY, EVENT)
# Struct column that carries a row's extra fields through jobs, to avoid column name collisions.
EXTRAS_COLUMN = "_extras"

# The two player metric tables.
PLAYER_MATCH_STATS = struct(
    ROSTERS,
    competition=STRING,
    season=STRING,
    match_date=STRING,
    goals=LONG,
    shots=LONG,
    shots_on_target=LONG,
    xg=DOUBLE,
    goals_minus_xg=DOUBLE,
    passes=LONG,
    passes_completed=LONG,
    pass_completion_pct=DOUBLE,
    tackles=LONG,
    tackles_won=LONG,
    tackle_win_pct=DOUBLE,
    dribbles=LONG,
    dribbles_completed=LONG,
    fouls_committed=LONG,
    fouls_won=LONG,
)
PLAYER_SEASON_STATS = struct(
    PLAYER_SEASON_KEY,
    name=STRING,
    team_id=LONG,
    matches_played=LONG,
    minutes=LONG,
    goals=LONG,
    xg=DOUBLE,
    goals_minus_xg=DOUBLE,
    shots=LONG,
    shot_conversion_pct=DOUBLE,
    passes=LONG,
    passes_completed=LONG,
    pass_completion_pct=DOUBLE,
    tackles=LONG,
    tackles_won=LONG,
    tackle_win_pct=DOUBLE,
    goals_per90=DOUBLE,
    xg_per90=DOUBLE,
    tackles_won_per90=DOUBLE,
)

# Load metadata tables.
FAULT = struct(code=STRING, location=STRING, message=STRING)
MANIFEST = struct(
    source_path=STRING,
    sha256=STRING,
    match_id=LONG,
    is_owner=BOOLEAN,
    n_events=LONG,
    n_players=LONG,
    ingested_in=INT,
    ingested_at=TIMESTAMP,
    # For an owner file: the digests of its rows at write time, and the number of extra fields read for those rows.
    header_digest=LONG,
    roster_digest=LONG,
    events_digest=LONG,
    extra_fields=INT,
)
RUN_KEY = struct(run_no=LONG, delivery=INT)
RUNS = struct(
    RUN_KEY,
    run_at=TIMESTAMP,
    processed=LONG,
    unchanged=LONG,
    shadowed=LONG,
    removed=LONG,
    failed=LONG,
    warnings=LONG,
)
FILE_REPORTS = struct(RUN_KEY, struct(path=STRING, match_id=LONG, status=STRING), FAULT)
WARNINGS = struct(RUN_KEY, MATCH_KEY, code=STRING, detail=STRING)

# External inputs to the warehouse.
FILE_VERSIONS = struct(
    version_id=LONG,
    delivery=INT,
    batch=STRING,
    folder=STRING,
    file_name=STRING,
    modified_at=TIMESTAMP,
    content=BINARY,
)
SOURCE_BATCHES = struct(batch=STRING, batch_rank=INT)
EXPORTS = struct(
    struct(export_id=LONG, exported_at=TIMESTAMP, received_at=TIMESTAMP), MATCH
)
STORAGE_LISTING = struct(source_path=STRING, size_bytes=LONG, modified_at=TIMESTAMP)
POSITION_SAMPLES = struct(MATCH_KEY, player_id=LONG, clock=DOUBLE, x=DOUBLE, y=DOUBLE)
