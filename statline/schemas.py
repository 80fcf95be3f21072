"""Column lists and schemas of the raw inputs, the typed tables and the report results."""

from pyspark.sql import types as T

# Columns of the team list file, in file order.
TEAM_COLUMNS = [
    "team_name",
    "team_name_short",
    "team_id",
    "team_id_pfr",
    "team_conference",
    "team_division",
    "team_conference_pre2002",
    "team_division_pre2002",
]

# Columns of the scores and betting-lines file, in file order.
GAME_COLUMNS = [
    "schedule_date",
    "schedule_season",
    "schedule_week",
    "schedule_playoff",
    "team_home",
    "score_home",
    "score_away",
    "team_away",
    "team_favorite_id",
    "spread_favorite",
    "over_under_line",
    "stadium",
    "stadium_neutral",
    "weather_temperature",
    "weather_wind_mph",
    "weather_humidity",
    "weather_detail",
]

RAW_TEAMS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TEAM_COLUMNS])
RAW_GAMES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in GAME_COLUMNS])

MEASURE_TYPE = T.DecimalType(5, 1)

TYPED_GAMES_SCHEMA = T.StructType(
    [
        T.StructField("schedule_date", T.StringType()),
        T.StructField("schedule_season", T.IntegerType()),
        T.StructField("schedule_week", T.StringType()),
        T.StructField("schedule_playoff", T.StringType()),
        T.StructField("team_home", T.StringType()),
        T.StructField("score_home", T.IntegerType()),
        T.StructField("score_away", T.IntegerType()),
        T.StructField("team_away", T.StringType()),
        T.StructField("team_favorite_id", T.StringType()),
        T.StructField("spread_favorite", MEASURE_TYPE),
        T.StructField("over_under_line", MEASURE_TYPE),
        T.StructField("weather_temperature", MEASURE_TYPE),
    ]
)
TYPED_GAME_COLUMNS = [f.name for f in TYPED_GAMES_SCHEMA.fields]

CLEAN_TEAM_COLUMNS = [
    "name",
    "team_name_short",
    "team_id",
    "team_id_pfr",
    "team_conference_pre2002",
    "team_division_pre2002",
    "team_conference",
    "team_division",
]

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("password", T.StringType()),
        T.StructField("admin", T.BooleanType()),
    ]
)

ACCOUNT_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("password", T.StringType()),
        T.StructField("admin", T.BooleanType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

REPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
