"""Learned models over played games (Spark ML pipelines), evaluated on held-out games."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.predicates import home_won, played, total_points

# Share of games (by a hash of their values) held out for evaluation.
HOLDOUT_PERCENT = 20


def held_out(df: DataFrame, cols: list[str], seed: int = 7) -> F.Column:
    """True for the evaluation share of rows, chosen by a hash of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(100)) < HOLDOUT_PERCENT


def _home_spread() -> F.Column:
    """The spread from the home side: the favorite's spread if home is favored, its
    negation if away is favored, 0 otherwise."""
    fav = F.col("team_favorite_id")
    spread = F.coalesce(F.col("spread_favorite").cast("double"), F.lit(0.0))
    return F.when(fav == F.col("home_team_id"), spread).when(fav == F.col("away_team_id"), -spread).otherwise(0.0)


def _numeric_features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        _home_spread().alias("home_spread"),
        F.col("over_under_line").cast("double").alias("line"),
        F.col("weather_temperature").cast("double").alias("temperature"),
        F.col("weather_temperature").isNull().cast("double").alias("indoor"),
    )


def home_win_model(games: DataFrame) -> DataFrame:
    """Predict whether the home team wins from spread, line, temperature and both teams.

    ``games`` are typed games with franchise ids (left-joined, so unknown teams count
    as their own category). Trains on played games outside the held-out share and
    returns every played game with the predicted probability and class, flagged
    ``held_out`` when the model did not see it.
    """
    data = _numeric_features(games.where(played()).where(F.col("schedule_season").isNotNull())).withColumn(
        "label", home_won().cast("double")
    )
    data = data.fillna({"home_team_id": "?", "away_team_id": "?"})
    key = ["schedule_date", "team_home", "team_away", "score_home", "score_away"]
    data = data.withColumn("held_out", held_out(data, key))
    train = data.where(~F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["line", "temperature"], outputCols=["line_f", "temperature_f"]),
            StringIndexer(inputCols=["home_team_id", "away_team_id"], outputCols=["hi", "ai"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["hi", "ai"], outputCols=["hv", "av"], handleInvalid="keep"),
            VectorAssembler(inputCols=["home_spread", "line_f", "temperature_f", "indoor", "hv", "av"], outputCol="features"),
            LogisticRegression(regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(data).select(
        "schedule_season",
        "home_team_id",
        "away_team_id",
        F.col("label").cast("int").alias("home_won"),
        vector_to_array("probability")[1].alias("p_home_win"),
        F.col("prediction").cast("int").alias("predicted"),
        "held_out",
    )


def total_points_model(typed_games: DataFrame) -> DataFrame:
    """Predict a game's total points from its over/under line, spread and temperature.

    Linear regression on played games outside the held-out share; returns every
    played game with a line, its actual and predicted total, flagged ``held_out``
    when the model did not see it.
    """
    data = typed_games.where(played() & F.col("over_under_line").isNotNull()).select(
        "schedule_season",
        "schedule_date",
        "team_home",
        "team_away",
        "score_home",
        "score_away",
        F.col("over_under_line").cast("double").alias("line"),
        F.abs(F.coalesce(F.col("spread_favorite").cast("double"), F.lit(0.0))).alias("spread"),
        F.col("weather_temperature").cast("double").alias("temperature"),
        F.col("weather_temperature").isNull().cast("double").alias("indoor"),
        total_points().cast("double").alias("label"),
    )
    data = data.withColumn(
        "held_out", held_out(data, ["schedule_date", "team_home", "team_away", "score_home", "score_away"])
    )
    train = data.where(~F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["temperature"], outputCols=["temperature_f"]),
            VectorAssembler(inputCols=["line", "spread", "temperature_f", "indoor"], outputCol="features"),
            LinearRegression(regParam=0.0, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(data).select(
        "schedule_season",
        "line",
        F.col("label").cast("int").alias("total_points"),
        F.col("prediction").alias("predicted_points"),
        "held_out",
    )
