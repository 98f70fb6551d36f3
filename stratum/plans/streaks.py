"""Streak jobs over the stored ``player_seasons`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import streaks as ops
from stratum.sources.tables import read_table


def _seasons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_seasons")


def players_with_scoring_seasons(spark: SparkSession, root: str, above: float = 20, min_count: int = 5) -> DataFrame:
    """Players with at least ``min_count`` seasons over ``above`` points."""
    return ops.qualifying_periods(_seasons(spark, root), "player_name", F.col("pts") > F.lit(above), min_count)


def top_scoring_seasons(spark: SparkSession, root: str, at_least: float = 30, k: int = 100) -> DataFrame:
    """The highest-scoring seasons at or above ``at_least`` points."""
    return ops.top_rows(_seasons(spark, root), "pts", at_least, k, tie_break=["player_name", "season"])


def rows_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Player rows per season, newest first."""
    return ops.rows_per_period(_seasons(spark, root), "season")


def scoring_streaks(spark: SparkSession, root: str, above: float = 20, min_rows: int = 4) -> DataFrame:
    """Runs of successive recorded seasons over ``above`` points."""
    return ops.streaks(_seasons(spark, root), "player_name", "season", "pts", above=above, min_rows=min_rows)


def scoring_streak_holders(spark: SparkSession, root: str, above: float = 20, length: int = 5) -> DataFrame:
    """Players with ``length`` consecutive seasons over ``above`` points."""
    return ops.streak_holders(_seasons(spark, root), "player_name", "season", "pts", above=above, length=length)
