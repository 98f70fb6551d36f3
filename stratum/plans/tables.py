"""Dimension rebuilds into the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stratum.session import run_folder
from stratum.sinks.catalog import ensure_database, rebuild_table
from stratum.sources.tables import read_table

TEAM_DIM_SCHEMA = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("arena", T.StringType()),
        T.StructField("arenacapacity", T.IntegerType()),
        T.StructField("yearfounded", T.IntegerType()),
    ]
)


def rebuild_team_dim(spark: SparkSession, root: str, database: str = "stratum_dims", runs: int = 1) -> DataFrame:
    """Rebuild ``team_dim`` from the duplicated team list ``runs`` times; return its contents."""
    ensure_database(spark, database, f"{run_folder(spark)}/{database}.db")
    teams = read_table(spark, root, "teams")
    out = None
    for _ in range(runs):
        out = rebuild_table(spark, teams, f"`{database}`.team_dim", TEAM_DIM_SCHEMA)
    return out


TEAM_DIM_SQL = "SELECT DISTINCT team_id, abbreviation, nickname, city, arena, arenacapacity, yearfounded FROM teams"
