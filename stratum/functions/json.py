"""JSON property bags, as stored in vertex and edge tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(**fields: Column) -> Column:
    """A JSON object text with one key per argument; NULL values stay JSON null."""
    return F.to_json(
        F.struct(*[value.alias(key) for key, value in fields.items()]),
        {"ignoreNullFields": "false"},
    )


def json_field(c: str | Column, key: str) -> Column:
    """The value under ``key`` as text; NULL when the key is missing or null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.get_json_object(c, f"$['{key}']")
