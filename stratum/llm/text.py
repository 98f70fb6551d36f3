"""Column helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space: space, tab, line feed, vertical tab, form feed and carriage return.
_WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD_START = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The runs of characters other than white space, in order; an empty array for a null."""
    pieces = F.split(F.coalesce(text, F.lit("")), _WHITE_SPACE_RUN)
    return F.filter(pieces, lambda word: word != "")


def word_count(text: Column) -> Column:
    """How many words ``text`` has (bigint); 0 for a null."""
    return F.size(words(text)).cast("long")


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a Java ``pattern`` that can't match nothing:
    an array of ``start``, ``end`` (code points, end exclusive) and ``match``.

    A match starts after the gaps and matches before it, so the gaps are only cut out of texts
    that have a match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern)
    pairs = F.arrays_zip(found.alias("match"), F.slice(gaps, 1, F.greatest(F.size(gaps) - 1, F.lit(0))).alias("gap"))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, first, add, lambda state: state["spans"])).otherwise(none)


def tagged(spans: Column, kind: str, rank: int) -> Column:
    """Spans with their ``kind`` and its ``rank`` among kinds, in an order that sorts by position."""
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["match"].alias("match")),
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind`` (bigint)."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")
