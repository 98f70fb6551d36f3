"""Secret scans: strong patterns, and weak credential parts linked by where they stand.

A strong match (an assigned secret, an access key, a long hexadecimal key) is reported by itself.
A user name, a short pass phrase or a service address alone means little; they are reported only
where complementary parts stand together in one scope.  A scope is a block of lines up to an empty
line, as settings files write one part per line: parts are joined to the block whose interval holds
them, and a block that has both a secret and an identifier or endpoint reports its weak parts.

Spans count code points, the end exclusive.  A null text is empty, and has no spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.text import matches, tagged

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs long enough to count; shorter ones can't hold a match that is long enough.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_KEY = r"(?<![0-9a-f])[0-9a-f]{24,}+"

#: Weak parts: they only count beside a complementary part.
IDENTIFIER = r"""(?<![A-Za-z])(?i:user(?:_?name)?|login|client_?id|account_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+"""
PASS_PHRASE = r"""(?<![A-Za-z_])(?i:pwd|pass|auth_?key|private_?key|access_?key|credential)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=!$%-]{6,}+"""
ENDPOINT = r"""(?<![A-Za-z])(?:(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|s?ftp|ssh)://[^\x20\x09-\x0D"'<>]+|(?i:host|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,}+)"""


#: The end of a line that an empty line follows.
SCOPE_END = r"\n(?=[\x20\x09\x0B-\x0D]*+\n)"

SECRETS, COMPLEMENTS = ("assign", "hex", "pass_phrase"), ("access", "identifier", "endpoint")


def _linked(strong: Column, weak: Column, text: Column) -> Column:
    """The ``weak`` parts whose scope holds both a secret and its complement."""
    parts = F.concat(strong, weak)
    of = lambda kinds: F.filter(parts, lambda part: part["kind"].isin(*kinds))
    # Values that a function uses for every part are bound by a transform, so they are computed once.
    bound = lambda value, function: F.element_at(F.transform(F.array(value), function), 1)

    def in_scopes(ends: Column) -> Column:
        scope = lambda part: F.size(F.filter(ends, lambda end: end < part["start"]))
        complete = F.array_intersect(F.transform(of(SECRETS), scope), F.transform(of(COMPLEMENTS), scope))
        return bound(complete, lambda scopes: F.filter(weak, lambda part: F.array_contains(scopes, scope(part))))

    ends = F.transform(matches(text, SCOPE_END), lambda end: end["start"])
    both = (F.size(weak) > 0) & (F.size(of(SECRETS)) > 0) & (F.size(of(COMPLEMENTS)) > 0)
    return F.when(both, bound(ends, in_scopes)).otherwise(F.slice(weak, 1, 0))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the input row), ``strong`` and ``linked``: arrays of ``start``, ``rank``, ``end``,
    ``kind`` and ``match``, each in order of position."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    long_enough = lambda span: F.length(F.regexp_extract(span["match"], ASSIGNED, 2)) >= 6
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        text.alias("text"),
        F.sort_array(
            F.concat(
                tagged(F.filter(matches(text, ASSIGNED), long_enough), "assign", 0),
                tagged(matches(text, ACCESS_KEY), "access", 1),
                tagged(matches(text, HEX_KEY), "hex", 2),
            )
        ).alias("strong"),
        F.concat(
            tagged(matches(text, IDENTIFIER), "identifier", 3),
            tagged(matches(text, PASS_PHRASE), "pass_phrase", 4),
            tagged(matches(text, ENDPOINT), "endpoint", 5),
        ).alias("weak"),
    )
    return found.select("row", "strong", F.sort_array(_linked(F.col("strong"), F.col("weak"), F.col("text"))).alias("linked"))
