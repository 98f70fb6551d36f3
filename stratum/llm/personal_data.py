"""Personal data: fixed patterns, and identifiers found by the words around them.

Addresses, phone and card numbers that fixed patterns find are the seeds.  The words around a seed
make a lexical pattern ("passport no. _").  A pattern is scored by the share of its distinct tokens
that are known identifiers, and must have more of them than chance gives to any of the corpus's
patterns.  Patterns of high confidence mark the unseen identifiers in their gap.  These count as
known for all other patterns in the next turn, until a turn adds no pattern.

Spans count code points, the end exclusive.  A null text is empty, and has no spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.text import matches, tagged
from stratum.session import checkpoint_root

# A match starts at the start of a run, or where the last match ended inside one.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: Whole runs of at least 16 digits; shorter ones can't hold a card number.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Tokens that may be identifiers: letters, digits and joiners with five digits or more.
TOKEN = r"(?<![A-Za-z0-9@/#_.-])(?=(?:[A-Za-z@/#_.-]*+[0-9]){5})[A-Za-z0-9@/#_.-]*[A-Za-z0-9]"

#: Least chance that a pattern's next token is an identifier.
MIN_CONFIDENCE = 0.8
NEAR = 60
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,match:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed patterns, kind by kind, each in order of position."""
    small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(F.concat(F.lit("000"), part), F.lit(3)) <= "255")
    is_address = lambda span: F.forall(F.split(span["match"], r"\."), small)
    is_card = lambda span: F.length(_digits(span["match"])).between(16, 19) & F.call_function("luhn_check", _digits(span["match"]))
    is_phone = lambda span: F.length(_digits(span["match"])).between(8, 15)
    return F.concat(
        tagged(matches(text, EMAIL), "email", 0),
        tagged(F.filter(matches(text, ADDRESS), is_address), "ip", 1),
        tagged(F.filter(matches(text, CARD), is_card), "card", 2),
        tagged(F.filter(matches(text, PHONE), is_phone), "phone", 3),
    )


def _patterns(text: Column, span: Column) -> Column:
    """The lexical patterns around a span: its two words before, and one word on either side."""
    before = F.lower(F.substring(text, F.greatest(span["start"] - NEAR + 1, F.lit(1)), F.least(span["start"], F.lit(NEAR))))
    after = F.lower(F.substring(text, span["end"] + 1, F.lit(NEAR)))
    last_two = F.regexp_extract(before, r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1)
    last = F.regexp_extract(before, r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1)
    following = F.regexp_extract(after, r"^[\x20\x09-\x0D]*([^\x20\x09-\x0D]+)", 1)
    both = F.when((last != "") & (following != ""), F.concat(last, F.lit(" _ "), following))
    return F.array_compact(F.array(F.when(last_two != "", F.concat(last_two, F.lit(" _"))), both))


def _mentions(docs: DataFrame, text: Column) -> DataFrame:
    """One row per lexical pattern around a seed or unknown token: ``text_key``, ``span``,
    ``pattern``, ``token`` and ``known``."""
    spans = docs.select(text.alias("text"), fixed_spans(text).alias("seeds"), tagged(matches(text, TOKEN), "id", 4).alias("tokens"))
    apart = lambda token: ~F.exists("seeds", lambda seed: (seed["start"] < token["end"]) & (token["start"] < seed["end"]))
    unknown = F.when(F.size("tokens") > 0, F.filter("tokens", apart)).otherwise(F.col("tokens"))
    around = lambda known: lambda span: F.struct(span.alias("span"), _patterns(F.col("text"), span).alias("patterns"), F.lit(known).alias("known"))
    found = spans.select("text", F.explode(F.concat(F.transform("seeds", around(True)), F.transform(unknown, around(False)))).alias("m"))
    return found.select(
        text_key(F.col("text")).alias("text_key"),
        "m.span",
        "m.known",
        F.lower("m.span.match").alias("token"),
        F.explode("m.patterns").alias("pattern"),
    )


def text_key(text: Column) -> Column:
    """Tells texts apart."""
    return F.struct(F.xxhash64(text).alias("hash"), F.crc32(text.cast("binary")).alias("sum"), F.length(text).alias("size"))


def _is_confident(known: Column, tokens: Column, all_known: Column, all_tokens: Column, patterns: Column) -> Column:
    """Whether a pattern with ``known`` identifiers among its ``tokens`` marks identifiers.

    Its next token is one with a chance of (known + 1) / (tokens + 2).  The tokens of all other
    patterns tell how often any context holds one; by the Chernoff bound, fewer than one of
    ``patterns`` contexts would reach this share at that rate.
    """
    rate = (all_known - known + 1) / (all_tokens - tokens + 2)
    unknown = tokens - known
    evidence = known * F.log(known / tokens / rate) + F.when(unknown > 0, unknown * F.log(unknown / tokens / (1 - rate))).otherwise(0.0)
    likely = (known + 1) / (tokens + 2) >= MIN_CONFIDENCE
    return likely & (known / tokens > rate) & (evidence > F.log(patterns))


def confident_patterns(mentions: DataFrame) -> DataFrame:
    """Patterns whose tokens are identifiers, found in turns over the graph of patterns and tokens."""
    edges = mentions.groupBy("pattern", "token").agg(F.max("known").alias("known")).checkpoint()
    tokens = edges.groupBy("token").agg(F.max("known").alias("known"))
    all_tokens, seeds = tokens.agg(F.count("*"), F.count_if("known")).first()
    # With fewer than three tokens a pattern is never likely enough.
    scores = edges.groupBy("pattern").agg(F.count("*").alias("tokens"), F.count_if("known").alias("known")).where("tokens >= 3").checkpoint()
    n_patterns = scores.count()
    # Where every token is known, a pattern marks nothing new.
    scores = scores.where("known < tokens")
    unknown = edges.where("not known").join(scores.select("pattern"), "pattern", "left_semi")
    confident = scores.select("pattern").limit(0)
    found = scores.select("pattern", F.lit(0).alias("more")).limit(0)
    before = n_found = 0
    while True:
        known = F.col("known") + F.coalesce("more", F.lit(0))
        sure = _is_confident(known, F.col("tokens"), F.lit(seeds + n_found), F.lit(all_tokens), F.lit(n_patterns))
        confident = scores.join(found, "pattern", "left").where(sure).select("pattern").union(confident).distinct().checkpoint()
        now = confident.count()
        if now == before:
            return confident
        before = now
        # A pattern that isn't confident yet has no part in what is found, so none confirms itself.
        marked = unknown.join(confident, "pattern", "left_semi").select("token").distinct().checkpoint()
        n_found = marked.count()
        found = unknown.join(marked, "token").groupBy("pattern").agg(F.count("*").alias("more"))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (the input row), ``fixed`` and ``discovered``: arrays of ``start``, ``rank``,
    ``end``, ``kind`` and ``match``."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    mentions = _mentions(docs, text).checkpoint()
    unseen = mentions.where("not known").join(confident_patterns(mentions), "pattern", "left_semi")
    discovered = unseen.groupBy("text_key").agg(F.sort_array(F.collect_set("span")).alias("discovered"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), fixed_spans(text).alias("fixed"), text_key(text).alias("text_key")
    )
    return rows.join(discovered, "text_key", "left").select(
        "row", "fixed", F.coalesce("discovered", F.array().cast(_SPANS)).alias("discovered")
    )


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text_col`` replaced by its kind in angle
    brackets; all other columns, and texts without such spans, stay as they are."""
    found = find_personal_data(docs, text_col)
    # Overlapping spans are cut to what follows the one before.
    spans = F.sort_array(F.concat("fixed", "discovered"))
    text = F.col("row")[text_col]

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["end"] > state["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], between, mark).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(spans, start, add, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    redacted = found.select("row", F.when(F.size(spans) > 0, clean).otherwise(text).alias("clean"))
    return redacted.select(*[(F.col("clean") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
