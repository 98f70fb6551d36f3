"""Address normalisation as Column expressions.

``normalize_address`` is the simple rule set used for exact matching: plain
substring replacements applied in a fixed order.  ``normalize_street`` and
friends are the stricter variant: whole words, collapsed spaces, units split
off and ZIP codes padded back to five digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Simple matching rules, applied in this order after upper-casing and trimming:
# hyphen to space, drop double quotes, drop dots, then street-type suffixes
# written after a space are shortened.
SIMPLE_RULES: tuple[tuple[str, str], ...] = (
    ("-", " "),
    ('"', ""),
    (".", ""),
    (" DRIVE", " DR"),
    (" ROAD", " RD"),
    (" AVENUE", " AVE"),
    (" STREET", " ST"),
    (" BOULEVARD", " BLVD"),
)

# Whole-word street designators for the strict rules (full word -> short form).
STREET_WORDS: tuple[tuple[str, str], ...] = (
    ("DRIVE", "DR"),
    ("ROAD", "RD"),
    ("AVENUE", "AVE"),
    ("STREET", "ST"),
    ("BOULEVARD", "BLVD"),
    ("LANE", "LN"),
    ("COURT", "CT"),
    ("PLACE", "PL"),
    ("PARKWAY", "PKWY"),
    ("HIGHWAY", "HWY"),
    ("CIRCLE", "CIR"),
    ("TERRACE", "TER"),
    ("NORTH", "N"),
    ("SOUTH", "S"),
    ("EAST", "E"),
    ("WEST", "W"),
)

# Unit designators recognised in address lines (written form -> short form).
UNIT_WORDS: tuple[tuple[str, str], ...] = (
    ("SUITE", "STE"),
    ("STE", "STE"),
    ("ROOM", "RM"),
    ("RM", "RM"),
    ("APARTMENT", "APT"),
    ("APT", "APT"),
    ("UNIT", "UNIT"),
    ("BUILDING", "BLDG"),
    ("BLDG", "BLDG"),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_address(c: str | Column, rules: Sequence[tuple[str, str]] = SIMPLE_RULES) -> Column:
    """Upper-case, trim outer spaces, then apply ``rules`` as literal replacements.

    Replacement is by substring, so ``' DRIVEWAY'`` becomes ``' DRWAY'``, and
    inner runs of spaces are kept.  NULL stays NULL.
    """
    out = F.trim(F.upper(_col(c)))
    for old, new in rules:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def address_tag(address: Column, zip_text: Column) -> Column:
    """Address followed by ZIP text with no separator; a NULL part counts as empty."""
    return F.concat_ws("", address, zip_text)


def zip5(c: str | Column) -> Column:
    """Five-digit ZIP text: the first five characters, left-padded with zeros."""
    return F.lpad(F.substring(_col(c).cast("string"), 1, 5), 5, "0")


def _words_pattern(words: Sequence[str]) -> str:
    return r"\b(" + "|".join(sorted(words, key=len, reverse=True)) + r")\b"


def _clean_text(c: Column) -> Column:
    """Upper-case, punctuation to spaces, runs of white space collapsed, trimmed."""
    out = F.upper(c)
    out = F.regexp_replace(out, r"[\-,#/]", " ")
    out = F.regexp_replace(out, r"[\.\"']", "")
    out = F.regexp_replace(out, r"\s+", " ")
    return F.trim(out)


def _unit_pattern() -> str:
    """A designator and its number: a word with a digit, or a single letter.  Other words after a
    designator belong to a street name, such as STE GENEVIEVE."""
    return _words_pattern([w for w, _ in UNIT_WORDS]) + r" ?([A-Z]*[0-9][0-9A-Z]*|[A-Z])\b"


def _short_unit(c: Column) -> Column:
    designator = F.regexp_extract(c, _unit_pattern(), 1)
    number = F.regexp_extract(c, _unit_pattern(), 2)
    short = F.lit(None).cast("string")
    for word, abbrev in reversed(UNIT_WORDS):
        short = F.when(designator == word, F.lit(abbrev)).otherwise(short)
    return F.when(designator != "", F.concat_ws(" ", short, number))


def normalize_street(line1: str | Column) -> Column:
    """Strict street form: clean text, whole-word designators, unit removed."""
    text = _clean_text(_col(line1))
    text = F.regexp_replace(text, _unit_pattern(), "")
    for word, abbrev in STREET_WORDS:
        text = F.regexp_replace(text, rf"\b{word}\b", abbrev)
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def normalize_unit(line1: str | Column, line2: str | Column | None = None) -> Column:
    """Unit such as ``STE 4`` or ``RM 12``, from line one or else line two."""
    first = _short_unit(_clean_text(_col(line1)))
    if line2 is None:
        return first
    second_text = _clean_text(_col(line2))
    second = F.coalesce(_short_unit(second_text), F.when(second_text != "", second_text))
    return F.coalesce(first, second)


def house_number(normalized: str | Column) -> Column:
    """Leading digits of a normalised address, NULL when it has none."""
    digits = F.regexp_extract(_col(normalized), r"^([0-9]+)", 1)
    return F.when(digits != "", digits)
