"""Matching two address lists: schools (``street_address``, integer ``zip``) and
care sites (``addresslineone``, text ``zipfive``).

A tag is the normalised address followed by the ZIP text.  Exact matching
compares distinct tags (a semi-join of distinct keys); every care-site row is
kept once by left-joining it to the distinct school tags.  Fuzzy matching
blocks on (five-digit ZIP, house number), so each care site is compared with
the few school addresses of its own block, never with the whole list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.addresses import (
    SIMPLE_RULES,
    address_tag,
    house_number,
    normalize_address,
    normalize_street,
    normalize_unit,
    zip5,
)
from stratum.operators.traversal import components


def zip_length_histogram(schools: DataFrame, programs: DataFrame) -> DataFrame:
    """Rows per (source, length of the ZIP text)."""
    school_lengths = schools.select(F.lit("schools").alias("source"), F.length(F.col("zip").cast("string")).alias("lz"))
    program_lengths = programs.select(F.lit("programs").alias("source"), F.length("zipfive").alias("lz"))
    return (
        school_lengths.unionByName(program_lengths)
        .groupBy("source", F.col("lz").cast("int").alias("lz"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def school_tag(normalize=normalize_address) -> Column:
    """A school's tag: normalised street address, then the integer ZIP as text."""
    return address_tag(normalize(F.col("street_address")), F.col("zip").cast("string"))


def program_tag(normalize=normalize_address) -> Column:
    """A care site's tag: normalised first address line, then the ZIP text as stored."""
    return address_tag(normalize(F.col("addresslineone")), F.col("zipfive"))


def address_overlap(schools: DataFrame, programs: DataFrame, normalize=normalize_address) -> DataFrame:
    """Number of distinct tags present in both lists."""
    a = schools.select(school_tag(normalize).alias("tag"))
    b = programs.select(program_tag(normalize).alias("tag"))
    return a.intersect(b).agg(F.count(F.lit(1)).alias("n"))


def address_overlap_raw(schools: DataFrame, programs: DataFrame) -> DataFrame:
    """As ``address_overlap`` with the addresses only trimmed."""
    return address_overlap(schools, programs, normalize=F.trim)


def distinct_address_counts(schools: DataFrame, programs: DataFrame) -> DataFrame:
    """Distinct normalised addresses (no ZIP) in each list."""
    a = schools.agg(F.count_distinct(normalize_address(F.col("street_address"))).alias("count")).select(
        F.lit("schools_dist_addr_count").alias("label"), "count"
    )
    b = programs.agg(F.count_distinct(normalize_address(F.col("addresslineone"))).alias("count")).select(
        F.lit("programs_dist_addr_count").alias("label"), "count"
    )
    return a.unionByName(b)


def address_match_flag(programs: DataFrame, schools: DataFrame) -> DataFrame:
    """Every care-site row once, with its tag and whether a school has the same tag."""
    known = schools.select(school_tag().alias("matched_tag")).distinct()
    left = programs.select("name", "typestring", "addresslineone", program_tag().alias("addr_tag"))
    joined = left.join(known, left["addr_tag"] == known["matched_tag"], "left")
    return joined.select(
        "name",
        "typestring",
        "addresslineone",
        "addr_tag",
        "matched_tag",
        F.col("matched_tag").isNotNull().alias("match_flag"),
    )


def normalize_address_extended(schools: DataFrame, programs: DataFrame) -> DataFrame:
    """Strict normal form of both lists: street, unit and five-digit ZIP per row.

    Output: source, record (the school id, or the care site's name), street,
    unit and zip5.  Schools have one address line; care sites may carry the
    unit on line two.
    """
    s = schools.select(
        F.lit("schools").alias("source"),
        F.col("nces_school_id").cast("string").alias("record"),
        normalize_street(F.col("street_address")).alias("street"),
        normalize_unit(F.col("street_address")).alias("unit"),
        zip5(F.col("zip")).alias("zip5"),
    )
    p = programs.select(
        F.lit("programs").alias("source"),
        F.col("name").alias("record"),
        normalize_street(F.col("addresslineone")).alias("street"),
        normalize_unit(F.col("addresslineone"), F.col("addresslinetwo")).alias("unit"),
        zip5(F.col("zipfive")).alias("zip5"),
    )
    return s.unionByName(p)


def _blocked(df: DataFrame, address: Column, zip_col: Column) -> DataFrame:
    norm = normalize_address(address)
    return df.select(
        norm.alias("norm"),
        zip5(zip_col).alias("zip5"),
        house_number(norm).alias("house"),
    )


def best_fuzzy_matches(programs: DataFrame, schools: DataFrame, max_distance: int = 3) -> DataFrame:
    """Closest school address per distinct (care-site address, block), within ``max_distance``.

    Returns (norm, zip5, house, matched_address, distance).  Candidates are the
    distinct school addresses of the same block; ties go to the smallest text.
    """
    queries = _blocked(programs, F.col("addresslineone"), F.col("zipfive")).filter(
        F.col("house").isNotNull() & F.col("zip5").isNotNull()
    ).distinct()
    candidates = (
        _blocked(schools, F.col("street_address"), F.col("zip"))
        .filter(F.col("house").isNotNull() & F.col("zip5").isNotNull())
        .distinct()
        .withColumnRenamed("norm", "matched_address")
    )
    scored = queries.join(candidates, ["zip5", "house"]).withColumn(
        "distance", F.levenshtein("norm", "matched_address", max_distance)
    )
    best = (
        scored.filter(F.col("distance") >= 0)
        .groupBy("norm", "zip5", "house")
        .agg(F.min(F.struct("distance", "matched_address")).alias("_best"))
    )
    return best.select("norm", "zip5", "house", "_best.matched_address", "_best.distance")


def shared_buildings(schools: DataFrame, programs: DataFrame, max_distance: int = 3) -> DataFrame:
    """Buildings: addresses of one ZIP and house number that differ by a few letters, directly or by way
    of others, with the number of schools and care sites there.

    A building goes by its smallest address.  Rows without an address are left out; an address without a
    house number is a building of its own.
    """
    listed = lambda rows, address, zip_col, of_schools: rows.where(F.col(address).isNotNull()).select(
        zip5(zip_col).alias("zip5"), normalize_address(address).alias("norm"), F.lit(of_schools).alias("of_schools")
    )
    both = listed(schools, "street_address", "zip", True).union(listed(programs, "addresslineone", "zipfive", False))
    counted = both.groupBy("zip5", "norm").agg(F.count_if("of_schools").alias("n_schools"), F.count_if(~F.col("of_schools")).alias("n_programs"))
    # ZIPs are of equal length, so these keys sort as their addresses do.
    named = counted.withColumn("node", F.concat("zip5", "norm")).checkpoint()

    blocks = named.select("zip5", "norm", "node", house_number("norm").alias("house")).where("house is not null")
    near = blocks.alias("a").join(blocks.alias("b"), ["zip5", "house"]).where("a.norm < b.norm")
    near = near.where(F.abs(F.length("a.norm") - F.length("b.norm")) <= max_distance)
    links = near.where(F.levenshtein("a.norm", "b.norm", max_distance) >= 0).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    grouped = named.join(components(links), "node", "left").withColumn("building", F.coalesce("component", "node"))
    return grouped.groupBy("zip5", F.expr("substring(building, 6)").alias("address")).agg(
        F.count("*").alias("n_addresses"), F.sum("n_schools").alias("n_schools"), F.sum("n_programs").alias("n_programs")
    )


_BLOCK = ["norm", "zip5", "house"]


def _with_block(programs: DataFrame, *extra: Column) -> DataFrame:
    return programs.select(
        "name",
        "addresslineone",
        "zipfive",
        normalize_address(F.col("addresslineone")).alias("norm"),
        zip5(F.col("zipfive")).alias("zip5"),
        *extra,
    ).withColumn("house", house_number(F.col("norm")))


def _join_blocks(left: DataFrame, best: DataFrame) -> DataFrame:
    """Left join on the block key; rows without a block skip the join.

    Rows with a NULL key part cannot match, and joining them would send all of
    them to one task, so they are passed through with NULL matches instead.
    """
    has_block = F.col("norm").isNotNull() & F.col("zip5").isNotNull() & F.col("house").isNotNull()
    matched = left.filter(has_block).join(best, _BLOCK, "left")
    unmatched = left.filter(~has_block)
    for field in best.schema.fields:
        if field.name not in _BLOCK:
            unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(unmatched)


def address_fuzzy_match(programs: DataFrame, schools: DataFrame, max_distance: int = 3) -> DataFrame:
    """Every care-site row once, with its closest same-block school address, if close enough."""
    best = best_fuzzy_matches(programs, schools, max_distance)
    joined = _join_blocks(_with_block(programs), best)
    return joined.select("name", "addresslineone", "zipfive", "matched_address", F.col("distance").cast("int"))


def address_match_with_fuzzy_fallback(programs: DataFrame, schools: DataFrame, max_distance: int = 3) -> DataFrame:
    """Exact tag match first, else the closest same-block address, else none."""
    known = schools.select(school_tag().alias("_known")).distinct()
    best = best_fuzzy_matches(programs, schools, max_distance).select(
        "norm", "zip5", "house", F.col("matched_address").alias("_fuzzy")
    )
    left = _with_block(programs, program_tag().alias("_tag"))
    tagged = left.join(known, left["_tag"] == known["_known"], "left")
    joined = _join_blocks(tagged, best)
    kind = (
        F.when(F.col("_known").isNotNull(), F.lit("exact"))
        .when(F.col("_fuzzy").isNotNull(), F.lit("fuzzy"))
        .otherwise(F.lit("none"))
    )
    matched = F.when(kind == "exact", F.col("norm")).when(kind == "fuzzy", F.col("_fuzzy"))
    return joined.select("name", "addresslineone", "zipfive", kind.alias("match_kind"), matched.alias("matched_address"))


def _norm_sql(c: str) -> str:
    out = f"trim(upper({c}))"
    for old, new in SIMPLE_RULES:
        out = f"replace({out}, '{old}', '{new}')"
    return out


_SCHOOL_TAG = f"concat_ws('', {_norm_sql('street_address')}, CAST(zip AS VARCHAR))"
_PROGRAM_TAG = f"concat_ws('', {_norm_sql('addresslineone')}, zipfive)"

ZIP_LENGTH_HISTOGRAM_SQL = """
SELECT source, lz, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT 'schools' AS source, CAST(length(CAST(zip AS VARCHAR)) AS INTEGER) AS lz FROM schools
  UNION ALL SELECT 'programs', CAST(length(zipfive) AS INTEGER) FROM programs
) GROUP BY source, lz
"""

NORMALIZE_ADDRESS_SQL = f"""
SELECT nces_school_id, street_address, {_norm_sql('street_address')} AS norm_address FROM schools
"""

ADDRESS_OVERLAP_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n FROM (
  SELECT {_SCHOOL_TAG} AS tag FROM schools INTERSECT SELECT {_PROGRAM_TAG} FROM programs
)
"""

ADDRESS_OVERLAP_RAW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM (
  SELECT concat_ws('', trim(street_address), CAST(zip AS VARCHAR)) AS tag FROM schools
  INTERSECT SELECT concat_ws('', trim(addresslineone), zipfive) FROM programs
)
"""

DISTINCT_ADDRESS_COUNTS_SQL = f"""
SELECT 'schools_dist_addr_count' AS label, CAST(count(DISTINCT {_norm_sql('street_address')}) AS BIGINT) AS count
FROM schools
UNION ALL
SELECT 'programs_dist_addr_count', CAST(count(DISTINCT {_norm_sql('addresslineone')}) AS BIGINT) FROM programs
"""

ADDRESS_MATCH_REPORT_SQL = f"""
WITH known AS (SELECT DISTINCT {_SCHOOL_TAG} AS tag FROM schools)
SELECT p.name, p.typestring, p.addresslineone, {_PROGRAM_TAG} AS addr_tag, k.tag AS matched_tag,
       k.tag IS NOT NULL AS match_flag
FROM programs p LEFT JOIN known k ON k.tag = {_PROGRAM_TAG}
"""

_BLOCKS_SQL = f"""
s AS (
  SELECT DISTINCT {_norm_sql('street_address')} AS addr, lpad(substr(CAST(zip AS VARCHAR), 1, 5), 5, '0') AS z,
         nullif(regexp_extract({_norm_sql('street_address')}, '^([0-9]+)', 1), '') AS house
  FROM schools
), p AS (
  SELECT name, addresslineone, zipfive, {_norm_sql('addresslineone')} AS addr,
         lpad(substr(zipfive, 1, 5), 5, '0') AS z,
         nullif(regexp_extract({_norm_sql('addresslineone')}, '^([0-9]+)', 1), '') AS house,
         row_number() OVER () AS rid
  FROM programs
), cand AS (
  SELECT p.rid, s.addr AS matched_address, levenshtein(p.addr, s.addr) AS distance
  FROM p JOIN s ON s.z = p.z AND s.house = p.house
  WHERE levenshtein(p.addr, s.addr) <= 3
), best AS (
  SELECT rid, arg_min(matched_address, (distance, matched_address)) AS matched_address, min(distance) AS distance
  FROM cand GROUP BY rid
)
"""

ADDRESS_FUZZY_MATCH_SQL = "WITH " + _BLOCKS_SQL + """
SELECT p.name, p.addresslineone, p.zipfive, b.matched_address, CAST(b.distance AS INTEGER) AS distance
FROM p LEFT JOIN best b ON b.rid = p.rid
"""

ADDRESS_MATCH_WITH_FUZZY_FALLBACK_SQL = "WITH " + _BLOCKS_SQL + f"""
, known AS (SELECT DISTINCT {_SCHOOL_TAG} AS tag FROM schools)
SELECT p.name, p.addresslineone, p.zipfive,
       CASE WHEN k.tag IS NOT NULL THEN 'exact' WHEN b.matched_address IS NOT NULL THEN 'fuzzy' ELSE 'none' END
         AS match_kind,
       CASE WHEN k.tag IS NOT NULL THEN p.addr ELSE b.matched_address END AS matched_address
FROM p LEFT JOIN best b ON b.rid = p.rid
LEFT JOIN known k ON k.tag = concat_ws('', p.addr, p.zipfive)
"""

SHARED_BUILDINGS_SQL = f"""
WITH RECURSIVE listed AS (
  SELECT lpad(CAST(zip AS VARCHAR), 5, '0') AS zip5, {_norm_sql('street_address')} AS norm, 1 AS school, 0 AS program
  FROM schools WHERE street_address IS NOT NULL
  UNION ALL SELECT lpad(substr(zipfive, 1, 5), 5, '0'), {_norm_sql('addresslineone')}, 0, 1
  FROM programs WHERE addresslineone IS NOT NULL
), a AS (
  SELECT zip5, norm, sum(school) AS n_schools, sum(program) AS n_programs, regexp_extract(norm, '^[0-9]+') AS house FROM listed GROUP BY ALL
), reached AS (
  SELECT zip5, house, norm AS start, norm FROM a
  UNION SELECT r.zip5, r.house, r.start, a.norm FROM reached r JOIN a USING (zip5, house)
  WHERE house <> '' AND levenshtein(r.norm, a.norm) <= 3
), building AS (SELECT zip5, start AS norm, min(norm) AS address FROM reached GROUP BY zip5, start)
SELECT zip5, address, CAST(count(*) AS BIGINT) AS n_addresses, CAST(sum(n_schools) AS BIGINT) AS n_schools,
       CAST(sum(n_programs) AS BIGINT) AS n_programs
FROM a JOIN building USING (zip5, norm) GROUP BY zip5, address
"""
