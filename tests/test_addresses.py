import pytest
from pyspark.sql import functions as F

from stratum.functions.addresses import normalize_address, normalize_street, normalize_unit
from stratum.operators import addresses as ops
from stratum.plans import addresses as jobs
from stratum.sources.tables import read_table

from .oracle import assert_same, duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_addresses_match_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duck(folder)
    assert_same(jobs.zip_length_histogram(spark, folder), con, ops.ZIP_LENGTH_HISTOGRAM_SQL)
    assert assert_same(jobs.normalized_school_addresses(spark, folder), con, ops.NORMALIZE_ADDRESS_SQL)
    assert_same(jobs.address_overlap(spark, folder), con, ops.ADDRESS_OVERLAP_SQL)
    assert_same(jobs.address_overlap_raw(spark, folder), con, ops.ADDRESS_OVERLAP_RAW_SQL)
    assert_same(jobs.distinct_address_counts(spark, folder), con, ops.DISTINCT_ADDRESS_COUNTS_SQL)
    assert assert_same(jobs.address_match_report(spark, folder), con, ops.ADDRESS_MATCH_REPORT_SQL)
    rows = assert_same(jobs.address_fuzzy_match(spark, folder), con, ops.ADDRESS_FUZZY_MATCH_SQL)
    assert any(r[3] is not None for r in rows)
    assert_same(jobs.address_match_with_fuzzy_fallback(spark, folder), con, ops.ADDRESS_MATCH_WITH_FUZZY_FALLBACK_SQL)


def test_normalize_hand_cases(spark):
    df = spark.createDataFrame([("12 n. oak-hill Street",), ("5 Old Driveway",), ("7 Broadway",), (None,)], "a string")
    got = [r[0] for r in df.select(normalize_address(F.col("a"))).collect()]
    assert got == ["12 N OAK HILL ST", "5 OLD DRWAY", "7 BROADWAY", None]


def test_extended_normalisation(spark):
    df = spark.createDataFrame(
        [("  12  n. Oak-Hill  Street Suite 4 ", None), ("5 Old Driveway", "Rm 12"), ("7 Broadway", None)],
        "a string, b string",
    )
    rows = df.select(normalize_street(F.col("a")).alias("s"), normalize_unit(F.col("a"), F.col("b")).alias("u")).collect()
    assert [tuple(r) for r in rows] == [("12 N OAK HILL ST", "STE 4"), ("5 OLD DRIVEWAY", "RM 12"), ("7 BROADWAY", None)]


def test_street_names_are_no_units(spark):
    df = spark.createDataFrame([("12 Ste. Genevieve Dr",), ("9 Unit St B-4 Ste B",), ("1 A St Apt 2b",)], "a string")
    rows = df.select(normalize_street("a").alias("s"), normalize_unit("a").alias("u")).collect()
    assert [tuple(r) for r in rows] == [("12 STE GENEVIEVE DR", None), ("9 UNIT ST B 4", "STE B"), ("1 A ST", "APT 2B")]


def test_tags_keep_zip_text(spark):
    schools = spark.createDataFrame([("1 A St", 2134), (None, 98101)], "street_address string, zip int")
    programs = spark.createDataFrame([("1 A St", "02134"), (None, "98101"), (None, "98101")], "addresslineone string, zipfive string")
    assert ops.address_overlap(schools, programs).first().n == 1


def _strict_street_python(text):
    """The strict street rules written with Python's ``re``, row by row."""
    import re

    from stratum.functions.addresses import STREET_WORDS, UNIT_WORDS

    if text is None:
        return None
    out = text.upper()
    out = re.sub(r"[\-,#/]", " ", out)
    out = re.sub(r"[\.\"']", "", out)
    out = re.sub(r"\s+", " ", out).strip()
    units = sorted((w for w, _ in UNIT_WORDS), key=len, reverse=True)
    out = re.sub(r"\b(" + "|".join(units) + r")\b ?(\w*[0-9]\w*|[A-Z])\b", "", out, flags=re.ASCII)
    for word, short in STREET_WORDS:
        out = re.sub(rf"\b{word}\b", short, out)
    return re.sub(r"\s+", " ", out).strip()


def test_extended_normalisation_equals_python_rules(spark, sf01, odd):
    for folder in (sf01, odd):
        rows = jobs.normalize_address_extended(spark, folder).collect()
        schools = {r.nces_school_id: r.street_address for r in read_table(spark, folder, "schools").collect()}
        checked = 0
        for r in rows:
            if r.source == "schools":
                assert r.street == _strict_street_python(schools[int(r.record)]), schools[int(r.record)]
                checked += 1
        assert checked == len(schools)
        assert all(r.zip5 is None or len(r.zip5) == 5 for r in rows)


def test_match_report_keeps_every_program_row(spark, odd):
    report = jobs.address_match_report(spark, odd)
    assert report.count() == read_table(spark, odd, "programs").count()
    assert report.filter("match_flag").count() > 0
