from stratum.operators import clickstream as ops
from stratum.operators import quality
from stratum.plans import clickstream as jobs
from stratum.sources.clickstream import CLICKSTREAM_LOAD_SQL, parse_dump_lines

from .oracle import assert_same, duck


def test_resource_summary_ties_and_missing_types(spark):
    clicks = spark.createDataFrame(
        [("r1", "p", "link", 5, "m1"), ("r2", "p", "link", 5, "m1"), ("r3", "p", "other", 3, "m1"), ("r3", "p", "other", 3, "m1")],
        "referrer string, resource string, internal string, count int, source_file string",
    )
    rows = [tuple(r) for r in ops.resource_summary(clicks, above=0).collect()]
    assert rows == [("p", 16, 4, None, 10, "r1"), ("p", 16, 4, None, 10, "r2")]


def test_top_resources_and_heavy(spark, sf01):
    con = duck(sf01)
    assert_same(jobs.top_resources_by_rows_report(spark, sf01), con, ops.TOP_RESOURCES_BY_ROWS_SQL, ordered=True)
    assert_same(jobs.heavy_resources_report(spark, sf01), con, ops.HEAVY_RESOURCES_SQL, ordered=True)


def test_merge_period_summaries_equals_one_pass(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    df = jobs.merged_period_totals(spark, folder)
    rows = assert_same(df, duck(folder), ops.MERGED_PERIOD_TOTALS_SQL, ordered=True)
    assert rows
    firsts = {r[:5] for r in jobs.resource_summary_report(spark, folder, k=10**6).collect()}
    assert {tuple(r) for r in df.collect()} == firsts


def test_domain_violations(spark, odd):
    con = duck(odd)
    assert_same(jobs.click_type_violations(spark, odd), con, quality.DOMAIN_VIOLATIONS_SQL)


def test_clickstream_load_matches_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        df = jobs.load_clickstream_dumps(spark, folder)
        rows = assert_same(df, duck(folder), CLICKSTREAM_LOAD_SQL)
        assert rows


def test_clickstream_load_dirty_lines(spark):
    # Made-up dump lines covering each way a line can be malformed.
    lines = [
        ("f", 1, "a\tb\tlink\t12"),
        ("f", 2, '"a\tb\tlink\t 7 '),
        ("f", 3, "a\tb\tlink\tx1"),
        ("f", 4, "a\tb\tlink"),
        ("f", 5, "a\\\tb\tlink\t3"),
        ("f", 6, "a\tb\\\tlink\t3"),
        ("f", 7, "\\N\tb\t\\N\t\\N"),
        ("f", 8, "a\tb\tlink\t2147483648"),
        ("f", 9, ""),
        ("f", 10, "a\tb\tlink\t3\textra"),
        ("f", 11, "a\tb\tlink\t+5"),
        ("f", 12, "a\tb\tlink\t1.5"),
    ]
    from stratum.sources.clickstream import parse_dump_lines

    df = spark.createDataFrame(lines, "source_file string, line_number bigint, line string")
    got = {r.line_number: tuple(r)[2:] for r in parse_dump_lines(df).collect()}
    assert got == {
        1: ("a", "b", "link", 12),
        2: ('"a', "b", "link", 7),
        7: (None, "b", None, None),
        11: ("a", "b", "link", 5),
    }


def test_monthly_resource_summary_by_hand(spark, tmp_path):
    # Made-up clicks: page p is heavy in both months, with a tie in the first; q never is.
    rows = [("r1", "p", "link", 6, "m1"), ("r2", "p", "external", 6, "m1"), ("r1", "p", "link", 11, "m2"), ("r1", "q", "link", 3, "m1")]
    clicks = spark.createDataFrame(rows, "referrer string, resource string, internal string, count int, source_file string")
    clicks.write.parquet(str(tmp_path / "clickstream.parquet"))
    got = jobs.monthly_resource_summary(spark, str(tmp_path), above=10).select("source_file", "resource", "total_count", "top_referrer")
    assert [tuple(r) for r in got.collect()] == [("m1", "p", 12, "r1"), ("m1", "p", 12, "r2"), ("m2", "p", 11, "r1")]


def test_counts_with_a_line_end_do_not_load(spark):
    # Made-up dump lines: a count may have outer spaces, but no line end.
    lines = [("f", i, f"a\tb\tlink\t{count}") for i, count in enumerate(["12", " 12 ", "12\r", "12\n"])]
    dump = spark.createDataFrame(lines, "source_file string, line_number long, line string")
    assert parse_dump_lines(dump).count() == 2


def test_both_forms_of_resource_summary_agree(spark, data_dir):
    from stratum.sources.tables import read_table

    folder = f"{data_dir}/sf0.1"
    clicks = read_table(spark, folder, "clickstream")
    lazy = [tuple(r) for r in ops.resource_summary(clicks, above=500_000).collect()]
    measured = [tuple(r) for r in jobs.resource_summary_report(spark, folder, above=500_000).collect()]
    assert lazy and lazy == measured


def test_raw_dump_files_are_tagged_with_their_file(spark):
    import os
    import tempfile

    from stratum.sources.clickstream import read_dump_files

    # Made-up monthly dump files, one with a malformed line.
    folder = tempfile.mkdtemp(prefix="dumps-")
    with open(os.path.join(folder, "clickstream-2023-07.tsv"), "w") as f:
        f.write("a\tb\tlink\t3\nbroken line\n")
    with open(os.path.join(folder, "clickstream-2023-08.tsv"), "w") as f:
        f.write("other-search\tb\texternal\t12\n")
    paths = [os.path.join(folder, n) for n in sorted(os.listdir(folder))]
    rows = sorted((r.source_file, r.referrer, r["count"]) for r in parse_dump_lines(read_dump_files(spark, paths)).collect())
    assert rows == [("clickstream-2023-07.tsv", "a", 3), ("clickstream-2023-08.tsv", "other-search", 12)]
