import os
import tempfile

import pytest

from stratum.operators import quality
from stratum.plans import profiling as pjobs
from stratum.plans import tables as tjobs
from stratum.sources.csv import PUZZLE_SCHEMA, read_headerless_csv, write_headerless_csv
from stratum.sources.tables import read_table

from .oracle import assert_same, duck, spark_rows, sql_rows


def test_team_dim_rebuild_is_stable(spark, sf01):
    con = duck(sf01)
    first = spark_rows(tjobs.rebuild_team_dim(spark, sf01))
    again = tjobs.rebuild_team_dim(spark, sf01, runs=2)
    assert_same(again, con, tjobs.TEAM_DIM_SQL)
    assert sorted(first) == sorted(sql_rows(con, tjobs.TEAM_DIM_SQL))
    assert [f.dataType.simpleString() for f in again.schema.fields] == [
        f.dataType.simpleString() for f in tjobs.TEAM_DIM_SCHEMA.fields
    ]


def test_puzzle_csv_round_trip(spark, odd):
    folder = tempfile.mkdtemp(prefix="puzzle-csv-")
    puzzle = read_table(spark, odd, "puzzle_rows")
    write_headerless_csv(puzzle, folder)
    loaded = pjobs.load_puzzle_file(spark, folder)
    assert sorted(spark_rows(loaded), key=str) == sorted(spark_rows(puzzle), key=str)


@pytest.mark.parametrize(
    "line",
    ["1,2.50,a,0.5,7", "1,2.50,a,0.5,7,b,extra", "x,2.50,a,0.5,7,b", "1,2.50,a,0.5,notanint,b", "", "  "],
)
def test_malformed_line_fails_the_load(spark, line):
    folder = tempfile.mkdtemp(prefix="puzzle-bad-")
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("0,1.25,word,0.25,3,other\n" + line + "\n2,1.25,word,0.25,3,\n")
    with pytest.raises(Exception):
        read_headerless_csv(spark, folder, PUZZLE_SCHEMA).collect()


def test_quoted_text_survives(spark):
    folder = tempfile.mkdtemp(prefix="puzzle-quote-")
    df = spark.createDataFrame([(1, None, ' a, "b" ', 0.5, 3, "")], PUZZLE_SCHEMA)
    write_headerless_csv(df, folder)
    back = read_headerless_csv(spark, folder, PUZZLE_SCHEMA).first()
    assert back.t1 == ' a, "b" ' and back.d1 is None


def test_multiline_fields_are_opt_in(spark):
    folder = tempfile.mkdtemp(prefix="puzzle-multiline-")
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write('0,1.25,"two\nlines",0.25,3,x\n')
    back = read_headerless_csv(spark, folder, PUZZLE_SCHEMA, multiline=True).collect()
    assert [r.t1 for r in back] == ["two\nlines"]
    with pytest.raises(Exception):
        read_headerless_csv(spark, folder, PUZZLE_SCHEMA).collect()


def test_values_outside_a_closed_set_are_found(spark):
    rows = spark.createDataFrame([("link",), ("Link",), (None,), ("",)], "kind string")
    assert [r.kind for r in quality.domain_violations(rows, "kind", quality.CLICK_TYPES).collect()] == ["Link", ""]
    assert [r.kind for r in quality.domain_violations(rows, "kind", quality.CLICK_TYPES, allow_null=False).collect()] == ["Link", None, ""]


def test_keys_that_repeat_or_are_missing_are_refused(spark):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, None)], "a int, b int")
    quality.assert_key(rows.limit(2), ["a", "b"], "rows")
    for key in (["a"], ["a", "b"]):
        with pytest.raises(ValueError, match="rows"):
            quality.assert_key(rows, key, "rows")
