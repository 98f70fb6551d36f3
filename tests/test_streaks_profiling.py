import pytest

from stratum.operators import profiling as prof
from stratum.plans import profiling as pjobs

from .oracle import assert_same, duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_profiles_match_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duck(folder)
    assert_same(pjobs.puzzle_key_profile(spark, folder), con, prof.KEY_PROFILE_SQL)
    assert_same(pjobs.puzzle_column_profile(spark, folder), con, prof.COLUMN_PROFILE_SQL)
    assert_same(pjobs.puzzle_top_values(spark, folder), con, prof.TOP_VALUES_SQL, ordered=True)
    assert_same(pjobs.puzzle_hidden_sentence(spark, folder), con, prof.HIDDEN_SENTENCE_SQL)


def test_approx_profile_within_bounds(spark, sf01):
    exact = pjobs.puzzle_column_profile(spark, sf01).first()
    approx = pjobs.puzzle_approx_profile(spark, sf01).first()
    assert approx.n_rows == pjobs.puzzle_key_profile(spark, sf01).first().n_rows
    for c in ("t1", "t2"):
        want = exact[f"n_distinct_{c}"]
        assert abs(approx[f"approx_distinct_{c}"] - want) <= 0.1 * want


def test_top_values_tie_break_and_null_group(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,), (None,)], "t1 string")
    assert [tuple(r) for r in prof.top_values(df, "t1", k=3).collect()] == [(None, 2), ("a", 1), ("b", 1)]
