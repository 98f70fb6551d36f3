"""Physical-plan checks: batch jobs stay in the JVM and keep every large step partitioned."""

import pytest

from stratum.plans import addresses, clickstream, graph, growth, intervals, metric_arrays, profiling, streaks, web

LAZY_JOBS = [
    clickstream.top_resources_by_rows_report,
    clickstream.heavy_resources_report,
    clickstream.click_type_violations,
    streaks.players_with_scoring_seasons,
    streaks.top_scoring_seasons,
    streaks.scoring_streaks,
    streaks.scoring_streak_holders,
    growth.growth_state_counts,
    growth.retention_by_age,
    growth.retention_by_weekday,
    growth.user_activity_streaks,
    growth.daily_event_counts,
    metric_arrays.backfill_arrays,
    metric_arrays.metric_array_daily_totals,
    web.event_profile,
    web.url_hits,
    web.funnel_pairs,
    web.funnel_user_conversion,
    web.conversion_by_page,
    web.dashboard_rollup,
    web.dashboard_cube,
    web.dashboard_grouping_sets,
    graph.game_vertices,
    graph.player_vertices,
    graph.team_vertices,
    graph.participation_edges,
    graph.cooccurrence_edges,
    graph.best_game_points,
    graph.teammate_game_counts,
    graph.box_score_key_violations,
    addresses.zip_length_histogram,
    addresses.address_overlap,
    addresses.distinct_address_counts,
    addresses.address_fuzzy_match,
    addresses.address_match_with_fuzzy_fallback,
    addresses.normalize_address_extended,
    profiling.puzzle_key_profile,
    profiling.puzzle_column_profile,
    profiling.puzzle_top_values,
    profiling.puzzle_hidden_sentence,
    intervals.occupancy_at_start,
    intervals.capacity_check,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda f: f"{f.__module__.split('.')[-1]}.{f.__name__}")
def test_plan_is_jvm_and_partitioned(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.1"))
    for name in FORBIDDEN:
        assert name not in text, name
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert any(a in lines[i + 1] for a in AGGREGATES), "\n".join(lines[max(0, i - 2) : i + 3])


def test_scans_are_pruned(spark, data_dir):
    text = plan_text(clickstream.top_resources_by_rows_report(spark, f"{data_dir}/sf0.1"))
    assert "ReadSchema: struct<resource:string>" in text or "struct<resource:string>" in text
