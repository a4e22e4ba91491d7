"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from crease import queries as q
from crease.plans import analysis, current, models, players
from crease.plans.build import WarehouseBuild
from tests.conftest import sf_dir

FEED = sf_dir("sf0.001")


# These queries return a stored copy, so the plan to look at is that of the layer they write.
LAYERS = {"bronze_matches": "raw_matches", "deliveries_clean": "deliveries_clean", "fact_deliveries": "fact_deliveries"}


def _plan(spark, name: str) -> str:
    df = getattr(WarehouseBuild(spark, FEED), LAYERS[name]) if name in LAYERS else getattr(q, name)(spark, FEED)
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_batting_mart_reads_two_columns_and_aggregates_before_joining(spark):
    plan = _plan(spark, "mart_batsman_performance")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    # Besides the balls, only the stored player dimension is read.
    assert set(schemas) == {"batter:string,batsman_runs:string", "player_id:int,player_name:string,player_fullname:string"}
    assert "partial_count" in plan and "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_raw_match_load_pushes_the_header_filter_into_the_scan(spark):
    plan = _plan(spark, "bronze_matches")
    assert re.search(r"PushedFilters: \[[^\]]*Not\(EqualTo\(line_no,1\)\)", plan)


@pytest.mark.parametrize("name", ["mart_team_standings", "team_match_base", "team_head_to_head", "umpire_match_counts"])
def test_no_nested_loop_or_cartesian_joins(spark, name):
    plan = _plan(spark, name)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["fact_deliveries", "mart_batsman_performance", "mart_bowler_performance",
                                  "mart_team_standings", "deliveries_clean", "innings_totals", "over_phase_scoring"])
def test_ball_level_jobs_run_no_python(spark, name):
    plan = _plan(spark, name)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_texts_of_fielders_are_taken_apart_once(spark):
    build = WarehouseBuild(spark, FEED)
    names = players.player_names(build.raw_matches, build.raw_deliveries)
    plan = names._jdf.queryExecution().executedPlan().toString()
    # The expressions sit above the aggregation that collapses repeated texts.
    of_fielders = plan[plan.rindex("regexp_extract"):]
    assert "HashAggregate" in of_fielders and "ball_rows" in of_fielders


def test_name_variants_fold_only_distinct_names_in_python(spark):
    plan = _plan(spark, "name_variant_report")
    python = plan.index("ArrowEvalPython")
    # The Python step sits above the aggregation that collapses repeated names.
    assert "HashAggregate" in plan[python:]


@pytest.mark.parametrize("name", ["fact_deliveries", "delivery_ids", "mart_team_standings", "batting_season_stats"])
def test_single_partition_steps_only_number_buckets(spark, name):
    lines = _plan(spark, name).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 4])
            assert "_id_bucket" in below, below


@pytest.mark.parametrize("name", ["innings_totals", "approx_innings_quantiles"])
def test_innings_reports_scan_the_balls_once(spark, name):
    df = getattr(q, name)(spark, FEED)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


@pytest.mark.parametrize("name", ["current_deliveries", "duplicate_ball_rows", "chase_states"])
def test_balls_are_shuffled_once_and_by_match(spark, name):
    build = WarehouseBuild(spark, FEED)
    df = models.chase_states(build.current_deliveries.where("inning = 2")) if name == "chase_states" else getattr(q, name)(spark, FEED)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Exchange (\w+\(\w+)#", plan)) == {"hashpartitioning(match_id"}


def test_form_shuffles_no_columns_that_it_does_not_use(spark):
    build = WarehouseBuild(spark, FEED)
    plan = build.current_deliveries.groupBy("batter").agg(F.sum("batsman_runs"))._jdf.queryExecution().executedPlan().toString()
    assert "bowling_team" not in plan and "fielder" not in plan


def test_cube_adds_up_matches_before_its_rows_multiply(spark):
    build = WarehouseBuild(spark, FEED)
    cube = analysis.performance_cube(
        build.current_deliveries, build.player_spellings, build.match_history, current.matches_with_balls(build.raw_deliveries))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    # Telling matches apart in every grain would shuffle each pair of players in a match sixteen times.
    assert "Expand" not in plan and "distinct" not in plan
