"""Ratings against an exact solution, and how well the chances of a chase foretell its end."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from crease import queries as q
from crease.plans import analysis, current, models
from crease.plans.build import WarehouseBuild
from tests.conftest import sf_dir


def test_ratings_equal_the_exact_solution(spark):
    # Balls made up for the test: few players who met unevenly often.
    rng = np.random.default_rng(5)
    balls = pd.DataFrame({"batter": rng.integers(0, 9, 6000) ** 2 % 11, "bowler": rng.integers(0, 7, 6000), "batsman_runs": rng.integers(0, 7, 6000)})
    balls["batsman_runs"] = balls["batsman_runs"] * (balls["batter"] % 3) // (1 + balls["bowler"] % 2)
    names = [[f"{side}{i}" for i in balls[side]] for side in ("batter", "bowler")]
    feed = spark.createDataFrame(pd.DataFrame({"batter": names[0], "bowler": names[1], "batsman_runs": balls["batsman_runs"]}))
    everyone = sorted({*names[0], *names[1]})
    spellings = spark.createDataFrame([(n, n.upper()) for n in everyone], "written string, player string")
    folder = sf_dir("sf0.001")
    got = models.adjusted_ratings(feed, spellings, WarehouseBuild(spark, folder).keep).collect()

    design = np.zeros((len(balls), len(everyone)))
    for side in names:
        design[np.arange(len(balls)), [everyone.index(n) for n in side]] = 1
    runs = balls["batsman_runs"].to_numpy()
    exact = runs.mean() + np.linalg.solve(design.T @ design + 100 * np.eye(len(everyone)), design.T @ (runs - runs.mean()))
    want = {name.upper(): value for name, value in zip(everyone, exact)}
    assert len(got) == len(want)
    for r in got:
        assert r.player_name.lower().startswith(r.role)
        assert abs(r.rating - want[r.player_name]) < 1e-4
        assert r.balls == names[0 if r.role == "batter" else 1].count(r.player_name.lower())


def test_ratings_of_no_balls(spark):
    none = spark.createDataFrame([], "batter string, bowler string, batsman_runs int")
    spellings = spark.createDataFrame([], "written string, player string")
    assert models.adjusted_ratings(none, spellings, WarehouseBuild(spark, sf_dir("sf0.001")).keep).collect() == []


def test_chances_foretell_the_end_of_a_chase(spark):
    rows = q.chase_win_probability(spark, sf_dir("sf0.01")).toPandas()
    assert rows["win_probability"].between(0, 1).all()
    assert (rows.groupby("match_id")["chase_won"].nunique() == 1).all()
    half = rows["match_id"] % 2
    for own in (0, 1):
        mine, other = rows[half == own], rows[half != own]
        error = ((mine["win_probability"] - mine["chase_won"]) ** 2).mean()
        constant = ((other["chase_won"].mean() - mine["chase_won"]) ** 2).mean()
        assert error <= 0.8 * constant, (error, constant)


def test_forecasts_beat_last_year_and_use_no_later_balls(spark):
    folder = sf_dir("sf0.01")
    rows = q.batter_forecast(spark, folder).toPandas()
    assert not rows["forecast"].isna().any() and not rows.duplicated(["player_name", "match_year"]).any()
    last = rows.assign(match_year=rows["match_year"] + 1)[["player_name", "match_year", "balls_faced", "runs_per_ball"]]
    both = rows.merge(last, on=["player_name", "match_year"], suffixes=("", "_before"))
    both = both[(both["balls_faced"] >= 30) & (both["balls_faced_before"] >= 30)]
    assert len(both) > 30
    error = ((both["forecast"] - both["runs_per_ball"]) ** 2).mean()
    assert error <= 0.8 * ((both["runs_per_ball_before"] - both["runs_per_ball"]) ** 2).mean()

    build = WarehouseBuild(spark, folder)
    dates = build.keep(current.match_dates(build.match_history))
    until = int(rows["match_year"].median())
    early = analysis.batter_forecast(build.current_deliveries, build.player_spellings, dates.where(F.year("match_date") < until)).toPandas()
    same = early.merge(rows, on=["player_name", "match_year"], suffixes=("", "_all"))
    assert len(same) == len(early) and early["match_year"].max() == until
    assert np.allclose(same["forecast"], same["forecast_all"])
