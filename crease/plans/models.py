"""Models learnt from the balls: ratings against the opposition, and the chances of a chase."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.players import with_players

# Weight of the squared ratings against the squared errors of single balls.
PENALTY = 100.0
# The search ends when the squared residual has shrunk by this factor.
PRECISION = 1e-12
BALLS_IN_INNINGS = 120
CHASE_FEATURES = ["need", "left", "wickets_lost"]


def adjusted_ratings(current: DataFrame, spellings: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Runs per ball of every batter and bowler against an average opponent.

    Ridge regression of a ball's runs on its batter and bowler. The balls are
    summed by pair of players once; the equations are then solved by conjugate
    gradients, where each step is one join of the pairs with the players. ``keep``
    stores a table and reads it back. Only four sums a step reach the driver.
    """
    balls = current.where(F.col("batsman_runs").isNotNull()).groupBy("batter", "bowler")
    met = balls.agg(F.count("*").alias("n"), F.sum("batsman_runs").alias("runs"))
    met = with_players(with_players(met, spellings, "batter"), spellings, "bowler")
    met = keep(met.groupBy("batter", "bowler").agg(F.sum("n").alias("n"), F.sum("runs").alias("runs")))
    total = met.agg(F.sum("n"), F.sum("runs")).first()
    mean = float(total[1]) / total[0] if total[0] else 0.0

    sides = [("batter", "bowler"), ("bowler", "batter")]
    pairs = F.array(*[F.struct(F.lit(a).alias("role"), F.col(a).alias("player_name"), F.lit(b).alias("other_role"), F.col(b).alias("other"))
                      for a, b in sides])
    pairs = keep(met.select(F.inline(pairs), "n", "runs"))
    size = F.col("balls") + PENALTY
    state = pairs.groupBy("role", "player_name").agg(F.sum("n").alias("balls"), (F.sum("runs") - mean * F.sum("n")).alias("rest"))
    state = keep(state.withColumns({"value": F.lit(0.0), "step": F.col("rest") / size}))
    error = first = state.agg(F.coalesce(F.sum(F.col("rest") * F.col("step")), F.lit(0.0))).first()[0]
    while error > PRECISION * first:
        steps = state.select(F.col("role").alias("other_role"), F.col("player_name").alias("other"), "step")
        met_steps = pairs.join(steps, ["other_role", "other"]).groupBy("role", "player_name").agg(F.sum(F.col("n") * F.col("step")).alias("met"))
        state = keep(state.join(met_steps, ["role", "player_name"]).withColumn("image", size * F.col("step") + F.col("met")).drop("met"))
        along, cross, square = state.agg(
            F.sum(F.col("step") * F.col("image")), F.sum(F.col("rest") * F.col("image") / size), F.sum(F.col("image") ** 2 / size)).first()
        length = error / along
        before, error = error, error - 2 * length * cross + length * length * square
        state = state.withColumns({"value": F.col("value") + length * F.col("step"), "rest": F.col("rest") - length * F.col("image")})
        state = state.withColumn("step", F.col("rest") / size + max(error, 0.0) / before * F.col("step")).drop("image")
    return state.select("role", "player_name", "balls", (mean + F.col("value")).alias("rating"))


def chase_states(current: DataFrame) -> DataFrame:
    """The state of the chase after every ball of a second innings, from what is known by then."""
    runs = F.coalesce("total_runs", F.lit(0))
    totals = current.where("inning in (1, 2)").groupBy("match_id").agg(
        F.sum(F.when(F.col("inning") == 1, runs)).alias("target"), F.sum(F.when(F.col("inning") == 2, runs)).alias("chased")).dropna()
    so_far = Window.partitionBy("match_id").orderBy("over_no", "ball")
    balls = current.where("inning = 2").select(
        "match_id", "over_no", "ball", F.sum(runs).over(so_far).alias("scored"), F.sum("is_wicket").over(so_far).cast("double").alias("wickets_lost"),
        F.greatest(BALLS_IN_INNINGS - F.count("*").over(so_far), F.lit(1)).alias("balls_left"))
    # Runs still to come spread as the square root of the balls left, so the chances depend on these two.
    return balls.join(totals, "match_id").withColumn("runs_needed", F.col("target") + 1 - F.col("scored")).select(
        "match_id", "over_no", "ball", "runs_needed", (F.col("chased") > F.col("target")).cast("int").alias("chase_won"),
        (F.col("runs_needed") / F.sqrt("balls_left")).alias("need"), F.sqrt("balls_left").alias("left"), "wickets_lost")


def chase_probabilities(states: DataFrame) -> DataFrame:
    """Chance of a successful chase after every ball, learnt from the other half of the matches.

    Matches with even and odd ids predict each other by logistic regression. A half
    that has not seen both outcomes gives its smoothed share of won chases instead.
    """
    open_states = F.col("runs_needed") > 0
    half = F.pmod("match_id", F.lit(2))
    rows = VectorAssembler(inputCols=CHASE_FEATURES, outputCol="features").transform(states)
    parts = []
    for own, other in ((0, 1), (1, 0)):
        known = rows.where((half == other) & open_states)
        won, n = known.agg(F.coalesce(F.sum("chase_won"), F.lit(0)), F.count("*")).first()
        mine = rows.where(half == own)
        if 0 < won < n:
            model = LogisticRegression(labelCol="chase_won", regParam=1e-4).fit(known)
            mine = model.transform(mine).withColumn("chance", vector_to_array("probability")[1])
        else:
            mine = mine.withColumn("chance", F.lit((won + 0.5) / (n + 1)))
        parts.append(mine.select("match_id", "over_no", "ball", "runs_needed", "chase_won",
                                 F.when(open_states, F.col("chance")).otherwise(1.0).alias("win_probability")))
    return parts[0].union(parts[1])
