"""Running totals, scores and the player sync over ball files as they land.

``start_team_runs`` is a streaming aggregation: landed ball rows are cleaned,
joined to the static match years and team dimension, and summed per
(batting team, year) in Spark's state store. Each trigger stores the small
result table anew, beside the earlier ones.

``start_scoreboard`` keeps the score of every innings. Its state holds each innings'
landed lines once, so a correction replaces the ball it corrects however late it comes.
A trigger stores only the innings that its files touched.

``PlayerFileSync`` runs the player sync over landed files through
``foreachBatch``. A micro-batch stores only its own changes: for each name it
holds, the new member's id if it gave one, the smallest spelling, the earliest file
by landing time, and the batting totals. All of these merge in any order, so
files may arrive late or several at a time and the outcome is that of one file
after another. A batch replayed after a failure rewrites its own changes, so every
file is counted exactly once. Now and then the changes are merged into one table,
so the number of tables that a batch looks members up in stays bounded. Ids, once
given, never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from crease.functions import name_key
from crease.operators import dense_ids, resolve_names
from crease.plans.cleaning import clean_deliveries
from crease.plans.current import BALL_KEY
from crease.plans.marts import match_years
from crease.session import settings
from crease.sources import raw
from crease.sources.schemas import PLAYER_ROLES
from crease.streaming.ingest import BALL_ROW_SCHEMA, landed_files


BATTING = ["balls_faced", "total_runs", "total_fours", "total_sixes"]
# Every so many micro-batches, the changes so far are merged into one table.
MERGE_EVERY = 50
# Only what changed since the last micro-batch is uploaded to the checkpoint.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch-{batch_id:012d}"


def _mark_complete(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Note that a batch's table is whole; a replayed batch may be noted twice."""
    spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("append").parquet(f"{folder}/complete")


def _last_complete(spark: SparkSession, folder: str) -> int | None:
    try:
        return spark.read.parquet(f"{folder}/complete").agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        return None


def start_team_runs(
    spark: SparkSession,
    landing_dir: str,
    teams: DataFrame,
    fact_matches: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep runs per (batting team id, match year) current as ball files land.

    Balls whose match is unknown are not counted; a match id held by two fact
    rows counts once per row.
    """
    landed = landed_files(spark, landing_dir, BALL_ROW_SCHEMA, files_per_batch=files_per_batch)
    rows = clean_deliveries(raw.load_raw_deliveries(landed))
    keyed = resolve_names(rows, teams, "team_id", [name_key("team_name")], {"batting_team_id": [name_key("batting_team")]})
    # A broadcast would send the years of all matches through the driver for every few files.
    dated = keyed.select("match_id", "batting_team_id", "total_runs").join(match_years(fact_matches).hint("merge"), "match_id")
    totals = dated.groupBy("batting_team_id", "match_year").agg(F.sum("total_runs").alias("total_runs"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))
        _mark_complete(spark, out_dir, batch_id)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer.queryName("team_runs"), available_now).start()


def read_team_runs(spark: SparkSession, out_dir: str, teams: DataFrame) -> DataFrame:
    """team_name, match_year, total_runs from the latest running totals."""
    runs = spark.read.parquet(_batch_path(out_dir, _last_complete(spark, out_dir)))
    names = teams.select("team_id", "team_name")
    return runs.join(names, runs["batting_team_id"] == names["team_id"], "left").select("team_name", "match_year", "total_runs")


def _innings_score(lines: DataFrame) -> DataFrame:
    """The score of each innings from its landed ``lines``, of which the last of every ball counts."""
    ordered = lines.withColumn("lines", F.array_sort("lines"))

    def is_last(line: Column, at: Column) -> Column:
        after = F.get("lines", at + 1)
        return after.isNull() | (after["over_no"] != line["over_no"]) | (after["ball"] != line["ball"])

    def total(field: str) -> Column:
        return F.aggregate("balls", F.lit(0).cast("long"), lambda sum_, ball: sum_ + F.coalesce(ball[field], F.lit(0)))

    balls = ordered.select("match_id", "inning", F.filter("lines", is_last).alias("balls"))
    return balls.select(
        "match_id", "inning", F.array_min("balls.batting_team").alias("batting_team"),
        total("total_runs").alias("runs"), total("is_wicket").alias("wickets"), F.size("balls").cast("long").alias("balls"),
        F.element_at("balls", -1)["over_no"].alias("last_over"), F.element_at("balls", -1)["ball"].alias("last_ball"),
    )


def start_scoreboard(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep the score of every innings current as ball files land, in any order.

    Balls and their versions are told apart as in ``crease.plans.current``: the latest
    landed line of a ball counts, and a file loaded twice changes nothing. Lines without a
    whole ball key are left out. The state grows with the balls of the feed and their
    corrections, so a new stream keeps it on disk, in Spark's RocksDB state store.
    """
    landed = landed_files(spark, landing_dir, BALL_ROW_SCHEMA, files_per_batch=files_per_batch)
    rows = clean_deliveries(raw.load_raw_deliveries(landed), also=("landed_at", "source_file", "line_no")).dropna(subset=BALL_KEY)
    # In this order the lines of a ball sort together, its current one last.
    line = F.struct("over_no", "ball", "landed_at", "source_file", "line_no", "batting_team", "total_runs", "is_wicket")
    scores = _innings_score(rows.groupBy("match_id", "inning").agg(F.collect_set(line).alias("lines")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if batch_id and batch_id % MERGE_EVERY == 0:
            changed = _latest_scores(changed.unionByName(_stored_batches(spark, out_dir, batch_id - 1)))
        changed.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))
        _mark_complete(spark, out_dir, batch_id)

    writer = scores.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    with settings(spark, STATE_ON_DISK):
        return _trigger(writer.queryName("scoreboard"), available_now).start()


def _latest_scores(scores: DataFrame) -> DataFrame:
    """Each innings as the last batch that touched it left it."""
    rest = [c for c in scores.columns if c not in ("match_id", "inning")]
    latest = scores.groupBy("match_id", "inning").agg(F.max_by(F.struct(*rest), "batch_id").alias("latest"))
    return latest.select("match_id", "inning", "latest.*")


def read_scoreboard(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per innings: batting_team, runs, wickets, balls, and the over and ball it has reached."""
    return _latest_scores(_stored_batches(spark, out_dir, _last_complete(spark, out_dir))).drop("batch_id")


def _stored_batches(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The tables that together hold all changes up to micro-batch ``batch_id``."""
    merged = batch_id - batch_id % MERGE_EVERY
    return spark.read.parquet(*[_batch_path(folder, n) for n in range(merged, batch_id + 1)])


def _merge(changes: DataFrame) -> DataFrame:
    """One row per name from the changes of several batches."""
    return changes.groupBy("name_key").agg(
        F.max("player_id").alias("player_id"), F.min("spelling").alias("spelling"), F.min("first_seen").alias("first_seen"),
        *[F.sum(c).alias(c) for c in BATTING],
    )


class PlayerFileSync:
    """Player dimension and career batting totals maintained as ball files land.

    ``start_dim`` (player_id, player_name, player_fullname) is the dimension
    before any ball file; its members keep their names. A member added by the sync
    shows its smallest spelling so far. Changes live under ``state_dir``, which
    belongs to one stream checkpoint.
    """

    def __init__(self, spark: SparkSession, start_dim: DataFrame, state_dir: str):
        self.spark = spark
        self.start_dim = start_dim
        self.state_dir = state_dir.rstrip("/")

    def _names(self, batch_id: int) -> DataFrame:
        """One row per name seen up to micro-batch ``batch_id``."""
        return _merge(_stored_batches(self.spark, self.state_dir, batch_id))

    def _members(self, batch_id: int) -> DataFrame:
        """player_id and name_key of all members after micro-batch ``batch_id`` (-1: before the first)."""
        members = self.start_dim.select("player_id", name_key("player_name").alias("name_key"))
        if batch_id < 0:
            return members
        # Each id is stored once, so these need no merge.
        stored = _stored_batches(self.spark, self.state_dir, batch_id)
        return members.unionByName(stored.where(F.col("player_id").isNotNull()).select("player_id", "name_key"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store the names, new members and batting totals of one micro-batch of raw ball rows."""
        rows = clean_deliveries(raw.load_raw_deliveries(batch), also=("landed_at", "source_file"))
        roles = [F.struct(F.col(role).alias("spelling"), F.lit(role == "batter").alias("bats")) for role in PLAYER_ROLES]
        named = rows.select("landed_at", "source_file", "batsman_runs", F.explode(F.array(*roles)).alias("named"))
        named = named.select("landed_at", "source_file", "named.*", F.when(F.col("named.bats"), F.col("batsman_runs")).alias("runs"))
        # Counts per file and spelling first: the minimums of text then run on few rows.
        per_file = named.where(F.col("spelling").isNotNull()).groupBy("spelling", "landed_at", "source_file").agg(
            F.count_if("bats").alias("balls_faced"),
            F.sum("runs").alias("total_runs"),
            F.count_if(F.col("runs") == 4).alias("total_fours"),
            F.count_if(F.col("runs") == 6).alias("total_sixes"),
        )
        seen = _merge(per_file.select(
            name_key("spelling").alias("name_key"), F.lit(None).cast("int").alias("player_id"), "spelling",
            F.struct("landed_at", "source_file").alias("first_seen"), *BATTING,
        ))
        if batch_id and batch_id % MERGE_EVERY == 0:
            seen = _merge(seen.unionByName(self._names(batch_id - 1)))
        changes = _batch_path(self.state_dir, batch_id)
        seen.write.mode("overwrite").parquet(changes)
        # Most batches name known players only, so new members are added to the stored changes afterwards.
        stored, members = self.spark.read.schema(seen.schema).parquet(changes), self._members(batch_id - 1)
        new = stored.select("name_key").join(members, "name_key", "left_anti").where(F.col("name_key") != F.lit("na"))
        if not new.isEmpty():
            new = dense_ids(new, "player_id", ["name_key"], start=members.agg(F.coalesce(F.max("player_id"), F.lit(0))).scalar())
            rest = {field.name: F.lit(None).cast(field.dataType) for field in stored.schema if field.name not in new.columns}
            new.withColumns(rest).write.mode("append").parquet(changes)
        _mark_complete(self.spark, self.state_dir, batch_id)

    def start(self, landing_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
        """Run ``apply`` on the landed ball files, ``files_per_batch`` at a time."""
        files = landed_files(self.spark, landing_dir, BALL_ROW_SCHEMA, files_per_batch=files_per_batch)
        writer = files.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint_dir)
        return _trigger(writer.queryName("player_sync"), available_now).start()

    def latest_batch(self) -> int | None:
        """Id of the last micro-batch whose changes are complete, or None before the first."""
        return _last_complete(self.spark, self.state_dir)

    def dimension(self, batch_id: int) -> DataFrame:
        """player_id, player_name, player_fullname, first_file after micro-batch ``batch_id``."""
        start = self.start_dim.select("player_id", "player_name", "player_fullname", F.lit(None).cast("string").alias("first_file"))
        added = self._names(batch_id).where(F.col("player_id").isNotNull())
        return start.unionByName(added.select(
            "player_id", F.col("spelling").alias("player_name"), F.col("spelling").alias("player_fullname"),
            F.col("first_seen.source_file").alias("first_file"),
        ))

    def batting(self, batch_id: int) -> DataFrame:
        """Career batting after micro-batch ``batch_id``: batsman_name, balls, runs, fours, sixes."""
        totals = self._names(batch_id).where("balls_faced > 0").select("name_key", *BATTING)
        players = self.dimension(batch_id).select(name_key("player_name").alias("name_key"), F.col("player_fullname").alias("batsman_name"))
        return totals.join(players, "name_key").select("batsman_name", *BATTING)
