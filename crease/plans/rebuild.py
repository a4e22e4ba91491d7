"""Full rebuilds and reloads of the stored warehouse.

The rebuild runs the layers in dependency order and stores each one before the
next reads it back, so every stage starts from a short lineage. It is published as a
whole when all tables are complete. Every write replaces its table whole; the
player sync appends only members that are not there yet. A second run, or one
resumed after a stop, therefore leaves identical tables.

An update adds what has landed since to a stored warehouse. Deliveries are stored in
parts by the time they landed, so new ones are added beside the old, and old facts are
written again only in parts where a name has gained its member.

The three marts are published as views over the stored star schema: they are
plain SQL and are planned on every read over the tables of the published build. Rates
are rounded half away from zero on their exact value, in integers.

A warehouse stored with ``summed`` also keeps the sums of its delivery facts, per part, for
each batter, bowler and innings. Its marts read these and no ball. An update adds the sums
of what is new, so neither writing nor reading them grows with the balls stored before.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import name_key
from crease.operators import new_members, null_counts, require_empty
from crease.plans import cleaning, quality, star
from crease.plans.build import WarehouseBuild
from crease.session import shared_root
from crease.sources.schemas import FACT_DELIVERY_COLUMNS, PLAYER_ROLES
from crease.sources.store import Build, WarehouseStore

# What the marts need of the deliveries, read from the balls or from their stored sums.
FROM_BALLS = {
    "batters": """SELECT batter_id, count(*) AS balls_faced, sum(batsman_runs) AS total_runs,
             count_if(batsman_runs = 4) AS total_fours, count_if(batsman_runs = 6) AS total_sixes
      FROM {fact_deliveries}
      WHERE batter_id IS NOT NULL
      GROUP BY batter_id""",
    "bowlers": """SELECT bowler_id, count(*) AS balls_bowled, sum(total_runs) AS total, sum(extra_runs) AS extras,
             sum(is_wicket) AS total_wickets
      FROM {fact_deliveries}
      WHERE bowler_id IS NOT NULL
      GROUP BY bowler_id""",
    "innings": """SELECT match_id, batting_team_id, sum(total_runs) AS runs
  FROM {fact_deliveries}
  GROUP BY match_id, batting_team_id""",
}
FROM_SUMS = {
    "batters": """SELECT member_id AS batter_id, sum(balls) AS balls_faced, sum(batsman_runs) AS total_runs,
             sum(fours) AS total_fours, sum(sixes) AS total_sixes
      FROM {delivery_sums}
      WHERE role = 'batter'
      GROUP BY member_id""",
    "bowlers": """SELECT member_id AS bowler_id, sum(balls) AS balls_bowled, sum(total_runs) AS total, sum(extra_runs) AS extras,
             sum(wickets) AS total_wickets
      FROM {delivery_sums}
      WHERE role = 'bowler'
      GROUP BY member_id""",
    "innings": """SELECT match_id, member_id AS batting_team_id, sum(total_runs) AS runs
  FROM {delivery_sums}
  WHERE role = 'batting_team'
  GROUP BY match_id, member_id""",
}


def _mart_views(source: dict[str, str]) -> dict[str, str]:
    """SQL of the three marts over one form of the deliveries; names in braces stand for stored tables."""
    batting = f"""
SELECT p.player_id, p.player_fullname AS batsman_name, d.balls_faced, d.total_runs,
       CAST(sign(d.total_runs) * ((abs(d.total_runs) * 20000 + d.balls_faced) div (2 * d.balls_faced)) AS DOUBLE) / 100
         AS strike_rate,
       d.total_fours, d.total_sixes
FROM ({source["batters"]}) d
JOIN {{dim_players}} p ON d.batter_id = p.player_id
"""
    bowling = f"""
SELECT p.player_id, p.player_fullname AS bowler_name, d.balls_bowled,
       CAST((d.balls_bowled * 20 + 6) div 12 AS DOUBLE) / 10 AS overs_bowled,
       d.total - d.extras AS runs_conceded, d.total_wickets,
       CAST(sign(d.total - d.extras) * ((abs(d.total - d.extras) * 1200 + d.balls_bowled) div (2 * d.balls_bowled)) AS DOUBLE) / 100
         AS economy_rate
FROM ({source["bowlers"]}) d
JOIN {{dim_players}} p ON d.bowler_id = p.player_id
WHERE d.balls_bowled >= 6
"""
    standings = f"""
WITH sides AS (
  SELECT m.match_id, year(m.match_date) AS match_year, m.winner_id, m.toss_winner_id, s.team_id
  FROM {{fact_matches}} m
  LATERAL VIEW explode(array_distinct(array(m.team1_id, m.team2_id))) s AS team_id
  WHERE s.team_id IS NOT NULL
),
results AS (
  SELECT t.team_id, t.team_name, s.match_year,
         count(s.match_id) AS total_matches_played,
         CAST(sum(CASE WHEN s.winner_id = t.team_id THEN 1 ELSE 0 END) AS BIGINT) AS total_wins,
         CAST(sum(CASE WHEN s.toss_winner_id = t.team_id THEN 1 ELSE 0 END) AS BIGINT) AS toss_wins
  FROM sides s JOIN {{dim_teams}} t ON s.team_id = t.team_id
  GROUP BY t.team_id, t.team_name, s.match_year
),
per_match AS ({source["innings"]}),
runs AS (
  SELECT p.batting_team_id, year(m.match_date) AS match_year, sum(p.runs) AS total_runs
  FROM per_match p JOIN {{fact_matches}} m ON p.match_id = m.match_id
  GROUP BY p.batting_team_id, year(m.match_date)
)
SELECT r.team_name, r.match_year, r.total_matches_played, r.total_wins, r.toss_wins,
       coalesce(u.total_runs, 0) AS total_runs_this_year
FROM results r
LEFT JOIN runs u ON r.team_id = u.batting_team_id AND r.match_year = u.match_year
"""
    return {"mart_batsman_performance": batting, "mart_bowler_performance": bowling, "mart_team_standings": standings}


MART_VIEWS = _mart_views(FROM_BALLS)
SUMMED_VIEWS = _mart_views(FROM_SUMS)

DIMENSIONS = ["dim_teams", "dim_venues", "dim_players", "dim_umpires"]
STAR_SCHEMA = ["matches_clean", "deliveries_clean", *DIMENSIONS, "fact_matches", "fact_deliveries"]
# Deliveries and their facts are stored in one part for each year of landing; "yyyy-MM" suits feeds of many terabytes.
PART, PART_FORMAT = "landed", "yyyy"


def default_store(spark: SparkSession, feed_dir: str, name: str = "warehouse", prefix: str = "crease") -> WarehouseStore:
    """A store for ``feed_dir`` below the session's shared folder, one per feed and purpose."""
    digest = hashlib.sha1(feed_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    # Databases are named by feed as well, so no view can mix the tables of two feeds.
    return WarehouseStore(spark, f"{shared_root(spark)}/crease/{name}-{digest}", prefix=f"{prefix}_{digest}")


def row_counts(pairs: list[tuple[str, DataFrame]], name_col: str = "table_name") -> DataFrame:
    """(name, row_count) rows, one count job per table, unioned lazily."""
    out = None
    for name, df in pairs:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_col), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def publish_marts(store: WarehouseStore) -> dict[str, str]:
    """Replace the three mart views over the stored star schema; returns view name -> catalog name."""
    set_marts(store, summed=("silver", "delivery_sums") in store.published().tables)
    store.switch_tables()
    return {name: store.table_name("gold", name) for name in MART_VIEWS}


def set_marts(store: WarehouseStore, summed: bool = False) -> None:
    """Define the three mart views from the next switch on, over the facts or over their stored sums."""
    for name, sql in (SUMMED_VIEWS if summed else MART_VIEWS).items():
        store.set_view(name, sql)


def delivery_sums(facts: DataFrame) -> DataFrame:
    """Sums of delivery facts for each part and batter, bowler, or batting team of a match.

    Only teams keep the match and rows without a member: standings need the year of the
    match, and count no runs of unknown players.
    """
    no_match = F.lit(None).cast("int")
    roles = [("batter", "batter_id", no_match), ("bowler", "bowler_id", no_match), ("batting_team", "batting_team_id", F.col("match_id"))]
    each = F.inline(F.array(*[F.struct(F.lit(role).alias("role"), F.col(member).alias("member_id"), match.alias("match_id")) for role, member, match in roles]))
    rows = facts.select(PART, each, "batsman_runs", "extra_runs", "total_runs", "is_wicket").where("member_id IS NOT NULL OR role = 'batting_team'")
    return rows.groupBy(PART, "role", "member_id", "match_id").agg(
        F.count("*").alias("balls"), *[F.sum(c).alias(c) for c in ("batsman_runs", "extra_runs", "total_runs")],
        F.sum("is_wicket").alias("wickets"), F.count_if(F.col("batsman_runs") == 4).alias("fours"), F.count_if(F.col("batsman_runs") == 6).alias("sixes"),
    )


def in_parts(deliveries: DataFrame) -> DataFrame:
    """Deliveries with the part they are stored in, by the time they landed."""
    return deliveries.withColumn(PART, F.date_format("landed_at", PART_FORMAT))


def store_star_schema(build: WarehouseBuild, store: WarehouseStore) -> dict[str, DataFrame]:
    """Store the clean tables, dimensions and both facts of ``build``, in dependency order.

    ``matches_kept`` has the repaired match rows that the clean ones come from; updates compare new rows with them.
    """
    build.use(latest=store.write(build.latest, "silver", "matches_kept", switch=False))
    mc = store.write(build.matches_clean, "silver", "matches_clean", switch=False)
    dc = store.write(in_parts(build.deliveries_numbered), "silver", "deliveries_clean", switch=False, by=PART)
    build.use(matches_clean=mc, deliveries_clean=dc, deliveries_numbered=dc)
    tables = {"matches_clean": mc, "deliveries_clean": dc}
    for dim in DIMENSIONS:
        tables[dim] = store.write(getattr(build, dim), "silver", dim, switch=False)
        build.use(**{dim: tables[dim]})
    tables["fact_matches"] = store.write(build.fact_matches, "silver", "fact_matches", switch=False)
    build.use(fact_matches=tables["fact_matches"])
    # Match players are resolved above, before the deliveries add players.
    tables["dim_players"] = store.append(build.new_players, "silver", "dim_players")
    build.use(players=tables["dim_players"])
    tables["fact_deliveries"] = store.write(facts_in_parts(build, dc), "silver", "fact_deliveries", switch=False, by=PART)
    return tables


def facts_in_parts(build: WarehouseBuild, deliveries: DataFrame) -> DataFrame:
    """Delivery facts of stored, numbered deliveries, with the part of each."""
    keyed = star.key_deliveries(in_parts(deliveries), build.dim_teams, build.players)
    return keyed.select(*FACT_DELIVERY_COLUMNS, PART)


def store_fact(build: WarehouseBuild, store: WarehouseStore, fact: str) -> DataFrame:
    """Store one fact ("fact_matches" or "fact_deliveries") with the dimensions it refers to; returns the stored fact."""
    build.use(matches_clean=store.write(build.matches_clean, "silver", "matches_clean", switch=False))
    of_deliveries = fact == "fact_deliveries"
    for dim in ("dim_teams", "dim_players") if of_deliveries else DIMENSIONS:
        build.use(**{dim: store.write(getattr(build, dim), "silver", dim, switch=False)})
    if of_deliveries:
        build.use(players=store.append(build.new_players, "silver", "dim_players"))
    stored = store.write(getattr(build, fact), "silver", fact, switch=False)
    store.switch_tables()
    return stored


def require_match_keys(matches_clean: DataFrame) -> None:
    """Raise if a match id is missing or repeated."""
    require_empty(null_counts(matches_clean, "matches_clean", ["id"]).where("null_count > 0"), "missing match ids")
    require_empty(quality.match_key_violations(matches_clean), "repeated match ids")


def rebuild_warehouse(spark: SparkSession, feed_dir: str, store: WarehouseStore, strict: bool = False, summed: bool = False) -> DataFrame:
    """Rebuild raw, clean, star and mart layers from the feed; (table_name, row_count) per table.

    Readers see the old tables until all new ones are complete. A ``strict`` rebuild
    raises before it writes anything if a match id is missing or repeated. With ``summed``
    the marts read stored sums in place of balls.
    """
    if strict:
        require_match_keys(WarehouseBuild(spark, feed_dir, materialize=False).matches_clean)
    store_warehouse(WarehouseBuild(spark, feed_dir, materialize=False), store, summed)
    return published_counts(store.switch_tables())


def published_counts(build: Build) -> DataFrame:
    """(table_name, row_count) of every table and mart of one published build."""
    tables = [("bronze_matches", build.read("bronze", "matches")), ("bronze_deliveries", build.read("bronze", "deliveries"))]
    tables += [(name, build.read("silver", name)) for name in STAR_SCHEMA]
    return row_counts([*tables, *[(name, build.view(name)) for name in MART_VIEWS]])


def store_warehouse(build: WarehouseBuild, store: WarehouseStore, summed: bool = False) -> None:
    """Store every layer of ``build`` and define the marts, all for the next switch."""
    bm = store.write(build.raw_matches, "bronze", "matches", switch=False)
    bd = store.write(build.raw_deliveries, "bronze", "deliveries", switch=False)
    build.use(raw_matches=bm, raw_deliveries=bd)
    store_star_schema(build, store)
    if summed:
        store.write(delivery_sums(store.last_written("silver", "fact_deliveries", PART)), "silver", "delivery_sums", switch=False, by=PART)
    else:
        store.drop("silver", "delivery_sums")
    set_marts(store, summed)


def _gained(store: WarehouseStore, names: DataFrame, roles: list[str]) -> set[str]:
    """Parts of the stored deliveries where one of the ``roles`` bears one of the new members' names."""
    if names.isEmpty():
        return set()
    stored = in_parts(store.read("silver", "deliveries_clean"))
    named = stored.select(PART, F.explode(F.array(*[name_key(role) for role in roles])).alias("key"))
    found = named.join(names.select(name_key(names.columns[1]).alias("key")), "key", "left_semi")
    return {row[0] for row in found.select(PART).distinct().collect()}


def update_warehouse(build: WarehouseBuild, store: WarehouseStore) -> dict[str, DataFrame]:
    """Add what has landed in the feed of ``build`` since a warehouse was stored; the stored tables.

    Files land whole, so everything later than the latest stored row is new. Stored members
    and deliveries keep their ids, and new ones follow. The match tables, with one row for
    some two hundred balls, are written anew, as a re-sent match can change any row. New
    deliveries are added, and old facts written again only in parts where a name that had no
    member has one now. Readers see the old tables until all new ones are complete. An
    update without new rows changes nothing.
    """
    before = store.published()
    kept, deliveries = before.read("silver", "matches_kept"), before.read("silver", "deliveries_clean")
    seen = [table.agg(F.max("landed_at")).first()[0] for table in (kept, deliveries)]
    lines, balls = (table.where(f"landed_at > timestamp_ntz'{at}'") if at else table for table, at in zip((build.match_lines, build.ball_rows), seen))
    build.use(match_lines=lines, ball_rows=balls)
    if lines.isEmpty() and balls.isEmpty():
        return {name: before.read("silver", name) for name in STAR_SCHEMA}
    for name, rows in (("matches", build.raw_matches), ("deliveries", build.raw_deliveries)):
        if ("bronze", name) in before.tables:
            store.append(rows, "bronze", name)

    build.use(latest=store.write(cleaning.latest_matches(kept.unionByName(build.repaired)), "silver", "matches_kept", switch=False))
    build.use(matches_clean=store.write(build.matches_clean, "silver", "matches_clean", switch=False))
    added = {}
    for dim in DIMENSIONS:
        stored = before.read("silver", dim)
        added[dim] = build.keep(new_members(stored, getattr(build, dim)))
        build.use(**{dim: stored if added[dim].isEmpty() else store.append(added[dim], "silver", dim)})
    build.use(fact_matches=store.write(build.fact_matches, "silver", "fact_matches", switch=False))

    last = deliveries.agg(F.coalesce(F.max("delivery_id"), F.lit(0))).first()[0]
    build.first_delivery = last + 1
    store.append(in_parts(build.deliveries_numbered), "silver", "deliveries_clean", by=PART)
    new = store.last_written("silver", "deliveries_clean", PART)
    build.use(deliveries_clean=new)
    players = build.keep(build.new_players)
    build.use(players=build.dim_players if players.isEmpty() else store.append(players, "silver", "dim_players"))
    store.append(facts_in_parts(build, new), "silver", "fact_deliveries", by=PART)
    summed = ("silver", "delivery_sums") in before.tables
    if summed:
        store.append(delivery_sums(store.last_written("silver", "fact_deliveries", PART)), "silver", "delivery_sums", by=PART)
    # Every name in stored deliveries has its player but for NA, which a padded award can make a member.
    parts = _gained(store, added["dim_teams"], ["batting_team", "bowling_team"])
    parts |= _gained(store, added["dim_players"].where(name_key("player_name") == "na"), PLAYER_ROLES)
    if parts:
        again = store.read_next_parts("silver", "deliveries_clean", parts)
        store.replace_parts(facts_in_parts(build, again), "silver", "fact_deliveries", by=PART, parts=parts)
        if summed:
            store.replace_parts(delivery_sums(store.last_written("silver", "fact_deliveries", PART)), "silver", "delivery_sums", by=PART, parts=parts)
    after = store.switch_tables()
    return {name: after.read("silver", name) for name in STAR_SCHEMA}


def load_matches(build: WarehouseBuild, store: WarehouseStore, quarantine: bool = True) -> DataFrame:
    """Load the matches that keep the declared keys and dates; (id, match_id, status) of every row.

    The strict match table and fact hold the loaded rows, ``matches_quarantine`` the
    others. Without ``quarantine`` any offending row raises before a table is written.
    """
    judged = build.keep(quality.judged_matches(build.latest))
    offending = judged.where("status != 'loaded'")
    if not quarantine:
        require_empty(offending, "match rows against the keys or dates")
    store.write(offending, "silver", "matches_quarantine", switch=False)
    build.use(matches_clean=judged.where("status = 'loaded'").drop("raw_id", "status"))
    store_fact(build, store, "fact_matches")
    return judged.select(F.col("raw_id").alias("id"), F.col("id").alias("match_id"), "status")


def mart_view_counts(spark: SparkSession, store: WarehouseStore) -> DataFrame:
    """(view_name, row_count) of the published mart views, read through the views."""
    views = publish_marts(store)
    return row_counts([(name, spark.table(full)) for name, full in views.items()], "view_name")


def reload_clean_tables(spark: SparkSession, feed_dir: str, store: WarehouseStore, times: int = 2) -> DataFrame:
    """Reload matches_clean and deliveries_clean ``times`` times; counts after the last reload.

    Each reload replaces the table whole, so an interrupted earlier reload
    leaves nothing behind once a later one completes.
    """
    build = WarehouseBuild(spark, feed_dir, materialize=False)
    stored: dict[str, DataFrame] = {}
    for _ in range(times):
        stored["matches_clean"] = store.write(build.matches_clean, "silver", "matches_clean")
        stored["deliveries_clean"] = store.write(build.deliveries_clean, "silver", "deliveries_clean")
    return row_counts(list(stored.items()))


def rebuild_monolith(spark: SparkSession, feed_dir: str, store: WarehouseStore) -> DataFrame:
    """Rebuild the clean layer by the alternative single-script rules; counts per table.

    Fails before writing anything when a non-null date is not a real yyyy-MM-dd day.
    """
    build = WarehouseBuild(spark, feed_dir, rules=cleaning.MONOLITH, materialize=False)
    build.check_dates()
    tables = store_star_schema(build, store)
    store.switch_tables()
    names = ["matches_clean", *DIMENSIONS, "fact_matches", "fact_deliveries"]
    return row_counts([(n, tables[n]) for n in names])
