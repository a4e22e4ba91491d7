"""A lazy warehouse build over one landed feed.

``WarehouseBuild`` declares every layer as a DataFrame derived from the feed
tables; nothing runs until an output is read or written. Layers are cached as
Python attributes only (the same DataFrame object is reused), so a query that
needs several layers plans them once and Spark reuses identical exchanges.

Settings:

* ``rules="modular"`` with ``dims_from="clean"`` (the default): dimensions are
  built from repaired, clean rows.
* ``rules="modular"`` with ``dims_from="raw"``: dimensions come from the raw,
  unrepaired rows, as the separate dimension script of the source system did.
* ``rules="monolith"``: the alternative single-script rules (untrimmed members,
  seeded players, a missing city never matching a venue).

Small layers that several branches read (the kept match rows, the dimensions
and the match fact) are stored once as Parquet below the session's shared folder,
which also cuts their lineage. The optimizer knows the size of the stored files: it
broadcasts small dimensions to the fact joins and shuffles larger ones.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crease.plans import cleaning, current, marts, players, star
from crease.session import shared_root
from crease.sources import feed, raw
from crease.sources.schemas import LINE


class WarehouseBuild:
    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        rules: str = cleaning.MODULAR,
        dims_from: str = "clean",
        materialize: bool = True,
    ):
        if dims_from not in ("clean", "raw"):
            raise ValueError(f"dims_from must be 'clean' or 'raw', not {dims_from!r}")
        if rules == cleaning.MONOLITH and dims_from != "clean":
            raise ValueError("the monolith rules build dimensions from repaired rows only")
        self.spark = spark
        self.feed_dir = feed_dir
        self.rules = rules
        self.dims_from = dims_from
        self.materialize = materialize
        self.first_delivery = 1

    def use(self, **layers: DataFrame) -> None:
        """Replace layers by stored copies; layers not yet read are then derived from them.

        Call it in dependency order, right after storing a layer and before any
        later layer is read.
        """
        for name, df in layers.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"unknown layer {name!r}")
            self.__dict__[name] = df

    def keep(self, df: DataFrame) -> DataFrame:
        """Store a small, shared layer once.

        The stored files tell the optimizer its size, so it broadcasts the layer to a
        join only where that is small.
        """
        return self.store(df) if self.materialize else df

    def store(self, df: DataFrame) -> DataFrame:
        """A stored copy of ``df``."""
        path = f"{shared_root(self.spark)}/crease/layers/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # Raw layer -----------------------------------------------------------
    @cached_property
    def match_lines(self) -> DataFrame:
        return feed.match_lines(self.spark, self.feed_dir)

    @cached_property
    def ball_rows(self) -> DataFrame:
        return feed.ball_rows(self.spark, self.feed_dir)

    @cached_property
    def player_names(self) -> DataFrame:
        return feed.player_names(self.spark, self.feed_dir)

    @cached_property
    def raw_matches(self) -> DataFrame:
        """20 text fields + source_file, line_no, landed_at."""
        return raw.load_raw_matches(self.match_lines)

    @cached_property
    def raw_deliveries(self) -> DataFrame:
        """17 text fields + source_file, line_no, landed_at."""
        return raw.load_raw_deliveries(self.ball_rows)

    # Clean layer ---------------------------------------------------------
    @cached_property
    def repaired(self) -> DataFrame:
        return cleaning.repaired_matches(self.raw_matches)

    @cached_property
    def latest(self) -> DataFrame:
        return self.keep(cleaning.latest_matches(self.repaired))

    @cached_property
    def matches_clean(self) -> DataFrame:
        return cleaning.clean_matches(self.latest, self.rules)

    @cached_property
    def deliveries_clean(self) -> DataFrame:
        """Clean deliveries with the line each came from, by which they are numbered."""
        return cleaning.clean_deliveries(self.raw_deliveries, also=tuple(LINE))

    @cached_property
    def deliveries_numbered(self) -> DataFrame:
        """Clean deliveries with their id and the time they landed."""
        landed = cleaning.clean_deliveries(self.raw_deliveries, also=(*LINE, "landed_at"))
        return star.number_deliveries(landed, start=self.first_delivery - 1, keep=self.store)

    # The feed as it stands -----------------------------------------------
    @cached_property
    def current_deliveries(self) -> DataFrame:
        """One row per ball."""
        return current.current_deliveries(self.raw_deliveries)

    @cached_property
    def match_history(self) -> DataFrame:
        return current.match_history(self.repaired)

    @cached_property
    def player_spellings(self) -> DataFrame:
        """Every written player name with the registered one."""
        return self.keep(players.spellings_of_players(players.player_names(self.raw_matches, self.raw_deliveries)))

    # Dimensions ----------------------------------------------------------
    @cached_property
    def _dim_source(self) -> DataFrame:
        if self.rules == cleaning.MONOLITH:
            return self.latest
        return self.matches_clean if self.dims_from == "clean" else self.raw_matches

    @cached_property
    def dim_teams(self) -> DataFrame:
        if self.rules == cleaning.MONOLITH:
            return self.keep(star.dim_teams(self._dim_source, drop_na=False, trim=False))
        return self.keep(star.dim_teams(self._dim_source))

    @cached_property
    def dim_venues(self) -> DataFrame:
        if self.rules == cleaning.MONOLITH:
            return self.keep(star.dim_venues(self._dim_source, drop_na=False, trim=False, default_city=None))
        return self.keep(star.dim_venues(self._dim_source))

    @cached_property
    def dim_umpires(self) -> DataFrame:
        if self.rules == cleaning.MONOLITH:
            return self.keep(star.dim_umpires(self._dim_source, drop_na=False, trim=False))
        return self.keep(star.dim_umpires(self._dim_source))

    @cached_property
    def dim_players(self) -> DataFrame:
        """Players before the delivery sync."""
        if self.rules == cleaning.MONOLITH:
            return self.keep(star.dim_players_seeded(self.player_names))
        return self.keep(star.dim_players(self._dim_source))

    @cached_property
    def new_players(self) -> DataFrame:
        return star.sync_players(self.dim_players, self.deliveries_clean)

    @cached_property
    def players(self) -> DataFrame:
        """Players after the delivery sync."""
        return self.keep(self.dim_players.unionByName(self.new_players))

    # Facts ---------------------------------------------------------------
    @cached_property
    def matches_keyed(self) -> DataFrame:
        """Clean matches with names and resolved ids side by side."""
        default_city = None if self.rules == cleaning.MONOLITH else star.UNKNOWN_CITY
        return self.keep(star.key_matches(
            self.matches_clean, self.dim_teams, self.dim_venues,
            self.dim_players, self.dim_umpires, default_city,
        ))

    @cached_property
    def fact_matches(self) -> DataFrame:
        return star.fact_matches(self.matches_keyed)

    @cached_property
    def deliveries_keyed(self) -> DataFrame:
        """Clean deliveries with names and resolved ids side by side."""
        return star.key_deliveries(self.deliveries_clean, self.dim_teams, self.players)

    @cached_property
    def fact_deliveries(self) -> DataFrame:
        numbered = star.number_deliveries(self.deliveries_clean, keep=self.store)
        return star.fact_deliveries(star.key_deliveries(numbered, self.dim_teams, self.players))

    # Marts ---------------------------------------------------------------
    @cached_property
    def batting_mart(self) -> DataFrame:
        return marts.batting_mart(self.deliveries_clean, self.players)

    @cached_property
    def bowling_mart(self) -> DataFrame:
        return marts.bowling_mart(self.deliveries_clean, self.players)

    @cached_property
    def team_match_base(self) -> DataFrame:
        return marts.team_match_base(self.fact_matches, self.dim_teams)

    @cached_property
    def standings_mart(self) -> DataFrame:
        return marts.standings_mart(self.fact_matches, self.deliveries_clean, self.dim_teams)

    def check_dates(self) -> None:
        """Fail before anything is written when a date is not a real yyyy-MM-dd day."""
        bad = cleaning.bad_dates(self.latest).select("match_date").limit(1).collect()
        if bad:
            raise ValueError(f"unparseable match date: {bad[0][0]!r}")

