"""The stored warehouse: Parquet tables and views below one root folder, published as a whole.

Every write goes to a new folder, ``<root>/<layer>/<table>/v-<time>``, and waits there. A
build is published by one small table below ``<root>/builds``, written last, that names the
folders of every table and the text of every view. Readers follow the newest complete one.
So they find all tables and views of one build, in any session that knows the root, and a
job stopped at any point leaves the published build as it was.

A table may consist of several folders: rows can be added, or some parts of a table
replaced, without writing the rest again. Reading a stored table back cuts the lineage of
the job that wrote it.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_ENTRY = "layer string, name string, part string, folder string, view string"
# A task that writes a table in parts keeps so many files open; its rows are sorted by part only if there are more.
OPEN_FILES = 64
# Folders written by this process, the only ones it may remove.
_made: set[str] = set()


@dataclass(frozen=True)
class Build:
    """What one published build consists of. A reader that keeps it stays with this build."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[tuple[str, str], list[tuple[str, str]]]  # (part, folder) pairs; part is "" in a table without parts
    views: dict[str, str]

    def folders(self, layer: str, name: str) -> list[str]:
        if (layer, name) not in self.tables:
            raise FileNotFoundError(f"no published table {layer}.{name}")
        return [folder for _, folder in self.tables[layer, name]]

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.folders(layer, name))

    def source(self, layer: str, name: str) -> str:
        """The table as it stands in SQL text: its files, which no later build changes."""
        below = [folder.removeprefix(f"{self.root}/") for folder in self.folders(layer, name)]
        return f"parquet.`{self.root}/{below[0] if len(below) == 1 else '{' + ','.join(below) + '}'}`"

    def view_sql(self, name: str) -> str:
        """The query of a view over the tables of this build."""
        return self.views[name].format(**{table: self.source(layer, table) for layer, table in self.tables if layer == "silver"})

    def view(self, name: str) -> DataFrame:
        return self.spark.sql(self.view_sql(name))


class WarehouseStore:
    """Paths, catalog names and write modes of one warehouse. One job at a time may write to it."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "crease"):
        if not _NAME.match(prefix):
            raise ValueError(f"invalid database prefix {prefix!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._tables: dict[tuple[str, str], list[tuple[str, str]]] = {}
        self._views: dict[str, str] = {}
        self._written: dict[tuple[str, str], tuple[str, StructType]] = {}
        self._known: Build | None = None

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}_{layer}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _found(self, pattern: str) -> list[str]:
        """Paths below the root that match ``pattern``, without the root."""
        files = self._files()
        above = str(files.makeQualified(self._path(self.root)).toString()) + "/"
        return sorted(str(f.getPath().toString()).removeprefix(above) for f in files.globStatus(self._path(f"{self.root}/{pattern}")) or [])

    # Reading -------------------------------------------------------------
    def published(self) -> Build:
        """The newest build that is published whole; one without tables before the first."""
        complete = self._found("builds/b-*/_SUCCESS")
        if not complete:
            return Build(self.spark, self.root, 0, {}, {})
        folder = complete[-1].removesuffix("/_SUCCESS")
        number = int(folder.rsplit("b-", 1)[1])
        if self._known is None or self._known.number != number:
            tables: dict[tuple[str, str], list[tuple[str, str]]] = {}
            views = {}
            for row in self.spark.read.schema(_ENTRY).json(f"{self.root}/{folder}").orderBy("layer", "name", "part", "folder").collect():
                if row.view is None:
                    tables.setdefault((row.layer, row.name), []).append((row.part, f"{self.root}/{row.folder}"))
                else:
                    views[row.name] = row.view
            self._known = Build(self.spark, self.root, number, tables, views)
        return self._known

    def read(self, layer: str, name: str) -> DataFrame:
        """A table of the published build."""
        return self.published().read(layer, name)

    # Writing -------------------------------------------------------------
    def _contents(self, layer: str, name: str) -> list[tuple[str, str]]:
        """A table's contents after the next switch."""
        return self._tables[layer, name] if (layer, name) in self._tables else self.published().tables.get((layer, name), [])

    def _store(self, df: DataFrame, layer: str, name: str, by: str | None) -> list[tuple[str, str]]:
        self.database(layer)
        if not _NAME.match(name):
            raise ValueError(f"invalid table name {name!r}")
        version = f"{layer}/{name}/v-{time.time_ns():020d}"
        _made.add(f"{self.root}/{version}")
        self._written[layer, name] = f"{self.root}/{version}", df.schema
        if by is None:
            df.write.parquet(f"{self.root}/{version}")
            return [("", f"{self.root}/{version}")]
        setting = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(setting, None)
        self.spark.conf.set(setting, OPEN_FILES)
        try:
            df.write.partitionBy(by).parquet(f"{self.root}/{version}")
        finally:
            self.spark.conf.set(setting, before) if before else self.spark.conf.unset(setting)
        parts = [path.rsplit("/", 1)[1] for path in self._found(f"{version}/{by}=*")]
        return [(part.removeprefix(f"{by}="), f"{self.root}/{version}/{part}") for part in parts]

    def _change(self, layer: str, name: str, kept: list[tuple[str, str]], new: list[tuple[str, str]], schema, switch: bool) -> DataFrame:
        self._tables[layer, name] = kept + new
        if switch:
            self.switch_tables()
        paths = [folder for _, folder in kept + new]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, layer: str, name: str, switch: bool = True, by: str | None = None) -> DataFrame:
        """Store ``df`` as the new contents of a table, in parts by the column ``by``, and return the stored copy.

        Without ``switch`` readers keep the old contents until ``switch_tables``. The column
        ``by`` names the parts and is not stored.
        """
        stored = df.drop(by).schema if by else df.schema
        return self._change(layer, name, [], self._store(df, layer, name, by), stored, switch)

    def append(self, df: DataFrame, layer: str, name: str, switch: bool = False, by: str | None = None) -> DataFrame:
        """Add rows to a table after the next switch; all of its rows are returned, and none written again."""
        stored = df.drop(by).schema if by else df.schema
        return self._change(layer, name, self._contents(layer, name), self._store(df, layer, name, by), stored, switch)

    def replace_parts(self, df: DataFrame, layer: str, name: str, by: str, parts: set[str]) -> DataFrame:
        """Put ``df`` in the place of some parts of a table after the next switch; other parts are not touched."""
        kept = [piece for piece in self._contents(layer, name) if piece[0] not in parts]
        return self._change(layer, name, kept, self._store(df, layer, name, by), df.drop(by).schema, switch=False)

    def read_next_parts(self, layer: str, name: str, parts: set[str]) -> DataFrame:
        """Some parts of a table as they will be after the next switch."""
        return self.spark.read.parquet(*[folder for part, folder in self._contents(layer, name) if part in parts])

    def last_written(self, layer: str, name: str, by: str) -> DataFrame:
        """The rows that this store last wrote to a table, with the part of each and without what was there before."""
        folder, schema = self._written[layer, name]
        return self.spark.read.schema(schema).parquet(folder)

    def drop(self, layer: str, name: str) -> None:
        """Leave a table out of the next build, if it is there."""
        if (layer, name) in self.published().tables or (layer, name) in self._tables:
            self._tables[layer, name] = []

    def set_view(self, name: str, select_sql: str) -> str:
        """Define a gold view from the next switch on; ``{table}`` stands for a silver table. Returns its catalog name."""
        if not _NAME.match(name):
            raise ValueError(f"invalid view name {name!r}")
        self._views[name] = select_sql
        return self.table_name("gold", name)

    def switch_tables(self) -> Build:
        """Publish every table and view written since the last switch, together with all others as they are."""
        before = self.published()
        tables, views = {**before.tables, **self._tables}, {**before.views, **self._views}
        rows = [(layer, name, part, folder.removeprefix(f"{self.root}/"), None) for (layer, name), pieces in tables.items() for part, folder in pieces]
        rows += [("gold", name, "", None, text) for name, text in views.items()]
        # A stopped switch may have left a folder with the next number.
        begun = [int(path.rsplit("b-", 1)[1]) for path in self._found("builds/b-*")]
        folder = f"{self.root}/builds/b-{max(begun, default=0) + 1:012d}"
        _made.add(folder)
        self.spark.createDataFrame(rows, _ENTRY).coalesce(1).write.json(folder)
        changed = set(self._tables)
        self._tables, self._views = {}, {}
        self.attach(changed)
        return self.published()

    def attach(self, tables: set[tuple[str, str]] | None = None) -> dict[str, str]:
        """List the published tables (or some of them) and all views in the catalog of this session; names of the views.

        Each becomes a view over the files of one build, so none ever mixes two.
        """
        build = self.published()
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        for layer, name in build.tables if tables is None else tables:
            if (layer, name) not in build.tables:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.table_name(layer, name)}")
                continue
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(layer, name)} AS SELECT * FROM {build.source(layer, name)}")
        for name in build.views:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name('gold', name)} AS {build.view_sql(name)}")
        return {name: self.table_name("gold", name) for name in build.views}

    # Clean-up ------------------------------------------------------------
    def replaced(self) -> list[str]:
        """Folders that neither the published build nor the next one needs, unfinished ones included."""
        build = self.published()
        needed = {folder for pieces in [*build.tables.values(), *self._tables.values()] for _, folder in pieces}
        needed.add(f"{self.root}/builds/b-{build.number:012d}")
        versions = [f"{self.root}/{path}" for pattern in ("*/*/v-*", "builds/b-*") for path in self._found(pattern)]
        return [version for version in versions if not any(folder == version or folder.startswith(version + "/") for folder in needed)]

    def remove_replaced(self, older_than: float = 86_400.0) -> list[str]:
        """Remove replaced folders that this process wrote at least ``older_than`` seconds ago; returns them.

        Queries still running on an older build need its files, so the age must exceed their
        time. What other processes wrote is only listed, by ``replaced``.
        """
        removed = []
        for folder in self.replaced():
            written = self._files().getFileStatus(self._path(folder)).getModificationTime() / 1000
            if folder in _made and time.time() - written >= older_than:
                self._files().delete(self._path(folder), True)
                removed.append(folder)
        return removed
