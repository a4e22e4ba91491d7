"""Helpers shared by the corpus operators: stored intermediate tables and document row keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.session import shared_root

CACHED_WORDS = 200_000
ROWS_AT_ONCE = 1_000


class WordCache(dict):
    """Results by word; when full, the older half makes room."""

    def __init__(self, compute: Callable, size: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.size, self.old = compute, size, {}

    def __missing__(self, word: str):
        found = self.old.get(word)
        if found is None:
            found = self.compute(word)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a corpus folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder of the session and read it back.

    This cuts the lineage, so a lost executor costs one table's tasks and not the
    whole job, and it gives the optimizer the true size for choosing joins.
    """
    path = f"{shared_root(df.sparkSession)}/crease-llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's identity; null ids and repeated ids with other texts keep apart."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def append_from_text(docs: DataFrame, text: str, fields: list[T.StructField], compute: Callable,
                     keep_text: bool = True) -> DataFrame:
    """Add ``fields``, computed from the text column batch by batch, after the columns of ``docs``.

    ``compute`` turns a list of texts (null: empty) into one Arrow array per field.
    Columns of the input that bear an added name give way to the new ones; without
    ``keep_text`` the text itself is left out of the result.
    """
    own = {f.name.lower() for f in fields} - {text.lower()}
    kept = [f for f in docs.schema.fields if f.name.lower() not in own]
    slim = docs.select(*[F.col(f"`{f.name}`") for f in kept])
    at = [f.name for f in kept].index(text)
    passed = [i for i in range(len(kept)) if i != at or (keep_text and text not in {f.name for f in fields})]
    schema = T.StructType([*[kept[i] for i in passed], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # Results can be larger than texts, so only some rows' are held at once.
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                added = compute([t or "" for t in batch.column(at).to_pylist()])
                yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in passed], *added], names=schema.names)

    return slim.mapInArrow(run, schema)
