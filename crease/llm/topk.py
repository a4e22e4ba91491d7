"""Exact nearest vectors by inner product, from a bit-sliced index.

Rows are dealt into blocks. Of each dimension the index keeps one bitmap per binary
digit, with one bit for each row of the block. A query's scores come from adding these
bitmaps, all rows at once: the upper digits of the components first, which give each
row's score to within a known width. The best rows are found from the most significant
digit of the sums downward; rows that the width leaves open are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.tables import stored
from crease.llm.vectors import as_matrix, whole_vectors

# Scores of vectors with up to 2,048 components below this fit a long.
MOST = 1 << 26
BLOCK_ROWS = 16_384
# Queries travel in groups, each of which meets every block once. Groups are small while there
# are few pairs of a group and a block to share out, and larger then, as each pair copies its block.
QUERIES_AT_ONCE, MOST_QUERIES_AT_ONCE = 128, 1_024
ENOUGH_PAIRS = 512
# The lowest digits of the components, which only the exact scores use.
LOW_DIGITS = 2


def _pack(bits: np.ndarray) -> np.ndarray:
    """Bitmaps over the last axis, in whole 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)])).view(np.uint64)


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class Slices:
    """The bitmaps of one block of vectors: ``maps[digit, dimension]`` for components less their ``least``."""

    def __init__(self, least: int, digits: int, size: int, maps: np.ndarray):
        self.least, self.digits, self.size, self.maps = least, digits, size, maps

    @classmethod
    def of(cls, x: np.ndarray) -> Slices:
        least = int(x.min())
        digits = max(1, int(x.max() - least).bit_length())
        return cls(least, digits, x.shape[1], np.stack([_pack(((x.T - least) >> d & 1).astype(bool)) for d in range(digits)]))

    @classmethod
    def read(cls, least: int, digits: int, size: int, data: bytes) -> Slices:
        return cls(least, digits, size, np.frombuffer(data, np.uint64).reshape(digits, size, -1))

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """The exact components of some rows."""
        bits = self.maps[:, :, rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)
        return np.tensordot(1 << np.arange(self.digits), bits.astype(np.int64), 1).T + self.least

    def weighted_sums(self, query: np.ndarray, low: int) -> list[np.ndarray]:
        """Digits of every row's score but for a constant, from components without their ``low`` lowest digits; lowest first.

        The query's components are written with digits 1 and -1, few of which are in use.
        For -1 the complement of a bitmap is added, so that nothing is ever taken away.
        """
        upper = self.maps[low:]
        half, sign = np.abs(query) >> 1, query < 0
        full = np.abs(query) + half
        digits = [(full & ~half, sign), (half & ~full, ~sign)]
        length = int(full.max()).bit_length()
        terms: list[list[np.ndarray]] = [[] for _ in range(length + len(upper))]
        for digit in range(length):
            for number, negative in digits:
                used = number >> digit & 1 == 1
                flip = np.where(negative[used], ~np.uint64(0), np.uint64(0))[:, None]
                for place, maps in enumerate(upper):
                    terms[digit + place].append(maps[used] ^ flip)
        sums = []
        while terms:
            found = [maps for maps in terms.pop(0) if len(maps)]
            column = np.concatenate(found) if found else np.zeros((1, self.maps.shape[2]), np.uint64)
            while len(column) > 1:
                # Three bitmaps become their sum here and a carry for the next digit.
                third = max(1, len(column) // 3)
                a, b, rest = column[:third], column[third : 2 * third], column[2 * third :]
                both = a ^ b
                if len(rest):
                    c, rest = rest[:third], rest[third:]
                    total, carry = both ^ c, a & b | both & c
                else:
                    total, carry = both, a & b
                if not terms:
                    terms.append([])
                terms[0].append(carry)
                column = np.concatenate([total, rest]) if len(rest) else total
            sums.append(column[0])
        return sums


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def rows_near_the_top(sums: list[np.ndarray], alive: np.ndarray, k: int, width: int) -> np.ndarray:
    """Rows of ``alive`` whose sum is at most ``width`` below the k-th greatest sum."""
    if _count(alive) <= k:
        return _places(alive)
    above, level, bound = np.zeros_like(alive), alive, 0
    for digit in reversed(range(len(sums))):
        ones = level & sums[digit]
        if _count(above | ones) >= k:
            level, bound = ones, bound | 1 << digit
        else:
            above, level = above | ones, level & ~sums[digit]
    bound = max(0, bound - width)
    above, level = np.zeros_like(alive), alive
    for digit in reversed(range(len(sums))):
        if bound >> digit & 1:
            level = level & sums[digit]
        else:
            above, level = above | level & sums[digit], level & ~sums[digit]
    return _places(above | level)


def best_rows(slices: Slices, ids: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of a block's k best rows for a query, whose own id takes no part; ties go to smaller ids."""
    low = min(LOW_DIGITS, slices.digits - 1)
    sums = slices.weighted_sums(query, low)
    # The digits left out can add up to this much, in units of the lowest digit that was added.
    width = -(-int(np.abs(query).sum()) * ((1 << low) - 1) >> low)
    rows = rows_near_the_top(sums, _pack(ids != query_id), k, width)
    scores = slices.vectors(rows) @ query
    best = np.lexsort((ids[rows], -scores))[:k]
    return ids[rows[best]], scores[best]


def nearest_by_product(table: DataFrame, queries: Column, k: int = 5, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``table`` with the greatest inner product for each row that satisfies ``queries``.

    Returns (query_id, rank, ``row_id``, score), all of them if a table has fewer rows.
    Vectors are taken as whole numbers (see ``whole_vectors``, which says what rows are
    left out), as are rows without an id. A query is compared with all rows of other ids;
    ties go to the smaller id, and repeated rows count each time. Other columns are not read.
    """
    rows = table.select(F.col(f"`{row_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("x"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = stored(whole_vectors(rows.where("id is not null"), "x", MOST).withColumn("row_no", F.monotonically_increasing_id()), "whole-vectors")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()

    def dealt(some: DataFrame, groups: int) -> DataFrame:
        return some.withColumn("part", F.pmod(F.xxhash64("row_no"), F.lit(max(1, groups))).cast("int"))

    def slice_block(block: pa.Table) -> pa.Table:
        slices = Slices.of(as_matrix(block["x"].combine_chunks()))
        return pa.table({
            "block": block["part"][:1].combine_chunks(), "ids": [block["id"].to_numpy().tobytes()], "least": [slices.least],
            "digits": pa.array([slices.digits], pa.int32()), "maps": [slices.maps.tobytes()],
        })

    def pack_queries(group: pa.Table) -> pa.Table:
        x = as_matrix(group["x"].combine_chunks())
        return pa.table({"asked": [group["id"].to_numpy().tobytes()], "vectors": [x.tobytes()], "size": pa.array([x.shape[1]], pa.int32())})

    blocks = -(-n // BLOCK_ROWS)
    groups = max(-(-asking // MOST_QUERIES_AT_ONCE), min(-(-asking // QUERIES_AT_ONCE), -(-ENOUGH_PAIRS // max(1, blocks))))
    index = dealt(rows, blocks).groupBy("part").applyInArrow(slice_block, "block int, ids binary, least long, digits int, maps binary")
    asked = dealt(rows.where("asks"), groups).groupBy("part").applyInArrow(pack_queries, "asked binary, vectors binary, size int")
    # Every group of queries meets every block once; both are few rows, each of bounded size.
    asked = stored(asked, "queries").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))))
    index = stored(index, "bit-slices")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                slices = Slices.read(pair["least"], pair["digits"], pair["size"], pair["maps"])
                ids, asked = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["asked"], np.int64)
                vectors = np.frombuffer(pair["vectors"], np.int64).reshape(len(asked), -1)
                found = [best_rows(slices, ids, query_id, query, k) for query_id, query in zip(asked.tolist(), vectors)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(asked, [len(f[0]) for f in found])),
                    pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found])),
                ], names=["query_id", "id", "score"])

    # The stored queries may look small, but not their copies for all blocks: these must not be broadcast.
    pairs = index.join(asked.hint("merge"), "block").select("ids", "least", "digits", "maps", "asked", "vectors", "size")
    pairs = pairs.repartition(max(1, blocks * groups))
    best = pairs.mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(row_id), "score")
