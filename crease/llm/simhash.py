"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints within three bits differ by at most one bit in one of their
halves. Each fingerprint is therefore filed under both halves and under every
half reached by setting one of its unset bits: of two halves one bit apart, the
one without the bit reaches the other. Fingerprints that meet under a key are
compared in full. Copies share a fingerprint and are linked once, and the
members of a key are joined by a spanning forest, never by all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.components import connected_components
from crease.llm.tables import append_from_text, stored

HASH_SEED = 42
MOST_BITS = 3
_BIT = np.arange(8, dtype=np.uint64)
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included; 0 without a word."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(HASH_SEED)), np.uint64, n)
    # Eight bits are counted at once, one in each byte; a byte holds the sum of up to 255.
    lanes = hashes[:, None] >> _BIT & _LANES
    sums = np.add.reduceat(lanes, np.arange(0, n, 255), axis=0)
    votes = sums.astype("<u8").view(np.uint8).reshape(len(sums), 8, 8).sum(axis=0, dtype=np.int64)  # [bit, byte]
    bits = (2 * votes > n).T.reshape(64)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint_texts(docs: DataFrame, text: str = "text", shingle_words: int = 3, keep_text: bool = True) -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a long) for every whole text; a null text counts as empty."""

    def compute(texts: list[str]) -> list[pa.Array]:
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return [pa.array(found.view(np.int64))]

    return append_from_text(docs, text, [T.StructField("fingerprint", T.LongType())], compute, keep_text)


def spanning_forest(prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Join distinct fingerprints (uint64) that are linked within ``most_bits``, each to the first of its group.

    A fingerprint leaves the search once it is reached, so groups of near copies
    take few comparisons, and memory stays in proportion to their number.
    """
    members, roots = [prints[:0]], [prints[:0]]
    left = prints
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = np.array([root])
        while len(queue) and len(left):
            step = max(1, (1 << 20) // len(left))
            near = (np.bitwise_count(queue[:step, None] ^ left) <= most_bits).any(axis=0)
            members.append(left[near])
            roots.append(np.full(len(members[-1]), root))
            queue, left = np.concatenate([queue[step:], members[-1]]), left[~near]
    return np.concatenate(members), np.concatenate(roots)


def _link_runs(most_bits: int):
    """Link the fingerprints of each run of equal keys in rows sorted by key."""

    def batch(members: list[np.ndarray], roots: list[np.ndarray]) -> pa.RecordBatch:
        a, b = (np.concatenate(x).view(np.int64) if x else np.empty(0, np.int64) for x in (members, roots))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, open_run = None, []
        for rows in batches:
            if not rows.num_rows:
                continue
            keys, prints = rows.column(0).to_numpy(), rows.column(1).to_numpy().view(np.uint64)
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            members, roots, start = [], [], 0
            if open_run and keys[0] == open_key:
                start = cuts[0] if len(cuts) else len(keys)
                open_run.append(prints[:start])
                if not len(cuts):
                    continue
            if open_run:
                a, b = spanning_forest(np.concatenate(open_run), most_bits)
                members.append(a), roots.append(b)
            bounds = np.concatenate([[start], cuts[cuts > start]])
            sizes = np.diff(bounds)
            two = bounds[:-1][sizes == 2]
            two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= most_bits]
            members.append(prints[two]), roots.append(prints[two + 1])
            for at, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                a, b = spanning_forest(prints[at : at + size], most_bits)
                members.append(a), roots.append(b)
            open_key, open_run = keys[-1], [prints[bounds[-1] :].copy()]
            yield batch(members, roots)
        if open_run:
            a, b = spanning_forest(np.concatenate(open_run), most_bits)
            yield batch([a], [b])

    return run


def link_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``prints`` within ``most_bits`` (0 to 3) of each other."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"halves within one bit find up to {MOST_BITS} differing bits, not {most_bits}")
    halves = F.array(F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32))
    half = prints.select("fingerprint", F.posexplode(halves).alias("side", "value"))
    ball = half.select("fingerprint", "side", "value", F.explode(F.array(F.lit(0), *[F.lit(1 << i) for i in range(32)])).alias("bit"))
    keys = ball.where("value & bit = 0").select(
        (F.col("side").cast("long") * (1 << 32) + F.col("value").bitwiseOR(F.col("bit"))).alias("key"), "fingerprint"
    )
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(_link_runs(most_bits), "a long, b long")


def near_duplicates(prints: DataFrame, doc_id: str = "doc_id", most_bits: int = MOST_BITS) -> DataFrame:
    """Group rows whose ``fingerprint`` is linked, over any number of steps, within ``most_bits``.

    Adds ``component_id``, the smallest id of the row's group (null if the group
    has no id), and ``first_copy``, true for exactly one row of each group: one
    with that id. All other columns stay; repeated rows and ids are allowed.
    """
    # Under these names columns of the input cannot clash with those of the work.
    held = {c: f"kept {i}" for i, c in enumerate(prints.columns) if c not in ("component_id", "first_copy")}
    rows = prints.select("fingerprint", F.col(f"`{doc_id}`").alias("id"), *[F.col(f"`{c}`").alias(name) for c, name in held.items() if c not in ("fingerprint", doc_id)])
    held |= {"fingerprint": "fingerprint", doc_id: "id"}
    rows = stored(rows.withColumn("row_no", F.monotonically_increasing_id()), "prints")
    first = F.min(F.struct(F.col("id").isNull().alias("lacks_id"), "id", "row_no")).alias("first")
    texts = stored(rows.groupBy("fingerprint").agg(first, F.count("*").alias("n")), "texts")
    nodes = connected_components(link_fingerprints(texts, most_bits))
    rooted = texts.join(nodes, texts.fingerprint == nodes.node, "left").withColumn("root", F.coalesce("component", "fingerprint"))
    groups = stored(rooted.groupBy("root").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1"), "groups")
    # Only fingerprints of groups are looked up; any other row is a group of its own.
    grouped = stored(rooted.select("fingerprint", "root").join(groups, "root").select("fingerprint", "first"), "grouped")
    return rows.join(grouped, "fingerprint", "left").select(
        *[F.col(f"`{name}`").alias(c) for c, name in held.items()],
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (F.col("first").isNull() | (F.col("first.row_no") == F.col("row_no"))).alias("first_copy"),
    )
