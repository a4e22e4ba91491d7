"""Score texts with a backoff language model learnt from the corpus itself.

A word is weighed by the word before it if the corpus has the pair at least
``min_pairs`` times, and else by the failure weight of the word before and its own
frequency. Pairs are smoothed by absolute discounting; single words by adding a half
to every count.

The model has two parts. Words and pairs with ``MIN_SHARE`` of all tokens are the
states and arcs of a weighted automaton, which so has at most 1 / MIN_SHARE of each
however large the corpus is, and fits each executor. It reads a text in one pass from
left to right and lists the rarer words and the pairs without an arc. Those are weighed
by stored tables, which are joined by hash; as none of them is frequent, these joins
have no hot keys. Most pairs of a text are not in the model at all. A filter of fixed size
tells nearly all of these apart beforehand, so that they are not looked up. Nor are the
most frequent of the stored pairs, ``HELD_PAIRS`` at most, which each worker holds itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.tables import stored

MIN_SHARE = 2e-6
DISCOUNT = 0.75
MIN_PAIRS = 2
HASH_SEED = 42
# Bits of the filter of known pairs. A larger model fills it more, which costs lookups but changes no score.
FILTER_BITS = 1 << 27
FILTER_PART = 1 << 15
# Weights of stored pairs that each worker holds, 16 bytes each. The others are joined, which changes no score.
HELD_PAIRS = 4_000_000
# Counts leave a Python worker once this many different words or pairs are held.
HELD_COUNTS = 200_000
EDGE = 0  # the state before the first word, and the end of a text as a token; also its hash


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; the end, which counts as a token, is left to the caller."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _hashes(words: list[bytes]) -> np.ndarray:
    """Hashes of the words of a text, between its two edges."""
    return np.fromiter((EDGE, *[xxhash.xxh64_intdigest(word, HASH_SEED) for word in words], EDGE), np.uint64, len(words) + 2)


def _pair_keys(hashes: np.ndarray) -> np.ndarray:
    """A key of each two neighbours; ``_pair_key`` is the same for columns."""
    return _keys_of(hashes[:-1], hashes[1:])


def _keys_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first ^ (second << np.uint64(1) | second >> np.uint64(63))


def _pair_key(first: str, second: str) -> Column:
    return F.col(first).bitwiseXOR(F.shiftleft(second, 1).bitwiseOR(F.shiftrightunsigned(second, 63)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counts: Counter = Counter()
    for rows in batches:
        for text in rows.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > HELD_COUNTS:
                yield batch(counts)
                counts = Counter()
    yield batch(counts)


class Automaton:
    """States, arcs and weights for the frequent words of a corpus.

    ``words`` and ``counts`` list the frequent words, ``arcs`` and ``pairs`` the
    packed pairs of word numbers (from 1; 0 is the edge of a text) and their counts.
    ``others`` has for each state the discounted counts of its pairs without an arc.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, arcs: np.ndarray, pairs: np.ndarray, texts: int, total: int, types: int,
                 others: np.ndarray | float = 0.0):
        self.size = len(words) + 1
        self.numbers = {word: i for i, word in enumerate(words, start=1)}
        seen = np.concatenate([[texts], counts]).astype(float)
        scale = total + 0.5 * (types + 1)
        single = (seen + 0.5) / scale
        state, word = arcs // self.size, arcs % self.size
        own = (pairs - DISCOUNT) / seen[state]
        rest = 1 - np.bincount(state, own, self.size) - others / np.maximum(seen, 1)
        self.arcs = dict(zip(arcs.tolist(), np.log10(own + rest[state] * single[word]).tolist()))
        self.single = np.log10(single).tolist()
        self.failure = np.log10(np.maximum(rest, 1e-300)).tolist()

    def score(self, words: list[bytes]) -> tuple[float, float, list[int], list[int]]:
        """Log10 probability of a text but for what the tables add, the same by single words, and what to look up there.

        That is the places of rare words, and the places of words that no arc joins to the
        word before (the end of the text has the last place).
        """
        arcs, single, failure, size, number = self.arcs, self.single, self.failure, self.size, self.numbers.get
        total = base = 0.0
        state, rare, apart = EDGE, [], []
        for place, word in enumerate(words):
            at = number(word)
            if at is None:
                rare.append(place)
                apart.append(place)
                if state >= 0:
                    total += failure[state]
                state = -1  # a rare word
                continue
            weight = arcs.get(state * size + at) if state >= 0 else None
            if weight is None:
                apart.append(place)
                weight = failure[state] + single[at] if state >= 0 else single[at]
            total += weight
            base += single[at]
            state = at
        weight = arcs.get(state * size) if state >= 0 else None
        if weight is None:
            apart.append(len(words))
            weight = failure[state] + single[EDGE] if state >= 0 else single[EDGE]
        return total + weight, base + single[EDGE], rare, apart


def _lists(hashes: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, hashes)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.uint64), *hashes]).view(np.int64)))


class _Parts:
    """A broadcast model that each Python worker turns into an automaton once."""

    def __init__(self, shared: Broadcast, number: int):
        self.shared, self.number = shared, number

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Parts) and self.number == other.number

    def __hash__(self) -> int:
        return self.number


@lru_cache(maxsize=1)
def _automaton(model: _Parts) -> Automaton:
    return Automaton(*model.shared.value)


def _count_pairs(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of word pairs, packed in one row for each of ``parts``: a row for each pair would take twice the space."""

    def batch(held: list[np.ndarray]) -> pa.RecordBatch:
        none = np.empty(0, np.uint64)
        first, second = np.concatenate([none, *[h[:-1] for h in held]]), np.concatenate([none, *[h[1:] for h in held]])
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        new = np.ones(len(order), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        starts = np.flatnonzero(new)
        first, second, n = first[starts], second[starts], np.diff(starts, append=len(order))
        part = (_keys_of(first, second) % np.uint64(parts)).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))]).astype(np.int32)
        packed = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order]))
                  for values in (first.view(np.int64), second.view(np.int64), n.astype(np.int32))]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), *packed], names=["part", "first", "second", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for rows in batches:
            for text in rows.column(0):
                held.append(_hashes(tokens(text.as_py())))
                n_held += len(held[-1])
                if n_held > 10 * HELD_COUNTS:
                    yield batch(held)
                    held, n_held = [], 0
        yield batch(held)

    return count


def _pair_counts(learnt: DataFrame) -> DataFrame:
    """first, second, n: how often each word follows another, by their hashes."""
    parts = min(8 * int(learnt.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 << 16)
    packed = learnt.mapInArrow(_count_pairs(parts), "part int, first array<long>, second array<long>, n array<int>")
    pairs = packed.repartition("part").select("part", F.inline(F.arrays_zip("first", "second", "n")))
    # Equal pairs are in one part, so that counting them needs no further shuffle.
    return pairs.groupBy("part", "first", "second").agg(F.sum("n").alias("n")).drop("part")


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` with the bit of every pair's key set."""
    keys = pairs.select(F.col("pair").bitwiseAND(FILTER_BITS - 1).alias("bit"))
    keys = keys.withColumn("part", F.shiftright("bit", FILTER_PART.bit_length() - 1))
    # The keys are shuffled themselves: bitmaps of each task would be larger.
    parts = keys.repartition("part").groupBy("part").agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(FILTER_PART - 1)).alias("bits"))
    bitmap = np.zeros((FILTER_BITS // FILTER_PART, FILTER_PART // 8), np.uint8)
    for part in parts.toArrow().to_batches():
        for at, bits in zip(part.column(0).to_pylist(), part.column(1)):
            bitmap[at] = np.frombuffer(bits.as_buffer(), np.uint8)
    return bitmap.ravel()


def _perhaps_known(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """The keys whose bit is set: all known ones and a few others."""
    bits = keys & np.uint64(FILTER_BITS - 1)
    return keys[bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1]


def _most_frequent(weights: DataFrame) -> tuple[np.ndarray, np.ndarray, Column]:
    """Sorted keys and weights of the most frequent pairs, and a condition that tells the others."""
    step = F.floor(4 * F.log2("n"))  # a few hundred steps at most
    least, held = 1 << 10, 0
    for row in sorted(weights.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += row["count"]
        if held > HELD_PAIRS:
            break
        least = row["step"]
    found = weights.where(step >= least).select("pair", "more").toArrow()
    keys = found["pair"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["more"].to_numpy()[order], step < least


def _weigh_pairs(pairs: DataFrame, words: DataFrame, is_frequent: Column, single: Column) -> DataFrame:
    """Key and count of each pair and what it adds to the failure weight of its first word and the weight of its second."""
    frequent, rare = words.where(is_frequent), words.where(~is_frequent)
    for side, value in (("first", F.col("n") - F.col("own")), ("second", single)):
        # Frequent words are in most pairs, whose weights so need no shuffle.
        often, seldom = (some.select(F.col("hash").alias(side), value.alias(f"of_{side}")) for some in (frequent, rare))
        often = F.broadcast(often)
        pairs = pairs.join(often, side).unionByName(pairs.join(often, side, "left_anti").join(seldom, side))
    return pairs.select(_pair_key("first", "second").alias("pair"), "n",
                        F.log10(1 + (F.col("n") - DISCOUNT) / (F.col("of_first") * F.col("of_second"))).alias("more"))


def score_texts(docs: DataFrame, training: Column, text: str = "text", min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Learn from the rows of ``docs`` that satisfy ``training`` and score every whole text.

    The text column gives way to ``n_tokens`` (words and the end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    single words) and ``score`` (by the automaton). A null text is empty and has
    only its end; without training rows all tokens are equally unknown. Repeated
    rows stay, and input columns of those names are replaced. With ``min_pairs`` 1 pairs
    seen once are part of the model, too.
    """
    spark = docs.sparkSession
    learnt = docs.where(F.coalesce(training, F.lit(False))).select(text)
    counts = stored(learnt.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    texts = learnt.count()
    types, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    types, total = types + (texts > 0), total + texts
    pairs = stored(_pair_counts(learnt).where(F.col("n") >= min_pairs), "pairs")
    own = pairs.groupBy(F.col("first").alias("hash")).agg(F.sum(F.col("n") - DISCOUNT).alias("own"))
    edge = spark.range(1).select(F.lit(b"").alias("word"), F.lit(EDGE).cast("long").alias("hash"), F.lit(texts).cast("long").alias("n"))
    words = edge.union(counts.select("word", F.xxhash64("word").alias("hash"), "n")).join(own, "hash", "left")
    words = stored(words.select("word", "hash", "n", F.coalesce("own", F.lit(0.0)).alias("own")), "word-weights")
    single = (F.coalesce("n", F.lit(0)) + 0.5) / (total + 0.5 * (types + 1))

    # At most 1 / MIN_SHARE words and as many pairs reach the driver; the edge comes first.
    is_frequent = (F.col("n") >= MIN_SHARE * total) | (F.col("hash") == EDGE)
    frequent = words.where(is_frequent).orderBy("word").toArrow()
    has_arc = F.col("n") >= MIN_SHARE * total
    arcs = pairs.where(has_arc).toArrow()
    hashes, n_pairs = frequent["hash"].to_numpy(), arcs["n"].to_numpy()
    order = np.argsort(hashes)
    first, second = (order[np.searchsorted(hashes, arcs[side].to_numpy(), sorter=order)] for side in ("first", "second"))
    others = frequent["own"].to_numpy() - np.bincount(first, n_pairs - DISCOUNT, len(hashes))
    parts = ([bytes(w) for w in frequent["word"].to_pylist()[1:]], frequent["n"].to_numpy()[1:], first * len(hashes) + second, n_pairs, texts, total, types, others)
    shared = spark.sparkContext.broadcast(parts)
    model = _Parts(shared, shared._jbroadcast.id())
    weights = stored(_weigh_pairs(pairs.where(~has_arc), words, is_frequent, single), "pair-weights")
    held_keys, held_weights, is_joined = _most_frequent(weights)
    known_pairs = spark.sparkContext.broadcast((_pair_filter(weights), held_keys, held_weights))

    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [f for f in docs.schema.fields if f.name not in new and f.name != text]
    # Under these names columns of the input cannot clash with those of the work.
    held = [f"kept {i}" for i in range(len(kept))]
    schema = T.StructType([*[T.StructField(name, f.dataType) for name, f in zip(held, kept)], *T.StructType.fromDDL("n_tokens long, score double, base_score double, rare array<long>, apart array<long>")])

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, (bitmap, held_keys, held_weights) = _automaton(model), known_pairs.value
        for rows in batches:
            sizes, totals, bases, rare, apart = [], [], [], [], []
            for text in rows.column(len(kept)):  # one text at a time: a batch's words would fill the worker's memory
                words = tokens(text.as_py())
                total, base, rare_at, apart_at = automaton.score(words)
                hashes = _hashes(words)
                pairs = _perhaps_known(_pair_keys(hashes)[apart_at], bitmap) if apart_at else hashes[:0]
                at = np.searchsorted(held_keys, pairs)
                is_held = np.zeros(len(pairs), bool)
                within = at < len(held_keys)
                is_held[within] = held_keys[at[within]] == pairs[within]
                sizes.append(len(words) + 1), totals.append(total + held_weights[at[is_held]].sum()), bases.append(base)
                rare.append(hashes[1:][rare_at] if rare_at else hashes[:0])
                apart.append(pairs[~is_held])
            yield pa.RecordBatch.from_arrays([
                *rows.columns[: len(kept)], pa.array(sizes, pa.int64()), pa.array(totals, pa.float64()), pa.array(bases, pa.float64()),
                _lists(rare), _lists(apart),
            ], names=schema.names)

    passed = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text)).mapInArrow(traverse, schema)
    scored = stored(passed.withColumn("row_no", F.monotonically_increasing_id()), "scored")
    rare_words = words.where(~is_frequent).select(F.col("hash").alias("word"), "n", "own")
    rare = scored.select("row_no", F.explode("rare").alias("word")).join(rare_words, "word", "left").select(
        "row_no", F.log10(single).alias("weight"), F.coalesce(F.log10(1 - F.col("own") / F.col("n")), F.lit(0.0)).alias("more"),
        F.col("n").isNull().cast("long").alias("unknown"))
    apart = scored.select("row_no", F.explode("apart").alias("pair")).join(weights.where(is_joined).select("pair", "more"), "pair")
    apart = apart.select("row_no", F.lit(0.0).alias("weight"), "more", F.lit(0).cast("long").alias("unknown"))
    added = rare.union(apart).groupBy("row_no").agg(*[F.sum(c).alias(c) for c in ("weight", "more", "unknown")])
    unknown, weight, more = F.coalesce("unknown", F.lit(0)), F.coalesce("weight", F.lit(0.0)), F.coalesce("more", F.lit(0.0))
    known = F.col("n_tokens") - unknown if texts else F.lit(0).cast("long")
    return scored.drop("rare", "apart").join(added, "row_no", "left").select(
        *[F.col(f"`{name}`").alias(f.name) for name, f in zip(held, kept)], "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + weight).alias("base_score"), (F.col("score") + weight + more).alias("score"),
    )
