"""Benchmark questions in documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, names and units become typed
placeholders. Documents and benchmark items that share enough template windows
are aligned, and the slots are compared: in a re-parameterised question every
value of the item stands for one value of the document throughout.

Names are known by their capitals, which a copy may have lost. So texts are also
compared with their names as plain words, in any case of letters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.tables import CACHED_WORDS, WordCache, append_from_text, row_key, stored

WINDOW = 5
MIN_SIMILARITY = 0.8
# A window of placeholders only would match any list; it needs this many plain words.
MIN_PLAIN = 2

UNITS = frozenset(
    "mm cm m km inch inches feet foot yards miles mg g kg grams kilograms pounds ounces ml l litres liters gallons"
    " seconds minutes hours days weeks months years s min h degrees percent dollars cents euros pounds km/h mph".split()
)
_NUMBER = re.compile(r"[$€£+-]?\d[\d.,:/]*(?:st|nd|rd|th|%)?")
_EDGES = "\"'“”‘’()[]{}.,;:!?…«»¿¡"

# The low bits of a word's code say what it can be; the rest is a hash of the plain word.
CAPITAL, ENDS, NUMBER, UNIT = 1, 2, 4, 8
_PLAIN = np.int64(~15)
_SLOTS = np.array([0, 16, 32, 48], np.int64)  # none, number, name, unit


def _code(word: str) -> int:
    core = word.strip(_EDGES)
    flags = CAPITAL * core[:1].isupper() | ENDS * (word.rstrip("\"'”’)»")[-1:] in ".!?:…" and word != "")
    flags |= NUMBER * bool(_NUMBER.fullmatch(core)) | UNIT * (core.lower() in UNITS)
    return (xxhash.xxh64_intdigest(core.lower()) >> 1 & ~15) | flags


_codes = WordCache(_code, CACHED_WORDS // 4)


def template(text: str, names: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word's form in the template, and whether it is a placeholder.

    A name is a capitalised word that doesn't begin a sentence; a unit follows a number.
    Without ``names`` names are plain words.
    """
    words = text.split()
    codes = np.fromiter(map(_codes.__getitem__, words), np.int64, len(words))
    before = np.concatenate([[ENDS], codes[:-1]])[: len(codes)]
    number = codes & NUMBER > 0
    name = names & ~number & (codes & CAPITAL > 0) & (before & ENDS == 0)
    unit = ~number & ~name & (codes & UNIT > 0) & (before & NUMBER > 0)
    slot = _SLOTS[number + 2 * name + 3 * unit]
    return np.where(slot > 0, slot, codes & _PLAIN), slot > 0


def windows(text: str, names: bool = True) -> np.ndarray:
    """A hash of each window of template words; 0 for windows with too few plain words. Shorter texts have none."""
    forms, slots = template(text, names)
    n = len(forms) - WINDOW + 1
    if n < 1:
        return np.empty(0, np.int64)
    found, plain = np.zeros(n, np.uint64), np.zeros(n, np.int8)
    for i in range(WINDOW):
        found = (found ^ forms[i : i + n].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
        plain += ~slots[i : i + n]
    return np.where(plain >= MIN_PLAIN, found, np.uint64(0)).view(np.int64)


def compare(document: str, item: str, names: bool = True) -> tuple[float, float, int]:
    """Similarity of an item and a stretch of a document, consistency of the slots there, changed slots.

    The stretch is the most similar one whose slots are consistent, or else the most similar one.
    """
    in_item, in_document = windows(item, names), windows(document, names)
    places = defaultdict(list)
    for at in np.flatnonzero(in_item).tolist():
        places[in_item[at]].append(at)
    near = np.flatnonzero(np.isin(in_document, in_item[in_item != 0])).tolist()
    pairs = sorted((there - at, at, there) for there in near for at in places[in_document[there]])
    slack = max(2, len(in_item) // 10)  # words may have been added or left out
    stretches, most, best, first = [], 0, (0, 0), 0
    seen: Counter = Counter()
    for last, pair in enumerate(pairs):
        if pair[0] - pairs[first][0] > slack:
            stretches.append((most, best))
            most = 0
        while pair[0] - pairs[first][0] > slack:
            seen[pairs[first][1]] -= 1
            if not seen[pairs[first][1]]:
                del seen[pairs[first][1]]
            first += 1
        seen[pair[1]] += 1
        if len(seen) > most:
            most, best = len(seen), (first, last + 1)
    if not most:
        return 0.0, 0.0, 0
    stretches.append((most, best))
    stretches.sort(key=lambda stretch: -stretch[0])
    of_item, of_document, slots = item.split(), document.split(), template(item, names)[1]

    def judge(most: int, best: tuple[int, int]) -> tuple[float, float, int]:
        values: dict[str, Counter] = defaultdict(Counter)
        matched = {(at + i, there + i) for _, at, there in pairs[slice(*best)] for i in range(WINDOW) if slots[at + i]}
        for at, there in matched:
            values[of_item[at].strip(_EDGES).lower()][of_document[there].strip(_EDGES).lower()] += 1
        agreeing = sum(max(c.values()) for c in values.values())
        changed = sum(c.most_common(1)[0][0] != value for value, c in values.items())
        return most / np.count_nonzero(in_item), agreeing / len(matched) if matched else 1.0, changed

    similar = (judge(*s) for s in stretches if s[0] >= MIN_SIMILARITY * np.count_nonzero(in_item))
    return next((found for found in similar if is_leak(*found[:2])), None) or judge(*stretches[0])


def is_leak(similarity: float, consistency: float) -> bool:
    return similarity >= MIN_SIMILARITY and consistency >= MIN_SIMILARITY


def compare_forms(document: str, item: str) -> tuple[float, float, int]:
    """``compare`` with names as placeholders or, if that finds no leak, as plain words."""
    found = compare(document, item)
    if is_leak(*found[:2]):
        return found
    plain = compare(document, item, names=False)
    return plain if is_leak(*plain[:2]) else found


def _all_windows(text: str) -> np.ndarray:
    """The windows with names as placeholders, then those that differ with names as plain words."""
    found, plain = windows(text), windows(text, names=False)
    return np.concatenate([found, plain[plain != found]])


def _with_windows(docs: DataFrame, text: str, windows: Callable[[str], np.ndarray]) -> DataFrame:
    def compute(texts: list[str]) -> list[pa.Array]:
        found = [windows(t) for t in texts]
        offsets = np.cumsum([0] + [len(f) for f in found], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *found])))]

    return append_from_text(docs, text, [T.StructField("windows", T.ArrayType(T.LongType()))], compute, keep_text=False)


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item (columns item_id, text), verbatim or with other values.

    Returns (row, doc_id, item_id, similarity, consistency, changed_slots), one row
    for each document and item; ``row`` is ``row_key(doc_id, text)``. Repeated
    documents and items count once. Items need five words, of which two in a row of
    five are plain; null and empty texts hold nothing.
    """
    keyed = docs.select(row_key(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select("item_id", "text").distinct().withColumn("item", row_key("item_id", "text"))
    forms = [_with_windows(items.select("item", "text"), "text", partial(windows, names=names)).withColumn("names", F.lit(names)) for names in (True, False)]
    item_windows = stored(forms[0].union(forms[1]).select("item", "names", F.explode(F.array_distinct("windows")).alias("window"))
                          .where("window != 0"), "item-windows")
    sizes = item_windows.groupBy("item", "names").agg(F.count("*").alias("n_windows"))
    mine = _with_windows(keyed.select("row", "text"), "text", _all_windows).select("row", F.explode("windows").alias("window")).where("window != 0")
    shared = mine.join(item_windows, "window").distinct().groupBy("row", "item", "names").agg(F.count("*").alias("n_shared"))
    likely = shared.join(sizes, ["item", "names"]).where(F.col("n_shared") >= MIN_SIMILARITY * F.col("n_windows"))
    likely = stored(likely.select("row", "item").distinct(), "likely")

    # Only the texts of likely documents are moved.
    suspects = keyed.join(stored(likely.select("row").distinct(), "suspects"), "row", "left_semi").dropDuplicates(["row"])
    pairs = suspects.join(likely, "row").join(items.withColumnRenamed("text", "item_text"), "item").select("row", "doc_id", "item_id", "text", "item_text")
    found = T.StructType([pairs.schema[c] for c in ("row", "doc_id", "item_id")] + [
        T.StructField("similarity", T.DoubleType()), T.StructField("consistency", T.DoubleType()), T.StructField("changed_slots", T.IntegerType())])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [compare_forms(d, i) for d, i in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            columns = [pa.array([r[k] for r in results], kind) for k, kind in enumerate((pa.float64(), pa.float64(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), *columns], names=found.names)

    return pairs.mapInArrow(verify, found).where((F.col("similarity") >= MIN_SIMILARITY) & (F.col("consistency") >= MIN_SIMILARITY))
