"""Byte-pair encoding of whole texts: encode, decode and count tokens.

Merging follows the rank order of the vocabulary file: a heap holds the ranks of
adjacent symbol pairs, the symbols form a doubly linked list, and heap entries
whose pair has changed since are skipped when popped. A word of n bytes thus
costs O(n log n), however long it is. Words repeat, so each Python worker keeps
the results of recent words, and of recent stretches between spaces, in caches of
bounded size.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crease.llm.tables import WordCache, append_from_text

_PAIR_BITS = 20
_POS_BITS = 40
_POS_MASK = (1 << _POS_BITS) - 1

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
SPACED_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Letters and digits of Unicode 17 and later, which vocabularies made for Unicode 16 take as symbols.
LATER = regex.compile(
    "[\\u0558\\u058B\\u058C\\u088F\\u0C5C\\u0CDC\\u208F\\u209D-\\u209F\\uA7CE\\uA7CF\\uA7D2\\uA7D4\\uA7DD\\uA7E2\\uA7F1\\uAB6C\\uAB6D"
    "\\U000107BB-\\U000107BF\\U00010940-\\U00010959\\U00010EC5-\\U00010EC7\\U00010ED9-\\U00010EEE\\U00011B0A\\U00011DB0-\\U00011DDB"
    "\\U00011DE0-\\U00011DE9\\U00011DF1\\U0001246F\\U00012475-\\U0001247F\\U00012550-\\U00012686\\U00016EA0-\\U00016EB8\\U00016EBB-\\U00016ED3"
    "\\U00016FF2-\\U00016FF6\\U000187F8-\\U000187FF\\U00018CD6-\\U00018CDA\\U00018D09-\\U00018D20\\U00018D80-\\U00018DF2\\U00018E00-\\U00019191"
    "\\U000191A0-\\U000191D2\\U0001B123-\\U0001B128\\U0001B168\\U0001D6A6\\U0001DF1F-\\U0001DF24\\U0001DF2B-\\U0001DF81\\U0001DF90-\\U0001DF96"
    "\\U0001DFCD-\\U0001DFFF\\U0001E6C0-\\U0001E6DE\\U0001E6E0-\\U0001E6E2\\U0001E6E4\\U0001E6E5\\U0001E6E7-\\U0001E6ED\\U0001E6F0-\\U0001E6F4"
    "\\U0001E6FE\\U0001E6FF\\U0002B73A-\\U0002B73F\\U0002B81E\\U0002CEA2-\\U0002CEAD\\U000323B0-\\U00033479\\U0003D000-\\U0003FC3F]"
)

# Capital letters of Unicode 16 and later with their small ones, which Python's own tables may lack.
CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
    **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}


def merge_symbols(symbols: list[int], ranks: dict[int, int], made: list[int]) -> int:
    """Merge adjacent pairs in place, lowest rank first and leftmost on ties; return the number of merges.

    ``ranks`` maps a packed pair of symbol ids to its rank, ``made`` a rank to the
    merged symbol. Symbols swallowed by a merge are left as -1.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        rank = ranks.get(symbols[i] << _PAIR_BITS | symbols[i + 1])
        if rank is not None:
            heap.append(rank << _POS_BITS | i)
    heapify(heap)
    merges = 0
    while heap:
        entry = heappop(heap)
        left, rank = entry & _POS_MASK, entry >> _POS_BITS
        right = after[left]
        if symbols[left] < 0 or right >= n or ranks.get(symbols[left] << _PAIR_BITS | symbols[right]) != rank:
            continue  # stale: one side has been merged meanwhile
        symbols[left], symbols[right] = made[rank], -1
        merges += 1
        after[left] = follower = after[right]
        if follower < n:
            before[follower] = left
            rank = ranks.get(symbols[left] << _PAIR_BITS | symbols[follower])
            if rank is not None:
                heappush(heap, rank << _POS_BITS | left)
        leader = before[left]
        if leader >= 0:
            rank = ranks.get(symbols[leader] << _PAIR_BITS | symbols[left])
            if rank is not None:
                heappush(heap, rank << _POS_BITS | leader)
    return merges


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary:
    """Merge ranks, symbol ids and added tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {ids[a] << _PAIR_BITS | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.made = [ids[a + b] for a, b in pairs]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: s for s, i in ids.items()} | {i: s for s, i in self.added.items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
        end = spec["model"].get("end_of_word_suffix") or ""
        shown = _byte_characters()
        self.inner = [ids[c] for c in shown]
        self.last = [ids[c + end] for c in shown]
        self.normalized = spec.get("normalizer") is not None
        self.pieces = regex.compile(WORD_PATTERN if end else SPACED_PATTERN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")").split if self.added else None
        # A space that has white space on both sides, or ends the text, joins the run before it.
        self.run = regex.compile(r"\s (?!\S)").search
        self.encoded_words, self.counted_words = WordCache(self.encode_word), WordCache(self.count_word)
        self.encoded, self.counted = WordCache(self.encode_stretch), WordCache(self.count_stretch)

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text between added tokens, and those tokens themselves (flagged)."""
        if self.cut is None or not any(token in text for token in self.added):
            yield text, False
        else:
            for i, part in enumerate(self.cut(text)):
                yield part, i % 2 == 1

    def words(self, text: str) -> list[str]:
        """The stretches that merges never cross."""
        if self.normalized:
            if not text.isascii():
                # Lower case is taken letter by letter: a final capital sigma has no form of its own.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ").translate(CAPITALS)
            text = text.lower()
        if not text.isascii() and LATER.search(text):
            return [text[m.start() : m.end()] for m in self.pieces.finditer(LATER.sub("\ue000", text))]
        return self.pieces.findall(text)

    def symbols(self, word: str) -> list[int]:
        raw = word.encode("utf-8", "replace")
        return [self.inner[b] for b in raw[:-1]] + [self.last[raw[-1]]]

    def encode_word(self, word: str) -> bytes:
        """The word's ids as packed 32-bit integers."""
        symbols = self.symbols(word)
        merge_symbols(symbols, self.ranks, self.made)
        return np.array([s for s in symbols if s >= 0], np.int32).tobytes()

    def count_word(self, word: str) -> int:
        """Initial symbols less merges."""
        symbols = self.symbols(word)
        return len(symbols) - merge_symbols(symbols, self.ranks, self.made)

    def encode_stretch(self, stretch: str) -> bytes:
        return b"".join([self.encoded_words[word] for word in self.words(stretch)])

    def count_stretch(self, stretch: str) -> int:
        return sum([self.counted_words[word] for word in self.words(stretch)])

    def stretches(self, text: str) -> list[str]:
        """Cut at spaces, where no word crosses the cut; a vocabulary of spaced words keeps the space in front."""
        if self.normalized:
            return text.split(" ")
        if self.run(text):
            return [text]
        return text.replace(" ", "\x00 ").split("\x00") if "\x00" not in text else [text]

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        found: list[bytes] = []
        for part, added in self.parts(text):
            if added:
                found.append(np.array([self.added[part]], np.int32).tobytes())
            else:
                cache = self.encoded
                found += [cache[s] for s in self.stretches(part)]
        return b"".join(found)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The vocabulary strings of each text's ids, joined by spaces as for a vocabulary without a decoder."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")

    def count(self, text: str) -> int:
        """Number of tokens of a whole text; no ids are built."""
        cache = self.counted
        return sum(1 if added else sum([cache[s] for s in self.stretches(part)]) for part, added in self.parts(text))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, loaded once per Python worker."""
    return Vocabulary(path)


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (string) for every whole text.

    A null or empty text has no ids and decodes to the empty string. Rows, repeats
    and other columns stay as they are; an input column named ``token_ids`` or
    ``decoded`` is replaced. ``vocabulary_path`` must be readable on every executor.
    """

    def compute(texts: list[str]) -> list[pa.Array]:
        known = vocabulary(vocabulary_path)
        found = [known.encode(t) for t in texts]
        offsets = np.cumsum([0] + [len(f) // 4 for f in found], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
        return [ids, known.decode(ids)]

    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return append_from_text(docs, text, fields, compute)


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) for every whole text; 0 for a null or empty one."""

    def compute(texts: list[str]) -> list[pa.Array]:
        count = vocabulary(vocabulary_path).count
        return [pa.array([count(t) for t in texts], pa.int64())]

    return append_from_text(docs, text, [T.StructField("n_tokens", T.LongType())], compute)
