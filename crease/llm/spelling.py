"""Spelling variants: words one letter apart, and the common form that each rare one stands for.

Two words are near if one edit (a letter put in, left out or replaced) turns one into the
other. Such words share the half of the shorter word before or after the edit. So the
vocabulary is parted by halves of words, and each part is searched by itself: its words
become a minimal acceptor, whose initial state is where the shared half leads, and the
composition of the acceptor, all single edits, and the acceptor again accepts the pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A form must be this many times as common as the word that stands for it.
TIMES_AS_COMMON = 10
# Parts with more words are parted again. One task holds one part at a time.
PART_WORDS = 20_000
# Counts leave a Python worker once this many different words are held.
HELD_COUNTS = 200_000
PART = ["length", "before", "after", "head", "tail"]
# Latin-1 letters as they are and all other bytes as spaces; × and ÷ count as letters, as they lie among them.
_LETTERS = bytes(b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """All runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").lower().translate(_LETTERS).split()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """word, n: the words of all whole texts with at least ``LEAST_LETTERS`` letters, and how often they occur."""

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for rows in batches:
            for text in rows.column(0):
                counts.update([w for w in words_of(text.as_py()) if len(w) >= LEAST_LETTERS])
                if len(counts) > HELD_COUNTS:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def acceptor(words: list[str]) -> dict:
    """The initial state of the smallest acceptor of some words.

    A state maps letters to the states they lead to. The letter "" marks a state where a word may end.
    """
    end: dict = {}
    states = [{}]
    for word in words:
        state = states[0]
        for letter in word:
            if letter not in state:
                state[letter] = {}
                states.append(state[letter])
            state = state[letter]
        state[""] = end
    # States that accept the same endings become one, from the last letters to the first.
    merged, known = {id(end): end}, {}
    for state in reversed(states):
        for letter, target in state.items():
            state[letter] = merged[id(target)]
        merged[id(state)] = known.setdefault(frozenset((letter, id(target)) for letter, target in state.items()), state)
    return states[0]


def common_endings(one: dict, other: dict, not_first: str = "") -> Iterator[str]:
    """What both states accept, but for endings that begin with ``not_first``."""
    stack = [(one, other, "")]
    while stack:
        one, other, read = stack.pop()
        for letter in one.keys() & other.keys():
            if not letter:
                yield read
            elif read or letter != not_first:
                stack.append((one[letter], other[letter], read + letter))


def near_pairs(shorter: list[str], longer: list[str], at_end: bool = True) -> Iterator[tuple[str, str]]:
    """Pairs of ``shorter`` words, all of one length, with a letter replaced, and those with one put in to give a ``longer`` word.

    Each pair comes once. Without ``at_end`` no letter is put in after the last one.
    """
    stack = [(acceptor(shorter), acceptor(longer), "")]
    while stack:
        short, long, read = stack.pop()
        letters = [letter for letter in short if letter]
        for i, letter in enumerate(letters):
            for other in letters[:i]:
                for rest in common_endings(short[letter], short[other]):
                    yield read + letter + rest, read + other + rest
        for letter, after in long.items():
            if letter:
                # Of equal letters in a row the last one counts as put in.
                for rest in common_endings(short, after, not_first=letter):
                    if rest or at_end:
                        yield read + rest, read + letter + rest
        stack.extend((short[letter], long.get(letter, {}), read + letter) for letter in letters)


def _halves(words: DataFrame) -> DataFrame:
    """Put each word into the part that shares the first half of what may differ, and into that which shares the second.

    In parts of ``length`` n, words of n letters meet each other and those of n + 1. All
    share their first ``before`` letters (``head``) and last ``after`` letters (``tail``).
    """
    free = F.col("length") - F.col("before") - F.col("after")
    half = F.floor(free / 2).cast("int")
    either = F.array(F.struct((F.col("before") + half).alias("before"), F.col("after")), F.struct(F.col("before"), (F.col("after") + free - half).alias("after")))
    parted = words.select("word", "n", "length", F.explode(either).alias("part")).select("word", "n", "length", "part.*")
    return parted.select("*", F.substring("word", F.lit(1), F.col("before")).alias("head"), F.expr("right(word, after)").alias("tail"))


def near_words(words: DataFrame) -> DataFrame:
    """word, near, near_n: each word of (word, n) with every word that one edit leads to, and the count of that."""
    lengths = F.array(F.length("word"), F.length("word") - 1)
    parts = _halves(words.select("word", "n", F.explode(lengths).alias("length"), F.lit(0).alias("before"), F.lit(0).alias("after")).where("length > 1"))
    small = None
    while True:
        parts = stored(parts, "word-parts")
        crowded = parts.where("length - before - after > 1").groupBy(*PART).count().where(F.col("count") > PART_WORDS)
        crowded = stored(crowded.drop("count"), "crowded-parts")
        done = crowded.isEmpty()
        rest = parts if done else parts.join(crowded, PART, "left_anti")
        small = rest if small is None else small.unionByName(rest)
        if done:
            break
        parts = _halves(parts.join(crowded, PART, "left_semi"))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, str, int]] = []
            for part in batch.to_pylist():
                head, tail = part["head"], part["tail"]
                counts = {w["word"][len(head) : len(w["word"]) - len(tail)]: w["n"] for w in part["words"]}
                size = part["length"] - len(head) - len(tail)
                shorter, longer = [w for w in counts if len(w) == size], [w for w in counts if len(w) > size]
                for one, other in near_pairs(shorter, longer, at_end=not tail):
                    a, b = head + one + tail, head + other + tail
                    found += [(a, b, counts[other]), (b, a, counts[one])]
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])

    grouped = small.groupBy(*PART).agg(F.collect_list(F.struct("word", "n")).alias("words")).where(F.size("words") > 1)
    return grouped.select("length", "head", "tail", "words").mapInArrow(compose, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """word, root: where the steps from word to form in (word, form) end. Steps must not go in circles."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The words of all texts that occur ``LEAST_COUNT`` times or more, each with the form it is a variant of.

    ``form`` is the most common near word (of equally common ones the first in
    code-point order) if it is ``TIMES_AS_COMMON`` times as common as the word, ``form_n``
    its count, and ``root`` the end of the steps from form to form. A word without a form
    is its own root. ``n_near`` counts all near words. Null and empty texts hold no words;
    repeated rows count each time. Only the text column is read.
    """
    words = stored(count_words(docs, text).where(F.col("n") >= LEAST_COUNT), "word-counts")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = stored(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best), "near-words")
    judged = words.join(near, "word", "left")
    common = -F.col("best.less") >= TIMES_AS_COMMON * F.col("n")
    judged = stored(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
