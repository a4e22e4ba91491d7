"""Spelling variants against brute force, on small invented vocabularies."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from crease.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def invented(seed: int, n: int) -> Counter:
    """Words of few letters, so that many are near, with very different counts."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(n)}
    return Counter({w: rng.choice([1, 2, 3, 20, 30, 400]) for w in sorted(words)})


def test_acceptors_share_their_endings():
    start = spelling.acceptor(["tops", "taps", "top", "tap"])
    assert start["t"]["o"] is start["t"]["a"]
    assert set(spelling.common_endings(start["t"]["o"], start["t"])) == set()


def test_pairs_come_once():
    words = [w for w in invented(1, 300)]
    for size in (7, 8):
        shorter, longer = [w for w in words if len(w) == size], [w for w in words if len(w) == size + 1]
        found = [frozenset(p) for p in spelling.near_pairs(shorter, longer)]
        want = {frozenset((a, b)) for a in shorter for b in shorter + longer if is_near(a, b)}
        assert len(found) == len(want) and set(found) == want


@pytest.mark.parametrize("limit", [20_000, 12])
def test_variants_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "PART_WORDS", limit)
    counts = invented(2, 250)
    rng = random.Random(3)
    occurrences = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(occurrences)
    long = "z" * 3000
    texts = [" ".join(occurrences[i::5]).upper().replace("É", "é") for i in range(5)] + [None, "", "short words-only", f"{long} {long}y {long} {long}y"]
    rows = {r.word: r for r in spelling.group_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    counts.update({long: 2, long + "y": 2})
    known = {w: n for w, n in counts.items() if n >= 2}
    forms = {}
    for word, n in known.items():
        near = sorted((-m, w) for w, m in known.items() if is_near(word, w))
        forms[word] = near[0][1] if near and -near[0][0] >= 10 * n else None
        assert rows[word][3:5] == (n, len(near))
    assert rows.keys() == known.keys()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (rows[word].form, rows[word].root, rows[word].form_n) == (form, root, known.get(form))


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling.group_variants(spark.createDataFrame([], "text string, word string")).count() == 0
