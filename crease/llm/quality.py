"""Quality rules applied line by line, then to what is left of the document.

A line is removed if it is not prose by its punctuation, if it is a navigation
bar, or if it is boilerplate. The last two go by their share of the line's words, so a
long line of prose may mention a policy or hold a few separators. Documents that lose too much of their text this way
are rejected, as are those too short or too repetitive to begin with.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crease.llm.tables import append_from_text

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document must keep this share of its word characters.
MIN_KEPT_PERCENT = 50
# A prose line has less than one symbol in so many characters,
MIN_CHARS_PER_SYMBOL = 20
# and a navigation bar puts separators between at least this many entries.
MIN_ENTRIES = 4
# of so many words on average.
MAX_ENTRY_WORDS = 5
SEPARATOR = re.compile(r"\s(?:\||»|›|·|•|/|>)\s")
# Phrases of page furniture or filler rather than of the text itself. Boilerplate has one in so many words at least.
MAX_WORDS_PER_PHRASE = 25
BOILERPLATE = re.compile(
    r"enable javascript|accept (?:all )?cookies|uses cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|all rights reserved|skip to (?:main )?content|click here to|sign up for our newsletter"
    r"|lorem ipsum|dolor sit amet|adipiscing elit|magna aliqua|minim veniam|commodo consequat|nulla pariatur|non proident|est laborum",
    re.IGNORECASE,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def is_prose(line: str) -> bool:
    """Whether a line with a word passes the punctuation, navigation and boilerplate rules."""
    symbols = sum(map(line.count, SYMBOLS))
    if symbols * MIN_CHARS_PER_SYMBOL > len(line):
        return False
    separators = len(SEPARATOR.findall(line))
    if separators >= MIN_ENTRIES - 1 and len(line.split()) - separators <= MAX_ENTRY_WORDS * (separators + 1):
        return False
    phrases = len(BOILERPLATE.findall(line))
    return not phrases or len(line.split()) > MAX_WORDS_PER_PHRASE * phrases


def clean_lines(text: str) -> str:
    """The text without its failing lines; lines without a word stay."""
    return "\n".join([line for line in text.split("\n") if not line.strip(SPACES) or is_prose(line)])


def word_characters(text: str) -> int:
    return len(text) - sum(map(text.count, SPACES))


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def measure(text: str) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for one text."""
    words = text.encode("utf-8", "replace").split()  # of bytes: splits at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(words), word_characters(text), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def apply_quality_rules(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Judge every whole text and clean it line by line.

    The text column holds the cleaned text (left out without ``keep_text``).
    Added: the counts of the original text (``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``), ``base_failed`` (too short
    or too repetitive) and ``kept``. A null or empty text has no words and fails.
    No row is removed; input columns of the same names are replaced.
    """

    def compute(texts: list[str]) -> list[pa.Array]:
        counts, failed, kept, cleaned = [], [], [], []
        for original in texts:
            found = measure(original)
            clean = clean_lines(original)
            base_failed = found[0] < MIN_WORDS or 100 * found[4] > MAX_REPEATED_PERCENT * found[0]
            counts.append(found)
            failed.append(base_failed)
            kept.append(not base_failed and 100 * word_characters(clean) >= MIN_KEPT_PERCENT * found[1])
            cleaned.append(clean)
        arrays = [pa.array(column, pa.int64()) for column in zip(*counts)] or [pa.array([], pa.int64())] * len(MEASURES)
        return [*arrays, pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_()), *([pa.array(cleaned, pa.string())] if keep_text else [])]

    fields = [T.StructField(name, T.LongType()) for name in MEASURES]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    if keep_text:
        fields.append(T.StructField(text, T.StringType()))
    return append_from_text(docs, text, fields, compute, keep_text=False)
