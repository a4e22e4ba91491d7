"""Secrets in texts: known formats, and strings that look random in the encoding they use.

Everything is a DataFrame expression over the text column. Positions count code
points from 0, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import let

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"
# Strings put to the randomness tests: long enough for the tests to tell text from keys.
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,kind_no:int,end:int>>"

# Encodings by their symbols, smallest first; a string belongs to the first that covers it.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = (DIGITS + "abcdef", DIGITS + "ABCDEF", DIGITS + LOWER, DIGITS + UPPER, DIGITS + UPPER + LOWER + "+/_-")
# The tests gain power with length, so each class of lengths has its own rate of false discoveries.
LENGTH_CLASSES = (20, 28, 40, 64, 128)
FALSE_DISCOVERIES = 0.01
# The eight most frequent letters of English; other languages in Latin script prefer much the same ones.
FREQUENT_LETTERS = "etaoinsr"
_BLOCK = 64


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _starts(gaps: Column, found: Column) -> Column:
    """Start of each match, from the lengths of the gaps before matches and of the matches.

    Sums are taken by blocks, so a text with very many matches stays cheap.
    """
    steps = F.zip_with(gaps, F.concat(F.array(F.lit(0)), found), lambda gap, before: gap + F.coalesce(before, F.lit(0)))

    def by_blocks(steps: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / _BLOCK).cast("int")),
                             lambda b: _total(F.slice(steps, b * _BLOCK + 1, _BLOCK)))
        before = let(blocks, lambda blocks: F.transform(blocks, lambda _, b: _total(F.slice(blocks, 1, b))))
        return let(before, lambda before: F.transform(
            steps, lambda _, i: F.get(before, F.floor(i / _BLOCK).cast("int")) + _total(F.slice(steps, i - i % _BLOCK + 1, i % _BLOCK + 1))))

    return let(steps, by_blocks)


def find_spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` passes ``keep``."""
    regex = F.lit(pattern)
    lengths = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    values = F.regexp_extract_all(text, regex, F.lit(group))
    spans = let(lengths, lambda lengths: F.zip_with(
        F.arrays_zip(_starts(gaps, lengths).alias("start"), lengths.alias("length")), values,
        lambda span, value: F.when(value.isNotNull() & (keep(value) if keep else F.lit(True)), F.struct(
            span["start"].cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"),
            (span["start"] + span["length"]).cast("int").alias("end")))))
    spans = F.filter(spans, lambda span: span.isNotNull())
    return F.when(text.rlike(pattern), spans).otherwise(F.array()).cast(SPANS)


def _tail(z: Column) -> Column:
    """Two-sided normal tail probability, by the logistic approximation."""
    z = F.least(F.abs(z), F.lit(20.0))
    return 2 / (1 + F.exp(0.07056 * z * z * z + 1.5976 * z))


def randomness(value: Column) -> Column:
    """Probability of a string at least this uneven if its symbols were drawn evenly and independently.

    Four tests: chi-squared for equal frequencies (as its equivalent, the number of
    equal pairs), runs above and below the middle symbol, correlation of neighbours,
    and likeness to names put together from words and numbers. These keep to one kind of symbol
    for longer and use frequent letters more often. The least of the probabilities counts,
    times four. Null for a string of one kind of symbol (digits, small or capital letters),
    which is a word or a number.
    """
    alphabet = F.lit(ENCODINGS[-1])
    for symbols in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.translate(value, symbols, "") == "", F.lit(symbols)).otherwise(alphabet)

    def battery(x: Column) -> Column:
        codes, k = x["codes"], x["k"].cast("double")
        n = F.size(codes).cast("double")
        equal = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda a, c: a + let(
            F.size(F.filter(codes, lambda d: d == c)).cast("double"), lambda o: o * (o - 1) / 2))
        pairs = n * (n - 1) / 2
        even = (equal - pairs / k) / F.sqrt(pairs / k * (1 - 1 / k))
        neighbours = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.aggregate(neighbours, F.lit(0.0), lambda t, p: t + F.when((p["a"] * 2 < k) != (p["b"] * 2 < k), 1.0).otherwise(0.0))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle = (k - 1) / 2
        product = F.aggregate(neighbours, F.lit(0.0), lambda t, p: t + F.coalesce((p["a"] - middle) * (p["b"] - middle), F.lit(0.0)))
        serial = product / (F.sqrt(n - 1) * (k * k - 1) / 12)

        def kind(code: Column) -> Column:
            return F.when(code < 10, 0).when(code < 36, 1).when(code < 62, 2).otherwise(3)

        switches = F.size(F.filter(neighbours, lambda p: kind(p["a"]) != kind(p["b"])))
        # How often two symbols in a row differ in kind, if drawn evenly.
        differ = F.when(k == 16, 2 * 10 * 6 / 16**2).when(k == 36, 2 * 10 * 26 / 36**2).otherwise(1 - (10**2 + 2 * 26**2) / 62**2)
        steady = ((n - 1) * differ - switches) / F.sqrt((n - 1) * differ * (1 - differ))
        share = len(FREQUENT_LETTERS) / 26
        worded = F.when((k > 16) & (x["letters"] > 0), (x["frequent"] - x["letters"] * share) / F.sqrt(x["letters"] * share * (1 - share))).otherwise(0.0)
        named = (steady + worded) / 2**0.5
        return F.least(F.lit(1.0), 4 * F.least(_tail(even), _tail(runs), _tail(serial), F.when(named > 0, _tail(named) / 2).otherwise(1.0)))

    coded = let(alphabet, lambda alphabet: F.struct(
        F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c) - 1).alias("codes"),
        F.length(alphabet).alias("k"),
        F.length(F.regexp_replace(value, "[^A-Za-z]", "")).alias("letters"),
        F.length(F.regexp_replace(value, f"(?i)[^{FREQUENT_LETTERS}]", "")).alias("frequent")))
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") | value.rlike("[a-z]") & value.rlike("[A-Z]")
    return F.when(mixed, let(coded, battery))


def _length_class(value: Column) -> Column:
    return _total(F.array(*[(F.length(value) >= least).cast("int") for least in LENGTH_CLASSES]))


def uneven_limits(docs: DataFrame, text: str = "text") -> dict[int, float]:
    """For each class of lengths, the probability up to which strings are set aside as not random.

    This is the step-up rule for a share of at most ``FALSE_DISCOVERIES`` true keys among
    the strings set aside, over the candidates of all documents. Probabilities are
    counted in a few hundred bins and rounded up, so the result is small at any size.
    """
    found = docs.where(F.col(text).rlike(CANDIDATE)).select(F.explode(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).alias("value"))
    tested = found.select(_length_class(F.col("value")).alias("size"), F.floor(-10 * F.log10(randomness(F.col("value")))).alias("bin"))
    limits: dict[int, float] = {}
    counts: dict[int, dict[int, int]] = {}
    for size, bin_no, n in tested.where("bin is not null").groupBy("size", "bin").count().collect():
        counts.setdefault(size, {})[bin_no] = n
    for size, bins in counts.items():
        below, total = 0, sum(bins.values())
        for bin_no in sorted(bins, reverse=True):
            below += bins[bin_no]
            if 10 ** (-bin_no / 10) <= FALSE_DISCOVERIES * below / total:
                limits[size] = 10 ** (-bin_no / 10)
    return limits


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the ordered spans, so that positions stay."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        first, end = F.greatest(done["at"], span["start"]), F.greatest(done["at"], span["end"])
        return F.struct(F.concat(done["out"], F.substring(text, done["at"] + 1, first - done["at"]), F.repeat(F.lit(" "), end - first)).alias("out"), end.alias("at"))

    done = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans of each whole text: structs of start, kind_no (place in ``KINDS``) and end.

    Spans are ordered by start and kind; those of different kinds may overlap. A
    random string is listed without what known formats cover of it. A null or empty
    text has none. Rows stay as they are; an input column ``secrets`` is replaced.
    """
    limits = uneven_limits(docs, text)
    value = F.coalesce(F.col(text), F.lit(""))

    def is_random(string: Column) -> Column:
        limit = F.lit(0.0)
        for size, at in limits.items():
            limit = F.when(_length_class(string) == size, at).otherwise(limit)
        return F.coalesce(randomness(string) > limit, F.lit(False))

    known = F.concat(
        find_spans(value, ASSIGNMENT, "assign", lambda v: F.length(v) >= MIN_ASSIGNED, group=2),
        find_spans(value, ACCESS_KEY, "access"),
        find_spans(value, HEX_KEY, "hex"),
    )
    spans = let(F.array_sort(known), lambda known: F.concat(known, let(
        _blanked(value, known), lambda rest: find_spans(rest, CANDIDATE, "random", is_random))))
    return docs.withColumn("secrets", F.array_sort(spans))


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one mark."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        more = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(
            F.when(span["start"] >= done["at"], more).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    done = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
