"""Secrets in texts: known formats, and strings that pass a battery of randomness tests.

Everything is a column expression. Long strings without white space get an
encoding by their characters, and a chi-squared test of a uniform alphabet, a
runs test and a test of serial correlation. Strings of letters alone are mostly
words, so they show how often prose passes; per encoding and length the score
needed is set to keep the share of false discoveries low.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

# Kind, pattern, group whose length counts, least length. A match that is shorter is dropped.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
# What a text with a match that is long enough must hold; cheaper than finding all matches.
HINTS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""",
    "access": r"AKIA[A-Z0-9]{12}",
    "hex": r"[0-9a-f]{32}",
}
RANDOM = r"[A-Za-z0-9+/_-]{20,}"

# Encodings in the order they are tried: name, its symbols.
ENCODINGS = (
    ("hex", DIGITS + "abcdef"),
    ("HEX", DIGITS + "ABCDEF"),
    ("base36", DIGITS + LOWER),
    ("BASE36", DIGITS + UPPER),
    ("base64", UPPER + LOWER + DIGITS + "+/"),
    ("base64url", UPPER + LOWER + DIGITS + "-_"),
    ("other", UPPER + LOWER + DIGITS + "+/-_"),
)
SCORE_STEPS = 20
SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def running(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each whole number the merged value of all before it, from ``start`` on.

    Arrays cannot be appended to without a copy, so the values are merged in blocks
    of about the square root of their number, and then the blocks.
    """
    def before(part: Column, first: Column) -> Column:
        empty = F.struct(first.alias("at"), F.array().cast("array<int>").alias("done"))
        return F.aggregate(part, empty, lambda s, v: F.struct(
            merge(s["at"], v).alias("at"), F.concat(s["done"], F.array(s["at"])).alias("done")), lambda s: s["done"])

    def merged(values: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(values))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(values), size), lambda i: F.slice(values, i, size))
        return bind(blocks, lambda blocks: F.flatten(F.zip_with(blocks, before(
            F.transform(blocks, lambda block: F.aggregate(block, start, merge)), start), before)))

    return bind(values, lambda values: F.when(F.size(values) > 0, merged(values)).otherwise(
        F.array().cast("array<int>")))


def matches(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Spans of all leftmost matches whose ``group`` has ``least`` characters or more, with the ``string``.

    Positions come from the lengths of the matches and of the text between them.
    """
    found, own = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(
        text, F.lit(pattern), F.lit(group))

    def spans(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.length(match))
        rows = F.arrays_zip(found.alias("string"), F.transform(own, F.length).alias("own"),
                            gaps.alias("gap"), running(steps, F.lit(0), lambda a, b: a + b).alias("at"))

        def span(row: Column) -> Column:
            start = row["at"] + F.length(row["gap"])
            return F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                            (start + F.length(row["string"])).alias("end"), F.lit(kind).alias("kind"),
                            row["string"].alias("string"))

        return F.transform(F.filter(rows, lambda row: row["own"] >= least), span)

    return bind(found, spans)


def plain(span: Column) -> Column:
    """A span without its string."""
    return F.struct(*[span[name].alias(name) for name in ("start", "rank", "end", "kind")])


def known_spans(text: Column) -> Column:
    """Spans of the known formats, by start."""
    none = F.array().cast(SPAN)
    return F.array_sort(F.concat(*[
        F.when(text.rlike(HINTS[kind]), F.transform(matches(text, pattern, group, least, kind, rank), plain)).otherwise(none)
        for rank, (kind, pattern, group, least) in enumerate(KNOWN)]))


def encoding(string: Column) -> Column:
    """Number of the first encoding that has all characters of the string."""
    chosen = F.lit(len(ENCODINGS) - 1)
    for i, (_, symbols) in reversed(list(enumerate(ENCODINGS[:-1]))):
        chosen = F.when(F.translate(string, symbols, "") == "", F.lit(i)).otherwise(chosen)
    return chosen


def tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(string: Column, code: Column) -> Column:
    """How well a string fits uniform random symbols of its encoding, from 0 to 1.

    The least p-value of the three tests, times three as there are three.
    """
    symbols = F.element_at(F.array(*[F.lit(s) for _, s in ENCODINGS]), code + 1)
    m = F.length(symbols).cast("double")
    none_yet = F.struct(F.lit(-1.0).alias("last"), F.lit(0.0).alias("same"), F.lit(0.0).alias("total"))

    def count_square(s: Column, place: Column) -> Column:
        """Add up the squared count of each symbol, over sorted places: n * n = 1 + 3 + ... + (2 * n - 1)."""
        same = F.when(place == s["last"], s["same"] + 2).otherwise(F.lit(1.0))
        return F.struct(place.alias("last"), same.alias("same"), (s["total"] + same).alias("total"))

    def battery(places: Column) -> Column:
        n, free, middle = F.size(places).cast("double"), m - 1, (m - 1) / 2
        squares = F.aggregate(F.array_sort(places), none_yet, count_square, lambda s: s["total"])
        uniform = (F.pow((squares * m / n - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        pairs = F.arrays_zip(F.slice(places, F.lit(1), F.size(places) - 1).alias("a"),
                             F.slice(places, F.lit(2), F.size(places) - 1).alias("b"))
        sums = F.aggregate(
            pairs, F.struct(F.lit(0.0).alias("turns"), F.lit(0.0).alias("product")),
            lambda total, p: F.struct(
                (total["turns"] + ((p["a"] > middle) != (p["b"] > middle)).cast("double")).alias("turns"),
                (total["product"] + (p["a"] - middle) * (p["b"] - middle)).alias("product")))

        def combined(sums: Column) -> Column:
            runs = (sums["turns"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
            serial = sums["product"] / ((m * m - 1) / 12) / F.sqrt(n - 1)
            return F.least(F.lit(1.0), 3 * F.least(tail(uniform), 2 * tail(F.abs(runs)), 2 * tail(F.abs(serial))))

        return bind(sums, combined)

    return bind(F.transform(F.split(string, ""), lambda c: (F.instr(symbols, c) - 1).cast("double")), battery)


def scored_strings(text: Column) -> Column:
    """Long strings of a text with span, hash, encoding, length class and score step."""
    spans = matches(text, RANDOM, 0, 20, "random", len(KNOWN))

    def rate(span: Column) -> Column:
        string = span["string"]
        return bind(encoding(string), lambda code: F.struct(
            plain(span).alias("span"), F.xxhash64(string).alias("hash"), code.alias("code"),
            F.floor(2 * F.log2(F.length(string))).cast("int").alias("size"),
            F.floor(SCORE_STEPS * F.sqrt(randomness(string, code))).cast("int").alias("step"),
            (~string.rlike("[0-9]")).alias("prose")))

    return F.when(text.rlike(RANDOM), F.transform(spans, rate))


def score_limits(texts: DataFrame, share: float) -> dict[tuple[int, int], int]:
    """Least score step per encoding and length class at which discoveries count.

    Above it, strings without a digit (taken for prose) are at most ``share`` of
    those with digits. Counts cover all texts, each distinct string once, however
    many copies it has; their number is bounded by the classes and steps.
    """
    strings = texts.select(F.explode(scored_strings(F.col("text"))).alias("s")).select(
        "s.hash", "s.code", "s.size", "s.step", "s.prose").distinct()
    counts = strings.groupBy("code", "size", "step").agg(
        F.count_if("prose").alias("prose"), F.count_if(~F.col("prose")).alias("found")).collect()
    limits = {}
    for code, size in {(row.code, row.size) for row in counts}:
        prose = found = 0
        for row in sorted((r for r in counts if (r.code, r.size) == (code, size)), key=lambda r: -r.step):
            prose, found = prose + row.prose, found + row.found
            if row.step and found and prose <= share * found:
                limits[code, size] = row.step
    return limits


def random_spans(text: Column, known: Column, limits: dict[tuple[int, int], int]) -> Column:
    """Spans of strings that count as random and touch no known span."""
    none = F.array().cast(SPAN)
    if not limits:
        return none

    def discovered(s: Column) -> Column:
        return reduce(lambda a, b: a | b, [
            (s["code"] == code) & (s["size"] == size) & (s["step"] >= step) for (code, size), step in limits.items()])

    found = F.transform(F.filter(scored_strings(text), discovered), lambda s: s["span"])
    return F.coalesce(untouched(found, known), none)


def untouched(spans: Column, known: Column) -> Column:
    """The spans that overlap no known one.

    Known spans are placed at their start and the others at their last character.
    In that order, a span is free if no known one before it reaches behind its start.
    """
    def events(spans: Column) -> Column:
        return F.array_sort(F.concat(
            F.transform(known, lambda k: F.struct(k["start"].alias("at"), F.lit(0).alias("other"), k["end"].alias("reach"),
                                                  k.alias("span"))),
            F.transform(spans, lambda s: F.struct((s["end"] - 1).alias("at"), F.lit(1).alias("other"),
                                                  F.lit(0).alias("reach"), s.alias("span")))))

    def free(events: Column) -> Column:
        reach = running(F.transform(events, lambda e: e["reach"]), F.lit(0), larger)
        rows = F.filter(F.arrays_zip(events.alias("event"), reach.alias("reach")), lambda row: (
            row["event"]["other"] == 1) & (row["reach"] <= row["event"]["span"]["start"]))
        return F.transform(rows, lambda row: row["event"]["span"])

    return bind(events(spans), free)


def find_secrets(docs: DataFrame, text_col: str = "text", *, share: float = 0.05,
                 result: str = "secrets") -> DataFrame:
    """Add ``result``: struct of ``known`` and ``all`` spans (start, rank, end, kind) by start.

    Positions are code points from 0, the end is exclusive. A null or empty text
    has none. ``share`` bounds the false discoveries among random strings.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    limits = score_limits(docs.select(text.alias("text")), share)
    return docs.withColumn(result, bind(known_spans(text), lambda known: F.struct(
        known.alias("known"), F.array_sort(F.concat(known, random_spans(text, known, limits))).alias("all"))))


def span_text(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[removed]") -> Column:
    """The text with each span replaced by ``mark``; overlapping spans share one.

    The text is cut in an encoding of four bytes per character, where a place is found
    without counting characters.
    """
    def cut(codes: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            return F.decode(F.substring(codes, 4 * start + 1, 4 * (end - start)), "UTF-32")

        done = running(F.transform(spans, lambda s: s["end"]), F.lit(0), larger)
        parts = F.zip_with(spans, done, lambda s, at: F.when(
            s["start"] >= at, F.concat(part(at, s["start"]), F.lit(mark))).otherwise(""))
        end = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), part(end, F.octet_length(codes) / 4))

    return F.when(F.size(spans) > 0, bind(F.encode(text, "UTF-32"), cut)).otherwise(text)
