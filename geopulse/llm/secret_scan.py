"""Secrets in text: known patterns, and strings that look random.

Three patterns find credentials by their form: values assigned to a secret-like name, cloud access
keys, and long hexadecimal strings. A battery of randomness tests finds the rest. Each long run of
key characters gets the smallest usual alphabet that holds it (its encoding), and then

* three tests of randomness: the chi-squared statistic of its letter counts, a runs test, and a
  serial-correlation test;
* its probability as text, over that as a random string. Both the letters and their order count:
  words prefer some letters, alternate between vowels and consonants, and seldom switch between
  capitals, small letters and digits. Text has a ratio below ``x`` with a probability of at most ``x``.

A run is reported if it passes the tests of randomness, and its ratio stays below a bound that
controls false discoveries among the runs of its document. Runs that are clearly words don't count
among these, so a key is found in a long document as in a short one. The bound is shared out by
length, since short strings can't show much evidence.

Everything is a column expression. Positions are code points, from 0, with the end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, and the shortest value (the pattern's last group) that counts.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]{16,}+)", 20),
    ("hex", r"((?<![0-9a-f])[0-9a-f]{24,}+)", 24),
)
KINDS = [kind for kind, *_ in PATTERNS] + ["random"]
KEY_RUN = r"((?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+)={0,2}"
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
LETTERS = LOWER + LOWER.upper() + DIGITS + "+/-_"
# Which strings an encoding holds, and its letters. The first encoding that holds a string is taken.
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[a-z]+$", LOWER),
    ("^[A-Z2-7]+$", LOWER.upper() + "234567"),
    ("^[a-z0-9]+$", LOWER + DIGITS),
    ("^[A-Z0-9]+$", LOWER.upper() + DIGITS),
    (".", LOWER.upper() + LOWER + DIGITS + "+/-_"),
)
# Classes of letters: small vowels and consonants, capital ones, digits, marks. For each class, how
# often each class follows it in identifiers, paths and slugs.
VOWELS = "aeiouy"
MARK = 5
FOLLOWS = (
    (0.10, 0.80, 0.01, 0.01, 0.01, 0.07),
    (0.48, 0.32, 0.01, 0.02, 0.01, 0.16),
    (0.01, 0.23, 0.10, 0.58, 0.01, 0.07),
    (0.30, 0.09, 0.24, 0.29, 0.01, 0.07),
    (0.04, 0.09, 0.01, 0.03, 0.75, 0.08),
    (0.19, 0.66, 0.01, 0.04, 0.02, 0.08),
)
# How often each letter from a to z occurs in a hundred, about the mean of some European languages.
FREQUENCY = (8.5, 1.6, 3.2, 4.5, 14, 1.4, 1.9, 3, 6.8, 0.5, 0.7, 4.5, 2.8, 7.6, 6.2, 1.9, 0.6, 6.6, 7.4, 6.8, 4.1, 1.2, 1.1, 0.5, 0.9, 0.6)
# Runs with a larger ratio are clearly words.
UNCLEAR = 0.5
SPAN = "array<struct<start:int,kind:int,end:int>>"
MATCH = "struct<start:int,kind:int,end:int,value:string>"


# Lists are worked through in blocks of this many items. Appending copies a list, so it is done to short ones.
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once. An expression that stands in a lambda is computed for each item."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """The items in order, as a list of lists."""
    starts = lambda all_items: F.sequence(F.lit(0), F.size(all_items), F.lit(BLOCK))
    return let(items, lambda all_items: F.transform(starts(all_items), lambda i: F.slice(all_items, i + 1, BLOCK)))


def along(items: Column, out: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """One result of type ``out`` for each item. ``step(at, item)`` gives the next position and the result."""
    def empty(kind: str) -> Column:
        return F.array().cast(f"array<{kind}>")

    def one(state: Column, x: Column) -> Column:
        at, result = step(state["at"], x)
        return F.struct(at.alias("at"), F.concat(state["out"], F.array(result)).alias("out"))

    def block(state: Column, xs: Column) -> Column:
        done = F.aggregate(xs, F.struct(state["at"].alias("at"), empty(out).alias("out")), one)
        return let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["out"], F.array(d["out"])).alias("out")))

    zero = F.struct(F.lit(0).alias("at"), empty(f"array<{out}>").alias("out"))
    return F.flatten(F.aggregate(in_blocks(items), zero, block, lambda state: state["out"]))


def matches(text: Column, pattern: str, kind: int, shortest: int) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, kind, end, value>>``, without those
    whose value is too short. The lengths of what lies between the matches give their positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), F.regexp_extract_all(text, F.lit(pattern), 1).alias("value"))

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["gap"])
        end = start + F.length(x["found"])
        return end, F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))

    # The last piece is a gap without a match. Most texts have no match, and cost one search.
    matched = let(pieces, lambda p: F.slice(p, 1, F.size(p) - 1))
    located = F.filter(along(matched, MATCH, step), lambda x: F.length(x["value"]) >= shortest)
    return F.when(F.regexp_like(text, F.lit(pattern)), located).otherwise(F.array().cast(f"array<{MATCH}>"))


def meets(spans: Column, run: Column) -> Column:
    """Whether ``run`` overlaps one of ``spans``, which are in order and apart from each other: halves
    the list until the first span that ends after the run's start is left."""
    def halve(state: Column, _: Column) -> Column:
        middle = F.shiftright(state["low"] + state["high"], 1)
        before = F.get(spans, middle)["end"] <= run["start"]
        return F.struct(F.when(before, middle + 1).otherwise(state["low"]).alias("low"),
                        F.when(before, state["high"]).otherwise(middle).alias("high"))

    steps = F.sequence(F.lit(0), F.length(F.bin(F.size(spans))))
    first = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(spans).alias("high")), halve, lambda state: state["low"])
    return F.coalesce(F.get(spans, first)["start"] < run["end"], F.lit(False))


def letter_class(letter: str) -> int:
    if letter.isalpha():
        return 2 * letter.isupper() + (letter.lower() not in VOWELS)
    return 4 if letter.isdigit() else MARK


def letter_logs() -> list[float]:
    """For each of ``LETTERS`` the log of its share in its class."""
    weight = [FREQUENCY[LOWER.index(c.lower())] if c.isalpha() else 1.0 for c in LETTERS]
    of_class = [sum(w for c, w in zip(LETTERS, weight) if letter_class(c) == k) for k in range(MARK + 1)]
    return [math.log(w / of_class[letter_class(c)]) for c, w in zip(LETTERS, weight)]


def text_log(value: Column) -> Column:
    """The log of the probability that text has the letters of ``value`` in this order."""
    classes = F.lit([letter_class(c) for c in LETTERS])
    follows = F.lit([math.log(p) for row in FOLLOWS for p in row])
    places = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(LETTERS)))
    own = F.transform(places, lambda i: F.element_at(classes, i))
    before = F.concat(F.array(F.lit(MARK)), F.slice(own, 1, F.size(own) - 1))
    order = F.zip_with(before, own, lambda a, b: F.element_at(follows, a * (MARK + 1) + b + 1))
    return total(order) + total(F.transform(places, lambda i: F.element_at(F.lit(letter_logs()), i)))


def below(z: Column) -> Column:
    """The probability that a standard normal variable lies below ``z``, within 0.0002."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070566 * z * z * z)))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def tested(runs: Column) -> Column:
    """Adds to each run ``text_like``, its probability as text over that as a random string, and
    ``random``, the least probability of its letter counts, its runs above and below the middle of
    the alphabet, and its serial correlation if the letters were random."""

    def encoding(value: Column) -> Column:
        *others, (_, out) = ENCODINGS
        out = F.lit(out)
        for pattern, letters in reversed(others):
            out = F.when(F.regexp_like(value, F.lit(pattern)), F.lit(letters)).otherwise(out)
        return out

    def encoded(x: Column) -> Column:
        return F.struct(x.alias("x"), encoding(x["value"]).alias("letters"))

    def coded(e: Column) -> Column:
        codes = F.transform(F.split(e["x"]["value"], ""), lambda c: F.position(c, e["letters"]).cast("double"))
        return F.struct(e["x"].alias("x"), e["letters"].alias("letters"), codes.alias("codes"), text_log(e["x"]["value"]).alias("text_log"))

    def measured(x: Column) -> Column:
        codes, n = x["codes"], F.size(x["codes"]).cast("double")
        k = F.least(F.length(x["letters"]), F.lit(64)).cast("double")
        counts = F.transform(F.array_distinct(codes), lambda v: F.size(F.filter(codes, lambda c: c == v)).cast("double"))
        high = F.transform(codes, lambda c: c > k / 2)
        return F.struct(
            x["x"].alias("x"), x["text_log"].alias("text_log"), codes.alias("codes"), n.alias("n"), k.alias("k"),
            total(F.transform(counts, lambda c: c * c)).alias("squares"), (total(codes) / n).alias("mean"),
            F.size(F.filter(high, lambda h: h)).cast("double").alias("high"),
            total(F.zip_with(high, F.slice(high, 2, F.size(high)), lambda a, b: F.coalesce((a != b).cast("double"), F.lit(0.0)))).alias("turns"),
        )

    def judged(x: Column) -> Column:
        n, k, high, mean = x["n"], x["k"], x["high"], x["mean"]
        uneven = (x["squares"] * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1))
        mixed = 2 * high * (n - high) / n
        turns = F.abs(x["turns"] - mixed) / F.sqrt(F.greatest(mixed * (mixed - 1) / (n - 1), F.lit(0.01)))
        off = F.transform(x["codes"], lambda c: c - mean)
        along = total(F.zip_with(off, F.slice(off, 2, F.size(off)), lambda a, b: F.coalesce(a * b, F.lit(0.0))))
        serial = F.abs(along) / F.greatest(total(F.transform(off, lambda c: c * c)), F.lit(0.01)) * F.sqrt(n)
        # A random string may be in any of the encodings.
        ratio = F.exp(F.least(x["text_log"] + n * F.log(k) + math.log(len(ENCODINGS)), F.lit(0.0)))
        return F.struct(
            x["x"]["start"].alias("start"), x["x"]["kind"].alias("kind"), x["x"]["end"].alias("end"), n.alias("n"),
            ratio.alias("text_like"),
            F.least(below(-uneven), 2 * below(-turns), 2 * below(-serial)).alias("random"),
        )

    return F.transform(F.transform(F.transform(F.transform(runs, encoded), coded), measured), judged)


def random_runs(text: Column, false_share: float, order_level: float) -> Column:
    """Runs of key characters that look random. Among those of a text, the expected share of false
    ones stays below ``false_share``: runs that may not be words are ranked by their ratio over their
    share of the length, and the largest rank whose value is below its part of the bound decides."""
    runs = F.filter(tested(matches(text, KEY_RUN, len(PATTERNS), 20)), lambda x: x["text_like"] <= UNCLEAR)

    def weighed(all_runs: Column) -> Column:
        length = total(F.transform(all_runs, lambda x: x["n"])) / F.greatest(F.size(all_runs), F.lit(1))
        return let(length, lambda mean: F.transform(all_runs, lambda x: F.struct(
            x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"), x["random"].alias("random"),
            (x["text_like"] * mean / x["n"]).alias("p"))))

    def bound(ranked: Column) -> Column:
        return F.array_max(F.transform(ranked, lambda p, i: F.when(p <= UNCLEAR * false_share * (i + 1) / F.size(ranked), p)))

    def chosen(all_runs: Column) -> Column:
        highest = let(F.array_sort(F.transform(all_runs, lambda x: x["p"])), bound)
        return let(highest, lambda b: F.filter(all_runs, lambda x: (x["p"] <= b) & (x["random"] >= order_level)))

    plain = F.transform(let(let(runs, weighed), chosen), lambda x: F.struct(x["start"], x["kind"], x["end"]))
    return F.when(F.regexp_like(text, F.lit(KEY_RUN)), plain).otherwise(F.array()).cast(SPAN)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", false_share: float = 0.01,
                 order_level: float = 0.001) -> DataFrame:
    """Adds ``into``: ``array<struct<start, kind, end>>`` of all secrets, by start and then kind
    (its place in ``KINDS``). A run that looks random is left out where it overlaps a secret of
    known form. Null and empty texts have none."""
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = lambda found: F.transform(found, lambda x: F.struct(x["start"], x["kind"], x["end"])).cast(SPAN)
    known = F.array(*[plain(matches(whole, pattern, i, shortest)) for i, (_, pattern, shortest) in enumerate(PATTERNS)])
    unknown = random_runs(whole, false_share, order_level)
    apart = lambda spans: F.filter(unknown, lambda run: ~F.exists(spans, lambda of_kind: meets(of_kind, run)))
    return docs.withColumn(into, let(known, lambda spans: F.array_sort(F.concat(F.flatten(spans), apart(spans)))))


def span_list(secrets: Column, kinds: int = len(KINDS)) -> Column:
    """``kind:start:end`` of the secrets whose kind is one of the first ``kinds``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    chosen = F.filter(secrets, lambda x: x["kind"] < kinds)
    return F.concat_ws(",", F.transform(chosen, lambda x: F.concat_ws(":", names[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mark``; secrets that overlap share one."""
    gap = "struct<start:int,end:int>"

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        before = F.when(x["start"] >= at, F.struct(at.alias("start"), x["start"].alias("end")))
        return F.greatest(at, x["end"]), before.cast(gap)

    def cut(gaps: Column) -> Column:
        # Finding a position reads the text up to it, so each block of gaps has its own part of the text.
        first, last = F.get(gaps, F.lit(0))["start"], F.element_at(gaps, -1)["end"]
        part = F.struct(first.alias("at"), F.substring(text, first + 1, last - first).alias("text"))
        return let(part, lambda p: F.transform(gaps, lambda g: F.substring(p["text"], g["start"] - p["at"] + 1, g["end"] - g["start"])))

    gaps = F.filter(along(secrets, gap, step), lambda g: g.isNotNull())
    kept = F.flatten(F.transform(F.filter(in_blocks(gaps), lambda b: F.size(b) > 0), cut))
    rest = F.substring(text, F.array_max(F.transform(secrets, lambda x: x["end"])) + 1, F.length(text))
    return F.when(F.size(secrets) > 0, F.array_join(F.concat(kept, F.array(rest)), mark)).otherwise(text)
