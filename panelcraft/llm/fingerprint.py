"""Fingerprints of documents as multisets of paragraphs.

Each paragraph is hashed to a wide vector of numbers, and a document's
fingerprint is the sum of its paragraphs' vectors modulo powers of two.  The
order of paragraphs therefore does not matter, and a paragraph can be added to
or taken from a fingerprint without the rest of the text.  The first part of
the vector comes from the whole paragraph and decides equality; the second
counts the paragraph's runs of words by hash and tells how alike texts are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMS = 8
COUNT_WORDS = 40
RUN_WORDS = 8
_SUM_MODULUS = 1 << 32
# Three counts of twenty bits share a number; their sum stays below 2**60.
_BITS, _EACH = 20, 3
_COUNT_MASK = (1 << _BITS * _EACH) - 1


def _paragraphs(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: F.trim(p) != "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column) -> Column:
    """``struct(sums, counts)`` of a whole text.

    Paragraphs are the lines that hold more than blanks.  A null, empty or
    blank text has a fingerprint of zeros.  Repeated paragraphs count as often
    as they occur.
    """
    return _let(_paragraphs(text), lambda p: F.struct(_sums(p).alias("sums"), _let(_marks(p), _counts).alias("counts")))


def _sums(paragraphs: Column) -> Column:
    return F.array(*[_sum(paragraphs, seed) for seed in range(SUMS)])


def _sum(paragraphs: Column, seed: int) -> Column:
    hashed = lambda p: F.pmod(F.xxhash64(F.lit(seed), p), F.lit(_SUM_MODULUS))
    return F.aggregate(paragraphs, F.lit(0).cast("long"), lambda a, p: (a + hashed(p)) % _SUM_MODULUS)


def _marks(paragraphs: Column) -> Column:
    """For each run of words, the number that it raises and by how much."""
    runs = F.flatten(F.transform(paragraphs, lambda p: F.regexp_extract_all(p, F.lit(rf"(?:\S+\s*){{1,{RUN_WORDS}}}"), F.lit(0))))
    lanes = F.transform(runs, lambda r: F.pmod(F.xxhash64(F.rtrim(r)), F.lit(COUNT_WORDS * _EACH)))
    ones = F.array(*[F.lit(1 << _BITS * k).cast("long") for k in range(_EACH)])
    return F.transform(lanes, lambda x: F.struct((x % COUNT_WORDS).alias("word"), ones[F.floor(x / COUNT_WORDS).cast("int")].alias("one")))


def _counts(marks: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.transform(
        F.sequence(F.lit(0), F.lit(COUNT_WORDS - 1)),
        lambda k: F.aggregate(F.filter(marks, lambda m: m["word"] == k), zero, lambda a, m: (a + m["one"]).bitwiseAND(F.lit(_COUNT_MASK))),
    )


def add(one: Column, other: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return _combine(one, other, 1)


def remove(one: Column, other: Column) -> Column:
    """The fingerprint of ``one`` without the paragraphs of ``other``."""
    return _combine(one, other, -1)


def _combine(one: Column, other: Column, sign: int) -> Column:
    sums = F.zip_with(one["sums"], other["sums"], lambda a, b: F.pmod(a + sign * b, F.lit(_SUM_MODULUS)))
    counts = F.zip_with(one["counts"], other["counts"], lambda a, b: (a + sign * b).bitwiseAND(F.lit(_COUNT_MASK)))
    return F.struct(sums.alias("sums"), counts.alias("counts"))


def as_text(print_: Column) -> Column:
    """A fingerprint as fixed-width hexadecimal digits."""
    parts = [F.transform(print_["sums"], lambda x: F.lpad(F.hex(x), 8, "0")), F.transform(print_["counts"], lambda x: F.lpad(F.hex(x), _BITS * _EACH // 4, "0"))]
    return F.lower(F.concat_ws("", *parts))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprinted texts are: 1 if equal, about 0 if unrelated.

    The correlation of their counts, not below 0.  With a text that has no
    words, only an equal fingerprint is alike.
    """
    pairs = F.zip_with(one["counts"], other["counts"], lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    zero = F.struct(*[F.lit(0.0).alias(n) for n in ("a", "b", "aa", "bb", "ab")])

    def step(s: Column, pair: Column) -> Column:
        a, b = ([F.shiftright(pair[n], _BITS * k).bitwiseAND(F.lit((1 << _BITS) - 1)).cast("double") for k in range(_EACH)] for n in ("a", "b"))
        total = lambda *xs: sum(xs[1:], xs[0])
        return F.struct(
            (s["a"] + total(*a)).alias("a"),
            (s["b"] + total(*b)).alias("b"),
            (s["aa"] + total(*[x * x for x in a])).alias("aa"),
            (s["bb"] + total(*[x * x for x in b])).alias("bb"),
            (s["ab"] + total(*[x * y for x, y in zip(a, b)])).alias("ab"),
        )

    lanes = COUNT_WORDS * _EACH

    def finish(s: Column) -> Column:
        spread = (s["aa"] - s["a"] * s["a"] / lanes) * (s["bb"] - s["b"] * s["b"] / lanes)
        return F.when(spread > 0, (s["ab"] - s["a"] * s["b"] / lanes) / F.sqrt(spread)).otherwise(0.0)

    close = F.aggregate(pairs, zero, step, finish)
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), close)))
