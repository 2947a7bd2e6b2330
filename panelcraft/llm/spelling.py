"""Spelling variants: words that differ by one letter, by a pair dictionary.

The words are put into a trie from the front and into another one from the
back, and the nodes of both are numbered.  A word whose letter is passed over
is then a pair of integers, the node before the letter and the node behind it.
Two words with one pair differ in that letter at most; a word whose two parts
meet without a letter between them lacks it.  A pair is shared by as many words
as there are letters, plus one, so neighbours are counted without listing pairs
of words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.text import release_memory
from panelcraft.session import reliable_checkpoint, spread_small_scan

LETTERS = r"A-Za-zÀ-ÿ"
_HELD_WORDS = 200_000
_PART_BITS = 40
_BORDER = 1 << _PART_BITS - 1


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 6) -> DataFrame:
    """``(word, n)`` of all words of ``min_letters`` or more in whole texts.

    Words are runs of A to Z and the code points U+00C0 to U+00FF; only A to Z are
    lower-cased.  Null texts have no words.
    """
    words = regex.compile(f"[{LETTERS}]{{{min_letters},}}")

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for part in batches:
            for text in part.column(0):
                counts.update(words.findall(text.as_py().encode().lower().decode()))
                if len(counts) > _HELD_WORDS:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)
        release_memory()

    texts = spread_small_scan(docs.select(F.col(text_col).alias("text")).where("text is not null"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _borders(ends: list[tuple[int, str, str]]) -> dict[int, tuple[list[int], str, list[int]]]:
    """For each part of the sorted words, the nodes that it shares with others.

    ``ends`` are its number, first and last word.  Returns the nodes on the way
    to its first word that earlier parts have numbered, its last word, and the
    nodes on the way to that one which later parts will use too.
    """
    out, left = {}, []
    for (part, first, last), after in zip(ends, [*(first for _, first, _ in ends[1:]), ""], strict=False):
        known = left[: len(commonprefix([first, last]))]
        size = len(commonprefix([last, after]))
        right = [*known, *((part << _PART_BITS) + _BORDER + depth for depth in range(len(known), size))][:size]
        out[part] = left, last, right
        left = right
    return out


def number_nodes(words: DataFrame) -> DataFrame:
    """``(word, place, nodes)``: the trie nodes on the way to each distinct word.

    ``place`` grows in code-point order.  ``nodes`` has a number for each
    beginning of the word, the empty one (0) and the whole word included; equal
    beginnings have equal numbers and different ones different numbers.  The
    words are sorted into ranges and each is numbered by itself, as only the
    first and last words of neighbouring ranges share nodes.
    """
    ranged = reliable_checkpoint(words.select("word").repartitionByRange("word").sortWithinPartitions("word"))
    part = F.spark_partition_id().alias("part")
    ends = ranged.groupBy(part).agg(F.min("word"), F.max("word")).collect()  # a row for each task
    borders = _borders(sorted(tuple(end) for end in ends))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for batch in batches:
            places, paths = [], []
            for word in batch.column(0).to_pylist():
                if place is None:
                    base = batch.column(1)[0].as_py() << _PART_BITS
                    left, last, right = borders[base >> _PART_BITS]
                    place, new, before, nodes = base, base, word[: len(left)], [0, *left]
                size = len(commonprefix([before, word]))
                border = min(len(right), len(commonprefix([word, last])))
                nodes = [*nodes[: size + 1], *right[size:border]]
                fresh = len(word) + 1 - len(nodes)
                nodes += range(new + 1, new + 1 + fresh)
                place, new, before = place + 1, new + fresh, word
                places.append(place)
                paths.append(nodes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.int64()), pa.array(paths, pa.list_(pa.int64()))], ["word", "place", "nodes"])

    return ranged.select("word", part).mapInArrow(number, "word string, place long, nodes array<long>")


def _pairs() -> Column:
    """The node pairs of a word: ``kind`` 0 where its parts meet, 1 where a
    letter is passed over, 2 where that letter repeats the one before it."""
    size, letters = F.length("word"), F.split("word", "")

    def pair(at: Column, skipped: int, kind: Column) -> Column:
        return F.struct(F.get("heads", at).alias("head"), F.get("tails", size - at - skipped).alias("tail"), kind.alias("kind"))

    again = lambda at: F.when((at > 0) & (F.get(letters, at) == F.get(letters, at - 1)), 2).otherwise(1)
    whole = F.transform(F.sequence(F.lit(0), size), lambda at: pair(at, 0, F.lit(0)))
    return F.concat(whole, F.transform(F.sequence(F.lit(0), size - 1), lambda at: pair(at, 1, again(at))))


def _neighbours(member: Column, members: Column) -> Column:
    """The members of a pair that differ from ``member`` by one letter.

    Words that lack a letter see only the first of equal letters passed over,
    so that each neighbour is met once.
    """

    def near(other: Column) -> Column:
        replaced = (member["kind"] > 0) & (other["kind"] > 0) & (member["rank"] != other["rank"])
        return replaced | (member["kind"] + other["kind"] == 1)

    return F.filter(members, near)


def variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """Tie each word to the much more frequent word that it differs from by a letter.

    ``counts`` has distinct words and their numbers ``(word, n)``; rows without
    a word are left out.  Returns one row per word: ``word``, ``form`` (of the
    words one inserted, deleted or replaced code point away the most frequent
    one, of equal ones the first in code-point order, if it is at least
    ``ratio`` times as frequent; else null), ``root`` (the end of the chain of
    forms, or the word itself), ``n``, ``n_near`` (how many such words there
    are) and ``form_n``.
    """
    counts = reliable_checkpoint(counts.select("word", F.col("n").cast("long").alias("n")).where("word != ''"))
    heads = number_nodes(counts).withColumnRenamed("nodes", "heads")
    tails = number_nodes(counts.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.col("nodes").alias("tails"))
    words = reliable_checkpoint(counts.join(heads, "word").join(tails, "word"))

    # The greatest rank is the most frequent word, and the first of equal ones.
    rank = F.struct("n", (-F.col("place")).alias("back"))
    pairs = words.select(rank.alias("rank"), F.inline(_pairs()))
    met = pairs.groupBy("head", "tail").agg(F.collect_list(F.struct("rank", "kind")).alias("members")).where(F.size("members") > 1)

    def seen(member: Column) -> Column:
        near = _neighbours(member, F.col("members"))
        return F.struct(member["rank"]["back"].alias("back"), F.size(near).alias("near"), F.array_max(F.transform(near, lambda x: x["rank"])).alias("best"))

    found = met.select(F.inline(F.transform("members", seen))).groupBy("back").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))
    found = found.select((-F.col("back")).alias("place"), "n_near", "best")
    words = words.select("word", "n", "place").join(found, "place", "left")
    words = reliable_checkpoint(words.withColumn("form_place", F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.back"))))

    names = words.select("place", "word", "n")
    roots = _chain_ends(words.where("form_place is not null").select("place", F.col("form_place").alias("root_place")))
    return (
        words.join(roots, "place", "left")
        .join(names.toDF("form_place", "form", "form_n"), "form_place", "left")
        .join(names.select(F.col("place").alias("root_place"), F.col("word").alias("root")), "root_place", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def _chain_ends(steps: DataFrame) -> DataFrame:
    """Follow ``(place, root_place)`` to the last place, twice as far each time.

    Each form is more frequent than the word before it, so chains end and are
    no longer than the logarithm of the largest count.
    """
    steps = reliable_checkpoint(steps)
    while True:
        further = steps.toDF("root_place", "further")
        moved = steps.join(further, "root_place", "left")
        if moved.where("further is not null").isEmpty():
            return steps
        steps = reliable_checkpoint(moved.select("place", F.coalesce("further", "root_place").alias("root_place")))
