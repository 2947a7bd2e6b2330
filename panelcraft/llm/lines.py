"""Removal of repeated and nearly repeated lines.

Short lines repeat another one if all their words are equal.  Longer ones are
compared in a normal form without case, digits' values and most punctuation.
Equal lines are counted together.  Different ones are described by MinHashes of
their word pairs; lines that agree in a band of these are compared by edit
distance over words where they meet, and of each connected group the first
occurrence stays.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.crowds import connect, sharing
from panelcraft.llm.text import LETTERS, mix, release_memory, row_chunks, sequence_hashes, text_buffers, word_hashes
from panelcraft.session import broadcast_if_small, reliable_checkpoint, spread_small_scan

MIN_WORDS = 5
SIMILARITY = 0.8
# Lines that share four fifths of their words agree in one band of 20 nearly always.
BANDS = 20
BAND_ROWS = 3
# Lines of more words are compared edit by edit, as their bit sets would grow with the square.
BIT_WORDS = 4096
# Above this size the join with the documents is a shuffled one.
BROADCAST_BYTES = 32 * 1024 * 1024


def _plain_letters() -> np.ndarray:
    """Byte numbers in which all digits are one and ASCII marks are nothing."""
    letters = LETTERS.copy()
    letters[list(b"0123456789")] = letters[ord("0")]
    letters[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 0
    return letters


_PLAIN = _plain_letters()
_EXACT = LETTERS.copy()
_EXACT[65:91] = mix(np.arange(1001, 1027, dtype=np.uint64))
# First bytes of Chinese and Japanese letters, which have no white space between words.
_ALONE = (np.arange(256) >= 0xE3) & (np.arange(256) <= 0xE9)
_SEEDS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _bands(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row with words, ``BANDS`` numbers made of MinHashes of its
    pairs of neighbouring words; the end of the row counts as a word."""
    after = np.append(words[1:], np.uint64(0))
    after[first[1:] - 1] = 0
    pairs, out = mix(words * np.uint64(3) + after + np.uint64(1)), np.zeros((len(first) - 1, BANDS), np.uint64)
    mixed, high = np.empty_like(pairs), np.empty_like(pairs)
    for k, seed in enumerate(_SEEDS):
        np.multiply(pairs, seed, out=mixed)
        mixed ^= np.right_shift(mixed, np.uint64(32), out=high)
        mixed *= _SEEDS[0]
        out[:, k // BAND_ROWS] += np.minimum.reduceat(mixed, first[:-1]) * seed
    return (mix(out) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _describe(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """``(id, line, key, bands)`` of all lines with a word; those of fewer than
    ``least`` words have no bands."""
    for batch in batches:
        data, bounds = text_buffers(batch.column(1))
        for start, stop in row_chunks(bounds):
            part, edges = data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]
            breaks = np.flatnonzero(part == 10)
            begins = np.sort(np.concatenate([edges[:-1], breaks + 1]), kind="stable")
            count = 1 + np.diff(np.searchsorted(breaks, edges))
            words, first = word_hashes(part, np.append(begins, len(part)), _PLAIN, _ALONE)
            sizes = np.diff(first)
            filled = np.flatnonzero(sizes)
            if not len(filled):
                continue
            keys, short = sequence_hashes(words, first), sizes < least
            length = np.diff(np.append(begins, len(part)))
            exact = word_hashes(part[np.repeat(short, length)], np.append(0, np.cumsum(length[short])), _EXACT)
            keys[short] = mix(sequence_hashes(*exact) + np.uint64(1))
            row = np.repeat(np.arange(stop - start), count)[filled]
            line = filled - (np.cumsum(count) - count)[row]
            long = ~short[filled]
            bands = _bands(words[np.repeat(~short, sizes)], np.append(0, np.cumsum(sizes[~short]))) if long.any() else np.empty((0, BANDS), np.int32)
            offsets = pa.array(np.append(0, np.cumsum(long * BANDS)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row + start)), pa.array(line.astype(np.int32)), pa.array(keys[filled].view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel()))],
                ["id", "line", "key", "bands"],
            )
    release_memory()


def edit_similarity(one: list[int], other: list[int], least: float) -> bool:
    """Whether insertions and deletions of words leave ``least`` of both lines.

    With ``d`` of them between lines of ``n`` and ``m`` words the similarity is
    ``1 - d / (n + m)``.
    """
    most = int((1 - least) * (len(one) + len(other)) + 1e-9)
    if min(len(one), len(other)) > BIT_WORDS:
        return _within_edits(one, other, most)
    return len(one) + len(other) - 2 * _common_words(*sorted((one, other), key=len)) <= most


def _common_words(short: list[int], long: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for each word of
    ``short`` between the ends that both lines have."""
    size = len(short)
    start = next((k for k, (a, b) in enumerate(zip(short, long)) if a != b), size)
    short, long = short[start:][::-1], long[start:][::-1]
    end = next((k for k, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    short, long = short[end:], long[end:]
    places: dict[int, int] = {}
    for k, word in enumerate(short):
        places[word] = places.get(word, 0) | 1 << k
    every = (1 << len(short)) - 1
    open_places = every
    for word in long:
        hit = open_places & places.get(word, 0)
        if hit:
            open_places = (open_places + hit | open_places - hit) & every
    return size - open_places.bit_count()


def _within_edits(one: list[int], other: list[int], most: int) -> bool:
    """Whether ``most`` edits are enough; takes memory for the edits only and
    stops as soon as too many are needed."""
    n, m = len(one), len(other)
    # Words that the other line lacks must go in any case.
    if n + m - 2 * sum((Counter(one) & Counter(other)).values()) > most:
        return False
    reach = {1: 0}
    for edits in range(most + 1):
        for k in range(-edits, edits + 1, 2):
            x = reach.get(k + 1, -1) if k == -edits or (k != edits and reach.get(k - 1, -1) < reach.get(k + 1, -1)) else reach[k - 1] + 1
            y = x - k
            while x < n and y < m and one[x] == other[y]:
                x, y = x + 1, y + 1
            if x >= n and y >= m:
                return True
            reach[k] = x
    return False


def _near_lines(texts: pa.Array, least: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which lines are alike enough by edit distance."""
    data, bounds = text_buffers(texts)
    parts = [word_hashes(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], _PLAIN, _ALONE) for a, b in row_chunks(bounds)]
    sizes = np.concatenate([np.diff(first) for _, first in parts])
    ends = np.cumsum(sizes)
    codes = np.unique(np.concatenate([words for words, _ in parts]), return_inverse=True)[1]
    begins, marked = ends - sizes, np.zeros(len(codes), bool)

    def near(one: int, others: np.ndarray) -> np.ndarray:
        own, first = codes[begins[one] : ends[one]], begins[others[0]]
        marked[own] = True
        known = np.append(0, np.cumsum(marked[codes[first : ends[others[-1]]]]))
        marked[own] = False
        # Words that only one of the lines has must go in any case.
        total, shared = sizes[others] + sizes[one], known[ends[others] - first] - known[begins[others] - first]
        fits = total - 2 * np.minimum(shared, sizes[one]) <= (1 - least) * total + 1e-9
        likely = np.flatnonzero(fits)
        words = own.tolist() if len(likely) else []
        for k in likely:
            fits[k] = edit_similarity(words, codes[begins[others[k]] : ends[others[k]]].tolist(), least)
        return fits

    return near


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, least: float = SIMILARITY) -> DataFrame:
    """``(id, drop)``: the numbers, from 0, of the lines that repeat an earlier one.

    The first occurrence of a group is the one in the document with the
    smallest id, and the first line there.  Lines of fewer than ``min_words``
    words must be equal to count as repeated; blank lines stay.  Null and empty texts have no lines to drop; rows
    without an id are not compared.  Rows that repeat an id should have been
    merged before: their lines count as lines of one document.
    """
    rows = spread_small_scan(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null"))
    lines = reliable_checkpoint(rows.mapInArrow(lambda batches: _describe(batches, min_words), "id long, line int, key long, bands array<int>"))
    # The first occurrence brings the bands along, so lines are grouped and stored once.
    first = lines.groupBy("key").agg(F.min(F.struct("id", "line", "bands")).alias("first"), F.count(F.lit(1)).alias("times"))
    first = reliable_checkpoint(first)
    known = first.select("key", F.struct("first.id", "first.line").alias("first"), "times")

    bucket = F.shiftleft(F.col("band").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(F.lit(2**32 - 1)))
    buckets = first.select(F.col("key").alias("node"), F.posexplode("first.bands").alias("band", "value")).select(bucket.alias("group"), "node")
    buckets = sharing(buckets)
    groups = connect(buckets, _line_texts(rows, known, buckets), lambda texts: _near_lines(texts, least))

    grouped = known.join(groups.withColumnRenamed("node", "key"), "key", "left").where("times > 1 or component is not null")
    grouped = grouped.withColumn("component", F.coalesce("component", "key"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = grouped.join(kept, "component").select("key", "kept")
    dropped = lines.join(repeated, "key").where(F.struct("id", "line") != F.col("kept"))
    return dropped.groupBy("id").agg(F.collect_set("line").alias("drop"))


def _line_texts(rows: DataFrame, known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(node, item)``: the lines in ``wanted``, read from their first occurrence."""
    places = known.join(wanted.select(F.col("node").alias("key")).distinct(), "key", "left_semi").select("key", "first.*")
    places = reliable_checkpoint(places.groupBy("id").agg(F.collect_list(F.struct("key", "line")).alias("wanted")))
    found = rows.join(broadcast_if_small(places, max_bytes=BROADCAST_BYTES), "id")
    pick = lambda lines: F.transform("wanted", lambda w: F.struct(w["key"].alias("node"), F.get(lines, w["line"]).alias("item")))
    return reliable_checkpoint(found.select(F.inline(F.transform(F.array(F.split("text", "\n")), pick)[0])))


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, all rows and columns kept.

    See ``repeated_lines`` for what is dropped.  A text that loses all its
    lines becomes empty; a null text stays null.
    """
    drops = reliable_checkpoint(repeated_lines(docs, id_col, text_col, min_words, least))
    joined = docs.alias("d").join(broadcast_if_small(drops, max_bytes=BROADCAST_BYTES).alias("r"), F.col(f"d.{id_col}") == F.col("r.id"), "left")
    text = F.col(f"d.{text_col}")

    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("r.drop"))
        return F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")

    cleaned = F.when(F.col("r.drop").isNull(), text).otherwise(F.transform(F.array(F.split(text, "\n")), without)[0])
    return joined.select(*[cleaned.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns])
