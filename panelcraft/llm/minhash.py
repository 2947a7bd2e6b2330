"""Near-duplicate documents by one-permutation MinHash.

Each document's shingle hashes are dealt into bins once and the bins' smallest
hashes are its signature; an empty bin borrows the value of a filled bin in an
order that is fixed per bin (optimal densification).  Bands of the signature
name buckets.  The members of a bucket are linked by their signatures to a few
stars of likely duplicates, so candidate links grow with the bucket's size and
not with its square.  What hangs together then is compared on the full shingle
sets, which decide alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.crowds import connect, sharing
from panelcraft.llm.text import mix, release_memory, shingle_sets
from panelcraft.session import broadcast_if_small, reliable_checkpoint, spread_small_scan

BINS = 256
BAND_ROWS = 6
# Documents whose full sets one task compares at a time.
SET_BLOCK = 256
# Signatures may fall short of the true likeness by this many standard errors.
ERRORS = 4.5
# Above this size the join with the documents is a shuffled one.
BROADCAST_BYTES = 32 * 1024 * 1024


@lru_cache(1)
def _borrowing_order() -> np.ndarray:
    """For each bin, the rank at which it would borrow from every other bin."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Densified one-permutation signature of a non-empty, sorted hash set."""
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    heads = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    filled, values = bins[heads], np.zeros(BINS, np.uint64)
    values[filled] = shingles[heads]
    empty = np.ones(BINS, bool)
    empty[filled] = False
    if empty.any():
        nearest = _borrowing_order()[empty][:, filled].argmin(axis=1)
        values[empty] = shingles[heads[nearest]]
    return values


def _bands(shingles: np.ndarray) -> np.ndarray:
    count = BINS // BAND_ROWS
    rows = signature(shingles)[: count * BAND_ROWS].reshape(count, BAND_ROWS)
    weights = mix(np.arange(1, count * BAND_ROWS + 1, dtype=np.uint64)).reshape(rows.shape) | np.uint64(1)
    return mix((rows * weights).sum(axis=1)).view(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    """The set's size and a byte of each value of its signature."""
    return np.uint32(len(shingles)).tobytes() + signature(shingles).astype(np.uint8).tobytes()


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that name a shingle set."""
    return np.array([shingles.sum(), mix(shingles ^ np.uint64(0xA5A5A5A5)).sum()], np.uint64).tobytes()


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands, sketches = [], [], [], []
        for found in shingle_sets(batch.column(1), words):
            sizes.append(len(found))
            keys.append(_set_key(found) if len(found) else None)
            bands.append(_bands(found) if len(found) else None)
            sketches.append(_sketch(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["id", "print", "n_shingles", "key", "bands", "sketch"],
        )
    release_memory()


def _near_sketches(sketches: pa.Array, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which signatures agree about as often as duplicates' do."""
    rows = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(len(sketches), -1)
    values, likeness = rows[:, 4:], percent / 100
    sizes = np.minimum(rows[:, :4].copy().view(np.uint32).ravel(), BINS)
    # Small sets fill few bins, so their signatures tell less.
    least = likeness - ERRORS * np.sqrt(likeness * (1 - likeness) / np.maximum(sizes, 1))
    return lambda one, others: (values[others] == values[one]).mean(axis=1) >= np.minimum(least[one], least[others])


def _near_sets(texts: pa.Array, words: int, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which shingle sets share ``percent`` of their union."""
    sets = list(shingle_sets(texts, words))
    sizes = np.array([len(x) for x in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    marked = np.zeros(1 + max(x.max(initial=0) for x in codes), bool)

    def near(one: int, others: np.ndarray) -> np.ndarray:
        fits = 100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one])
        if fits.any():
            likely = others[fits]
            marked[codes[one]] = True
            # Sets to compare are never empty, so each has its own sum.
            known = marked[np.concatenate([codes[k] for k in likely])]
            shared = np.add.reduceat(known, np.append(0, np.cumsum(sizes[likely])[:-1]), dtype=np.int64)
            fits[fits] = 100 * shared >= percent * (sizes[one] + sizes[likely] - shared)
            marked[codes[one]] = False
        return fits

    return near


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, the row's own
    included) and ``kept`` (whether the row has that id).  Rows without words
    or text have 0 shingles and are linked with nothing.  Rows with equal sets
    form one node however many they are.  A row without an id belongs to the
    group of rows with an equal set and is never the one kept.  Rows that repeat an id are kept or dropped alike.
    Only the id and text columns are read, so other columns cannot clash.
    """
    _, named = _grouped(docs, id_col, text_col, words, percent)
    first = named.where("key is not null").groupBy("component").agg(F.min("id").alias("first_id"))
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("first_id"))
    return named.join(first, "component", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates.

    It is a row with the group's smallest id.  Rows that repeat both id and
    text count as one; rows of one id with different texts are told apart.
    Rows without an id stay.
    """
    print_, named = _grouped(docs, id_col, text_col, words, percent)
    rows = named.where("id is not null").groupBy("id", "print").agg(F.first("key").alias("key"), F.first("component").alias("component"), F.count(F.lit(1)).alias("times"))
    rows = reliable_checkpoint(rows)
    first = rows.where("key is not null").groupBy("component").agg(F.min(F.struct("id", "print")).alias("first"))
    rows = rows.join(first, "component", "left").withColumn("copy", F.coalesce(F.struct("id", "print") != F.col("first"), F.lit(False)))
    marked = reliable_checkpoint(rows.where("copy or times > 1").select("id", "print", "copy"))

    def matching(some: DataFrame, how: str) -> DataFrame:
        some = broadcast_if_small(some, max_bytes=BROADCAST_BYTES)
        return docs.join(some, (docs[id_col].cast("long") == some["id"]) & (print_ == some["print"]), how)

    return matching(marked, "left_anti").union(matching(marked.where("not copy"), "left_semi").dropDuplicates([id_col, text_col]))


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> tuple[Column, DataFrame]:
    """How a text is named, and ``(id, print, n_shingles, key, component)`` of each row."""
    text = docs[text_col]
    rows = spread_small_scan(docs.select(docs[id_col].cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("print")))
    described = reliable_checkpoint(
        rows.mapInArrow(lambda batches: _describe(batches, words), "id long, print long, n_shingles long, key binary, bands array<long>, sketch binary")
    )
    sets = described.where("key is not null").groupBy("key").agg(F.first("bands").alias("bands"), F.first("sketch").alias("item"))
    sets = reliable_checkpoint(sets.withColumn("node", F.monotonically_increasing_id()))
    buckets = sharing(sets.select("node", F.explode("bands").alias("group")))
    likely = connect(buckets, sets.select("node", "item"), lambda sketches: _near_sketches(sketches, percent))

    crowds = sharing(likely.select(F.col("component").alias("group"), "node"))
    texts = _texts(rows, described, sets.join(likely, "node", "left_semi").select("key", "node"))
    groups = connect(crowds, texts, lambda some: _near_sets(some, words, percent), SET_BLOCK)
    names = sets.select("node", "key")
    groups = groups.join(names, "node").join(names.toDF("component", "main"), "component").select("key", F.col("main").alias("component"))

    named = described.select("id", "print", "n_shingles", "key").join(groups, "key", "left")
    return F.xxhash64(text), named.withColumn("component", F.coalesce("component", "key"))


def _texts(rows: DataFrame, described: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(node, item)``: one text for each set in ``wanted``, a row ``(key, node)`` each."""
    found = described.select("id", "print", "key").where("id is not null").join(wanted, "key")
    first = found.groupBy("node").agg(F.min(F.struct("id", "print")).alias("first")).select("node", "first.*")
    return reliable_checkpoint(rows.join(first, ["id", "print"]).dropDuplicates(["node"]).select("node", F.col("text").alias("item")))
