"""Exact duplicate texts by compressed radix tries.

Every task puts the whole texts of its rows into a Patricia trie, whose
terminal nodes keep the row that stays and the number of copies.  What the
tries hold is dealt out again by the texts' length and hash, so that equal
texts meet in one trie, however many tasks had them; a text that makes up most
of the input arrives once from each.  A trie that grows too large hands on its
largest subtree, and the parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.text import release_memory
from panelcraft.session import reliable_checkpoint, spread_small_scan

GAPS = b" \t\n\v\f\r"
GAP_PATTERN = r"[\x20\x09-\x0D]+"
TRIE_BYTES = 64 * 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024
# Groups with more than this share of all rows: there are at most a thousand.
HOT_SHARE = 0.001
_NODE_BYTES = 300
_NO_ID = 2**63 - 1


class _Node:
    __slots__ = ("label", "next", "first", "copies")

    def __init__(self, label: bytes):
        self.label, self.next, self.first, self.copies = label, {}, None, 0


def _shared(one: bytes, other: bytes) -> int:
    """Length of the common beginning of two byte strings."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Distinct byte strings, each with its first row in order and its copies."""

    def __init__(self):
        self._root = _Node(b"")
        self._held: dict[int, int] = {}  # bytes below each first letter
        self.held = 0

    def add(self, text: bytes, row: tuple[int, int], copies: int = 1) -> None:
        """Insert ``text``; of its rows the smallest ``row`` is kept."""
        node, at, new = self._root, 0, 0
        while at < len(text):
            child = node.next.get(text[at])
            if child is None:
                child = node.next[text[at]] = _Node(text[at:])
                new += len(child.label) + _NODE_BYTES
            elif not text.startswith(child.label, at):
                size = _shared(child.label, text[at : at + len(child.label)])
                fork = node.next[text[at]] = _Node(child.label[:size])
                child.label = child.label[size:]
                fork.next[child.label[0]] = child
                child, new = fork, new + _NODE_BYTES
            node, at = child, at + len(child.label)
        node.first = row if node.first is None else min(node.first, row)
        node.copies += copies
        if new:
            self._held[text[0]] = self._held.get(text[0], 0) + new
            self.held += new

    def spill(self) -> Iterator[tuple[bytes, tuple[int, int], int]]:
        """Take out the largest subtree and give its texts."""
        letter = max(self._held, key=self._held.get)
        self.held -= self._held.pop(letter)
        return self._walk(self._root.next.pop(letter))

    def texts(self) -> Iterator[tuple[bytes, tuple[int, int], int]]:
        """``(text, first row, copies)`` of all that is held."""
        return self._walk(self._root)

    @staticmethod
    def _walk(node: _Node) -> Iterator[tuple[bytes, tuple[int, int], int]]:
        open_ = [(node, b"")]
        while open_:
            node, before = open_.pop()
            text = before + node.label
            if node.copies:
                yield text, node.first, node.copies
            open_.extend((child, text) for child in node.next.values())


def _merge(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[bytes, tuple[int, int], int]]:
    trie = PatriciaTrie()
    for batch in batches:
        numbers = zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True)
        for text, (order, id_, copies) in zip(batch.column(0), numbers, strict=True):
            trie.add(text.as_py().translate(None, GAPS), (order, id_), copies)
            while trie.held > most:
                yield from trie.spill()
    yield from trie.texts()


def _found(batches: Iterator[pa.RecordBatch], digest: bool, most: int) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0

    def batch() -> pa.RecordBatch:
        texts = [hashlib.sha256(text).hexdigest() if digest else text for text, _, _ in rows]
        numbers = [[r[1][0] for r in rows], [r[1][1] for r in rows], [r[2] for r in rows]]
        kinds = pa.string() if digest else pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(texts, kinds), *(pa.array(n, pa.int64()) for n in numbers)], ["text", "order", "id", "copies"])

    for row in _merge(batches, most):
        rows.append(row)
        held += len(row[0]) + 64
        if held > BATCH_BYTES:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()
    release_memory()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row of the
    group that stays: the one with the most code points, of these the one with
    the smallest id), ``group_size``, ``kept`` (whether the row has that id)
    and ``text_sha256`` of the text without white space.  A null text counts
    as empty, and all empty texts are equal.  Rows without an id belong to
    their group but stay only where no row has one, and are never marked as
    kept; rows that repeat the id that stays are all marked.  Only the id and
    text columns are read, so other columns cannot clash.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    entries = spread_small_scan(rows).select(
        F.col("text").cast("binary").alias("text"),
        (-F.length("text")).cast("long").alias("order"),
        F.coalesce("id", F.lit(_NO_ID)).alias("id"),
        F.lit(1).cast("long").alias("copies"),
    )
    once = entries.mapInArrow(lambda batches: _found(batches, False, trie_bytes), "text binary, order long, id long, copies long")
    met = once.repartition(F.length("text"), F.xxhash64("text"))
    found = met.mapInArrow(lambda batches: _found(batches, True, trie_bytes), "text string, order long, id long, copies long")
    groups = found.groupBy("text").agg(F.min(F.struct("order", "id"))["id"].alias("keep"), F.sum("copies").alias("size"))
    groups = reliable_checkpoint(groups)

    total = groups.agg(F.sum("size")).first()[0] or 0
    hot = groups.where(F.col("size") > HOT_SHARE * total).toDF("hot_text", "hot_keep", "hot_size")
    digest = F.sha2(F.regexp_replace("text", GAP_PATTERN, "").cast("binary"), 256)
    named = rows.select("id", digest.alias("digest")).join(F.broadcast(hot), F.col("digest") == F.col("hot_text"), "left")
    # Rows that have found their group get keys of their own, which match none.
    key = F.when(F.col("hot_text").isNull(), F.col("digest")).otherwise(F.coalesce(F.col("id"), F.xxhash64(F.rand(0))).cast("string"))
    named = named.withColumn("key", key).join(groups, F.col("key") == F.col("text"), "left")
    keep = F.nullif(F.coalesce("hot_keep", "keep"), F.lit(_NO_ID))
    return named.select(
        F.col("id").alias("doc_id"),
        keep.alias("keep_id"),
        F.coalesce("hot_size", "size").alias("group_size"),
        F.coalesce(F.col("id") == keep, F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
