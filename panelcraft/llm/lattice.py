"""Near-duplicate embeddings by E8 lattice hashing.

A random rotation cuts each unit vector into parts of eight dimensions, and
each part is decoded to the nearest point of the E8 lattice, which names a
cell of one table.  As the parts make up the whole vector, two close vectors
are close in at least one of them.  A vector also looks into the cells next to
its own; the cosine of all pairs that meet is then computed in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.components import connected_components
from panelcraft.llm.text import mix
from panelcraft.session import reliable_checkpoint, spread_small_scan

TABLES = 8
PROBES = 2
# Length of a unit vector's part in lattice units is about FINENESS / sqrt(8).
FINENESS = 5.0
BLOCK = 1024


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to the neighbouring cells."""
    whole = [[(s, t)[(i, j).index(k)] if k in (i, j) else 0 for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    half = [signs for signs in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0]
    return np.array([*whole, *half], float)


_NEXT = _shortest()
_WEIGHTS = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
_TABLE = mix(np.arange(101, 101 + TABLES, dtype=np.uint64))


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest integer point with an even sum."""
    near = np.rint(x)
    off = x - near
    odd, worst = np.flatnonzero(near.sum(axis=1) % 2), np.abs(off).argmax(axis=1)
    near[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8: integers, or integers and a half, with even sum."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    return np.where(((x - whole) ** 2).sum(axis=1, keepdims=True) <= ((x - half) ** 2).sum(axis=1, keepdims=True), whole, half)


@lru_cache(8)
def _rotations(size: int) -> list[np.ndarray]:
    """One projection to eight dimensions for each table."""
    wide, parts = -(-size // 8) * 8, -(-size // 8)
    turned = [np.linalg.qr(np.random.default_rng([size, k]).normal(size=(wide, wide)))[0][:size] for k in range(-(-TABLES // parts))]
    return [turned[t // parts][:, t % parts * 8 : t % parts * 8 + 8] * FINENESS * np.sqrt(wide / 64) for t in range(TABLES)]


def cells(unit: np.ndarray) -> np.ndarray:
    """Cell numbers of unit vectors: (vector, table, own cell and ``PROBES`` next ones)."""
    out = np.empty((len(unit), TABLES, 1 + PROBES), np.int64)
    for t, turn in enumerate(_rotations(unit.shape[1])):
        part = unit @ turn
        own = nearest_point(part)
        # The next cell with the nearest centre is the one most in the direction of the offset.
        order = np.argsort(-((part - own) @ _NEXT.T), axis=1, kind="stable")[:, :PROBES]
        points = np.concatenate([own[:, None], own[:, None] + _NEXT[order]], axis=1)
        coded = (np.rint(points * 2).astype(np.int64).view(np.uint64) * _WEIGHTS).sum(axis=2)
        out[:, t] = mix(coded + _TABLE[t]).view(np.int64)
    return out


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(node, label, size, cell, home)`` for each cell that a vector looks into."""
    for batch in batches:
        sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            found = cells(_unit(part.column(2)))
            each = np.repeat(np.arange(part.num_rows), TABLES * (1 + PROBES))
            home = np.tile(np.arange(1 + PROBES) == 0, part.num_rows * TABLES)
            columns = [part.column(0).take(pa.array(each)), part.column(1).take(pa.array(each)), pa.array(np.full(len(each), size, np.int32)), pa.array(found.ravel()), pa.array(home)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "label", "size", "cell", "home"])


def _first_meeting(one: np.ndarray, other: np.ndarray, cell: int) -> np.ndarray:
    """Whether ``cell`` is the first in which each pair of cell sets meets.

    ``one`` belongs to the pair's smaller node.  A pair meets where a vector's
    own cell is among the other's; the smaller node's own cell comes first.
    """
    at_one = (other == one[:, :, :1]).any(axis=2)
    at_other = (one == other[:, :, :1]).any(axis=2)
    table = (at_one | at_other).argmax(axis=1)
    row = np.arange(len(one))
    return np.where(at_one[row, table], one[row, table, 0], other[row, table, 0]) == cell


def _compare(group: pa.RecordBatch, least: float) -> pa.RecordBatch | None:
    """Links of one block: per node the copies linked and a linked root."""
    cell, node, copies, side, home = (group.column(name).to_numpy(zero_copy_only=False) for name in ("cell", "node", "copies", "side", "home"))
    unit = _unit(group.column("embedding"))
    a = np.flatnonzero(side != 1)
    b = np.flatnonzero(side != 0)
    close = (unit[a] @ unit[b].T >= least) & (home[a][:, None] | home[b]) & (node[a][:, None] != node[b])
    if not close.any():
        return None
    i, j = np.nonzero(close)
    i, j = a[i], b[j]
    once = node[i] < node[j] if side[0] == 2 else np.ones(len(i), bool)
    low, high = np.where(node[i] < node[j], i, j)[once], np.where(node[i] < node[j], j, i)[once]
    placed, links = cells(unit), np.zeros(len(node), np.int64)
    for start in range(0, len(low), 1 << 17):
        x, y = low[start : start + (1 << 17)], high[start : start + (1 << 17)]
        first = _first_meeting(placed[x], placed[y], cell[0])
        np.add.at(links, x[first], copies[y[first]])
        np.add.at(links, y[first], copies[x[first]])
    root, before = node.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, low, before[high])
        np.minimum.at(root, high, before[low])
    some = (links > 0) | (root != node)
    return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (node, links, root)], ["node", "links", "root"])


def _compare_all(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare runs of rows of one block; rows arrive sorted by block."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        keys = np.column_stack([batch.column(name).fill_null(0).to_numpy(zero_copy_only=False) for name in ("label", "size", "cell", "block")])
        bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        for start, stop in zip(bounds, bounds[1:]):
            if found := _compare(batch.slice(start, stop - start), least):
                yield found
        rest = batch.slice(bounds[-1])
    if rest is not None and rest.num_rows and (found := _compare(rest, least)):
        yield found


def near_duplicates(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable, its own included)
    and ``kept`` (whether the row has that id).  A vector links with nothing
    if it or its label is null, if it is empty or zero or if a component is
    null or not finite; vectors of different lengths never link.  Equal
    vectors are one node with a number of copies, so a row that repeats id
    and vector links with its repeat.  Every link reported has its cosine
    computed in double precision; the tables find over 99.9 % of the links at
    a cosine of 0.93 and more of closer ones.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    nodes = rows.where(usable).groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    nodes = reliable_checkpoint(nodes.withColumn("node", F.monotonically_increasing_id()))

    placed = spread_small_scan(nodes.select("node", "label", "embedding")).mapInArrow(_place, "node long, label long, size int, cell long, home boolean")
    placed = reliable_checkpoint(placed)
    key = ["label", "size", "cell"]
    full = placed.groupBy(key).agg(F.count(F.lit(1)).alias("members"), F.max("home").alias("settled")).where("members > 1 and settled")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Members of a crowded cell meet in blocks: each pair of its parts is one.
    spread = placed.join(full.withColumn("blocks", blocks).drop("members", "settled"), key).withColumn("own", own)
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    spread = spread.select("node", *key, block.alias("block"), side.alias("side"), "home")
    met = spread.join(nodes.select("node", "copies", "embedding"), "node").repartition(*key, "block").sortWithinPartitions(*key, "block")
    found = reliable_checkpoint(met.mapInArrow(lambda batches: _compare_all(batches, least), "node long, links long, root long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = nodes.join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(first, "component").select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.withColumn("usable", usable).join(named.withColumn("usable", F.lit(True)), ["usable", "label", "embedding"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
