"""Links between alike items that share a group, whatever the group's size.

A task that holds a group looks for its links like a flood: what one item
reaches is compared with the rest only, until nothing is left to reach.  So a
crowd of alike items costs little more than one comparison each, and only the
links found leave the task, never pairs to compare.

A large group is dealt out in blocks that have some members in common.  Items
that stay apart from the group's largest component then visit the other blocks,
where they are compared with the members that live there but not with each
other.  So every pair not yet connected is compared, once or twice, however many
items stay apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.components import connected_components
from panelcraft.llm.text import release_memory
from panelcraft.session import reliable_checkpoint

BLOCK = 1024
COMMON = 16
# Visitors come to a block from this many others at a time, so that a task never holds a whole crowd.
HOMES = 4

# Takes the items of many groups; the result tells which of ``others``, ascending
# positions within one group, are near the item ``one`` of that group.
Near = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def flood(left: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray], visits: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The connected ones of the items ``left``, component by component.

    With ``visits``, which marks the visitors among all items, only visitors and
    residents are compared with each other."""
    while len(left) > 1:
        reached, found, left = [left[0]], [left[:1]], left[1:]
        while reached and len(left):
            one = reached.pop()
            hit = np.ones(len(left), bool) if visits is None else visits[left] != visits[one]
            if hit.any():
                hit[hit] = near(one, left[hit])
            if hit.any():
                found.append(left[hit])
                reached.extend(left[hit])
                left = left[~hit]
        if len(found) > 1:
            yield np.concatenate(found)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Batches of whole ``(group, block)`` runs with the runs' bounds; rows arrive sorted by them."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)]
        bounds = [0, *(np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1).tolist()]
        if bounds[-1]:
            yield batch.slice(0, bounds[-1]), bounds
        rest = batch.slice(bounds[-1])
    if rest is not None and rest.num_rows:
        yield rest, [0, rest.num_rows]


def _links(members: DataFrame, near: Near) -> DataFrame:
    """``(a, b)`` within each ``(group, block)`` of ``members``: a star around
    the smallest node of each component.  If ``members`` has a column ``visits``,
    only visitors and residents are compared with each other."""
    columns = ["group", "block", "node", "item", *[c for c in members.columns if c == "visits"]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _whole_blocks(batches):
            nodes, close, stars = batch.column(2).to_numpy(), near(batch.column(3)), []
            visits = batch.column(4).to_numpy(zero_copy_only=False) if len(columns) > 4 else None
            for start, stop in zip(bounds, bounds[1:]):
                stars += (np.sort(nodes[found]) for found in flood(np.arange(start, stop), close, visits))
            if stars:
                hubs = np.repeat([star[0] for star in stars], [len(star) - 1 for star in stars])
                yield pa.RecordBatch.from_arrays([pa.array(hubs), pa.array(np.concatenate([star[1:] for star in stars]))], ["a", "b"])
        release_memory()

    dealt = members.select(*columns).repartition("group", "block").sortWithinPartitions("group", "block")
    return dealt.mapInArrow(run, "a long, b long")


def sharing(members: DataFrame) -> DataFrame:
    """The rows ``(group, node)`` of groups with several members, and the group's ``size``.

    Alike items share many groups.  Of groups with the very same members only
    one is returned, as searching it again would find nothing new.
    """
    # Dealt out once for the sizes and the join with them, as both need the same rows.
    members = members.where("group is not null").repartition("group")
    name = lambda seed: F.bit_xor(F.xxhash64("node", F.lit(seed)))
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("size"), name(1).alias("one"), name(2).alias("two")).where("size > 1")
    once = sizes.groupBy("size", "one", "two").agg(F.min("group").alias("group")).select("group", "size")
    return reliable_checkpoint(members.join(once, "group"))


def connect(members: DataFrame, items: DataFrame, near: Near, block: int = BLOCK) -> DataFrame:
    """Components ``(node, component)`` of the links between near items of a group.

    ``members`` is what ``sharing`` returns, with long numbers for groups and
    nodes, and ``items`` has one row ``(node, item)`` for each node; a node may
    be in several groups.  Nodes without a link have no row.
    """
    placed = members.withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    common = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", "group"), F.col("size")) < COMMON)
    dealt = placed.select("group", "node", F.explode(F.when(common, every).otherwise(F.array(own))).alias("block"))
    groups = connected_components(_links(dealt.join(items, "node"), near))

    large = placed.where("blocks > 1")
    if large.isEmpty():
        return groups
    large = large.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    large = reliable_checkpoint(large)
    shares = large.groupBy("group", "component").agg(F.count(F.lit(1)).alias("share"))
    mixed = shares.groupBy("group").agg(F.max(F.struct("share", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    # Each block is searched once for every ``HOMES`` blocks that visitors come from.
    turns = F.ceil(F.col("blocks") / HOMES).cast("int")
    place = lambda block, turn, visits: F.struct((block * turns + turn).alias("block"), F.lit(visits).alias("visits"))
    home = F.transform(F.sequence(F.lit(0), turns - 1), lambda turn: place(own, turn, False))
    abroad = F.transform(F.filter(every, lambda block: block != own), lambda block: place(block, F.floor(own / HOMES).cast("int"), True))
    places = F.when(F.col("component") != F.col("main"), F.concat(home, abroad)).otherwise(home)
    dealt = large.join(mixed, "group").select("group", "node", F.inline(places))
    known = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
    return connected_components(known.union(_links(dealt.join(items, "node"), near)))
