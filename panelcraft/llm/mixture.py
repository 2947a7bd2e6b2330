"""Mixing sources to target weights, shard by shard.

Every source is cut into blocks of documents in random order.  How many blocks
of each source a mix takes is fixed by its target; a tree then halves these
quotas over the output shards again and again, each time drawing the left
half's share without replacement, so that every shard is a fair sample of the
whole mix and the quotas add up exactly.  Only the quotas, a row per source
and shard, are handled outside of DataFrames.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 200_000
SHARD_WORDS = 4_000_000


def targets(sizes: list[int], weights: list[float], total: float, most_repeats: float) -> list[float]:
    """Words to take from each source: ``total`` shared by weight.

    No source gives more than ``most_repeats`` times its size; what it cannot
    give is shared again among the others by weight.
    """
    out, open_, left = [0.0] * len(sizes), {k for k, w in enumerate(weights) if w > 0}, total
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if weights[k] * unit >= most_repeats * sizes[k]}
        for k in full or open_:
            out[k] = most_repeats * sizes[k] if full else weights[k] * unit
        left -= sum(out[k] for k in full)
        open_ = open_ - full if full else set()
    return out


def split_quotas(quotas: dict[int, int], shards: int, seed: int) -> list[dict[int, int]]:
    """Deal whole blocks of several sources to ``shards`` outputs.

    Shard sizes differ by one block at most.  Each node of the tree draws the
    blocks of its left half from its own, which makes their numbers
    multivariate hypergeometric.
    """
    if shards == 1:
        return [quotas]
    half = shards // 2
    sources, draw = [*quotas], random.Random(f"{seed} {shards} {sorted(quotas.items())}")
    taken = draw.sample(sources, sum(quotas.values()) * half // shards, counts=[*quotas.values()])
    left = {s: taken.count(s) for s in sources}
    right = {s: quotas[s] - left[s] for s in sources}
    return split_quotas(left, half, seed) + split_quotas(right, shards - half, seed + 1)


def draw(docs: DataFrame, weights: dict[str | None, float], total: float = 1.0, most_repeats: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", key: Column | None = None) -> DataFrame:
    """Decide how often each document enters the mix, and into which shards.

    ``weights`` names the share of each source; sources that it leaves out
    give nothing.  The mix has ``total`` times the words of all documents.
    Returns one row per input row: ``doc_id``, ``size`` (words), the
    ``source_size`` and ``target`` of its source in words, and ``shards``, one
    entry for each time it is taken.  A source's words come within half a
    document of its target, and no row is taken over ``most_repeats`` times.
    A null text has no words; a null source is a source of its own.  Rows that
    repeat an id are drawn one by one; ``key`` may name them and is then
    returned too.  Equal input and seed give an equal mix.
    """
    keys = [] if key is None else ["key"]
    rows = docs.select(*[key.alias(k) for k in keys], F.col(id_col).alias("doc_id"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.col(source_col).alias("source"))
    rows = reliable_checkpoint(rows)
    spark = docs.sparkSession
    sizes = dict(rows.groupBy("source").agg(F.sum("size")).collect())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = targets([sizes[s] for s in names], [weights.get(s, 0) for s in names], total * sum(sizes.values()), most_repeats)
    parts = [max(1, -(-sizes[s] // BLOCK_WORDS)) for s in names]
    plan = [{"number": k, "source": s, "source_size": sizes[s], "target": wanted[k], "blocks": parts[k]} for k, s in enumerate(names)]
    # One row for each source that has a weight, so it fits every executor.
    sources = F.broadcast(_table(spark, plan, "number int, source string, source_size long, target double, blocks int"))

    placed = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop("source")
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = placed.withColumns({"order": order, "block": F.pmod(F.shiftright(order, 20), "blocks").cast("int")})
    blocks = placed.groupBy("number", "block", "source_size", "target").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = reliable_checkpoint(blocks.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))))

    passes = F.greatest(F.lit(0), F.ceil((F.col("target") - F.col("start")) / F.col("source_size")))
    quotas = dict(blocks.where("source_size > 0").groupBy("number").agg(F.sum(passes)).collect())
    quotas = {k: int(n) for k, n in sorted(quotas.items()) if n}
    shards = max(1, round(sum(wanted) / SHARD_WORDS))
    given, runs = dict.fromkeys(quotas, 0), []
    for shard, share in enumerate(split_quotas(quotas, shards, seed)):
        for number, count in share.items():
            if count:
                runs.append({"number": number, "shard": shard, "first": given[number], "last": given[number] + count - 1})
                given[number] += count
    # The draws of a source are numbered pass by pass, and by block within one.
    draws = _table(spark, runs, "number int, shard int, first int, last int").select("number", "shard", F.explode(F.sequence("first", "last")).alias("draw"))
    taken = blocks.select("number", "block", "start", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))).alias("pass")).where(F.col("start").isNotNull())
    taken = taken.join(blocks.select("number", "block", "source_size", "target"), ["number", "block"]).where("pass * source_size + start < target")
    ranked = taken.withColumn("draw", F.row_number().over(Window.partitionBy("number").orderBy("pass", "block")) - 1)
    home = ranked.join(draws, ["number", "draw"]).groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard")))["shard"].alias("shards"))
    home = blocks.select("number", "block", "start").join(home, ["number", "block"], "left")

    earlier = Window.partitionBy("number", "block").orderBy("order", "doc_id", "size", *keys).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("inside", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(home, ["number", "block"])
    middle = F.col("start") + F.col("inside") + F.col("size") / 2
    times = F.when(F.col("size") > 0, F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(0)
    shards_taken = F.slice(F.coalesce("shards", F.array().cast("array<int>")), 1, F.greatest(F.lit(0), times).cast("int"))
    return placed.select(*keys, "doc_id", "size", "source_size", "target", shards_taken.alias("shards"))


def _table(spark, rows: list[dict], schema: str) -> DataFrame:
    """A small table from rows known where the job is started."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")))


def mix(docs: DataFrame, weights: dict[str | None, float], total: float = 1.0, most_repeats: int = 2, seed: int = 0, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """The mixed documents with all their columns, shuffled within each shard.

    Rows of one shard lie in one partition, in random order.  See ``draw``;
    rows without an id are left out.  Rows are told apart by all their
    columns, and of equal ones each is taken as often as it is drawn.
    """
    key = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    taken = draw(docs, weights, total, most_repeats, seed, id_col, key=key, **columns).where("doc_id is not null")
    taken = taken.select("key", "doc_id", F.posexplode("shards").alias("copy", "shard"))
    # Equal rows are one here, as each of their draws is a row of its own.
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).dropDuplicates(["key"])
    rows = rows.join(taken, "key").select("row", "shard", "key", F.xxhash64(F.lit(seed), "doc_id", "copy").alias("place"))
    return rows.repartition("shard").sortWithinPartitions("shard", "place", "key").select("row.*")
