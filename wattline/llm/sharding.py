"""Spread documents over equally large shards, with linked documents together.

Balanced label propagation: rows start in random shards.  In every round each
group of linked rows names the shard that holds most of it, and members
elsewhere move there, as far as quotas allow: moves between two shards that
cancel out are free, and one-way moves must fit the room left.  A last pass makes the
row counts exactly even by moving unlinked rows first and members of the
largest groups next, so small groups are cut last.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.common import materialize

ROWS_PER_BUCKET = 20_000


def _quotas(flow: np.ndarray, sizes: np.ndarray, capacity: float) -> np.ndarray:
    """The share of each shard-to-shard flow that may move: swaps in full, the rest as room allows."""
    swaps = np.minimum(flow, flow.T)
    extra = flow - swaps
    room = np.maximum(capacity - sizes, 0)
    moved = swaps + extra * np.minimum(1, room / np.maximum(extra.sum(0), 1))
    return moved / np.maximum(flow, 1)


def _lookup(table: np.ndarray, *at: Column) -> Column:
    """``table[at]`` for a small array that becomes part of the expression."""
    if len(at) > 1:
        rows = F.array(*[F.array(*[F.lit(v.item()) for v in row]) for row in table])
        return F.get(F.get(rows, at[0]), at[1])
    return F.get(F.array(*[F.lit(v.item()) for v in table]), at[0])


def _counts(df: DataFrame, shards: int, *columns: str) -> np.ndarray:
    """Row counts by shard columns: at most ``shards`` to the power of the columns come to the driver."""
    out = np.zeros((shards,) * len(columns))
    for *at, n in df.groupBy(*columns).count().collect():
        out[tuple(at)] = n
    return out


def propagate(linked: DataFrame, capacity: float, shards: int, rounds: int) -> DataFrame:
    """Move members of each ``_group`` towards the shard that holds most of it.

    ``capacity`` bounds the linked rows of a shard; unlinked ones make way
    later.  A full shard attracts no one, but what a group has gathered there
    stays, so a group larger than a shard fills one after another.
    """
    sizes = _counts(linked, shards, "_shard")
    for step in range(rounds):
        is_open = sizes < capacity
        held = linked.groupBy("_group").agg(
            F.array(*[F.count_if(F.col("_shard") == k) for k in range(shards)]).alias("_held")
        )
        tie = lambda k: F.xxhash64("_group", F.lit(k))
        votes = [
            F.struct(F.get("_held", F.lit(k)).alias("n"), tie(k).alias("tie"), F.lit(k).alias("k"))
            for k in np.flatnonzero(is_open).tolist()
        ]
        if not votes:
            break
        wanted = held.select("_group", "_held", F.array_max(F.array(*votes))["k"].alias("_best"))
        better = F.get("_held", F.col("_shard")) <= F.get("_held", F.col("_best"))
        moves = linked.join(wanted, "_group").withColumn("_wanted", F.when(better, F.col("_best")).otherwise(F.col("_shard")))
        moves = materialize(moves.select(*linked.columns, "_wanted"), "shard-moves")
        flow = _counts(moves, shards, "_shard", "_wanted")
        np.fill_diagonal(flow, 0)
        if not flow.any():
            break
        share = _lookup(_quotas(flow, sizes, capacity), F.col("_shard"), F.col("_wanted"))
        draw = F.pmod(F.xxhash64("_order", F.lit(step)), F.lit(1 << 20)) / float(1 << 20)
        moved = F.when(draw < share, F.col("_wanted")).otherwise(F.col("_shard"))
        linked = moves.withColumn("_shard", moved).drop("_wanted")
        sizes = _counts(linked, shards, "_shard")
    return linked


def even_slots(placed: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard from 0, then move those past the even size to shards with room.

    Rows are numbered in buckets of bounded size, whose offsets come from
    their counts, so no task holds a whole shard.
    """
    sizes = _counts(placed, shards, "_shard")
    total = int(sizes.sum())
    even = np.array([total // shards + (k < total % shards) for k in range(shards)])
    over, room = np.maximum(sizes - even, 0), np.maximum(even - sizes, 0)
    buckets = 1 + total // ROWS_PER_BUCKET
    placed = placed.withColumn("_bucket", F.col("_class") * buckets + F.pmod(F.xxhash64("_order"), F.lit(buckets)))
    by_bucket = placed.groupBy("_shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_bucket.select("_shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_shard", "_bucket").orderBy("_order")) - 1
    numbered = placed.withColumn("_slot", inside).join(offsets, ["_shard", "_bucket"])
    shard, slot = F.col("_shard"), F.col("_slot") + F.col("_before")
    surplus = slot - _lookup(even, shard)
    nth = surplus + _lookup(np.cumsum(over) - over, shard)
    new_shard, new_slot = shard, slot
    for k in range(shards):
        first = (np.cumsum(room) - room)[k].item()
        here = (surplus >= 0) & (nth >= first) & (nth < first + room[k].item())
        new_shard = F.when(here, k).otherwise(new_shard)
        new_slot = F.when(here, nth - first + sizes[k].item()).otherwise(new_slot)
    return numbered.select("*", new_shard.cast("int").alias("shard"), new_slot.cast("long").alias("slot"))


def balanced_shards(rows: DataFrame, link: str, shards: int, rounds: int = 6) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Rows with equal values in ``link`` are linked; null links to nothing.
    Shards differ by one row at most.  Only the rows' own values decide, so
    equal input gives an equal result in any order; repeated rows count one
    by one, and an empty table stays empty.
    """
    keep = [c for c in rows.columns if c not in ("shard", "slot")]
    start = rows.select(*keep, F.col(link).alias("_group"), F.xxhash64(*[F.col(c) for c in keep]).alias("_order"))
    start = start.withColumn("_shard", F.pmod(F.xxhash64("_order", F.lit(-1)), F.lit(shards)).cast("int"))
    groups = start.where("_group IS NOT NULL").groupBy("_group").agg(F.count(F.lit(1)).alias("_members"))
    start = materialize(start.join(groups.where("_members > 1"), "_group", "left"), "shard-start")
    start = start.withColumn("_class", F.coalesce(F.log2("_members").cast("int"), F.lit(64)))
    alone = start.where("_members IS NULL")
    linked = propagate(start.where("_members > 1"), start.count() / shards, shards, rounds)
    placed = alone.unionByName(linked)
    return even_slots(placed, shards).select(*keep, "shard", "slot")
