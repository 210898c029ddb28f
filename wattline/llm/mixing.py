"""Mix sources to target weights by copying documents a whole number of times.

Each source gets a target in words.  Its documents start with the same
fractional number of copies, target over size.  Pivotal rounding then takes
two documents at a time and shifts mass between them at random until one has
a whole number of copies; the words of the pair, and so of the source, stay
the same.  Every task ends with one undecided document at most; those meet
in a tree of further tasks until one a source is left, which is rounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.common import broadcast_if_small, materialize

ROWS_PER_TASK = 10_000
FAN_IN = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size): shares of the total size by repeating weights.

    Sources take the weights in code-point order, null last.  No target
    exceeds ``most_copies`` times its source; what that cuts off goes to the
    others by weight.  All are capped that reach their cap soonest as the
    common level (words a unit of weight) rises.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    cap = most_copies * F.col("source_size")
    rising = Window.orderBy("_full", F.col("source").isNull(), "source")
    before, every = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = (
        sizes.withColumn("_weight", weight)
        .withColumn("_cap", cap)
        .withColumn("_full", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", level)
    )
    common = F.min(F.when(F.col("_full") > F.col("_level"), F.struct("_full", "_level"))).over(every)["_level"]
    target = F.coalesce(F.least("_cap", common * F.col("_weight")), F.col("_cap"))
    return levels.select(*sizes.columns, target.alias("target"))


def _pivot(sizes: np.ndarray, shares: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Shift mass between documents until at most one share is neither 0 nor 1."""
    shares = np.where(sizes > 0, shares, 0.0)
    held = -1
    for i in np.flatnonzero((shares > 0) & (shares < 1)):
        if held < 0:
            held = i
            continue
        a, b = sizes[held], sizes[i]
        up = min(a * (1 - shares[held]), b * shares[i])
        down = min(a * shares[held], b * (1 - shares[i]))
        moved = up if draws[i] * (up + down) < down else -down
        shares[held] += moved / a
        shares[i] -= moved / b
        for k in (held, i):
            if min(shares[k], 1 - shares[k]) < 1e-9:
                shares[k] = round(shares[k])
        held = next((k for k in (held, i) if 0 < shares[k] < 1), -1)
    return shares


def _round_group(table: pa.Table) -> pa.Table:
    """One task of the tree.

    Large documents go first, so that many small ones are left to settle them;
    the last open document of a source takes the nearer whole number.  Draws
    are seeded by the rows' hashes.
    """
    table = table.sort_by([("_size", "descending"), ("_order", "ascending")])
    order = table.column("_order").to_numpy()
    draws = np.random.default_rng(order.view(np.uint64)[:4]).random(len(order))
    shares = _pivot(table.column("_size").to_numpy().astype(float), table.column("_share").to_numpy().copy(), draws)
    if table.column("_last")[0].as_py():
        shares = np.round(shares)
    at = table.schema.get_field_index("_share")
    return table.set_column(at, table.schema.field(at), pa.array(shares, pa.float64()))


def mix_sources(docs: DataFrame, size: str = "size", **targets) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    A source's copied words miss its target by less than one document.  A
    document without words gets the whole part of its copies.  Equal input
    gives an equal result; repeated rows are decided one by one.
    """
    added = ["source_size", "target", "copies"]
    keep = [f for f in docs.schema.fields if f.name not in added]
    names = [f.name for f in keep]
    totals = docs.groupBy("source").agg(F.sum(size).alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    rates = materialize(source_targets(totals, **targets), "mix-targets").withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    level = (
        docs.select(*names)
        .join(broadcast_if_small(rates), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_whole", F.floor(rate + 1e-12))
        .withColumn("_share", F.greatest(rate - F.col("_whole"), F.lit(0.0)))
        .withColumn("_size", F.col(size).cast("long"))
        .withColumn("_order", F.xxhash64(*names))
        .withColumn("_tasks", F.ceil(F.col("_rows") / ROWS_PER_TASK))
        .withColumn("_task", F.pmod(F.xxhash64("_order"), F.col("_tasks")))
        .drop("_source", "_rows")
    )
    decided = []
    while True:
        level = level.withColumn("_last", F.col("_tasks") == 1)
        rounded = materialize(level.groupBy("source", "_task").applyInArrow(_round_group, level.schema), "mix-level")
        open_share = (F.col("_share") > 0) & (F.col("_share") < 1)
        decided.append(rounded.where(~open_share))
        level = (
            rounded.where(open_share)
            .withColumn("_task", F.floor(F.col("_task") / FAN_IN))
            .withColumn("_tasks", F.ceil(F.col("_tasks") / FAN_IN))
        )
        if level.isEmpty():
            break
    every = decided[0]
    for part in decided[1:]:
        every = every.unionByName(part)
    return every.select(*names, "source_size", "target", (F.col("_whole") + F.col("_share")).cast("long").alias("copies"))
