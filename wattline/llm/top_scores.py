"""Exact highest inner products of many queries over all vectors.

Vectors are packed into blocks of bounded size and every query block meets
every block once a pass, as one matrix product.  A pass counts each query's
scores in a few bins; the counts of all blocks add up to a global histogram,
which tells the bin that holds the k-th highest score.  The next pass splits
that bin, until it is one whole number wide.  The last pass returns the
scores above the k-th and the smallest ids that tie with it, so what a query
gathers stays near k rows, even when most vectors are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.common import materialize

BINS = 32
BLOCK_ROWS = 2048
BLOCKS = "dims int, ids binary, vectors binary, largest double"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows of (id, whole-number components) into blocks of vectors of one length."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        lists = batch.column(1)
        dims = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy(zero_copy_only=False)
        starts = np.cumsum(dims) - dims
        rows = []
        for d in np.unique(dims):
            chosen = np.flatnonzero(dims == d)
            for at in range(0, len(chosen), BLOCK_ROWS):
                part = chosen[at : at + BLOCK_ROWS]
                block = values[starts[part][:, None] + np.arange(d)]
                largest = float(np.sqrt((block**2).sum(1)).max())
                rows.append({"dims": d, "ids": ids[part].tobytes(), "vectors": block.tobytes(), "largest": largest})
        if rows:
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([("dims", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("largest", pa.float64())])
            )


def _comparable(batch: pa.RecordBatch) -> Iterator[dict]:
    """The pairs of blocks whose vectors have the same length, one at a time."""
    for i in range(batch.num_rows):
        row = batch.slice(i, 1).to_pylist()[0]
        if row["dims"] == row["query_dims"]:
            yield row


def _scores(row: dict, exact_as: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(scores by query and candidate, candidate ids, which of them are the query itself)."""
    read = lambda name: np.frombuffer(row[name], "f8").reshape(-1, row["dims"]).astype(exact_as)
    ids, queries = np.frombuffer(row["ids"], "i8"), np.frombuffer(row["query_ids"], "i8")
    return read("query_vectors") @ read("vectors").T, ids, queries[:, None] == ids


def _histogram(width: int, exact_as: str):
    schema = pa.schema([("query_block", pa.int64()), ("query", pa.int32()), *[(f"h{b}", pa.int64()) for b in range(BINS)]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _comparable(batch):
                scores, _, itself = _scores(row, exact_as)
                low = np.array(row["lows"], "i8").astype(exact_as)
                bins = np.floor_divide(scores - low[:, None], width)
                bins[itself | (bins < 0) | (bins >= BINS)] = BINS
                n = len(bins)
                flat = bins.astype(np.int64) + np.arange(n)[:, None] * (BINS + 1)
                counts = np.bincount(flat.ravel(), minlength=n * (BINS + 1)).reshape(n, BINS + 1)
                columns = [np.full(n, row["query_block"]), np.arange(n, dtype=np.int32), *counts[:, :BINS].T]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], schema=schema)

    return count


def _select(exact_as: str):
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _comparable(batch):
                scores, ids, itself = _scores(row, exact_as)
                kth, ties = np.array(row["lows"], "i8"), row["needs"]
                above = (scores > kth[:, None].astype(exact_as)) & ~itself
                tied = (scores == kth[:, None].astype(exact_as)) & ~itself
                query, candidate = np.nonzero(above)
                found = [(query, candidate)]
                for q in np.flatnonzero(tied.any(1)):
                    same = np.flatnonzero(tied[q])
                    smallest = same[np.argsort(ids[same], kind="stable")[: ties[q]]]
                    found.append((np.full(len(smallest), q), smallest))
                query, candidate = (np.concatenate(x).astype(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_block": np.full(len(query), row["query_block"]),
                        "query": query,
                        "query_id": np.frombuffer(row["query_ids"], "i8")[query],
                        "vec_id": ids[candidate],
                        "score": scores[query, candidate].astype(np.int64),
                    }
                )

    return select


def _narrow(k: Column, bins: Column) -> Column:
    """From the top bin down, the one where the count reaches ``k``, and what it must still give."""
    start = F.struct(F.lit(-1).alias("bin"), k.alias("need"))

    def step(acc: Column, b: Column) -> Column:
        n = F.get(bins, b)
        here = (acc["bin"] < 0) & (n >= acc["need"])
        left = F.when((acc["bin"] < 0) & ~here, acc["need"] - n).otherwise(acc["need"])
        return F.struct(F.when(here, b).otherwise(acc["bin"]).alias("bin"), left.alias("need"))

    return F.aggregate(F.sequence(F.lit(BINS - 1), F.lit(0), F.lit(-1)), start, step)


def top_scores(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the ``k`` best other vectors of each query.

    ``vectors`` holds ``vec_id`` and ``embedding``; each component x counts as
    floor(scale * x).  Ties go to the smaller id.  Rows take no part if their
    id or vector is null or a component is null or not finite, and vectors of
    different lengths don't meet.  A repeated query row is answered once a row.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    pack = lambda df: df.select(F.col("vec_id").cast("long"), whole.alias("v")).mapInArrow(_pack, BLOCKS)
    blocks = materialize(pack(usable), "vector-blocks")
    queries = materialize(
        pack(usable.where(is_query)).select(
            F.monotonically_increasing_id().alias("query_block"),
            F.col("dims").alias("query_dims"),
            F.col("ids").alias("query_ids"),
            F.col("vectors").alias("query_vectors"),
        ),
        "query-blocks",
    )
    bound = int((blocks.agg(F.max("largest")).first()[0] or 0.0) ** 2) + 1
    exact_as = "f4" if bound < 1 << 23 else "f8" if bound < 1 << 52 else "i8"
    width = 1
    while width * BINS < 2 * bound + 1:
        width *= BINS
    size = (F.octet_length("query_ids") / 8).cast("int")
    lows = queries.select(
        "query_block", F.array_repeat(F.lit(-bound), size).alias("lows"), F.array_repeat(F.lit(k).cast("long"), size).alias("needs")
    )
    while width:
        pairs = _pairs(queries.join(lows, "query_block"), blocks)
        names = [f"h{b}" for b in range(BINS)]
        counted = pairs.mapInArrow(
            _histogram(width, exact_as), "query_block long, query int, " + ", ".join(f"{n} long" for n in names)
        )
        sums = counted.groupBy("query_block", "query").agg(F.array(*[F.sum(n) for n in names]).alias("bins"))
        total = F.aggregate("bins", F.lit(0).cast("long"), lambda a, n: a + n)
        old = lambda name: F.get(F.col(name), F.col("query"))
        found = (
            sums.join(lows, "query_block")
            .select("query_block", "query", "bins", old("lows").alias("low"), F.least(old("needs"), total).alias("need"))
            .select("query_block", "query", "low", _narrow(F.col("need"), F.col("bins")).alias("at"))
        )
        entry = F.struct("query", (F.col("low") + F.col("at.bin") * width).alias("low"), F.col("at.need").alias("need"))
        listed = found.groupBy("query_block").agg(F.sort_array(F.collect_list(entry)).alias("e"))
        lows = materialize(listed.select("query_block", F.col("e.low").alias("lows"), F.col("e.need").alias("needs")), "kth-score")
        width //= BINS
    best = _pairs(queries.join(lows, "query_block"), blocks).mapInArrow(
        _select(exact_as), "query_block long, query long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_block", "query").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _pairs(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every query block with every block of vectors."""
    return queries.crossJoin(blocks.drop("largest"))
