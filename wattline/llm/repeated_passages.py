"""Remove every byte that a passage of 200 bytes covers which also starts anywhere else.

A suffix sort finds such passages, and each task sorts a shard of the corpus.
Equal passages must lie in one shard, so a passage goes where the smallest
hash of the 64-byte strings inside it sends it.  Neighbouring passages mostly
share that hash and travel as one stretch of text.  Stretches whose hash
occurs once in the corpus hold nothing that repeats and stay behind.  Strings
much shorter than that recur by chance, the more often the larger the corpus,
and would send most of it to the sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.common import broadcast_if_small, materialize, text_of, with_batch_columns
from wattline.llm.suffix_order import repeated_starts

LENGTH = 200
GRAM = 64  # 8 times a power of two
BLOCK = 1 << 20
DOCUMENTS_PER_SHARD = 2_000
SPAN = "array<struct<first:int,last:int>>"
SPANS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())]))


def _stretches(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (hash, first, last passage start, twice) of the stretches in a buffer of texts that end at ``ends``.

    ``twice`` tells that a stretch holds its smallest hash more than once, as
    periodic text does: a passage then starts with it but is not the last.
    """
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        stop = min(at + BLOCK, len(data) - LENGTH + 1)
        least, size = words[at : stop + LENGTH - 8], 8
        while size < GRAM:
            least = least[:-size] * np.uint64(0x9E3779B97F4A7C15) + least[size:] * np.uint64(0xC2B2AE3D27D4EB4F)
            least = (least ^ (least >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            size *= 2
        hashes, width, grams = least, 1, LENGTH - GRAM + 1
        while width < grams:
            step = min(width, grams - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        owner = np.searchsorted(ends, np.arange(at, stop), side="right")
        inside = np.arange(at, stop) + LENGTH <= ends[np.minimum(owner, len(ends) - 1)]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(least)) - 1
        leads = hashes[: len(least)] == least
        leads[last] = False
        kept = inside[first]
        yield least[first[kept]], first[kept] + at, last[kept] + at, np.logical_or.reduceat(leads, first)[kept]


def _anchor(shards: int):
    """Stretches of each batch, packed by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), "V16")
            parts = batch.column("bytes").to_pylist()
            data = np.frombuffer(b"".join([*parts, b"\0" * 8]), np.uint8)
            ends = np.cumsum([len(p) for p in parts])
            found = list(_stretches(data[:-8], ends))
            if not found:
                continue
            anchor, first, last, twice = (np.concatenate(x) for x in zip(*found))
            of = np.searchsorted(ends, first, side="right")
            start = (ends - np.diff(ends, prepend=0))[of]
            shard = (anchor % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            rows = []
            for s, part in zip(*_split(shard[order], order)):
                used, local = np.unique(of[part], return_inverse=True)
                spans = [(x[part] - start[part]).astype(np.int32) for x in (first, last)]
                columns = anchor[part], local.astype(np.uint32), *spans, twice[part]
                rows.append((int(s), keys[used].tobytes(), *[c.tobytes() for c in columns]))
            names = ["shard", "keys", "anchor", "local", "first", "last", "twice"]
            kinds = [pa.int32(), *[pa.binary()] * 6]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def _split(group: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct groups of a sorted array and the values of each."""
    found, starts = np.unique(group, return_index=True)
    return found, np.split(values, starts[1:])


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Of one shard, the stretches whose hash occurs more than once."""
    read = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
    keys = np.concatenate([k[i] for k, i in zip(read("keys", "V16"), read("local", np.uint32))])
    kinds = {"anchor": np.uint64, "first": np.int32, "last": np.int32, "twice": bool}
    anchor, first, last, twice = (np.concatenate(read(n, k)) for n, k in kinds.items())
    halves = keys.view("<u8").reshape(-1, 2)
    order = np.lexsort((first, halves[:, 1], halves[:, 0], anchor))
    halves, anchor, first, last, twice = (x[order] for x in (halves, anchor, first, last, twice))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1]) | (halves[1:] != halves[:-1]).any(1)
    halves, anchor, first, last, twice = (x[new] for x in (halves, anchor, first, last, twice))
    _, which, seen = np.unique(anchor, return_inverse=True, return_counts=True)
    again = (seen[which] > 1) | twice
    halves, anchor, first, last = halves[again], anchor[again].view(np.int64), first[again], last[again]
    return pa.table(
        {
            "key": pa.array([k.tobytes() for k in halves], pa.binary()),
            "anchor": anchor,
            "first": first,
            "last": last,
        }
    )


def _repeats(table: pa.Table) -> pa.Table:
    """Sort the suffixes of one shard's stretches and list the byte spans of each text that repeat."""
    at: dict[bytes, list[int]] = {}
    for i, stretch in enumerate(table.column("stretch").to_pylist()):
        at.setdefault(stretch, []).append(i)
    first, rows, spans = table.column("first").to_pylist(), [], []
    for (stretch, places), starts in zip(at.items(), repeated_starts(list(at), LENGTH)):
        if len(places) > 1:
            starts = np.arange(len(stretch) - LENGTH + 1)
        if len(starts):
            gap = np.flatnonzero(np.diff(starts) > LENGTH)
            runs = list(zip(starts[np.append(0, gap + 1)].tolist(), starts[np.append(gap, len(starts) - 1)].tolist()))
            for i in places:
                rows.append(i)
                spans.append([{"first": first[i] + a, "last": first[i] + b + LENGTH} for a, b in runs])
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    return pa.table({"key": table.column("key").take(pa.array(rows, pa.int64())), "spans": pa.array(spans, kind)})


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans that touch or overlap, as one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def _cut(batch: pa.RecordBatch) -> list:
    kept, removed = [], []
    for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
        data, runs = (text or "").encode(), _merged(spans)
        edges = [0, *[x for run in runs for x in run], len(data)]
        kept.append(b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])]))
        removed.append([{"first": a, "last": b} for a, b in runs])
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    return [pa.array(kept, pa.binary()), pa.array(removed, kind)]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept``, the bytes left of each text, and ``removed``, the spans (first, last excluded) cut out.

    Positions count UTF-8 bytes.  All passages are judged on the input, so
    both of two equal texts lose what they share.  A null text counts as
    empty, and one shorter than a passage stays whole.
    """
    data = text_of().cast("binary")
    keyed = docs.withColumn("_key", F.unhex(F.md5(data)))
    texts = docs.select(data.alias("bytes")).where(F.octet_length("bytes") >= LENGTH).withColumn("key", F.unhex(F.md5("bytes")))
    shards = 1 + docs.count() // DOCUMENTS_PER_SHARD
    packed = texts.mapInArrow(
        _anchor(shards), "shard int, keys binary, anchor binary, local binary, first binary, last binary, twice binary"
    )
    shared = materialize(
        packed.groupBy("shard").applyInArrow(_shared_anchors, "key binary, anchor long, first int, last int"), "stretches"
    )
    listed = shared.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("parts"))
    needed = materialize(listed.select("key"), "stretch-keys")
    chosen = texts.join(broadcast_if_small(needed), "key", "left_semi").groupBy("key").agg(F.any_value("bytes").alias("bytes"))
    stretch = lambda p: F.struct(
        p["anchor"].alias("anchor"),
        p["first"].alias("first"),
        F.substring("bytes", p["first"] + 1, p["last"] - p["first"] + LENGTH).alias("stretch"),
    )
    sent = chosen.join(listed, "key").select("key", F.inline(F.transform("parts", stretch)))
    sent = sent.withColumn("shard", F.pmod("anchor", F.lit(shards)))
    found = sent.groupBy("shard").applyInArrow(_repeats, f"key binary, spans {SPAN}")
    copies = texts.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.any_value(F.octet_length("bytes")).alias("last"))
    whole = F.array(F.struct(F.lit(0).alias("first"), F.col("last").cast("int").alias("last")))
    found = found.unionByName(copies.where("n > 1").select("key", whole.alias("spans")))
    by_key = materialize(found.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("_spans")), "repeats")
    joined = keyed.join(broadcast_if_small(by_key.withColumnRenamed("key", "_key")), "_key", "left").drop("_key")
    fields = [T.StructField("kept", T.BinaryType()), T.StructField("removed", SPANS)]
    return with_batch_columns(joined, fields, _cut, drop=("_spans",))
