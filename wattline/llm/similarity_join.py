"""Groups of documents whose sets of word n-grams have a Jaccard similarity of 0.75 or more.

Candidates come from prefix filtering.  Two such sets of sizes a and b share
3 (a + b) / 7 elements at least.  All documents rank their n-grams alike, the
rarest in all documents first, and index the first quarter of them, so that a
similar pair meets in the rarest n-gram it shares.  That one lies in the first
seventh of the smaller set: where nobody holds an n-gram so early, nobody can be
similar.  So a passage that many otherwise different documents share brings no
pairs.  Below, a segment is one indexed n-gram and its cost is how often it
occurs.

Documents that meet must also agree on how many elements lie in each of 256
parts of the universe, up to what may differ.  The rest are compared exactly,
first each with the centre of its segment's group, then those that are still in
different components, so that a large group of copies costs a few comparisons a
member.  The centre is the first member that meets at least half as many others
as any member does, so that most segments of a group agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.common import blocks, broadcast_if_small, discard, materialize, with_batch_columns

WORDS = 5
CELLS = 256
COST_CELLS = 1 << 18
COST_PARTS = 64
MEMBER = pa.struct([("key", pa.binary()), ("n", pa.int64()), ("place", pa.int32())])
DOCUMENTS_PER_BUCKET = 2_000
BAND = 1.34  # a little over 4/3, so that rounding never parts similar sizes
_ODD = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _normal(text: str | None) -> bytes:
    """The words with A-Z in lower case and one blank between them.  Bytes split and change case by ASCII only."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


def _keys(texts: list[bytes]) -> pa.Array:
    """A 128-bit digest of each word sequence; null without words."""
    return pa.array([md5(t).digest() if t else None for t in texts], pa.binary())


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place of its text) of every n-gram of the normalised texts, repeats included.

    A text with fewer words than an n-gram has one hash, of all of them.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts
    place = np.arange(len(data)) - np.repeat(starts, lengths + 1)
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    words = _mix(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], starts))
    counts = np.array([t.count(b" ") + 1 for t in texts])
    first = np.cumsum(counts) - counts
    grams = np.maximum(counts - WORDS + 1, 1)
    owner = np.repeat(np.arange(len(texts)), grams)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(grams) - grams, grams) + first[owner]
    hashes = np.zeros(len(at), np.uint64)
    last = (first + counts)[owner]
    for k in range(WORDS):
        inside = at + k < last
        hashes += np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(k)) * _ODD[k]
    return _mix(hashes), owner


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the sorted distinct n-gram hashes of each normalised text."""
    hashes, owner = _grams(texts)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))])


def _cost_cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COST_CELLS)).astype(np.int64)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many n-grams of a task's texts fall in each cost cell, as rows of (part, counts)."""
    counts = np.zeros(COST_CELLS, np.int64)
    for batch in batches:
        for texts in blocks([t for t in map(_normal, batch.column("text").to_pylist()) if t]):
            counts += np.bincount(_cost_cell(_grams(texts)[0]), minlength=COST_CELLS)
    parts = [c.tobytes() for c in np.split(counts.astype(np.int32), COST_PARTS)]
    yield pa.RecordBatch.from_arrays([pa.array(range(COST_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the counts of each part, a batch at a time."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["part", "counts"]
    )


def _costs(docs: DataFrame) -> np.ndarray:
    """Occurrences of n-grams in all documents by cost cell; its size is fixed."""
    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(_tally, schema).repartition("part").mapInArrow(_add_up, schema).collect()
    costs = np.zeros((COST_PARTS, COST_CELLS // COST_PARTS), np.int64)
    for part, counts in parts:
        costs[part] = np.frombuffer(counts, np.int64)
    return costs.ravel()


def _cheapest(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which elements to index, how many elements of its set come before each)."""
    order = np.lexsort((hashes, costs[_cost_cell(hashes)], owner))
    place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = 4 * place <= sizes[owner]
    return order[kept], place[kept].astype(np.int32)


def _segments(texts: list[bytes], costs: np.ndarray) -> tuple[np.ndarray, ...]:
    """(sizes, counts by cell, indexed segments, their texts, their places) of normalised texts."""
    parts, first = [], 0
    for block in blocks(texts):
        hashes, offsets = shingles(block)
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        kept, place = _cheapest(hashes, owner, sizes, costs)
        cells = np.bincount(owner * CELLS + (hashes >> np.uint64(56)).astype(np.int64), minlength=len(sizes) * CELLS)
        cells = np.minimum(cells, 255).astype(np.uint8).reshape(-1, CELLS)
        parts.append((sizes, cells, hashes[kept], owner[kept] + first, place))
        first += len(block)
    return tuple(np.concatenate(p) for p in zip(*parts))


def _index(buckets: int, costs: np.ndarray):
    """The indexed segments of each batch, packed by bucket, so that a row carries thousands of them.

    Texts with equal words count once in a batch.  A segment travels as 32 of
    its bits beside its bucket and a text as half of its key: two that agree
    there by chance only add candidates, which are compared exactly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(dict.fromkeys(t for t in map(_normal, batch.column("text").to_pylist()) if t))
            if not texts:
                continue
            keys = np.frombuffer(b"".join(_keys(texts).to_pylist()), "V16")
            sizes, cells, signature, of, place = _segments(texts, costs)
            bucket = (signature % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            halves = keys.view("<u8").reshape(-1, 2)
            home = halves[:, 0] % np.uint64(buckets)
            rows = []
            for b in np.union1d(bucket, home.astype(np.int64)).tolist():
                part, here = order[cuts[b] : cuts[b + 1]], np.flatnonzero(home == b)
                used, local = np.unique(of[part], return_inverse=True)
                rows.append(
                    (b, (signature[part] >> np.uint64(32)).astype(np.uint32).tobytes(), local.astype(np.uint32).tobytes(), place[part].tobytes(),
                     halves[used, 1].tobytes(), sizes[used].astype(np.int32).tobytes(),
                     keys[here].tobytes(), sizes[here].astype(np.int32).tobytes(), cells[here].tobytes())
                )
            names = ["bucket", "signatures", "local", "places", "keys", "lengths", "counted", "sizes", "cells"]
            kinds = [pa.int32(), *[pa.binary()] * 8]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def _meet(table: pa.Table) -> pa.Table:
    """Of one bucket: the distinct groups of half keys that share a segment, each with its centre, and the size of each counted set.

    A group in which no one holds the segment early has no similar pair.
    """
    read = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
    local, keys = read("local", np.uint32), read("keys", np.uint64)
    sized = np.stack([np.concatenate(keys), np.concatenate(read("lengths", np.int32)).astype(np.uint64)], 1)
    texts, found = _distinct(sized.view("V16").ravel())
    key, length = np.split(texts.view(np.uint64).reshape(-1, 2), 2, 1)
    key, length = key.ravel(), length.ravel().astype(np.int64)
    first = np.cumsum([0, *map(len, keys)])
    which = found[np.concatenate([i + f for i, f in zip(local, first)]).astype(np.int64)]
    signature, place = np.concatenate(read("signatures", np.uint32)), np.concatenate(read("places", np.int32))
    order = np.lexsort((place, which, signature))
    signature, which, place = signature[order], which[order], place[order]
    new = np.ones(len(order), bool)
    new[1:] = (signature[1:] != signature[:-1]) | (which[1:] != which[:-1])
    signature, which, place = signature[new], which[new], place[new]
    early = 7 * place.astype(np.int64) <= length[which]
    starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]])) if len(signature) else np.zeros(0, int)
    ends = np.append(starts[1:], len(signature))
    meetings = np.bincount(which, np.repeat(ends - starts, ends - starts), minlength=len(key))
    met: dict[bytes, np.ndarray] = {}
    for a, b in zip(starts, ends):
        if b - a > 1 and early[a:b].any():
            group = which[a:b].tobytes()
            met[group] = np.minimum(met.get(group, place[a:b]), place[a:b])
    members, centres = [], []
    for group, places in met.items():
        at = np.frombuffer(group, which.dtype)
        members.append([{"key": key[i].tobytes(), "n": n, "place": p} for i, n, p in zip(at, length[at].tolist(), places.tolist())])
        met_by = np.where(7 * places.astype(np.int64) <= length[at], meetings[at], 0)
        centres.append(key[at[(2 * met_by >= met_by.max()).argmax()]].tobytes())
    counted, at = _distinct(np.concatenate(read("counted", "V16")))
    sizes, cells = np.zeros(len(counted), np.int64), np.zeros((len(counted), CELLS), np.uint8)
    sizes[at] = np.concatenate(read("sizes", np.int32))
    cells[at] = np.concatenate(read("cells", np.uint8)).reshape(-1, CELLS)
    return pa.table(
        {
            "members": pa.array([*members, *[None] * len(counted)], pa.list_(MEMBER)),
            "key": pa.array([*centres, *[k.tobytes() for k in counted]], pa.binary()),
            "n_shingles": pa.array([*[None] * len(members), *sizes.tolist()], pa.int64()),
            "cells": pa.array([*[None] * len(members), *[c.tobytes() for c in cells]], pa.binary()),
        }
    )


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 16-byte keys, and the place of each given key among them."""
    halves = keys.view([("a", "<u8"), ("b", "<u8")])
    found, which = np.unique(halves, return_inverse=True)
    return found.view("V16"), which


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets have 100 * intersection >= 75 * union; a text's set is made once a batch."""
    for batch in batches:
        keys = [batch.column(c).to_pylist() for c in ("a", "b")]
        texts = {k: t for own, c in zip(keys, ("text_a", "text_b")) for k, t in zip(own, batch.column(c).to_pylist())}
        sets = []
        for block in blocks([_normal(t) for t in texts.values()]):
            hashes, offsets = shingles(block)
            sets += np.split(hashes, offsets[1:-1])
        set_of = dict(zip(texts, sets))
        linked = []
        for a, b in zip(*([set_of[k] for k in own] for own in keys)):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * shared >= 75 * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose counts by cell differ by no more than similar sets of their sizes can."""
    for batch in batches:
        cells = [np.frombuffer(b"".join(batch.column(f"cells_{x}").to_pylist()), np.uint8).reshape(-1, CELLS) for x in "ab"]
        apart = np.abs(cells[0].astype(np.int16) - cells[1]).sum(1)
        sizes = sum(batch.column(f"n_{x}").to_numpy() for x in "ab")
        yield batch.select(["a", "b"]).filter(pa.array(7 * apart <= sizes))


def _half(column: str) -> Column:
    """The second half of a key, by which the index names a text."""
    return F.substring(column, 9, 8)


def _verified(pairs: DataFrame, texts: DataFrame, counted: DataFrame) -> DataFrame:
    """The pairs (a, b) of keys that are similar, by their whole sets, among those with the given pairs of half keys."""
    outline = lambda x: counted.select(
        _half("key").alias(f"half_{x}"), F.col("key").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("cells").alias(f"cells_{x}")
    )
    halves = pairs.distinct().toDF("half_a", "half_b")
    near = halves.join(outline("a"), "half_a").join(outline("b"), "half_b").drop("half_a", "half_b").mapInArrow(_close, "a binary, b binary")
    pairs = materialize(near, "candidate-pairs")
    ends = F.explode(F.array(F.struct(F.col("a").alias("key"), F.lit(False).alias("second")), F.struct(F.col("b").alias("key"), F.lit(True).alias("second"))))
    needed = materialize(pairs.select(ends.alias("end")).groupBy("end.key").agg(F.max("end.second").alias("second")), "candidate-keys")
    # Texts travel to the comparison, not their sets: hashes take more room than words and can't be compressed.
    chosen = texts.join(broadcast_if_small(needed), "key").groupBy("key").agg(F.any_value("text").alias("text"), F.any_value("second").alias("second"))
    chosen = materialize(chosen, "candidate-texts")
    side = lambda name, rows: rows.select(F.col("key").alias(name), F.col("text").alias(f"text_{name}"))
    met = pairs.join(side("a", chosen), "a").join(side("b", chosen.where("second")), "b")
    links = materialize(met.mapInArrow(_similar, "a binary, b binary"), "links")
    discard(pairs, needed, chosen)
    return links


def components(links: DataFrame) -> DataFrame:
    """(key, label) of every linked key; the label is the smallest key of its connected component.

    Each round gives a key the smallest label among its neighbours and then
    that label's own, so distances halve.
    """
    both = links.select(F.col("a").alias("key"), F.col("b").alias("other")).union(links.select("b", "a"))
    labels = materialize(both.groupBy("key").agg(F.least("key", F.min("other")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("key", "other"), "other").groupBy("key").agg(F.min("label").alias("near"))
        hop = labels.select(F.col("key").alias("label"), F.col("label").alias("far"))
        step = labels.join(near, "key").join(hop, "label", "left")
        lower = F.least("label", "near", F.coalesce("far", "label"))
        moved = materialize(step.select("key", lower.alias("label"), (lower < F.col("label")).alias("moved")), "labels")
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def similar_groups(docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_key`` to documents with ``doc_id`` and ``text``.

    ``n_shingles`` is the number of distinct word n-grams, ``component_id``
    the smallest doc_id that a chain of similar documents leads to, the
    document's own included.  ``component_key`` stands for the group itself: a
    digest of one of its texts, which tells groups apart whose documents have
    null or equal ids.  Equal word sequences are compared once.  A null or empty
    text, or one without words, has 0 n-grams and no key and stays alone.
    Columns named in ``drop`` are left out of the result; without ``text``, no
    text has to travel to its group's id.
    """
    own = ("n_shingles", "component_id", "component_key")
    keep = [c for c in docs.columns if c not in (*own, *drop)]
    keyed = _with_key(docs.select(*dict.fromkeys([*keep, "text"])), "_key", drop)
    texts = _with_key(docs.select("text"), "key")
    buckets = 1 + docs.count() // DOCUMENTS_PER_BUCKET
    index = docs.select("text").mapInArrow(
        _index(buckets, _costs(docs)), "bucket int, signatures binary, local binary, places binary, keys binary, lengths binary, counted binary, sizes binary, cells binary",
    )
    met = materialize(index.groupBy("bucket").applyInArrow(_meet, "members array<struct<key: binary, n: long, place: int>>, key binary, n_shingles long, cells binary"), "shared-segments")
    groups = met.where("n_shingles IS NULL").select("members", F.col("key").alias("centre"))
    counted = met.where("n_shingles IS NOT NULL").select("key", "n_shingles", "cells")
    middle = F.filter("members", lambda m: m["key"] == F.col("centre"))[0]["n"]
    rays = groups.select("centre", middle.alias("n_centre"), F.inline("members")).where("centre != key")
    rays = rays.where("4 * least(n, n_centre) >= 3 * greatest(n, n_centre)")
    stars = rays.select(F.least("centre", "key").alias("a"), F.greatest("centre", "key").alias("b"))
    links = _verified(stars, texts, counted)
    labels = components(links)
    apart = _apart(groups.select("members"), labels).join(stars.distinct(), ["a", "b"], "left_anti")
    links = links.union(_verified(apart, texts, counted))
    labels = components(links)
    ids = keyed.select("doc_id", F.col("_key").alias("key")).groupBy("key").agg(F.min("doc_id").alias("_least"))
    known = ids.join(counted.drop("cells"), "key")
    known = known.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    known = materialize(known, "set-sizes")
    least = known.groupBy("label").agg(F.min("_least").alias("_component"))
    by_key = known.join(least, "label").select(F.col("key").alias("_key"), F.col("n_shingles").alias("_n"), "_component", F.col("label").alias("component_key"))
    joined = keyed.join(by_key, "_key", "left")
    return joined.select(
        *keep,
        F.coalesce("_n", F.lit(0)).alias("n_shingles"),
        F.coalesce("_component", "doc_id").alias("component_id"),
        "component_key",
    )


def _with_key(docs: DataFrame, name: str, drop: tuple[str, ...] = ()) -> DataFrame:
    field = T.StructField(name, T.BinaryType())
    return with_batch_columns(docs, [field], lambda b: [_keys([_normal(t) for t in b.column("text").to_pylist()])], drop)


def _apart(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a < b) of one group that are in different components so far and may be similar.

    Sets of sizes m and n that first meet after i and j elements share at most
    m - i and n - j.  Both must reach 3 (m + n) / 7.  As all sets have one order,
    the members of a group have their smallest places at the same segment.
    Similar sets differ in size by a third at most, so a set meets those of its
    own size band and of the next one only.
    """
    members = groups.select(F.xxhash64("members.key").alias("g"), F.inline("members"))
    rows = members.groupBy("g", "key", "n").agg(F.min("place").alias("place"))
    labelled = rows.join(labels.select(_half("key").alias("key"), _half("label").alias("label")), "key", "left").withColumn("label", F.coalesce("label", "key"))
    mixed = labelled.groupBy("g").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    left = materialize(labelled.join(mixed.select("g"), "g", "left_semi"), "mixed-groups")
    band = F.floor(F.log(BAND, "n"))
    small = left.where("7 * place <= n").select("*", F.explode(F.array(band, band + 1)).alias("band")).alias("s")
    large = left.withColumn("band", band).alias("l")
    ordered = F.expr("(s.n < l.n OR (s.n = l.n AND s.key < l.key)) AND s.label != l.label")
    enough = F.expr("7 * s.place <= 4 * s.n - 3 * l.n AND 7 * l.place <= 4 * l.n - 3 * s.n")
    met = small.join(large, (F.col("s.g") == F.col("l.g")) & (F.col("s.band") == F.col("l.band")) & ordered & enough)
    return met.select(F.least("s.key", "l.key").alias("a"), F.greatest("s.key", "l.key").alias("b")).distinct()
