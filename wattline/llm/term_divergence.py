"""How far the sources of each language differ in the terms they use.

The first pass over the texts finds the terms that enough documents of a
language hold.  These are dealt to small shards, and a task builds a minimal
perfect hash for each: every kept term gets a slot of its own, no slot stays
empty, and the term stored there tells it from terms that were not kept.  The
second pass then only counts slots, for each source those that its texts use.

The hashes are broadcast.  Where all of them together would exceed a fixed
size, each of several passes over the texts takes an equal part of the shards.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.common import materialize, text_of

LEAST_DOCUMENTS = 10
TERMS_PER_SHARD = 512
SHARED_BYTES = 64 << 20
HELD_TERMS = 500_000
HELD_PLACES = 500_000
PARTS = 16
SLOT_BITS = 32
PART_COUNTS = pa.schema({"lang": pa.string(), "source": pa.string(), "part": pa.int64(), "places": pa.binary(), "counts": pa.binary()})
SHARD_COUNTS = pa.schema(
    {"lang": pa.string(), "source": pa.string(), "shard": pa.int64(), "slots": pa.binary(), "counts": pa.binary(), "total": pa.int64()}
)
SCALE_STEPS = (1000, 1000, 1000)
# A-Z in lower case, a-z and all bytes of other scripts stay; the rest parts terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters A-Z, in lower case, and of characters beyond ASCII, in order."""
    return text.translate(_LETTERS).split()


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, term, documents with it), summed over a task or as much of it as fits."""
    held: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            held[lang].update(set(terms(text)))
            if len(held[lang]) > HELD_TERMS:
                yield _term_rows({lang: held.pop(lang)})
        if sum(map(len, held.values())) > HELD_TERMS:
            yield _term_rows(held)
            held.clear()
    yield _term_rows(held)


def _term_rows(held: dict[str, Counter]) -> pa.RecordBatch:
    langs = pa.array([lang for lang, found in held.items() for _ in range(len(found))], pa.string())
    found = pa.array([t for c in held.values() for t in c], pa.binary())
    counts = pa.array([n for c in held.values() for n in c.values()], pa.int64())
    return pa.RecordBatch.from_arrays([langs, found, counts], ["lang", "term", "n"])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _place(hashes: np.ndarray, level: int, bits: np.ndarray | int) -> np.ndarray:
    """Where level ``level`` of a hash with so many bits looks for the keys."""
    return _mix(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.asarray(bits, np.uint64)


def perfect_levels(hashes: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash of distinct 64-bit numbers.

    A level sets the bits that one key alone falls on and leaves the others to
    the next level.  A key's slot is the number of bits set before its own.
    """
    levels, rest = [], hashes
    while len(rest):
        at = _place(rest, len(levels), 64 * -(-len(rest) // 32)).astype(np.int64)
        alone = np.bincount(at, minlength=64 * -(-len(rest) // 32)) == 1
        levels.append(alone)
        rest = rest[~alone[at]]
    return levels


class TermSlots(NamedTuple):
    """The perfect hashes of many shards in shared arrays.

    ``shards`` lists, for each language, the places of its shards here, -1
    where a shard is left to another pass.  ``bits`` and ``starts`` (shards,
    levels) give each level's size and place in ``words``, ``ranks`` the bits set
    before each word, ``first`` each shard's first slot.
    """

    shards: dict[str, np.ndarray]
    bits: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    ranks: np.ndarray
    first: np.ndarray
    keys: pa.Array

    def find(self, lang: str, wanted: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(places in ``wanted`` of the terms that are kept, their slots)."""
        hashes = np.fromiter(map(term_hash, wanted), np.uint64, len(wanted))
        own = self.shards.get(lang, np.full(1, -1))
        shard = own[(hashes & np.uint64(len(own) - 1)).astype(np.int64)]
        left, places, slots = np.flatnonzero(shard >= 0), [], []
        for level in range(self.bits.shape[1]):
            bits = self.bits[shard[left], level]
            left, bits = left[bits > 0], bits[bits > 0]
            at = self.starts[shard[left], level] + _place(hashes[left], level, bits).astype(np.int64)
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = (word & bit) > 0
            places.append(left[hit])
            slots.append(self.ranks[at[hit] >> 6] + np.bitwise_count(word[hit] & (bit[hit] - np.uint64(1))))
            left = left[~hit]
        place, slot = np.concatenate(places), np.concatenate(slots).astype(np.int64)
        same = pc.equal(self.keys.take(pa.array(slot)), pa.array([wanted[i] for i in place.tolist()], pa.binary()))
        same = same.to_numpy(zero_copy_only=False).astype(bool)
        return place[same], slot[same]


def term_hash(term: bytes) -> int:
    """The same number as Spark's ``xxhash64`` of the term, without sign."""
    return xxhash.xxh64_intdigest(term, 42)


def _build(shard: pa.Table) -> pa.Table:
    """The perfect hash of one shard: its levels as bits, and its terms by slot."""
    kept = shard.column("term").to_pylist()
    hashes = np.fromiter(map(term_hash, kept), np.uint64, len(kept))
    levels = perfect_levels(hashes)
    slot, base, left = np.zeros(len(kept), np.int64), 0, np.arange(len(kept))
    for k, level in enumerate(levels):
        at = _place(hashes[left], k, len(level)).astype(np.int64)
        slot[left[level[at]]] = base + (np.cumsum(level) - 1)[at[level[at]]]
        base, left = base + int(level.sum()), left[~level[at]]
    terms_by_slot = [kept[i] for i in np.argsort(slot).tolist()]
    packed = [np.packbits(level, bitorder="little").tobytes() for level in levels]
    return pa.table(
        {
            "lang": shard.column("lang").slice(0, 1),
            "shard": shard.column("shard").slice(0, 1),
            "levels": pa.array([packed], pa.list_(pa.binary())),
            "terms": pa.array([terms_by_slot], pa.list_(pa.binary())),
        }
    )


def _gather(rows: list, shards_of: dict[str, int]) -> TermSlots:
    """Join the perfect hashes of collected shards."""
    depth = max((len(r["levels"]) for r in rows), default=1)
    bits, starts = np.zeros((2, len(rows), depth), np.int64)
    places = {lang: np.full(n, -1) for lang, n in shards_of.items()}
    at = 0
    for i, row in enumerate(rows):
        places[row["lang"]][row["shard"]] = i
        for k, level in enumerate(row["levels"]):
            bits[i, k], starts[i, k] = 8 * len(level), at
            at += 8 * len(level)
    words = np.frombuffer(b"".join(x for r in rows for x in r["levels"]), np.uint64)
    counts = np.bitwise_count(words).astype(np.int64)
    first = np.cumsum([0, *[len(r["terms"]) for r in rows]])
    return TermSlots(places, bits, starts, words, np.cumsum(counts) - counts, first, pa.array([t for r in rows for t in r["terms"]], pa.binary()))


def _recount(shared):
    """(lang, source, part, places, counts) of each batch's kept terms.

    A row lists the terms that occur, by shard and slot, for all shards of its
    part, so that rows grow with the texts and not with texts times shards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: TermSlots = shared.value
        for batch in batches:
            found: dict[tuple[str, str], Counter] = defaultdict(Counter)
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                if lang in slots.shards:
                    found[lang, source].update(terms(text))
            rows = []
            for group, held in found.items():
                at, slot = slots.find(group[0], list(held))
                counts = np.fromiter(held.values(), np.int64, len(held))[at]
                own = slots.shards[group[0]]
                here = np.flatnonzero(own >= 0)
                row = np.searchsorted(slots.first, slot, "right") - 1
                shard = here[row - own[here[0]]]
                places = shard << SLOT_BITS | slot - slots.first[row]
                order = np.lexsort((places, shard % PARTS))
                places, counts = places[order], counts[order]
                cuts = np.searchsorted((shard % PARTS)[order], np.arange(PARTS + 1))
                rows += [(*group, k, places[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield _rows(rows, PART_COUNTS)

    return run


def _rows(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places in order, and the sum of each one's counts."""
    places, counts = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(places, kind="stable")
    places = places[order]
    starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    return places[starts], np.add.reduceat(counts[order], starts)


def _by_shard(key: list, held: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
    places, counts = _summed(held)
    shards, starts = np.unique(places >> SLOT_BITS, return_index=True)
    slots = places & (1 << SLOT_BITS) - 1
    ends = np.append(starts[1:], len(places))
    return [(*key[:2], s, slots[a:b].tobytes(), counts[a:b].tobytes(), int(counts[a:b].sum())) for s, a, b in zip(shards.tolist(), starts, ends)]


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, shard, slots, counts, total) from neighbouring rows with one key; memory is the distinct terms of a part."""
    key, held, size, most = None, [], 0, HELD_PLACES
    for batch in batches:
        done = []
        for *new, places, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if new != key:
                done += _by_shard(key, held) if key else []
                key, held, size, most = new, [], 0, HELD_PLACES
            held.append((np.frombuffer(places, np.int64), np.frombuffer(counts, np.int64)))
            size += len(held[-1][0])
            if size > most:
                held = [_summed(held)]
                size = len(held[0][0])
                most = max(HELD_PLACES, 2 * size)
        yield _rows(done, SHARD_COUNTS)
    if key:
        yield _rows(_by_shard(key, held), SHARD_COUNTS)


def scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``floor(10**9 * count / total)`` for count <= total < 2**53, digit by digit, so that nothing overflows."""
    share = np.zeros(np.broadcast(count, total).shape, np.int64)
    for step in SCALE_STEPS:
        whole, count = np.divmod(count * step, total)
        share = share * step + whole
    return share


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(top: int):
    """Of one shard: each two sources' distance, and each source's ``top`` terms that it uses more than its language does."""

    def run(groups: pa.Table, shard: pa.Table) -> pa.Table:
        kept = shard.column("terms")[0].as_py()
        order = np.argsort(np.argsort(np.array(kept, object), kind="stable"))
        sources, totals = groups.column("source").to_pylist(), groups.column("total").to_numpy()
        all_terms = groups.column("all_terms")[0].as_py()
        counts = np.zeros((len(sources), len(kept)), np.int64)
        for own, slots, found in zip(counts, groups.column("slots").to_pylist(), groups.column("counts").to_pylist()):
            if slots:
                own[np.frombuffer(slots, np.int64)] = np.frombuffer(found, np.int64)
        p = 1 + scaled_share(counts + 2, totals[:, None] + 2 * all_terms)
        q = 1 + scaled_share(counts.sum(0) + 2, np.int64(groups.column("lang_total")[0].as_py() + 2 * all_terms))
        rows = []
        for i, source in enumerate(sources):
            rows += [(source, "pair", o.encode(), v) for o, v in zip(sources, distance(p[i], p).sum(1).tolist()) if o != source]
            own = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            value = distance(p[i], q)[own]
            best = np.lexsort((order[own], -value))[:top]
            rows += [(source, "term", kept[k], v) for k, v in zip(own[best].tolist(), value[best].tolist())]
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)]
        lang = pa.array([groups.column("lang")[0].as_py()] * len(rows), pa.string())
        return pa.table([lang, *columns], ["lang", "source", "part", "item", "value"])

    return run


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, shard, shards, levels, terms): the terms in at least ``least`` documents of their language, hashed perfectly."""
    counted = docs.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(_document_counts, "lang string, term binary, n long")
    kept = materialize(counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "kept-terms")
    shards = F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / TERMS_PER_SHARD))).cast("int")
    sizes = kept.groupBy("lang").agg(F.expr("1L").alias("one"), shards.alias("power")).select("lang", F.expr("shiftleft(1L, power)").alias("shards"))
    dealt = kept.join(sizes, "lang").select("lang", F.xxhash64("term").bitwiseAND(F.col("shards") - 1).alias("shard"), "term")
    built = dealt.groupBy("lang", "shard").applyInArrow(_build, "lang string, shard long, levels array<binary>, terms array<binary>")
    return materialize(built.join(sizes, "lang"), "term-shards")


def _occurrences(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """(lang, source, shard, slots, counts, total) of the kept terms, in as many passes as the broadcast limit asks for."""
    spark = docs.sparkSession
    size = shards.select(F.sum(F.aggregate("terms", F.lit(0).cast("long"), lambda s, t: s + F.octet_length(t) + 8))).first()[0] or 0
    passes = 1 + size // SHARED_BYTES
    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    counts = None
    for k in range(passes):
        rows = shards.where(F.col("shard") % passes == k).orderBy("lang", "shard").collect()
        shared = spark.sparkContext.broadcast(_gather(rows, {r["lang"]: r["shards"] for r in rows}))
        counted = texts.mapInArrow(_recount(shared), "lang string, source string, part long, places binary, counts binary")
        counts = counted if counts is None else counts.unionByName(counted)
    key = ["lang", "source", "part"]
    summed = counts.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        _add_up, "lang string, source string, shard long, slots binary, counts binary, total long"
    )
    return materialize(summed, "term-occurrences")


def source_divergence(docs: DataFrame, top: int = 10) -> DataFrame:
    """Compare the sources of each language by their smoothed shares of its kept terms.

    Takes ``lang``, ``source`` and ``text``; null counts as empty.  A share is
    ``p = 1 + floor(10**9 * (count + 2) / (all + 2 * terms))`` and the distance of
    two shares ``floor((p - q)**2 / (p + q))``.  Part ``pair`` ranks a source's
    distances to all others, summed over the kept terms; part ``term`` ranks
    the ``top`` terms that a source uses more than its language as a whole.
    Ties go to the item first in UTF-8 order.  A language without a kept term
    has distances of 0, and an empty table gives no rows.
    """
    docs = docs.select(*[text_of(c).alias(c) for c in ("lang", "source", "text")])
    shards = kept_terms(docs)
    counts = _occurrences(docs, shards)
    totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    groups = materialize(groups.select("lang", "source", F.coalesce("total", F.lit(0).cast("long")).alias("total")), "term-sources")
    sizes = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("all_terms"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(sizes, "lang")
    every = groups.join(langs, "lang").join(shards.select("lang", "shard"), "lang").join(counts.drop("total"), ["lang", "source", "shard"], "left")
    hashed = shards.select(F.col("lang").alias("of_lang"), F.col("shard").alias("of_shard"), "terms")
    compared = every.groupBy("lang", "shard").cogroup(hashed.groupBy("of_lang", "of_shard")).applyInArrow(
        _compare(top), "lang string, source string, part string, item binary, value long"
    )
    compared = materialize(compared, "term-distances")
    others = groups.select("lang", F.col("source").cast("binary").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where(F.col("source").cast("binary") != F.col("item"))
    summed = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.join(summed, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms_ranked = compared.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    both = pairs.withColumn("rank", rank).unionByName(terms_ranked)
    return both.select("lang", "source", "part", F.col("item").cast("string").alias("item"), "value", "rank")
