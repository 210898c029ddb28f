"""A language model whose n-gram counts lie in a log-frequency Bloom filter.

A count is kept as its level on a logarithmic scale.  An n-gram of level q
enters the filter q times, together with each of the numbers 1 to q, and a
reader probes for these one after another until one is missing.  So a count
is never read too low, and too high by one level only as often as the filter
finds something that it does not hold.

All n-grams are in the filter.  It is made of regions, and an n-gram's hash
picks its region: one task counts the n-grams of a region and sets its bits.
Scoring tasks get the regions by broadcast.  Where all of them together would
exceed a fixed size, each of several passes over the texts looks up a part.

A text also has a plain score from exact word counts.  Frequent words are
looked up in a table of bounded size, all others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.common import blocks, materialize, text_of

END = b""
GROWTH = 1.5
PROBES = 5
PAIR_WEIGHT = 0.4
TOKENS_PER_REGION = 1 << 20
HELD_TOKENS = 200_000
HELD_NGRAMS = 2_000_000
FREQUENT_BYTES = 16 << 20
SHARED_BYTES = 128 << 20
_EDGES = GROWTH ** np.arange(110)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _typical_counts() -> np.ndarray:
    """The mean of the counts of each level; level 0 is an absent n-gram."""
    low, high = np.ceil(_EDGES[:-1]), np.ceil(_EDGES[1:]) - 1
    return np.concatenate([[0.0], (low + high) / 2])


_TYPICAL = _typical_counts()


def levels_of(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, and one more each time the count grows by half."""
    return np.searchsorted(_EDGES, counts, side="right")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


class _Numbers(dict):
    """Numbers tokens in the order in which they are first asked for."""

    def __missing__(self, token: bytes) -> int:
        self[token] = number = len(self)
        return number


class _Met:
    """Facts about the tokens that a task meets, each found once and remembered up to a bound."""

    def __init__(self, *facts: Callable[[list[bytes]], np.ndarray]):
        self.facts = facts
        self.numbers, self.known = _Numbers(), [f([]) for f in facts]

    def look_up(self, tokens: list[bytes]) -> list[np.ndarray]:
        """Each fact about each token."""
        if len(self.numbers) > HELD_TOKENS:
            self.__init__(*self.facts)
        before = len(self.numbers)
        at = np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens))
        if len(self.numbers) > before:
            new = list(islice(self.numbers, before, None))
            self.known = [np.concatenate([k, f(new)]) for k, f in zip(self.known, self.facts)]
        return [k[at] for k in self.known]


def _tokens(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts in one list, each text followed by its end, and how many each text has."""
    out, lengths = [], []
    for text in texts:
        words = text.lower().split()
        out += words
        out.append(END)
        lengths.append(len(words) + 1)
    return out, np.array(lengths, np.int64)


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of every word together with the one before; a text's first word follows an end."""
    return _mix(np.concatenate([_hashes([END]), words[:-1]]) * _ODD + words)


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["token", "n"])

    for batch in batches:
        for texts in blocks(batch.column("text").to_pylist()):
            held.update(_tokens(texts)[0])
            if len(held) > HELD_TOKENS:
                yield rows()
                held.clear()
    yield rows()


def _summed(ngrams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, ascending, and the sum of the counts of each."""
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    first = np.flatnonzero(np.concatenate([[True], ngrams[1:] != ngrams[:-1]])) if len(ngrams) else np.zeros(0, int)
    return ngrams[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _ngram_counts(power: int):
    """N-gram counts of a task's texts, packed by region: the hash's first ``power`` bits; 32 more tell n-grams apart."""

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ngrams, counts = _summed(*(np.concatenate(x) for x in zip(*held)))
        region = (ngrams >> np.uint64(64 - power)).astype(np.int64)
        used, starts = np.unique(region, return_index=True)
        short = ((ngrams << np.uint64(power)) >> np.uint64(32)).astype(np.uint32)
        parts = [[x.tobytes() for x in np.split(y, starts[1:])] for y in (short, counts.astype(np.uint32))]
        return pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(p, pa.binary()) for p in parts]], ["region", "ngrams", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, held = _Met(_hashes), []
        for batch in batches:
            for texts in blocks(batch.column("text").to_pylist()):
                words = met.look_up(_tokens(texts)[0])[0]
                ngrams = np.concatenate([_mix(words), _pairs(words)])
                held.append(_summed(ngrams, np.ones(len(ngrams), np.int64)))
                if sum(len(n) for n, _ in held) > HELD_NGRAMS:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    return run


def _entries(short: np.ndarray, level: int) -> np.ndarray:
    """Hashes of n-grams of a region together with a level."""
    return _mix(short.astype(np.uint64) * _ODD + np.uint64(level))


def _bit(entries: np.ndarray, k: int, size: np.ndarray | int) -> np.ndarray:
    """The k-th bit that stands for each entry in a region of ``size`` bits, fewer than 2**32."""
    spread = (entries + np.uint64(k) * ((entries << np.uint64(32)) | np.uint64(1 << 32))) >> np.uint64(32)
    return (spread * np.asarray(size, np.uint64) >> np.uint64(32)).astype(np.int64)


def _region(table: pa.Table) -> pa.Table:
    """The bits of one region: half of them are set, so each probe for an absent entry fails with even odds."""
    read = lambda name: np.concatenate([np.frombuffer(x, np.uint32) for x in table.column(name).to_pylist()])
    short, counts = _summed(read("ngrams"), read("counts").astype(np.int64))
    levels = levels_of(counts)
    size = 64 * (1 + int(levels.sum() * PROBES / np.log(2)) // 64)
    filled = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        entries = _entries(short[levels >= level], level)
        for k in range(PROBES):
            filled[_bit(entries, k, size)] = True
    bits = np.packbits(filled, bitorder="little").tobytes()
    return pa.table({"region": table.column("region").slice(0, 1), "bits": pa.array([bits], pa.binary())})


class CountFilter(NamedTuple):
    """Some regions of the filter: sizes in bits (0 for an absent region), places in ``bytes``."""

    power: int
    sizes: np.ndarray
    starts: np.ndarray
    bytes: np.ndarray

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        """The level of each n-gram, by repeated probes; 0 where its region is absent."""
        region = (ngrams >> np.uint64(64 - self.power)).astype(np.int64)
        short = (ngrams << np.uint64(self.power)) >> np.uint64(32)
        size, start = self.sizes[region], self.starts[region]
        found, left = np.zeros(len(ngrams), np.uint8), np.flatnonzero(size > 0)
        for level in range(1, len(_EDGES)):
            entries = _entries(short[left], level)
            for k in range(PROBES):
                at = start[left] + _bit(entries, k, size[left])
                hit = np.flatnonzero(self.bytes[at >> 3] >> (at & 7).astype(np.uint8) & 1)
                left, entries = left[hit], entries[hit]
            if not len(left):
                break
            found[left] = level
        return found


class LanguageModel(NamedTuple):
    """``vocabulary`` (token, n) and filter ``regions`` (region, bits) are written tables."""

    vocabulary: DataFrame
    total: int
    distinct: int
    power: int
    regions: DataFrame


def _binary_texts(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, text_of().cast("binary").alias("text"))


def fit(docs: DataFrame) -> LanguageModel:
    """Count the words and word pairs of every ``text``; words are lower-cased (A-Z), and each text has an end."""
    texts = _binary_texts(docs)
    counted = texts.mapInArrow(_token_counts, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))
    vocabulary = materialize(counted, "vocabulary")
    total, distinct = vocabulary.select(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    power = max(1, (total // TOKENS_PER_REGION).bit_length())
    packed = texts.mapInArrow(_ngram_counts(power), "region long, ngrams binary, counts binary")
    regions = materialize(packed.groupBy("region").applyInArrow(_region, "region long, bits binary"), "ngram-regions")
    return LanguageModel(vocabulary, total, distinct, power, regions)


def _filters(model: LanguageModel) -> Iterator[CountFilter]:
    """The filter in as many parts as the broadcast limit asks for, one at least."""
    size = model.regions.select(F.sum(F.octet_length("bits").cast("long"))).first()[0] or 0
    parts = 1 + size // SHARED_BYTES
    for k in range(parts):
        sizes, starts = np.zeros((2, 1 << model.power), np.int64)
        rows = model.regions.where(F.col("region") % parts == k).collect()
        for row, end in zip(rows, np.cumsum([len(r["bits"]) for r in rows]).tolist()):
            sizes[row["region"]] = 8 * len(row["bits"])
            starts[row["region"]] = 8 * (end - len(row["bits"]))
        yield CountFilter(model.power, sizes, starts, np.frombuffer(b"".join([r["bits"] for r in rows]), np.uint8))


def _frequent(vocabulary: DataFrame) -> tuple[dict[bytes, int], int]:
    """(counts of the words counted at least ``least`` times, ``least``), as many as fit in a bounded table."""
    scale = F.floor(F.log2("n"))
    sizes = vocabulary.groupBy(scale.alias("scale")).agg(F.sum(F.octet_length("token") + 120).alias("bytes")).orderBy(F.desc("scale"))
    least, held = 1 << 62, 0
    for row in sizes.collect():
        held += row["bytes"]
        if held > FREQUENT_BYTES:
            break
        least = 1 << row["scale"]
    return {bytes(r["token"]): r["n"] for r in vocabulary.where(F.col("n") >= least).toLocalIterator()}, least


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` by its scores: log10 probabilities of the whole text, its end included.

    Adds ``n_tokens``, ``n_known`` (tokens that training texts hold),
    ``base_score`` from exact word counts alone and ``score`` from the filter: a
    word's share after the word before, mixed with its share of all words.  A null or empty text has its end only.  Without training texts all
    words are equally unknown.
    """
    *earlier, last = map(docs.sparkSession.sparkContext.broadcast, _filters(model))
    columns = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score")]
    rows = _binary_texts(docs, *columns)
    for part in earlier:
        rows = materialize(_with_levels(rows, part), "ngram-levels")
    frequent, least = _frequent(model.vocabulary)
    scored = _with_scores(rows, last, docs.sparkSession.sparkContext.broadcast(frequent), model)
    scored = materialize(scored.withColumn("_row", F.monotonically_increasing_id()), "frequent-words-scored")
    rare = scored.select("_row", F.explode("_rare").alias("token"))
    counts = model.vocabulary.where(F.col("n") < least)
    known = rare.join(counts, "token", "left").groupBy("_row").agg(F.count("n").alias("_known"), F.sum(_log_share(F.coalesce("n", F.lit(0)), model)).alias("_base"))
    zero = F.lit(0)
    return scored.join(known, "_row", "left").select(
        *columns,
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", zero)).alias("n_known"),
        (F.col("base_score") + F.coalesce("_base", zero)).alias("base_score"),
        "score",
    )


def _space(model: LanguageModel) -> float:
    return model.total + 0.5 * (model.distinct + 1)


def _log_share(count, model: LanguageModel):
    return F.log10((count + F.lit(0.5)) / F.lit(_space(model)))


def _block_levels(batch: pa.RecordBatch, part: CountFilter, met: _Met) -> Iterator[tuple]:
    """For each block of a batch: its rows, tokens, tokens of each text, levels of words and pairs, and further facts.

    Levels from earlier parts of the filter are included.
    """
    at = 0
    for texts in blocks(batch.column("text").to_pylist()):
        rows = batch.slice(at, len(texts))
        tokens, lengths = _tokens(texts)
        words, word_levels, *facts = met.look_up(tokens)
        distinct, which = np.unique(_pairs(words), return_inverse=True)
        levels = np.stack([word_levels, part.levels(distinct)[which]])
        if "_levels" in batch.schema.names:
            levels += np.frombuffer(b"".join(rows.column("_levels").to_pylist()), np.uint8).reshape(-1, 2).T
        at += len(texts)
        yield rows, tokens, lengths, levels, *facts


def _with_columns(rows: DataFrame, fields: list[T.StructField], drop: tuple[str, ...], blocks_of: Callable) -> DataFrame:
    """Replace the columns in ``drop`` by ``fields``, which ``blocks_of`` yields for blocks of a task's rows."""
    keep = [f for f in rows.schema.fields if f.name not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, arrays in blocks_of(batches):
            yield pa.RecordBatch.from_arrays([*[block.column(f.name) for f in keep], *arrays], [f.name for f in [*keep, *fields]])

    return rows.mapInArrow(run, T.StructType([*keep, *fields]))


def _with_levels(rows: DataFrame, shared) -> DataFrame:
    """Add ``_levels``: two bytes for each token, zero where a later part of the filter knows more."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        part = shared.value
        met = _Met(_hashes, lambda new: part.levels(_mix(_hashes(new))))
        for batch in batches:
            for block, _, lengths, levels in _block_levels(batch, part, met):
                texts = np.split(levels.T, np.cumsum(lengths)[:-1])
                yield block, [pa.array([x.tobytes() for x in texts], pa.binary())]

    return _with_columns(rows, [T.StructField("_levels", T.BinaryType())], ("_levels",), found)


def _with_scores(rows: DataFrame, shared, frequent, model: LanguageModel) -> DataFrame:
    """Scores of each text, with the rare words, which ``base_score`` and ``n_known`` still lack, in ``_rare``."""
    space = _space(model)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        part, count_of = shared.value, frequent.value.get
        exactly = lambda new: np.fromiter(map(count_of, new, repeat(0)), np.int64, len(new))
        met = _Met(_hashes, lambda new: part.levels(_mix(_hashes(new))), exactly)
        for batch in batches:
            for block, tokens, lengths, levels, exact in _block_levels(batch, part, met):
                first = np.cumsum(lengths) - lengths
                word, pair = _TYPICAL[levels]
                before = np.concatenate([[word[-1]], word[:-1]])
                alone = (word + 0.5) / space
                after = PAIR_WEIGHT * np.minimum(pair, np.minimum(word, before)) / np.maximum(before, 1) + (1 - PAIR_WEIGHT) * alone
                base = np.where(exact > 0, np.log10((exact + 0.5) / space), 0.0)
                rare = np.flatnonzero(exact == 0)
                offsets = np.searchsorted(rare, np.append(first, len(tokens)))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array([tokens[i] for i in rare.tolist()], pa.binary()))
                sums = [np.add.reduceat(x, first) for x in ((exact > 0).astype(np.int64), base, np.log10(after))]
                yield block, [*map(pa.array, (lengths, *sums)), lists]

    fields = [T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known")]
    fields += [T.StructField(n, T.DoubleType()) for n in ("base_score", "score")]
    fields.append(T.StructField("_rare", T.ArrayType(T.BinaryType())))
    return _with_columns(rows, fields, ("text", "_levels"), found)
