"""The prefix trie of conversations that borrow their first turns from another one.

A sequence of turns has a fingerprint that composes: with B a fixed odd number
and all arithmetic modulo 2**64, the fingerprint of a part of n turns followed
by another part is ``first + B**n * second``.  So the prefixes of a rebuilt
conversation follow from those of the head it borrows and those of its own
turns, and no rebuilt text is ever made.  Two independent lanes give 128 bits.

Every prefix of every rebuilt conversation is one row, and equal fingerprints
meet in one node of the trie.  Each row also refers to its last turn by a
digest of another kind; a node whose rows disagree on it stops the job.

Sums over subtrees need no walk through the trie.  A node belongs to its
smallest conversation, and a conversation owns exactly its prefixes from some
length on.  So what lies below a node is a sum over the conversations that
pass through it, each with a part that depends on where its own nodes begin.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.common import materialize, text_of

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
GROUP = 100
LONGEST_HEAD = 5
IDS_PER_CHUNK = 4096
NODE = ["depth", "a", "b"]


def _powers(n: np.ndarray) -> np.ndarray:
    """``BASE**n`` modulo 2**64, also for negative n."""
    size = np.abs(n).astype(np.uint64)
    return np.where(n < 0, np.power(np.uint64(BASE_INVERSE), size), np.power(np.uint64(BASE), size))


@F.pandas_udf(T.LongType())
def _follow(head: pd.Series, shift: pd.Series, whole: pd.Series, start: pd.Series) -> pd.Series:
    """The fingerprint of ``head`` followed by what ``whole`` holds after its prefix ``start``, moved by ``shift`` turns."""
    h, w, s = (x.to_numpy(np.int64).view(np.uint64) for x in (head, whole, start))
    return pd.Series((h + _powers(shift.to_numpy(np.int64)) * (w - s)).view(np.int64))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint and length of every prefix, counted from where the task's slice of a conversation begins."""
    part = TaskContext.get().partitionId()
    last, state = None, np.zeros(4, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv_id").to_numpy()
        turns = [b"%d:%s%s" % (len(r), r, t) for r, t in zip(*(batch.column(c).cast(pa.binary()).to_pylist() for c in ("role", "text")))]
        words = np.frombuffer(b"".join([xxhash.xxh3_128_digest(t) for t in turns]), "<u8").reshape(-1, 2)
        check = np.frombuffer(b"".join([hashlib.blake2b(t, digest_size=8).digest() for t in turns]), "<i8")
        size = batch.column("size").to_numpy().astype(np.uint64)
        start = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        runs = np.diff(np.append(start, len(conv)))
        carried = np.zeros((len(start), 4), np.uint64)
        if conv[0] == last:
            carried[0] = state
        ones = np.ones(len(conv), np.uint64)
        nth = _since(ones, start, runs) + np.repeat(carried[:, 0], runs)
        power = _powers((nth - np.uint64(1)).astype(np.int64))
        sums = [_since(x, start, runs) + np.repeat(carried[:, i], runs) for i, x in ((1, words[:, 0] * power), (2, words[:, 1] * power), (3, size))]
        last, state = conv[-1], np.array([nth[-1], *[s[-1] for s in sums]], np.uint64)
        columns = [np.full(len(conv), part, np.int64), conv, *[x.view(np.int64) for x in (nth, *sums, size)], check]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slice", "conv_id", "nth", "a", "b", "chars", "size", "turn_key"])


def _since(values: np.ndarray, start: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Running sums that begin anew at every start."""
    total = np.cumsum(values, dtype=np.uint64)
    return total - np.repeat(total[start] - values[start], runs)


def _carries(scanned: DataFrame) -> DataFrame:
    """What earlier slices hold of the conversation that a slice goes on with: one row for each slice at most."""
    ends = scanned.groupBy("conv_id", "slice").agg(F.max(F.struct("nth", "a", "b", "chars")).alias("end"))
    split = ends.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("slice", "end"))).alias("parts")).where(F.size("parts") > 1)
    rows, wrap = [], 1 << 64
    for conv, parts in split.toLocalIterator():
        n = a = b = chars = 0
        for part, end in parts:
            if n:
                rows.append((part, conv, n, *[x - wrap if x >= wrap >> 1 else x for x in (a, b)], chars))
            power = pow(BASE, n, wrap)
            a, b = (a + power * end.a) % wrap, (b + power * end.b) % wrap
            n, chars = n + end.nth, chars + end.chars
    return scanned.sparkSession.createDataFrame(rows, "slice long, conv_id long, n0 long, a0 long, b0 long, chars0 long")


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, nth, a, b, chars, size, turn_key) of every turn: the fingerprint and length of the turns up to it.

    Turns are ordered by ``turn``, null first, then by role and text.  Tasks
    sort slices of that order, so a very long conversation is shared out.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", text_of("role").alias("role"), text_of().alias("text")
    )
    order = ["conv_id", "turn", "role", "text"]
    ranged = rows.withColumn("size", F.length("text").cast("long")).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "slice long, conv_id long, nth long, a long, b long, chars long, size long, turn_key long"
    scanned = materialize(ranged.mapInArrow(_scan, schema), "turn-prefixes")
    joined = scanned.join(F.broadcast(_carries(scanned)), ["slice", "conv_id"], "left")
    before = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    lane = lambda x: _follow(before(f"{x}0"), before("n0"), F.col(x), F.lit(0).cast("long")).alias(x)
    return joined.select(
        "conv_id", (F.col("nth") + before("n0")).alias("nth"), lane("a"), lane("b"), (F.col("chars") + before("chars0")).alias("chars"), "size", "turn_key"
    )


def head_length(conv_id: str = "conv_id") -> Column:
    """How many turns a conversation takes from the first one of its hundred."""
    return (F.crc32(F.col(conv_id).cast("string").cast("binary")) % (LONGEST_HEAD + 1)).cast("int")


def _plans(owned: DataFrame) -> DataFrame:
    """How each conversation is rebuilt: the prefixes it borrows, where its own turns go on, and its length."""
    start = F.when(F.col("nth") <= LONGEST_HEAD, F.struct("nth", "a", "b", "chars", "size", "turn_key"))
    known = owned.groupBy("conv_id").agg(F.max("nth").alias("n"), F.max("chars").alias("total"), F.sort_array(F.collect_list(start)).alias("head"))
    known = materialize(known, "conversation-heads")
    first = known.select(F.col("conv_id").alias("first"), F.col("head").alias("lent"))
    group = (F.col("conv_id") - F.col("conv_id") % GROUP).alias("first")
    h = F.col("h")
    both = known.select("*", group, head_length().alias("h")).join(first, "first", "left")
    both = both.withColumn("lent", F.coalesce(F.slice("lent", 1, h), F.slice("head", 1, 0)))
    last, own = F.get("lent", F.size("lent") - 1), F.get("head", h - 1)
    zero = F.lit(0).cast("long")
    value = lambda row, name, as_name: F.coalesce(row[name], zero).alias(as_name)
    rest = F.greatest(F.col("n") - h, zero)
    return both.select(
        "conv_id",
        "h",
        "lent",
        (F.size("lent") - h).alias("shift"),
        (F.size("lent") + rest).alias("length"),
        (F.coalesce(last["chars"], zero) + F.when(rest > 0, F.col("total") - F.coalesce(own["chars"], zero)).otherwise(zero)).alias("all_chars"),
        *[value(last, x, f"{x}_lent") for x in ("a", "b", "chars")],
        *[value(own, x, f"{x}_own") for x in ("a", "b", "chars")],
    )


def rebuilt_prefixes(turns: DataFrame) -> DataFrame:
    """One row for each prefix of each rebuilt conversation, the empty one included."""
    owned = materialize(prefixes(turns), "own-prefixes")
    plans = materialize(_plans(owned), "rebuilding-plans")
    fixed = ["conv_id", "length", "all_chars"]
    zero = F.lit(0).cast("long")
    root = plans.select(*fixed, *[zero.alias(c) for c in ("depth", "a", "b", "chars", "size", "turn_key")])
    lent = plans.select(*fixed, F.inline("lent")).withColumnRenamed("nth", "depth")
    rest = owned.join(plans.drop("lent"), "conv_id").where(F.col("nth") > F.col("h"))
    lane = lambda x: _follow(F.col(f"{x}_lent"), F.col("shift").cast("long"), F.col(x), F.col(f"{x}_own")).alias(x)
    chars = (F.col("chars_lent") + F.col("chars") - F.col("chars_own")).alias("chars")
    rest = rest.select(*fixed, (F.col("nth") + F.col("shift")).alias("depth"), lane("a"), lane("b"), chars, "size", "turn_key")
    return materialize(root.unionByName(lent).unionByName(rest), "rebuilt-prefixes")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's chunks, which arrive in order; memory is one batch."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, chunk in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(chunk.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*NODE, "ends_sha256"])


def end_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node."""
    ended = rows.where("depth = length").withColumn("chunk", F.floor(F.col("conv_id") / IDS_PER_CHUNK))
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    chunks = ended.groupBy(*NODE, "chunk").agg(F.array_join(ids, ",").alias("ids"))
    ordered = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
    return ordered.select(*NODE, "ids").mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The nodes of the trie of rebuilt conversations, from (conv_id, turn, role, text) rows.

    A conversation takes the first turns of the first conversation of its
    hundred, as many as ``head_length`` says and as there are, then goes on
    with its own after as many.  A null role or text counts as empty, rows
    without a ``conv_id`` belong to no conversation, and repeated rows are
    turns of their own.  No conversations give no nodes.

    Returns per node its smallest conversation, depth, parent's smallest
    conversation (null for the root), numbers of conversations, children and
    leaves below, the characters that storing each node once saves from here
    on, and the digest of the conversations that end here.
    """
    rows = rebuilt_prefixes(turns)
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.max("length").alias("deepest"), F.max("chars").alias("chars"), F.max("size").alias("size")
    )
    nodes = materialize(nodes, "trie-nodes")
    owners = nodes.groupBy("owner").agg(
        F.min("depth").alias("since"),
        F.min(F.col("chars") - F.col("size")).alias("before"),
        F.max((F.col("deepest") == F.col("depth")).cast("long")).alias("leaf"),
    )
    owners = materialize(owners, "node-owners")
    below = F.col("depth") + 1
    child = ((F.col("since") <= below) & (below <= F.col("length"))).cast("long")
    shared = F.coalesce("before", "all_chars") - (F.col("chars") - F.col("size"))
    none = F.lit(0).cast("long")
    marked = rows.join(owners.withColumnRenamed("owner", "conv_id"), "conv_id", "left")
    counted = marked.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.coalesce(child, none)).alias("n_children"),
        F.sum(F.coalesce("leaf", none)).alias("n_leaves"),
        F.sum(F.greatest(shared, none)).alias("saved_tokens"),
        (F.min("turn_key") == F.max("turn_key")).alias("_equal"),
    )
    # The parent of a conversation's first own node is another's; further down it is the conversation's own.
    above = rows.select("conv_id", *NODE).join(
        owners.select(F.col("owner").alias("conv_id"), "since", (F.col("since") - 1).alias("depth")), ["conv_id", "depth"]
    )
    parents = above.join(nodes.select(*NODE, "owner"), NODE).select("conv_id", "since", F.col("owner").alias("_parent"))
    parent = F.when(F.col("depth") == F.col("since"), F.col("_parent")).when(F.col("depth") > 0, F.col("conv_id"))
    verified = F.when(F.col("_equal"), F.col("depth")).otherwise(F.raise_error(F.lit("different turns share a fingerprint")).cast("long"))
    return (
        counted.join(end_digests(rows), NODE, "left")
        .join(parents, "conv_id", "left")
        .select(
            "conv_id", verified.alias("depth"), parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
