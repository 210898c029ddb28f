"""The trie of rebuilt conversations against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from wattline.llm import turn_trie

SCHEMA = "conv_id long, turn int, role string, text string, a string, depth int"


def _conversations(seed: int) -> list[tuple]:
    """Made-up chat turns from few texts, so that prefixes repeat; nulls, repeated turns and one long conversation."""
    rng = random.Random(seed)
    rows = []
    for conv in [*range(0, 60), *range(200, 230), 317, 450]:
        for turn in range(rng.choice([1, 2, 3, 6, 8])):
            rows.append((conv, rng.choice([turn, turn, None]), rng.choice(["user", None]), rng.choice(["hi", "ok é", None, ""]), "x", 1))
    return rows + [(205, i, "user", f"t{i % 7}", "x", 1) for i in range(300)] + rows[:5]


def _plain_trie(rows: list[tuple]) -> dict[tuple, tuple]:
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        own[conv].append((-1 if turn is None else turn, role or "", text or ""))
    turns = {c: [t[1:] for t in sorted(ts)] for c, ts in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        h = zlib.crc32(str(conv).encode()) % 6
        whole = tuple(turns.get(conv - conv % 100, [])[:h] + turns[conv][h:])
        ends[whole].append(conv)
        for d in range(len(whole) + 1):
            members[whole[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
    return {
        (members[n][0], len(n)): (
            members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
            hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest(),
        )
        for n in members
    }


@pytest.fixture(params=["true", "false"])
def merged_slices(spark, request):
    """Without merging, the long conversation is cut into several slices."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, request.param)
    yield
    spark.conf.unset(key)


def test_trie_equals_a_plain_one(spark, merged_slices):
    rows = _conversations(1)
    got = turn_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    want = _plain_trie(rows)
    assert len(got) == len(want)
    assert {(r["conv_id"], r["depth"]): tuple(r[2:]) for r in got} == want


def test_no_conversations_give_no_nodes(spark):
    assert turn_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
