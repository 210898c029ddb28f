"""Text scores: word counts against a plain count, the filter against exact n-gram counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from wattline.llm import bloom_language_model as lm

SCHEMA = "doc_id long, text string, score string, token int"


def _documents() -> list[tuple]:
    """Made-up texts in which each word mostly follows another one, and odd ones."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(300):
        at, text = rng.randrange(300), []
        for _ in range(rng.randint(1, 120)):
            at = (at * 7 + rng.choice([1, 1, 1, 2, 5])) % 300 if rng.random() < 0.9 else rng.randrange(300)
            text.append(rng.choice([words[at], words[at].upper()]))
        texts.append(rng.choice([" ", "\t", "\n "]).join(text))
    return [(i, t, "x", 1) for i, t in enumerate([*texts, None, "", " \r\n", "Été été \u0000", texts[0], "new words only"])]


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


@pytest.mark.parametrize("bound", [1 << 40, 2000])
def test_scores(spark, monkeypatch, bound):
    monkeypatch.setattr(lm, "SHARED_BYTES", bound)
    monkeypatch.setattr(lm, "FREQUENT_BYTES", bound * 4)
    monkeypatch.setattr(lm, "TOKENS_PER_REGION", 4000)
    rows = _documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    model = lm.fit(docs.where("doc_id % 3 > 0"))
    counts = Counter(w for i, t, *_ in rows if i % 3 for w in _words(t))
    assert (model.total, model.distinct) == (sum(counts.values()), len(counts))
    space = model.total + 0.5 * (model.distinct + 1)
    got = {r["doc_id"]: r for r in lm.score_texts(docs, model).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words = _words(text)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(words), sum(w in counts for w in words))
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / space) for w in words))
        assert got[i]["score"] < 0
    held = [r for i, r in got.items() if i % 3 == 0 and i < 300]
    assert sum(r["score"] for r in held) > 0.9 * sum(r["base_score"] for r in held)


def test_filter_never_reads_low_and_seldom_high():
    rng = np.random.default_rng(1)
    ngrams, absent = rng.integers(0, 1 << 63, (2, 20_000), dtype=np.uint64) * np.uint64(2)
    counts = rng.geometric(0.3, 20_000) ** 3
    import pyarrow as pa

    regions = []
    for region in (0, 1):
        own = (ngrams >> np.uint64(63)) == region
        short = ((ngrams[own] << np.uint64(1)) >> np.uint64(32)).astype(np.uint32)
        table = pa.table({"region": [region], "ngrams": [short.tobytes()], "counts": [counts[own].astype(np.uint32).tobytes()]})
        regions.append(lm._region(table).column("bits")[0].as_py())
    sizes = np.array([8 * len(b) for b in regions])
    held = lm.CountFilter(1, sizes, np.array([0, sizes[0]]), np.frombuffer(b"".join(regions), np.uint8))
    read, want = held.levels(ngrams), lm.levels_of(counts)
    assert (read >= want).all() and (read > want).mean() < 0.06
    assert (held.levels(absent) > 0).mean() < 0.06


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert lm.score_texts(none, lm.fit(none)).isEmpty()
    row = lm.score_texts(spark.createDataFrame([(1, "a b", "x", 1)], SCHEMA), lm.fit(none)).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0)
