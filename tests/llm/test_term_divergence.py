"""Differences between sources against a plain recount in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wattline.llm import term_divergence

SCHEMA = "doc_id long, lang string, source string, text string, value long, rank string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _documents() -> list[tuple]:
    """Made-up texts over a small vocabulary, with rare words, null columns and a language of few documents."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 3))) for _ in range(900)]
    rows = []
    for i in range(400):
        text = " ".join(words[int(len(words) * rng.random() ** 2)] + rng.choice(["", "!", "7", "Z"]) for _ in range(60))
        rows.append((i, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None]), rng.choice([text, text.upper(), None, ""]), 1, "x"))
    return rows + [(900 + i, "de", s, "eins zwei", 1, "x") for i, s in enumerate("abb")]


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _expected(rows: list[tuple], top: int) -> set[tuple]:
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in rows:
        found = [_lower(t) for t in TERM.findall(text or "")]
        held[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang in held:
        kept = sorted(t for t, n in held[lang].items() if n >= 10)
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count: Counter) -> list[int]:
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

        distance = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(map(distance, p[s], p[o])), o.encode()) for o in groups if o != s]
            used = [(-distance(a, b), t.encode()) for t, a, b in zip(kept, p[s], q) if groups[s][t] and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(used)[:top])):
                out |= {(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(found, 1)}
    return out


def test_divergence_equals_a_plain_recount(spark, monkeypatch):
    monkeypatch.setattr(term_divergence, "TERMS_PER_SHARD", 40)
    rows = _documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = _expected(rows, 10)
    assert len([r for r in want if r[2] == "term"]) > 50
    assert set(map(tuple, term_divergence.source_divergence(docs).collect())) == want
    monkeypatch.setattr(term_divergence, "SHARED_BYTES", 2000)
    assert set(map(tuple, term_divergence.source_divergence(docs).collect())) == want


def test_rows_of_counts_do_not_grow_with_the_shards(spark, monkeypatch):
    monkeypatch.setattr(term_divergence, "TERMS_PER_SHARD", 2)
    texts = [" ".join("abcdefghij"[int(d)] for d in str(i)) + " " + " ".join(f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst") for i in range(20)]
    docs = spark.createDataFrame([("en", "ab"[i % 2], t) for i, t in enumerate(texts)], "lang string, source string, text string")
    rows = term_divergence.kept_terms(docs).orderBy("lang", "shard").collect()
    assert len(rows) > 2 * term_divergence.PARTS
    slots = term_divergence._gather(rows, {r["lang"]: r["shards"] for r in rows})
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 20, "source": ["a", "b"] * 10, "text": [t.encode() for t in texts]})
    (counted,) = term_divergence._recount(SimpleNamespace(value=slots))(iter([batch]))
    assert counted.num_rows <= 2 * term_divergence.PARTS
    found = sum(np.frombuffer(c, np.int64).sum() for c in counted.column("counts").to_pylist())
    kept = {t for r in rows for t in r["terms"]}
    assert found == sum(t.encode() in kept for text in texts for t in text.split())


def test_no_documents_give_no_rows(spark):
    assert term_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_term_hash_equals_that_of_spark(spark):
    values = ["", "a", "é" * 40, "word"]
    rows = spark.createDataFrame([(v,) for v in values], "t string").select(F.xxhash64(F.col("t").cast("binary"))).collect()
    assert [r[0] % (1 << 64) for r in rows] == [term_divergence.term_hash(v.encode()) for v in values]


def test_shares_are_exact_for_large_counts():
    pairs = [(3, 7), (10**12, 10**13), (5, 5), (2**50 + 1, 2**52 + 3)]
    count, total = (np.array(x, np.int64) for x in zip(*pairs))
    assert term_divergence.scaled_share(count, total).tolist() == [10**9 * a // b for a, b in pairs]
