"""Text operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql import types as T

import corpus_pipeline
from wattline.llm import (
    byte_pairs,
    language,
    mixing,
    quality_rules,
    repeated_passages,
    rule_ensemble,
    sharding,
    similarity_join,
    statistics,
    suffix_order,
    top_scores,
    toxicity,
)
from wattline.llm.common import BATCH_BYTES, materialize, with_batch_columns

SCHEMA = "doc_id long, text string, source string, size long, n_words string"


def _texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, repeated, near-equal, periodic and long ones."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    long = [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 5, 60, 200, 700, 9000)]
    near = long[3].split(" ")
    near[10] = "changed"
    return [None, "", " \n\t", "é", "one two", *long, long[3], long[3].upper(), " ".join(near), "ab " * 300, long[2] + "\n" + long[4]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}", i, "own") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "null id here", "s1", 1, None)], SCHEMA)


def test_empty_tables_stay_empty(docs):
    none = docs.limit(0)
    assert similarity_join.similar_groups(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert sharding.balanced_shards(none, "text", 4).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert statistics.with_text_statistics(none).count() == 0


def test_statistics_count_repeated_windows(docs):
    for row in statistics.with_text_statistics(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(covered))


def test_binomial_tail(spark):
    from math import comb

    cases = [(0, 50), (3, 200), (9, 1000), (19, 1000)]
    df = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02))
    for k, n, p in df.collect():
        assert p == pytest.approx(sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)), rel=1e-6)


def test_without_labels_only_base_rules_reject(spark, docs):
    counted = statistics.with_text_statistics(docs)
    judged = quality_rules.judge(counted, spark.createDataFrame([], "doc_id long, quality int"))
    assert judged.count() == docs.count()
    assert judged.where("kept = base_failed").count() == 0


def test_symbol_runs_are_rejected_at_every_length(spark):
    # Made-up statistics: 90 good and 10 bad texts of each length, the bad ones full of symbols.
    rows = [
        (i, n, 5 * n, n if i % 10 == 0 else 0, 0, n // 20 if i % 40 == 1 else 0, int(i % 10 > 0))
        for i, n in enumerate(n for n in (20, 100, 500, 2000) for _ in range(100))
    ]
    table = spark.createDataFrame(rows, ["doc_id", *statistics.COUNTS, "quality"])
    judged = quality_rules.judge(table.drop("quality"), table.select("doc_id", "quality"))
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    assert not any(i % 10 == 0 for i in kept)
    assert len(kept) >= 0.98 * 360


def test_comparing_candidates_stores_no_more_than_their_texts(spark, monkeypatch):
    stored, materialize = [], similarity_join.materialize

    def measured(df, name):
        table = materialize(df, name)
        sizes = [F.octet_length(f.name) for f in table.schema.fields if f.dataType.simpleString() in ("string", "binary") and f.name != "key"]
        if name.startswith("candidate") and sizes:
            stored.append(table.select(F.coalesce(F.sum(sum(sizes)), F.lit(0))).first()[0])
        return table

    monkeypatch.setattr(similarity_join, "materialize", measured)
    texts = [" ".join(f"w{(200 * i + k) % 997}" for k in range(200)) + end for i in range(5) for end in ("", " end")]
    rows = similarity_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i // 2 * 2 for i in range(10)}
    assert 0 < max(stored) <= sum(map(len, texts))


def test_similar_groups_match_all_pairs(docs):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = similarity_join.similar_groups(docs).collect()
    assert len(rows) == docs.count()
    for a in rows:
        mine = grams(a["text"])
        assert a["n_shingles"] == len(mine)
        linked = [
            b["doc_id"] for b in rows if mine and b["doc_id"] is not None and 4 * len(mine & grams(b["text"])) >= 3 * len(mine | grams(b["text"]))
        ]
        assert a["component_id"] == (min(linked) if linked else a["doc_id"])


def test_near_duplicate_stage_keeps_different_texts_with_null_or_equal_ids(spark):
    # Made-up texts: four different ones, each twice, under null ids and under one shared id, and one without words.
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("ant", "bee", "cat", "dog")]
    rows = [(None if i < 2 else 7, t, "s") for i, t in enumerate(texts) for _ in range(2)]
    docs = spark.createDataFrame([*rows, (None, "", "s"), (8, texts[3] + " more", "s")], "doc_id long, text string, source string")
    left = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(r["text"] for r in left) == ["", *texts]


@pytest.mark.parametrize("memory", [10, 1_000_000])
def test_repeated_starts(memory):
    rng = random.Random(memory)
    for _ in range(200):
        parts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 40))) for _ in range(4)]
        seen = Counter(p[i : i + 6] for p in parts for i in range(len(p) - 5))
        want = [[i for i in range(len(p) - 5) if seen[p[i : i + 6]] > 1] for p in parts]
        assert [x.tolist() for x in suffix_order.repeated_starts(parts, 6, memory)] == want


def test_removed_spans_are_all_repeated_bytes(docs):
    rows = repeated_passages.remove_repeats(docs).collect()
    data = [(r["text"] or "").encode() for r in rows]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for row, d in zip(rows, data):
        gone = {i + k for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for k in range(200)}
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(d) if i not in gone)


def test_short_strings_that_recur_send_nothing_to_the_sort():
    rng = random.Random(7)
    # Made-up texts: random letters around one phrase that is much shorter than a passage.
    letters = lambda n: bytes(rng.choices(b"abcdefghijklmnopqrstuvwxyz ", k=n))
    texts = [b"".join(letters(90) + b"a phrase that everyone likes to repeat" for _ in range(6)) for _ in range(40)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    found = list(repeated_passages._stretches(data, np.cumsum([len(t) for t in texts])))
    anchors = np.concatenate([f[0] for f in found])
    assert len(np.unique(anchors)) == len(anchors) > 40


def _largest_batch(batches):
    yield pa.RecordBatch.from_arrays([pa.array([max(b.nbytes for b in batches)], pa.int64())], ["size"])


def test_written_tables_pass_through_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    long = spark.range(400, numPartitions=1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    written = materialize(long.mapInArrow(_largest_batch, "size long"), "batch-sizes")
    assert written.first()["size"] < 2 * BATCH_BYTES


def test_added_columns_are_computed_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    long = spark.range(400, numPartitions=1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    sizes = with_batch_columns(long, [T.StructField("size", T.LongType())], lambda b: [[b.nbytes] * b.num_rows], drop=("text",))
    assert sizes.agg(F.max("size")).first()[0] < 2 * BATCH_BYTES


def test_tokens_equal_the_reference_encoder(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = byte_pairs.read_ranks(lines.read())
    encoder = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(docs.withColumn("copy", F.col("text")), path), path).collect():
        assert row["ids"] == encoder.encode_ordinary(row["copy"] or "")
        assert bytes(row["decoded"]) == (row["copy"] or "").encode()


def test_shards_are_even_and_keep_equal_texts(docs):
    many = docs.select(F.explode(F.sequence(F.lit(1), F.lit(9))).alias("n"), "doc_id", F.concat("text", F.col("n") % 4).alias("text"))
    rows = sharding.balanced_shards(many, "text", 4).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_mix_meets_targets(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, F.concat(F.lit("s"), F.col("id") % 4)).alias("source"), (F.col("id") % 90).alias("size")
    )
    mixed = mixing.mix_sources(rows)
    for row in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.expr("size * copies")).alias("taken")).collect():
        assert abs(row["taken"] - row["target"]) < 90
    assert mixed.where("copies > 3").isEmpty()
    assert mixing.mix_sources(rows.repartition(3)).exceptAll(mixed).isEmpty()


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)).round(1)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (302, [float("nan")] * 6), (303, [1.0, 2.0])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    got = top_scores.top_scores(df, F.col("vec_id") % 20 == 0, 7).collect()
    whole = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:7]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert mine == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]


def test_classifiers_learn_and_take_odd_texts():
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(5))
    texts = [" ".join(word(k) for _ in range(20)) for k in ("abcde", "vwxyz") for _ in range(150)]
    model = language.fit(texts, ["aa"] * 150 + ["zz"] * 150, passes=60)
    best, score = model.classify(["abcda edcba", "zyxwv vwxyz", None, ""])
    assert best[:2].tolist() == [0, 1] and ((0 <= score) & (score <= 1)).all()
    # Made-up marker word that stands for an insult.
    marked = [t + (" grumblor" if i % 3 == 0 else "") for i, t in enumerate(texts)]
    scores = toxicity.fit(marked, np.arange(300) % 3 == 0).scores(["abcde grumblor abcde", "abcde", None, ""])
    assert scores[0] > 0.5 > scores[1:].max()


def test_rules_separate_labelled_texts(spark):
    # Made-up texts: plain words are good, runs of symbols are bad.
    rows = [(i, "plain words in a row " * (1 + i % 5) if i % 2 else "## $$ %% " * (1 + i % 7), i % 2) for i in range(60)]
    odd = [(60, None, None), (61, "", None)]
    measured = rule_ensemble.with_rule_statistics(spark.createDataFrame([*rows, *odd], "doc_id long, text string, label int"))
    model = rule_ensemble.fit_rules(measured, trees=3)
    scored = measured.select("label", model.score().alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] >= 0.5) == (r["label"] == 1) for r in scored if r["label"] is not None)
    assert rule_ensemble.fit_rules(measured.limit(0)).weights == {}
