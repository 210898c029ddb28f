"""The text operators applied to the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (
    bloom_language_model,
    byte_pairs,
    language,
    mixing,
    quality_rules,
    repeated_passages,
    rule_ensemble,
    sharding,
    similarity_join,
    statistics,
    term_divergence,
    top_scores,
    toxicity,
    turn_trie,
)
from wattline.llm.common import crc_fold, documents, materialize, text_of, words_of
from wattline.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards whose row counts differ by one at most, with equal texts together."""
    text = text_of().cast("binary")
    rows = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("_text"),
    )
    placed = sharding.balanced_shards(rows, "_text", 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all other vectors."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_scores.top_scores(vectors, F.col("vec_id") % 20 == 0, k=20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    docs = documents(spark, folder).select("doc_id", "source", F.size(words_of(text_of())).cast("long").alias("size"))
    mixed = mixing.mix_sources(docs)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "source", "size", "source_size", "target", taken)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text, learnt from the documents outside the held-out quarter."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    model = language.fit_on_sample(docs.where(crc_fold("doc_id", 4) != 2))
    held_out = F.coalesce(crc_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out, "lang_pred", F.col("lang_score").alias("score"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    docs = documents(spark, folder).select("doc_id", "text")
    return similarity_join.similar_groups(docs, drop=("text",)).drop("component_key")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What each text loses when passages of 200 bytes that occur twice are removed."""
    cut = repeated_passages.remove_repeats(documents(spark, folder).select("doc_id", "text"))
    n_bytes = F.octet_length(text_of().cast("binary")).cast("long")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def certified_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the base rules and the cutoffs certified on the labels."""
    docs = documents(spark, folder).select("doc_id", "text")
    counted = materialize(statistics.with_text_statistics(docs).drop("text"), "text-statistics")
    return quality_rules.judge(counted, read_table(spark, folder, "labels"))


def byte_pair_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the bytes they decode to."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = byte_pairs.encode_texts(documents(spark, folder).select("doc_id", "text"), rank_file)
    return byte_pairs.decode_ids(tokens, rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, learnt from the labels outside the held-out fifth."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(crc_fold("doc_id", 5) == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").where(crc_fold("doc_id", 5) != 0).select("doc_id", "toxic")
    model = toxicity.fit_on_sample(docs, labels, "toxic")
    scored = toxicity.score_texts(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text by the rule ensemble, learnt from the labels outside the held-out third."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(crc_fold("doc_id", 3) == 1, F.lit(False))
    measured = materialize(rule_ensemble.with_rule_statistics(docs).drop("text"), "rule-statistics")
    labels = read_table(spark, folder, "labels").where(crc_fold("doc_id", 3) != 1).select("doc_id", "quality")
    model = rule_ensemble.fit_rules(measured.join(labels, "doc_id"), "quality")
    scored = measured.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms typical of each."""
    return term_divergence.source_divergence(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text, learnt from the documents outside the held-out fifth."""
    held_out = F.coalesce(crc_fold("doc_id", 5) == 1, F.lit(False))
    docs = documents(spark, folder).select("doc_id", held_out.alias("held_out"), "text")
    model = bloom_language_model.fit(docs.where("NOT held_out"))
    scored = bloom_language_model.score_texts(docs, model)
    total = F.lit(model.total).cast("long").alias("train_tokens")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", total, "base_score", "score")


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The shared beginnings of all conversations once each has borrowed the first turns of its hundred."""
    return turn_trie.prefix_trie(read_table(spark, folder, "conversations"))
