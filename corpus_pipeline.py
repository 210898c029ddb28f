"""Make a token corpus from raw documents, one written stage after another.

Stages keep the columns of ``documents``, whatever their names, until the last
one turns each text into token ids.  An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import byte_pairs, mixing, quality_rules, repeated_passages, similarity_join, statistics
from wattline.llm.common import documents, materialize, text_of, words_of
from wattline.llm.queries import RANK_FILE
from wattline.sources.tables import read_table

USED = ("doc_id", "text", "source")


def _set_aside(docs: DataFrame) -> DataFrame:
    """Pack the columns that no stage reads into one, so that a stage's own columns can't clash with them."""
    return docs.select(*USED, F.struct(F.lit(0), *[c for c in docs.columns if c not in USED]).alias("_others"))


def _restore(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*[F.col(c) if c in USED else F.col("_others")[c].alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or a certified cutoff; null and empty texts fail."""
    counted = materialize(statistics.with_text_statistics(_set_aside(docs)), "text-statistics")
    return _restore(quality_rules.judge(counted, read_table(spark, folder, "labels")).where("kept"), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest doc_id.

    Documents without words all stay.  Of a group's rows with that doc_id, or
    without any doc_id, one stays.
    """
    grouped = similarity_join.similar_groups(_set_aside(docs))
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    worded = F.col("component_key").isNotNull()
    if not first.where(worded).groupBy("component_key").count().where("count > 1").isEmpty():
        first = first.where(~worded).unionByName(first.where(worded).dropDuplicates(["component_key"]))
    return _restore(first, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occur more than once; a character cut in half becomes U+FFFD, and a null text stays null."""
    cut = repeated_passages.remove_repeats(_set_aside(docs))
    text = F.when(F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept").cast("string")))
    left = _restore(cut.withColumn("text", text), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights in words."""
    sized = _set_aside(docs).withColumn("size", F.size(words_of(text_of())).cast("long"))
    copied = mixing.mix_sources(sized).where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return _restore(copied, docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return doc_id, source, ``ids`` and ``n_tokens`` of each text; a null text has no tokens."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = byte_pairs.encode_texts(docs.select(*USED), rank_file)
    return tokens.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``, each written before the next reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
