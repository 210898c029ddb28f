"""Quality score from a sparse ensemble of rules over text statistics.

A small forest is grown on labelled documents.  Every path from a root to a
node becomes a rule, a conjunction of comparisons such as ``symbols > 0.02
and upper <= 0.3``.  Logistic regression with an L1 penalty weighs the rules
and drops most of them; the rest compile into one Spark column expression,
so scoring runs inside the scan of the documents.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import SPACES, text_of, words_of
from wattline.llm.statistics import SYMBOLS

FEATURES = ["f_words", "f_word_length", "f_symbols", "f_upper", "f_marks", "f_distinct", "f_repeated_lines"]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = frozenset[Condition]


class RuleModel(NamedTuple):
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1, from the statistics columns."""
        margin = sum((w * holds(rule).cast("double") for rule, w in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-margin))


def holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in sorted(rule)])


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics the rules compare; all are 0 for a null or empty text."""
    keep = [c for c in docs.columns if c not in FEATURES]
    t, w = F.col("_t"), F.col("_w")
    count = lambda pattern: F.length(F.regexp_replace(t, pattern, ""))
    per_char = lambda n: n / F.greatest(F.col("_chars"), F.lit(1))
    per_word = lambda n: n / F.greatest(F.size(w), F.lit(1))
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return (
        docs.select(*keep, text_of().alias("_t"))
        .select("*", words_of(t).alias("_w"), lines.alias("_l"))
        .select("*", F.length(F.array_join(w, "")).alias("_chars"))
        .select(
            *keep,
            F.size(w).cast("double").alias("f_words"),
            per_word(F.col("_chars")).alias("f_word_length"),
            per_char(count(f"[^{SYMBOLS}]+")).alias("f_symbols"),
            per_char(count(r"\P{Lu}+")).alias("f_upper"),
            per_char(count(r"[^!?.,;:]+")).alias("f_marks"),
            per_word(F.size(F.array_distinct(w))).alias("f_distinct"),
            per_word(F.size("_l") - F.size(F.array_distinct("_l"))).alias("f_repeated_lines"),
        )
    )


def _paths(node, path: tuple[Condition, ...] = ()) -> list[Rule]:
    """The conjunctions that lead to each node below the root of a fitted tree."""
    rules = [frozenset(path)] if path else []
    if node.subtreeDepth() > 0:
        split = node.split()
        name, threshold = FEATURES[split.featureIndex()], split.threshold()
        rules += _paths(node.leftChild(), (*path, Condition(name, False, threshold)))
        rules += _paths(node.rightChild(), (*path, Condition(name, True, threshold)))
    return rules


def fit_rules(
    labelled: DataFrame, label: str = "label", trees: int = 20, depth: int = 3, penalty: float = 0.0005, seed: int = 7, max_rows: int = 50_000
) -> RuleModel:
    """Fit the ensemble on at most ``max_rows`` rows of ``labelled``: ``doc_id``, the statistics columns and a 0/1 ``label``.

    A hash of ``doc_id`` chooses the rows.  They fit one partition, so each of
    the many passes over them is one task, however the documents were split.

    With fewer than two classes the model has no rules and always gives the
    share of label 1, counted with one extra row of each class.
    """
    usable = labelled.where(F.col(label).isin(0, 1)).select("doc_id", *FEATURES, F.col(label).cast("double").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "label", *FEATURES).limit(max_rows)
    rows = chosen.select(*FEATURES, "label").cache()
    try:
        n, ones = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if ones in (0, n):
            return RuleModel(float(_logit((ones + 1) / (n + 2))), {})
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
        grown = forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
        rules = list(dict.fromkeys(r for t in grown.trees for r in _paths(t._java_obj.rootNode())))
        names = [f"r{i}" for i in range(len(rules))]
        flags = rows.select("label", *[holds(r).cast("double").alias(n) for r, n in zip(rules, names)])
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=200)
        fitted = lasso.fit(VectorAssembler(inputCols=names, outputCol="features").transform(flags))
        weights = {r: float(w) for r, w in zip(rules, fitted.coefficients.toArray()) if abs(w) > 1e-6}
        return RuleModel(float(fitted.intercept), weights)
    finally:
        rows.unpersist()


def _logit(p: float) -> float:
    from math import log

    return log(p / (1 - p))
