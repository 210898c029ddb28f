"""Quality rules whose cutoffs are certified against labelled good documents.

Fixed base rules reject texts that are too short or repeat themselves.  On
top of them, each signal (symbols, repeated lines, repeated passages) gets a
cutoff by text length.  Cutoffs are used only where the labels prove, by an
exact binomial bound, that all signals together reject at most a small share
of good documents.  Neighbouring length strata with too few labels for a proof
are certified as one.

All strata tighten the cutoffs in the same order, signals that tell bad from
other documents first.  The order comes from documents not labelled good, so
that it says nothing about those the proof counts.  Steps are tested from the
most lenient on, and the first that fails ends the chain, so that a chain
needs no correction inside; the error level is divided by the number of chains.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.statistics import COUNTS

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
LENGTH_STRATA = [50, 200, 1000]
PER_MILLE_CUTOFFS = [500, 300, 200, 150, 100, 75, 50, 40, 30, 20, 10, 5]
SIGNALS = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _stratum() -> Column:
    return sum(((F.col("n_words") >= n).cast("int") for n in LENGTH_STRATA), F.lit(0))


def _per_mille(signal: str) -> Column:
    count, total = SIGNALS[signal]
    return 1000.0 * F.col(count) / F.greatest(F.col(total), F.lit(1))


def _log_gamma(x: Column) -> Column:
    """Natural log of the gamma function for x >= 1, by Stirling's series after a shift of 7."""
    z = x + 7.0
    series = (z - 0.5) * F.ln(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - sum((F.ln(x + float(i)) for i in range(1, 7)), F.ln(x))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) where k < n * p, else 1.

    Terms are summed from k downwards; below the mean they shrink, and those
    left out after ten standard deviations do not change the sum.
    """
    n, k = n.cast("double"), k.cast("double")
    log_top = (
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * F.ln(F.lit(p)) + (n - k) * F.log1p(F.lit(-p))
    )
    terms = F.least(k, 40 + 10 * F.sqrt(n * p)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    steps = F.when(terms > 0, F.sequence(F.lit(0), terms - 1)).otherwise(F.array().cast("array<int>"))
    return F.when(k < n * p, F.exp(log_top) * F.aggregate(steps, start, add)["total"]).otherwise(1.0)


def _tightening(places: np.ndarray, counts: np.ndarray, bad: np.ndarray) -> list[tuple[int, ...]]:
    """How many cutoffs of each signal are in force at each step, from one cutoff to all.

    ``places`` holds for each signal how many cutoffs a document passes.  The
    next cutoff is the one with the largest share of bad documents among those
    it adds to the rejected; of equals, that of the first signal.
    """
    level, steps = np.zeros(len(SIGNALS), int), []
    while (open_signals := np.flatnonzero(level < len(PER_MILLE_CUTOFFS))).size:
        passing = (places >= level).all(axis=1)
        added = [passing & (places[:, s] == level[s]) for s in open_signals]
        shares = [counts[a & bad].sum() / counts[a].sum() if a.any() else 1.0 for a in added]
        level[open_signals[int(np.argmax(shares))]] += 1
        steps.append(tuple(level.tolist()))
    return steps


def _merged_strata(good: list[int], max_false_rejection: float, error: float) -> list[list[int]]:
    """Neighbouring strata joined until each group can be certified with one good document rejected."""
    groups = [[i] for i in range(len(good))]
    while len(groups) > 1:
        sizes = [sum(good[i] for i in g) for g in groups]
        n = min(sizes)
        at_most_one = (1 - max_false_rejection) ** n * (1 + n * max_false_rejection / (1 - max_false_rejection))
        if at_most_one <= error / len(groups):
            break
        least = sizes.index(n)
        other = min((i for i in (least - 1, least + 1) if 0 <= i < len(groups)), key=sizes.__getitem__)
        low = min(least, other)
        groups[low : low + 2] = [groups[low] + groups[low + 1]]
    return groups


def _tails(spark: SparkSession, cases: list[tuple[int, int]], p: float) -> list[float]:
    """``binomial_tail`` of a few (k, n)."""
    rows = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(n).alias("n")) for k, n in cases])
    tested = spark.range(1).select(F.posexplode(rows).alias("i", "x"))
    tails = tested.select("i", binomial_tail(F.col("x.k"), F.col("x.n"), p).alias("tail")).collect()
    return [r["tail"] for r in sorted(tails)]


def certified_cutoffs(
    counted: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05
) -> DataFrame:
    """One row per length stratum: ``stratum`` and ``cutoffs``, a map from signal to per-mille cutoff or null.

    With probability ``1 - error`` over the draw of the labels, the cutoffs of
    every group of merged strata together reject at most
    ``max_false_rejection`` of its good documents.  What is collected has at
    most one row for each stratum, kind of label and place among the cutoffs.
    """
    quality = labels.groupBy("doc_id").agg(F.max("quality").alias("_quality"))
    # The generator keeps the statistics from being computed anew wherever they are used.
    held = counted.select("doc_id", F.inline(F.array(F.struct(*COUNTS)))).where(~base_failed())
    places = [sum(((_per_mille(s) <= c).cast("int") for c in PER_MILLE_CUTOFFS), F.lit(0)).alias(s) for s in SIGNALS]
    held = held.select("doc_id", _stratum().alias("_stratum"), *places)
    kinds = held.join(quality, "doc_id", "left").groupBy("_stratum", F.coalesce("_quality", F.lit(-1)).cast("int"), *SIGNALS)
    table = np.array(kinds.count().collect(), np.int64).reshape(-1, len(SIGNALS) + 3)
    stratum, label, places, counts = table[:, 0], table[:, 1], table[:, 2:-1], table[:, -1]
    good = label == 1
    steps = _tightening(places[~good], counts[~good], label[~good] == 0)
    sizes = [int(counts[good & (stratum == i)].sum()) for i in range(len(LENGTH_STRATA) + 1)]
    groups = _merged_strata(sizes, max_false_rejection, error)
    cases = []
    for group in groups:
        here = good & np.isin(stratum, group)
        passed = [int(counts[here & (places >= step).all(axis=1)].sum()) for step in steps]
        n = int(counts[here].sum())
        cases += [(n - k, n) for k in passed]
    tails = np.reshape(_tails(counted.sparkSession, cases, max_false_rejection), (len(groups), len(steps)))
    found = []
    for group, chain in zip(groups, tails):
        proved = int(np.logical_and.accumulate(chain <= error / len(groups)).sum())
        level = steps[proved - 1] if proved else [0] * len(SIGNALS)
        cutoffs = [(F.lit(s), F.lit(float(PER_MILLE_CUTOFFS[k - 1]) if k else None).cast("double")) for s, k in zip(SIGNALS, level)]
        found += [F.create_map(*[x for pair in cutoffs for x in pair])] * len(group)
    return counted.sparkSession.range(1).select(F.posexplode(F.array(*found)).alias("stratum", "cutoffs"))


def judge(counted: DataFrame, labels: DataFrame, **risk: float) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that carry their text statistics.

    ``labels`` holds doc_id and quality (1 good, 0 bad, null unknown).  Rows
    are judged one by one: repeated rows get equal verdicts, a null or empty
    text fails the base rules, and without labels only the base rules count.
    """
    keep = [F.col(c) for c in counted.columns if c not in ("base_failed", "kept")]
    cutoffs = certified_cutoffs(counted, labels, **risk).withColumnsRenamed({"stratum": "_stratum", "cutoffs": "_cutoffs"})
    judged = counted.select(*keep, _stratum().alias("_stratum")).join(F.broadcast(cutoffs), "_stratum", "left")
    over = [F.coalesce(_per_mille(s) > F.col("_cutoffs")[s], F.lit(False)) for s in SIGNALS]
    rejected = base_failed()
    for signal in over:
        rejected = rejected | signal
    return judged.select(*keep, base_failed().alias("base_failed"), (~rejected).alias("kept"))
