"""Per-document text statistics as plain column expressions.

Everything runs inside the scan of the documents: no shuffle, no Python.
Rows come back one for one, with the statistics added to their columns (a
column of the same name is replaced).  A null text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import SPACES, text_of, words_of

WINDOW = 5
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _joined(left: Column, right: Column, shift: int) -> Column:
    """Hash ``left[i]`` with ``right[i + shift]`` for every i that has both."""
    n = F.size(right) - shift
    return F.zip_with(F.slice(left, 1, n), F.slice(right, shift + 1, n), lambda a, b: F.xxhash64(a, b))


def _repeat_starts(pairs: Column) -> Column:
    """Start positions, ascending, of the windows that occur more than once.

    ``pairs`` holds (hash, start) of every window, sorted, so that equal
    windows are neighbours.
    """
    hash_at = lambda k: F.get(pairs, k)["h"]
    repeated = F.transform(
        pairs, lambda p, k: F.when((p["h"] == hash_at(k - 1)) | (p["h"] == hash_at(k + 1)), p["i"])
    )
    return F.sort_array(F.array_compact(repeated))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol, repeated-line and repeated-passage counts of every whole text.

    ``n_words`` words, ``word_chars`` their code points, ``n_symbols``
    characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal
    an earlier line, ``n_repeat_words`` words inside a five-word window that
    the text holds at least twice.
    """
    keep = [c for c in docs.columns if c not in COUNTS]
    t, w = F.col("_t"), F.col("_w")
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    staged = (
        docs.select(*keep, text_of().alias("_t"))
        .select("*", words_of(t).alias("_w"))
        .select(
            *keep,
            "_w",
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(t, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            lines.alias("_l"),
            F.when(F.size(w) > WINDOW, _joined(w, w, 1)).alias("_h2"),
        )
        .select("*", _joined(F.col("_h2"), F.col("_h2"), 2).alias("_h4"))
        .select("*", _joined(F.col("_h4"), w, 4).alias("_h"))
    )
    h = F.col("_h")
    pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    staged = staged.select(
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct(h)) < F.size(h), pairs).alias("_p"),
    ).select(*keep, *COUNTS[:-1], _repeat_starts(F.col("_p")).alias("_s"))
    s = F.col("_s")
    covered = F.aggregate(
        F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))),
        F.lit(0),
        lambda a, x: a + x,
    )
    return staged.select(
        *keep, *COUNTS[:-1], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")
    )
