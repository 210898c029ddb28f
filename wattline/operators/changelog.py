"""The log as an upsert changelog: the last-arrived revision of each key wins.

Arrival order is ``(timestamp, partition, offset)`` of the message: unique per
message, stable across retries and replays, so the winner never depends on
row order, batch boundaries or repeats.  The winner replaces the whole row;
nothing is merged from earlier revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import ordered
from wattline.schema import FIELD_NAMES, MEASURES, SEQ_COLUMNS, STATE_COLUMNS

STATE_KEY = ["perimetre", "event_time"]
LABEL_KEY = ["perimetre", "date_heure"]


def with_seq(decoded: DataFrame) -> DataFrame:
    """Name the log position of a decoded message as its sequence."""
    return decoded.select(
        "perimetre",
        "event_time",
        *FIELD_NAMES,
        F.col("timestamp").alias("seq_ts"),
        F.col("partition").alias("seq_partition"),
        F.col("offset").alias("seq_offset"),
    )


def latest_rows(rows: DataFrame, keys: list[str], columns: list[str] = STATE_COLUMNS) -> DataFrame:
    """Keep, per key, the row with the greatest ``(seq_ts, seq_partition, seq_offset)``.

    ``max`` over a struct that leads with the sequence plans as a partial
    aggregate before the shuffle, so every map task ships at most one row per
    key however often a hot key was revised.
    """
    others = [c for c in columns if c not in keys and c not in SEQ_COLUMNS]
    winner = F.max(F.struct(*SEQ_COLUMNS, *others)).alias("_w")
    return rows.groupBy(*keys).agg(winner).select(
        *[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in columns]
    )


def latest_per_key(decoded: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The state table: one row per ``(perimetre, event_time)`` from decoded messages."""
    return latest_rows(with_seq(decoded), keys or STATE_KEY)


def merge_state(
    target: DataFrame, batch_rows: DataFrame, keys: list[str] | None = None, columns: list[str] = STATE_COLUMNS
) -> DataFrame:
    """Target state after applying a batch of state-shaped rows.

    For every key the greater sequence among the stored row and the batch's
    rows wins; keys absent from the batch keep their rows; nothing is deleted.
    Applying the same batch again changes nothing.
    """
    keys = keys or STATE_KEY
    both = target.select(*columns).unionByName(batch_rows.select(*columns))
    return latest_rows(both, keys, columns)


def reading_versions(decoded: DataFrame) -> DataFrame:
    """Every version of each reading with the period in which it was current.

    Messages of a reading are followed in arrival order.  A version begins
    with the first one and wherever a measure differs from the message before,
    null being a value like others; ``valid_to`` is the start of the next
    version, null for the current one.
    """
    order = ["timestamp", "partition", "offset"]
    rows = decoded.select(*STATE_KEY, *order, F.struct(*MEASURES).alias("measures"))
    starts = ordered.run_starts(rows, STATE_KEY, order, "measures")
    numbered = ordered.position_in_group(starts, STATE_KEY, order, "version").select(
        *STATE_KEY, (F.col("version") + 1).cast("int").alias("version"), F.col("timestamp").alias("valid_from"), "measures"
    )
    following = numbered.select(*STATE_KEY, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    joined = numbered.join(following, [*STATE_KEY, "version"], "left")
    return joined.select(*STATE_KEY, "version", "valid_from", "valid_to", "measures.*")


def combine_feeds(*feeds: tuple[str, DataFrame]) -> DataFrame:
    """UNION ALL of message feeds, each tagged with its name; duplicates stay."""
    out = None
    for name, df in feeds:
        tagged = df.select(F.lit(name).alias("feed"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out
