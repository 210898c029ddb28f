"""Audits of the message log: revisions, lateness, duplicates, key forms and ordering.

These read decoded messages or the raw log and answer operational
questions: which readings were revised and how late, which instants are
stored under two label texts, which messages were sent twice, where create
times go backwards.  Groups that can be hot (one area, one Kafka partition,
one often-retried message) are handled by partial aggregation or by ordered
scans over range partitions, never by pulling one group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import ordered, timeops
from wattline.operators.records import with_area
from wattline.schema import INT_MEASURES


def key_collision_audit(decoded: DataFrame) -> DataFrame:
    """Instants stored under more than one label text."""
    return (
        decoded.groupBy("perimetre", "event_time")
        .agg(F.array_sort(F.collect_set("date_heure")).alias("labels"), F.count(F.lit(1)).alias("messages"))
        .where(F.size("labels") > 1)
    )


def ambiguous_label_audit(decoded: DataFrame, series: DataFrame) -> DataFrame:
    """Offset-less labels naming a wall time that occurs twice in the area's zone (autumn)."""
    rows = with_area(decoded.where(~timeops.has_offset(F.col("date_heure"))), series)
    wall = timeops.parse_wall_time(F.col("date_heure"))
    earlier = F.to_utc_timestamp(wall, F.col("_zone"))
    later = earlier + F.expr("INTERVAL 1 HOUR")
    repeated = F.from_utc_timestamp(later, F.col("_zone")) == wall
    return rows.where(repeated).groupBy("perimetre", "date_heure").agg(F.count(F.lit(1)).alias("messages"))


def revision_history(decoded_log: DataFrame) -> DataFrame:
    """Per area and instant: messages, distinct value texts, first and last publication and delay.

    Works on the checked log rows, which still carry the raw value, so
    distinct values are counted by digest without reading the log again.
    """
    rows = decoded_log.where(F.col("status") == "valid").withColumn(
        "_h", F.sha2(F.col("value_text").cast("binary"), 256)
    )
    return (
        rows.groupBy("perimetre", "event_time")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("_h").alias("distinct_values"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .withColumn(
            "first_delay_s",
            F.floor((F.unix_micros("first_ts") - F.unix_micros("event_time")) / F.lit(1_000_000)).cast("long"),
        )
    )


def revision_deltas(decoded: DataFrame) -> DataFrame:
    """Each change of demand between consecutive revisions of one reading (null counts as a value)."""
    order = ["timestamp", "partition", "offset"]
    demand = decoded.select("perimetre", "event_time", *order, "consommation")
    prev = ordered.previous_in_group(demand, ["perimetre", "event_time"], order, ["consommation"])
    changed = prev.where(F.col("_has_prev") & ~F.col("_prev_consommation").eqNullSafe(F.col("consommation")))
    return changed.select(
        "perimetre",
        "event_time",
        F.col("timestamp").alias("seq_ts"),
        F.col("partition").alias("seq_partition"),
        F.col("offset").alias("seq_offset"),
        F.col("_prev_consommation").alias("previous"),
        F.col("consommation").alias("current"),
        (F.col("consommation") - F.col("_prev_consommation")).alias("delta"),
    )


def _delay_us():
    return F.unix_micros("timestamp") - F.unix_micros("event_time")


def late_arrival_profile(decoded: DataFrame) -> DataFrame:
    """Messages per area in fixed publication-delay buckets."""
    hour = 3_600_000_000
    d = _delay_us()
    bucket = (
        F.when(d < 0, "early")
        .when(d <= 3 * hour, "le_3h")
        .when(d <= 24 * hour, "le_1d")
        .when(d <= 7 * 24 * hour, "le_7d")
        .otherwise("gt_7d")
    )
    return decoded.groupBy("perimetre", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("messages"))


def lateness_quantiles_approx(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of publication delay per area, in seconds."""
    delay = (_delay_us() / F.lit(1_000_000)).cast("double")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return decoded.groupBy("perimetre").agg(q.alias("_q"), F.count(F.lit(1)).alias("messages")).select(
        "perimetre",
        F.col("_q")[0].alias("p50_s"),
        F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"),
        "messages",
    )


def distinct_instants_approx(decoded: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate distinct instants per area with a theta sketch of ``2**log_size`` entries.

    Sketches are built before the shuffle and merged after it.  Counts below
    the sketch size are exact; above, the relative standard error is about 1%.
    """
    sketch = F.theta_sketch_agg(F.unix_micros("event_time"), F.lit(log_size))
    return decoded.groupBy("perimetre").agg(F.theta_sketch_estimate(sketch).cast("long").alias("distinct_instants"))


def duplicate_message_report(log: DataFrame) -> DataFrame:
    """Messages repeated with identical key and value bytes, per topic and partition."""
    hashed = log.select("topic", "partition", "key", F.sha2(F.col("value"), 256).alias("value_sha256"), "offset")
    return (
        hashed.groupBy("topic", "partition", "key", "value_sha256")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
        .where(F.col("copies") > 1)
        .select(
            "partition",
            F.col("key").cast("string").alias("key"),
            "value_sha256",
            "copies",
            "first_offset",
            "last_offset",
        )
    )


def out_of_order_timestamps(log: DataFrame) -> DataFrame:
    """Log rows created earlier than some row at a smaller offset of the same partition."""
    positions = log.select("topic", "partition", "offset", "timestamp")
    scanned = ordered.running_max_before(positions, ["topic", "partition"], "offset", "timestamp")
    behind = F.unix_micros("_max_before") - F.unix_micros("timestamp")
    return scanned.where(F.col("timestamp") < F.col("_max_before")).select(
        "topic", "partition", "offset", "timestamp", behind.alias("behind_us")
    )


def live_accuracy(decoded: DataFrame) -> DataFrame:
    """How far the first published value of each integer measure was from the latest one, per area.

    ``readings`` have the measure in their first and their last message,
    ``changed`` of them with another value; ``filled_later`` ones lack it in
    the first message only.  A reading published once counts as unchanged.
    """
    order = F.struct("timestamp", "partition", "offset", *INT_MEASURES)
    ends = decoded.groupBy("perimetre", "event_time").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    measures = [
        F.struct(F.lit(m).alias("measure"), F.col(f"first.{m}").cast("long").alias("was"), F.col(f"last.{m}").cast("long").alias("is"))
        for m in INT_MEASURES
    ]
    change = F.col("is") - F.col("was")
    return ends.select("perimetre", F.inline(F.array(*measures))).groupBy("perimetre", "measure").agg(
        F.count(change).alias("readings"),
        F.count_if(change != 0).alias("changed"),
        F.avg(change).alias("mean_change"),
        F.avg(F.abs(change)).alias("mean_abs_change"),
        F.count_if(F.col("was").isNull() & F.col("is").isNotNull()).alias("filled_later"),
    )
