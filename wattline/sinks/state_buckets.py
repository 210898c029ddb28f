"""The state table in buckets by day and area, so that a late revision rewrites one bucket and not the whole day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from wattline import session
from wattline.operators import changelog
from wattline.schema import SEQ_COLUMNS, STATE_COLUMNS, STATE_SCHEMA

BUCKET = ["day", "bucket"]
TABLE_SCHEMA = StructType([*STATE_SCHEMA.fields, StructField("day", DateType()), StructField("bucket", IntegerType())])
WINNERS_SCHEMA = StructType([*TABLE_SCHEMA.fields, StructField("change", StringType())])


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The state rows of the table, with the day and bucket that hold them."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def _replace_buckets(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*BUCKET).parquet(path)


def merge_into_buckets(spark: SparkSession, incoming: DataFrame, path: str, staging: str, buckets: int = 16) -> DataFrame:
    """Merge state-shaped rows into the table at ``path``; return the rows that changed it.

    An incoming row wins if its reading is new (``change`` is ``inserted``) or
    was stored with a smaller sequence (``replaced``).  Only buckets with such
    a row are read whole and replaced; the files of all others stay.  An area
    has the same bucket every day, so ``buckets`` must not change while a table
    lives.

    ``staging`` belongs to this batch.  It keeps the winning rows, so a retried
    batch reports and stores the same as the first attempt, and, until the
    buckets are replaced, their merged rows.
    """
    spark.createDataFrame([], TABLE_SCHEMA).write.mode("ignore").partitionBy(*BUCKET).parquet(path)
    winners_path, merged_path = f"{staging}/winners", f"{staging}/merged"
    if not session.path_exists(spark, f"{winners_path}/_SUCCESS"):
        bucket = F.pmod(F.xxhash64("perimetre"), F.lit(buckets)).cast("int")
        latest = changelog.latest_rows(incoming, changelog.STATE_KEY)
        new = latest.withColumns({"day": F.to_date("event_time"), "bucket": bucket})
        keys = [*BUCKET, *changelog.STATE_KEY]
        stored = read_buckets(spark, path).select(*keys, F.struct(*SEQ_COLUMNS).alias("_stored"))
        change = F.when(F.col("_stored").isNull(), "inserted").when(F.struct(*SEQ_COLUMNS) > F.col("_stored"), "replaced")
        compared = new.join(stored, keys, "left").withColumn("change", change)
        compared.where("change IS NOT NULL").select(*WINNERS_SCHEMA.names).write.mode("overwrite").parquet(winners_path)
    winners = spark.read.schema(WINNERS_SCHEMA).parquet(winners_path)
    resumed = session.path_exists(spark, f"{merged_path}/_SUCCESS")
    if not resumed:
        kept = read_buckets(spark, path).join(winners.select(*BUCKET).distinct(), BUCKET, "left_semi")
        rows = kept.select(*TABLE_SCHEMA.names).unionByName(winners.drop("change"))
        merged = changelog.latest_rows(rows, [*BUCKET, *changelog.STATE_KEY], [*STATE_COLUMNS, *BUCKET])
        merged.repartitionByRange(*BUCKET, *changelog.STATE_KEY).write.mode("overwrite").parquet(merged_path)
    _replace_buckets(spark.read.schema(TABLE_SCHEMA).parquet(merged_path), path)
    if not resumed:
        session.remove_own(spark, merged_path)
    return winners


def merge_report(table: DataFrame, winners: DataFrame) -> DataFrame:
    """Per area and day of the table: its readings, what a merge changed, and whether its bucket was rewritten."""
    area = ["perimetre", *BUCKET]
    stored = table.groupBy(*area).agg(F.count(F.lit(1)).alias("rows"))
    counts = [F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "replaced")]
    rewritten = winners.select(*BUCKET, F.lit(True).alias("rewritten")).distinct()
    joined = stored.join(winners.groupBy(*area).agg(*counts), area, "left").join(rewritten, BUCKET, "left")
    filled = joined.na.fill(0, ["inserted", "replaced"]).na.fill(False, ["rewritten"])
    return filled.select("perimetre", "day", "rows", "inserted", "replaced", "bucket", "rewritten")
