"""The document index as a table partitioned by day, merged by document id and version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import session

INDEX_DDL = "index STRING, id STRING, source STRING, version BIGINT, day DATE"


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_DDL).parquet(path).drop("day")


def merge_documents(spark: SparkSession, documents: DataFrame, path: str, staging: str) -> DataFrame:
    """Merge ``documents`` (index, id, source, version, event_time) into the index at ``path`` and return the index.

    The document with the greatest version stays, so merging again, or merging
    an older index, changes nothing.  Only the days of the new documents are
    read and replaced.  Their merged rows are written to ``staging``, an unused
    folder, before any of them is replaced, and the folder goes after that; if
    the replacement stops, it still holds them.
    """
    spark.createDataFrame([], INDEX_DDL).write.mode("ignore").partitionBy("day").parquet(path)
    new = documents.withColumn("day", F.to_date("event_time")).drop("event_time")
    days = new.select("day").distinct()
    stored = spark.read.schema(INDEX_DDL).parquet(path).join(days, "day", "left_semi")
    best = F.max(F.struct("version", "source")).alias("best")
    merged = stored.unionByName(new).groupBy("index", "id", "day").agg(best).select("index", "id", "best.source", "best.version", "day")
    merged.repartitionByRange("day", "id").write.parquet(staging)
    staged = spark.read.schema(INDEX_DDL).parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    session.remove_own(spark, staging)
    return read_index(spark, path)
