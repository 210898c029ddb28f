"""The message log as a batch table or an unbounded stream.

With ``fmt="kafka"`` the log is a Kafka topic read from the earliest offset;
with ``fmt="parquet"`` it is a folder of Parquet log segments holding the same
columns (topic, partition, offset, timestamp, timestamp_type, key, value),
new segments arriving as new files.  Read positions are kept in the stream's
checkpoint either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.schema import LOG_SCHEMA_DDL

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]
HEADERS_DDL = "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"


def read_message_stream(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    headers: bool = False,
    **options: str,
) -> DataFrame:
    """The log as a streaming DataFrame, from the earliest offset, without end; ``headers`` adds the message headers."""
    columns = [*LOG_COLUMNS, "headers"] if headers else LOG_COLUMNS
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", location).option("startingOffsets", "earliest")
        raw = reader.option("includeHeaders", headers).options(**options).load()
        return raw.withColumnRenamed("timestampType", "timestamp_type").select(*columns)
    reader = spark.readStream.schema(f"{LOG_SCHEMA_DDL}, {HEADERS_DDL}" if headers else LOG_SCHEMA_DDL).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location).select(*columns)
