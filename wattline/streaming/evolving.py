"""Keep ingesting while the record gains fields: new members become columns of the state table.

The state table starts with the record's columns.  A batch that brings members
nobody has sent before first stores their names in a small table of columns,
then merges its rows.  The names, not the running process, say what the table
holds, so a restart goes on with the columns added so far, and rows stored
before a column was added hold null there.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from wattline import session
from wattline.functions import numbers
from wattline.operators import records
from wattline.operators.changelog import STATE_KEY
from wattline.schema import FIELD_NAMES, SEQ_COLUMNS, STATE_SCHEMA
from wattline.streaming import ingest

VERSION_HEADER = "schema-version"
COLUMNS_DDL = "name STRING, batch BIGINT"
DECIMAL_FIELDS = ["taux_co2"]


def schema_version(headers: str = "headers") -> Column:
    """The last ``schema-version`` header of a message as text, null without one."""
    named = F.filter(headers, lambda h: h["key"] == VERSION_HEADER)
    return F.try_element_at(named, F.lit(-1))["value"].cast("string")


def evolving_messages(log: DataFrame, series: DataFrame) -> DataFrame:
    """Checked messages whose unknown members are no fault: decoded columns, ``schema_version`` and ``members``.

    ``members`` maps every member's lower-case name to its text; a table's
    columns can't differ in case alone.
    """
    members = F.from_json(F.col("value").cast("string"), records.MESSAGE_MAP)
    lower = F.transform_keys(members, lambda name, _: F.lower(name))
    return records.decode_log(log, series, allow_unknown=True, keep={"schema_version": schema_version(), "members": lower})


def table_schema(added: list[str]) -> StructType:
    """The state table's columns with the ``added`` ones; fields that gained decimals hold them."""
    kinds = {n: DoubleType() for n in DECIMAL_FIELDS}
    fixed = [StructField(f.name, kinds.get(f.name, f.dataType), True) for f in STATE_SCHEMA.fields]
    more = [StructField(n, StringType(), True) for n in ["schema_version", *added]]
    return StructType([*fixed, *more, StructField(ingest.DAY, DateType(), True)])


def _rows(valid: DataFrame, added: list[str]) -> DataFrame:
    """State rows of valid messages, with a text column for each added member."""
    text = lambda name: numbers.json_text(F.col("members")[name])
    decimal = lambda name: F.when(text(name).rlike(numbers.PADDED_NUMERIC_TEXT), text(name).try_cast("double"))
    fields = [decimal(n).alias(n) if n in DECIMAL_FIELDS else F.col(n) for n in FIELD_NAMES]
    seq = [F.col(c).alias(s) for c, s in zip(("timestamp", "partition", "offset"), SEQ_COLUMNS)]
    return valid.select(*STATE_KEY, *fields, *seq, "schema_version", *[text(n).alias(n) for n in added])


class EvolvingTable:
    """A state table whose columns grow, with its quarantine, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.targets = ingest.IngestTargets(root)
        spark.createDataFrame([], COLUMNS_DDL).write.mode("ignore").partitionBy("batch").parquet(self.columns)
        spark.createDataFrame([], table_schema([])).write.mode("ignore").partitionBy(ingest.DAY).parquet(self.targets.state)

    @property
    def columns(self) -> str:
        return os.path.join(self.root, "columns")

    def added(self) -> list[str]:
        """Names of the columns that messages have added, in alphabetical order."""
        return sorted({r["name"] for r in self.spark.read.schema(COLUMNS_DDL).parquet(self.columns).select("name").collect()})

    def read(self) -> DataFrame:
        return self.spark.read.schema(table_schema(self.added())).parquet(self.targets.state).drop(ingest.DAY)

    def _add_columns(self, valid: DataFrame, batch_id: int) -> list[str]:
        """Store the names of new members before any row that holds them."""
        taken = [*table_schema(self.added()).names, *STATE_KEY]
        names = valid.select(F.explode(F.map_keys("members")).alias("name")).distinct().where(~F.col("name").isin(taken))
        if not names.isEmpty():
            names.coalesce(1).withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch").parquet(self.columns)
        return self.added()

    def merge(self, batch: DataFrame, series: DataFrame, batch_id: int) -> None:
        """Quarantine what is rejected, add columns for new members and merge the rest; repeating a batch changes nothing."""
        decoded = evolving_messages(batch, series).persist()
        try:
            bad = records.quarantine_rows(decoded).withColumn("batch", F.lit(batch_id).cast("long"))
            bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.targets.quarantine)
            valid = records.valid(decoded)
            added = self._add_columns(valid, batch_id)
            staging = ingest.batch_staging(self.spark, self.targets.staging, batch_id)
            resumed = session.path_exists(self.spark, f"{staging}/_SUCCESS")
            ingest.merge_into_state(self.spark, self.targets.state, _rows(valid, added), staging, schema=table_schema(added))
            if not resumed:
                session.remove_own(self.spark, staging)
        finally:
            decoded.unpersist()


def start_evolving_ingest(stream: DataFrame, series: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Ingest what the stream (with headers) holds into the table below ``root``, going on from ``checkpoint``."""
    spark = session.prepare(stream.sparkSession)
    table = EvolvingTable(spark, root)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: table.merge(batch, series, batch_id))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
