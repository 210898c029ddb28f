"""Bulk-request files: the document index as text that a search cluster loads as it is.

A document is two lines, the action that names its id and version, and the
document itself.  Both are one row here, so a writer never parts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_BYTES = 100_000_000
ACTION_START = '{"index":'


def write_bulk_files(documents: DataFrame, path: str, most_bytes: int = MOST_BYTES) -> None:
    """Write ``documents`` (index, id, source, version) to new files of at most ``most_bytes`` each below ``path``.

    The longest document sets how many a file may hold.  A document replaces
    only what has its version or a lower one, so files can be loaded in any
    order and again.  One that alone exceeds the limit stops the job.
    """
    version = [F.col("version"), F.lit("external_gte").alias("version_type")]
    action = F.struct(F.struct(F.col("index").alias("_index"), F.col("id").alias("_id"), *version).alias("index"))
    lines = documents.select(F.concat_ws("\n", F.to_json(action), "source").alias("value"))
    longest = lines.select(F.max(F.octet_length("value"))).first()[0] or 0
    if longest >= most_bytes:
        raise ValueError(f"a document takes {longest + 1} bytes; a file may hold {most_bytes}")
    lines.write.option("maxRecordsPerFile", most_bytes // (longest + 1)).text(path)


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, action, source) of every document in the files."""
    # A new document starts at a line with an action; JSON itself holds no line break.
    rows = spark.read.option("lineSep", "\n" + ACTION_START).text(path)
    body = F.regexp_replace(F.rtrim(F.col("value"), F.lit("\n")), "^" + ACTION_START.replace("{", r"\{"), "")
    parts = F.split(body, "\n", 2)
    action = F.concat(F.lit(ACTION_START), parts[0])
    return rows.select(F.get_json_object(action, "$.index._id").alias("id"), action.alias("action"), parts[1].alias("source"))
