"""Helpers the text operators share: tables, work folders, the definition of a word."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.session import remove_own, work_root
from wattline.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\u000b\f\r"
BLOCK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def work_path(spark: SparkSession, name: str) -> str:
    """An unused folder below the shared one that ``spark.checkpoint.dir`` names."""
    return f"{work_root(spark)}/wattline-{name}-{uuid.uuid4().hex[:12]}"


def bound_batches(spark: SparkSession) -> None:
    """Pass rows to Python in batches of about 8 MB.

    A running task holds several copies of a batch outside the heap, in buffers
    of up to twice its size.  At Spark's 64 MB, the tasks of one executor fill
    gigabytes as soon as a table is large enough for full batches.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: what follows reads files every executor can reach, so a
    lost executor costs its running tasks only.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` wrote in this run and that nothing reads any more."""
    for table in tables:
        for file in table.inputFiles()[:1]:
            remove_own(table.sparkSession, file.rsplit("/", 1)[0])


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Mark a written table for broadcast if it has few rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than blank, tab and line breaks (U+0009 to U+000D), in order."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def crc_fold(column: str, folds: int) -> Column:
    """CRC-32 of the value written as text, modulo ``folds``; null for null."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def blocks(texts: list[bytes], most: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Cut a list into runs of at most ``most`` bytes together, or of one longer text.

    An Arrow batch is bounded by rows only; work that needs many times the
    size of its texts goes through them in such runs.
    """
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


def hash_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Keep every row, or where there are more than ``most``, about that many, chosen by a hash of ``key``.

    The count sets which hashes are in, five standard deviations below
    ``most``, so only chosen rows leave their task.
    """
    count = rows.count()
    if count <= most:
        return rows
    share = max(1.0, most - 5 * most**0.5) / count
    return rows.where(F.shiftrightunsigned(F.xxhash64(key), 1) < F.lit(int(share * (1 << 63))))


def with_batch_columns(
    df: DataFrame, fields: list[T.StructField], compute: Callable[[pa.RecordBatch], list], drop: tuple[str, ...] = ()
) -> DataFrame:
    """Add columns that ``compute`` makes from each Arrow batch, one list or array per field.

    Other columns pass through untouched, except those named in ``drop``.
    """
    bound_batches(df.sparkSession)
    names = {f.name for f in fields} | set(drop)
    keep = [f for f in df.schema.fields if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = [batch.column(f.name) for f in keep]
            yield pa.RecordBatch.from_arrays([*old, *map(_array, compute(batch))], [f.name for f in [*keep, *fields]])

    return df.mapInArrow(run, T.StructType([*keep, *fields]))


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
