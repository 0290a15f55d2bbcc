"""An append-only history whose rows have a number as key, each stored once.

Rows lie in folders by ranges of keys and sorted by key inside a file.  New rows are
compared only with the stored ranges that may hold their keys, so neither a growing history
nor a long-running stream has to remember or read every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import path_exists

#: The folder column, and the keys that share a folder.
RANGE, WIDTH = "key_range", 1_000_000


def key_range(key: str) -> Column:
    return F.floor(F.col(key) / WIDTH).cast("long")


def write_rows(rows: DataFrame, path: str, key: str, mode: str = "append") -> None:
    """Write rows into the folders of their keys, few files to each."""
    (rows.withColumn(RANGE, key_range(key)).hint("rebalance", RANGE).sortWithinPartitions(RANGE, key)
     .write.mode(mode).partitionBy(RANGE).parquet(path))


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows; the schema is given because an empty history has no files."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def append_unseen(spark: SparkSession, path: str, rows: DataFrame, key: str) -> None:
    """Append one row for each key that is not stored yet; a null key counts as one key.

    The same rows again add nothing, so an interrupted load can be repeated.  ``rows`` is
    read twice: once for its ranges, of which there are at most as many as folders to write.
    """
    fresh = rows.dropDuplicates([key])
    if path_exists(spark, path):
        ranges = [r[0] for r in rows.select(key_range(key)).distinct().collect()]
        stored = spark.read.schema(T.StructType([rows.schema[key], T.StructField(RANGE, T.LongType())])).parquet(path)
        held = F.col(RANGE).isin([r for r in ranges if r is not None])
        stored = stored.where(held | F.col(RANGE).isNull() if None in ranges else held).select(F.col(key).alias("_stored"))
        fresh = fresh.join(stored, F.col(key).eqNullSafe(F.col("_stored")), "left_anti")
    write_rows(fresh, path, key)
