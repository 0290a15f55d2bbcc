"""Comparing all rows that share a key, however many they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize


def with_block_pairs(rows: DataFrame, keys: list[str], id_col: str, block_rows: int) -> DataFrame:
    """Deal the rows of each key into groups small enough for one task, so that every two
    rows with equal keys meet in exactly one group or, if in the same block, in each group
    of that block with itself.

    A key with more than ``block_rows`` rows is cut into blocks by its ids' hash, and each
    pair of blocks becomes a group of its own: (``low``, ``high``) name the two blocks and
    ``block`` the row's own.  Keys that fit are one group (0, 0).  The table of large keys
    has at most one row per ``block_rows`` rows; Spark broadcasts it if it is small.
    """
    large = materialize(
        rows.groupBy(*keys).count().where(F.col("count") > block_rows)
        .select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")), "large_keys")
    blocks = F.coalesce("blocks", F.lit(1))
    return (rows.join(large, keys, "left")
            .withColumn("block", F.pmod(F.xxhash64(id_col), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other"))
            .drop("other", "blocks"))
