"""Blocks of neighbouring ids: a bounded unit of work that keeps the ids' order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_of(rows: DataFrame, id_col: str, rows_per_block: int) -> Column:
    """A column that numbers blocks of at most ``rows_per_block`` neighbouring ids.

    Blocks ascend with the ids, so of two rows in different blocks the one in the smaller
    block has the smaller id.  Their borders follow from the rows' count, however the ids
    are spread.  Rows that share an id stay together, also where that makes a block larger;
    rows without an id form block null.
    """
    value = F.col(id_col).cast("long")
    place = F.monotonically_increasing_id()  # the partition above 33 bits for the row in it
    runs = (rows.select(value.alias("id")).where("id is not null")
            .repartitionByRange("id").sortWithinPartitions("id").withColumn("place", place)
            .groupBy(F.shiftright("place", 33), F.floor(F.col("place") % (1 << 33) / rows_per_block))
            .agg(F.min("id"), F.count("id")).collect())
    firsts, size = [], rows_per_block
    for *_, first, count in sorted(runs):
        if size + count > rows_per_block:
            firsts.append(first)
            size = 0
        size += count
    if not firsts:
        return F.lit(None).cast("long")
    borders = F.split(F.lit(",".join(map(str, firsts))), ",").cast("array<long>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(firsts).bit_length()))))
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(  # binary search for the last border up to the id
        F.get(borders, at + step - 1) <= value, at + step).otherwise(at))
    return F.when(value.isNotNull(), found).cast("long")
