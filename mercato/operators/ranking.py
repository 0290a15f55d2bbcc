"""Positions and running sums in one global order, computed without a single-task window.

A window with no partition key runs in one task.  Here the rows are range-partitioned on
the sort key (ties split across ranges too), each range is numbered and summed, the
small per-range totals give every range its offset, and the window then runs inside
each range.  The result is exact whatever the range boundaries are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize

ACCUMULATOR = "decimal(38,9)"


def ordered_running(df: DataFrame, order: list[Column], value: str | None = None,
                    position: str = "position", running: str = "running",
                    ranges: int | None = None) -> DataFrame:
    """Add the 1-based ``position`` in ``order`` and, given ``value``, its running sum.

    The running sum includes the current row, ignores nulls, and is accumulated in
    decimal so the result does not depend on how the rows were split.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = "_range"
    ranged = df.repartitionByRange(n, *order).withColumn(part, F.spark_partition_id())
    # Written once, so the totals and the rows see the same range boundaries.
    ranged = materialize(ranged, "ranged")

    aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        aggs.append(F.sum(F.col(value).cast(ACCUMULATOR)).alias("_s"))
    totals = ranged.groupBy(part).agg(*aggs)
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        part,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0).cast(ACCUMULATOR)).alias("_s_before")]
          if value is not None else []))

    # One row per range: the broadcast side is bounded by the number of ranges.
    out = ranged.join(F.broadcast(offsets), part)
    within = Window.partitionBy(part).orderBy(*order)
    cols = {position: F.col("_n_before") + F.row_number().over(within)}
    if value is not None:
        upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        run = F.coalesce(F.sum(F.col(value).cast(ACCUMULATOR)).over(upto),
                         F.lit(0).cast(ACCUMULATOR))
        cols[running] = F.col("_s_before") + run
    out = out.withColumns(cols)
    return out.drop(part, "_n_before", *(["_s_before"] if value is not None else []))
