"""Streaming ingestion of shop orders, ERP invoice lines and stock sheets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.inventory import append_daily_snapshots
from mercato.operators.orders import flatten_orders
from mercato.operators.sales import sales_lines
from mercato.sources.keyed_history import append_unseen


def landed_table(root: str, name: str) -> str:
    """Where a table's files land, for a stream: a pattern matches the table both as one
    file and as a folder of part files, which a plain path does not."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _drain(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append to a Parquet file sink until the landed input is drained."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", target).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _load_batches(stream: DataFrame, checkpoint: str, load: Callable[[DataFrame], None]) -> None:
    """Give each batch to ``load`` until the landed input is drained.

    The stream's cursor moves on only after a batch was loaded, so a batch comes again after
    a failure; ``load`` must then add nothing twice.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read for its keys first, then written
        try:
            load(batch)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_shop_orders(spark: SparkSession, folder: str, target: str, checkpoint: str,
                       schema: T.StructType, pattern: str | None = None,
                       max_files: int | None = None, after_id: int | None = None,
                       with_date: bool = False) -> None:
    """Landed order pages to the flat history, each order id appended once ever.

    Copies in later pages and pages replayed after a restart add nothing: a batch is compared
    with the stored ranges of ids that it touches, so the stream itself remembers no ids.
    ``after_id`` leaves out orders up to that id.
    """
    orders = file_stream(spark, folder, schema, pattern, max_files)
    if after_id is not None:
        orders = orders.filter(F.col("id") > after_id)
    _load_batches(flatten_orders(orders, with_date=with_date), checkpoint,
                  lambda batch: append_unseen(spark, target, batch, "order_id"))


def ingest_ledger_lines(spark: SparkSession, folder: str, headers: DataFrame, target: str,
                        checkpoint: str, schema: T.StructType, pattern: str | None = None,
                        max_files: int | None = None) -> None:
    """Invoice lines as they land, joined to the static headers, appended to the ledger."""
    lines = file_stream(spark, folder, schema, pattern, max_files)
    _drain(sales_lines(headers, lines), target, checkpoint)


def ingest_stock_sheets(spark: SparkSession, folder: str, target: str, checkpoint: str,
                        schema: T.StructType, warehouses: list[str],
                        pattern: str | None = None, max_files: int | None = None) -> None:
    """Sheet rows as they land, kept once per distinct row across all batches.

    The history is partitioned by date; a batch rewrites just the dates that it has rows of.
    """
    rows = file_stream(spark, folder, schema, pattern, max_files)
    _load_batches(rows.select("sku", "date", *warehouses), checkpoint,
                  lambda batch: append_daily_snapshots(spark, target, batch, warehouses))
