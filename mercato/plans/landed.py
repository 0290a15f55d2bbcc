"""Jobs over files as they land: JSON order pages and CSV stock sheets into CSV histories.

Both skip what their history already holds, so loading the same files again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.orders import distinct_orders, flatten_orders
from mercato.schemas import QTY, TABLES
from mercato.session import materialize, path_exists
from mercato.sources.files import csv_append, csv_scan, payload_scan, sheet_scan


def load_order_pages(spark: SparkSession, pages: str, history: str, unreadable: str) -> DataFrame:
    """Append the orders of landed JSON pages to the flat CSV history and return it.

    Each order id is stored once.  Records that do not parse or have no id add no order;
    their text goes to the Parquet table ``unreadable``, each distinct text once.
    """
    records = materialize(payload_scan(spark, pages, TABLES["shop_orders"]), "order_pages")
    readable = F.col("_corrupt_record").isNull() & F.col("id").isNotNull()
    flat = flatten_orders(distinct_orders(records.where(readable)))
    stored = csv_scan(spark, history, flat.schema)
    csv_append(flat.join(stored.select("order_id"), "order_id", "left_anti"), history)

    text = F.coalesce("_corrupt_record", F.to_json(F.struct(*TABLES["shop_orders"].names)))
    aside = records.where(~readable).select(text.alias("record"))
    if path_exists(spark, unreadable):
        aside = aside.subtract(spark.read.parquet(unreadable))
    aside.distinct().write.mode("append").parquet(unreadable)
    return csv_scan(spark, history, flat.schema).fillna("")


def load_stock_sheets(spark: SparkSession, sheets: str, history: str, warehouses: list[str],
                      display: tuple[str, ...] = ("name", "tags")) -> DataFrame:
    """Append landed CSV stock sheets to the CSV history and return it.

    A sheet lands in a folder ``date=<capture date>``, which stamps its rows.  The
    ``display`` columns are dropped, distinct rows are kept, and an empty SKU is null.
    Stored files stay as they are; only those of the sheets' dates are read.
    """
    text = lambda names: [T.StructField(name, T.StringType()) for name in names]
    day = T.StructField("date", T.DateType())
    landed = sheet_scan(spark, sheets, ["sku", "date", *display],
                        T.StructType([*text(["sku", *display, *warehouses]), day]))
    rows = materialize(landed.select(F.nullif("sku", F.lit("")).alias("sku"), "date", *warehouses)
                       .distinct(), "stock_sheets")
    first, last = rows.agg(F.min("date"), F.max("date")).first()
    schema = T.StructType([*text(["sku"]), *(T.StructField(w, QTY) for w in warehouses), day])
    stored = csv_scan(spark, history, schema, rows.columns)
    new = rows.subtract(stored.where(F.col("date").between(F.lit(first), F.lit(last))))
    csv_append(new.hint("rebalance", "date"), history, partition_by=("date",))
    return csv_scan(spark, history, schema, rows.columns)
