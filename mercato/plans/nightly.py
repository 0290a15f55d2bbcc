"""The nightly run: every stored history takes what is new and keeps what it has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import parse_iso8601
from mercato.operators.inventory import MATERIAL_WAREHOUSES, PT_WAREHOUSES, snapshot_rows, unstored_rows
from mercato.operators.orders import distinct_orders, flatten_orders
from mercato.plans.sales import append_new_sales, tasks_for
from mercato.session import new_run_dir, path_exists
from mercato.sources.keyed_history import append_unseen
from mercato.sources.tables import read_table


def append_new_shop_orders(spark: SparkSession, root: str, target: str, as_of: str) -> None:
    """Append each shop order processed through ``as_of`` whose id is not stored yet."""
    orders = read_table(spark, root, "shop_orders")
    day = F.to_date(parse_iso8601(F.col("processed_at")))
    due = distinct_orders(orders.where(day <= F.to_date(F.lit(as_of))), tasks=tasks_for(orders))
    append_unseen(spark, target, flatten_orders(due, with_date=True), "order_id")


def append_new_stock(spark: SparkSession, sheet: DataFrame, warehouses: list[str], target: str,
                     as_of: str) -> None:
    """Append the distinct sheet rows captured through ``as_of`` that are not stored yet."""
    rows = snapshot_rows(sheet.where(F.col("date") <= F.to_date(F.lit(as_of))), warehouses)
    stored = spark.read.parquet(target) if path_exists(spark, target) else None
    tasks = tasks_for(sheet, stored) if stored is not None else tasks_for(sheet)
    (unstored_rows(rows, stored, tasks).hint("rebalance")  # few files, also for a large sheet
     .write.mode("append").parquet(target))


def refresh_histories(spark: SparkSession, root: str, histories: str, as_of: str) -> list[tuple[str, int, int]]:
    """Bring the four histories under ``histories`` up to ``as_of``; they may not exist yet.

    Returns (history, rows before, rows after) for each.  Stored files stay as they are, and
    a second run for the same day adds nothing.
    """
    stock = lambda table, warehouses: lambda target: append_new_stock(
        spark, read_table(spark, root, table), list(warehouses), target, as_of)
    loads = {
        "erp_sales": lambda target: append_new_sales(spark, root, target, as_of),
        "shop_orders": lambda target: append_new_shop_orders(spark, root, target, as_of),
        "pt_stock": stock("pt_stock_days", PT_WAREHOUSES),
        "material_stock": stock("material_stock_days", MATERIAL_WAREHOUSES),
    }

    def rows(path: str) -> int:
        """Row count from the files' footers."""
        return spark.read.schema("any int").parquet(path).count() if path_exists(spark, path) else 0

    out = []
    for name, load in loads.items():
        before = rows(f"{histories}/{name}")
        load(f"{histories}/{name}")
        out.append((name, before, rows(f"{histories}/{name}")))
    return out


def nightly_refresh(spark: SparkSession, root: str, histories: str | None = None,
                    nights: tuple[str, ...] = ("2024-11-30", "2024-12-31", "2024-12-31")) -> DataFrame:
    """Run the refresh once per night and report what each history gained.

    Without ``histories``, the folder that holds them, they start empty in a fresh one.
    """
    histories = histories or new_run_dir(spark, "nightly_refresh")
    report = [(run, name, before, after - before, after)
              for run, night in enumerate(nights, 1)
              for name, before, after in refresh_histories(spark, root, histories, night)]
    return spark.createDataFrame(report, "run int, target string, rows_before long, rows_added long, rows_after long")
