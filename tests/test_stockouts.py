"""Stock-out rates continued day by day equal those of all sheets at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mercato.operators import inventory as ops
from mercato.operators import stockouts
from mercato.plans import inventory
from mercato.plans.inventory import PRODUCT_COLUMNS, PT_COLUMNS
from mercato.sources.tables import read_table


def as_dict(rates):
    rows = rates.collect()
    found = {(r.warehouse, r.date, r.category): r["%stockout"] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_a_new_day_changes_only_its_counts(spark, data_dir, tmp_path, tables):
    root, path = os.path.join(data_dir, tables), str(tmp_path / "rates")
    want = as_dict(inventory.stockout_with_global(spark, root))
    sheets = read_table(spark, root, "pt_stock_days", ["sku", "date", *PT_COLUMNS])
    products = read_table(spark, root, "erp_products", PRODUCT_COLUMNS)
    last = sheets.agg(F.max("date")).first()[0]
    stockouts.count_sheets(spark, path, sheets.where(F.col("date") < last), products, ops.PT_WAREHOUSES)
    day = lambda file: file.split("date=")[1][:10]
    files = lambda: set(spark.read.parquet(f"{path}/counts").inputFiles())
    before, stored = files(), stockouts.latest_counted(spark, path)
    for _ in range(2):  # the second run finds nothing new
        assert as_dict(inventory.stockout_daily_update(spark, root, path)) == pytest.approx(want)
    assert {f for f in before if day(f) < str(stored)} <= files()
