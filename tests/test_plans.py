"""Plan checks: scans are pruned and filtered, and no large input meets a one-task window."""

from __future__ import annotations

import os

from mercato.plans import catalog, customers, sales
from mercato.sources.tables import read_table
from mercato.sources.versioned import VersionedTable


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_gaps_have_no_single_partition_window(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(customers.days_between_orders(spark, root))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ledger_scan_reads_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(sales.weekly_sales_by_sku(spark, root))
    assert "items_product_description" not in plan
    assert "customer_name" not in plan


def test_valid_filter_reaches_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = customers.valid_store_orders(spark, root)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(valid,1)" in text


def test_catalog_sync_rerun_changes_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    variants = read_table(spark, root, "shop_variants")
    latest = variants.filter(variants.pulled_at == variants.agg({"pulled_at": "max"}).first()[0])
    table = VersionedTable(spark, str(tmp_path / "catalog"))
    catalog.sync_pull(table, latest)
    first = sorted(table.read().collect())
    counts = catalog.sync_pull(table, latest)
    assert counts == {"new": 0, "changed": 0}
    assert sorted(table.read().collect()) == first

