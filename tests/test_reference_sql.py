"""Each job against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from mercato.plans import catalog, customers, inventory, orders, products, sales
from tests.oracle import duck, rows_match

CASES = [
    (sales.erp_sales_ledger, sales.ERP_LEDGER_SQL),
    (sales.erp_sales_full_load, sales.ERP_LEDGER_SQL),
    (sales.union_sources, sales.UNION_SOURCES_SQL),
    (sales.dedup_rows, sales.DEDUP_ROWS_SQL),
    (sales.sales_ledger, sales.UNIFIED_LEDGER_SQL),
    (sales.legacy_sales_refresh, sales.LEGACY_REFRESH_SQL),
    (sales.quarantine_dates, sales.QUARANTINE_DATES_SQL),
    (sales.calendar_parts, sales.CALENDAR_PARTS_SQL),
    (sales.sku_sales_matrices, sales.SKU_SALES_LONG_SQL),
    (sales.monthly_sales_by_channel, sales.MONTHLY_SALES_BY_CHANNEL_SQL),
    (sales.sales_incremental_load, sales.SALES_INCREMENTAL_LOAD_SQL),
    (sales.erp_lines_stream_ledger, sales.ERP_LEDGER_SQL),
    (customers.valid_store_orders, customers.VALID_STORE_ORDERS_SQL),
    (customers.customer_order_lines, customers.CUSTOMER_ORDER_LINES_SQL),
    (customers.days_between_orders, customers.DAYS_BETWEEN_ORDERS_SQL),
    (customers.recency_bucket, customers.RECENCY_BUCKET_SQL),
    (customers.purchase_labels, customers.PURCHASE_LABELS_SQL),
    (customers.customer_labels, customers.CUSTOMER_LABELS_SQL),
    (customers.average_ticket, customers.AVERAGE_TICKET_SQL),
    (customers.customer_summary, customers.CUSTOMER_SUMMARY_SQL),
    (customers.pareto_class, customers.PARETO_CLASS_SQL),
    (customers.ticket_class, customers.TICKET_CLASS_SQL),
    (customers.segment_counts, customers.SEGMENT_COUNTS_SQL),
    (customers.sorted_report, customers.SORTED_REPORT_SQL),
    (customers.customer_segments, customers.CUSTOMER_SEGMENTS_SQL),
    (products.unpack_relations, products.UNPACK_RELATIONS_SQL),
    (products.resolve_sku, products.RESOLVE_SKU_SQL),
    (products.product_dimension, products.PRODUCT_DIMENSION_SQL),
    (inventory.abbreviate_locations, inventory.ABBREVIATE_LOCATIONS_SQL),
    (inventory.stock_by_location, inventory.STOCK_BY_LOCATION_SQL),
    (inventory.pt_stock_history, inventory.PT_STOCK_HISTORY_SQL),
    (inventory.stock_sheet_stream_history, inventory.PT_STOCK_HISTORY_SQL),
    (inventory.material_stock_history, inventory.MATERIAL_STOCK_HISTORY_SQL),
    (inventory.stock_with_category, inventory.STOCK_WITH_CATEGORY_SQL),
    (inventory.fill_missing_products, inventory.FILL_MISSING_PRODUCTS_SQL),
    (inventory.active_skus_only, inventory.ACTIVE_SKUS_ONLY_SQL),
    (inventory.stockout_days_by_sku, inventory.STOCKOUT_DAYS_BY_SKU_SQL),
    (inventory.stock_history, inventory.STOCK_HISTORY_SQL),
    (orders.flatten_shop_orders, orders.FLATTEN_SHOP_ORDERS_SQL),
    (orders.note_attributes, orders.NOTE_ATTRIBUTES_SQL),
    (orders.cart_summary, orders.CART_SUMMARY_SQL),
    (orders.shop_orders_backfill, orders.SHOP_ORDERS_BACKFILL_SQL),
    (orders.shop_order_history, orders.SHOP_ORDERS_BACKFILL_SQL),
    (orders.shop_orders_stream_ingest, orders.SHOP_ORDERS_STREAM_INGEST_SQL),
    (orders.shop_sku_weekly_units, orders.SHOP_SKU_WEEKLY_UNITS_SQL),
    (catalog.product_key, catalog.PRODUCT_KEY_SQL),
    (catalog.normalize_keys, catalog.NORMALIZE_KEYS_SQL),
    (catalog.new_variants, catalog.NEW_VARIANTS_SQL),
    (catalog.sku_crosswalk, catalog.SKU_CROSSWALK_SQL),
    (catalog.matched_sample, catalog.MATCHED_SAMPLE_SQL),
    (inventory.location_matrix, inventory.LOCATION_MATRIX_SQL),
    (inventory.stock_cover, inventory.STOCK_COVER_SQL),
    (sales.bought_together, sales.BOUGHT_TOGETHER_SQL),
    (inventory.material_requirements, inventory.MATERIAL_REQUIREMENTS_SQL),
    (inventory.lost_sales, inventory.LOST_SALES_SQL),
    (sales.weekly_sales_growth, sales.WEEKLY_SALES_GROWTH_SQL),
    (customers.customer_retention, customers.CUSTOMER_RETENTION_SQL),
]

TABLE_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, tables, job, sql):
    root = os.path.join(data_dir, tables)
    ok, message = rows_match(job(spark, root), duck(root), sql)
    assert ok, message
