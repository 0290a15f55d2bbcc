"""Nightly runs on stored histories, against counts of the tables."""

from __future__ import annotations

import os

import pytest

from mercato.functions.dates import PARSED_TS_SQL
from mercato.plans import nightly
from tests.oracle import duck

ROWS_SQL = f"""
SELECT 'erp_sales', count(*) FROM (
    SELECT DISTINCT o.* REPLACE (CAST(CAST({PARSED_TS_SQL.format(col="issuedDate")} AS DATE) AS VARCHAR) AS issuedDate),
           l.* EXCLUDE (id, sale_order)
    FROM erp_orders o JOIN erp_order_lines l ON docnumber = sale_order
    WHERE CAST({PARSED_TS_SQL.format(col="issuedDate")} AS DATE) <= 'NIGHT')
UNION ALL SELECT 'shop_orders', count(DISTINCT id) FROM shop_orders WHERE left(processed_at, 10) <= 'NIGHT'
UNION ALL SELECT 'pt_stock', count(*) FROM (
    SELECT DISTINCT * EXCLUDE (name) FROM pt_stock_days WHERE date <= 'NIGHT')
UNION ALL SELECT 'material_stock', count(*) FROM (
    SELECT DISTINCT * EXCLUDE (name, tags) FROM material_stock_days WHERE date <= 'NIGHT')
"""


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_each_night_adds_only_what_is_new(spark, data_dir, tmp_path, tables):
    root = os.path.join(data_dir, tables)
    nights = ("2024-11-30", "2024-12-31", "2024-12-31")
    got = {(r.run, r.target): r for r in nightly.nightly_refresh(spark, root, str(tmp_path / "h"), nights).collect()}
    assert len(got) == 12
    for run, night in enumerate(nights, 1):
        for target, rows in duck(root).execute(ROWS_SQL.replace("NIGHT", night)).fetchall():
            row = got[run, target]
            assert row.rows_after == rows == row.rows_before + row.rows_added, (run, target)
            assert row.rows_before == (got[run - 1, target].rows_after if run > 1 else 0)
