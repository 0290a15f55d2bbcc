"""The demand forecast against the mean forecast and a plain count of sales."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercato.functions.dates import PARSED_TS_SQL
from mercato.plans import forecast
from tests.oracle import duck

MONTHLY_SQL = f"""
WITH o AS (SELECT DISTINCT ON (salesInvoiceId) docnumber, {PARSED_TS_SQL.format(col="issuedDate")} AS ts FROM erp_orders),
u AS (SELECT regexp_replace(items_product_sku, '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g') AS sku, ts, items_quantity AS q
      FROM o JOIN erp_order_lines ON docnumber = sale_order WHERE ts IS NOT NULL)
SELECT sku, coalesce(sum(q) FILTER (ts >= '2024-12-01' AND ts < '2025-01-01'), 0),
       greatest(coalesce(sum(q) FILTER (ts >= '2023-12-01' AND ts < '2024-12-01'), 0) / 12.0, 0)
FROM u WHERE sku <> '' GROUP BY sku HAVING count(*) FILTER (ts >= '2023-12-01' AND ts < '2024-12-01') > 0
"""


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_forecast_is_about_as_good_as_the_mean(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    want = {sku: (actual, float(mean)) for sku, actual, mean in duck(root).execute(MONTHLY_SQL).fetchall()}
    got = {r.sku: r for r in forecast.demand_forecast(spark, root).collect()}
    assert {sku: r.actual for sku, r in got.items()} == {sku: actual for sku, (actual, _) in want.items()}
    assert all(r.forecast >= 0 for r in got.values())
    error = sum(abs(r.forecast - float(r.actual)) for r in got.values())
    assert error <= 1.1 * sum(abs(mean - float(actual)) for actual, mean in want.values())


def test_later_sales_change_no_forecast(spark):
    day = dt.date(2024, 1, 15)
    rows = [("a", day.replace(month=m), m) for m in range(1, 12)] + [("b", day, -5), ("old", day.replace(year=2022), 9)]
    later = [("a", dt.date(2024, 12, 1), 100), ("a", dt.date(2025, 2, 1), 100), ("new", dt.date(2024, 12, 5), 7)]
    found = []
    for units in (rows, rows + later):
        demand = forecast.monthly_demand(spark.createDataFrame(units, "sku string, day date, quantity int"),
                                         "2024-12-01")
        value = forecast.expected(*forecast.learn(demand))
        found.append((dict(demand.select("sku", value).collect()), dict(demand.select("sku", F.col("actual").cast("int")).collect())))
    assert found[0][0] == found[1][0] and found[0][0].keys() == {"a", "b"} and found[0][0]["b"] == 0
    assert found[0][1] == {"a": 0, "b": 0} and found[1][1] == {"a": 100, "b": 0}
