"""The stock matrix with locations that column names can't tell apart."""

from __future__ import annotations

import os
from decimal import Decimal

from mercato.operators import inventory
from mercato.plans import inventory as jobs

QUANTS = "internal_reference string, product_id long, tags string, location string, quantity decimal(18,4)"


def test_locations_differing_in_case_or_missing(spark, tmp_path):
    rows = [("A", 1, "[1]", "FV/Stock", 5), ("A", 1, "[1]", "fv/stock", 7), ("A", 1, "[1]", None, 2), ("A", 1, "[1]", "FV/Stock ", 1),
            ("B", None, None, "FV/Stock", -3), ("B", None, None, "column", None), (None, 2, "[1]", "X", 9),
            ("A", 1, "[1]", "Francisco de Villagra/Stock", 1)]
    quants = spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4])) for r in rows], QUANTS)
    os.makedirs(tmp_path / "tables")
    quants.write.parquet(str(tmp_path / "tables" / "stock_quants.parquet"))
    cells = {(r.internal_reference, r.location): int(r.quantity) for r in jobs.location_matrix(spark, str(tmp_path / "tables")).collect()}
    places = ["FV/Stock", "fv/stock", "FV/Stock ", "column", None]
    expected = {("A", "FV/Stock"): 6, ("A", "fv/stock"): 7, ("A", None): 2, ("A", "FV/Stock "): 1, ("B", "FV/Stock"): -3}
    assert cells == {(item, place): expected.get((item, place), 0) for item in "AB" for place in places}
    complete = jobs.stock_by_location(spark, str(tmp_path / "tables")).collect()
    assert {(r.internal_reference, r.location, int(r.quantity)) for r in complete} == {
        ("A", place, quantity) for (item, place), quantity in expected.items() if item == "A"}


def test_no_stock(spark, tmp_path):
    inventory.write_location_matrix(spark.createDataFrame([], QUANTS), str(tmp_path / "m"))
    assert inventory.read_location_cells(spark, str(tmp_path / "m")).collect() == []
