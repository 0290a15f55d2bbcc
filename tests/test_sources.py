"""Sources and sinks round-trip through a fresh folder."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import types as T

from mercato.sources.files import csv_append, csv_overwrite, csv_scan, payload_scan, sheet_scan
from mercato.sources.versioned import VersionedTable


def test_csv_round_trip_with_nested_and_quoted_text(spark, tmp_path):
    df = spark.createDataFrame([(1, 'say "hi"\nthere', ["a", "b"]), (2, None, [])],
                               "id long, note string, tags array<string>")
    path = str(tmp_path / "out")
    csv_overwrite(df, path)
    csv_append(df.limit(1), path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                           T.StructField("tags", T.StringType())])
    back = sorted(csv_scan(spark, path, schema).collect())
    assert [tuple(r) for r in back] == [(1, 'say "hi"\nthere', '["a","b"]'),
                                        (1, 'say "hi"\nthere', '["a","b"]'), (2, None, "[]")]


def test_missing_history_reads_empty(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType())])
    assert csv_scan(spark, str(tmp_path / "nothing"), schema).count() == 0


def test_payload_scan_keeps_corrupt_records(spark, tmp_path):
    path = tmp_path / "orders.json"
    # Made-up payload lines for the test; the last one is deliberately broken.
    path.write_text(json.dumps({"id": 1, "shipping": {"id": 7}}) + "\n" + '{"id": 2, "shi\n')
    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("shipping", T.StructType([T.StructField("id", T.LongType())]))])
    rows = payload_scan(spark, str(path), schema).collect()
    assert rows[0].shipping.id == 7 and rows[0]._corrupt_record is None
    assert rows[1]._corrupt_record is not None


def test_sheet_scan_types_quantities(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text("SKU,Nombre,FV/Stock\nPT1,Jabón,3\nPT2,Vela,n/a\n")
    rows = sheet_scan(spark, str(path), ["SKU", "Nombre"]).collect()
    assert [(r.SKU, r["FV/Stock"]) for r in rows] == [("PT1", Decimal("3.0000")), ("PT2", None)]


def test_versioned_table_switches_only_after_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.commit(spark.range(3))
    table.commit(spark.range(5))
    assert table.read().count() == 5


def test_csv_history_keeps_every_text(spark, tmp_path):
    texts = [" both ends ", "\ttab", "a\\b", 'a\\"b', "x\r\ny", "x\ry", "a,b", "", None, " ñ", '"', "#1", " ", "\n"]
    df = spark.createDataFrame([(k, t, t) for k, t in enumerate(texts)], "id int, first string, last string")
    path = str(tmp_path / "history")
    csv_append(df, path)
    assert [tuple(r) for r in csv_scan(spark, path, df.schema).orderBy("id").collect()] == [
        (k, t or None, t or None) for k, t in enumerate(texts)]
