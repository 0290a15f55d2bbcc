"""Streaming jobs stop, restart and resume without losing or repeating rows."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from mercato.plans.inventory import PT_COLUMNS
from mercato.schemas import TABLES
from mercato.sources import keyed_history
from mercato.sources.tables import read_table
from mercato.streaming import ingest


def _land(df, folder, name):
    """Land one page as a single Parquet file directly in ``folder``."""
    staging = os.path.join(os.path.dirname(folder), "staging", name)
    df.coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def test_order_stream_resumes_without_repeats(spark, data_dir, tmp_path):
    orders = read_table(spark, os.path.join(data_dir, "odd"), "shop_orders")
    landing, target, ckpt = (str(tmp_path / p) for p in ("landing", "history", "ckpt"))
    first = orders.filter(F.col("id") % 2 == 0)
    _land(first, landing, "page1")
    ingest.ingest_shop_orders(spark, landing, target, ckpt, TABLES["shop_orders"])
    after_first = spark.read.parquet(target).count()
    assert after_first == first.select("id").distinct().count()
    # The second page repeats every order of the first one.
    _land(orders, landing, "page2")
    ingest.ingest_shop_orders(spark, landing, target, ckpt, TABLES["shop_orders"])
    history = spark.read.parquet(target)
    assert history.count() == orders.select("id").distinct().count()
    assert history.select("order_id").distinct().count() == history.count()
    ingest.ingest_shop_orders(spark, landing, target, ckpt, TABLES["shop_orders"])
    assert spark.read.parquet(target).count() == history.count()


def test_sheet_stream_keeps_distinct_rows(spark, data_dir, tmp_path):
    sheet = read_table(spark, os.path.join(data_dir, "odd"), "pt_stock_days")
    landing, target, ckpt = (str(tmp_path / p) for p in ("landing", "history", "ckpt"))
    _land(sheet, landing, "day1")
    ingest.ingest_stock_sheets(spark, landing, target, ckpt, TABLES["pt_stock_days"], PT_COLUMNS)
    _land(sheet, landing, "day1_again")
    ingest.ingest_stock_sheets(spark, landing, target, ckpt, TABLES["pt_stock_days"], PT_COLUMNS)
    want = sheet.select("sku", "date", *PT_COLUMNS).distinct()
    got = spark.read.parquet(target).select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_feed_append_replay_adds_nothing(spark, data_dir, tmp_path):
    orders = read_table(spark, os.path.join(data_dir, "odd"), "shop_orders")
    landing, target, ckpt = (str(tmp_path / p) for p in ("landing", "history", "ckpt"))
    _land(orders, landing, "page1")
    ingest.ingest_shop_orders(spark, landing, target, ckpt, TABLES["shop_orders"], after_id=0, with_date=True)
    n = spark.read.parquet(target).count()
    # A fresh checkpoint replays every page against the same history.
    ingest.ingest_shop_orders(spark, landing, target, str(tmp_path / "ckpt2"), TABLES["shop_orders"],
                              after_id=0, with_date=True)
    assert spark.read.parquet(target).count() == n == orders.select("id").distinct().count()


def test_new_rows_read_only_the_ranges_of_their_keys(spark, tmp_path):
    path = str(tmp_path / "history")
    rows = lambda keys: spark.createDataFrame([(k, str(k)) for k in keys], "id long, text string")
    keyed_history.append_unseen(spark, path, rows([]), "id")
    keyed_history.append_unseen(spark, path, rows([1, 1, 2_500_000, -5, None]), "id")
    # Files of other ranges may even be unreadable: made up here by damaging one.
    folder = os.path.join(path, "key_range=0")
    damaged = os.path.join(folder, next(f for f in os.listdir(folder) if f.endswith(".parquet")))
    with open(damaged, "rb+") as file:
        whole = file.read()
        file.truncate(8)
    os.remove(os.path.join(folder, f".{os.path.basename(damaged)}.crc"))
    keyed_history.append_unseen(spark, path, rows([2_500_000, 2_500_001, -5, None, 7_000_000]), "id")
    with open(damaged, "wb") as file:
        file.write(whole)
    keyed_history.append_unseen(spark, path, rows([1, 3]), "id")
    stored = [r.id for r in keyed_history.read_rows(spark, path, rows([]).schema).collect()]
    assert sorted(stored, key=lambda k: (k is None, k)) == [-5, 1, 3, 2_500_000, 2_500_001, 7_000_000, None]
