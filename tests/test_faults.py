"""Inputs on which jobs once lost rows, crashed or misread a text.  All texts are made up."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mercato.functions.relations import relation_items
from mercato.functions.text import fold_accents, html_to_clean_text
from mercato.operators import customers
from mercato.operators.orders import profile_email, sku_weekly_units
from mercato.plans import catalog, orders, sales
from mercato.schemas import TABLES
from mercato.sources.tables import read_table
from mercato.sources.versioned import VersionedTable


def values(spark, texts, expression):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    return [r.v for r in rows.select("k", expression(F.col("t")).alias("v")).orderBy("k").collect()]


def test_html(spark):
    cases = {'<a title="a > b">x</a>': "x", "a<script>b": "a", "a<!-- b": "a", "&check;": "✓", "&copy 2024": "© 2024",
             "<p title=it's>x</p> 'y' >": "x 'y' >", "<a href='>' b>x</a>": "x"}
    assert values(spark, cases, html_to_clean_text) == list(cases.values())


def test_relations(spark):
    cases = {r"[12, 'a\xa0b']": ["12", "a\xa0b"], "[12, None]": ["12", None], "[1, 2] xyz": [], "[1, 'x, None, y']": ["1", "x, None, y"],
             "False": [], "[]": []}
    assert values(spark, cases, relation_items) == list(cases.values())


def test_profile_emails(spark):
    cases = {"{'email': 'a@example.com', 'x': None, 'ok': True}": "a@example.com", "{'email': 'a@example.com', 'x": "",
             "{'x': {'email': 'b@example.com'}, 'email': 'a@example.com'}": "a@example.com",
             "{'x': \"'email': 'b@example.com'\"}": "", "{'email': None}": "", "": ""}
    assert values(spark, cases, profile_email) == list(cases.values())


def test_accents_stored_as_marks(spark):
    assert values(spark, ["Jabón", "JABÓN"], fold_accents) == ["jabon", "jabon"]


def test_weekly_units_read_every_iso_time(spark):
    times = ["2024-05-06T10:11:12Z", "2024-05-06T10:11:12.345-03:00", "2024-05-06T23:11:12-03:00", "soon"]
    table = spark.createDataFrame([(k, t, [("a", 1)]) for k, t in enumerate(times)],
                                  "id long, processed_at string, line_items array<struct<sku string, quantity int>>")
    assert [tuple(r) for r in sku_weekly_units(table).collect()] == [("a", 2024, 19, 3, 3)]


def test_catalog_versions(spark):
    """Variant 1 changes price, 2 only moves stock, 3 vanishes and returns unchanged."""
    pulls = {1: ["a", "b", "b"], 2: ["a", "a", "a"], 3: ["a", None, "a"]}
    rows = [(v, datetime(2024, 12, k + 1), price, k) for v, prices in pulls.items() for k, price in enumerate(prices) if price]
    table = spark.createDataFrame(rows, "variant_id long, pulled_at timestamp_ntz, variant_price string, variant_inventory_quantity int")
    table = table.withColumns({c: F.lit("x") for c in catalog.ops.TRACKED if c != "variant_price"})
    found = sorted((r.variant_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.ended, r.variant_price)
                   for r in catalog.ops.versions(table).collect())
    assert found == [(1, 1, 2, "changed", "a"), (1, 2, None, None, "b"), (2, 1, None, None, "a"),
                     (3, 1, 2, "missing", "a"), (3, 3, None, None, "a")]


@pytest.fixture
def santiago(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_catalog_sync_in_another_time_zone(spark, data_dir, santiago):
    root = os.path.join(data_dir, "sf0.001")
    pulled = read_table(spark, root, "shop_variants").select("variant_id").distinct().count()
    assert catalog.catalog_sync(spark, root).count() == pulled > 0


def test_gaps_are_whole_days_and_follow_distinct_times(spark, santiago):
    """The first two times are 23 h 45 min apart, over the start of summer time."""
    times = [datetime(2024, 9, 7, 12, 15), datetime(2024, 9, 8, 12, 0), datetime(2024, 9, 8, 12, 0), datetime(2024, 9, 18, 13, 0)]
    lines = spark.createDataFrame([(k // 2, 1, t, f"p{k}", "c", "f", "l", "e", 1) for k, t in enumerate(times)],
                                  "id_order long, id_customer long, date_add timestamp_ntz, product_name string, category_name string, "
                                  "firstname string, lastname string, email string, total_products int")
    gaps = customers.days_between_orders(lines).orderBy("date_add", "product_name")
    assert [r.days_between_orders for r in gaps.collect()] == [None, 0, 0, 10]
    row = customers.customer_summary(lines, "2025-01-01 00:00:00").first()
    assert (row.Min_Days_Between_Orders, row.Max_Days_Between_Orders) == (0, 10)
    assert row.Avg_Days_Between_Orders == pytest.approx(10 / 3)
    assert customers.days_between_orders(lines, grain="order").count() == 2


@pytest.mark.parametrize("empty", ["erp_orders", "erp_order_lines"])
def test_full_load_of_an_empty_table(spark, data_dir, tmp_path, empty):
    for name in ("erp_orders", "erp_order_lines"):
        rows = read_table(spark, os.path.join(data_dir, "sf0.001"), name)
        (rows.limit(0) if name == empty else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert sales.erp_sales_full_load(spark, str(tmp_path)).count() == 0


def test_order_stream_reads_a_folder_and_resumes(spark, data_dir, tmp_path):
    rows = read_table(spark, os.path.join(data_dir, "sf0.001"), "shop_orders")
    table, run = str(tmp_path / "shop_orders.parquet"), str(tmp_path / "run")
    middle = rows.approxQuantile("id", [0.5], 0.01)[0]
    for page in (F.col("id") < middle, F.col("id") >= middle):
        rows.where(page).repartition(3).write.mode("append").parquet(table)
        stored = spark.read.schema(TABLES["shop_orders"]).parquet(table).select("id").distinct().count()
        history = orders.shop_orders_stream_ingest(spark, str(tmp_path), run)
        assert history.count() == history.select("order_id").distinct().count() == stored


def test_unfinished_version_is_not_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.commit(spark.range(3))
    os.makedirs(tmp_path / "t" / "v-00000002")  # what a writer leaves that died midway
    assert table.read().count() == 3
    table.commit(table.read().limit(1))
    assert table.read().count() == 1


def test_sales_history_grows_by_new_documents_only(spark, data_dir, tmp_path):
    root, target = os.path.join(data_dir, "sf0.001"), str(tmp_path / "history")
    stored = lambda: {str(p): p.stat().st_mtime_ns for p in (tmp_path / "history").rglob("*.parquet")}
    first = sales.sales_incremental_load(spark, root, as_of="2024-06-30", target=target)
    early, files = first.count(), stored()
    assert first.agg(F.max("issuedDate")).first()[0] <= "2024-06-30" and early
    sales.sales_incremental_load(spark, root, as_of="2024-06-30", target=target)
    assert spark.read.parquet(target).count() == early
    whole = sales.sales_incremental_load(spark, root, as_of="2024-12-31", target=target)
    assert whole.where("issuedDate <= '2024-06-30'").count() == early < whole.count()
    assert files.items() <= stored().items()
