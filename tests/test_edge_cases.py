"""Hand-computed cases for the decisions the jobs encode, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions.dates import parse_wallclock
from mercato.functions.orders import cart_text, items_number, last_note
from mercato.functions.text import strip_unicode
from mercato.operators import catalog, customers, inventory, sales
from mercato.operators.embeddings import HashingEncoder, embed_text


def _summary_rows(spark, values):
    return spark.createDataFrame(
        [(i + 1, None if v is None else float(v), 1.0) for i, v in enumerate(values)],
        "id_customer long, monetary double, Avg_Ticket double")


def test_pareto_crossing_customer_is_low(spark):
    rows = customers.pareto_class(_summary_rows(spark, [50, 30, 20])).collect()
    assert {r.monetary_classification for r in rows} == {"low_monetary"}


def test_pareto_ties_break_by_id(spark):
    rows = customers.pareto_class(_summary_rows(spark, [10] * 10)).collect()
    high = sorted(r.id_customer for r in rows if r.monetary_classification == "high_monetary")
    assert high == [1, 2]


def test_pareto_null_value_is_low_and_last(spark):
    rows = customers.pareto_class(_summary_rows(spark, [None, 100, 1, 1, 1, 1, 1])).collect()
    by_id = {r.id_customer: r for r in rows}
    assert by_id[1].monetary_classification == "low_monetary"
    assert by_id[1].cumulative_monetary == 105.0


def test_running_positions_span_ranges(spark):
    values = [float(v % 37) for v in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                               "id_customer long, monetary double")
    got = {r.id_customer: r.position for r in customers.sorted_report(df).collect()}
    want = sorted(range(500), key=lambda i: (-values[i], i))
    assert [got[i] for i in want] == list(range(1, 501))


def test_ticket_against_mean(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 90.0), (4, None)],
                               "id_customer long, Avg_Ticket double")
    rows = {r.id_customer: r.ticket_classification
            for r in customers.ticket_class(df).collect()}
    assert rows == {1: "low_ticket", 2: "low_ticket", 3: "high_ticket", 4: "low_ticket"}


def test_gaps_at_line_grain_and_ticket(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0)
    t1 = t0 + dt.timedelta(days=10)
    lines = spark.createDataFrame(
        [(1, 7, t0, Decimal("100.00"), "a", None, None, None, "x", "JABONES")] * 3
        + [(2, 7, t1, Decimal("20.00"), "a", None, None, None, "y", "VELA")],
        "id_order long, id_customer long, date_add timestamp_ntz, total_products decimal(18,2),"
        " firstname string, lastname string, email string, valid int, product_name string,"
        " category_name string")
    gaps = sorted((r.days_between_orders for r in
                   customers.days_between_orders(lines).collect()),
                  key=lambda g: -1 if g is None else g)
    assert gaps == [None, 0, 0, 10]
    s = customers.customer_summary(lines, "2024-02-01 00:00:00").first()
    assert abs(s.Avg_Days_Between_Orders - 10 / 3) < 1e-9
    assert s.Avg_Ticket == 80.0 and s.monetary == 160.0 and s.Num_Orders == 2
    assert s.Labels == '["Productos Terminados","Velas"]' and s.Last_Purchase == "3 meses"


def test_gap_counts_elapsed_days_across_midnight(spark):
    lines = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 1, 1, 23, 0)), (2, 1, dt.datetime(2024, 1, 2, 1, 0)),
         (3, 1, dt.datetime(2024, 1, 4, 0, 30))],
        "id_order long, id_customer long, date_add timestamp_ntz").withColumns(
        {"product_name": F.lit("p"), "category_name": F.lit("c")})
    got = sorted(customers.days_between_orders(lines).collect(), key=lambda r: r.id_order)
    assert [r.days_between_orders for r in got] == [None, 0, 1]


def test_recency_edges(spark):
    as_of = "2025-01-01 00:00:00"
    rows = spark.createDataFrame(
        [(1, dt.datetime(2024, 10, 3)), (2, dt.datetime(2024, 10, 2, 23, 59, 59))],
        "id_customer long, date_add timestamp_ntz")
    got = {r.id_customer: r.Last_Purchase for r in customers.recency_bucket(rows, as_of).collect()}
    assert got == {1: "3 meses", 2: "6 meses"}


def test_labels_from_category_and_name(spark):
    carts = spark.createDataFrame([("Base de Jabón glicerina", "JABONES"), (None, None),
                                   ("ACIDO CÍTRICO", "SALES DE BAÑO")],
                                  "product_name string, category_name string")
    got = [r.labels for r in customers.purchase_labels(carts).collect()]
    assert got == [["Jabones", "Productos Terminados"], [],
                   ["Bombas Efervecentes", "Productos Terminados"]]


def test_stockout_nulls(spark):
    d = dt.date(2024, 10, 1)
    stock = spark.createDataFrame(
        [("a", d, "A", Decimal(0)), ("b", d, "A", Decimal(5)), ("c", d, "A", None),
         ("d", d, None, Decimal(-1))],
        "sku string, date date, category string, fv_stock decimal(18,4)")
    rows = {r.category: r["%stockout"] for r in
            inventory.stockout_rates(stock, {"fv_stock": "FV/Stock"}).collect()}
    assert set(rows) == {"A", "Global"}
    assert abs(rows["A"] - 100 / 3) < 1e-9 and rows["Global"] == 50.0


def test_fill_missing_products_only_never_seen(spark):
    d1, d2 = dt.date(2024, 10, 1), dt.date(2024, 10, 2)
    stock = spark.createDataFrame([("X", d1)], "sku string, date date").unionByName(
        spark.createDataFrame([("Z", d2)], "sku string, date date"))
    products = spark.createDataFrame(
        [("X", "[1, 'Todos / A']", "[1]"), ("Y", "[2, 'Todos / B']", "[1, 4]"),
         ("W", "False", "[2]")],
        "code string, categ_id string, all_product_tag_ids string")
    rows = inventory.fill_missing_products(stock, products, 1, ["fv_stock"]).collect()
    assert sorted((r.sku, r.category, r.date) for r in rows) == [
        ("Y", "Todos / B", d1), ("Y", "Todos / B", d2)]


def test_snapshot_append_is_idempotent(spark, tmp_path):
    sheet = spark.createDataFrame(
        [("a", dt.date(2024, 10, 1), Decimal(1)), ("a", dt.date(2024, 10, 1), Decimal(1)),
         ("b", dt.date(2024, 10, 2), None)], "sku string, date date, fv_stock decimal(18,4)")
    path = str(tmp_path / "history")
    inventory.append_daily_snapshots(spark, path, sheet, ["fv_stock"])
    first = sorted(spark.read.parquet(path).collect())
    inventory.append_daily_snapshots(spark, path, sheet, ["fv_stock"])
    assert sorted(spark.read.parquet(path).collect()) == first and len(first) == 2


def test_product_key_placeholders(spark):
    df = spark.createDataFrame([("Kit", "Default Title"), ("Kit", "nano"), ("Kit", None),
                                (None, "x"), ("Kit", "nan")], "title string, variant_title string")
    got = [r[0] for r in df.select(catalog.product_key(F.col("title"), F.col("variant_title")))
           .collect()]
    assert got == ["Kit", "Kit - nano", "Kit", None, "Kit"]


def _variants(spark, rows):
    cols = ("variant_id long, title string, variant_title string, status string, "
            "variant_price string, variant_compare_at_price string, variant_sku string, "
            "tags string, vendor string, product_type string, body_html string, "
            "variant_inventory_quantity int")
    return spark.createDataFrame(rows, cols)


def test_change_detection_and_upsert(spark):
    base = (1, "Kit", None, "active", "10", None, "S1", "t", "v", "p", "<p>a</p>", 5)
    stored = _variants(spark, [base, (2,) + base[1:], (3,) + base[1:]])
    incoming = _variants(spark, [
        base[:-1] + (9,),                                      # stock only: unchanged
        (2,) + base[1:5] + ("None",) + base[6:],               # null against 'None'
        (3,) + base[1:10] + ("<div>a</div>",) + base[11:],     # same text: unchanged
        (4,) + base[1:]])                                      # new
    assert catalog.changed_rows(incoming, stored).count() == 0
    assert [r.variant_id for r in catalog.new_rows(incoming, stored).collect()] == [4]
    changed = _variants(spark, [(2,) + base[1:4] + ("12",) + base[5:]])
    cols = [c for c in stored.columns]
    merged = {r.variant_id: r for r in
              catalog.keyed_upsert(stored, changed, columns=cols, set_columns=cols).collect()}
    assert merged[2].variant_price == "12" and merged[1].variant_price == "10"
    again = catalog.keyed_upsert(stored, stored, columns=cols).collect()
    assert sorted(again) == sorted(stored.collect())


def test_crosswalk_trims_and_takes_highest_id(spark):
    variants = spark.createDataFrame([(1, " PT1 "), (2, None), (3, "pt1")],
                                     "variant_id long, variant_sku string")
    products = spark.createDataFrame(
        [(10, "[5, 'a']", True, "n1", None, "PT1 ", None),
         (11, "[6, 'b']", False, "n2", "PT1", "PT1", "b"),
         (12, "[7, 'c']", True, "n3", None, None, None)],
        "id long, product_tmpl_id string, is_product_variant boolean, name string,"
        " default_code string, code string, barcode string")
    got = {r.variant_id: (r.odoo_id, r.odoo_parent_id)
           for r in catalog.sku_crosswalk(variants, products).collect()}
    assert got == {1: (11, 6), 2: (None, None), 3: (None, None)}


def test_dates_parse_only_listed_forms(spark):
    texts = ["2024-01-05", " 2024-01-05T10:11:12 ", "2024-01-05 10:11:12-03:00", "20240105",
             "31/02/2024", "2024-02-31", "N/A", "", None, "2024-01-05T10:11:12.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_wallclock(F.col("t"))).collect()]
    d = dt.datetime(2024, 1, 5)
    assert got == [d, d.replace(hour=10, minute=11, second=12),
                   d.replace(hour=10, minute=11, second=12), d, None, None, None, None, None,
                   None]


def test_iso_week_pairs_with_calendar_year(spark):
    lines = spark.createDataFrame([("A", Decimal(2), "2024-01-02"), ("A", Decimal(3), "2024-12-30")],
                                  "items_product_sku string, items_quantity decimal(18,4),"
                                  " issuedDate string")
    row = sales.weekly_sales_by_sku(lines).first()
    assert row.year == 2024 and row["1"] == Decimal(5)


def test_notes_cart_and_trim(spark):
    df = spark.createDataFrame(
        [([("giro", "a"), ("giro", "b")], [("A", 2), (None, 1)], "  x \t"),
         ([], [], None)],
        "n array<struct<name:string,value:string>>, l array<struct<sku:string,quantity:int>>,"
        " s string")
    rows = df.select(last_note(F.col("n"), "giro").alias("g"), items_number(F.col("l")).alias("i"),
                     cart_text(F.col("l")).alias("c"), strip_unicode(F.col("s")).alias("s")
                     ).collect()
    assert tuple(rows[0]) == ("b", 3, "[{A, 2}{None, 1}]", "x")
    assert tuple(rows[1]) == (None, 0, "[]", None)


def test_encoder_is_deterministic(spark):
    df = spark.createDataFrame([("Jabón de miel",), ("Jabón de miel",), (None,)], "k string")
    vecs = [r.embedding for r in embed_text(df, "k", HashingEncoder(32), dim=32).collect()]
    assert len(vecs[0]) == 32 and vecs[0] == vecs[1] and not any(vecs[2])
    assert abs(sum(v * v for v in vecs[0]) - 1) < 1e-5
