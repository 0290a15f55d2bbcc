"""Inventory jobs: location matrix, daily stock histories and stock-out reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import PARSED_TS_SQL
from mercato.functions.text import strip_unicode
from mercato.operators import inventory as ops
from mercato.operators import stockouts
from mercato.operators.sales import dated_units
from mercato.schemas import QTY, TABLES
from mercato.session import materialize, new_run_dir
from mercato.sources.tables import read_table
from mercato.streaming import ingest

PT_COLUMNS = list(ops.PT_WAREHOUSES)
MATERIAL_COLUMNS = list(ops.MATERIAL_WAREHOUSES)
PRODUCT_COLUMNS = ["id", "code", "categ_id", "all_product_tag_ids"]


def abbreviate_locations(spark: SparkSession, root: str) -> DataFrame:
    quants = read_table(spark, root, "stock_quants", ["id", "location"])
    return ops.abbreviate_locations(quants)


def stock_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: write the location matrix (one zero-filled column per observed
    location) and return its long form."""
    quants = read_table(spark, root, "stock_quants",
                        ["internal_reference", "product_id", "tags", "location", "quantity"])
    long = materialize(ops.stock_by_location(quants), "stock_by_location")
    ops.write_location_matrix(long, new_run_dir(spark, "stock_by_location"))
    return long


def _history_job(spark: SparkSession, sheet: DataFrame, warehouses: list[str], job: str
                 ) -> DataFrame:
    """Append the sheets to a fresh date-partitioned history and return it."""
    path = f"{new_run_dir(spark, job)}/history"
    ops.append_daily_snapshots(spark, path, sheet, warehouses)
    return spark.read.parquet(path).select("sku", "date", *warehouses)


def pt_stock_history(spark: SparkSession, root: str) -> DataFrame:
    sheet = read_table(spark, root, "pt_stock_days")
    return _history_job(spark, sheet, PT_COLUMNS, "pt_stock_history")


def material_stock_history(spark: SparkSession, root: str) -> DataFrame:
    sheet = read_table(spark, root, "material_stock_days")
    return _history_job(spark, sheet, MATERIAL_COLUMNS, "material_stock_history")


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "erp_products", PRODUCT_COLUMNS)


def stock_with_category(spark: SparkSession, root: str) -> DataFrame:
    stock = read_table(spark, root, "pt_stock_days", ["sku", "date", *PT_COLUMNS])
    return ops.stock_with_category(stock, _products(spark, root))


def fill_missing_products(spark: SparkSession, root: str) -> DataFrame:
    stock = read_table(spark, root, "pt_stock_days", ["sku", "date"])
    return ops.fill_missing_products(stock, _products(spark, root), ops.FINISHED_GOODS_TAG,
                                     PT_COLUMNS)


def active_skus_only(spark: SparkSession, root: str) -> DataFrame:
    stock = read_table(spark, root, "pt_stock_days")
    variants = read_table(spark, root, "shop_variants", ["variant_sku", "status", "pulled_at"])
    return ops.active_skus_only(stock, variants)


def stockout_days_by_sku(spark: SparkSession, root: str) -> DataFrame:
    history = read_table(spark, root, "pt_stock_days", ["sku", "date", *PT_COLUMNS])
    return ops.stockout_days_by_sku(history, ops.PT_WAREHOUSES)


def _categorised_pt(spark: SparkSession, root: str) -> DataFrame:
    history = read_table(spark, root, "pt_stock_days", ["sku", "date", *PT_COLUMNS])
    products = _products(spark, root)
    stock = ops.stock_with_category(history.dropDuplicates(), products)
    filled = ops.fill_missing_products(history, products, ops.FINISHED_GOODS_TAG, PT_COLUMNS)
    return stock.unionByName(filled)


def _categorised_materials(spark: SparkSession, root: str) -> DataFrame:
    history = read_table(spark, root, "material_stock_days", ["sku", "date", *MATERIAL_COLUMNS])
    products = _products(spark, root)
    stock = ops.stock_with_category(history.dropDuplicates(), products)
    for tag in ops.MATERIAL_TAGS:
        stock = stock.unionByName(
            ops.fill_missing_products(history, products, tag, MATERIAL_COLUMNS))
    return stock


def stockout_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Finished-goods stock-out rate per warehouse, date and category."""
    return ops.stockout_rates(_categorised_pt(spark, root), ops.PT_WAREHOUSES,
                              with_global=False)


def stockout_with_global(spark: SparkSession, root: str) -> DataFrame:
    """As stockout_by_category, plus a 'Global' row per warehouse and date."""
    return ops.stockout_rates(_categorised_pt(spark, root), ops.PT_WAREHOUSES)


def stockout_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: stock-out rates of finished goods (active shop SKUs only) and of
    materials, per warehouse, date and category with a Global row, written once."""
    variants = read_table(spark, root, "shop_variants", ["variant_sku", "status", "pulled_at"])
    pt = ops.active_skus_only(_categorised_pt(spark, root), variants)
    report = ops.stockout_rates(pt, ops.PT_WAREHOUSES).unionByName(
        ops.stockout_rates(_categorised_materials(spark, root), ops.MATERIAL_WAREHOUSES))
    out = new_run_dir(spark, "stockout_report")
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def stockout_daily_update(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Finished-goods stock-out rates with a Global row, continued from stored daily counts.

    ``target`` holds the counts of earlier runs; only sheets from its last date on are read.
    The default is a fresh folder.
    """
    target = target or new_run_dir(spark, "stockout_daily_update")
    sheets = read_table(spark, root, "pt_stock_days", ["sku", "date", *PT_COLUMNS])
    latest = stockouts.latest_counted(spark, target)
    if latest:
        sheets = sheets.where(F.col("date") >= F.lit(latest))
    products = _products(spark, root)
    stockouts.count_sheets(spark, target, sheets, products, ops.PT_WAREHOUSES)
    return stockouts.rates_from_counts(spark, target, products, ops.FINISHED_GOODS_TAG, ops.PT_WAREHOUSES)


def stock_sheet_stream_history(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Stream landed finished-goods sheet rows into a history of distinct rows.

    ``run`` holds the history and the stream's checkpoint; a later call with the same one
    adds only rows that landed since.  The default is a fresh folder.
    """
    run = run or new_run_dir(spark, "stock_sheet_stream_history")
    ingest.ingest_stock_sheets(spark, ingest.landed_table(root, "pt_stock_days"), f"{run}/history",
                               f"{run}/checkpoint", TABLES["pt_stock_days"], PT_COLUMNS)
    return spark.read.schema(TABLES["pt_stock_days"]).parquet(f"{run}/history").select("sku", "date", *PT_COLUMNS)


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: write the location matrix and both daily sheet histories, and return
    the histories in long form: (sheet, sku, date, warehouse, quantity).

    Each history keeps its distinct rows per capture date; the long form names each
    warehouse column by its location.
    """
    run = new_run_dir(spark, "stock_history")
    quants = read_table(spark, root, "stock_quants",
                        ["internal_reference", "product_id", "tags", "location", "quantity"])
    ops.write_location_matrix(materialize(ops.stock_by_location(quants), "stock_by_location"), f"{run}/locations")
    parts = []
    for sheet, table, warehouses in (("finished_goods", "pt_stock_days", ops.PT_WAREHOUSES),
                                     ("materials", "material_stock_days",
                                      ops.MATERIAL_WAREHOUSES)):
        path = f"{run}/{sheet}"
        ops.append_daily_snapshots(spark, path, read_table(spark, root, table), list(warehouses))
        history = spark.read.parquet(path).select(
            "sku", "date", *[F.col(c).alias(loc) for c, loc in warehouses.items()])
        parts.append(history.unpivot(["sku", "date"], list(warehouses.values()), "warehouse",
                                     "quantity").select(F.lit(sheet).alias("sheet"), "*"))
    return parts[0].unionByName(parts[1])


def location_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide stock matrix, one zero-filled column per location, and return its cells."""
    quants = read_table(spark, root, "stock_quants",
                        ["internal_reference", "product_id", "tags", "location", "quantity"])
    long = materialize(ops.stock_by_location(quants, ["internal_reference"]), "stock_by_location")
    path = new_run_dir(spark, "location_matrix")
    ops.write_location_matrix(long, path)
    return ops.read_location_cells(spark, path)


def _recently_sold(spark: SparkSession, root: str, as_of: str, days: int) -> DataFrame:
    """(sku, sold): units on ERP invoices dated in the ``days`` up to ``as_of``."""
    units = dated_units(
        read_table(spark, root, "erp_orders", ["salesInvoiceId", "docnumber", "issuedDate"]),
        read_table(spark, root, "erp_order_lines", ["sale_order", "items_product_sku", "items_quantity"]))
    last = F.to_date(F.lit(as_of))
    return (units.where(F.col("day").between(F.date_sub(last, days - 1), last))
            .groupBy("sku").agg(F.sum("quantity").cast(QTY).alias("sold")))


def _own_stock(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Quants at the shop's own locations, sublocations left out."""
    own = {*ops.PT_WAREHOUSES.values(), *ops.MATERIAL_WAREHOUSES.values()}
    quants = ops.abbreviate_locations(read_table(spark, root, "stock_quants", [key, "location", "quantity"]))
    return quants.where(F.col("location_short").isin(*own))


def stock_cover(spark: SparkSession, root: str, as_of: str = "2024-12-31", days: int = 90) -> DataFrame:
    """Days of sales that each SKU's stock still covers at the rate of the last ``days``.

    Every SKU sold in that time or in stock at one of the shop's own locations has a row;
    the cover is null where nothing was sold, and 0 for negative stock.
    """
    sold = _recently_sold(spark, root, as_of, days)
    held = (_own_stock(spark, root, "internal_reference")
            .groupBy(strip_unicode(F.col("internal_reference")).alias("sku"))
            .agg(F.sum("quantity").cast(QTY).alias("on_hand")).where("sku <> ''"))
    zero = F.lit(0).cast(QTY)
    cover = F.when(F.col("on_hand") < 0, 0.0).otherwise(
        days * F.col("on_hand").cast("double") / F.col("sold").cast("double"))
    return (sold.join(held, "sku", "full")
            .select("sku", F.coalesce("sold", zero).alias("sold"), F.coalesce("on_hand", zero).alias("on_hand"))
            .withColumn("days_of_cover", F.when(F.col("sold") > 0, cover)))


def lost_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units each SKU probably failed to sell on days when every warehouse was out of it.

    A SKU's mean sales on captured days with stock stand for those without.  The estimate is
    null for a SKU that never was in stock, and 0 where returns outweigh sales.
    """
    def days(table: str, warehouses: list[str]) -> DataFrame:
        held = F.greatest(*warehouses) if len(warehouses) > 1 else F.col(warehouses[0])
        return read_table(spark, root, table, ["sku", "date", *warehouses]).select(
            strip_unicode(F.col("sku")).alias("sku"), F.col("date").alias("day"), (held > 0).alias("held"))

    captured = (days("pt_stock_days", PT_COLUMNS).unionByName(days("material_stock_days", MATERIAL_COLUMNS))
                .where("sku <> '' and day is not null").groupBy("sku", "day")
                .agg(F.coalesce(F.bool_or("held"), F.lit(False)).alias("held")))
    units = dated_units(
        read_table(spark, root, "erp_orders", ["salesInvoiceId", "docnumber", "issuedDate"]),
        read_table(spark, root, "erp_order_lines", ["sale_order", "items_product_sku", "items_quantity"]))
    sold = units.groupBy("sku", "day").agg(F.sum("quantity").alias("quantity"))
    totals = captured.join(sold, ["sku", "day"], "left").groupBy("sku").agg(
        F.count_if("held").alias("in_days"), F.count_if(~F.col("held")).alias("out_days"),
        F.coalesce(F.sum(F.when(F.col("held"), F.col("quantity"))), F.lit(0)).cast(QTY).alias("sold"))
    lost = F.col("out_days") * F.greatest(F.col("sold").cast("double"), F.lit(0.0)) / F.col("in_days")
    return totals.withColumn("lost_units", F.when(F.col("in_days") > 0, lost))


def material_requirements(spark: SparkSession, root: str, as_of: str = "2024-12-31", days: int = 90) -> DataFrame:
    """Materials needed to make again what was sold in the last ``days``, against stock.

    A finished good takes one unit of every material and packaging of its own template.  A
    SKU's sales count for the newest product with that code.  Sales are totalled per
    template first, so products and components are never paired.
    """
    products = ops.product_relations(
        read_table(spark, root, "erp_products", ["id", "product_tmpl_id", "code", "all_product_tag_ids"])
    ).select("id", "template_id", "tag", strip_unicode(F.col("code")).alias("sku"))
    newest = products.groupBy("sku").agg(F.max("id").alias("id"))
    sold = _recently_sold(spark, root, as_of, days).join(newest, "sku").select("id", "sold")
    made = (products.where(F.col("tag") == ops.FINISHED_GOODS_TAG).join(sold, "id", "left")
            .groupBy("template_id").agg(F.count("*").alias("made_products"), F.sum("sold").alias("required")))
    held = (_own_stock(spark, root, "product_id").groupBy(F.col("product_id").alias("component_id"))
            .agg(F.sum("quantity").alias("on_hand")))
    amount = lambda name: F.coalesce(name, F.lit(0)).cast(QTY)
    return (products.where(F.col("tag").isin(*ops.MATERIAL_TAGS)).join(made, "template_id")
            .withColumnRenamed("id", "component_id").join(held, "component_id", "left")
            .select("component_id", "made_products", amount("required").alias("required"), amount("on_hand").alias("on_hand"))
            .withColumn("shortage", F.greatest(F.col("required") - F.col("on_hand"), F.lit(0)).cast(QTY)))


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return.
_CATEGORY_SQL = r"nullif(regexp_extract(categ_id, '^\[\s*[^,\]]+,\s*''([^'']*)''\s*[,\]]', 1), '')"
_TAG_SQL = r"TRY_CAST(nullif(regexp_extract(all_product_tag_ids, '^\[\s*(-?\d+)\s*[,\]]', 1), '') AS BIGINT)"

ABBREVIATE_LOCATIONS_SQL = """
SELECT id, location,
       replace(replace(location, 'Francisco de Villagra', 'FV'), 'Juan Sabaj', 'JS')
       AS location_short
FROM stock_quants
"""

STOCK_BY_LOCATION_SQL = f"""
SELECT internal_reference, product_id, tags, location_short AS location,
       CAST(sum(quantity) AS DECIMAL(18,4)) AS quantity
FROM (SELECT *, replace(replace(location, 'Francisco de Villagra', 'FV'), 'Juan Sabaj', 'JS')
      AS location_short FROM stock_quants
      WHERE internal_reference IS NOT NULL AND product_id IS NOT NULL AND tags IS NOT NULL)
GROUP BY ALL
"""

PT_STOCK_HISTORY_SQL = """
SELECT DISTINCT sku, date, fv_stock, melif_stock, fv_ecommerce, fv_ml_stock, js_stock
FROM pt_stock_days
"""

MATERIAL_STOCK_HISTORY_SQL = """
SELECT DISTINCT sku, date, fv_materials, js_materials FROM material_stock_days
"""

STOCK_WITH_CATEGORY_SQL = f"""
SELECT s.sku, s.date, s.fv_stock, s.melif_stock, s.fv_ecommerce, s.fv_ml_stock, s.js_stock,
       p.category
FROM pt_stock_days s LEFT JOIN (SELECT code, {_CATEGORY_SQL} AS category FROM erp_products) p
  ON s.sku = p.code
"""

FILL_MISSING_PRODUCTS_SQL = f"""
SELECT p.code AS sku, p.category, d.date, 0::DECIMAL(18,4) AS fv_stock,
       0::DECIMAL(18,4) AS melif_stock, 0::DECIMAL(18,4) AS fv_ecommerce,
       0::DECIMAL(18,4) AS fv_ml_stock, 0::DECIMAL(18,4) AS js_stock
FROM (SELECT code, {_CATEGORY_SQL} AS category, {_TAG_SQL} AS tag FROM erp_products) p,
     (SELECT DISTINCT date FROM pt_stock_days) d
WHERE p.tag = 1 AND p.code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pt_stock_days s WHERE s.sku = p.code)
"""

ACTIVE_SKUS_ONLY_SQL = """
SELECT * FROM pt_stock_days s WHERE EXISTS (
  SELECT 1 FROM shop_variants v
  WHERE v.pulled_at = (SELECT max(pulled_at) FROM shop_variants)
    AND v.status = 'active' AND v.variant_sku = s.sku)
"""

STOCKOUT_DAYS_BY_SKU_SQL = """
WITH h AS (SELECT DISTINCT * FROM pt_stock_days WHERE sku IS NOT NULL),
l AS (UNPIVOT h ON fv_stock AS 'FV/Stock', melif_stock AS 'MELIF/Stock',
      fv_ecommerce AS 'FV/E-Commerce', fv_ml_stock AS 'FV/ML/Stock', js_stock AS 'JS/Stock'
      INTO NAME warehouse VALUE quantity)
SELECT s.sku, w.warehouse, count(DISTINCT s.date) AS days,
       count(DISTINCT CASE WHEN l.quantity <= 0 THEN l.date END) AS out_days
FROM h s CROSS JOIN (SELECT unnest(['FV/Stock', 'MELIF/Stock', 'FV/E-Commerce',
                                    'FV/ML/Stock', 'JS/Stock']) AS warehouse) w
LEFT JOIN l ON l.sku = s.sku AND l.date = s.date AND l.warehouse = w.warehouse
GROUP BY s.sku, w.warehouse
"""

STOCK_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT sku, date, fv_stock AS "FV/Stock", melif_stock AS "MELIF/Stock",
                  fv_ecommerce AS "FV/E-Commerce", fv_ml_stock AS "FV/ML/Stock",
                  js_stock AS "JS/Stock" FROM pt_stock_days),
m AS (SELECT DISTINCT sku, date, fv_materials AS "FV/Materias Primas y Envases",
             js_materials AS "JS/Materia Prima y Envases" FROM material_stock_days),
pl AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (quantity FOR warehouse IN (
       "FV/Stock", "MELIF/Stock", "FV/E-Commerce", "FV/ML/Stock", "JS/Stock"))),
ml AS (SELECT * FROM m UNPIVOT INCLUDE NULLS (quantity FOR warehouse IN (
       "FV/Materias Primas y Envases", "JS/Materia Prima y Envases")))
SELECT 'finished_goods' AS sheet, sku, date, warehouse, quantity FROM pl
UNION ALL
SELECT 'materials', sku, date, warehouse, quantity FROM ml
"""

LOCATION_MATRIX_SQL = f"""
WITH s AS ({STOCK_BY_LOCATION_SQL.replace(" AND product_id IS NOT NULL AND tags IS NOT NULL", "")})
SELECT k.*, l.location, CAST(coalesce(s.quantity, 0) AS DECIMAL(18,4)) AS quantity
FROM (SELECT DISTINCT internal_reference, product_id, tags FROM s) k
CROSS JOIN (SELECT DISTINCT location FROM s) l
LEFT JOIN s USING (internal_reference, product_id, tags, location)
"""

_SPACES = "".join(map(chr, [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]))
STOCK_COVER_SQL = f"""
WITH o AS (SELECT DISTINCT ON (salesInvoiceId) docnumber, {PARSED_TS_SQL.format(col="issuedDate")} AS ts
           FROM erp_orders),
s AS (SELECT trim(items_product_sku, '{_SPACES}') AS sku, sum(items_quantity) AS sold
      FROM o JOIN erp_order_lines ON docnumber = sale_order
      WHERE CAST(ts AS DATE) BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY 1),
h AS (SELECT trim(internal_reference, '{_SPACES}') AS sku, sum(quantity) AS on_hand
      FROM (SELECT *, replace(replace(location, 'Francisco de Villagra', 'FV'), 'Juan Sabaj', 'JS') AS place
            FROM stock_quants)
      WHERE place IN ('FV/Stock', 'MELIF/Stock', 'FV/E-Commerce', 'FV/ML/Stock', 'JS/Stock',
                      'FV/Materias Primas y Envases', 'JS/Materia Prima y Envases') GROUP BY 1),
b AS (SELECT sku, CAST(coalesce(sold, 0) AS DECIMAL(18,4)) AS sold,
             CAST(coalesce(on_hand, 0) AS DECIMAL(18,4)) AS on_hand
      FROM s FULL JOIN h USING (sku) WHERE sku <> '')
SELECT *, CASE WHEN sold <= 0 THEN NULL WHEN on_hand < 0 THEN 0
               ELSE 90 * CAST(on_hand AS DOUBLE) / CAST(sold AS DOUBLE) END AS days_of_cover FROM b
"""

LOST_SALES_SQL = f"""
WITH stock AS (
  SELECT trim(sku, '{_SPACES}') AS sku, date, greatest({", ".join(PT_COLUMNS)}) AS most FROM pt_stock_days
  UNION ALL SELECT trim(sku, '{_SPACES}'), date, greatest({", ".join(MATERIAL_COLUMNS)}) FROM material_stock_days),
days AS (SELECT sku, date, coalesce(max(most), 0) > 0 AS held FROM stock
         WHERE sku <> '' AND date IS NOT NULL GROUP BY ALL),
o AS (SELECT DISTINCT ON (salesInvoiceId) docnumber, {PARSED_TS_SQL.format(col="issuedDate")} AS ts FROM erp_orders),
s AS (SELECT trim(items_product_sku, '{_SPACES}') AS sku, CAST(ts AS DATE) AS date, sum(items_quantity) AS q
      FROM o JOIN erp_order_lines ON docnumber = sale_order GROUP BY ALL),
t AS (SELECT sku, count(*) FILTER (held) AS in_days, count(*) FILTER (NOT held) AS out_days,
             CAST(coalesce(sum(q) FILTER (held), 0) AS DECIMAL(18,4)) AS sold
      FROM days LEFT JOIN s USING (sku, date) GROUP BY sku)
SELECT *, CASE WHEN in_days = 0 THEN NULL WHEN sold < 0 THEN 0 ELSE out_days * CAST(sold AS DOUBLE) / in_days END AS lost_units
FROM t
"""

_TEMPLATE_SQL = r"TRY_CAST(nullif(regexp_extract(product_tmpl_id, '^\[\s*(-?\d+)\s*[,\]]', 1), '') AS BIGINT)"
MATERIAL_REQUIREMENTS_SQL = f"""
WITH p AS (SELECT id, trim(code, '{_SPACES}') AS sku, {_TEMPLATE_SQL} AS template, {_TAG_SQL} AS tag FROM erp_products),
o AS (SELECT DISTINCT ON (salesInvoiceId) docnumber, {PARSED_TS_SQL.format(col="issuedDate")} AS ts FROM erp_orders),
s AS (SELECT trim(items_product_sku, '{_SPACES}') AS sku, sum(items_quantity) AS sold
      FROM o JOIN erp_order_lines ON docnumber = sale_order
      WHERE CAST(ts AS DATE) BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY 1),
units AS (SELECT (SELECT max(id) FROM p WHERE p.sku = s.sku) AS id, sold FROM s WHERE sku <> ''),
need AS (SELECT c.id, count(*) AS made_products, coalesce(sum(sold), 0) AS required
         FROM p c JOIN p f ON c.template = f.template AND c.tag IN (2, 3) AND f.tag = 1
         LEFT JOIN units ON units.id = f.id GROUP BY c.id),
held AS (SELECT product_id AS id, sum(quantity) AS on_hand FROM stock_quants
         WHERE replace(replace(location, 'Francisco de Villagra', 'FV'), 'Juan Sabaj', 'JS') IN
               ('FV/Stock', 'MELIF/Stock', 'FV/E-Commerce', 'FV/ML/Stock', 'JS/Stock',
                'FV/Materias Primas y Envases', 'JS/Materia Prima y Envases') GROUP BY 1)
SELECT id AS component_id, made_products, CAST(required AS DECIMAL(18,4)) AS required,
       CAST(coalesce(on_hand, 0) AS DECIMAL(18,4)) AS on_hand,
       CAST(greatest(required - coalesce(on_hand, 0), 0) AS DECIMAL(18,4)) AS shortage
FROM need LEFT JOIN held USING (id)
"""
