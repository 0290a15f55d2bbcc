"""Inventory operators: stock by location, daily snapshots, stock-out rates, valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.relations import relation_id, relation_name
from mercato.schemas import MONEY, QTY
from mercato.session import materialize, path_exists

# Warehouse names abbreviated inside ERP location paths.
LOCATION_ABBREVIATIONS: list[tuple[str, str]] = [
    ("Francisco de Villagra", "FV"),
    ("Juan Sabaj", "JS"),
]

# Finished-goods sheet columns and the locations they hold (product tag 1).
PT_WAREHOUSES: dict[str, str] = {
    "fv_stock": "FV/Stock",
    "melif_stock": "MELIF/Stock",
    "fv_ecommerce": "FV/E-Commerce",
    "fv_ml_stock": "FV/ML/Stock",
    "js_stock": "JS/Stock",
}
# Raw-material and packaging sheet columns and their locations (product tags 2 and 3).
MATERIAL_WAREHOUSES: dict[str, str] = {
    "fv_materials": "FV/Materias Primas y Envases",
    "js_materials": "JS/Materia Prima y Envases",
}
FINISHED_GOODS_TAG = 1
MATERIAL_TAGS = (2, 3)

# Stock accounts whose balances make up the inventory value.
STOCK_ACCOUNTS = ("1109001", "1109003")

GLOBAL_CATEGORY = "Global"


def abbreviate_locations(df: DataFrame, column: str = "location",
                         out: str = "location_short",
                         mapping: list[tuple[str, str]] = LOCATION_ABBREVIATIONS) -> DataFrame:
    c = F.col(column)
    for name, short in mapping:
        c = F.replace(c, F.lit(name), F.lit(short))
    return df.withColumn(out, c)


STOCK_KEYS = ["internal_reference", "product_id", "tags"]


def stock_by_location(quants: DataFrame, required: list[str] = STOCK_KEYS) -> DataFrame:
    """Quantity per (internal_reference, product_id, tags, abbreviated location).

    Rows that lack one of the ``required`` columns are left out.
    """
    short = abbreviate_locations(quants.dropna(subset=required)).drop("location").withColumnRenamed(
        "location_short", "location")
    return (short.groupBy(*STOCK_KEYS, "location")
            .agg(F.sum("quantity").cast(QTY).alias("quantity")))


def write_location_matrix(long: DataFrame, path: str) -> None:
    """Write the long stock table as a matrix: one zero-filled column per location.

    Column names can't tell locations apart that differ only in case, or name a missing one, so the
    matrix under ``path``/matrix has numbered columns, and ``path``/locations names the
    location of each.  There are as few locations as the business has places for stock.
    """
    spark = long.sparkSession
    names = sorted((r[0] for r in long.select("location").distinct().collect()), key=lambda n: (n is None, n))
    numbered = spark.createDataFrame([(f"location_{k}", n) for k, n in enumerate(names, 1)], "column string, location string")
    numbered.coalesce(1).write.parquet(f"{path}/locations")
    columns = [f"location_{k}" for k in range(1, len(names) + 1)]
    cells = long.withColumnRenamed("location", "_name").join(
        F.broadcast(numbered), F.col("_name").eqNullSafe(F.col("location")))
    wide = cells.groupBy(*STOCK_KEYS).pivot("column", columns).agg(F.sum("quantity")) if names else long.select(*STOCK_KEYS)
    wide.select(*STOCK_KEYS, *(F.coalesce(c, F.lit(0)).cast(QTY).alias(c) for c in columns)).write.parquet(f"{path}/matrix")


def read_location_cells(spark: SparkSession, path: str) -> DataFrame:
    """The cells of a written matrix, zeros included, each with its location's name."""
    matrix, names = spark.read.parquet(f"{path}/matrix"), spark.read.parquet(f"{path}/locations")
    columns = [c for c in matrix.columns if c not in STOCK_KEYS]
    if not columns:
        return matrix.select(*STOCK_KEYS, F.lit("").alias("location"), F.lit(0).cast(QTY).alias("quantity"))
    return (matrix.unpivot(STOCK_KEYS, columns, "column", "quantity").join(F.broadcast(names), "column")
            .select(*STOCK_KEYS, "location", "quantity"))


def snapshot_rows(sheet: DataFrame, warehouses: list[str], as_of: str | None = None
                  ) -> DataFrame:
    """A sheet's history rows: display columns dropped, stamped with its capture date."""
    dated = sheet.withColumn("date", F.to_date(F.lit(as_of))) if as_of else sheet
    return dated.select("sku", "date", *warehouses)


def unstored_rows(rows: DataFrame, stored: DataFrame | None, tasks: int) -> DataFrame:
    """The distinct ``rows`` that ``stored`` does not hold, if there is any; nulls are equal.

    Both are dealt to ``tasks`` tasks before repeats are removed, so that a task holds only its
    share of the rows, however large the files are.
    """
    marked = rows.withColumn("_stored", F.lit(False))
    if stored is not None:
        marked = marked.unionByName(stored.select(*rows.columns, F.lit(True).alias("_stored")))
    return (marked.repartition(tasks, *rows.columns).groupBy(*rows.columns)
            .agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).drop("_stored"))


def merge_snapshot(history: DataFrame | None, rows: DataFrame,
                   replace_day: bool = False) -> DataFrame:
    """New contents of the affected dates: stored rows of those dates plus the new rows,
    deduplicated whole-row.  With ``replace_day`` a date's rows are the new ones only.
    """
    if history is None or replace_day:
        return rows.dropDuplicates()
    days = [r[0] for r in rows.select("date").distinct().collect()]  # as many as the calendar has at most
    touched = F.col("date").isin([day for day in days if day])
    stored = history.where(touched | F.col("date").isNull() if None in days else touched).select(*rows.columns)
    return stored.unionByName(rows).dropDuplicates()


def append_daily_snapshots(spark: SparkSession, path: str, sheet: DataFrame,
                           warehouses: list[str], as_of: str | None = None,
                           replace_day: bool = False) -> None:
    """Append sheets to a date-partitioned stock history, rewriting only their dates.

    Each capture date of ``sheet`` is one day's sheet; ``as_of`` stamps an undated
    sheet.  A new history is written once.  Dates of a stored one are read before they are
    rewritten: their merged rows are stored first, because a path cannot be overwritten while
    it is being read.  Loading the same sheet again leaves the history as it was.
    """
    rows = snapshot_rows(sheet, warehouses, as_of)
    exists = path_exists(spark, path)
    history = spark.read.schema(rows.schema).parquet(path) if exists else None
    merged = merge_snapshot(history, rows, replace_day)
    if exists:
        merged = materialize(merged, "stock_snapshot")
    # Rows of a date come together, so that each date gets few files.
    writer = merged.hint("rebalance", "date").write.partitionBy("date")
    if exists:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def product_relations(products: DataFrame) -> DataFrame:
    """ERP products with template, category and first tag decoded from their texts.

    Only the relations whose text column is present are decoded.
    """
    decoders = {
        "product_tmpl_id": {"template_id": lambda c: relation_id(c, 0)},
        "categ_id": {"category_id": lambda c: relation_id(c, 0),
                     "category": lambda c: relation_name(c, 1)},
        "all_product_tag_ids": {"tag": lambda c: relation_id(c, 0)},
    }
    cols = {}
    for source, outputs in decoders.items():
        if source in products.columns:
            for name, fn in outputs.items():
                cols[name] = fn(F.col(source))
    return products.withColumns(cols)


def stock_with_category(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Each stock row with the category of every product whose code equals its SKU."""
    cats = product_relations(products).select(F.col("code").alias("_code"), "category")
    return (stock.join(cats, stock["sku"] == cats["_code"], "left").drop("_code"))


def fill_missing_products(stock: DataFrame, products: DataFrame, tag: int,
                          warehouses: list[str]) -> DataFrame:
    """Zero rows, on every observed date, for products of ``tag`` seen on no date.

    A product seen on any date gets nothing.  The observed dates are one array value
    (bounded by the calendar) exploded per missing product, so no join pairs rows.
    """
    rel = product_relations(products)
    tagged = rel.filter((F.col("tag") == tag) & F.col("code").isNotNull())
    seen = stock.select(F.col("sku").alias("code")).filter(F.col("code").isNotNull())
    missing = tagged.join(seen, "code", "left_anti")
    dates = stock.select(F.array_sort(F.collect_set("date"))).scalar()
    zero = F.lit(0).cast(QTY)
    return missing.select(
        F.col("code").alias("sku"), "category", F.explode(dates).alias("date"),
        *[zero.alias(w) for w in warehouses])


def latest_pull(variants: DataFrame) -> DataFrame:
    """The catalog rows of the most recent pull."""
    return variants.filter(F.col("pulled_at") == variants.select(F.max("pulled_at")).scalar())


def active_skus_only(stock: DataFrame, variants: DataFrame) -> DataFrame:
    """Stock rows whose SKU is an active variant of the latest catalog pull."""
    active = latest_pull(variants).filter(F.col("status") == "active").select(
        F.col("variant_sku").alias("_sku"))
    return stock.join(active, stock["sku"] == active["_sku"], "left_semi")


def _long_stock(stock: DataFrame, warehouses: dict[str, str]) -> DataFrame:
    cols = list(warehouses)
    renamed = stock.select("sku", "date", "category",
                           *[F.col(c).alias(warehouses[c]) for c in cols])
    return renamed.unpivot(["sku", "date", "category"], list(warehouses.values()),
                           "warehouse", "quantity")


def stockout_rates(stock: DataFrame, warehouses: dict[str, str],
                   with_global: bool = True) -> DataFrame:
    """100 * (rows with quantity <= 0) / rows, per warehouse, date and category.

    Null stock counts in the denominator only.  With ``with_global``, a 'Global' row per
    warehouse and date covers all categories, null ones included; a null category has
    no row of its own.  One grouping-sets aggregation replaces a pass per warehouse.
    """
    long = _long_stock(stock, warehouses)
    sets = [["warehouse", "date", "category"]]
    if with_global:
        sets.append(["warehouse", "date"])
    agg = (long.groupingSets(sets, "warehouse", "date", "category")
           .agg(F.count_if(F.col("quantity") <= 0).alias("_out"),
                F.count(F.lit(1)).alias("_all"),
                F.grouping("category").alias("_g")))
    agg = agg.filter((F.col("_g") == 1) | F.col("category").isNotNull())
    return agg.select(
        (F.col("_out") * F.lit(100.0) / F.col("_all")).alias("%stockout"),
        "warehouse", "date",
        F.when(F.col("_g") == 1, F.lit(GLOBAL_CATEGORY)).otherwise(F.col("category"))
        .alias("category"))


def stockout_days_by_sku(history: DataFrame, warehouses: dict[str, str]) -> DataFrame:
    """Per SKU and warehouse: captured days, and days with some row at or below zero.

    Rows are first reduced per (sku, date) to each warehouse's minimum, so repeated and
    rerun rows cost nothing downstream and no distinct count is needed.
    """
    per_day = (history.filter(F.col("sku").isNotNull())
               .groupBy("sku", "date")
               .agg(*[F.min(c).alias(name) for c, name in warehouses.items()]))
    long = per_day.unpivot(["sku", "date"], list(warehouses.values()), "warehouse", "low")
    return (long.groupBy("sku", "warehouse")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("low") <= 0).alias("out_days")))


def daily_account_totals(amounts: DataFrame, accounts=STOCK_ACCOUNTS) -> DataFrame:
    """One row per date: the day's amount per stock account (null when none)."""
    return (amounts.filter(F.col("account").isin(*accounts))
            .groupBy("date")
            .agg(*[F.sum(F.when(F.col("account") == a, F.col("amount"))).alias(f"_a{i}")
                   for i, a in enumerate(accounts)]))


def inventory_value_history(amounts: DataFrame, accounts=STOCK_ACCOUNTS) -> DataFrame:
    """Balances of both accounts and their total at every date with an amount.

    A balance is the exact sum of amounts dated on or before the date; a date appears
    once both accounts have an amount by then.  The running window is over one row per
    calendar day, so it stays small however many amounts there are.
    """
    daily = daily_account_totals(amounts, accounts)
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bal = daily.select("date", *[F.sum(f"_a{i}").over(upto).alias(f"_b{i}")
                                 for i in range(len(accounts))])
    return _valuation(bal.filter(F.col("_b0").isNotNull() & F.col("_b1").isNotNull()),
                      F.col("date"))


def _valuation(bal: DataFrame, fecha) -> DataFrame:
    return bal.select(fecha.alias("fecha"), F.col("_b0").cast(MONEY).alias("saldo_1109001"),
                      F.col("_b1").cast(MONEY).alias("saldo_1109003"),
                      (F.col("_b0") + F.col("_b1")).cast(MONEY).alias("total"))


def inventory_value(amounts: DataFrame, as_of: str, accounts=STOCK_ACCOUNTS) -> DataFrame:
    """One row of both balances at ``as_of`` and their total; none if one is missing."""
    upto = amounts.filter(F.col("date") <= F.to_date(F.lit(as_of)))
    bal = (upto.filter(F.col("account").isin(*accounts))
           .agg(*[F.sum(F.when(F.col("account") == a, F.col("amount"))).alias(f"_b{i}")
                  for i, a in enumerate(accounts)]))
    bal = bal.filter(F.col("_b0").isNotNull() & F.col("_b1").isNotNull())
    return _valuation(bal, F.to_date(F.lit(as_of)))


def insert_if_absent(history: DataFrame, rows: DataFrame, key: str = "fecha") -> DataFrame:
    """Rows whose key is not stored yet; the stored value of a key always wins."""
    return rows.join(history.select(key), key, "left_anti")
