"""Stock-out rates from stored daily counts, so that a new day's sheet costs only that day.

``<path>/counts`` holds, by date, how many stock rows each warehouse and category had and how
many of them were out; ``<path>/skus`` every SKU captured so far.  Products that no sheet
ever had count as out on every date.  As that changes with each new SKU, they are added when
the rates are read: one number per category is enough.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.inventory import GLOBAL_CATEGORY, product_relations, stock_with_category
from mercato.session import path_exists

COUNTS = "warehouse string, category string, out long, rows long, date date"


def latest_counted(spark: SparkSession, path: str) -> date | None:
    """The last date with stored counts."""
    if not path_exists(spark, f"{path}/counts"):
        return None
    return spark.read.schema(COUNTS).parquet(f"{path}/counts").agg(F.max("date")).first()[0]


def count_sheets(spark: SparkSession, path: str, sheets: DataFrame, products: DataFrame,
                 warehouses: dict[str, str]) -> None:
    """Store the counts of the dates that ``sheets`` holds, replacing earlier ones.

    ``sheets`` must have all rows of its dates; counts of other dates aren't touched, and
    loading the same sheets again changes nothing.  Categories are those of the day's load.
    """
    skus = sheets.select("sku").where("sku is not null").distinct()
    if path_exists(spark, f"{path}/skus"):
        skus = skus.join(spark.read.schema("sku string").parquet(f"{path}/skus"), "sku", "left_anti")
    skus.write.mode("append").parquet(f"{path}/skus")
    stock = stock_with_category(sheets.dropDuplicates(), products)
    low = F.array(*(F.struct(F.lit(name).alias("warehouse"), F.col(c).alias("quantity")) for c, name in warehouses.items()))
    counts = (stock.select("date", "category", F.inline(low)).groupBy("date", "warehouse", "category")
              .agg(F.count_if(F.col("quantity") <= 0).alias("out"), F.count("*").alias("rows")))
    (counts.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(f"{path}/counts"))


def rates_from_counts(spark: SparkSession, path: str, products: DataFrame, tag: int,
                      warehouses: dict[str, str]) -> DataFrame:
    """100 * out / rows per warehouse, date and category, with a Global row over all categories.

    The same as :func:`mercato.operators.inventory.stockout_rates` gives for all sheets at once.
    """
    counts = spark.read.schema(COUNTS).parquet(f"{path}/counts")
    seen = spark.read.schema("sku string").parquet(f"{path}/skus").withColumnRenamed("sku", "code")
    never = (product_relations(products).where((F.col("tag") == tag) & F.col("code").isNotNull())
             .join(seen, "code", "left_anti").groupBy("category").agg(F.count("*").alias("rows")))
    dates = counts.select(F.array_sort(F.collect_set("date"))).scalar()
    names = F.array(*map(F.lit, warehouses.values()))
    missing = (never.select("category", "rows", F.explode(dates).alias("date"))
               .select("category", "rows", "date", F.explode(names).alias("warehouse")).withColumn("out", F.col("rows")))
    summed = (counts.unionByName(missing)
              .groupingSets([["warehouse", "date", "category"], ["warehouse", "date"]], "warehouse", "date", "category")
              .agg(F.sum("out").alias("out"), F.sum("rows").alias("rows"), F.grouping("category").alias("all")))
    return summed.where("all = 1 or category is not null").select(
        (F.col("out") * 100.0 / F.col("rows")).alias("%stockout"), "warehouse", "date",
        F.when(F.col("all") == 1, GLOBAL_CATEGORY).otherwise(F.col("category")).alias("category"))
