"""ERP product dimension jobs: decoded relations and resolved SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import products as ops
from mercato.session import new_run_dir
from mercato.sources.files import csv_overwrite
from mercato.sources.tables import read_table


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "erp_products")


def unpack_relations(spark: SparkSession, root: str) -> DataFrame:
    return ops.unpack_relations(_products(spark, root)).select(
        "id", "template_id", "category_id", "category", "tag")


def resolve_sku(spark: SparkSession, root: str) -> DataFrame:
    return ops.resolve_sku(_products(spark, root)).select("id", "sku")


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: write the product dimension as a full refresh and read it back."""
    dim = ops.product_dimension(_products(spark, root))
    out = new_run_dir(spark, "product_dimension")
    csv_overwrite(dim, f"{out}/products_csv")
    dim.write.mode("overwrite").parquet(f"{out}/products")
    return spark.read.parquet(f"{out}/products")


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return.
def _element_sql(col: str, position: int, number: bool) -> str:
    """Element of a list literal text: '[12, 'name']' or '[1, 4]'; null otherwise."""
    first = r"^\[\s*(-?\d+)\s*[,\]]"
    second = r"^\[\s*[^,\]]+,\s*(?:''([^'']*)''|(-?\d+))\s*[,\]]"
    if position == 0:
        return f"TRY_CAST(nullif(regexp_extract({col}, '{first}', 1), '') AS BIGINT)"
    if number:
        return f"TRY_CAST(nullif(regexp_extract({col}, '{second}', 2), '') AS BIGINT)"
    return f"nullif(regexp_extract({col}, '{second}', 1), '')"


UNPACK_RELATIONS_SQL = f"""
SELECT id, {_element_sql('product_tmpl_id', 0, True)} AS template_id,
       {_element_sql('categ_id', 0, True)} AS category_id,
       {_element_sql('categ_id', 1, False)} AS category,
       {_element_sql('all_product_tag_ids', 0, True)} AS tag
FROM erp_products
"""

RESOLVE_SKU_SQL = "SELECT id, coalesce(default_code, code) AS sku FROM erp_products"

PRODUCT_DIMENSION_SQL = f"""
SELECT p.id, name, default_code, code, barcode, is_product_variant,
       coalesce(default_code, code) AS sku, r.template_id, r.category_id, r.category, r.tag
FROM erp_products p JOIN ({UNPACK_RELATIONS_SQL}) r USING (id)
"""
