"""ERP product dimensions: resolved SKU, decoded relations and enriched bills of materials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.inventory import product_relations

DIMENSION_COLUMNS = ["id", "name", "default_code", "code", "barcode", "is_product_variant",
                     "sku", "template_id", "category_id", "category", "tag"]


def resolve_sku(products: DataFrame) -> DataFrame:
    """sku = default_code, falling back to code."""
    return products.withColumn("sku", F.coalesce(F.col("default_code"), F.col("code")))


def unpack_relations(products: DataFrame) -> DataFrame:
    """Template id, category id and name, and first tag decoded from their texts."""
    return product_relations(products)


def product_dimension(products: DataFrame) -> DataFrame:
    return unpack_relations(resolve_sku(products)).select(*DIMENSION_COLUMNS)


def bom_enrich(boms: DataFrame, products: DataFrame, tags: DataFrame) -> DataFrame:
    """Bills of materials with the made product's SKU, each component's SKU and first
    tag, and that tag's name: three left lookups, so every edge is kept."""
    dim = unpack_relations(resolve_sku(products)).select("id", "sku", "tag")
    made = dim.select(F.col("id").alias("manufactured_product_id"),
                      F.col("sku").alias("manufactured_product_sku"))
    part = dim.select(F.col("id").alias("component_product_id"),
                      F.col("sku").alias("component_product_sku"),
                      F.col("tag").alias("component_tag_id"))
    names = tags.select(F.col("id").alias("component_tag_id"),
                        F.col("name").alias("component_tag_name"))
    enriched = (boms.join(made, "manufactured_product_id", "left")
                .join(part, "component_product_id", "left")
                .join(names, "component_tag_id", "left"))
    return enriched.select(*boms.columns, "manufactured_product_sku", "component_product_sku",
                           "component_tag_id", "component_tag_name")
