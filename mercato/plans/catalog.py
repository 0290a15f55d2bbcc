"""Catalog jobs: cleaned text, product keys, change sets, upserts, the ERP crosswalk
and the whole sync that keeps an embedded catalog table in step with each shop pull."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.text import html_to_clean_text as clean_text_col
from mercato.functions.text import html_to_text as text_col
from mercato.functions.text import strip_unicode
from mercato.operators import catalog as ops
from mercato.operators.embeddings import EMBEDDING_DIM, Encoder, encode_column
from mercato.operators.similar import similar_items
from mercato.schemas import CATALOG_COLUMNS, CROSSWALK_COLUMNS
from mercato.session import materialize, new_run_dir
from mercato.sources.tables import read_table
from mercato.sources.vectors import VectorStore
from mercato.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

PRODUCT_COLUMNS = ["id", "product_tmpl_id", "is_product_variant", "name", "default_code",
                   "code", "barcode"]


def _variants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_variants")


def _per_pull(spark: SparkSession, root: str) -> DataFrame:
    """One row per (variant_id, pulled_at); stored copies collapse."""
    return _variants(spark, root).dropDuplicates(["variant_id", "pulled_at"])


def _pulls(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    v = _variants(spark, root)
    return ops.with_product_key(ops.pull_at(v, "latest")), \
        ops.with_product_key(ops.pull_at(v, "earliest"))


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    return _per_pull(spark, root).select("variant_id", "pulled_at",
                                         text_col(F.col("body_html")).alias("body_text"))


def html_to_clean_text(spark: SparkSession, root: str) -> DataFrame:
    return _per_pull(spark, root).select("variant_id", "pulled_at",
                                         clean_text_col(F.col("body_html")).alias("body_text"))


def product_key(spark: SparkSession, root: str) -> DataFrame:
    return _per_pull(spark, root).select(
        "variant_id", "pulled_at", ops.product_key(F.col("title"), F.col("variant_title"))
        .alias("product_key"))


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    products = read_table(spark, root, "erp_products", ["id", "code"])
    return products.withColumn("code_key", strip_unicode(F.col("code")))


def new_variants(spark: SparkSession, root: str) -> DataFrame:
    latest, earliest = _pulls(spark, root)
    return ops.new_rows(latest, earliest).select("variant_id", "variant_sku", "product_key")


def changed_variants(spark: SparkSession, root: str) -> DataFrame:
    latest, earliest = _pulls(spark, root)
    return ops.changed_rows(latest, earliest).select("variant_id")


def embed_changed(spark: SparkSession, root: str) -> DataFrame:
    latest, earliest = _pulls(spark, root)
    return ops.needs_embedding(latest, earliest).select("variant_id", "product_key", "change")


def embed_text(spark: SparkSession, root: str, encoder: Encoder | None = None) -> DataFrame:
    """One vector per distinct product key of the catalog pulls."""
    keys = (ops.with_product_key(_per_pull(spark, root)).select("product_key")
            .filter(F.col("product_key").isNotNull()).distinct())
    return keys.withColumn("embedding", encode_column(F.col("product_key"), encoder))


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the latest pull into a table holding the earliest pull, as a new version.

    Running the same upsert again writes an identical version.
    """
    latest, earliest = _pulls(spark, root)
    table = VersionedTable(spark, f"{new_run_dir(spark, 'keyed_upsert')}/catalog")
    table.commit(earliest.select(*CATALOG_COLUMNS))
    table.commit(ops.keyed_upsert(table.read(), latest.select(*CATALOG_COLUMNS)))
    return table.read()


def similar_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products most similar to each, by the vectors of the table ``embeddings``."""
    return similar_items(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), "vec_id", "embedding")


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "erp_products", PRODUCT_COLUMNS)


def sku_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    latest, _ = _pulls(spark, root)
    return ops.sku_crosswalk(latest.select("variant_id", "variant_sku"), _products(spark, root))


def matched_sample(spark: SparkSession, root: str) -> DataFrame:
    return ops.matched_sample(sku_crosswalk(spark, root))


def reconciliation_counts(spark: SparkSession, root: str) -> DataFrame:
    latest, earliest = _pulls(spark, root)
    return ops.reconciliation_counts(latest, earliest, _products(spark, root))


def erp_crosswalk_update(spark: SparkSession, root: str) -> DataFrame:
    """Refill the ERP columns of the upserted catalog as a new version, then read back."""
    latest, earliest = _pulls(spark, root)
    table = VersionedTable(spark, f"{new_run_dir(spark, 'erp_crosswalk_update')}/catalog")
    table.commit(ops.keyed_upsert(earliest.select(*CATALOG_COLUMNS),
                                  latest.select(*CATALOG_COLUMNS)))
    table.commit(ops.erp_crosswalk_update(table.read(), _products(spark, root)))
    updated = table.read()
    log.info("erp_crosswalk_update matched=%d",
             updated.filter(F.col("odoo_id").isNotNull()).count())
    return updated


def catalog_vectors(table: VersionedTable, encoder: Encoder | None = None, dim: int = EMBEDDING_DIM) -> VectorStore:
    """The vectors of a catalog table's product keys, stored beside it."""
    return VectorStore(table.spark, f"{table.root}-vectors", encoder, dim)


def sync_pull(table: VersionedTable, pulls: DataFrame, encoder: Encoder | None = None, dim: int = EMBEDDING_DIM,
              products: DataFrame | None = None) -> dict[str, int]:
    """Bring the stored catalog in step with one or more pulls, and commit it as a new version.

    The first sync creates the typed table.  Only product keys that were never stored are
    encoded.  The ERP columns are filled anew from ``products``, if given.  Returns how many
    variants were new and changed.
    """
    clean = ops.with_product_key(pulls.withColumn("body_html", text_col(F.col("body_html"))))
    stored = table.read()
    folded = materialize(ops.fold_pulls(stored, clean), "catalog_changes")
    counts = dict(folded.groupBy("change").count().collect())
    catalog_vectors(table, encoder, dim).add(folded.where(F.col("change").isin(ops.NEW, ops.CHANGED)), "product_key")
    rows = folded.drop("change")
    if products is not None:
        rows = ops.sku_crosswalk(rows, products)
    synced_to = pulls.select(F.max("pulled_at").alias("at"))
    if stored is not None:
        synced_to = synced_to.union(stored.select(F.max("synced_to"))).select(F.max("at"))
    table.commit(rows.withColumn("synced_to", synced_to.scalar()))
    return {change: counts.get(change, 0) for change in (ops.NEW, ops.CHANGED)}


def catalog_sync(spark: SparkSession, root: str, encoder: Encoder | None = None, target: str | None = None) -> DataFrame:
    """Whole job: bring an embedded catalog table in step with all pulls that it lacks, and
    refresh its ERP columns.

    ``target`` is the folder of the stored table, which the next run continues; without it, the
    job starts an empty one.  All pulls are applied in one pass over the feed.
    """
    table = VersionedTable(spark, target or f"{new_run_dir(spark, 'catalog_sync')}/catalog")
    pulls, stored = _variants(spark, root), table.read()
    if stored is not None:
        pulls = pulls.where(F.col("pulled_at") > stored.select(F.max("synced_to")).scalar())
    counts = sync_pull(table, pulls, encoder, products=_products(spark, root))
    synced = table.read()
    log.info("catalog_sync %s unmatched=%d", counts, synced.filter(F.col("odoo_id").isNull()).count())
    return catalog_vectors(table).attach(synced, "product_key").select(
        *CATALOG_COLUMNS, "embedding", *[c for c, _ in CROSSWALK_COLUMNS])


def catalog_daily_sync(spark: SparkSession, root: str, encoder: Encoder | None = None, target: str | None = None) -> DataFrame:
    """Whole job: continue the stored catalog from one pull to the next, and report every run.

    Runs apply the pulls in order, one each, and at last the latest pull again, which must
    change nothing.  Pulls are few (one per run of the shop extract), so the driver loops over
    them while each run is a distributed job.
    """
    variants, products = _variants(spark, root), _products(spark, root)
    table = VersionedTable(spark, target or f"{new_run_dir(spark, 'catalog_daily_sync')}/catalog")
    # As text: a Python datetime would be compared in the machine's time zone.
    pulls = list(map(tuple, variants.groupBy("pulled_at").agg(F.count_distinct("variant_id").alias("pulled")).orderBy("pulled_at")
                     .select(F.col("pulled_at").cast("string"), "pulled").collect()))
    kind = variants.schema["pulled_at"].dataType
    runs, before = [], table.read().count() if table.exists() else 0
    for run, (moment, pulled) in enumerate(pulls + pulls[-1:], 1):
        counts = sync_pull(table, variants.where(F.col("pulled_at") == F.lit(moment).cast(kind)), encoder, products=products)
        new, changed = counts[ops.NEW], counts[ops.CHANGED]
        after, matched = table.read().agg(F.count("variant_id"), F.count("odoo_id")).first()
        runs.append((run, moment, before, new, changed, pulled - new - changed, after, matched))
        before = after
        log.info("catalog_daily_sync run %d, pull %s: %s", run, moment, counts)
    report = spark.createDataFrame(runs, "run int, pulled_at string, rows_before long, inserted long, changed long, "
                                         "unchanged long, rows_after long, matched long")
    return report.withColumn("pulled_at", F.col("pulled_at").cast(kind))


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Price, status and content history of every variant over all pulls."""
    return ops.versions(_per_pull(spark, root))


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return.
_KEY_SQL = ("CASE WHEN title IS NULL THEN NULL WHEN variant_title IS NULL OR variant_title IN "
            "('nan', 'None', 'Default Title') THEN title ELSE title || ' - ' || variant_title END")
_SPACES = (" " + chr(9) + chr(10) + chr(11) + chr(12) + chr(13) + chr(133) + chr(160) + chr(5760)
           + "".join(chr(c) for c in range(8192, 8203)) + chr(8232) + chr(8233) + chr(8239)
           + chr(8287) + chr(12288))

PRODUCT_KEY_SQL = f"""
SELECT DISTINCT variant_id, pulled_at, {_KEY_SQL} AS product_key FROM shop_variants
"""

NORMALIZE_KEYS_SQL = f"SELECT id, code, trim(code, '{_SPACES}') AS code_key FROM erp_products"

NEW_VARIANTS_SQL = f"""
WITH latest AS (SELECT DISTINCT * FROM shop_variants
                WHERE pulled_at = (SELECT max(pulled_at) FROM shop_variants)),
earliest AS (SELECT DISTINCT variant_id FROM shop_variants
             WHERE pulled_at = (SELECT min(pulled_at) FROM shop_variants))
SELECT variant_id, variant_sku, {_KEY_SQL} AS product_key FROM latest
WHERE variant_id NOT IN (SELECT variant_id FROM earliest)
"""

SKU_CROSSWALK_SQL = f"""
WITH latest AS (SELECT DISTINCT variant_id, variant_sku FROM shop_variants
                WHERE pulled_at = (SELECT max(pulled_at) FROM shop_variants)),
erp AS (SELECT * FROM (SELECT *, trim(code, '{_SPACES}') AS k,
                       row_number() OVER (PARTITION BY trim(code, '{_SPACES}') ORDER BY id DESC) AS rn
                       FROM erp_products WHERE code IS NOT NULL) WHERE rn = 1)
SELECT v.variant_id, v.variant_sku, e.id AS odoo_id,
       TRY_CAST(nullif(regexp_extract(e.product_tmpl_id, '^\\[\\s*(-?\\d+)\\s*[,\\]]', 1), '')
                AS BIGINT) AS odoo_parent_id,
       e.name AS odoo_name, e.default_code AS odoo_default_code, e.code AS odoo_code,
       e.barcode AS odoo_barcode, e.is_product_variant AS odoo_is_variant
FROM latest v LEFT JOIN erp e ON trim(v.variant_sku, '{_SPACES}') = e.k
"""

MATCHED_SAMPLE_SQL = f"""
SELECT * FROM ({SKU_CROSSWALK_SQL}) WHERE odoo_id IS NOT NULL ORDER BY variant_id LIMIT 10
"""
