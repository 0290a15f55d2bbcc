"""Catalog operators: product keys, change detection, keyed upsert and the ERP crosswalk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.relations import relation_id
from mercato.functions.text import blank_as_null, html_to_text, strip_unicode
from mercato.schemas import CATALOG_COLUMNS, CROSSWALK_COLUMNS

# Variant fields whose change makes a catalog row "changed" (stock alone never does).
TRACKED = ["title", "variant_title", "status", "variant_price", "variant_compare_at_price",
           "variant_sku", "tags", "vendor", "product_type", "body_html"]
# Fields a change overwrites; every other stored field is kept.
UPDATED_ON_CHANGE = TRACKED + ["updated_at", "variant_inventory_quantity", "product_key"]

# Variant titles that stand for "no variant" and are left out of the product key.
PLACEHOLDER_VARIANT_TITLES = ["nan", "None", "Default Title"]

NEW, CHANGED, UNCHANGED, ABSENT = "new", "changed", "unchanged", "absent"


def versions(variants: DataFrame, tracked: list[str] | None = None) -> DataFrame:
    """One row per run of consecutive pulls in which a variant exists and no tracked field changes.

    ``variants`` has one row per variant and pull.  ``valid_to`` is the first pull after the
    run; ``ended`` says whether the variant had changed there or was missing.
    """
    # One row per pull, and pulls are as few as runs of the shop extract.
    pulls = variants.select("pulled_at").distinct().withColumn(
        "_pull", F.row_number().over(Window.orderBy("pulled_at")))
    state = F.sha2(F.to_json(F.struct(*(_compare_text(F.col(c), c == "body_html").alias(c)
                                        for c in tracked or TRACKED))), 256)
    in_time = Window.partitionBy("variant_id").orderBy("_pull")
    kept = ["title", "variant_title", "variant_sku", "status", "variant_price", "variant_compare_at_price"]
    same = (F.lag("_pull").over(in_time) == F.col("_pull") - 1) & (F.lag("_state").over(in_time) == F.col("_state"))
    runs = (variants.withColumn("_state", state).join(pulls, "pulled_at")
            .withColumns({"_new": (~F.coalesce(same, F.lit(False))).cast("int"), "_next": F.lead("_pull").over(in_time)})
            .withColumn("_run", F.sum("_new").over(in_time))
            .groupBy("variant_id", "_run")
            .agg(F.min_by(F.struct("pulled_at", *kept), "_pull").alias("first"), F.max("_pull").alias("_last"),
                 F.max_by("_next", "_pull").alias("_next")))
    after = pulls.select((F.col("_pull") - 1).alias("_last"), F.col("pulled_at").alias("valid_to"))
    return runs.join(after, "_last", "left").select(
        "variant_id", F.col("first.pulled_at").alias("valid_from"), "valid_to",
        F.when(F.col("valid_to").isNotNull(), F.when(F.col("_next") == F.col("_last") + 1, "changed").otherwise("missing"))
        .alias("ended"), *(F.col(f"first.{c}").alias(c) for c in kept))


def product_key(title: Column, variant_title: Column,
                placeholders: list[str] = PLACEHOLDER_VARIANT_TITLES) -> Column:
    """'title - variant_title', or the title alone for a null or placeholder variant."""
    plain = variant_title.isNull() | variant_title.isin(*placeholders)
    return (F.when(title.isNull(), F.lit(None).cast("string"))
            .when(plain, title)
            .otherwise(F.concat(title, F.lit(" - "), variant_title)))


def with_product_key(df: DataFrame) -> DataFrame:
    return df.withColumn("product_key", product_key(F.col("title"), F.col("variant_title")))


def pull_at(variants: DataFrame, which: str = "latest") -> DataFrame:
    """The rows of the earliest or latest pull, one per variant (copies collapse)."""
    pick = F.max if which == "latest" else F.min
    moment = variants.select(pick("pulled_at")).scalar()
    return variants.filter(F.col("pulled_at") == moment).dropDuplicates(["variant_id"])


def _compare_text(c: Column, html: bool) -> Column:
    return blank_as_null(html_to_text(c) if html else c)


def change_test(incoming: str, stored: str, tracked: list[str] = TRACKED,
                html_columns: tuple[str, ...] = ("body_html",)) -> Column:
    """True when any tracked field differs as text; null, '', 'nan' and 'None' are equal.

    ``incoming`` and ``stored`` are the aliases of the two sides of a join.
    """
    tests = [~_compare_text(F.col(f"{incoming}.{c}"), c in html_columns)
             .eqNullSafe(_compare_text(F.col(f"{stored}.{c}"), c in html_columns))
             for c in tracked]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def classify_changes(incoming: DataFrame, stored: DataFrame, key: str = "variant_id",
                     tracked: list[str] = TRACKED,
                     html_columns: tuple[str, ...] = ("body_html",)) -> DataFrame:
    """Full outer join by key, tagging each key new, changed, unchanged or absent.

    Both sides keep their columns under the aliases ``i`` and ``s``.
    """
    joined = incoming.alias("i").join(stored.alias("s"),
                                      F.col(f"i.{key}") == F.col(f"s.{key}"), "full_outer")
    status = (F.when(F.col(f"s.{key}").isNull(), F.lit(NEW))
              .when(F.col(f"i.{key}").isNull(), F.lit(ABSENT))
              .when(change_test("i", "s", tracked, html_columns), F.lit(CHANGED))
              .otherwise(F.lit(UNCHANGED)))
    return joined.withColumn("_status", status)


def new_rows(incoming: DataFrame, stored: DataFrame, key: str = "variant_id") -> DataFrame:
    """Incoming rows whose key is not stored yet."""
    return incoming.join(stored.select(key), key, "left_anti")


def changed_rows(incoming: DataFrame, stored: DataFrame, key: str = "variant_id",
                 tracked: list[str] = TRACKED,
                 html_columns: tuple[str, ...] = ("body_html",)) -> DataFrame:
    """Incoming rows of stored keys where any tracked field changed."""
    joined = incoming.alias("i").join(stored.alias("s"), key, "inner")
    return joined.filter(change_test("i", "s", tracked, html_columns)).select("i.*")


def needs_embedding(incoming: DataFrame, stored: DataFrame, key: str = "variant_id",
                    html_columns: tuple[str, ...] = ("body_html",)) -> DataFrame:
    """Incoming rows that are new or changed, with the reason in ``change``."""
    tagged = classify_changes(incoming, stored, key, html_columns=html_columns)
    return (tagged.filter(F.col("_status").isin(NEW, CHANGED))
            .select("i.*", F.col("_status").alias("change")))


def upsert_columns(tagged: DataFrame, columns: list[str], key: str = "variant_id",
                   set_columns: list[str] = UPDATED_ON_CHANGE,
                   incoming_columns: set[str] | None = None) -> list[Column]:
    """Merged values of a classified join: new rows take incoming values, changed rows
    the incoming ``set_columns``, everything else keeps what is stored."""
    inc = incoming_columns if incoming_columns is not None else set(columns)
    status = F.col("_status")
    cols = [F.coalesce(F.col(f"i.{key}"), F.col(f"s.{key}")).alias(key)]
    for c in columns:
        if c == key:
            continue
        stored_value = F.col(f"s.{c}")
        if c not in inc:
            cols.append(stored_value.alias(c))
            continue
        new_value = F.col(f"i.{c}")
        take_new = (status == NEW) | ((status == CHANGED) & F.lit(c in set_columns))
        cols.append(F.when(take_new, new_value).otherwise(stored_value).alias(c))
    return cols


def keyed_upsert(stored: DataFrame, incoming: DataFrame, key: str = "variant_id",
                 columns: list[str] = CATALOG_COLUMNS,
                 set_columns: list[str] = UPDATED_ON_CHANGE,
                 html_columns: tuple[str, ...] = ("body_html",)) -> DataFrame:
    """One row per key in either side: inserts new keys, overwrites ``set_columns`` of
    changed keys, keeps unchanged and absent keys as stored.  Nothing is deleted."""
    tagged = classify_changes(incoming, stored, key, html_columns=html_columns)
    return tagged.select(*upsert_columns(tagged, columns, key, set_columns,
                                         set(incoming.columns)))


def fold_pulls(stored: DataFrame | None, pulls: DataFrame) -> DataFrame:
    """The stored catalog after ``pulls``, however many, with what happened to each variant.

    Gives the same as upserting pull by pull.  A stored variant always equals, in its
    tracked fields, the last pull that had it; so a pull changes a variant exactly if it differs from the pull
    before, the stored row being the first.  Each variant takes the fields that a change
    overwrites from its last change, all others from its first row.  ``pulls`` has plain-text bodies
    and pulled_at; ``change`` is new, changed, unchanged, or absent if no pull has the variant.
    """
    rows = pulls.select(*CATALOG_COLUMNS, "pulled_at")
    if stored is not None:  # without a time, so before all pulls
        rows = rows.unionByName(stored.select(*CATALOG_COLUMNS), allowMissingColumns=True)
    in_time = Window.partitionBy("variant_id").orderBy(F.asc_nulls_first("pulled_at"))
    state = F.struct(*(blank_as_null(F.col(c)).alias(c) for c in TRACKED))
    steps = (rows.withColumns({"_step": F.row_number().over(in_time), "_same": state.eqNullSafe(F.lag(state).over(in_time))})
             .withColumn("_change", F.when((F.col("_step") == 1) | ~F.col("_same"), F.col("_step"))))
    kept = [c for c in CATALOG_COLUMNS if c not in UPDATED_ON_CHANGE and c != "variant_id"]
    folded = steps.groupBy("variant_id").agg(
        F.min_by(F.struct("pulled_at", *kept), "_step").alias("_first"),
        F.max_by(F.struct(*UPDATED_ON_CHANGE), "_change").alias("_last"),
        F.max("_change").alias("_changed_at"), F.max("_step").alias("_steps"))
    change = (F.when(F.col("_first.pulled_at").isNotNull(), NEW).when(F.col("_steps") == 1, ABSENT)
              .when(F.col("_changed_at") > 1, CHANGED).otherwise(UNCHANGED))
    return folded.select(*(F.col("variant_id") if c == "variant_id" else F.col(f"_{'first' if c in kept else 'last'}.{c}")
                           for c in CATALOG_COLUMNS), change.alias("change"))


def erp_matches(products: DataFrame) -> DataFrame:
    """One ERP product per trimmed code: the highest id wins; null codes never match."""
    keyed = products.withColumn("_code_key", strip_unicode(F.col("code"))) \
        .filter(F.col("_code_key").isNotNull())
    best = keyed.groupBy("_code_key").agg(F.max_by(F.struct(
        F.col("id").alias("odoo_id"),
        relation_id(F.col("product_tmpl_id"), 0).alias("odoo_parent_id"),
        F.col("name").alias("odoo_name"),
        F.col("default_code").alias("odoo_default_code"),
        F.col("code").alias("odoo_code"),
        F.col("barcode").alias("odoo_barcode"),
        F.col("is_product_variant").alias("odoo_is_variant")), F.col("id")).alias("_m"))
    return best.select("_code_key", "_m.*")


def sku_crosswalk(variants: DataFrame, products: DataFrame,
                  sku: str = "variant_sku") -> DataFrame:
    """Each variant with the seven ERP columns of its match by trimmed SKU (or nulls)."""
    matches = erp_matches(products)
    keyed = variants.withColumn("_code_key", strip_unicode(F.col(sku)))
    joined = keyed.join(matches, "_code_key", "left").drop("_code_key")
    return joined.select(*variants.columns,
                         *[F.col(c).cast(t).alias(c) for c, t in CROSSWALK_COLUMNS])


def erp_crosswalk_update(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Replace the stored ERP columns with fresh matches; unmatched rows get nulls."""
    stale = [c for c, _ in CROSSWALK_COLUMNS if c in catalog.columns]
    return sku_crosswalk(catalog.drop(*stale), products)


def matched_sample(crosswalk: DataFrame, n: int = 10, key: str = "variant_id") -> DataFrame:
    """The first ``n`` crosswalk rows, by key, that found an ERP match."""
    return crosswalk.filter(F.col("odoo_id").isNotNull()).orderBy(key).limit(n)


def reconciliation_counts(latest: DataFrame, earliest: DataFrame, products: DataFrame
                          ) -> DataFrame:
    """One row of counts that reconcile a sync: sides, matches, new and changed rows."""
    cross = sku_crosswalk(latest.select("variant_id", "variant_sku"), products)
    match_counts = cross.agg(
        F.count(F.lit(1)).alias("shop_rows"),
        F.count_if(F.col("odoo_id").isNotNull()).alias("matched_rows"),
        F.count_if(F.col("odoo_id").isNull()).alias("unmatched_rows"))
    change_counts = classify_changes(latest, earliest).agg(
        F.count_if(F.col("_status") == NEW).alias("new_rows"),
        F.count_if(F.col("_status") == CHANGED).alias("changed_rows"))
    erp_rows = products.select(F.count(F.lit(1))).scalar()
    return (match_counts
            .select("shop_rows", erp_rows.alias("erp_rows"), "matched_rows", "unmatched_rows",
                    change_counts.select("new_rows").scalar().alias("new_rows"),
                    change_counts.select("changed_rows").scalar().alias("changed_rows")))
