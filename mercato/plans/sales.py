"""Sales jobs: the ERP ledger, the unified ledger, incremental loads and SKU matrices."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.dates import PARSED_TS_SQL, UNICODE_SPACES_SQL, parse_wallclock
from mercato.functions.text import strip_unicode
from mercato.operators import sales as ops
from mercato.operators.reconcile import compare_documents
from mercato.schemas import LEDGER_NAMES, QTY, TABLES
from mercato.session import materialize, new_run_dir, path_exists
from mercato.sources.tables import read_table
from mercato.streaming import ingest

log = logging.getLogger(__name__)

LEDGER_HEADER_COLUMNS = ["salesInvoiceId", "docnumber", "customer_customerid", "customer_name",
                         "customer_vatid", "salesman_name", "totals_net", "totals_vat",
                         "total_total", "issuedDate", "sales_channel"]
LEDGER_LINE_COLUMNS = ["sale_order", "items_product_description", "items_product_sku",
                       "items_quantity", "items_unitPrice"]

LEGACY_CUTOFF = "2022-01-01"
INCREMENTAL_CUTOFF = "2024-07-01"
INCREMENTAL_AS_OF = "2024-12-31"

#: Lines that one task joins, to their headers or to each other, so that its memory doesn't grow with the tables.
LINES_PER_TASK = 200_000


def _erp_ledger(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "erp_orders", LEDGER_HEADER_COLUMNS)
    lines = read_table(spark, root, "erp_order_lines", LEDGER_LINE_COLUMNS)
    return ops.sales_lines(orders, lines)


def _legacy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_invoice_lines")


def erp_sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The current ERP's headers joined to their lines, as the 18-column ledger."""
    return _erp_ledger(spark, root)


def erp_sales_full_load(spark: SparkSession, root: str) -> DataFrame:
    """Full load: write the ERP ledger as a full refresh and report the counts.

    Inputs and output are counted from their Parquet footers.
    """
    out = new_run_dir(spark, "erp_sales_full_load")
    _erp_ledger(spark, root).write.mode("overwrite").parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    log.info("erp_sales_full_load headers=%d lines=%d ledger=%d",
             read_table(spark, root, "erp_orders").count(),
             read_table(spark, root, "erp_order_lines").count(), ledger.count())
    return ledger


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Both ERPs' sales lines in one bag, no dedup."""
    return ops.union_sources(_legacy(spark, root), _erp_ledger(spark, root))


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedup_rows(_legacy(spark, root))


def unified_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated legacy lines plus the current ERP's ledger, aligned by name."""
    return ops.union_sources(ops.dedup_rows(_legacy(spark, root)), _erp_ledger(spark, root))


def sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the unified ledger and report the row counts of both ERPs' lines and of it."""
    out = new_run_dir(spark, "sales_ledger")
    unified_ledger(spark, root).write.mode("overwrite").parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    log.info("sales_ledger legacy=%d erp=%d ledger=%d", _legacy(spark, root).count(),
             read_table(spark, root, "erp_order_lines").count(), ledger.count())
    return ledger


def legacy_sales_refresh(spark: SparkSession, root: str, cutoff: str = LEGACY_CUTOFF,
                         full: bool = False) -> DataFrame:
    """Refresh the legacy line history from its feed and write the new history.

    The stored history is the lines issued before ``cutoff``; the feed is every line.
    """
    feed = _legacy(spark, root)
    stored = feed.filter(F.col("issuedDate") < F.lit(cutoff))
    refreshed = ops.refresh_history(stored, feed, "salesInvoiceId", full=full)
    out = new_run_dir(spark, "legacy_sales_refresh")
    refreshed.write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def tasks_for(*stored: DataFrame) -> int:
    """Tasks for the rows of stored tables, which are counted from the files' footers."""
    rows = sum(table.count() for table in stored)
    return max(stored[0].sparkSession.sparkContext.defaultParallelism, -(-rows // LINES_PER_TASK))


def _distinct_ledger(spark: SparkSession, root: str, headers: DataFrame) -> DataFrame:
    """The ledger's distinct rows whose date parses, dated as yyyy-MM-dd."""
    lines = read_table(spark, root, "erp_order_lines", LEDGER_LINE_COLUMNS)
    return ops.distinct_sales_lines(headers.select(*LEDGER_HEADER_COLUMNS), lines, tasks_for(lines))


def _append_documents(spark: SparkSession, root: str, headers: DataFrame, target: str) -> None:
    """Join headers to their lines and append them, once each, to a history by month."""
    (_distinct_ledger(spark, root, headers)
     .withColumn("issued_month", F.substring("issuedDate", 1, 7))
     .hint("rebalance", "issued_month")  # few files per month, also for a large one
     .write.mode("append").partitionBy("issued_month").parquet(target))


def _sales_history(spark: SparkSession, root: str, target: str) -> DataFrame:
    schema = _erp_ledger(spark, root).schema.add("issued_month", "string")
    return spark.read.schema(schema).parquet(target)


def append_new_sales(spark: SparkSession, root: str, target: str, as_of: str) -> None:
    """Append the documents dated after the stored history's latest date, through ``as_of``.

    Only the history's last month is read, only new headers are joined, and stored files
    stay as they are.  An empty or missing history takes everything through ``as_of``.
    """
    latest = None
    if path_exists(spark, target):
        stored = _sales_history(spark, root, target)
        month = stored.select(F.max("issued_month")).first()[0]
        latest = stored.where(F.col("issued_month") == month).select(F.max("issuedDate")).first()[0]
    headers = ops.with_issued_ts(read_table(spark, root, "erp_orders", LEDGER_HEADER_COLUMNS))
    day = F.to_date("issued_ts")
    new = headers.where(day <= F.to_date(F.lit(as_of)))
    if latest:
        new = new.where(day > F.to_date(F.lit(latest)))
    _append_documents(spark, root, new, target)


def sales_incremental_load(spark: SparkSession, root: str, cutoff: str = INCREMENTAL_CUTOFF,
                           as_of: str = INCREMENTAL_AS_OF, target: str | None = None) -> DataFrame:
    """Daily incremental load of the ERP ledger into a history partitioned by month.

    With a ``target`` the load continues the history stored there.  Without one it starts a
    fresh one with the documents that had arrived by ``cutoff``: those up to the last
    salesInvoiceId dated before it.
    """
    if target is None:
        target = f"{new_run_dir(spark, 'sales_incremental_load')}/history"
        headers = ops.with_issued_ts(read_table(spark, root, "erp_orders", LEDGER_HEADER_COLUMNS))
        last = (headers.where(F.col("issued_ts") < F.to_timestamp_ntz(F.lit(cutoff)))
                .select(F.max("salesInvoiceId")).first()[0])
        if last is not None:
            _append_documents(spark, root, headers.where(F.col("salesInvoiceId") <= last), target)
    before = _sales_history(spark, root, target).count() if path_exists(spark, target) else 0
    append_new_sales(spark, root, target, as_of)
    history = _sales_history(spark, root, target).select(*LEDGER_NAMES)
    log.info("sales_incremental_load before=%d after=%d", before, history.count())
    return history


def repair_sales_history(spark: SparkSession, root: str, target: str, as_of: str = INCREMENTAL_AS_OF) -> DataFrame:
    """Whole job: make the sales history stored at ``target`` equal to the ERP again, and
    return what was wrong: one row per document that is missing, changed or repeated.

    Counts rows dated through ``as_of``.  Only months with findings are rewritten, and in
    them documents without a finding keep their rows.  The repaired history is checked
    again; a month that would be left without any rows can't be repaired and fails that check.
    """
    through = F.col("issuedDate") <= F.lit(as_of)
    headers = read_table(spark, root, "erp_orders", LEDGER_HEADER_COLUMNS)
    feed = materialize(_distinct_ledger(spark, root, headers).where(through), "ledger_feed")
    stored = _sales_history(spark, root, target)
    compare = lambda: compare_documents(
        feed, _sales_history(spark, root, target).where(through).select(*LEDGER_NAMES), "salesInvoiceId", "issuedDate")
    findings = materialize(compare(), "findings")

    month = F.substring("issuedDate", 1, 7)
    fed = feed.withColumn("issued_month", month)
    wrong = findings.select("salesInvoiceId")
    months = materialize(fed.select("salesInvoiceId", "issued_month").unionByName(stored.select("salesInvoiceId", "issued_month"))
                         .join(wrong, "salesInvoiceId", "left_semi").select("issued_month").distinct(), "wrong_months")
    right = stored.join(months, "issued_month", "left_semi")
    right = right.where(through).join(wrong, "salesInvoiceId", "left_anti").unionByName(right.where(~through))
    repaired = materialize(right.unionByName(fed.join(wrong, "salesInvoiceId", "left_semi")), "repaired")
    (repaired.hint("rebalance", "issued_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("issued_month").parquet(target))

    left = compare().count()
    log.info("repair_sales_history %s left=%d", dict(findings.groupBy("finding").count().collect()), left)
    if left:
        raise RuntimeError(f"{left} documents still differ from the ERP")
    return findings.select("salesInvoiceId", F.to_date("issuedDate").alias("date"), "finding", "feed_rows", "stored_rows")


def quarantine_dates(spark: SparkSession, root: str) -> DataFrame:
    headers = read_table(spark, root, "erp_orders", ["salesInvoiceId", "docnumber", "issuedDate"])
    _, bad = ops.quarantine_dates(headers)
    return bad


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    headers = read_table(spark, root, "erp_orders", ["salesInvoiceId", "issuedDate"])
    good, _ = ops.quarantine_dates(headers)
    return ops.calendar_parts(good).select(
        "salesInvoiceId", "issued_ts", F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("week").cast("int"), "day")


def _sku_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_invoice_lines",
                      ["items_product_sku", "items_quantity", "issuedDate"])


def weekly_sales_by_sku(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekly_sales_by_sku(_sku_lines(spark, root))


def monthly_sales_by_sku(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_sales_by_sku(_sku_lines(spark, root))


def sku_sales_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: quarantine bad dates, write both matrices, return their long form.

    The (sku, year, month, week) pre-aggregate is computed once and checkpointed; both
    matrices, with one column per observed period, and the long form come from it.
    """
    out = new_run_dir(spark, "sku_sales_matrices")
    lines = _sku_lines(spark, root)
    _, bad = ops.quarantine_dates(lines)
    bad.write.mode("overwrite").parquet(f"{out}/unparsed_dates")
    periods = materialize(ops._sku_periods(lines, "items_product_sku", "items_quantity"),
                          "sku_periods")
    weekly, monthly = ops.matrices_from_periods(periods)
    weekly.write.mode("overwrite").parquet(f"{out}/weekly")
    monthly.write.mode("overwrite").parquet(f"{out}/monthly")
    ops.long_from_periods(periods).write.mode("overwrite").parquet(f"{out}/long")
    log.info("sku_sales_matrices unparsed=%d", spark.read.parquet(f"{out}/unparsed_dates").count())
    return spark.read.parquet(f"{out}/long")


def weekly_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU's weekly units over both ERPs beside those of the same week a year earlier.

    Weeks start on Monday and belong to their ISO year, so the days around New Year stay in
    one week; the week a year earlier began 364 days before.  A SKU has a row for each week
    in which it sold or had sold a year before, up to the last week with sales.
    """
    day = F.to_date(parse_wallclock(F.col("issuedDate")))
    weekly = (unified_ledger(spark, root)
              .select(strip_unicode(F.col("items_product_sku")).alias("sku"),
                      F.to_date(F.date_trunc("week", day)).alias("week_start"), "items_quantity")
              .where("sku <> '' and week_start is not null").groupBy("sku", "week_start")
              .agg(F.coalesce(F.sum("items_quantity"), F.lit(0)).cast(QTY).alias("units")))
    weekly = materialize(weekly, "weekly_units")
    zero = F.lit(0).cast(QTY)
    later = weekly.select("sku", F.date_add("week_start", 364).alias("week_start"), zero.alias("units"),
                          F.col("units").alias("units_before"))
    last = weekly.select(F.max("week_start")).scalar()
    pairs = (weekly.withColumn("units_before", zero).unionByName(later.where(F.col("week_start") <= last))
             .groupBy("sku", "week_start")
             .agg(F.sum("units").cast(QTY).alias("units"), F.sum("units_before").cast(QTY).alias("units_before")))
    before = F.col("units_before").cast("double")
    return pairs.select(
        "sku", "week_start", F.year(F.date_add("week_start", 3)).alias("iso_year"), F.weekofyear("week_start").alias("week"),
        "units", "units_before",
        F.when(before > 0, (F.col("units") - F.col("units_before")).cast("double") / before).alias("growth"))


def monthly_sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_sales_by_channel(unified_ledger(spark, root))


def erp_lines_stream_ledger(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Stream landed invoice lines, join the static headers, append to the ledger.

    ``run`` holds the ledger and the stream's checkpoint; a later call with the same one
    adds only lines that landed since.  The default is a fresh folder.
    """
    run = run or new_run_dir(spark, "erp_lines_stream_ledger")
    headers = read_table(spark, root, "erp_orders", LEDGER_HEADER_COLUMNS)
    ingest.ingest_ledger_lines(spark, ingest.landed_table(root, "erp_order_lines"), headers,
                               f"{run}/ledger", f"{run}/checkpoint", TABLES["erp_order_lines"])
    return spark.read.parquet(f"{run}/ledger").select(*LEDGER_NAMES)


def bought_together(spark: SparkSession, root: str, most: int = 5) -> DataFrame:
    """For each SKU, the ``most`` other SKUs that share the most ERP documents with it.

    A SKU counts once per document.  Pairs form only within documents, in tasks of a bounded
    number of lines; each is counted once and then stands for both of its SKUs.
    """
    lines = read_table(spark, root, "erp_order_lines", ["sale_order", "items_product_sku", "items_quantity"])
    held = materialize(
        lines.where("items_quantity > 0").select("sale_order", strip_unicode(F.col("items_product_sku")).alias("sku"))
        .where("sku <> ''").distinct(), "document_skus")
    dealt = held.repartition(tasks_for(held), "sale_order")
    counts = (dealt.join(dealt.withColumnRenamed("sku", "other_sku"), "sale_order").where("sku < other_sku")
              .groupBy("sku", "other_sku").agg(F.count(F.lit(1)).alias("documents")))
    pair = lambda sku, other: F.struct(F.col(sku).alias("sku"), F.col(other).alias("other_sku"), "documents")
    pairs = counts.select(F.inline(F.array(pair("sku", "other_sku"), pair("other_sku", "sku"))))
    best = Window.partitionBy("sku").orderBy(F.col("documents").desc(), "other_sku")
    return (pairs.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most)
            .join(held.groupBy("sku").agg(F.count(F.lit(1)).alias("all")), "sku")
            .select("sku", "position", "other_sku", "documents", (F.col("documents") / F.col("all")).alias("share")))


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return.
_TS = PARSED_TS_SQL.format(col="issuedDate")

ERP_LEDGER_SQL = """
SELECT o.salesInvoiceId, 'Factura' AS doctype_name, o.docnumber, o.customer_customerid,
       o.customer_name, o.customer_vatid, o.salesman_name, CAST(NULL AS VARCHAR) AS term_name,
       CAST(NULL AS VARCHAR) AS warehouse_name, o.totals_net, o.totals_vat, o.total_total,
       l.items_product_description, l.items_product_sku, l.items_quantity, l.items_unitPrice,
       o.issuedDate, o.sales_channel
FROM erp_orders o JOIN erp_order_lines l ON l.sale_order = o.docnumber
"""

UNIFIED_LEDGER_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM legacy_invoice_lines)
UNION ALL BY NAME ({ERP_LEDGER_SQL})
"""

UNION_SOURCES_SQL = f"SELECT * FROM legacy_invoice_lines UNION ALL BY NAME ({ERP_LEDGER_SQL})"

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM legacy_invoice_lines"

LEGACY_REFRESH_SQL = f"""
SELECT DISTINCT * FROM legacy_invoice_lines WHERE issuedDate < '{LEGACY_CUTOFF}'
UNION ALL
SELECT * FROM legacy_invoice_lines f WHERE f.salesInvoiceId NOT IN
  (SELECT salesInvoiceId FROM legacy_invoice_lines WHERE issuedDate < '{LEGACY_CUTOFF}')
"""

QUARANTINE_DATES_SQL = f"""
SELECT salesInvoiceId, docnumber, issuedDate FROM erp_orders WHERE {_TS} IS NULL
"""

CALENDAR_PARTS_SQL = f"""
SELECT salesInvoiceId, ts AS issued_ts, CAST(year(ts) AS INT) AS year,
       CAST(month(ts) AS INT) AS month, CAST(weekofyear(ts) AS INT) AS week,
       strftime(ts, '%Y-%m-%d') AS day
FROM (SELECT salesInvoiceId, {_TS} AS ts FROM erp_orders) WHERE ts IS NOT NULL
"""

SKU_SALES_LONG_SQL = f"""
WITH d AS (SELECT items_product_sku, items_quantity, {_TS} AS ts FROM legacy_invoice_lines),
k AS (SELECT items_product_sku, CAST(year(ts) AS INT) AS year, CAST(weekofyear(ts) AS INT) AS w,
             CAST(month(ts) AS INT) AS m, items_quantity
      FROM d WHERE ts IS NOT NULL AND items_product_sku IS NOT NULL)
SELECT items_product_sku, year, 'week' AS grain, w AS period,
       CAST(sum(items_quantity) AS DECIMAL(18,4)) AS quantity FROM k GROUP BY ALL
UNION ALL
SELECT items_product_sku, year, 'month', m, CAST(sum(items_quantity) AS DECIMAL(18,4))
FROM k GROUP BY items_product_sku, year, m
"""

MONTHLY_SALES_BY_CHANNEL_SQL = f"""
WITH u AS ({UNIFIED_LEDGER_SQL}),
d AS (SELECT *, {_TS} AS ts FROM u)
SELECT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month, sales_channel,
       CAST(sum(items_quantity) AS DECIMAL(18,4)) AS quantity,
       CAST(sum(items_quantity * items_unitPrice) AS DECIMAL(38,6)) AS revenue,
       count(DISTINCT docnumber) AS documents
FROM d WHERE ts IS NOT NULL GROUP BY ALL
"""

SALES_INCREMENTAL_LOAD_SQL = f"""
WITH h AS (SELECT *, {_TS} AS ts FROM erp_orders),
k AS (SELECT max(salesInvoiceId) AS k FROM h
      WHERE ts IS NOT NULL AND ts < TIMESTAMP '{INCREMENTAL_CUTOFF}'),
led AS (SELECT * REPLACE (strftime({_TS}, '%Y-%m-%d') AS issuedDate) FROM ({ERP_LEDGER_SQL})
        WHERE {_TS} IS NOT NULL),
hist AS (SELECT * FROM led WHERE salesInvoiceId <= (SELECT k FROM k)),
hw AS (SELECT max(CAST(issuedDate AS DATE)) AS h FROM hist),
added AS (SELECT * FROM led WHERE salesInvoiceId > (SELECT k FROM k)
          AND CAST(issuedDate AS DATE) > (SELECT h FROM hw)
          AND CAST(issuedDate AS DATE) <= DATE '{INCREMENTAL_AS_OF}')
SELECT DISTINCT * FROM (SELECT * FROM hist UNION ALL SELECT * FROM added)
"""

_SPACES = "".join(map(chr, [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]))
BOUGHT_TOGETHER_SQL = f"""
WITH d AS (SELECT DISTINCT sale_order, trim(items_product_sku, '{_SPACES}') AS sku
           FROM erp_order_lines WHERE items_quantity > 0),
k AS (SELECT * FROM d WHERE sku <> ''),
p AS (SELECT a.sku, b.sku AS other_sku, count(*) AS documents
      FROM k a JOIN k b ON a.sale_order = b.sale_order AND a.sku <> b.sku GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY documents DESC, other_sku) AS position FROM p)
SELECT sku, CAST(position AS INT) AS position, other_sku, documents,
       documents / (SELECT count(*) FROM k WHERE k.sku = r.sku) AS share FROM r WHERE position <= 5
"""

WEEKLY_SALES_GROWTH_SQL = f"""
WITH l AS (SELECT trim(items_product_sku, {UNICODE_SPACES_SQL}) AS sku,
                  CAST(date_trunc('week', {_TS}) AS DATE) AS week_start, items_quantity
           FROM ({UNIFIED_LEDGER_SQL})),
w AS (SELECT sku, week_start, coalesce(sum(items_quantity), 0) AS units
      FROM l WHERE sku <> '' AND week_start IS NOT NULL GROUP BY sku, week_start),
k AS (SELECT sku, week_start FROM w UNION SELECT sku, week_start + 364 FROM w),
j AS (SELECT k.sku, k.week_start, coalesce(a.units, 0) AS units, coalesce(b.units, 0) AS units_before
      FROM k LEFT JOIN w a ON a.sku = k.sku AND a.week_start = k.week_start
      LEFT JOIN w b ON b.sku = k.sku AND b.week_start = k.week_start - 364
      WHERE k.week_start <= (SELECT max(week_start) FROM w))
SELECT sku, week_start, CAST(isoyear(week_start) AS INT) AS iso_year, CAST(week(week_start) AS INT) AS week,
       CAST(units AS DECIMAL(18,4)) AS units, CAST(units_before AS DECIMAL(18,4)) AS units_before,
       CASE WHEN units_before > 0 THEN CAST(units - units_before AS DOUBLE) / CAST(units_before AS DOUBLE) END AS growth
FROM j
"""
