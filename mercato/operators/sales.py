"""Sales ledger operators: header-line join, unions, dedup, date checks and SKU matrices."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import day_text, iso_week, parse_wallclock
from mercato.functions.text import strip_unicode
from mercato.schemas import LEDGER, LEDGER_NAMES, QTY

WEEKS = list(range(1, 54))
MONTHS = list(range(1, 13))


def conform(df: DataFrame, schema=LEDGER) -> DataFrame:
    """Select the schema's columns in order and type; absent columns become typed nulls."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def sales_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The 18-column ledger: every header paired with each of its lines.

    An inner equi-join on docnumber = sale_order (null never matches); header totals
    repeat on each line and the document type of this ERP is always 'Factura'.
    """
    joined = orders.join(lines, orders["docnumber"] == lines["sale_order"], "inner")
    return joined.select(
        orders["salesInvoiceId"], F.lit("Factura").alias("doctype_name"),
        orders["docnumber"], orders["customer_customerid"], orders["customer_name"],
        orders["customer_vatid"], orders["salesman_name"],
        F.lit(None).cast("string").alias("term_name"),
        F.lit(None).cast("string").alias("warehouse_name"),
        orders["totals_net"], orders["totals_vat"], orders["total_total"],
        lines["items_product_description"], lines["items_product_sku"],
        lines["items_quantity"], lines["items_unitPrice"], orders["issuedDate"],
        orders["sales_channel"])


def dated_units(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(sku, day, quantity) of every invoice line with a SKU and a date that parses.

    Each invoice counts once, and SKUs lose their outer white space.
    """
    headers = orders.dropDuplicates(["salesInvoiceId"]).select(
        "docnumber", F.to_date(parse_wallclock(F.col("issuedDate"))).alias("day")).where("day is not null")
    return (headers.join(lines, F.col("docnumber") == F.col("sale_order"))
            .select(strip_unicode(F.col("items_product_sku")).alias("sku"), "day",
                    F.col("items_quantity").alias("quantity")).where("sku <> ''"))


def union_sources(*frames: DataFrame, schema=LEDGER) -> DataFrame:
    """Bag union by column name into one schema; absent columns are null; no dedup."""
    out = None
    for df in frames:
        df = conform(df, schema)
        out = df if out is None else out.unionByName(df)
    return out


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates; nulls are equal to nulls."""
    return df.dropDuplicates()


def with_issued_ts(df: DataFrame, column: str = "issuedDate",
                   out: str = "issued_ts") -> DataFrame:
    return df.withColumn(out, parse_wallclock(F.col(column)))


def quarantine_dates(df: DataFrame, column: str = "issuedDate") -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose date text parses and those that do not."""
    parsed = with_issued_ts(df, column)
    return (parsed.filter(F.col("issued_ts").isNotNull()),
            parsed.filter(F.col("issued_ts").isNull()).drop("issued_ts"))


def calendar_parts(df: DataFrame, ts: str = "issued_ts") -> DataFrame:
    """Calendar year, month, ISO week (paired with the calendar year) and day text."""
    t = F.col(ts)
    return df.withColumns({
        "year": F.year(t), "month": F.month(t), "week": iso_week(t), "day": day_text(t)})


def _sku_periods(lines: DataFrame, sku: str, quantity: str) -> DataFrame:
    """Quantity per (sku, year, month, week), the shared pre-aggregate of both matrices.

    Lines with a null SKU or an unparsable date drop out.  Aggregating here first keeps
    hot SKUs cheap: each map task combines its rows before the shuffle.
    """
    dated = calendar_parts(with_issued_ts(lines.select(sku, quantity, "issuedDate")))
    return (dated.filter(F.col(sku).isNotNull() & F.col("issued_ts").isNotNull())
            .groupBy(sku, "year", "month", "week")
            .agg(F.sum(quantity).alias("quantity")))


def _matrix(periods: DataFrame, sku: str, period: str, values: Iterable[int]) -> DataFrame:
    values = list(values)
    wide = (periods.groupBy(sku, "year").pivot(period, values)
            .agg(F.sum("quantity")))
    zero = F.lit(0).cast(QTY)
    return wide.select(sku, F.col("year").cast("int").alias("year"), *[
        F.coalesce(F.col(f"`{v}`").cast(QTY), zero).alias(str(v)) for v in values])


def weekly_sales_by_sku(lines: DataFrame, weeks: Iterable[int] | None = WEEKS,
                        sku: str = "items_product_sku",
                        quantity: str = "items_quantity") -> DataFrame:
    """Quantity per SKU and calendar year, one zero-filled column per ISO week.

    Passing ``weeks=None`` discovers the observed weeks, at the cost of one extra job.
    """
    periods = _sku_periods(lines, sku, quantity)
    if weeks is None:
        weeks = observed_periods(periods, "week")
    return _matrix(periods, sku, "week", weeks)


def monthly_sales_by_sku(lines: DataFrame, months: Iterable[int] | None = MONTHS,
                         sku: str = "items_product_sku",
                         quantity: str = "items_quantity") -> DataFrame:
    """Quantity per SKU and calendar year, one zero-filled column per month."""
    periods = _sku_periods(lines, sku, quantity)
    if months is None:
        months = observed_periods(periods, "month")
    return _matrix(periods, sku, "month", months)


def observed_periods(periods: DataFrame, period: str) -> list[int]:
    """The distinct period numbers present (at most 53), for discovered pivot columns."""
    return sorted(r[0] for r in periods.select(period).distinct().collect())


def long_from_periods(periods: DataFrame, sku: str = "items_product_sku") -> DataFrame:
    def grain(name: str) -> DataFrame:
        return (periods.groupBy(sku, "year", F.col(name).alias("period"))
                .agg(F.sum("quantity").cast(QTY).alias("quantity"))
                .select(sku, F.col("year").cast("int").alias("year"),
                        F.lit(name).alias("grain"), F.col("period").cast("int").alias("period"),
                        "quantity"))
    return grain("week").unionByName(grain("month"))


def matrices_from_periods(periods: DataFrame, sku: str = "items_product_sku"
                          ) -> tuple[DataFrame, DataFrame]:
    """Weekly and monthly matrices with one column per observed period."""
    weeks = observed_periods(periods, "week")
    months = observed_periods(periods, "month")
    return _matrix(periods, sku, "week", weeks), _matrix(periods, sku, "month", months)


def with_day_text(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose date parses, with issuedDate rewritten as yyyy-MM-dd."""
    ts = parse_wallclock(F.col("issuedDate"))
    return (ledger.withColumn("_ts", ts).filter(F.col("_ts").isNotNull())
            .withColumn("issuedDate", day_text(F.col("_ts"))).drop("_ts"))


def distinct_sales_lines(orders: DataFrame, lines: DataFrame, tasks: int) -> DataFrame:
    """Distinct rows of :func:`sales_lines` whose date parses, dated as yyyy-MM-dd.

    A ledger row holds all columns of its header and its line, so distinct headers and
    distinct lines give distinct rows.  Both sides are dealt to ``tasks`` tasks by document
    once, before the headers are repeated on their lines, and that serves the join too.
    """
    return sales_lines(dedup_rows(with_day_text(orders).repartition(tasks, "docnumber")),
                       dedup_rows(lines.repartition(tasks, "sale_order")))


def refresh_history(stored: DataFrame, feed: DataFrame, key: str = "salesInvoiceId",
                    full: bool = False) -> DataFrame:
    """Deduplicated stored history plus feed rows of documents not stored yet.

    With ``full`` the whole feed is deduplicated and replaces the history.
    """
    if full:
        return dedup_rows(feed)
    new_docs = feed.join(stored.select(key).distinct(), key, "left_anti")
    return dedup_rows(stored).unionByName(conform(new_docs, stored.schema))


def monthly_sales_by_channel(ledger: DataFrame) -> DataFrame:
    """Quantity, revenue and distinct documents per (year, month, sales_channel)."""
    ts = parse_wallclock(F.col("issuedDate"))
    dated = (ledger.select("docnumber", "items_quantity", "items_unitPrice", "sales_channel",
                           ts.alias("ts"))
             .filter(F.col("ts").isNotNull()))
    per_doc = (dated.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month"),
                             "sales_channel", "docnumber")
               .agg(F.sum("items_quantity").alias("q"),
                    F.sum(F.col("items_quantity") * F.col("items_unitPrice")).alias("r")))
    return (per_doc.groupBy("year", "month", "sales_channel")
            .agg(F.sum("q").cast(QTY).alias("quantity"),
                 F.sum("r").cast("decimal(38,6)").alias("revenue"),
                 F.count("docnumber").alias("documents"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "sales_channel",
                    "quantity", "revenue", "documents"))
