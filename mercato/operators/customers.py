"""Web-store customer segmentation: recency, frequency, value, ticket and interests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.labels import CATEGORY_RULES, NAME_RULES, label_flags, labels_array
from mercato.operators.ranking import ordered_running
from mercato.session import materialize

# The shop's own house account, whose orders are not customer behaviour.
HOUSE_EMAILS = ["ventas@tienda-ejemplo.example"]

# Recency buckets: the first whose window (in days before as_of) holds the latest
# purchase; older purchases get the last label.
RECENCY_BUCKETS: list[tuple[float, str]] = [
    (90, "3 meses"), (180, "6 meses"), (365, "12 meses"), (547.5, "18 meses"),
    (730, "24 meses"), (1095, "36 meses"), (1460, "48 meses"),
]
RECENCY_OLDEST = "más de 4 años"

PARETO_SHARE = 0.2


def valid_orders(orders: DataFrame, customers: DataFrame,
                 excluded_emails: list[str] = HOUSE_EMAILS) -> DataFrame:
    """Valid orders of known customers, without the excluded accounts (null emails stay)."""
    valid = orders.filter(F.col("valid") == 1)
    joined = valid.join(customers, "id_customer", "inner")
    return joined.filter(F.col("email").isNull() | ~F.col("email").isin(*excluded_emails))


def customer_order_lines(orders: DataFrame, customers: DataFrame,
                         carts: DataFrame) -> DataFrame:
    """One row per valid order line: order, customer and cart columns (inner joins)."""
    valid = orders.filter(F.col("valid") == 1)
    return (valid.join(customers, "id_customer", "inner")
            .join(carts, "id_order", "inner")
            .select("id_order", "id_customer", "date_add", "total_products", "firstname",
                    "lastname", "email", "product_name", "category_name"))


def valid_lines(orders: DataFrame, customers: DataFrame, carts: DataFrame,
                excluded_emails: list[str] = HOUSE_EMAILS) -> DataFrame:
    """Valid order lines without the excluded accounts; the base of every metric."""
    lines = customer_order_lines(orders, customers, carts)
    return lines.filter(F.col("email").isNull() | ~F.col("email").isin(*excluded_emails))


def purchase_moments(lines: DataFrame, entity: str = "id_customer", ts: str = "date_add") -> DataFrame:
    """(entity, ts, _lines, _gap): an entity's distinct timestamps, the lines at each, and
    the whole elapsed 24-hour periods since the one before, null for the first."""
    in_time = Window.partitionBy(entity).orderBy(ts)
    return (lines.groupBy(entity, ts).agg(F.count(F.lit(1)).alias("_lines"))
            .withColumn("_previous", F.lag(ts).over(in_time))
            .withColumn("_gap", F.expr(f"extract(DAY FROM `{ts}` - _previous)").cast("int"))
            .drop("_previous"))


def days_between_orders(lines: DataFrame, entity: str = "id_customer",
                        ts: str = "date_add", out: str = "days_between_orders",
                        tiebreak: tuple[str, ...] = ("id_order", "product_name",
                                                     "category_name"),
                        grain: str = "line") -> DataFrame:
    """Whole elapsed 24-hour periods since the entity's previous line in time order.

    The first line has null and lines sharing a timestamp get 0.  With ``grain='order'``
    each order counts once.  ``lines`` is read twice, so pass a stored table.
    """
    if grain == "order":
        lines = lines.dropDuplicates([entity, "id_order"])
    gaps = purchase_moments(lines, entity, ts).drop("_lines")
    together = Window.partitionBy(entity, ts).orderBy(*tiebreak)
    return (lines.withColumn("_turn", F.row_number().over(together)).join(gaps, [entity, ts])
            .withColumn(out, F.when(F.col("_turn") > 1, 0).otherwise(F.col("_gap")))
            .drop("_turn", "_gap"))


def _ts_literal(as_of: str, minus_days: float = 0.0):
    moment = datetime.fromisoformat(as_of) - timedelta(days=minus_days)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def recency_label(latest, as_of: str, buckets=RECENCY_BUCKETS, oldest=RECENCY_OLDEST):
    """The first bucket whose window before ``as_of`` holds ``latest``."""
    expr = None
    for days, label in buckets:
        test = latest >= _ts_literal(as_of, days)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(oldest))


def recency_bucket(lines: DataFrame, as_of: str, entity: str = "id_customer",
                   ts: str = "date_add") -> DataFrame:
    """Latest purchase per customer and its recency bucket."""
    latest = lines.groupBy(entity).agg(F.max(ts).alias("last_purchase_at"))
    return latest.withColumn("Last_Purchase", recency_label(F.col("last_purchase_at"), as_of))


def purchase_labels(carts: DataFrame, category: str = "category_name",
                    name: str = "product_name", out: str = "labels",
                    category_rules=CATEGORY_RULES, name_rules=NAME_RULES) -> DataFrame:
    """Sorted distinct interest labels of each cart line."""
    flags = label_flags(F.col(category), F.col(name), category_rules, name_rules)
    return carts.withColumn(out, labels_array(flags))


def _label_aggs(category_rules=CATEGORY_RULES, name_rules=NAME_RULES):
    """Per-label 'any line has it' aggregates: a fixed-size state, partial-aggregated."""
    flags = label_flags(F.col("category_name"), F.col("product_name"), category_rules,
                        name_rules)
    return {label: F.bool_or(flag) for label, flag in flags.items()}


def _labels_json(labels: list[str]):
    return F.to_json(labels_array({l: F.coalesce(F.col(f"_lab_{i}"), F.lit(False))
                                   for i, l in enumerate(labels)}))


def customer_labels(lines: DataFrame, entity: str = "id_customer") -> DataFrame:
    """Sorted distinct union of a customer's line labels as compact JSON; [] if none."""
    aggs = _label_aggs()
    labels = sorted(aggs)
    return (lines.groupBy(entity)
            .agg(*[aggs[l].alias(f"_lab_{i}") for i, l in enumerate(labels)])
            .select(entity, _labels_json(labels).alias("Labels")))


def _mean_ticket(total: str = "total_products"):
    """Exact decimal sum divided once: the line-weighted mean, null when no totals."""
    return F.try_divide(F.sum(total).cast("double"), F.count(total))


def average_ticket(lines: DataFrame, entity: str = "id_customer",
                   total: str = "total_products", grain: str = "line") -> DataFrame:
    """Mean order total per customer, over lines (``grain='order'``: over orders)."""
    if grain == "order":
        lines = lines.dropDuplicates([entity, "id_order"])
    return lines.groupBy(entity).agg(_mean_ticket(total).alias("Avg_Ticket"))


def customer_summary(lines: DataFrame, as_of: str, entity: str = "id_customer") -> DataFrame:
    """Gap statistics, order count, labels, recency, average ticket and monetary value.

    The gaps between lines follow from those between distinct timestamps: every further
    line at one of them has gap 0.  The name and email are constant per customer, so any
    value of the group is the stored one.  ``lines`` is read twice, so pass a stored table.
    """
    several = F.max("_lines") > 1
    gaps = purchase_moments(lines, entity).groupBy(entity).agg(
        F.when(several, 0).otherwise(F.min("_gap")).alias("Min_Days_Between_Orders"),
        F.when(several, F.coalesce(F.max("_gap"), F.lit(0))).otherwise(F.max("_gap"))
        .alias("Max_Days_Between_Orders"),
        F.when(F.sum("_lines") > 1, F.coalesce(F.sum("_gap"), F.lit(0)) / (F.sum("_lines") - 1))
        .alias("Avg_Days_Between_Orders"))
    aggs = _label_aggs()
    labels = sorted(aggs)
    summary = lines.groupBy(entity).agg(
        F.count_distinct("id_order").alias("Num_Orders"),
        F.max("date_add").alias("_latest"),
        F.any_value("firstname").alias("firstname"),
        F.any_value("lastname").alias("lastname"),
        F.any_value("email").alias("email"),
        _mean_ticket().alias("Avg_Ticket"),
        *[aggs[l].alias(f"_lab_{i}") for i, l in enumerate(labels)])
    return summary.join(gaps, entity).select(
        entity, "Avg_Days_Between_Orders", "Min_Days_Between_Orders",
        "Max_Days_Between_Orders", "Num_Orders", _labels_json(labels).alias("Labels"),
        recency_label(F.col("_latest"), as_of).alias("Last_Purchase"),
        "firstname", "lastname", "email", "Avg_Ticket",
        (F.col("Avg_Ticket") * F.col("Num_Orders")).alias("monetary"))


def monetary_order(entity: str = "id_customer"):
    return [F.col("monetary").desc_nulls_last(), F.col(entity).asc()]


def pareto_class(summary: DataFrame, share: float = PARETO_SHARE,
                 entity: str = "id_customer") -> DataFrame:
    """high_monetary while the running value, in descending order, is within ``share``.

    The customer whose value crosses the cut is low, so there may be no high one.  The
    running sum comes from ``ordered_running`` and the total is a scalar subquery.
    """
    total = summary.select(F.sum(F.col("monetary").cast("decimal(38,9)"))).scalar()
    ranked = ordered_running(summary, monetary_order(entity), value="monetary",
                             running="_cum")
    cut = total * F.lit(str(share)).cast("decimal(10,6)")
    high = F.col("monetary").isNotNull() & (F.col("_cum") <= cut)
    return (ranked.withColumn("monetary_classification",
                              F.when(high, F.lit("high_monetary"))
                              .otherwise(F.lit("low_monetary")))
            .withColumn("cumulative_monetary", F.col("_cum").cast("double"))
            .drop("_cum"))


def ticket_class(summary: DataFrame) -> DataFrame:
    """high_ticket when Avg_Ticket is at least the mean over customers, else low_ticket."""
    mean = summary.select(F.avg("Avg_Ticket")).scalar()
    high = F.col("Avg_Ticket") >= mean
    return summary.withColumn("ticket_classification",
                              F.when(high, F.lit("high_ticket")).otherwise(F.lit("low_ticket")))


SEGMENT_COLUMNS = ["email", "firstname", "lastname", "Num_Orders", "Labels", "Last_Purchase",
                   "ticket_classification", "monetary_classification"]


def classify_customers(summary: DataFrame, share: float = PARETO_SHARE) -> DataFrame:
    """Summary rows with both classifications, computed without joins.

    The summary is checkpointed once: the value total, the ranged running sum and the
    mean ticket all read it instead of recomputing the joins and windows behind it.
    """
    return ticket_class(pareto_class(materialize(summary, "customer_summary"), share))


def segment_counts(classified: DataFrame) -> DataFrame:
    """Customers and orders per (recency, ticket class, monetary class)."""
    return (classified.groupBy("Last_Purchase", "ticket_classification",
                               "monetary_classification")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("Num_Orders").cast("bigint").alias("orders")))


def sorted_report(summary: DataFrame, entity: str = "id_customer") -> DataFrame:
    """Customers by descending monetary value (nulls last, ties by id) with positions."""
    ranked = ordered_running(summary.select(entity, "monetary"), monetary_order(entity))
    return ranked.select(F.col("position").cast("bigint"), entity, "monetary")


def retention(purchases: DataFrame, entity: str = "id_customer", ts: str = "date_add") -> DataFrame:
    """Share of customers who buy again, by the month of their first purchase.

    One row per cohort and month in which any of it buys; month 0 has the whole cohort.
    Purchases shrink to a customer's distinct months first, so windows see few rows each.
    """
    month = F.to_date(F.date_trunc("month", ts))
    months = purchases.where(F.col(ts).isNotNull()).select(entity, month.alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy(entity))
    since = F.months_between("month", "cohort").cast("int")
    active = (months.withColumn("cohort", cohort).groupBy("cohort", since.alias("months_since"))
              .agg(F.count("*").alias("active")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return (active.withColumn("customers", size)
            .select("cohort", "months_since", "customers", "active", (F.col("active") / F.col("customers")).alias("share")))
