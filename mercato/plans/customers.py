"""Customer jobs: valid lines, gaps, recency, labels, value classes and segments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.labels import labels_sql
from mercato.functions.orders import last_note
from mercato.operators import customers as ops
from mercato.operators.identity import email_key, same_people, tax_key
from mercato.operators.orders import NOTE_RUT
from mercato.session import materialize, new_run_dir
from mercato.sources.files import csv_overwrite
from mercato.sources.tables import read_table

log = logging.getLogger(__name__)

AS_OF = "2025-01-01 00:00:00"

ORDER_COLUMNS = ["id_order", "id_customer", "date_add", "valid", "total_products"]
CUSTOMER_COLUMNS = ["id_customer", "firstname", "lastname", "email"]
CART_COLUMNS = ["id_order", "product_name", "category_name"]


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "store_orders", ORDER_COLUMNS),
            read_table(spark, root, "store_customers", CUSTOMER_COLUMNS),
            read_table(spark, root, "store_carts", CART_COLUMNS))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.valid_lines(*_inputs(spark, root))


def _summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return ops.customer_summary(materialize(_lines(spark, root), "order_lines"), as_of)


def valid_store_orders(spark: SparkSession, root: str) -> DataFrame:
    orders, customers, _ = _inputs(spark, root)
    return ops.valid_orders(orders, customers).select(
        "id_order", "id_customer", "date_add", "total_products", "email")


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of web-store customers who buy again in each month after their first purchase."""
    return ops.retention(valid_store_orders(spark, root))


def customer_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_order_lines(*_inputs(spark, root))


def days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    gaps = ops.days_between_orders(materialize(_lines(spark, root), "order_lines"))
    return gaps.select("id_customer", "id_order", "date_add", "product_name",
                       "days_between_orders")


def recency_bucket(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return ops.recency_bucket(_lines(spark, root), as_of)


def purchase_labels(spark: SparkSession, root: str) -> DataFrame:
    carts = read_table(spark, root, "store_carts", CART_COLUMNS)
    return ops.purchase_labels(carts)


def customer_labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_labels(_lines(spark, root))


def average_ticket(spark: SparkSession, root: str) -> DataFrame:
    return ops.average_ticket(_lines(spark, root))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root)


def pareto_class(spark: SparkSession, root: str) -> DataFrame:
    return ops.pareto_class(materialize(_summary(spark, root), "summary")).select(
        "id_customer", "monetary", "cumulative_monetary", "monetary_classification")


def ticket_class(spark: SparkSession, root: str) -> DataFrame:
    return ops.ticket_class(materialize(_summary(spark, root), "summary")).select(
        "id_customer", "Avg_Ticket", "ticket_classification")


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.segment_counts(ops.classify_customers(_summary(spark, root)))


def sorted_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.sorted_report(_summary(spark, root))


def customer_segments(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Whole job: segment customers and publish the table as a full CSV refresh.

    Reads only the needed columns of the three tables, classifies in one pass, writes
    the eight segment columns and logs the Pareto cut-off customer and the mean ticket.
    """
    out = new_run_dir(spark, "customer_segments")
    classified = materialize(ops.classify_customers(_summary(spark, root, as_of)),
                             "customer_classes")
    segments = classified.select(*ops.SEGMENT_COLUMNS)
    csv_overwrite(segments, f"{out}/segments_csv")
    segments.write.mode("overwrite").parquet(f"{out}/segments")
    cut = (classified.filter(F.col("monetary_classification") == "low_monetary")
           .orderBy(*ops.monetary_order()).select("id_customer", "monetary").first())
    mean = classified.select(F.avg("Avg_Ticket")).first()[0]
    log.info("customer_segments pareto cut-off=%s mean ticket=%s", cut, mean)
    return spark.read.parquet(f"{out}/segments")


def unified_customers(spark: SparkSession, root: str) -> DataFrame:
    """The same customer recognised across both ERPs, the web store and the shop platform.

    A web-store customer brings an email, a shop order its email and every tax id it holds,
    an ERP customer all tax ids it was ever invoiced with.
    """
    shop = read_table(spark, root, "shop_orders", ["id", "customer", "billing_address", "note_attributes"])
    tax_ids = (last_note(F.col("note_attributes"), NOTE_RUT), F.col("customer.default_address.zip"),
               F.col("billing_address.zip"))
    parts = [("shop", shop, "id", [email_key(F.col("customer.email")), *map(tax_key, tax_ids)]),
             ("store", read_table(spark, root, "store_customers", ["id_customer", "email"]), "id_customer",
              [email_key(F.col("email"))])]
    for source, table in (("erp", "erp_orders"), ("legacy", "legacy_invoice_lines")):
        buyers = read_table(spark, root, table, ["customer_customerid", "customer_vatid"]).distinct()
        parts.append((source, buyers, "customer_customerid", [tax_key(F.col("customer_vatid"))]))
    records = None
    for source, rows, source_id, keys in parts:
        part = rows.select(F.lit(source).alias("source"), F.col(source_id).alias("source_id"), F.array(*keys).alias("keys"))
        records = records.unionByName(part) if records else part
    return same_people(records)


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return.
VALID_STORE_ORDERS_SQL = f"""
SELECT o.id_order, o.id_customer, o.date_add, o.total_products, c.email
FROM store_orders o JOIN store_customers c USING (id_customer)
WHERE o.valid = 1 AND (c.email IS NULL OR c.email <> '{ops.HOUSE_EMAILS[0]}')
"""

CUSTOMER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT id_customer, date_trunc('month', date_add) AS month FROM ({VALID_STORE_ORDERS_SQL})
           WHERE date_add IS NOT NULL),
c AS (SELECT id_customer, min(month) AS cohort FROM m GROUP BY 1),
n AS (SELECT cohort, count(*) AS customers FROM c GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_since, customers,
       count(*) AS active, count(*) / customers AS share
FROM m JOIN c USING (id_customer) JOIN n USING (cohort) GROUP BY cohort, month, customers
"""

CUSTOMER_ORDER_LINES_SQL = """
SELECT o.id_order, o.id_customer, o.date_add, o.total_products, c.firstname, c.lastname,
       c.email, k.product_name, k.category_name
FROM store_orders o JOIN store_customers c USING (id_customer) JOIN store_carts k USING (id_order)
WHERE o.valid = 1
"""

_VALID_LINES = f"""
SELECT * FROM ({CUSTOMER_ORDER_LINES_SQL})
WHERE email IS NULL OR email <> '{ops.HOUSE_EMAILS[0]}'
"""

DAYS_BETWEEN_ORDERS_SQL = f"""
SELECT id_customer, id_order, date_add, product_name,
       CAST(floor((epoch(date_add) - epoch(lag(date_add) OVER (
           PARTITION BY id_customer ORDER BY date_add, id_order NULLS FIRST,
           product_name NULLS FIRST, category_name NULLS FIRST))) / 86400) AS INT)
       AS days_between_orders
FROM ({_VALID_LINES})
"""

_RECENCY = ("CASE " + " ".join(
    f"WHEN {{col}} >= TIMESTAMP '{AS_OF}' - INTERVAL '{int(d * 24)} hours' THEN '{label}'"
    for d, label in ops.RECENCY_BUCKETS) + f" ELSE '{ops.RECENCY_OLDEST}' END")

RECENCY_BUCKET_SQL = f"""
SELECT id_customer, max(date_add) AS last_purchase_at,
       {_RECENCY.format(col='max(date_add)')} AS Last_Purchase
FROM ({_VALID_LINES}) GROUP BY id_customer
"""

PURCHASE_LABELS_SQL = f"""
SELECT id_order, product_name, category_name, {labels_sql()} AS labels FROM store_carts
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH v AS (SELECT *, {labels_sql()} AS labels FROM ({_VALID_LINES})),
g AS (SELECT *, CAST(floor((epoch(date_add) - epoch(lag(date_add) OVER (
          PARTITION BY id_customer ORDER BY date_add))) / 86400) AS INT) AS gap FROM v),
s AS (
  SELECT id_customer, avg(gap) AS Avg_Days_Between_Orders, min(gap) AS Min_Days_Between_Orders,
         max(gap) AS Max_Days_Between_Orders, count(DISTINCT id_order) AS Num_Orders,
         to_json(list_sort(list_distinct(flatten(list(labels))))) AS Labels,
         {_RECENCY.format(col='max(date_add)')} AS Last_Purchase,
         any_value(firstname) AS firstname, any_value(lastname) AS lastname,
         any_value(email) AS email, avg(CAST(total_products AS DOUBLE)) AS Avg_Ticket
  FROM g GROUP BY id_customer)
SELECT *, Avg_Ticket * Num_Orders AS monetary FROM s
"""

CUSTOMER_LABELS_SQL = f"""
SELECT id_customer, Labels FROM ({CUSTOMER_SUMMARY_SQL})
"""

AVERAGE_TICKET_SQL = f"""
SELECT id_customer, Avg_Ticket FROM ({CUSTOMER_SUMMARY_SQL})
"""

PARETO_CLASS_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL}),
r AS (SELECT id_customer, monetary,
             coalesce(sum(monetary) OVER (ORDER BY monetary DESC NULLS LAST, id_customer
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
             AS cumulative_monetary FROM s)
SELECT *, CASE WHEN monetary IS NOT NULL
               AND cumulative_monetary <= {ops.PARETO_SHARE} * (SELECT sum(monetary) FROM s)
          THEN 'high_monetary' ELSE 'low_monetary' END AS monetary_classification
FROM r
"""

TICKET_CLASS_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL})
SELECT id_customer, Avg_Ticket,
       CASE WHEN Avg_Ticket >= (SELECT avg(Avg_Ticket) FROM s) THEN 'high_ticket'
            ELSE 'low_ticket' END AS ticket_classification
FROM s
"""

SEGMENT_COUNTS_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL}),
p AS ({PARETO_CLASS_SQL}), t AS ({TICKET_CLASS_SQL})
SELECT s.Last_Purchase, t.ticket_classification, p.monetary_classification,
       count(*) AS customers, sum(s.Num_Orders) AS orders
FROM s JOIN p USING (id_customer) JOIN t USING (id_customer) GROUP BY ALL
"""

SORTED_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY monetary DESC NULLS LAST, id_customer) AS position,
       id_customer, monetary
FROM ({CUSTOMER_SUMMARY_SQL})
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL}),
p AS ({PARETO_CLASS_SQL}), t AS ({TICKET_CLASS_SQL})
SELECT s.email, s.firstname, s.lastname, s.Num_Orders, s.Labels, s.Last_Purchase,
       t.ticket_classification, p.monetary_classification
FROM s JOIN p USING (id_customer) JOIN t USING (id_customer)
"""
