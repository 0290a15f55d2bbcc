"""Shop order jobs: flat records, notes, carts, backfill, streaming history, SKU units."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import PARSED_TS_SQL
from mercato.operators import orders as ops
from mercato.schemas import TABLES
from mercato.session import new_run_dir
from mercato.sources import keyed_history
from mercato.sources.tables import read_table
from mercato.streaming import ingest

log = logging.getLogger(__name__)



def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def flatten_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    return ops.flatten_orders(_orders(spark, root))


def note_attributes(spark: SparkSession, root: str) -> DataFrame:
    return ops.note_attributes(read_table(spark, root, "shop_orders", ["id", "note_attributes"]))


def cart_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.cart_summary(read_table(spark, root, "shop_orders", ["id", "line_items"]))


def shop_sku_weekly_units(spark: SparkSession, root: str) -> DataFrame:
    return ops.sku_weekly_units(read_table(spark, root, "shop_orders",
                                           ["id", "processed_at", "line_items"]))


def shop_orders_backfill(spark: SparkSession, root: str, since_id: int = 0,
                         target: str | None = None) -> DataFrame:
    """Rebuild the flat history (with dates) into its own target, replacing it.

    The live feed's cursor lives in the streaming checkpoint and is not touched.
    """
    target = target or f"{new_run_dir(spark, 'shop_orders_backfill')}/history"
    rows = ops.backfill_orders(_orders(spark, root), since_id)
    keyed_history.write_rows(rows, target, "order_id", mode="overwrite")
    return keyed_history.read_rows(spark, target, rows.schema)


def shop_order_history(spark: SparkSession, root: str, since_id: int = 0) -> DataFrame:
    """Whole job: backfill the history, then append newer orders from the landed feed.

    The feed resumes after the backfill's highest id; its cursor is the streaming
    checkpoint, committed only after each batch is written.
    """
    run = new_run_dir(spark, "shop_order_history")
    target = f"{run}/history"
    history = shop_orders_backfill(spark, root, since_id, target)
    cursor = history.select(F.max("order_id")).first()[0]
    after = cursor if cursor is not None else since_id
    ingest.ingest_shop_orders(spark, ingest.landed_table(root, "shop_orders"), target,
                              f"{run}/feed_checkpoint", TABLES["shop_orders"], after_id=after, with_date=True)
    return keyed_history.read_rows(spark, target, history.schema)


def shop_orders_stream_ingest(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Stream the landed order pages into the flat history and return it.

    ``run`` holds the history and the stream's checkpoint; a later call with the same one
    adds only orders that landed since.  The default is a fresh folder.
    """
    run = run or new_run_dir(spark, "shop_orders_stream_ingest")
    ingest.ingest_shop_orders(spark, ingest.landed_table(root, "shop_orders"), f"{run}/history",
                              f"{run}/checkpoint", TABLES["shop_orders"])
    return keyed_history.read_rows(spark, f"{run}/history", ops.flatten_orders(_orders(spark, root)).schema)


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return.
def _note_sql(name: str) -> str:
    return (f"coalesce(list_filter(note_attributes, lambda n: n.name = '{name}')[-1].value, '')")


_CART_SQL = ("'[' || coalesce(array_to_string(list_transform(line_items, lambda x: '{' || "
             "coalesce(x.sku, 'None') || ', ' || coalesce(CAST(x.quantity AS VARCHAR), 'None')"
             " || '}'), ''), '') || ']'")
_ITEMS_SQL = ("CAST(coalesce(list_sum(list_transform(line_items, "
              "lambda x: coalesce(x.quantity, 0))), 0) AS INT)")


def _flat_sql(with_date: bool, source: str = "shop_orders") -> str:
    date = "coalesce(processed_at, '') AS date, " if with_date else ""
    return f"""
SELECT id AS order_id, coalesce(name, '') AS order_number, {date}
       coalesce(customer.first_name, '') AS customer_name,
       coalesce(customer.last_name, '') AS customer_last_name,
       coalesce(customer.email, '') AS email, coalesce(customer.phone, '') AS mobile,
       coalesce(customer.default_address.address1, '') AS address,
       coalesce(customer.default_address.city, '') AS comuna,
       coalesce(customer.default_address.province, '') AS region,
       coalesce(customer.default_address.zip, '') AS rut,
       {_note_sql('shoppingcart-tags')} AS document_type,
       coalesce(shipping_lines[1].title, '') AS delivery_name,
       coalesce(shipping_lines[1].price, '') AS delivery_amout,
       coalesce(billing_address.address1, '') AS invoice_address,
       coalesce(billing_address.zip, '') AS invoice_rut,
       {_note_sql('razon')} AS invoice_razon, {_note_sql('giro')} AS invoice_giro,
       coalesce(billing_address.city, '') AS invoice_comuna,
       coalesce(billing_address.province, '') AS invoice_region,
       coalesce(payment_gateway_names[1], '') AS payment_method,
       {_ITEMS_SQL} AS items_number, {_CART_SQL} AS cart
FROM {source}
"""


FLATTEN_SHOP_ORDERS_SQL = _flat_sql(False)
SHOP_ORDERS_BACKFILL_SQL = _flat_sql(True, "(SELECT DISTINCT ON (id) * FROM shop_orders)")
SHOP_ORDERS_STREAM_INGEST_SQL = _flat_sql(False, "(SELECT DISTINCT ON (id) * FROM shop_orders)")

NOTE_ATTRIBUTES_SQL = f"""
SELECT id AS order_id, {_note_sql('shoppingcart-tags')} AS document_type,
       {_note_sql('RUT')} AS note_rut, {_note_sql('razon')} AS invoice_razon,
       {_note_sql('giro')} AS invoice_giro
FROM shop_orders
"""

CART_SUMMARY_SQL = f"SELECT id AS order_id, {_ITEMS_SQL} AS items_number, {_CART_SQL} AS cart FROM shop_orders"

SHOP_SKU_WEEKLY_UNITS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (id) id, {PARSED_TS_SQL.format(col='processed_at')} AS ts,
                  line_items FROM shop_orders),
l AS (SELECT id, ts, unnest(line_items) AS li FROM o WHERE ts IS NOT NULL)
SELECT li.sku AS sku, CAST(year(ts) AS INT) AS year, CAST(weekofyear(ts) AS INT) AS week,
       CAST(sum(li.quantity) AS BIGINT) AS units, count(DISTINCT id) AS orders
FROM l WHERE li.sku IS NOT NULL AND li.quantity IS NOT NULL GROUP BY ALL
"""
