"""Order operators: flat shop order records, marketplace shipments and profile emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.dates import iso_week, parse_iso8601
from mercato.functions.orders import blank, cart_text, items_number, last_note

# Note names that feed the invoice columns of the flat record.
NOTE_DOCUMENT_TYPE = "shoppingcart-tags"
NOTE_RUT = "RUT"
NOTE_RAZON = "razon"
NOTE_GIRO = "giro"


def _flat_columns(with_date: bool) -> list[Column]:
    c = F.col
    addr = "customer.default_address"
    cols = [c("id").alias("order_id"), blank(c("name")).alias("order_number")]
    if with_date:
        cols.append(blank(c("processed_at")).alias("date"))
    cols += [
        blank(c("customer.first_name")).alias("customer_name"),
        blank(c("customer.last_name")).alias("customer_last_name"),
        blank(c("customer.email")).alias("email"),
        blank(c("customer.phone")).alias("mobile"),
        blank(c(f"{addr}.address1")).alias("address"),
        blank(c(f"{addr}.city")).alias("comuna"),
        blank(c(f"{addr}.province")).alias("region"),
        blank(c(f"{addr}.zip")).alias("rut"),
        blank(last_note(c("note_attributes"), NOTE_DOCUMENT_TYPE)).alias("document_type"),
        blank(F.get(c("shipping_lines"), 0)["title"]).alias("delivery_name"),
        blank(F.get(c("shipping_lines"), 0)["price"]).alias("delivery_amout"),
        blank(c("billing_address.address1")).alias("invoice_address"),
        # The invoice tax id is the billing zip; a RUT note never reaches the record.
        blank(c("billing_address.zip")).alias("invoice_rut"),
        blank(last_note(c("note_attributes"), NOTE_RAZON)).alias("invoice_razon"),
        blank(last_note(c("note_attributes"), NOTE_GIRO)).alias("invoice_giro"),
        blank(c("billing_address.city")).alias("invoice_comuna"),
        blank(c("billing_address.province")).alias("invoice_region"),
        blank(F.get(c("payment_gateway_names"), 0)).alias("payment_method"),
        items_number(c("line_items")).cast("int").alias("items_number"),
        cart_text(c("line_items")).alias("cart"),
    ]
    return cols


def flatten_orders(orders: DataFrame, with_date: bool = False) -> DataFrame:
    """The 22-column flat record of each nested order (23 with ``date``).

    Missing paths and null values are ''; notes take the last entry of a name.
    """
    return orders.select(*_flat_columns(with_date))


def note_attributes(orders: DataFrame) -> DataFrame:
    notes = F.col("note_attributes")
    return orders.select(
        F.col("id").alias("order_id"),
        blank(last_note(notes, NOTE_DOCUMENT_TYPE)).alias("document_type"),
        blank(last_note(notes, NOTE_RUT)).alias("note_rut"),
        blank(last_note(notes, NOTE_RAZON)).alias("invoice_razon"),
        blank(last_note(notes, NOTE_GIRO)).alias("invoice_giro"))


def cart_summary(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("order_id"),
                         items_number(F.col("line_items")).cast("int").alias("items_number"),
                         cart_text(F.col("line_items")).alias("cart"))


def distinct_orders(orders: DataFrame, key: str = "id", tasks: int | None = None) -> DataFrame:
    """One row per order id; delivered copies are identical, so any copy will do.

    Whole orders are sorted for this, so they are first dealt by id, to ``tasks`` tasks if
    given: a task that reads a large file must not sort all of it.
    """
    dealt = orders.repartition(tasks, key) if tasks else orders.repartition(key)
    return dealt.dropDuplicates([key])


def backfill_orders(orders: DataFrame, since_id: int = 0) -> DataFrame:
    """Flat records, with dates, of the distinct orders whose id exceeds ``since_id``."""
    return flatten_orders(distinct_orders(orders.filter(F.col("id") > since_id)),
                          with_date=True)


def sku_weekly_units(orders: DataFrame) -> DataFrame:
    """Units and distinct orders per (sku, calendar year, ISO week) of line items."""
    dated = (distinct_orders(orders.select("id", "processed_at", "line_items"))
             .withColumn("_ts", parse_iso8601(F.col("processed_at")))
             .filter(F.col("_ts").isNotNull()))
    lines = dated.select("id", F.year("_ts").alias("year"), iso_week(F.col("_ts")).alias("week"),
                         F.explode("line_items").alias("li"))
    lines = lines.select("id", "year", "week", F.col("li.sku").alias("sku"),
                         F.col("li.quantity").alias("quantity")) \
        .filter(F.col("sku").isNotNull() & F.col("quantity").isNotNull())
    per_order = lines.groupBy("sku", "year", "week", "id").agg(F.sum("quantity").alias("q"))
    return (per_order.groupBy("sku", "year", "week")
            .agg(F.sum("q").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("orders"))
            .select("sku", F.col("year").cast("int"), F.col("week").cast("int"), "units",
                    "orders"))


def flatten_prefixed(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Expand a struct column into ``prefix`` + dotted leaf columns; arrays stay whole.

    The source column is dropped; other columns pass through.
    """
    def leaves(dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from leaves(f.dataType, path + [f.name])
        else:
            yield path

    field = df.schema[column]
    expanded = []
    for path in leaves(field.dataType, []):
        ref = F.col(column)
        for part in path:
            ref = ref.getField(part)
        expanded.append(ref.alias(prefix + ".".join(path)))
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != column], *expanded)


def attach_shipments(orders: DataFrame, shipments: DataFrame,
                     shipping_id: str = "shipping.id") -> DataFrame:
    """Each order with its shipment (struct ``shipping_info``), looked up by shipping id.

    A missing id or an unknown shipment gives a null struct.
    """
    ship = shipments.select(F.col("id").alias("_sid"), F.struct(*shipments.columns)
                            .alias("shipping_info"))
    keyed = orders.withColumn("_sid", F.col(shipping_id))
    return keyed.join(ship, "_sid", "left").drop("_sid")


def marketplace_orders(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Orders widened with their flattened shipment fields; the nested columns go."""
    attached = attach_shipments(orders, shipments).drop("shipping")
    return flatten_prefixed(attached, "shipping_info", "shipping_")


def profile_email(attributes: Column) -> Column:
    """The email of a profile's attributes, given as a struct or as dict text.

    Dict text may be a Python literal: the JSON reader accepts its single quotes, and None,
    True and False are blanked first.  Only the dict's own email counts, not one inside
    another value.  Absent or unreadable gives ''.
    """
    whole = F.when(attributes.rlike(r"(?s)^\s*\{.*\}\s*$"), attributes)
    plain = F.regexp_replace(whole, r"(?<=[:,\[])\s*(?:None|True|False)\s*(?=[,}\]])", "null")
    read = lambda t: F.from_json(t, "email string, broken string", {
        "allowSingleQuotes": "true", "columnNameOfCorruptRecord": "broken"})
    found = [F.when(read(t)["broken"].isNull(), read(t)["email"]) for t in (whole, plain)]
    return F.coalesce(*found, F.lit(""))


def profile_dimension(profiles: DataFrame) -> DataFrame:
    """Six columns: email, type, id, attributes, relationships, links."""
    attrs = F.col("attributes")
    if isinstance(profiles.schema["attributes"].dataType, T.StructType):
        email = F.coalesce(attrs["email"], F.lit(""))
        attrs_text = F.to_json(attrs)
    else:
        email = profile_email(attrs)
        attrs_text = attrs
    return profiles.select(email.alias("email"), "type", "id", attrs_text.alias("attributes"),
                           "relationships", "links")
