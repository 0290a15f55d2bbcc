"""Declared schemas of the landed tables, so no read infers types.

Money is decimal(18,2), quantities decimal(18,4), timestamps are wall clock without a
zone (timestamp_ntz).  Relation pairs and tag lists arrive as their text form.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 4)
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()
D = T.DateType()
B = T.BooleanType()
DBL = T.DoubleType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LEDGER_COLUMNS = [
    ("salesInvoiceId", L), ("doctype_name", S), ("docnumber", S),
    ("customer_customerid", L), ("customer_name", S), ("customer_vatid", S),
    ("salesman_name", S), ("term_name", S), ("warehouse_name", S),
    ("totals_net", MONEY), ("totals_vat", MONEY), ("total_total", MONEY),
    ("items_product_description", S), ("items_product_sku", S),
    ("items_quantity", QTY), ("items_unitPrice", MONEY), ("issuedDate", S),
    ("sales_channel", S),
]
LEDGER = _struct(*LEDGER_COLUMNS)
LEDGER_NAMES = [name for name, _ in LEDGER_COLUMNS]

ADDRESS = _struct(("address1", S), ("city", S), ("province", S), ("zip", S))

TABLES: dict[str, T.StructType] = {
    "erp_products": _struct(
        ("id", L), ("product_tmpl_id", S), ("is_product_variant", B), ("name", S),
        ("default_code", S), ("code", S), ("barcode", S), ("categ_id", S),
        ("all_product_tag_ids", S)),
    "erp_orders": _struct(
        ("salesInvoiceId", L), ("docnumber", S), ("customer_customerid", L),
        ("customer_name", S), ("customer_vatid", S), ("salesman_name", S),
        ("totals_net", MONEY), ("totals_vat", MONEY), ("total_total", MONEY),
        ("issuedDate", S), ("sales_channel", S)),
    "erp_order_lines": _struct(
        ("id", L), ("sale_order", S), ("items_product_description", S),
        ("items_product_sku", S), ("items_quantity", QTY), ("items_unitPrice", MONEY)),
    "legacy_invoice_lines": LEDGER,
    "store_customers": _struct(
        ("id_customer", L), ("firstname", S), ("lastname", S), ("email", S)),
    "store_orders": _struct(
        ("id_order", L), ("id_customer", L), ("date_add", TS), ("valid", I),
        ("total_products", MONEY)),
    "store_carts": _struct(("id_order", L), ("product_name", S), ("category_name", S)),
    "shop_orders": _struct(
        ("id", L), ("name", S), ("processed_at", S),
        ("customer", _struct(("first_name", S), ("last_name", S), ("email", S),
                             ("phone", S), ("default_address", ADDRESS))),
        ("billing_address", _struct(("address1", S), ("zip", S), ("city", S),
                                    ("province", S))),
        ("note_attributes", T.ArrayType(_struct(("name", S), ("value", S)))),
        ("shipping_lines", T.ArrayType(_struct(("title", S), ("price", S)))),
        ("payment_gateway_names", T.ArrayType(S)),
        ("line_items", T.ArrayType(_struct(("sku", S), ("quantity", I))))),
    "stock_quants": _struct(
        ("id", L), ("internal_reference", S), ("product_id", L), ("tags", S),
        ("location", S), ("quantity", QTY)),
    "pt_stock_days": _struct(
        ("sku", S), ("name", S), ("date", D), ("fv_stock", QTY), ("melif_stock", QTY),
        ("fv_ecommerce", QTY), ("fv_ml_stock", QTY), ("js_stock", QTY)),
    "material_stock_days": _struct(
        ("sku", S), ("name", S), ("tags", S), ("date", D), ("fv_materials", QTY),
        ("js_materials", QTY)),
    "shop_variants": _struct(
        ("variant_id", L), ("id", L), ("title", S), ("vendor", S), ("body_html", S),
        ("product_type", S), ("created_at", S), ("handle", S), ("updated_at", S),
        ("published_at", S), ("tags", S), ("status", S), ("variant_title", S),
        ("variant_compare_at_price", S), ("variant_price", S), ("variant_sku", S),
        ("variant_inventory_quantity", I), ("pulled_at", TS)),
    "orders": _struct(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", DBL),
        ("o_orderdate", TS), ("o_orderpriority", S)),
    "lineitem": _struct(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
        ("l_quantity", DBL), ("l_extendedprice", DBL), ("l_discount", DBL), ("l_tax", DBL),
        ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS)),
    "part": _struct(
        ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I),
        ("p_retailprice", DBL)),
    "customer": _struct(
        ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", DBL),
        ("c_mktsegment", S)),
    "pages": _struct(("page_id", L), ("url", S), ("html", S)),
    "region": _struct(("r_regionkey", I), ("r_name", S)),
}

# Columns of the shop catalog table as stored after a sync, in order.
CATALOG_COLUMNS = [
    "variant_id", "id", "title", "vendor", "body_html", "product_type", "created_at",
    "handle", "updated_at", "published_at", "tags", "status", "variant_title",
    "variant_compare_at_price", "variant_price", "variant_sku",
    "variant_inventory_quantity", "product_key",
]

# The seven ERP columns the crosswalk adds to the catalog, with their types.
CROSSWALK_COLUMNS = [
    ("odoo_id", L), ("odoo_parent_id", L), ("odoo_name", S), ("odoo_default_code", S),
    ("odoo_code", S), ("odoo_barcode", S), ("odoo_is_variant", B),
]
