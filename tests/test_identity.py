"""Customers recognised across systems, against a plain union-find."""

from __future__ import annotations

import os
import re

import duckdb
import pytest

from mercato.operators.components import connected_components
from mercato.operators.identity import same_people
from mercato.plans import customers


def people(records):
    """The first record of everyone reachable over shared keys."""
    parent, holder = {}, {}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for node, key in records:
        parent.setdefault(node, node)
        if key is not None:
            a, b = find(node), find(holder.setdefault(key, node))
            parent[max(a, b)] = min(a, b)
    return {(*node, *find(node)) for node in parent}


def plain_email(text):
    return (text or "").strip().lower() or None


def plain_tax_id(text):
    found = re.sub(r"[\s.]+", "", text or "").upper()
    return found if re.fullmatch(r"[0-9]{7,8}-[0-9K]", found) else None


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_unified_customers(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    read = lambda columns, table: duckdb.sql(f"SELECT {columns} FROM '{root}/{table}.parquet'").fetchall()
    records = [(("store", k), plain_email(e)) for k, e in read("id_customer, email", "store_customers")]
    for source, table in (("erp", "erp_orders"), ("legacy", "legacy_invoice_lines")):
        records += [((source, k), plain_tax_id(t)) for k, t in read("customer_customerid, customer_vatid", table)]
    for k, customer, billing, notes in read("id, customer, billing_address, note_attributes", "shop_orders"):
        customer, rut = customer or {}, [n["value"] for n in notes or [] if n and n["name"] == "RUT"]
        records.append((("shop", k), plain_email(customer.get("email"))))
        for text in (rut[-1] if rut else None, (customer.get("default_address") or {}).get("zip"), (billing or {}).get("zip")):
            records.append((("shop", k), plain_tax_id(text)))
    got = customers.unified_customers(spark, root).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == people(records)


def test_chains_and_records_without_keys(spark):
    rows = [("a", k, [f"k{k}", f"k{k + 1}"]) for k in range(40)] + [("b", 1, ["k40", None]), ("b", 2, [None]), ("b", 3, [])]
    found = same_people(spark.createDataFrame(rows, "source string, source_id long, keys array<string>"))
    want = {("a", k, "a", 0) for k in range(40)} | {("b", 1, "a", 0), ("b", 2, "b", 2), ("b", 3, "b", 3)}
    assert set(map(tuple, found.collect())) == want


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 200), (200, 100), (300, 300), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == [(k, 0) for k in range(61)] + [(100, 100), (200, 100)]
