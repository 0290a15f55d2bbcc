"""Change detection and the keyed upsert against a plain-Python reading of two pulls."""

from __future__ import annotations

import os

import pytest

from mercato.operators.catalog import TRACKED, UPDATED_ON_CHANGE
from mercato.plans import catalog
from mercato.sources.tables import read_table
from tests.test_html_text import reference_text

BLANKS = {None, "", "nan", "None"}


def _norm(v):
    return None if v in BLANKS else v


def _key(r):
    if r["title"] is None:
        return None
    vt = r["variant_title"]
    if vt is None or vt in ("nan", "None", "Default Title"):
        return r["title"]
    return f"{r['title']} - {vt}"


def _pulls(spark, root):
    rows = [r.asDict() for r in read_table(spark, root, "shop_variants").collect()]
    first, last = min(r["pulled_at"] for r in rows), max(r["pulled_at"] for r in rows)
    stored = {r["variant_id"]: r for r in rows if r["pulled_at"] == first}
    incoming = {r["variant_id"]: r for r in rows if r["pulled_at"] == last}
    return stored, incoming


def _changed(a, b):
    for c in TRACKED:
        x, y = a[c], b[c]
        if c == "body_html":
            x, y = reference_text(x), reference_text(y)
        if _norm(x) != _norm(y):
            return True
    return False


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_changed_and_new_variants(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    stored, incoming = _pulls(spark, root)
    want_changed = {k for k in incoming if k in stored and _changed(incoming[k], stored[k])}
    want_new = set(incoming) - set(stored)
    assert {r.variant_id for r in catalog.changed_variants(spark, root).collect()} == want_changed
    got = {r.variant_id: r.change for r in catalog.embed_changed(spark, root).collect()}
    assert got == {**{k: "new" for k in want_new}, **{k: "changed" for k in want_changed}}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_keyed_upsert_values(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    stored, incoming = _pulls(spark, root)
    got = {r.variant_id: r.asDict() for r in catalog.keyed_upsert(spark, root).collect()}
    assert set(got) == set(stored) | set(incoming)
    for k, row in got.items():
        if k not in stored:
            src = {c: incoming[k].get(c) for c in row}
            src["product_key"] = _key(incoming[k])
        elif k in incoming and _changed(incoming[k], stored[k]):
            src = {c: (incoming[k] if c in UPDATED_ON_CHANGE else stored[k]).get(c) for c in row}
            src["product_key"] = _key(incoming[k])
        else:
            src = {c: stored[k].get(c) for c in row}
            src["product_key"] = _key(stored[k])
        assert row == src, k
