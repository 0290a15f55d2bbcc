"""Relation texts of the ERP: pairs like [12, 'Todos / Venta'] and tag lists like [1, 4]."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relation_items(text: Column) -> Column:
    """The elements of a list literal as strings; anything else is an empty list.

    Python list reprs use single quotes, which the JSON reader accepts; their \\xNN escapes
    and None become JSON's own.
    """
    known = F.when(text.rlike(r"(?s)^\s*\[.*\]\s*$"), F.regexp_replace(text, r"\\x([0-9a-fA-F]{2})", r"\\u00$1"))
    read = lambda t: F.from_json(t, "array<string>", {"allowSingleQuotes": "true"})
    without_none = F.regexp_replace(known, r"(?<=[\[,])\s*None\s*(?=[,\]])", "null")
    return F.coalesce(read(known), read(without_none), F.array().cast("array<string>"))


def relation_id(text: Column, position: int = 0) -> Column:
    """The element at ``position`` as a bigint id, null when missing or not a number."""
    return F.get(relation_items(text), position).try_cast("bigint")


def relation_name(text: Column, position: int = 1) -> Column:
    return F.get(relation_items(text), position)
