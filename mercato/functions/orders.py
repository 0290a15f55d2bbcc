"""Expressions over nested shop orders: note attributes, first elements, cart text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_note(notes: Column, name: str) -> Column:
    """Value of the last name/value entry called exactly ``name``; null when none."""
    return F.try_element_at(F.filter(notes, lambda n: n["name"] == F.lit(name)),
                            F.lit(-1))["value"]


def blank(c: Column) -> Column:
    """'' for a missing path or a null value."""
    return F.coalesce(c.cast("string"), F.lit(""))


def items_number(lines: Column) -> Column:
    """Sum of line quantities; a null quantity counts 0, no lines give 0."""
    return F.coalesce(
        F.aggregate(lines, F.lit(0), lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0))),
        F.lit(0))


def cart_text(lines: Column) -> Column:
    """'[{sku, qty}{sku, qty}]' in stored line order, with null parts printed None."""
    def one(x):
        return F.concat(F.lit("{"), F.coalesce(x["sku"], F.lit("None")), F.lit(", "),
                        F.coalesce(x["quantity"].cast("string"), F.lit("None")), F.lit("}"))
    body = F.coalesce(F.array_join(F.transform(lines, one), ""), F.lit(""))
    return F.concat(F.lit("["), body, F.lit("]"))
