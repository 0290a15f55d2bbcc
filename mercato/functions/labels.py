"""Interest labels of web-store purchases, from category and product-name rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions.text import fold_accents

# Category rules: label, and the substrings of the raw category name (case and accents
# matter) that give it.
CATEGORY_RULES: list[tuple[str, list[str]]] = [
    ("Shampoo", ["TENSIOACTIVOS"]),
    ("Jabones", ["JABÓN SÓLIDO"]),
    ("Velas", ["VELA", "ENVASES PARA VELAS", "ESENCIAS PARA VELAS", "MOLDES PARA VELAS"]),
    ("Aceites", ["ACEITES NATURALES"]),
    ("Aromaterapia", ["ACEITES ESENCIALES"]),
    ("Cremas", ["CREMAS"]),
    ("Exfoliantes", ["EXFOLIANTES"]),
    ("Productos Terminados", ["AGUA PARA ROPA", "BOMBAS EFERVECENTES", "SALES DE BAÑO",
                              "JABONES DE LUFFA", "JABONES", "LIPS"]),
    ("Labiales", ["SABORES AROMÁTICOS"]),
]

# Name rules: label, and the regular expressions searched (unanchored) in the product
# name after lower-casing and removing accents.
NAME_RULES: list[tuple[str, list[str]]] = [
    ("Shampoo", ["prensa"]),
    ("Jabones", [r"base\s*(de\s*)?jab[oó]n"]),
    ("Velas", ["soya"]),
    ("Aromaterapia", ["aceite esencial"]),
    ("Cremas", ["nova", "no ionica"]),
    ("Home Spray", ["spray", "atomizador"]),
    ("Bombas Efervecentes", ["acido citrico", "bicarbonato"]),
    ("Sales", ["sal mineral", "sal epsom"]),
]


def all_labels(category_rules=CATEGORY_RULES, name_rules=NAME_RULES) -> list[str]:
    """Every label the rules can give, sorted."""
    return sorted({label for label, _ in category_rules} | {label for label, _ in name_rules})


def _any(tests: list[Column]) -> Column:
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def _is_plain(pattern: str) -> bool:
    return not any(ch in pattern for ch in "\\[](){}.*+?^$|")


def label_flags(category: Column, name: Column, category_rules=CATEGORY_RULES,
                name_rules=NAME_RULES) -> dict[str, Column]:
    """One boolean column per label: does any of its rules fire?  Null text never fires."""
    folded = fold_accents(name)
    tests: dict[str, list[Column]] = {}
    for label, needles in category_rules:
        tests.setdefault(label, []).extend(
            F.coalesce(category.contains(n), F.lit(False)) for n in needles)
    for label, patterns in name_rules:
        tests.setdefault(label, []).extend(
            F.coalesce(folded.contains(p) if _is_plain(p) else folded.rlike("(?U)" + p),
                       F.lit(False))
            for p in patterns)
    return {label: _any(t) for label, t in tests.items()}


def labels_array(flags: dict[str, Column]) -> Column:
    """Sorted array of the labels whose flag is true (empty when none)."""
    labels = sorted(flags)
    return F.array_compact(F.array(*[F.when(flags[l], F.lit(l)) for l in labels]))


def labels_sql(category: str = "category_name", name: str = "product_name",
               category_rules=CATEGORY_RULES, name_rules=NAME_RULES) -> str:
    """The label rules as a DuckDB list expression, for checking against another engine."""
    folded = f"lower(strip_accents({name}))"
    cases = []
    for label, needles in category_rules:
        for n in needles:
            cases.append(f"CASE WHEN contains({category}, '{n}') THEN '{label}' END")
    for label, patterns in name_rules:
        for p in patterns:
            cases.append(f"CASE WHEN regexp_matches({folded}, '{p}') THEN '{label}' END")
    return ("list_sort(list_distinct(list_filter([" + ", ".join(cases)
            + "], lambda x: x IS NOT NULL)))")
