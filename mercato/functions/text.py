"""Text cleaning: Unicode trimming, placeholder blanks, accent folding and HTML to text."""

from __future__ import annotations

from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s covers every Unicode white space (no-break space included) under (?U).
_ENDS = r"(?U)^\s+|\s+$"
_RUNS = r"(?U)\s+"

# Values that the source systems use for "no value".
PLACEHOLDER_BLANKS = ["", "nan", "None"]

# Latin accented letters and the plain letters they fold to, for lower-case text.
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñçýÿ"
FOLDED = "aaaaaaeeeeiiiiooooouuuuncyy"

_SEP = "\u0001"
# A comment, script or style that is never closed lasts to the end.  A quoted attribute
# value may hold ">".
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_SCRIPT_STYLE = r"(?is)<(script|style)\b[^>]*>.*?(?:</\1\s*>|\z)"
_TAG = r"""<(?:/?[A-Za-z](?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*+|![^>]*|\?[^>]*)>"""

# A character reference as html.unescape finds it.
_REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(c, _ENDS, "")


def blank_as_null(c: Column, blanks: list[str] = PLACEHOLDER_BLANKS) -> Column:
    """Null for a missing value and for each placeholder text."""
    text = c.cast("string")
    return F.when(text.isin(*blanks), F.lit(None).cast("string")).otherwise(text)


def fold_accents(c: Column) -> Column:
    """Lower-case text with Latin accents removed, also those stored as marks of their own."""
    return F.regexp_replace(F.translate(F.lower(c), ACCENTED, FOLDED), r"\p{Mn}+", "")


def _text_runs(html: Column) -> Column:
    """Text between tags joined by one space; comments, scripts and styles removed."""
    s = F.coalesce(html, F.lit(""))
    s = F.regexp_replace(s, _COMMENT, _SEP)
    s = F.regexp_replace(s, _SCRIPT_STYLE, _SEP)
    s = F.regexp_replace(s, _TAG, _SEP)
    runs = F.filter(F.split(s, _SEP), lambda r: r != "")
    return F.array_join(runs, " ")


def decode_entities(c: Column) -> Column:
    """Decode named and numeric character references by the rules of HTML5, which also
    know names without a semicolon; the standard library has its table of 2,231 names.

    Only what may be a reference goes to Python, not the text around it.
    """
    @F.pandas_udf("array<string>")
    def decode(references: pd.Series) -> pd.Series:
        return references.map(lambda found: [unescape(r) for r in found], na_action="ignore")

    between = F.split(c, _REFERENCE)
    decoded = decode(F.regexp_extract_all(c, F.lit(_REFERENCE), F.lit(0)))
    return F.array_join(F.zip_with(between, decoded, lambda text, r: F.concat(text, F.coalesce(r, F.lit("")))), "")


def html_to_text(html: Column) -> Column:
    """Plain text of an HTML fragment, ends trimmed, inner white space kept; null gives ''."""
    return F.coalesce(strip_unicode(decode_entities(_text_runs(html))), F.lit(""))


def html_to_clean_text(html: Column) -> Column:
    """Plain text of an HTML fragment with every white-space run collapsed to one space."""
    collapsed = F.regexp_replace(decode_entities(_text_runs(html)), _RUNS, " ")
    return F.coalesce(strip_unicode(collapsed), F.lit(""))
