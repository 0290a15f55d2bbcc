"""HTML to text against a brute-force reading with Python's own HTML parser."""

from __future__ import annotations

import os
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from mercato.functions.text import html_to_clean_text, html_to_text
from mercato.sources.tables import read_table


class _Runs(HTMLParser):
    """Collects the text runs between tags, skipping scripts, styles and comments."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.runs: list[str] = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if not self.skip and data:
            self.runs.append(data)


def reference_text(html: str | None) -> str:
    if html is None:
        return ""
    parser = _Runs()
    parser.feed(html)
    parser.close()
    return " ".join(parser.runs).strip()


def reference_clean_text(html: str | None) -> str:
    return " ".join(reference_text(html).split())


# Made-up fragments for the test, with the awkward cases: entities, nested scripts with
# markup inside, comments between words, no-break spaces and line breaks.
FRAGMENTS = [
    "<p>a &amp;</p><script>x</script><p> b</p>",
    "<div>Jab&oacute;n <b>natural</b>&nbsp;100&#37;</div>\n<!-- hidden -->\n<p>fin</p>",
    "<style>p {color: red}</style><p>uno</p><script>if (a < b) {document.write('</p>')}</script>dos",
    "texto sin etiquetas",
    "",
    None,
    "<p>  espacios   internos\tcon\ttabs  </p>",
    "<ul><li>uno</li><li>dos &lt;tres&gt;</li></ul>",
]


def test_fragments_match_python_parser(spark):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(FRAGMENTS)], "i int, h string")
    got = {r.i: (r.t, r.c) for r in df.select(
        "i", html_to_text(F.col("h")).alias("t"), html_to_clean_text(F.col("h")).alias("c"))
        .collect()}
    for i, h in enumerate(FRAGMENTS):
        assert got[i] == (reference_text(h), reference_clean_text(h)), h


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_catalog_descriptions_match_python_parser(spark, data_dir, tables):
    variants = read_table(spark, os.path.join(data_dir, tables), "shop_variants",
                          ["variant_id", "body_html"]).dropDuplicates()
    rows = variants.select("body_html", html_to_text(F.col("body_html")).alias("t"),
                           html_to_clean_text(F.col("body_html")).alias("c")).collect()
    bad = [r.body_html for r in rows
           if (r.t, r.c) != (reference_text(r.body_html), reference_clean_text(r.body_html))]
    assert not bad, bad[:3]
