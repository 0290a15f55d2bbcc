"""Large tables: work is dealt to more tasks and only what is needed moves.  All rows are made up."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from mercato.functions.text import html_to_clean_text
from mercato.operators import reconcile
from mercato.operators.inventory import unstored_rows
from mercato.operators.orders import distinct_orders
from mercato.operators import sales as ops
from mercato.plans import sales
from mercato.schemas import TABLES


def table(spark, name, rows):
    """Rows of a table of which only some columns are given; the rest is null."""
    schema = TABLES[name]
    given = spark.createDataFrame(rows)
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in schema.fields])


def test_ledger_rows_are_distinct_and_dealt_to_the_given_tasks(spark):
    headers = [{"salesInvoiceId": k, "docnumber": f"D{k}", "issuedDate": day}
               for k in range(20) for day in ("2024-01-02", "2024-01-02T10:00:00", "n/a")]
    lines = [{"id": 3 * k + n, "sale_order": f"D{k}", "items_product_sku": sku, "items_quantity": 1}
             for k in range(20) for n, sku in enumerate("aab")]
    ledger = ops.distinct_sales_lines(table(spark, "erp_orders", headers).select(*sales.LEDGER_HEADER_COLUMNS),
                                      table(spark, "erp_order_lines", lines).select(*sales.LEDGER_LINE_COLUMNS), 13)
    found = Counter((r.docnumber, r.items_product_sku, r.issuedDate) for r in ledger.collect())
    assert found == Counter((f"D{k}", sku, "2024-01-02") for k in range(20) for sku in "ab")
    assert ledger.rdd.getNumPartitions() == 13


def test_pairs_in_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 5)
    documents = {f"D{k}": {f"S{k % 7}", f"S{k % 5}", "S0", "é"} for k in range(40)}
    lines = [{"id": 100 * k + n, "sale_order": d, "items_product_sku": f" {sku}", "items_quantity": 1}
             for k, (d, skus) in enumerate(documents.items()) for n, sku in enumerate([*skus, "S0"])]
    table(spark, "erp_order_lines", lines).write.parquet(str(tmp_path / "erp_order_lines.parquet"))
    shared, held = defaultdict(Counter), Counter()
    for skus in documents.values():
        held.update(skus)
        for sku, other in permutations(skus, 2):
            shared[sku][other] += 1
    expected = {(sku, place, other, n, n / held[sku]) for sku, others in shared.items()
                for place, (other, n) in enumerate(sorted(others.items(), key=lambda o: (-o[1], o[0]))[:5], 1)}
    assert {tuple(r) for r in sales.bought_together(spark, str(tmp_path)).collect()} == expected


def test_only_documents_that_differ_are_compared_by_row(spark, monkeypatch):
    kept = {}
    write = reconcile.materialize
    monkeypatch.setattr(reconcile, "materialize", lambda df, label: kept.setdefault(label, write(df, label)))
    schema = "id long, day string, v string"
    feed = [(k, "2024-01-02", v) for k in range(50) for v in "ab"] + [(None, "2024-01-02", "a")]
    stored = [r for r in feed if r[0] not in (3, None)] + [(4, "2024-01-02", "a"), (5, "2024-01-02", None)]
    found = reconcile.compare_documents(spark.createDataFrame(feed, schema), spark.createDataFrame(stored, schema), "id", "day")
    assert {(r.id, r.finding, r.feed_rows, r.stored_rows) for r in found.collect()} == {
        (3, "missing", 2, 0), (None, "missing", 1, 0), (4, "repeated", 2, 3), (5, "changed", 2, 3)}
    assert {r.key for r in kept["differing_documents"].collect()} == {3, None, 4, 5}


def test_only_character_references_go_to_python(spark, capsys):
    text = spark.createDataFrame([("&amp;&lt;a &notit; &#65;&#xe9 b &; & c&eacute",)], "t string").select(
        html_to_clean_text(F.col("t")).alias("v"))
    assert text.first().v == "&<a ¬it; Aé b &; & cé"
    text.explain()
    plan = capsys.readouterr().out
    assert "decode(regexp_extract_all(" in plan


def test_nightly_sales_in_many_tasks(spark, data_dir, tmp_path, monkeypatch):
    def stored(lines_per_task):
        monkeypatch.setattr(sales, "LINES_PER_TASK", lines_per_task)
        root, target = f"{data_dir}/sf0.001", str(tmp_path / str(lines_per_task))
        for night in ("2024-11-30", "2024-12-31", "2024-12-31"):
            sales.append_new_sales(spark, root, target, night)
        return Counter(map(tuple, spark.read.parquet(target).collect()))

    assert stored(100) == stored(1_000_000)


def test_repeats_of_orders_and_stock_rows_are_removed_in_the_given_tasks(spark):
    orders = distinct_orders(spark.createDataFrame([(k % 40, "order") for k in range(100)], "id long, name string"), tasks=13)
    assert sorted(r.id for r in orders.collect()) == list(range(40))
    assert orders.rdd.getNumPartitions() == 13
    sheet = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), (None, None), ("b", 2), ("b", 2), (None, 3)], "sku string, stock int")
    stored = spark.createDataFrame([("a", 1), (None, None), ("c", 4)], "sku string, stock int")
    for held, new in ((None, {("a", 1), ("a", None), (None, None), ("b", 2), (None, 3)}), (stored, {("a", None), ("b", 2), (None, 3)})):
        found = unstored_rows(sheet, held, 13)
        assert Counter(map(tuple, found.collect())) == Counter(new)
        assert found.rdd.getNumPartitions() == 13
