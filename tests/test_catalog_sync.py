"""The stored catalog and post tables against a plain replay of everything they were fed."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators import catalog as ops
from mercato.plans import catalog, content
from mercato.schemas import CATALOG_COLUMNS, CROSSWALK_COLUMNS
from mercato.sources.tables import read_table
from mercato.sources.vectors import VectorStore
from mercato.sources.versioned import VersionedTable


class Recorder:
    """An encoder that remembers in a folder which texts it was given."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __call__(self, texts):
        for text in texts:
            with open(os.path.join(self.folder, str(abs(hash(text)))), "a") as file:
                file.write(f"{text}\n")
        return np.array([[len(t or "")] * 1536 for t in texts], np.float32).reshape(-1, 1536)

    def texts(self):
        return sorted(line for name in os.listdir(self.folder) for line in open(os.path.join(self.folder, name)).read().splitlines())


def replay(pulls):
    """{variant_id: stored row} after upserting cleaned pulls one by one."""
    blank = lambda v: None if v in (None, "", "nan", "None") else v
    stored = {}
    for moment in sorted({p["pulled_at"] for p in pulls}):
        for row in (p for p in pulls if p["pulled_at"] == moment):
            old = stored.get(row["variant_id"])
            if old is None:
                stored[row["variant_id"]] = {c: row[c] for c in CATALOG_COLUMNS}
            elif any(blank(old[c]) != blank(row[c]) for c in ops.TRACKED):
                old.update({c: row[c] for c in ops.UPDATED_ON_CHANGE})
    return stored


@pytest.fixture(params=["odd", "sf0.01"])
def feed(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_catalog_continues_from_pull_to_pull(spark, feed, tmp_path):
    """A first run over all pulls but the last and a second one over all give what a replay
    gives, and no product key is encoded twice."""
    variants = read_table(spark, feed, "shop_variants")
    last = variants.agg(F.max("pulled_at")).first()[0]
    early = str(tmp_path / "early")
    variants.where(F.col("pulled_at") < F.lit(last)).write.parquet(f"{early}/shop_variants.parquet")
    read_table(spark, feed, "erp_products").write.parquet(f"{early}/erp_products.parquet")
    (tmp_path / "seen").mkdir()
    encoder, target = Recorder(tmp_path / "seen"), str(tmp_path / "catalog")

    catalog.catalog_sync(spark, early, encoder, target)
    first = encoder.texts()
    found = {r.variant_id: r.asDict() for r in catalog.catalog_sync(spark, feed, encoder, target).collect()}

    clean = ops.with_product_key(variants.withColumn("body_html", catalog.text_col(F.col("body_html"))))
    expected = replay([r.asDict() for r in clean.collect()])
    assert {k: {c: r[c] for c in CATALOG_COLUMNS} for k, r in found.items()} == expected
    assert all(r["embedding"] == [len(r["product_key"] or "")] * 1536 for r in found.values())
    assert len(encoder.texts()) == len(set(encoder.texts())) > len(first)

    products = {}
    for p in read_table(spark, feed, "erp_products").orderBy("id").collect():
        if p.code is not None:
            products[p.code.strip()] = p
    for row in found.values():
        match = products.get(row["variant_sku"].strip()) if row["variant_sku"] is not None else None
        assert (row["odoo_id"], row["odoo_name"], row["odoo_code"]) == (
            (match.id, match.name, match.code) if match else (None, None, None))
    assert list(row)[-7:] == [c for c, _ in CROSSWALK_COLUMNS]


def test_daily_runs_add_up(spark, feed):
    runs = catalog.catalog_daily_sync(spark, feed).orderBy("run").collect()
    pulls = read_table(spark, feed, "shop_variants").groupBy("pulled_at").agg(F.countDistinct("variant_id")).collect()
    sizes = dict(map(tuple, pulls))
    assert [r.pulled_at for r in runs] == sorted(sizes) + [max(sizes)]
    before = 0
    for r in runs:
        assert (r.rows_before, r.rows_before + r.inserted) == (before, r.rows_after)
        assert r.inserted + r.changed + r.unchanged == sizes[r.pulled_at]
        before = r.rows_after
    assert (runs[-1].inserted, runs[-1].changed) == (0, 0) and runs[0].inserted and runs[1].changed
    synced = catalog.catalog_sync(spark, feed)
    assert (synced.count(), synced.where("odoo_id is not null").count()) == (runs[-1].rows_after, runs[-1].matched)


def test_posts_change_by_title_body_or_time(spark, tmp_path):
    """The posts are made up for the test."""
    blogs = spark.createDataFrame([(1, "News", "news")], "id long, title string, handle string")
    columns = ["id", "blog_id", "title", "body_html", "summary_html", "author", "created_at", "updated_at", "published_at", "tags", "handle"]
    post = lambda id, blog=1, **other: tuple(({"id": id, "blog_id": blog, "title": f"t{id}", "body_html": "<p>a  b</p>", "tags": "x",
                                               "created_at": "1", "updated_at": "1"} | other).get(c) for c in columns)
    kinds = ", ".join(f"{c} {'long' if c in ('id', 'blog_id') else 'string'}" for c in columns)
    root = str(tmp_path / "posts")
    sync = lambda rows: {r.id: r for r in content.blog_sync(spark, spark.createDataFrame(rows, kinds), blogs, table_root=root).collect()}
    first = sync([post(1), post(2), post(3), post(4, blog=9)])
    assert sorted(first) == [1, 2, 3] and first[1].body_text == "a b" and first[1].blog_title == "News"
    again = sync([post(1, tags="y"), post(2, title="new", tags="y"), post(3, updated_at="2", author="Ana"), post(5)])
    assert again[1] == first[1]
    assert (again[2].title, again[2].tags) == ("new", "x") and again[2].title_embedding != first[2].title_embedding
    assert (again[3].author, again[3].title_embedding) == ("Ana", first[3].title_embedding)
    assert sorted(again) == [1, 2, 3, 5]
    assert VersionedTable(spark, root).read().columns == content.POST_COLUMNS


def test_vectors_of_missing_and_repeated_texts(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path / "vectors"), lambda texts: np.array([[len(t)] for t in texts], np.float32), 1)
    rows = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, None), (4, "")], "id long, vector string")
    assert store.attach(rows, "vector").where("embedding is not null").count() == 0
    assert [store.add(rows, "vector"), store.add(rows, "vector")] == [2, 0]
    assert {r.id: r.embedding for r in store.attach(rows, "vector").collect()} == {1: [2.0], 2: [2.0], 3: [0.0], 4: [0.0]}
