"""Blog jobs: gather posts with their blog and keep a cleaned, title-embedded table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import catalog as cat
from mercato.operators import content as ops
from mercato.operators.embeddings import EMBEDDING_DIM, Encoder
from mercato.session import materialize, new_run_dir
from mercato.sources.vectors import VectorStore
from mercato.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

POST_COLUMNS = ["id", "blog_id", "title", "body_html", "summary_html", "author", "created_at",
                "updated_at", "published_at", "tags", "handle", "body_text", "summary_text",
                "blog_title", "blog_handle"]


def post_vectors(table: VersionedTable, encoder: Encoder | None = None, dim: int = EMBEDDING_DIM) -> VectorStore:
    """The vectors of the posts' titles, stored beside their table."""
    return VectorStore(table.spark, f"{table.root}-vectors", encoder, dim)


def sync_posts(table: VersionedTable, incoming: DataFrame, encoder: Encoder | None = None,
               dim: int = EMBEDDING_DIM) -> dict[str, int]:
    """Insert new posts and update changed ones (title, body or update time) in a new version
    of the table; only titles that were never stored are encoded."""
    incoming, current = incoming.select(*POST_COLUMNS), table.read()
    if current is None:
        current = incoming.limit(0)
    tagged = ops.classify_posts(incoming, current)
    merged = materialize(tagged.select(*ops.upsert_posts(tagged, POST_COLUMNS, set(POST_COLUMNS)),
                                       F.col("_status")), "post_changes")
    post_vectors(table, encoder, dim).add(merged.filter(F.col("_status").isin(cat.NEW, cat.CHANGED)), "title")
    table.commit(merged.drop("_status"))
    counts = dict(merged.groupBy("_status").count().collect())
    return {"new": counts.get(cat.NEW, 0), "changed": counts.get(cat.CHANGED, 0)}


def blog_sync(spark: SparkSession, posts: DataFrame, blogs: DataFrame,
              encoder: Encoder | None = None, table_root: str | None = None) -> DataFrame:
    """Whole job: gather posts with their blog, clean them, and sync the post table.

    Syncing the same posts a second time changes nothing.
    """
    root = table_root or f"{new_run_dir(spark, 'blog_sync')}/posts"
    table = VersionedTable(spark, root)
    incoming = ops.clean_posts(ops.posts_with_blog(posts, blogs))
    counts = sync_posts(table, incoming, encoder)
    log.info("blog_sync %s", counts)
    return post_vectors(table).attach(table.read(), "title", "title_embedding")
