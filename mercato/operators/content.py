"""Blog content operators: posts with their blog, cleaned text and a keyed post sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import html_to_clean_text
from mercato.operators import catalog as cat

# Post fields compared to detect a change, and those a change overwrites (created_at and
# tags keep their stored values).
POST_TRACKED = ["title", "body_html", "updated_at"]
POST_UPDATED_ON_CHANGE = ["title", "body_html", "summary_html", "author", "updated_at",
                          "published_at", "handle", "body_text", "summary_text", "blog_title",
                          "blog_handle"]


def posts_with_blog(posts: DataFrame, blogs: DataFrame) -> DataFrame:
    """Every post whose blog exists, with the blog's title and handle."""
    b = blogs.select(F.col("id").alias("blog_id"), F.col("title").alias("blog_title"),
                     F.col("handle").alias("blog_handle"))
    return posts.join(b, "blog_id", "inner")


def clean_posts(posts: DataFrame) -> DataFrame:
    """Posts with plain-text body and summary (scripts, styles and comments removed)."""
    return posts.withColumns({
        "body_text": html_to_clean_text(F.col("body_html")),
        "summary_text": html_to_clean_text(F.col("summary_html")),
    })


def classify_posts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    return cat.classify_changes(incoming, stored, "id", POST_TRACKED, html_columns=())


def upsert_posts(tagged: DataFrame, columns: list[str], incoming_columns: set[str]):
    return cat.upsert_columns(tagged, columns, "id", POST_UPDATED_ON_CHANGE, incoming_columns)
