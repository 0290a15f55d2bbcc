"""Comparing a stored history with its feed: by day, then by document, then row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize

MISSING, CHANGED, REPEATED = "missing", "changed", "repeated"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values; a null differs from an empty text."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def _both(feed: DataFrame, stored: DataFrame, key: str, day: str) -> DataFrame:
    columns = sorted(feed.columns)
    side = lambda df, fed: df.select(F.col(key).alias("key"), F.col(day).alias("day"), row_digest(columns).alias("digest"),
                                     F.lit(fed).alias("fed"), F.lit(1 - fed).alias("kept"))
    return side(feed, 1).unionByName(side(stored, 0))


def _differing(both: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` whose rows differ between the two sides, in any order but counting repeats.

    Each side's digests are added up per value, so one row per value leaves each task.  Equal
    sums of 120 bits mean equal rows, up to chance matches.
    """
    part = lambda start: F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(20,0)") * (F.col("fed") - F.col("kept"))
    sums = both.groupBy(by).agg(F.sum(part(1)).alias("a"), F.sum(part(16)).alias("b"), F.sum(F.col("fed") - F.col("kept")).alias("rows"))
    return sums.where("a <> 0 or b <> 0 or rows <> 0").select(by)


def differing_days(feed: DataFrame, stored: DataFrame, day: str) -> DataFrame:
    """Days whose rows differ between the two tables."""
    return _differing(_both(feed, stored, day, day), "day").withColumnRenamed("day", day)


def compare_documents(feed: DataFrame, stored: DataFrame, key: str, day: str) -> DataFrame:
    """Documents whose rows differ: key, day, finding, feed_rows and stored_rows.

    A document is all rows of one ``key``, on one day on each side.  It is missing if
    nothing of it is stored, changed if the distinct rows differ (also if the feed no longer has
    it), else repeated.  Only documents of days that differ are compared, and only the rows
    of documents that differ are shuffled.
    """
    days = materialize(differing_days(feed, stored, day), "differing_days")
    on_days = lambda df: df.join(days, day, "left_semi")
    wrong = materialize(_differing(_both(on_days(feed), on_days(stored), key, day), "key"), "differing_documents")
    of_wrong = lambda df: on_days(df).join(wrong, F.col(key).eqNullSafe(wrong["key"]), "left_semi")
    rows = (_both(of_wrong(feed), of_wrong(stored), key, day).groupBy("key", "digest")
            .agg(F.sum("fed").alias("fed"), F.sum("kept").alias("kept"),
                 F.max(F.struct("fed", "day")).alias("latest")))
    documents = rows.groupBy("key").agg(
        F.max("latest")["day"].alias(day), F.sum("fed").alias("feed_rows"), F.sum("kept").alias("stored_rows"),
        F.bool_or((F.col("fed") > 0) != (F.col("kept") > 0)).alias("differ"),
        F.bool_or(F.col("fed") != F.col("kept")).alias("found"))
    finding = F.when(F.col("stored_rows") == 0, MISSING).when(F.col("differ"), CHANGED).otherwise(REPEATED)
    return documents.where("found").select(F.col("key").alias(key), day, finding.alias("finding"), "feed_rows", "stored_rows")
