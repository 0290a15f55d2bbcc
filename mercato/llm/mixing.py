"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   most: float = 3.0) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, take ``weights`` in turn, over and over.
    Targets add up to all sizes and follow the weights, but none passes ``most`` times its
    source's size; what that leaves goes to the others by weight.

    A source is held at its limit if its limit per unit of weight is below the common
    level.  Ordered by that ratio the held sources come first, and the level that the rest
    would get rises up to the last held source and falls after it, so its greatest value is
    the level.  The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, onward = (ratio.rowsBetween(Window.unboundedPreceding, -1),
                      ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int") + 1)
    total = F.sum("source_size").over(Window.partitionBy())
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            # The level if this source and all after it are free.
            .withColumn("level", (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size",
                    F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def draw_by() -> Column:
    """What fixes a document's draw: its id, or the hash of its text if it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("draw_by")


def copies_taken(seed: Column) -> Column:
    """Copies of a row that has ``draw_by`` and its source's ``target`` and ``source_size``."""
    rate = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    draw = F.pmod(F.xxhash64("draw_by", seed), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def of_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add to each row what ``sources`` holds of its source, null included."""
    return rows.join(sources.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")


def source_draws(sizes: DataFrame, weights: tuple[float, ...], most: float, seed: int, tries: int) -> DataFrame:
    """(source, source_size, target, seed) from rows of (draw_by, source, size).

    One pass adds up what each source would give under each of ``tries`` seeds; a source
    gets the one that comes closest to its target.  Written, with a row per source, so that
    Spark knows the size when it plans joins.
    """
    targets = materialize(source_targets(sizes, weights, most), "targets")
    taken = of_source(sizes, targets).groupBy("source", "source_size", "target").agg(
        *(F.sum(F.col("size") * copies_taken(F.lit(seed + k))).alias(f"taken_{k}") for k in range(tries)))
    misses = F.array(*(F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("miss"), F.lit(seed + k).alias("seed"))
                       for k in range(tries)))
    return materialize(taken.select("source", "source_size", "target", F.array_min(misses)["seed"].alias("seed")), "draws")


def mix_counts(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
               seed: int = 17, tries: int = 32) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies).

    A source's rate is its target over its size.  Each document is taken floor(rate) times,
    and once more if a number that its id and its source's seed fix falls below the fraction.
    The seed is the best of ``tries`` from ``seed`` on, so that sources of few documents come
    near their targets too; reruns agree.  Sizes count words.  A source without words
    has rate 0.  Rows that repeat an id are taken alike, as are equal texts without an id.
    """
    sizes = materialize(documents.select("doc_id", draw_by(), "source", word_count("text").alias("size")), "sizes")
    drawn = of_source(sizes, source_draws(sizes, weights, most, seed, tries))
    return drawn.withColumn("copies", copies_taken(F.col("seed"))).drop("draw_by", "seed")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
                seed: int = 17, tries: int = 32) -> DataFrame:
    """The mixed corpus: every row of ``documents`` as often as :func:`mix_counts` says."""
    rows = documents.select(F.struct(*documents.columns).alias("row"), draw_by(), "source")
    sizes = materialize(documents.select(draw_by(), "source", word_count("text").alias("size")), "sizes")
    return (of_source(rows, source_draws(sizes, weights, most, seed, tries))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(True), copies_taken(F.col("seed")).cast("int"))))
            .select("row.*"))
