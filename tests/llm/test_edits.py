"""What small edits change: likeness of texts, white space around removed passages, small sources."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mercato.llm import fingerprints, mixing, substrings


def likeness(spark, pairs):
    table = spark.createDataFrame(pairs, "a string, b string")
    trees = table.select(fingerprints.merkle_tree("a").alias("a"), fingerprints.merkle_tree("b").alias("b"))
    return [r[0] for r in trees.select(fingerprints.likeness("a", "b")).collect()]


def test_one_inserted_character_hardly_lowers_the_likeness(spark):
    draw = random.Random(8)
    made = lambda letters, n: "".join(draw.choices(letters, k=n))
    texts = [made("etaoin shrdlu cmfwyp vbgkq", 3500), made("0123456789abcdef", 3500), made("жизнь это вода ", 3500),
             made("水火木金土日月山川田、。", 3500)]
    for text, like in zip(texts, likeness(spark, [(t, "x" + t) for t in texts])):
        assert 0.9 < like < 1, text[:20]
    lines = [made("etaoin shrdlu", 80) for _ in range(40)]
    moved, unlike = likeness(spark, [("\n".join(lines), "\n".join(["new", *lines])), (texts[0], texts[2])])
    assert moved > 0.9 and unlike < 0.1


@pytest.mark.parametrize("text,spans,kept", [
    ("a b c", [[0, 3]], ""),
    ("one\n  two x y\nthree\n", [[2, 4]], "one\n  two\nthree\n"),
    ("one\n\nx y\nthree", [[1, 3]], "one\n\nthree"),
    ("  x y one  two\tx", [[0, 2], [4, 5]], "  one  two"),
    ("é x y ü x", [[1, 2], [3, 4]], "é ü"),
])
def test_text_around_a_removed_passage_stays(text, spans, kept):
    assert substrings.without_words(text, spans) == kept


def test_removed_passage_leaves_other_lines(spark):
    shared = " ".join(f"s{k}" for k in range(20))
    rows = [(1, f"first\n{shared}"), (2, f"  own line\n\n{shared}\nlast  line\n")]
    found = substrings.remove_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in found.collect()} == {1: rows[0][1], 2: "  own line\n\nlast  line\n"}


def test_small_sources_come_near_their_targets(spark):
    rows = spark.range(400).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 8).alias("source"),
        F.repeat(F.lit("w "), (F.pmod(F.xxhash64("id"), F.lit(90)) + 10).cast("int")).alias("text"))
    mix = mixing.mix_counts(rows)
    found = mix.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(found) == 8 and all(r.taken == pytest.approx(r.target, rel=0.1) for r in found)
    assert mixing.mix_sources(rows).count() == mix.agg(F.sum("copies")).first()[0]
