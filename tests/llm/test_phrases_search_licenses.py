"""Licence rules, ranked search and collocations against plain Python.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from mercato.llm import licenses, phrases, search
from mercato.llm.license_rules import Rule, default_rules
from mercato.llm.quotient import Permutation, add_equal, merge_pieces, write_pieces
from tests.llm import brute

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def documents(spark, rows):
    """Rows of (doc_id, lang, text) with a column whose name the operators use inside."""
    return spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, lang string, text string, item string")


def invented(seed, count, words=60):
    """Texts over a small vocabulary, so that phrases and whole texts repeat."""
    draw = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "Lo", "mi", "nué", "x1") for b in ("ra", "sto", "", "ß")]
    texts = []
    for _ in range(count):
        text = "".join(draw.choice(vocabulary[:draw.choice((3, 20))]) + draw.choice((" ", " ", "  ", "\t", ", ", ".\n", "-"))
                       for _ in range(draw.randrange(words)))
        texts.append(text)
    return texts


ODD = [(1001, None, None), (1002, "en", ""), (1003, "en", " .,;\n\t"), (1004, None, "ka ka ka ka ka ka ka ka"),
       (1005, "en", "kara " * 30_000)]


@pytest.mark.parametrize("size, bits", [(2, 1), (2, 31), (3, 20), (3, 31), (4, 5), (4, 16), (4, 18), (4, 31)])
def test_filters_keep_every_phrase_and_count(size, bits):
    draw = np.random.default_rng(size * 100 + bits)
    form = Permutation(size, bits)
    shards, expected = [], {}
    for shard in range(3):
        words = [draw.integers(0, min(6, 1 << bits), 500).astype(np.uint64) + np.uint64(max(0, (1 << bits) - 6)) for _ in range(size)]
        for phrase in zip(*(w.tolist() for w in words)):
            expected[phrase] = expected.get(phrase, 0) + 200
        high, low, counts = add_equal(*form.pack(words))
        shards += write_pieces(form, shard, high, low, counts * 200)
    found, again = {}, {}
    for prefix in {p["prefix"] for p in shards}:
        high, low, counts = merge_pieces(form, [p for p in shards if p["prefix"] == prefix])
        found |= dict(zip(zip(*(w.tolist() for w in form.unpack(high, low))), counts.tolist()))
        for piece in write_pieces(form, 0, high, low, counts, prefix):
            high, low, counts = merge_pieces(form, [piece])
            again |= dict(zip(zip(*(w.tolist() for w in form.unpack(high, low))), counts.tolist()))
    assert found == again == expected


def test_entries_that_agree_in_their_first_64_bits_stay_apart():
    high = np.array([7, 7, 7, 3], np.uint64)
    low = np.array([2, 1, 2, 0], np.uint64)
    assert [x.tolist() for x in add_equal(high, low, np.array([1, 10, 100, 5]))] == [[3, 7, 7], [0, 1, 2], [5, 10, 101]]


@pytest.mark.parametrize("sizes", [{}, {"shard_words": 900, "merged_shards": 2}])
def test_collocations(spark, sizes):
    texts = invented(1, 120)
    rows = [(k, ("en", "de", None, "und")[k % 4], t) for k, t in enumerate(texts + texts[:20])] + ODD
    found = phrases.collocations(documents(spark, rows), least=4, **sizes)
    expected = brute.collocations([(lang, text) for _, lang, text in rows], 4)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_collocations_of_nothing(spark):
    assert phrases.collocations(documents(spark, [])).collect() == []
    assert phrases.collocations(documents(spark, [(1, "en", "only once")])).collect() == []


def test_search_finds_the_exact_best(spark):
    texts = invented(2, 150)
    rows = [(k, "en", t) for k, t in enumerate(texts + texts[:15])] + ODD
    items = {1: "kara kasto LOra", 2: "nué x1 x1ß, misto", 3: None, 4: "unknown", 5: texts[3], 6: "ka"}
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    expected = brute.ranked({d: t for d, _, t in rows}, items)
    for sizes in ({}, {"first_look": 3, "items_at_once": 2}):
        found = search.search(documents(spark, rows), queries, **sizes)
        assert sorted(map(tuple, found.collect())) == expected


def test_search_without_ids_words_or_rows(spark):
    queries = spark.createDataFrame([(1, "ka"), (None, "lo"), (1, "lo")], "item_id long, text string")
    rows = documents(spark, [(None, "en", "ka"), (5, "en", "lo"), (5, "en", "lo lo"), (6, "en", "mi"), (7, "en", "mi")])
    found = search.search(rows, queries).collect()
    assert {(r.item_id, r["rank"], r.doc_id) for r in found} == {(i, k, 5) for i in (1, None) for k in (1, 2)}
    assert search.search(rows.limit(0), queries).collect() == []
    assert search.search(rows, queries.limit(0)).collect() == []


def test_license_places(spark):
    phrases_ = list(PHRASES) + ["gnu lesser general public license", "cc-by-nc 4.0", "Apache License, Version 2.0", "mit", "é"]
    draw = random.Random(3)
    rows = [(k, "en", " ".join(draw.choice(phrases_) for _ in range(draw.randrange(12)))) for k in range(60)] + ODD
    found = {r.doc_id: r for r in licenses.license_labels(licenses.scan_licenses(documents(spark, rows))).collect()}
    assert len(found) == len(rows)
    for doc_id, _, text in rows:
        r = found[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute.license_places(text, PHRASES)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", "lgpl-2.1"),
    ("You may use it under CC BY-NC-SA 4.0", "cc-by,cc-by-nc-sa-4.0"),
    ("Released under the MIT License.", "mit"),
    ("She studied at MIT and wrote about the general public.", ""),
    ("This is free and unencumbered software released into the public domain.", "unlicense")])
def test_license_labels(spark, text, labels):
    found = licenses.license_labels(licenses.scan_licenses(documents(spark, [(1, "en", text)])))
    assert found.first().labels == labels


def test_stronger_rules_cover_weaker_ones_inside_their_span():
    rules = [Rule(name, ("a", "b", "c"), name, 0.5) for name in ("b c", "a b c", "a b", "c", "c a")]
    _, found = licenses.Scanner(rules).scan("a b c a")
    assert [(d["label"], d["stands"]) for d in found] == [("a b c", True), ("a b", False), ("b c", True), ("c", False), ("c a", True)]
    assert len(default_rules()) > 300
