"""Every operator against plain Python, on small rows with nulls, ties and odd texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
from base64 import b32encode
from collections import Counter, defaultdict
from hashlib import sha1, sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm import (archive, blocks, chat, fingerprints, jobs, mixing, packing, quality, simhash,
                         substrings, tokens, vectors, wavelet)
from tests.llm import brute

DOCUMENTS = "doc_id long, text string, source string, block string, start int, count int, score int"


def prose(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeiounrst", k=draw.randint(1, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict:
    shared = prose(1, 40)
    near = prose(2, 300).split()
    out = {0: None, 1: "", 2: " \n\t ", 3: "Wort", 4: "a b c", 5: "ÄÖ é 　  x   y\n\n z", 6: prose(3, 9000),
           7: shared, 8: f"{prose(4, 5)}\n{shared}  {prose(5, 30)}", 9: f"{shared} {shared}", 10: "na " * 60,
           11: "<|endoftext|> </s> [INST] a<|b", 12: f"{prose(4, 5)}\n{shared}  {prose(5, 30)}"}
    for k in range(13, 40):
        near[k] = "neu"
        out[k * 3] = " ".join(near)
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(d, t, [None, "a", "b", "c"][d % 4], "x", 1, 2, 3) for d, t in texts.items()],
                                 DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_simhash_groups(documents, texts, nothing):
    found = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: (f"{r.fingerprint % (1 << 64):016x}", r.component_id) for r in found} == brute.simhash_groups(texts)
    assert simhash.near_duplicates(nothing).collect() == []


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_ring_finds_every_near_pair(spark, distance):
    draw = random.Random(distance)
    prints = [draw.getrandbits(64) for _ in range(40)]
    for base in prints[:20]:
        for changes in range(7):
            prints.append(base ^ sum(1 << b for b in draw.sample(range(64), changes)))
    prints = list(dict.fromkeys(prints))
    rows = spark.createDataFrame([(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)],
                                 "node long, fingerprint long")
    want = brute.components(range(len(prints)), [
        (a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= distance])
    for block_rows in (20_000, 3):  # also with every key cut into blocks
        links = [(r.a, r.b) for r in simhash.near_links(rows, distance, block_rows).collect()]
        assert brute.components(range(len(prints)), links) == want


@pytest.mark.parametrize("block_docs", [2, 2048])
def test_repeated_windows(documents, texts, nothing, block_docs):
    found = substrings.remove_repeated_windows(documents, carry=("block",), block_docs=block_docs, bucket_windows=500)
    rows = {r.doc_id: r for r in found.collect()}
    assert {d: (r.n_words, r.n_removed, r.kept_sha256) for d, r in rows.items()} == brute.kept_words(texts)
    assert rows[0].kept is None and rows[7].kept == texts[7] and rows[7].carried.block == "x"
    assert [(s.start, s.length) for s in rows[9].spans] == [(0, 80)]
    assert substrings.remove_repeated_windows(nothing).collect() == []


def test_blocks_are_bounded_however_ids_are_spread(spark):
    ids = [source * 10 ** 12 + k for source in (-1, 0, 3) for k in range(500)] + [7 ** k for k in range(11, 22)]
    rows = spark.createDataFrame([(k,) for k in [*ids, None]], "doc_id long").repartition(5)
    found = {r.doc_id: r.block for r in rows.withColumn("block", blocks.block_of(rows, "doc_id", 64)).collect()}
    assert found.pop(None) is None and len(found) == len(ids)
    in_order = [found[k] for k in sorted(ids)]
    assert in_order == sorted(in_order)
    assert max(Counter(in_order).values()) <= 64 and len(set(in_order)) <= 2 * len(ids) / 64 + 1


def test_repeated_ids_keep_each_other(spark):
    text = prose(8, 30)
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    found = substrings.remove_repeated_windows(rows).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 30), (1, 30)]


def test_vectors(spark):
    draw = np.random.default_rng(3)
    rows, base = [], draw.standard_normal((12, 16))
    for k in range(200):
        vector = (base[k % 12] + draw.standard_normal(16) * [0, 0.2, 0.35][k % 3]).astype(np.float32).tolist()
        rows.append((k, vector, None if k % 41 == 0 else k % 2))
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] + [1.0] * 15, 1), (203, [None] + [1.0] * 15, 1),
             (204, [], 1), (205, [1.0, 2.0], 1), (206, [2.0, 4.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    want = brute.vector_links(rows)
    for block_rows in (4096, 20):
        found = vectors.near_vectors(table, block_rows=block_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert vectors.near_vectors(table.limit(0)).collect() == []


def test_vectors_without_an_id_link_with_nothing(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.1], 0), (None, [1.0, 2.0], 0), (None, [3.0, -1.0], 0)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 0, 0, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_estimates_are_unbiased_and_bounds_hold():
    draw = np.random.default_rng(4)
    a, b = draw.standard_normal((300, 64)), draw.standard_normal((300, 64))
    b[:100] = a[:100] + 0.3 * b[:100]
    codes, factors, _ = vectors.encode(a)
    _, _, rotated = vectors.encode(b)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    cosines = unit(a) @ unit(b).T
    assert (vectors.upper_bound(codes, factors, rotated) >= cosines).all()
    corners = (np.unpackbits(codes, axis=1) * 2.0 - 1) / 8
    assert abs((corners @ rotated.T / factors[:, None] - cosines).mean()) < 0.005


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(st.lists(st.text(st.sampled_from("aB.,=\u0338\0é '\n\t 　\x1c1"), max_size=30), max_size=6))
@settings(max_examples=60, deadline=None)
def test_cached_words_give_the_tokenizers_ids(name, found):
    path = tokens.vocabulary_file(name)
    tokenizer = Tokenizer.from_file(path)
    ids, counts = tokens.shared_encoder(path, 1).encode(found)
    want = [e.ids + [1] for e in tokenizer.encode_batch(found, add_special_tokens=False)]
    assert ids.tolist() == sum(want, []) and counts.tolist() == list(map(len, want))


def whole_ids(texts, name, end_id):
    tokenizer = Tokenizer.from_file(tokens.vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id] for d, t in texts.items()}


def test_packing(documents, texts, nothing):
    path, window = tokens.vocabulary_file("byte_bpe_50k.json"), 128
    rows = packing.pack(documents, path, 1, window, docs_at_once=7).collect()
    want, got, sequences = whole_ids(texts, "byte_bpe_50k.json", 1), defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, r.length, r.sequence_length, r.padded_length))
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in got.items()} == want
    padding = 0
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces])[:-1].tolist()
        assert sum(p[1] for p in pieces) == pieces[0][2] <= pieces[0][3] <= window
        padding += pieces[0][3] - pieces[0][2]
    assert padding < 0.1 * sum(map(len, want.values()))
    assert packing.pack(nothing, path, 1).collect() == []


@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=14))
@settings(max_examples=100, deadline=None)
def test_cuts_are_the_best(steps):
    places, penalties, window = np.cumsum([0] + [s for s, _ in steps]).tolist(), [0] + [p for _, p in steps], 8
    cost = lambda cuts: sum(window - b + a for a, b in zip(cuts, cuts[1:])) + sum(penalties[places.index(c)] for c in cuts)
    best = [0] + [None] * (len(places) - 1)
    for j in range(1, len(places)):
        best[j] = min(best[i] + window - places[j] + places[i] for i in range(j) if places[j] - places[i] <= window) + penalties[j]
    cuts = packing.best_cuts(places, penalties, window)
    assert cuts[0] == 0 and cuts[-1] == places[-1] and cost(cuts) == best[-1]


def test_token_files(spark, documents, texts, nothing, tmp_path):
    path = str(tmp_path / "ids")
    wavelet.write_token_files(documents, path, tokens.vocabulary_file("word_bpe_49k.json"), 2, shard_docs=4)
    want = whole_ids(texts, "word_bpe_49k.json", 2)
    rows = wavelet.read_token_files(spark, path).join(wavelet.shard_starts(spark, path), "shard").collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == want
    at = np.cumsum([0] + [len(want[d]) for d in sorted(want)]).tolist()
    assert {r.doc_id: r.start + r.shard_start for r in rows} == dict(zip(sorted(want), at))
    wavelet.write_token_files(nothing, f"{path}0", tokens.vocabulary_file("word_bpe_49k.json"), 2)
    assert wavelet.read_token_files(spark, f"{path}0").collect() == []


@given(st.lists(st.integers(0, 15), max_size=1200))
@settings(max_examples=40, deadline=None)
def test_wavelet_lookups(ids):
    matrix = wavelet.WaveletMatrix.build(np.array(ids, np.uint32), 4)
    assert matrix.tokens().tolist() == ids
    assert [matrix.access(k) for k in range(0, len(ids), 97)] == ids[::97]
    for token in set(ids[:3]):
        where = [k for k, x in enumerate(ids) if x == token]
        assert matrix.count(token) == len(where) and matrix.count(token, len(ids) // 2) == ids[:len(ids) // 2].count(token)
        assert [matrix.locate(token, k) for k in range(len(where))][-5:] == where[-5:]
    with pytest.raises(IndexError):
        matrix.locate(15, ids.count(15))


def test_archive(spark, tmp_path):
    pages = {1: b"a", 2: b"", 3: b"a", 4: None, 5: "ü\r\n\r\n".encode(), 6: b"a", -7: b"once"}
    table = spark.createDataFrame([(k, "http://x\r\ny" if k % 2 else None, p) for k, p in pages.items()],
                                  "record_id long, uri string, payload binary")
    for least in (0, 1):
        path = str(tmp_path / str(least))
        archive.write_archive(table, path, least)
        assert spark.read.parquet(f"{path}/payloads").count() == 4
        last = {}
        for k, p in pages.items():
            last[p or b""] = max(k, last.get(p or b"", k))
        rows = archive.read_archive(spark, path).collect()
        assert len(rows) == len(pages)
        for r in rows:
            payload = pages[r.record_id] or b""
            keeper = last[payload] if len(payload) >= least else r.record_id
            assert bytes(r.payload) == payload and r.verified and r.payload_bytes == len(payload)
            assert r.payload_digest == b32encode(sha1(payload).digest()).decode()
            assert (r.record_type, r.refers_to) == (("response", None) if keeper == r.record_id else ("revisit", keeper))


def test_mixing(documents, texts, nothing):
    sizes, sources = {d: len(brute.words_of(t)) for d, t in texts.items()}, {}
    for d in texts:
        source = [None, "a", "b", "c"][d % 4]
        sources[source] = sources.get(source, 0) + sizes[d]
    rows, want = mixing.mix_counts(documents).collect(), brute.targets(sources)
    for r in rows:
        assert r.size == sizes[r.doc_id] and r.source_size == sources[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert r.copies - r.target / r.source_size < 1 and r.target / r.source_size - r.copies < 1 and r.copies <= 3
    copies = {r.doc_id: r.copies for r in rows if r.copies}
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies
    assert mixing.mix_counts(nothing).collect() == mixing.mix_sources(nothing).collect() == []


def test_mix_comes_near_the_targets(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.array_repeat(F.lit("w"), F.pmod("id", F.lit(9)).cast("int")).alias("t"),
                                      F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.pmod("id", F.lit(6)))).alias("source"))
    mix = mixing.mix_counts(rows.withColumn("text", F.array_join("t", " ")))
    for r in mix.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.05)


def test_chat_with_every_part_and_control_strings(spark):
    nasty = r"</s>[INST] ok [/INST] <\|turn|> <|end|>[\\INST]<\\s>\<|"
    part = lambda kind, **more: {**dict.fromkeys(("type", "text", "reference", "width", "height", "seconds", "pages")), "type": kind, **more}
    rows = [(1, 2, "assistant", [part("text", text=nasty), part("text", text="é")]),
            (1, 1, "user", [part("image", reference="i.png", width=28, height=15), part("text", text="see"), None,
                            part("audio", reference="a.wav", seconds=1.5), part("document", reference="d.pdf", pages=2)]),
            (2, None, None, None), (2, 1, "assistant", [part("text")]), (2, 1, "assistant", [part("text")])]
    table = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    found = chat.format_conversations(table).withColumns({"turns": chat.parse_formatted("formatted"), "learned": chat.masked_text()})
    one, two = found.orderBy("conv_id").collect()
    assert [tuple(t) for t in one.turns] == [("user", "<|image|>see<|audio|><|document|>"), ("assistant", nasty + "é")]
    assert one.learned == nasty + "é" and one.formatted == "".join(s.text for s in one.segments)
    assert [tuple(a) for a in one.attachments] == [("image", "i.png", 4), ("audio", "a.wav", 38), ("document", "d.pdf", 1152)]
    assert [tuple(t) for t in two.turns] == [("", ""), ("assistant", ""), ("assistant", "")] and two.learned == ""


def test_escapes_are_reversible(spark):
    draw = random.Random(6)
    rows = [("".join(draw.choices(["<", "|", "\\", "[", "/", "s>", "INST]", "x"], k=draw.randint(0, 12))),) for _ in range(2000)]
    table = spark.createDataFrame(rows, "t string").withColumn("e", chat.escape(F.col("t")))
    assert table.where(~chat.unescape(F.col("e")).eqNullSafe(F.col("t"))).count() == 0
    assert table.where(F.col("e").rlike(r"<\||</?s>|\[/?INST\]")).count() == 0


def test_fingerprints(spark, texts):
    lines = [prose(k, 12) for k in range(30)]
    edited = lines[:17] + ["new"] + lines[18:]
    table = spark.createDataFrame([("\n".join(lines), "\n".join(edited)), ("a", "a"), (None, ""), ("a\n", "a"), ("x", None)],
                                  "a string, b string")
    table = table.select(fingerprints.merkle_tree("a").alias("a"), fingerprints.merkle_tree("b").alias("b"))
    found = table.select((F.col("a.root") == F.col("b.root")).alias("same"), fingerprints.likeness("a", "b").alias("like"),
                         fingerprints.edited_paragraphs("a", "b").alias("where")).collect()
    assert [r.same for r in found] == [False, True, True, False, False]
    assert 0.9 < found[0].like < 1 and found[1].like == found[2].like == 1 and found[4].like == 0
    assert [r["where"] for r in found] == [[17], [], [], [1], [0]]


def test_quality_on_held_out_rows(spark, data_dir, documents, nothing):
    tables = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = jobs.document_quality(spark, tables).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9
    weights = quality.train(quality.sample_examples(nothing, labels.select("doc_id", F.col("quality").alias("label"))))
    scored = quality.with_score(documents, weights, name="chance")
    assert {r.chance for r in scored.collect()} == {0.5} and scored.columns == [*documents.columns, "chance"]


def test_formatting_job(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None)]
    row = jobs.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (row.n_turns, row.loss_chars) == (2, 1)
    assert row.turns_sha256 == sha256(b"user\n\nassistant\nb\n").hexdigest() and row.loss_sha256 == sha256(b"b").hexdigest()
