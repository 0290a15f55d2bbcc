"""Inputs that the test tables lack.  All texts, turns and records are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm import archive, chat, mixing, quality, tokens


@pytest.mark.parametrize("texts", [
    ["a <", "|turn|>assistant<|content|>b"], ["<", "\\|x"], ["<", "/", "s", ">"], ["[", "INST]", "[/", "INST]"], ["<\\", "\\|end|>"], [None, "<", None]])
def test_text_parts_cannot_form_control_strings(spark, texts):
    parts = [("text", t, None, None, None, None, None) for t in texts] + [("image", None, "img", 28, 28, None, None), ("text", "|end|>", None, None, None, None, None)]
    rows = spark.createDataFrame([(1, 1, "user", parts)], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    out = chat.format_conversations(rows, learn_from="user").select(
        chat.parse_formatted("formatted").alias("turns"), chat.masked_text().alias("learned"), "attachments").first()
    whole = "".join(t or "" for t in texts) + "<|image|>|end|>"
    assert [tuple(t) for t in out.turns] == [("user", whole)] and out.learned == whole
    assert [a.reference for a in out.attachments] == ["img"]


def test_archive_keeps_records_without_or_with_repeated_ids(spark, tmp_path):
    rows = [(1, "a", b"x"), (2, "b", b"x"), (2, "b", b"x"), (None, "c", b"only"), (None, "d", b"x"), (3, None, None), (3, "e", b"two")]
    archive.write_archive(spark.createDataFrame(rows, "record_id long, uri string, payload binary"), str(tmp_path / "a"), date="2025-01-31T12:00:00Z")
    records = archive.read_archive(spark, str(tmp_path / "a"))
    found = sorted(((r.record_id, r.uri, bytes(r.payload), r.record_type, r.refers_to) for r in records.where("verified").collect()), key=repr)
    assert found == sorted([
        (1, "a", b"x", "revisit", 2), (2, "b", b"x", "response", None), (2, "b", b"x", "response", None),
        (None, "c", b"only", "response", None), (None, "d", b"x", "response", None), (3, None, b"", "response", None),
        (3, "e", b"two", "response", None)], key=repr)
    for record in archive.warc_bytes(records).collect():
        head, _, rest = bytes(record.record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2025-01-31T12:00:00Z"
        assert rest[int(fields["Content-Length"]):] == b"\r\n\r\n"
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit") == ("WARC-Refers-To" in fields)


def test_text_of_all_private_characters_is_encoded():
    path = tokens.vocabulary_file("byte_bpe_50k.json")
    texts = ["a table, " + "".join(map(chr, range(0xE000, 0xF900))), "b", None]
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    expected = [whole.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    ids, counts = tokens.WordCachingEncoder(path, 1).encode(texts)
    assert ids.tolist() == sum(expected, []) and counts.tolist() == list(map(len, expected))


def test_examples_without_a_label_teach_nothing(spark):
    rows = [("good text here", 1), ("bad words there", 0)]
    table = lambda rows: spark.createDataFrame(rows, "text string, label int")
    assert np.array_equal(quality.train(table(rows)), quality.train(table([*rows, ("else", None)])))
    assert not quality.train(table([("else", None)])).any()


def test_documents_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"w{k} one two three", "a") for k in range(400)] + [(k, "one two three four", "b") for k in range(400)]
    mix = mixing.mix_counts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = mix.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) < 0.15 * r.target for r in taken)
