"""Removing passages that an earlier document already has, word window by word window."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.blocks import block_of
from mercato.llm.words import split_words, window_hashes, word_hashes

ADDED = ("kept string, n_words long, n_removed long, kept_sha256 string, "
         "spans array<struct<start:long,length:long>>")


def without_words(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words that ``spans`` (first, one past the last) number.

    All else stays as it is.  Of the white space on both sides of a gap, that with more line
    breaks remains.
    """
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
    out, at = [], 0
    for first, end in spans:
        start = places[first - 1][1] if first else 0
        follows = places[end][0] if end < len(places) else len(data)
        before, after = data[start:places[first][0]], data[places[end - 1][1]:follows]
        if first and (end == len(places) or after.count(b"\n") > before.count(b"\n")):
            before = after
        out += [data[at:start], before]
        at = follows
    return b"".join([*out, data[at:]]).decode("utf-8", "surrogatepass")


class _Block:
    """The documents of one block in ascending order, and the hashes of their windows."""

    def __init__(self, table: pa.Table, width: int):
        ids = table.column("doc_id").to_numpy(zero_copy_only=False)
        order = np.argsort(ids, kind="stable")
        self.ids, self.order = ids[order], order
        texts = table.column("text")
        self.words = [split_words(texts[int(k)].as_py()) for k in order]
        self.ends = np.cumsum([len(w) for w in self.words], dtype=np.int64)
        hashes = window_hashes(word_hashes(self.words), width)
        owner = np.repeat(np.arange(len(ids)), np.diff(np.r_[0, self.ends]))
        inside = owner[:len(hashes)] == owner[width - 1:width - 1 + len(hashes)]
        self.at = np.flatnonzero(inside)
        self.owner = owner[self.at]
        self.distinct, self.first, self.which = np.unique(
            hashes[self.at], return_index=True, return_inverse=True)

    def cuts(self, buckets: int) -> np.ndarray:
        """Where each bucket of equal hash ranges begins and ends in ``distinct``."""
        edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)
        return np.r_[0, np.searchsorted(self.distinct, edges), len(self.distinct)]


def _distinct_windows(width: int, buckets: int):
    def run(table: pa.Table) -> pa.Table:
        block = _Block(table, width)
        cuts = block.cuts(buckets)
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "block": pa.array([table.column("block")[0].as_py()] * len(full), pa.int64()),
            "bucket": pa.array(full, pa.int64()),
            "hashes": pa.array([block.distinct[cuts[k]:cuts[k + 1]].tobytes() for k in full], pa.binary())})

    return run


def _seen_before(table: pa.Table) -> pa.Table:
    """For each block of a bucket, one bit per window hash: an earlier block has it too."""
    table = table.sort_by("block")
    parts = [np.frombuffer(h.as_buffer(), np.uint64) for h in table.column("hashes")]
    hashes = np.concatenate(parts)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    seen = np.zeros(len(hashes), bool)
    seen[order[1:]] = ordered[1:] == ordered[:-1]
    ends = np.cumsum([len(p) for p in parts])
    bits = [np.packbits(seen[e - len(p):e]).tobytes() for p, e in zip(parts, ends)]
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                     "seen": pa.array(bits, pa.binary())})


def _keep_rest(width: int, buckets: int):
    def run(documents: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(documents, width)
        cuts = block.cuts(buckets)
        seen = np.zeros(len(block.distinct), bool)
        for bucket, bits in zip(replies.column("bucket").to_pylist(), replies.column("seen")):
            a, b = cuts[bucket], cuts[bucket + 1]
            seen[a:b] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=b - a)
        earlier = block.ids[block.owner[block.first]][block.which] < block.ids[block.owner]
        starts = block.at[seen[block.which] | earlier]
        change = np.zeros(int(block.ends[-1]) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + width, -1)
        covered = np.cumsum(change) > 0
        out = []
        for at, words, end in zip(block.order.tolist(), block.words, block.ends.tolist()):
            removed = covered[end - len(words):end]
            spans = np.flatnonzero(np.diff(np.r_[False, removed, False])).reshape(-1, 2).tolist()
            kept = list(compress(words, ~removed)) if spans else words
            joined = b" ".join(kept)
            text = documents.column("text")[at].as_py()
            text = without_words(text, spans) if spans else text
            out.append((text, len(words), len(words) - len(kept), sha256(joined).hexdigest(),
                        [{"start": a, "length": b - a} for a, b in spans]))
        carried = documents.select(["doc_id", "carried"]).take(block.order)
        added = [pa.array(c, t) for c, t in zip(zip(*out), _ADDED.types)]
        return pa.table([*carried.columns, *added], names=["doc_id", "carried", *_ADDED.names])

    return run


_ADDED = pa.schema([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                    ("kept_sha256", pa.string()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])


def remove_repeated_windows(documents: DataFrame, width: int = 13, carry: tuple[str, ...] = (),
                            block_docs: int = 2048, bucket_windows: int = 1_000_000) -> DataFrame:
    """Remove each word that a window of ``width`` words covers if the same window also
    starts in a document with a smaller doc_id.

    Returns doc_id; carried, a struct of the columns named in ``carry``; kept, the text without these words,
    its other lines as they were; n_words; n_removed; kept_sha256, of
    the kept words joined by one space; spans, the maximal runs of removed words.

    Documents go to blocks of neighbouring ids.  A block sends each distinct window hash
    once, packed by hash range, so a passage in every document counts once per block.  Each
    range marks the hashes that an earlier block sent as well, and answers with one bit per
    hash.  Windows are compared by 64-bit hashes and judged on the input.  A null text has no
    words and stays null, rows that repeat an id do not remove each other's words, and null
    ids come first.
    """
    first = -(1 << 63)
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(first)).alias("doc_id"), "text",
                            (F.struct(*carry) if carry else F.lit(None).cast("int")).alias("carried"))
    rows = rows.withColumn("block", F.coalesce(block_of(documents, "doc_id", block_docs), F.lit(first)))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // 6 // bucket_windows)
    schema = T.StructType([rows.schema["doc_id"], rows.schema["carried"],
                           *T.StructType.fromDDL(ADDED).fields])
    blocks = rows.groupBy("block")
    replies = (blocks.applyInArrow(_distinct_windows(width, buckets), "block long, bucket long, hashes binary")
               .groupBy("bucket").applyInArrow(_seen_before, "block long, bucket long, seen binary"))
    return (blocks.cogroup(replies.groupBy("block")).applyInArrow(_keep_rest(width, buckets), schema)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(first))))
