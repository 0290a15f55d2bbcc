"""SimHash near-duplicates: candidate pairs by the pigeonring principle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mercato.llm.components import local_roots
from mercato.llm.pairs import with_block_pairs
from mercato.operators.components import connected_components
from mercato.session import materialize

BITS = 64


def simhash(text: str | None, words: int, seed: int = 42) -> int:
    """A bit is set if over half the text's shingles have it in their XXH64.

    Shingles are ``words`` consecutive words, A-Z in lower case, joined by one space and
    counted as often as they occur; a shorter text is one shingle, an empty one has 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    last = ends[words - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:max(0, len(found) - words)] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(first, last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def with_simhash(documents: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint long) of whole texts; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, fingerprint long"))


class Ring:
    """The bits of a fingerprint as a ring of segments, for one greatest distance.

    If two fingerprints differ in at most ``distance`` bits, then from some segment on, every
    chain of consecutive segments differs in at most its share of them:
    floor(length * distance / segments).  With twice the distance plus one segments, the
    first two of that chain are equal and the next two differ in at most one bit, so one
    of those is equal too.  Pairs therefore share the key of two segments and a third.
    """

    def __init__(self, distance: int):
        self.distance, self.count = distance, 2 * distance + 1
        cuts = [k * BITS // self.count for k in range(self.count + 1)]
        self.masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]

    def chain(self, start: int, length: int) -> int:
        """Mask of ``length`` consecutive segments."""
        return reduce(or_, (self.masks[(start + k) % self.count] for k in range(length)))

    def keys(self, fingerprint: str) -> Column:
        """array of struct(start, third, bits), the keys under which a fingerprint is found."""
        signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
        thirds = (2, 3) if self.count > 3 else (0,)  # few segments: the first two alone
        return F.array(*(
            F.struct(F.lit(start).alias("start"), F.lit(third).alias("third"),
                     F.col(fingerprint).bitwiseAND(F.lit(signed(
                         self.chain(start, 2) | self.masks[(start + third) % self.count]))).alias("bits"))
            for start in range(self.count) for third in thirds))

    def near(self, starts: np.ndarray, differing: np.ndarray) -> np.ndarray:
        """Which XORs keep the budget of every chain from their start; the last chain is the
        whole ring, and so the full distance."""
        kept = np.arange(len(differing))
        for length in range(1, self.count + 1):
            masks = np.array([self.chain(s, length) for s in range(self.count)], np.uint64)
            bits = np.bitwise_count(differing[kept] & masks[starts[kept]])
            kept = kept[bits <= length * self.distance // self.count]
        return kept


def _links_of_groups(ring: Ring):
    def run(table: pa.Table) -> pa.Table:
        column = lambda name, kind=np.int64: table.column(name).to_numpy().astype(kind)
        order = np.lexsort([column(c) for c in ("block", "bits", "high", "low", "third", "start")])
        prints, block = column("fingerprint")[order].view(np.uint64), column("block")[order]
        keys = np.stack([column(c)[order] for c in ("start", "third", "low", "high", "bits")])
        first = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        size = np.diff(np.r_[first, len(prints)])
        end = np.repeat(first + size, size)
        across = keys[2] != keys[3]  # two blocks of a large key: only pairs between them are new
        roots, at = np.arange(len(prints)), np.arange(len(prints))
        for step in range(1, int(size.max(initial=0))):
            at = at[at + step < end[at]]
            a = at[roots[at] != roots[at + step]]
            a = a[~across[a] | (block[a] != block[a + step])]
            if len(a):
                near = a[ring.near(keys[0][a], prints[a] ^ prints[a + step])]
                roots = local_roots(len(roots), near, near + step, roots)
        tied = np.flatnonzero(roots != np.arange(len(roots)))
        nodes = column("node")[order]
        return pa.table({"a": nodes[tied], "b": nodes[roots[tied]]})

    return run


def near_links(prints: DataFrame, distance: int, block_rows: int = 20_000,
               rows_per_task: int = 200_000) -> DataFrame:
    """Links (a, b) that connect just what pairs within ``distance`` bits connect.

    ``prints`` has distinct (node, fingerprint) rows.  In each group only links that join
    two parts are returned, so a group of n near copies gives below n links per key.
    """
    ring = Ring(distance)
    rows = prints.select("node", "fingerprint", F.explode(ring.keys("fingerprint")).alias("k")).select(
        "node", "fingerprint", "k.*")
    rows = with_block_pairs(rows, ["start", "third", "bits"], "node", block_rows)
    tasks = max(1, prints.count() * 2 * ring.count // rows_per_task)
    bucket = F.pmod(F.xxhash64("start", "third", "bits", "low", "high"), F.lit(tasks))
    return (rows.withColumn("bucket", bucket).groupBy("bucket")
            .applyInArrow(_links_of_groups(ring), "a long, b long").distinct())


def near_duplicates(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints that differ in
    at most ``distance`` bits; a component is named by its smallest doc_id.

    Equal fingerprints are one node, so exact copies cost nothing.  Empty and null texts
    have fingerprint 0 and link like any other.  Rows that repeat an id share its component;
    rows without an id are in none.
    """
    signed = materialize(with_simhash(documents, words), "fingerprints")
    nodes = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                        .where("node is not null"), "distinct_fingerprints")
    found = connected_components(near_links(nodes, distance))
    classes = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return signed.join(classes, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
