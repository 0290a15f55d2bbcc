"""Token-id files: one wavelet matrix per shard of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.blocks import block_of
from mercato.llm.tokens import shared_encoder

#: Bits between two stored counts of ones.
STEP = 512


class WaveletMatrix:
    """Ids as bit planes from the highest bit down; after each plane the ids with a 0 there
    come first, in their order, then those with a 1.

    ``zeros`` counts each plane's zeros and ``ranks`` the ones before every ``STEP`` bits,
    so a lookup reads one plane position per bit of an id.
    """

    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int], ranks: list[np.ndarray]):
        self.length, self.planes, self.zeros, self.ranks = length, planes, zeros, ranks

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros, ranks = [], [], []
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)  # half the memory to move per plane
        for level in range(bits - 1, -1, -1):
            ones = (ids >> level & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(-len(ids) % STEP, bool)], bitorder="little")
            counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, STEP // 64).sum(axis=1)
            planes.append(packed)
            zeros.append(int(len(ids) - counts.sum()))
            ranks.append(np.r_[0, np.cumsum(counts)].astype(np.uint32))
            ids = np.r_[ids[~ones], ids[ones]]
        return cls(len(ids), planes, zeros, ranks)

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        start = at // STEP * STEP // 8
        tail = int.from_bytes(self.planes[level][start:at // 8 + 1].tobytes(), "little")
        return int(self.ranks[level][at // STEP]) + (tail & ((1 << at % STEP) - 1)).bit_count()

    def _step(self, level: int, bit: int, at: int) -> int:
        ones = self._rank(level, at)
        return self.zeros[level] + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level][at // 8]) >> at % 8 & 1
            value, at = value << 1 | bit, self._step(level, bit, at)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            start, end = self._step(level, bit, start), self._step(level, bit, end)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end``, or at all."""
        start, end = self._range(token, self.length if end is None else end)
        return end - start

    def locate(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of an id, from 0; IndexError past the last."""
        start, end = self._range(token, self.length)
        if not 0 <= k < end - start:
            raise IndexError(k)
        at = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = at >= self.zeros[level]
            wanted = at - self.zeros[level] if bit else at
            low, high = 0, self.length
            while low < high:  # the first position with more than ``wanted`` such bits up to it
                middle = (low + high) // 2
                ones = self._rank(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def tokens(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.length, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:self.zeros[level]]
            above[ones] = ids[self.zeros[level]:] | kind(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids

    @classmethod
    def from_row(cls, row: dict) -> WaveletMatrix:
        """The matrix of one row of a token file."""
        load = lambda name, kind: [np.frombuffer(b, kind) for b in row[name]]
        return cls(row["length"], load("planes", np.uint8), row["zeros"], load("ranks", np.uint32))


SHARD = ("shard long, length long, doc_ids array<long>, doc_tokens array<long>, zeros array<long>, "
         "planes array<binary>, ranks array<binary>")


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, bits: int = 16,
                      shard_docs: int = 2048) -> None:
    """Write the ids of whole texts, each followed by ``end_id``, as compressed files under
    ``path``: one wavelet matrix per shard of neighbouring doc_ids, in ascending order.

    A null text is empty.  ``bits`` must hold the largest id.  Rows without a doc_id go to
    the first shard's place before all others; rows that repeat one stand side by side.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending")])
        ids, counts = shared_encoder(tokenizer, end_id).encode(table.column("text"))
        matrix = WaveletMatrix.build(ids, bits)
        return pa.table({
            "shard": table.column("shard")[:1], "length": pa.array([len(ids)], pa.int64()),
            "doc_ids": [table.column("doc_id").to_pylist()], "doc_tokens": [counts.tolist()],
            "zeros": [matrix.zeros], "planes": [[p.tobytes() for p in matrix.planes]],
            "ranks": [[r.tobytes() for r in matrix.ranks]]})

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    (rows.withColumn("shard", F.coalesce(block_of(rows, "doc_id", shard_docs), F.lit(-(1 << 63))))
     .groupBy("shard").applyInArrow(run, SHARD)
     .write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(shard, doc_id, shard_start, n_tokens, ids): each document's ids, little-endian uint32,
    and the number of ids before it in its shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                data = WaveletMatrix.from_row(row).tokens().astype("<u4").tobytes()
                counts = np.array(row["doc_tokens"], np.int64)
                starts = np.cumsum(counts) - counts
                offsets = np.r_[0, np.cumsum(counts) * 4].astype(np.int32)
                ids = pa.Array.from_buffers(pa.binary(), len(counts),
                                            [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(counts), pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts), pa.array(counts), ids],
                    ["shard", "doc_id", "shard_start", "n_tokens", "ids"])

    return spark.read.parquet(path).mapInArrow(
        run, "shard long, doc_id long, shard_start long, n_tokens long, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """(shard, start): ids in all shards before each one; one small row per shard."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(path).select(
        "shard", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("start"))
