"""Near-duplicate vectors: binary codes rule pairs out, exact cosines decide the rest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.components import local_roots
from mercato.llm.pairs import with_block_pairs
from mercato.operators.components import connected_components
from mercato.session import materialize


def rotation(dimension: int, seed: int = 7) -> np.ndarray:
    """A random rotation that every task draws alike."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed sign bits, factors, rotated unit vectors) of the rows of ``vectors``.

    A code stands for the corner of the unit cube nearest to the rotated vector; its
    factor is their inner product, which later corrects estimates made with the code.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rotated = unit @ rotation(vectors.shape[1])
    return (np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1]), rotated)


def upper_bound(codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray, deviations: float = 6.0) -> np.ndarray:
    """An upper bound of the cosines between coded vectors (rows) and others (columns).

    The product with the code over the factor is an unbiased estimate, with an error of
    about sqrt((1 - f^2) / (f^2 (d - 1))); ``deviations`` of it give the confidence bound.
    The triangle inequality gives one that always holds, tighter in few dimensions.
    """
    dimension = rotated.shape[1]
    corners = (np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1) / np.sqrt(dimension)
    found = np.clip(corners.astype(np.float32) @ rotated.T.astype(np.float32), -1, 1)
    f = np.clip(factors, 1e-6, 1)[:, None].astype(np.float32)
    rest = np.sqrt(1 - f * f)
    likely = found / f + deviations * rest / (f * np.float32(max(1, dimension - 1)) ** 0.5)
    certain = np.where(found >= f, 1, f * found + rest * np.sqrt(1 - found * found))
    return np.minimum(likely, certain) + 1e-4


def usable(vector: str) -> Column:
    """Neither null, empty nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        codes, factors = [b""] * len(vectors), np.zeros(len(vectors))
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            packed, factors[at], _ = encode(np.array([vectors[k] for k in at], np.float64))
            for k, code in zip(at, packed):
                codes[k] = code.tobytes()
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(factors)],
                                         [*batch.schema.names, "code", "factor"])


def _compare(threshold: float, rows_at_once: int = 512):
    def run(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy(zero_copy_only=False)
        node, copies, block, factors = (column(c) for c in ("node", "copies", "block", "factor"))
        across = table.column("low")[0].as_py() != table.column("high")[0].as_py()
        exact = np.array(table.column("vector").to_pylist(), np.float64)
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
        rotated = exact @ rotation(exact.shape[1])
        codes = np.array([np.frombuffer(c.as_buffer(), np.uint8) for c in table.column("code")])
        links, roots = np.zeros(len(node), np.int64), np.arange(len(node))
        for start in range(0, len(node), rows_at_once):
            part = slice(start, start + rows_at_once)
            a, b = np.nonzero(upper_bound(codes[part], factors[part], rotated[start:]) >= threshold)
            a, b = a + start, b + start
            new = (a < b) & (~np.bool_(across) | (block[a] != block[b]))
            a, b = a[new], b[new]
            near = np.concatenate([np.zeros(0, bool), *(
                np.einsum("ij,ij->i", exact[a[k:k + 65536]], exact[b[k:k + 65536]]) >= threshold
                for k in range(0, len(a), 65536))])
            a, b = a[near], b[near]
            links += np.bincount(a, copies[b], len(node)).astype(np.int64)
            links += np.bincount(b, copies[a], len(node)).astype(np.int64)
            roots = local_roots(len(node), a, b, roots)
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "root": node[roots[found]]})

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93, block_rows: int = 4096) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of rows (vec_id, embedding array<float>, label).

    Vectors with equal labels and a cosine of at least ``threshold`` are linked.  ``n_links``
    counts the other rows linked directly; ``component_id`` is the smallest vec_id reachable,
    and the row that has it is kept.  Null labels, null or zero vectors and those with null
    or non-finite components link with nothing; neither do vectors of different lengths.  Rows
    without a vec_id link with nothing, have no component and are kept.

    Equal vectors are one row with a number of copies.  A label's distinct vectors meet in
    pairs of blocks, so its work, though spread over tasks, grows with its square.
    """
    twin = ["label", "h1", "h2"]
    rows = vectors.select("vec_id", "label", "embedding", F.xxhash64("embedding").alias("h1"),
                          F.xxhash64(F.lit(1), "embedding").alias("h2"))
    linked = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding")
    nodes = materialize(
        rows.where(linked).groupBy(*twin)
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("vector")),
        "distinct_vectors")
    plain = nodes.select("label", F.size("vector").alias("size"), "node", "copies", "vector")
    coded = plain.mapInArrow(_with_codes, T.StructType(
        [*plain.schema.fields, T.StructField("code", T.BinaryType()), T.StructField("factor", T.DoubleType())]))
    found = materialize(
        with_block_pairs(coded, ["label", "size"], "node", block_rows).groupBy("label", "size", "low", "high")
        .applyInArrow(_compare(threshold), "node long, links long, root long"), "links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (nodes.drop("vector").join(counted, "node", "left").join(components, "node", "left")
               .select(*twin, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    return (rows.withColumn("label", F.when(linked, F.col("label"))).drop("embedding")
            .join(classes, twin, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
