"""Nearest neighbours of vectors: an index of cells whose reach is set by measured recall."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from mercato.session import arrow_batches, materialize

NEAR = pa.schema([("node", pa.int64()), ("other", pa.int64()), ("similarity", pa.float64())])
BLOCK = "size int, cell int, part int, nodes binary, vectors binary"

#: Vectors that are worked on at once, so that what a task holds beside its blocks stays small.
AT_ONCE = 1024

#: Pivots are learned from so many vectors each, and recall is measured on so many vectors.
SAMPLE_PER_CELL, RECALL_SAMPLE = 32, 512


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers only, not all of them zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return (F.size(vector) > 0) & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; huge and tiny numbers don't overflow."""
    rows = rows.astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def learn_pivots(sample: np.ndarray, cells: int, steps: int = 8) -> np.ndarray:
    """Directions around which the sample's vectors gather (spherical k-means)."""
    units = _unit(sample).astype(np.float32)
    pivots = units[np.random.default_rng(0).permutation(len(units))[:cells]]
    for _ in range(steps):
        own = (units @ pivots.T).argmax(axis=1)
        sums = np.zeros_like(pivots)
        np.add.at(sums, own, units)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        pivots = np.where(lengths > 0, sums / np.maximum(lengths, 1e-9), pivots)
    return pivots


def _assign(pivots: dict[int, np.ndarray]):
    """Give each vector the cell of its nearest pivot; sizes without pivots have one cell."""

    def run(batches):
        for batch in (b.slice(start, AT_ONCE) for b in batches for start in range(0, b.num_rows, AT_ONCE)):
            sizes = batch.column("size").to_numpy(zero_copy_only=False)
            cells = np.zeros(len(sizes), np.int32)
            for size in set(sizes.tolist()) & pivots.keys():
                at = np.flatnonzero(sizes == size)
                vectors = _matrix(batch.column("vector").take(pa.array(at)), size)
                cells[at] = (_unit(vectors).astype(np.float32) @ pivots[size].T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    return run


def _pack(key: tuple, table: pa.Table) -> pa.Table:
    size, cell, part = (k.as_py() for k in key)
    vectors = _matrix(table.column("vector").combine_chunks(), size).astype(np.float32)
    return pa.table({"size": pa.array([size], pa.int32()), "cell": pa.array([cell], pa.int32()),
                     "part": pa.array([part], pa.int32()), "nodes": [table.column("node").to_numpy().tobytes()],
                     "vectors": [vectors.tobytes()]})


class Nearest:
    """The most similar vectors met so far for a bounded set of vectors."""

    def __init__(self, nodes: np.ndarray, vectors: np.ndarray, most: int):
        self.nodes, self.most = nodes, most
        self.exact = _unit(vectors)
        self.rough = self.exact.astype(np.float32)
        self.others = np.full((len(nodes), most), -1)
        self.similarity = np.full((len(nodes), most), -np.inf)

    def meet(self, nodes: np.ndarray, vectors: np.ndarray) -> None:
        """Choose by rough similarity, a few more than needed, then rank by the exact one."""
        for k in range(0, len(nodes), AT_ONCE):
            some, exact = nodes[k:k + AT_ONCE], _unit(vectors[k:k + AT_ONCE])
            for start in range(0, len(self.nodes), AT_ONCE):
                self._rank(slice(start, start + AT_ONCE), some, exact)

    def _rank(self, own: slice, some: np.ndarray, exact: np.ndarray) -> None:
        rough = self.rough[own] @ exact.astype(np.float32).T
        _, asking, same = np.intersect1d(self.nodes[own], some, assume_unique=True, return_indices=True)
        rough[asking, same] = -np.inf
        kept = min(self.most + 6, len(some))
        chosen = np.argpartition(-rough, kept - 1, axis=1)[:, :kept]
        found = np.stack([np.einsum("id,id->i", self.exact[own], exact[c]) for c in chosen.T], axis=1)
        found[np.isneginf(np.take_along_axis(rough, chosen, axis=1))] = -np.inf
        others, found = np.c_[self.others[own], some[chosen]], np.c_[self.similarity[own], found]
        order = np.lexsort((others, -found), axis=1)[:, :self.most]
        self.others[own], self.similarity[own] = (np.take_along_axis(x, order, axis=1) for x in (others, found))

    def rows(self) -> pa.RecordBatch:
        at = np.isfinite(self.similarity)
        nodes = np.broadcast_to(self.nodes[:, None], at.shape)[at]
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(self.others[at]),
                                           pa.array(np.clip(self.similarity[at], -1, 1))], schema=NEAR)


def _read_block(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["vectors"], np.float32).reshape(-1, row["size"])


def _search_all(samples: dict[int, tuple[np.ndarray, np.ndarray]], most: int):
    """Neighbours of a few vectors of each size among all blocks of a task."""

    def run(batches):
        nearest = {size: Nearest(*sample, most) for size, sample in samples.items()}
        for batch in batches:
            for row in batch.to_pylist():
                if row["size"] in nearest:
                    nearest[row["size"]].meet(*_read_block(row))
        for found in nearest.values():
            yield found.rows()

    return run


def _search_blocks(most: int):
    """Neighbours of each asking block's vectors; its rows come together, its own block first."""

    def run(batches):
        nearest, asking = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["asking"] != asking:
                    if nearest:
                        yield nearest.rows()
                    asking, nearest = row["asking"], Nearest(*_read_block(row), most)
                nearest.meet(*_read_block(row))
        if nearest:
            yield nearest.rows()

    return run


def _reach(blocks: DataFrame, cells: DataFrame, pivots: dict[int, np.ndarray], most: int, recall: float) -> dict[int, int]:
    """How many cells, nearest first, hold the given share of true neighbours, by vector size."""
    reach = {}
    for size, own in pivots.items():
        sample = cells.where(F.col("size") == size).orderBy(F.xxhash64("node")).limit(RECALL_SAMPLE).toArrow()
        asked = {size: (sample.column("node").to_numpy(), _matrix(sample.column("vector").combine_chunks(), size))}
        best = Window.partitionBy("node").orderBy(F.desc("similarity"), "other")
        with arrow_batches(blocks.sparkSession, 1):
            met = materialize(blocks.mapInArrow(_search_all(asked, most), from_arrow_schema(NEAR)), "sample_neighbours")
        true = met.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
        found = true.join(cells.select(F.col("node").alias("other"), F.col("cell").alias("other_cell")), "other").toPandas()
        cell_of = dict(zip(sample.column("node").to_pylist(), sample.column("cell").to_pylist()))
        order = np.argsort(np.argsort(-(own @ own.T), axis=1, kind="stable"), axis=1)
        places = order[found["node"].map(cell_of).to_numpy(), found["other_cell"].to_numpy()]
        reach[size] = int(np.quantile(places, recall, method="higher")) + 1
    return reach


def nearest_vectors(vectors: DataFrame, most: int, recall: float = 0.98, block_rows: int = 8192,
                    block_values: int = 1 << 22, cell_rows: int = 4096, most_cells: int = 1024) -> DataFrame:
    """The ``most`` nearest others of each vector: rows of node, other and similarity.

    ``vectors`` holds distinct usable ones as node and vector.  Vectors of a size gather in cells around
    pivots.  Each cell is compared with its nearest cells only: as many as hold the share
    ``recall`` of the true neighbours of a sample, which is compared with all vectors.  Vectors that
    form groups need few cells; vectors without any structure need most of them.  Cells are
    dealt in blocks of about ``block_rows`` vectors and at most ``block_values`` numbers, so a large
    cell is many units of work that fit a task.  Blocks reach Python one at a time, however many a
    task compares.
    """
    vectors = vectors.withColumn("size", F.size("vector"))
    counts = dict(vectors.groupBy("size").count().where(F.col("count") > 4 * cell_rows).collect())
    pivots = {}
    for size, count in counts.items():
        cells = min(most_cells, count // cell_rows)
        sample = (vectors.where(F.col("size") == size).orderBy(F.xxhash64("node")).limit(cells * SAMPLE_PER_CELL)
                  .select("vector").toArrow())
        pivots[size] = learn_pivots(_matrix(sample.column("vector").combine_chunks(), size), cells)
    schema = T.StructType([*vectors.schema.fields, T.StructField("cell", T.IntegerType())])
    cells = materialize(vectors.mapInArrow(_assign(pivots), schema), "cells")
    rows = F.greatest(F.lit(1), F.least(F.lit(block_rows), F.floor(block_values / F.col("size"))))
    members = cells.groupBy("size", "cell").count().withColumn("parts", F.ceil(F.col("count") / rows).cast("int"))
    packed = (cells.join(members, ["size", "cell"])
              .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
              .select("size", "cell", "part", "node", "vector").groupBy("size", "cell", "part").applyInArrow(_pack, BLOCK))
    blocks = materialize(packed, "blocks")

    reach = _reach(blocks, cells, pivots, most, recall)
    held = defaultdict(dict)
    for size, cell, count in members.select("size", "cell", "count").where(F.col("size").isin(list(pivots))).collect():
        held[size][cell] = count
    near = []
    for size, own in pivots.items():
        for cell, order in enumerate(np.argsort(-(own @ own.T), axis=1, kind="stable").tolist()):
            order.remove(cell)
            found = 0
            for place, other in enumerate([cell, *order]):
                if place >= reach[size] and found > most:
                    break
                found += held[size].get(other, 0)
                near.append((size, cell, other))
    spark = vectors.sparkSession
    table = pa.table({c: pa.array(v, pa.int32()) for c, v in zip(("size", "of_cell", "cell"), zip(*near) if near else ((),) * 3)})
    pairs = spark.createDataFrame(table)
    names = blocks.select("size", F.col("cell").alias("of_cell"), F.struct("size", "cell", "part").alias("asking"))
    # A size without pivots has one cell, which asks itself.
    asks = names.join(pairs, ["size", "of_cell"], "left").withColumn("cell", F.coalesce("cell", "of_cell")).drop("of_cell")
    met = (blocks.join(asks, ["size", "cell"])
           .withColumns({"other": F.col("asking") != F.struct("size", "cell", "part"), "asking": F.to_json("asking")})
           .select("asking", "other", "size", "nodes", "vectors"))
    near = (met.repartition("asking").sortWithinPartitions("asking", "other")
            .mapInArrow(_search_blocks(most), from_arrow_schema(NEAR)))
    with arrow_batches(spark, 1):
        return materialize(near, "neighbours")


def similar_items(items: DataFrame, key: str, vector: str, most: int = 10, **index) -> DataFrame:
    """Each item's ``most`` most similar other items: key, other_id, similarity, position.

    Similarity is the cosine, computed in double precision.  Order: similarity descending, then
    other_id.  Items whose vector is null, empty, all zeros or holds anything but finite
    numbers, and items without a key, are left out; vectors of different size do not compare.
    Equal vectors are compared once: the smallest keys of each stand for all of them.
    """
    rows = items.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id"])
    distinct = materialize(rows.groupBy("vector").agg(F.min("id").alias("node")), "distinct_vectors")
    members = materialize(rows.join(distinct, "vector").select("id", "node"), "members")
    place = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    first = (members.withColumn("place", place).where(F.col("place") <= most + 1)
             .groupBy("node").agg(F.collect_list("id").alias("ids")))
    near = nearest_vectors(distinct, most, **index).union(distinct.select("node", "node", F.lit(1.0)))
    others = (near.join(first.withColumnRenamed("node", "other"), "other")
              .groupBy("node").agg(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(
                  (-F.col("similarity")).alias("distance"), i.alias("id"))))).alias("others"))
              .select("node", F.slice(F.array_sort("others"), 1, most + 1).alias("others")))
    own = members.join(others, "node").select("id", F.posexplode(
        F.slice(F.filter("others", lambda o: o["id"] != F.col("id")), 1, most)).alias("place", "other"))
    return own.select(F.col("id").alias(key), F.col("other.id").alias("other_id"),
                      (-F.col("other.distance")).alias("similarity"), (F.col("place") + 1).alias("position"))
