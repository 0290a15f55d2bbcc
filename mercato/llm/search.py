"""Ranked search for words over bit-sliced signatures of documents."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from mercato.llm.words import plain_words
from mercato.session import materialize

#: A document's signature says for each of its terms which of these numbers of occurrences it reaches.
LEVELS = np.array([1, 2, 3, 4, 6, 9, 14, 21, 32, 48, 72, 108, 162])

#: Bits of a signature per entry, and how many of them an entry sets: one in 300 absent entries seems present.
BITS, SLICES = 12, 8

#: Parameters of a term's share in a score: its scale, and how far a document's length counts in percent.
SCALE, LENGTH_PERCENT = 1_000_000_000, 90

BLOCK = pa.schema([("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("bits", pa.binary())])
BOUND = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("bound", pa.int64())])


def _slices(terms: np.ndarray, levels: np.ndarray, rows: int) -> np.ndarray:
    """The bit slices, out of ``rows``, that each term (by hash) at each level sets."""
    mixed = (terms ^ (levels.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    step = (mixed >> np.uint64(20)) | np.uint64(1)
    return ((mixed[..., None] + step[..., None] * np.arange(SLICES, dtype=np.uint64)) % np.uint64(rows)).astype(np.int64)


def _sign(entries: int, cells: int):
    """Collect documents, and write those with about as many entries each as one block."""

    def blocks(held: list):
        held.sort(key=lambda d: d[3])
        while held:
            rows = BITS * held[-1][3]
            members = held[-max(8, cells // rows // 8 * 8):]
            del held[-len(members):]
            matrix = np.zeros((rows, -(-len(members) // 8) * 8), bool)
            for at, (_, terms, levels, _, _) in enumerate(members):
                numbers = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
                matrix[_slices(np.repeat(terms, levels), numbers, rows), at] = True
            yield pa.RecordBatch.from_pylist([{
                "ids": [d[0] for d in members], "lengths": [d[4] for d in members],
                "bits": np.packbits(matrix, axis=1).tobytes()}], BLOCK)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = Counter(plain_words(text.as_py()))
                if found:
                    terms = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
                    levels = np.searchsorted(LEVELS, np.fromiter(found.values(), np.int64, len(found)), "right")
                    held.append((doc_id, terms, levels, int(levels.sum()), found.total()))
                    size += held[-1][3]
                if size >= entries:
                    yield from blocks(held)
                    held, size = [], 0
        yield from blocks(held)

    return run


def sign_documents(documents: DataFrame, entries: int = 2_000_000, cells: int = 1 << 25) -> DataFrame:
    """Bit-sliced signatures of all documents with words, in blocks of similar documents.

    A block holds one bitmap over its documents per slice; a term that a document holds often
    enough for a level sets the document's bit in that entry's slices.  So a bit that is not
    set proves that the term is rarer.  Blocks take up to ``cells`` bits.
    """
    return documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        _sign(entries, cells), from_arrow_schema(BLOCK))


def _share(times: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A term's share in the score of documents that hold it ``times`` times."""
    return SCALE * times // (1000 * times + 8 * weight)


class Queries:
    """A bounded set of queries: their terms, how much each term weighs, and what the corpus holds."""

    def __init__(self, texts: list[str | None]):
        self.items = [sorted(set(plain_words(text))) for text in texts]
        self.weights: dict[bytes, int] = {term: 0 for item in self.items for term in item}

    def count_terms(self, documents: DataFrame, blocks: DataFrame) -> None:
        """Learn in how many documents each term occurs, and the documents' number and length."""
        numbers = {term: k for k, term in enumerate(self.weights)}

        def run(batches):
            found = Counter()
            for batch in batches:
                for text in batch.column("text"):
                    found.update(numbers.keys() & set(plain_words(text.as_py())))
            yield pa.RecordBatch.from_arrays(
                [pa.array([numbers[t] for t in found], pa.int64()), pa.array(list(found.values()), pa.int64())], ["term", "count"])

        counts = dict(documents.select("text", "doc_id").where("doc_id is not null").mapInArrow(run, "term long, count long")
                      .groupBy("term").agg(F.sum("count")).collect())
        add = lambda c: F.sum(F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b))
        self.documents, self.length = (x or 0 for x in blocks.agg(F.sum(F.size("ids").cast("long")), add("lengths")).first())
        self.weights = {term: math.floor(1000 * math.log((2 * self.documents + 2) / (2 * counts.get(k, 0) + 1)))
                        for term, k in numbers.items()}

    def length_weight(self, lengths: np.ndarray) -> np.ndarray:
        return 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * self.documents // self.length

    def bounds(self, block: dict):
        """For each query, the most that each document of a block can score.

        Reaching a level adds the same to every term's share, so the weights of the terms
        whose bits are set are summed first.
        """
        lengths = np.array(block["lengths"])
        weight = self.length_weight(lengths)
        most = np.append(LEVELS[1:] - 1, 1 << 40)
        gains = np.diff([_share(np.minimum(lengths, n), weight) for n in most], axis=0, prepend=0)
        bits = np.frombuffer(block["bits"], np.uint8).reshape(-1, -(-len(lengths) // 8))
        for terms in self.items:
            total = np.zeros(len(lengths), np.int64)
            hashes = np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, len(terms))
            weights = np.array([self.weights[t] for t in terms], float)
            reached = np.uint8(255)
            for level, gain in enumerate(gains):
                reached = reached & np.bitwise_and.reduce(bits[_slices(hashes, np.array([level]), len(bits))], axis=1)
                left = reached.any(axis=1)
                if not left.any():
                    break
                hashes, weights, reached = hashes[left], weights[left], reached[left]
                total += (weights @ np.unpackbits(reached, axis=1, count=len(lengths))).astype(np.int64) * gain
            yield total

    def scores(self, text: str | None, items: list[int]) -> list[int]:
        """The exact scores of a document for some of the queries."""
        found = Counter(plain_words(text))
        weight = int(self.length_weight(found.total()))
        return [sum(self.weights[t] * (SCALE * found[t] // (1000 * found[t] + 8 * weight))
                    for t in self.items[k] if t in found) for k in items]


def _best_bounds(queries: Queries, most: int):
    """For each query, the ``most`` documents of a task that may score highest."""

    def run(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.items)
        for batch in batches:
            for block in batch.to_pylist():
                for k, bound in enumerate(queries.bounds(block)):
                    both = np.r_[best[k][0], bound], np.r_[best[k][1], block["ids"]]
                    top = np.argsort(-both[0], kind="stable")[:most]
                    best[k] = both[0][top], both[1][top]
        for k, (bound, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), k, np.int32)), pa.array(ids), pa.array(bound)],
                                             schema=BOUND)

    return run


def _not_excluded(queries: Queries, least: list[int]):
    """Pairs of a query and a document that may reach the query's least score."""

    def run(batches):
        for batch in batches:
            for block in batch.to_pylist():
                ids = np.array(block["ids"])
                for k, bound in enumerate(queries.bounds(block)):
                    near = np.flatnonzero(bound >= least[k])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(near), k, np.int32)), pa.array(ids[near]), pa.array(bound[near])], schema=BOUND)

    return run


def _rescore(documents: DataFrame, pairs: DataFrame, queries: Queries, most: int) -> DataFrame:
    """The ``most`` best documents of each query among the given pairs, by exact score."""

    def run(batches):
        for batch in batches:
            out = [(k, doc_id, score) for doc_id, text, items in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "items")))
                   for k, score in zip(items, queries.scores(text, items)) if score > 0]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else ((),) * 3, BOUND.types)],
                                             ["item", "doc_id", "score"])

    # Stored first, so that Spark knows the size and moves no texts if it is small.
    wanted = materialize(pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items")), "pairs")
    scored = documents.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(run, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search(documents: DataFrame, items: DataFrame, most: int = 10, first_look: int = 64, items_at_once: int = 2000) -> DataFrame:
    """The ``most`` best documents for every item's words: item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it, and its share in a score grows with its
    occurrences and falls with the document's length (see ``Queries``).  Signatures give every
    document an upper bound.  The ``first_look`` documents with the highest bounds are scored
    exactly; then all others whose bound reaches the score found for rank ``most``.  No other
    document can be among the best, so the result is exact.

    Items are searched for ``items_at_once`` at a time.  Rows that repeat an item_id are one item
    with the words of all of them; a null item_id is an item too.  Items or documents without
    words find nothing, documents without an id are left out, and rows that repeat a doc_id
    are ranked each.
    """
    blocks = materialize(sign_documents(documents), "signatures")
    texts = items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    parts = -(-texts.count() // items_at_once)
    texts = materialize(texts.repartition(max(1, parts), "item_id").withColumn("part", F.spark_partition_id()), "items")
    results = [_search_part(documents, blocks, texts.where(F.col("part") == part), most, first_look) for part in range(max(1, parts))]
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _search_part(documents: DataFrame, blocks: DataFrame, texts: DataFrame, most: int, first_look: int) -> DataFrame:
    rows = texts.select("item_id", "text").collect()
    queries = Queries([r.text for r in rows])
    queries.count_terms(documents, blocks)
    bound = from_arrow_schema(BOUND)
    highest = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
    look = (blocks.mapInArrow(_best_bounds(queries, first_look), bound)
            .withColumn("place", F.row_number().over(highest)).where(F.col("place") <= first_look))
    reached = _rescore(documents, look, queries, most).where(F.col("rank") == most).select("item", "score").collect()
    least = [1] * len(rows)
    for item, score in reached:
        least[item] = score
    best = _rescore(documents, blocks.mapInArrow(_not_excluded(queries, least), bound), queries, most)
    names = documents.sparkSession.createDataFrame(
        [(k, r.item_id) for k, r in enumerate(rows)], f"item int, item_id {texts.schema['item_id'].dataType.simpleString()}")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
