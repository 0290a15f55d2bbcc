"""A quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from mercato.llm.words import BASE

#: Letters and digits of any script, or runs of other signs, in UTF-8.
WORD = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")

#: Stands for a word that repeats one of the two before it, so that stuttering is seen in
#: words that no example had.
AGAIN = np.uint64(xxh3_64_intdigest(b" again "))

#: Factor on the features' shares, so that they weigh more than the constant term.
SCALE = 10.0


def feature_rows(texts: list[str | None], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of all texts in one array, and each text's number of them."""
    words = [WORD.findall(t.encode("utf-8", "surrogatepass")) if t else [] for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, int(counts.sum()))
    owner = np.repeat(np.arange(len(texts)), counts)
    follows = np.r_[False, owner[1:] == owner[:-1]][:len(hashes)]
    repeats = np.zeros(len(hashes), bool)
    for back in (1, 2):
        repeats[back:] |= (hashes[back:] == hashes[:-back]) & (owner[back:] == owner[:-back])
    hashes = np.where(repeats, AGAIN, hashes)
    pairs = hashes * BASE + np.r_[np.uint64(0), hashes[:-1]][:len(hashes)]
    both = np.stack([hashes, np.where(follows, pairs, hashes)], axis=1).ravel()
    return (both * BASE >> np.uint64(64 - bits)).astype(np.int64), 2 * counts


class FollowTheRegularisedLeader:
    """Logistic regression whose weights follow from sums of gradients, one example at a time.

    A weight is zero until its sum passes ``l1``, which keeps the model sparse; each has its
    own learning rate.  A text's features are its n-grams' shares, so length has no part.
    """

    def __init__(self, bits: int, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.001, l2: float = 0.01):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        squares = gradient * gradient
        rate = (np.sqrt(self.n[at] + squares) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - rate * weights
        self.n[at] += squares


def train(examples: DataFrame, bits: int = 18, passes: int = 5, seed: int = 5) -> np.ndarray:
    """Weights from rows of (text, label 0/1); the last one is the constant term.

    The order of examples matters to this method, so one process learns from all of them:
    pass a bounded number of rows, as :func:`sample_examples` gives.  Rows with a null label
    are left out; without examples every weight is 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = feature_rows(batch.column("text").to_pylist(), bits)
            rows = [np.unique(part, return_counts=True) for part in np.split(hashes, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([a.astype(np.int32).tobytes() for a, _ in rows], pa.binary()),
                 pa.array([c.astype(np.int32).tobytes() for _, c in rows], pa.binary())],
                ["label", "at", "counts"])

    labelled = examples.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
    rows = labelled.mapInArrow(run, "label int, at binary, counts binary").collect()
    model, order = FollowTheRegularisedLeader(bits), np.random.default_rng(seed)
    rows.sort(key=lambda r: (bytes(r["at"]), bytes(r["counts"]), r["label"]))
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, counts = (np.frombuffer(rows[k][c], np.int32) for c in ("at", "counts"))
            shares = counts / max(1, counts.sum())
            model.learn(np.r_[at, 1 << bits], np.r_[shares * SCALE, 1.0], rows[k]["label"])
    return model.weights()


def sample_examples(documents: DataFrame, labels: DataFrame, most_examples: int = 8000) -> DataFrame:
    """(text, label) of at most ``most_examples`` labelled documents, chosen by their ids' hash.

    ``labels`` has (doc_id, label); it is cut first, so its size is bounded when it is sent
    to the tasks that read the texts.
    """
    chosen = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", F.col("label").cast("int").alias("label"))


def with_score(documents: DataFrame, weights: np.ndarray, columns: list[str] | None = None,
               name: str = "score") -> DataFrame:
    """``columns`` of ``documents`` (all by default) and ``name``, the chance of label 1.

    The score of a whole text is a sparse dot product of its features' shares with the
    weights.  An empty or null text gets what the constant term says.
    """
    bits = (len(weights) - 1).bit_length() - 1
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    columns = columns or documents.columns
    rows = documents.select("text", *(F.col(c).alias(f"c{k}") for k, c in enumerate(columns)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                hashes, counts = feature_rows(part.column(0).to_pylist(), bits)
                sums = np.diff(np.r_[0.0, np.cumsum(weights[hashes], dtype=np.float64)][np.r_[0, np.cumsum(counts)]])
                margin = weights[-1] + SCALE * sums / np.maximum(counts, 1)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(1 / (1 + np.exp(-margin)))],
                                                 [*part.schema.names[1:], "score"])

    schema = T.StructType([*rows.schema.fields[1:], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema).toDF(*columns, name)
