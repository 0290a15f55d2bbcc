"""Text embeddings with a pluggable batch encoder, run as an Arrow-batched pandas UDF."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMBEDDING_DIM = 1536

Encoder = Callable[[Sequence[str | None]], np.ndarray]

_TOKEN = re.compile(r"\w+", re.UNICODE)

# Python workers need only numpy, pandas and xxhash: this module travels with the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HashingEncoder:
    """Deterministic offline encoder: signed feature hashing of word unigrams and
    bigrams, L2-normalised.  Equal texts always get equal vectors; empty text gets zeros.
    Replace it with a model client of the same call signature for semantic vectors.
    """

    def __init__(self, dim: int = EMBEDDING_DIM, seed: int = 17):
        self.dim = dim
        self.seed = seed

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for row, text in enumerate(texts):
            if not text:
                continue
            tokens = _TOKEN.findall(text.lower())
            grams = tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]
            for g in grams:
                h = xxhash.xxh64_intdigest(g, seed=self.seed)
                out[row, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
            norm = float(np.linalg.norm(out[row]))
            if norm > 0:
                out[row] /= norm
        return out


def _vectors(encoder: Encoder, texts: list[str | None], dim: int) -> np.ndarray:
    vectors = np.asarray(encoder(texts), dtype=np.float32)
    if vectors.shape != (len(texts), dim):
        raise ValueError(f"encoder returned {vectors.shape}, expected ({len(texts)}, {dim})")
    return vectors


def encode_column(text: Column, encoder: Encoder | None = None,
                  dim: int = EMBEDDING_DIM) -> Column:
    """An array<float> column of ``dim`` values from ``encoder`` over Arrow batches."""
    enc = encoder or HashingEncoder(dim)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(_vectors(enc, [None if pd.isna(t) else str(t) for t in batch], dim)))

    return _encode(text)


def encode_rows(df: DataFrame, key: str, text: str, encoder: Encoder | None = None,
                dim: int = EMBEDDING_DIM, at_once: int = 256) -> DataFrame:
    """Rows of ``key`` and ``vector``; a task holds the vectors of ``at_once`` texts only."""
    enc = encoder or HashingEncoder(dim)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                keys, texts = batch.slice(start, at_once).columns
                values = pa.array(_vectors(enc, texts.to_pylist(), dim).ravel())
                offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * dim)
                yield pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(offsets, values)], [key, "vector"])

    schema = T.StructType([df.schema[key], T.StructField("vector", T.ArrayType(T.FloatType()))])
    return df.select(key, text).mapInArrow(run, schema)


def embed_text(df: DataFrame, column: str, encoder: Encoder | None = None,
               dim: int = EMBEDDING_DIM, out: str = "embedding") -> DataFrame:
    """One vector per row of ``column``."""
    return df.withColumn(out, encode_column(F.col(column), encoder, dim))
