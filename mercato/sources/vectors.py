"""Stored text vectors, addressed by the digest of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.embeddings import EMBEDDING_DIM, Encoder, encode_rows
from mercato.session import materialize, path_exists


def text_digest(text: Column) -> Column:
    """SHA-256 of a text; a missing text counts as an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


class VectorStore:
    """An append-only table of one vector per distinct text.

    Tables keep their texts and look vectors up here, so a new version of a table writes no
    vector again, and a text that returns, also in another row, is not encoded again.
    """

    def __init__(self, spark: SparkSession, root: str, encoder: Encoder | None = None, dim: int = EMBEDDING_DIM):
        self.spark, self.root, self.encoder, self.dim = spark, root.rstrip("/"), encoder, dim

    def read(self) -> DataFrame:
        """Rows of digest and vector.  Two writers at once may both have stored a text."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], "digest string, vector array<float>")
        return self.spark.read.parquet(self.root).dropDuplicates(["digest"])

    def add(self, texts: DataFrame, column: str) -> int:
        """Encode and store the texts that have no vector yet; returns how many there were."""
        wanted = texts.select(text_digest(F.col(column)).alias("digest"), F.coalesce(column, F.lit("")).alias("text"))
        if path_exists(self.spark, self.root):
            wanted = wanted.join(self.spark.read.parquet(self.root).select("digest"), "digest", "left_anti")
        missing = materialize(wanted.dropDuplicates(["digest"]), "texts_to_encode")
        count = missing.count()
        if count:
            encode_rows(missing, "digest", "text", self.encoder, self.dim).write.mode("append").parquet(self.root)
        return count

    def attach(self, rows: DataFrame, column: str, out: str = "embedding") -> DataFrame:
        """``rows`` with the stored vector of the text in ``column``."""
        return (rows.withColumn("_digest", text_digest(F.col(column)))
                .join(self.read().select(F.col("digest").alias("_digest"), F.col("vector").alias(out)), "_digest", "left")
                .drop("_digest"))
