"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir), with docs in the columns of ``documents``.  All
but the last return these columns; the last returns pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import jobs, mixing, packing, quality, simhash, substrings
from mercato.llm.tokens import vocabulary_file
from mercato.session import materialize
from mercato.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.with_score(docs, jobs.quality_weights(spark, docs, tables_dir), name="_chance")
    return scored.where(F.col("_chance") >= jobs.LEAST_QUALITY).drop("_chance")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each SimHash group, that with the smallest id, and all without an id."""
    groups = simhash.near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.DISTANCE)
    first = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return first.unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that earlier documents have, and documents that are nothing else."""
    rest = substrings.remove_repeated_windows(docs, carry=tuple(c for c in docs.columns if c != "text"))
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return rest.where("n_removed = 0 or n_removed < n_words").select(
        *(new[c].alias(c) if c in new else F.col("carried")[c].alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin documents so that the sources' words come near the target weights."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return packing.pack(docs, vocabulary_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each returns is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
