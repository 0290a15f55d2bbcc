"""Jobs over a folder of corpus tables: ``fn(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (archive, chat, licenses, mixing, packing, phrases, quality, search, simhash, substrings, vectors,
                         wavelet)
from mercato.llm.tokens import vocabulary_file
from mercato.session import new_run_dir
from mercato.sources.tables import read_table

#: Words in a shingle and differing bits that still link, for SimHash near-duplicates.
SHINGLE_WORDS, DISTANCE = 4, 4

#: Documents below this chance of good quality are rejected.
LEAST_QUALITY = 0.7


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) and read turns and loss mask back."""
    part = F.struct(*(F.lit("text").alias("type") if name == "type" else F.col("text") if name == "text"
                      else F.lit(None).alias(name)
                      for name in ("type", "text", "reference", "width", "height", "seconds", "pages")))
    out = chat.format_conversations(messages.withColumn("parts", F.array(part.cast(chat.PART))))
    out = out.withColumns({"turns": chat.parse_formatted("formatted"), "learned": chat.masked_text()})
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of at most 2048 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
        "sequence_length", "padded_length")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by the checksum of their ids, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_weights(spark: SparkSession, documents: DataFrame, tables_dir: str):
    """Train the quality classifier on the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.train(quality.sample_examples(documents, labels))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    documents = read_table(spark, tables_dir, "documents")
    scored = quality.with_score(documents, quality_weights(spark, documents, tables_dir), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    found = substrings.remove_repeated_windows(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256", "spans")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet matrix files, then read every id back."""
    path = new_run_dir(spark, "token_files")
    wavelet.write_token_files(read_table(spark, tables_dir, "documents"), path,
                              vocabulary_file("word_bpe_49k.json"), end_id=2)
    rows = wavelet.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return rows.join(wavelet.shard_starts(spark, path), "shard").select(
        "doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then read the archive back."""
    path = new_run_dir(spark, "page_archive")
    pages = read_table(spark, tables_dir, "pages")
    archive.write_archive(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
                                       F.encode("html", "utf-8").alias("payload")), path)
    return archive.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "verified")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and survivor of every embedding among those with its label."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 5, 2, 1 takes."""
    mix = mixing.mix_counts(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document states or mentions."""
    return licenses.license_labels(licenses.scan_licenses(read_table(spark, tables_dir, "documents")))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
