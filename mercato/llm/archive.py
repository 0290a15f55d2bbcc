"""A content-addressed WARC archive: payloads stored once, record headers kept apart."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in the base32 form that WARC headers carry: ten hex digits are eight of base32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32_DIGITS)


def header_field(header: str, name: str) -> Column:
    """The value of a named field in a record's header text, or null."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


#: What a revisit has in common with the record it refers to.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(records: DataFrame, path: str, least_bytes: int = 0, date: str | None = None) -> None:
    """Write rows of (record_id long, uri, payload binary) under ``path`` as two tables.

    ``payloads`` holds each distinct payload once under its SHA-256.  ``headers`` holds each
    record's exact header text and the digest of its payload.  Of records with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest id is a response
    and the others revisit it; smaller ones are all responses.  A null payload is empty,
    line breaks in a URI become spaces.  Rows that repeat an id are a record each, of the same
    type; a row without an id is a response without one.  ``date`` is when the records were
    captured, as 2025-01-31T12:00:00Z; by default now.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = records.select(
        "record_id", F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\r\n]+", " ").alias("uri"),
        F.coalesce("payload", F.lit(b"")).alias("payload"))
    facts = rows.select("record_id", "uri", F.sha2("payload", 256).alias("digest"),
                        sha1_base32(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("bytes"))
    keepers = facts.groupBy("digest").agg(F.max("record_id").alias("keeper"))

    known = facts.join(keepers, "digest")
    revisit = (F.col("bytes") >= least_bytes) & (F.col("record_id") != F.col("keeper"))
    urn = lambda column: F.concat(F.lit("<urn:record:"), column, F.lit(">"))
    fields = [("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
              ("WARC-Date", F.lit(date)),
              ("WARC-Record-ID", urn(F.col("record_id"))),
              ("WARC-Target-URI", F.col("uri")),
              ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
              ("WARC-Profile", F.when(revisit, PROFILE)),
              ("WARC-Refers-To", F.when(revisit, urn(F.col("keeper")))),
              ("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields]
    header = F.concat_ws("", F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"))
    known.select("record_id", "digest", header.alias("header")).write.parquet(f"{path}/headers")

    (rows.select(F.sha2("payload", 256).alias("digest"), "payload").dropDuplicates(["digest"])
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: header, full payload (also of revisits) and what they say.

    Each stored payload is hashed again; ``verified`` tells whether it still has the digest
    under which it was stored and the one its record's header states.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("digest")).alias("intact"))
    number = lambda name: F.regexp_extract(header_field("header", name), r"<urn:record:(-?\d+)>", 1)
    return (spark.read.parquet(f"{path}/headers").join(payloads, "digest")
            .select(number("WARC-Record-ID").cast("long").alias("record_id"),
                    header_field("header", "WARC-Type").alias("record_type"),
                    header_field("header", "WARC-Target-URI").alias("uri"),
                    number("WARC-Refers-To").cast("long").alias("refers_to"),
                    "header", "payload", "payload_bytes", "payload_digest",
                    (F.col("intact") & (header_field("header", "WARC-Payload-Digest")
                                        == F.concat(F.lit("sha1:"), "payload_digest"))).alias("verified")))


def warc_bytes(records: DataFrame) -> DataFrame:
    """(record_id, record): each record as it stands in a WARC file; revisits have no body."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select("record_id", F.concat(F.encode("header", "utf-8"), body,
                                                F.lit(b"\r\n\r\n")).alias("record"))
