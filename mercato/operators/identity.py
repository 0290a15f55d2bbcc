"""Recognising one person behind the records of several systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import strip_unicode
from mercato.operators.components import connected_components
from mercato.session import materialize


def email_key(email: Column) -> Column:
    """An email in lower case without outer white space; null if that leaves nothing."""
    return F.concat(F.lit("email "), F.nullif(F.lower(strip_unicode(email)), F.lit("")))


def tax_key(tax_id: Column) -> Column:
    """A tax id of 7 or 8 digits, a hyphen and a check digit or K, without dots and white
    space; null for any other text, such as a postal code."""
    plain = F.upper(F.regexp_replace(tax_id, r"(?U)[\s.]+", ""))
    return F.when(plain.rlike(r"^[0-9]{7,8}-[0-9K]$"), F.concat(F.lit("tax "), plain))


def same_people(records: DataFrame) -> DataFrame:
    """The person behind each record of (source, source_id, keys array<string>).

    Records that share a key are one person, through chains of any length; ``person_source``
    and ``person_id`` name its first record.  Records may repeat, each with other keys, and
    null keys match nothing.  A key links each of its records to its first one, so a key
    with very many records gives as many links, not all pairs.
    """
    keyed = materialize(
        records.select(F.struct("source", "source_id").alias("node"), F.explode_outer("keys").alias("key"))
        .distinct(), "record_keys")
    first = keyed.where("key is not null").groupBy("key").agg(F.min("node").alias("first"))
    people = connected_components(keyed.join(first, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))
    person = F.coalesce("component", "node")
    return (keyed.select("node").distinct().join(people, "node", "left")
            .select("node.source", "node.source_id", person["source"].alias("person_source"),
                    person["source_id"].alias("person_id")))
