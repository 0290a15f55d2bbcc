"""Collocations: phrases whose words stand together more often than their parts suggest."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mercato.llm.quotient import MOST_BITS, PIECE, Permutation, add_equal, merge_pieces, write_pieces
from mercato.operators.ranking import ordered_running
from mercato.session import materialize

#: Words are made lower case in ASCII only; each of these characters ends a piece of text.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_TO_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))

SHARD = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())),
                   ("counts", pa.list_(pa.int64())), ("ids", pa.binary())])
PHRASE = pa.schema([("size", pa.int32()), ("ids", pa.list_(pa.int64())), ("count", pa.int64())])

#: Shards whose filters merge in one step.  A step splits filters into as many ranges.
MERGED_SHARDS = 256


def _tokens(text: str):
    """Words and breaks (b".") of a text, a bounded part of it at a time."""
    data = text.encode("utf-8", "surrogatepass").lower().translate(_TO_BREAK)
    start = 0
    while start < len(data):
        end = data.find(b".", start + (1 << 20)) + 1 or len(data)
        yield data[start:end].replace(b".", b" . ").split()
        start = end


def _shards(shard_words: int):
    """Number the words of each language in the order in which a shard meets them."""

    def run(batches):
        partition, numbers = TaskContext.get().partitionId(), count()
        known, ids, size = {}, defaultdict(list), 0

        def close():
            for lang, words in known.items():
                own = np.concatenate(ids[lang])
                yield pa.RecordBatch.from_pylist([{
                    "shard": (partition << 33) + next(numbers), "lang": lang,
                    "words": [w.decode("utf-8", "surrogatepass") for w in words][1:],
                    "counts": np.bincount(own, minlength=len(words))[1:], "ids": own.tobytes()}], SHARD)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                if lang not in known:
                    known[lang] = defaultdict(count(1).__next__, {b".": 0})
                for tokens in _tokens(text.as_py()):
                    ids[lang].append(np.fromiter(map(known[lang].__getitem__, tokens), np.int32, len(tokens)))
                    size += len(tokens)
                ids[lang].append(np.zeros(1, np.int32))
                if size >= shard_words:
                    yield from close()
                    known, ids, size = {}, defaultdict(list), 0
        yield from close()

    return run


def _filters(bits: int, longest: int):
    """Count the phrases of frequent words in a shard, and write them as filter pieces."""

    def run(shard: pa.Table, frequent: pa.Table) -> pa.Table:
        pieces = []
        for row in shard.to_pylist():
            numbers = np.zeros(len(row["words"]) + 1, np.uint64)
            numbers[frequent.column("place").to_numpy() + 1] = frequent.column("id").to_numpy()
            words = numbers[np.frombuffer(row["ids"], np.int32)]
            whole = words > 0
            for size in range(2, longest + 1):
                whole = whole[:-1] & (words[size - 1:] > 0)
                starts = np.flatnonzero(whole)
                form = Permutation(size, bits)
                if len(starts):
                    entries = add_equal(*form.pack([words[starts + k] for k in range(size)]))
                    pieces += write_pieces(form, row["shard"], *entries)
        return pa.Table.from_pylist(pieces, PIECE)

    return run


def _merge(bits: int, shards: int):
    def run(table: pa.Table) -> pa.Table:
        pieces = table.to_pylist()
        form = Permutation(pieces[0]["size"], bits)
        merged = write_pieces(form, pieces[0]["shard"] % shards, *merge_pieces(form, pieces), pieces[0]["prefix"])
        return pa.Table.from_pylist(list(merged), PIECE)

    return run


def _frequent(bits: int, least: int):
    def run(table: pa.Table) -> pa.Table:
        pieces = table.to_pylist()
        form = Permutation(pieces[0]["size"], bits)
        high, low, counts = merge_pieces(form, pieces)
        often = counts >= least
        ids = np.stack(form.unpack(high[often], low[often]), axis=1).astype(np.int64)
        return pa.table([pa.array(np.full(len(ids), form.size, np.int32)), pa.array(list(ids), pa.list_(pa.int64())),
                         pa.array(counts[often])], schema=PHRASE)

    return run


def count_phrases(documents: DataFrame, least: int, longest: int = 4, shard_words: int = 4_000_000,
                  merged_shards: int = MERGED_SHARDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count the words of every language, and the phrases of 2 to ``longest`` words that occur
    at least ``least`` times.

    Returns three tables: totals (lang, n), all words of a language; words (lang, word, id,
    count), the frequent ones with a number of their own; phrases (size, ids, count), of these
    numbers.  A phrase with a rarer word is itself too rare, so only frequent words are
    numbered.  Tasks turn documents into shards of about ``shard_words`` word numbers, each
    counts its phrases in quotient filters, and the filters are merged range by range.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shards = materialize(texts.mapInArrow(_shards(shard_words), from_arrow_schema(SHARD)), "shards")
    own = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "found"))
    totals = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    often = (own.groupBy("lang", F.col("found.words").alias("word")).agg(F.sum("found.counts").alias("count"))
             .where(F.col("count") >= least))
    words = materialize(ordered_running(often, [F.col("lang"), F.col("word")], position="id"), "words")
    bits = int(words.agg(F.max("id")).first()[0] or 1).bit_length()
    if bits > MOST_BITS:
        raise ValueError(f"more than 2^{MOST_BITS} frequent words")
    numbered = own.select("shard", "place", "lang", F.col("found.words").alias("word")).join(
        words, ["lang", "word"]).select(F.col("shard").alias("asked_by"), "place", "id")
    piece = from_arrow_schema(PIECE)
    pieces = (shards.groupBy("shard").cogroup(numbered.groupBy("asked_by"))
              .applyInArrow(_filters(bits, longest), piece))
    left = shards.count()
    while left > merged_shards:
        left = -(-left // merged_shards)
        pieces = (pieces.groupBy("size", "prefix", F.expr(f"shard % {left}").alias("part"))
                  .applyInArrow(_merge(bits, left), piece))
    phrases = pieces.groupBy("size", "prefix").applyInArrow(_frequent(bits, least), from_arrow_schema(PHRASE))
    return totals, words.select("lang", "word", "id", "count"), materialize(phrases, "phrases")


def collocations(documents: DataFrame, least: int = 30, most: int = 2000, longest: int = 4,
                 inside_percent: int = 80, **sizes: int) -> DataFrame:
    """The ``most`` best phrases of every language, as rows of lang, rank, phrase, a, l, r, n and score.

    A piece of text ends at punctuation and line ends; words are runs of anything but blanks
    and tabs, A-Z in lower case.  A phrase of 2 to ``longest`` words that occurs a >= ``least``
    times within pieces is cut in two at its weakest point: the cut with the lowest score
    2,000,000 * a / (l + r), rounded down, where the parts occur l and r times; of equal
    ones the earliest.  A phrase that is part of a longer one with at least ``inside_percent``
    percent of its occurrences is left out.  Order: score, then a, both descending, then the
    phrase's bytes.  n counts all words of the language.  A null lang is ``und``, a null or empty
    text has no words; rows that repeat count again; other columns are not read.
    """
    totals, words, phrases = count_phrases(documents, least, longest, **sizes)
    parts = phrases.select("ids", "count").union(words.select(F.array("id"), "count"))
    cut = phrases.select("ids", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = (cut.withColumns({"head": F.slice("ids", F.lit(1), F.col("k")), "tail": F.expr("slice(ids, k + 1, size(ids) - k)")})
           .join(parts.select(F.col("ids").alias("head"), F.col("count").alias("l")), "head")
           .join(parts.select(F.col("ids").alias("tail"), F.col("count").alias("r")), "tail"))
    score = F.expr("cast(2000000 * cast(a as decimal(19, 0)) as decimal(38, 0)) div cast(l + r as decimal(20, 0))")
    scored = cut.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest"))

    within = phrases.where("size > 2").select("count", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), p -> slice(ids, p, s))))"))
        .alias("ids")).groupBy("ids").agg(F.max("count").alias("longer"))
    alone = scored.join(within, "ids", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))

    spelled = (alone.select("ids", "a", "weakest", F.posexplode("ids").alias("place", "id")).join(words, "id")
               .groupBy("ids").agg(F.first("lang").alias("lang"), F.first("a").alias("a"), F.first("weakest").alias("weakest"),
                                   F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .withColumn("phrase", F.array_join("words.word", " ")))
    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n",
                    "weakest.score"))
