"""Finding licences in texts by ordered rules."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mercato.llm.license_rules import Rule, default_rules
from mercato.llm.words import plain_words

DETECTIONS = pa.schema([("n_words", pa.int64()), ("detections", pa.list_(pa.struct([
    ("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("confidence", pa.float64()),
    ("base", pa.bool_()), ("stands", pa.bool_())])))])


class Scanner:
    """Rules compiled for use on one text after the other."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rb"(?<![^ ])(?:%s)(?![^ ])" % r.pattern.encode()) for r in rules]
        self.by_keyword = defaultdict(list)
        for number, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.by_keyword[keyword.encode()].append(number)

    def scan(self, text: str | None) -> tuple[int, list[dict]]:
        words = plain_words(text)
        keywords = self.by_keyword.keys() & set(words)
        if not keywords:
            return len(words), []
        line = b" ".join(words)
        found = []
        for number in sorted({n for k in keywords for n in self.by_keyword[k]}):
            found += [(number, *match.span()) for match in self.patterns[number].finditer(line)]
        standing = self._standing(found)
        out, at, word = [], 0, 0
        for number, start, end in sorted(found, key=lambda d: (d[1], d[0], d[2])):
            word, at = word + line.count(b" ", at, start), start
            rule = self.rules[number]
            out.append({"label": rule.label, "first_word": word, "words": line.count(b" ", start, end) + 1,
                        "confidence": rule.confidence, "base": rule.base, "stands": (number, start, end) in standing})
        return len(words), out

    @staticmethod
    def _standing(found: list[tuple[int, int, int]]) -> set[tuple[int, int, int]]:
        """Detections that lie inside no detection of a stronger rule.

        ``starts`` and ``ends`` hold the standing spans that contain no other, both ascending, so
        the last span that begins early enough is also the one that reaches farthest.
        """
        starts, ends, standing = [], [], set()
        for number, start, end in found:  # the strongest rule first
            at = bisect_right(starts, start)
            if at and ends[at - 1] >= end:
                continue
            standing.add((number, start, end))
            inside = slice(bisect_left(starts, start), bisect_right(ends, end))
            starts[inside], ends[inside] = [start], [end]
        return standing


def scan_licenses(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Every place of every document where a rule finds a licence.

    Returns doc_id; n_words; detections, an array in order of position: label, first_word
    (counted from 0), words, confidence and whether the rule is a base one and the detection
    stands.  Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case.  A rule is tried only on texts that hold one of its keywords.  Rules are ordered: a
    detection inside the span of a stronger rule's detection does not stand.  A null or empty
    text has no words and no detections; other columns are not read.
    """
    rules = rules or default_rules()

    def run(batches):
        scanner = Scanner(rules)
        for batch in batches:
            found = [scanner.scan(text.as_py()) for text in batch.column("text")]
            sizes, detections = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, DETECTIONS.types[0]),
                                              pa.array(detections, DETECTIONS.types[1])], ["doc_id", *DETECTIONS.names])

    rows = documents.select("doc_id", "text")
    schema = from_arrow_schema(DETECTIONS)
    return rows.mapInArrow(run, type(schema)([rows.schema["doc_id"], *schema.fields]))


def license_labels(found: DataFrame) -> DataFrame:
    """One line per document: the base phrases' places and labels, all labels, and a score.

    ``labels`` are those of base phrases and of standing detections.  ``score`` is the confidence
    of the surest standing detection: near 1 for a licence's own words, 0.5 for a mention, 0 without any.
    """
    base = F.filter("detections", lambda d: d["base"])
    counted = F.filter("detections", lambda d: d["base"] | d["stands"])
    line = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["first_word"]).alias("first_word"),
        F.array_max(base["first_word"]).alias("last_word"), line(base["label"]).alias("base_labels"),
        line(counted["label"]).alias("labels"),
        F.coalesce(F.array_max(counted["confidence"]), F.lit(0.0)).alias("score"))
