"""Merkle-tree fingerprints: equal roots for equal texts, differing branches where edits are."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Paragraphs in a section.
SECTION = 8

#: A passage, the finest branch: it ends after the first pair of a vowel or even digit and
#: one of a few other letters and digits, or at the first blank or punctuation mark behind a
#: character beyond ASCII.  So an edit moves only the borders next to it.  Where no such
#: place comes within 400 characters, the passage ends there.
PASSAGE = (r"[^\n]{1,400}?(?:(?<=[aeiouAEIOU02468][dgkmpstDGKMPST13579])"
           r"|(?<=[^\x00-\x7F])[\p{Zs}\p{P}]|(?=\n|\z))|[^\n]{1,400}")


def merkle_tree(text: str) -> Column:
    """struct(root, sections, paragraphs, passages) of a text column; null counts as empty.

    A paragraph is a line with its SHA-256, a section the digest of the digests of eight
    paragraphs, and the root that of all sections, so roots are equal exactly where the
    texts are.  Below each paragraph lie the 64-bit hashes of its passages, which are cut
    where the content says so.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    paragraphs = F.transform(lines, lambda p: F.sha2(p, 256))
    sections = F.transform(
        F.sequence(F.lit(1), F.size(lines), F.lit(SECTION)),
        lambda k: F.sha2(F.array_join(F.slice(paragraphs, k, SECTION), ""), 256))
    passages = F.transform(lines, lambda p: F.transform(
        F.regexp_extract_all(p, F.lit(PASSAGE), F.lit(0)), lambda s: F.xxhash64(s)))
    return F.struct(F.sha2(F.array_join(sections, ""), 256).alias("root"), sections.alias("sections"),
                    paragraphs.alias("paragraphs"), passages.alias("passages"))


def likeness(left: str, right: str) -> Column:
    """Share of common passages of two trees, from 0 to 1; 1 where the roots are equal.

    Goes down only where branches differ: paragraphs with equal digests at the same place
    are common as a whole, and the distinct passages of all others are compared as sets, so
    that text which only moved still counts as common.
    """
    count = lambda passages: F.aggregate(passages, F.lit(0), lambda n, p: n + F.size(p))

    def share(edited: Column) -> Column:
        below = lambda side: F.flatten(F.transform(
            edited, lambda k: F.coalesce(F.get(F.col(f"{side}.passages"), k), F.array().cast("array<bigint>"))))
        whole = count(F.col(f"{left}.passages")) - F.size(below(left))
        a, b = F.array_distinct(below(left)), F.array_distinct(below(right))
        return (2.0 * (whole + F.size(F.array_intersect(a, b)))
                / F.greatest(2 * whole + F.size(a) + F.size(b), F.lit(1)))

    compared = F.transform(F.array(edited_paragraphs(left, right)), share)[0]
    return F.when(F.col(f"{left}.root") == F.col(f"{right}.root"), 1.0).otherwise(compared)


def edited_paragraphs(left: str, right: str) -> Column:
    """Positions, from 0, of the paragraphs in which two trees differ.

    Goes down only into sections whose digests differ.  Positions that one text lacks count.
    """
    sections = F.greatest(F.size(f"{left}.sections"), F.size(f"{right}.sections"))
    paragraphs = F.greatest(F.size(f"{left}.paragraphs"), F.size(f"{right}.paragraphs"))

    def differs(level: str, k: Column) -> Column:
        return ~F.get(f"{left}.{level}", k).eqNullSafe(F.get(f"{right}.{level}", k))

    changed = F.filter(F.sequence(F.lit(0), sections - 1), lambda s: differs("sections", s))
    inside = F.flatten(F.transform(changed, lambda s: F.sequence(
        s * SECTION, F.least(s * SECTION + SECTION, paragraphs) - 1)))
    return F.filter(inside, lambda p: differs("paragraphs", p))
