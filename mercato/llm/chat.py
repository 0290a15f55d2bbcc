"""Chat formatting: typed content parts to one training text per conversation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One part of a message; what a part's type does not use is null.
PART = ("struct<type:string,text:string,reference:string,width:int,height:int,"
        "seconds:double,pages:int>")

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"

#: First characters of control strings and what may follow them: this template's marks,
#: <s>, </s>, [INST] and [/INST].
OPENING, FOLLOWING = r"[<\[]", r"\||/?s>|/?INST\]"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string, also where
    backslashes stand there already, so that no control string is left."""
    return F.regexp_replace(text, rf"({OPENING})(\\*)(?={FOLLOWING})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: take one backslash away again."""
    return F.regexp_replace(text, rf"({OPENING})\\(\\*)(?={FOLLOWING})", r"$1$2")


@dataclass(frozen=True)
class PartVisitor:
    """What each type of part becomes: its text in the template, and the number of model
    tokens that a placeholder expands to."""

    patch_pixels: int = 14
    tokens_per_second: float = 25.0
    tokens_per_page: int = 576

    def text(self, part: Column) -> tuple[Column, Column]:
        return F.coalesce(part["text"], F.lit("")), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        rows, columns = (F.ceil(part[side] / self.patch_pixels) for side in ("height", "width"))
        return F.lit("<|image|>"), rows * columns

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), part["pages"] * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """struct(text, kind, reference, tokens); an unknown type counts as text."""
        def found(text, tokens, kind):
            return F.struct(text.alias("text"), kind.alias("kind"), part["reference"].alias("reference"),
                            F.coalesce(tokens.cast("long"), F.lit(0).cast("long")).alias("tokens"))

        out = found(*self.text(part), F.lit(None).cast("string"))
        for kind in ("image", "audio", "document"):
            out = F.when(part["type"] == kind, found(*getattr(self, kind)(part), F.lit(kind))).otherwise(out)
        return out


def content(parts: Column) -> Column:
    """The text of a message's visited parts.

    Neighbouring texts are joined before they are escaped, so that no control string can
    arise where two of them meet.
    """
    return F.aggregate(
        parts, F.struct(F.lit("").alias("done"), F.lit("").alias("open")),
        lambda a, p: F.when(p["kind"].isNull(), F.struct(a["done"].alias("done"), F.concat(a["open"], p["text"]).alias("open")))
        .otherwise(F.struct(F.concat(a["done"], escape(a["open"]), p["text"]).alias("done"), F.lit("").alias("open"))),
        lambda a: F.concat(a["done"], escape(a["open"])))


def format_conversations(messages: DataFrame, visitor: PartVisitor = PartVisitor(),
                         learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts array<PART>).

    Returns ``segments``, the formatted text in order, each with ``loss`` true where a model
    learns from it; ``formatted``, the segments joined; and ``attachments``, each
    placeholder's kind, reference and expanded token count in order.  Only the content of
    ``learn_from`` turns is under the loss mask, without the marks around it.

    Turns sort by ``turn``, null first; equal ones by role, then content.  Null roles and
    texts are empty, null parts are skipped, and rows without a conv_id form one
    conversation.  Other columns are ignored.  A conversation is one row, so it must fit a task.
    """
    parts = F.transform(F.filter("parts", lambda p: p.isNotNull()), visitor.visit)
    turns = (messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce(parts, F.array()).alias("parts"))
             .select("conv_id", F.struct(
                 "turn", "role", content(F.col("parts")).alias("content"),
                 F.filter("parts", lambda p: p["kind"].isNotNull()).alias("attachments")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))

    def segments(t: Column) -> Column:
        plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        return F.array(plain(F.concat(F.lit(TURN), escape(t["role"]), F.lit(CONTENT))),
                       F.struct(t["content"].alias("text"), (t["role"] == learn_from).alias("loss")),
                       plain(F.lit(END)))

    return (turns.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
        F.flatten(F.transform("turns", lambda t: F.transform(
            t["attachments"], lambda a: F.struct(a["kind"].alias("kind"), a["reference"].alias("reference"),
                                                 a["tokens"].alias("tokens"))))).alias("attachments"))
        .withColumn("formatted", F.array_join("segments.text", "")))


def parse_formatted(formatted: Column | str) -> Column:
    """The turns of a formatted text: array of struct(role, text), escapes undone.

    Placeholders stay in the text as they are.
    """
    pieces = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 2_000_000_000)
    halves = F.transform(pieces, lambda p: F.split(p, r"<\|content\|>|<\|end\|>"))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def masked_text(segments: str = "segments") -> Column:
    """All text under the loss mask, escapes undone."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
