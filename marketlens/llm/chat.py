r"""Formatting conversations with typed content parts as training text, in Spark functions only.

A message is a list of parts: text, or a reference to an image, a recording or a
document.  Each part is visited once and becomes text or a placeholder; the
attachments are listed in the order of their placeholders, with the number of
tokens that each will expand to.

A turn is written as ``<|turn|>role<|text|>body<|end|>``.  Control strings inside
roles and texts get a backslash after their first character (``<\|``), and those
that already have backslashes there get one more, so the way back is exact.  The
control strings of other common templates (``</s>``, ``[INST]``) are escaped too.

The loss mask is a list of character ranges of the output: the bodies of the
assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens per unit of an attachment: image tile, second of audio, page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PART = "struct<type:string,text:string,uri:string,units:bigint>"
_REST = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def text_parts(text: Column) -> Column:
    """Content of a message that is only text; null counts as empty."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            none.cast("string").alias("uri"), none.cast("long").alias("units")))


def visit(parts: Column) -> Column:
    """The body that the parts of a message make: escaped text, and a placeholder for each attachment.

    Neighbouring text parts are joined before they are escaped, as a control string may begin in one and end in another.
    """
    def step(done: Column, part: Column) -> Column:
        placeholder = F.concat(done["body"], escape(done["text"]), F.lit("<|"), part["type"], F.lit("|>"))
        known = F.coalesce(part["type"].isin(*TOKENS_PER_UNIT), F.lit(False))
        return F.when(known, _visited(placeholder, F.lit(""))).otherwise(
            _visited(done["body"], F.concat(done["text"], F.coalesce(part["text"], F.lit("")))))

    return F.aggregate(parts, _visited(F.lit(""), F.lit("")), step, lambda done: F.concat(done["body"], escape(done["text"])))


def _visited(body: Column, text: Column) -> Column:
    return F.struct(body.alias("body"), text.alias("text"))


def attachments(parts: Column) -> Column:
    """References of the parts that are not text, in order, with the tokens that they expand to."""
    tokens = lambda p: F.coalesce(*[F.when(p["type"] == k, F.coalesce(p["units"], F.lit(1)) * n)
                                    for k, n in TOKENS_PER_UNIT.items()])
    return F.transform(F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT)),
                       lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"), tokens(p).alias("tokens")))


def format_conversations(messages: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans, attachments)`` from ``(conv_id, turn, role, content)``.

    ``content`` is an array of parts.  Messages stand in order of ``turn``, null
    last, and equal turns by role, then body.  A null role is empty, as is null
    content; parts of unknown type count as text.  ``loss_spans`` holds the start
    (from 1) and length of each range, in characters.  Messages with a null
    ``conv_id`` are one conversation.
    """
    body = F.coalesce(visit(F.col("content")), F.lit(""))
    opening = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    none = F.array().cast("array<struct<type:string,uri:string,tokens:bigint>>")
    written = messages.select("conv_id", "turn", "role", opening.alias("_opening"), body.alias("_body"),
                              F.coalesce(attachments(F.col("content")), none).alias("_files"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), F.col("role"), F.col("_body"))
    length = F.char_length("_opening") + F.char_length("_body") + len(END)
    placed = (written.withColumn("_rank", F.row_number().over(order))
              .withColumn("_end", F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    span = F.struct((F.col("_end") - len(END) - F.char_length("_body") + 1).alias("start"),
                    F.char_length("_body").cast("long").alias("length"))
    turn = F.struct("_rank", F.concat("_opening", "_body", F.lit(END)).alias("text"),
                    F.when(F.col("role") == "assistant", span).alias("span"), F.col("_files").alias("files"))
    return (placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.array_join("turns.text", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
                    F.flatten("turns.files").alias("attachments")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``; placeholders stay in the text."""
    cut = lambda t: F.struct(
        unescape(F.substring_index(F.substring_index(t, TEXT, 1), TURN, -1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text"))
    turns = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), cut)


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped range by range, with nothing between."""
    piece = lambda s: unescape(formatted.substr(s["start"].cast("int"), s["length"].cast("int")))
    return F.array_join(F.transform(spans, piece), "")


def format_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its output: turns, text under the loss mask and length."""
    turns = read_turns(F.col("formatted"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = masked_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
