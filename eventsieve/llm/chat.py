"""Chat turns as one training text, in built-in functions only.

A turn is a list of typed parts.  Text parts are written with ``&``, ``<`` and
``>`` as entities, so no text can form a control string; image, audio and
document parts become placeholders in their place and are listed, in the same
order, with their references and the tokens that they expand to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
TURN_END = "</turn>\n"

#: Pixels to a side of an image patch, and tokens a second and a page.
IMAGE_PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 1024


def escape(text: Column) -> Column:
    for plain, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for plain, entity in (("<", "&lt;"), (">", "&gt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def text_parts(text: str | Column) -> Column:
    """A plain text as a turn's only part; null is empty."""
    body = F.coalesce(text, F.lit("")).alias("text")
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), body, *nothing)).cast(f"array<{PART}>")


def part_tokens(part: Column) -> Column:
    """Tokens that an attachment expands to; unknown sizes count as none."""
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    return F.coalesce(
        F.when(part["type"] == "image", patches)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_RATE))
        .when(part["type"] == "document", part["pages"] * PAGE_TOKENS),
        F.lit(0),
    ).cast("long")


def visit(part: Column) -> Column:
    """What a part adds to the text."""
    return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<"), escape(F.coalesce(part["type"], F.lit("unknown"))), F.lit("/>"))
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``(conv_id, turn, role, parts)``.

    ``formatted`` is the whole text; ``loss_spans`` are the character spans
    ``[start, end)`` of what the assistant says, the only text to learn from;
    ``attachments`` and ``expanded_tokens`` describe the placeholders.  Rows come
    by turn, null first; equal turns by role and content, and repeated rows
    stay.  Null roles and parts are empty.  Rows without a conversation id form
    a conversation of their own.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    attached = F.filter(parts, lambda p: ~p["type"].eqNullSafe(F.lit("text")))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "parts")
    said = F.array_join(F.transform(parts, visit), "")
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "parts")
        .withColumn("head", F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">")))
        .withColumn("said", said)
        .withColumn("written", F.concat("head", "said", F.lit(TURN_END)))
        .withColumn("place", F.row_number().over(order))
        .withColumn("before", F.coalesce(F.sum(F.char_length("written")).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("start", F.col("before") + F.char_length("head"))
    )
    files = F.transform(attached, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), part_tokens(p).alias("tokens")))
    span = F.when(
        F.col("role") == "assistant",
        F.struct("start", (F.col("start") + F.char_length("said")).alias("end")),
    )
    whole = F.array_sort(F.collect_list(F.struct("place", "written", span.alias("span"), files.alias("files"))))
    return rows.groupBy("conv_id").agg(whole.alias("rows")).select(
        "conv_id",
        F.array_join(F.col("rows.written"), "").alias("formatted"),
        F.array_compact(F.col("rows.span")).alias("loss_spans"),
        F.flatten(F.col("rows.files")).alias("attachments"),
        F.aggregate(F.flatten(F.col("rows.files")), F.lit(0).cast("long"), lambda a, f: a + f["tokens"]).alias("expanded_tokens"),
    )


def read_turns(formatted: str | Column) -> Column:
    """The roles and texts behind a formatted conversation, in order."""
    written = F.filter(F.split(formatted, TURN_END), lambda t: t != "")
    return F.transform(
        written,
        lambda t: F.struct(
            unescape(F.substr(F.substring_index(t, ">", 1), F.lit(7))).alias("role"),
            unescape(F.substr(t, F.char_length(F.substring_index(t, ">", 1)) + 2)).alias("text"),
        ),
    )


def read_loss_text(formatted: str | Column, spans: str | Column) -> Column:
    """All text under the loss mask, as it was said."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    cut = F.transform(spans, lambda s: unescape(F.substr(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.array_join(cut, "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows and digest what is read back."""
    chats = format_chats(turns.select("conv_id", "turn", "role", text_parts("text").alias("parts")))
    read = chats.select("conv_id", "formatted", read_turns("formatted").alias("turns"), read_loss_text("formatted", "loss_spans").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
