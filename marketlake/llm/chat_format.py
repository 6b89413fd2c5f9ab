"""Chat transcripts in a control-string template, with typed content parts.

A turn's content is a list of typed parts. Text parts are escaped so that no
control string can occur inside them; image, audio and document parts become
placeholders in order, and their references and expanded token counts are
recorded beside the transcript. A turn is written as
``<|im_start|>role<|im_sep|>content<|im_end|>`` and a line feed.

Escaping doubles every backslash and then writes ``<|`` as ``<\\|``. An escaped
text never holds ``<|``, and a single backslash between ``<`` and ``|`` can only
come from escaping, so the two steps undo each other exactly.

Everything here is a Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Tokens that one unit of an attachment stands for: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}

PARTS_TYPE = "array<struct<kind:string,text:string,reference:string,units:bigint>>"


def escape_control(text: Column) -> Column:
    """The text with its control strings made harmless; null gives the empty text."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape_control(text: Column) -> Column:
    """The inverse of :func:`escape_control`."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """Content of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"), F.lit(None).cast("bigint").alias("units")))


def _flatten_part(part: Column) -> Column:
    """What a part writes into the transcript: its escaped text, or a placeholder."""
    return F.when(part["kind"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(escape_control(part["text"]))


def _append_part(written: Column, part: Column) -> Column:
    """What the parts so far write, and one more; a control string that starts in one text and ends in the next is escaped too."""
    piece = _flatten_part(part)
    split = written.endswith("<") & piece.startswith("|")
    return F.concat(written, F.when(split, F.lit("\\")).otherwise(F.lit("")), piece)


def _expanded_tokens(part: Column) -> Column:
    per_unit = F.coalesce(*[F.when(part["kind"] == kind, F.lit(tokens)) for kind, tokens in TOKENS_PER_UNIT.items()])
    return F.coalesce(part["units"], F.lit(1)) * per_unit


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One transcript per conversation.

    ``turns`` has conv_id, turn, role and parts (``PARTS_TYPE``); other columns
    are ignored. Turns are ordered by turn, then role and content; null turns
    come first, repeated rows stay repeated, a null role or content is empty.

    Returns conv_id, n_turns, segments (pieces of the transcript in order, each
    with its loss mask ``learned``, true for contents of ``learned_role``),
    formatted (the segments joined), attachments (kind, reference and tokens in
    placeholder order) and attachment_tokens (their sum).
    """
    content = F.aggregate(F.coalesce("parts", F.array().cast(PARTS_TYPE)), F.lit(""), _append_part)
    attached = F.filter("parts", lambda part: part["kind"].isin(*TOKENS_PER_UNIT))
    recorded = F.transform(attached, lambda part: F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"), _expanded_tokens(part).alias("tokens")))
    flat = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"), recorded.alias("attachments")).alias("turn"))
    chats = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def segments_of(turn: Column) -> Column:
        def piece(text: Column, learned: Column) -> Column:
            return F.struct(text.alias("text"), learned.alias("learned"))

        return F.array(
            piece(F.concat(F.lit(TURN_START), escape_control(turn["role"]), F.lit(ROLE_END)), F.lit(False)),
            piece(turn["content"], turn["role"] == learned_role),
            piece(F.lit(TURN_END + "\n"), F.lit(False)),
        )

    attachments = F.flatten(F.transform("turns", lambda turn: F.coalesce(turn["attachments"], F.array().cast("array<struct<kind:string,reference:string,tokens:bigint>>"))))
    return (
        chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.flatten(F.transform("turns", segments_of)).alias("segments"), attachments.alias("attachments"))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda piece: piece["text"]), ""))
        .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda total, one: total + one["tokens"]))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript, as an array of (role, content) with the texts unescaped."""
    written = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda turn: turn != "")

    def read(turn: Column) -> Column:
        content = F.split_part(F.split_part(turn, F.lit(ROLE_END), F.lit(2)), F.lit(TURN_END), F.lit(1))
        return F.struct(unescape_control(F.split_part(turn, F.lit(ROLE_END), F.lit(1))).alias("role"), unescape_control(content).alias("content"))

    return F.transform(written, read)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda piece: piece["learned"]), lambda piece: unescape_control(piece["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Checksums of what the written transcripts of ``turns`` (conv_id, turn, role, text) read back as.

    turns_sha256 covers role, line feed, text, line feed of every turn, and
    loss_chars and loss_sha256 the text under the loss mask.
    """
    chats = format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    spelled = F.array_join(F.transform(read_turns(F.col("formatted")), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["content"], F.lit("\n"))), "")
    learned = learned_text(F.col("segments"))
    return chats.select(
        "conv_id",
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(spelled, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
