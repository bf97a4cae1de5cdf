"""Rebuilds conversations from their event log and formats them for training.

A chat service logs what happens, not what a message came to be: answers arrive in pieces, users edit what they
wrote, and answers are generated anew. Folding the events of a message in order gives its final text. An edit or a
new generation voids all that came before it, so the text is what the last of these holds and the pieces after it.

The template marks turns with control strings. Where a text holds a control string, a backslash goes in after its
first character, so that no tokenizer takes it for the real one; reading back removes exactly this backslash.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

#: Control strings of this template and of common others. Each has one opening bracket, at its start.
CONTROLS = (TURN, SAYS, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)


def escape(text: Column) -> Column:
    """``text`` without any control string. ``unescape`` gives it back."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_REST})", "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that a log of events leads to: conv_id, place, role, text.

    An event has ``conv_id``, ``seq`` (its order in the conversation), ``message`` (which message it is about),
    ``role``, ``kind`` and ``text``. Kind ``delta`` adds text, ``edit`` replaces it, and ``regenerate`` starts anew with
    its text; others are ignored. An event that comes twice counts once; different events with the same ``seq`` all count, in order
    of their text. A null text is empty. A message's place and role are those of its first event.
    Messages are folded one by one, so a long conversation is spread over many tasks.
    """
    message = Window.partitionBy("conv_id", "message")
    known = events.where(F.col("kind").isin("delta", "edit", "regenerate"))
    void = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(message)
    folded = known.withColumns({"place": F.min("seq").over(message), "first_role": F.min_by("role", "seq").over(message), "void": void})
    live = folded.where(F.col("void").isNull() | (F.col("seq") >= F.col("void")))
    pieces = F.array_sort(F.collect_set(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    texts = live.groupBy("conv_id", "message").agg(F.first("place").alias("place"), F.first("first_role").alias("role"), pieces.alias("pieces"))
    return texts.select("conv_id", "place", "role", F.array_join("pieces.text", "").alias("text"))


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of (text, loss) in order.

    The segments' texts, joined, are the formatted conversation; ``loss`` is true for what a model learns to write,
    the assistant's texts. A null role or text is empty.
    """
    turns = F.array_sort(F.collect_list(F.struct("place", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    of_turn = lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t.role), F.lit(SAYS)), F.lit(False)),
        segment(escape(t.text), t.role == "assistant"),
        segment(F.lit(END), F.lit(False)),
    )
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.flatten(F.transform("turns", of_turn)).alias("segments"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, as they were before formatting."""
    turn = F.lit("(?s)" + "(.*?)".join(map(re.escape, (TURN, SAYS, END))))
    part = lambda n: F.transform(F.regexp_extract_all(formatted, turn, F.lit(n)), unescape)
    return F.arrays_zip(part(1).alias("role"), part(2).alias("text"))


def chat_digests(events: DataFrame) -> DataFrame:
    """Per conversation of an event log, what its formatted text reads back as: the number of turns, digests of all
    turns and of the texts under the loss mask, and lengths in characters."""
    chats = format_chats(final_messages(events))
    read = chats.select(
        "conv_id",
        F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "").alias("learned"),
    ).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(lines).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
