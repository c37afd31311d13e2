"""Chat formatting: rebuild conversations from an event log and render them for training.

The log holds what a chat service stores while people talk: a ``message`` event opens a message,
``delta`` events append streamed text to it, an ``edit`` replaces its text, and ``regenerate``
discards it for an answer streamed anew. Events are folded in sequence order into final messages,
then rendered with a template. All steps are built-in column expressions.

Messages are folded per (conversation, turn) and joined in blocks of turns before a conversation is
put together, so a very long conversation meets in one task only as a few finished blocks. One
formatted conversation has to fit in one row.

Odd input: null texts count as empty, null roles as an empty role; a turn that begins with another
event than ``message`` opens a message by itself; rows with equal positions are ordered by event,
role and text, and repeated rows are kept; null turns come first. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A rendered turn: <turn>role<text>the text</turn>. In roles and texts "<" and "&" are written as
# "&lt;" and "&amp;", so no text can close or open a turn and every text can be read back.
TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"
BLOCK = 256


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each turn: conv_id, turn, messages array<struct<role, text>>.

    ``events`` has conv_id, turn, seq, event, role and text.
    """
    order = F.array_sort(F.collect_list(F.struct(
        "seq", F.when(F.col("event") == "message", 0).otherwise(1).alias("late"), "event",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    turns = events.groupBy("conv_id", "turn").agg(order.alias("log"))

    kind = "array<struct<role:string,parts:array<string>>>"
    fresh = lambda e: F.array(F.struct(e["role"].alias("role"), F.array(e["text"]).alias("parts")))

    def step(done: Column, e: Column) -> Column:
        last = F.element_at(done, -1)
        before = F.slice(done, 1, F.size(done) - 1)
        parts = F.when(e["event"] == "delta", F.concat(last["parts"], F.array(e["text"]))).otherwise(F.array(e["text"]))
        return (F.when((F.size(done) == 0) | (e["event"] == "message"), F.concat(done, fresh(e)))
                .otherwise(F.concat(before, F.array(F.struct(last["role"].alias("role"), parts.alias("parts"))))))

    folded = F.aggregate("log", F.array().cast(kind), step)
    return turns.select("conv_id", "turn", F.transform(folded, lambda m: F.struct(
        m["role"].alias("role"), F.array_join(m["parts"], "").alias("text"))).alias("messages"))


def format_chats(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted and segments.

    ``segments`` is the formatted text cut into pieces of struct<text, loss>; the loss mask covers
    the pieces marked ``loss``: exactly the texts of ``trained_role``, without any markup.
    """
    def segments(m: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT))
        return F.array(piece(head, F.lit(False)), piece(escape(m["text"]), m["role"] == trained_role),
                       piece(F.lit(END), F.lit(False)))

    blocks = (fold_events(events)
              .select("conv_id", "turn", F.flatten(F.transform("messages", segments)).alias("pieces"))
              .groupBy("conv_id", F.floor(F.col("turn") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("turn", "pieces"))).alias("turns"))
              .select("conv_id", "block", F.flatten("turns.pieces").alias("pieces")))
    chats = (blocks.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("block", "pieces"))).alias("blocks"))
             .select("conv_id", F.flatten("blocks.pieces").alias("segments")))
    return chats.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def parse_chat(formatted: Column) -> Column:
    """Read a formatted conversation back: array<struct<role, text>> with the original strings."""
    rendered = F.filter(F.split(formatted, END), lambda t: t != "")
    return F.transform(rendered, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1).substr(F.lit(len(TURN) + 1), F.length(t))).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Check figures of formatted conversations, read back from the output of ``format_chats``."""
    turns = parse_chat(F.col("formatted"))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = chats.select("conv_id", "formatted", turns.alias("turns"), loss.alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
