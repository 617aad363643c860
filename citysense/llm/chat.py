"""Chat transcripts from event logs, rendered as training text with a loss mask.

A log holds what happened in a conversation: whole messages, streamed pieces of a message,
edits, and regenerations that take a message back and drop what followed it. Folding happens
in two steps: first the events of each message, then the messages of each conversation. The
many small streamed pieces of a busy conversation are thus folded in many tasks, and only
final messages meet in the one row that its transcript is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: The role whose texts are trained on.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Give every `<`, backslashes, `|` one more backslash, so no text contains a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at a line break, so its own line breaks become %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def turn_events(turns: DataFrame) -> DataFrame:
    """Events of a table with one row for each turn: conv_id, turn, role, text.

    Every row is one message, also when a turn number or a whole row repeats; rows of one
    number follow each other by role, then text. Rows without a number come first."""
    same = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return turns.select(
        "conv_id", F.struct(F.col("turn").cast("long").alias("at"), F.row_number().over(same).alias("copy")).alias("message"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("seq"), F.lit("message").alias("kind"), "role", "text")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of each conversation: conv_id, message, first_seq, role, text.

    events: conv_id; message (names the message, any sortable type); seq (order in the log);
    kind; role; text. Kinds: `message` and `edit` set the whole text, `delta` adds to it,
    `regenerate` empties it and drops every message begun between this one and that moment.
    The role is the last one given. Null texts and roles count as empty."""
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")))
    by_message = events.groupBy("conv_id", "message").agg(log.alias("log"), F.min("seq").alias("first_seq"), F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("redone"))
    reset = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i).otherwise(0)))
    since = F.slice("log", reset + 1, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    earlier = Window.partitionBy("conv_id").orderBy("first_seq", "message").rowsBetween(Window.unboundedPreceding, -1)
    return (
        by_message.select(
            "conv_id", "message", "first_seq", "redone", F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
            F.array_join(F.transform(F.filter(since, lambda e: e["kind"] != "regenerate"), lambda e: e["text"]), "").alias("text"))
        .withColumn("redone", F.max("redone").over(earlier))
        .where("redone is null or redone < first_seq").drop("redone"))


def render_conversations(events: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, text, loss_spans.

    text: every message as <|im_start|>role, line break, text, <|im_end|>, line break, with
    control strings inside roles and texts escaped. loss_spans: array<struct<start, end>>, the
    assistant's texts as code points of `text`, end exclusive. Takes the events that
    `fold_messages` takes; no events give no rows."""
    head = F.concat(F.lit(OPEN), _escape_role(F.col("role")), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("first_seq", "message")
    parts = (
        fold_messages(events)
        .select("conv_id", "first_seq", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
        .withColumn("whole", F.concat("head", "body", F.lit(f"{CLOSE}\n")))
        .withColumn("place", F.row_number().over(order))
        .withColumn("from", F.sum(F.length("whole")).over(order) - F.length("whole") + F.length("head")))
    learned = F.when(F.col("role") == LEARNED_ROLE, F.struct(F.col("from").alias("start"), (F.col("from") + F.length("body")).alias("end")))
    return (
        parts.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("place", "whole"))).alias("parts"), F.array_sort(F.collect_list(learned)).alias("loss_spans"))
        .select("conv_id", F.array_join(F.col("parts.whole"), "").alias("text"), "loss_spans"))


def read_turns(text: Column) -> Column:
    """The messages of a rendered conversation: array<struct<role, text>>."""
    turns = F.slice(F.split(text, r"<\|im_end\|>\n", -1), F.lit(1), F.size(F.split(text, r"<\|im_end\|>\n", -1)) - 1)
    line = lambda t: F.locate("\n", t)
    return F.transform(turns, lambda t: F.struct(
        _unescape_role(F.substring(t, F.lit(len(OPEN) + 1), line(t) - len(OPEN) - 1)).alias("role"),
        unescape(F.substring(t, line(t) + 1, F.length(t))).alias("text")))


def read_learned(text: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped. In UTF-32 every code point has four bytes, so
    each span is cut out directly, without counting characters from the start again."""
    wide = F.get(F.transform(F.array(F.encode(text, "UTF-32")), lambda w: F.transform(
        loss_spans, lambda s: F.decode(F.substring(w, (4 * s["start"] + 1).cast("int"), (4 * (s["end"] - s["start"])).cast("int")), "UTF-32"))), F.lit(0))
    return F.transform(wide, unescape)
