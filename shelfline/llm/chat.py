"""Chat transcripts rebuilt from an event log and rendered for training.

A chat service logs events, not messages: an answer arrives as streamed deltas, users
edit what they said, and answers are regenerated.  ``fold`` replays the log of each
conversation into its final messages; ``render`` writes them in a turn template whose
marks can't be forged by the texts, with a mask of what the model is trained on; and
``read_turns`` gets the exact messages back from the rendered text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Events after which a message holds the event's text alone; a delta adds to the message.
RESETS = ("message", "edit", "regenerate")
DELTA = "delta"
# How the template writes the usual roles; any other role is spelled out in brackets.
TITLES = {"system": "System", "user": "User", "assistant": "Assistant"}
TURN_END = "</turn>\n"


def fold(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, seq, role, text) of an event log.

    Reads conv_id, seq, message_id, kind, role and text.  Events apply in order of seq:
    ``message`` opens a message, ``delta`` appends to it, ``edit`` and ``regenerate`` throw away
    what it held.  A message stands where its first event stood and has the role of its last
    event that names one.  A null text is empty, other kinds count as ``message``, a null seq
    comes first, and events equal in seq apply in order of kind, role and text.  Events
    logged twice apply twice.
    """
    of_message = Window.partitionBy("conv_id", "message_id").orderBy("seq", "kind", "role", "text")
    numbered = events.select(
        "conv_id", "message_id", "seq", "role", F.coalesce("text", F.lit("")).alias("text"),
        (F.coalesce("kind", F.lit(RESETS[0])) != DELTA).alias("resets"),
        F.row_number().over(of_message).alias("step"))
    whole = Window.partitionBy("conv_id", "message_id")
    live = numbered.withColumn("from", F.max(F.when(F.col("resets"), F.col("step"))).over(whole))
    kept = (F.col("step") >= F.coalesce("from", F.lit(1)))
    parts = F.array_sort(F.collect_list(F.when(kept, F.struct("step", "text"))))
    return live.groupBy("conv_id", "message_id").agg(
        F.min_by("seq", "step").alias("seq"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("step"))).alias("role"),
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))


def escape(text: Column) -> Column:
    """Break every control string of the template with a backslash; ``unescape`` undoes it."""
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(F.regexp_replace(doubled, "#(?=##)", r"#\\"), "</(?=turn>)", r"<\\/")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _heading(role: Column) -> Column:
    usual = F.create_map(*[F.lit(x) for pair in TITLES.items() for x in pair])
    other = F.concat(F.lit("["), F.regexp_replace(escape(F.coalesce(role, F.lit(""))), r"\]", r"\\]"), F.lit("]"))
    return F.concat(F.lit("### "), F.coalesce(F.try_element_at(usual, role), other), F.lit(": "))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted and segments.

    ``segments`` cuts ``formatted`` into pieces (text, loss); pieces with loss are what the
    model learns to write: the assistant's texts.  Messages come in order of seq, then role,
    text; a null seq comes first and a null role reads as an empty one.
    """
    in_order = F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("seq").cast("long"), F.lit(-(2 ** 63))).alias("seq"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    pieces = F.flatten(F.transform(F.col("messages"), lambda m: F.array(
        F.struct(_heading(m["role"]).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(m["text"]).alias("text"), (m["role"] == "assistant").alias("loss")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))))
    return (messages.groupBy("conv_id").agg(in_order.alias("messages"))
            .select("conv_id", pieces.alias("segments"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a rendered conversation holds, exactly as they went in."""
    turns = F.slice(F.split(formatted, TURN_END), F.lit(1), F.size(F.split(formatted, TURN_END)) - 1)
    heading = r"(?s)^### (?:(\w+)|\[((?:[^\\\]]|\\.)*)\]): "
    usual = F.create_map(*[F.lit(x) for role, title in TITLES.items() for x in (title, role)])
    return F.transform(turns, lambda t: F.struct(
        F.coalesce(F.try_element_at(usual, F.regexp_extract(t, heading, 1)),
                   unescape(F.regexp_extract(t, heading, 2))).alias("role"),
        unescape(F.regexp_replace(t, heading, "")).alias("text")))


def digests(rendered: DataFrame) -> DataFrame:
    """What a training run checks before it starts, read back from the rendered text.

    conv_id, n_turns, turns_sha256 (role and text of every turn), loss_chars and loss_sha256
    (all text under the loss mask, unescaped) and formatted_chars; lengths in code points.
    """
    read = rendered.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("learned"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
