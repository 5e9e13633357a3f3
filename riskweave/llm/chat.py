"""Render conversations for training, so that the turns can be read back exactly.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. The
rendered text is parsed again by the grammar of the template. A turn that doesn't come back as
it was is escaped and parsed once more: each ``<|`` inside gets a backslash between the two
characters, in front of those already there, and parsing takes one away. That makes ``<|`` in
the output a mark of the template alone.

Everything is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _rendered(role: Column, text: Column) -> Column:
    """A turn as (what stands before its text, the text): both with control strings as they are."""
    return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("head"), text.alias("text"))


def _joined(turn: Column) -> Column:
    return F.concat(turn["head"], turn["text"], F.lit(END + "\n"))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation; null where it breaks the grammar."""
    def turn(piece: Column) -> Column:
        stop = F.instr(piece, END)
        line = F.instr(piece, "\n")
        good = (stop > line) & (line > 0) & (stop + len(END) == F.length(piece))
        return F.when(good, F.struct(
            unescaped(F.replace(F.substring(piece, F.lit(1), line - 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescaped(F.substring(piece, line + 1, stop - line - 1)).alias("text")))

    pieces = F.split(formatted, START.replace("|", r"\|"), -1)
    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def render_turns(rows: DataFrame, role: str = "role", text: str = "text") -> Column:
    """The rendered turn of each row, escaped only where it has to be. Null counts as empty."""
    who, said = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    source = F.array(F.struct(who.alias("role"), said.alias("text")))
    plain = _rendered(who, said)
    safe = _rendered(F.replace(escaped(who), F.lit("\n"), F.lit(BREAK)), escaped(said))
    return (F.when(parsed(_joined(plain)).eqNullSafe(source), plain).when(parsed(_joined(safe)).eqNullSafe(source), safe)
            .otherwise(F.raise_error(F.lit("a turn can't be read back")).cast("struct<head:string,text:string>")))


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """(conversation, formatted, segments): the training text, and its parts with the loss mask.

    ``segments`` (text, loss) joined give ``formatted``; loss holds for the assistant's texts.
    Turns with the same number are ordered by role and text, repeated rows stay, and rows without
    a conversation id form one conversation. A conversation is one string, so one task builds it.
    """
    one = F.struct(F.col(turn).alias("turn"), render_turns(rows, role, text).alias("r"),
                   F.coalesce(F.col(role) == TRAINED_ROLE, F.lit(False)).alias("loss"))
    turns = rows.select(F.col(conversation).alias("conversation"), one.alias("one")).groupBy("conversation").agg(
        F.sort_array(F.collect_list("one")).alias("turns"))

    def part(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(t["r"]["head"], F.lit(False)), part(t["r"]["text"], t["loss"]), part(F.lit(END + "\n"), F.lit(False)))))
    return turns.select("conversation", segments.alias("segments")).select(
        "conversation", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the text under the loss mask, from the output alone."""
    turns = formatted.select("conversation", parsed(F.col("formatted")).alias("turns"), F.length("formatted").alias("chars"),
                             F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                                      lambda s: unescaped(s["text"])), "").alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conversation", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.col("chars").cast("long").alias("formatted_chars"))
