"""Chat formatting with a grammar round trip, in Spark SQL functions only.

A conversation becomes one text::

    <|im_start|>user
    Hello<|im_end|>
    <|im_start|>assistant
    Hi!<|im_end|>

A small deterministic parser reads the turns back and rejects control strings
inside them. Where the turns differ from the source, because a text or role holds
control strings itself, the conversation is formatted again with its control
strings escaped, which the parser undoes. The
escape puts a backslash behind the first character of a control string, and one
more if there are some already, so any text comes back unchanged.

The result holds the text in segments with a loss mask: training counts the loss
on assistant texts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Escaped inside texts: this template's marks, and those that other chat templates and tokenizers act on.
CONTROL = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_REST = "|".join(f"\\Q{mark[1:]}\\E" for mark in CONTROL)
_RAW = "|".join(f"\\Q{mark}\\E" for mark in CONTROL)


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of each control string, escaped ones included."""
    return F.regexp_replace(text, F.lit(rf"(?<=[<\[])(\\*)(?={_REST})"), F.lit(r"$1\\"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, F.lit(rf"(?<=[<\[])\\(\\*)(?={_REST})"), F.lit("$1"))


def _role(role: Column) -> Column:
    """A role on one line: backslashes and line feeds are written as two characters."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _read_role(role: Column) -> Column:
    parts = F.split(role, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def render(turns: Column) -> Column:
    """Segments of an array of ``(role, text)`` turns: the opening mark, the text and the end mark of each."""

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), _role(turn["role"]), F.lit("\n"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(turn["text"].alias("text"), (turn["role"] == "assistant").alias("loss")),
            F.struct(F.lit(f"{CLOSE}\n").alias("text"), F.lit(False).alias("loss")),
        )

    return F.flatten(F.transform(turns, segments))


def joined(segments: Column) -> Column:
    """The whole text of an array of segments."""
    return F.array_join(F.transform(segments, lambda x: x["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``(role, text)``.

    A role or text with a control string that is not escaped is null, and so is a text without its end mark.
    """
    blocks = F.filter(F.split(formatted, f"\\Q{OPEN}\\E", -1), lambda _, i: i > 0)

    def read(part: Column) -> Column:
        return F.when(~part.rlike(_RAW), unescape(part))

    def turn(block: Column) -> Column:
        body = F.substr(block, F.instr(block, "\n") + 1)
        text = F.left(body, F.greatest(F.char_length(body) - len(CLOSE) - 1, F.lit(0)))
        return F.struct(
            read(_read_role(F.substring_index(block, "\n", 1))).alias("role"),
            F.when(body.endswith(f"{CLOSE}\n"), read(text)).alias("text"),
        )

    return F.transform(blocks, turn)


def format_conversations(
    messages: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``(id, segments, formatted)`` of every conversation.

    ``formatted`` is the texts of ``segments`` end to end; segments with ``loss``
    are the assistant's texts. Turns are in the order of ``turn_col``, equal ones
    by role and text, null ones first; repeated rows are turns of their own. A
    null text or role is an empty one. Fails if a conversation cannot be read
    back unchanged, which no input is known to cause.
    """
    blank = F.lit("")
    message = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), blank).alias("role"),
        F.coalesce(F.col(text_col), blank).alias("text"),
    )
    turn = lambda x, form: F.struct(form(x["role"]).alias("role"), form(x["text"]).alias("text"))
    source = F.transform(F.sort_array(F.collect_list(message)), lambda x: turn(x, lambda part: part))
    rows = messages.groupBy(F.col(id_col).alias("id")).agg(source.alias("source"))
    rows = rows.withColumn("plain", render(F.col("source")))
    same = parse(joined(F.col("plain"))) == F.col("source")
    escaped = render(F.transform("source", lambda x: turn(x, escape)))
    rows = rows.withColumn("segments", F.when(same, F.col("plain")).otherwise(escaped))
    rows = rows.withColumn("formatted", joined(F.col("segments")))
    checked = F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation cannot be read back: "), F.col("id").cast("string")))
    )
    return rows.select(F.col("id").alias(id_col), "segments", checked.alias("formatted"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and digest its turns and the text under the loss mask."""
    rows = format_conversations(messages).withColumn("turns", parse(F.col("formatted")))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescape(x["text"]))
    rows = rows.withColumn("learned", F.array_join(learned, ""))
    return rows.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
