r"""Conversations as one training text each, with the parts that a model learns to write marked.

A turn is written ``<|im_start|>role\ntext<|im_end|>\n``. Each is read again by the
grammar's parser, which ends a part at any marker ``<|name|>``. Where the turn
that comes back is not the one that went in, its content is escaped: a backslash
goes between each ``<`` and ``|``. The parser takes one out of every such place,
so content that already holds an escaped marker survives as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
MARKER = r"<\|[A-Za-z0-9_]+\|>"
#: Stands for a line feed in an escaped role; no marker begins this way.
ROLE_BREAK = "<|/"


def _escaped(content: Column) -> Column:
    return F.regexp_replace(content, r"<(\\*)\|", r"<$1\\|")


def _unescaped(content: Column) -> Column:
    return F.regexp_replace(content, r"<\\(\\*)\|", r"<$1|")


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``.

    Between markers lie, in turn, the gaps between turns and their contents.
    """
    parts = F.filter(F.split(formatted, MARKER, -1), lambda _, i: i % 2 == 1)

    def turn(part: Column) -> Column:
        role = F.replace(F.substring_index(part, "\n", 1), F.lit(ROLE_BREAK), F.lit("\n"))
        text = F.when(F.contains(part, F.lit("\n")), F.lit("")).otherwise(F.lit(None))
        text = F.concat(text, F.regexp_replace(part, r"^[^\n]*\n", ""))
        return F.struct(_unescaped(role).alias("role"), _unescaped(text).alias("text"))

    return F.transform(parts, turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for each ``conv_id`` of ``(conv_id, turn, role, text)``.

    Turns follow each other by ``turn``; equal ones by role and text. A null role or
    text is empty; null conversation ids form one conversation; repeated rows are
    repeated turns. ``loss_spans`` lists the bytes of ``formatted`` that hold what an
    assistant says: ``start`` from 0, and ``size``. A conversation is one training
    text, so its turns come together in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    escaped_role = F.replace(_escaped(role), F.lit("\n"), F.lit(ROLE_BREAK))
    read_again = parsed_turns(_rendered(role, text))
    same = read_again == F.array(F.struct(role.alias("role"), text.alias("text")))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), same.alias("same")).select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.when(F.col("same"), F.col("role")).otherwise(escaped_role).alias("safe_role"),
        F.when(F.col("same"), F.col("text")).otherwise(_escaped(F.col("text"))).alias("safe_text"),
    )
    turns = turns.withColumn("rendered", _rendered(F.col("safe_role"), F.col("safe_text")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum(F.octet_length("rendered").cast("long")).over(before), F.lit(0).cast("long"))
    head = F.octet_length(F.concat(F.lit(START), "safe_role", F.lit("\n")))
    span = F.struct((F.col("begins") + head).alias("start"), F.octet_length("safe_text").cast("long").alias("size"))
    told = F.when(F.col("role") == "assistant", span)
    return (
        turns.withColumn("begins", begins)
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("begins", "rendered", told.alias("span")))).alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.col("turns.rendered"), "").alias("formatted"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation gives when read back: turns, text under the loss mask, and sizes."""
    read = format_conversations(conversations).select(
        "*", parsed_turns(F.col("formatted")).alias("turns"), F.col("formatted").cast("binary").alias("bytes")
    )

    def masked(span: Column) -> Column:
        return _unescaped(F.substring(F.col("bytes"), (span["start"] + 1).cast("int"), span["size"].cast("int")).cast("string"))

    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = read.withColumn("loss", F.array_join(F.transform("loss_spans", masked), ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
