"""Chat transcripts as training examples, one for each assistant turn.

An example holds the conversation up to and including the turn to learn; only
that reply is trainable. Control strings inside texts are escaped, so a text
cannot end its turn or begin another, and examples can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line feed inside a role, which would otherwise end the role.
_ROLE_BREAK = "<|br|>"


def escaped(text: Column) -> Column:
    """Puts one more backslash between ``<`` and ``|``, so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_examples(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One example for each assistant turn with all turns before it.

    Columns: ``conv_id``, ``n_turns`` (turns in the example), ``text``, and
    ``loss_start`` and ``loss_length`` (code points), the part of ``text`` to
    train on. Turns behind the last assistant turn, or a conversation without
    one, make a last example with nothing to train on, so no turn is lost.

    Null roles and texts count as empty. Turns are ordered by number, then role
    and text; repeated rows are repeated turns. Rows with a null conversation
    form one. An example holds its conversation, so each must fit in a row.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        ).alias("turn"),
    )
    conversations = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def rendered(t: Column) -> Column:
        name = F.replace(escaped(t["role"]), F.lit("\n"), F.lit(_ROLE_BREAK))
        return F.concat(F.lit(START), name, F.lit("\n"), escaped(t["text"]), F.lit(END + "\n"))

    last = F.size("turns")
    targets = F.filter(
        F.sequence(F.lit(1), last),
        lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == last),
    )
    target = F.element_at("turns", F.col("n_turns"))
    reply = F.when(target["role"] == "assistant", F.length(escaped(target["text"]))).otherwise(0)
    return (
        conversations.withColumn("formatted", F.transform("turns", rendered))
        .withColumn("n_turns", F.explode(targets))
        .select(
            "conv_id",
            "n_turns",
            F.array_join(F.slice("formatted", 1, F.col("n_turns")), "").alias("text"),
            reply.alias("loss_length"),
        )
        .select(
            "conv_id",
            "n_turns",
            "text",
            (F.length("text") - len(END + "\n") - F.col("loss_length")).alias("loss_start"),
            "loss_length",
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of an example: an array of ``role`` and ``text``."""
    marked = F.split(text, r"<\|im_start\|>")

    def turn(part: Column) -> Column:
        name = F.replace(F.substring_index(part, "\n", 1), F.lit(_ROLE_BREAK), F.lit("\n"))
        content = F.substring(part, F.instr(part, "\n") + 1, F.length(part))
        content = F.substring(content, F.lit(1), F.length(content) - len(END + "\n"))
        return F.struct(unescaped(name).alias("role"), unescaped(content).alias("text"))

    return F.transform(F.slice(marked, 2, F.size(marked)), turn)


def read_conversations(examples: DataFrame) -> DataFrame:
    """Conversations as their examples hold them.

    Columns: ``conv_id``, ``turns`` (array of ``role`` and ``text``),
    ``trained`` (the trainable texts in order, joined) and ``formatted_chars``
    (code points of all examples together).
    """
    reply = F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))
    replies = F.sort_array(F.collect_list(F.struct("n_turns", unescaped(reply).alias("text"))))
    return (
        examples.groupBy("conv_id")
        .agg(
            F.max_by("text", "n_turns").alias("longest"),
            F.array_join(F.transform(replies, lambda r: r["text"]), "").alias("trained"),
            F.sum(F.length("text").cast("long")).alias("formatted_chars"),
        )
        .select("conv_id", read_turns(F.col("longest")).alias("turns"), "trained", "formatted_chars")
    )
