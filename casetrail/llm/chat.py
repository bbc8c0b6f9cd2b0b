"""Chat formatting: one training example per assistant turn.

An example holds all turns up to and including one assistant reply, and only
that reply is trainable. Each turn is written as ``<s>role\\ntext</s>``.
Control strings inside roles and texts are escaped, so that a text can neither
end its turn nor open another, and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: Strings that a chat template or tokenizer could take for control marks.
CONTROL = (OPEN, CLOSE, "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    r"""A backslash becomes ``\b``; control strings get ``\c`` after their first character."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    for mark in CONTROL:
        text = F.replace(text, F.lit(mark), F.lit(mark[0] + "\\c" + mark[1:]))
    return text


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.replace(F.replace(text, F.lit("\\c"), F.lit("")), F.lit("\\b"), F.lit("\\"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Training examples from ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``example`` (from 0, in order), ``text``, and
    ``loss_start`` and ``loss_chars``: where the trainable reply lies in
    ``text``, in characters from 0. Turns after the last assistant reply form
    a last example without a trainable part (``loss_chars`` 0, ``trainable``
    false), so every turn is in the output. Null roles and texts count as
    empty; rows with the same turn number are ordered by role and text, and
    repeated rows stay. Other columns are ignored. A conversation is put
    together in one row, as its examples need it whole.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    text = escape(F.coalesce("text", F.lit("")))
    said = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"), text.alias("body"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("said"))
    ends = F.filter(F.sequence(F.lit(1), F.size("said")),
                    lambda i: (F.element_at("said", i)["role"] == "assistant") | (i == F.size("said")))
    last = F.element_at("said", F.col("end"))
    trainable = last["role"] == "assistant"
    before = F.array_join(F.transform(F.slice("said", F.lit(1), F.col("end") - 1),
                                      lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "")
    return (chats.select("conv_id", "said", F.posexplode(ends).alias("example", "end"))
            .select("conv_id", "example", trainable.alias("trainable"), F.concat(before, last["head"]).alias("context"),
                    last["body"].alias("reply"))
            .select("conv_id", "example", F.concat("context", "reply", F.lit(CLOSE)).alias("text"),
                    F.length("context").alias("loss_start"),
                    F.when(F.col("trainable"), F.length("reply")).otherwise(0).alias("loss_chars"), "trainable"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted example: an array of (role, text), as they were before formatting."""
    turns = F.slice(F.split(text, CLOSE), F.lit(1), F.size(F.split(text, CLOSE)) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), "\n", 1), F.lit("\\n"), F.lit("\n"))).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text")))


def summarize_chats(turns: DataFrame) -> DataFrame:
    """Digests per conversation, read back from its formatted examples.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` all
    trainable text in order; both are taken after unescaping.
    """
    reply = unescape(F.expr("substr(text, loss_start + 1, loss_chars)"))
    per_chat = format_chats(turns).withColumn("reply", F.struct("example", reply.alias("text"))).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_sort(F.collect_list("reply")).alias("replies"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"))
    said, trained = read_turns(F.col("whole")), F.array_join("replies.text", "")
    return per_chat.select("conv_id", said.alias("said"), trained.alias("trained"), "formatted_chars").select(
        "conv_id", F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
