"""Turn conversations into training examples, one per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its reply is trained on. Turns are written as

    <|im_start|>role\\ntext<|im_end|>\\n

and a text that contains such a marker keeps its meaning: a backslash is put
into every ``<|`` (``<\\|``), and one more into those that had some already, so
``read_turns`` gets back exactly what was written.

Turns are ordered by ``turn`` (null last), then role and text, so repeated turn
numbers have a fixed order and repeated rows stay. A null text is empty, a null
role too. Turns that no assistant turn follows are kept in a last example with
nothing to train on; so is a conversation without an assistant.

An example holds its whole context, so a conversation's examples together grow
with the square of its turns. The turns of one conversation are gathered in one
row, as its last example needs them all anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Examples with ``conv_id``, ``example`` (from 0), ``text``, and the trainable
    characters ``loss_start`` to ``loss_end`` (from 0, end excluded; null if none).

    ``last`` marks the example that holds the whole conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNull().alias("late"), "turn", role.alias("role"), text.alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
        escaped(t["text"]).alias("body"),
    ))
    chosen = F.filter(F.sequence(F.lit(1), F.size("written")), lambda i: F.element_at("written", i)["reply"] | (i == F.size("written")))
    at = turns.select("conv_id", written.alias("written")).select("conv_id", "written", F.posexplode(chosen).alias("example", "at"))
    parts = F.transform(F.slice("written", 1, F.col("at") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    own = F.element_at("written", F.col("at"))
    ready = at.select(
        "conv_id", "example", (F.col("at") == F.size("written")).alias("last"), own.alias("own"),
        F.concat(F.array_join(parts, ""), own["head"]).alias("context"),
    )
    start = F.when(F.col("own.reply"), F.length("context"))
    return ready.select(
        "conv_id", "example", "last",
        F.concat("context", "own.body", F.lit(END)).alias("text"),
        start.alias("loss_start"), (start + F.length("own.body")).alias("loss_end"),
    )


def trainable(example: Column) -> Column:
    """The text under an example's loss mask as it was before escaping; empty if there is none."""
    return F.coalesce(unescaped(F.substring(example, F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))), F.lit(""))


def read_turns(example: Column) -> Column:
    """The turns written in an example: an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(example, r"<\|im_end\|>\n"), lambda t: t != "")
    inner = F.transform(pieces, lambda t: F.substring(t, len(START) + 1, 1 << 30))
    return F.transform(inner, lambda t: F.struct(
        F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
        unescaped(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.lit(1 << 30))).alias("text"),
    ))


def conversation_digest(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their text.

    Turns come from the example that holds the whole conversation, the
    trainable text from all of them in order.
    """
    turns = F.when(F.col("last"), read_turns(F.col("text")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = examples.select("conv_id", "example", F.length("text").alias("chars"), trainable(F.col("text")).alias("reply"), turns.alias("turns"))
    per_example = read.select(
        "conv_id", "chars", F.struct("example", "reply").alias("reply"),
        F.size("turns").alias("n"), F.sha2(F.array_join(said, ""), 256).alias("sha"),
    )
    replies = F.array_join(F.transform(F.sort_array(F.collect_list("reply")), lambda r: r["reply"]), "")
    gathered = per_example.groupBy("conv_id").agg(
        F.max("n").cast("long").alias("n_turns"), F.max("sha").alias("turns_sha256"),
        replies.alias("replies"), F.sum("chars").cast("long").alias("formatted_chars"),
    )
    return gathered.select(
        "conv_id", "n_turns", "turns_sha256",
        F.length("replies").cast("long").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars",
    )
