"""Chat transcripts as training examples, one for each assistant reply.

Every assistant turn becomes its own example: all turns before it are the
context, and only the reply itself is trainable. Turns are marked by control
strings; the same strings inside a text are escaped, and reading undoes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Double backslashes and break ``<|``, so no control string is left in the text."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def escape_role(role: Column) -> Column:
    """As for a text; a line break, which ends the role, is escaped too."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def chat_examples(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """One example per reply: ``conv_id``, ``n_turns`` in it, ``text``, ``loss_start``, ``loss_chars``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. The loss
    covers characters ``loss_start`` (from 0) to ``loss_start + loss_chars`` of
    the text. A conversation that does not end with a reply has a last example
    with all its turns and no loss. Null roles and texts count as empty, turns
    without a number come first, and repeated turns all stay, ordered by role
    and text. An empty table has no examples.
    """
    marked = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(marked)).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n")))
    replies = F.transform("turns", lambda t: escape(t["text"]))
    each = (whole.withColumn("heads", heads).withColumn("texts", replies)
                 .withColumn("n_turns", F.explode(F.sequence(F.lit(1), F.size("turns"))))
                 .withColumn("is_reply", F.element_at("turns", F.col("n_turns"))["role"] == reply_role)
                 .where(F.col("is_reply") | (F.col("n_turns") == F.size("turns"))))
    context = F.array_join(F.zip_with(F.slice("heads", F.lit(1), F.col("n_turns") - 1),
                                      F.slice("texts", F.lit(1), F.col("n_turns") - 1),
                                      lambda h, t: F.concat(h, t, F.lit(END))), "")
    last_text = F.element_at("texts", F.col("n_turns"))
    before = F.concat(context, F.element_at("heads", F.col("n_turns")))
    return each.select(
        "conv_id", "n_turns", F.concat(before, last_text, F.lit(END)).alias("text"),
        F.length(before).cast("long").alias("loss_start"),
        F.when(F.col("is_reply"), F.length(last_text)).otherwise(0).cast("long").alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.slice(F.split(text, r"<\|im_start\|>"), F.lit(2), F.size(F.split(text, r"<\|im_start\|>")))
    return F.transform(pieces, lambda p: F.struct(
        unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2,
                             F.length(p) - F.length(F.substring_index(p, "\n", 1)) - 1 - len(END))).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each one as read back from its examples."""
    examples = chat_examples(turns)
    trained = unescape(F.substring(F.col("text"), F.col("loss_start").cast("int") + 1, F.col("loss_chars").cast("int")))
    per = examples.withColumn("trained", trained).groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max_by("text", "n_turns").alias("whole"),
        F.sort_array(F.collect_list(F.struct("n_turns", "trained"))).alias("trained"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"))
    loss = F.array_join(F.col("trained.trained"), "")
    listed = F.array_join(F.transform(read_turns(F.col("whole")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return per.select("conv_id", "n_turns", F.sha2(listed, 256).alias("turns_sha256"),
                      F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                      "formatted_chars")
