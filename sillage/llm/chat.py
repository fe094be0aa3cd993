"""Rebuilds conversations from logged events and renders them for training.

A log holds one event per row: text streamed into a message (``delta``), a
message replaced as a whole (``edit``) or started anew (``regenerate``). The
messages as they stood at the end are marked up for training, with the spans
that the loss is computed on, and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|body|>", "<|end|>"

# What must not stand in a text as it is: this template's marks and those that other chat formats give a meaning to.
CONTROL = r"(?=\|(?:start|body|end|im_start|im_end|im_sep|endoftext|eot_id|system|user|assistant)\|>|/?s>|/?INST\]|<?/?SYS>)"


def escaped(text: Column) -> Column:
    """The text with a backslash inside each control string, after its first character.

    A control string that already has backslashes there gets one more, which
    makes the change reversible.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def messages(events: DataFrame) -> DataFrame:
    """The final text of each message, from rows of conv_id, message, seq, kind, role and text.

    A message consists of what follows its last edit or regeneration, that
    event included, in order of ``seq``. Null text is empty; an unknown kind
    counts as a delta; ties keep the smaller kind, then the smaller text,
    first. ``at`` is the place of the message's first event in the log.
    """
    anew = F.col("kind").isin("edit", "regenerate")
    event = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    found = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("at"), F.max(F.when(anew, F.col("seq"))).alias("since"), F.min("role").alias("role"),
        F.sort_array(F.collect_list(event)).alias("events"))
    last = F.filter("events", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since")))
    return found.select("conv_id", "message", "at", F.coalesce("role", F.lit("")).alias("role"),
                        F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def render(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text per conversation, from the rows of :func:`messages`.

    ``formatted`` has the turns in order of ``at`` (ties by role, then text),
    each as start mark, role, body mark, text, end mark. ``loss`` lists start
    and length, in characters of ``formatted``, of the texts by the role
    ``learn``.
    """
    marked = (turns.withColumn("head", F.concat(F.lit(START), escaped(F.col("role")), F.lit(BODY)))
              .withColumn("body", escaped(F.col("text"))))
    size = F.char_length("head") + F.char_length("body") + len(END)
    earlier = Window.partitionBy("conv_id").orderBy("at", "role", "text", "message").rowsBetween(Window.unboundedPreceding, -1)
    placed = marked.withColumn("place", F.coalesce(F.sum(size.cast("long")).over(earlier), F.lit(0).cast("long")))
    turn = F.struct("place", "role", F.concat("head", "body", F.lit(END)).alias("marked"),
                    (F.col("place") + F.char_length("head") + 1).cast("int").alias("start"), F.char_length("body").alias("length"))
    ordered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    learned = F.filter("turns", lambda t: (t["role"] == learn) & (t["length"] > 0))
    return ordered.select("conv_id", F.array_join(F.transform("turns", lambda t: t["marked"]), "").alias("formatted"),
                          F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|start\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(p, BODY, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(p, BODY, -1), END, 1)).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, as it was before marking up."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"], s["length"]))), "")
