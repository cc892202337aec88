"""Conversations as training text, made and read back with Spark expressions only.

A run of turns by one role becomes ``[INST]role[/INST]text</s>``; further texts of the run
follow after ``<s>``.  Control strings inside roles and texts are escaped, so only the
template's own marks count, and everything can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SAID, AND, CLOSE = "[INST]", "[/INST]", "<s>", "</s>"
CONTROL = r"(<(?=/?s>)|\[(?=/?INST\]))"


def escaped(text: Column) -> Column:
    """No control string is left: ``\\c`` stands behind the first character of each, ``\\b`` for a backslash."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\b")), CONTROL, r"$1\\c")


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\c"), F.lit("")), F.lit("\\b"), F.lit("\\"))


def formatted(conversations: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conv_id: ``formatted`` text, and the same text cut into ``segments`` (text, loss).

    ``loss`` marks what a model should learn to say: each text of ``loss_role``, without marks.  Turns are
    ordered by turn (null first), ties by role and text; repeated rows stay.  Null roles and texts count as
    empty.  Rows with a null conv_id form one conversation.  Other columns are ignored.
    """
    text = lambda c: escaped(F.coalesce(F.col(c).cast("string"), F.lit("")))
    collected = conversations.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", text("role").alias("role"), text("text").alias("text")))).alias("turns"))
    # first turn of every run of one role, paired with the first turn after the run
    starts = collected.withColumn("starts", F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"])))
    stops = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.size("turns") + 1))
    runs = starts.select("conv_id", F.transform(
        F.arrays_zip(F.col("starts").alias("start"), stops.alias("stop")),
        lambda run: F.slice("turns", run["start"], run["stop"] - run["start"])).alias("runs"))

    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)

    def merged(run: Column) -> Column:
        role = F.get(run, F.lit(0))["role"]
        texts = F.transform(run, lambda t, i: F.array(
            segment(F.when(i == 0, F.concat(F.lit(OPEN), role, F.lit(SAID))).otherwise(F.lit(AND)), no),
            segment(t["text"], t["role"] == escaped(F.lit(loss_role)))))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(CLOSE), no)))

    segments = runs.select("conv_id", F.flatten(F.transform("runs", merged)).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def turns_of(text: Column) -> Column:
    """The turns (role, text) that a formatted text holds, in order."""
    def read(block: Column) -> Column:
        head = F.substring_index(block, SAID, 1)
        role = unescaped(F.substr(head, F.lit(len(OPEN) + 1)))
        said = F.substr(block, F.length(head) + len(SAID) + 1)
        return F.transform(F.split(said, AND), lambda part: F.struct(role.alias("role"), unescaped(part).alias("text")))

    blocks = F.split(text, CLOSE)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), read))


def digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of each formatted conversation, all read back from the output itself."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = unescaped(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    return (chats.withColumn("turns", turns_of(F.col("formatted"))).withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
