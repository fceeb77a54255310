"""Chat formatting by prefix-target expansion: every assistant turn becomes an example of its own.

An example is the formatted text of all turns up to a reply; only the reply itself is trainable.  The template is

    <s>[INST]role[/INST]text</s>

for each turn.  Control strings inside roles and texts are broken up by a backslash, which ``unescape`` takes out again,
so a text can never be read as a mark.  All work is done by Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NAMED, CLOSE = "<s>[INST]", "[/INST]", "</s>"
#: The first character of a control string, and the rest of it.
CONTROL = r"(\[|<)(/?INST\]|/?s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(turns: DataFrame) -> DataFrame:
    """One row for each assistant turn of each conversation (conv_id, turn, role, text).

    Returns conv_id, example (1, 2, ... in order), formatted, and the trainable range of it as loss_start (from 0) and
    loss_chars, in code points.  Turns after the last reply, or of a conversation without one, follow in an example
    without a trainable range, so no turn is lost.  Rows of one turn number are ordered by role and text, and repeated
    rows stay.  Null roles and texts count as empty, null turn numbers come first, null conv_ids form one conversation.
    """
    turn = F.struct(F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    marked = talks.withColumn("ends", F.expr("filter(transform(turns, (t, i) -> if(t.role = 'assistant', i + 1, 0)), e -> e > 0)"))
    open_end = F.expr("if(size(ends) > 0 and element_at(ends, -1) = size(turns), ends, array_append(ends, -size(turns)))")
    examples = marked.select("conv_id", "turns", F.posexplode(open_end).alias("example", "end"))
    shown = F.transform(F.slice("turns", 1, F.abs("end")), lambda t: F.concat(F.lit(OPEN), escape(t.role), F.lit(NAMED), escape(t.text), F.lit(CLOSE)))
    reply = F.when(F.col("end") > 0, F.length(escape(F.element_at("turns", F.abs("end")).text))).otherwise(0)
    return (examples.select("conv_id", (F.col("example") + 1).alias("example"), F.array_join(shown, "").alias("formatted"), reply.cast("long").alias("loss_chars"))
            .withColumn("loss_start", F.length("formatted") - len(CLOSE) - F.col("loss_chars")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    parts = F.split(F.substring(formatted, len(OPEN) + 1, 2 ** 31 - 1), r"</s>(?:<s>\[INST\]|$)", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.substring_index(p, NAMED, 1)).alias("role"), unescape(F.substring(p, F.instr(p, NAMED) + len(NAMED), F.lit(2 ** 31 - 1))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say when they are read back, one row for each conversation."""
    loss = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars")))
    whole = F.max_by("formatted", "example")
    read = examples.groupBy("conv_id").agg(
        whole.alias("whole"), F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", loss.alias("text")))), lambda x: x.text), "").alias("loss"))
    turns = read.withColumn("turns", read_turns(F.col("whole")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
