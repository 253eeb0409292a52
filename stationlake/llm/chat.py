"""Chat transcripts rebuilt from event logs and rendered for training.

A chat service logs what happened, not what was said: pieces of streamed answers, edits that replace
a message, and regenerations that discard one. The events of a message are folded in order
into its final text, and the messages of a conversation are rendered in one template:

    [INST]role\\ntext[/INST]    for everyone but the assistant
    text</s>                    for the assistant

Marks of the template inside texts are escaped, so that a rendered conversation can be read
back exactly. Only the assistant's texts are to be learned; their spans are the loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
ASSISTANT = "assistant"
#: Where a mark begins inside a text: its first character, with the rest ahead.
MARK = r"([\[<])(?=/?INST\]|/?s>)"
TURN = r"(?s)\[INST\].*?\[/INST\]|.*?</s>"


def escape(text: Column) -> Column:
    r"""Text without marks: `\` becomes `\-`, and `\+` parts the first character of a mark from the rest."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\-")), MARK, r"$1\\+")


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\+"), F.lit("")), F.lit("\\-"), F.lit("\\"))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final text of every message.

    `events` has conv_id, turn, message_id, seq, kind, role and text. In order of seq, a 'delta' adds its text
    to the message, an 'edit' puts its text in place of all before, and 'regenerate' discards all before. Other kinds do
    nothing. A null text or role is empty. Returns conv_id, turn, message_id, role (of the latest event that names one)
    and text.
    """
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    parts = F.sort_array(F.collect_list(F.when(F.col("kind").isin("delta", "edit"), F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))))
    folded = events.groupBy("conv_id", "turn", "message_id").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"), restart.alias("restart"), parts.alias("parts"))
    valid = F.filter("parts", lambda part: F.col("restart").isNull() | (part["seq"] >= F.col("restart")))
    return folded.select("conv_id", "turn", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(valid, lambda part: part["text"]), "").alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """One rendered conversation a row, from the events that `fold_messages` takes.

    Messages follow each other by turn, those of one turn by message_id. Returns conv_id, formatted and
    loss_spans, the begin and end (code points) of each assistant text in it, still escaped.
    """
    answer = F.col("role") == ASSISTANT
    text = escape(F.col("text"))
    lead = F.when(answer, F.lit("")).otherwise(F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\/")), F.lit("\n")))
    turns = fold_messages(events).select(
        "conv_id", "turn", "message_id", answer.alias("answer"),
        F.concat(lead, text, F.when(answer, F.lit(END)).otherwise(F.lit(CLOSE))).alias("piece"))
    order = Window.partitionBy("conv_id").orderBy("turn", "message_id")
    stop = F.sum(F.length("piece")).over(order)
    placed = turns.withColumn("stop", stop).withColumn("begin", F.col("stop") - F.length("piece"))
    span = F.when(F.col("answer"), F.struct("begin", (F.col("stop") - len(END)).alias("end")))
    return placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("begin", "turn", "message_id", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    ).select("conv_id", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a rendered conversation, as an array of structs."""
    def of_turn(turn: Column) -> Column:
        asked = F.startswith(turn, F.lit(OPEN))
        line = F.locate("\n", turn)
        role = F.replace(F.substring(turn, F.lit(len(OPEN) + 1), line - len(OPEN) - 1), F.lit("\\/"), F.lit("\n"))
        said = F.substring(turn, line + 1, F.length(turn) - line - len(CLOSE))
        return F.struct(
            F.when(asked, unescape(role)).otherwise(F.lit(ASSISTANT)).alias("role"),
            unescape(F.when(asked, said).otherwise(F.substring(turn, F.lit(1), F.length(turn) - len(END)))).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), of_turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(
        F.substring(formatted, (span["begin"] + 1).cast("int"), (span["end"] - span["begin"]).cast("int")))), "")
