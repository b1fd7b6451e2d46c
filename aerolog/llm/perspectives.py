"""Chat training text from every participant's point of view.

For each participant of a dialogue the whole dialogue is rendered once with
that speaker as the assistant and all others as named users; the spans that the
assistant wrote are the only ones to learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns in one rendered part; a dialogue with more goes on in the next part.
TURNS_PER_PART = 256

SYSTEM = "system"


def rotate_perspectives(
    turns: DataFrame,
    dialogue: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """One row per dialogue, participant and part of ``turns_per_part`` turn numbers.

    Columns: the dialogue's id, ``perspective`` (the participant who is the
    assistant), ``part`` (from 0), ``n_turns``, ``messages`` (role, name,
    content, learn), ``rendered`` and ``learn_spans`` (start and end, in
    characters of ``rendered``, of what the assistant says, its end mark
    included).

    A message is ``<|role|>`` or, for users, ``<|user:name|>``, a line break,
    the text and ``<|end|>`` with a line break; ``<|`` in texts and names is shown
    as ``<\\|``.  The speaker ``system`` is no
    participant: its turns stay system messages.  A null or empty speaker is
    the participant ``unknown``; a null text is an empty message; repeated
    turns are all kept, in the order of speaker and text; turns with no number
    come first, in part 0.  A dialogue of system turns alone has no
    perspective and gives no row.  Rows whose dialogue id is null are one
    dialogue.  Other columns are ignored.
    """
    lines = turns.select(
        F.col(f"`{dialogue}`").alias("dialogue"),
        F.col(f"`{turn}`").cast("long").alias("turn"),
        F.when(F.length(F.trim(f"`{speaker}`")) > 0, F.col(f"`{speaker}`")).otherwise("unknown").alias("speaker"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("content"),
    )
    participants = lines.where(F.col("speaker") != SYSTEM).select("dialogue", F.col("speaker").alias("perspective")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part")
    parts = lines.groupBy("dialogue", part).agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "content"))).alias("lines")
    )
    seen = parts.join(participants.withColumnRenamed("dialogue", "of"), F.col("dialogue").eqNullSafe(F.col("of"))).drop("of")

    def message(line):
        own, system = line["speaker"] == F.col("perspective"), line["speaker"] == SYSTEM
        return F.struct(
            F.when(own, "assistant").when(system, SYSTEM).otherwise("user").alias("role"),
            F.when(~own & ~system, line["speaker"]).alias("name"),
            line["content"].alias("content"),
            own.alias("learn"),
        )

    def head(m):
        return F.concat(F.lit("<|"), m["role"], F.coalesce(F.concat(F.lit(":"), shown(m["name"])), F.lit("")), F.lit("|>\n"))

    tail = "<|end|>\n"

    def shown(text):
        # A mark inside a text or name would look like a turn of its own.
        return F.replace(text, F.lit("<|"), F.lit("<\\|"))

    messages = seen.select("dialogue", "perspective", "part", F.transform("lines", message).alias("messages"))
    rendered = F.array_join(F.transform("messages", lambda m: F.concat(head(m), shown(m["content"]), F.lit(tail))), "")
    no_spans = F.array().cast("array<struct<start:long,end:long>>")
    spans = F.aggregate(
        "messages",
        F.struct(F.lit(0).cast("long").alias("at"), no_spans.alias("spans")),
        lambda state, m: F.struct(
            (state["at"] + F.length(head(m)) + F.length(shown(m["content"])) + len(tail)).cast("long").alias("at"),
            F.when(
                m["learn"],
                F.concat(
                    state["spans"],
                    F.array(
                        F.struct(
                            (state["at"] + F.length(head(m))).cast("long").alias("start"),
                            (state["at"] + F.length(head(m)) + F.length(shown(m["content"])) + len("<|end|>")).cast("long").alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(state["spans"])
            .alias("spans"),
        ),
        lambda state: state["spans"],
    )
    return messages.select(
        F.col("dialogue").alias(dialogue),
        "perspective",
        F.col("part").cast("long").alias("part"),
        F.size("messages").alias("n_turns"),
        "messages",
        rendered.alias("rendered"),
        spans.alias("learn_spans"),
    )
