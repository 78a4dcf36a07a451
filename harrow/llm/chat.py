r"""Conversations as training windows of limited length, with a loss mask.

Each turn is written as ``### role: text</turn>`` and a line feed.  Inside
roles and texts a backslash stands before every ``\``, ``#``, ``<`` and (in
roles) ``:``, so no text can open or close a turn, and reading gives back
exactly what was written.

A conversation longer than the budget becomes several windows cut between
turns.  Every window after the first starts with the conversation's system
turn and the latest turns before it, up to the history limit.  The loss mask
covers the assistant texts that are new in the window, so each is learned once.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048  # tokens per window
HISTORY = 256  # tokens of repeated turns per window
TURN_TOKENS = 4  # the template's own tokens per turn
TURN = re.compile(r"### ([^\\:]*(?:\\.[^\\:]*)*): ([^\\<]*(?:\\.[^\\<]*)*)</turn>\n", re.DOTALL)
WINDOWS = "conv_id long, window long, formatted string, repeated int, loss array<struct<start:int,end:int>>"


def escape(text: str, marks: str = r"\\#<") -> str:
    return re.sub(f"([{marks}])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(before: list[dict], new: list[dict]) -> tuple[str, list[dict]]:
    """The window's text, and the spans (in code points) of the new assistant texts in it."""
    parts, spans, length = [], [], 0
    for i, turn in enumerate([*before, *new]):
        head, text = f"### {escape(turn['role'], r'\\#<:')}: ", escape(turn["text"])
        if i >= len(before) and turn["role"] == "assistant" and text:
            spans.append({"start": length + len(head), "end": length + len(head) + len(text)})
        parts += [head, text, "</turn>\n"]
        length += len(head) + len(text) + len("</turn>\n")
    return "".join(parts), spans


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of conversations given as rows of conv_id, turn, role, text.

    Returns conv_id, window (ascending numbers), formatted, repeated (how many
    turns at its start were in earlier windows) and loss (the mask's spans in
    code points).  A token is counted per word, plus four per turn.  A window
    holds at most ``budget`` tokens unless one turn alone, or a system turn of
    over half the budget, needs more.

    Rows without a conv_id are one conversation.  NULL roles and texts are
    empty.  Turns with equal numbers, repeated rows included, follow each other
    by role and text.
    """
    spoken = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    ).withColumn("tokens", F.regexp_count("said.text", F.lit(r"\S+")) + TURN_TOKENS)
    talk = Window.partitionBy("conv_id")
    ordered = talk.orderBy("turn", "said")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    system = F.when(F.col("said.role") == "system", F.struct("end", "tokens", "said"))
    room = F.greatest(F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0)), F.lit((budget - history) // 2))
    # A turn belongs to the slice of the conversation its last token falls in.
    # One that began in an earlier slice stands alone, so the others fit.
    slice_ = F.floor((F.col("end") - 1) / F.col("room"))
    crosses = F.col("start") < slice_ * F.col("room")
    placed = (
        spoken.withColumn("end", F.sum("tokens").over(so_far))
        .withColumn("start", F.col("end") - F.col("tokens"))
        .withColumn("system", F.min(system).over(talk))
        .withColumn("room", room)
        .withColumn("window", 2 * slice_ + F.when(crosses, 0).otherwise(1))
        .withColumn("recent", F.collect_list(F.struct("end", "said")).over(talk.orderBy("start").rangeBetween(-history, -1)))
    )
    first = F.row_number().over(Window.partitionBy("conv_id", "window").orderBy("start")) == 1
    windows = (
        placed.withColumn("recent", F.when(first, F.col("recent")))
        .groupBy("conv_id", "window")
        .agg(
            F.min("start").alias("start"),
            F.first("system").alias("system"),
            F.first("recent", ignorenulls=True).alias("recent"),
            F.sort_array(F.collect_list(F.struct("end", "said"))).alias("new"),
        )
    )

    def run(batches):
        for batch in batches:
            rows = []
            for w in batch.to_pylist():
                system, recent = w["system"], sorted(w["recent"], key=lambda t: t["end"])
                before = [t["said"] for t in recent]
                if system and system["end"] <= w["start"] and all(t["end"] != system["end"] for t in recent):
                    before.insert(0, system["said"])
                formatted, loss = render(before, [t["said"] for t in w["new"]])
                rows.append((w["conv_id"], w["window"], formatted, len(before), loss))
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), spans]
            names = ["conv_id", "window", "formatted", "repeated", "loss"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return windows.mapInArrow(run, WINDOWS)


def read_windows(windows: DataFrame) -> DataFrame:
    """What formatted windows say: conv_id, window, turns (role, text; repeated ones left out), learned.

    ``learned`` is the unescaped text under the loss mask.
    """

    def run(batches):
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            turns, learned = [], []
            for w in batch.select(["formatted", "repeated", "loss"]).to_pylist():
                said = TURN.findall(w["formatted"])[w["repeated"] :]
                turns.append([{"role": unescape(role), "text": unescape(text)} for role, text in said])
                learned.append("".join(unescape(w["formatted"][s["start"] : s["end"]]) for s in w["loss"]))
            columns = [batch.column("conv_id"), batch.column("window"), pa.array(turns, pa.list_(turn)), pa.array(learned, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "window", "turns", "learned"])

    return windows.mapInArrow(run, "conv_id long, window long, turns array<struct<role:string,text:string>>, learned string")
