"""Repairing the structure of conversations with the fewest changes.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with an answer.  Each turn of a damaged one is kept,
given another role or deleted, and empty turns are inserted; every edit has a
cost.  Blank turns and turns said before must go, and a kept turn that breaks
off costs extra.

What matters for the choice is a short sequence of symbols (role and fault of
each turn), and many conversations have similar ones.  They are compressed into
one grammar (:mod:`harrow.llm.grammar`).  Each rule gets the cheapest way from
every state to every other as a small matrix, put together from the matrices of
its two parts, so a sequence that many conversations share is solved once.  The
edits themselves are only written out for the way taken in the end.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harrow.llm.grammar import compress
from harrow.sources.scratch import scratch_path

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
BROKEN_OFF = 3  # for a turn that stays although it breaks off
NEVER = 1 << 40
# States: nothing said yet, after a system turn, after a question, after an answer.
START, OPENED, ASKED, ANSWERED = range(4)
STATES = range(4)
FOLLOWING = (ASKED, ASKED, ANSWERED, ASKED)  # state after the user or assistant turn that may come next
CLOSING = ("", INSERT * 2, INSERT, "")  # what completes a conversation that ends in each state
CLOSING_COST = np.array([len(c) * COST[INSERT] for c in CLOSING])
ROLES = "sua"  # initials; any other role is number 3
# Symbols: role number * 2 + whether the turn breaks off; the last one is a turn that must go.
MUST_GO = 8
WHITE = " \t\n\v\f\r"

MESSAGES = "messages array<struct<role: string, text: string>>"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"


def edits_of_one_turn(symbol: int, state: int) -> dict[int, tuple[int, str]]:
    """Cheapest (cost, edits) that take one turn from ``state`` to each state, inserting turns before it only."""
    role, broken = divmod(symbol, 2)
    found: dict[int, tuple[int, str]] = {}
    for inserted in range(3):
        before, edits = inserted * COST[INSERT], INSERT * inserted
        ways = [(state, DELETE, 0)]
        if symbol != MUST_GO:
            ways.append((FOLLOWING[state], REROLE, broken))
            kept = OPENED if role == 0 and state == START else FOLLOWING[state] if role == (2 if state == ASKED else 1) else None
            ways += [(kept, KEEP, broken)] if kept is not None else []
        for end, edit, extra in ways:
            way = (before + COST[edit] + extra * BROKEN_OFF, edits + edit)
            found[end] = min(found.get(end, way), way)
        state = FOLLOWING[state]
    return found


class Repairs:
    """Transfer matrices of symbols: cost and order of the edits from each state to each other.

    All edits of one symbol end with a turn of the input and hold equally many
    of them, so none is the beginning of another.  The order of two joined
    parts is then the order of the first, then of the second, and equal costs
    are told apart without writing any edits out.
    """

    def __init__(self, rules: list[np.ndarray]):
        self.single = [[edits_of_one_turn(symbol, state) for state in STATES] for symbol in range(MUST_GO + 1)]
        n = MUST_GO + 1 + sum(map(len, rules))
        self.cost = np.full((n, 4, 4), NEVER)
        self.order = np.zeros((n, 4, 4), np.int64)
        self.between = np.zeros((n, 4, 4), np.int8)
        self.parts = np.zeros((n, 2), np.int64)
        for symbol, ways in enumerate(self.single):
            written = sorted({edits for way in ways for _, edits in way.values()})
            for start, end in product(STATES, STATES):
                if end in ways[start]:
                    self.cost[symbol, start, end], edits = ways[start][end]
                    self.order[symbol, start, end] = written.index(edits)
        known = MUST_GO + 1
        for pairs in rules:
            self.join(slice(known, known + len(pairs)), pairs)
            known += len(pairs)

    def join(self, new: slice, pairs: np.ndarray) -> None:
        left, right = pairs.T
        cost = np.minimum(self.cost[left][:, :, :, None] + self.cost[right][:, None, :, :], NEVER)
        order = self.order[left][:, :, :, None] * 64 + self.order[right][:, None, :, :]
        between = (cost * 4096 + order).argmin(axis=2)
        at = between[:, :, None, :]
        order = np.take_along_axis(order, at, axis=2).reshape(len(pairs), 16)
        self.parts[new], self.between[new] = pairs, between
        self.cost[new] = np.take_along_axis(cost, at, axis=2)[:, :, 0]
        self.order[new] = (order[:, :, None] > order[:, None, :]).sum(axis=2).reshape(-1, 4, 4)

    def edits(self, symbol: int, start: int, end: int) -> str:
        """The edits of one symbol, written out from its parts."""
        written, waiting = [], [(symbol, start, end)]
        while waiting:
            symbol, start, end = waiting.pop()
            if symbol <= MUST_GO:
                written.append(self.single[symbol][start][end][1])
            else:
                between = int(self.between[symbol, start, end])
                left, right = self.parts[symbol].tolist()
                waiting += [(right, between, end), (left, start, between)]
        return "".join(written)


class Turns:
    """A batch of turns sorted by conversation, as runs of one conversation each."""

    def __init__(self, batch: pa.RecordBatch, conv: str):
        n = batch.num_rows
        self.conv, self.role, self.text = batch.column(conv), batch.column("role"), batch.column("text")
        ids = self.conv.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
        self.first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        self.counts = np.diff(np.r_[self.first, n])
        self.run = np.repeat(np.arange(len(self.first)), self.counts)
        said = pc.utf8_rtrim(self.text, characters=WHITE)
        flags = lambda mask: mask.to_numpy(zero_copy_only=False).astype(bool)
        self.blank = flags(pc.equal(pc.binary_length(said), 0))
        ended = [flags(pc.ends_with(said, mark)) for mark in ".!?"]
        self.initial = np.full(n, len(ROLES))
        for number, letter in enumerate(ROLES):
            self.initial[flags(pc.starts_with(self.role, letter))] = number
        if "again" in batch.schema.names:
            again = flags(batch.column("again"))
        else:
            codes = [c.dictionary_encode().indices.to_numpy(zero_copy_only=False) for c in (self.role, self.text)]
            again = np.ones(n, bool)
            again[np.unique(np.stack([self.run, *codes]), axis=1, return_index=True)[1]] = False
        self.duplicate = again & ~self.blank
        self.truncated = ~(self.blank | self.duplicate | np.logical_or.reduce(ended))
        self.symbols = np.where(self.blank | self.duplicate, MUST_GO, self.initial * 2 + self.truncated)
        turn = batch.column("turn")
        self.numbered = ~flags(turn.is_null())
        self.turn = pc.fill_null(turn, 0).to_numpy(zero_copy_only=False)

    def per_run(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(np.int64), self.first)

    def report(self) -> dict[str, np.ndarray]:
        """Counts of each run that can be added up over the runs of one conversation, and its two ends."""
        last = self.first + self.counts - 1
        numbered = self.per_run(self.numbered)
        new = self.numbered & np.r_[True, (self.turn[1:] != self.turn[:-1]) | ~self.numbered[:-1] | (self.run[1:] != self.run[:-1])]
        follows = np.r_[False, self.run[1:] == self.run[:-1]]
        return {
            "numbered": numbered, "turns": self.per_run(new),
            "low": self.turn[np.minimum(last - numbered + 1, last)], "high": self.turn[last],
            "blank": self.per_run(self.blank), "duplicate": self.per_run(self.duplicate),
            "truncated": self.per_run(self.truncated),
            "illegal": self.per_run(follows & ~legal(np.r_[3, self.initial[:-1]], self.initial)),
            "head": self.initial[self.first], "tail": self.initial[last],
        }

    def solved(self) -> tuple[np.ndarray, Repairs]:
        roots, rules = compress(self.symbols, self.counts, MUST_GO + 1)
        return roots, Repairs(rules)


def legal(before, after):
    """Whether two roles may follow each other: system-user, user-assistant or assistant-user."""
    return ((before != 1) & (before < 3) & (after == 1)) | ((before == 1) & (after == 2))


def repaired(role: pa.Array, text: pa.Array, initial: np.ndarray, edits: list[str], states: np.ndarray) -> pa.Array:
    """The messages left of each run after its ``edits``, begun in the given states."""
    letters = np.frombuffer("".join(edits).encode(), "S1")
    run = np.repeat(np.arange(len(edits)), [len(e) for e in edits])
    source = np.cumsum(letters != INSERT.encode()) - 1
    stays = letters != DELETE.encode()
    letters, run, source = letters[stays], run[stays], source[stays]
    inserted = letters == INSERT.encode()
    per_run = np.bincount(run, minlength=len(edits))
    first = np.cumsum(per_run) - per_run
    opened = np.zeros(len(edits), np.int64)  # a system turn that stays shifts the alternation by one
    some = per_run > 0
    head = first[some]
    opened[some] = (letters[head] == KEEP.encode()) & (initial[source[head]] == 0) & (states[some] == START)
    answers = (np.arange(len(run)) - first[run] - opened[run] + (states[run] == ASKED)) % 2
    roles = pa.concat_arrays([role, pa.array(["user", "assistant"], role.type)])
    texts = pa.concat_arrays([text, pa.array([""], text.type)])
    said = pa.StructArray.from_arrays(
        [
            roles.take(pa.array(np.where(letters == KEEP.encode(), source, len(role) + answers))),
            texts.take(pa.array(np.where(inserted, len(text), source))),
        ],
        ["role", "text"],
    )
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(per_run)].astype(np.int32)), said)


def whole_conversations(conv: str):
    """Repairs the conversations that lie inside a batch; those at its edges may go on, so their turns pass as they are."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            turns = Turns(batch, conv)
            last = len(turns.first) - 1
            report = turns.report()
            roots, repairs = turns.solved()
            total = repairs.cost[roots, START] + CLOSING_COST
            end = (total * 64 + repairs.order[roots, START]).argmin(axis=1)
            written: dict[tuple[int, int], str] = {}
            edits = []
            for i, way in enumerate(zip(roots.tolist(), end.tolist())):
                if way not in written:
                    written[way] = repairs.edits(way[0], START, way[1]) + CLOSING[way[1]]
                edits.append(written[way])
            inside = (np.arange(last + 1) > 0) & (np.arange(last + 1) < last)
            gaps = np.where(report["numbered"] > 0, report["high"] - report["low"] + 1 - report["turns"], 0)
            raw = pa.StructArray.from_arrays([batch.column("turn"), turns.role, turns.text], ["turn", "role", "text"])
            offsets = pa.array(np.r_[turns.first, batch.num_rows].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    turns.conv.take(pa.array(turns.first)),
                    *[pa.array(v) for v in (gaps, *(report[c] for c in ("blank", "duplicate", "truncated", "illegal")))],
                    pa.array(total[np.arange(last + 1), end]),
                    pa.array(edits),
                    repaired(turns.role, turns.text, turns.initial, edits, np.zeros(last + 1, np.int64)),
                    pa.ListArray.from_arrays(offsets, raw, mask=pa.array(inside)),
                ],
                names=[conv, *(field.split()[0] for field in REPORT.split(", ")), "audit", "messages", "open"],
            )

    return run


PIECE = (
    "piece long, numbered long, turns long, low long, high long, blank long, duplicate long, truncated long, illegal long, "
    "head long, tail long, costs array<long>, orders array<long>"
)


def parts_of_conversations(conv: str):
    """Every way through each run of a batch, for conversations that several tasks or batches share."""

    def run(batches):
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            turns = Turns(batch, conv)
            roots, repairs = turns.solved()
            piece = (task << 40) + (number << 20) + np.arange(len(roots))
            ways = [
                [repairs.edits(r, a, b) if repairs.cost[r, a, b] < NEVER else None for a in STATES for b in STATES]
                for r in roots.tolist()
            ]
            said = pa.StructArray.from_arrays([turns.role, turns.text], ["role", "text"])
            offsets = pa.array(np.r_[turns.first, batch.num_rows].astype(np.int32))
            table = lambda a: pa.array(list(a[roots].reshape(-1, 16)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [turns.conv.take(pa.array(turns.first)), pa.array(piece), *map(pa.array, turns.report().values()),
                 table(repairs.cost), table(repairs.order), pa.array(ways), pa.ListArray.from_arrays(offsets, said)],
                names=[conv, *(field.split()[0] for field in PIECE.split(", ")), "ways", "said"],
            )

    return run


def way_through(pieces: pd.DataFrame) -> pd.DataFrame:
    """The cheapest way through all pieces of one conversation: the state before and after each."""
    pieces = pieces.sort_values("piece", ignore_index=True)
    cost, order, steps = np.array([0, NEVER, NEVER, NEVER]), np.zeros(4, np.int64), []
    for costs, orders in zip(pieces["costs"], pieces["orders"]):
        total = np.minimum(cost[:, None] + np.reshape(costs, (4, 4)), NEVER)
        joined = order[:, None] * 64 + np.reshape(orders, (4, 4))
        before = (total * 4096 + joined).argmin(axis=0)
        cost, joined = total[before, STATES], joined[before, STATES]
        order = (joined[:, None] > joined[None, :]).sum(axis=1)
        steps.append(before)
    end = int(((cost + CLOSING_COST) * 64 + order).argmin())
    ends = [end]
    for before in reversed(steps):
        ends.append(int(before[ends[-1]]))
    ends.reverse()
    numbered = pieces[pieces["numbered"] > 0]
    gaps = 0
    if len(numbered):
        shared = (numbered["low"].to_numpy()[1:] == numbered["high"].to_numpy()[:-1]).sum()
        gaps = numbered["high"].iloc[-1] - numbered["low"].iloc[0] + 1 - (numbered["turns"].sum() - shared)
    meeting = ~legal(pieces["tail"].to_numpy()[:-1], pieces["head"].to_numpy()[1:])
    return pd.DataFrame({
        "piece": pieces["piece"], "part": np.arange(len(pieces)), "parts": len(pieces), "start": ends[:-1], "end": ends[1:],
        "gaps": gaps, **{c: pieces[c].sum() for c in ("blank", "duplicate", "truncated")},
        "illegal": pieces["illegal"].sum() + meeting.sum(), "cost": cost[end] + CLOSING_COST[end],
    })


def repaired_parts(batches):
    """The edits chosen for each piece, and the messages they leave."""
    for batch in batches:
        said = batch.column("said")
        turns = said.flatten()
        role, text = turns.field("role"), turns.field("text")
        initial = np.full(len(role), len(ROLES))
        initial[pc.starts_with(role, "s").to_numpy(zero_copy_only=False).astype(bool)] = 0
        edits = batch.column("audit").to_pylist()
        start = batch.column("start").to_numpy(zero_copy_only=False)
        kept = [n for n in batch.schema.names if n not in ("said", "start")]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, kept), repaired(role, text, initial, edits, start)], names=[*kept, "messages"]
        )


def repair_conversations(turns: DataFrame, conv: str = "conv_id") -> DataFrame:
    """The cheapest repair of every conversation of ``turns`` (``conv``, turn, role, text; other columns are left out).

    Turns are taken by number (NULL first), then role and text; a NULL role or
    text counts as empty.  Rows without a conversation id form one conversation.
    One row per conversation, or several (``part`` of ``parts``) for one that is
    spread over tasks: ``gaps`` in the numbering; how many turns are ``blank``,
    else ``duplicate`` (role and text said before), else ``truncated`` (no end
    of sentence); ``illegal`` neighbouring roles; ``cost`` of the repair; and for
    this part the edits (``audit``: K keep, R new role, D delete, I insert) and the
    ``messages`` left.  Of equally cheap repairs, the one with the least ``audit`` is taken.

    Turns are sorted over all tasks, so a conversation of any length is spread;
    only sixteen numbers for each of its batches meet in one task.
    """
    spark = turns.sparkSession
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = turns.select(conv, F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    key = StructType([rows.schema[conv]])
    near = [conv, "turn", "role", F.substring("text", 1, 64)]

    ordered = rows.repartitionByRange(*near).sortWithinPartitions(conv, "turn", "role", "text")
    fields = f"{REPORT}, audit string, {MESSAGES}, open array<struct<turn: long, role: string, text: string>>"
    path = scratch_path(spark, "repaired")
    ordered.mapInArrow(whole_conversations(conv), StructType([*key, *StructType.fromDDL(fields)])).write.parquet(path)
    solved = spark.read.parquet(path)
    whole = solved.where("open IS NULL").drop("open").withColumns({"part": F.lit(0), "parts": F.lit(1)})

    # Conversations at the edge of a batch or longer than one: find repeats over all of it, then its cheapest way.
    rest = solved.where("open IS NOT NULL").select(conv, F.inline("open"))
    told = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    groups = rest.groupBy(conv, "turn", "role", "text").agg(F.count("*").alias("copies"))
    firsts = groups.groupBy(F.col(conv).alias("c"), F.col("role").alias("r"), F.col("text").alias("t")).agg(F.min(told).alias("first"))
    same = F.col(conv).eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("text") == F.col("t"))
    copies = groups.join(firsts, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    marked = copies.select(conv, "turn", "role", "text", "copy", ((F.col("copy") > 1) | (told > F.col("first"))).alias("again"))
    ordered = marked.repartitionByRange(*near).sortWithinPartitions(conv, "turn", "role", "text", "copy").drop("copy")
    fields = StructType.fromDDL(f"{PIECE}, ways array<string>, said array<struct<role: string, text: string>>")
    path = scratch_path(spark, "parts")
    ordered.mapInArrow(parts_of_conversations(conv), StructType([*key, *fields])).write.parquet(path)
    pieces = spark.read.parquet(path)
    taken = pieces.drop("ways", "said").groupBy(conv).applyInPandas(
        way_through, f"piece long, part int, parts int, start int, end int, {REPORT}"
    )
    closing = F.when(F.col("part") == F.col("parts") - 1, F.element_at(F.array(*map(F.lit, CLOSING)), F.col("end") + 1))
    chosen = pieces.select(conv, "piece", "ways", "said").join(taken, "piece").withColumn(
        "audit", F.concat(F.col("ways")[F.col("start") * 4 + F.col("end")], F.coalesce(closing, F.lit("")))
    )
    parts = chosen.drop("piece", "ways", "end")
    fields = StructType([*(f for f in parts.schema if f.name not in ("said", "start")), *StructType.fromDDL(MESSAGES)])
    return whole.unionByName(parts.mapInArrow(repaired_parts, fields))
