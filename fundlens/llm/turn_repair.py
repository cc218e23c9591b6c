"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or one system turn at most followed by pairs of a user's and an assistant's turn.
Keeping a turn costs nothing, giving it another role 1, deleting it 2, inserting an empty turn 5, and leaving one cut
off 5 more.  The cheapest edits come from a dynamic program over a row of four states; which state applies depends on
the roles kept so far.  The cost of finishing from each state, less the smallest, takes few different values, so
tables give the step over any block of ``BLOCK`` turns in one lookup (the "Four Russians" method).

The program runs from the last turn to the first and notes the costs at the end of each block.  Then it runs forward,
works out the costs inside one block at a time, and takes the first cheapest edit in the order D, I, K, R.
Both passes stream over sorted rows and hold one block at a time, however long a conversation is.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
RETITLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# States: nothing written, after the system turn, after a user's turn, after an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
MAY_END = (EMPTY, ASSISTANT)
# The state after the role that may come next, and that role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Turns are symbols: 0 must go, else 1 + 2 * (s, u, a, any other initial) + (1 if cut off).
SYMBOLS = 9
EDITS = "conv_id bigint, turn bigint, edit string, cost long, fault string, initial string, role string, text string"


def kept_state(state: int, symbol: int) -> int | None:
    """The state after keeping a turn as it is, or None if its role can't come here."""
    initial = (symbol - 1) // 2
    if initial == 0:
        return SYSTEM if state == EMPTY else None
    return NEXT[state] if initial < 3 and NEXT[state] == (USER, ASSISTANT)[initial - 1] else None


def with_insertions(costs: list[int]) -> tuple[int, ...]:
    """Costs when empty turns may be inserted first; more than two never pay."""
    once = [min(costs[s], INSERT + costs[NEXT[s]]) for s in range(4)]
    return tuple(min(costs[s], INSERT + once[NEXT[s]]) for s in range(4))


END = with_insertions([0 if s in MAY_END else 4 * INSERT for s in range(4)])


def before(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Costs of finishing from each state before a turn, from those after it."""
    found = [DELETE + costs[s] for s in range(4)]
    if symbol:
        extra = CUT_OFF * ((symbol - 1) % 2)
        for s in range(4):
            found[s] = min(found[s], RETITLE + extra + costs[NEXT[s]])
            if (kept := kept_state(s, symbol)) is not None:
                found[s] = min(found[s], extra + costs[kept])
    return with_insertions(found)


@functools.cache
def block_tables() -> tuple[list[tuple[int, ...]], list[np.ndarray]]:
    """All normalised costs, and for 0 to ``BLOCK`` turns the costs before them.

    ``tables[n][costs, turns]`` reads the turns last to first, as digits of a number in base ``SYMBOLS``.
    """
    normal = lambda costs: tuple(c - min(costs) for c in costs)
    known, step = {normal(END): 0}, []
    for costs in known_in_order(known):
        row = [normal(before(costs, symbol)) for symbol in range(SYMBOLS)]
        step.append([known.setdefault(c, len(known)) for c in row])
    one = np.array(step, np.int16)
    tables = [np.arange(len(known), dtype=np.int16)[:, None]]
    for _ in range(BLOCK):
        tables.append(one[tables[-1]].reshape(len(known), -1))
    return list(known), tables


def known_in_order(known: dict[tuple[int, ...], int]) -> Iterator[tuple[int, ...]]:
    """Keys of a dictionary that grows meanwhile."""
    at = 0
    while at < len(known):
        yield list(known)[at]
        at += 1


def note_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Backward pass: for each turn its distance from the conversation's last turn, and the costs after its block."""
    costs, tables = block_tables()
    step = tables[BLOCK].tolist()
    conversation, after, turns, distance = None, 0, 0, -1
    for batch in batches:
        distances, ends = [], []
        for conv_id, symbol in zip(batch.column("conv_id").to_pylist(), batch.column("symbol").to_pylist()):
            if conv_id != conversation:
                conversation, after, turns, distance = conv_id, 0, 0, -1
            elif (distance + 1) % BLOCK == 0:
                after, turns = step[after][turns], 0
            distance += 1
            turns = turns * SYMBOLS + symbol
            distances.append(distance)
            ends.append(after)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(distances, pa.int64()), pa.array(ends, pa.int32())],
                                         [*batch.schema.names, "distance", "after"])


def choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forward pass: one row per edit, in order.  Rows of an unfinished block wait for the next batch."""
    normal, _ = block_tables()
    waiting, state, conversation = None, EMPTY, None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
        distance = rows["distance"].to_pylist()
        full = len(distance) - next((i for i, d in enumerate(reversed(distance)) if d % BLOCK == 0), len(distance))
        waiting = rows.slice(full)
        ids, symbols, afters = (rows[c].to_pylist() for c in ("conv_id", "symbol", "after"))
        origin, edits, costs, roles = [], [], [], []

        def insert(at: int, state: int) -> int:
            origin.append(at), edits.append("I"), costs.append(INSERT), roles.append(ROLE[NEXT[state]])
            return NEXT[state]

        start = 0
        while start < full:
            stop = min(full, start + distance[start] % BLOCK + 1)
            if ids[start] != conversation:
                conversation, state = ids[start], EMPTY
            left = [normal[afters[start]]]  # the costs after each turn of the block, last first
            for i in range(stop - 1, start, -1):
                left.append(before(left[-1], symbols[i]))
            for i in range(start, stop):
                after = left.pop()
                now, symbol = before(after, symbols[i]), symbols[i]
                extra, kept = CUT_OFF * ((symbol - 1) % 2), kept_state(state, symbol) if symbol else None
                while now[state] != DELETE + after[state]:
                    if now[state] == INSERT + now[NEXT[state]]:
                        state = insert(i, state)
                        kept = kept_state(state, symbol) if symbol else None
                        continue
                    same = kept is not None and now[state] == extra + after[kept]
                    origin.append(i), edits.append("K" if same else "R"), costs.append(extra + (0 if same else RETITLE))
                    state = kept if same else NEXT[state]
                    roles.append(None if same else ROLE[state])
                    break
                else:
                    origin.append(i), edits.append("D"), costs.append(DELETE), roles.append(None)
                if distance[i] == 0:
                    while state not in MAY_END:
                        state = insert(i, state)
            start = stop
        taken = rows.take(pa.array(origin, pa.int64())).combine_chunks()
        kind = pa.array(edits, pa.string())
        inserted, deleted = pa.compute.equal(kind, "I"), pa.compute.equal(kind, "D")
        missing = pa.scalar(None, pa.string())
        role = pa.compute.coalesce(pa.array(roles, pa.string()), taken["role"])
        text = pa.compute.if_else(inserted, "", taken["text"])
        yield from pa.table({
            "conv_id": taken["conv_id"], "turn": pa.compute.if_else(inserted, pa.scalar(None, pa.int64()), taken["turn"]),
            "edit": kind, "cost": pa.array(costs, pa.int64()),
            "fault": pa.compute.if_else(inserted, missing, taken["fault"]),
            "initial": pa.compute.if_else(inserted, missing, taken["initial"]),
            "role": pa.compute.if_else(deleted, missing, role), "text": pa.compute.if_else(deleted, missing, text),
        }).to_batches()


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation, one row per edit.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted); ``role`` and ``text`` are those of the
    repaired turn, null if deleted.  ``fault`` is ``blank``, ``duplicate`` (the role and text came before),
    ``truncated`` (no full stop, exclamation or question mark at the end) or null; ``initial`` is that of the role before
    the repair.  A conversation's edits are consecutive rows of one partition, in order.

    Turns count in the order of ``turn``, nulls first, then of role and text.  A null role or text is one space.  Rows
    without ``conv_id`` are left out; other columns are ignored.  A role with another initial than s, u or a can't be kept.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    turns = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                                 role.alias("role"), text.alias("text")).filter("conv_id is not null")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("seen") > 1, "duplicate")
              .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(1 + 2 * kind + F.col("fault").isNotNull().cast("int"))
    # All later steps keep this partitioning, so the texts are shuffled once.
    marked = (turns.repartition("conv_id").withColumn("seen", seen).withColumn("fault", fault)
                   .withColumn("initial", initial).withColumn("symbol", symbol))
    order = ["turn", "role", "text", "seen"]
    backward = marked.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), *[F.desc(c) for c in order[1:]])
    fields = "conv_id bigint, turn bigint, role string, text string, seen int, fault string, initial string, symbol int"
    noted = backward.mapInArrow(note_blocks, f"{fields}, distance bigint, after int")
    return noted.sortWithinPartitions("conv_id", F.desc("distance")).mapInArrow(choose_edits, EDITS)


def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its consecutive edits; the repaired text is hashed as it passes."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    now, done = None, []

    def close() -> None:
        if now:
            gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
            done.append([now["conv_id"], gaps, *(now[f] for f in names[2:7]), "".join(now["audit"]), now["hash"].hexdigest()])

    for batch in batches:
        for conv_id, turn, edit, cost, fault, initial, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now["conv_id"] != conv_id:
                close()
                now = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns"), 0)
                now |= {"conv_id": conv_id, "audit": [], "hash": hashlib.sha256(), "before": None, "first": 0, "last": None, "any": False}
            now["audit"].append(edit)
            now["cost"] += cost
            if edit != "I":
                if fault:
                    now[fault] += 1
                now["illegal"] += now["before"] is not None and now["before"] + initial not in ("su", "ua", "au")
                now["before"] = initial
                if turn is not None and turn != now["last"]:
                    now["first"] = turn if now["last"] is None else now["first"]
                    now["last"], now["turns"] = turn, now["turns"] + 1
            if edit != "D":
                now["hash"].update((("\n" if now["any"] else "") + f"{role}:{text}").encode())
                now["any"] = True
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done) if done else [[]] * 9, kinds)], names)
        done = []
    close()
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)


def repair_summary(damaged: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation's repair, for every ``conv_id`` of ``conversations``.

    One that has no turns in ``damaged`` gets zeros, no edits and the hash of an empty text.
    """
    found = repaired_turns(damaged).mapInArrow(
        summarised, "conv_id bigint, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                    "audit string, repaired_sha256 string")
    every = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter("conv_id is not null").distinct()
    return every.join(found, "conv_id", "left").na.fill(0).na.fill({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
