"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from fundlens.llm import turn_repair
from fundlens.llm.common import read_table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITE = " \t\n\x0b\x0c\r"


def plain_repair(rows):
    """The cheapest edits of one conversation by trying each of them."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))
    faults, seen = [], set()
    for _, _, role, text in rows:
        bare = text.strip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    grammar = {"": "su", "s": "u", "u": "a", "a": "u"}  # which initials may follow

    @functools.cache
    def best(i, last, inserted):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 4:
            for role in ("user", "assistant"):
                if role[0] in grammar[last]:
                    cost, audit, kept = best(i, role[0], inserted + 1)
                    found.append((cost + 5, "I" + audit, ((role, ""), *kept)))
        if i < len(rows):
            cost, audit, kept = best(i + 1, last, 0)
            found.append((cost + 2, "D" + audit, kept))
            if faults[i] in ("", "truncated"):
                for role in {rows[i][2], "user", "assistant"}:
                    if role[:1] and role[:1] in grammar[last]:
                        cost, audit, kept = best(i + 1, role[0], 0)
                        same = role == rows[i][2]
                        found.append((cost + (0 if same else 1) + (5 if faults[i] else 0), ("K" if same else "R") + audit, ((role, rows[i][3]), *kept)))
        return min(found, default=(10 ** 9, "", ()))

    cost, audit, kept = best(0, "", 0)
    turns = {r[1] for r in rows} - {None}
    initials = [r[2][:1] for r in rows]
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()}


def check(summary, original, rows):
    got = {r["conv_id"]: r.asDict() for r in summary.collect()}
    assert set(got) == {r[0] for r in original if r[0] is not None}
    for conv_id, row in got.items():
        assert row == {"conv_id": conv_id, **plain_repair([r for r in rows if r[0] == conv_id])}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_tables(spark, folder):
    table = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "conversations")
    rows = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
    check(turn_repair.repair_summary(table, table), rows, [(*r[:2], *(" " if x is None else x for x in r[2:])) for r in rows])


def test_random_conversations_in_small_batches(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", "University"]
    texts = ["Yes.", "No!", "And then", "", " \n", "Why? ", "é亚.", "x" * 5000 + "."]
    rows = [(c, rng.choice([None, *range(6)]) if c % 3 == 0 else i, rng.choice(roles), rng.choice(texts) if rng.random() < .4 else f"{i} {c}.")
            for c in range(150) for i in range(rng.choice([1, 2, 3, 7, 8, 9, 30]))]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("edit", F.lit("a clashing name")).withColumn("cost", F.lit("x"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        check(turn_repair.repair_summary(table, table), rows, rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repaired_turns_follow_the_pattern(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Bye."), (2, None, None, None), (None, 1, "user", "Lost.")]
    table = spark.createDataFrame(rows, SCHEMA)
    turns = [(r["conv_id"], r["edit"], r["role"], r["text"]) for r in turn_repair.repaired_turns(table).collect()]
    assert sorted(t for t in turns if t[0] == 1) == sorted([(1, "K", "system", "Be kind."), (1, "R", "user", "Hello."), (1, "R", "assistant", "Bye.")])
    assert [t for t in turns if t[0] != 1] == [(2, "D", None, None)]
    empty = table.limit(0)
    assert turn_repair.repair_summary(empty, empty).count() == 0
    assert turn_repair.repair_summary(empty, table).filter("cost = 0 and audit = ''").count() == 2


def test_tables_cover_blocks():
    normal, tables = turn_repair.block_tables()
    rng = random.Random(1)
    for _ in range(200):
        start, turns = rng.randrange(len(normal)), [rng.randrange(turn_repair.SYMBOLS) for _ in range(turn_repair.BLOCK)]
        costs, code = normal[start], 0
        for symbol in turns:
            costs, code = turn_repair.before(costs, symbol), code * turn_repair.SYMBOLS + symbol
        assert tuple(c - min(costs) for c in costs) == normal[tables[turn_repair.BLOCK][start, code]]
