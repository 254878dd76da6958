"""Conversation repair against all possible repairs. All turns are made up."""

from __future__ import annotations

import hashlib
import re
from itertools import product

from casetide.llm import turns
from casetide.llm.scratch import Scratch

ROWS = "conv_id long, turn long, role string, text string, cost string"


def every_repair(codes):
    """All (cost, edits) that give legal roles, with at most two turns inserted in one place."""
    inserts = [[("I", r, 5) for r in rs] for n in range(3) for rs in product("ua", repeat=n)]
    for last in inserts:
        choices = []
        for c in codes:
            own = [("D", "", 2)]
            if c != "x":
                own += [("K", c.lower(), 5 * c.isupper()), *[("R", r, 1 + 5 * c.isupper()) for r in "ua"]]
            choices.append([[*i, o] for i in inserts for o in own])
        for parts in product(*choices):
            edits = [e for p in (*parts, last) for e in p]
            if re.fullmatch("(s?(ua)+)?", "".join(r for _, r, _ in edits)):
                yield sum(c for _, _, c in edits), "".join(e for e, _, _ in edits)


def test_cheapest_edits_equal_all_repairs_compared():
    for codes in ["", *map("".join, product("suaoUAx", repeat=1)), *map("".join, product("suaoUAx", repeat=2)), "SUA", "aus", "oxa", "uuA", "suu"]:
        cost, edits, roles = turns.cheapest_edits(codes.encode())
        assert (cost, edits) == min(every_repair(codes)), codes
        assert re.fullmatch("(s?(ua)+)?", roles.replace("-", "")) and len(roles) == len(edits)


def test_long_conversations_are_repaired_across_blocks():
    assert turns.cheapest_edits(b"ua" * 5000) == (0, "K" * 10_000, "ua" * 5000)
    cost, edits, _ = turns.cheapest_edits(b"s" + b"ua" * 500 + b"a" + b"ua" * 500)
    assert (cost, edits.count("D"), len(edits)) == (2, 1, 2002)


def test_faults_and_repairs_of_a_table(spark):
    rows = [(1, None, "system", "Be kind."), (1, 0, "user", "Hi?"), (1, 0, "user", "Hi?"), (1, 3, "user", "Well."), (1, 4, "assistant", "No end"),
            (2, 5, None, None), (2, 2, "assistant", "Yes. \n"), (None, 0, "user", "a."), (None, 1, "assistant", "b!"), (3, 0, "user", "")]
    table = spark.createDataFrame([(*r, "x") for r in rows], ROWS)
    left, about = turns.repair_conversations(table, Scratch(spark, "turns"), spark.createDataFrame([(1,), (4,)], "conv_id long").union(table.select("conv_id")))
    got = {r.conv_id: tuple(r)[1:] for r in about.collect()}
    assert got == {1: (2, 0, 1, 1, 2, 5, "KKDRD"), 2: (2, 1, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 0, "")}
    digests = {r.conv_id: r.sha256 for r in turns.conversation_digests(left).collect()}
    assert digests[None] == hashlib.sha256(b"user:a.\nassistant:b!").hexdigest() and set(digests) == {1, None}
    kept = [(r.role, r.text) for r in left.where("conv_id = 1").orderBy("position").collect()]
    assert kept == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Well.")]


def test_no_conversations(spark):
    left, about = turns.repair_conversations(spark.createDataFrame([], ROWS), Scratch(spark, "turns"))
    assert left.count() == about.count() == turns.conversation_digests(left).count() == 0
