"""Repair of conversations against a search through all short edits."""

from __future__ import annotations

import hashlib
import itertools
import re

from pyspark.sql import functions as F

from salesflow.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string"


def _all_repairs(rows: list[tuple[str, str]], inserts: int = 3):
    """Every cost, edit sequence and repaired roles; rows are (role initial, fault)."""
    def go(at, left, cost, edits, roles):
        if at == len(rows):
            yield cost, edits, roles
        for role in "ua" if left else "":
            yield from go(at, left - 1, cost + 2, edits + "I", roles + role)
        if at < len(rows):
            initial, fault = rows[at]
            yield from go(at + 1, left, cost + 3, edits + "D", roles)
            if fault != "gone":
                cut = fault == "cut"
                yield from go(at + 1, left, cost + cut, edits + "K", roles + initial)
                for role in "ua":
                    yield from go(at + 1, left, cost + cut + 2, edits + "R", roles + role)
    return go(0, inserts, 0, "", "")


def test_cheapest_edits_match_a_search_through_all():
    letters = {"s": ("s", ""), "u": ("u", ""), "a": ("a", ""), "o": ("o", ""), "U": ("u", "cut"), "S": ("s", "cut"), "x": ("u", "gone")}
    signatures = ["".join(s) for n in range(4) for s in itertools.product(letters, repeat=n)]
    endings = C.Endings()
    for signature in sorted(signatures, key=lambda s: s[::-1]):
        sound = (r for r in _all_repairs([letters[c] for c in signature]) if re.fullmatch("(s?(ua)+)?", r[2]))
        assert endings.repair(signature) == min(r[:2] for r in sound), signature


def test_faults_and_repaired_turns(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi"), (1, 4, "user", "Hello."), (1, 5, "tool", "Done!"),
        (2, None, None, None), (2, 7, "user", " \t"),
        (3, 3, "user", "Why?"), (3, 3, "user", "Why?"), (3, 9, "assistant", "So. \n"),
        (None, 0, "assistant", "Yes."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    wanted = turns.select("conv_id").union(spark.range(8, 9).toDF("conv_id"))
    got = {r.conv_id: r for r in C.audit_conversations(turns, wanted).collect()}

    def check(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, text):
        assert tuple(got[conv_id])[1:] == (gaps, blank, duplicate, truncated, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())

    check(1, 1, 0, 1, 1, 1, 7, "KKKDD", "system:Be kind.\nuser:Hello.\nassistant:Hi")
    check(2, 0, 2, 0, 0, 1, 6, "DD", "")
    check(3, 5, 0, 1, 0, 1, 3, "KDK", "user:Why?\nassistant:So. \n")
    check(None, 0, 0, 0, 0, 0, 2, "IK", "user:\nassistant:Yes.")
    check(8, 0, 0, 0, 0, 0, 0, "", "")
    repaired = C.repaired_turns(turns, C.repair_plans(turns)).where("conv_id = 3").collect()
    assert [tuple(r) for r in repaired] == [(3, 0, "user", "Why?"), (3, 1, "assistant", "So. \n")]


def test_other_columns_and_empty_tables(spark):
    turns = spark.createDataFrame([(5, 0, "user", "Hm.")], SCHEMA).withColumns({"audit": F.lit("?"), "place": F.lit(3)})
    assert [r.audit for r in C.audit_conversations(turns, turns).collect()] == ["KI"]
    assert C.audit_conversations(turns.limit(0), turns.limit(0)).count() == 0
