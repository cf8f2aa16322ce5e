"""Repair the structure of conversations: blank, repeated and cut turns, wrong roles.

A sound conversation is empty, or has at most one system turn followed by pairs of a
user's and an assistant's turn. Each conversation becomes a signature, one letter a turn
for its role and fault. What it costs to repair the end of a conversation depends on the
letters from there on only, so signatures are read from their ends into one automaton: a
node stands for an ending, and all conversations that end alike share it. The cheapest
repair is worked out once for each node and each state of the grammar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.storage import map_batches, staged
from salesflow.llm.words import slices

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 2, 3, 2, 1

_BLANKS = " \t\n\x0b\x0c\r"
# Signature letters: s, u, a or o (any other role), in capitals for a turn that is cut off;
# x for a turn that has to go.
_GONE = "x"

# States of the grammar: nothing yet; after the system's, a user's, an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The role that a state expects next and the state it leads to.
_NEXT = {_START: ("u", _USER), _SYSTEM: ("u", _USER), _USER: ("a", _ASSISTANT), _ASSISTANT: ("u", _USER)}
_ROLES = {"u": "user", "a": "assistant"}
_NEVER = float("inf")
Node = tuple[tuple[float, str], ...]  # for each state, the cost to go and the first edit


def _with_inserts(node: list[tuple[float, str]]) -> Node:
    """Lets each state start with an inserted turn where that is cheaper. Of equally cheap
    repairs the least edit letter wins; no two choices of a state share a letter, so this
    settles the whole sequence of edits."""
    after_user, after_assistant = node[_USER], node[_ASSISTANT]
    node[_USER] = min(after_user, (after_assistant[0] + INSERT_COST, INSERT))
    node[_ASSISTANT] = min(after_assistant, (after_user[0] + INSERT_COST, INSERT))
    for state in (_START, _SYSTEM):
        node[state] = min(node[state], (node[_USER][0] + INSERT_COST, INSERT))
    return tuple(node)


_END = _with_inserts([(0, ""), (_NEVER, ""), (_NEVER, ""), (0, "")])


def _node(letter: str, rest: Node) -> Node:
    """The node of an ending that starts with ``letter`` and goes on as ``rest``."""
    found = []
    role, cut = letter.lower(), CUT_COST * letter.isupper()
    for state in range(4):
        choices = [(rest[state][0] + DELETE_COST, DELETE)]
        if letter != _GONE:
            wanted, then = _NEXT[state]
            if role == wanted:
                choices.append((rest[then][0] + cut, KEEP))
            else:
                choices.append((rest[then][0] + cut + REROLE_COST, REROLE))
            if role == "s" and state == _START:
                choices.append((rest[_SYSTEM][0] + cut, KEEP))
        found.append(min(choices))
    return _with_inserts(found)


class Endings:
    """The automaton, of which one path is held at a time.

    Signatures must come sorted by their reversed text. The nodes that one shares with all
    earlier ones are then those that it shares with the one before.
    """

    def __init__(self) -> None:
        self.path = [_END]  # nodes of the last signature's endings, the shortest first
        self.backwards = ""
        self.answer = (0, "")

    def repair(self, signature: str) -> tuple[int, str]:
        """The cost and the edits of the cheapest repair."""
        backwards = signature[::-1]
        if backwards != self.backwards:
            del self.path[1 + len(commonprefix((self.backwards, backwards))):]
            for letter in backwards[len(self.path) - 1:]:
                self.path.append(_node(letter, self.path[-1]))
            self.backwards = backwards
            self.answer = int(self.path[-1][_START][0]), self._edits()
        return self.answer

    def _edits(self) -> str:
        state, at, edits = _START, len(self.path) - 1, []
        while edit := self.path[at][state][1]:
            edits.append(edit)
            if edit != DELETE:
                system = edit == KEEP and self.backwards[at - 1] in "sS"
                state = _SYSTEM if system else _NEXT[state][1]
            at -= edit != INSERT
        return "".join(edits)


def _readable(turns: DataFrame) -> DataFrame:
    """The columns in use; a null role or text reads as one blank."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]


def signatures(turns: DataFrame) -> DataFrame:
    """``conv_id``, its ``signature`` and ``gaps, blank, duplicate, truncated, illegal``."""
    text = F.rtrim("text", F.lit(_BLANKS))
    whole = Window.partitionBy("conv_id").orderBy(*_in_order())
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    initial = F.substring("role", 1, 1)
    rows = _readable(turns).repartition("conv_id").withColumn("again", F.row_number().over(same) > 1).select(
        "conv_id", "turn", initial.alias("initial"),
        F.when(text == "", "blank").when(F.col("again"), "duplicate")
        .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated").otherwise("").alias("fault"),
        F.row_number().over(whole).alias("place"), F.lag(initial).over(whole).alias("initial_before"),
        F.lag("turn").over(whole).alias("turn_before"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), _GONE).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    pair = F.concat("initial_before", "initial")
    return rows.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda t: t.letter), "").alias("signature"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that make it sound.

    ``turns`` has ``conv_id, turn, role, text``; further columns are ignored. Turns are read
    by number, those without a number first, those of equal number by role and text. A
    null role or text reads as one blank, and rows with a null ``conv_id`` form one
    conversation. Roles are told by their first letter: s, u or a.

    A turn's fault is the first that holds of: ``blank``; ``duplicate`` (an earlier turn has
    the same role and text); ``truncated`` (the text does not end in ``.``, ``!`` or ``?``).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that no sound conversation has.

    ``audit`` has a letter for each edit in order: K keeps a turn, R gives it the role of
    user or assistant (cost 2), D deletes it (3; blank and duplicate turns always go), I inserts
    an empty turn (2). Keeping a truncated turn costs 1. ``cost`` is the least possible; of
    equally cheap edits the first in ASCII order are taken.
    """
    found = staged(signatures(turns), "conversation-signatures")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        for batch in batches:
            repairs = [endings.repair(s) for s in batch.column("signature").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array([r[0] for r in repairs], pa.int64()), pa.array([r[1] for r in repairs], pa.string())],
                                  names=[*batch.schema.names, "cost", "audit"])

    # Ranges also part the conversations of one signature, however many they are.
    ending = F.reverse("signature")
    ordered = found.repartitionByRange(ending, "conv_id").sortWithinPartitions(ending)
    schema = ", ".join(f"`{c}` {kind}" for c, kind in found.dtypes)
    return map_batches(ordered, plan, f"{schema}, cost long, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, place`` (from 0), ``role, text``.

    A conversation's rows lie together and in order. Each one streams past its plan, so a
    task holds the edits of one conversation and a few turns, however long it is.
    """
    rows = _readable(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", *(F.lit(None).cast(kind).alias(c) for c, kind in rows.dtypes[1:-1]), "audit")
    ordered = rows.union(heads).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, done, place, state = None, "", 0, 0, _START
        out: list[tuple] = []

        def put(role: str, text: str, then: int) -> None:
            nonlocal place, state
            out.append((conversation, place, role, text))
            place, state = place + 1, then

        def put_inserted() -> None:
            nonlocal done
            while edits[done:done + 1] == INSERT:
                role, then = _NEXT[state]
                put(_ROLES[role], "", then)
                done += 1

        def written() -> pa.RecordBatch:
            ids, places, roles, texts = zip(*out) if out else ((),) * 4
            out.clear()
            return pa.record_batch([pa.array(ids, kind), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                                   names=["conv_id", "place", "role", "text"])

        kind = None
        for batch in slices(batches):
            kind = batch.column("conv_id").type
            for conv_id, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if audit is not None:
                    put_inserted()
                    conversation, edits, done, place, state = conv_id, audit, 0, 0, _START
                    continue
                put_inserted()
                edit, done = edits[done], done + 1
                if edit == REROLE:
                    wanted, then = _NEXT[state]
                    put(_ROLES[wanted], text, then)
                elif edit == KEEP:
                    put(role, text, _SYSTEM if role[0] == "s" else _NEXT[state][1])
            yield written()
        if kind is not None:
            put_inserted()
            yield written()

    return map_batches(ordered, apply, f"conv_id {dict(turns.dtypes)['conv_id']}, place long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of :func:`repaired_turns`: the hash of all ``role:text``,
    joined by new lines. Conversations without a turn have no row."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, running, kind = None, None, None
        for batch in slices(batches):
            kind, ids, sums = batch.column("conv_id").type, [], []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if running:
                        ids.append(conversation)
                        sums.append(running.hexdigest())
                    conversation, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.record_batch([pa.array(ids, kind), pa.array(sums, pa.string())], names=["conv_id", "repaired_sha256"])
        if running:
            yield pa.record_batch([pa.array([conversation], kind), pa.array([running.hexdigest()])], names=["conv_id", "repaired_sha256"])

    return map_batches(repaired, digest, f"conv_id {dict(repaired.dtypes)['conv_id']}, repaired_sha256 string")


def audit_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plans without their signatures, and ``repaired_sha256``, for every ``conv_id`` of
    ``conversations``; one that has no turns has no faults, no edits and the hash of nothing."""
    plans = staged(repair_plans(turns), "conversation-plans")
    hashes = digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "hashed_id")
    rows = conversations.select(F.col("conv_id").alias("wanted_id")).distinct()
    rows = rows.join(plans, F.col("wanted_id").eqNullSafe(F.col("conv_id")), "left").join(hashes, F.col("wanted_id").eqNullSafe(F.col("hashed_id")), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return rows.select(F.col("wanted_id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
