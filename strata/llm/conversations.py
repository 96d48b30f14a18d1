"""Repair of conversations whose turns are missing, repeated, cut off or given to
the wrong speaker.

A sound conversation may open with a system message and then alternates between
user and assistant, ending with the assistant. The repair is the cheapest series
of edits that makes one so. Costs are worked out from the last turn back to the
first: a vector says what the rest costs from each state. Vectors less their
smallest entry are few, so what a whole block of turns does to each of them is
looked up in a table (the Four-Russians method). The edits are then read off
from the first turn on; each block is worked back once more to choose, among
equally cheap edits, always the first by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edits by their letters: delete, insert, keep and rerole, in order of preference.
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

# States by what came last: nothing, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # what a new or reroled turn becomes in each state
ROLES = {USER: "user", ASSISTANT: "assistant"}

# A turn's symbol: 0 if it must be deleted, else 1 + role, and 4 more if truncated.
INITIALS = {"s": 1, "u": 2, "a": 3}
SYMBOLS, BLOCK = 9, 4

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEYS = ("conv_id", "turn", "_line")
PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string")


class Tables:
    """Every reachable normalised cost vector, and what turns do to it."""

    def __init__(self):
        first = self.close([0, 99, 99, 0])
        self.vectors, self.end = [first], 0
        known, self.step, self.gain, self.edits = {first: 0}, [], [], []
        for vector in self.vectors:  # grows while it is read
            moves = [self.before(vector, symbol) for symbol in range(SYMBOLS)]
            for costs, _ in moves:
                whole = tuple(c - min(costs) for c in costs)
                if whole not in known:
                    known[whole] = len(self.vectors)
                    self.vectors.append(whole)
            self.step.append([known[tuple(c - min(costs) for c in costs)] for costs, _ in moves])
            self.gain.append([min(costs) for costs, _ in moves])
            self.edits.append([edits for _, edits in moves])
        step, gain = np.array(self.step), np.array(self.gain)
        # blocks[v, b]: the vector before block b if v is the one behind it.
        self.blocks, self.block_gain = step, gain
        for _ in range(BLOCK - 1):
            ahead = self.blocks  # one more turn in front of these
            self.block_gain = (self.block_gain[:, None, :] + gain[ahead].transpose(0, 2, 1)).reshape(len(step), -1)
            self.blocks = step[ahead].transpose(0, 2, 1).reshape(len(step), -1)
        self.blocks, self.block_gain = self.blocks.tolist(), self.block_gain.tolist()

    @staticmethod
    def close(costs: list[int]) -> tuple[int, ...]:
        """Costs if turns may also be inserted first."""
        costs = list(costs)
        for _ in costs:
            costs = [min(c, INSERT_COST + costs[NEXT[state]]) for state, c in enumerate(costs)]
        return tuple(costs)

    def before(self, rest: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
        """Costs in front of a turn, and for each state the edits up to and
        including this turn, with the state they lead to."""
        choices = []
        for state in range(4):
            options = [(DELETE_COST + rest[state], DELETE, state)]
            if symbol:
                role, late = (symbol - 1) % 4, TRUNCATED_COST * (symbol > 4)
                fits = role == NEXT[state] or role == SYSTEM and state == NOTHING
                if fits:
                    options.append((late + rest[role], KEEP, role))
                options.append((late + REROLE_COST + rest[NEXT[state]], REROLE, NEXT[state]))
            choices.append(options)
        costs = self.close([min(options)[0] for options in choices])
        edits = []
        for state in range(4):
            done = ""
            while True:
                left = costs[state]
                options = [o for o in choices[state] if o[0] == left]
                if INSERT_COST + costs[NEXT[state]] == left:
                    options.append((left, INSERT, NEXT[state]))
                _, edit, state = min(options, key=lambda o: o[1])
                done += edit
                if edit != INSERT:
                    break
            edits.append((done, state))
        return costs, edits

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """Cost of the cheapest edits and their letters, the least of equals."""
        lead = len(symbols) % BLOCK
        codes = np.frombuffer(symbols, np.uint8, offset=lead).reshape(-1, BLOCK)
        codes = (codes @ SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()
        vector, cost, behind = self.end, 0, []
        for code in reversed(codes):
            behind.append(vector)
            cost += self.block_gain[vector][code]
            vector = self.blocks[vector][code]
        if lead:
            behind.append(vector)
            for symbol in reversed(symbols[:lead]):
                cost += self.gain[vector][symbol]
                vector = self.step[vector][symbol]
        cost += self.vectors[vector][NOTHING]
        state, audit, at = NOTHING, [], 0
        for vector in reversed(behind):
            block = symbols[at:at + (lead if lead and not at else BLOCK)]
            at += len(block)
            inner = []
            for symbol in reversed(block):
                inner.append(self.edits[vector][symbol])
                vector = self.step[vector][symbol]
            for edits in reversed(inner):
                done, state = edits[state]
                audit.append(done)
        while state in (SYSTEM, USER):
            audit.append(INSERT)
            state = NEXT[state]
        return cost, "".join(audit)


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def _lines(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, where a missing role or text reads as one
    space, with a digest of conversation, role and text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    parts = [F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role").cast("string"), "role", "text"]
    return turns.withColumn("_line", F.unhex(F.md5(F.concat_ws("\x1f", *parts))))


def _judged(lines: DataFrame) -> DataFrame:
    """Every turn's initial and fault: blank, duplicate, truncated or null. Of
    equal lines under one turn number none is marked as a duplicate yet."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    turns = lines.select(*KEYS, F.substring("role", 1, 1).alias("initial"), last.alias("_last"))
    # Where each line is first said, found without bringing a conversation together.
    order = F.struct(F.col("turn").isNotNull(), "turn")
    first = turns.groupBy("_line").agg(F.min(order).alias("_first"), F.count("*").alias("_said")).where("_said > 1")
    return turns.join(first, "_line", "left").select(
        *KEYS, "initial", F.when(F.col("_last") == "", BLANK).when(order > F.col("_first"), DUPLICATE)
        .when(~F.col("_last").isin(".", "!", "?"), TRUNCATED).alias("fault"))


def _in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Each conversation's rows together and in order, so that a task can read
    them as a stream."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *keys)


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64() if part.endswith("long") else pa.string() for part in schema.split(", ")]
    while held := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, turns in groupby(_rows(batches, *KEYS, "initial", "fault"), lambda row: row[0]):
        faults, symbols, illegal, distinct = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), bytearray(), 0, 0
        lowest = highest = before = said = None
        for _, turn, line, initial, fault in turns:
            if fault != BLANK and said == (turn, line):
                fault = DUPLICATE
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            if turn is not None and turn != highest:
                lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
            symbols.append(0 if fault in (BLANK, DUPLICATE)
                           else 1 + INITIALS.get(initial, 0) + 4 * (fault == TRUNCATED))
            before, said = initial, (turn, line)
        gaps = highest - lowest + 1 - distinct if distinct else 0
        yield conv_id, gaps, *faults.values(), illegal, *tables().repair(bytes(symbols))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation: conv_id, gaps, blank,
    duplicate, truncated, illegal, cost, audit.

    Turns count in order of ``turn`` (nulls first, then by role and text). A
    turn's first fault counts: blank (nothing but white space), duplicate (role
    and text were said before), truncated (the last character ends no sentence).
    gaps counts missing turn numbers, illegal the neighbours whose roles can't
    follow each other. audit has a letter for every edit: K keeps a turn, R gives
    it to the other speaker, D deletes it and I inserts an empty one. Turns
    without a conversation id count as one conversation. An empty table gives no
    rows.

    One task reads a conversation's turns as a stream and holds one byte for each."""
    judged = _in_order(_judged(_lines(turns)), *KEYS[1:])
    return judged.mapInArrow(lambda batches: _batches(_plans(batches), PLAN), PLAN)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple | None, str, str, str]]:
    """(None, role, text, edit) for every turn after repair. Each conversation
    begins with (its plan, "", "", "")."""
    names = [part.split()[0] for part in PLAN.split(", ")]
    rows = _rows(batches, "role", "text", *names)
    for _, turns in groupby(rows, lambda row: row[2]):
        _, _, *plan = next(turns)
        yield tuple(plan), "", "", ""
        edits, state = iter(plan[-1]), NOTHING
        turns = iter(turns)
        for edit in edits:
            role, text, *_ = (None, "") if edit == INSERT else next(turns)
            if edit == DELETE:
                continue
            state = INITIALS[role[0]] if edit == KEEP else NEXT[state]
            yield None, role if edit == KEEP else ROLES[state], text, edit


def _with_plans(turns: DataFrame) -> DataFrame:
    lines = _lines(turns).withColumn("_turn", F.lit(True))
    plans = plan_repairs(turns).withColumn("_turn", F.lit(False))
    return _in_order(lines.unionByName(plans, allowMissingColumns=True), "_turn", *KEYS[1:])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after the cheapest repair (see
    :func:`plan_repairs`): conv_id, place (from 0), role, text, edit."""
    schema = "conv_id long, place long, role string, text string, edit string"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv_id = place = None
        for plan, *turn in _repaired(batches):
            if plan:
                conv_id, place = plan[0], 0
            else:
                yield conv_id, place, *turn
                place += 1
    return _with_plans(turns).mapInArrow(lambda batches: _batches(rows(batches), schema), schema)


def repair_digests(turns: DataFrame) -> DataFrame:
    """The columns of :func:`plan_repairs` and repaired_sha256, the digest of the
    repaired turns as lines of ``role:text``."""
    schema = PLAN + ", repaired_sha256 string"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current = digest = None
        for plan, role, text, _ in _repaired(batches):
            if plan:
                if current:
                    yield *current, digest.hexdigest()
                current, digest, gap = plan, sha256(), ""
            else:
                digest.update(f"{gap}{role}:{text}".encode())
                gap = "\n"
        if current:
            yield *current, digest.hexdigest()
    return _with_plans(turns).mapInArrow(lambda batches: _batches(rows(batches), schema), schema)
