"""The conversations here are made up for the tests, faults included."""

import random
from functools import lru_cache
from hashlib import sha256

import pytest

from strata.llm.conversations import TRUNCATED, plan_repairs, repair_conversations, repair_digests, tables

SCHEMA = "conv_id long, turn long, role string, text string, fault string"
WHITE = " \t\n\v\f\r"


def cheapest(symbols):
    """Least (cost, edits) by trying everything. A symbol is (role, deleted, late)."""
    def follows(state, role):
        return role == ("a" if state == "u" else "u") or role == "s" and state == ""

    @lru_cache(None)
    def rest(i, state, inserts):
        found = []
        if i == len(symbols) and state in ("", "a"):
            found.append((0, ""))
        new = "a" if state == "u" else "u"
        if inserts:
            cost, edits = rest(i, new, inserts - 1)
            found.append((cost + 5, "I" + edits))
        if i < len(symbols):
            role, deleted, late = symbols[i]
            cost, edits = rest(i + 1, state, 2)
            found.append((cost + 2, "D" + edits))
            if not deleted:
                if follows(state, role):
                    cost, edits = rest(i + 1, role, 2)
                    found.append((cost + 5 * late, "K" + edits))
                cost, edits = rest(i + 1, new, 2)
                found.append((cost + 5 * late + 1, "R" + edits))
        return min(found, default=(10**6, ""))
    return rest(0, "", 2)


def test_edits_against_trying_all():
    draw = random.Random(11)
    for _ in range(3000):
        symbols = [(draw.choice("uuuaaas?"), draw.random() < 0.2, draw.random() < 0.2)
                   for _ in range(draw.randint(0, 11))]
        coded = bytes(0 if deleted else 1 + "?sua".index(role) + 4 * late for role, deleted, late in symbols)
        assert tables().repair(coded) == cheapest(tuple(symbols)), symbols
    assert len(tables().vectors) < 200


def expected(rows):
    """Plan and repaired turns of one conversation, worked out row by row."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    seen, faults, symbols = set(), [], []
    for _, role, text in rows:
        last = text.rstrip(WHITE)[-1:]
        fault = ("blank" if not last else "duplicate" if (role, text) in seen
                 else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
        faults.append(fault)
        symbols.append((role[:1], fault in ("blank", "duplicate"), fault == TRUNCATED))
    turns = [t for t, *_ in rows if t is not None]
    cost, audit = cheapest(tuple(symbols))
    out, left = [], iter(rows)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit in "IR":
            role = "assistant" if out and out[-1][0][0] == "u" else "user"
        if edit != "D":
            out.append((role, text))
    pairs = zip([r[1][:1] for r in rows], [r[1][:1] for r in rows[1:]])
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, (
        "blank", "duplicate", "truncated")), sum(a + b not in ("su", "ua", "au") for a, b in pairs), cost, audit), out


def conversations(n=120, seed=5):
    draw = random.Random(seed)
    found = {}
    for i in range(n):
        rows, turn = [], 0
        for _ in range(draw.randint(1, 9)):
            turn += draw.choice([1, 1, 1, 2])
            role = draw.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""])
            text = draw.choice(["Yes.", "No!", "Why?", "It is", "", " \n", None, "Ünï. ", "x" * 5000 + ".", "a "])
            rows += [(turn, role, text)] * draw.choice([1, 1, 1, 1, 2])
        found[i] = rows
    found[1][0] = (None, *found[1][0][1:])
    found[None] = [(None, "user", "Hello."), (7, "assistant", "Hello.")]
    found[10**12] = [(t, "user" if t % 2 else "assistant", f"{t}.") for t in range(1, 3000)]
    return found


def test_whole_operator(spark):
    found = conversations()
    rows = [(c, t, r, x, "taken") for c, turns in found.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    repaired = {}
    for r in sorted(repair_conversations(df).collect(), key=lambda r: r.place):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: tuple(r)[1:] for r in repair_digests(df).collect()}
    assert got.keys() == found.keys()
    for conv_id, turns in found.items():
        if len(turns) > 1000:
            assert got[conv_id][5:7] == (2, "K" * 2998 + "D")
            continue
        plan, out = expected(turns)
        lines = "\n".join(f"{role}:{text}" for role, text in out)
        assert got[conv_id] == (*plan, sha256(lines.encode()).hexdigest()), turns
        assert repaired.get(conv_id, []) == out


@pytest.mark.parametrize("operator", [plan_repairs, repair_conversations, repair_digests])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
