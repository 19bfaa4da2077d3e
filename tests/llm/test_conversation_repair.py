"""Conversation repair against an enumeration of all edits. All turns are made up for the test."""
import itertools
import re

import numpy as np
import pytest

from ledgerflow.llm import conversation_repair as cr

GAPS = [(cost * 3, "I" * cost, roles) for cost in range(3) for roles in map("".join, itertools.product("ua", repeat=cost))]
LEGAL = re.compile("(s?(ua)+)?")


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        visible = (text or "").rstrip(" \t\n\v\f\r")
        out.append("blank" if not visible else "duplicate" if (role, text) in seen
                   else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost and audit of the best of all edits with up to two inserts in a place."""
    partial = {(0, "", "")}
    for (role, _), fault in zip(rows, faults(rows)):
        extra = 3 * (fault == "truncated")
        edits = [(4, "D", "")]
        if fault not in ("blank", "duplicate"):
            edits += [(extra, "K", (role or "?")[0]), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        partial = {(a[0] + b[0] + c[0], a[1] + b[1] + c[1], a[2] + b[2] + c[2]) for a in partial for b in GAPS for c in edits}
        partial = {p for p in partial if re.fullmatch("s?(ua)*u?", p[2])}
    whole = [(a[0] + b[0], a[1] + b[1]) for a in partial for b in GAPS if LEGAL.fullmatch(a[2] + b[2])]
    return min(whole)


@pytest.fixture(scope="module")
def conversations():
    rng = np.random.default_rng(8)
    roles, texts = ["system", "user", "assistant", "tool", None], ["Yes.", "No!", "Why", " \n", "", None, "One. Two", "Fine?"]
    out = {}
    for i in range(120):
        n = int(rng.integers(1, 5))
        out[i] = [(roles[rng.choice(5, p=[.15, .35, .35, .1, .05])], texts[rng.integers(8)]) for _ in range(n)]
    return out


@pytest.fixture(scope="module", params=[13, 1])
def repaired(request, spark, conversations):
    rows = [(i, 2 * t if t else None, role, text, "x") for i, c in conversations.items() for t, (role, text) in enumerate(c)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "Hi.", "x")],
                                  "conv_id long, turn long, role string, text string, place string").repartition(3)
    bits, cr.PIECE_BITS = cr.PIECE_BITS, request.param
    found = cr.repair_conversations(table)
    out = {r.conv_id: r for r in found.report.collect()}, sorted(map(tuple, found.turns.collect()))
    cr.PIECE_BITS = bits
    return out


def test_edits_are_the_cheapest(repaired, conversations):
    report, _ = repaired
    assert report.keys() == conversations.keys()
    for i, rows in conversations.items():
        found = faults(rows)
        pairs = [(a[0] or " ")[0] + (b[0] or " ")[0] for a, b in zip(rows, rows[1:])]
        expected = (*cheapest(rows), *[found.count(f) for f in ("blank", "duplicate", "truncated")],
                    sum(p not in ("su", "ua", "au") for p in pairs), max(len(rows) - 2, 0))
        r = report[i]
        assert (r.cost, r.audit, r.blank, r.duplicate, r.truncated, r.illegal, r.gaps) == expected, rows


def test_turns_follow_the_audit(repaired, conversations):
    report, turns = repaired
    for i, rows in conversations.items():
        mine = [t for t in turns if t[0] == i]
        assert [t[1] for t in mine] == list(range(len(mine)))
        assert LEGAL.fullmatch("".join(t[2][0] for t in mine))
        kept, left = [], iter(rows)
        for edit in report[i].audit:
            row = None if edit == "I" else next(left)
            if edit != "D":
                kept.append((row[0] if edit == "K" else None, row[1] if row else ""))
        assert [(k[0] or t[2], k[1]) for k, t in zip(kept, mine, strict=True)] == [t[2:] for t in mine]


def test_grammar_spells_the_same_symbols():
    rng = np.random.default_rng(9)
    owner = np.sort(rng.integers(0, 60, 800))
    owner = np.unique(owner, return_inverse=True)[1]
    symbols = rng.choice([2, 4, 8], 800)
    short, whose, rules = cr.grammar(symbols, owner)
    spell = lambda s: [s] if s < cr.SYMBOLS else spell(rules[s - cr.SYMBOLS][0]) + spell(rules[s - cr.SYMBOLS][1])
    parts = [spell(int(s)) for s in short]
    assert sum(parts, []) == symbols.tolist() and np.repeat(whose, [len(p) for p in parts]).tolist() == owner.tolist()
    assert len(short) < 400


def test_empty_table(spark):
    found = cr.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.report.count() == 0 and found.turns.count() == 0


def test_one_long_conversation(spark):
    """A very long text, and a conversation of many pieces."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20000)] + [(2, 0, "user", "word " * 300_000 + ".")]
    found = {r.conv_id: r for r in cr.repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).report.collect()}
    assert found[1].audit == "K" * 20000 and found[1].cost == 0 and found[2].audit == "KI"
