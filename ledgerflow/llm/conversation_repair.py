"""Cheapest repair of conversations whose turns are lost, repeated, empty, cut off or out of order.

A repaired conversation is empty, or has a system turn at most and then user and
assistant in turn.  The cheapest edits follow from four states: nothing yet, or
the role that came last.  Every row of a conversation is a symbol for its role
and fault, and a symbol is a matrix: the cheapest edits from each state to each.

Most conversations look alike, so symbols are compressed into a grammar (Re-Pair):
the most frequent pair becomes a rule until none repeats.  The matrix of a rule
is the min-plus product of its two parts, computed once for all conversations,
with the edits as a rope that shares its parts.

Rows are sorted over all partitions and cut into pieces of bounded length, so a
conversation of any length is spread over many tasks.  Only its list of edits,
one character a row, comes together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import stored
from ledgerflow.llm.texts import arrow_schema

#: A piece has at most 2**PIECE_BITS rows.
PIECE_BITS = 13
#: Costs of the edits, and of keeping a turn that is cut off.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
STARTED, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": 0, "u": 1, "a": 2}
#: Adjacent roles that a conversation may have.
LEGAL = ("su", "ua", "au")
#: Symbols: twice the place of the role in ``ROLES`` (3 for any other), plus 1 if cut off; and rows that must go.
REMOVED, SYMBOLS = 8, 9
#: The states from which a user or an assistant turn may follow.
_BEFORE = {SYSTEM: (STARTED,), USER: (STARTED, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}

#: A rope is a text or two ropes; a matrix has the cost and the rope of each way between two states.
Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def flat(rope: Rope) -> str:
    """The text of a rope."""
    parts, todo = [], [rope]
    while todo:
        rope = todo.pop()
        if isinstance(rope, str):
            parts.append(rope)
        else:
            todo += [rope[1], rope[0]]
    return "".join(parts)


def _better(new: tuple[int, Rope], old: tuple[int, Rope] | None) -> bool:
    """Lower cost, then the text that sorts first.

    Of equally cheap edits of the same rows none is the beginning of another, since more inserts cost more, so
    the best parts make the best whole.
    """
    return old is None or new[0] < old[0] or new[0] == old[0] and new[1] is not old[1] and flat(new[1]) < flat(old[1])


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest ways through ``a`` and then ``b``."""
    out: Matrix = {}
    for (start, middle), (cost, rope) in a.items():
        for end in range(4):
            if (middle, end) in b:
                more, rest = b[middle, end]
                way = cost + more, (rope, rest) if rope and rest else rope or rest
                if _better(way, out.get((start, end))):
                    out[start, end] = way
    return out


def _inserts() -> Matrix:
    one = {(i, i): (0, "") for i in range(4)}
    one |= {(i, role): (INSERT, "I") for role in (USER, ASSISTANT) for i in _BEFORE[role]}
    return product(one, one)


INSERTS = _inserts()


def symbol_matrix(symbol: int) -> Matrix:
    """Any inserts and then the cheapest edit of one row."""
    edits: Matrix = {(i, i): (DELETE, "D") for i in range(4)}
    if symbol != REMOVED:
        own, extra = SYSTEM + symbol // 2, CUT_OFF * (symbol % 2)
        ways = [(i, role, (REROLE + extra, "R")) for role in (USER, ASSISTANT) for i in _BEFORE[role]]
        ways += [(i, own, (extra, "K")) for i in _BEFORE.get(own, ())]
        for start, end, way in ways:
            if _better(way, edits.get((start, end))):
                edits[start, end] = way
    return product(INSERTS, edits)


def grammar(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbours with one owner by a new symbol until no pair repeats."""
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        size = SYMBOLS + len(rules)
        key = np.where(owner[1:] == owner[:-1], symbols[:-1] * size + symbols[1:], -1)
        pairs, counts = np.unique(key[key >= 0], return_counts=True)
        if not len(pairs) or counts.max() < 2:
            break
        pair = pairs[counts.argmax()]
        rules.append((int(pair) // size, int(pair) % size))
        at = np.flatnonzero(key == pair)
        if rules[-1][0] == rules[-1][1]:
            # Of pairs that overlap, every second one counts, from the left.
            fresh = np.concatenate([[True], np.diff(at) != 1])
            first = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
            at = at[(at - first) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = size
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return symbols, owner, rules


def piece_ways(symbols: np.ndarray, owner: np.ndarray) -> list[Matrix]:
    """The matrix of all symbols of each owner; owners are 0, 1, 2 and so on, each with a symbol at least."""
    left, owner, rules = grammar(symbols, owner)
    known = {int(s): symbol_matrix(int(s)) for s in np.unique(symbols)}
    for i, (a, b) in enumerate(rules):
        known[SYMBOLS + i] = product(known[a], known[b])
    bounds = np.searchsorted(owner, np.arange(owner[-1] + 2)).tolist()
    left, whole, out = left.tolist(), {}, []
    for a, b in zip(bounds, bounds[1:]):
        sequence = tuple(left[a:b])
        if sequence not in whole:
            matrix = known[sequence[0]]
            for symbol in sequence[1:]:
                matrix = product(matrix, known[symbol])
            whole[sequence] = matrix
        out.append(whole[sequence])
    return out


_PIECES = ("conv_id long, place long, n long, blank long, duplicate long, truncated long, illegal long, turns long, "
           "first_turn long, last_turn long, least_turn long, first_role string, last_role string, ways array<string>")


def _pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each conversation in a piece: counts, what lies at its ends, and its matrix."""
    rows = rows.sort_values("place", ignore_index=True)
    conv, turn, role = rows["conv_id"].to_numpy(), rows["turn"], rows["initial"].to_numpy()
    new = np.concatenate([[True], conv[1:] != conv[:-1]])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(rows)) - 1
    repeated = rows["repeated"].to_numpy(bool) & (rows["fault"] != "blank").to_numpy()
    blank, cut = (rows["fault"] == "blank").to_numpy(), (rows["fault"] == "cut").to_numpy() & ~repeated
    symbols = np.where(blank | repeated, REMOVED, 2 * np.array([ROLES.get(r, 3) for r in role]) + cut)
    adjacent = np.array([False] + [a + b not in LEGAL for a, b in zip(role, role[1:])]) & ~new
    other = turn.notna().to_numpy() & (new | (turn != turn.shift()).to_numpy())
    total = lambda flags: np.add.reduceat(flags.astype(np.int64), starts)
    ways = [[f"{i}{j}{cost} {flat(rope)}" for (i, j), (cost, rope) in m.items()] for m in piece_ways(symbols, np.cumsum(new) - 1)]
    return pd.DataFrame({
        "conv_id": conv[starts], "place": rows["place"].to_numpy()[starts], "n": ends - starts + 1, "blank": total(blank),
        "duplicate": total(repeated), "truncated": total(cut), "illegal": total(adjacent), "turns": total(other),
        "first_turn": turn[starts].to_numpy(), "last_turn": turn[ends].to_numpy(),
        "least_turn": turn.groupby(np.cumsum(new)).min().to_numpy(), "first_role": role[starts], "last_role": role[ends],
        "ways": ways})


_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "places array<long>, sizes array<long>")


def _report(pieces: list[dict]) -> dict:
    """Join the pieces of a conversation, in their order."""
    matrix: Matrix = {(STARTED, STARTED): (0, "")}
    total = {name: sum(p[name] for p in pieces) for name in ("blank", "duplicate", "truncated", "illegal", "turns")}
    for before, piece in zip([None, *pieces], pieces):
        ways = {}
        for way in piece["ways"]:
            cost, _, audit = way[2:].partition(" ")
            ways[int(way[0]), int(way[1])] = int(cost), audit
        matrix = product(matrix, ways)
        if before:
            total["illegal"] += before["last_role"] + piece["first_role"] not in LEGAL
            total["turns"] -= piece["first_turn"] is not None and before["last_turn"] == piece["first_turn"]
    matrix = product(matrix, INSERTS)
    best = None
    for end in (STARTED, ASSISTANT):
        if (STARTED, end) in matrix and _better(matrix[STARTED, end], best):
            best = matrix[STARTED, end]
    # Turns ascend, and those without a number come first.
    last, least = pieces[-1]["last_turn"], min((p["least_turn"] for p in pieces if p["least_turn"] is not None), default=None)
    gaps = 0 if last is None else last - least + 1 - total.pop("turns")
    return total | {"gaps": gaps, "cost": best[0], "audit": flat(best[1]), "places": [p["place"] for p in pieces],
                    "sizes": [p["n"] for p in pieces]}


def _reports():
    """Tasks that turn the pieces of each conversation into its report."""
    schema = arrow_schema(_REPORT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"conv_id": i} | _report(p) for i, p in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "pieces")])]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of repaired conversations: the row that each comes from, and the role it gets."""
    for batch in batches:
        for conv, audit, places, sizes in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "places", "sizes")]):
            edits = np.frombuffer(audit.encode(), "S1")
            row = np.cumsum(edits != b"I") - 1
            at = np.concatenate([np.arange(p, p + n) for p, n in zip(places, sizes)])[np.maximum(row, 0)]
            edits, at = edits[edits != b"D"], at[edits != b"D"]
            # An odd number of turns starts with a system turn.
            position = np.arange(len(edits))
            role = np.where((position + len(edits)) % 2 == 0, "user", "assistant")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(edits), conv)), pa.array(position),
                 pa.array(at, pa.int64(), mask=edits == b"I"), pa.array(role.tolist(), pa.string(), mask=edits == b"K")],
                names=["conv_id", "position", "place", "new_role"])


class Repaired(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` the rows of the repaired conversations."""
    report: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame) -> Repaired:
    """Find the faults of conversations and repair them with the cheapest edits.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The rows of a
    conversation are taken by turn, those without one first, and equal turns by
    role and text.  A row's first fault counts: it is blank (null or only white
    space), a duplicate of an earlier row's role and text, or truncated (its last
    visible character is none of ``.!?``).  Roles are told apart by their first
    letter: s, u and a; a null role has none.

    Keeping a row costs 0, giving it the role user or assistant 3, deleting it 4
    and inserting an empty turn 3; a truncated row that stays costs 3 more.
    Blank rows and duplicates are always deleted.

    ``report`` has ``conv_id``, the number of ``gaps`` between turns, of
    ``blank``, ``duplicate`` and ``truncated`` rows and of ``illegal`` neighbours,
    the ``cost``, and the edits as ``audit``: K for keep, R for a new role, D and
    I.  Of equally cheap edits those stay whose letters sort first.  ``turns`` has
    ``conv_id``, ``position`` from 0, ``role`` and ``text``.  Rows without a
    ``conv_id`` are left out; other columns are ignored.
    """
    blanks = " \t\n\u000b\f\r"
    text = F.col("text")
    last = F.right(F.rtrim(text, F.lit(blanks)), F.lit(1))
    # Long texts with one beginning stay in one range, so that the samples for the ranges stay small.
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first()]
    ordered = rows.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange(*order, F.left(text, F.lit(100)).asc_nulls_first()).sortWithinPartitions(
        *order, text.asc_nulls_first())
    ordered = stored(ordered.select(
        "*", F.monotonically_increasing_id().alias("place"), F.coalesce(F.left("role", F.lit(1)), F.lit("")).alias("initial"),
        F.when(F.coalesce(last, F.lit("")) == "", "blank").when(~last.isin(".", "!", "?"), "cut").otherwise("").alias("fault"),
        F.md5(F.concat(F.coalesce("role", F.lit("")), F.lit("\0"), F.coalesce(text, F.lit("")))).alias("same")), "turns")

    repeats = ordered.groupBy("conv_id", "same").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    narrow = ordered.select("conv_id", "same", "place", "turn", "initial", "fault").join(
        repeats.drop("n"), ["conv_id", "same"], "left")
    narrow = narrow.select("conv_id", "place", "turn", "initial", "fault",
                           F.coalesce(F.col("place") > F.col("first"), F.lit(False)).alias("repeated"),
                           F.shiftright("place", PIECE_BITS).alias("piece"))
    pieces = narrow.groupBy("piece").applyInPandas(_pieces, _PIECES)
    fields = [c for c in pieces.columns if c not in ("conv_id", "place")]
    pieces = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", *fields))).alias("pieces"))
    report = stored(pieces.mapInArrow(_reports(), _REPORT), "repairs")
    turns = report.mapInArrow(_turns, "conv_id long, position long, place long, new_role string")
    turns = turns.join(ordered.select("place", "role", "text"), "place", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repaired(report.drop("places", "sizes"), turns)
