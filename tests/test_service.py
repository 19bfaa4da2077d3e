"""Restated settlements, missing notifications and corridor performance against plain Python.

All messages are made up for the test.
"""
import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerflow import schemas
from ledgerflow.operators import ingest, lifecycle, reports, settlement
from tests.conftest import lifecycle_messages, messages, record


def _decoded(spark, rows):
    return ingest.decode(messages(spark, rows)).filter("_readable")


def _closes(days):
    return [record("close", json.dumps({"settlementWindowId": d}), f"2026-03-0{d} 12:00:00", 9000 + d) for d in days]


def test_restatements_equal_one_replay_for_each_close(spark):
    rng = random.Random(13)
    rows = _closes([2, 3, 4, 5])
    for i in range(50):
        kinds = ["prepare", "fulfil", *rng.sample(["reject", "prepare", "fulfil"], rng.randrange(3))]
        for r in lifecycle_messages(spark, f"t {i}", kinds, payer=f"p{i % 3}", payee=f"p{i % 4}", offset=10 * i,
                                    amount=str(rng.randrange(1, 90)), step_seconds=rng.choice([1, 40000]),
                                    start=f"2026-03-0{rng.randrange(1, 5)} {rng.randrange(24):02}:00:00"):
            rows.append(r[:6] + (r[5] + dt.timedelta(days=rng.choice([0, 0, 0, 2])),))
    closes = ingest.distinct_records(ingest.close_events(_decoded(spark, rows)))

    def nets(given):
        found = settlement.net_positions_by_window(lifecycle.transfer_lifecycle(_decoded(spark, given)), closes)
        return {(r.window_id, r.dfsp_id, r.currency): r.net_position for r in found.collect()}

    now, expected = nets(rows), set()
    for close in rows[:4]:
        window = json.loads(close[4])["settlementWindowId"]
        then = nets([r for r in rows if r[6] <= close[6]])
        for key in {k for k in now.keys() | then.keys() if k[0] == window}:
            a, b = then.get(key, Decimal(0)), now.get(key, Decimal(0))
            expected |= {(*key, a, b, b - a)} if a != b else set()
    decoded = _decoded(spark, rows + rows[20:40])
    found = [tuple(r) for r in settlement.settlement_restatements(decoded, decoded.filter("event_kind = 'close'")).collect()]
    assert len(expected) > 5 and set(found) == expected and len(found) == len(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_corridor_percentiles_equal_sorted_lists(spark, seed):
    rng = random.Random(seed)
    start, rows = dt.datetime(2026, 3, 1), []
    for i in range(600):
        # Half of all transfers lie in one corridor.
        corridor = ("A", "B", "USD") if i % 2 else (rng.choice(["A", None]), rng.choice("AB"), rng.choice(["EUR", None]))
        status = rng.choice(["COMMITTED"] * 4 + ["FAILED", "TIMEOUT", "RECEIVED"])
        done = None if status != "COMMITTED" or rng.random() < 0.1 else start + dt.timedelta(seconds=rng.randrange(30))
        rows.append((f"t{i}", None, None, *corridor[:2], rng.choice([None, Decimal(i)]), corridor[2], status,
                     *[None] * 6, done, start, start))
    groups = defaultdict(list)
    for r in rows:
        if r[3] and r[4]:
            groups[r[3], r[4], r[6]].append(r)
    expected = set()
    for key, group in groups.items():
        count = Counter(r[7] for r in group)
        times = sorted((r[14] - start).seconds for r in group if r[14])
        rank = lambda p: times[math.ceil(len(times) * p / 100) - 1] if times else None
        volume = sum((r[5] or 0 for r in group if r[7] == "COMMITTED"), Decimal(0))
        expected.add((*key, len(group), count["COMMITTED"], count["FAILED"], count["TIMEOUT"], volume, rank(50), rank(95)))
    table = spark.createDataFrame(rows, schemas.TRANSFERS)
    assert {tuple(r) for r in reports.corridor_performance(table).collect()} == expected
