"""Balances over time against a model that applies one event after the other. All events are made up for the test."""
import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerflow import schemas
from ledgerflow.operators import exposure, positions

START = dt.datetime(2026, 3, 1)
EFFECTS = ("topic string, kafka_partition int, kafka_offset long, event_ts timestamp, transfer_id string, dfsp_id string, "
           "currency string, change_type string, amount decimal(18,4)")


@pytest.fixture(scope="module")
def history(spark):
    """Effects, resets and limits on few distinct hours, so that many fall on one moment."""
    rng = random.Random(12)
    hour = lambda: START + dt.timedelta(hours=rng.randrange(24 * 6), microseconds=rng.randrange(2))
    effects = [("t", 0, i, hour(), f"t{i}", rng.choice("AB"), rng.choice(["USD", "EUR"]),
                rng.choices(["RESERVE", "COMMIT", "ROLLBACK"], [5, 3, 2])[0], Decimal(rng.randrange(1, 50))) for i in range(400)]
    resets = sorted({hour() for _ in range(5)} | {effects[0][3]})
    limits = [(i, hour(), rng.choice(["set", "set", "update"]), rng.choice(["a", "A", "B", "x"]), "NET_DEBIT_CAP",
               rng.choice(["usd", "EUR"]), Decimal(rng.randrange(-20, 150)), None) for i in range(25)]
    return effects, resets, limits


def replay(effects, resets, limits):
    """States of every key after each moment: (moment, position, reserved, cap)."""
    keys = {(e[5], e[6]) for e in effects}
    known = {(e[5], e[6]) for e in effects if e[7] != "ROLLBACK"}
    out = defaultdict(list)
    for key in keys | {(c[3].upper(), c[5].upper()) for c in limits}:
        mine = [(t, 0, 0, "reset", None) for t in resets]
        mine += [(e[3], 1, e[2], e[7], e[8]) for e in effects if (e[5], e[6]) == key]
        mine += [(c[1], 2, c[0], c[2], c[6]) for c in limits if (c[3].upper(), c[5].upper()) == key]
        position = reserved = Decimal(0)
        cap, was_set = None, False
        for at, _, _, kind, value in sorted(mine, key=lambda x: x[:3]):
            if kind == "reset":
                position = reserved = Decimal(0)
            elif kind == "set" or kind == "update" and value >= 0 and (key in known or was_set):
                cap, was_set = value, was_set or kind == "set"
            elif kind == "RESERVE":
                reserved += value
            elif kind in ("COMMIT", "ROLLBACK"):
                reserved = max(reserved - value, Decimal(0))
                position += value if kind == "COMMIT" else 0
            if out[key] and out[key][-1][0] == at:
                out[key].pop()
            out[key].append((at, position, reserved, cap))
    return out


def _frames(spark, history):
    effects, resets, limits = history
    return (spark.createDataFrame(effects, EFFECTS), spark.createDataFrame([(t,) for t in resets], "event_ts timestamp"),
            spark.createDataFrame(limits, schemas.LIMIT_CHANGES))


def test_breaches_equal_the_model(spark, history):
    expected = set()
    for key, states in replay(*history).items():
        breach = None
        for at, position, reserved, cap in [*states, (None, 0, 0, None)]:
            total = position + reserved
            if at and cap is not None and total > max(cap, 0):
                breach = breach or [at, total, total - cap]
                breach[1:] = max(breach[1], total), max(breach[2], total - cap)
            elif breach:
                expected.add((*key, breach[0], at, *breach[1:]))
                breach = None
    found = [tuple(r) for r in exposure.cap_breaches(*_frames(spark, history)).collect()]
    assert len(expected) > 10 and len(found) == len(set(found)) and set(found) == expected


def test_day_ends_equal_the_model_and_the_current_balances(spark, history):
    effects, resets, _ = history
    expected = {}
    for key, states in replay(effects, resets, []).items():
        first = min(e[3] for e in effects if (e[5], e[6]) == key and e[7] != "ROLLBACK").date()
        for day in (first + dt.timedelta(days=n) for n in range(40) if first + dt.timedelta(days=n) <= dt.date(2026, 3, 9)):
            expected[day, *key] = [s for s in states if s[0].date() <= day][-1][1:3]
    frames = _frames(spark, history)[:2]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in exposure.position_history(*frames, "2026-03-09").collect()}
    assert found == expected
    now = {(r.dfsp_id, r.currency): (r.current_position, r.reserved_amount) for r in positions.position_balances(*frames).collect()}
    assert now == {k[1:]: v for k, v in found.items() if k[0] == dt.date(2026, 3, 9)}
