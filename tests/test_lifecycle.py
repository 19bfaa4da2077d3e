import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import ingest, lifecycle, positions
from tests.conftest import lifecycle_messages, messages

# One transfer of 100 from DFSPA to DFSPB: events, status, payer position and reserved
# (None when no balance row exists), legs and audit rows, in replay mode.
CASES = [
    (["prepare", "position", "fulfil"], "COMMITTED", 100, 0, 2, 3),
    (["prepare", "position", "reject"], "FAILED", 0, 0, 0, 3),
    (["prepare", "position", "timeout"], "TIMEOUT", 0, 0, 0, 3),
    (["prepare", "position", "position"], "RESERVED", 0, 200, 0, 3),
    (["prepare", "position", "fulfil", "fulfil"], "COMMITTED", 200, 0, 4, 4),
    (["prepare", "position", "fulfil", "timeout"], "COMMITTED", 100, 0, 2, 4),
    (["prepare", "position", "fulfil", "reject"], "FAILED", 100, 0, 2, 4),
    (["prepare", "position", "fulfil", "prepare"], "RECEIVED", 100, 0, 2, 4),
    (["prepare", "fulfil", "position"], "COMMITTED", 100, 100, 2, 3),
    (["position", "prepare"], "RECEIVED", None, None, 0, 1),
    (["prepare", "reject"], "FAILED", None, None, 0, 2),
    (["fulfil"], None, None, None, 0, 1),
]


def _model(events):
    """Sequential model of the replay rules: status per transfer, balances per payer."""
    transfers, reserved, position = {}, {}, {}
    for kind, tid, payer, amount in events:
        t = transfers.get(tid)
        if kind == "close":
            reserved = {k: 0 for k in reserved}
            position = {k: 0 for k in position}
            continue
        if kind == "prepare":
            transfers[tid] = {"status": "RECEIVED", "payer": payer, "amount": amount}
            continue
        if t is None:
            continue
        key, a = t["payer"], t["amount"]
        if kind == "position":
            if t["status"] in ("RECEIVED", "RESERVED"):
                t["status"] = "RESERVED"
            reserved[key] = reserved.get(key, 0) + a
            position.setdefault(key, 0)
        elif kind == "fulfil":
            t["status"] = "COMMITTED"
            position[key] = position.get(key, 0) + a
            reserved[key] = max(0, reserved.get(key, 0) - a)
        elif kind == "reject":
            t["status"] = "FAILED"
            if key in reserved:
                reserved[key] = max(0, reserved[key] - a)
        elif kind == "timeout":
            if t["status"] in ("RECEIVED", "RESERVED"):
                t["status"] = "TIMEOUT"
            if key in reserved:
                reserved[key] = max(0, reserved[key] - a)
    return {k: v["status"] for k, v in transfers.items()}, position, reserved


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_sequences_match_the_sequential_model(spark, seed):
    import datetime as dt
    from tests.conftest import envelope, record
    import json
    rnd = random.Random(seed)
    kinds = ["prepare", "position", "fulfil", "reject", "timeout", "close"]
    t0 = dt.datetime(2026, 3, 5, 10, 0, 0)
    events, rows = [], []
    for i in range(160):
        kind = rnd.choices(kinds, weights=[4, 4, 3, 1, 1, 1])[0]
        tid, payer, amount = f"t{rnd.randrange(25)}", f"p{rnd.randrange(3)}", rnd.randrange(1, 500)
        ts = t0 + dt.timedelta(seconds=i * 7)
        if kind == "close":
            rows.append(record("close", json.dumps({"settlementWindowId": i}), ts, i))
        else:
            payload = {"transferId": tid, "payerFsp": payer, "payeeFsp": "q", "amount": {"amount": str(amount),
                                                                                       "currency": "BDT"}}
            rows.append(record(kind, envelope(tid, payload if kind == "prepare" else {"transferId": tid}), ts, i))
        events.append((kind, tid, payer.upper(), amount))
    status, position, reserved = _model(events)
    decoded = ingest.decode(messages(spark, rows)).filter("_readable")
    steps = lifecycle.transfer_steps(decoded)
    got = {r["transfer_id"]: r["status"] for r in lifecycle.transfers_from_steps(steps).collect()}
    assert got == status
    closes = ingest.close_events(decoded)
    bal = positions.position_balances(positions.position_effects(steps), closes.select("event_ts"),
                                      bucket_seconds=30).collect()
    assert {r["dfsp_id"]: int(r["current_position"]) for r in bal} == {k: v for k, v in position.items()}
    assert {r["dfsp_id"]: int(r["reserved_amount"]) for r in bal} == {k: reserved.get(k, 0) for k in position}


def test_bucket_width_does_not_change_balances(spark):
    rows = []
    for i in range(30):
        rows += lifecycle_messages(spark, f"b{i}", ["prepare", "position", "fulfil" if i % 3 else "reject"],
                                   amount=str(10 + i), start=f"2026-03-05 10:{i:02d}:00", offset=10 * i,
                                   step_seconds=20)
    decoded = ingest.decode(messages(spark, rows)).filter("_readable")
    eff = positions.position_effects(lifecycle.transfer_steps(decoded))
    none = decoded.limit(0).select("event_ts")
    a = positions.position_journal(eff, none, bucket_seconds=1).orderBy("kafka_offset").collect()
    b = positions.position_journal(eff, none, bucket_seconds=86400).orderBy("kafka_offset").collect()
    assert a == b
    assert positions.position_balances(eff, none, 1).collect() == positions.position_balances(eff, none, 86400).collect()


def test_floor_and_reset_examples(spark):
    rows = lifecycle_messages(spark, "x", ["prepare", "position"], amount="50", payer="a", offset=0)
    rows += lifecycle_messages(spark, "y", ["prepare", "position", "reject"], amount="80", payer="a",
                               start="2026-03-05 11:00:00", offset=10)
    rows = [r for r in rows if not (r[2] == 11)]
    rows += lifecycle_messages(spark, "z", ["prepare", "position"], amount="40", payer="a",
                               start="2026-03-05 12:00:00", offset=20)
    decoded = ingest.decode(messages(spark, rows)).filter("_readable")
    eff = positions.position_effects(lifecycle.transfer_steps(decoded))
    bal = positions.position_balances(eff, decoded.limit(0).select("event_ts")).collect()
    assert bal[0]["reserved_amount"] == Decimal(40)

    rows = lifecycle_messages(spark, "r", ["prepare", "position", "close", "fulfil"], amount="100", payer="a")
    decoded = ingest.decode(messages(spark, rows)).filter("_readable")
    eff = positions.position_effects(lifecycle.transfer_steps(decoded))
    bal = positions.position_balances(eff, ingest.close_events(decoded).select("event_ts")).collect()
    assert (bal[0]["current_position"], bal[0]["reserved_amount"]) == (Decimal(100), Decimal(0))


def test_strict_mode_keeps_terminal_status(spark):
    rows = lifecycle_messages(spark, "s1", ["prepare", "position", "timeout", "fulfil"])
    rows += lifecycle_messages(spark, "s2", ["prepare", "fulfil", "reject"], offset=10)
    decoded = ingest.decode(messages(spark, rows)).filter("_readable")
    strict = {r["transfer_id"]: r["status"] for r in lifecycle.strict_transfer_lifecycle(decoded).collect()}
    replay = {r["transfer_id"]: r["status"] for r in lifecycle.transfer_lifecycle(decoded).collect()}
    assert strict == {"s1": "TIMEOUT", "s2": "COMMITTED"} and replay == {"s1": "COMMITTED", "s2": "FAILED"}
    div = lifecycle.lifecycle_mode_divergence(decoded).collect()
    assert {r["transfer_id"]: r["event_count"] for r in div} == {"s1": 4, "s2": 3}


def test_results_do_not_depend_on_partitioning(spark):
    rows = []
    for i in range(40):
        rows += lifecycle_messages(spark, f"k{i}", ["prepare", "position", "fulfil"], payer=f"p{i % 4}",
                                   offset=10 * i, start=f"2026-03-0{1 + i % 5} 10:00:00")
    df = messages(spark, rows)
    a = lifecycle.transfer_lifecycle(ingest.decode(df).filter("_readable")).collect()
    b = lifecycle.transfer_lifecycle(ingest.decode(df.repartition(7)).filter("_readable")).collect()
    assert sorted(a) == sorted(b)
