"""The whole consumer against the batch operators, and what an update of stored parts leaves alone.

All messages are made up for the test.
"""
import datetime as dt
import json
import random
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.session import work_dir
from ledgerflow.sources.parts import PartedTables, bucket
from ledgerflow.streaming import consumer
from tests.conftest import envelope, lifecycle_messages, messages, record

UTC = dt.timezone.utc


def _folder(spark, name):
    return f"{work_dir(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def _paths(spark, root, name, parts=None):
    return set(PartedTables(spark, root).folders(name, parts))


def test_small_update_leaves_other_buckets_alone(spark):
    root = _folder(spark, "buckets")
    rows = spark.range(1000).select(F.col("id").cast("string").alias("key"), F.lit(0).alias("value"))
    tables = PartedTables(spark, root)
    tables.upsert("things", rows, ["key"], bucket("key", 16))
    tables.publish(0)
    before = PartedTables(spark, root)
    change = spark.createDataFrame([("7", 1), ("new", 1)], "key string, value int")
    tables = PartedTables(spark, root)
    tables.upsert("things", change, ["key"], bucket("key", 16))
    assert _paths(spark, root, "things") == set(before.folders("things")), "unpublished changes are not seen"
    tables.publish(1)
    touched = {r[0] for r in change.select(bucket("key", 16)).collect()}
    others = [p for p in range(16) if p not in touched]
    assert len(others) >= 14 and _paths(spark, root, "things", others) == set(before.folders("things", others))
    assert not _paths(spark, root, "things", touched) & set(before.folders("things", touched))
    assert {(r.key, r.value) for r in PartedTables(spark, root).read("things").collect()} == {
        (str(i), int(i == 7)) for i in range(1000)} | {("new", 1)}


def test_compact_keeps_rows(spark):
    tables = PartedTables(spark, _folder(spark, "days"))
    for i in range(3):
        tables.add("log", spark.createDataFrame([(i, "2026-03-01"), (i, f"2026-03-0{i + 2}")], "n int, part string"))
    assert len(tables.folders("log", ["2026-03-01"])) == 3
    tables.compact("log", ["2026-03-01"])
    assert len(tables.folders("log", ["2026-03-01"])) == 1
    assert sorted(r.n for r in tables.read("log").collect()) == [0, 0, 1, 1, 2, 2]


@pytest.fixture(scope="module")
def stream(spark):
    """Transfers over five days with late prepares and closes, repeats and unreadable records, in order of arrival."""
    rng = random.Random(11)
    rows = []
    for i in range(60):
        kinds = ["prepare", "position", rng.choice(["fulfil", "reject", "timeout"])]
        rng.random() < 0.3 and kinds.append(rng.choice(["fulfil", "reject", "prepare", "position"]))
        rng.random() < 0.2 and kinds.pop(0)
        start = f"2026-03-0{rng.randrange(1, 6)} {rng.randrange(24):02}:{rng.randrange(60):02}:00"
        rows += lifecycle_messages(spark, f"t{i}", kinds, payer=f"p{i % 3}", payee=f"p{i % 4}", offset=10 * i, start=start,
                                   amount=str(rng.randrange(1, 900)), step_seconds=rng.choice([1, 7200]))
        if i % 4 == 0:
            note = envelope(f"t{i}", {"transferState": "COMMITTED"}, destination="P1", action="commit")
            rows.append(record("notification", note, start, 2000 + i))
    rows += [record("admin", envelope("t3", {}), "2026-03-02 10:00:00", 3000),
             record("notification", "{broken", "2026-03-02 10:00:00", 3001),
             record("notification", envelope(None, {}, envelope_id=None, uri_id=None), "2026-03-02 11:00:00", 3002)]
    rows += [record("close", json.dumps({"settlementWindowId": n}), f"2026-03-0{n} 12:00:00", 4000 + n) for n in range(2, 6)]
    # Some records arrive up to two days late, a close among them.
    late = lambda r: dt.timedelta(days=2) if r[2] == 4003 or rng.random() < 0.2 else dt.timedelta(0)
    return sorted([r[:6] + (r[5] + late(r),) for r in rows], key=lambda r: r[6])


@pytest.fixture(scope="module")
def references(spark):
    at = dt.datetime(2026, 3, 4, 18, tzinfo=UTC)
    events = [(1, 2, "open", None, None, None, at - dt.timedelta(days=3)), (2, 3, "completion", "SETTLED", None, None, at)]
    return (spark.createDataFrame(events, schemas.WINDOW_EVENTS),
            spark.createDataFrame([(77, 3, at, "SETTLED", None)], schemas.SETTLEMENT_REPORTS))
