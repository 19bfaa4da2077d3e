"""Stored transfers carried on with later events. All messages are made up for the test."""
import itertools

from pyspark.sql import functions as F

from ledgerflow.operators import ingest, lifecycle
from ledgerflow.plans import jobs
from ledgerflow.session import work_dir
from ledgerflow.sources import store
from tests.conftest import lifecycle_messages, messages

KINDS = ["prepare", "position", "fulfil", "reject", "timeout"]
EARLY, LATE = "2026-03-05 10:00:00", "2026-03-06 10:00:00"


def _stored(spark, rows, name="takeover"):
    folder = store.new_run_folder(work_dir(spark), name)
    lifecycle.transfer_lifecycle(ingest.decode(messages(spark, rows)).filter("_readable")).write.parquet(
        f"{folder}/transfers.parquet")
    return folder, spark.read.parquet(f"{folder}/transfers.parquet")


def test_continuing_equals_one_replay_when_events_come_in_order(spark):
    old, new = [], []
    for n, (first, second) in enumerate(itertools.product(
            [["prepare"], ["prepare", "position"], ["prepare", "fulfil"], ["prepare", "reject", "fulfil"],
             ["prepare", "fulfil", "reject"], ["prepare", "timeout"], ["prepare", "fulfil", "prepare", "position"],
             ["prepare", "reject", "prepare", "timeout"], ["position"], []],
            [[], *[[k] for k in KINDS], ["prepare", "position"], ["position", "timeout"], ["reject", "fulfil"]])):
        old += lifecycle_messages(spark, f"t{n}", first, offset=100 * n, start=EARLY)
        new += lifecycle_messages(spark, f"t{n}", second, offset=100 * n + 50, start=LATE, amount="7", payer="other")
    stored = _stored(spark, old)[1]
    later = ingest.decode(messages(spark, new + new[:5])).filter("_readable")
    found = {r.transfer_id: r for r in lifecycle.continue_transfers(stored, later).collect()}
    whole = lifecycle.transfer_lifecycle(ingest.decode(messages(spark, old + new)).filter("_readable")).drop("updated_at")
    known = {r.transfer_id for r in stored.select("transfer_id").collect()}
    expected = {r.transfer_id: r for r in whole.collect()}
    # An event before the first prepare does nothing in either case.
    assert found.keys() == expected.keys()
    for i, r in found.items():
        assert tuple(r)[:-1] == tuple(expected[i]) and r.stored == (i in known), i


def test_later_events_apply_after_the_stored_state(spark):
    """The new events are a day older than the stored ones."""
    stored = _stored(spark, lifecycle_messages(spark, "a", ["prepare", "fulfil"], start=LATE)
                     + lifecycle_messages(spark, "b", ["prepare"], start=LATE, offset=50))[1]
    stored = stored.withColumn("completed_at", F.lit(None).cast("timestamp"))
    new = (lifecycle_messages(spark, "a", ["reject"], start=EARLY, offset=100)
           + lifecycle_messages(spark, "b", ["position"], start=EARLY, offset=200)
           + lifecycle_messages(spark, "c", ["position", "fulfil"], start=EARLY, offset=300))
    found = {r.transfer_id: r for r in lifecycle.continue_transfers(
        stored, ingest.decode(messages(spark, new)).filter("_readable")).collect()}
    assert {i: r.status for i, r in found.items()} == {"a": "FAILED", "b": "RESERVED"}
    assert found["a"].completed_at is None and found["a"].created_at == stored.filter("transfer_id = 'a'").first().created_at


def test_reports_run_on_a_stored_table(spark):
    """No messages are needed."""
    folder, _ = _stored(spark, lifecycle_messages(spark, "a", ["prepare", "fulfil"]), "reports")
    assert [tuple(r) for r in jobs.net_positions(spark, folder).select("dfsp_id", "net_position").orderBy("dfsp_id").collect()] == [
        ("DFSPA", -100), ("DFSPB", 100)]
