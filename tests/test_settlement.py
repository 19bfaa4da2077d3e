import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import ingest, lifecycle, reconciliation, settlement
from tests.conftest import lifecycle_messages, messages


def _steps(spark, rows):
    return lifecycle.transfer_steps(ingest.decode(messages(spark, rows)).filter("_readable"))


def test_net_signs_differ_between_netting_and_reconciliation(spark):
    rows = lifecycle_messages(spark, "ab", ["prepare", "position", "fulfil"], amount="100", payer="a", payee="b")
    rows += lifecycle_messages(spark, "ba", ["prepare", "position", "fulfil"], amount="30", payer="b", payee="a",
                               offset=10)
    steps = _steps(spark, rows)
    net = {r["dfsp_id"]: r["net_position"] for r in settlement.net_positions(lifecycle.transfers_from_steps(steps)).collect()}
    legs = reconciliation.reconciliation_legs(steps, spark.createDataFrame([], "event_ts timestamp, settlement_id string"))
    recon = {r["dfsp_id"]: r["net"] for r in reconciliation.recon_report(legs, "2026-03-01", "2026-03-31").collect()}
    assert net == {"A": Decimal(-70), "B": Decimal(70)} and recon == {"A": Decimal(70), "B": Decimal(-70)}


def test_match_legs_marks_all_pending_legs_once(spark):
    d = dt.date(2026, 3, 31)
    rows = [("t", 0, o, tt, "x", "d", Decimal(a), "USD", "PENDING", None, d, None)
            for o, (tt, a) in enumerate([("SEND", 1), ("SEND", 2), ("RECEIVE", 3), ("RECEIVE", 4)])]
    rows.append(("t", 0, 9, "SEND", "y", "d", Decimal(1), "USD", "PENDING", None, d - dt.timedelta(days=1), None))
    legs = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, transfer_type string, "
                                       "transfer_id string, dfsp_id string, amount decimal(18,4), currency string, "
                                       "recon_status string, settlement_id string, settlement_date date, "
                                       "created_at timestamp")
    out = reconciliation.match_legs(legs, "2026-03-31").collect()
    assert len(out) == 5
    assert sorted(r["recon_status"] for r in out if r["transfer_id"] == "x") == ["MATCHED"] * 4
    assert [r["recon_status"] for r in out if r["transfer_id"] == "y"] == ["PENDING"]


def test_backfill_adds_nothing_the_second_time(spark):
    transfers = spark.createDataFrame(
        [("t1", "A", "B", Decimal(5), "USD", "COMMITTED", dt.datetime(2026, 3, 3, 1, 0)),
         ("t2", "A", "B", Decimal(6), "USD", "COMMITTED", dt.datetime(2026, 3, 3, 2, 0)),
         ("t3", "A", "B", Decimal(7), "USD", "FAILED", None)],
        "transfer_id string, payer_fsp string, payee_fsp string, amount decimal(18,4), currency string, "
        "status string, completed_at timestamp")
    legs = spark.createDataFrame([("t2", "SEND")], "transfer_id string, transfer_type string")
    first = reconciliation.backfill_legs(transfers, legs)
    assert sorted((r["transfer_id"], r["transfer_type"]) for r in first.collect()) == [("t1", "RECEIVE"), ("t1", "SEND")]
    again = reconciliation.backfill_legs(transfers, legs.unionByName(first.select("transfer_id", "transfer_type")))
    assert again.count() == 0
    counts = reconciliation.backfill_counts(first).collect()[0]
    assert (counts["transfers_created"], counts["legs_created"]) == (1, 2)


def _snapshots(spark, bodies):
    rows = [(i, 1, name, dt.datetime(2026, 3, 2, 0, 0, i), json.dumps(body) if not isinstance(body, str) else body)
            for i, (name, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.LEDGER_SNAPSHOTS)


def test_fund_movements_expand_into_steps(spark):
    def body(name, pos, settle_currency="BDT"):
        return {"name": name, "isActive": 1, "positions": [{"currency": "BDT", "value": pos}],
                "accounts": [{"id": 2, "ledgerAccountType": "POSITION", "currency": "BDT", "value": pos},
                             {"id": 3, "ledgerAccountType": "SETTLEMENT", "currency": settle_currency, "value": 9}]}
    snaps = _snapshots(spark, [("cr", body("cr", 50)), ("db", body("db", -40)), ("zero", body("zero", 0)),
                               ("nos", body("nos", 5, "USD")), ("err", "{\"errorInformation\": {}}")])
    plan = {r["participant"]: r for r in settlement.plan_fund_movements(snaps).collect()}
    assert {k: (v["outcome"], v["reason"]) for k, v in plan.items()} == {
        "cr": ("credit", None), "db": ("debit", None), "zero": ("skipped", None),
        "nos": ("failed", "no_settlement_account"), "err": ("failed", "position_unavailable")}
    outcomes = spark.createDataFrame(
        [(1, "cr", "recordFundsIn", True, Decimal(1), None, dt.datetime(2026, 3, 2)),
         (1, "db", "recordFundsOutPrepareReserve", True, Decimal(2), None, dt.datetime(2026, 3, 2)),
         (1, "db", "recordFundsOutCommit", False, None, "boom", dt.datetime(2026, 3, 2)),
         (1, "db", "recordFundsOutAbort", True, Decimal(3), None, dt.datetime(2026, 3, 2))], schemas.MOVEMENT_OUTCOMES)
    plan_df = settlement.plan_fund_movements(snaps)
    recs = settlement.movement_records(plan_df, outcomes).orderBy("dfsp_name", "step").collect()
    got = [(r["dfsp_name"], r["step"], r["action"], r["status"]) for r in recs]
    assert got == [("cr", 1, "recordFundsIn", "ok"),
                   ("db", 1, "recordFundsOutPrepareReserve", "prepare"), ("db", 2, "recordFundsOutAbort", "abort"),
                   ("db", 3, "recordFundsOutCommit", "failed"),
                   ("err", 1, "recordFundsIn", "failed"), ("nos", 1, "recordFundsIn", "failed")]
    summary = settlement.movement_summary(plan_df, settlement.movement_records(plan_df, outcomes)).collect()[0]
    assert (summary["total"], summary["skipped"], summary["failed"], summary["succeeded"]) == (5, 1, 3, 1)
    report = settlement.finalize_report(settlement.movement_records(plan_df, outcomes)).collect()[0]
    assert report["total_credit"] == Decimal(50) and report["total_debit"] == Decimal(0)


def test_window_states_fold(spark):
    t = lambda h: dt.datetime(2026, 3, 2, h)
    we = spark.createDataFrame([
        (1, 10, "open", None, None, None, t(0)), (2, 10, "manual_close", None, None, None, t(1)),
        (3, 10, "completion", "SETTLED", None, None, t(3)),
        (4, 11, "manual_close", None, None, None, t(1)), (5, 11, "completion", "SETTLED", None, None, t(2)),
        (6, 12, "sync", None, t(0), None, t(1)), (7, 13, "open", None, None, None, t(0)),
        (8, 13, "completion", "ABORTED", None, None, t(4))], schemas.WINDOW_EVENTS)
    closes = spark.createDataFrame([(10, t(2), "c", 0, 1), (14, t(5), "c", 0, 2)],
                                   "window_id bigint, event_ts timestamp, topic string, kafka_partition int, kafka_offset bigint")
    out = {r["window_id"]: r for r in settlement.window_states(we, closes).collect()}
    assert set(out) == {10, 12, 13, 14}
    assert (out[10]["status"], out[10]["closed_at"], out[10]["settled_at"]) == ("SETTLED", t(2), t(3))
    assert (out[12]["status"], out[12]["opened_at"], out[12]["closed_at"]) == ("OPEN", t(0), None)
    assert (out[13]["status"], out[13]["closed_at"]) == ("CLOSED", t(4))
    assert (out[14]["status"], out[14]["opened_at"]) == ("CLOSED", None)


def test_fund_movements_follow_the_latest_snapshot(spark):
    def body(value, active=1):
        return {"isActive": active, "positions": {"currency": "BDT", "value": value},
                "accounts": [{"id": 9, "ledgerAccountType": "SETTLEMENT", "currency": "BDT"}]}
    snaps = _snapshots(spark, [("a", body(5)), ("b", body(3)), ("a", body(-8)), ("b", body(3, active=0))])
    plan = settlement.plan_fund_movements(snaps).collect()
    assert [(r.participant, r.outcome, r.amount) for r in plan] == [("a", "debit", 8)]
