"""Audit extracts against their five sources, and reported against computed nets."""
import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import audit, settlement
from ledgerflow.plans import jobs, records
from ledgerflow.session import work_dir
from ledgerflow.sources import store


def test_extract_has_every_record_of_its_sources(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    root = store.new_run_folder(work_dir(spark), "audit-test")
    found = records.participant_audit_extract(spark, data, root, days=("2026-01-01", "2026-12-31"))
    sources = {"position": (jobs.position_journal, "dfsp_id", "amount"), "leg": (jobs.reconciliation_legs, "dfsp_id", "amount"),
               "settlement": (jobs.completed_records, "dfsp_name", "net_amount"),
               "movement": (jobs.movement_records, "dfsp_name", "amount"), "deposit": (jobs.validate_deposits, "dfsp_id", "amount")}
    totals = Counter()
    for r in spark.read.parquet(f"{root}/audit/totals").collect():
        totals[r.source, "rows"] += r.records
        totals[r.source, "amount"] += r.amount
    for source, (job, who, amount) in sources.items():
        rows = job(spark, data).filter(F.col(who).isNotNull())
        rows = rows.filter("status = 'accepted'") if source == "deposit" else rows
        n, total = rows.agg(F.count("*"), F.sum(amount)).first()
        assert n and (totals[source, "rows"], totals[source, "amount"]) == (n, total or 0), source
    assert found.filter("recorded_at IS NULL OR dfsp_id <> upper(dfsp_id)").isEmpty()
    # One folder for each participant.
    names = {n for n in store.children(spark, f"{root}/audit/extracts") if n.startswith("dfsp_id=")}
    assert len(names) == found.select("dfsp_id").distinct().count()


def test_search(spark):
    rows = [("A", "leg", "t1", "SEND", None, "USD", dt.datetime(2026, 3, day, 23, 59), "t1", day, "PENDING") for day in (1, 2, 3)]
    table = spark.createDataFrame(rows, "dfsp_id string, source string, reference string, detail string, amount decimal(18,4), "
                                        "currency string, recorded_at timestamp, transfer_id string, window_id long, status string")
    count = lambda **filters: audit.search_audit(table, **filters).count()
    assert count() == 3 and count(first_day="2026-03-02") == 2 and count(last_day="2026-03-02", dfsp_id="a") == 2
    assert count(window_id=3, status="PENDING", transfer_id="t1") == 1 and count(status="MATCHED") == 0


def test_latest_report_is_compared_with_computed_nets(spark):
    at = lambda day: dt.datetime(2026, 3, day)
    entry = lambda i, amount: (i, [(i, (Decimal(amount), "usd"))])
    reports = spark.createDataFrame([(1, 7, at(2), "SETTLED", [entry(1, 99)]), (2, 7, at(3), "SETTLED", [entry(1, 5), entry(2, -5)]),
                                     (3, 8, at(3), "SETTLED", [entry(1, 4)])], schemas.SETTLEMENT_REPORTS)
    nets = [(7, "PARTICIPANT_1", "USD", 5), (7, "PARTICIPANT_2", "USD", -7), (7, "P3", "USD", 2), (9, "P3", "EUR", 1), (None, "P3", "EUR", 1)]
    nets = spark.createDataFrame([(w, d, c, Decimal(n)) for w, d, c, n in nets],
                                 "window_id long, dfsp_id string, currency string, net_position decimal(28,4)")
    found = settlement.window_netting_check(reports, spark.createDataFrame([], schemas.LEDGER_SNAPSHOTS), nets)
    assert {tuple(r) for r in found.collect()} == {
        (7, "USD", 3, 2, 5, 7, 2, False), (8, "USD", 1, 1, 4, 0, 4, False), (9, "EUR", 1, 1, 0, 1, 1, False)}
