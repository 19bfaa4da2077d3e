"""One job per report or table: ``job(spark, data_dir) -> DataFrame``.

Each job reads the raw tables under ``data_dir`` (Parquet, one folder per
table name) and returns a lazy DataFrame; nothing is collected.  The
parameters are those of the standard month-end run (:data:`MONTH_END`);
call the operators directly for other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import (audit, dimensions, exposure, ingest, journals, ledger, lifecycle, logins, positions,
                                  reconciliation, reports, settlement)
from ledgerflow.plans.base import MONTH_END, Inputs
from ledgerflow.sources.store import computed_once

P = MONTH_END


def _report_filters() -> dict:
    return {"start": P.report_days[0], "end": P.report_days[1], "status": "ALL"}


# Decoding and the transfer lifecycle

def message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.message_ingest(Inputs(spark, data_dir).raw)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.message_rejects(Inputs(spark, data_dir).raw)


def transfer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).transfers


def strict_transfer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.strict_transfer_lifecycle(Inputs(spark, data_dir).decoded_kinds(*ingest.LIFECYCLE_KINDS))


def lifecycle_mode_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.lifecycle_mode_divergence(Inputs(spark, data_dir).decoded_kinds(*ingest.LIFECYCLE_KINDS))


def transfer_state_log(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return journals.transfer_state_log(i.steps, i.decoded_kinds("notification", "admin"))


def notification_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.notification_log(Inputs(spark, data_dir).decoded_kinds("notification"))


def transfer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return journals.transfer_history(i.transfers, journals.transfer_state_log(
        i.steps, i.decoded_kinds("notification", "admin")))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return journals.late_message_report(i.raw, i.closes)


# Positions and limits

def position_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).balances


def position_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return positions.position_journal(i.effects, i.resets)


def position_change_search(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    from ledgerflow.functions.paging import number_rows
    i = Inputs(spark, data_dir)
    j = positions.search_journal(positions.position_journal(i.effects, i.resets), **filters)
    out = number_rows(j, [F.col("created_at").desc(), F.col("topic").desc(), F.col("kafka_partition").desc(),
                          F.col("kafka_offset").desc()], total="total")
    return out.select("row_no", "topic", "kafka_partition", "kafka_offset", "transfer_id", "dfsp_id",
                      "change_type", "amount", "created_at", "total")


def limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.limit_history(Inputs(spark, data_dir).table("limit_changes"))


def apply_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return positions.apply_limits(i.balances, i.table("limit_changes"))


def position_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return positions.position_overview(positions.apply_limits(i.balances, i.table("limit_changes")),
                                       i.table("participants"))


def participant_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return exposure.position_history(i.effects, i.resets, P.as_of[:10])


def cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return exposure.cap_breaches(i.effects, i.resets, i.table("limit_changes"))


# Reconciliation

def reconciliation_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).legs


def backfill_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reconciliation.backfill_legs(i.transfers, i.legs)


def match_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.match_legs(Inputs(spark, data_dir).legs, P.match_day)


def search_legs(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    from ledgerflow.functions.paging import number_rows
    i = Inputs(spark, data_dir)
    joined = reconciliation.search_legs(i.legs, i.transfers, **filters)
    out = number_rows(joined, [F.col("created_at").desc(), F.col("topic").desc(), F.col("kafka_partition").desc(),
                               F.col("kafka_offset").desc(), F.col("transfer_type").desc()], total="total")
    return out.select("row_no", "topic", "kafka_partition", "kafka_offset", "transfer_type", "transfer_id",
                      "dfsp_id", "amount", "currency", "recon_status", "payer_fsp", "payee_fsp",
                      "transfer_status", "created_at", "total")


def recon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.recon_summary(Inputs(spark, data_dir).legs)


def recon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.recon_report(Inputs(spark, data_dir).legs, P.period[0][:10], P.as_of[:10])


def recon_netting_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    recon = reconciliation.recon_report(i.legs, P.period[0][:10], P.as_of[:10])
    return reconciliation.netting_divergence(recon, settlement.net_positions(i.transfers))


# Netting and settlement

def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement.net_positions(Inputs(spark, data_dir).transfers)


def net_positions_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return settlement.net_positions_by_window(i.transfers, i.closes)


def settlement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    events = ingest.lifecycle_events(i.decoded_kinds(*ingest.LIFECYCLE_KINDS)).select(*lifecycle.STEP_INPUT, "received_at")
    closes = i.decoded_kinds("close").select(*ingest.EVENT_COLUMNS, "received_at")
    return settlement.settlement_restatements(computed_once(events, "lifecycle_events"), computed_once(closes, "closes"))


def settlement_window_netting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return settlement.window_netting_check(i.table("settlement_reports"), i.table("ledger_snapshots"),
                                           settlement.net_positions_by_window(i.transfers, i.closes))


def audit_records(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    i = Inputs(spark, data_dir)
    snapshots, outcomes, requests = (i.table(n) for n in ("ledger_snapshots", "movement_outcomes", "deposit_requests"))
    settlements = i.table("settlement_reports")
    return audit.search_audit(audit.audit_records(
        positions.position_journal(i.effects, i.resets), i.legs, settlement.completed_records(settlements, snapshots), settlements,
        settlement.movement_records(settlement.plan_fund_movements(snapshots), outcomes), outcomes, snapshots,
        ledger.validate_deposits(requests, snapshots), requests), **filters)


def window_states(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return settlement.window_states(i.table("window_events"), i.closes)


def list_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return settlement.list_windows(settlement.window_states(i.table("window_events"), i.closes))


def completed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return settlement.completed_records(i.table("settlement_reports"), i.table("ledger_snapshots"))


def completed_report(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return settlement.completed_report(settlement.search_completed(completed_records(spark, data_dir), **filters))


def plan_fund_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement.plan_fund_movements(Inputs(spark, data_dir).table("ledger_snapshots"))


def movement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return settlement.movement_records(settlement.plan_fund_movements(i.table("ledger_snapshots")),
                                       i.table("movement_outcomes"))


def movement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    plan = settlement.plan_fund_movements(i.table("ledger_snapshots"))
    return settlement.movement_summary(plan, settlement.movement_records(plan, i.table("movement_outcomes")))


def finalize_report(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return settlement.finalize_report(settlement.search_movements(movement_records(spark, data_dir), **filters))


# Ledger snapshots and deposits

def ledger_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_positions(Inputs(spark, data_dir).table("ledger_snapshots"))


def ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_accounts(Inputs(spark, data_dir).table("ledger_snapshots"))


def active_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.active_participants(Inputs(spark, data_dir).table("ledger_snapshots"))


def liquidity_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.liquidity_health(Inputs(spark, data_dir).table("ledger_snapshots"))


def validate_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return ledger.validate_deposits(i.table("deposit_requests"), i.table("ledger_snapshots"))


def deposit_report(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return ledger.deposit_report(ledger.search_deposits(validate_deposits(spark, data_dir), **filters))


# Transfer reports and the dashboard

def filter_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_transfers(Inputs(spark, data_dir).transfers, **_report_filters())


def search_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.search_transfers(Inputs(spark, data_dir).transfers, search=P.search_text)


def transfer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transfer_stats(Inputs(spark, data_dir).transfers)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_summary(Inputs(spark, data_dir).transfers, *P.period)


def volume_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_by_currency(Inputs(spark, data_dir).transfers, *P.period)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_activity(Inputs(spark, data_dir).transfers, P.as_of)


def top_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_payers(Inputs(spark, data_dir).transfers)


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_panels(Inputs(spark, data_dir).transfers, *P.period, P.as_of)


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_rows(Inputs(spark, data_dir).transfers, **_report_filters())


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_summary(Inputs(spark, data_dir).transfers, **_report_filters())


def report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_metrics(Inputs(spark, data_dir).transfers, **_report_filters())


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.export_report(Inputs(spark, data_dir).transfers)


def corridor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.corridor_performance(Inputs(spark, data_dir).transfers)


def participant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.participant_stats(i.transfers, i.table("participants"))


def participant_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    limits = positions.apply_limits(i.balances, i.table("limit_changes"))
    return reports.participant_statements(i.transfers, i.table("participants"), limits, P.statement_day)


def approx_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_report_summary(Inputs(spark, data_dir).transfers)


# Notifications

def search_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.search_notifications(notification_log(spark, data_dir))


def notification_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.notification_timeline(notification_log(spark, data_dir))


def notification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.notification_summary(notification_log(spark, data_dir))


def notifications_by_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.notifications_by_recipient(notification_log(spark, data_dir))


def recent_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.recent_notifications(notification_log(spark, data_dir))


def notification_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return journals.notification_gaps(i.steps, i.decoded_kinds("notification"))


# Logins

def enrich_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return logins.enrich_logins(i.table("logins"), i.table("geo_ranges"))


def search_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.search_logins(enrich_logins(spark, data_dir), username=P.login_user_text, ip=P.login_ip_text)


def login_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.login_summary(enrich_logins(spark, data_dir), P.as_of_date)


def daily_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.daily_logins(enrich_logins(spark, data_dir), P.as_of)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.top_users(enrich_logins(spark, data_dir))


def approx_login_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.approx_login_reach(enrich_logins(spark, data_dir))


# Registries

def merge_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return dimensions.merge_participants(i.table("participants"), i.table("participant_changes"))[0]


def merge_initiators(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.merge_initiators(Inputs(spark, data_dir).table("initiator_changes"))[0]


def participant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.participant_directory(merge_participants(spark, data_dir))


def initiator_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.initiator_directory(merge_initiators(spark, data_dir))
