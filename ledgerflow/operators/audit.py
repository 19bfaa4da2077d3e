"""Everything recorded about participants, in one form: position changes, legs, settlements, movements and deposits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.filters import all_of, equal, same_text
from ledgerflow.functions.timefn import seconds

AUDIT_COLUMNS = ["dfsp_id", "source", "reference", "detail", "amount", "currency", "recorded_at"]
#: What records can be filtered by beside their own columns.
FILTER_COLUMNS = ["transfer_id", "window_id", "status"]


def _records(rows: DataFrame, source: str, dfsp_id: str, reference: str, amount: str, recorded_at: str,
             detail: str | None = None, transfer_id: str | None = None, window_id: str | None = None,
             status: str | None = None) -> DataFrame:
    text = lambda name: F.lit(None).cast("string") if name is None else F.col(name).cast("string")
    return rows.select(
        F.upper(dfsp_id).alias("dfsp_id"), F.lit(source).alias("source"), text(reference).alias("reference"),
        text(detail).alias("detail"), F.col(amount).cast("decimal(18,4)").alias("amount"), F.upper("currency").alias("currency"),
        seconds(F.col(recorded_at)).alias("recorded_at"), text(transfer_id).alias("transfer_id"),
        text(window_id).cast("long").alias("window_id"), text(status).alias("status")).filter(F.col("dfsp_id").isNotNull())


def audit_records(changes: DataFrame, legs: DataFrame, completed: DataFrame, settlements: DataFrame, movements: DataFrame,
                  outcomes: DataFrame, snapshots: DataFrame, deposits: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per record about a participant, repeats kept, with the columns to filter by.

    A fund movement was recorded when the ledger answered its step, or, without
    an answer, when the snapshot was taken that it was planned from.  Of deposits
    the accepted ones count.  Participant ids and currencies are upper-cased, and
    records without a participant are left out.
    """
    completed = completed.join(settlements.select("settlement_id", "created_at"), "settlement_id")
    answered = outcomes.groupBy("window_id", "dfsp_name", "action").agg(F.max("recorded_at").alias("_answered"))
    taken = snapshots.groupBy("window_id", F.col("participant").alias("dfsp_name")).agg(F.max("taken_at").alias("_taken"))
    movements = (movements.join(answered, ["window_id", "dfsp_name", "action"], "left")
                 .join(taken, ["window_id", "dfsp_name"], "left").withColumn("_at", F.coalesce("_answered", "_taken")))
    deposits = deposits.filter(F.col("status") == "accepted").join(requests.select("request_id", "requested_at"), "request_id")
    parts = [
        _records(changes, "position", "dfsp_id", "transfer_id", "amount", "created_at", "change_type", "transfer_id"),
        _records(legs, "leg", "dfsp_id", "transfer_id", "amount", "created_at", "transfer_type", "transfer_id",
                 status="recon_status"),
        _records(completed, "settlement", "dfsp_name", "settlement_id", "net_amount", "created_at", window_id="window_id"),
        _records(movements, "movement", "dfsp_name", "window_id", "amount", "_at", "action", window_id="window_id",
                 status="status"),
        _records(deposits, "deposit", "dfsp_id", "request_id", "amount", "requested_at", status="status")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def search_audit(records: DataFrame, dfsp_id: str | None = None, transfer_id: str | None = None,
                 window_id: int | None = None, status: str | None = None, first_day=None, last_day=None) -> DataFrame:
    """Records of a participant (case ignored), transfer, window or status, and of UTC days, both ends inclusive."""
    day = F.to_date("recorded_at")
    return records.filter(all_of(
        same_text("dfsp_id", dfsp_id), equal("transfer_id", transfer_id), equal("window_id", window_id),
        equal("status", status), None if first_day is None else day >= F.lit(first_day).cast("date"),
        None if last_day is None else day <= F.lit(last_day).cast("date")))


def audit_totals(records: DataFrame) -> DataFrame:
    """Number of records and sum of their amounts per source and currency."""
    return records.groupBy("source", "currency").agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,4)").alias("amount"))
