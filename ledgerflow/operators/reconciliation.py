"""Reconciliation legs: SEND and RECEIVE records of committed transfers and their matching.

Every fulfil of an existing transfer adds a SEND leg for the payer and a
RECEIVE leg for the payee.  At each window close, and at each settled
completion, every pending pair created before it is marked MATCHED with
that window's (or settlement's) id.  Legs come in pairs, so a leg is matched
by the first such event after it; finding it is a forward as-of lookup.
Amounts are never compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.asof import asof_lookup
from ledgerflow.functions.filters import all_of, between, equal, same_text
from ledgerflow.functions.timefn import seconds
from ledgerflow.operators import ingest

LEG_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "transfer_type", "transfer_id", "dfsp_id",
               "amount", "currency", "recon_status", "settlement_id", "settlement_date", "created_at"]


def match_events(closes: DataFrame, window_events: DataFrame, settlement_reports: DataFrame) -> DataFrame:
    """Times at which pending legs match, with the settlement id they receive."""
    by_close = closes.select("event_ts", F.col("window_id").cast("string").alias("settlement_id"))
    settlement = (settlement_reports.groupBy("window_id")
                  .agg(F.max_by("settlement_id", F.struct("created_at", "settlement_id")).alias("_sid")))
    done = (window_events.filter((F.col("kind") == "completion") & (F.col("state") == "SETTLED"))
            .join(settlement, "window_id", "left")
            .select("event_ts", F.col("_sid").cast("string").alias("settlement_id")))
    return by_close.unionByName(done)


def new_legs(steps: DataFrame) -> DataFrame:
    """Two pending legs per fulfil of an existing transfer, from its stored values."""
    fulfils = steps.filter((F.col("event_kind") == "fulfil") & F.col("existed"))
    leg = lambda kind, who: F.struct(F.lit(kind).alias("transfer_type"), F.col(who).alias("dfsp_id"))
    return (fulfils.select(*ingest.RECORD_KEY, "event_ts", "transfer_id",
                           F.col("s_amount").alias("amount"), F.col("s_currency").alias("currency"),
                           F.inline(F.array(leg("SEND", "s_payer"), leg("RECEIVE", "s_payee"))))
            .withColumn("settlement_date", F.to_date("event_ts"))
            .withColumn("created_at", seconds(F.col("event_ts"))))


def reconciliation_legs(steps: DataFrame, matches: DataFrame) -> DataFrame:
    """All legs with the status and settlement id they carry after every match event."""
    return matched_legs(new_legs(steps), matches)


def matched_legs(legs: DataFrame, matches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The legs of :func:`new_legs` after every match event; ``keep`` names more of their columns that stay."""
    found = asof_lookup(legs, "event_ts", matches.withColumnRenamed("event_ts", "match_ts"),
                        "match_ts", ["settlement_id"], forward="_match", tie_breaker=["settlement_id"])
    matched = F.col("_match").isNotNull()
    return found.select(
        *ingest.RECORD_KEY, "transfer_type", "transfer_id", "dfsp_id", "amount", "currency",
        F.when(matched, "MATCHED").otherwise("PENDING").alias("recon_status"),
        F.col("_match.settlement_id").alias("settlement_id"),
        "settlement_date", "created_at", *keep)


def match_legs(legs: DataFrame, on_date) -> DataFrame:
    """Match the pending legs of transfers whose pending SEND falls on ``on_date``.

    A transfer qualifies with a PENDING SEND dated ``on_date`` and a PENDING
    RECEIVE of any date; then all its pending legs become MATCHED.  Flags
    over a window per transfer replace a self-join, so repeated legs never
    multiply rows.
    """
    per = Window.partitionBy("transfer_id")
    pending = F.col("recon_status") == "PENDING"
    send_today = pending & (F.col("transfer_type") == "SEND") & (F.col("settlement_date") == F.lit(on_date).cast("date"))
    receive = pending & (F.col("transfer_type") == "RECEIVE")
    flagged = (legs.withColumn("_s", F.max(send_today.cast("int")).over(per))
               .withColumn("_r", F.max(receive.cast("int")).over(per)))
    hit = (F.col("transfer_id").isNotNull() & (F.col("_s") == 1) & (F.col("_r") == 1) & pending
           & F.col("transfer_type").isin("SEND", "RECEIVE"))
    return flagged.withColumn("recon_status", F.when(hit, "MATCHED").otherwise(F.col("recon_status"))).select(*LEG_COLUMNS)


def backfill_legs(transfers: DataFrame, legs: DataFrame) -> DataFrame:
    """Both legs for committed transfers (with a completion time) that have no leg at all."""
    committed = transfers.filter((F.col("status") == "COMMITTED") & F.col("completed_at").isNotNull())
    missing = committed.join(legs.select("transfer_id").distinct(), "transfer_id", "left_anti")
    leg = lambda kind, who: F.struct(F.lit(kind).alias("transfer_type"), F.col(who).alias("dfsp_id"))
    return missing.select(
        "transfer_id", F.inline(F.array(leg("SEND", "payer_fsp"), leg("RECEIVE", "payee_fsp"))),
        "amount", "currency", F.lit("PENDING").alias("recon_status"),
        F.to_date("completed_at").alias("settlement_date")).select(
        "transfer_id", "transfer_type", "dfsp_id", "amount", "currency", "recon_status", "settlement_date")


def backfill_counts(new: DataFrame) -> DataFrame:
    return new.agg(F.count_distinct("transfer_id").cast("bigint").alias("transfers_created"),
                   F.count(F.lit(1)).cast("bigint").alias("legs_created"))


def recon_summary(legs: DataFrame) -> DataFrame:
    st = F.col("recon_status")
    return legs.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(st == "MATCHED").cast("bigint").alias("matched"),
        F.count_if(st == "UNMATCHED").cast("bigint").alias("unmatched"),
        F.count_if(st == "PENDING").cast("bigint").alias("pending"),
        F.count_if(st == "DISPUTED").cast("bigint").alias("disputed"))


def recon_report(legs: DataFrame, start, end) -> DataFrame:
    """Per participant and currency: sent, received, net = sent - received, and counts."""
    rng = legs.filter((F.col("settlement_date") >= F.lit(start).cast("date"))
                      & (F.col("settlement_date") <= F.lit(end).cast("date")))
    zero = F.lit(0).cast("decimal(28,4)")
    sent = F.coalesce(F.sum(F.when(F.col("transfer_type") == "SEND", F.col("amount"))), zero)
    recv = F.coalesce(F.sum(F.when(F.col("transfer_type") == "RECEIVE", F.col("amount"))), zero)
    out = rng.groupBy("dfsp_id", "currency").agg(
        sent.cast("decimal(28,4)").alias("total_sent"), recv.cast("decimal(28,4)").alias("total_received"),
        F.count_if(F.col("recon_status") == "MATCHED").cast("bigint").alias("matched"),
        F.count_if(F.col("recon_status") == "UNMATCHED").cast("bigint").alias("unmatched"),
        F.count(F.lit(1)).cast("bigint").alias("total"))
    return out.select("dfsp_id", "currency", "total_sent", "total_received",
                      (F.col("total_sent") - F.col("total_received")).cast("decimal(28,4)").alias("net"),
                      "matched", "unmatched", "total")


def search_legs(legs: DataFrame, transfers: DataFrame, dfsp_id: str | None = None, status: str | None = None,
                start=None, end=None) -> DataFrame:
    """Legs with the transfer's payer, payee and status (left join on the unique id).

    Optional filters: the leg's participant (case ignored), its reconciliation
    status, and a range of creation times, both ends inclusive.
    """
    legs = legs.filter(all_of(same_text("dfsp_id", dfsp_id), equal("recon_status", status),
                              *between("created_at", start, end)))
    t = transfers.select("transfer_id", "payer_fsp", "payee_fsp", F.col("status").alias("transfer_status"))
    return legs.join(t, "transfer_id", "left")


def netting_divergence(recon: DataFrame, net: DataFrame) -> DataFrame:
    """Keys where the reconciliation net (sent - received) and the netting net disagree."""
    zero = F.lit(0).cast("decimal(28,4)")
    r = recon.filter(F.col("dfsp_id").isNotNull() & F.col("currency").isNotNull()).select(
        "dfsp_id", "currency", F.col("net").alias("recon_net"))
    n = net.filter(F.col("dfsp_id").isNotNull() & F.col("currency").isNotNull()).select(
        "dfsp_id", "currency", F.col("net_position").alias("netting_net"))
    both = r.join(n, ["dfsp_id", "currency"], "full").select(
        "dfsp_id", "currency", F.coalesce("recon_net", zero).cast("decimal(28,4)").alias("recon_net"),
        F.coalesce("netting_net", zero).cast("decimal(28,4)").alias("netting_net"))
    return (both.withColumn("difference", (F.col("recon_net") + F.col("netting_net")).cast("decimal(28,4)"))
            .filter(F.col("difference") != 0))
