"""Netting, settlement windows, settlement records and fund movements.

Multilateral netting turns each committed transfer into two rows (the
payer's outflow and the payee's inflow) and sums them per participant and
currency in one aggregation with map-side partial sums.  Settlement
windows fold operator and service events into one row per window.  Fund
movements are planned from ledger snapshots and expanded into the stored
finalize records with the outcomes the ledger reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.asof import asof_lookup
from ledgerflow.functions.filters import all_of, equal, holds_text
from ledgerflow.functions.timefn import parse_iso, seconds
from ledgerflow.operators import ingest, ledger, lifecycle


def _zero():
    return F.lit(0).cast("decimal(28,4)")


def _sides(committed: DataFrame, extra: list[str]) -> DataFrame:
    side = lambda who, sent, recv: F.struct(F.col(who).alias("dfsp_id"), sent.alias("_sent"), recv.alias("_recv"))
    amt = F.col("amount").cast("decimal(28,4)")
    return committed.select(*extra, "currency", F.inline(F.array(
        side("payer_fsp", amt, _zero()), side("payee_fsp", _zero(), amt))))


def _committed(transfers: DataFrame, currency=None, completed_on=None) -> DataFrame:
    c = transfers.filter((F.col("status") == "COMMITTED") & F.col("payer_fsp").isNotNull()
                         & F.col("payee_fsp").isNotNull() & F.col("amount").isNotNull()
                         & F.col("currency").isNotNull())
    if currency:
        c = c.filter(F.col("currency") == currency)
    if completed_on:
        c = c.filter(F.to_date("completed_at") == F.lit(completed_on).cast("date"))
    return c


def _net(sides: DataFrame, keys: list[str]) -> DataFrame:
    out = sides.groupBy(*keys).agg(F.sum("_sent").alias("total_sent"), F.sum("_recv").alias("total_received"))
    return out.select(*keys, F.col("total_sent").cast("decimal(28,4)"),
                      F.col("total_received").cast("decimal(28,4)"),
                      (F.col("total_received") - F.col("total_sent")).cast("decimal(28,4)").alias("net_position"))


def net_positions(transfers: DataFrame, currency: str | None = None, completed_on=None) -> DataFrame:
    """Sent, received and net (received - sent) per participant and currency."""
    sides = _sides(_committed(transfers, currency, completed_on), [])
    return _net(sides, ["dfsp_id", "currency"])


def with_window(rows: DataFrame, closes: DataFrame) -> DataFrame:
    """Add the window that ``completed_at`` falls in: that of the first close after it."""
    tagged = asof_lookup(rows, "completed_at", closes.select(F.col("event_ts").alias("close_ts"), "window_id"),
                         "close_ts", ["window_id"], forward="_close", tie_breaker=["window_id"])
    return tagged.withColumn("window_id", F.col("_close.window_id")).drop("_close")


def net_positions_by_window(transfers: DataFrame, closes: DataFrame) -> DataFrame:
    """Net positions per settlement window: the first close after the completion time."""
    return _net(_sides(with_window(_committed(transfers), closes), ["window_id"]), ["window_id", "dfsp_id", "currency"])


def settlement_restatements(events: DataFrame, closes: DataFrame) -> DataFrame:
    """Settled net positions that messages changed after their window had closed.

    ``events`` are decoded lifecycle records and ``closes`` decoded close
    records, both with ``received_at``.  The position at close follows from the
    records received no later than the window's first close; transfers belong to
    windows by all closes.  Only transfers with a later record can differ, so only
    they are replayed a second time, once for each window that a fulfil of theirs
    may have put them in.
    """
    key = ["window_id", "dfsp_id", "currency"]
    events = ingest.lifecycle_events(events).select(*lifecycle.STEP_INPUT, "received_at")
    known = closes.filter(F.col("window_id").isNotNull()).groupBy("window_id").agg(
        F.min(F.struct("event_ts", "received_at"))["received_at"].alias("known_at"))
    closes = ingest.distinct_records(ingest.close_events(closes))
    now = with_window(_committed(lifecycle.transfer_lifecycle(events)), closes).filter(F.col("window_id").isNotNull())

    fulfils = events.filter(F.col("event_kind") == "fulfil").select(
        "transfer_id", seconds(F.coalesce(parse_iso(F.col("completed_timestamp")), F.col("event_ts"))).alias("completed_at"))
    last = events.groupBy("transfer_id").agg(F.max("received_at").alias("last"))
    late = (with_window(fulfils.distinct(), closes).select("transfer_id", "window_id").distinct().join(known, "window_id")
            .join(last, "transfer_id").filter(F.col("last") > F.col("known_at")).drop("last"))
    # A transfer takes part once for each window, under an id of its own.
    then = events.join(late.withColumnRenamed("window_id", "_window"), "transfer_id").filter("received_at <= known_at")
    own = F.concat_ws(" ", "_window", "transfer_id")
    then = lifecycle.transfer_lifecycle(then.withColumn("transfer_id", own))
    then = with_window(_committed(then), closes).filter(
        F.col("window_id").cast("string") == F.substring_index("transfer_id", " ", 1))
    changed = _sides(now.join(late, ["transfer_id", "window_id"], "left_semi"), ["window_id"]).select(
        *key, (F.col("_recv") - F.col("_sent")).alias("_change")).unionByName(
        _sides(then, ["window_id"]).select(*key, (F.col("_sent") - F.col("_recv")).alias("_change")))
    changed = changed.groupBy(*key).agg(F.sum("_change").cast("decimal(28,4)").alias("adjustment")).filter("adjustment <> 0")
    net = F.coalesce("net_position", _zero())
    return changed.join(_net(_sides(now, ["window_id"]), key), key, "left").select(
        *key, (net - F.col("adjustment")).cast("decimal(28,4)").alias("net_at_close"),
        net.cast("decimal(28,4)").alias("net_now"), "adjustment")


def window_states(window_events: DataFrame, closes: DataFrame) -> DataFrame:
    """One current row per settlement window from opens, syncs, closes and completions.

    Events apply in event_ts order (ties by event_id, closes last).  Open,
    sync and close create a missing window; a manual close applies only to
    an OPEN window; a completion applies only to an existing one.
    """
    we = window_events.select("window_id", "kind", "state", "created_date", "changed_date", "event_ts",
                              F.lit(0).alias("_src"), "event_id")
    cl = closes.filter(F.col("window_id").isNotNull()).select(
        "window_id", F.lit("close").alias("kind"), F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("timestamp").alias("created_date"), F.lit(None).cast("timestamp").alias("changed_date"),
        "event_ts", F.lit(1).alias("_src"), F.col("kafka_offset").alias("event_id"))
    ev = we.unionByName(cl)
    w = Window.partitionBy("window_id").orderBy("event_ts", "_src", "event_id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kind = F.col("kind")
    creates = kind.isin("open", "sync", "close")
    ev = ev.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_exists", F.count(F.when(creates, 1)).over(run) > 0)
    settled = (kind == "completion") & (F.col("state") == "SETTLED")
    set_status = (F.when(kind == "open", "OPEN").when(kind == "sync", F.coalesce("state", F.lit("OPEN")))
                  .when(kind == "close", "CLOSED")
                  .when(kind == "completion", F.when(settled, "SETTLED").otherwise("CLOSED")))
    is_setter = F.col("_exists") & kind.isin("open", "sync", "close", "completion")
    ev = (ev.withColumn("_setter", F.last(F.when(is_setter, F.struct(F.col("_rn").alias("rn"),
                                                                      set_status.alias("status"))), True).over(run))
            .withColumn("_prev_mc", F.max(F.when(kind == "manual_close", F.col("_rn"))).over(
                w.rowsBetween(Window.unboundedPreceding, -1))))
    applied_mc = ((kind == "manual_close") & F.col("_exists") & (F.col("_setter.status") == "OPEN")
                  & (F.col("_prev_mc").isNull() | (F.col("_prev_mc") < F.col("_setter.rn"))))
    closes_at = (F.when(F.col("_exists") & (kind == "sync"), F.struct(seconds(F.col("changed_date")).alias("v")))
                 .when(F.col("_exists") & (kind == "close"), F.struct(seconds(F.col("event_ts")).alias("v")))
                 .when(F.col("_exists") & (kind == "completion") & ~settled,
                       F.struct(seconds(F.col("event_ts")).alias("v")))
                 .when(applied_mc, F.struct(seconds(F.col("event_ts")).alias("v"))))
    ev = (ev.withColumn("_applied_mc", applied_mc)
            .withColumn("_closed_at", F.last(closes_at, True).over(run))
            .withColumn("_last_mc", F.max(F.when(F.col("_applied_mc"), F.col("_rn"))).over(run))
            .withColumn("_settled_at", F.last(F.when(F.col("_exists") & settled, seconds(F.col("event_ts"))), True).over(run))
            .withColumn("_creator", F.first(F.when(creates, F.struct(
                F.when(kind == "open", seconds(F.col("event_ts"))).when(kind == "sync", seconds(F.col("created_date")))
                .alias("opened_at"), seconds(F.col("event_ts")).alias("created_at"))), True).over(run))
            .withColumn("_is_last", F.lead("_rn").over(w).isNull()))
    status = F.when(F.col("_last_mc") > F.col("_setter.rn"), "CLOSED").otherwise(F.col("_setter.status"))
    return ev.filter(F.col("_is_last") & F.col("_exists")).select(
        "window_id", status.alias("status"), F.col("_creator.opened_at").alias("opened_at"),
        F.col("_closed_at.v").alias("closed_at"), F.col("_settled_at").alias("settled_at"),
        F.col("_creator.created_at").alias("created_at"))


def list_windows(windows: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most recently created windows, with the count of open windows on each row."""
    open_count = windows.agg(F.count_if(F.col("status") == "OPEN").cast("bigint").alias("open_count"))
    latest = windows.orderBy(F.col("created_at").desc(), F.col("window_id").desc()).limit(k)
    return _attach(latest, open_count)


def _attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    from ledgerflow.functions.paging import attach
    return attach(df, one_row)


def completed_records(settlements: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One record per participant entry of each settlement report.

    The first account gives the net amount (0 if missing) and currency
    ('BDT' if missing); the account's owner in the participants' latest
    snapshots gives the name, else ``participant_<id>``; the position before
    settlement is the first position of that participant's latest snapshot
    at or before the report that has positions, else the net amount.
    """
    entries = settlements.select("settlement_id", "window_id", "created_at",
                                 F.posexplode("participants").alias("ordinal", "_p"))
    first_acc = F.try_element_at(F.col("_p.accounts"), F.lit(1))
    entries = entries.select(
        "settlement_id", F.col("ordinal").cast("int"), "window_id", "created_at",
        F.col("_p.id").alias("participant_id"), first_acc["id"].alias("_account_id"),
        F.coalesce(first_acc["netSettlementAmount"]["amount"], F.lit(0).cast("decimal(18,4)")).alias("net_amount"),
        F.coalesce(first_acc["netSettlementAmount"]["currency"], F.lit("BDT")).alias("currency"))
    latest = Window.partitionBy("participant").orderBy(F.col("taken_at").desc(), F.col("snapshot_id").desc())
    newest = (snapshots.filter(~F.col("participant").isin(*ledger.HUB_NAMES))
              .withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1).drop("_rn"))
    owners = (ledger.ledger_accounts(newest).filter(F.col("account_id").isNotNull())
              .groupBy("account_id").agg(F.min("participant").alias("_owner")))
    named = entries.join(owners, entries["_account_id"] == owners["account_id"], "left").drop("account_id")
    named = named.withColumn("dfsp_name", F.coalesce(F.col("_owner"),
                                                     F.concat(F.lit("participant_"), F.col("participant_id").cast("string"))))
    with_pos = (ledger.ledger_positions(snapshots).filter(F.col("position_available"))
                .join(snapshots.select("snapshot_id", "taken_at"), "snapshot_id")
                .select(F.col("participant").alias("dfsp_name"), "taken_at", "snapshot_id", "position_value"))
    found = asof_lookup(named, "created_at", with_pos, "taken_at", ["position_value"], keys=["dfsp_name"],
                        backward="_snap", tie_breaker=["snapshot_id"])
    return found.select(
        "settlement_id", "ordinal", "window_id", "participant_id", "dfsp_name",
        F.col("net_amount").cast("decimal(18,4)").alias("net_amount"), "currency",
        F.coalesce(F.col("_snap.position_value"), F.col("net_amount")).cast("decimal(18,4)").alias("before_position"),
        F.lit(0).cast("decimal(18,4)").alias("after_position"))


def window_netting_check(settlements: DataFrame, snapshots: DataFrame, net_by_window: DataFrame) -> DataFrame:
    """Per window and currency, the net amounts of its latest settlement report against the computed ones.

    Positive nets are received.  Names and currencies compare without case, and a
    missing net counts as 0, so windows without a report are checked too.
    """
    latest = settlements.groupBy("window_id").agg(F.max(F.struct("created_at", "settlement_id"))["settlement_id"].alias("_last"))
    last = settlements.join(latest.select(F.col("_last").alias("settlement_id")), "settlement_id", "left_semi")
    key = ["window_id", "currency", "name"]

    def nets(rows: DataFrame, name: str, amount: str, out: str) -> DataFrame:
        return rows.filter(F.col("window_id").isNotNull()).groupBy(
            "window_id", F.upper("currency").alias("currency"), F.upper(name).alias("name")).agg(F.sum(amount).alias(out))

    both = nets(completed_records(last, snapshots), "dfsp_name", "net_amount", "_reported").join(
        nets(net_by_window, "dfsp_id", "net_position", "_computed"), key, "full").fillna(0, ["_reported", "_computed"])
    difference = F.abs(F.col("_reported") - F.col("_computed"))
    received = lambda name: F.sum(F.greatest(F.col(name), F.lit(0))).cast("decimal(28,4)")
    return both.groupBy("window_id", "currency").agg(
        F.count_distinct("name").alias("participants"), F.count_if(difference != 0).alias("mismatched"),
        received("_reported").alias("reported_received"), received("_computed").alias("computed_received"),
        F.max(difference).cast("decimal(28,4)").alias("largest_difference")).withColumn("consistent", F.col("mismatched") == 0)


def search_completed(records: DataFrame, window_id: int | None = None, settlement_id: int | None = None,
                     dfsp_name: str | None = None) -> DataFrame:
    """Completed records of a window, a settlement or participants whose name holds a text."""
    return records.filter(all_of(equal("window_id", window_id), equal("settlement_id", settlement_id),
                                 holds_text("dfsp_name", dfsp_name)))


def completed_report(records: DataFrame) -> DataFrame:
    """Totals over completed records, all or those of :func:`search_completed`."""
    return records.agg(
        F.coalesce(F.sum(F.abs("net_amount")), F.lit(0)).cast("decimal(28,4)").alias("total_volume"),
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_distinct("window_id").cast("bigint").alias("total_windows"),
        F.count_distinct("dfsp_name").cast("bigint").alias("total_participants"))


def plan_fund_movements(snapshots: DataFrame) -> DataFrame:
    """The fund movement each participant needs per window: credit, debit, skip or fail.

    A participant's latest snapshot of a window counts.  Snapshots of hub names and of inactive participants are left out; an
    error body (whose activity is unknown) is kept and fails as
    ``position_unavailable``.
    """
    latest = Window.partitionBy("window_id", "participant").orderBy(F.col("taken_at").desc(), F.col("snapshot_id").desc())
    snapshots = snapshots.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1).drop("_rn")
    pos = ledger.ledger_positions(snapshots)
    keep = ~F.col("participant").isin(*ledger.HUB_NAMES) & F.coalesce(F.col("is_active"), F.lit(True))
    pos = pos.filter(keep)
    acc = ledger.ledger_accounts(snapshots)
    has_acc = acc.groupBy("snapshot_id").agg(F.lit(True).alias("_has_accounts"))
    settle = (acc.filter(F.col("account_type") == "SETTLEMENT")
              .select(F.col("snapshot_id").alias("_sid"), F.col("currency").alias("_acc_currency"), "ordinal",
                      "account_id"))
    plan = pos.join(has_acc, "snapshot_id", "left")
    cand = plan.join(settle, (plan["snapshot_id"] == settle["_sid"])
                     & (plan["position_currency"] == settle["_acc_currency"]), "left").drop("_sid")
    first_settle = Window.partitionBy("snapshot_id").orderBy(F.col("ordinal").asc_nulls_last())
    cand = cand.withColumn("_rn", F.row_number().over(first_settle)).filter(F.col("_rn") == 1)
    p = F.col("position_value")
    outcome = (F.when(~F.col("position_available") | F.col("is_active").isNull(), "failed")
               .when(F.col("_has_accounts").isNull(), "failed")
               .when(F.col("account_id").isNull(), "failed")
               .when(p == 0, "skipped").when(p > 0, "credit").otherwise("debit"))
    reason = (F.when(~F.col("position_available") | F.col("is_active").isNull(), "position_unavailable")
              .when(F.col("_has_accounts").isNull(), "accounts_unavailable")
              .when(F.col("account_id").isNull(), "no_settlement_account"))
    out = cand.select("window_id", "participant", F.col("position_currency").alias("currency"),
                      p.alias("position"), outcome.alias("outcome"), reason.alias("reason"),
                      F.col("account_id").alias("_acc"))
    moves = F.col("outcome").isin("credit", "debit")
    return out.select("window_id", "participant", "currency", "position", "outcome", "reason",
                      F.when(moves, F.abs("position")).otherwise(F.lit(0)).cast("decimal(18,4)").alias("amount"),
                      F.col("_acc").alias("settlement_account_id"))


def movement_records(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Finalize records: each planned movement expanded into its ledger steps."""
    latest = Window.partitionBy("window_id", "dfsp_name", "action").orderBy(F.col("recorded_at").desc())
    last = (outcomes.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1)
            .select("window_id", "dfsp_name", "action",
                    F.struct("succeeded", "balance_after", "error").alias("o")))
    actions = (last.groupBy(F.col("window_id").alias("_wid"), F.col("dfsp_name").alias("_who"))
               .agg(F.map_from_entries(F.collect_list(F.struct("action", "o"))).alias("_o")))
    p = plan.join(actions, (plan["window_id"] == actions["_wid"]) & (plan["participant"] == actions["_who"]),
                  "left").drop("_wid", "_who")
    get = lambda a: F.try_element_at(F.col("_o"), F.lit(a))
    ok = lambda a: F.coalesce(get(a)["succeeded"], F.lit(False))
    step = lambda typ, action, status, amount, src: F.struct(
        F.lit(typ).alias("type"), F.lit(action).alias("action"), status.alias("status"),
        amount.cast("decimal(18,4)").alias("amount"),
        (get(src)["balance_after"] if src else F.lit(None)).cast("decimal(18,4)").alias("after_amount"),
        (get(src)["error"] if src else F.lit(None)).cast("string").alias("error"))
    amt = F.col("amount")
    zero = F.lit(0)
    fin, rsv, com, abo = "recordFundsIn", "recordFundsOutPrepareReserve", "recordFundsOutCommit", "recordFundsOutAbort"
    out, reason = F.col("outcome"), F.col("reason")
    failed_plan = F.array(step("credit", fin, F.lit("failed"), zero, None))
    credit = F.array(step("credit", fin, F.when(ok(fin), "ok").otherwise("failed"), amt, fin))
    debit_reserve_failed = F.array(step("debit", rsv, F.lit("failed"), amt, rsv))
    prepare = step("debit", rsv, F.lit("prepare"), amt, rsv)
    debit_commit = F.array(prepare, step("debit", com, F.lit("commit"), amt, com))
    debit_abort = F.array(prepare, step("debit", abo, F.lit("abort"), amt, abo),
                          step("debit", com, F.lit("failed"), amt, com))
    debit_no_abort = F.array(prepare, step("debit", com, F.lit("failed"), amt, com))
    steps = (F.when((out == "failed") & reason.isin("position_unavailable", "no_settlement_account"), failed_plan)
             .when(out == "credit", credit)
             .when((out == "debit") & ~ok(rsv), debit_reserve_failed)
             .when((out == "debit") & ok(com), debit_commit)
             .when((out == "debit") & ok(abo), debit_abort)
             .when(out == "debit", debit_no_abort))
    rows = p.select("window_id", F.col("participant").alias("dfsp_name"), "currency",
                    F.posexplode(steps).alias("_i", "_s"))
    return rows.select("window_id", "dfsp_name", (F.col("_i") + 1).cast("int").alias("step"),
                       "_s.type", "_s.action", "_s.status", "_s.amount", "currency", "_s.after_amount", "_s.error")


def movement_summary(plan: DataFrame, records: DataFrame) -> DataFrame:
    """Per window: planned, succeeded, failed and skipped movements, and overall success."""
    bad = (records.filter(F.col("status") == "failed").select("window_id", F.col("dfsp_name").alias("participant"))
           .distinct().withColumn("_bad", F.lit(True)))
    p = plan.join(bad, ["window_id", "participant"], "left")
    failed = (F.col("outcome") == "failed") | (F.col("outcome").isin("credit", "debit") & F.col("_bad").isNotNull())
    out = p.groupBy("window_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.col("outcome") == "skipped").cast("bigint").alias("skipped"),
        F.count_if(failed).cast("bigint").alias("failed"))
    return out.select("window_id", "total",
                      (F.col("total") - F.col("skipped") - F.col("failed")).cast("bigint").alias("succeeded"),
                      "failed", "skipped", (F.col("failed") == 0).alias("success"))


def search_movements(records: DataFrame, type: str | None = None, window_id: int | None = None,
                     dfsp_name: str | None = None, status: str | None = None) -> DataFrame:
    """Finalize records of a type, window or status, or of participants whose name holds a text."""
    return records.filter(all_of(equal("type", type), equal("window_id", window_id),
                                 holds_text("dfsp_name", dfsp_name), equal("status", status)))


def finalize_report(records: DataFrame) -> DataFrame:
    """Totals over finalize records, all or those of :func:`search_movements`."""
    credit = (F.col("type") == "credit") & (F.col("status") != "failed")
    debit = (F.col("type") == "debit") & F.col("status").isin("commit", "ok")
    return records.agg(
        F.coalesce(F.sum(F.when(credit, F.col("amount"))), F.lit(0)).cast("decimal(28,4)").alias("total_credit"),
        F.coalesce(F.sum(F.when(debit, F.col("amount"))), F.lit(0)).cast("decimal(28,4)").alias("total_debit"),
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_distinct("window_id").cast("bigint").alias("total_windows"),
        F.count_distinct("dfsp_name").cast("bigint").alias("total_participants"))
