"""Transfer lifecycle: replaying events into transfer state, without a UDF.

All events of a transfer are replayed in (event_ts, topic, kafka_partition,
kafka_offset) order over one window partitioned by ``transfer_id``.  One
shuffle brings a transfer's events together; every later column is another
window over the same partitioning and order, so it adds neither a shuffle
nor a sort.

Replay rules.  Only a prepare creates a transfer; earlier events are
ignored.  Prepare, fulfil and reject set the status unconditionally, so the
status after an event follows from the latest of them: fulfil gives
COMMITTED, reject FAILED, and a prepare gives TIMEOUT if a timeout followed
it, else RESERVED if a position followed it, else RECEIVED.  That is a few
running maxima.  Prepares keep the latest non-null payer, payee, amount,
currency and ILP packet and the first prepare's transaction id, quote id,
condition, expiration and creation time.

Strict rules.  The first prepare fixes every field, later prepares change
nothing, and COMMITTED, FAILED and TIMEOUT are final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.timefn import parse_iso, seconds
from ledgerflow.operators import ingest

TRANSFER_COLUMNS = [
    "transfer_id", "transaction_id", "quote_id", "payer_fsp", "payee_fsp", "amount",
    "currency", "status", "error_code", "error_message", "ilp_packet", "condition_value",
    "fulfilment", "expiration", "completed_at", "created_at", "updated_at",
]

STEP_INPUT = [
    "topic", "kafka_partition", "kafka_offset", "event_kind", "event_ts", "transfer_id",
    "payer_fsp", "payee_fsp", "amount", "currency", "transaction_id", "quote_id",
    "ilp_packet", "condition", "expiration", "fulfilment", "completed_timestamp",
    "error_code", "error_message",
]


def _windows():
    w = Window.partitionBy("transfer_id").orderBy(*ingest.REPLAY_ORDER)
    return w, w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def transfer_steps(events: DataFrame) -> DataFrame:
    """Each distinct lifecycle event with the transfer as it stood around it.

    Columns added: ``existed`` (a prepare came earlier), ``exists`` (the
    transfer exists after the event), ``s_payer``, ``s_payee``, ``s_amount``,
    ``s_currency`` (stored values in effect at the event), ``status_before``,
    ``status_after``, ``is_last`` and the running transfer fields.
    """
    ev = ingest.lifecycle_events(events).select(*STEP_INPUT)
    ev = ingest.distinct_records(ev)
    w, run = _windows()
    kind = F.col("event_kind")
    is_prep = kind == "prepare"
    ev = (ev.withColumn("_rn", F.row_number().over(w))
            .withColumn("_n_prep", F.count(F.when(is_prep, 1)).over(run)))
    exists = F.col("_n_prep") > 0
    existed = F.when(is_prep, F.col("_n_prep") > 1).otherwise(exists)
    completed = F.coalesce(parse_iso(F.col("completed_timestamp")), F.col("event_ts"))
    ev = ev.select(
        "*",
        existed.alias("existed"),
        exists.alias("exists"),
        F.last(F.when(exists & kind.isin("prepare", "fulfil", "reject"), kind), True).over(run).alias("_setter"),
        F.max(F.when(is_prep, F.col("_rn"))).over(run).alias("_last_prep"),
        F.max(F.when(exists & (kind == "timeout"), F.col("_rn"))).over(run).alias("_last_timeout"),
        F.max(F.when(exists & (kind == "position"), F.col("_rn"))).over(run).alias("_last_position"),
        F.last(F.when(is_prep, F.col("payer_fsp")), True).over(run).alias("s_payer"),
        F.last(F.when(is_prep, F.col("payee_fsp")), True).over(run).alias("s_payee"),
        F.last(F.when(is_prep, F.col("amount")), True).over(run).alias("s_amount"),
        F.last(F.when(is_prep, F.col("currency")), True).over(run).alias("s_currency"),
        F.last(F.when(is_prep, F.col("ilp_packet")), True).over(run).alias("s_ilp_packet"),
        F.first(F.when(is_prep, F.struct(
            F.col("transaction_id").alias("transaction_id"), F.col("quote_id").alias("quote_id"),
            F.col("condition").alias("condition_value"),
            seconds(parse_iso(F.col("expiration"))).alias("expiration"),
            seconds(F.col("event_ts")).alias("created_at"))), True).over(run).alias("_first"),
        F.last(F.when(exists & (kind == "fulfil"), F.struct(
            F.col("fulfilment").alias("fulfilment"),
            seconds(completed).alias("completed_at"))), True).over(run).alias("_fulfil"),
        F.last(F.when(exists & (kind == "reject"), F.struct(
            F.col("error_code").alias("error_code"),
            F.col("error_message").alias("error_message"))), True).over(run).alias("_reject"),
    )
    setter = F.col("_setter")
    status = (F.when(~F.col("exists"), F.lit(None).cast("string"))
              .when(setter == "fulfil", "COMMITTED")
              .when(setter == "reject", "FAILED")
              .when(F.col("_last_timeout") > F.col("_last_prep"), "TIMEOUT")
              .when(F.col("_last_position") > F.col("_last_prep"), "RESERVED")
              .otherwise("RECEIVED"))
    ev = ev.withColumn("status_after", status)
    ev = ev.withColumn("status_before", F.lag("status_after").over(w))
    before = F.col("status_before")
    applied = (is_prep
               | (F.col("existed") & kind.isin("fulfil", "reject"))
               | ((kind == "position") & (before == "RECEIVED"))
               | ((kind == "timeout") & before.isin("RECEIVED", "RESERVED")))
    ev = (ev.withColumn("_applied", F.coalesce(applied, F.lit(False)))
            .withColumn("is_last", F.lead("_rn").over(w).isNull()))
    ev = ev.withColumn("_updated", F.last(F.when(F.col("_applied"), seconds(F.col("event_ts"))), True).over(run))
    return ev.drop("_n_prep", "_setter", "_last_prep", "_last_timeout", "_last_position", "_applied")


def transfers_from_steps(steps: DataFrame) -> DataFrame:
    """The current transfers table: the last step of every created transfer."""
    last = steps.filter(F.col("is_last") & F.col("exists"))
    return last.select(
        "transfer_id",
        F.col("_first.transaction_id").alias("transaction_id"),
        F.col("_first.quote_id").alias("quote_id"),
        F.col("s_payer").alias("payer_fsp"),
        F.col("s_payee").alias("payee_fsp"),
        F.col("s_amount").alias("amount"),
        F.col("s_currency").alias("currency"),
        F.col("status_after").alias("status"),
        F.col("_reject.error_code").alias("error_code"),
        F.col("_reject.error_message").alias("error_message"),
        F.col("s_ilp_packet").alias("ilp_packet"),
        F.col("_first.condition_value").alias("condition_value"),
        F.col("_fulfil.fulfilment").alias("fulfilment"),
        F.col("_first.expiration").alias("expiration"),
        F.col("_fulfil.completed_at").alias("completed_at"),
        F.col("_first.created_at").alias("created_at"),
        F.col("_updated").alias("updated_at"),
    )


def transfer_lifecycle(events: DataFrame) -> DataFrame:
    """One row per transfer having a prepare, by the replay rules."""
    return transfers_from_steps(transfer_steps(events))


def continue_transfers(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Carry stored transfers on with later events; older events need not be known.

    ``stored`` has the columns of the transfers table.  Each event applies after
    the stored state, even if its own time is older, and by the rules of
    :func:`transfer_lifecycle`.  A stored transfer with later events is spelled
    out as the few events that lead to its state, which are then replayed
    together with the new ones; all others pass unchanged.  Returns the
    transfers table without ``updated_at``, and ``stored``, which is true for
    transfers that the stored table held.
    """
    events = ingest.lifecycle_events(events).select(*STEP_INPUT)
    touched = events.select("transfer_id").distinct()
    values = ["payer_fsp", "payee_fsp", "amount", "currency", "ilp_packet", "transaction_id", "quote_id"]
    status, text = F.col("status"), lambda name: F.col(name).cast("string")

    always = F.lit(True)

    def event(kind: str, when: F.Column = always, **fields) -> F.Column:
        given = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in events.schema if f.name in STEP_INPUT[6:]}
        given |= {name: column.alias(name) for name, column in fields.items()}
        return F.when(when, F.struct(F.lit(kind).alias("event_kind"), *given.values()))

    reject = {name: F.col(name) for name in ("error_code", "error_message")}
    fulfil = {"fulfilment": F.col("fulfilment"), "completed_timestamp": text("completed_at")}
    rejected = F.col("error_code").isNotNull() | F.col("error_message").isNotNull()
    fulfilled = F.col("fulfilment").isNotNull() | F.col("completed_at").isNotNull()
    pending = status.isin("RECEIVED", "RESERVED", "TIMEOUT")
    # The event that gives the status comes last; a prepare without values only takes the status back.
    past = F.array_compact(F.array(
        event("prepare", condition=F.col("condition_value"), expiration=text("expiration"), **{n: F.col(n) for n in values}),
        event("fulfil", fulfilled & (status == "FAILED"), **fulfil),
        event("reject", rejected | (status == "FAILED"), **reject),
        event("fulfil", (fulfilled & pending) | (status == "COMMITTED"), **fulfil),
        event("prepare", pending), event("position", status == "RESERVED"), event("timeout", status == "TIMEOUT")))
    # Before all messages, a second apart.
    start = F.timestamp_seconds(F.lit(-2_000_000_000))
    spelled = (stored.join(touched, "transfer_id", "left_semi").select("transfer_id", F.posexplode(past).alias("_i", "_e"))
               .select(F.lit("").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("_i").cast("long").alias("kafka_offset"),
                       F.timestamp_seconds(F.unix_seconds(start) + F.col("_i")).alias("event_ts"), "transfer_id", "_e.*"))
    columns = [c for c in TRANSFER_COLUMNS if c != "updated_at"]
    replayed = transfer_lifecycle(spelled.select(*STEP_INPUT).unionByName(events)).select(*columns)
    held = stored.select("transfer_id", F.col("created_at").alias("_created"), F.lit(True).alias("stored"))
    old = F.col("completed_at") < F.timestamp_seconds(F.unix_seconds(start) + 60)
    replayed = replayed.join(held, "transfer_id", "left").select(
        *[F.when(F.col("stored"), F.col("_created")).otherwise(F.col(c)).alias(c) if c == "created_at"
          # A stored completion without a time got that of its spelled-out event.
          else F.when(~old, F.col(c)).alias(c) if c == "completed_at" else c for c in columns],
        F.coalesce("stored", F.lit(False)).alias("stored"))
    return stored.join(touched, "transfer_id", "left_anti").select(*columns, F.lit(True).alias("stored")).unionByName(replayed)


def strict_transfer_lifecycle(events: DataFrame) -> DataFrame:
    """One row per transfer having a prepare, with final terminal statuses.

    The first prepare fixes every prepare field; the first fulfil, reject or
    timeout after it is final; a position before that gives RESERVED.
    """
    ev = ingest.distinct_records(ingest.lifecycle_events(events).select(*STEP_INPUT))
    w = Window.partitionBy("transfer_id").orderBy(*ingest.REPLAY_ORDER)
    whole = Window.partitionBy("transfer_id")
    kind = F.col("event_kind")
    ev = ev.withColumn("_rn", F.row_number().over(w))
    ev = ev.withColumn("_first_prep", F.min(F.when(kind == "prepare", F.col("_rn"))).over(whole))
    after = F.col("_rn") > F.col("_first_prep")
    completed = F.coalesce(parse_iso(F.col("completed_timestamp")), F.col("event_ts"))
    terminal = F.when(after & kind.isin("fulfil", "reject", "timeout"), F.struct(
        F.col("_rn").alias("rn"), kind.alias("kind"), F.col("fulfilment").alias("fulfilment"),
        seconds(completed).alias("completed_at"), F.col("error_code").alias("error_code"),
        F.col("error_message").alias("error_message"), seconds(F.col("event_ts")).alias("ts")))
    position = F.when(after & (kind == "position"), F.struct(
        F.col("_rn").alias("rn"), seconds(F.col("event_ts")).alias("ts")))
    ev = (ev.withColumn("_terminal", F.min(terminal).over(whole))
            .withColumn("_position", F.min(position).over(whole)))
    first = ev.filter(F.col("_rn") == F.col("_first_prep"))
    term, pos = F.col("_terminal"), F.col("_position")
    reserved = pos.isNotNull() & (term.isNull() | (pos["rn"] < term["rn"]))
    status = (F.when(term["kind"] == "fulfil", "COMMITTED")
              .when(term["kind"] == "reject", "FAILED")
              .when(term["kind"] == "timeout", "TIMEOUT")
              .when(reserved, "RESERVED").otherwise("RECEIVED"))
    is_fulfil = term["kind"] == "fulfil"
    is_reject = term["kind"] == "reject"
    created = seconds(F.col("event_ts"))
    return first.select(
        "transfer_id", "transaction_id", "quote_id", "payer_fsp", "payee_fsp", "amount",
        "currency", status.alias("status"),
        F.when(is_reject, term["error_code"]).alias("error_code"),
        F.when(is_reject, term["error_message"]).alias("error_message"),
        "ilp_packet", F.col("condition").alias("condition_value"),
        F.when(is_fulfil, term["fulfilment"]).alias("fulfilment"),
        seconds(parse_iso(F.col("expiration"))).alias("expiration"),
        F.when(is_fulfil, term["completed_at"]).alias("completed_at"),
        created.alias("created_at"),
        F.coalesce(term["ts"], F.when(reserved, pos["ts"]), created).alias("updated_at"),
    )


def lifecycle_mode_divergence(events: DataFrame) -> DataFrame:
    """Transfers whose replay and strict statuses differ, with the event count."""
    lc = ingest.distinct_records(ingest.lifecycle_events(events).select(*ingest.RECORD_KEY, "transfer_id"))
    counts = lc.groupBy("transfer_id").agg(F.count(F.lit(1)).cast("bigint").alias("event_count"))
    replay = transfer_lifecycle(events).select("transfer_id", F.col("status").alias("replay_status"))
    strict = strict_transfer_lifecycle(events).select("transfer_id", F.col("status").alias("strict_status"))
    both = replay.join(strict, "transfer_id")
    return (both.filter(~F.col("replay_status").eqNullSafe(F.col("strict_status")))
            .join(counts, "transfer_id", "left")
            .select("transfer_id", "replay_status", "strict_status", "event_count"))
