"""The switch's whole message consumer as one stream that keeps all its tables consistent.

Each micro-batch brings every table up to date and publishes them together, so a
reader never sees a transfer without its audit rows or legs.  A batch that was
published before a stop is skipped when the stream repeats it.

What a batch changes decides what is read and written:

- a transfer is replayed from its own events, which are stored by day; an index
  by transfer, in hash buckets, tells the days that hold them;
- the transfers table is stored in hash buckets of the transfer id;
- audit rows and notifications are stored by day;
- position changes, balances and reconciliation legs depend on everything that
  happened since the last close or settlement, and on nothing before it.  They are
  stored by such periods, and whole periods are computed anew.  A close that
  arrives late splits a period in two.

The window events and settlement reports given must stay the same, or grow only
by entries later than all messages read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ingest, journals, lifecycle, positions, reconciliation, settlement
from ledgerflow.session import work_dir
from ledgerflow.sources.parts import PartedTables, bucket
from ledgerflow.streaming.jobs import run_batches

#: Hash buckets of tables that are updated by transfer id; they must stay the same for a stored set of tables.
BUCKETS = 64
#: Columns with which each table is stored beside those that :func:`read` returns.
INNER = {"position_changes": ["event_ts"], "reconciliation": ["event_ts"]}
_NOTE_COLUMNS = ["_uri_id", "_payload_id", "_envelope_id", "_event_type"]


def _values(rows: DataFrame, column: str) -> list:
    """The distinct values of a column that names parts, of which there are few."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def apply_messages(spark: SparkSession, records: DataFrame, root: str, window_events: DataFrame,
                   settlement_reports: DataFrame, batch: int, buckets: int = BUCKETS) -> None:
    """Bring all tables under ``root`` up to date with one batch of raw broker records."""
    tables = PartedTables(spark, root)
    if tables.version is not None and tables.version >= batch:
        return
    work_dir(spark)
    records = ingest.spread(records)
    decoded = ingest.decode(records).filter("_readable").select(*ingest.EVENT_COLUMNS, *_NOTE_COLUMNS)
    day = F.to_date("event_ts")
    # Copies of records that an earlier batch brought change nothing.
    events = tables.add_new("events", ingest.distinct_records(decoded).checkpoint(), ingest.RECORD_KEY, day).withColumn(
        "_readable", F.lit(True))
    tables.add_new("rejects", ingest.message_rejects(records).checkpoint(), ingest.RECORD_KEY, day)

    steps = _touched_steps(tables, events, buckets)
    tables.upsert("transfers", lifecycle.transfers_from_steps(steps), ["transfer_id"], bucket("transfer_id", buckets))
    audit = journals.transfer_state_log(steps, events)
    tables.upsert("transfer_state_log", audit, ingest.RECORD_KEY, F.to_date("created_at"))
    notes = journals.notification_log(events).withColumn("part", F.to_date("created_at"))
    tables.add("notifications", notes)
    _update_periods(tables, steps, events, window_events, settlement_reports)
    tables.publish(batch)


def _touched_steps(tables: PartedTables, events: DataFrame, buckets: int) -> DataFrame:
    """The replayed steps of every transfer with a lifecycle event in the batch, from all its events so far."""
    part = bucket("transfer_id", buckets)
    found = ingest.lifecycle_events(events).select("transfer_id", F.to_date("event_ts").alias("day")).distinct()
    tables.upsert("transfer_days", found, found.columns, part)
    touched = found.select("transfer_id").distinct()
    held = tables.read("transfer_days", _values(touched.select(part.alias("part")), "part"))
    days = _values(held.join(touched, "transfer_id", "left_semi"), "day")
    history = tables.read("events", days).join(touched, "transfer_id", "left_semi")
    return lifecycle.transfer_steps(history).checkpoint()


def _update_periods(tables: PartedTables, steps: DataFrame, events: DataFrame, window_events: DataFrame,
                    settlement_reports: DataFrame) -> None:
    """Compute the periods anew that the batch changes: position changes, balances and legs; and the windows."""
    closes = ingest.close_events(events)
    before = tables.read("closes", schema=closes.schema)
    tables.add("closes", closes.withColumn("part", F.lit(0)))
    after = tables.read("closes")
    old_resets, resets = (positions.resets(c, window_events).coalesce(1).checkpoint() for c in (before, after))
    # A close changes the period that it ends and the one that it starts.
    times = steps.select("event_ts").union(closes.select(F.explode(F.array(
        F.col("event_ts"), F.col("event_ts") - F.expr("INTERVAL 1 MICROSECOND"))))).distinct()
    old, new = (_values(positions.with_epochs(times, r), "_epoch") for r in (old_resets, resets))

    touched = steps.select("transfer_id").distinct()
    effects = positions.position_effects(steps)
    kept = tables.read("position_changes", old, effects.schema).join(touched, "transfer_id", "left_anti")
    effects = effects.unionByName(kept.select(*effects.columns)).checkpoint()
    changes = positions.position_journal(effects, resets, keep=("event_ts", "_epoch")).withColumnRenamed("_epoch", "part")
    tables.rewrite("position_changes", changes, {*old, *new})
    periods = positions.period_balances(effects, resets).withColumn("part", F.col("_epoch"))
    tables.rewrite("period_balances", periods, {*old, *new})
    balances = positions.balances_from_periods(tables.read("period_balances"))
    tables.rewrite("dfsp_positions", balances.withColumn("part", F.lit(0)), [0])

    legs = reconciliation.new_legs(steps)
    kept = tables.read("reconciliation", old, legs.schema).join(touched, "transfer_id", "left_anti")
    legs = positions.with_epochs(legs.unionByName(kept.select(*legs.columns)), resets).withColumnRenamed("_epoch", "part")
    matches = reconciliation.match_events(after, window_events, settlement_reports).coalesce(1).checkpoint()
    tables.rewrite("reconciliation", reconciliation.matched_legs(legs, matches, keep=("event_ts", "part")), {*old, *new})

    windows = settlement.window_states(window_events, after)
    tables.rewrite("settlement_windows", windows.withColumn("part", F.lit(0)), [0])


def run_consumer(spark: SparkSession, messages: DataFrame, root: str, checkpoint: str, window_events: DataFrame,
                 settlement_reports: DataFrame, buckets: int = BUCKETS, available_now: bool = True):
    """Consume a stream of broker records into the tables under ``root``.

    The stream keeps its progress in ``checkpoint``, which belongs to ``root``.
    """
    return run_batches(messages, lambda records, batch: apply_messages(
        spark, records, root, window_events, settlement_reports, batch, buckets), checkpoint, available_now)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published table: ``transfers``, ``transfer_state_log``, ``notifications``, ``position_changes``,
    ``dfsp_positions``, ``reconciliation``, ``settlement_windows``, ``events`` or ``rejects``."""
    return PartedTables(spark, root).read(name).drop(*INNER.get(name, []), *_NOTE_COLUMNS)


def records_by_transfer(spark: SparkSession, root: str) -> DataFrame:
    """Each transfer with its status and the number of its rows in every other table."""
    out = read(spark, root, "transfers").select("transfer_id", "status")
    matched = F.count_if(F.col("recon_status") == "MATCHED").alias("matched_legs")
    for name, counts in (("transfer_state_log", [F.count("*").alias("audit_rows")]),
                         ("notifications", [F.count("*").alias("notifications")]),
                         ("position_changes", [F.count("*").alias("position_changes")]),
                         ("reconciliation", [F.count("*").alias("legs"), matched])):
        rows = read(spark, root, name).filter(F.col("transfer_id").isNotNull())
        out = out.join(rows.groupBy("transfer_id").agg(*counts), "transfer_id", "left")
    return out.fillna(0)
