"""Jobs that write tables: the event and reject tables, report files and window settlement.

Writes follow two rules.  Journals are written per batch id into their
own folder, so a retried batch replaces itself.  Tables that must change
together are written as one version (one folder per table under the
version) and a marker naming the version is written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import ingest, reports, settlement
from ledgerflow.plans.base import Inputs
from ledgerflow.session import work_dir
from ledgerflow.sources import store
from ledgerflow.sources.tables import load_switch_tables
from ledgerflow.streaming.jobs import file_messages


def ingest_batch(spark: SparkSession, records: DataFrame, root: str, batch_id) -> None:
    """Write one batch of raw records: new distinct events by event date, and rejects.

    Records already in the events table (a redelivery in a later batch) are
    dropped by an anti-join restricted to the batch's event dates.
    """
    events = ingest.message_ingest(records).withColumn("event_date", F.to_date("event_ts"))
    seen = store.read_journal(spark, f"{root}/events", schemas.EVENTS, before_batch=batch_id).withColumn(
        "event_date", F.to_date("event_ts"))
    events = events.join(seen.select(*ingest.RECORD_KEY, "event_date"), ingest.RECORD_KEY + ["event_date"], "left_anti")
    store.append_batch(events, f"{root}/events", batch_id, partition_by=["event_date"])
    rejects = ingest.message_rejects(records)
    known = store.read_journal(spark, f"{root}/rejects", rejects.schema, before_batch=batch_id)
    rejects = rejects.join(known.select(*ingest.RECORD_KEY), ingest.RECORD_KEY, "left_anti")
    store.append_batch(rejects, f"{root}/rejects", batch_id)


def ingest_stream(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None = None):
    """Decode a folder of broker records as a stream into the events and rejects tables.

    The checkpoint records which files were consumed; a stopped run resumes
    without losing or repeating records.
    """
    query = (file_messages(spark, source, files_per_batch).writeStream
             .foreachBatch(lambda batch, batch_id: ingest_batch(spark, batch, root, f"{batch_id:012d}"))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return store.read_journal(spark, f"{root}/events", schemas.EVENTS)


def write_export(spark: SparkSession, data_dir: str, path: str, fmt: str = "csv") -> str:
    """Write the export rows with their TOTAL row last, and the metric rows beside them.

    Rows are in order within the files and from one file to the next.
    """
    inputs = Inputs(spark, data_dir)
    inputs.compute_once("transfers")
    transfers = inputs.transfers
    rows = reports.export_report(transfers).orderBy(F.col("row_no").asc_nulls_last())
    for name, df in (("rows", rows), ("metrics", reports.report_metrics(transfers))):
        df.write.format(fmt).options(**({"header": True} if fmt == "csv" else {})).save(f"{path}/{name}")
    return path


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report files to a fresh folder of the shared work area; the exported rows."""
    path = write_export(spark, data_dir, store.new_run_folder(work_dir(spark), "export"), "parquet")
    return spark.read.parquet(f"{path}/rows")


def settle_windows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Settle every closed window and publish the settlement tables as one version.

    Per window: the close and completion events give its status, settlement
    reports give the completed records, legs pending at the close or
    completion are matched with the window or settlement id, balances reset,
    and the fund movement plan and its ledger outcomes give the finalize
    records.  An empty window stays CLOSED.  Returns one summary row per
    window.
    """
    i = Inputs(spark, data_dir)
    i.compute_once("closes", "steps", "legs")
    windows = settlement.window_states(i.table("window_events"), i.closes)
    records = settlement.completed_records(i.table("settlement_reports"), i.table("ledger_snapshots"))
    plan = settlement.plan_fund_movements(i.table("ledger_snapshots"))
    moves = settlement.movement_records(plan, i.table("movement_outcomes"))
    summary_moves = settlement.movement_summary(plan, moves)
    legs = i.legs
    # A leg matched at a close carries the window's id, one matched at a settlement the settlement's.
    ids = windows.select("window_id", F.col("window_id").cast("string").alias("_id")).union(
        records.select("window_id", F.col("settlement_id").cast("string"))).distinct()
    matched = (legs.filter(F.col("recon_status") == "MATCHED").groupBy(F.col("settlement_id").alias("_msid"))
               .agg(F.count(F.lit(1)).alias("_n")).join(ids, F.col("_msid") == F.col("_id"))
               .groupBy("window_id").agg(F.sum("_n").cast("bigint").alias("legs_matched")))
    by_window = settlement.net_positions_by_window(i.transfers, i.closes).groupBy("window_id").agg(
        F.sum(F.abs("net_position")).cast("decimal(28,4)").alias("net_volume"))
    recorded = records.groupBy("window_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("participants_recorded"),
        F.max("settlement_id").alias("settlement_id"))
    summary = (windows.join(recorded, "window_id", "left").join(by_window, "window_id", "left")
               .join(summary_moves.select("window_id", F.col("success").alias("movements_ok"),
                                          F.col("failed").alias("movements_failed")), "window_id", "left")
               .join(matched, "window_id", "left")
               .select("window_id", "status", "opened_at", "closed_at", "settled_at", "settlement_id",
                       F.coalesce("participants_recorded", F.lit(0).cast("bigint")).alias("participants_recorded"),
                       F.coalesce("net_volume", F.lit(0).cast("decimal(28,4)")).alias("net_volume"),
                       F.coalesce("legs_matched", F.lit(0).cast("bigint")).alias("legs_matched"),
                       "movements_ok", F.coalesce("movements_failed", F.lit(0).cast("bigint")).alias("movements_failed")))
    if root:
        written = store.publish_together(spark, root, {
            "settlement_windows": windows, "settlement_completed_records": records,
            "settlement_finalize_records": moves, "reconciliation": legs,
            "dfsp_positions": i.balances, "settlement_summary": summary})
        return written["settlement_summary"]
    return summary


def settle_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle all windows into a fresh folder of the shared work area; the summary rows."""
    return settle_windows(spark, data_dir, store.new_run_folder(work_dir(spark), "settlement"))


def load_switch_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scans of every raw table in ``data_dir``: table name, rows and columns."""
    tables = load_switch_tables(spark, data_dir)
    out = None
    for name, df in sorted(tables.items()):
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        out = row if out is None else out.unionByName(row)
    return out
