"""Jobs that write the tables of record: journals, positions, legs, deposits and registries.

Each job computes its table, writes it under ``root`` and returns the rows as
they were written.  Without ``root`` it writes to a fresh folder of the shared
work area.  Journals are partitioned by UTC day and written per batch id, so a
rerun replaces its own rows.  Other tables appear as a new version, together
with the tables that must change with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import audit, dimensions, reconciliation
from ledgerflow.plans import jobs
from ledgerflow.plans.base import MONTH_END, Inputs
from ledgerflow.session import work_dir
from ledgerflow.sources import store


def _folder(spark: SparkSession, root: str | None, name: str) -> str:
    return f"{root.rstrip('/')}/{name}" if root else store.new_run_folder(work_dir(spark), name)


def _journal(rows: DataFrame, folder: str, batch: str, time: str) -> DataFrame:
    """Write one batch of a journal by day of ``time`` and return the whole journal."""
    store.append_batch(rows.withColumn("day", F.to_date(time)), folder, batch, partition_by=["day"])
    return store.read_journal(rows.sparkSession, folder, rows.schema)


def transfer_state_log(spark: SparkSession, data_dir: str, root: str | None = None, batch: str = "all") -> DataFrame:
    """Append the audit rows of all handled events to the audit journal."""
    return _journal(jobs.transfer_state_log(spark, data_dir), _folder(spark, root, "transfer_state_log"), batch,
                    "created_at")


def position_journal(spark: SparkSession, data_dir: str, root: str | None = None, batch: str = "all") -> DataFrame:
    """Append all position changes to the position journal."""
    return _journal(jobs.position_journal(spark, data_dir), _folder(spark, root, "position_changes"), batch, "created_at")


def enrich_logins(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the activity log of located logins."""
    return store.publish_together(spark, _folder(spark, root, "activity"), {
        "activity_log": jobs.enrich_logins(spark, data_dir)})["activity_log"]


def apply_limits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the positions table with the caps that the limit changes give."""
    return store.publish_together(spark, _folder(spark, root, "positions"), {
        "dfsp_positions": jobs.apply_limits(spark, data_dir)})["dfsp_positions"]


def match_legs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the legs table with the legs that match on the matching day."""
    return store.publish_together(spark, _folder(spark, root, "matching"), {
        "reconciliation": jobs.match_legs(spark, data_dir)})["reconciliation"]


def backfill_legs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the missing legs to the legs table; returns them.

    ``backfill_counts`` beside the table holds the numbers of transfers and legs added.
    """
    inputs = Inputs(spark, data_dir)
    folder = _folder(spark, root, "backfill")
    legs = store.publish_together(spark, f"{folder}/before", {"reconciliation": inputs.legs})["reconciliation"]
    new = store.publish_together(spark, f"{folder}/added", {
        "reconciliation": reconciliation.backfill_legs(inputs.transfers, legs)})["reconciliation"]
    store.publish_together(spark, folder, {
        "reconciliation": legs.unionByName(new, allowMissingColumns=True),
        "backfill_counts": reconciliation.backfill_counts(new)})
    return new


def validate_deposits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write accepted deposits and rejected requests with their reason; returns both."""
    checked = jobs.validate_deposits(spark, data_dir)
    written = store.publish_together(spark, _folder(spark, root, "deposits"), {
        status: checked.filter(F.col("status") == status) for status in ("accepted", "rejected")})
    return written["accepted"].union(written["rejected"])


def merge_participants(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the merged participant registry, the rejected changes and the seeded positions."""
    inputs = Inputs(spark, data_dir)
    registry, seeded, rejects = dimensions.merge_participants(inputs.table("participants"),
                                                              inputs.table("participant_changes"))
    return store.publish_together(spark, _folder(spark, root, "participants"), {
        "participants": registry, "seeded_positions": seeded, "rejected_changes": rejects})["participants"]


def merge_initiators(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the payment-initiator registry and the rejected changes."""
    registry, rejects = dimensions.merge_initiators(Inputs(spark, data_dir).table("initiator_changes"))
    return store.publish_together(spark, _folder(spark, root, "initiators"), {
        "initiators": registry, "rejected_changes": rejects})["initiators"]


def participant_audit_extract(spark: SparkSession, data_dir: str, root: str | None = None,
                              days: tuple[str, str] = MONTH_END.audit_days, **filters) -> DataFrame:
    """Write one extract per participant with everything recorded about it on some days; returns all of them.

    ``filters`` are those of :func:`ledgerflow.operators.audit.search_audit`, and
    ``totals`` beside the extracts has their row counts and amounts.  The records
    of a busy participant are spread over several tasks and files.
    """
    folder = _folder(spark, root, "audit")
    rows = jobs.audit_records(spark, data_dir, first_day=days[0], last_day=days[1], **filters).select(*audit.AUDIT_COLUMNS)
    rows.hint("rebalance", "dfsp_id").write.partitionBy("dfsp_id").parquet(f"{folder}/extracts")
    written = spark.read.schema(rows.schema).parquet(f"{folder}/extracts").select(*audit.AUDIT_COLUMNS)
    audit.audit_totals(written).write.parquet(f"{folder}/totals")
    return written
