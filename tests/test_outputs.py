"""Written tables: retried and empty batches, row numbers of large inputs, settled legs."""
import os

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.paging import number_rows
from ledgerflow.operators import reports
from ledgerflow.plans import jobs, outputs
from ledgerflow.sources import store
from tests.conftest import lifecycle_messages, messages, record


def test_retried_and_empty_batches_lose_and_repeat_nothing(spark, tmp_path):
    root = str(tmp_path)
    first = messages(spark, lifecycle_messages(spark, "t1", ["prepare", "position"]) + [record("fulfil", "{", "2026-03-05", 90)])
    second = messages(spark, lifecycle_messages(spark, "t2", ["prepare", "fulfil"], offset=50)).union(first)
    outputs.ingest_batch(spark, first.limit(0), root, f"{0:012d}")
    for n, batch in ((1, first), (2, second), (2, second), (1, first), (2, second)):
        outputs.ingest_batch(spark, batch, root, f"{n:012d}")
    assert sorted(r.kafka_offset for r in outputs.read_events(spark, root).collect()) == [0, 1, 50, 51]
    rejects = store.read_journal(spark, f"{root}/rejects", spark.read.parquet(f"{root}/rejects").drop("batch").schema)
    assert [r.kafka_offset for r in rejects.collect()] == [90]
    assert schemas.EVENTS.fieldNames() == outputs.read_events(spark, root).columns


def test_marker_is_replaced(spark, tmp_path):
    for text in ("one", "two"):
        store.write_text(spark, f"{tmp_path}/marker", text)
        assert store.read_text(spark, f"{tmp_path}/marker") == text


def test_row_numbers_of_wide_rows_are_exact(spark):
    rows = spark.range(400_000, numPartitions=7).select(
        F.xxhash64("id").alias("key"), "id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("wide"))
    found = number_rows(rows, [F.col("key"), F.col("id")], total="total")
    n = found.agg(F.count_distinct("row_no"), F.min("row_no"), F.max("row_no"), F.max("total")).first()
    assert tuple(n) == (400_000, 1, 400_000, 400_000)


def test_settled_windows_hold_all_matched_legs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    matched = jobs.reconciliation_legs(spark, folder).where("recon_status = 'MATCHED'").count()
    assert outputs.settle_windows(spark, folder).agg(F.sum("legs_matched")).first()[0] == matched > 0


def test_exported_files_hold_all_rows_in_order_and_the_metrics(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    path = outputs.write_export(spark, folder, f"{tmp_path}/export")
    rows = [r for name in sorted(os.listdir(f"{path}/rows")) if name.endswith(".csv")
            for r in spark.read.option("header", True).csv(f"{path}/rows/{name}").collect()]
    transfers = jobs.transfer_lifecycle(spark, folder).count()
    assert [r.row_no for r in rows] == [*map(str, range(1, transfers + 1)), None]
    assert rows[-1].transfer_id == "TOTAL"
    assert spark.read.option("header", True).csv(f"{path}/metrics").count() > 0
    assert sorted(map(repr, outputs.export_report(spark, folder).collect())) == sorted(
        map(repr, jobs.export_report(spark, folder).collect()))


def test_reports_read_the_messages_once(spark, data_root, monkeypatch):
    """What the jobs write or return comes from tables computed before, not from the messages again."""
    data, read = f"{data_root}/sf0.001", []
    publish, metrics = outputs.store.publish_together, reports.report_metrics
    monkeypatch.setattr(outputs.store, "publish_together", lambda spark, root, tables: (
        read.extend(f for df in tables.values() for f in df.inputFiles()), publish(spark, root, tables))[1])
    monkeypatch.setattr(reports, "report_metrics", lambda t: (read.extend(t.inputFiles()), metrics(t))[1])
    assert outputs.settle_window(spark, data).columns[0] == "window_id" and read
    settled = len(read)
    assert outputs.export_report(spark, data).filter("transfer_id = 'TOTAL'").count() == 1 and len(read) > settled
    read += jobs.settlement_restatements(spark, data).inputFiles()
    assert not [f for f in read if "switch_messages" in f]
