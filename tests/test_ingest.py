import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions import jsvalues
from ledgerflow.operators import ingest
from tests.conftest import envelope, lifecycle_messages, messages, record


def _decode(spark, rows):
    return {r["kafka_offset"]: r for r in ingest.message_ingest(messages(spark, rows)).collect()}


def test_three_payload_encodings_decode_alike(spark):
    payload = {"transferId": "t1", "payerFsp": "a", "payeeFsp": "b", "amount": {"amount": "12.5", "currency": "usd"}}
    rows = [record("prepare", envelope("t1", payload, encode=e), "2026-03-01 00:00:00", i)
            for i, e in enumerate(["object", "text", "base64"])]
    out = _decode(spark, rows)
    fields = ["transfer_id", "payer_fsp", "payee_fsp", "amount", "currency"]
    assert len({tuple(out[i][f] for f in fields) for i in range(3)}) == 1
    assert out[0]["payer_fsp"] == "A" and out[0]["currency"] == "USD" and out[0]["amount"] == Decimal("12.5")


def test_corrupt_payload_falls_back_to_envelope(spark):
    value = json.dumps({"id": "env-id", "from": "x", "to": "y",
                        "content": {"payload": "data:text/plain;base64,!!!notjson", "headers": {}},
                        "metadata": {"event": {"type": "prepare"}}})
    out = _decode(spark, [record("prepare", value, "2026-03-01 00:00:00", 0)])[0]
    assert out["transfer_id"] == "env-id" and out["payer_fsp"] == "X" and out["payee_fsp"] == "Y"
    assert out["amount"] is None and out["event_type"] == "prepare"


def test_amount_reading_rules(spark):
    cases = {0: "1,804.00", 1: "", 2: 0, 3: "0", 4: "99999999999999.9999", 5: 7555.0, 6: "12a"}
    rows = [record("prepare", envelope(f"t{i}", {"transferId": f"t{i}", "amount": {"amount": a, "currency": "BDT"}}),
                   "2026-03-01 00:00:00", i) for i, a in cases.items()]
    out = _decode(spark, rows)
    assert out[0]["amount"] is None and out[1]["amount"] is None and out[2]["amount"] is None
    assert out[3]["amount"] == Decimal("0") and out[4]["amount"] == Decimal("99999999999999.9999")
    assert out[5]["amount"] == Decimal("7555") and out[6]["amount"] is None


def test_missing_values_follow_the_chain(spark):
    payload = {"transferId": "", "payerFsp": 0, "transferState": False}
    value = envelope("uri-id", payload, source="src", event_type=None, action="commit")
    out = _decode(spark, [record("fulfil", value, "2026-03-01 00:00:00", 0)])[0]
    assert out["transfer_id"] == "uri-id" and out["payer_fsp"] == "SRC"
    assert out["transfer_state"] == "commit" and out["event_type"] == "commit"


def test_rejects_and_ingest_partition_distinct_records(spark):
    good = envelope("t1", {"transferId": "t1"})
    rows = [record("prepare", good, "2026-03-01 00:00:00", 0), record("prepare", good, "2026-03-01 00:00:00", 0),
            record("prepare", None, "2026-03-01 00:00:01", 1), record("prepare", '{"id": "trunc', "2026-03-01 00:00:02", 2),
            record("prepare", "[1, 2]", "2026-03-01 00:00:03", 3)]
    raw = messages(spark, rows)
    events = ingest.message_ingest(raw).collect()
    rejects = {r["kafka_offset"]: r["reason"] for r in ingest.message_rejects(raw).collect()}
    assert [e["kafka_offset"] for e in events] == [0]
    assert rejects == {1: "empty", 2: "malformed", 3: "malformed"}


def test_close_rows_carry_the_window(spark):
    rows = [record("close", json.dumps({"settlementWindowId": 41, "createdDate": "2026-03-01T00:00:00Z"}),
                   "2026-03-02 00:00:00", 0),
            record("close", json.dumps({"id": "42"}), "2026-03-03 00:00:00", 1)]
    out = _decode(spark, rows)
    assert out[0]["window_id"] == 41 and out[1]["window_id"] == 42 and out[0]["event_kind"] == "close"


def test_odd_tables_partition_law(spark, data_root):
    from ledgerflow.sources.tables import read_table
    raw = read_table(spark, _odd(data_root), "switch_messages")
    distinct = raw.select(*ingest.RECORD_KEY).distinct().count()
    assert ingest.message_ingest(raw).count() + ingest.message_rejects(raw).count() == distinct


def _odd(root):
    import os
    return os.path.join(root, "odd") if os.path.isdir(os.path.join(root, "odd")) else os.path.join(root, "sf0.001")


def test_a_message_is_one_whole_json_object(spark):
    """Text after the object makes a record unreadable; of a repeated key the last value counts."""
    values = ['{"id":"a"} x', '{"id":"a"},{"id":"b"}', '{"id":"a"}]', '["a"]', '{"id":"a"', "", None,
              '{"id":"a","id":"b"}', ' {"id":"c"}\n']
    rows = messages(spark, [record("prepare", v, "2026-03-01 00:00:00", i) for i, v in enumerate(values)])
    assert {r.kafka_offset: r.transfer_id for r in ingest.message_ingest(rows).collect()} == {7: "b", 8: "c"}
    assert {r.kafka_offset for r in ingest.message_rejects(rows).collect()} == set(range(7))


def test_records_of_one_file_are_decoded_in_many_tasks(spark):
    rows = [r for i in range(30) for r in lifecycle_messages(spark, f"t{i}", ["prepare"], offset=i)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        decoded = ingest.decode(ingest.spread(messages(spark, rows).coalesce(1)))
        assert decoded.select(F.spark_partition_id()).distinct().count() == 4 and decoded.count() == 30
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_each_json_text_is_parsed_at_one_place(spark):
    assert str(jsvalues.parse_whole(F.col("value"))).count("parse_json(") == 1
    assert str(jsvalues.decode_payload(F.col("payload"))).count("parse_json(") == 1
