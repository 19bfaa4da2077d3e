"""Decoding raw broker records into normalised switch events.

The switch consumes eight topics.  Each record's value is a JSON envelope;
the payload inside it may be an object, a JSON text or a base64 data URI.
Decoding is narrow (no shuffle); only dropping redelivered copies, which
share (topic, kafka_partition, kafka_offset), shuffles, and it is a hash
aggregate whose map side already collapses copies held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import jsvalues as J

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]
REPLAY_ORDER = ["event_ts", "topic", "kafka_partition", "kafka_offset"]

# Switch topic names and the event kind each carries.
TOPIC_KINDS = {
    "topic-transfer-prepare": "prepare",
    "topic-transfer-position": "position",
    "topic-transfer-fulfil": "fulfil",
    "topic-transfer-reject": "reject",
    "topic-timeout-consumer": "timeout",
    "topic-notification-event": "notification",
    "topic-deferredsettlement-close": "close",
    "topic-admin-transfer": "admin",
}

LIFECYCLE_KINDS = ["prepare", "position", "fulfil", "reject", "timeout"]

EVENT_COLUMNS = [
    "topic", "kafka_partition", "kafka_offset", "event_kind", "event_ts", "transfer_id",
    "payer_fsp", "payee_fsp", "amount", "currency", "transaction_id", "quote_id",
    "ilp_packet", "condition", "expiration", "fulfilment", "completed_timestamp",
    "transfer_state", "error_code", "error_message", "from_fsp", "to_fsp", "event_type",
    "window_id",
]

REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "value", "event_ts",
                  "received_at", "reason"]


def event_kind(topic) -> F.Column:
    expr = None
    for name, kind in TOPIC_KINDS.items():
        expr = (F.when(topic == name, F.lit(kind)) if expr is None
                else expr.when(topic == name, F.lit(kind)))
    return expr


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per broker record.

    Redelivered copies are identical rows, and every column here is a
    deterministic function of the record, so distinct rows are distinct
    records.  ``distinct`` is a hash aggregate on all columns: its map side
    collapses the copies a task holds before anything is shuffled, even
    when one record was redelivered very many times.
    """
    return df.distinct()


def spread(raw: DataFrame) -> DataFrame:
    """The raw records dealt out by their key, so that all cores decode them.

    A day's records, or those of one batch, often lie in a few files, and
    decoding costs far more than the shuffle.  Copies of a record meet, so
    :func:`distinct_records` needs no further shuffle.
    """
    return raw.repartition(*RECORD_KEY)


def topics_of(kinds) -> list[str]:
    return [topic for topic, kind in TOPIC_KINDS.items() if kind in set(kinds)]


def decode(raw: DataFrame, kinds=None) -> DataFrame:
    """Every raw record (of the given event kinds) with its normalised fields.

    Keeps ``received_at``, ``_readable`` and the notification id pieces
    (``_uri_id``, ``_payload_id``, ``_envelope_id``) for the journals.

    The kind filter runs on the raw topic, so it reaches the Parquet scan.
    The envelope and payload are parsed once per record (see
    :func:`ledgerflow.functions.jsvalues.opaque`); later filters on decoded
    fields stop above the parse instead of repeating it.
    """
    J.accept_repeated_keys(raw.sparkSession)
    if kinds is not None:
        raw = raw.filter(F.col("topic").isin(*topics_of(kinds)))
    df = raw.withColumn("_env", J.opaque(J.parse_object(F.col("value"))))
    df = df.withColumn("_p", J.opaque(J.decode_payload(J.node(F.col("_env"), "$.content.payload"))))
    e, p = F.col("_env"), F.col("_p")
    t = J.present_text
    df = df.select(
        "topic", "kafka_partition", "kafka_offset", "event_ts", "received_at",
        e.isNotNull().alias("_readable"),
        event_kind(F.col("topic")).alias("event_kind"),
        t(p, "$.transferId").alias("_payload_id"),
        t(e, "$.content.uriParams.id").alias("_uri_id"),
        t(e, "$.id").alias("_envelope_id"),
        F.upper(J.first_present(t(p, "$.payerFsp"), t(e, "$.content.headers['fspiop-source']"),
                                t(e, "$.from"))).alias("payer_fsp"),
        F.upper(J.first_present(t(p, "$.payeeFsp"), t(e, "$.content.headers['fspiop-destination']"),
                                t(e, "$.to"))).alias("payee_fsp"),
        J.plain_money(p, "$.amount.amount").alias("amount"),
        F.upper(t(p, "$.amount.currency")).alias("currency"),
        t(p, "$.transactionId").alias("transaction_id"),
        t(p, "$.quoteId").alias("quote_id"),
        t(p, "$.ilpPacket").alias("ilp_packet"),
        t(p, "$.condition").alias("condition"),
        t(p, "$.expiration").alias("expiration"),
        t(p, "$.fulfilment").alias("fulfilment"),
        t(p, "$.completedTimestamp").alias("completed_timestamp"),
        J.first_present(t(p, "$.transferState"), t(e, "$.metadata.event.action")).alias("transfer_state"),
        t(p, "$.errorInformation.errorCode").alias("error_code"),
        t(p, "$.errorInformation.errorDescription").alias("error_message"),
        J.first_present(t(e, "$.from"), F.lit("hub")).alias("from_fsp"),
        t(e, "$.to").alias("to_fsp"),
        J.first_present(t(e, "$.metadata.event.type"), t(e, "$.metadata.event.action")).alias("_event_type"),
        J.first_present(t(e, "$.settlementWindowId"), t(e, "$.id")).try_cast("bigint").alias("_window_id"),
        "value",
    )
    return (df.withColumn("transfer_id", J.first_present(F.col("_payload_id"), F.col("_uri_id"),
                                                         F.col("_envelope_id")))
            .withColumn("window_id", F.when(F.col("event_kind") == "close", F.col("_window_id")))
            .withColumn("event_type", F.coalesce(F.col("_event_type"), F.lit("unknown")))
            .drop("_window_id"))


def message_ingest(raw: DataFrame) -> DataFrame:
    """One normalised event per distinct readable broker record."""
    decoded = decode(raw).filter(F.col("_readable"))
    return distinct_records(decoded.select(*EVENT_COLUMNS))


def message_rejects(raw: DataFrame) -> DataFrame:
    """Distinct records whose value is null ('empty') or not a JSON object ('malformed')."""
    J.accept_repeated_keys(raw.sparkSession)
    unreadable = raw.filter(J.parse_object(F.col("value")).isNull())
    return distinct_records(unreadable).select(
        "topic", "kafka_partition", "kafka_offset", "value", "event_ts", "received_at",
        F.when(F.col("value").isNull(), F.lit("empty")).otherwise(F.lit("malformed")).alias("reason"))


def lifecycle_events(events: DataFrame) -> DataFrame:
    """Transfer lifecycle events (prepare, position, fulfil, reject, timeout) with an id."""
    return events.filter(F.col("event_kind").isin(*LIFECYCLE_KINDS) & F.col("transfer_id").isNotNull())


def close_events(events: DataFrame) -> DataFrame:
    """Settlement window close messages: window id and time."""
    return events.filter(F.col("event_kind") == "close").select("window_id", "event_ts", *RECORD_KEY)
