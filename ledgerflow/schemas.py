"""Explicit schemas of the raw inputs.  Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TOTAL = T.DecimalType(28, 4)

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SWITCH_MESSAGES = _struct(
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("msg_key", S),
    ("value", S), ("event_ts", TS), ("received_at", TS))

PARTICIPANTS = _struct(
    ("dfsp_id", S), ("name", S), ("short_name", S), ("email", S), ("endpoint_url", S),
    ("callback_url", S), ("status", S), ("currency", S), ("created_at", TS),
    ("updated_at", TS), ("contact_person", S), ("phone", S), ("address", S))

PARTICIPANT_CHANGES = _struct(
    ("change_id", L), ("changed_at", TS), ("op", S), ("dfsp_id", S), ("name", S),
    ("short_name", S), ("email", S), ("endpoint_url", S), ("callback_url", S),
    ("status", S), ("currency", S), ("contact_person", S), ("phone", S),
    ("address", S), ("net_debit_cap", MONEY))

INITIATOR_CHANGES = _struct(
    ("change_id", L), ("changed_at", TS), ("op", S), ("pisp_id", S), ("name", S),
    ("short_name", S), ("callback_url", S), ("currency", S), ("status", S), ("note", S))

WINDOW_EVENTS = _struct(
    ("event_id", L), ("window_id", L), ("kind", S), ("state", S),
    ("created_date", TS), ("changed_date", TS), ("event_ts", TS))

LEDGER_SNAPSHOTS = _struct(
    ("snapshot_id", L), ("window_id", L), ("participant", S), ("taken_at", TS), ("body", S))

_NET_AMOUNT = _struct(("amount", MONEY), ("currency", S))
_ACCOUNT = _struct(("id", L), ("netSettlementAmount", _NET_AMOUNT))
_SETTLEMENT_PARTICIPANT = _struct(("id", L), ("accounts", T.ArrayType(_ACCOUNT)))
SETTLEMENT_REPORTS = _struct(
    ("settlement_id", L), ("window_id", L), ("created_at", TS), ("state", S),
    ("participants", T.ArrayType(_SETTLEMENT_PARTICIPANT)))

MOVEMENT_OUTCOMES = _struct(
    ("window_id", L), ("dfsp_name", S), ("action", S), ("succeeded", B),
    ("balance_after", MONEY), ("error", S), ("recorded_at", TS))

LIMIT_CHANGES = _struct(
    ("change_id", L), ("changed_at", TS), ("op", S), ("dfsp_id", S), ("limit_type", S),
    ("currency", S), ("value", MONEY), ("changed_by", S))

DEPOSIT_REQUESTS = _struct(
    ("request_id", L), ("requested_at", TS), ("dfsp_id", S), ("account_id", L),
    ("currency", S), ("amount", MONEY), ("reason", S))

LOGINS = _struct(
    ("username", S), ("email", S), ("type", S), ("login_time", TS),
    ("forwarded_for", S), ("remote_address", S))

GEO_RANGES = _struct(("ip_start", L), ("ip_end", L), ("city", S), ("country", S))

INPUTS = {
    "switch_messages": SWITCH_MESSAGES,
    "participants": PARTICIPANTS,
    "participant_changes": PARTICIPANT_CHANGES,
    "initiator_changes": INITIATOR_CHANGES,
    "window_events": WINDOW_EVENTS,
    "ledger_snapshots": LEDGER_SNAPSHOTS,
    "settlement_reports": SETTLEMENT_REPORTS,
    "movement_outcomes": MOVEMENT_OUTCOMES,
    "limit_changes": LIMIT_CHANGES,
    "deposit_requests": DEPOSIT_REQUESTS,
    "logins": LOGINS,
    "geo_ranges": GEO_RANGES,
}

# Tables the jobs store, so that they can be read back typed.
TRANSFERS = _struct(
    ("transfer_id", S), ("transaction_id", S), ("quote_id", S), ("payer_fsp", S),
    ("payee_fsp", S), ("amount", MONEY), ("currency", S), ("status", S),
    ("error_code", S), ("error_message", S), ("ilp_packet", S), ("condition_value", S),
    ("fulfilment", S), ("expiration", TS), ("completed_at", TS), ("created_at", TS),
    ("updated_at", TS))

EVENTS = _struct(
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("event_kind", S),
    ("event_ts", TS), ("transfer_id", S), ("payer_fsp", S), ("payee_fsp", S),
    ("amount", MONEY), ("currency", S), ("transaction_id", S), ("quote_id", S),
    ("ilp_packet", S), ("condition", S), ("expiration", S), ("fulfilment", S),
    ("completed_timestamp", S), ("transfer_state", S), ("error_code", S),
    ("error_message", S), ("from_fsp", S), ("to_fsp", S), ("event_type", S),
    ("window_id", L))

STORED = {
    "transfers": TRANSFERS,
    "events": EVENTS,
}
