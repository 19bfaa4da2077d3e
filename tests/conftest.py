import json
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ledgerflow-tests",
                            extra={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


TOPICS = {
    "prepare": "topic-transfer-prepare", "position": "topic-transfer-position",
    "fulfil": "topic-transfer-fulfil", "reject": "topic-transfer-reject",
    "timeout": "topic-timeout-consumer", "notification": "topic-notification-event",
    "close": "topic-deferredsettlement-close", "admin": "topic-admin-transfer",
}


def envelope(transfer_id, payload, source="dfspa", destination="dfspb", event_type=None, action=None,
             encode="object", uri_id=None, envelope_id=None):
    """A broker message value the way the switch receives it (made up for the tests)."""
    import base64
    if encode == "text":
        body = json.dumps(payload)
    elif encode == "base64":
        body = "data:application/json;base64," + base64.b64encode(json.dumps(payload).encode()).decode()
    else:
        body = payload
    return json.dumps({
        "id": envelope_id if envelope_id is not None else transfer_id, "from": source, "to": destination,
        "content": {"headers": {"fspiop-source": source, "fspiop-destination": destination},
                    "payload": body, "uriParams": {"id": uri_id if uri_id is not None else transfer_id}},
        "metadata": {"event": {"type": event_type, "action": action}}})


def record(kind, value, ts, offset, partition=0, received=None):
    import datetime as dt
    t = ts if isinstance(ts, dt.datetime) else dt.datetime.fromisoformat(ts)
    t = t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t
    return (TOPICS[kind], partition, offset, None, value, t, received or t)


def messages(spark, rows):
    from ledgerflow import schemas
    return spark.createDataFrame(rows, schemas.SWITCH_MESSAGES)


def lifecycle_messages(spark, transfer_id, kinds, amount="100", payer="dfspa", payee="dfspb",
                       start="2026-03-05 10:00:00", offset=0, currency="USD", step_seconds=1):
    """Messages of one transfer: the given event kinds one second apart."""
    import datetime as dt
    t0 = dt.datetime.fromisoformat(start)
    rows = []
    for i, kind in enumerate(kinds):
        if kind == "prepare":
            payload = {"transferId": transfer_id, "payerFsp": payer, "payeeFsp": payee,
                       "amount": {"amount": amount, "currency": currency}, "ilpPacket": "pkt",
                       "condition": "cond", "expiration": "2026-03-05T11:00:00.000Z"}
        elif kind == "fulfil":
            payload = {"transferId": transfer_id, "transferState": "COMMITTED", "fulfilment": f"f{i}"}
        elif kind == "reject":
            payload = {"transferId": transfer_id, "errorInformation": {"errorCode": "5105", "errorDescription": "no"}}
        elif kind == "close":
            rows.append(record("close", json.dumps({"settlementWindowId": 7000 + i}),
                               t0 + dt.timedelta(seconds=i * step_seconds), offset + i))
            continue
        else:
            payload = {"transferId": transfer_id}
        rows.append(record(kind, envelope(transfer_id, payload), t0 + dt.timedelta(seconds=i * step_seconds),
                           offset + i))
    return rows
