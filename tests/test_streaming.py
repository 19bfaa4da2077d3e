import datetime as dt
import json
import re
import uuid

import pytest
from ledgerflow.operators import ingest
from ledgerflow.plans import outputs
from ledgerflow.session import work_dir
from tests.conftest import envelope, lifecycle_messages, messages, record


def _rows(spark):
    rows = []
    for i in range(12):
        rows += lifecycle_messages(spark, f"s{i}", ["prepare", "position", "fulfil" if i % 4 else "reject"],
                                   payer=f"p{i % 3}", offset=10 * i, start=f"2026-03-0{1 + i % 4} 08:00:00")
    t0 = dt.datetime(2026, 3, 2, 12)
    rows.append(record("notification", envelope("s1", {"transferState": "COMMITTED"}, action="commit"), t0, 500))
    rows.append(record("notification", envelope(None, {}, envelope_id=None, uri_id=None), t0, 501))
    # A prepare that arrives two days after its event time, for a transfer settled earlier.
    late = lifecycle_messages(spark, "s5", ["prepare"], amount="999", start="2026-03-02 07:00:00", offset=900)[0]
    rows.append(late[:6] + (late[5] + dt.timedelta(days=2),))
    return sorted(rows, key=lambda r: r[6])


def _folder(spark, name):
    return f"{work_dir(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def _feed(spark, rows, source):
    messages(spark, rows).coalesce(1).write.mode("append").parquet(source)


@pytest.fixture(scope="module")
def staged(spark):
    rows = _rows(spark)
    half = len(rows) // 2
    # The last batch also redelivers two records of the first batch.
    return rows[:half], rows[half:] + rows[:2]


def test_ingest_stream_resumes_without_loss_or_duplicates(spark, staged):
    first, second = staged
    base = _folder(spark, "ingest")
    source, ck, root = f"{base}/in", f"{base}/ck", f"{base}/out"
    for part in (first, second):
        _feed(spark, part, source)
        outputs.ingest_stream(spark, source, root, ck, files_per_batch=1)
    got = outputs.read_events(spark, root).collect()
    want = ingest.message_ingest(messages(spark, first + second)).collect()
    assert len(got) == len(want) and sorted(got) == sorted(want)
