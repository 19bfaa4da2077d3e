"""Tables of record: what is written equals what the jobs compute, and reruns change nothing."""
import os

import pytest

from ledgerflow.operators import reconciliation
from ledgerflow.plans import jobs, records
from ledgerflow.sources import store


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", ["transfer_state_log", "position_journal", "enrich_logins", "apply_limits", "match_legs",
                                  "validate_deposits", "merge_participants", "merge_initiators"])
def test_written_tables_hold_the_computed_rows_after_a_rerun(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, "sf0.001")
    expected = _rows(getattr(jobs, name)(spark, folder))
    for _ in range(2):
        assert _rows(getattr(records, name)(spark, folder, str(tmp_path))) == expected
    assert expected


def test_backfilled_legs_join_the_legs_table(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    legs = jobs.reconciliation_legs(spark, folder)
    new = records.backfill_legs(spark, folder, str(tmp_path))
    table = store.read_together(spark, f"{tmp_path}/backfill", "reconciliation", legs.schema)
    assert table.count() == legs.count() + new.count()
    assert _rows(new) == _rows(jobs.backfill_legs(spark, folder))
