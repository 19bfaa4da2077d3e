import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import dimensions, logins, positions, reports
from ledgerflow.sources.tables import read_table, table_path

TRANSFER_ROWS = [
    ("t1", "A", "B", "10", "USD", "COMMITTED", "2026-03-10 10:00:00", "2026-03-10 10:00:05"),
    ("t2", "A", "A", "20", "USD", "COMMITTED", "2026-03-11 10:00:00", "2026-03-11 10:00:02"),
    ("t3", "B", "C", "30", "BDT", "FAILED", "2026-03-12 10:00:00", None),
    ("t4", "C", "A", None, "BDT", "RECEIVED", "2026-03-17 10:00:00", None),
]


@pytest.fixture(scope="module")
def transfers(spark):
    rows = [(t, p, q, Decimal(a) if a else None, c, s, dt.datetime.fromisoformat(cr),
             dt.datetime.fromisoformat(co) if co else None) for t, p, q, a, c, s, cr, co in TRANSFER_ROWS]
    return spark.createDataFrame(rows, "transfer_id string, payer_fsp string, payee_fsp string, amount decimal(18,4), "
                                       "currency string, status string, created_at timestamp, completed_at timestamp")


def test_filter_presets_and_direction(transfers):
    f = lambda **kw: sorted(r["transfer_id"] for r in transfers.filter(reports.transfer_filter(**kw)).collect())
    assert f(start="2026-03-10", end="2026-03-16") == ["t1", "t2", "t3"]
    assert f(end="2026-03-11") == ["t1", "t2", "t3", "t4"]
    assert f(preset="this_week", as_of="2026-03-18", start="2026-03-01", end="2026-03-02") == ["t4"]
    assert f(preset="yesterday", as_of="2026-03-11") == ["t1"]
    assert f(dfsp="a", direction="RECEIVE") == ["t2", "t4"]
    assert f(dfsp="b", status="FAILED") == ["t3"]


def test_participant_stats_counts_self_transfers_once(spark, transfers):
    parts = spark.createDataFrame([("a", "Alpha"), ("d", "Delta")], "dfsp_id string, name string")
    out = {r["dfsp_id"]: r for r in reports.participant_stats(transfers, parts).collect()}
    assert (out["a"]["total"], out["a"]["committed"], out["a"]["committed_volume"]) == (3, 2, Decimal(30))
    assert (out["d"]["total"], out["d"]["committed_volume"]) == (0, Decimal(0))


def test_export_has_total_row_over_all_statuses(transfers):
    rows = reports.export_report(transfers).collect()
    total = [r for r in rows if r["transfer_id"] == "TOTAL"][0]
    assert total["amount"] == Decimal(60) and total["row_no"] is None
    numbered = sorted((r for r in rows if r["row_no"]), key=lambda r: r["row_no"])
    assert [r["transfer_id"] for r in numbered] == ["t4", "t3", "t2", "t1"]
    assert numbered[3]["duration_sec"] == 5 and numbered[0]["amount"] == Decimal(0)


def test_status_summary_and_metrics(transfers):
    s = reports.status_summary(transfers, "2026-03-01 00:00:00", "2026-03-31 00:00:00").collect()[0]
    assert (s["total"], s["committed"], s["success_pct"]) == (4, 2, 50.0)
    metrics = {r["metric"]: r["value"] for r in reports.report_metrics(transfers).collect()}
    assert metrics["Total transfers"] == "4" and metrics["Success rate (%)"] == "50.0"
    assert metrics["Average completion (sec)"] == "3.5"


def _duck(data_dir, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    return con.execute(sql).fetchall()


def _norm(rows):
    def cell(v):
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, Decimal):
            return Decimal(v).normalize()
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_login_reports_equal_reference_sql(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    act = logins.enrich_logins(read_table(spark, d, "logins"), read_table(spark, d, "geo_ranges"))
    assert _norm(act.collect()) == _norm(_duck(d, logins.ENRICH_LOGINS_SQL, ["logins", "geo_ranges"]))
    daily = logins.daily_logins(act, "2026-03-31 23:59:59")
    assert _norm(daily.collect()) == _norm(_duck(d, logins.DAILY_LOGINS_SQL, ["logins"]))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_limit_history_equals_reference_sql(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    got = positions.limit_history(read_table(spark, d, "limit_changes")).collect()
    assert _norm(got) == _norm(_duck(d, positions.LIMIT_HISTORY_SQL, ["limit_changes"]))


def test_client_address_and_location(spark):
    rows = [("u", "e", "switch", dt.datetime(2026, 3, 1), " 10.0.0.5 , 1.1.1.1", None),
            ("u", "e", "switch", dt.datetime(2026, 3, 1), "", "::ffff:10.0.0.9"),
            ("u", "e", "dfsp", dt.datetime(2026, 3, 1), None, None),
            ("u", "e", "dfsp", dt.datetime(2026, 3, 1), None, "10.9.0.1")]
    lg = spark.createDataFrame(rows, schemas.LOGINS)
    geo = spark.createDataFrame([(167772160, 167772170, "Dhaka", None)], schemas.GEO_RANGES)
    out = [(r["ip_address"], r["location"]) for r in logins.enrich_logins(lg, geo).collect()]
    assert sorted(out) == sorted([("10.0.0.5", "Dhaka, Unknown Country"), ("::ffff:10.0.0.9", "Dhaka, Unknown Country"),
                                  ("unknown", "Unknown"), ("10.9.0.1", "Unknown")])


def test_participant_merge_rules(spark):
    t = lambda m: dt.datetime(2026, 3, 1, 0, m)
    base = spark.createDataFrame([{"dfsp_id": "alpha", "name": "Alpha", "status": "ACTIVE", "currency": "BDT",
                                   "created_at": t(0)}], schemas.PARTICIPANTS)

    def change(cid, op, dfsp_id, **fields):
        return {"change_id": cid, "changed_at": t(cid), "op": op, "dfsp_id": dfsp_id, **fields}
    changes = spark.createDataFrame([
        change(1, "create", "beta", name="Beta", currency="usd"),
        change(2, "create", "BETA", name="Again", currency="USD"),
        change(3, "create", "gamma", name="", currency="USD"),
        change(4, "update", "ALPHA", name="Alpha 2", short_name="al", currency="USD"),
        change(5, "callback", "beta", callback_url="http://cb"),
        change(6, "update", "nobody", name="N", currency="USD"),
    ], schemas.PARTICIPANT_CHANGES)
    registry, seeded, rejects = dimensions.merge_participants(base, changes)
    reg = {r["dfsp_id"]: r for r in registry.collect()}
    assert set(reg) == {"alpha", "beta"}
    assert (reg["alpha"]["name"], reg["alpha"]["short_name"], reg["alpha"]["status"]) == ("Alpha 2", "al", None)
    assert (reg["beta"]["short_name"], reg["beta"]["callback_url"], reg["beta"]["status"]) == ("beta", "http://cb", "ACTIVE")
    assert {r["change_id"]: r["reject_reason"] for r in rejects.collect()} == {
        2: "duplicate_id", 3: "missing_field", 6: "unknown_id"}
    assert [(r["dfsp_id"], r["currency"], r["net_debit_cap"]) for r in seeded.collect()] == [("BETA", "USD", Decimal(10000))]


def test_initiator_merge_patches_and_deletes(spark):
    t = lambda m: dt.datetime(2026, 3, 1, 0, m)
    changes = spark.createDataFrame([
        {"change_id": 1, "changed_at": t(1), "op": "create", "pisp_id": "p1", "name": "One",
         "callback_url": "http://a", "currency": "BDT", "note": "n"},
        {"change_id": 2, "changed_at": t(2), "op": "update", "pisp_id": "p1", "short_name": "o", "currency": "USD"},
        {"change_id": 3, "changed_at": t(3), "op": "delete", "pisp_id": "p1"},
        {"change_id": 4, "changed_at": t(4), "op": "update", "pisp_id": "p2", "name": "x"},
        {"change_id": 5, "changed_at": t(5), "op": "create", "pisp_id": "p3", "name": "Three"},
    ], schemas.INITIATOR_CHANGES)
    registry, rejects = dimensions.merge_initiators(changes)
    r = registry.collect()
    assert len(r) == 1
    assert (r[0]["name"], r[0]["short_name"], r[0]["currency"], r[0]["status"], r[0]["note"]) == (
        "One", "o", "BDT", "INACTIVE", "n")
    assert {x["change_id"]: x["reject_reason"] for x in rejects.collect()} == {4: "unknown_id", 5: "missing_field"}


def test_dashboard_panels_equal_the_separate_reports(transfers):
    period, as_of = ("2026-03-01 00:00:00", "2026-03-31 00:00:00"), "2026-03-17 12:00:00"
    rows = {(r["panel"], r["key"], r["metric"]): r["value"]
            for r in reports.dashboard_panels(transfers, *period, as_of).collect()}
    parts = reports.dashboard(transfers, *period, as_of)
    s = parts["status_summary"].collect()[0]
    assert all(float(rows[("status_summary", None, c)]) == float(s[c]) for c in s.asDict())
    for r in parts["volume_by_currency"].collect():
        assert rows[("volume_by_currency", r["currency"], "volume")] == str(r["volume"])
    for r in parts["hourly_activity"].collect():
        assert rows[("hourly_activity", str(r["hour_start"]), "total")] == str(r["total"])
    top = parts["top_payers"].collect()
    assert len([k for k in rows if k[0] == "top_payers" and k[2] == "count"]) == len(top) == 1
    for r in top:
        assert rows[("top_payers", f"{r['rank']}:{r['payer_fsp']}", "volume")] == str(r["volume"])
