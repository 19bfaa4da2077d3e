"""Shared building blocks of the jobs: typed inputs and the derived core tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import ingest, lifecycle, positions, reconciliation
from ledgerflow.sources import store
from ledgerflow.sources.tables import read_table, table_path


@dataclass(frozen=True)
class RunParams:
    """Parameters of the standard month-end run of the reports.

    ``period`` bounds the dashboard (timestamps, both ends inclusive),
    ``report_days`` the report filter (whole UTC days), ``as_of`` is the
    report time, ``audit_days`` the days of the audit extracts, ``statement_day`` the day of participant statements and
    ``match_day`` the day of the reconciliation matching run.
    """
    period: tuple[str, str] = ("2026-03-01 00:00:00", "2026-03-31 00:00:00")
    report_days: tuple[str, str] = ("2026-03-10", "2026-03-16")
    as_of: str = "2026-03-31 23:59:59"
    statement_day: str = "2026-03-15"
    match_day: str = "2026-03-31"
    audit_days: tuple[str, str] = ("2026-03-08", "2026-03-21")
    search_text: str = "ab"
    login_user_text: str = "ra"
    login_ip_text: str = ".1"

    @property
    def as_of_date(self) -> dt.date:
        return dt.date.fromisoformat(self.as_of[:10])


MONTH_END = RunParams()


class Inputs:
    """Lazily built core tables of one data folder, shared within a job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def compute_once(self, *names: str) -> None:
        """Compute these core tables now, in this order, so that what follows reads them instead of the messages."""
        for name in names:
            self._cache[f"_{name}"] = store.computed_once(getattr(self, name), name)

    @property
    def raw(self) -> DataFrame:
        return self.table("switch_messages")

    @property
    def decoded(self) -> DataFrame:
        return self._memo("_decoded", lambda: ingest.decode(self.raw).filter("_readable"))

    def decoded_kinds(self, *kinds: str) -> DataFrame:
        """Readable records of some event kinds only (the topic filter reaches the scan)."""
        return self._memo("_decoded_" + "_".join(kinds),
                          lambda: ingest.decode(self.raw, kinds).filter("_readable"))

    @property
    def events(self) -> DataFrame:
        return self._memo("_events", lambda: ingest.distinct_records(self.decoded.select(*ingest.EVENT_COLUMNS)))

    @property
    def closes(self) -> DataFrame:
        return self._memo("_closes", lambda: ingest.distinct_records(ingest.close_events(self.decoded_kinds("close"))))

    @property
    def steps(self) -> DataFrame:
        return self._memo("_steps", lambda: lifecycle.transfer_steps(self.decoded_kinds(*ingest.LIFECYCLE_KINDS)))

    @property
    def transfers(self) -> DataFrame:
        """The stored transfers table where the folder holds one, else the messages' replay."""
        def build():
            if store.exists(self.spark, table_path(self.data_dir, "transfers")):
                return self.table("transfers")
            return lifecycle.transfers_from_steps(self.steps)
        return self._memo("_transfers", build)

    @property
    def resets(self) -> DataFrame:
        return self._memo("_resets", lambda: positions.resets(self.closes, self.table("window_events")))

    @property
    def effects(self) -> DataFrame:
        return self._memo("_effects", lambda: positions.position_effects(self.steps))

    @property
    def balances(self) -> DataFrame:
        return self._memo("_balances", lambda: positions.position_balances(self.effects, self.resets))

    @property
    def legs(self) -> DataFrame:
        return self._memo("_legs", lambda: reconciliation.reconciliation_legs(
            self.steps, reconciliation.match_events(self.closes, self.table("window_events"),
                                                    self.table("settlement_reports"))))
