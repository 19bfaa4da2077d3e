"""Transfer analytics: filters, searches, dashboards, report rows and statements.

Every report is an aggregate or a sorted list over the transfers table.
Filters are plain Column predicates, so Catalyst pushes them into the scan
of a stored transfers table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.paging import number_rows, top_k
from ledgerflow.functions.timefn import whole_seconds_between

STATUSES = ["COMMITTED", "FAILED", "TIMEOUT", "RECEIVED", "RESERVED", "CANCELLED"]
REPORT_COLUMNS = ["transfer_id", "transaction_id", "quote_id", "payer_fsp", "payee_fsp", "amount",
                  "currency", "status", "error_code", "error_message", "ilp_packet", "condition_value",
                  "fulfilment", "expiration", "completed_at", "created_at"]


def _count(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _day(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def transfer_filter(preset: str | None = None, start=None, end=None, dfsp: str | None = None,
                    direction: str | None = None, status: str | None = "ALL",
                    as_of: dt.date | str | None = None) -> Column:
    """Report predicate on whole UTC days of ``created_at``.

    A preset (today, yesterday, this_week from Monday with no upper bound)
    beats the day range; a lone end is ignored.  SEND tests the payer,
    RECEIVE the payee, anything else either.  Status ALL means no filter.
    """
    day = F.to_date("created_at")
    cond = F.lit(True)
    today = _day(as_of)
    if preset in ("today", "yesterday", "this_week"):
        if preset == "today":
            cond = cond & (day == F.lit(today))
        elif preset == "yesterday":
            cond = cond & (day == F.lit(today - dt.timedelta(days=1)))
        else:
            cond = cond & (day >= F.lit(today - dt.timedelta(days=today.weekday())))
    elif start is not None:
        cond = cond & (day >= F.lit(_day(start)))
        if end is not None:
            cond = cond & (day <= F.lit(_day(end)))
    if dfsp:
        who = F.upper(F.lit(dfsp))
        if direction == "SEND":
            cond = cond & (F.upper("payer_fsp") == who)
        elif direction == "RECEIVE":
            cond = cond & (F.upper("payee_fsp") == who)
        else:
            cond = cond & ((F.upper("payer_fsp") == who) | (F.upper("payee_fsp") == who))
    if status and status != "ALL":
        cond = cond & (F.col("status") == status)
    return cond


def filter_transfers(transfers: DataFrame, **filters) -> DataFrame:
    return transfers.filter(transfer_filter(**filters)).select(*REPORT_COLUMNS)


def created_between(start, end) -> Column:
    """Timestamp range on created_at, both ends inclusive (a bare date is midnight)."""
    return ((F.col("created_at") >= F.lit(start).cast("timestamp"))
            & (F.col("created_at") <= F.lit(end).cast("timestamp")))


def search_transfers(transfers: DataFrame, search: str | None = None, status: str | None = None,
                     start=None, end=None, payer: str | None = None, payee: str | None = None,
                     currency: str | None = None, page_size: int = 20) -> DataFrame:
    """Matching transfers newest first, numbered, with total and page count."""
    t = transfers
    if search:
        t = t.filter(F.col("transfer_id").ilike(f"%{search}%"))
    if status:
        t = t.filter(F.col("status") == status)
    if start:
        t = t.filter(F.col("created_at") >= F.lit(start).cast("timestamp"))
    if end:
        t = t.filter(F.col("created_at") <= F.lit(end).cast("timestamp"))
    if payer:
        t = t.filter(F.upper("payer_fsp") == payer.upper())
    if payee:
        t = t.filter(F.upper("payee_fsp") == payee.upper())
    if currency:
        t = t.filter(F.upper("currency") == currency.upper())
    t = t.select("transfer_id", "payer_fsp", "payee_fsp", "amount", "currency", "status", "error_code",
                 "error_message", "created_at", "completed_at")
    out = number_rows(t, [F.col("created_at").desc(), F.col("transfer_id").asc()], total="total",
                      page_size=page_size)
    return out.select("row_no", "transfer_id", "payer_fsp", "payee_fsp", "amount", "currency", "status",
                      "error_code", "error_message", "created_at", "completed_at", "total", "pages")


def _duration() -> Column:
    return whole_seconds_between(F.col("created_at"), F.col("completed_at"))


def transfer_stats(transfers: DataFrame, currency: str | None = None, start=None, end=None) -> DataFrame:
    t = transfers
    if currency:
        t = t.filter(F.col("currency") == currency)
    if start and end:
        t = t.filter(created_between(start, end))
    st = F.col("status")
    committed = st == "COMMITTED"
    return t.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        _count(committed).alias("committed"), _count(st == "FAILED").alias("failed"),
        _count(st == "TIMEOUT").alias("timeout"),
        F.sum(F.when(committed, F.col("amount"))).cast("decimal(28,4)").alias("committed_volume"),
        F.avg(F.when(committed & F.col("completed_at").isNotNull(), _duration())).cast("double")
        .alias("avg_complete_sec"))


def _status_counts(t: DataFrame) -> DataFrame:
    st = F.col("status")
    return t.agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                 *[_count(st == s).alias(s.lower()) for s in STATUSES])


def status_summary(transfers: DataFrame, start, end) -> DataFrame:
    """Status counts over created_at in [start, end] with success % of the total."""
    counts = _status_counts(transfers.filter(created_between(start, end)))
    pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("committed") / F.col("total") * 100, 2))
    return counts.withColumn("success_pct", pct.cast("double"))


def volume_by_currency(transfers: DataFrame, start, end) -> DataFrame:
    c = transfers.filter(created_between(start, end) & (F.col("status") == "COMMITTED"))
    return c.groupBy("currency").agg(F.sum("amount").cast("decimal(28,4)").alias("volume"),
                                     F.count(F.lit(1)).cast("bigint").alias("count"))


def hourly_activity(transfers: DataFrame, as_of) -> DataFrame:
    """Transfers per creation hour since ``as_of`` - 24 h, oldest hour first."""
    since = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 24 HOURS")
    t = transfers.filter(F.col("created_at") >= since)
    return hourly_counts(t).orderBy("hour_start")


def hourly_counts(transfers: DataFrame) -> DataFrame:
    st = F.col("status")
    return transfers.groupBy(F.date_trunc("hour", "created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"), _count(st == "COMMITTED").alias("success"),
        _count(st == "FAILED").alias("failed"))


def top_payers(transfers: DataFrame, k: int = 5) -> DataFrame:
    c = transfers.filter(F.col("status") == "COMMITTED")
    agg = c.groupBy("payer_fsp").agg(F.sum("amount").cast("decimal(28,4)").alias("volume"),
                                     F.count(F.lit(1)).cast("bigint").alias("count"))
    ranked = top_k(agg, [F.col("volume").desc_nulls_last(), F.col("payer_fsp").asc_nulls_last()], k)
    return ranked.select("rank", "payer_fsp", "volume", "count")


def dashboard(transfers: DataFrame, start, end, as_of, k: int = 5) -> dict[str, DataFrame]:
    """One dashboard refresh: the four panels over one read of the transfers.

    The caller should pass a stored (or checkpointed) transfers table, so
    the four small aggregates share its scan instead of four replays.
    """
    return {"status_summary": status_summary(transfers, start, end),
            "volume_by_currency": volume_by_currency(transfers, start, end),
            "hourly_activity": hourly_activity(transfers, as_of),
            "top_payers": top_payers(transfers, k)}


def dashboard_panels(transfers: DataFrame, start, end, as_of, k: int = 5) -> DataFrame:
    """One dashboard refresh as long rows (panel, key, metric, value), from one read.

    The four panels are grouping sets of one aggregation: () for the status
    summary, currency for volumes, creation hour for hourly activity and
    payer for the top payers.  Each panel's own filter is a condition inside
    its aggregates, so the transfers are scanned once and shuffled once.
    """
    st = F.col("status")
    in_period = created_between(start, end)
    recent = F.col("created_at") >= (F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 24 HOURS"))
    committed = st == "COMMITTED"
    t = transfers.select("status", "currency", "payer_fsp", "amount", "created_at",
                         F.date_trunc("hour", "created_at").alias("hour_start"),
                         in_period.alias("_in"), recent.alias("_recent"))
    g = t.groupingSets([[], ["currency"], ["hour_start"], ["payer_fsp"]], "currency", "hour_start", "payer_fsp").agg(
        F.grouping_id().alias("_gid"),
        F.count_if(F.col("_in")).cast("bigint").alias("total"),
        *[F.count_if(F.col("_in") & (st == s)).cast("bigint").alias(s.lower()) for s in STATUSES],
        F.sum(F.when(F.col("_in") & committed, F.col("amount"))).cast("decimal(28,4)").alias("period_volume"),
        F.count_if(F.col("_recent")).cast("bigint").alias("recent_total"),
        F.count_if(F.col("_recent") & committed).cast("bigint").alias("recent_success"),
        F.count_if(F.col("_recent") & (st == "FAILED")).cast("bigint").alias("recent_failed"),
        F.sum(F.when(committed, F.col("amount"))).cast("decimal(28,4)").alias("all_volume"),
        F.count_if(committed).cast("bigint").alias("all_committed"))
    # grouping_id bits follow the column order (currency, hour_start, payer_fsp): 0 marks a grouped column.
    summary_gid, currency_gid, hour_gid, payer_gid = 7, 3, 5, 6

    def long(panel, frame, key, metrics):
        return frame.select(F.lit(panel).alias("panel"), key.cast("string").alias("key"), F.explode(F.map_from_arrays(
            F.array(*[F.lit(m) for m in metrics]), F.array(*[F.col(m).cast("string") for m in metrics])))
            .alias("metric", "value"))
    summary = g.filter(F.col("_gid") == summary_gid).withColumn(
        "success_pct", F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
            F.round(F.col("committed") / F.col("total") * 100, 2)))
    volumes = (g.filter((F.col("_gid") == currency_gid) & (F.col("committed") > 0))
               .select("currency", F.col("period_volume").alias("volume"), F.col("committed").alias("count")))
    hourly = (g.filter((F.col("_gid") == hour_gid) & (F.col("recent_total") > 0))
              .select("hour_start", F.col("recent_total").alias("total"), F.col("recent_success").alias("success"),
                      F.col("recent_failed").alias("failed")))
    payers = g.filter((F.col("_gid") == payer_gid) & (F.col("all_committed") > 0)).select(
        "payer_fsp", F.col("all_volume").alias("volume"), F.col("all_committed").alias("count"))
    top = top_k(payers, [F.col("volume").desc_nulls_last(), F.col("payer_fsp").asc_nulls_last()], k)
    parts = [
        long("status_summary", summary, F.lit(None), ["total"] + [s.lower() for s in STATUSES] + ["success_pct"]),
        long("volume_by_currency", volumes, F.col("currency"), ["volume", "count"]),
        long("hourly_activity", hourly, F.col("hour_start"), ["total", "success", "failed"]),
        long("top_payers", top, F.concat_ws(":", F.col("rank").cast("string"), F.col("payer_fsp")), ["volume", "count"]),
    ]
    out = parts[0]
    for frame in parts[1:]:
        out = out.unionByName(frame)
    return out


def report_rows(transfers: DataFrame, **filters) -> DataFrame:
    """Filtered transfers newest first with whole seconds to complete."""
    t = transfers.filter(transfer_filter(**filters)).select(
        "transfer_id", "payer_fsp", "payee_fsp", "amount", "currency", "status", "created_at",
        "completed_at", F.when(F.col("completed_at").isNotNull(), _duration()).alias("duration_sec"))
    order = [F.col("created_at").desc(), F.col("transfer_id").asc()]
    out = number_rows(t, order)
    return out.select("row_no", "transfer_id", "payer_fsp", "payee_fsp", "amount", "currency", "status",
                      "created_at", "completed_at", "duration_sec")


def report_summary(transfers: DataFrame, **filters) -> DataFrame:
    t = transfers.filter(transfer_filter(**filters))
    st = F.col("status")
    return t.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        _count(st == "COMMITTED").alias("committed"), _count(st == "FAILED").alias("failed"),
        _count(st == "TIMEOUT").alias("timeout"), _count(st == "RECEIVED").alias("prepared"),
        _count(st == "RESERVED").alias("reserved"),
        F.sum(F.when(st == "COMMITTED", F.col("amount"))).cast("decimal(28,4)").alias("committed_amount"),
        F.count_distinct("currency").cast("bigint").alias("currencies"),
        F.count_distinct("payer_fsp").cast("bigint").alias("payers"),
        F.count_distinct("payee_fsp").cast("bigint").alias("payees"))


def corridor_performance(transfers: DataFrame) -> DataFrame:
    """Outcomes, volume and exact median and 95th percentile of completion time by payer, payee and currency.

    Transfers are counted per duration first, so a corridor with very many of
    them comes together as one row for each number of seconds.
    """
    corridor = ["payer_fsp", "payee_fsp", "currency"]
    st, counts = F.col("status"), ["total", "committed", "failed", "timeout"]
    done = (st == "COMMITTED") & F.col("completed_at").isNotNull()
    rows = transfers.filter(F.col("payer_fsp").isNotNull() & F.col("payee_fsp").isNotNull())
    rows = rows.groupBy(*corridor, F.when(done, _duration()).alias("_sec")).agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(st == name.upper()).alias(name) for name in counts[1:]],
        F.sum(F.when(st == "COMMITTED", F.col("amount"))).alias("_volume"))
    timed = F.when(F.col("_sec").isNotNull(), F.col("total"))
    whole = Window.partitionBy(*corridor)
    rows = rows.withColumn("_n", F.sum(timed).over(whole)).withColumn(
        "_upto", F.sum(timed).over(whole.orderBy("_sec").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    share = lambda percent: F.min(F.when(100 * F.col("_upto") >= percent * F.col("_n"), F.col("_sec"))).cast("bigint")
    return rows.groupBy(*corridor).agg(
        *[F.sum(name).cast("bigint").alias(name) for name in counts],
        F.coalesce(F.sum("_volume"), F.lit(0)).cast("decimal(28,4)").alias("committed_volume"),
        share(50).alias("median_sec"), share(95).alias("p95_sec"))


def filter_caption(**filters) -> str:
    parts = []
    if filters.get("preset"):
        parts.append(f"Period: {filters['preset']}")
    elif filters.get("start"):
        parts.append(f"From {filters['start']}" + (f" to {filters['end']}" if filters.get("end") else ""))
    if filters.get("dfsp"):
        parts.append(f"Participant: {filters['dfsp']} ({filters.get('direction') or 'ALL'})")
    if filters.get("status") and filters["status"] != "ALL":
        parts.append(f"Status: {filters['status']}")
    return "; ".join(parts) or "All transfers"


def report_metrics(transfers: DataFrame, **filters) -> DataFrame:
    """Metric, value and note rows for a report's summary sheet.

    Six counts, the committed amount to 2 dp, the mean completion time of
    committed transfers to 1 dp (N/A without any), success and failure percentages to 1 dp
    and a caption of the filters.
    """
    t = transfers.filter(transfer_filter(**filters))
    st = F.col("status")
    a = t.agg(F.count(F.lit(1)).alias("total"), F.count_if(st == "COMMITTED").alias("committed"),
              F.count_if(st == "FAILED").alias("failed"), F.count_if(st == "TIMEOUT").alias("timeout"),
              F.count_if(st == "RECEIVED").alias("prepared"), F.count_if(st == "RESERVED").alias("reserved"),
              F.sum(F.when(st == "COMMITTED", F.col("amount"))).alias("amount"),
              F.avg(F.when((st == "COMMITTED") & F.col("completed_at").isNotNull(), _duration())).alias("avg_sec"))
    pct = lambda c: F.when(F.col("total") == 0, F.lit("0.0")).otherwise(
        F.format_number(F.col(c) / F.col("total") * 100, 1))
    def row(i, metric, value, note):
        return F.struct(F.lit(i).alias("ordinal"), F.lit(metric).alias("metric"),
                        value.cast("string").alias("value"), F.lit(note).alias("note"))
    rows = F.array(
        row(1, "Total transfers", F.col("total"), "all statuses"),
        row(2, "Committed", F.col("committed"), "status COMMITTED"),
        row(3, "Failed", F.col("failed"), "status FAILED"),
        row(4, "Timeout", F.col("timeout"), "status TIMEOUT"),
        row(5, "Prepared", F.col("prepared"), "status RECEIVED"),
        row(6, "Reserved", F.col("reserved"), "status RESERVED"),
        row(7, "Committed amount", F.format_number(F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(28,4)"), 2),
            "sum over all currencies"),
        row(8, "Average completion (sec)", F.coalesce(F.format_number(F.col("avg_sec"), 1), F.lit("N/A")),
            "created to completed"),
        row(9, "Success rate (%)", pct("committed"), "committed / total"),
        row(10, "Failure rate (%)", pct("failed"), "failed / total"),
        row(11, "Filters", F.lit(filter_caption(**filters)), "report parameters"),
    )
    return a.select(F.inline(rows))


def export_report(transfers: DataFrame, **filters) -> DataFrame:
    """Export rows newest first, numbered, amount null as 0, plus a TOTAL row."""
    t = transfers.filter(transfer_filter(**filters)).select(
        "transfer_id", "payer_fsp", "payee_fsp",
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(28,4)").alias("amount"), "currency", "status",
        "created_at", "completed_at",
        F.when(F.col("completed_at").isNotNull(), _duration()).alias("duration_sec"))
    order = [F.col("created_at").desc(), F.col("transfer_id").asc()]
    rows = number_rows(t, order)
    total = rows.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,4)").alias("amount")).select(
        F.lit(None).cast("bigint").alias("row_no"), F.lit("TOTAL").alias("transfer_id"),
        F.lit(None).cast("string").alias("payer_fsp"), F.lit(None).cast("string").alias("payee_fsp"), "amount",
        F.lit(None).cast("string").alias("currency"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("completed_at"),
        F.lit(None).cast("bigint").alias("duration_sec"))
    cols = ["row_no", "transfer_id", "payer_fsp", "payee_fsp", "amount", "currency", "status", "created_at",
            "completed_at", "duration_sec"]
    return rows.select(*cols).unionByName(total)


def _participant_sides(transfers: DataFrame) -> DataFrame:
    """Each transfer once per distinct participant it involves (payer or payee)."""
    return transfers.select("*", F.explode(F.array_distinct(F.array(F.upper("payer_fsp"), F.upper("payee_fsp"))))
                            .alias("_who")).filter(F.col("_who").isNotNull())


def participant_stats(transfers: DataFrame, participants: DataFrame) -> DataFrame:
    """Per registry participant: transfers as payer or payee (self-transfers once)."""
    sides = _participant_sides(transfers)
    st = F.col("status")
    agg = sides.groupBy("_who").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"), _count(st == "COMMITTED").alias("committed"),
        _count(st == "FAILED").alias("failed"),
        F.sum(F.when(st == "COMMITTED", F.col("amount"))).alias("_vol"))
    p = participants.select("dfsp_id", "name", F.upper("dfsp_id").alias("_who"))
    zero = F.lit(0).cast("bigint")
    return p.join(agg, "_who", "left").select(
        "dfsp_id", "name", F.coalesce("total", zero).alias("total"),
        F.coalesce("committed", zero).alias("committed"), F.coalesce("failed", zero).alias("failed"),
        F.coalesce(F.col("_vol"), F.lit(0)).cast("decimal(28,4)").alias("committed_volume"))


def participant_statements(transfers: DataFrame, participants: DataFrame, limits: DataFrame,
                           as_of) -> DataFrame:
    """Daily statement per participant with an email, for transfers created on ``as_of``."""
    day = transfers.filter(F.to_date("created_at") == F.lit(as_of).cast("date"))
    sides = _participant_sides(day)
    st = F.col("status")
    committed = st == "COMMITTED"
    agg = sides.groupBy("_who").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"), _count(committed).alias("committed"),
        _count(st == "FAILED").alias("failed"),
        F.sum(F.when(committed & (F.upper("payer_fsp") == F.col("_who")), F.col("amount"))).alias("_sent"),
        F.sum(F.when(committed & (F.upper("payee_fsp") == F.col("_who")), F.col("amount"))).alias("_recv"))
    p = participants.filter(F.col("email").isNotNull() & (F.col("email") != "")).select(
        "dfsp_id", "email", F.upper("dfsp_id").alias("_who"), F.upper("currency").alias("_cur"))
    lim = limits.select(F.col("dfsp_id").alias("_who"), F.col("currency").alias("_cur"),
                        F.col("current_position").alias("position"), F.col("net_debit_cap").alias("cap"))
    zero_n = F.lit(0).cast("bigint")
    zero = F.lit(0).cast("decimal(28,4)")
    out = p.join(agg, "_who", "left").join(lim, ["_who", "_cur"], "left").select(
        "dfsp_id", "email", F.coalesce("total", zero_n).alias("total"),
        F.coalesce("committed", zero_n).alias("committed"), F.coalesce("failed", zero_n).alias("failed"),
        F.coalesce(F.col("_sent"), zero).cast("decimal(28,4)").alias("sent"),
        F.coalesce(F.col("_recv"), zero).cast("decimal(28,4)").alias("received"),
        "position", "cap")
    net = (F.col("received") - F.col("sent")).cast("decimal(28,4)")
    return out.select(
        "dfsp_id", "email", "total", "committed", "failed", "sent", "received", net.alias("net"),
        F.when(net >= 0, "Receivable").otherwise("Payable").alias("direction"),
        F.col("position").cast("decimal(28,4)").alias("position"), F.col("cap").cast("decimal(18,4)").alias("cap"),
        (F.col("cap") - F.col("position")).cast("decimal(28,4)").alias("headroom"))


def approx_report_summary(transfers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per completion day of committed transfers: exact count, approximate distincts.

    HyperLogLog++ sketches merge map-side, so no task sees all values; each
    estimate is capped at the exact row count.
    """
    c = transfers.filter((F.col("status") == "COMMITTED") & F.col("completed_at").isNotNull())
    g = c.groupBy(F.to_date("completed_at").alias("completed_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("committed"),
        F.approx_count_distinct("payer_fsp", rsd).alias("_payers"),
        F.approx_count_distinct("payee_fsp", rsd).alias("_payees"),
        F.approx_count_distinct("transfer_id", rsd).alias("_transfers"))
    cap = lambda c: F.least(F.col(c), F.col("committed")).cast("bigint")
    return g.select("completed_date", "committed", cap("_payers").alias("payers"),
                    cap("_payees").alias("payees"), cap("_transfers").alias("transfers"))
