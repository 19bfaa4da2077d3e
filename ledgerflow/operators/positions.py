"""Participant positions, the position journal, limits and headroom.

Position effects come from the transfer replay: a position event reserves,
a fulfil commits and a reject or timeout rolls back, each for the payer and
the transfer's stored amount and currency.  A window close or a completed
settlement resets every balance to zero, which splits each
(participant, currency) history into epochs.

The reserved amount floors at zero after every step, which is not a plain
running sum.  With ``S`` the running sum of the deltas in an epoch, the
floored value is ``S - least(0, running_min(S))`` (Lindley's recursion).
Sums and minima of prefixes are associative, so the scan runs in two
levels: a running window inside each (key, epoch, time bucket), a small
window over the buckets of each (key, epoch) that carries sums and minima
forward, and a join back.  A participant sending a large share of all
payments is then spread over many buckets and tasks instead of one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.asof import asof_lookup
from ledgerflow.functions.filters import all_of, equal, same_text
from ledgerflow.functions.timefn import seconds
from ledgerflow.operators import ingest

BUCKET_SECONDS = 60
KEY = ["dfsp_id", "currency"]

CHANGE_TYPES = {"position": "RESERVE", "fulfil": "COMMIT", "reject": "ROLLBACK", "timeout": "ROLLBACK"}


def position_effects(steps: DataFrame) -> DataFrame:
    """One effect per lifecycle event of an existing transfer with stored payer, amount, currency."""
    kind = F.col("event_kind")
    change = F.when(kind == "position", "RESERVE").when(kind == "fulfil", "COMMIT").otherwise("ROLLBACK")
    eff = steps.filter(F.col("existed") & kind.isin(*CHANGE_TYPES)
                       & F.col("s_payer").isNotNull() & F.col("s_amount").isNotNull()
                       & F.col("s_currency").isNotNull())
    return eff.select(*ingest.RECORD_KEY, "event_ts", "transfer_id",
                      F.col("s_payer").alias("dfsp_id"), F.col("s_currency").alias("currency"),
                      change.alias("change_type"), F.col("s_amount").alias("amount"))


def resets(closes: DataFrame, window_events: DataFrame) -> DataFrame:
    """Times at which every balance returns to zero: closes and settled completions."""
    settled = window_events.filter((F.col("kind") == "completion") & (F.col("state") == "SETTLED"))
    return closes.select("event_ts").unionByName(settled.select("event_ts")).distinct()


def with_epochs(effects: DataFrame, reset_times: DataFrame) -> DataFrame:
    """Tag each effect with its epoch (the latest reset at or before it; -1 before any)
    and whether a later reset closes that epoch."""
    tagged = asof_lookup(effects, "event_ts", reset_times.withColumnRenamed("event_ts", "reset_ts"),
                         "reset_ts", [], backward="_prev_reset", forward="_next_reset")
    return (tagged.withColumn("_epoch", F.coalesce(F.unix_micros(F.col("_prev_reset.ts")), F.lit(-1)))
            .withColumn("_closed", F.col("_next_reset").isNotNull())
            .drop("_prev_reset", "_next_reset"))


def _scan(effects: DataFrame, reset_times: DataFrame, bucket_seconds: int):
    """Per-effect local prefixes and per-bucket carries of the two-level scan."""
    amount = F.col("amount").cast("decimal(28,4)")
    ct = F.col("change_type")
    eff = (with_epochs(effects, reset_times)
           .withColumn("_bucket", F.floor(F.unix_micros("event_ts") / F.lit(bucket_seconds * 1_000_000)))
           .withColumn("_d", F.when(ct == "RESERVE", amount).otherwise(-amount))
           .withColumn("_c", F.when(ct == "COMMIT", amount).otherwise(F.lit(0).cast("decimal(28,4)"))))
    part = KEY + ["_epoch", "_bucket"]
    w1 = Window.partitionBy(*part).orderBy(*ingest.REPLAY_ORDER)
    run = w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w1.rowsBetween(Window.unboundedPreceding, -1)
    local = (eff.withColumn("_s", F.sum("_d").over(run))
             .withColumn("_c_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
             .withColumn("_m", F.min("_s").over(run)))
    buckets = local.groupBy(*part, "_closed").agg(
        F.sum("_d").alias("_T"), F.min("_s").alias("_M"), F.sum("_c").alias("_C"),
        F.max(ct.isin("RESERVE", "COMMIT")).alias("_creates"))
    w2 = Window.partitionBy(*KEY, "_epoch").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (buckets.withColumn("_carry_d", F.coalesce(F.sum("_T").over(w2), F.lit(0)))
               .withColumn("_carry_c", F.coalesce(F.sum("_C").over(w2), F.lit(0))))
    carried = carried.withColumn("_reach", F.col("_carry_d") + F.col("_M"))
    return local, carried


def position_journal(effects: DataFrame, reset_times: DataFrame,
                     bucket_seconds: int = BUCKET_SECONDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per effect with the payer's committed position before and after it.

    ``keep`` names more columns of the effects, or ``_epoch``, that stay.
    """
    local, carried = _scan(effects, reset_times, bucket_seconds)
    part = KEY + ["_epoch", "_bucket"]
    joined = local.join(carried.select(*part, "_carry_c"), part)
    before = (F.col("_carry_c") + F.col("_c_before")).cast("decimal(28,4)")
    moves = F.col("change_type").isin("RESERVE", "COMMIT")
    zero = F.lit(0).cast("decimal(28,4)")
    return joined.select(
        *ingest.RECORD_KEY, "transfer_id", "dfsp_id", "currency", "change_type",
        F.col("amount").cast("decimal(18,4)").alias("amount"),
        F.when(moves, before).otherwise(zero).alias("position_before"),
        F.when(moves, (before + F.col("amount")).cast("decimal(28,4)")).otherwise(zero).alias("position_after"),
        seconds(F.col("event_ts")).alias("created_at"), *keep)


def period_balances(effects: DataFrame, reset_times: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Closing balances of every payer and currency for each period between two resets.

    ``_epoch`` is the period's start (-1 before the first reset), ``_closed``
    says that a reset ended it, and ``_creates`` that the payer reserved or
    committed something in it.
    """
    _, carried = _scan(effects, reset_times, bucket_seconds)
    final = carried.groupBy(*KEY, "_epoch", "_closed").agg(
        F.sum("_T").alias("_S"), F.min("_reach").alias("_low"), F.sum("_C").alias("_P"), F.max("_creates").alias("_creates"))
    return final.select(*KEY, "_epoch", "_closed", "_creates", F.col("_P").cast("decimal(28,4)").alias("current_position"),
                        (F.col("_S") - F.least(F.lit(0), F.col("_low"))).cast("decimal(28,4)").alias("reserved_amount"))


def balances_from_periods(periods: DataFrame) -> DataFrame:
    """The balances of :func:`position_balances` from those of :func:`period_balances`."""
    zero = F.lit(0).cast("decimal(28,4)")
    now = lambda name: F.coalesce(F.sum(F.when(~F.col("_closed"), F.col(name))), zero).cast("decimal(28,4)").alias(name)
    return (periods.groupBy(*KEY).agg(now("current_position"), now("reserved_amount"), F.max("_creates").alias("_creates"))
            .filter("_creates").drop("_creates"))


def running_balances(effects: DataFrame, reset_times: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The effects with the payer's committed position and floored reserved amount after each of them."""
    local, carried = _scan(effects, reset_times, bucket_seconds)
    part = KEY + ["_epoch", "_bucket"]
    earlier = Window.partitionBy(*KEY, "_epoch").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.withColumn("_low", F.min("_reach").over(earlier))
    after = F.col("_carry_d") + F.col("_s")
    lowest = F.least(F.lit(0), F.col("_low"), F.col("_carry_d") + F.col("_m"))
    return local.join(carried.select(*part, "_carry_d", "_carry_c", "_low"), part).select(
        *effects.columns, "_epoch",
        (F.col("_carry_c") + F.col("_c_before") + F.col("_c")).cast("decimal(28,4)").alias("current_position"),
        (after - lowest).cast("decimal(28,4)").alias("reserved_amount"))


def position_balances(effects: DataFrame, reset_times: DataFrame,
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Current committed position and floored reserved amount per payer and currency.

    Keys that ever reserved or committed appear; only the epoch after the
    latest reset counts, so a key idle since then shows zeros.
    """
    _, carried = _scan(effects, reset_times, bucket_seconds)
    live = ~F.col("_closed")
    final = carried.groupBy(*KEY).agg(
        F.sum(F.when(live, F.col("_T"))).alias("_S"), F.min(F.when(live, F.col("_reach"))).alias("_low"),
        F.sum(F.when(live, F.col("_C"))).alias("_P"), F.max("_creates").alias("_creates"))
    reserved = F.col("_S") - F.least(F.lit(0), F.col("_low"))
    zero = F.lit(0).cast("decimal(28,4)")
    return final.filter(F.col("_creates")).select(
        *KEY,
        F.coalesce(F.col("_P").cast("decimal(28,4)"), zero).alias("current_position"),
        F.coalesce(reserved.cast("decimal(28,4)"), zero).alias("reserved_amount"))


def search_journal(journal: DataFrame, dfsp_id: str | None = None, transfer_id: str | None = None) -> DataFrame:
    """Journal rows of a participant (case ignored) or of a transfer."""
    return journal.filter(all_of(same_text("dfsp_id", dfsp_id), equal("transfer_id", transfer_id)))


def limit_history(limit_changes: DataFrame) -> DataFrame:
    """Each limit setting with the value it replaced, newest first.

    Participant ids compare without case; a null currency is its own group.
    """
    sets = limit_changes.filter(F.col("op") == "set")
    grp = Window.partitionBy(F.upper("dfsp_id"), "limit_type", "currency").orderBy("changed_at", "change_id")
    return (sets.withColumn("previous_value", F.lag("value", 1, Decimal(0)).over(grp))
            .select("change_id", "dfsp_id", "limit_type", "currency", "value",
                    F.col("previous_value").cast("decimal(18,4)").alias("previous_value"),
                    F.coalesce("changed_by", F.lit("admin")).alias("changed_by"), "changed_at")
            .orderBy(F.col("changed_at").desc(), F.col("change_id").desc()))


def applied_limits(balances: DataFrame, limit_changes: DataFrame) -> DataFrame:
    """The limit changes that take effect, by :func:`apply_limits`, with ids and currencies upper-cased."""
    ch = (limit_changes
          .filter(F.col("dfsp_id").isNotNull() & F.col("currency").isNotNull() & F.col("value").isNotNull())
          .select(F.upper("dfsp_id").alias("dfsp_id"), F.upper("currency").alias("currency"),
                  "op", "value", "changed_at", "change_id"))
    known = balances.select(F.upper("dfsp_id").alias("dfsp_id"), F.upper("currency").alias("currency")).distinct()
    ch = ch.join(known.withColumn("_in_balances", F.lit(True)), KEY, "left")
    ch = ch.withColumn("_first_set", F.min(F.when(F.col("op") == "set", F.struct("changed_at", "change_id"))).over(
        Window.partitionBy(*KEY)))
    return ch.filter((F.col("op") == "set")
                     | ((F.col("op") == "update") & (F.col("value") >= 0)
                        & (F.coalesce(F.col("_in_balances"), F.lit(False))
                           | (F.struct("changed_at", "change_id") > F.col("_first_set"))))).drop("_in_balances", "_first_set")


def apply_limits(balances: DataFrame, limit_changes: DataFrame) -> DataFrame:
    """Positions with their net debit cap and headroom after all limit changes.

    A set fixes the cap whatever the limit type and creates a missing key;
    an update needs a value >= 0 and a key that exists (in the balances or
    through an earlier set).  Ids and currencies are upper-cased.
    """
    bal = balances.select(F.upper("dfsp_id").alias("dfsp_id"), F.upper("currency").alias("currency"),
                          "current_position", "reserved_amount")
    bal = bal.groupBy(*KEY).agg(F.sum("current_position").alias("current_position"),
                                F.sum("reserved_amount").alias("reserved_amount"))
    ch = applied_limits(bal, limit_changes)
    latest = Window.partitionBy(*KEY).orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
    caps = (ch.withColumn("_rn", F.row_number().over(latest))
            .filter(F.col("_rn") == 1)
            .select(*KEY, F.col("value").alias("net_debit_cap"), (F.col("op") == "set").alias("_creates")))
    created = caps.filter(F.col("_creates")).select(*KEY)
    set_keys = (ch.filter(F.col("op") == "set").select(*KEY).distinct())
    keys = bal.select(*KEY).unionByName(set_keys).unionByName(created).distinct()
    zero = F.lit(0).cast("decimal(28,4)")
    out = (keys.join(bal, KEY, "left").join(caps.select(*KEY, "net_debit_cap"), KEY, "left")
           .select(*KEY,
                   F.coalesce("current_position", zero).cast("decimal(28,4)").alias("current_position"),
                   F.coalesce("reserved_amount", zero).cast("decimal(28,4)").alias("reserved_amount"),
                   F.coalesce("net_debit_cap", F.lit(0).cast("decimal(18,4)")).cast("decimal(18,4)").alias("net_debit_cap")))
    return out.withColumn("available", (F.col("net_debit_cap") - F.col("current_position")
                                        - F.col("reserved_amount")).cast("decimal(28,4)"))


def position_overview(limits: DataFrame, participants: DataFrame) -> DataFrame:
    """Positions with the participant's name and headroom, by participant and currency."""
    names = (participants.select(F.upper("dfsp_id").alias("_id"), "name")
             .groupBy("_id").agg(F.min("name").alias("dfsp_name")))
    return (limits.join(names, limits["dfsp_id"] == names["_id"], "left")
            .select("dfsp_id", "currency", "dfsp_name", "current_position", "reserved_amount",
                    "net_debit_cap",
                    (F.col("net_debit_cap") - F.col("current_position") - F.col("reserved_amount"))
                    .cast("decimal(28,4)").alias("available"))
            .orderBy("dfsp_id", "currency"))


# Reference SQL (DuckDB, raw tables as views) stating what the limit history returns.
LIMIT_HISTORY_SQL = """
SELECT change_id, dfsp_id, limit_type, currency, value,
       lag(value, 1, 0) OVER (PARTITION BY upper(dfsp_id), limit_type, currency
                              ORDER BY changed_at, change_id) AS previous_value,
       coalesce(changed_by, 'admin') AS changed_by, changed_at
FROM limit_changes WHERE op = 'set'
"""
