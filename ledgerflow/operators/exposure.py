"""Balances over time: day-end positions, and stretches in which a participant stood above its cap.

Exposure is the committed position and the reserved amount together.  Keys are
participant and currency; a window close or completed settlement returns every
balance to zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.running import running_max
from ledgerflow.operators import ingest, positions
from ledgerflow.session import work_dir

KEY = positions.KEY


def _kept(effects: DataFrame) -> DataFrame:
    """The effects, checkpointed: they are read several times, and each would replay the messages again."""
    work_dir(effects.sparkSession)
    return effects.checkpoint()


def position_history(effects: DataFrame, resets: DataFrame, last_day: str) -> DataFrame:
    """Balances of every key at the end of each UTC day, from its first reserve or commit to ``last_day``.

    Days without activity carry the balances forward, or zeros after a reset.
    """
    running = positions.running_balances(_kept(effects), resets).withColumn("day", F.to_date("event_ts"))
    state = F.struct(*ingest.REPLAY_ORDER, "_epoch", "current_position", "reserved_amount")
    daily = running.groupBy(*KEY, "day").agg(
        F.max(state).alias("_state"), F.max(F.col("change_type").isin("RESERVE", "COMMIT")).alias("_creates"))
    last = F.lit(last_day).cast("date")
    days = daily.groupBy(*KEY).agg(F.min(F.when(F.col("_creates"), F.col("day"))).alias("_first"), F.min("day").alias("_seen"))
    days = days.filter(F.col("_first") <= last).select(*KEY, "_first", F.explode(F.sequence("_seen", last)).alias("day"))
    so_far = Window.partitionBy(*KEY).orderBy("day")
    carried = days.join(daily, [*KEY, "day"], "left").withColumn("_state", F.last("_state", True).over(so_far))
    # The period in force at the end of a day tells whether a reset came after the day's last effect.
    ends = days.select("day").distinct().withColumn(
        "event_ts", F.date_add("day", 1).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))
    ends = positions.with_epochs(ends, resets).select("day", F.col("_epoch").alias("_now"))
    amount = lambda name: F.when(F.col("_state._epoch") == F.col("_now"), F.col(f"_state.{name}")).otherwise(
        F.lit(0)).cast("decimal(28,4)").alias(name)
    return carried.filter(F.col("day") >= F.col("_first")).join(ends, "day").select(
        "day", *KEY, amount("current_position"), amount("reserved_amount"))


def _exposures(effects: DataFrame, resets: DataFrame) -> DataFrame:
    """The exposure of each key after every moment that changed it: its effects, and the resets that end its periods."""
    running = positions.running_balances(effects, resets)
    order = [F.col(c) for c in ingest.REPLAY_ORDER]
    after = running.select(*KEY, "event_ts", F.struct(F.lit(1).alias("effect"), *order, (
        F.col("current_position") + F.col("reserved_amount")).cast("decimal(28,4)").alias("exposure")).alias("_last"))
    periods = resets.select("event_ts", F.coalesce(F.unix_micros(F.lag("event_ts").over(Window.orderBy("event_ts"))),
                                                   F.lit(-1)).alias("_epoch"))
    none = F.struct(F.lit(0).alias("effect"), *[F.lit(None).cast(t).alias(c) for c, t in running.select(*order).dtypes],
                    F.lit(0).cast("decimal(28,4)").alias("exposure"))
    ended = running.select(*KEY, "_epoch").distinct().join(periods, "_epoch").select(*KEY, "event_ts", none.alias("_last"))
    # An effect at the moment of a reset belongs to the new period, so it outranks the reset.
    return after.union(ended).groupBy(*KEY, "event_ts").agg(F.max("_last")["exposure"].alias("exposure"))


def cap_breaches(effects: DataFrame, resets: DataFrame, limit_changes: DataFrame) -> DataFrame:
    """Every stretch of time in which a key's exposure stood above both zero and its cap.

    A breach starts with the first such moment and ends with the next moment that
    is none, or not yet.  All that happens at one moment counts together.  Without
    a limit there is no cap and no breach.
    """
    effects = _kept(effects)
    caps = positions.applied_limits(positions.position_balances(effects, resets), limit_changes)
    caps = caps.groupBy(*KEY, F.col("changed_at").alias("event_ts")).agg(F.max_by("value", "change_id").alias("cap"))
    moments = _exposures(effects, resets).join(caps, [*KEY, "event_ts"], "full").checkpoint()
    known = {f"_{name}": F.when(F.col(name).isNotNull(), F.struct("event_ts", name)) for name in ("exposure", "cap")}
    moments = running_max(moments, KEY, "event_ts", known).select(*KEY, "event_ts", "_exposure.exposure", "_cap.cap")
    above = F.coalesce((F.col("exposure") > 0) & (F.col("exposure") > F.col("cap")), F.lit(False))
    moments = moments.withColumn("_above", above)
    # All moments since the last one without a breach, up to the next one, are one breach.
    clear = F.when(~F.col("_above"), F.col("event_ts"))
    moments = running_max(moments, KEY, "event_ts", {"_clear": clear}, inclusive=False)
    during = lambda column: F.when(F.col("_above"), column)
    return moments.groupBy(*KEY, "_clear").agg(
        F.min(during(F.col("event_ts"))).alias("started_at"), F.min(F.when(~F.col("_above"), F.col("event_ts"))).alias("ended_at"),
        F.max(during(F.col("exposure"))).cast("decimal(28,4)").alias("peak_exposure"),
        F.max(during(F.col("exposure") - F.col("cap"))).cast("decimal(28,4)").alias("peak_excess"),
    ).filter(F.col("started_at").isNotNull()).drop("_clear")
