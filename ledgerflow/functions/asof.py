"""As-of lookups of facts against a sparse event list, bucketed by day.

Spark has no as-of join.  A range join would fall back to a nested loop and
a union-and-carry-forward window would need one global partition.  Instead
the events are grouped per (key, UTC day) into small sorted arrays, a
calendar of the (key, day) pairs that occur in either input carries the
nearest event of earlier or later days, and the facts join that calendar on
(key, day), an equi-join.  Within the day an array filter finds the event.

The calendar grows with keys and days, not with the number of facts, and
AQE broadcasts it when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(facts: DataFrame, fact_ts: str, events: DataFrame, event_ts: str,
                values: list[str], keys: list[str] | None = None,
                backward: str | None = None, forward: str | None = None,
                backward_inclusive: bool = True, forward_inclusive: bool = False,
                tie_breaker: list[str] | None = None) -> DataFrame:
    """Add struct columns with the nearest event at or before / after each fact.

    ``backward`` names a column holding the latest event with time <= the
    fact's time (< when not inclusive); ``forward`` the earliest event with
    time > the fact's time (>= when inclusive).  Each struct has ``ts`` and
    the ``values`` columns.  ``keys`` restrict the match to equal keys.
    ``tie_breaker`` columns order events with equal time (the latest of a
    tie is the largest).
    """
    keys = list(keys or [])
    tie = list(tie_breaker or [])
    fields = [F.col(event_ts).alias("ts")] + [F.col(c).alias(f"_tb{i}") for i, c in enumerate(tie)]
    fields += [F.col(c) for c in values]
    tagged = events.select(*keys, F.struct(*fields).alias("_ev"), F.to_date(event_ts).alias("_day"))
    ev = tagged.groupBy(*keys, "_day").agg(F.sort_array(F.collect_list("_ev")).alias("_evs"))
    bounds = None
    if keys:
        fact_days = facts.select(*keys, F.to_date(fact_ts).alias("_day")).distinct()
        cal = fact_days.join(ev, keys + ["_day"], "full")
    else:
        # Without keys the calendar is every day from the first to the last event,
        # built from the events alone; facts outside it use the first or last event.
        bounds = tagged.agg(F.min("_day").alias("_lo"), F.max("_day").alias("_hi"),
                            F.min("_ev").alias("_first_ev"), F.max("_ev").alias("_last_ev"))
        days = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("_day"))
        cal = days.join(ev, "_day", "left")
    by_key = Window.partitionBy(*keys).orderBy("_day")
    if backward:
        cal = cal.withColumn("_prev", F.last(F.try_element_at("_evs", F.lit(-1)), True).over(
            by_key.rowsBetween(Window.unboundedPreceding, -1)))
    if forward:
        cal = cal.withColumn("_next", F.first(F.try_element_at("_evs", F.lit(1)), True).over(
            by_key.rowsBetween(1, Window.unboundedFollowing)))
    cal = cal.drop(*[c for c in cal.columns if c not in keys + ["_day", "_evs", "_prev", "_next"]])
    out = facts.withColumn("_day", F.to_date(fact_ts)).join(cal, keys + ["_day"], "left")
    if bounds is not None:
        from ledgerflow.functions.paging import attach
        out = attach(out, bounds)
        after_all, before_all = F.col("_day") > F.col("_hi"), F.col("_day") < F.col("_lo")
        out = (out.withColumn("_prev", F.when(after_all, F.col("_last_ev")).otherwise(F.col("_prev"))
                              if backward else F.lit(None))
                  .withColumn("_next", F.when(before_all, F.col("_first_ev")).otherwise(F.col("_next"))
                              if forward else F.lit(None)))
    t = F.col(fact_ts)
    drop_tb = [f"_tb{i}" for i in range(len(tie))]
    if backward:
        hit = F.filter("_evs", (lambda e: e["ts"] <= t) if backward_inclusive else (lambda e: e["ts"] < t))
        found = F.coalesce(F.try_element_at(hit, F.lit(-1)), F.col("_prev"))
        out = out.withColumn(backward, found.dropFields(*drop_tb) if drop_tb else found)
    if forward:
        hit = F.filter("_evs", (lambda e: e["ts"] >= t) if forward_inclusive else (lambda e: e["ts"] > t))
        found = F.coalesce(F.try_element_at(hit, F.lit(1)), F.col("_next"))
        out = out.withColumn(forward, found.dropFields(*drop_tb) if drop_tb else found)
    return out.drop("_day", "_evs", "_prev", "_next", "_lo", "_hi", "_first_ev", "_last_ev")
