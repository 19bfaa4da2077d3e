"""Running maxima over long histories of single keys.

A window over a key puts its whole history into one task.  Here the history is
cut into time buckets: a window inside each bucket, one over the few buckets of
a key, and a join of the two.  The maximum of ``struct(time, value)`` is the
latest value, so this also carries values forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(rows: DataFrame, keys: list[str], time: str, values: dict[str, Column], inclusive: bool = True,
                bucket_seconds: int = 3600) -> DataFrame:
    """Add columns with the largest value of a key up to each row, itself included if ``inclusive``.

    ``values`` maps the new columns to what they are the largest of.  Times must
    not repeat within a key.
    """
    part = [*keys, "_span"]
    rows = rows.select("*", F.floor(F.unix_micros(time) / F.lit(bucket_seconds * 1_000_000)).alias("_span"),
                       *[value.alias(f"_value_{name}") for name, value in values.items()])
    inside = Window.partitionBy(*part).orderBy(time).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(*part).agg(*[F.max(f"_value_{name}").alias(name) for name in values])
    spans = spans.select(*part, *[F.max(name).over(before).alias(f"_carried_{name}") for name in values])
    rows = rows.select("*", *[F.max(f"_value_{name}").over(inside).alias(f"_inside_{name}") for name in values])
    out = rows.join(spans, part).withColumns({name: F.greatest(f"_inside_{name}", f"_carried_{name}") for name in values})
    return out.drop("_span", *[f"_{kind}_{name}" for kind in ("value", "inside", "carried") for name in values])
