"""Skew-safe "value just before" within ordered series.

A plain ``lag`` over ``Window.partitionBy(key)`` puts a whole key in one task;
a key holding a third of all rows would then be sorted by a single task. Here
each series is cut into chunks of a monotone chunk column: the lag runs within
(key, chunk), and the first row of a chunk takes the last value of the
previous non-empty chunk, found from a per-chunk aggregate (one row per chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def previous_value(df: DataFrame, keys, order, value: str, chunk: str, out: str = "prev") -> DataFrame:
    """Adds ``out``: ``value`` of the previous row in the same ``keys`` series by
    ``order`` (a column name or list of names), or null for the first row.

    ``chunk`` must be non-decreasing along ``order`` within a series.
    """
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    ordkey = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    local = (df.withColumn(out, F.lag(value).over(w))
             .withColumn("_first_in_chunk", F.row_number().over(w) == 1))
    last = (df.groupBy(*keys, chunk).agg(F.max_by(F.col(value), ordkey).alias("_last")))
    carried = last.select(*keys, chunk, F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(chunk)).alias("_carry"))
    return (local.join(carried, [*keys, chunk], "left")
            .withColumn(out, F.when(F.col("_first_in_chunk"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_first_in_chunk", "_carry"))


def running_count(df: DataFrame, keys, order, flag: str, chunk: str, out: str) -> DataFrame:
    """Adds ``out``: the number of rows with ``flag`` true up to and including this
    row in its ``keys`` series by ``order``. Chunked like ``previous_value``: a
    running sum within (key, chunk) plus the total of all earlier chunks."""
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn(out, F.sum(F.col(flag).cast("long")).over(w))
    per_chunk = df.groupBy(*keys, chunk).agg(F.sum(F.col(flag).cast("long")).alias("_n"))
    before = per_chunk.select(*keys, chunk, F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    return (local.join(before, [*keys, chunk], "left")
            .withColumn(out, F.col(out) + F.col("_before")).drop("_before"))
