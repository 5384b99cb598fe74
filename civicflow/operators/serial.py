"""Serial numbering in a global order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicflow.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def with_serial_id(df: DataFrame, order_cols, name: str = "id") -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ascending ``order_cols`` order (nulls first).

    The frame is range-partitioned and sorted, tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, position in
    the low bits) and checkpointed so the layout is fixed. Per-partition counts,
    one row per partition, give each partition its offset.
    """
    cols = [F.col(c).asc_nulls_first() for c in order_cols]
    tagged = cut_lineage(df.orderBy(*cols).withColumn("_mono", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mono", 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # one row per partition: a bounded broadcast
    out = tagged.join(F.broadcast(offsets), "_part")
    serial = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return out.withColumn(name, serial).drop("_part", "_mono", "_offset")
