"""Order statistics and top-n per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicflow.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def position_within(df: DataFrame, group_cols, order_col: str, out: str = "pos") -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its group in
    ascending ``order_col`` order (ties in arbitrary but fixed order).

    The frame is range-partitioned on (group, order) and sorted, so a large group
    spans many tasks. Each row gets ``monotonically_increasing_id`` (partition in
    the high bits, position in the low bits); per (partition, group) counts, a
    table of at most partitions x groups rows, give each partition's offset
    within each group. The layout is checkpointed so both passes agree.
    """
    group_cols = list(group_cols)
    tagged = cut_lineage(df.repartitionByRange(*group_cols, order_col)
                         .sortWithinPartitions(*group_cols, order_col)
                         .withColumn("_mono", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mono", 33))
    w_local = Window.partitionBy("_part", *group_cols).orderBy("_mono")
    local = tagged.withColumn("_local", F.row_number().over(w_local))
    sizes = tagged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", *group_cols, F.coalesce(F.sum("_n").over(
        Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_part", *group_cols])
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_part", "_mono", "_local", "_offset"))


def exact_median(df: DataFrame, group_cols, value: str, out: str = "median", count_out: str = "n") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an
    even count), from global positions rather than collecting a group."""
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(count_out))
    ranked = position_within(df.select(*group_cols, value), group_cols, value).join(counts, group_cols)
    lo = F.floor((F.col(count_out) + 1) / 2)
    hi = F.ceil((F.col(count_out) + 1) / 2)
    middle = ranked.where((F.col("pos") == lo) | (F.col("pos") == hi))
    return middle.groupBy(*group_cols, count_out).agg(F.avg(value).cast("double").alias(out))


def top_n_per_group(df: DataFrame, group_cols, order, n: int, buckets: int = 64,
                    bucket_col: str | None = None, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (a list of Columns).

    Rows are first cut to the top n within (group, bucket), where the bucket is a
    hash of ``bucket_col`` (or of all columns), so a hot group is spread over
    ``buckets`` tasks; the final ranking sees at most n x buckets rows per group.
    """
    group_cols = list(group_cols)
    h = F.xxhash64(F.col(bucket_col)) if bucket_col else F.xxhash64(*[F.col(c) for c in df.columns])
    staged = df.withColumn("_bucket", F.pmod(h, F.lit(buckets)))
    w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    pre = staged.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r", "_bucket")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    rank_col = rank_col or "_rank"
    top = pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= n)
    return top if rank_col != "_rank" else top.drop("_rank")
