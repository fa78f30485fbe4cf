"""Exact ranks over large groups without funnelling a group through one task.

A window ``row_number()`` partitioned by a key sends the whole key to one
task.  When a key can hold a large share of the data (one run of a huge
evaluation, say), ranks are computed instead from a distributed range sort:
rows are range-partitioned and sorted, the sorted table is checkpointed so
that partition contents are fixed, and each row's rank is its position in its
partition plus the number of rows of the same key in earlier partitions.
Only the per-partition counts (partitions x keys rows) are combined globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _sort_key(c):
    return c if isinstance(c, Column) else F.col(c)


def ranked(df: DataFrame, keys: list[str], order: list, rank_col: str = "rank") -> DataFrame:
    """Add a 1-based ``rank_col`` within each ``keys`` group, by ``order`` (a total order).

    ``order`` must break all ties, otherwise ranks among tied rows are
    arbitrary.
    """
    spark = df.sparkSession
    from headliner.session import checkpoint_dir
    checkpoint_dir(spark)
    sort_cols = [F.col(k) for k in keys] + [_sort_key(c) for c in order]
    plain = [F.col(k) for k in keys] + [_sort_key(c) for c in order]
    stable = df.repartitionByRange(*plain).sortWithinPartitions(*sort_cols).checkpoint(eager=True)
    tagged = stable.withColumn("_id", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_id", _LOCAL_BITS)).withColumn(
        "_local", F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    blocks = tagged.groupBy("_part", *keys).agg(F.count("*").alias("_n"), F.min("_local").alias("_first"))
    spec = Window.partitionBy(*keys) if keys else Window
    before = spec.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = tagged.join(blocks.select("_part", *keys, "_offset", "_first"), ["_part", *keys])
    return out.withColumn(rank_col, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("bigint")).drop(
        "_id", "_part", "_local", "_offset", "_first")
