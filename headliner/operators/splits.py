"""Time-based folds and the check that they do not overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = ("train", "val", "test")


def temporal_split(impressions: DataFrame, test_days: int = 1, val_days: int = 1) -> DataFrame:
    """Tag each impression with a fold by its time relative to the latest one.

    With T the latest time: test is ``time > T - test_days``, val the
    ``val_days`` before that, train the rest; a row on a boundary goes to the
    earlier fold and a null time to none.  T is a scalar subquery, so the
    whole split is one scan plus one map-side aggregate, with no join.
    """
    latest = impressions.select(F.max("time")).scalar()
    test_start = latest - F.make_dt_interval(F.lit(test_days))
    val_start = test_start - F.make_dt_interval(F.lit(val_days))
    t = F.col("time")
    fold = F.when(t > test_start, "test").when(t > val_start, "val").when(t.isNotNull(), "train")
    return impressions.withColumn("fold", fold)


def fold_ranges(split: DataFrame) -> DataFrame:
    """Rows, earliest and latest time of every fold in one pass, empty folds included."""
    aggs = []
    for f in FOLDS:
        in_fold = F.col("fold") == f
        aggs += [F.count(F.when(in_fold, 1)).alias(f"n_{f}"),
                 F.min(F.when(in_fold, F.col("time"))).alias(f"min_{f}"),
                 F.max(F.when(in_fold, F.col("time"))).alias(f"max_{f}")]
    return split.agg(*aggs)


def _before(a: str, b: str):
    """max(a) <= min(b), true when either fold is empty."""
    return (F.col(f"n_{a}") == 0) | (F.col(f"n_{b}") == 0) | (F.col(f"max_{a}") <= F.col(f"min_{b}"))


def leakage_check(split: DataFrame, fail: bool = True) -> DataFrame:
    """One row per fold with its size and time range, and whether folds are ordered.

    Ordered means max(train) <= min(val), max(val) <= min(test) and
    max(train) <= min(test), each pair skipped when a side is empty.  With
    ``fail`` the job raises as soon as the result is computed out of order.
    """
    ranges = fold_ranges(split)
    ordered = _before("train", "val") & _before("val", "test") & _before("train", "test")
    if fail:
        ordered = F.when(ordered, F.lit(True)).otherwise(
            F.raise_error(F.lit("temporal folds overlap in time")).cast("boolean"))
    rows = F.array(*[F.struct(F.lit(f).alias("fold"), F.col(f"n_{f}").cast("bigint").alias("n_rows"),
                              F.col(f"min_{f}").alias("min_time"), F.col(f"max_{f}").alias("max_time"))
                     for f in FOLDS])
    return (ranges.select(F.explode(rows).alias("r"), ordered.alias("ordered"))
            .select("r.fold", "r.n_rows", "r.min_time", "r.max_time", "ordered"))
