"""Ranking runs produced by outside systems, validated for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.functions.arrays import empty_strings
from headliner.sources.tables import RANKING_RUNS, table_path

RUN_COLUMNS = ["run_id", "impression_id", "user_id", "split", "candidates", "labels", "ranked"]


def numbered_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking runs with a ``row_key`` that grows in input order: by file name, then by row of the file.

    Scans hand out files by size, so only the files' own metadata tell the order.
    """
    runs = spark.read.schema(RANKING_RUNS).parquet(table_path(data_dir, "ranking_runs")).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = sorted(r["_file"] for r in runs.select("_file").distinct().collect())  # one name for each file
    order = spark.createDataFrame(list(enumerate(files)), "_number long, _file string")
    return runs.join(order, "_file").withColumn("row_key", F.shiftleft("_number", 40) + F.col("_row")).drop("_file", "_row", "_number")


def annotate_runs(runs: DataFrame, run_id: str | None = None) -> DataFrame:
    """Attach a row key and the reason a row cannot be evaluated (null if it can).

    The row key, unless there is one already, is taken right after the scan,
    before any shuffle, so it is stable when the scan is recomputed; repeated
    rows of one impression get their own keys.
    """
    if run_id is not None:
        runs = runs.where(F.col("run_id") == run_id)
    keyed = runs if "row_key" in runs.columns else runs.withColumn("row_key", F.monotonically_increasing_id())
    reason = (F.when(F.size("candidates") != F.size("labels"), F.lit("candidate and label lengths differ"))
              .when(F.exists("labels", lambda x: x.isNull() | ~x.isin(0, 1)), F.lit("label not 0 or 1")))
    return keyed.select(
        "row_key", "run_id", "impression_id", "user_id", F.col("source_split").alias("split"),
        F.coalesce("candidates", empty_strings()).alias("candidates"),
        F.coalesce("labels", F.array().cast("array<int>")).alias("labels"),
        F.coalesce("ranked", empty_strings()).alias("ranked"),
        reason.alias("invalid_reason"))


def ranking_runs_load(runs: DataFrame, run_id: str | None = None, check_nonempty: bool = True) -> DataFrame:
    """Evaluable rows of one run (or of every run when ``run_id`` is None).

    Rows whose candidate and label lists differ in length, or whose labels
    are not all 0 or 1, are left out (see :func:`ranking_runs_quarantine`).
    The result keeps ``row_key`` for later per-row joins.
    """
    if check_nonempty:
        probe = runs if run_id is None else runs.where(F.col("run_id") == run_id)
        if probe.limit(1).count() == 0:
            raise ValueError(f"ranking run {run_id!r} has no rows")
    return annotate_runs(runs, run_id).where(F.col("invalid_reason").isNull()).drop("invalid_reason")


def ranking_runs_quarantine(runs: DataFrame, run_id: str | None = None) -> DataFrame:
    return annotate_runs(runs, run_id).where(F.col("invalid_reason").isNotNull())
