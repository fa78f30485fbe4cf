"""Hourly click-through counts per article, kept current from the click-log stream.

Each batch writes two folders named by its id: the impressions it saw first, by
day, and the counts they add.  A re-logged copy has the time of its original, so
a batch looks for earlier copies only in the days that its own rows belong to,
however late they are.  A replayed batch reads what batches before it wrote and
overwrites its own folders, so stops and restarts neither lose nor double a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headliner.session import path_exists
from headliner.sources.mind import mind_behaviors_scan
from headliner.streaming.ingest import behaviors_stream, shared_out, start_batches

SEEN = "impression_id string, split string, batch long, day date"
COUNTS = "hour timestamp, article_id string, shown long, clicked long, batch long"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def count_clicks(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Add one batch of raw click-log rows to the counts at ``table_dir``.

    Rows that can't be parsed are left out, and an impression counts once.
    """
    spark = batch.sparkSession
    seconds = F.col("time").cast("long")
    rows = mind_behaviors_scan(shared_out(batch)).select(
        "impression_id", "split", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"),
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int")).alias("day"),
        "candidates", "labels").dropDuplicates(["impression_id", "split"]).persist()
    try:
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        earlier = _read(spark, f"{table_dir}/seen", SEEN).where((F.col("batch") < batch_id) & F.col("day").isin(days))
        new = rows.join(earlier.select("impression_id", "split"), ["impression_id", "split"], "left_anti")
        shown = new.select("hour", F.explode(F.arrays_zip("candidates", "labels")).alias("x"))
        counts = shown.groupBy("hour", F.col("x.candidates").alias("article_id")).agg(
            F.count("*").alias("shown"), F.count(F.when(F.col("x.labels") == 1, 1)).alias("clicked"))
        counts.write.mode("overwrite").parquet(f"{table_dir}/counts/batch={batch_id}")
        new.select("impression_id", "split", "day").write.mode("overwrite").partitionBy("day").parquet(
            f"{table_dir}/seen/batch={batch_id}")
    finally:
        rows.unpersist()


def start_article_clicks(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 1, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start (or resume) counting the click-log files of ``source_dir``."""
    return start_batches(behaviors_stream(spark, source_dir, max_files_per_trigger),
                         lambda df, batch_id: count_clicks(df, batch_id, table_dir), checkpoint_dir, available_now, processing_time)


def read_article_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts of all batches so far: hour, article_id, shown, clicked and their ratio ctr."""
    return _read(spark, f"{table_dir}/counts", COUNTS).groupBy("hour", "article_id").agg(
        F.sum("shown").alias("shown"), F.sum("clicked").alias("clicked")).withColumn("ctr", F.col("clicked") / F.col("shown"))
