"""Streaming ingest of the click log and a per-user feature table kept current from it.

Both jobs read a folder of raw click-log files (``mind_behaviors`` schema)
as a file stream and process each micro-batch with ``foreachBatch``.  Spark
records the files of every batch and its progress in the checkpoint folder,
so a restarted query replays an unfinished batch with the same files and the
same batch id.  Every write below is a pure function of (batch id, batch
data, state before the batch), which makes a replay rewrite exactly what the
first attempt wrote: no row is lost or doubled across stops and restarts.

* :func:`start_behaviors_ingest` writes each batch's parsed rows into its own
  folder ``batches/batch=<id>``, split into ``status=valid`` and
  ``status=quarantine`` (with the reason), replacing that folder on a replay.
* :func:`start_user_features_stream` upserts users into a table hashed into
  ``buckets`` folders.  A batch rewrites only the buckets it touches, as a new
  version, and then publishes a manifest mapping every bucket to its current
  folder.  A replayed batch finds its manifest already published and stops.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headliner.functions.arrays import recency_weights
from headliner.session import open_folders, path_exists, read_text_file, write_text_file
from headliner.sources.mind import IMPRESSION_COLUMNS, annotate_behaviors
from headliner.sources.tables import MIND_BEHAVIORS, spread

DEFAULT_BUCKETS = 64
DECAY = 0.9


def behaviors_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The raw click-log files of ``source_dir`` as a stream with the declared schema."""
    return (spark.readStream.schema(MIND_BEHAVIORS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def shared_out(batch: DataFrame) -> DataFrame:
    """A batch's rows in at least as many parts as tasks can run, however few files they came in."""
    n = batch.sparkSession.sparkContext.defaultParallelism
    return spread(batch, n) if batch.rdd.getNumPartitions() < n else batch


def start_batches(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# ---------------------------------------------------------------- impressions

def write_impression_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Parse one batch and replace its folder: valid rows and quarantined rows with their reason."""
    status = F.when(F.col("invalid_reason").isNull(), "valid").otherwise("quarantine")
    rows = annotate_behaviors(shared_out(batch)).withColumn("status", status)
    with open_folders(batch.sparkSession, 2):
        rows.write.mode("overwrite").partitionBy("status").parquet(f"{table_dir}/batches/batch={batch_id}")


def start_behaviors_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int = 1, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start (or resume) the ingest of ``source_dir`` into the impressions table at ``table_dir``."""
    return start_batches(behaviors_stream(spark, source_dir, max_files_per_trigger),
                  lambda df, bid: write_impression_batch(df, bid, table_dir),
                  checkpoint_dir, available_now, processing_time)


def read_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested impressions: valid rows of every batch, in the unified schema."""
    rows = spark.read.parquet(f"{table_dir}/batches")
    return rows.where(F.col("status") == "valid").select(*IMPRESSION_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{table_dir}/batches")
    return rows.where(F.col("status") == "quarantine").select(
        "batch", "impression_id", "user_id", "raw_time", "raw_impressions", "split", "invalid_reason")


# ---------------------------------------------------------------- user features

def _bucket(buckets: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def latest_per_user(rows: DataFrame) -> DataFrame:
    """One row per user: the latest time and that impression's history.

    Ties on the time go to the largest history, so merging partial results
    in any order and grouping gives the same row.
    """
    best = F.max_by(F.struct("last_time", "history"), F.struct("last_time", "history"))
    return rows.groupBy("user_id").agg(best.alias("b")).select("user_id", "b.last_time", "b.history")


def _manifest_names(spark: SparkSession, table_dir: str) -> list[str]:
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/_manifests")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(folder)
                  if ".tmp-" not in st.getPath().getName())


def _manifest(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[str, str]:
    names = [n for n in _manifest_names(spark, table_dir) if before is None or int(n) < before]
    if not names:
        return {}
    return json.loads(read_text_file(spark, f"{table_dir}/_manifests/{names[-1]}"))


def upsert_user_batch(batch: DataFrame, batch_id: int, table_dir: str, buckets: int = DEFAULT_BUCKETS,
                      decay: float = DECAY) -> None:
    """Merge one batch's latest impression per user into the bucketed users table."""
    spark = batch.sparkSession
    name = f"{batch_id:020d}"
    if path_exists(spark, f"{table_dir}/_manifests/{name}"):
        return  # this batch was applied before a restart
    valid = annotate_behaviors(shared_out(batch)).where(F.col("invalid_reason").isNull())
    changes = (latest_per_user(valid.select("user_id", F.col("time").alias("last_time"), "history"))
               .withColumn("bucket", _bucket(buckets)))
    # one value per touched bucket, at most `buckets` values
    touched = sorted(r["bucket"] for r in changes.select("bucket").distinct().collect())
    current = _manifest(spark, table_dir, before=batch_id)
    old_paths = [current[str(b)] for b in touched if str(b) in current]
    merged = changes.select("user_id", "last_time", "history")
    if old_paths:
        old = spark.read.parquet(*old_paths).select("user_id", "last_time", "history")
        merged = merged.unionByName(old)
    version = f"{table_dir}/versions/{name}"
    (latest_per_user(merged)
     .withColumn("recency_weights", recency_weights(F.col("history"), decay))
     .withColumn("bucket", _bucket(buckets))
     .write.mode("overwrite").partitionBy("bucket").parquet(version))
    updated = dict(current)
    updated.update({str(b): f"{version}/bucket={b}" for b in touched})
    write_text_file(spark, f"{table_dir}/_manifests/{name}", json.dumps(updated, sort_keys=True))


def start_user_features_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                               buckets: int = DEFAULT_BUCKETS, max_files_per_trigger: int = 1,
                               available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start (or resume) the upsert of every user's latest history from the click-log stream."""
    return start_batches(behaviors_stream(spark, source_dir, max_files_per_trigger),
                  lambda df, bid: upsert_user_batch(df, bid, table_dir, buckets),
                  checkpoint_dir, available_now, processing_time)


def read_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current users table: the folders the latest manifest names."""
    paths = sorted(set(_manifest(spark, table_dir).values()))
    if not paths:
        return spark.createDataFrame([], "user_id string, last_time timestamp, history array<string>, "
                                         "recency_weights array<double>")
    return spark.read.parquet(*paths).select("user_id", "last_time", "history", "recency_weights")
