"""Feature-store builds: raw files to a checked store split by time, and its flat export.

A build writes articles, impressions (partitioned by fold) and users
(partitioned by fold) into a fresh folder, then publishes that folder as the
current build in one step, so readers never see half of a build.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.functions.arrays import pipe_join, pipe_split
from headliner.operators import features, splits
from headliner.operators.splits import FOLDS
from headliner.plans import inputs
from headliner.plans.catalog_jobs import scan_with_quarantine
from headliner.session import checkpoint_dir, current_build, open_folders, publish, run_dir, work_dir
from headliner.sinks import store
from headliner.sources import ebnerd, mind
from headliner.sources.folders import read_ebnerd_files, read_mind_files
from headliner.sources.tables import read_table

MANIFEST_SCHEMA = "dataset string, item string, fold string, n bigint"


def manifest(spark: SparkSession, dataset: str, articles: DataFrame, impressions: DataFrame,
             users: DataFrame) -> DataFrame:
    """Row counts of a store: articles, and impressions and users per fold (empty folds give 0)."""
    folds = spark.createDataFrame([(f,) for f in FOLDS], "fold string")
    imp = folds.join(impressions.groupBy("fold").agg(F.count("*").alias("n")), "fold", "left")
    usr = folds.join(users.groupBy("fold").agg(F.countDistinct("user_id").alias("n")), "fold", "left")
    art = articles.agg(F.count("*").alias("n")).select(F.lit(None).cast("string").alias("fold"), "n")
    rows = (art.withColumn("item", F.lit("articles"))
            .unionByName(imp.withColumn("item", F.lit("impressions")))
            .unionByName(usr.withColumn("item", F.lit("users"))))
    return rows.select(F.lit(dataset).alias("dataset"), "item", "fold",
                       F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _store_root(spark: SparkSession, dataset: str) -> str:
    return f"{work_dir(spark)}/store/{dataset}"


def _finish(spark: SparkSession, dataset: str, build: str, layout: store.Layout) -> DataFrame:
    """Name a build's folders, write its manifest and publish it."""
    store.save_layout(spark, build, layout)
    out = manifest(spark, dataset, store.load_articles(spark, build), store.load_impressions(spark, build),
                   store.load_users(spark, build))
    out.coalesce(1).write.parquet(f"{build}/manifest")
    stored = spark.read.parquet(f"{build}/manifest")
    stored.select(F.to_json(F.struct(*out.columns)).alias("value")).write.text(f"{build}/manifest_json")
    publish(spark, _store_root(spark, dataset), build)
    return stored


def _check_ranges(rows: DataFrame, build: str) -> None:
    """Write each fold's time range; raises when the folds overlap in time."""
    splits.leakage_check(rows, fail=True).select("fold", "min_time", "max_time", "ordered").coalesce(1).write.parquet(f"{build}/ranges")


def write_store(spark: SparkSession, dataset: str, articles: DataFrame, folded: DataFrame) -> str:
    """Write articles, impressions and users as a new build, check its folds, publish it and return its folder."""
    build = f"{_store_root(spark, dataset)}/build-{uuid.uuid4().hex[:12]}"
    articles.join(mind.article_text(articles), "article_id").write.parquet(f"{build}/articles")
    with open_folders(spark, len(FOLDS)):
        folded.write.partitionBy("fold").parquet(f"{build}/impressions")
    impressions = store.fold_folders(spark, f"{build}/impressions")
    rows = store.read_folds(spark, impressions, store.IMPRESSIONS)
    _check_ranges(rows, build)
    features.with_weights(features.latest_histories(rows)).write.partitionBy("fold").parquet(f"{build}/users")
    _finish(spark, dataset, build, {"articles": {"all": [f"{build}/articles"]}, "impressions": impressions,
                                    "users": store.fold_folders(spark, f"{build}/users")})
    return build


def build_store(spark: SparkSession, dataset: str, articles: DataFrame, folded: DataFrame) -> DataFrame:
    """Write and publish a new build, and return its manifest."""
    return spark.read.parquet(f"{write_store(spark, dataset, articles, folded)}/manifest")


def append_to_store(spark: SparkSession, dataset: str, build: str, impressions: DataFrame) -> str:
    """Add impressions to a build, as a new build that equals one made from all rows at once; returns its folder.

    The folds follow the latest time, so rows only ever move towards the train
    fold.  The val and test folds, a few days of log, are dealt out anew; the
    train fold keeps its folders and gains one.  Of its users, those with new
    rows there are merged with their earlier latest history; the others are
    carried over.  Rows that are appended twice count twice.
    """
    old, new = store.load_layout(spark, build), f"{_store_root(spark, dataset)}/build-{uuid.uuid4().hex[:12]}"
    movable = store.load_impressions(spark, build, ("val", "test")).drop("fold")
    splits.temporal_split(movable.unionByName(impressions), inputs.TEST_DAYS, inputs.VAL_DAYS).write.partitionBy(
        "fold").parquet(f"{new}/impressions")
    added = store.fold_folders(spark, f"{new}/impressions")
    rows = store.read_folds(spark, added, store.IMPRESSIONS)

    kept_range = spark.read.parquet(f"{build}/ranges").where("fold = 'train'")
    _check_ranges(rows.select("fold", "time").unionByName(
        kept_range.select("fold", F.explode(F.array("min_time", "max_time")).alias("time")).where("time IS NOT NULL")), new)

    latest = features.latest_histories(rows).checkpoint()
    known = store.load_users(spark, build, ("train",))
    touched = latest.where("fold = 'train'").select("user_id")
    earlier = known.join(touched, "user_id", "left_semi").select("fold", "user_id", F.col("last_time").alias("time"), "history")
    refreshed = features.with_weights(features.latest_histories(latest.unionByName(earlier)))
    known.join(touched, "user_id", "left_anti").unionByName(refreshed).write.partitionBy("fold").parquet(f"{new}/users")
    _finish(spark, dataset, new, {
        "articles": old["articles"], "users": store.fold_folders(spark, f"{new}/users"),
        "impressions": added | {"train": old["impressions"]["train"] + added["train"]}})
    return new


def append_log(spark: SparkSession, build: str, raw: DataFrame) -> DataFrame:
    """Append raw mind click-log rows to a store build and return the users table after it.

    Rows that can't be parsed go to a quarantine table with the reason.
    """
    checkpoint_dir(spark)
    new = append_to_store(spark, "mind", build, scan_with_quarantine(spark, raw, "impressions/mind"))
    return store.load_users(spark, new).select("fold", "user_id", "history", "recency_weights")


def write_mind_store(spark: SparkSession, news: DataFrame, behaviors: DataFrame) -> str:
    """A mind store from raw catalog and click-log rows, rejected rows quarantined; returns the build's folder."""
    impressions = scan_with_quarantine(spark, behaviors, "impressions/mind")
    return write_store(spark, "mind", mind.mind_article_merge(mind.mind_news_scan(news)),
                       splits.temporal_split(impressions, inputs.TEST_DAYS, inputs.VAL_DAYS))


def mind_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mind feature store (rejected log rows quarantined) and return its manifest."""
    build = write_mind_store(spark, read_table(spark, data_dir, "mind_news"), read_table(spark, data_dir, "mind_behaviors"))
    return spark.read.parquet(f"{build}/manifest")


def ebnerd_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ebnerd feature store and return its manifest."""
    return build_store(spark, "ebnerd", inputs.ebnerd_catalog(spark, data_dir), inputs.ebnerd_folds(spark, data_dir))


def stores_from_folders(spark: SparkSession, mind_root: str, ebnerd_root: str) -> DataFrame:
    """Build both stores from raw folders and return their impressions as loaded back from them.

    :mod:`headliner.sources.folders` describes the folders.
    """
    mind_build = write_mind_store(spark, *(read_mind_files(spark, mind_root, kind) for kind in ("news", "behaviors")))
    articles, behaviors, history = (read_ebnerd_files(spark, ebnerd_root, k) for k in ("articles", "behaviors", "history"))
    folded = splits.temporal_split(ebnerd.ebnerd_behaviors_scan(behaviors, history), inputs.TEST_DAYS, inputs.VAL_DAYS)
    ebnerd_build = write_store(spark, "ebnerd", ebnerd.ebnerd_articles_scan(articles), folded)
    both = store.load_impressions(spark, mind_build).unionByName(store.load_impressions(spark, ebnerd_build))
    return both.select("dataset", "impression_id", "split", "user_id", "time", "history", "candidates", "labels", "fold")


def current_store(spark: SparkSession, dataset: str) -> str | None:
    return current_build(spark, _store_root(spark, dataset))


def store_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the mind store's content, written beside the store tables."""
    folded = inputs.mind_folds(spark, data_dir)
    users = features.user_features(folded)
    out = manifest(spark, "mind", inputs.mind_catalog(spark, data_dir), folded, users)
    path = run_dir(spark, "store/mind/manifests")
    out.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def pipe_export_impressions(folded: DataFrame) -> DataFrame:
    return folded.select("impression_id", "user_id", "time", pipe_join(F.col("history")).alias("history"),
                         pipe_join(F.col("candidates")).alias("candidates"),
                         pipe_join(F.col("labels")).alias("labels"), "split", "fold")


def pipe_export_users(users: DataFrame) -> DataFrame:
    weights = F.transform("recency_weights", lambda w: F.format_string("%.4f", F.bround(w, 4)))
    return users.select("fold", "user_id", pipe_join(F.col("history")).alias("history"),
                        F.array_join(weights, "|").alias("recency_weights"))


def store_pipe_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write impressions and users in flat pipe form, by fold; return the impressions export."""
    folded = inputs.mind_folds(spark, data_dir)
    path = run_dir(spark, "export/mind")
    with open_folders(spark, len(FOLDS)):
        pipe_export_impressions(folded).write.partitionBy("fold").parquet(f"{path}/impressions")
        pipe_export_users(features.user_features(folded)).write.partitionBy("fold").parquet(f"{path}/users")
    return spark.read.parquet(f"{path}/impressions").select(
        "impression_id", "user_id", "time", "history", "candidates", "labels", "split", "fold")


def pipe_load_impressions(flat: DataFrame) -> DataFrame:
    return flat.select("impression_id", "user_id", "time",
                       pipe_split(F.col("history")).alias("history"),
                       pipe_split(F.col("candidates")).alias("candidates"),
                       F.transform(pipe_split(F.col("labels")), lambda x: x.cast("int")).alias("labels"),
                       "split", "fold")


def store_pipe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat impressions export back into typed lists."""
    return pipe_load_impressions(store_pipe_export(spark, data_dir))


def ebnerd_rerank_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ebnerd store, rerank its validation impressions lexically and write submission lines.

    Articles (with their search text) and fold-val impressions are read back
    from the published store build, one row per impression id.  Lines are
    written as text in impression id order.
    """
    from headliner.operators import lexical
    from headliner.operators.submission import candidate_ranks_expr, submission_line
    from headliner.sinks.reports import write_lines
    build = write_store(spark, "ebnerd", inputs.ebnerd_catalog(spark, data_dir), inputs.ebnerd_folds(spark, data_dir))
    articles = store.load_articles(spark, build)
    val = store.load_impressions(spark, build, ("val",)).dropDuplicates(["impression_id"])
    index = lexical.build_or_load_index(spark, articles.select("article_id", "text"),
                                        f"{work_dir(spark)}/bm25/ebnerd")
    reranked = lexical.bm25_rerank(val, articles, index, keys=("impression_id",))
    ranks = candidate_ranks_expr(F.col("candidates"), F.col("reranked"))
    lines = reranked.select("impression_id", submission_line(F.col("impression_id"), ranks).alias("line"),
                            F.col("impression_id").cast("long").alias("order"))
    path = run_dir(spark, "submissions/ebnerd-bm25-rerank")
    write_lines(lines, "line", path, order_col="order")
    return spark.read.text(path).select(
        F.substring_index("value", " ", 1).alias("impression_id"), F.col("value").alias("line"))
