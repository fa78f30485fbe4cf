"""Catalog and click-log jobs: scans, merges, text, tokens, folds and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.functions.arrays import recency_weights
from headliner.operators import features, splits
from headliner.plans import inputs
from headliner.session import run_dir
from headliner.sources import ebnerd, mind
from headliner.sources.tables import read_table


def mind_news_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mind news catalog in the unified article schema, one row per input row."""
    return inputs.mind_scanned_news(spark, data_dir)


def title_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity names from the title entity JSON of every catalog row."""
    return mind.title_entities(read_table(spark, data_dir, "mind_news"))


def mind_article_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per mind article (train version first), written as a table."""
    path = run_dir(spark, "catalog/mind")
    inputs.mind_catalog(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search text (title and abstract) of every merged mind article."""
    return inputs.mind_texts(spark, data_dir)


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case tokens of every merged mind article, one row per position."""
    return mind.article_tokens(inputs.mind_texts(spark, data_dir))


def decode_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates, labels and malformed-token counts of every click-log row."""
    return mind.decode_impressions(read_table(spark, data_dir, "mind_behaviors"))


def scan_with_quarantine(spark: SparkSession, raw: DataFrame, name: str) -> DataFrame:
    """Parse the click log once, writing valid rows and rejected rows (with reasons) side by side."""
    path = run_dir(spark, name)
    annotated = mind.annotate_behaviors(raw).withColumn(
        "status", F.when(F.col("invalid_reason").isNull(), "valid").otherwise("quarantine"))
    annotated.write.partitionBy("status").parquet(path)
    rows = spark.read.schema(annotated.schema).parquet(path)  # the schema holds even if no row was written
    return rows.where(F.col("status") == "valid").select(*mind.IMPRESSION_COLUMNS)


def mind_behaviors_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid click-log rows as unified impressions; invalid rows go to a quarantine table."""
    return scan_with_quarantine(spark, read_table(spark, data_dir, "mind_behaviors"), "impressions/mind")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold of every mind impression by its time relative to the latest one."""
    return inputs.mind_folds(spark, data_dir).select("impression_id", "split", "user_id", "time", "fold")


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and time range of every mind fold; fails when folds overlap."""
    return splits.leakage_check(inputs.mind_folds(spark, data_dir))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest history and recency weights per fold and user, written partitioned by fold."""
    path = run_dir(spark, "users/mind")
    features.user_features(inputs.mind_folds(spark, data_dir)).write.partitionBy("fold").parquet(path)
    return spark.read.parquet(path).select("fold", "user_id", "history", "recency_weights")


def recency_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency weights of every user's fold history (decay 0.9)."""
    users = features.user_features(inputs.mind_folds(spark, data_dir))
    return users.select("fold", "user_id", recency_weights(F.col("history"), 0.9).alias("recency_weights"))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five history entries of every impression."""
    return features.recent_history(inputs.mind_impressions(spark, data_dir), 5)


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked candidates of every impression that has a click."""
    return features.relevant_items(inputs.mind_impressions(spark, data_dir))


# ---------------------------------------------------------------- ebnerd

def ebnerd_articles_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ebnerd catalog in the unified article schema."""
    return inputs.ebnerd_catalog(spark, data_dir)


def normalize_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain entity id lists of the ebnerd catalog."""
    return ebnerd.normalize_entities(read_table(spark, data_dir, "ebnerd_articles"))


def click_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click labels of every ebnerd in-view list, with the number of stray clicks."""
    return ebnerd.click_labels(read_table(spark, data_dir, "ebnerd_behaviors"))


def attach_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ebnerd impression with its user's history from the same folder."""
    return ebnerd.attach_user_history(read_table(spark, data_dir, "ebnerd_behaviors"),
                                      read_table(spark, data_dir, "ebnerd_history"))


def ebnerd_behaviors_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ebnerd impressions of both folders with labels and histories."""
    return inputs.ebnerd_impressions(spark, data_dir)


def ebnerd_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.ebnerd_folds(spark, data_dir).select("impression_id", "split", "user_id", "time", "fold")


def ebnerd_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.leakage_check(inputs.ebnerd_folds(spark, data_dir))


def ebnerd_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest full history (never cut) and recency weights per fold and ebnerd user."""
    return features.user_features(inputs.ebnerd_folds(spark, data_dir))


def mind_behaviors_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-log rows that cannot be parsed, with their raw text and the reason."""
    return mind.mind_behaviors_quarantine(read_table(spark, data_dir, "mind_behaviors"))


def mind_news_scan_tsv(spark: SparkSession, news_root: str) -> DataFrame:
    """The mind news catalog read from headerless tab files under ``news_root/{train,dev}``."""
    from headliner.sources.tables import read_mind_folders
    raw = read_mind_folders(spark, news_root, "news")
    if raw is None:
        raise FileNotFoundError(f"no train or dev folder under {news_root}")
    return mind.mind_news_scan(raw)


def mind_behaviors_scan_tsv(spark: SparkSession, behaviors_root: str) -> DataFrame:
    """Valid click-log rows read from headerless tab files under ``behaviors_root/{train,dev}``;
    invalid rows go to a quarantine table with their reason."""
    from headliner.sources.tables import read_mind_folders
    raw = read_mind_folders(spark, behaviors_root, "behaviors")
    if raw is None:
        raise FileNotFoundError(f"no train or dev folder under {behaviors_root}")
    return scan_with_quarantine(spark, raw, "impressions/mind")
