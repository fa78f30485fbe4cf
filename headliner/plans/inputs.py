"""Shared inputs of the jobs, derived from a folder of raw tables.

Each function takes the session and the folder and returns a lazy
DataFrame; Catalyst prunes the raw columns each job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.operators.splits import temporal_split
from headliner.sources import ebnerd, mind
from headliner.sources.runs import ranking_runs_load
from headliner.sources.tables import read_table
from headliner.sources.vectors import vector_table_check

# Fold lengths of the unified pipeline, in days.
TEST_DAYS = 1
VAL_DAYS = 1
# The default runs compared by the evaluation jobs.
LEXICAL_RUN = "lexical-0519"
VECTOR_RUN = "vector-0519"


def mind_scanned_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return mind.mind_news_scan(read_table(spark, data_dir, "mind_news"))


def mind_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged mind catalog: one row per article, train version first."""
    return mind.mind_article_merge(mind_scanned_news(spark, data_dir))


def mind_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mind.article_text(mind_catalog(spark, data_dir))


def mind_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mind.mind_behaviors_scan(read_table(spark, data_dir, "mind_behaviors"))


def mind_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_split(mind_impressions(spark, data_dir), TEST_DAYS, VAL_DAYS)


def one_per_impression(impressions: DataFrame, keys: tuple[str, ...] = ("impression_id", "split")) -> DataFrame:
    """Collapse re-logged copies to one row per impression key (copies are identical)."""
    return impressions.dropDuplicates(list(keys))


def mind_validation(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Impressions of fold val; one per (impression_id, split) unless ``distinct`` is False."""
    val = mind_folds(spark, data_dir).where(F.col("fold") == "val")
    return one_per_impression(val) if distinct else val


def ebnerd_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return ebnerd.ebnerd_articles_scan(read_table(spark, data_dir, "ebnerd_articles"))


def ebnerd_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mind.article_text(ebnerd_catalog(spark, data_dir))


def ebnerd_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ebnerd.ebnerd_behaviors_scan(read_table(spark, data_dir, "ebnerd_behaviors"),
                                        read_table(spark, data_dir, "ebnerd_history"))


def ebnerd_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_split(ebnerd_impressions(spark, data_dir), TEST_DAYS, VAL_DAYS)


def ebnerd_validation(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Impressions of fold val; one per impression_id unless ``distinct`` is False."""
    val = ebnerd_folds(spark, data_dir).where(F.col("fold") == "val")
    return one_per_impression(val, ("impression_id",)) if distinct else val


def checked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_table_check(read_table(spark, data_dir, "article_vectors"), mind_catalog(spark, data_dir))


def runs(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Evaluable ranking-run rows (every run when ``run_id`` is None)."""
    return ranking_runs_load(read_table(spark, data_dir, "ranking_runs"), run_id)


def run_histories(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Ranking-run rows with the history of their impression from the decoded click log."""
    from headliner.operators.slices import attach_impression_history
    return attach_impression_history(rows, mind_impressions(spark, data_dir))
