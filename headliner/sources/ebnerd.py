"""The ebnerd format: a typed catalog, a typed click log and per-user histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headliner.functions.arrays import empty_strings
from headliner.functions.entities import entity_ids
from headliner.functions.timeparse import ntz_as_utc
from headliner.sources.mind import IMPRESSION_COLUMNS

# Source folder names of the ebnerd log and the unified split they map to.
SPLIT_NAMES = {"train": "train", "validation": "dev"}


def unified_split(col):
    expr = F.col(col)
    return F.when(expr == "validation", F.lit("dev")).otherwise(expr)


def normalize_entities(articles: DataFrame) -> DataFrame:
    """Plain entity id lists of the typed entity records."""
    return articles.select(F.col("article_id").cast("string").alias("article_id"),
                           entity_ids(F.col("entities")).alias("entities"))


def ebnerd_articles_scan(articles: DataFrame) -> DataFrame:
    """Typed catalog rows to the unified article schema."""
    sub = F.array_join(F.col("subcategory").cast("array<string>"), " ")
    return articles.select(
        F.col("article_id").cast("string").alias("article_id"),
        "title",
        F.col("subtitle").alias("abstract"),
        "body",
        F.col("category_str").alias("category"),
        sub.alias("subcategory"),
        entity_ids(F.col("entities")).alias("entities"),
        F.lit("ebnerd").alias("dataset"),
    )


def _candidates():
    return F.coalesce(F.col("article_ids_inview").cast("array<string>"), empty_strings())


def click_labels(behaviors: DataFrame) -> DataFrame:
    """Label each in-view article by whether it was clicked, and count stray clicks."""
    cands = _candidates()
    clicked = F.coalesce(F.col("article_ids_clicked").cast("array<string>"), empty_strings())
    labels = F.transform(cands, lambda c: F.array_contains(clicked, c).cast("int"))
    stray = F.size(F.array_except(clicked, cands))
    return behaviors.select(F.col("impression_id").cast("string").alias("impression_id"),
                            cands.alias("candidates"), labels.alias("labels"), stray.cast("int").alias("n_stray"))


def user_histories(history: DataFrame) -> DataFrame:
    """One history per (user, source folder): ids as text, null entries dropped.

    Rows without a user never match.  Several rows for one user and folder
    collapse to the smallest history in array order, in a partially
    aggregated group-by, so the choice is the same on every run.
    """
    return (history.where(F.col("user_id").isNotNull())
            .select(F.col("user_id").cast("string").alias("user_id"), "source_split",
                    F.array_compact(F.col("article_id_fixed").cast("array<string>")).alias("history"))
            .groupBy("user_id", "source_split").agg(F.min("history").alias("history")))


def attach_user_history(behaviors: DataFrame, history: DataFrame) -> DataFrame:
    """Left-join each impression to its user's history from the same folder.

    The history side is unique per key, so a heavy user only skews the
    probe side, which adaptive execution splits.
    """
    imps = behaviors.select(F.col("impression_id").cast("string").alias("impression_id"),
                            F.col("user_id").cast("string").alias("user_id"), "source_split")
    joined = imps.join(user_histories(history), ["user_id", "source_split"], "left")
    return joined.select("impression_id", "user_id", unified_split("source_split").alias("split"),
                         F.coalesce("history", empty_strings()).alias("history"))


def ebnerd_behaviors_scan(behaviors: DataFrame, history: DataFrame) -> DataFrame:
    """Impressions of both folders in the unified schema, with labels and histories."""
    cands = _candidates()
    clicked = F.coalesce(F.col("article_ids_clicked").cast("array<string>"), empty_strings())
    imps = behaviors.select(
        F.col("impression_id").cast("string").alias("impression_id"),
        F.col("user_id").cast("string").alias("user_id"),
        ntz_as_utc(F.col("impression_time")).alias("time"),
        cands.alias("candidates"),
        F.transform(cands, lambda c: F.array_contains(clicked, c).cast("int")).alias("labels"),
        "source_split",
    )
    joined = imps.join(user_histories(history), ["user_id", "source_split"], "left")
    return joined.select(
        "impression_id", "user_id", "time",
        F.coalesce("history", empty_strings()).alias("history"),
        "candidates", "labels",
        unified_split("source_split").alias("split"),
        F.lit("ebnerd").alias("dataset"),
    ).select(*IMPRESSION_COLUMNS)
