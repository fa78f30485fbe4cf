"""The feature store on disk: articles, and impressions and users by fold.

Each build has a small file that names the folders of its tables.  An update
writes new folders and names the old ones that it keeps, so it copies nothing
that did not change, and whoever reads the earlier build still can.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.operators.splits import FOLDS
from headliner.session import path_exists, read_text_file, write_text_file

IMPRESSIONS = ("impression_id string, user_id string, time timestamp, history array<string>, candidates array<string>, "
               "labels array<int>, split string, dataset string")
USERS = "user_id string, last_time timestamp, history array<string>, recency_weights array<double>"

Layout = dict[str, dict[str, list[str]]]  # table -> fold -> folders


def fold_folders(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """The folders of a table written by fold; a fold without rows has none."""
    return {f: [path] if path_exists(spark, path := f"{table}/fold={f}") else [] for f in FOLDS}


def save_layout(spark: SparkSession, build: str, layout: Layout) -> None:
    write_text_file(spark, f"{build}/layout.json", json.dumps(layout, sort_keys=True))


def load_layout(spark: SparkSession, build: str) -> Layout:
    return json.loads(read_text_file(spark, f"{build}/layout.json"))


def read_folds(spark: SparkSession, folders: dict[str, list[str]], schema: str, folds: tuple[str, ...] = FOLDS) -> DataFrame:
    """The rows of some folds, with the fold's name; only the folders of these folds are touched."""
    parts = [spark.read.schema(schema).parquet(*folders[f]).withColumn("fold", F.lit(f)) for f in folds if folders[f]]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], f"{schema}, fold string")


def load_articles(spark: SparkSession, build: str) -> DataFrame:
    """The articles of a build, with their search text."""
    return spark.read.parquet(*load_layout(spark, build)["articles"]["all"])


def load_impressions(spark: SparkSession, build: str, folds: tuple[str, ...] = FOLDS) -> DataFrame:
    """Typed impressions of some folds of a build."""
    return read_folds(spark, load_layout(spark, build)["impressions"], IMPRESSIONS, folds)


def load_users(spark: SparkSession, build: str, folds: tuple[str, ...] = FOLDS) -> DataFrame:
    """Each user's latest history in some folds of a build, with its time and recency weights."""
    return read_folds(spark, load_layout(spark, build)["users"], USERS, folds)
