"""Daily figures of the click logs, to look at before a build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.plans import inputs
from headliner.session import checkpoint_dir


def audit_log(impressions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per dataset, split and UTC day: rows, and figures of the impressions, each counted once however often it was logged.

    Rows without a time have no day and are left out.
    """
    checkpoint_dir(impressions.sparkSession)
    by = ["dataset", "split", "day"]
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("time").cast("long") / 86400).cast("int"))
    rows = impressions.where("time IS NOT NULL").withColumn("day", day)
    once = rows.groupBy(*by, "impression_id").agg(
        F.count("*").alias("n_rows"), F.any_value("user_id").alias("user_id"),
        F.any_value(F.size("history") == 0).alias("no_history"), F.any_value(~F.array_contains("labels", 1)).alias("no_click"),
        F.any_value("candidates").alias("candidates")).checkpoint()
    count = lambda c: F.count(F.when(c, 1))
    figures = once.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_impressions"), F.count_distinct("user_id").alias("n_users"),
        count(F.col("no_history")).alias("n_no_history"), count(F.coalesce("no_click", F.lit(True))).alias("n_no_click"),
        F.sum(F.size("candidates")).cast("bigint").alias("n_shown"))
    shown = once.select(*by, F.explode("candidates").alias("article_id")).groupBy(*by, "article_id").agg(F.count("*").alias("n"))
    unknown = shown.join(catalog.select("article_id"), "article_id", "left_anti").groupBy(*by).agg(F.sum("n").alias("n_unknown"))
    return figures.join(unknown, by, "left").na.fill(0, ["n_unknown"])


def click_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures of both click logs."""
    return audit_log(inputs.mind_impressions(spark, data_dir), inputs.mind_catalog(spark, data_dir)).unionByName(
        audit_log(inputs.ebnerd_impressions(spark, data_dir), inputs.ebnerd_catalog(spark, data_dir)))
