"""Per-user features: the latest history of each user in a fold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headliner.functions.arrays import recency_weights, recent


def latest_histories(split: DataFrame, by: tuple[str, ...] = ("fold", "user_id")) -> DataFrame:
    """Time and history of each user's latest impression; of several at that time, the largest history.

    Such rows can be merged with others by the same function, with the result
    of grouping all impressions at once.
    """
    return split.groupBy(*by).agg(F.max(F.struct("time", "history")).alias("last")).select(*by, "last.time", "last.history")


def with_weights(latest: DataFrame, decay: float = 0.9) -> DataFrame:
    """Latest histories as rows of the store's users table."""
    return latest.withColumnRenamed("time", "last_time").withColumn("recency_weights", recency_weights(F.col("history"), decay))


def user_features(split: DataFrame, decay: float = 0.9, by: tuple[str, ...] = ("fold", "user_id")) -> DataFrame:
    """History of each user's latest impression per fold, with recency weights.

    ``max_by`` is a declarative aggregate with map-side combining, so a user
    holding a large share of the log reduces to one row per task before the
    shuffle.
    """
    latest = (split.where(F.col("fold").isNotNull()) if "fold" in by else split)
    # ties on the latest time go to the largest history, so reruns agree
    latest = latest.groupBy(*by).agg(F.max_by("history", F.struct("time", "history")).alias("history"))
    return latest.select(*by, "history", recency_weights(F.col("history"), decay).alias("recency_weights"))


def recency_weight_table(users: DataFrame, decay: float = 0.9) -> DataFrame:
    return users.select("fold", "user_id", recency_weights(F.col("history"), decay).alias("recency_weights"))


def recent_history(impressions: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` history entries of each impression, unknown ids included."""
    return impressions.select("impression_id", "split", recent(F.col("history"), n).alias("recent"))


def relevant_items(impressions: DataFrame) -> DataFrame:
    """Clicked candidates of each impression in shown order; impressions without a click are dropped."""
    from headliner.functions.arrays import clicked
    rel = impressions.select("impression_id", "split", clicked(F.col("candidates"), F.col("labels")).alias("relevant"))
    return rel.where(F.size("relevant") > 0)
