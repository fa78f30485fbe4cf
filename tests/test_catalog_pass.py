"""Many queries against a whole catalog: few rows leave the tasks, and every pair is whole."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from headliner.operators import lexical


def _vectors(spark, n, name, column):
    rng = np.random.default_rng(n)
    m = rng.normal(size=(n, 4)).astype(np.float32).astype(float)
    kind = "array<float>" if column == "embedding" else "array<double>"
    return m, spark.createDataFrame([(f"{name}{i:05d}", v.tolist()) for i, v in enumerate(m)], f"id string, {column} {kind}")


def test_impressions_with_equal_queries_get_all_their_scores(spark):
    texts = spark.createDataFrame([("A1", "storm hits coast"), ("A2", "coast train"), ("A3", "quiet day"), ("A4", "rain")],
                                  "article_id string, text string")
    index = lexical.bm25_index(texts)
    imps = spark.createDataFrame([(str(i), "dev", ["A1"]) for i in range(3)], "impression_id string, split string, history array<string>")
    scores = lexical.bm25_scores(imps, texts.withColumn("title", F.col("text")), index)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan[:plan.index("MapInArrow")]
    assert sorted((r.impression_id, r.article_id) for r in scores.collect()) == [(str(i), a) for i in range(3) for a in ("A1", "A2")]
