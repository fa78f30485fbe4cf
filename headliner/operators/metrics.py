"""Accuracy metrics of ranked lists against labelled candidates.

Every per-row metric is computed inside its row with array expressions, so
the whole per-row table is a single map-only stage, and run-level means are
one partially aggregated group-by.  The skip rules:

* a row with empty candidates, labels or ranked list is skipped for every metric;
* AUC scores candidate i with ``1 / r`` (r its last 1-based place in the
  ranked list, 0 if absent) and is 0.5 when only one label value occurs;
* MRR and nDCG use only ranked ids that are candidates, renumbered from 1
  (``kept``); a row with none is skipped for these two but keeps its AUC;
* the ideal DCG sorts only the kept labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headliner.functions.arrays import clicked, label_of, last_position

NDCG_KS = (5, 10)
RECALL_KS = (50, 100, 200)


def kept_ids(candidates: Column, ranked: Column) -> Column:
    """Ranked ids that are candidates, in ranked order, repeats kept."""
    return F.filter(ranked, lambda r: F.array_contains(candidates, r))


def kept_labels(candidates: Column, labels: Column, ranked: Column) -> Column:
    return F.transform(kept_ids(candidates, ranked), lambda r: label_of(candidates, labels, r))


def evaluable(candidates: Column, labels: Column, ranked: Column) -> Column:
    return (F.size(candidates) > 0) & (F.size(labels) > 0) & (F.size(ranked) > 0)


def auc_of_scores(scores: Column, labels: Column) -> Column:
    """Area under the ROC curve of scores against labels 1 and 0; 0.5 if only one of them occurs.

    The scores are sorted once.  Each group of equal scores adds its clicks
    times the non-clicks below it, and half of those within it.
    """
    number = lambda x: F.lit(x).cast("double")
    start = F.struct(number(0).alias("wins"), number(0).alias("below"), number(0).alias("pos"), number(0).alias("neg"),
                     F.lit(None).cast("double").alias("score"))

    def add(a: Column, x: Column) -> Column:
        pos, neg = (x["l"] == 1).cast("double"), (x["l"] == 0).cast("double")
        same = a["score"].eqNullSafe(x["s"])
        return F.struct(
            (a["wins"] + F.when(same, number(0)).otherwise(a["pos"] * (a["below"] + a["neg"] / 2))).alias("wins"),
            (a["below"] + F.when(same, number(0)).otherwise(a["neg"])).alias("below"),
            (F.when(same, a["pos"]).otherwise(number(0)) + pos).alias("pos"),
            (F.when(same, a["neg"]).otherwise(number(0)) + neg).alias("neg"), x["s"].alias("score"))

    count = lambda label: F.size(F.filter(labels, lambda l: l == label)).cast("double")
    pairs = F.array_sort(F.arrays_zip(F.transform(scores, lambda s: s.cast("double")).alias("s"), labels.alias("l")))
    wins = F.aggregate(pairs, start, add, lambda a: a["wins"] + a["pos"] * (a["below"] + a["neg"] / 2))
    return F.coalesce(F.try_divide(wins, count(1) * count(0)), number(0.5))


def auc_expr(candidates: Column, labels: Column, ranked: Column) -> Column:
    """AUC of scores derived from ranks: 1 / place, or 0 for an unranked candidate."""
    return auc_of_scores(F.transform(candidates, lambda c: F.when(
        last_position(ranked, c) > 0, F.lit(1.0) / last_position(ranked, c)).otherwise(F.lit(0.0))), labels)


def mrr_expr(kl: Column) -> Column:
    """1 / first kept place labelled 1, or 0."""
    p = F.array_position(kl, 1)
    return F.when(p > 0, F.lit(1.0) / p).otherwise(F.lit(0.0))


def _dcg(gains: Column, k: int) -> Column:
    top = F.slice(gains, 1, k)
    return F.aggregate(F.transform(top, lambda g, i: g.cast("double") / F.log2((i + 2).cast("double"))),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def ndcg_expr(kl: Column, k: int) -> Column:
    ideal = _dcg(F.reverse(F.array_sort(kl)), k)
    return F.when(ideal > 0, _dcg(kl, k) / ideal).otherwise(F.lit(0.0))


def per_row_metrics(rows: DataFrame, ranked_col: str = "ranked", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: auc (null when skipped), mrr, ndcg_5, ndcg_10 (null when skipped)."""
    c, l, r = F.col("candidates"), F.col("labels"), F.col(ranked_col)
    kl = kept_labels(c, l, r)
    ok = evaluable(c, l, r)
    ok_rank = ok & (F.size(kl) > 0)
    return rows.select(
        *keep,
        F.when(ok, auc_expr(c, l, r)).alias("auc"),
        F.when(ok_rank, mrr_expr(kl)).alias("mrr"),
        *[F.when(ok_rank, ndcg_expr(kl, k)).alias(f"ndcg_{k}") for k in NDCG_KS],
    )


def align_labels(rows: DataFrame, ranked_col: str = "ranked") -> DataFrame:
    """One row per kept ranked position: its renumbered place and its candidate label."""
    c, l = F.col("candidates"), F.col("labels")
    kept = kept_ids(c, F.col(ranked_col))
    return (rows.select("run_id", "impression_id", "candidates", "labels",
                        F.posexplode(kept).alias("p", "article_id"))
            .select("run_id", "impression_id", "article_id", (F.col("p") + 1).cast("int").alias("kept_rank"),
                    label_of(c, l, F.col("article_id")).cast("int").alias("label")))


def impression_auc(rows: DataFrame) -> DataFrame:
    c, l, r = F.col("candidates"), F.col("labels"), F.col("ranked")
    return rows.where(evaluable(c, l, r)).select("run_id", "impression_id", auc_expr(c, l, r).alias("auc"))


def _rank_rows(rows: DataFrame) -> DataFrame:
    c, l, r = F.col("candidates"), F.col("labels"), F.col("ranked")
    return rows.where(evaluable(c, l, r)).withColumn("kl", kept_labels(c, l, r)).where(F.size("kl") > 0)


def impression_mrr(rows: DataFrame) -> DataFrame:
    return _rank_rows(rows).select("run_id", "impression_id", mrr_expr(F.col("kl")).alias("mrr"))


def impression_ndcg(rows: DataFrame) -> DataFrame:
    return _rank_rows(rows).select("run_id", "impression_id",
                                   *[ndcg_expr(F.col("kl"), k).alias(f"ndcg_{k}") for k in NDCG_KS])


def metric_means(per_row: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Means of the per-row metrics, each over its own rows and 0 without rows."""
    aggs = [F.coalesce(F.avg(m), F.lit(0.0)).alias(m) for m in ("auc", "mrr", "ndcg_5", "ndcg_10")]
    aggs += [F.count("auc").alias("n_auc"), F.count("mrr").alias("n_rank"), F.count("*").alias("n")]
    grouped = per_row.groupBy(*by) if by else per_row.groupBy()
    return grouped.agg(*aggs)


def ranking_metrics(rows: DataFrame, ranked_col: str = "ranked", by: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Mean AUC, MRR, nDCG@5 and nDCG@10 with their denominators, per group."""
    return metric_means(per_row_metrics(rows, ranked_col, keep=by), by)


def recall_at_k(rows: DataFrame, ks: tuple[int, ...] = RECALL_KS, ranked_col: str = "ranked",
                keep: tuple[str, ...] = ("run_id", "impression_id")) -> DataFrame:
    """Per row with a click and K: distinct clicked ids in the top K over the number of clicks."""
    rel = clicked(F.col("candidates"), F.col("labels"))
    with_rel = rows.select(*keep, F.col(ranked_col).alias("_ranked"), rel.alias("_rel")).where(F.size("_rel") > 0)
    per_k = F.array(*[F.struct(F.lit(k).alias("k"), (F.size(F.array_intersect("_rel", F.slice("_ranked", 1, k)))
                                                      / F.size("_rel")).alias("recall")) for k in ks])
    return with_rel.select(*keep, F.explode(per_k).alias("x")).select(*keep, "x.k", "x.recall")


def mean_recall(rows: DataFrame, ks: tuple[int, ...] = RECALL_KS, ranked_col: str = "ranked") -> DataFrame:
    """Mean recall per K over the given rows (0 and n = 0 when there are none)."""
    per = recall_at_k(rows, ks, ranked_col, keep=())
    got = per.groupBy("k").agg(F.avg("recall").alias("recall"), F.count("*").alias("n"))
    spark = rows.sparkSession
    all_k = spark.createDataFrame([(k,) for k in ks], "k int")
    return (all_k.join(got, "k", "left")
            .select("k", F.coalesce("recall", F.lit(0.0)).alias("recall"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
