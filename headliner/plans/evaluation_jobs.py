"""Evaluation jobs over one externally produced ranking run.

Every job reads the ``ranking_runs`` table of a data folder, keeps the
evaluable rows of one run (``run_id``, by default the lexical run) and
computes per-row or run-level results.  Per-row metrics are computed once
inside each row; slices, bootstrap replicates and comparisons are
aggregations of that one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.functions.frames import attach_row
from headliner.operators import beyond, bootstrap, metrics, slices, submission
from headliner.plans import inputs
from headliner.session import run_dir
from headliner.sinks.reports import write_keyed_json, write_lines
from headliner.sources.runs import numbered_runs, ranking_runs_load as load_runs
from headliner.sources.tables import read_table

RUN_COLUMNS = ["run_id", "impression_id", "user_id", "split", "candidates", "labels", "ranked"]
ACCURACY = ("auc", "mrr", "ndcg_5", "ndcg_10")
BEYOND = ("novelty", "diversity", "coverage")


def _rows(spark: SparkSession, data_dir: str, run_id: str) -> DataFrame:
    return inputs.runs(spark, data_dir, run_id)


def _rows_with_history(spark: SparkSession, data_dir: str, run_id: str) -> DataFrame:
    return inputs.run_histories(spark, data_dir, _rows(spark, data_dir, run_id))


def ranking_runs_load(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """Evaluable rows of one run; rejected rows are written to a quarantine table with their reason."""
    from headliner.sources.runs import ranking_runs_quarantine
    raw = read_table(spark, data_dir, "ranking_runs")
    rows = _rows(spark, data_dir, run_id)
    ranking_runs_quarantine(raw, run_id).write.parquet(run_dir(spark, f"quarantine/runs/{run_id}"))
    return rows.select(*RUN_COLUMNS)


def attach_impression_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ranking-run row with the history of its impression (matched on id and folder)."""
    raw = read_table(spark, data_dir, "ranking_runs").withColumnRenamed("source_split", "split")
    with_hist = slices.attach_impression_history(raw, inputs.mind_impressions(spark, data_dir))
    return with_hist.select("run_id", "impression_id", "split", "history")


def align_labels(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """Retrieved candidates of each row with their renumbered place and label."""
    return metrics.align_labels(_rows(spark, data_dir, run_id))


def recall_at_k(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """Recall at 50, 100 and 200 of every row with a click."""
    return metrics.recall_at_k(_rows(spark, data_dir, run_id)).select(
        "run_id", "impression_id", F.col("k").cast("int").alias("k"), F.col("recall").cast("double").alias("recall"))


def impression_auc(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    return metrics.impression_auc(_rows(spark, data_dir, run_id))


def impression_mrr(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    return metrics.impression_mrr(_rows(spark, data_dir, run_id))


def impression_ndcg(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    return metrics.impression_ndcg(_rows(spark, data_dir, run_id))


def ranking_metrics(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """Mean AUC, MRR, nDCG@5 and nDCG@10 of one run with their denominators."""
    return metrics.ranking_metrics(_rows(spark, data_dir, run_id)).select(
        "run_id", *ACCURACY, "n_auc", "n_rank", "n")


def history_popularity(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """History occurrences of each article over the run's rows."""
    return beyond.history_popularity(_rows_with_history(spark, data_dir, run_id)).select("article_id", "count")


def novelty(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    rows = _rows_with_history(spark, data_dir, run_id)
    return beyond.novelty(rows, beyond.history_popularity(rows))


def intra_list_diversity(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    return beyond.intra_list_diversity(_rows(spark, data_dir, run_id), inputs.mind_catalog(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    return beyond.catalog_coverage(_rows(spark, data_dir, run_id), inputs.mind_catalog(spark, data_dir))


def beyond_accuracy_metrics(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """Novelty, diversity and coverage of the run's top-10 lists."""
    return beyond.beyond_accuracy_metrics(_rows_with_history(spark, data_dir, run_id),
                                          inputs.mind_catalog(spark, data_dir))


def candidate_ranks(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    return submission.candidate_ranks(_rows(spark, data_dir, run_id))


def run_submission(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN,
                   single_file: bool = False) -> DataFrame:
    """Write the run's submission lines as text, in input order, and return them."""
    rows = load_runs(numbered_runs(spark, data_dir), run_id)
    lines = submission.submission_lines(rows, keep=("row_key",))
    path = run_dir(spark, f"submissions/{run_id}")
    write_lines(lines, "line", path, order_col="row_key", single_file=single_file)
    return lines.select("impression_id", "line")


def head_tail_articles(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """Head and tail articles of the run by exposure count."""
    rows = _rows_with_history(spark, data_dir, run_id)
    return slices.head_tail_articles(rows, inputs.mind_catalog(spark, data_dir)).select(
        "article_id", "exposures", "part")


def cold_warm_slice(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    rows = _rows_with_history(spark, data_dir, run_id)
    return slices.cold_warm_slice(rows).select("run_id", "impression_id", "history_len", "threshold", "slice")


def article_set_slice(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    rows = _rows_with_history(spark, data_dir, run_id)
    parts = slices.head_tail_articles(rows, inputs.mind_catalog(spark, data_dir))
    return slices.article_set_slice(rows, parts).select("run_id", "impression_id", "in_head", "in_tail")


def _sliced_rows(spark: SparkSession, data_dir: str, run_id: str) -> tuple[DataFrame, DataFrame]:
    rows = _rows_with_history(spark, data_dir, run_id)
    tagged = slices.all_slices(rows, inputs.mind_catalog(spark, data_dir))
    return rows, tagged


def all_slices(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """Every row of the run once per audience slice it belongs to."""
    _, tagged = _sliced_rows(spark, data_dir, run_id)
    return tagged.select("run_id", "impression_id", "slice")


def _per_row(rows: DataFrame) -> DataFrame:
    return metrics.per_row_metrics(rows, "ranked", keep=("row_key",))


def sliced_metrics_of(rows: DataFrame, tagged: DataFrame) -> DataFrame:
    """Accuracy means per non-empty slice: per-row metrics once, joined to the slice tags."""
    per = _per_row(rows)
    return metrics.metric_means(tagged.select("row_key", "slice").join(per, "row_key"), by=("slice",))


def sliced_ranking_metrics(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    rows, tagged = _sliced_rows(spark, data_dir, run_id)
    return sliced_metrics_of(rows, tagged).select("slice", *ACCURACY, "n_auc", "n_rank", "n")


def bootstrap_ci(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """95% percentile bootstrap intervals (1,000 replicates) of the run's mean accuracy metrics."""
    return bootstrap.bootstrap_ci(_rows(spark, data_dir, run_id))


def poisson_bootstrap_ci(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """Intervals from independent Poisson(1) row weights per replicate."""
    return bootstrap.poisson_bootstrap_ci(_rows(spark, data_dir, run_id))


def bootstrap_custom_metric(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """Bootstrap of caller-supplied metrics; here the click rate at 10 and mean recall at 10.

    The click rate divides by the places shown, so a replicate that draws
    only rows with an empty list fails and is dropped.
    """
    rows = _rows(spark, data_dir, run_id)
    top = F.slice("ranked", 1, 10)
    rel = F.filter(F.arrays_zip("candidates", "labels"), lambda z: z["labels"] == 1)
    clicks_in_top = F.size(F.filter(top, lambda r: F.exists(rel, lambda z: z["candidates"] == r)))
    recall = F.when(F.size(rel) > 0, F.size(F.array_intersect(F.transform(rel, lambda z: z["candidates"]), top)) / F.size(rel))
    return bootstrap.bootstrap_custom_metric(rows, {
        "click_rate_10": bootstrap.SumMetric({"hits": clicks_in_top, "shown": F.size(top)}, lambda s: s["hits"] / s["shown"]),
        "recall_10": bootstrap.SumMetric({"recall": recall, "n": recall.isNotNull().cast("int")}, lambda s: s["recall"] / s["n"]),
    })


def _long(df: DataFrame, names: tuple[str, ...], value_name: str = "value") -> DataFrame:
    return df.unpivot([c for c in df.columns if c not in names], list(names), "metric", value_name)


def report_on(spark: SparkSession, rows: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Accuracy per slice, whole-run beyond-accuracy metrics and bootstrap intervals of one run's rows.

    The rows, with their histories, are written once, and every part of the
    report is an aggregation of the stored table.  The report is written under
    ``path`` too, also as JSON keyed by slice.
    """
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    sliced = sliced_metrics_of(rows, slices.all_slices(rows, catalog))
    acc = (sliced.select("slice", "n", *ACCURACY)
           .unpivot(["slice", "n"], list(ACCURACY), "metric", "value"))
    ci = bootstrap.bootstrap_ci(rows).select("metric", F.col("lo").alias("ci_lo"), F.col("hi").alias("ci_hi"))
    acc = acc.join(ci.withColumn("slice", F.lit("all")), ["slice", "metric"], "left")
    n_all = sliced.where(F.col("slice") == "all").select("n")
    extra = (attach_row(beyond.beyond_accuracy_metrics(rows, catalog)
                        .select(*BEYOND).unpivot([], list(BEYOND), "metric", "value"), n_all)
             .select(F.lit("all").alias("slice"), "n", "metric", "value",
                     F.lit(None).cast("double").alias("ci_lo"), F.lit(None).cast("double").alias("ci_hi")))
    report = acc.select("slice", "n", "metric", "value", "ci_lo", "ci_hi").unionByName(extra).select(
        "slice", "metric", F.col("value").cast("double").alias("value"), "ci_lo", "ci_hi", F.col("n").cast("bigint").alias("n"))
    report.coalesce(1).write.parquet(f"{path}/table")
    stored = spark.read.parquet(f"{path}/table")
    write_keyed_json(stored, "slice", f"{path}/json")
    return stored


def evaluation_report(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """The report on one supplied ranking run."""
    report = report_on(spark, _rows_with_history(spark, data_dir, run_id), inputs.mind_catalog(spark, data_dir),
                       run_dir(spark, f"reports/{run_id}"))
    return report.select(F.lit(run_id).alias("run_id"), *report.columns)


def retriever_comparison(spark: SparkSession, data_dir: str, lexical_run: str = inputs.LEXICAL_RUN,
                         vector_run: str = inputs.VECTOR_RUN) -> DataFrame:
    """Both runs' whole-run metrics side by side, delta = vector - lexical; nothing is written."""
    from headliner.sources.runs import annotate_runs
    raw = read_table(spark, data_dir, "ranking_runs")
    rows = annotate_runs(raw).where(F.col("invalid_reason").isNull()).drop("invalid_reason")
    rows = rows.where(F.col("run_id").isin(lexical_run, vector_run))
    rows = inputs.run_histories(spark, data_dir, rows)
    acc = metrics.metric_means(metrics.per_row_metrics(rows, "ranked", keep=("run_id",)), by=("run_id",))
    extra = beyond.beyond_accuracy_metrics(rows, inputs.mind_catalog(spark, data_dir), by=("run_id",))
    names = ACCURACY + BEYOND
    both = acc.select("run_id", *ACCURACY).join(extra, "run_id")
    long = both.unpivot(["run_id"], list(names), "metric", "value")
    metric_names = spark.createDataFrame([(m, i) for i, m in enumerate(names)], "metric string, ord int")
    wide = long.groupBy("metric").agg(
        F.max(F.when(F.col("run_id") == lexical_run, F.col("value"))).alias("lexical"),
        F.max(F.when(F.col("run_id") == vector_run, F.col("value"))).alias("vector"))
    return (metric_names.join(wide, "metric", "left")
            .select("metric", F.col("lexical").cast("double").alias("lexical"),
                    F.col("vector").cast("double").alias("vector"),
                    (F.col("vector") - F.col("lexical")).cast("double").alias("delta"))
            .orderBy("metric"))


def ranking_runs_quarantine(spark: SparkSession, data_dir: str, run_id: str = inputs.LEXICAL_RUN) -> DataFrame:
    """Rows of one run that cannot be evaluated, with the reason."""
    from headliner.sources.runs import ranking_runs_quarantine as rejected
    return rejected(read_table(spark, data_dir, "ranking_runs"), run_id).select(
        "run_id", "impression_id", "split", "candidates", "labels", "invalid_reason")
