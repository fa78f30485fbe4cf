"""Lexical retrieval jobs over a folder of raw tables.

Each function takes the session and the data folder and returns the job's
result as a DataFrame.  Jobs that persist tables write them under the
session's work folder (see :mod:`headliner.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.operators import lexical
from headliner.operators.metrics import mean_recall, ranking_metrics
from headliner.plans import inputs
from headliner.session import work_dir


def mind_index(spark: SparkSession, data_dir: str) -> lexical.LexicalIndex:
    return lexical.build_or_load_index(spark, inputs.mind_texts(spark, data_dir), f"{work_dir(spark)}/bm25/mind")


def ebnerd_index(spark: SparkSession, data_dir: str) -> lexical.LexicalIndex:
    return lexical.build_or_load_index(spark, inputs.ebnerd_texts(spark, data_dir), f"{work_dir(spark)}/bm25/ebnerd")


def bm25_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mind catalog's lexical index as one table (built once, then reused)."""
    return mind_index(spark, data_dir).table()


def ebnerd_bm25_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ebnerd catalog's lexical index, title and subtitle only."""
    return ebnerd_index(spark, data_dir).table()


def bm25_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query terms of every validation impression, from the titles of its last five clicks."""
    return lexical.bm25_queries(inputs.mind_validation(spark, data_dir), inputs.mind_catalog(spark, data_dir))


def bm25_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 score of every article sharing a term with a validation impression's query."""
    return lexical.bm25_scores(inputs.mind_validation(spark, data_dir), inputs.mind_catalog(spark, data_dir),
                               mind_index(spark, data_dir))


def bm25_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 catalog articles per validation impression, written as a rankings table."""
    from headliner.session import run_dir
    catalog = inputs.mind_catalog(spark, data_dir)
    ranked = lexical.bm25_topk(inputs.mind_validation(spark, data_dir), catalog, mind_index(spark, data_dir), catalog)
    path = run_dir(spark, "rankings/bm25_topk")
    ranked.write.parquet(path)
    return spark.read.parquet(path)


def bm25_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation impression's candidates reordered by BM25."""
    return lexical.bm25_rerank(inputs.mind_validation(spark, data_dir), inputs.mind_catalog(spark, data_dir),
                               mind_index(spark, data_dir))


def _rerank_metrics(reranked: DataFrame) -> DataFrame:
    return ranking_metrics(reranked, "reranked", by=()).select(
        "auc", "mrr", "ndcg_5", "ndcg_10", "n_auc", "n_rank", "n")


def mind_rerank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AUC, MRR and nDCG@5/10 of the BM25 rerank on the mind validation fold."""
    return _rerank_metrics(bm25_rerank(spark, data_dir))


def _ebnerd_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = inputs.ebnerd_catalog(spark, data_dir)
    return lexical.bm25_rerank(inputs.ebnerd_validation(spark, data_dir), catalog, ebnerd_index(spark, data_dir),
                               keys=("impression_id",))


def ebnerd_bm25_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ebnerd validation impression's in-view articles reordered by BM25."""
    return _ebnerd_rerank(spark, data_dir)


def ebnerd_bm25_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 ebnerd catalog articles per validation impression."""
    catalog = inputs.ebnerd_catalog(spark, data_dir)
    return lexical.bm25_topk(inputs.ebnerd_validation(spark, data_dir), catalog, ebnerd_index(spark, data_dir),
                             catalog, keys=("impression_id",))


def ebnerd_rerank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean accuracy metrics of the ebnerd BM25 rerank on its validation fold."""
    return _rerank_metrics(_ebnerd_rerank(spark, data_dir))


def mean_recall_bm25(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Mean recall at 50/100/200 of the catalog top-K over validation impressions with a click and a query.

    Copies of an impression each count; their list is the one computed for
    the impression key.
    """
    catalog = inputs.mind_catalog(spark, data_dir)
    rows = inputs.mind_validation(spark, data_dir, distinct=False)
    index = mind_index(spark, data_dir)
    queried, ids = lexical.keyed_queries(rows, lexical.QUERY_CLICKS)
    ranked = lexical.topk_by_query(lexical.query_terms(ids, catalog), index, catalog, lexical.TOP_K)
    return recall_report(spark, queried, ranked, write)


def ebnerd_mean_recall_bm25(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Mean recall at 50/100/200 of the ebnerd top-K over validation impressions with a click and a query."""
    catalog = inputs.ebnerd_catalog(spark, data_dir)
    queried, ids = lexical.keyed_queries(inputs.ebnerd_validation(spark, data_dir, distinct=False), lexical.QUERY_CLICKS)
    ranked = lexical.topk_by_query(lexical.query_terms(ids, catalog), ebnerd_index(spark, data_dir), catalog, lexical.TOP_K)
    return recall_report(spark, queried, ranked, write, "recall/ebnerd-bm25")


def recall_report(spark: SparkSession, keyed_rows: DataFrame, ranked: DataFrame, write: bool,
                  name: str = "recall/bm25") -> DataFrame:
    """Mean recall of keyed rows whose query has a list (non-empty query), optionally written."""
    result = mean_recall(keyed_rows.join(ranked, "qid", "inner"), ranked_col="ranked")
    if write:
        result = write_report(spark, result, name)
    return result


def write_report(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    from headliner.sinks.reports import write_json_lines
    from headliner.session import run_dir
    path = run_dir(spark, name)
    stored = df.coalesce(1)
    stored.write.parquet(f"{path}/table")
    write_json_lines(spark.read.parquet(f"{path}/table"), f"{path}/json")
    return spark.read.parquet(f"{path}/table")


def rank_by_text(spark: SparkSession, impressions: DataFrame, catalog: DataFrame, index: lexical.LexicalIndex, name: str,
                 keys: tuple[str, ...] = ("impression_id", "split")) -> DataFrame:
    """Retrieve the catalog top 200, rerank candidates, measure recall and save the rankings under ``name``.

    The impressions are keyed once (copies kept for the recall), and the query
    terms and top-K lists computed once are shared by the saved rankings, the
    rerank and the recall report.
    """
    from headliner.session import run_dir
    rows, ids = lexical.keyed_queries(impressions)
    val = rows.dropDuplicates(list(keys))
    terms = lexical.query_terms(ids, catalog)
    path = run_dir(spark, f"rankings/{name}")
    lexical.topk_by_query(terms, index, catalog, lexical.TOP_K).write.parquet(f"{path}/by_query")
    ranked = spark.read.parquet(f"{path}/by_query")
    reranked = lexical.rerank_keyed(val, terms, index, keys=keys).select(*keys, "reranked")
    out = (val.select(*keys, "user_id", "candidates", "labels")
           .join(lexical.attach_ranked(val, ranked, keys), list(keys), "left")
           .join(reranked, list(keys), "left")
           .select(*keys, "user_id", "candidates", "labels",
                   F.col("ranked").alias("bm25_ranked"), F.col("reranked").alias("bm25_reranked")))
    out.write.parquet(f"{path}/table")
    recall_report(spark, rows, ranked, write=True, name=f"recall/{name}")
    return spark.read.parquet(f"{path}/table")


def bm25_retrieval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the mind catalog, then retrieve, rerank and measure validation impressions with it."""
    return rank_by_text(spark, inputs.mind_validation(spark, data_dir, distinct=False), inputs.mind_catalog(spark, data_dir),
                        mind_index(spark, data_dir), "bm25")
