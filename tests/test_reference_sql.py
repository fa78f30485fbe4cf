"""Each job against its DuckDB reference SQL on the folder of odd rows (nulls, repeats, dirty text).

Rows are compared as unordered multisets with floats rounded to 6 digits.
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from headliner.plans import (catalog_jobs, ebnerd_sql, evaluation_jobs, lexical_jobs, mind_sql, run_sql, semantic_jobs,
                             semantic_sql, store_jobs)

CASES = [
    ("mind_news_scan", catalog_jobs.mind_news_scan, mind_sql.MIND_NEWS_SCAN_SQL),
    ("title_entities", catalog_jobs.title_entities, mind_sql.TITLE_ENTITIES_SQL),
    ("mind_article_merge", catalog_jobs.mind_article_merge, mind_sql.MIND_ARTICLE_MERGE_SQL),
    ("article_text", catalog_jobs.article_text, mind_sql.ARTICLE_TEXT_SQL),
    ("article_tokens", catalog_jobs.article_tokens, mind_sql.ARTICLE_TOKENS_SQL),
    ("mind_behaviors_scan", catalog_jobs.mind_behaviors_scan, mind_sql.MIND_BEHAVIORS_SCAN_SQL),
    ("decode_impressions", catalog_jobs.decode_impressions, mind_sql.DECODE_IMPRESSIONS_SQL),
    ("temporal_split", catalog_jobs.temporal_split, mind_sql.TEMPORAL_SPLIT_SQL),
    ("leakage_check", catalog_jobs.leakage_check, mind_sql.LEAKAGE_CHECK_SQL),
    ("user_features", catalog_jobs.user_features, mind_sql.USER_FEATURES_SQL),
    ("recency_weights", catalog_jobs.recency_weights_job, mind_sql.RECENCY_WEIGHTS_SQL),
    ("recent_history", catalog_jobs.recent_history, mind_sql.RECENT_HISTORY_SQL),
    ("relevant_items", catalog_jobs.relevant_items, mind_sql.RELEVANT_ITEMS_SQL),
    ("store_manifest", store_jobs.store_manifest, mind_sql.STORE_MANIFEST_SQL),
    ("bm25_index", lexical_jobs.bm25_index, mind_sql.BM25_INDEX_SQL),
    ("bm25_queries", lexical_jobs.bm25_queries, mind_sql.BM25_QUERIES_SQL),
    ("bm25_scores", lexical_jobs.bm25_scores, mind_sql.BM25_SCORES_SQL),
    ("bm25_topk", lexical_jobs.bm25_topk, mind_sql.BM25_TOPK_SQL),
    ("bm25_rerank", lexical_jobs.bm25_rerank, mind_sql.BM25_RERANK_SQL),
    ("mind_rerank_metrics", lexical_jobs.mind_rerank_metrics, mind_sql.MIND_RERANK_METRICS_SQL),
    ("mean_recall_bm25", lexical_jobs.mean_recall_bm25, mind_sql.MEAN_RECALL_BM25_SQL),
    ("vector_table_check", semantic_jobs.vector_table_check, semantic_sql.VECTOR_TABLE_CHECK_SQL),
    ("user_vectors", semantic_jobs.user_vectors, semantic_sql.USER_VECTORS_SQL),
    ("user_article_cosine", semantic_jobs.user_article_cosine, semantic_sql.USER_ARTICLE_COSINE_SQL),
    ("semantic_topk", semantic_jobs.semantic_topk, semantic_sql.SEMANTIC_TOPK_SQL),
    ("semantic_rerank", semantic_jobs.semantic_rerank, semantic_sql.SEMANTIC_RERANK_SQL),
    ("mean_recall_semantic", semantic_jobs.mean_recall_semantic, semantic_sql.MEAN_RECALL_SEMANTIC_SQL),
    ("ranking_metrics", evaluation_jobs.ranking_metrics, run_sql.RANKING_METRICS_SQL),
    ("impression_auc", evaluation_jobs.impression_auc, run_sql.IMPRESSION_AUC_SQL),
    ("impression_mrr", evaluation_jobs.impression_mrr, run_sql.IMPRESSION_MRR_SQL),
    ("impression_ndcg", evaluation_jobs.impression_ndcg, run_sql.IMPRESSION_NDCG_SQL),
    ("align_labels", evaluation_jobs.align_labels, run_sql.ALIGN_LABELS_SQL),
    ("recall_at_k", evaluation_jobs.recall_at_k, run_sql.RECALL_AT_K_SQL),
    ("candidate_ranks", evaluation_jobs.candidate_ranks, run_sql.CANDIDATE_RANKS_SQL),
    ("run_submission", evaluation_jobs.run_submission, run_sql.RUN_SUBMISSION_SQL),
    ("history_popularity", evaluation_jobs.history_popularity, run_sql.HISTORY_POPULARITY_SQL),
    ("novelty", evaluation_jobs.novelty, run_sql.NOVELTY_SQL),
    ("intra_list_diversity", evaluation_jobs.intra_list_diversity, run_sql.INTRA_LIST_DIVERSITY_SQL),
    ("catalog_coverage", evaluation_jobs.catalog_coverage, run_sql.CATALOG_COVERAGE_SQL),
    ("beyond_accuracy_metrics", evaluation_jobs.beyond_accuracy_metrics, run_sql.BEYOND_ACCURACY_METRICS_SQL),
    ("cold_warm_slice", evaluation_jobs.cold_warm_slice, run_sql.COLD_WARM_SLICE_SQL),
    ("head_tail_articles", evaluation_jobs.head_tail_articles, run_sql.HEAD_TAIL_ARTICLES_SQL),
    ("article_set_slice", evaluation_jobs.article_set_slice, run_sql.ARTICLE_SET_SLICE_SQL),
    ("all_slices", evaluation_jobs.all_slices, run_sql.ALL_SLICES_SQL),
    ("sliced_ranking_metrics", evaluation_jobs.sliced_ranking_metrics, run_sql.SLICED_RANKING_METRICS_SQL),
    ("retriever_comparison", evaluation_jobs.retriever_comparison, run_sql.RETRIEVER_COMPARISON_SQL),
    ("ranking_runs_load", evaluation_jobs.ranking_runs_load, run_sql.RANKING_RUNS_LOAD_SQL),
    ("ranking_runs_quarantine", evaluation_jobs.ranking_runs_quarantine, run_sql.RANKING_RUNS_QUARANTINE_SQL),
    ("attach_impression_history", evaluation_jobs.attach_impression_history, run_sql.ATTACH_IMPRESSION_HISTORY_SQL),
    ("store_pipe_export", store_jobs.store_pipe_export, mind_sql.STORE_PIPE_EXPORT_SQL),
    ("store_pipe_load", store_jobs.store_pipe_load, mind_sql.STORE_PIPE_LOAD_SQL),
    ("mind_behaviors_quarantine", catalog_jobs.mind_behaviors_quarantine, mind_sql.MIND_BEHAVIORS_QUARANTINE_SQL),
    ("ebnerd_articles_scan", catalog_jobs.ebnerd_articles_scan, ebnerd_sql.EBNERD_ARTICLES_SCAN_SQL),
    ("normalize_entities", catalog_jobs.normalize_entities, ebnerd_sql.NORMALIZE_ENTITIES_SQL),
    ("click_labels", catalog_jobs.click_labels, ebnerd_sql.CLICK_LABELS_SQL),
    ("ebnerd_behaviors_scan", catalog_jobs.ebnerd_behaviors_scan, ebnerd_sql.EBNERD_BEHAVIORS_SCAN_SQL),
    ("attach_user_history", catalog_jobs.attach_user_history, ebnerd_sql.ATTACH_USER_HISTORY_SQL),
    ("ebnerd_temporal_split", catalog_jobs.ebnerd_temporal_split, ebnerd_sql.EBNERD_TEMPORAL_SPLIT_SQL),
    ("ebnerd_leakage_check", catalog_jobs.ebnerd_leakage_check, ebnerd_sql.EBNERD_LEAKAGE_CHECK_SQL),
    ("ebnerd_user_features", catalog_jobs.ebnerd_user_features, ebnerd_sql.EBNERD_USER_FEATURES_SQL),
    ("ebnerd_bm25_index", lexical_jobs.ebnerd_bm25_index, ebnerd_sql.EBNERD_BM25_INDEX_SQL),
    ("ebnerd_bm25_rerank", lexical_jobs.ebnerd_bm25_rerank, ebnerd_sql.EBNERD_BM25_RERANK_SQL),
    ("ebnerd_bm25_topk", lexical_jobs.ebnerd_bm25_topk, ebnerd_sql.EBNERD_BM25_TOPK_SQL),
    ("ebnerd_rerank_metrics", lexical_jobs.ebnerd_rerank_metrics, ebnerd_sql.EBNERD_RERANK_METRICS_SQL),
]


@pytest.fixture(scope="module")
def odd_duck(odd):
    con = duck(odd)
    yield con
    con.close()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, odd, odd_duck, name, job, sql):
    assert_same(job(spark, odd), odd_duck, sql)


def test_flagship_at_smallest_scale(spark, data_root):
    folder = f"{data_root}/sf0.001"
    con = duck(folder)
    assert_same(lexical_jobs.mind_rerank_metrics(spark, folder), con, mind_sql.MIND_RERANK_METRICS_SQL)
    assert_same(lexical_jobs.bm25_topk(spark, folder), con, mind_sql.BM25_TOPK_SQL)
