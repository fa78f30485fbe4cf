"""Reference SQL (DuckDB dialect) for the ebnerd jobs.

The fold, leakage, user-feature and BM25 parts are those of the mind SQL,
applied to the ebnerd impressions (``imp``) and catalog (``cat``).
"""

from __future__ import annotations

from headliner.plans.mind_sql import (BM25_CTES, FOLDS_TAIL, LEAKAGE_TAIL, METRIC_MEANS, QUERIES_CTE, RERANK_CTE,
                                      USER_LATEST_TAIL, WEIGHTS, metric_ctes)

_INVIEW = "coalesce(b.article_ids_inview::VARCHAR[], []::VARCHAR[])"
_CLICKED = "coalesce(b.article_ids_clicked::VARCHAR[], []::VARCHAR[])"

# Impressions of both folders with click labels and the history of the same user and folder.
IMPRESSIONS_CTE = f"""
hist AS (
  SELECT user_id::VARCHAR AS user_id, source_split,
         min(list_filter(article_id_fixed::VARCHAR[], lambda x: x IS NOT NULL)) AS history
  FROM ebnerd_history WHERE user_id IS NOT NULL GROUP BY ALL),
imp AS (
  SELECT b.impression_id::VARCHAR AS impression_id, b.user_id::VARCHAR AS user_id, b.impression_time AS time,
         coalesce(h.history, []::VARCHAR[]) AS history, {_INVIEW} AS candidates,
         list_transform({_INVIEW}, lambda c: CASE WHEN list_contains({_CLICKED}, c) THEN 1 ELSE 0 END)::INTEGER[]
           AS labels,
         CASE WHEN b.source_split = 'validation' THEN 'dev' ELSE b.source_split END AS split,
         'ebnerd' AS dataset
  FROM ebnerd_behaviors b
  LEFT JOIN hist h ON h.user_id = b.user_id::VARCHAR AND h.source_split = b.source_split)"""

FOLDS_CTE = IMPRESSIONS_CTE + "," + FOLDS_TAIL

CAT_CTE = """
cat AS (SELECT article_id::VARCHAR AS article_id, coalesce(title, '') AS title, coalesce(subtitle, '') AS abstract
        FROM ebnerd_articles)"""

_ENTITIES = ("coalesce(list_filter(list_transform(entities, lambda e: e.entity_id), lambda x: x IS NOT NULL), "
             "[]::VARCHAR[])")

EBNERD_ARTICLES_SCAN_SQL = f"""
SELECT article_id::VARCHAR AS article_id, title, subtitle AS abstract, body, category_str AS category,
       array_to_string(subcategory::VARCHAR[], ' ') AS subcategory, {_ENTITIES} AS entities, 'ebnerd' AS dataset
FROM ebnerd_articles"""

NORMALIZE_ENTITIES_SQL = f"SELECT article_id::VARCHAR AS article_id, {_ENTITIES} AS entities FROM ebnerd_articles"

CLICK_LABELS_SQL = f"""
SELECT b.impression_id::VARCHAR AS impression_id, {_INVIEW} AS candidates,
       list_transform({_INVIEW}, lambda c: CASE WHEN list_contains({_CLICKED}, c) THEN 1 ELSE 0 END)::INTEGER[]
         AS labels,
       len(list_distinct(list_filter({_CLICKED}, lambda c: NOT list_contains({_INVIEW}, c))))::INTEGER AS n_stray
FROM ebnerd_behaviors b"""

EBNERD_BEHAVIORS_SCAN_SQL = ("WITH " + IMPRESSIONS_CTE
                             + "\nSELECT impression_id, user_id, time, history, candidates, labels, split, dataset "
                               "FROM imp")

ATTACH_USER_HISTORY_SQL = "WITH " + IMPRESSIONS_CTE + "\nSELECT impression_id, user_id, split, history FROM imp"

EBNERD_TEMPORAL_SPLIT_SQL = "WITH " + FOLDS_CTE + "\nSELECT impression_id, split, user_id, time, fold FROM folds"

EBNERD_LEAKAGE_CHECK_SQL = "WITH " + FOLDS_CTE + "," + LEAKAGE_TAIL

EBNERD_USER_FEATURES_SQL = ("WITH " + FOLDS_CTE + "," + USER_LATEST_TAIL
                            + f"\nSELECT fold, user_id, history, {WEIGHTS} AS recency_weights FROM latest")

EBNERD_BM25_INDEX_SQL = ("WITH " + CAT_CTE + "," + BM25_CTES + """
SELECT p.term, p.article_id, p.tf::INTEGER AS tf, p.doc_len::INTEGER AS doc_len, t.df, t.idf, c.n_docs, c.avgdl
FROM post p JOIN terms t USING (term), corpus c""")

_RERANK_BASE = "WITH " + FOLDS_CTE + "," + CAT_CTE + "," + BM25_CTES + "," + QUERIES_CTE + "," + RERANK_CTE

EBNERD_BM25_RERANK_SQL = _RERANK_BASE + "\nSELECT impression_id, candidates, labels, reranked FROM rr"

EBNERD_RERANK_METRICS_SQL = (_RERANK_BASE + """,
mrows AS (SELECT row_number() OVER () AS rid, candidates, labels, reranked FROM rr),""" + metric_ctes("mrows", "reranked")
                             + METRIC_MEANS.format(source="mrows"))

EBNERD_BM25_TOPK_SQL = ("WITH " + FOLDS_CTE + "," + CAT_CTE + "," + BM25_CTES + "," + QUERIES_CTE + """,
qimps AS (SELECT DISTINCT impression_id, split FROM qterms),
scored AS (
  SELECT q.impression_id, q.split, c.article_id, coalesce(s.score, 0.0) AS score
  FROM qimps q CROSS JOIN (SELECT article_id FROM cat) c
  LEFT JOIN (SELECT q2.impression_id, q2.split, w.article_id, sum(q2.qtf * w.weight) AS score
             FROM qterms q2 JOIN wpost w USING (term) GROUP BY ALL) s
    ON s.impression_id = q.impression_id AND s.split = q.split AND s.article_id = c.article_id),
ranked AS (
  SELECT impression_id, split, article_id,
         row_number() OVER (PARTITION BY impression_id, split ORDER BY round(score, 9) DESC, article_id) AS r
  FROM scored),
tops AS (SELECT impression_id, split, list(article_id ORDER BY r) AS ranked FROM ranked WHERE r <= 200 GROUP BY ALL)
SELECT v.impression_id, coalesce(t.ranked, []::VARCHAR[]) AS ranked
FROM val v LEFT JOIN tops t USING (impression_id, split)""")
