"""Reference SQL (DuckDB dialect) for the vector retrieval jobs.

User vectors are built dimension by dimension with plain aggregates, and
every user vector is scored against every article vector, so these queries
state the results without the blocked product the Spark jobs use.
"""

from __future__ import annotations

from headliner.plans.mind_sql import CATALOG_CTE, FOLDS_CTE
from headliner.sources.vectors import DEFAULT_DIMENSION, DEFAULT_MODEL

VECTORS_CTE = CATALOG_CTE + f""",
vec AS (
  SELECT article_id, min(embedding) AS embedding FROM article_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = {DEFAULT_DIMENSION} AND model = '{DEFAULT_MODEL}'
    AND list_sum(list_transform(embedding, lambda x: x::DOUBLE * x)) > 0
  GROUP BY article_id),
cvec AS (SELECT article_id, embedding FROM vec WHERE article_id IN (SELECT article_id FROM cat))"""

USER_VECTORS_CTE = FOLDS_CTE + "," + VECTORS_CTE + f""",
recent AS (SELECT impression_id, split, list_slice(history, greatest(1, len(history) - 49), len(history)) AS h FROM val),
slots AS (SELECT impression_id, split, len(h) AS n, unnest(h) AS article_id, unnest(generate_series(1, len(h))) AS p
          FROM recent),
weighted AS (SELECT s.impression_id, s.split, pow(0.9, s.n - s.p) AS w, c.embedding
             FROM slots s JOIN cvec c USING (article_id)),
dims AS (SELECT unnest(generate_series(1, {DEFAULT_DIMENSION})) AS d),
comp AS (SELECT impression_id, split, d, sum(w * embedding[d]) / sum(w) AS m FROM weighted, dims GROUP BY ALL),
norms AS (SELECT impression_id, split, sqrt(sum(m * m)) AS nrm FROM comp GROUP BY ALL),
uv AS (SELECT impression_id, split,
              list(CASE WHEN nrm > 0 THEN m / nrm ELSE m END ORDER BY d) AS user_vector
       FROM comp JOIN norms USING (impression_id, split) GROUP BY ALL),
scores AS (SELECT u.impression_id, u.split, c.article_id,
                  list_inner_product(u.user_vector, c.embedding::DOUBLE[]) AS score
           FROM uv u, cvec c)"""

TOPK_CTE = """
ranked_scores AS (
  SELECT *, row_number() OVER (PARTITION BY impression_id, split ORDER BY round(score, 6) DESC, article_id) AS r
  FROM scores),
tops AS (SELECT impression_id, split, list(article_id ORDER BY r) AS ranked
         FROM ranked_scores WHERE r <= 200 GROUP BY ALL),
topk AS (SELECT v.impression_id, v.split, coalesce(t.ranked, []::VARCHAR[]) AS ranked
         FROM val v LEFT JOIN tops t USING (impression_id, split))"""

VECTOR_TABLE_CHECK_SQL = "WITH " + VECTORS_CTE + "\nSELECT article_id, embedding FROM cvec"

USER_VECTORS_SQL = "WITH " + USER_VECTORS_CTE + "\nSELECT impression_id, split, user_vector FROM uv"

USER_ARTICLE_COSINE_SQL = "WITH " + USER_VECTORS_CTE + "\nSELECT impression_id, split, article_id, score FROM scores"

SEMANTIC_TOPK_SQL = "WITH " + USER_VECTORS_CTE + "," + TOPK_CTE + "\nSELECT impression_id, split, ranked FROM topk"

SEMANTIC_RERANK_SQL = "WITH " + USER_VECTORS_CTE + """,
cpos AS (SELECT impression_id, split, unnest(candidates) AS article_id, unnest(generate_series(1, len(candidates))) AS pos
         FROM val),
cscore AS (
  SELECT c.impression_id, c.split, c.article_id, c.pos,
         CASE WHEN u.user_vector IS NULL OR v.embedding IS NULL THEN 0.0
              ELSE list_inner_product(u.user_vector, v.embedding::DOUBLE[]) END AS score
  FROM cpos c LEFT JOIN uv u USING (impression_id, split) LEFT JOIN cvec v USING (article_id)),
reordered AS (SELECT impression_id, split, list(article_id ORDER BY round(score, 6) DESC, pos) AS reranked
              FROM cscore GROUP BY ALL)
SELECT v.impression_id, v.split, v.candidates, v.labels, coalesce(r.reranked, []::VARCHAR[]) AS reranked
FROM val v LEFT JOIN reordered r USING (impression_id, split)"""

MEAN_RECALL_SEMANTIC_SQL = "WITH " + USER_VECTORS_CTE + "," + TOPK_CTE + """,
rows_val AS (SELECT impression_id, split, candidates, labels FROM folds WHERE fold = 'val'),
rel AS (
  SELECT r.impression_id, r.split, t.ranked,
         list_filter(list_transform(generate_series(1, len(r.candidates)),
                                    lambda i: CASE WHEN r.labels[i] = 1 THEN r.candidates[i] END),
                     lambda x: x IS NOT NULL) AS relevant
  FROM rows_val r JOIN topk t USING (impression_id, split)
  WHERE EXISTS (SELECT 1 FROM uv u WHERE u.impression_id = r.impression_id AND u.split = r.split)),
rel1 AS (SELECT * FROM rel WHERE len(relevant) > 0),
ks AS (SELECT unnest([50, 100, 200]) AS k)
SELECT k::INTEGER AS k,
       coalesce(avg(len(list_intersect(list_distinct(relevant), list_slice(ranked, 1, k)))::DOUBLE
                    / len(relevant)), 0.0) AS recall,
       count(rel1.impression_id) AS n
FROM ks LEFT JOIN rel1 ON true GROUP BY k"""
