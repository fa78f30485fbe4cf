"""Reference SQL (DuckDB dialect) for the mind-format jobs.

Each constant is a complete query over views named like the raw tables
(``mind_news``, ``mind_behaviors``, ...).  They state the results plainly,
row by row, and the tests compare the Spark jobs with them.  They are built
from shared common-table-expression fragments.
"""

from __future__ import annotations

from headliner.functions.text import WHITESPACE_CLASS
from headliner.functions.timeparse import US_TIME_PATTERN

TOKEN = f"[^{WHITESPACE_CLASS}]+"
EDGE = rf"\A[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z"
LABEL_RIGHT = "regexp_extract(t, '-([^-]*)$', 1)"
US_TIME = US_TIME_PATTERN.strip("^$")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '{EDGE}', '', 'g')"


# Decoded click log: valid rows only, as unified impressions.
IMPRESSIONS_CTE = f"""
beh_raw AS (
  SELECT impression_id, user_id, source_split AS split, time AS raw_time, impressions AS impressions_raw,
         CASE WHEN regexp_full_match(time, '{US_TIME}')
              THEN try_strptime(time, '%m/%d/%Y %I:%M:%S %p') END AS time,
         coalesce(regexp_extract_all(history, '{TOKEN}'), []::VARCHAR[]) AS history,
         coalesce(regexp_extract_all(impressions, '{TOKEN}'), []::VARCHAR[]) AS toks
  FROM mind_behaviors),
beh_dec AS (
  SELECT *,
    list_transform(toks, lambda t: CASE WHEN contains(t, '-') THEN regexp_extract(t, '^(.*)-[^-]*$', 1) ELSE t END)
      AS candidates,
    list_transform(toks, lambda t: CASE WHEN NOT contains(t, '-') THEN 0
                                        WHEN regexp_full_match({LABEL_RIGHT}, '[0-9]+')
                                        THEN TRY_CAST({LABEL_RIGHT} AS INTEGER) END) AS labels,
    len(list_filter(toks, lambda t: NOT contains(t, '-'))) AS n_unlabelled,
    len(list_filter(toks, lambda t: contains(t, '-') AND NOT regexp_full_match({LABEL_RIGHT}, '[0-9]+'))) AS n_bad
  FROM beh_raw),
imp AS (
  SELECT impression_id, user_id, time, history, candidates, labels, split, 'mind' AS dataset
  FROM beh_dec
  WHERE time IS NOT NULL AND n_bad = 0 AND len(list_filter(labels, lambda x: x IS NULL)) = 0)"""

# Folds of the impressions in a CTE named imp (test_days = 1, val_days = 1) and the distinct val rows.
FOLDS_TAIL = """
maxt AS (SELECT max(time) AS t FROM imp),
folds AS (
  SELECT imp.*, CASE WHEN time > t - INTERVAL 1 DAY THEN 'test'
                     WHEN time > t - INTERVAL 2 DAY THEN 'val' ELSE 'train' END AS fold
  FROM imp, maxt),
val AS (SELECT DISTINCT impression_id, user_id, time, history, candidates, labels, split
        FROM folds WHERE fold = 'val')"""

FOLDS_CTE = IMPRESSIONS_CTE + "," + FOLDS_TAIL

# Merged catalog (train version wins), search text, tokens and the BM25 index.
MIND_CAT_CTE = f"""
news AS (
  SELECT article_id, coalesce(title, '') AS title, coalesce(abstract, '') AS abstract,
         coalesce(category, '') AS category, coalesce(subcategory, '') AS subcategory, title_entities, source_split
  FROM mind_news),
cat AS (
  SELECT article_id, title, abstract, category, subcategory, title_entities FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id
                                 ORDER BY CASE WHEN source_split = 'train' THEN 0 ELSE 1 END) AS rn
    FROM news) WHERE rn = 1)"""

# Search text, tokens and the BM25 index of the articles in a CTE named cat (article_id, title, abstract).
BM25_CTES = f"""
txt AS (SELECT article_id, title, {_strip(_strip('title') + " || ' ' || " + _strip('abstract'))} AS text FROM cat),
docs AS (SELECT article_id, regexp_extract_all(lower(text), '{TOKEN}') AS toks FROM txt),
corpus AS (SELECT count(*) AS n_docs, avg(len(toks)) AS avgdl FROM docs),
post AS (
  SELECT term, article_id, count(*) AS tf, any_value(doc_len) AS doc_len
  FROM (SELECT article_id, len(toks) AS doc_len, unnest(toks) AS term FROM docs)
  GROUP BY term, article_id),
dfs AS (
  SELECT term, count(*) AS df, ln((any_value(n_docs) - count(*))::DOUBLE + 0.5) - ln(count(*)::DOUBLE + 0.5) AS raw
  FROM post, corpus GROUP BY term),
terms AS (SELECT term, df, CASE WHEN raw >= 0 THEN raw ELSE 0.25 * (SELECT avg(raw) FROM dfs) END AS idf FROM dfs),
wpost AS (
  SELECT p.term, p.article_id,
         t.idf * p.tf * 2.5 / (p.tf + 1.5 * (1 - 0.75 + 0.75 * p.doc_len / c.avgdl)) AS weight
  FROM post p JOIN terms t USING (term), corpus c)"""

CATALOG_CTE = MIND_CAT_CTE + "," + BM25_CTES

QUERIES_CTE = f"""
qslots AS (
  SELECT impression_id, split,
         unnest(list_slice(history, greatest(1, len(history) - 4), len(history))) AS article_id
  FROM val),
qterms AS (
  SELECT impression_id, split, term, count(*) AS qtf FROM (
    SELECT q.impression_id, q.split,
           unnest(coalesce(regexp_extract_all(lower(c.title), '{TOKEN}'), []::VARCHAR[])) AS term
    FROM qslots q LEFT JOIN cat c USING (article_id))
  GROUP BY impression_id, split, term)"""

RERANK_CTE = """
cpos AS (
  SELECT impression_id, split, unnest(candidates) AS article_id,
         unnest(generate_series(1, len(candidates))) AS pos
  FROM val),
pscore AS (
  SELECT c.impression_id, c.split, c.pos, sum(q.qtf * w.weight) AS score
  FROM cpos c
  JOIN qterms q ON q.impression_id = c.impression_id AND q.split = c.split
  JOIN wpost w ON w.term = q.term AND w.article_id = c.article_id
  GROUP BY c.impression_id, c.split, c.pos),
reordered AS (
  SELECT c.impression_id, c.split,
         list(c.article_id ORDER BY round(coalesce(s.score, 0), 9) DESC, c.pos) AS reranked
  FROM cpos c LEFT JOIN pscore s USING (impression_id, split, pos)
  GROUP BY c.impression_id, c.split),
rr AS (
  SELECT v.impression_id, v.split, v.candidates, v.labels, coalesce(r.reranked, []::VARCHAR[]) AS reranked
  FROM val v LEFT JOIN reordered r USING (impression_id, split))"""


def metric_ctes(source: str, ranked: str) -> str:
    """Per-row AUC (mid-rank form), MRR and nDCG of ``source`` rows with a ``rid`` column."""
    return f"""
ok AS (SELECT * FROM {source} WHERE len(candidates) > 0 AND len(labels) > 0 AND len({ranked}) > 0),
cand AS (SELECT rid, unnest(candidates) AS c, unnest(labels) AS l, {ranked} AS rk FROM ok),
cs AS (
  SELECT rid, c, l,
         CASE WHEN coalesce(list_position(list_reverse(rk), c), 0) > 0
              THEN 1.0 / (len(rk) - list_position(list_reverse(rk), c) + 1) ELSE 0.0 END AS s
  FROM cand),
cr AS (
  SELECT rid, l, rank() OVER (PARTITION BY rid ORDER BY s) + (count(*) OVER (PARTITION BY rid, s) - 1) / 2.0 AS mr
  FROM cs),
auc_rows AS (
  SELECT rid,
         CASE WHEN count(*) FILTER (WHERE l = 1) = 0 OR count(*) FILTER (WHERE l = 0) = 0 THEN 0.5
              ELSE (sum(mr) FILTER (WHERE l = 1)
                    - count(*) FILTER (WHERE l = 1) * (count(*) FILTER (WHERE l = 1) + 1) / 2.0)
                   / (count(*) FILTER (WHERE l = 1) * count(*) FILTER (WHERE l = 0)) END AS auc
  FROM cr GROUP BY rid),
kept AS (
  SELECT rid, r, j, candidates, labels FROM (
    SELECT rid, candidates, labels, unnest({ranked}) AS r, unnest(generate_series(1, len({ranked}))) AS j FROM ok)
  WHERE list_contains(candidates, r)),
kl AS (
  SELECT rid, row_number() OVER (PARTITION BY rid ORDER BY j) AS k,
         labels[len(candidates) - list_position(list_reverse(candidates), r) + 1] AS l
  FROM kept),
kl2 AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY l DESC, k) AS ik FROM kl),
rank_rows AS (
  SELECT rid,
         coalesce(1.0 / min(CASE WHEN l = 1 THEN k END), 0.0) AS mrr,
         CASE WHEN sum(CASE WHEN ik <= 5 THEN l / log2(ik + 1) ELSE 0 END) > 0
              THEN sum(CASE WHEN k <= 5 THEN l / log2(k + 1) ELSE 0 END)
                   / sum(CASE WHEN ik <= 5 THEN l / log2(ik + 1) ELSE 0 END) ELSE 0.0 END AS ndcg_5,
         CASE WHEN sum(CASE WHEN ik <= 10 THEN l / log2(ik + 1) ELSE 0 END) > 0
              THEN sum(CASE WHEN k <= 10 THEN l / log2(k + 1) ELSE 0 END)
                   / sum(CASE WHEN ik <= 10 THEN l / log2(ik + 1) ELSE 0 END) ELSE 0.0 END AS ndcg_10
  FROM kl2 GROUP BY rid)"""


METRIC_MEANS = """
SELECT coalesce(avg(a.auc), 0.0) AS auc, coalesce(avg(m.mrr), 0.0) AS mrr,
       coalesce(avg(m.ndcg_5), 0.0) AS ndcg_5, coalesce(avg(m.ndcg_10), 0.0) AS ndcg_10,
       count(a.auc) AS n_auc, count(m.mrr) AS n_rank, count(*) AS n
FROM {source} x LEFT JOIN auc_rows a USING (rid) LEFT JOIN rank_rows m USING (rid)"""

MIND_RERANK_METRICS_SQL = ("WITH " + FOLDS_CTE + "," + CATALOG_CTE + "," + QUERIES_CTE + "," + RERANK_CTE + """,
mrows AS (SELECT row_number() OVER () AS rid, candidates, labels, reranked FROM rr),""" + metric_ctes("mrows", "reranked")
                           + METRIC_MEANS.format(source="mrows"))

BM25_RERANK_SQL = ("WITH " + FOLDS_CTE + "," + CATALOG_CTE + "," + QUERIES_CTE + "," + RERANK_CTE
                   + "\nSELECT impression_id, split, candidates, labels, reranked FROM rr")

BM25_QUERIES_SQL = ("WITH " + FOLDS_CTE + "," + CATALOG_CTE + "," + QUERIES_CTE
                    + "\nSELECT impression_id, split, term, qtf::INTEGER AS qtf FROM qterms")

BM25_INDEX_SQL = ("WITH " + CATALOG_CTE + """
SELECT p.term, p.article_id, p.tf::INTEGER AS tf, p.doc_len::INTEGER AS doc_len, t.df, t.idf, c.n_docs, c.avgdl
FROM post p JOIN terms t USING (term), corpus c""")

BM25_SCORES_SQL = ("WITH " + FOLDS_CTE + "," + CATALOG_CTE + "," + QUERIES_CTE + """
SELECT q.impression_id, q.split, w.article_id, sum(q.qtf * w.weight) AS score
FROM qterms q JOIN wpost w USING (term)
GROUP BY q.impression_id, q.split, w.article_id""")

# Every catalog article scored against every impression with a query, then the top 200.
_TOPK_CTE = """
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
topk AS (
  SELECT v.impression_id, v.split,
         coalesce((SELECT list(article_id ORDER BY r) FROM ranked x
                   WHERE x.impression_id = v.impression_id AND x.split = v.split AND r <= 200),
                  []::VARCHAR[]) AS ranked
  FROM val v)"""

BM25_TOPK_SQL = ("WITH " + FOLDS_CTE + "," + CATALOG_CTE + "," + QUERIES_CTE + "," + _TOPK_CTE
                 + "\nSELECT impression_id, split, ranked FROM topk")

MEAN_RECALL_BM25_SQL = ("WITH " + FOLDS_CTE + "," + CATALOG_CTE + "," + QUERIES_CTE + "," + _TOPK_CTE + """,
rows_val AS (SELECT impression_id, split, candidates, labels FROM folds WHERE fold = 'val'),
rel AS (
  SELECT r.impression_id, r.split, t.ranked,
         list_filter(list_transform(generate_series(1, len(r.candidates)),
                                    lambda i: CASE WHEN r.labels[i] = 1 THEN r.candidates[i] END),
                     lambda x: x IS NOT NULL) AS relevant
  FROM rows_val r JOIN topk t USING (impression_id, split)
  WHERE EXISTS (SELECT 1 FROM qterms q WHERE q.impression_id = r.impression_id AND q.split = r.split)),
rel1 AS (SELECT * FROM rel WHERE len(relevant) > 0),
ks AS (SELECT unnest([50, 100, 200]) AS k)
SELECT k::INTEGER AS k,
       coalesce(avg(len(list_intersect(list_distinct(relevant), list_slice(ranked, 1, k)))::DOUBLE
                    / len(relevant)), 0.0) AS recall,
       count(rel1.impression_id) AS n
FROM ks LEFT JOIN rel1 ON true GROUP BY k""")

# ---------------------------------------------------------------- scans, folds and features

# First surface form of each title entity; anything but a JSON list gives [].
_ENTITIES = """CASE WHEN json_valid(title_entities) AND json_type(title_entities) = 'ARRAY' THEN
    list_filter(list_transform(json_extract(title_entities, '$[*]'),
        lambda e: CASE WHEN json_type(e, '$.SurfaceForms') = 'ARRAY' AND json_array_length(e, '$.SurfaceForms') > 0
                       THEN json_extract_string(e, '$.SurfaceForms[0]') END),
        lambda x: x IS NOT NULL)
  ELSE []::VARCHAR[] END"""

MIND_NEWS_SCAN_SQL = f"""
SELECT article_id, coalesce(title, '') AS title, coalesce(abstract, '') AS abstract, '' AS body,
       coalesce(category, '') AS category, coalesce(subcategory, '') AS subcategory,
       {_ENTITIES} AS entities, 'mind' AS dataset, source_split AS split
FROM mind_news"""

TITLE_ENTITIES_SQL = f"SELECT article_id, source_split, {_ENTITIES} AS entities FROM mind_news"

MIND_ARTICLE_MERGE_SQL = f"""
SELECT article_id, title, abstract, body, category, subcategory, entities, dataset FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id
                               ORDER BY CASE WHEN split = 'train' THEN 0 ELSE 1 END) AS rn
  FROM ({MIND_NEWS_SCAN_SQL})) WHERE rn = 1"""

ARTICLE_TEXT_SQL = "WITH " + CATALOG_CTE + "\nSELECT article_id, text FROM txt"

ARTICLE_TOKENS_SQL = "WITH " + CATALOG_CTE + """
SELECT article_id, pos::INTEGER AS pos, token FROM (
  SELECT article_id, unnest(toks) AS token, unnest(generate_series(0, len(toks) - 1)) AS pos FROM docs)"""

MIND_BEHAVIORS_SCAN_SQL = ("WITH " + IMPRESSIONS_CTE
                           + "\nSELECT impression_id, user_id, time, history, candidates, labels, split, dataset FROM imp")

DECODE_IMPRESSIONS_SQL = ("WITH " + IMPRESSIONS_CTE + """
SELECT impression_id, split AS source_split, candidates, labels,
       n_unlabelled::INTEGER AS n_unlabelled, n_bad::INTEGER AS n_bad FROM beh_dec""")

TEMPORAL_SPLIT_SQL = "WITH " + FOLDS_CTE + "\nSELECT impression_id, split, user_id, time, fold FROM folds"

# Size and time range of each fold of a CTE named folds, and whether they are ordered.
LEAKAGE_TAIL = """
names AS (SELECT unnest(['train', 'val', 'test']) AS fold),
ranges AS (SELECT n.fold, count(f.time) AS n_rows, min(f.time) AS min_time, max(f.time) AS max_time
           FROM names n LEFT JOIN folds f USING (fold) GROUP BY n.fold),
ok AS (
  SELECT bool_and(a.n_rows = 0 OR b.n_rows = 0 OR a.max_time <= b.min_time) AS ordered
  FROM ranges a JOIN ranges b
    ON (a.fold, b.fold) IN (('train', 'val'), ('val', 'test'), ('train', 'test')))
SELECT fold, n_rows, min_time, max_time, ordered FROM ranges, ok"""

LEAKAGE_CHECK_SQL = "WITH " + FOLDS_CTE + "," + LEAKAGE_TAIL

WEIGHTS = "list_transform(generate_series(1, len(history)), lambda i: pow(0.9, len(history) - i))"

# Each user's latest impression per fold (largest history on ties) as latest.
USER_LATEST_TAIL = """
latest AS (
  SELECT fold, user_id, history FROM (
    SELECT fold, user_id, history,
           row_number() OVER (PARTITION BY fold, user_id ORDER BY time DESC, history DESC) AS rn
    FROM folds WHERE fold IS NOT NULL) WHERE rn = 1)"""

USER_FEATURES_CTE = FOLDS_CTE + "," + USER_LATEST_TAIL

USER_FEATURES_SQL = ("WITH " + USER_FEATURES_CTE
                     + f"\nSELECT fold, user_id, history, {WEIGHTS} AS recency_weights FROM latest")

RECENCY_WEIGHTS_SQL = ("WITH " + USER_FEATURES_CTE
                       + f"\nSELECT fold, user_id, {WEIGHTS} AS recency_weights FROM latest")

RECENT_HISTORY_SQL = ("WITH " + IMPRESSIONS_CTE + """
SELECT impression_id, split, list_slice(history, greatest(1, len(history) - 4), len(history)) AS recent FROM imp""")

RELEVANT_ITEMS_SQL = ("WITH " + IMPRESSIONS_CTE + """,
rel AS (SELECT impression_id, split,
               list_filter(list_transform(generate_series(1, len(candidates)),
                                          lambda i: CASE WHEN labels[i] = 1 THEN candidates[i] END),
                           lambda x: x IS NOT NULL) AS relevant FROM imp)
SELECT * FROM rel WHERE len(relevant) > 0""")

STORE_MANIFEST_SQL = "WITH " + USER_FEATURES_CTE + "," + CATALOG_CTE + """,
names AS (SELECT unnest(['train', 'val', 'test']) AS fold)
SELECT 'mind' AS dataset, 'articles' AS item, NULL::VARCHAR AS fold, count(*) AS n FROM cat
UNION ALL
SELECT 'mind', 'impressions', n.fold, count(f.impression_id) FROM names n LEFT JOIN folds f USING (fold) GROUP BY n.fold
UNION ALL
SELECT 'mind', 'users', n.fold, count(DISTINCT l.user_id) FROM names n LEFT JOIN latest l USING (fold) GROUP BY n.fold"""

STORE_PIPE_EXPORT_SQL = "WITH " + FOLDS_CTE + """
SELECT impression_id, user_id, time, array_to_string(history, '|') AS history,
       array_to_string(candidates, '|') AS candidates, array_to_string(labels, '|') AS labels, split, fold
FROM folds"""

STORE_PIPE_LOAD_SQL = "WITH " + FOLDS_CTE + """
SELECT impression_id, user_id, time, history, candidates, labels, split, fold FROM folds"""

MIND_BEHAVIORS_QUARANTINE_SQL = "WITH " + IMPRESSIONS_CTE + """
SELECT impression_id, user_id, raw_time, impressions_raw AS raw_impressions, split,
       CASE WHEN time IS NULL THEN 'unparseable time'
            WHEN n_bad > 0 THEN 'non-integer label'
            ELSE 'label out of range' END AS invalid_reason
FROM beh_dec
WHERE time IS NULL OR n_bad > 0 OR len(list_filter(labels, lambda x: x IS NULL)) > 0"""
