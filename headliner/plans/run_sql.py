"""Reference SQL (DuckDB dialect) for the evaluation jobs of one ranking run.

Each constant is a complete query over views named like the raw tables.
They state each result row by row, with pair loops and window functions
where the Spark jobs use closed forms and array expressions, and the tests
compare the two.
"""

from __future__ import annotations

from headliner.plans.inputs import LEXICAL_RUN, VECTOR_RUN
from headliner.plans.mind_sql import CATALOG_CTE, IMPRESSIONS_CTE, METRIC_MEANS, metric_ctes


def _rows_cte(run_ids: tuple[str, ...] = (LEXICAL_RUN,)) -> str:
    """Evaluable rows of the given runs, each with a row id ``rid``."""
    names = ", ".join(f"'{r}'" for r in run_ids)
    return f"""
rows AS (
  SELECT row_number() OVER () AS rid, run_id, impression_id, user_id, source_split AS split,
         candidates, labels, coalesce(ranked, []::VARCHAR[]) AS ranked
  FROM ranking_runs
  WHERE run_id IN ({names}) AND len(candidates) = len(labels)
    AND len(list_filter(labels, lambda x: x IS NULL OR x NOT IN (0, 1))) = 0)"""


ROWS_CTE = _rows_cte()

# Rows with the history of their impression from the decoded click log.
HISTORY_CTE = IMPRESSIONS_CTE + "," + ROWS_CTE + """,
imp_hist AS (SELECT impression_id, split, any_value(history) AS history FROM imp GROUP BY ALL),
hrows AS (
  SELECT r.*, coalesce(h.history, []::VARCHAR[]) AS history
  FROM rows r LEFT JOIN imp_hist h USING (impression_id, split))"""

RANKING_METRICS_SQL = ("WITH " + ROWS_CTE + "," + metric_ctes("rows", "ranked")
                       + f"\nSELECT '{LEXICAL_RUN}' AS run_id, * FROM ("
                       + METRIC_MEANS.format(source="rows") + ")")

IMPRESSION_AUC_SQL = ("WITH " + ROWS_CTE + "," + metric_ctes("rows", "ranked")
                      + "\nSELECT run_id, impression_id, auc FROM rows JOIN auc_rows USING (rid)")

IMPRESSION_MRR_SQL = ("WITH " + ROWS_CTE + "," + metric_ctes("rows", "ranked")
                      + "\nSELECT run_id, impression_id, mrr FROM rows JOIN rank_rows USING (rid)")

IMPRESSION_NDCG_SQL = ("WITH " + ROWS_CTE + "," + metric_ctes("rows", "ranked")
                       + "\nSELECT run_id, impression_id, ndcg_5, ndcg_10 FROM rows JOIN rank_rows USING (rid)")

ALIGN_LABELS_SQL = "WITH " + ROWS_CTE + """,
pos AS (
  SELECT run_id, impression_id, rid, candidates, labels,
         unnest(ranked) AS article_id, unnest(generate_series(1, len(ranked))) AS j
  FROM rows)
SELECT run_id, impression_id, article_id,
       row_number() OVER (PARTITION BY rid ORDER BY j)::INTEGER AS kept_rank,
       labels[len(candidates) - list_position(list_reverse(candidates), article_id) + 1]::INTEGER AS label
FROM pos WHERE list_contains(candidates, article_id)"""

RECALL_AT_K_SQL = "WITH " + ROWS_CTE + """,
rel AS (
  SELECT run_id, impression_id, ranked,
         list_filter(list_transform(generate_series(1, len(candidates)),
                                    lambda i: CASE WHEN labels[i] = 1 THEN candidates[i] END),
                     lambda x: x IS NOT NULL) AS relevant
  FROM rows),
ks AS (SELECT unnest([50, 100, 200]) AS k)
SELECT run_id, impression_id, k::INTEGER AS k,
       len(list_intersect(list_distinct(relevant), list_slice(ranked, 1, k)))::DOUBLE / len(relevant) AS recall
FROM rel, ks WHERE len(relevant) > 0"""

_RANKS = ("list_transform(candidates, lambda c: CASE WHEN coalesce(list_position(list_reverse(ranked), c), 0) > 0 "
          "THEN len(ranked) - list_position(list_reverse(ranked), c) + 1 ELSE len(ranked) + 1 END)")

CANDIDATE_RANKS_SQL = ("WITH " + ROWS_CTE
                       + f"\nSELECT run_id, impression_id, {_RANKS}::INTEGER[] AS ranks FROM rows")

RUN_SUBMISSION_SQL = ("WITH " + ROWS_CTE
                      + f"\nSELECT impression_id, impression_id || ' [' || array_to_string({_RANKS}, ',') || ']' "
                        "AS line FROM rows")

HISTORY_POPULARITY_SQL = ("WITH " + HISTORY_CTE
                          + "\nSELECT article_id, count(*) AS count FROM "
                            "(SELECT unnest(history) AS article_id FROM hrows) GROUP BY article_id")

_POP_CTE = """
pop AS (SELECT article_id, count(*) AS c FROM (SELECT unnest(history) AS article_id FROM hrows) GROUP BY ALL),
total AS (SELECT CASE WHEN coalesce(sum(c), 0) = 0 THEN 1 ELSE sum(c) END AS t FROM pop),
items AS (SELECT unnest(list_slice(ranked, 1, 10)) AS article_id FROM hrows)"""

NOVELTY_SQL = ("WITH " + HISTORY_CTE + "," + _POP_CTE + f"""
SELECT '{LEXICAL_RUN}' AS run_id,
       coalesce(avg(-log2(coalesce(p.c, 1)::DOUBLE / total.t + 1e-10)), 0.0) AS novelty,
       count(i.article_id) AS n_items
FROM items i LEFT JOIN pop p USING (article_id), total""")

# Diversity by explicit position pairs (i < j) within each top-10 list.
_DIVERSITY_CTE = """
tops AS (SELECT rid, list_slice(ranked, 1, 10) AS top FROM rows WHERE len(list_slice(ranked, 1, 10)) >= 2),
cells AS (
  SELECT t.rid, t.i, coalesce(c.category, 'unknown') AS category
  FROM (SELECT rid, top, unnest(generate_series(1, len(top))) AS i FROM tops) t
  LEFT JOIN cat c ON c.article_id = t.top[t.i]),
pairs AS (
  SELECT a.rid, count(*) AS n_pairs, count(*) FILTER (WHERE a.category <> b.category) AS n_diff
  FROM cells a JOIN cells b ON a.rid = b.rid AND a.i < b.i GROUP BY a.rid)"""

INTRA_LIST_DIVERSITY_SQL = ("WITH " + ROWS_CTE + "," + CATALOG_CTE + "," + _DIVERSITY_CTE + f"""
SELECT '{LEXICAL_RUN}' AS run_id, coalesce(avg(n_diff::DOUBLE / n_pairs), 0.0) AS diversity,
       count(*) AS n_lists FROM pairs""")

CATALOG_COVERAGE_SQL = ("WITH " + ROWS_CTE + "," + CATALOG_CTE + f"""
SELECT '{LEXICAL_RUN}' AS run_id,
       CASE WHEN (SELECT count(*) FROM cat) = 0 THEN 0.0
            ELSE count(DISTINCT article_id)::DOUBLE / (SELECT count(*) FROM cat) END AS coverage,
       count(DISTINCT article_id) AS n_distinct
FROM (SELECT unnest(list_slice(ranked, 1, 10)) AS article_id FROM rows)""")

BEYOND_ACCURACY_METRICS_SQL = ("WITH " + HISTORY_CTE + "," + CATALOG_CTE + "," + _POP_CTE + "," + _DIVERSITY_CTE + f""",
nov AS (SELECT coalesce(avg(-log2(coalesce(p.c, 1)::DOUBLE / total.t + 1e-10)), 0.0) AS novelty
        FROM items i LEFT JOIN pop p USING (article_id), total),
div AS (SELECT coalesce(avg(n_diff::DOUBLE / n_pairs), 0.0) AS diversity FROM pairs),
cov AS (SELECT count(DISTINCT article_id)::DOUBLE / (SELECT count(*) FROM cat) AS coverage
        FROM (SELECT unnest(list_slice(ranked, 1, 10)) AS article_id FROM rows))
SELECT '{LEXICAL_RUN}' AS run_id, novelty, diversity, coverage FROM nov, div, cov""")

COLD_WARM_CTE = """
lens AS (SELECT rid, run_id, impression_id, len(history)::INTEGER AS history_len FROM hrows),
thr AS (SELECT greatest(1, floor(quantile_cont(history_len, 0.25)))::INTEGER AS threshold FROM lens),
cw AS (SELECT lens.*, threshold, CASE WHEN history_len <= threshold THEN 'cold' ELSE 'warm' END AS slice
       FROM lens, thr)"""

COLD_WARM_SLICE_SQL = ("WITH " + HISTORY_CTE + "," + COLD_WARM_CTE
                       + "\nSELECT run_id, impression_id, history_len, threshold, slice FROM cw")

HEAD_TAIL_CTE = """
expo AS (SELECT article_id, count(*) AS exposures FROM (SELECT unnest(candidates) AS article_id FROM rows) GROUP BY ALL),
ranked_expo AS (
  SELECT article_id, exposures, row_number() OVER (ORDER BY exposures DESC, article_id) AS r,
         count(*) OVER () AS d FROM expo),
parts AS (SELECT article_id, exposures,
                 CASE WHEN r <= greatest(1, floor(0.2 * d)) THEN 'head' ELSE 'tail' END AS part FROM ranked_expo)"""

HEAD_TAIL_ARTICLES_SQL = ("WITH " + ROWS_CTE + "," + HEAD_TAIL_CTE
                          + "\nSELECT article_id, exposures, part FROM parts")

ARTICLE_SET_CTE = """
clicks AS (
  SELECT rid, unnest(list_filter(list_transform(generate_series(1, len(candidates)),
                     lambda i: CASE WHEN labels[i] = 1 THEN candidates[i] END), lambda x: x IS NOT NULL)) AS article_id
  FROM rows),
flags AS (
  SELECT r.rid, r.run_id, r.impression_id,
         coalesce(bool_or(p.part = 'head'), false) AS in_head, coalesce(bool_or(p.part = 'tail'), false) AS in_tail
  FROM rows r LEFT JOIN clicks c USING (rid) LEFT JOIN parts p USING (article_id)
  GROUP BY r.rid, r.run_id, r.impression_id)"""

ARTICLE_SET_SLICE_SQL = ("WITH " + ROWS_CTE + "," + HEAD_TAIL_CTE + "," + ARTICLE_SET_CTE
                         + "\nSELECT run_id, impression_id, in_head, in_tail FROM flags")

ALL_SLICES_CTE = """
tags AS (
  SELECT rid, run_id, impression_id, 'all' AS slice FROM rows
  UNION ALL SELECT rid, run_id, impression_id, slice FROM cw
  UNION ALL SELECT rid, run_id, impression_id, 'head' FROM flags WHERE in_head
  UNION ALL SELECT rid, run_id, impression_id, 'tail' FROM flags WHERE in_tail)"""

_SLICE_BASE = HISTORY_CTE + "," + COLD_WARM_CTE + "," + HEAD_TAIL_CTE + "," + ARTICLE_SET_CTE + "," + ALL_SLICES_CTE

ALL_SLICES_SQL = "WITH " + _SLICE_BASE + "\nSELECT run_id, impression_id, slice FROM tags"

SLICED_RANKING_METRICS_SQL = ("WITH " + _SLICE_BASE + "," + metric_ctes("rows", "ranked") + """
SELECT t.slice, coalesce(avg(a.auc), 0.0) AS auc, coalesce(avg(m.mrr), 0.0) AS mrr,
       coalesce(avg(m.ndcg_5), 0.0) AS ndcg_5, coalesce(avg(m.ndcg_10), 0.0) AS ndcg_10,
       count(a.auc) AS n_auc, count(m.mrr) AS n_rank, count(*) AS n
FROM tags t LEFT JOIN auc_rows a USING (rid) LEFT JOIN rank_rows m USING (rid)
GROUP BY t.slice""")

_BOTH_ROWS = _rows_cte((LEXICAL_RUN, VECTOR_RUN))

RETRIEVER_COMPARISON_SQL = ("WITH " + IMPRESSIONS_CTE + "," + _BOTH_ROWS + "," + CATALOG_CTE + "," + metric_ctes(
    "rows", "ranked") + f""",
imp_hist AS (SELECT impression_id, split, any_value(history) AS history FROM imp GROUP BY ALL),
hrows AS (SELECT r.*, coalesce(h.history, []::VARCHAR[]) AS history
          FROM rows r LEFT JOIN imp_hist h USING (impression_id, split)),
acc AS (
  SELECT run_id, coalesce(avg(a.auc), 0.0) AS auc, coalesce(avg(m.mrr), 0.0) AS mrr,
         coalesce(avg(m.ndcg_5), 0.0) AS ndcg_5, coalesce(avg(m.ndcg_10), 0.0) AS ndcg_10
  FROM rows r LEFT JOIN auc_rows a USING (rid) LEFT JOIN rank_rows m USING (rid) GROUP BY run_id),
pop AS (SELECT run_id, article_id, count(*) AS c
        FROM (SELECT run_id, unnest(history) AS article_id FROM hrows) GROUP BY ALL),
total AS (SELECT run_id, CASE WHEN coalesce(sum(c), 0) = 0 THEN 1 ELSE sum(c) END AS t FROM pop GROUP BY run_id),
nov AS (
  SELECT i.run_id, avg(-log2(coalesce(p.c, 1)::DOUBLE / coalesce(total.t, 1) + 1e-10)) AS novelty
  FROM (SELECT run_id, unnest(list_slice(ranked, 1, 10)) AS article_id FROM rows) i
  LEFT JOIN pop p USING (run_id, article_id) LEFT JOIN total USING (run_id) GROUP BY i.run_id),
tops AS (SELECT rid, run_id, list_slice(ranked, 1, 10) AS top FROM rows WHERE len(list_slice(ranked, 1, 10)) >= 2),
cells AS (
  SELECT t.rid, t.run_id, t.i, coalesce(c.category, 'unknown') AS category
  FROM (SELECT rid, run_id, top, unnest(generate_series(1, len(top))) AS i FROM tops) t
  LEFT JOIN cat c ON c.article_id = t.top[t.i]),
pairs AS (
  SELECT a.rid, a.run_id, count(*) AS n_pairs, count(*) FILTER (WHERE a.category <> b.category) AS n_diff
  FROM cells a JOIN cells b ON a.rid = b.rid AND a.i < b.i GROUP BY a.rid, a.run_id),
div AS (SELECT run_id, avg(n_diff::DOUBLE / n_pairs) AS diversity FROM pairs GROUP BY run_id),
cov AS (SELECT run_id, count(DISTINCT article_id)::DOUBLE / (SELECT count(*) FROM cat) AS coverage
        FROM (SELECT run_id, unnest(list_slice(ranked, 1, 10)) AS article_id FROM rows) GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM rows),
wide AS (
  SELECT runs.run_id, acc.auc, acc.mrr, acc.ndcg_5, acc.ndcg_10, coalesce(nov.novelty, 0.0) AS novelty,
         coalesce(div.diversity, 0.0) AS diversity, coalesce(cov.coverage, 0.0) AS coverage
  FROM runs LEFT JOIN acc USING (run_id) LEFT JOIN nov USING (run_id) LEFT JOIN div USING (run_id)
  LEFT JOIN cov USING (run_id)),
long AS (UNPIVOT wide ON auc, mrr, ndcg_5, ndcg_10, novelty, diversity, coverage INTO NAME metric VALUE value),
names AS (SELECT unnest(['auc', 'mrr', 'ndcg_5', 'ndcg_10', 'novelty', 'diversity', 'coverage']) AS metric)
SELECT n.metric,
       max(CASE WHEN l.run_id = '{LEXICAL_RUN}' THEN l.value END)::DOUBLE AS lexical,
       max(CASE WHEN l.run_id = '{VECTOR_RUN}' THEN l.value END)::DOUBLE AS vector,
       (max(CASE WHEN l.run_id = '{VECTOR_RUN}' THEN l.value END)
        - max(CASE WHEN l.run_id = '{LEXICAL_RUN}' THEN l.value END))::DOUBLE AS delta
FROM names n LEFT JOIN long l USING (metric) GROUP BY n.metric""")

RANKING_RUNS_LOAD_SQL = ("WITH " + ROWS_CTE
                         + "\nSELECT run_id, impression_id, user_id, split, candidates, labels, ranked FROM rows")

RANKING_RUNS_QUARANTINE_SQL = f"""
SELECT run_id, impression_id, source_split AS split, candidates, labels,
       CASE WHEN len(candidates) <> len(labels) THEN 'candidate and label lengths differ'
            ELSE 'label not 0 or 1' END AS invalid_reason
FROM ranking_runs
WHERE run_id = '{LEXICAL_RUN}'
  AND (len(candidates) <> len(labels) OR len(list_filter(labels, lambda x: x IS NULL OR x NOT IN (0, 1))) > 0)"""

ATTACH_IMPRESSION_HISTORY_SQL = "WITH " + IMPRESSIONS_CTE + """,
imp_hist AS (SELECT impression_id, split, any_value(history) AS history FROM imp GROUP BY ALL)
SELECT r.run_id, r.impression_id, r.source_split AS split, coalesce(h.history, []::VARCHAR[]) AS history
FROM ranking_runs r LEFT JOIN imp_hist h ON h.impression_id = r.impression_id AND h.split = r.source_split"""
