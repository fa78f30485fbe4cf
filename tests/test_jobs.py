"""Composite jobs agree with the jobs they combine, round trips hold, and approximate search keeps its recall."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, rows_of_spark
from headliner.operators.submission import candidate_ranks_expr, submission_line
from headliner.plans import catalog_jobs, inputs, lexical_jobs, mind_sql, semantic_jobs, store_jobs


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def test_bm25_job_lists_equal_the_single_jobs(spark, odd):
    job = lexical_jobs.bm25_retrieval_job(spark, odd)
    _same(job.select("impression_id", "split", F.col("bm25_ranked").alias("ranked")),
          lexical_jobs.bm25_topk(spark, odd))
    _same(job.select("impression_id", "split", "candidates", "labels", F.col("bm25_reranked").alias("reranked")),
          lexical_jobs.bm25_rerank(spark, odd))


def test_semantic_job_lists_equal_the_single_jobs(spark, odd):
    job = semantic_jobs.semantic_retrieval_job(spark, odd)
    _same(job.select("impression_id", "split", F.col("semantic_ranked").alias("ranked")),
          semantic_jobs.semantic_topk(spark, odd))
    _same(job.select("impression_id", "split", "candidates", "labels", F.col("semantic_reranked").alias("reranked")),
          semantic_jobs.semantic_rerank(spark, odd))


def test_reranks_are_permutations(spark, odd):
    for df in (lexical_jobs.bm25_rerank(spark, odd), semantic_jobs.semantic_rerank(spark, odd)):
        bad = df.where(F.array_sort("candidates") != F.array_sort("reranked")).count()
        assert bad == 0


def test_recall_does_not_fall_as_k_grows(spark, odd):
    rows = {r["k"]: r["recall"] for r in lexical_jobs.mean_recall_bm25(spark, odd, write=False).collect()}
    assert rows[50] <= rows[100] <= rows[200]


def test_ebnerd_recall_equals_the_single_lists(spark, odd):
    """The report against a plain count over the top-K lists and the labelled candidates."""
    lists = {r.impression_id: list(r.ranked) for r in lexical_jobs.ebnerd_bm25_topk(spark, odd).collect() if r.ranked}
    rows = [r for r in inputs.ebnerd_validation(spark, odd, distinct=False).collect()
            if r.impression_id in lists and 1 in (r.labels or [])]
    got = {r["k"]: (r["recall"], r["n"]) for r in lexical_jobs.ebnerd_mean_recall_bm25(spark, odd).collect()}
    for k in (50, 100, 200):
        shares = [len({c for c, x in zip(r.candidates, r.labels) if x == 1} & set(lists[r.impression_id][:k]))
                  / r.labels.count(1) for r in rows]
        assert got[k][1] == len(rows) > 0
        assert abs(got[k][0] - sum(shares) / len(shares)) < 1e-9


def test_ebnerd_submission_matches_rerank(spark, odd):
    lines = store_jobs.ebnerd_rerank_submission(spark, odd)
    rr = lexical_jobs.ebnerd_bm25_rerank(spark, odd)
    want = rr.select("impression_id", submission_line(F.col("impression_id"),
                                                      candidate_ranks_expr(F.col("candidates"), F.col("reranked")))
                     .alias("line"))
    _same(lines, want)


def test_pipe_round_trip(spark, odd):
    typed = catalog_jobs.temporal_split(spark, odd)
    loaded = store_jobs.store_pipe_load(spark, odd)
    from headliner.plans import inputs
    folds = inputs.mind_folds(spark, odd).where(
        ~F.exists("history", lambda x: x.contains("|")) & ~F.exists("candidates", lambda x: x.contains("|")))
    cols = ["impression_id", "user_id", "time", "history", "candidates", "labels", "split", "fold"]
    kept = loaded.join(folds.select("impression_id", "split").distinct(), ["impression_id", "split"], "left_semi")
    _same(kept.select(*cols), folds.select(*cols))
    assert typed.count() == loaded.count()


def test_store_build_manifest(spark, odd):
    assert_same(store_jobs.mind_store_build(spark, odd), duck(odd), mind_sql.STORE_MANIFEST_SQL)
    manifest = {(r["item"], r["fold"]): r["n"] for r in store_jobs.ebnerd_store_build(spark, odd).collect()}
    folds = {r["fold"]: r["n_rows"] for r in catalog_jobs.ebnerd_leakage_check(spark, odd).collect()}
    assert all(manifest[("impressions", f)] == n for f, n in folds.items())


def test_approximate_topk_keeps_recall(spark, odd):
    exact = semantic_jobs.semantic_topk(spark, odd)
    approx = semantic_jobs.approximate_semantic_topk(spark, odd).withColumnRenamed("ranked", "approx")
    both = exact.join(approx, ["impression_id", "split"])
    assert both.count() == exact.count()
    recall = (both.where(F.size("ranked") > 0)
              .select((F.size(F.array_intersect("ranked", "approx")) / F.size("ranked")).alias("r"))
              .agg(F.avg("r")).first()[0])
    assert recall >= 0.99
    assert both.where((F.size("ranked") == 0) != (F.size("approx") == 0)).count() == 0


def test_embedding_refresh_reuses_current_vectors(spark, odd):
    first = semantic_jobs.embedding_store_refresh(spark, odd, model="token-hash-64")
    n = first.count()
    assert first.where(F.col("source") == "encoded").count() == n
    second = semantic_jobs.embedding_store_refresh(spark, odd, model="token-hash-64")
    assert second.count() == n and second.where(F.col("source") == "reused").count() == n
    norms = first.select(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x).alias("n2"))
    assert norms.where((F.abs(F.col("n2") - 1) > 1e-5) & (F.col("n2") > 0)).count() == 0


@pytest.mark.parametrize("job", [catalog_jobs.leakage_check, catalog_jobs.ebnerd_leakage_check])
def test_folds_are_ordered(spark, odd, job):
    assert all(r["ordered"] for r in job(spark, odd).collect())
