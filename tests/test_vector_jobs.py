"""Vectors encoded from texts and kept up to date, and ebnerd vector rankings against a plain computation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from headliner.plans import inputs, lexical_jobs, semantic_jobs
from headliner.sources.tables import read_table

MODEL = "token-hash-32"


def test_encoded_rankings_keep_their_laws(spark, odd):
    job = semantic_jobs.encoded_retrieval_job(spark, odd).collect()
    val = {(r.impression_id, r.split): r for r in inputs.mind_validation(spark, odd).collect()}
    catalog = {r.article_id: r.text for r in inputs.mind_texts(spark, odd).collect()}
    assert len(job) == len(val) > 0
    alone = 0
    for r in job:
        known = {a for a in val[r.impression_id, r.split].history[-50:] if a in catalog}
        assert len(set(r.semantic_ranked)) == len(r.semantic_ranked) == (min(200, len(catalog)) if known else 0)
        assert set(r.semantic_ranked) <= set(catalog) and sorted(r.semantic_reranked) == sorted(r.candidates)
        if not known:
            assert r.semantic_reranked == r.candidates
        if len(known) == 1:
            alone += 1
            assert catalog[r.semantic_ranked[0]] == catalog[known.copy().pop()] or known <= set(r.semantic_ranked[:5])
    assert alone


def test_ebnerd_rerank_equals_plain_scores(spark, odd):
    catalog = {r.article_id for r in inputs.ebnerd_catalog(spark, odd).collect()}
    vectors = {str(r.article_id): np.array(r.embedding, np.float64) for r in read_table(spark, odd, "ebnerd_vectors").collect()
               if r.embedding and len(r.embedding) == 32 and any(r.embedding) and r.model == "enc-small-v2" and str(r.article_id) in catalog}
    val = {r.impression_id: r for r in inputs.ebnerd_validation(spark, odd).collect()}
    got = semantic_jobs.ebnerd_semantic_rerank(spark, odd).collect()
    assert len(got) == len(val) > 0
    for r in got:
        recent = val[r.impression_id].history[-50:]
        user = sum((0.9**age * vectors[a] for age, a in enumerate(reversed(recent)) if a in vectors), np.zeros(32))
        user = user / (np.linalg.norm(user) or 1)
        scores = [round(float(user @ vectors[c]), 6) if c in vectors else 0.0 for c in r.candidates]
        assert [scores[r.candidates.index(c)] for c in r.reranked] == sorted((scores[r.candidates.index(c)] for c in r.candidates), reverse=True)
        assert sorted(r.reranked) == sorted(r.candidates)


def test_ebnerd_job_equals_the_single_jobs(spark, odd):
    job = semantic_jobs.ebnerd_retrieval_job(spark, odd).persist()
    for column, single, own in (("bm25_ranked", lexical_jobs.ebnerd_bm25_topk, "ranked"), ("bm25_reranked", lexical_jobs.ebnerd_bm25_rerank, "reranked"),
                                ("semantic_reranked", semantic_jobs.ebnerd_semantic_rerank, "reranked")):
        assert rows_of_spark(job.select("impression_id", column)) == rows_of_spark(single(spark, odd).select("impression_id", own))
    sizes = {r[0] for r in job.select(F.size("semantic_ranked")).distinct().collect()}
    assert max(sizes) == 200
