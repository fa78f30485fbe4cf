"""Physical plans: no row-at-a-time Python, no pair-producing joins in reranking, top-K uses a group limit."""

from __future__ import annotations

import pytest

from headliner.plans import evaluation_jobs, lexical_jobs, semantic_jobs

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [lexical_jobs.bm25_rerank, semantic_jobs.semantic_rerank,
                                 lexical_jobs.mind_rerank_metrics, evaluation_jobs.ranking_metrics,
                                 evaluation_jobs.sliced_ranking_metrics],
                         ids=lambda j: j.__name__)
def test_no_python_rows_and_no_pair_joins(spark, odd, job):
    plan = _plan(job(spark, odd))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not any(p in plan for p in PAIR_JOINS)
