"""Properties over generated inputs: metric means and folds do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from headliner.operators import metrics, splits

IDS = st.sampled_from(["a", "b", "c", "d", "e", "f"])
ROW = st.tuples(st.lists(IDS, min_size=0, max_size=5), st.lists(st.integers(0, 1), min_size=5, max_size=5),
                st.lists(IDS, min_size=0, max_size=6))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=12), st.integers(1, 5))
def test_means_ignore_partitioning(spark, rows, parts):
    data = [(str(i), c, l[:len(c)], r) for i, (c, l, r) in enumerate(rows)]
    df = spark.createDataFrame(data, "impression_id string, candidates array<string>, labels array<int>, "
                                     "ranked array<string>")
    a = metrics.ranking_metrics(df, by=()).collect()[0]
    b = metrics.ranking_metrics(df.repartition(parts), by=()).collect()[0]
    for m in ("auc", "mrr", "ndcg_5", "ndcg_10"):
        assert abs(a[m] - b[m]) < 1e-12
    assert (a["n_auc"], a["n_rank"], a["n"]) == (b["n_auc"], b["n_rank"], b["n"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 5 * 24 * 60), min_size=1, max_size=40))
def test_folds_partition_the_input(spark, minutes):
    start = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(str(i), start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)],
                               "impression_id string, time timestamp")
    out = splits.temporal_split(df, 1, 1).collect()
    assert len(out) == len(minutes) and all(r["fold"] in ("train", "val", "test") for r in out)
    check = splits.leakage_check(splits.temporal_split(df, 1, 1)).collect()
    assert sum(r["n_rows"] for r in check) == len(minutes) and all(r["ordered"] for r in check)
