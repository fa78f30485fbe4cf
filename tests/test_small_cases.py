"""Small hand-built cases with exact expected values for each operator."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from headliner.functions.arrays import recency_weights
from headliner.functions.entities import surface_forms
from headliner.functions.timeparse import parse_us_time
from headliner.operators import lexical, metrics, splits
from headliner.sources import ebnerd, mind


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_temporal_split_hourly(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(str(i), "u1", start + dt.timedelta(hours=i)) for i in range(100)]
    df = spark.createDataFrame(rows, "impression_id string, user_id string, time timestamp")
    counts = {r["fold"]: r["count"] for r in splits.temporal_split(df, 1, 1).groupBy("fold").count().collect()}
    assert counts == {"train": 52, "val": 24, "test": 24}
    check = {r["fold"]: r for r in splits.leakage_check(splits.temporal_split(df, 1, 1)).collect()}
    assert all(r["ordered"] for r in check.values())
    assert check["train"]["max_time"] <= check["val"]["min_time"] <= check["val"]["max_time"] <= check["test"]["min_time"]


def test_leakage_check_fails_on_overlap(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("1", t, "val"), ("2", t - dt.timedelta(hours=1), "train"),
                                ("3", t - dt.timedelta(hours=2), "val")], "impression_id string, time timestamp, fold string")
    with pytest.raises(Exception, match="overlap"):
        splits.leakage_check(df).collect()


def _metric_rows(spark, cases):
    return spark.createDataFrame([(str(i), c, l, r) for i, (c, l, r) in enumerate(cases)],
                                 "impression_id string, candidates array<string>, labels array<int>, ranked array<string>")


def test_ndcg_mrr_auc_small(spark):
    cands = ["a", "b", "c", "d", "e"]
    rows = _metric_rows(spark, [
        (cands, [1, 0, 0, 0, 0], cands),
        (cands, [0, 1, 0, 0, 0], cands),
        (["a", "b", "c"], [0, 0, 0], ["a", "b", "c"]),
        (["a", "b"], [1, 1], ["a", "b"]),
    ])
    got = {r["impression_id"]: r for r in metrics.per_row_metrics(rows, keep=("impression_id",)).collect()}
    assert got["0"]["ndcg_5"] == pytest.approx(1.0)
    assert got["1"]["ndcg_5"] == pytest.approx(0.630930, abs=1e-6)
    assert got["2"]["ndcg_5"] == 0.0
    assert got["0"]["mrr"] == 1.0 and got["1"]["mrr"] == 0.5 and got["2"]["mrr"] == 0.0
    assert got["0"]["auc"] == 1.0 and got["3"]["auc"] == 0.5


def test_metrics_skip_rules(spark):
    rows = _metric_rows(spark, [
        (["a", "b", "c"], [1, 0, 1], ["x", "b", "a"]),
        (["a", "b"], [1, 0], ["x"]),
        (["a"], [1], []),
    ])
    got = {r["impression_id"]: r for r in metrics.per_row_metrics(rows, keep=("impression_id",)).collect()}
    assert got["0"]["auc"] == 0.0 and got["0"]["mrr"] == 0.5
    assert got["0"]["ndcg_5"] == pytest.approx(0.630930, abs=1e-6)
    assert got["1"]["auc"] == 0.5 and got["1"]["mrr"] is None and got["1"]["ndcg_5"] is None
    assert got["2"]["auc"] is None
    means = _one(metrics.metric_means(metrics.per_row_metrics(rows)))
    assert (means["n_auc"], means["n_rank"], means["n"]) == (2, 1, 3)
    assert means["auc"] == pytest.approx(0.25)


def _football_index(spark):
    texts = spark.createDataFrame([("A1", "football sports match"), ("A2", "cooking recipe pasta"),
                                   ("A3", "football world cup final")], "article_id string, text string")
    return texts, lexical.bm25_index(texts)


def test_bm25_floored_idf_and_scores(spark):
    texts, index = _football_index(spark)
    idf = {r["term"]: r["idf"] for r in index.terms.collect()}
    assert idf["football"] == pytest.approx(0.099327, abs=1e-6)
    terms = spark.createDataFrame([(0, "football", 1)], "qid long, term string, qtf int")
    scores = {r["article_id"]: r["score"] for r in lexical.query_scores(terms, index).collect()}
    assert scores["A1"] == pytest.approx(0.104008, abs=1e-6)
    assert scores["A3"] == pytest.approx(0.091126, abs=1e-6)
    assert "A2" not in scores
    top2 = _one(lexical.topk_by_query(terms, index, texts, k=2))["ranked"]
    assert top2 == ["A1", "A3"]
    top3 = _one(lexical.topk_by_query(terms, index, texts, k=3))["ranked"]
    assert top3 == ["A1", "A3", "A2"]


def test_recall_at_2(spark):
    rows = spark.createDataFrame([("r", "1", ["A3", "x"], [1, 0], ["A1", "A3", "A2"]),
                                  ("r", "2", ["A1", "y"], [1, 0], ["A2", "A3", "A1"])],
                                 "run_id string, impression_id string, candidates array<string>, labels array<int>, "
                                 "ranked array<string>")
    got = {r["impression_id"]: r["recall"] for r in metrics.recall_at_k(rows, ks=(2,)).collect()}
    assert got == {"1": 1.0, "2": 0.0}


def test_title_entities_json(spark):
    # made-up entity texts, including deliberately malformed JSON
    df = spark.createDataFrame([('[{"SurfaceForms":["a","b"]},{"SurfaceForms":[]}]',), ("{bad",),
                                ('{"SurfaceForms":["a"]}',), (None,), ("[]",), ('[{"Label":"x"}]',)], "t string")
    got = [r[0] for r in df.select(surface_forms(F.col("t"))).collect()]
    assert got == [["a"], [], [], [], [], []]


def test_us_time_parse(spark):
    # made-up times, one in another format and one empty
    df = spark.createDataFrame([("11/9/2019 1:02:27 PM",), ("11/9/2019 12:00:00 AM",), ("2019-11-09 13:02:27",),
                                ("",)], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_us_time(F.col("t")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2019-11-09 13:02:27", "2019-11-09 00:00:00", None, None]


def test_decode_impressions_tokens(spark):
    # made-up impression texts, one with a deliberately malformed label
    df = spark.createDataFrame([("1", "train", "N1-1 a-b-0  N9"), ("2", "train", "N1-x N2-1")],
                               "impression_id string, source_split string, impressions string")
    got = {r["impression_id"]: r for r in mind.decode_impressions(df).collect()}
    assert got["1"]["candidates"] == ["N1", "a-b", "N9"] and got["1"]["labels"] == [1, 0, 0]
    assert got["1"]["n_unlabelled"] == 1 and got["1"]["n_bad"] == 0
    assert got["2"]["labels"] == [None, 1] and got["2"]["n_bad"] == 1


def test_click_labels(spark):
    df = spark.createDataFrame([(1, [1, 2, 3, 3], [3, 9]), (2, None, [4])],
                               "impression_id bigint, article_ids_inview array<bigint>, article_ids_clicked array<bigint>")
    got = {r["impression_id"]: r for r in ebnerd.click_labels(df).collect()}
    assert got["1"]["labels"] == [0, 0, 1, 1] and got["1"]["n_stray"] == 1
    assert got["2"]["candidates"] == [] and got["2"]["labels"] == []


def test_recency_weights(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), ([],)], "h array<string>")
    got = [r[0] for r in df.select(recency_weights(F.col("h"), 0.9)).collect()]
    assert got[0] == pytest.approx([0.81, 0.9, 1.0]) and got[1] == []


def test_article_text_strips_unicode_space(spark):
    arts = spark.createDataFrame([("1", " Title ", "  an  abstract "), ("2", "t", None)],
                                 "article_id string, title string, abstract string")
    got = {r["article_id"]: r["text"] for r in mind.article_text(arts).collect()}
    assert got == {"1": "Title an  abstract", "2": "t"}


def test_ranking_run_quarantine(spark):
    from headliner.sources.runs import ranking_runs_load, ranking_runs_quarantine
    rows = spark.createDataFrame([
        ("r", "1", "u", "dev", ["a", "b"], [1, 0], ["a"]),
        ("r", "2", "u", "dev", ["a", "b"], [1], ["a"]),
        ("r", "3", "u", "dev", ["a"], [2], None),
        ("other", "4", "u", "dev", ["a"], [1], ["a"]),
    ], "run_id string, impression_id string, user_id string, source_split string, candidates array<string>, "
       "labels array<int>, ranked array<string>")
    kept = ranking_runs_load(rows, "r").collect()
    assert [r["impression_id"] for r in kept] == ["1"]
    reasons = {r["impression_id"]: r["invalid_reason"] for r in ranking_runs_quarantine(rows, "r").collect()}
    assert reasons == {"2": "candidate and label lengths differ", "3": "label not 0 or 1"}
    with pytest.raises(ValueError, match="no rows"):
        ranking_runs_load(rows, "missing")
