"""Stores updated in place equal stores built at once, and raw folders give the rows of the tables they hold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from headliner.functions.timeparse import parse_us_time
from headliner.operators.splits import temporal_split
from headliner.plans import store_jobs
from headliner.sinks import store
from headliner.sources import folders, mind
from headliner.sources.tables import MIND_BEHAVIORS, MIND_NEWS, read_table


def _content(spark, build):
    return [rows_of_spark(df) for df in (
        store.load_articles(spark, build), store.load_impressions(spark, build), store.load_users(spark, build),
        spark.read.parquet(f"{build}/manifest"))]


def test_appended_days_equal_one_build(spark, odd):
    news, log = read_table(spark, odd, "mind_news"), read_table(spark, odd, "mind_behaviors")
    day = F.coalesce(F.date_format(parse_us_time(F.col("time")), "MM-dd"), F.lit("none"))
    build = store_jobs.write_mind_store(spark, news, log.where(day < "05-14"))
    before = _content(spark, build)
    for rows in (log.where(day == "05-14"), log.where(day > "05-14")):
        impressions = mind.mind_behaviors_scan(rows)
        earlier, build = build, store_jobs.append_to_store(spark, "mind", build, impressions)
    assert _content(spark, build) == _content(spark, store_jobs.write_mind_store(spark, news, log))
    assert _content(spark, earlier) != before  # two updates, each a build of its own
    assert store_jobs.current_store(spark, "mind") != build


def _log(spark, rows):
    """Made-up log rows of (user, day of May, hour, history)."""
    return spark.createDataFrame([(str(i), u, f"5/{day}/2026 {hour}:00:00 AM", h, "N1-1 N2-0", "train")
                                  for i, (u, day, hour, h) in enumerate(rows)], MIND_BEHAVIORS)


def test_rows_move_between_folds(spark):
    news = spark.createDataFrame([("N1", "a", None, "one", None, "u", None, None, "train")], MIND_NEWS)
    build = store_jobs.write_mind_store(spark, news, _log(spark, []))
    assert store.load_impressions(spark, build).count() == store.load_users(spark, build).count() == 0
    first = _log(spark, [("U1", 1, 5, "N1"), ("U1", 2, 5, "N1 N2"), ("U2", 3, 5, "N2"), ("U3", 1, 7, "N3")])
    users = {(r.fold, r.user_id): r.history for r in store_jobs.append_log(spark, build, first).collect()}
    assert users == {("train", "U1"): ["N1"], ("val", "U3"): ["N3"], ("val", "U1"): ["N1", "N2"], ("test", "U2"): ["N2"]}
    build = store_jobs.current_store(spark, "mind")
    late = _log(spark, [("U2", 4, 5, "N2 N1"), ("U3", 1, 1, "N9"), ("U4", 9, 99, "bad time")])
    users = {(r.fold, r.user_id): r.history for r in store_jobs.append_log(spark, build, late).collect()}
    assert users == {("train", "U1"): ["N1", "N2"], ("train", "U3"): ["N3"], ("val", "U2"): ["N2"], ("test", "U2"): ["N2", "N1"]}
    build = store_jobs.current_store(spark, "mind")
    one = store.load_impressions(spark, build, ("val",)).first()
    assert (one.user_id, one.time, one.labels, one.fold) == ("U2", dt.datetime(2026, 5, 3, 5), [1, 0], "val")
    assert store.load_articles(spark, build).first().text == "one"


def test_overlapping_folds_are_refused(spark):
    rows = mind.mind_behaviors_scan(_log(spark, [("U1", 1, 5, ""), ("U1", 2, 5, "")]))
    folded = rows.withColumn("fold", F.when(F.dayofmonth("time") == 1, "test").otherwise("train"))
    articles = mind.mind_article_merge(mind.mind_news_scan(spark.createDataFrame([], MIND_NEWS)))
    current = store_jobs.current_store(spark, "mind")
    with pytest.raises(Exception, match="overlap"):
        store_jobs.write_store(spark, "mind", articles, folded)
    assert store_jobs.current_store(spark, "mind") == current


def test_raw_folders_are_read_literally(spark, tmp_path):
    """Made-up tab files with quotes, null-like words, a lone carriage return and empty fields."""
    for split, title in (("train", '"Quoted" title'), ("dev", "NA")):
        (tmp_path / split).mkdir()
        (tmp_path / split / "news.tsv").write_bytes(f"N1\tsports\t\t{title}\ta\\tb\rc \tu\t[]\tnull\n".encode())
    (tmp_path / "dev" / "behaviors.tsv").write_text("1\tU1\t5/1/2026 1:00:00 PM\t\tN1-1 N2\n2\tU2\t\tN1\tN1-0\n")
    news = {r.source_split: r for r in folders.read_mind_files(spark, str(tmp_path), "news").collect()}
    assert (news["train"].title, news["dev"].title) == ('"Quoted" title', "NA")
    assert (news["dev"].abstract, news["dev"].subcategory, news["dev"].abstract_entities) == ("a\\tb\rc ", "", "null")
    log = mind.annotate_behaviors(folders.read_mind_files(spark, str(tmp_path), "behaviors")).orderBy("impression_id").collect()
    assert [(r.split, r.history, r.labels, r.invalid_reason) for r in log] == [
        ("dev", [], [1, 0], None), ("dev", ["N1"], [0], "unparseable time")]


def test_ebnerd_folders(spark, odd, tmp_path):
    articles, behaviors, history = (read_table(spark, odd, f"ebnerd_{t}") for t in ("articles", "behaviors", "history"))
    articles.write.parquet(f"{tmp_path}/articles.parquet")
    for name, df in (("behaviors", behaviors), ("history", history)):
        df.where("source_split = 'validation'").drop("source_split").write.parquet(f"{tmp_path}/validation/{name}.parquet")
        same = folders.read_ebnerd_files(spark, str(tmp_path), name)
        assert rows_of_spark(same.select(*df.columns)) == rows_of_spark(df.where("source_split = 'validation'"))
    assert folders.read_ebnerd_files(spark, str(tmp_path), "articles").count() == articles.count()
    assert temporal_split(behaviors.select(F.col("impression_time").alias("time"))).where("fold IS NULL").count() == 0
