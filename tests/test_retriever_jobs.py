"""Own rankings through report and submission, the click baseline, the log audit, and files read in order."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from headliner.operators import metrics
from headliner.plans import audit_jobs, evaluation_jobs, inputs
from headliner.sources.tables import RANKING_RUNS


def test_audit_counts_impressions_once(spark):
    schema = ("dataset string, split string, impression_id string, user_id string, time timestamp, history array<string>, "
              "candidates array<string>, labels array<int>")
    first = ("mind", "train", "1", "U1", "2026-05-01 23:59:59", ["N1"], ["N1", "N7", "n1"], [1, 0, 0])
    rows = [first, first, ("mind", "train", "2", "U1", "2026-05-01 00:00:00", [], [], []),
            ("mind", "dev", "1", "U2", "2026-05-02 00:00:00", [], ["N1", "N1"], [0, 0]), ("mind", "dev", "3", "U3", None, [], [], [])]
    df = spark.createDataFrame(rows, schema.replace("time timestamp", "time string")).withColumn("time", F.col("time").cast("timestamp"))
    got = audit_jobs.audit_log(df, spark.createDataFrame([("N1",)], "article_id string")).orderBy("day").collect()
    assert [(r.split, str(r.day), *tuple(r)[3:]) for r in got] == [
        ("train", "2026-05-01", 3, 2, 1, 1, 1, 3, 2), ("dev", "2026-05-02", 1, 1, 1, 1, 1, 2, 0)]


def test_audit_covers_both_logs(spark, odd):
    got = audit_jobs.click_log_audit(spark, odd).collect()
    for dataset, rows in (("mind", inputs.mind_impressions(spark, odd)), ("ebnerd", inputs.ebnerd_impressions(spark, odd))):
        own = [r for r in got if r.dataset == dataset]
        assert sum(r.n_rows for r in own) == rows.count() and all(None not in tuple(r) for r in own)
        assert sum(r.n_impressions for r in own) == rows.select("impression_id", "split").distinct().count()


def test_submission_follows_the_order_of_files_and_rows(spark, tmp_path, monkeypatch):
    """Two files of which the later is larger, and so is scanned first."""
    row = lambda i: ("own", str(i), "U1", "dev", ["a", "b"], [1, 0], ["b", "a"])
    for name, ids in (("part-0", range(90, 60, -1)), ("part-1", range(3000))):
        spark.createDataFrame([row(i) for i in ids], RANKING_RUNS).coalesce(1).write.parquet(f"{tmp_path}/{name}")
        (file,) = (tmp_path / name).glob("*.parquet")
        (tmp_path / "ranking_runs.parquet").mkdir(exist_ok=True)
        file.rename(tmp_path / "ranking_runs.parquet" / f"{name}.parquet")
    written, keep = [], evaluation_jobs.write_lines
    monkeypatch.setattr(evaluation_jobs, "write_lines", lambda df, line, path, **more: (written.append(path), keep(df, line, path, **more)))
    evaluation_jobs.run_submission(spark, str(tmp_path), "own", single_file=True)
    lines = [r.value for r in spark.read.text(written[0]).coalesce(1).collect()]
    assert lines == [f"{i} [2,1]" for i in [*range(90, 60, -1), *range(3000)]]


def test_auc_of_raw_scores(spark):
    rng = random.Random(1)
    rows = [([rng.choice([0.1, 0.5, 0.9, rng.random()]) for _ in range(n)], [rng.randint(0, 1) for _ in range(n)]) for n in range(30)]
    got = spark.createDataFrame(rows, "s array<double>, l array<int>").select(
        "s", "l", metrics.auc_of_scores(F.col("s"), F.col("l")).alias("auc")).collect()
    for r in got:
        pairs = [(a > b) + (a == b) / 2 for a, x in zip(r.s, r.l) if x == 1 for b, y in zip(r.s, r.l) if y == 0]
        assert r.auc == pytest.approx(sum(pairs) / len(pairs) if pairs else 0.5)
