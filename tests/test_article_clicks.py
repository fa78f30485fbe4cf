"""Hourly article counts from batches in any order and size, with late rows, copies and replays."""

from __future__ import annotations

from compare import rows_of_spark
from headliner.sources.tables import MIND_BEHAVIORS
from headliner.streaming.article_clicks import count_clicks, read_article_clicks
from headliner.streaming.ingest import shared_out

# made-up log rows: a copy of the first impression, a late row, the same id in another folder, and an unreadable time
LOG = [("1", "U1", "5/2/2026 1:59:59 PM", "", "N1-1 N2-0 N1-0", "train"), ("2", "U2", "5/2/2026 2:00:00 PM", "", "N1-0", "train"),
       ("1", "U1", "5/2/2026 1:59:59 PM", "", "N1-1 N2-0 N1-0", "train"), ("3", "U1", "5/1/2026 1:00:00 AM", "", "N9-1", "train"),
       ("1", "U7", "5/2/2026 1:05:00 PM", "", "N2-1", "dev"), ("4", "U1", "yesterday", "", "N1-1", "train")]
WANT = [("2026-05-01T01:00:00", "N9", 1, 1, 1.0), ("2026-05-02T13:00:00", "N1", 2, 1, 0.5), ("2026-05-02T13:00:00", "N2", 2, 1, 0.5),
        ("2026-05-02T14:00:00", "N1", 1, 0, 0.0)]


def test_batches_of_any_size_and_order_agree(spark, tmp_path):
    for name, batches in {"one": [LOG], "each": [[r] for r in LOG], "back": [LOG[3:], LOG[:3]], "empty": [[], LOG]}.items():
        table = f"file://{tmp_path}/{name}"
        for i, rows in enumerate(batches):
            count_clicks(spark.createDataFrame(rows, MIND_BEHAVIORS), i, table)
        assert rows_of_spark(read_article_clicks(spark, table)) == WANT, name
    for i in (4, 5):  # a replay of the last batches changes nothing
        count_clicks(spark.createDataFrame([LOG[i]], MIND_BEHAVIORS), i, f"file://{tmp_path}/each")
    assert rows_of_spark(read_article_clicks(spark, f"file://{tmp_path}/each")) == WANT
    assert read_article_clicks(spark, f"file://{tmp_path}/none").count() == 0


def test_a_batch_in_one_file_is_shared_out(spark):
    batch = spark.range(1000, numPartitions=1)
    parts = shared_out(batch)
    assert parts.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert max(parts.rdd.glom().map(len).collect()) < 500
    assert sorted(r.id for r in parts.collect()) == list(range(1000))
