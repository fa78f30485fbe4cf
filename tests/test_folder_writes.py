"""Rows written to partition folders."""

from __future__ import annotations

import uuid

from headliner.session import open_folders


def test_rows_for_few_folders_are_written_without_a_sort(spark):
    table, setting = f"folders_{uuid.uuid4().hex[:8]}", "spark.sql.maxConcurrentOutputFileWriters"
    spark.sql(f"CREATE TABLE {table} (id BIGINT, fold STRING) USING parquet PARTITIONED BY (fold)")
    plan = lambda: spark.sql(f"EXPLAIN INSERT INTO {table} SELECT id, CAST(id % 3 AS STRING) FROM range(9)").first()[0]
    before = spark.conf.get(setting)
    assert "Sort" in plan()
    with open_folders(spark, 3):
        assert "Sort" not in plan()
    assert spark.conf.get(setting) == before
