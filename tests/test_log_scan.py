"""The click log is read without sorting whole files, and parsed once per row."""

from __future__ import annotations

from pyspark.sql import functions as F

from headliner.plans import inputs
from headliner.sources.tables import RAW_SCHEMAS, read_table, spread


def test_rows_are_spread_without_a_sort(spark):
    rows = spark.range(0, 1000, 1, 2).selectExpr("id % 3 AS id", "id AS other")
    dealt = spread(rows, 5)
    assert "RoundRobin" not in dealt._jdf.queryExecution().executedPlan().toString()
    assert dealt.columns == ["id", "other"] and sorted(r.other for r in dealt.collect()) == list(range(1000))
    sizes = [len(part) for part in dealt.rdd.glom().collect()]
    assert len(sizes) == 5 and min(sizes) > 100


def test_filters_do_not_parse_a_row_again(spark, odd):
    plan = inputs.mind_impressions(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(impressions") == 1


def test_a_file_with_one_row_group_is_read_by_many_tasks(spark, tmp_path):
    """Made-up articles, in a file that Spark cuts into several splits of which one has all rows."""
    schema = RAW_SCHEMAS["mind_news"]
    rows = spark.range(0, 20_000, 1, 1).select(*[F.sha2(F.concat(F.lit(c), F.col("id").cast("string")), 256).alias(c) for c in schema.names])
    rows.coalesce(1).write.parquet(f"{tmp_path}/mind_news.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        sizes = [len(part) for part in read_table(spark, str(tmp_path), "mind_news").select("article_id").rdd.glom().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(sizes) == 20_000 and max(sizes) < 10_000
