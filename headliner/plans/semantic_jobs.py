"""Vector retrieval jobs over a folder of raw tables.

Article vectors come from the supplied ``article_vectors`` table after
:func:`headliner.sources.vectors.vector_table_check`; the checked table is
written once per job and read back, so every later stage starts from stored
data instead of recomputing the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.operators import semantic
from headliner.operators.metrics import mean_recall
from headliner.plans import inputs
from headliner.plans.lexical_jobs import ebnerd_index, rank_by_text, write_report
from headliner.session import run_dir, work_dir
from headliner.sinks.text_vectors import current_vectors
from headliner.sources.tables import read_table
from headliner.sources.vectors import vector_report, vector_table_check as checked


def _stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the checked vector table and its report; return the stored table."""
    path = run_dir(spark, "vectors/mind")
    raw = read_table(spark, data_dir, "article_vectors")
    catalog = inputs.mind_catalog(spark, data_dir)
    inputs.checked_vectors(spark, data_dir).write.parquet(f"{path}/table")
    vector_report(raw, catalog).coalesce(1).write.parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/table")


def vector_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable vector per catalog article, with a report of rejected rows beside it."""
    return _stored_vectors(spark, data_dir)


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length user vector of every validation impression with a known recent click."""
    return semantic.user_vectors(inputs.mind_validation(spark, data_dir), inputs.checked_vectors(spark, data_dir))


def user_article_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner product of every validation user vector with every checked article vector."""
    vectors = _stored_vectors(spark, data_dir)
    users = semantic.user_vectors(inputs.mind_validation(spark, data_dir), vectors)
    pairs = semantic.vector_scores(users.select(F.struct("impression_id", "split").alias("key"), "user_vector"), vectors, None)
    return pairs.select("key.impression_id", "key.split", "article_id", "score")


def _topk(spark: SparkSession, data_dir: str, vectors: DataFrame) -> DataFrame:
    return semantic.semantic_topk(inputs.mind_validation(spark, data_dir), vectors)


def semantic_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top 200 articles per validation impression, written as a rankings table."""
    ranked = _topk(spark, data_dir, _stored_vectors(spark, data_dir))
    path = run_dir(spark, "rankings/semantic_topk")
    ranked.write.parquet(path)
    return spark.read.parquet(path)


def semantic_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation impression's candidates reordered by similarity to its user vector."""
    return semantic.semantic_rerank(inputs.mind_validation(spark, data_dir), inputs.checked_vectors(spark, data_dir))


def mean_recall_semantic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recall at 50/100/200 of the exact vector top 200 over validation impressions with a
    click and a user vector (copies each count); written as a report."""
    vectors = _stored_vectors(spark, data_dir)
    rows = semantic.with_vector_key(inputs.mind_validation(spark, data_dir, distinct=False))
    ranked = semantic.top_by_key(semantic.vectors_by_key(rows, vectors), vectors)
    return write_report(spark, mean_recall(rows.join(ranked, "qkey"), ranked_col="ranked"), "recall/semantic")


def rank_by_vectors(spark: SparkSession, rows: DataFrame, vectors: DataFrame, name: str,
                    keys: tuple[str, ...] = ("impression_id", "split")) -> DataFrame:
    """Retrieve the top 200, rerank the candidates, measure recall and save the rankings under ``name``.

    ``rows`` are impressions, copies included; each key has one ranking, while
    every copy counts in the recall.  User vectors and lists are computed once
    per distinct recent history and serve rankings and report alike.
    """
    rows = semantic.with_vector_key(rows)
    val = rows.dropDuplicates(list(keys))
    path = run_dir(spark, f"rankings/{name}")
    users = semantic.vectors_by_key(rows, vectors).checkpoint()
    semantic.top_by_key(users, vectors).write.parquet(f"{path}/by_key")
    by_key = spark.read.parquet(f"{path}/by_key")
    reranked = semantic.semantic_rerank(val, vectors, keys=keys, users=users).select(*keys, "reranked")
    out = (val.select(*keys, "user_id", "candidates", "labels", "qkey")
           .join(by_key, "qkey", "left")
           .join(reranked, list(keys), "left")
           .select(*keys, "user_id", "candidates", "labels",
                   F.coalesce("ranked", F.array().cast("array<string>")).alias("semantic_ranked"),
                   F.col("reranked").alias("semantic_reranked")))
    out.write.parquet(f"{path}/table")
    write_report(spark, mean_recall(rows.join(by_key, "qkey"), ranked_col="ranked"), f"recall/{name}")
    return spark.read.parquet(f"{path}/table")


def semantic_retrieval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the supplied vectors, then retrieve, rerank and measure validation impressions with them."""
    return rank_by_vectors(spark, inputs.mind_validation(spark, data_dir, distinct=False), _stored_vectors(spark, data_dir),
                           "semantic")


def encoded_retrieval_job(spark: SparkSession, data_dir: str, model: str = "token-hash-64") -> DataFrame:
    """Bring the saved text vectors up to date, then retrieve, rerank and measure with them."""
    vectors = current_vectors(spark, f"{work_dir(spark)}/text_vectors", inputs.mind_texts(spark, data_dir), model)
    return rank_by_vectors(spark, inputs.mind_validation(spark, data_dir, distinct=False), vectors.checkpoint(), "encoded")


def _ebnerd_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked ebnerd vector table, written and read back."""
    path = run_dir(spark, "vectors/ebnerd")
    raw = read_table(spark, data_dir, "ebnerd_vectors").withColumn("article_id", F.col("article_id").cast("string"))
    checked(raw, inputs.ebnerd_catalog(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def ebnerd_semantic_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ebnerd validation impression's candidates reordered by similarity to its user vector."""
    return semantic.semantic_rerank(inputs.ebnerd_validation(spark, data_dir), _ebnerd_vectors(spark, data_dir),
                                    keys=("impression_id",))


def ebnerd_retrieval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both retrievers' rankings of the ebnerd validation impressions, with a recall report for each."""
    keys, path = ("impression_id",), run_dir(spark, "rankings/ebnerd")
    rows = inputs.ebnerd_validation(spark, data_dir, distinct=False)
    by_vector = rank_by_vectors(spark, rows, _ebnerd_vectors(spark, data_dir), "ebnerd-semantic", keys)
    by_text = rank_by_text(spark, rows, inputs.ebnerd_catalog(spark, data_dir), ebnerd_index(spark, data_dir), "ebnerd-bm25", keys)
    by_text.select(*keys, "user_id", "candidates", "labels", "bm25_ranked", "bm25_reranked").join(
        by_vector.select(*keys, "semantic_ranked", "semantic_reranked"), list(keys)).write.parquet(path)
    return spark.read.parquet(path)


def vector_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of unusable vector rows, rows for unknown ids and catalog articles without a vector."""
    return vector_report(read_table(spark, data_dir, "article_vectors"), inputs.mind_catalog(spark, data_dir))


def approximate_semantic_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top 200 per validation impression from a k-means inverted-file index."""
    vectors = _stored_vectors(spark, data_dir)
    return semantic.approximate_semantic_topk(inputs.mind_validation(spark, data_dir), vectors)


def embed_articles(spark: SparkSession, data_dir: str, model: str = "token-hash-32") -> DataFrame:
    """Encode the search text of every merged mind article with a named encoder."""
    from headliner.operators.encoders import embed_articles as encode
    return encode(inputs.mind_texts(spark, data_dir), model)


def embedding_store_refresh(spark: SparkSession, data_dir: str, model: str = "token-hash-32") -> DataFrame:
    """Refresh the stored vectors of the mind catalog for ``model`` and publish the new version.

    The supplied ``article_vectors`` rows and the previously published
    version are both offered for reuse; only catalog articles with no
    current vector for the model (or whose text changed) are encoded.
    """
    from headliner.operators.encoders import refresh_embeddings
    from headliner.session import current_build, publish, work_dir
    root = f"{work_dir(spark)}/embeddings/mind"
    supplied = read_table(spark, data_dir, "article_vectors").select("article_id", "embedding", "model")
    previous = current_build(spark, root)
    stored = supplied.withColumn("text_hash", F.lit(None).cast("bigint"))
    if previous is not None:
        stored = spark.read.parquet(previous).select("article_id", "embedding", "model", "text_hash").unionByName(stored)
    fresh = refresh_embeddings(inputs.mind_texts(spark, data_dir), stored, model)
    path = run_dir(spark, "embeddings/mind/versions")
    fresh.write.parquet(path)
    publish(spark, root, path)
    return spark.read.parquet(path)
