"""Exact top-k search by inner product, as a grid of matrix products.

Queries and candidates are dealt into blocks.  Each pair of blocks is one
matrix product, of which only every query's best k are kept; those short
lists are then merged in two levels, so that no task meets all of a query's lists.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.tables import read_corpus

BLOCK_ROWS = 16_384  # vectors in a block of the grid, about 8 MB at 64 components
TILE_CELLS = 1 << 22  # scores held at once
MERGE_FAN = 64  # lists that meet in one step of the merge
EXACT = 2.0**53  # integers up to here are exact in a double


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors: as doubles where sums stay exact, else as 64-bit integers."""
    most = lambda m: float(np.abs(m).max(initial=0))
    if most(queries) * most(tile) * max(1, tile.shape[1]) < EXACT:
        return (queries @ tile.T).astype(np.int64)
    return queries.astype(np.int64) @ tile.astype(np.int64).T


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k highest scores; the caller's columns ascend by id, so ties take the first."""
    n = scores.shape[1]
    if n <= k:
        return np.broadcast_to(np.arange(n), scores.shape)
    if np.abs(scores).max(initial=0) < (1 << 62) // n:
        return np.argpartition(np.arange(n) - scores * n, k - 1, axis=1)[:, :k]  # all keys differ
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def score_blocks(k: int):
    """A function of one query block and one candidate block that keeps k candidates for each query."""

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": [], "block": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            queries, tile = _matrix(left["vector"]), _matrix(right["vector"])
            query_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
            block, step = right["tile"][0].as_py(), max(1, TILE_CELLS // len(ids))
            own = int(np.unique(ids, return_counts=True)[1].max())  # places that the query itself may take
            for at in range(0, len(query_ids), step):
                part = query_ids[at:at + step]
                scores = _products(queries[at:at + step], tile)
                columns = _best(scores, k + own)
                kept = np.take_along_axis(scores, columns, axis=1).ravel()
                owner, partner = np.repeat(part, columns.shape[1]), ids[columns].ravel()
                other = owner != partner
                for name, values in (("query_id", owner), ("vec_id", partner), ("score", kept)):
                    found[name].append(values[other])
                found["block"].append(np.full(int(other.sum()), block))
        return pa.table({n: pa.array(np.concatenate(v) if v else [], pa.int64()) for n, v in found.items()})

    return score


def exact_topk(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id",
               vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """Each query's k candidates of highest inner product, exactly, without the query itself.

    Components become floor(scale * x), so scores are integers.  Rows whose
    vector is null, empty or holds a null or non-finite component take no part;
    vectors are compared with those of their own length only.  Ties go to the
    smaller id, and a query with fewer candidates gets them all.  Repeated
    rows count once; other columns are ignored.  Returns query_id, rank (from
    1), vec_id, score.
    """
    spark = queries.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        vector = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
        whole = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return (df.where(F.col(id_col).isNotNull() & whole & (F.size(vector_col) > 0))
                .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).distinct()
                .withColumn("width", F.size("vector")))

    asked, offered = usable(queries), usable(candidates)
    n_blocks, n_tiles = (max(1, math.ceil(df.count() / BLOCK_ROWS)) for df in (asked, offered))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")).withColumn(
        "tile", every(n_tiles))
    right = offered.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(n_tiles)).cast("int")).withColumn(
        "block", every(n_blocks))
    keys = ["width", "block", "tile"]
    lists = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        score_blocks(k), "query_id long, block long, vec_id long, score long")
    entry = F.struct((-F.col("score")).alias("order"), F.col("vec_id"))
    level = lambda df, cells, *by: df.groupBy(*by).agg(F.slice(F.array_sort(F.array_distinct(cells)), 1, k).alias("top"))
    merged = level(lists, F.collect_list(entry), "query_id", "block")
    while n_tiles > 1:
        n_tiles = math.ceil(n_tiles / MERGE_FAN)
        merged = merged.withColumn("block", F.floor(F.col("block") / MERGE_FAN))
        merged = level(merged, F.flatten(F.collect_list("top")), "query_id", "block")
    return merged.select("query_id", F.posexplode("top").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"),
        (-F.col("hit.order")).alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every row whose id is divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return exact_topk(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)
