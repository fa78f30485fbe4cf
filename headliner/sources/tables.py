"""Declared schemas of the raw inputs and readers for a folder of them.

Raw tables are read with explicit schemas, never inferred, so that a column
that changes type upstream fails the read instead of silently changing the
results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, F32, D = T.StringType(), T.LongType(), T.IntegerType(), T.FloatType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


MIND_NEWS = _schema(("article_id", S), ("category", S), ("subcategory", S), ("title", S), ("abstract", S),
                    ("url", S), ("title_entities", S), ("abstract_entities", S), ("source_split", S))
MIND_BEHAVIORS = _schema(("impression_id", S), ("user_id", S), ("time", S), ("history", S),
                         ("impressions", S), ("source_split", S))
EBNERD_ARTICLES = _schema(
    ("article_id", L), ("title", S), ("subtitle", S), ("body", S), ("category", I), ("category_str", S),
    ("subcategory", T.ArrayType(I)),
    ("entities", T.ArrayType(T.StructType([T.StructField("entity_id", S), T.StructField("kind", S)]))),
    ("published_time", T.TimestampNTZType()), ("article_type", S))
EBNERD_BEHAVIORS = _schema(
    ("impression_id", L), ("user_id", L), ("impression_time", T.TimestampNTZType()),
    ("article_ids_inview", T.ArrayType(L)), ("article_ids_clicked", T.ArrayType(L)), ("read_time", F32),
    ("device_type", I), ("session_id", L), ("source_split", S))
EBNERD_HISTORY = _schema(("user_id", L), ("article_id_fixed", T.ArrayType(L)),
                         ("impression_time_fixed", T.ArrayType(T.TimestampNTZType())), ("source_split", S))
ARTICLE_VECTORS = _schema(("article_id", S), ("embedding", T.ArrayType(F32)), ("model", S))
EBNERD_VECTORS = _schema(("article_id", L), ("embedding", T.ArrayType(F32)), ("model", S))
RANKING_RUNS = _schema(("run_id", S), ("impression_id", S), ("user_id", S), ("source_split", S),
                       ("candidates", T.ArrayType(S)), ("labels", T.ArrayType(I)), ("ranked", T.ArrayType(S)))

RAW_SCHEMAS = {
    "mind_news": MIND_NEWS,
    "mind_behaviors": MIND_BEHAVIORS,
    "ebnerd_articles": EBNERD_ARTICLES,
    "ebnerd_behaviors": EBNERD_BEHAVIORS,
    "ebnerd_history": EBNERD_HISTORY,
    "article_vectors": ARTICLE_VECTORS,
    "ebnerd_vectors": EBNERD_VECTORS,
    "ranking_runs": RANKING_RUNS,
}

# The headerless tab files of the mind format, one per source folder; the
# folder name becomes source_split.
MIND_NEWS_TSV = _schema(*[(f.name, f.dataType) for f in MIND_NEWS.fields if f.name != "source_split"])
MIND_BEHAVIORS_TSV = _schema(*[(f.name, f.dataType) for f in MIND_BEHAVIORS.fields if f.name != "source_split"])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry text or lists to parse.  When such a table arrives in
# fewer files than the session's parallelism, its rows are spread before
# parsing: a scan also counts splits of a file that hold no row group, and so
# one task may read all rows.  The ranking runs keep their scan order, which
# their row keys rely on.
SPREAD_TABLES = frozenset({"mind_news", "mind_behaviors", "ebnerd_articles", "ebnerd_behaviors",
                           "ebnerd_history", "article_vectors"})
PARTS_OF_A_SPLIT = 4  # rows take several times their compressed size in memory


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of a data folder with its declared schema."""
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))
    if name in SPREAD_TABLES:
        target = spark.sparkContext.defaultParallelism
        if len(df.inputFiles()) < target:
            df = spread(df, max(target, PARTS_OF_A_SPLIT * df.rdd.getNumPartitions()))
    return df


def spread(df: DataFrame, n: int) -> DataFrame:
    """Deal rows out evenly over ``n`` partitions as they are read.

    ``repartition(n)`` alone would first sort each partition, and so hold all
    of a large file in one task.
    """
    return df.withColumn("_row", F.monotonically_increasing_id()).repartition(n, "_row").drop("_row")


def read_mind_tsv(spark: SparkSession, path: str, kind: str, source_split: str) -> DataFrame:
    """Read a headerless, tab-separated mind file literally (no quoting, no null markers).

    ``kind`` is ``news`` or ``behaviors``.  Empty fields read as null, which
    the scans turn into ''.
    """
    schema = MIND_NEWS_TSV if kind == "news" else MIND_BEHAVIORS_TSV
    df = (spark.read.schema(schema)
          .option("sep", "\t").option("header", "false").option("quote", "").option("escape", "")
          .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    return df.withColumn("source_split", F.lit(source_split))


MIND_FOLDERS = ("train", "dev")


def read_mind_folders(spark: SparkSession, root: str, kind: str) -> DataFrame | None:
    """Read ``<root>/train`` and ``<root>/dev`` headerless tab files of one kind, skipping a missing folder.

    Returns None when neither folder exists.
    """
    from headliner.session import path_exists
    parts = [read_mind_tsv(spark, f"{root.rstrip('/')}/{folder}", kind, folder)
             for folder in MIND_FOLDERS if path_exists(spark, f"{root.rstrip('/')}/{folder}")]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
