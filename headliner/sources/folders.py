"""Raw data as it arrives: one folder for each source split, whose name says which split its rows belong to.

* mind: ``<root>/{train,dev}/news.tsv`` and ``behaviors.tsv``, headerless tab files.
* ebnerd: ``<root>/articles.parquet`` and ``<root>/{train,validation}/behaviors.parquet`` and ``history.parquet``.

All folders are read in one scan.  A folder that is missing is left out; without any, the read fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headliner.sources.tables import EBNERD_ARTICLES, EBNERD_BEHAVIORS, EBNERD_HISTORY, MIND_BEHAVIORS_TSV, MIND_NEWS_TSV

MIND_SPLITS, EBNERD_SPLITS = "{train,dev}", "{train,validation}"
# Fields are taken literally: no quotes, no escapes, no trimming, and only a line feed ends a line.
LITERAL = {"sep": "\t", "header": "false", "quote": "", "escape": "", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"}


def _split_of(file: str) -> Column:
    """The name of the folder that holds ``file``, which may itself be a folder of part files."""
    return F.regexp_extract(F.col("_metadata.file_path"), rf"/([^/]+)/{file}(?:/[^/]*)?$", 1).alias("source_split")


def read_mind_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """News or behaviors rows of all splits; an empty field is empty text."""
    schema = {"news": MIND_NEWS_TSV, "behaviors": MIND_BEHAVIORS_TSV}[kind]
    rows = spark.read.schema(schema).options(**LITERAL).csv(f"{root.rstrip('/')}/{MIND_SPLITS}/{kind}.tsv")
    return rows.select(*[F.coalesce(c, F.lit("")).alias(c) for c in rows.columns], _split_of(f"{kind}.tsv"))


def _without_split(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema if f.name != "source_split"])


def read_ebnerd_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The article catalog, or behaviors or history rows of all splits."""
    root = root.rstrip("/")
    if kind == "articles":
        return spark.read.schema(EBNERD_ARTICLES).parquet(f"{root}/articles.parquet")
    schema = {"behaviors": EBNERD_BEHAVIORS, "history": EBNERD_HISTORY}[kind]
    rows = spark.read.schema(_without_split(schema)).parquet(f"{root}/{EBNERD_SPLITS}/{kind}.parquet")
    return rows.select("*", _split_of(f"{kind}.parquet"))
