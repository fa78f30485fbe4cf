"""Reading of the corpus tables and of tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.session import run_dir


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` through Spark, so that any store Spark knows will do."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def file_bytes(path: str) -> bytes:
    """A vocabulary file's content, which is shipped to the tasks (one or two megabytes)."""
    with open(path, "rb") as f:
        return f.read()


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that what a task makes of one batch stays small.

    A Python worker keeps most of the memory that it once needed, for as long as its executor lives.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def small_side(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a written table of short rows for broadcasting, if a count shows that it is small.

    A larger table is joined by shuffling, which needs no bound.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def written(df: DataFrame) -> DataFrame:
    """Write a step's rows to the shared work folder and read them back.

    In loops this serves better than a checkpoint, which carries the
    constraints of all earlier steps along until planning takes minutes.
    """
    path = run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
