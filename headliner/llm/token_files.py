"""A tokenized corpus as flat files of unsigned integers with 64-bit document offsets.

A data set is a folder.  ``part-NNNNNN.bin`` holds the ids of one range of
documents without any separators, as little-endian 16-bit integers where the
vocabulary allows, else 32-bit.  ``part-NNNNNN.idx`` holds two arrays of
64-bit integers: the documents' ids, and where each document's tokens begin
in the ``.bin`` file, with the end of the last.  A byte for each document
follows, 1 if it has no id.  ``parts.json`` lists the
parts in order and the token count of all parts before each, so that a
document's place in the whole corpus is that base plus its own offset.
"""

from __future__ import annotations

import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.tables import file_bytes, read_corpus, tokenizer_file
from headliner.llm.word_cache import process_cache, text_encoder
from headliner.session import run_dir

PART_FIELDS = "part int, n_docs long, n_tokens long"


def _open_store(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or an absolute path."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return arrow_fs.FileSystem.from_uri(uri)


def _write(store: arrow_fs.FileSystem, path: str, blocks: Iterable[bytes]) -> None:
    """Write under a name of this attempt and rename, so that a repeated task leaves one whole file."""
    attempt = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        for block in blocks:
            out.write(block)
    store.move(attempt, path)


def _part(folder: str, part: int, kind: str) -> str:
    return posixpath.join(folder, f"part-{part:06d}.{kind}")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Tokenize every whole text in ascending order of ``id_col`` and write the files to ``folder``.

    ``end_id`` follows each document.  A null text counts as empty and leaves
    only the end id; documents that share an id stay apart, in order of their
    text; those without an id come first; other columns are ignored; an empty
    table gives a data set without parts.  Returns the parts: part, n_docs, n_tokens, base.
    """
    spark = docs.sparkSession
    content = file_bytes(tokenizer_path)
    vocabulary = spark.sparkContext.broadcast(content)
    described = json.loads(content)
    top_id = max([end_id, *described["model"]["vocab"].values(), *(t["id"] for t in described["added_tokens"])])
    width = "<u2" if top_id < 1 << 16 else "<u4"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = process_cache(text_encoder, vocabulary.value)
        part, end = TaskContext.get().partitionId(), np.array([end_id], width).tobytes()
        ids, missing, lengths = [], [], []

        def tokens() -> Iterator[bytes]:
            for batch in batches:
                ids.append(batch.column("id").fill_null(0).to_numpy())
                missing.append(batch.column("id").is_null().to_numpy(zero_copy_only=False))
                for own in cache.ids(batch.column("text").to_pylist()):
                    lengths.append(len(own) // 4 + 1)
                    yield np.frombuffer(own, "<u4").astype(width).tobytes() + end

        store, path = _open_store(folder)
        store.create_dir(path, recursive=True)
        _write(store, _part(path, part, "bin"), tokens())
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype="<i8")]).astype("<i8")
        _write(store, _part(path, part, "idx"), [
            *(x.astype("<i8").tobytes() for x in ids), offsets.tobytes(), *(x.astype("u1").tobytes() for x in missing)])
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n_docs": pa.array([len(lengths)]),
                                          "n_tokens": pa.array([int(offsets[-1])])})

    parts = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, PART_FIELDS)
    found = sorted(tuple(r) for r in parts.collect())  # three numbers for each file
    bases = np.cumsum([0, *(n for _, _, n in found)]).tolist()
    listed = [(*row, base) for row, base in zip(found, bases) if row[1]]
    store, path = _open_store(folder)
    store.create_dir(path, recursive=True)
    _write(store, posixpath.join(path, "parts.json"), [json.dumps({"dtype": width, "parts": listed}).encode()])
    return spark.createDataFrame(listed, PART_FIELDS + ", base long")


def read_token_files(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """Read a data set back through memory maps: one row per document.

    Returns doc_id, start (tokens of all documents before it), n_tokens,
    ids_crc32 (of the ids as 32-bit integers) and, with ``keep_ids``, ids as
    little-endian 32-bit integers.
    """
    store, path = _open_store(folder)
    with store.open_input_stream(posixpath.join(path, "parts.json")) as f:
        listing = json.loads(f.read())
    parts = spark.createDataFrame(listing["parts"], PART_FIELDS + ", base long").repartition(
        max(1, len(listing["parts"])))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_store(folder)
        local = isinstance(store, arrow_fs.LocalFileSystem)
        view = (lambda p: pa.memory_map(p).read_buffer()) if local else (lambda p: store.open_input_file(p).read_buffer())
        for row in (r for b in batches for r in b.to_pylist()):
            index, n = view(_part(path, row["part"], "idx")), row["n_docs"]
            doc_ids, offsets = np.frombuffer(index, "<i8", n), np.frombuffer(index, "<i8", n + 1, 8 * n)
            missing = np.frombuffer(index, "u1", n, 8 * (2 * n + 1)).astype(bool)
            tokens = np.frombuffer(view(_part(path, row["part"], "bin")), listing["dtype"])
            for at in range(0, len(doc_ids), 1000):
                bounds = offsets[at:at + 1001]
                own = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]
                columns = {"doc_id": pa.array(doc_ids[at:at + 1000], mask=missing[at:at + 1000]),
                           "start": pa.array(bounds[:-1] + row["base"]),
                           "n_tokens": pa.array(np.diff(bounds)),
                           "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(own, pa.binary())} if keep_ids else {}))

    return parts.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"
                            + (", ids binary" if keep_ids else ""))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, each ended by id 0, and list what the files hold."""
    folder = run_dir(spark, "token-files")
    write_token_files(read_corpus(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, folder, keep_ids=False)
