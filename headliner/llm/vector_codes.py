"""Vectors as short codes: each of their parts is replaced by the nearest entry of a codebook.

The nearest entry is found exactly.  Along every coordinate the entries are
sorted, and for each place in that order a bit mask holds the entries before it.
An entry already known to be near gives a radius; along each coordinate, two
masks then give the entries within it, and what all coordinates have in common
is compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.tables import read_corpus, small_side, written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 25  # size of a scaled component up to which squared distances surely fit 64 bits
PROBES = 16  # entries tried first, to find a radius
STEP_ROWS = 512  # parts compared at once


class NearestEntries:
    """Exact nearest entry of one codebook, ties to the lower index."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n, words = len(entries), -(-len(entries) // 64)
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        own = np.zeros((n, words), np.uint64)
        own[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        self.before = [np.concatenate([np.zeros((1, words), np.uint64), np.bitwise_or.accumulate(own[column], axis=0)])
                       for column in order.T]
        self.probes = np.unique(np.linspace(0, n - 1, min(n, PROBES)).astype(int))

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Bit masks of the entries whose every coordinate lies within each part's radius."""
        found = None
        for values, before, column in zip(self.sorted.T, self.before, parts.T):
            low, high = (np.searchsorted(values, column - radius, "left"), np.searchsorted(values, column + radius, "right"))
            within = before[high] ^ before[low]
            found = within if found is None else found & within
        return found

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to the entry nearest to each part."""
        index, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for at in range(0, len(parts), STEP_ROWS):
            part = parts[at:at + STEP_ROWS]
            near = ((part[:, None, :] - self.entries[self.probes]) ** 2).sum(axis=2).min(axis=1)
            masks = self.candidates(part, np.ceil(np.sqrt(near.astype(np.float64))).astype(np.int64) + 1)
            bits = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")
            row, entry = np.nonzero(bits)  # each row has one entry at least, the one that gave the radius
            far = ((part[row] - self.entries[entry]) ** 2).sum(axis=1)
            first = np.searchsorted(row, np.arange(len(part)))
            least = np.minimum.reduceat(far, first)
            hits = np.flatnonzero(far == least[row])
            index[at:at + STEP_ROWS] = entry[hits[np.searchsorted(row[hits], np.arange(len(part)))]]
            distance[at:at + STEP_ROWS] = least
        return index, distance


def _parts(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as (vector, part, component)."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), PARTS, -1)


def _sums(codebooks: list[np.ndarray]):
    """Per task: count and component sums of the parts nearest to each entry."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntries(c) for c in codebooks]
        n, sums = np.zeros((PARTS, len(codebooks[0])), np.int64), np.zeros((PARTS, *codebooks[0].shape), np.int64)
        for batch in batches:
            parts = _parts(batch.column("vector"))
            for i in range(PARTS if len(parts) else 0):
                index, _ = search[i].find(parts[:, i])
                n[i] += np.bincount(index, minlength=n.shape[1])
                np.add.at(sums[i], index, parts[:, i])
        part, entry = np.nonzero(n)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int64()), "entry": pa.array(entry, pa.int64()), "n": pa.array(n[part, entry], pa.int64()),
            "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    return add


def _codes(codebooks: list[np.ndarray]):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntries(c) for c in codebooks]
        for batch in batches:
            parts = _parts(batch.column("vector"))
            found = [search[i].find(parts[:, i]) for i in range(PARTS)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": pa.array([c.tobytes().hex() for c in codes], pa.string()),
                "error": pa.array(sum(distance for _, distance in found), pa.int64())})

    return encode


def learn_codebooks(vectors: DataFrame) -> list[np.ndarray]:
    """A codebook for each part of ``vector``: first the parts of the smallest ids, then means of what is nearest."""
    first = [r["vector"] for r in vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(ENTRIES).collect()]
    if not first:
        return []
    codebooks = list(np.array(first, np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2))
    for _ in range(ROUNDS):
        sums = (vectors.select("vector").mapInArrow(_sums(codebooks), "part long, entry long, n long, sums array<long>")
                .select("part", "entry", "n", F.posexplode("sums").alias("at", "value"))
                .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("value").alias("value")))
        found = sums.toPandas()  # no more rows than the codebooks have components
        new = np.array(codebooks)
        new[found["part"], found["entry"], found["at"]] = found["value"] // found["n"]
        codebooks = list(new)
    return codebooks


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> DataFrame:
    """Codes of vectors by codebooks learned from all of them, and what the codes lose.

    Components become floor(1024 * x).  Vectors that are null or empty, hold a
    null, non-finite or huge component (beyond 32,768), or have another length
    than that of the smallest id take no part; neither do rows without an id.
    The length must be a multiple of four.  Repeated rows each count.  Returns
    vec_id, code (two hexadecimal digits for each part), error (squared distance
    between vector and code), label_error (the errors' sum over equal labels, nulls
    together) and codebooks_sha256; an empty table gives no rows.
    """
    spark, vector = vectors.sparkSession, F.col(vector_col)
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * SCALE < LARGEST))  # false for NaN too
    usable = written(vectors.where(F.col(id_col).isNotNull() & whole & (F.size(vector) > 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")))
    smallest = usable.select("vec_id", "vector").orderBy("vec_id", "vector").first()
    width = len(smallest["vector"]) if smallest else PARTS
    if width % PARTS:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    usable = usable.where(F.size("vector") == width)
    codebooks = learn_codebooks(usable)
    kind = usable.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {kind}, code string, error long"
    coded = written(usable.mapInArrow(_codes(codebooks), schema)) if codebooks else spark.createDataFrame([], schema)
    entries = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    by_label = small_side(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors."""
    return compress_vectors(read_corpus(spark, data_dir, "embeddings"))
