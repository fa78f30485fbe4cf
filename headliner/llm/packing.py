"""Packing of tokenized documents into sequences of fixed length, as a cutting-stock problem.

Documents are cut into pieces of at most one sequence.  Pieces of about the
same length form a class, and a pattern says how many pieces of each class
fill one sequence.  Column generation finds the patterns: a linear program
over the known patterns prices the classes, and an unbounded knapsack finds
the pattern worth most at these prices, until none is worth more than the
sequence it takes.  The program sees counts per class only, so its size does
not grow with the corpus.  Pieces then take the places of the rounded
patterns in the order of their rank within the class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headliner.llm.tables import file_bytes, read_corpus, small_batches, tokenizer_file
from headliner.llm.word_cache import process_cache, text_encoder
from headliner.operators.ordering import ranked
from headliner.session import checkpoint_dir

SEQUENCE_TOKENS = 2048
UNIT = 8  # pieces of 16 units or more count as the next multiple of a unit, shorter ones as they are
GAP = 1e-4  # the program ends when this close to its bound


def _priciest_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> np.ndarray:
    """How many pieces of each class fill ``room`` units at the highest total price."""
    by_size = np.zeros(room + 1)
    by_size[sizes] = prices
    best, choice = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for c in range(1, room + 1):
        values = by_size[:c + 1] + best[c::-1]  # size 0 leaves a unit empty
        values[0] = best[c - 1]
        choice[c] = values.argmax()
        best[c] = values[choice[c]]
    counts, c = np.zeros(room + 1, np.int64), room
    while c > 0:
        counts[choice[c]] += choice[c] > 0
        c -= max(1, choice[c])
    return counts[sizes]


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan elimination; a few hundred rows need no threaded library, which may stall beside a busy JVM."""
    n = len(matrix)
    both = np.hstack([matrix.astype(float), np.eye(n)])
    for i in range(n):
        pivot = i + int(np.abs(both[i:, i]).argmax())
        both[[i, pivot]] = both[[pivot, i]]
        both[i] /= both[i, i]
        factors = both[:, i].copy()
        factors[i] = 0
        rows = np.flatnonzero(factors)
        both[rows] -= factors[rows, None] * both[i]
    return both[:, n:]


def _largest_first(left: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Fill sequences with the largest pieces that fit; each pattern uses up at least one size of ``left``."""
    plans = []
    while any(left.values()):
        counts, free = {}, room
        for s in sorted(left, reverse=True):
            if n := min(left[s], free // s):
                counts[s] = n
                free -= n * s
        times = min(left[s] // n for s, n in counts.items())
        plans.append((counts, times))
        for s, n in counts.items():
            left[s] -= n * times
    return plans


def _start(demand: dict[int, int], room: int) -> tuple[np.ndarray, np.ndarray]:
    """A first basis, one pattern per size, and the use of each, from fractional largest-first filling."""
    left, sizes = {s: float(n) for s, n in demand.items()}, list(demand)
    columns, used = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes))
    while open_sizes := [s for s in reversed(sizes) if left[s] > 0]:
        counts, free = {}, room
        for s in open_sizes:
            if n := free // s:
                counts[s] = n
                free -= n * s
        last = min(counts, key=lambda s: left[s] / counts[s])
        times, at = left[last] / counts[last], sizes.index(last)
        columns[[sizes.index(s) for s in counts], at] = list(counts.values())
        used[at] = times
        for s, n in counts.items():
            left[s] = max(0.0, left[s] - n * times)
        left[last] = 0.0
    idle = np.flatnonzero(columns.diagonal() == 0)  # sizes that ended together with another
    columns[idle, idle] = 1
    return columns, used


def cutting_patterns(demand: dict[int, int], room: int, rounds: int = 1) -> list[tuple[dict[int, int], int]]:
    """Patterns and how often to use each, so that every piece has one place.

    ``demand`` maps a size of 1 to ``room`` to its number of pieces.  At most
    ``rounds`` patterns per size are priced.  The linear program's solution is
    rounded down, and what is left over, a few pieces for each class, goes
    largest first into sequences with room.
    """
    left = {s: n for s, n in sorted(demand.items()) if n > 0}
    if not left:
        return []
    sizes, need = np.array(list(left)), np.array(list(left.values()), float)
    columns, used = _start(left, room)
    inverse = _inverse(columns)
    for step in range(1, rounds * len(sizes) + 1):
        prices = inverse.sum(axis=0)
        pattern = _priciest_pattern(sizes, np.maximum(prices, 0), room)
        if float(prices @ pattern) <= 1 + GAP:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        used = used - ratios[out] * change
        used[out] = ratios[out]
        columns[:, out] = pattern
        if step % 50:
            row = inverse[out] / change[out]
            inverse = inverse - np.outer(change, row)
            inverse[out] = row
        else:  # afresh, before rounding errors build up
            inverse = _inverse(columns)
            used = np.maximum(inverse @ need, 0)
    plans = []
    for pattern, times in zip(columns.T.astype(int), np.floor(used + 1e-9).astype(int)):
        counts = {int(s): int(n) for s, n in zip(sizes, pattern) if n}
        times = min([int(times), *(left[s] // n for s, n in counts.items())])
        if times > 0:
            plans.append((counts, times))
            for s, n in counts.items():
                left[s] -= n * times
    return plans + _largest_first(left, room)


def _places(plans: list[tuple[dict[int, int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each class, runs of ranks: first rank, pieces in a sequence, first sequence."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    first = 0
    for counts, times in plans:
        for size, n in counts.items():
            runs.setdefault(size, []).append((taken.get(size, 0), n, first))
            taken[size] = taken.get(size, 0) + n * times
        first += times
    return {size: tuple(np.array(x, np.int64) for x in zip(*own)) for size, own in runs.items()}


def pack_pieces(pieces: DataFrame, order: list[str], length_col: str = "length",
                sequence_tokens: int = SEQUENCE_TOKENS, unit: int = UNIT) -> DataFrame:
    """Give each piece (1 to ``sequence_tokens`` tokens) a sequence_id and an offset there.

    ``order`` names the columns that rank pieces of a class.  Offsets in a
    sequence leave no gap, and an empty table gives an empty one.
    """
    length = F.col(length_col)
    size = F.when(length < 16 * unit, length).otherwise(
        F.least(F.ceil(length / unit) * unit, F.lit(sequence_tokens))).cast("int")
    placed = ranked(pieces.withColumn("_size", size), ["_size"], order, "_rank")
    demand = {r["_size"]: r["n"] for r in placed.groupBy("_size").agg(F.count("*").alias("n")).collect()}
    places = _places(cutting_patterns(demand, sequence_tokens))  # a few runs for each class

    @F.pandas_udf("long")
    def sequence(sizes: pd.Series, ranks: pd.Series) -> pd.Series:
        out = np.empty(len(sizes), np.int64)
        for size, rows in sizes.groupby(sizes.to_numpy()).indices.items():
            starts, each, first = places[size]
            rank = ranks.to_numpy()[rows] - 1
            run = np.searchsorted(starts, rank, side="right") - 1
            out[rows] = first[run] + (rank - starts[run]) // each[run]
        return pd.Series(out)

    within = Window.partitionBy("sequence_id").orderBy(F.desc(length_col), *order).rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", sequence("_size", "_rank")).withColumn(
        "offset", F.coalesce(F.sum(length_col).over(within), F.lit(0)).cast("long")).drop("_size", "_rank")


PIECE_FIELDS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenize every whole text, cut it into pieces and pack these into sequences with little padding.

    ``end_id`` follows each document.  A document longer than a sequence
    fills whole sequences first, and its rest is packed with other pieces.  A
    null text counts as empty and leaves only the end id; repeated rows are
    packed each; other columns are ignored.  Returns one row per piece: doc_id,
    start, length, ids_crc32, doc_tokens, sequence_id, offset and, with
    ``keep_ids``, ids (little-endian 32-bit).
    """
    checkpoint_dir(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(file_bytes(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = process_cache(text_encoder, vocabulary.value)
        for batch in small_batches(batches):
            found = []
            for doc_id, ids in zip(batch.column("id").to_pylist(), cache.ids(batch.column("text").to_pylist())):
                ids += end
                for at in range(0, len(ids), 4 * sequence_tokens):
                    own = ids[at:at + 4 * sequence_tokens]
                    found.append((doc_id, at // 4, len(own) // 4, zlib.crc32(own), len(ids) // 4,
                                  *([own] if keep_ids else [])))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if keep_ids else [])]
            yield pa.RecordBatch.from_pydict({
                n: pa.array([r[i] for r in found], pa.binary() if n == "ids" else pa.int64()) for i, n in enumerate(names)})

    pieces = rows.mapInArrow(cut, PIECE_FIELDS + (", ids binary" if keep_ids else "")).checkpoint()
    return pack_pieces(pieces, ["doc_id", "start", "ids_crc32"], sequence_tokens=sequence_tokens)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, each document ended by id 1."""
    return pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
