"""Exact Jaccard join of documents on word n-grams, with trees of signatures.

Each document is a set of hashed n-grams.  Two documents that overlap enough
share several of their first n-grams in any common order, so documents without
such company drop out early.  The others fall into families that share first
n-grams.  A family's documents, similar ones side by side, are the leaves of a
tree whose nodes hold the OR of their token bitmaps and their range of sizes.
Going down two trees at once, pairs of nodes that cannot overlap enough are
dropped; what remains is compared exactly, one pair of leaves per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.components import connected_components
from headliner.llm.tables import read_corpus, small_batches, small_side, written
from headliner.operators.ordering import ranked
from headliner.session import checkpoint_dir

SLOT_BITS = 18  # counters that find n-grams shared by very many documents
EXTRA = 0.06  # further n-grams, as a share of the set, that a pair must have in common among its first
BITMAP_WORDS = 32  # 64-bit words in a node's bitmap
LEAF_DOCUMENTS = 768
FAN = 8  # nodes under one node
COLUMNS = 4096  # n-grams compared at once


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; A-Z count as a-z, and a shorter text is one n-gram."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    grams = hashes[:max(1, len(words) - n + 1)].copy()
    for i in range(1, min(n, len(words))):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(grams ^ (grams >> np.uint64(29)))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_counts(n: int):
    """Per task, how many n-grams fall to each counter."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(total, _slots(ngram_set(text.as_py(), n)), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(found), "n": pa.array(total[found])})

    return count


def _first_grams(n: int, percent: int, crowded):
    """Per document: set size, a fingerprint of the set, and its first n-grams, uncrowded ones before others."""

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, marks_a, marks_b, keys = [], [], [], []
            for text in batch.column("text"):
                grams = ngram_set(text.as_py(), n)
                sizes.append(len(grams))
                content = grams.tobytes()
                marks_a.append(xxhash.xxh3_64_intdigest(content) >> 1)
                marks_b.append(xxhash.xxh3_64_intdigest(content, seed=1) >> 1)
                length = len(grams) - -(-percent * len(grams) // 100) + math.ceil(EXTRA * len(grams))
                order = np.argsort(crowded.value[_slots(grams)], kind="stable")[:length]
                keys.append((grams[order] >> np.uint64(16)).astype(np.int64))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "size": pa.array(sizes, pa.int64()), "mark_a": pa.array(marks_a, pa.int64()),
                "mark_b": pa.array(marks_b, pa.int64()), "keys": pa.array(keys, pa.list_(pa.int64()))})

    return first


def _shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each document's keys that others have, from one range of rows sorted by key.

    The range's first and last key may go on in the next range, so they count as
    shared.  So a very common key can be spread over many tasks.
    """

    def counted(ids: np.ndarray) -> pa.RecordBatch:
        found, n = np.unique(ids, return_counts=True)
        return pa.RecordBatch.from_pydict({"id": pa.array(found, pa.int64()), "n": pa.array(n, pa.int64())})

    held_id, held_key, like_last = None, None, True  # the last row so far, and whether it is known to be shared
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
        if held_id is not None:
            ids, keys = np.append(held_id, ids), np.append(held_key, keys)
        same = keys[1:] == keys[:-1]
        shared = np.append(like_last, same) | np.append(same, False)
        yield counted(ids[:-1][shared[:-1]])
        held_id, held_key, like_last = ids[-1], keys[-1], bool(shared[-1])
    if held_id is not None:
        yield counted(np.array([held_id]))


def _sets(n: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [ngram_set(t.as_py(), n) for t in batch.column("text")]
            maps = []
            for grams in found:
                bits = np.zeros(64 * BITMAP_WORDS, np.uint8)
                bits[(grams & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64)] = 1
                maps.append(np.packbits(bits).view(np.int64))
            distinct = [int(np.bitwise_count(m.view(np.uint64)).sum()) for m in maps]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "size": pa.array([len(g) for g in found], pa.int64()),
                "slack": pa.array([len(g) - d for g, d in zip(found, distinct)], pa.int64()),
                "bitmap": pa.array(maps, pa.list_(pa.int64())),
                "grams": pa.array([g.view(np.int64) for g in found], pa.list_(pa.int64()))})

    return sets


def _incidence(grams: pa.ChunkedArray, columns: np.ndarray) -> np.ndarray:
    """Which set holds which of the n-grams ``columns``, as zeros and ones."""
    lists = grams.combine_chunks()
    values, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    at = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
    hit = columns[at] == values
    out = np.zeros((len(lists), len(columns)), np.float32)
    out[np.repeat(np.arange(len(lists)), sizes)[hit], at[hit]] = 1
    return out


def _compare(percent: int):
    """Exact comparison of two leaves; of all links found, enough remain to connect what they connect."""

    def links(left: pa.Table, right: pa.Table) -> pa.Table:
        found = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        if not left.num_rows or not right.num_rows:
            return found
        distinct = [np.unique(t["grams"].combine_chunks().flatten().to_numpy()) for t in (left, right)]
        shared = np.intersect1d(*distinct, assume_unique=True)
        common = np.zeros((left.num_rows, right.num_rows), np.float32)
        for at in range(0, len(shared), COLUMNS):
            part = shared[at:at + COLUMNS]
            common += _incidence(left["grams"], part) @ _incidence(right["grams"], part).T
        size_a, size_b = left["size"].to_numpy()[:, None], right["size"].to_numpy()[None, :]
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (size_a + size_b - common)
        ids_a, ids_b = left["id"].to_numpy(), right["id"].to_numpy()
        most = np.iinfo(np.int64).max
        root_a, root_b = ids_a.copy(), ids_b.copy()
        while True:  # the smallest id that each document reaches through links
            new_b = np.minimum(root_b, np.where(linked, root_a[:, None], most).min(axis=0))
            new_a = np.minimum(root_a, np.where(linked, new_b[None, :], most).min(axis=1))
            if (new_a == root_a).all() and (new_b == root_b).all():
                break
            root_a, root_b = new_a, new_b
        a, b = np.concatenate([ids_a, ids_b]), np.concatenate([root_a, root_b])
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return links


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """Groups outside of which no document has a link: (id, family, near), with ``near`` alike for similar ones.

    Most of a linked document's n-grams must occur in other documents too.  In
    the order from rare to common, two linked documents share one of their
    first n-grams, so families join those that do.
    """
    grams = sets.select("id", F.explode("grams").alias("gram"))
    known = grams.groupBy("gram").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).where(
        "low < high").select("gram", "low", "n")
    shared = grams.join(known, "gram")
    counted = shared.groupBy("id").agg(F.count("*").alias("common"), F.array_sort(
        F.collect_list(F.struct("n", "gram", "low"))).alias("by_n")).join(sets.select("id", "size"), "id")
    least = F.ceil(F.col("size") * percent / 100)
    linked = counted.where(F.col("common") >= least).select(
        "id", F.slice("by_n", 1, (F.col("common") - least + 1).cast("int")).alias("first"))
    edges = linked.select("id", F.array_distinct(F.transform("first", lambda x: x["low"])).alias("lows")).checkpoint()
    families = connected_components(edges.select(F.col("id").alias("a"), F.explode("lows").alias("b")))
    return edges.join(families, edges["id"] == families["node"]).select(
        "id", F.col("component").alias("family"), F.array_min("lows").alias("near"))


def _may_overlap(percent: int) -> Column:
    """Whether two nodes, x and y, may hold a linked pair, by their sizes and the bits they share."""
    t = percent / 100
    shared = F.aggregate(F.zip_with("x.bitmap", "y.bitmap", lambda a, b: F.bit_count(a.bitwiseAND(b))), F.lit(0), lambda n, b: n + b)
    most = F.least(F.least("x.slack", "y.slack") + shared, "x.largest", "y.largest")
    least = t / (1 + t) * (F.col("x.smallest") + F.col("y.smallest"))
    return ((F.col("x.largest") >= t * F.col("y.smallest")) & (F.col("y.largest") >= t * F.col("x.smallest"))
            & (most + 1e-6 >= least))


def _leaf_pairs(leaves: DataFrame, percent: int) -> DataFrame:
    """Pairs of leaves that may hold links: both trees of a family are descended together from the root."""

    def nodes(level: int) -> DataFrame:
        words = [F.bit_or(F.col("bitmap")[i]).alias(f"w{i}") for i in range(BITMAP_WORDS)]
        return leaves.groupBy("family", F.floor(F.col("leaf") / FAN**level).alias("node")).agg(
            F.min("smallest").alias("smallest"), F.max("largest").alias("largest"), F.max("slack").alias("slack"),
            *words).select("family", "node", "smallest", "largest", "slack",
                           F.array(*[f"w{i}" for i in range(BITMAP_WORDS)]).alias("bitmap"))

    top = leaves.agg(F.max("leaf")).first()[0] or 0
    level = max(0, math.ceil(math.log(top + 1, FAN) - 1e-9))
    pairs = leaves.select("family", F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("q")).distinct()
    while True:
        at = nodes(level).checkpoint()
        kept = (pairs.join(at.select("family", F.col("node").alias("p"), F.struct(*at.columns).alias("x")), ["family", "p"])
                .join(at.select("family", F.col("node").alias("q"), F.struct(*at.columns).alias("y")), ["family", "q"])
                .where(_may_overlap(percent)).select("family", "p", "q"))
        if level == 0:
            return kept
        below = lambda c: F.explode(F.transform(F.sequence(F.lit(0), F.lit(FAN - 1)), lambda i: F.col(c) * FAN + i))
        pairs = kept.withColumn("p", below("p")).withColumn("q", below("q")).where("p <= q").checkpoint()
        level -= 1


def _numbered(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """The documents, and the column of whole numbers that tells their rows apart.

    That is the id column if no id is null or repeated; otherwise the rows are
    written with numbers of their own in a further column.
    """
    if docs.schema[id_col].dataType.simpleString() in ("bigint", "int", "smallint", "tinyint") and docs.groupBy(
            id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty():
        return docs, id_col
    name = next(c for c in ("_row" + "_" * i for i in range(len(docs.columns) + 1)) if c not in docs.columns)
    return written(docs.withColumn(name, F.monotonically_increasing_id())), name


def jaccard_classes(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``percent`` or more on word ``n``-grams.

    A text of fewer words is one n-gram; a null text or one without words is
    linked with nothing.  Documents with equal sets are compared once.  Rows that
    share an id are documents of their own, also without an id; other columns
    are ignored.  Returns one row per input row: doc_id, n_shingles and
    component_id, the smallest id reachable by links (null if none has an id).
    """
    rows, row = _numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id")
    classes = _row_classes(rows.select(F.col(row).cast("long").alias("id"), "text"), n, percent)
    if row == "id":
        return classes
    named = written(classes.join(rows.select(F.col(row).alias("doc_id"), F.col("id").alias("own")), "doc_id"))
    least = named.groupBy("component_id").agg(F.min("own").alias("least"))
    return named.join(least, "component_id").select(
        F.col("own").alias("doc_id"), "n_shingles", F.col("least").alias("component_id"))


def _row_classes(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Classes of (id, text) rows whose ids are unique: doc_id, n_shingles, component_id."""
    spark = rows.sparkSession
    checkpoint_dir(spark)
    crowded = np.zeros(1 << SLOT_BITS, np.float32)
    counted = rows.select("text").mapInArrow(_slot_counts(n), "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    crowded[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    usual = crowded.mean() + 5 * math.sqrt(crowded.mean()) + 5  # more comes from n-grams of very many documents
    crowded[crowded < usual] = 0
    first = rows.mapInArrow(_first_grams(n, percent, spark.sparkContext.broadcast(crowded)),
                            "id long, size long, mark_a long, mark_b long, keys array<long>").checkpoint()
    marks = ["size", "mark_a", "mark_b"]
    sets = first.where("size > 0").groupBy(*marks).agg(F.min("id").alias("set_id"))

    # documents that share enough of their first n-grams with others
    copies = first.where("size > 0").select("id", *marks).join(sets, marks).where("id <> set_id").select("id").distinct()
    own = first.join(small_side(copies.checkpoint()), "id", "left_anti")
    keys = own.select("id", F.explode("keys").alias("key"))
    needed = F.greatest(F.lit(1), F.floor(EXTRA * percent / 100 * F.col("size")))
    company = (keys.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
               .mapInArrow(_shared_keys, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
               .join(first.select("id", "size"), "id").where(F.col("n") >= needed).select("id").distinct().checkpoint())
    texts = rows.join(small_side(company), "id").mapInArrow(
        _sets(n), "id long, size long, slack long, bitmap array<long>, grams array<long>").checkpoint()

    families = _families(texts, percent)
    placed = ranked(families, ["family"], ["near", "id"], "place")
    placed = placed.select("id", "family", F.floor((F.col("place") - 1) / LEAF_DOCUMENTS).alias("leaf"))
    leaves = texts.join(small_side(placed.checkpoint()), "id").checkpoint()
    summary = leaves.groupBy("family", "leaf").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest"), F.max("slack").alias("slack"),
        *[F.bit_or(F.col("bitmap")[i]).alias(f"w{i}") for i in range(BITMAP_WORDS)]).select(
        "family", "leaf", "smallest", "largest", "slack", F.array(*[f"w{i}" for i in range(BITMAP_WORDS)]).alias("bitmap"))
    pairs = _leaf_pairs(summary.checkpoint(), percent).checkpoint()
    side = lambda c: leaves.select("id", "size", "grams", "family", F.col("leaf").alias(c)).join(pairs, ["family", c]).toDF(
        "family", c, "id", "size", "grams", "q" if c == "p" else "p").groupBy("family", "p", "q")
    links = side("p").cogroup(side("q")).applyInArrow(_compare(percent), "a long, b long")
    classes = connected_components(links).select(F.col("node").alias("set_id"), "component")
    return (first.select("id", *marks).join(sets, marks, "left").join(classes, "set_id", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "set_id", "id").alias("component_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 85% of their four-word n-grams."""
    return jaccard_classes(read_corpus(spark, data_dir, "documents"), n=4, percent=85)


def keep_one_of_each_class(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One document of each class, with all its columns: that of the smallest id.

    If ids are null or repeated, each row counts by itself, and the first row of each class stays.
    """
    rows, row = _numbered(docs, id_col)
    classes = _row_classes(rows.select(F.col(row).cast("long").alias("id"), F.col(text_col).alias("text")), n, percent)
    copies = written(classes.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")))
    kept = rows.join(small_side(copies), rows[row] == F.col("_copy"), "left_anti")
    return kept if row == id_col else kept.drop(row)
