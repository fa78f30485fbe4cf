"""Balanced label propagation: linked documents gather in one shard, and shards stay even.

Links are memberships: documents that share a group are linked with each
other.  In every round a group names the shard with room that holds most of
its members, and members elsewhere move there as far as that shard's quota
allows.  Documents without links then fill all shards to the same size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headliner.llm.tables import read_corpus, written
from headliner.operators.ordering import ranked
from headliner.session import checkpoint_dir

ROUNDS = 6
QUOTA_CELLS = 1024  # movers to a shard are admitted by cells, so that groups stay whole
SPARE = 0.98  # linked documents take no more than this share of a shard


def _share(*cols: str) -> Column:
    """A fixed pseudo-random number from 0 to 1 for the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 20)) / (1 << 20)


def propagate(links: DataFrame, capacity: float, n_shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Shards of linked rows: (row, shard), with at most about ``capacity`` rows in each.

    ``links`` holds (row, group); groups of one row are allowed but pull nobody.
    """
    labels = written(links.select("row").distinct().withColumn(
        "shard", F.pmod(F.xxhash64("row"), F.lit(n_shards)).cast("int")))
    for _ in range(rounds):
        loads = {r["shard"]: r["count"] for r in labels.groupBy("shard").count().collect()}
        room = F.array(*[F.lit(max(0.0, capacity - loads.get(s, 0))) for s in range(n_shards)])
        held = links.join(labels, "row").groupBy("group", "shard").agg(F.count("*").alias("n"))
        named = held.where(room[F.col("shard")] > 0).groupBy("group").agg(
            F.max(F.struct("n", _share("group", "shard").alias("tie"), "shard")).alias("best"))
        pulls = held.join(named, "group").where(
            (F.col("best.shard") != F.col("shard"))
            & (F.struct("n", _share("group", "shard").alias("tie")) < F.struct("best.n", "best.tie")))
        pulls = pulls.select("group", "shard", F.col("best.shard").alias("to"), (F.col("best.n") - F.col("n")).alias("gain"))
        movers = (links.join(labels, "row").join(pulls, ["group", "shard"]).groupBy("row").agg(
            F.max(F.struct("gain", "group", "to")).alias("pull"))
            .select("row", "pull.to", F.pmod(F.xxhash64("pull.group"), F.lit(QUOTA_CELLS)).alias("cell")))
        before = Window.partitionBy("to").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        quotas = movers.groupBy("to", "cell").agg(F.count("*").alias("asked")).select(
            "to", "cell", ((room[F.col("to")] - F.coalesce(F.sum("asked").over(before), F.lit(0))) / F.col("asked"))
            .alias("admitted"))
        moved = written(movers.join(quotas.where("admitted > 0"), ["to", "cell"]).where(
            _share("row", "to") < F.col("admitted")).select("row", "to"))
        if moved.isEmpty():
            break
        labels = written(labels.join(moved, "row", "left").select("row", F.coalesce("to", "shard").alias("shard")))
    return labels


def balanced_shards(rows: DataFrame, links: DataFrame, n_shards: int = 16, rounds: int = ROUNDS) -> DataFrame:
    """Deal rows into shards whose row counts differ by one at most, keeping linked rows together.

    ``rows`` has a unique column ``row`` and whatever else is to be kept;
    ``links`` holds (row, group).  A group larger than a shard is spread over
    as few shards as have room.  Adds shard and slot, the place in the shard
    from 0 without gaps.  An empty table gives an empty one.
    """
    checkpoint_dir(rows.sparkSession)
    total = rows.count()
    targets = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    target = lambda shard: F.array(*map(F.lit, targets))[shard]
    labels = propagate(links, SPARE * total / n_shards, n_shards, rounds)
    first_group = links.groupBy("row").agg(F.min("group").alias("group"))
    placed = ranked(labels.join(first_group, "row"), ["shard"], ["group", "row"], "_place").select(
        "row", "shard", (F.col("_place") - 1).alias("slot"))
    settled = placed.where(F.col("slot") < target(F.col("shard")))
    taken = {r["shard"]: r["count"] for r in settled.groupBy("shard").count().collect()}
    free = [targets[s] - taken.get(s, 0) for s in range(n_shards)]
    starts = [sum(free[:s]) for s in range(n_shards)]
    loose = rows.select("row").join(settled, "row", "left_anti")
    place = F.col("_place") - 1
    fits = F.array(*[F.struct(F.lit(a).cast("long").alias("start"), F.lit(s).alias("shard"),
                              F.lit(taken.get(s, 0)).cast("long").alias("taken"))
                     for s, (a, n) in enumerate(zip(starts, free)) if n] or [F.struct(
                         F.lit(0).cast("long").alias("start"), F.lit(0).alias("shard"), F.lit(0).cast("long").alias("taken"))])
    filling = ranked(loose, [], ["row"], "_place").withColumn(
        "into", F.element_at(F.filter(fits, lambda f: f["start"] <= place), -1)).select(
        "row", F.col("into.shard").alias("shard"), (F.col("into.taken") + place - F.col("into.start")).alias("slot"))
    return rows.join(settled.unionByName(filling), "row")


def shard_documents(docs: DataFrame, n_shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard a corpus by row counts, with documents of equal text as linked.

    A null text counts as empty, and empty texts are equal texts.  Repeated
    rows are dealt each; other columns are ignored.  Returns doc_id, size (the
    text's bytes plus one), text_crc32, law (``rows``), shard, slot and
    grown_shard, which this law leaves null.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.md5(F.encode(text, "UTF-8")).alias("group"))
    rows = rows.checkpoint().withColumn("row", F.monotonically_increasing_id())
    groups = rows.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group")
    links = rows.select("row", "group").join(groups, "group").select("row", "group").checkpoint()
    return balanced_shards(rows.drop("group"), links, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen even shards, copies side by side."""
    return shard_documents(read_corpus(spark, data_dir, "documents"))
