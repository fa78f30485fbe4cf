"""How far the sources of each language differ from each other, and by which terms.

Every source is a row of term counts.  To compare each source with all others,
a source adds up its terms' contributions in one array with a place for every
other source, going from each of its terms to the sources that share it.  Terms
that one or both sides lack are settled by sums over counts, not term by term,
so no pair of counts ever becomes a row.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headliner.llm.tables import read_corpus, small_side, written

# Bytes outside A-Z, a-z and those above ASCII end a term; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
HELD_TERMS = 300_000  # counts that a task holds before it hands them on
BLOCK_COUNTS = 1_000_000  # term counts that one task compares
STEP = 1 << 20  # pairs of counts looked at in one step
SCALE = 10**9  # shares are whole numbers of this size


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, for each language and source of a task's rows."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in counts.items():
            terms = list(times)
            for at in range(0, len(terms), 100_000):
                part = terms[at:at + 100_000]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(part), pa.string()), "source": pa.array([source] * len(part), pa.string()),
                    "term": pa.array([t.decode("utf-8") for t in part], pa.string()),
                    "n": pa.array([times[t] for t in part], pa.int64()),
                    "docs": pa.array([docs[t] for t in part], pa.int64())})
        counts.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            times, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            terms = text.as_py().translate(TERM_BYTES).split()
            times.update(terms)
            docs.update(set(terms))
            if sum(len(held) for held, _ in counts.values()) > HELD_TERMS:
                yield from handed_on()
    yield from handed_on()


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare_sources(key: tuple, sources: pa.Table, counts: pa.Table) -> pa.Table:
    """Gaps between all sources of a language, summed over the terms of one block."""
    lang, names = key[0].as_py(), sources["source"].combine_chunks()
    base = sources["base"].to_numpy()  # share of a term that the source lacks
    n = len(names)
    total = np.zeros((0, n), np.int64)
    if counts.num_rows:
        counts = counts.sort_by("term")
        term = counts["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        owner = pa.compute.index_in(counts["source"], value_set=names).to_numpy()
        share = counts["share"].to_numpy()
        first = np.searchsorted(term, np.arange(term[-1] + 2))  # where each term's sources begin
        by_owner = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[by_owner], np.arange(n + 1))
        levels = [np.unique(share[by_owner[a:b]], return_counts=True) for a, b in zip(bounds, bounds[1:])]
        level_owner = np.repeat(np.arange(n), [len(v) for v, _ in levels])
        level_share, level_terms = (np.concatenate([x[i] for x in levels]) for i in (0, 1))
        rows = []
        for g in range(n):
            # as if no term were shared: terms of neither side, of this one only, of the other only
            gaps = (len(first) - 1) * _gap(base[g], base)
            for value, terms in zip(*levels[g]):
                gaps += terms * (_gap(value, base) - _gap(base[g], base))
            np.add.at(gaps, level_owner, level_terms * (_gap(base[g], level_share) - _gap(base[g], base[level_owner])))
            # then put right what is shared
            own = by_owner[bounds[g]:bounds[g + 1]]
            sizes = first[term[own] + 1] - first[term[own]]
            steps = np.searchsorted(np.cumsum(sizes), np.arange(0, int(sizes.sum()) + STEP, STEP))
            for a, b in zip(steps, [*steps[1:], len(own)]):
                if a < b:
                    size = sizes[a:b]
                    at = np.repeat(first[term[own[a:b]]] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    mine, peer, theirs = np.repeat(share[own[a:b]], size), owner[at], share[at]
                    np.add.at(gaps, peer, _gap(mine, theirs) - _gap(mine, base[peer]) - _gap(base[g], theirs)
                              + _gap(base[g], base[peer]))
            rows.append(gaps)
        total = np.array(rows)
    else:
        total = np.zeros((n, n), np.int64)
    one, other = np.nonzero(~np.eye(n, dtype=bool))
    return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": pa.array(total[one, other], pa.int64())})


def _share(n: Column | str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)), in decimals, as products may exceed 64 bits."""
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (wide(n) + 1).cast("decimal(20,0)"),
                           (wide(total) + wide(terms)).cast("decimal(20,0)")) + 1


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Gaps between the sources of each language, and the terms that each source favours.

    A language keeps the terms that occur in ``least_docs`` of its documents.
    Smoothed shares of these terms, as whole numbers, are compared by
    (p - q)^2 / q, rounded down.  Part ``pair`` has the sum over all terms for
    every other source of the language; part ``term`` has the terms more frequent
    in the source than in the language, up to rank ``top_terms``.  Null texts,
    languages and sources count as empty; repeated rows each count; other columns
    are ignored; a language with one source has no pairs.  Returns lang, source,
    part, item, value and rank (from 1; ties in the order of the item's bytes).
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    counted = rows.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    of_term = Window.partitionBy("lang", "term")
    kept = written(counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .select("lang", "term", "source", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("d"),
                F.row_number().over(of_term.orderBy("source")).alias("place")).where(F.col("d") >= least_docs).drop("d"))

    langs = kept.groupBy("lang").agg(F.sum(F.when(F.col("place") == 1, 1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = written(rows.select("lang", "source").distinct().join(langs, "lang", "left").join(
        totals, ["lang", "source"], "left").na.fill(0))
    sources = small_side(sources)
    shares = written(kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "terms").alias("share"),
        _share("lang_n", "lang_total", "terms").alias("lang_share")))

    blocks = max(1, math.ceil(shares.count() / BLOCK_COUNTS))
    base = F.when(F.col("terms") > 0, _share("none", "total", "terms")).otherwise(1)
    every = sources.withColumn("none", F.lit(0)).select(
        "lang", "source", base.alias("base"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    placed = shares.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    pairs = (every.groupBy("lang", "block").cogroup(placed.groupBy("lang", "block"))
             .applyInArrow(compare_sources, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    p, q = F.col("share"), F.col("lang_share")
    terms = (shares.where(p > q).select("lang", "source", F.col("term").alias("item"),
                                        F.call_function("div", (p - q) * (p - q), q).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))
    part = lambda df, name: df.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(pairs.withColumn("rank", F.row_number().over(by_value)), "pair").unionByName(part(terms, "term"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between all sources of each language of the documents, and each source's 200 most telling terms."""
    return source_divergence(read_corpus(spark, data_dir, "documents"))


# The same result in DuckDB, over a view named ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY ALL),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (
    SELECT lang, source, coalesce(any_value(t.total), 0) AS total FROM (SELECT DISTINCT lang, source FROM docs)
    LEFT JOIN (SELECT lang, source, sum(n)::HUGEINT AS total FROM counts GROUP BY ALL) t USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT lang, source, term, coalesce(c.n, 0) AS n, 1 + 1000000000 * (coalesce(c.n, 0) + 1) // (s.total + v) AS p,
           1 + 1000000000 * (k.n + 1) // (l.total + v) AS q
    FROM sources s JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), gaps AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank
FROM gaps QUALIFY part = 'pair' OR rank <= 200
"""
