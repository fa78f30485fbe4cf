"""BM25 indexing, query forming, scoring, catalog top-K and candidate reranking.

The index is three tables: postings ``(term, article_id, tf, doc_len)``,
terms ``(term, df, idf)`` and a one-row corpus ``(n_docs, avgdl, mean_raw)``.
Catalog top-K and all-pairs scores come from a scorer that lets the articles
pass parts of the queries (:func:`block_scores`);
candidate reranking joins each shown candidate to its term weights.  The
driver only ever receives scalars and the K smallest article ids.

Queries are keyed by their recent-click list (``qkey``, numbered ``qid``), so
impressions that share a query (the same user in one folder, most often) are
scored once.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.functions.arrays import empty_strings, recent
from headliner.functions.frames import attach_row
from headliner.functions.text import lower_tokens
from headliner.operators.catalog_pass import ARTICLE_PART, QUERY_PART, score_catalog, scored_pairs, top_lists
from headliner.operators.ordering import ranked as number_rows
from headliner.session import checkpoint_dir

K1 = 1.5
B = 0.75
EPSILON = 0.25
QUERY_CLICKS = 5
TOP_K = 200
# Scores are compared after rounding, so that sums taken in different
# orders rank the same way.
SCORE_DECIMALS = 9


@dataclass
class LexicalIndex:
    postings: DataFrame   # term, article_id, tf, doc_len
    terms: DataFrame      # term, df, idf
    corpus: DataFrame     # n_docs, avgdl, mean_raw (one row)
    k1: float = K1
    b: float = B

    def table(self) -> DataFrame:
        """Postings with their document frequency, floored IDF and corpus statistics."""
        c = self.corpus.select("n_docs", "avgdl")
        return (attach_row(self.postings.join(self.terms, "term"), c)
                .select("term", "article_id", "tf", "doc_len", "df", "idf", "n_docs", "avgdl"))

    def weights(self) -> DataFrame:
        """Per-posting BM25 weight ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avgdl))``."""
        k1, b = F.lit(float(self.k1)), F.lit(float(self.b))
        tf = F.col("tf").cast("double")
        norm = k1 * (F.lit(1.0) - b + b * F.col("doc_len") / F.col("avgdl"))
        w = F.col("idf") * tf * (k1 + F.lit(1.0)) / (tf + norm)
        c = self.corpus.select("avgdl")
        return (attach_row(self.postings.join(self.terms.select("term", "idf"), "term"), c)
                .select("term", "article_id", w.alias("weight")))


def bm25_index(texts: DataFrame, epsilon: float = EPSILON, k1: float = K1, b: float = B,
               materialize=None) -> LexicalIndex:
    """Build the index of ``(article_id, text)`` rows; empty texts count in N and avgdl.

    Document lengths are taken from the token array before exploding, so only
    the (article, term) counts and the term counts need a shuffle, both with
    map-side combining.  ``materialize(df, name)``, when given, writes each
    table and returns it read back, so later tables start from stored data.
    """
    keep = materialize or (lambda df, _name: df)
    docs = texts.select("article_id", lower_tokens(F.col("text")).alias("tokens"))
    docs = docs.select("article_id", "tokens", F.size("tokens").cast("int").alias("doc_len"))
    postings = keep(docs.select("article_id", "doc_len", F.explode("tokens").alias("term"))
                    .groupBy("term", "article_id", "doc_len").agg(F.count("*").cast("int").alias("tf"))
                    .select("term", "article_id", "tf", "doc_len"), "postings")
    stats = keep(docs.agg(F.count("*").cast("bigint").alias("n_docs"),
                          F.coalesce(F.avg("doc_len"), F.lit(0.0)).alias("avgdl")), "stats")
    n_docs = stats.select("n_docs").scalar()
    raw = F.ln(n_docs - F.col("df") + F.lit(0.5)) - F.ln(F.col("df") + F.lit(0.5))
    df_terms = keep(postings.groupBy("term").agg(F.count("*").cast("bigint").alias("df"))
                    .withColumn("raw", raw), "term_counts")
    mean_raw = df_terms.select(F.avg("raw")).scalar()
    terms = keep(df_terms.select("term", "df", F.when(F.col("raw") >= 0, F.col("raw"))
                                 .otherwise(F.lit(float(epsilon)) * mean_raw).alias("idf")), "terms")
    corpus = keep(stats.select("n_docs", "avgdl", mean_raw.alias("mean_raw")), "corpus")
    return LexicalIndex(postings, terms, corpus, k1, b)


def catalog_fingerprint(texts: DataFrame) -> tuple[int, str]:
    """Order-free fingerprint of a catalog's texts: row count and a hash sum."""
    row = texts.agg(F.count("*").alias("n"),
                    F.sum(F.xxhash64("article_id", "text").cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), str(row["h"])


def build_or_load_index(spark: SparkSession, texts: DataFrame, root: str, epsilon: float = EPSILON,
                        k1: float = K1, b: float = B, rebuild: bool = False) -> LexicalIndex:
    """Reuse the index saved under ``root`` for the same catalog and parameters, else build and save it.

    Saved indexes live in a folder named by a hash of the catalog
    fingerprint and the parameters, so an index built from another catalog
    or other parameters is never picked up.
    """
    from headliner.session import current_build, publish
    n, h = catalog_fingerprint(texts)
    params = {"n": n, "hash": h, "epsilon": epsilon, "k1": k1, "b": b, "tokenizer": "lower-unicode-ws"}
    key = hashlib.sha256(json.dumps(params, sort_keys=True).encode()).hexdigest()[:20]
    folder = f"{root.rstrip('/')}/{key}"
    built = None if rebuild else current_build(spark, folder)
    if built is None:
        import uuid
        build = f"{folder}/build-{uuid.uuid4().hex[:12]}"

        def keep(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{build}/{name}")
            return spark.read.parquet(f"{build}/{name}")

        bm25_index(texts, epsilon, k1, b, materialize=keep)
        spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.text(f"{build}/params")
        publish(spark, folder, build)
        built = build
    return LexicalIndex(spark.read.parquet(f"{built}/postings"), spark.read.parquet(f"{built}/terms"),
                        spark.read.parquet(f"{built}/corpus"), k1, b)


# ---------------------------------------------------------------- queries

def with_query_key(impressions: DataFrame, clicks: int = QUERY_CLICKS) -> DataFrame:
    """Add ``qkey``: the last ``clicks`` history entries, which alone define the query."""
    return impressions.withColumn("qkey", recent(F.col("history"), clicks))


def query_ids(keyed: DataFrame) -> DataFrame:
    """Distinct ``qkey`` values with an exact long id ``qid``.

    The ids are assigned once and the table is checkpointed, so recomputing
    a later stage can never renumber them.  Scoring, windows and joins then
    run on the long id instead of the list.
    """
    checkpoint_dir(keyed.sparkSession)
    ids = keyed.select("qkey").distinct().withColumn("qid", F.monotonically_increasing_id())
    return ids.checkpoint(eager=True)


def keyed_queries(impressions: DataFrame, clicks: int = QUERY_CLICKS) -> tuple[DataFrame, DataFrame]:
    """Impressions with ``qkey`` and ``qid``, and the (qid, qkey) table of distinct queries.

    The keyed impressions are checkpointed, so the parsing and filtering
    that produced them runs once however many stages read them.
    """
    checkpoint_dir(impressions.sparkSession)
    imps = with_query_key(impressions, clicks).checkpoint(eager=True)
    ids = query_ids(imps)
    return imps.join(ids, "qkey"), ids


def query_terms(ids: DataFrame, titles: DataFrame) -> DataFrame:
    """Terms and counts of each distinct query: the concatenated title tokens of its clicks.

    An id missing from the catalog still uses its slot and adds no terms.
    """
    slots = ids.select("qid", F.posexplode("qkey").alias("slot", "article_id"))
    toks = (slots.join(titles.select("article_id", "title"), "article_id", "left")
            .select("qid", F.explode(lower_tokens(F.col("title"))).alias("term")))
    return toks.groupBy("qid", "term").agg(F.count("*").cast("int").alias("qtf"))


def bm25_queries(impressions: DataFrame, titles: DataFrame, clicks: int = QUERY_CLICKS) -> DataFrame:
    """One row per impression and distinct query term, with its count."""
    imps, ids = keyed_queries(impressions, clicks)
    terms = query_terms(ids, titles)
    return imps.select("impression_id", "split", "qid").join(terms, "qid").drop("qid")


def query_scores(terms: DataFrame, index: LexicalIndex) -> DataFrame:
    """BM25 score of every (query, article) pair sharing at least one term."""
    return block_scores(terms, index, None)


def bm25_scores(impressions: DataFrame, titles: DataFrame, index: LexicalIndex,
                clicks: int = QUERY_CLICKS) -> DataFrame:
    """Per impression, the score of each article sharing a term with its query.

    Each impression is scored as a query of its own, so that the pairs, whose
    number grows with impressions times articles, need no join or shuffle.
    """
    imps, ids = keyed_queries(impressions, clicks)
    scores = block_scores(query_terms(ids, titles), index, None, keyed=imps.select("qid", F.struct("impression_id", "split").alias("key")))
    return scores.select("key.impression_id", "key.split", "article_id", "score")


# The most frequent terms make up most shared terms; they are scored by one matrix product.
FREQUENT_TERMS = 128


def block_scores(terms: DataFrame, index: LexicalIndex, k: int | None, query_slice: int = QUERY_PART,
                 article_block: int = ARTICLE_PART, catalog: DataFrame | None = None, keyed: DataFrame | None = None) -> DataFrame:
    """(qid, article_id, score) of the pairs sharing a term (k None), or of each query's best k by
    (score rounded to 9 decimals desc, article_id asc)."""
    scores = _search(terms, index, k, query_slice, article_block, catalog, keyed)
    scores = scores if k is None else scored_pairs(scores)
    return scores.withColumnRenamed("key", "qid") if keyed is None else scores


def _search(terms: DataFrame, index: LexicalIndex, k: int | None, query_slice: int = QUERY_PART, article_block: int = ARTICLE_PART,
            catalog: DataFrame | None = None, keyed: DataFrame | None = None) -> DataFrame:
    """What :func:`score_catalog` returns for the queries, keyed by ``qid``.

    Articles of ``catalog`` without a term of any query take part in the best k
    with score 0.  With ``keyed``, rows of (qid, key), each key is scored as a
    query of its own.  ``query_slice`` and
    ``article_block`` limit what one task holds.
    """
    used = terms.select("term").distinct().join(index.terms.select("term", "df", "idf"), "term")
    numbered = number_rows(used, [], [F.col("df").desc(), "term"], "number").select(
        "term", (F.col("number") - 1).cast("int").alias("number"), "idf").checkpoint()
    avgdl, k1, b = index.corpus.select("avgdl").first()[0], float(index.k1), float(index.b)
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("doc_len") / F.lit(avgdl))
    articles = index.postings.join(numbered.select("term", "number"), "term").groupBy("article_id", norm.alias("norm")).agg(
        F.collect_list("number").alias("numbers"), F.collect_list(F.col("tf").cast("double")).alias("weights"))
    if catalog is not None:
        articles = catalog.select("article_id").distinct().join(articles, "article_id", "full")
    weight = F.col("qtf") * F.col("idf") * F.lit(k1 + 1.0)
    queries = terms.join(numbered, "term", "left").groupBy("qid").agg(
        F.collect_list("number").alias("numbers"), F.collect_list(weight).alias("weights"))
    queries = queries.withColumnRenamed("qid", "key") if keyed is None else keyed.join(queries, "qid").drop("qid")
    return score_catalog(queries, articles, int(index.corpus.select("n_docs").first()[0] or 0), _read_queries, _read_articles,
                         _products, k, SCORE_DECIMALS, _share_terms, query_slice, article_block)


@dataclass
class _Entries:
    """Term lists of some rows: frequent terms as a matrix, the others one by one."""
    frequent: np.ndarray
    held: np.ndarray  # which frequent terms a row has, as one may weigh 0
    rows: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray
    starts: np.ndarray | None = None  # of each term's entries, where they are in order of terms


def _read(table: pa.Table) -> _Entries:
    lists, weights = table.column("numbers").combine_chunks(), table.column("weights").combine_chunks()
    rows = np.repeat(np.arange(len(table)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    numbers, weights = (x.flatten().to_numpy(zero_copy_only=False) for x in (lists, weights))
    frequent, often = np.zeros((len(table), FREQUENT_TERMS)), numbers < FREQUENT_TERMS
    held = np.zeros(frequent.shape, bool)
    frequent[rows[often], numbers[often]] = weights[often]
    held[rows[often], numbers[often]] = True
    return _Entries(frequent, held, rows[~often], numbers[~often], weights[~often])


def _read_queries(table: pa.Table) -> _Entries:
    e = _read(table)
    order = np.argsort(e.numbers, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(e.numbers))]).astype(np.int32)
    return _Entries(e.frequent, e.held, e.rows[order], e.numbers[order], e.weights[order], starts)


def _read_articles(table: pa.Table) -> _Entries:
    e, norm = _read(table), table.column("norm").to_numpy()
    return _Entries(np.divide(e.frequent, e.frequent + norm[:, None], out=np.zeros_like(e.frequent), where=e.held),
                    e.held, e.rows, e.numbers, e.weights / (e.weights + norm[e.rows]))


def _products(queries: _Entries, articles: _Entries) -> np.ndarray:
    """Scores of queries (rows) and articles (columns)."""
    scores = queries.frequent @ articles.frequent.T
    known = articles.numbers < len(queries.starts) - 1
    numbers, columns, weights = articles.numbers[known], articles.rows[known], articles.weights[known]
    first = queries.starts[numbers]
    count = queries.starts[numbers + 1] - first
    entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    np.add.at(scores.reshape(-1), queries.rows[entry] * scores.shape[1] + np.repeat(columns, count),
              queries.weights[entry] * np.repeat(weights, count))
    return scores


def _share_terms(queries: _Entries, articles: _Entries) -> np.ndarray:
    """Whether a query and an article share a term, also where their score is 0."""
    ones = lambda e: _Entries(e.held.astype(float), e.held, e.rows, e.numbers, np.ones_like(e.weights), e.starts)
    return _products(ones(queries), ones(articles)) > 0


def topk_by_query(terms: DataFrame, index: LexicalIndex, catalog: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` catalog articles per non-empty query, zero-score articles filling short lists.

    The whole catalog passes the queries, so articles that share no term take
    their place by score 0, also where rare IDFs are negative (tiny corpora).
    """
    return top_lists(_search(terms, index, k, catalog=catalog)).withColumnRenamed("key", "qid")


def bm25_topk(impressions: DataFrame, titles: DataFrame, index: LexicalIndex, catalog: DataFrame,
              k: int = TOP_K, clicks: int = QUERY_CLICKS, keys: tuple[str, ...] = ("impression_id", "split"),
              ) -> DataFrame:
    """Top ``k`` articles of the whole catalog per impression; an empty query gets []."""
    imps, ids = keyed_queries(impressions, clicks)
    return attach_ranked(imps, topk_by_query(query_terms(ids, titles), index, catalog, k), keys)


def attach_ranked(keyed: DataFrame, ranked: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Each keyed impression with the list of its query; [] for an empty query."""
    return (keyed.select(*keys, "qid").join(ranked, "qid", "left")
            .select(*keys, F.coalesce("ranked", empty_strings()).alias("ranked")))


def article_weight_maps(index: LexicalIndex) -> DataFrame:
    """Per article, a map from each of its terms to the term's BM25 weight in it."""
    return index.weights().groupBy("article_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("wmap"))


def rerank_scores(imps: DataFrame, terms: DataFrame, index: LexicalIndex,
                  keys: tuple[str, ...] = ("impression_id", "split")) -> DataFrame:
    """Score each candidate position of keyed impressions against its query; only candidates are scored.

    Each distinct pair of query and article is scored once: it picks up the
    query's term counts, then meets the article's term weights, which are large
    and so are joined last and dropped at once.  Unknown ids and empty queries
    score 0.
    """
    qmaps = terms.groupBy("qid").agg(F.collect_list(F.struct("term", "qtf")).alias("query"))
    pos = imps.select(*keys, "qid", F.posexplode("candidates").alias("pos", "article_id"))
    score = F.aggregate("query", F.lit(0.0).cast("double"),
                        lambda acc, e: acc + e["qtf"] * F.coalesce(F.element_at(F.col("wmap"), e["term"]), F.lit(0.0)))
    scores = (pos.select("qid", "article_id").distinct().join(qmaps, "qid").join(article_weight_maps(index), "article_id")
              .select("qid", "article_id", score.alias("score")))
    return pos.join(scores, ["qid", "article_id"], "left").select(
        *keys, "pos", "article_id", F.coalesce("score", F.lit(0.0)).alias("score"))


def order_candidates(scored: DataFrame, keys: tuple[str, ...], decimals: int) -> DataFrame:
    """Candidates sorted by rounded score descending, ties in shown order."""
    item = F.struct((-F.round("score", decimals)).alias("neg"), F.col("pos").alias("pos"),
                    F.col("article_id").alias("article_id"))
    return scored.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda s: s["article_id"]).alias("reranked"))


def bm25_rerank(impressions: DataFrame, titles: DataFrame, index: LexicalIndex, clicks: int = QUERY_CLICKS,
                keys: tuple[str, ...] = ("impression_id", "split")) -> DataFrame:
    """Each impression's own candidates reordered by BM25; every position stays."""
    imps, ids = keyed_queries(impressions, clicks)
    return rerank_keyed(imps, query_terms(ids, titles), index, keys)


def rerank_keyed(imps: DataFrame, terms: DataFrame, index: LexicalIndex,
                 keys: tuple[str, ...] = ("impression_id", "split")) -> DataFrame:
    """Candidates of keyed impressions reordered by BM25 against their query terms."""
    scored = rerank_scores(imps, terms, index, keys)
    order = order_candidates(scored, keys, SCORE_DECIMALS)
    base = imps.select(*keys, "candidates", "labels")
    return (base.join(order, list(keys), "left")
            .select(*keys, "candidates", "labels", F.coalesce("reranked", empty_strings()).alias("reranked")))
