"""The mind format: a text news catalog and a text click log, all strings.

Scans keep every field literally (no NA or null markers, no quote handling,
no trimming) and turn the list-valued text fields into typed arrays with
native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headliner.functions.arrays import empty_strings
from headliner.functions.entities import surface_forms
from headliner.functions.frames import computed_once
from headliner.functions.text import lower_each, TOKEN_PATTERN, search_text, split_whitespace
from headliner.functions.timeparse import parse_us_time

ARTICLE_COLUMNS = ["article_id", "title", "abstract", "body", "category", "subcategory", "entities", "dataset"]
IMPRESSION_COLUMNS = ["impression_id", "user_id", "time", "history", "candidates", "labels", "split", "dataset"]

# A label is a plain decimal integer.
LABEL_PATTERN = r"^[0-9]+$"


def title_entities(news: DataFrame) -> DataFrame:
    """Entity names from each catalog row's title entity JSON."""
    return news.select("article_id", "source_split", surface_forms(F.col("title_entities")).alias("entities"))


def mind_news_scan(news: DataFrame) -> DataFrame:
    """Raw news rows to the unified article schema, plus the source split."""
    blank = F.lit("")
    return news.select(
        "article_id",
        F.coalesce("title", blank).alias("title"),
        F.coalesce("abstract", blank).alias("abstract"),
        blank.alias("body"),
        F.coalesce("category", blank).alias("category"),
        F.coalesce("subcategory", blank).alias("subcategory"),
        surface_forms(F.col("title_entities")).alias("entities"),
        F.lit("mind").alias("dataset"),
        F.col("source_split").alias("split"),
    )


def mind_article_merge(scanned: DataFrame) -> DataFrame:
    """One row per article id; the train folder's version wins over dev.

    A single aggregation with partial (map-side) combining: each id has at
    most a few rows, so no group grows with the data.
    """
    payload = F.struct(*[F.col(c) for c in ARTICLE_COLUMNS if c != "article_id"])
    priority = F.when(F.col("split") == "train", 0).otherwise(1)
    merged = scanned.groupBy("article_id").agg(F.min_by(payload, priority).alias("a"))
    return merged.select("article_id", *[F.col("a")[c].alias(c) for c in ARTICLE_COLUMNS if c != "article_id"])


def article_text(articles: DataFrame) -> DataFrame:
    """Search text per article: stripped title and abstract joined by a space."""
    return articles.select("article_id", search_text(F.col("title"), F.col("abstract")).alias("text"))


def article_tokens(texts: DataFrame) -> DataFrame:
    """One row per article and 0-based token position of its lower-cased text."""
    return (texts.select("article_id", F.posexplode(split_whitespace(lower_each(F.col("text")))).alias("pos", "token"))
            .select("article_id", F.col("pos").cast("int").alias("pos"), "token"))


def _impression_tokens(text: Column) -> Column:
    return F.coalesce(split_whitespace(text), empty_strings())


def _after_hyphen(tok: Column) -> Column:
    return F.substring_index(tok, "-", -1)


def _candidate(tok: Column) -> Column:
    return F.when(tok.contains("-"), F.substring(tok, F.lit(1), F.length(tok) - F.length(_after_hyphen(tok)) - 1)).otherwise(tok)


def _is_label(text: Column) -> Column:
    return text.isin("0", "1") | F.regexp_like(text, F.lit(LABEL_PATTERN))


def _label(tok: Column) -> Column:
    text = _after_hyphen(tok)
    return F.when(~tok.contains("-"), F.lit(0)).when(_is_label(text), text.try_cast("int"))


def _n_bad(toks: Column) -> Column:
    return F.size(F.filter(toks, lambda t: t.contains("-") & ~_is_label(_after_hyphen(t)))).cast("int")


def decode_impressions(behaviors: DataFrame) -> DataFrame:
    """Decode the impressions text into candidates and labels and count bad tokens.

    A token is cut at its last hyphen.  No hyphen gives label 0 (counted in
    n_unlabelled); a right part that is not a decimal integer gives a null
    label (counted in n_bad).
    """
    toks = F.col("toks")
    return computed_once(behaviors, toks=_impression_tokens(F.col("impressions"))).select(
        "impression_id", "source_split", F.transform(toks, _candidate).alias("candidates"), F.transform(toks, _label).alias("labels"),
        F.size(F.filter(toks, lambda t: ~t.contains("-"))).cast("int").alias("n_unlabelled"), _n_bad(toks).alias("n_bad"))


def annotate_behaviors(behaviors: DataFrame) -> DataFrame:
    """Parse every click-log row and attach the reason it is invalid (null if valid)."""
    rows = computed_once(behaviors.withColumnRenamed("time", "raw_time"), toks=_impression_tokens(F.col("impressions")),
                         time=parse_us_time(F.col("raw_time")))
    rows = computed_once(rows, labels=F.transform("toks", _label))
    unlabelled = F.exists("labels", lambda x: x.isNull())
    rows = computed_once(rows, n_bad=F.when(unlabelled, _n_bad(F.col("toks"))).otherwise(0), unlabelled=unlabelled)
    reason = (F.when(F.col("time").isNull(), F.lit("unparseable time"))
              .when(F.col("n_bad") > 0, F.lit("non-integer label"))
              .when(F.col("unlabelled"), F.lit("label out of range")))
    return rows.select(
        "impression_id", "user_id", "time",
        F.coalesce(split_whitespace(F.col("history")), empty_strings()).alias("history"),
        F.transform("toks", _candidate).alias("candidates"), "labels",
        F.col("source_split").alias("split"),
        F.lit("mind").alias("dataset"),
        "n_bad", "raw_time",
        F.col("impressions").alias("raw_impressions"),
        reason.alias("invalid_reason"),
    )


def mind_behaviors_scan(behaviors: DataFrame) -> DataFrame:
    """Valid click-log rows as unified impressions; repeated rows stay."""
    return annotate_behaviors(behaviors).where(F.col("invalid_reason").isNull()).select(*IMPRESSION_COLUMNS)


def mind_behaviors_quarantine(behaviors: DataFrame) -> DataFrame:
    """Rows that cannot be parsed, with their raw text and the reason."""
    return (annotate_behaviors(behaviors).where(F.col("invalid_reason").isNotNull())
            .select("impression_id", "user_id", "raw_time", "raw_impressions", "split", "invalid_reason"))


__all__ = ["title_entities", "mind_news_scan", "mind_article_merge", "article_text", "article_tokens",
           "decode_impressions", "annotate_behaviors", "mind_behaviors_scan", "mind_behaviors_quarantine",
           "ARTICLE_COLUMNS", "IMPRESSION_COLUMNS", "TOKEN_PATTERN"]
