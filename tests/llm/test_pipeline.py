"""The corpus pipeline on small made-up documents with null texts, and null and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline
from headliner.llm import ngram_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def _rows() -> list[tuple]:
    """Made-up prose in two alphabets; ids 1 and 2 stand for different texts, and 7 texts have a near copy."""
    rng = random.Random(8)
    texts = [(_prose(rng, "etaoinshr" if i % 2 else "жуклмнопр", 80), "aa" if i % 2 else "bb") for i in range(80)]
    rows = [(i, t, lang, f"s{i % 3}", len(t)) for i, (t, lang) in enumerate(texts)]
    rows += [(100 + i, t + " new", lang, "s1", len(t) + 4) for i, (t, lang) in enumerate(texts[:7])]
    rows += [(1, *rows[50][1:]), (2, *rows[51][1:]), (None, *rows[52][1:]), (None, *rows[53][1:])]
    del rows[50:54]
    return rows + [(300, None, "aa", "s0", None), (None, "", None, None, 0), (301, "12 34", "aa", "s0", 5), (302, "short", "aa", "s0", 5)]


def test_stages_keep_every_different_text(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, ""))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = docs.collect()
    assert len(kept) == 80 and len({r.text.removesuffix(" new") for r in kept}) == 80
    assert sum(r.doc_id is None for r in kept) == 2 and sum(r.doc_id in (1, 2) for r in kept) >= 3
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert pieces.where("start = 0").count() == 80


def test_unique_ids_keep_the_smallest_of_each_class(spark):
    text = _prose(random.Random(2), "etaoin", 60)
    docs = spark.createDataFrame([(9, text, 1), (4, text + " new", 2), (6, text, 3), (7, "other words here", 4)],
                                 "doc_id long, text string, _row int")
    assert sorted(map(tuple, ngram_join.keep_one_of_each_class(docs).collect())) == [(4, text + " new", 2),
                                                                                    (7, "other words here", 4)]


def test_classes_of_rows_without_ids(spark):
    text = _prose(random.Random(2), "etaoin", 60)
    docs = spark.createDataFrame([(None, text), (8, text), (5, text), (5, "other words here"), (None, None)], "doc_id long, text string")
    got = ngram_join.jaccard_classes(docs).collect()
    assert sorted(((str(r.doc_id), r.n_shingles, r.component_id) for r in got), key=str) == sorted(
        [("None", 56, 5), ("8", 56, 5), ("5", 56, 5), ("5", 1, 5), ("None", 0, None)], key=str)
