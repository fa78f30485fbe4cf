"""Lexical search in many small blocks against plain sums over terms."""

from __future__ import annotations

import random
from collections import defaultdict

from headliner.operators import lexical


def test_many_blocks_give_the_scores_of_plain_sums(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    texts = [(f"N{i}", " ".join(draw.choices(words, range(1, 41), k=draw.randint(0, 9)))) for i in range(150)]
    index = lexical.bm25_index(spark.createDataFrame(texts, "article_id string, text string"))
    # the last query has only a word that no article holds
    queries = [(q, w, draw.randint(1, 3)) for q in range(60) for w in draw.sample(words, 4)] + [(99, "unknown", 1)]
    terms = spark.createDataFrame(queries, "qid long, term string, qtf int")
    weights = defaultdict(list)
    for r in index.weights().collect():
        weights[r["term"]].append((r["article_id"], r["weight"]))
    want = defaultdict(float)
    for q, w, n in queries:
        for article, weight in weights[w]:
            want[q, article] += n * weight
    rows = lexical.block_scores(terms, index, None, query_slice=7, article_block=20).collect()
    got = {(r["qid"], r["article_id"]): r["score"] for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(abs(got[key] - want[key]) < 1e-9 for key in want)
    best = lexical.block_scores(terms, index, 5, query_slice=7, article_block=20).collect()
    kept = {(r["qid"], r["article_id"]) for r in best}
    for q in range(60):
        top = sorted((-round(s, 9), a) for (other, a), s in want.items() if other == q)[:5]
        assert {(q, a) for _, a in top} <= kept
