"""Source divergence against reference SQL."""

from __future__ import annotations

import random

import duckdb
import pandas as pd
import pytest

from headliner.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def same(spark, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, source_divergence.source_divergence(docs).collect()))
    con = duckdb.connect()
    con.register("documents", pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source"], dtype=object))
    con.execute("CREATE TABLE own AS SELECT doc_id::BIGINT AS doc_id, text::VARCHAR AS text, lang::VARCHAR AS lang, "
                "source::VARCHAR AS source FROM documents")
    con.unregister("documents")
    con.execute("CREATE VIEW documents AS SELECT * FROM own")
    want = sorted(con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    assert got == want
    return got


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents whose sources favour different words."""
    rng = random.Random(2)
    words = ["the", "The", "naïve", "été", "straße", "ÉTÉ", "x", "data", "don't", "a1b", "中文", "😀"] + [f"w{c}{d}" for c in "abcdefghij"
                                                                                              for d in "klmnopqrst"]
    out = []
    for i in range(300):
        source = i % 5
        text = rng.choice([" ", "\n", ", "]).join(rng.choice(words[source * 9:] if rng.random() < 0.7 else words)
                                                 for _ in range(rng.randint(0, 60)))
        out.append((i, text, ["en", "de", None][i % 3], f"s{source}"))
    return out + out[:4] + [(500, None, "en", "s0"), (501, "only here", "xx", "s9"), (502, "12 34", "xx", None), (503, "", "yy", ""),
                            (None, "the the the", "en", None)]


def test_equals_reference_sql(spark, rows):
    got = same(spark, rows)
    assert {r[2] for r in got} == {"pair", "term"} and ("xx", "", "pair", "s9", 0, 1) in got


def test_blocks_and_steps_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 100)
    assert same(spark, rows)


def test_steps_of_few_pairs(rows):
    import pyarrow as pa
    sources = pa.table({"source": pa.array(["a", "b", "c"]), "base": pa.array([5, 7, 9])})
    counts = pa.table({"term": ["p", "q", "p", "r", "q"], "source": ["a", "a", "b", "c", "c"], "share": [50, 20, 30, 80, 11]})
    whole = source_divergence.compare_sources((pa.scalar("en"),), sources, counts)
    step, source_divergence.STEP = source_divergence.STEP, 2
    try:
        assert source_divergence.compare_sources((pa.scalar("en"),), sources, counts) == whole
    finally:
        source_divergence.STEP = step
    shares = {"a": dict(p=50, q=20, r=5), "b": dict(p=30, q=7, r=7), "c": dict(p=9, q=11, r=80)}
    for r in whole.to_pylist():
        mine, other = shares[r["source"]], shares[r["item"]]
        assert r["value"] == sum((mine[t] - other[t]) ** 2 // other[t] for t in mine)


def test_no_documents(spark):
    assert same(spark, [(1, None, None, None)]) == []
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
