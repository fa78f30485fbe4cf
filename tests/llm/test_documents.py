"""Sharding, quality rules, language identification and n-gram classes on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from headliner.llm import language_id, line_frequency, ngram_join, sharding

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row int, component string"


def _prose(rng: random.Random, letters: str, n: int) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up prose in two alphabets, with copies, near copies, repetitions, and null, empty and odd texts."""
    rng, texts = random.Random(3), []
    for i in range(120):
        words = _prose(rng, "etaoinshr" if i % 2 else "жуклмнопр", 80)
        texts.append((" ".join(words[:40]) + "\n" + " ".join(words[40:]), "aa" if i % 2 else "bb"))
        if i % 10 == 0:
            texts += [(texts[-1][0], None)] * (i // 5)
            texts += [(" ".join([*words[:k], "new", *words[k + 1:]]), "bb") for k in (1, 30, 79)]
    texts += [(None, "aa"), ("", "aa"), ("", None), ("12 34 %%", None), ("Ab ab\nAb ab\n \nab", "aa"), ("one two three " * 40, "aa")]
    found = [(i, t, lang, f"s{i % 3}", 1, "x") for i, (t, lang) in enumerate(texts)]
    return found + found[-2:]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_shards_are_even_and_copies_meet(docs, rows):
    got = sharding.shard_documents(docs, n_shards=5).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    text = {r[0]: r[1] or "" for r in rows}
    shards = defaultdict(set)
    for r in got:
        shards[text[r.doc_id]].add(r.shard)
    assert sum(len(s) for s in shards.values()) <= len(shards) + 2
    assert sharding.shard_documents(docs.where("false"), n_shards=5).count() == 0


def test_text_counts_equal_plain_counts(docs, rows):
    def plain(text: str | None) -> tuple:
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(covered))

    got = line_frequency.line_rules(docs).collect()
    assert Counter((r.doc_id, *tuple(r)[1:6]) for r in got) == Counter((r[0], *plain(r[1])) for r in rows)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)


def test_template_lines_go_and_depleted_documents_with_them(spark):
    rng, menu = random.Random(4), " ".join(_prose(random.Random(9), "menuitm", 60))
    rows = [(i, menu + "\n" + " ".join(_prose(rng, "etaoin", 70 if i else 3)), None, "host", 1, "x") for i in range(30)]
    own = "\n".join(" ".join(_prose(rng, "shrdlu", 30)) for _ in range(3))
    rows += [(100 + i, own, None, "host", 1, "x") for i in range(30)]  # exact copies are no template
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in line_frequency.line_rules(docs, max_documents=10).collect()}
    assert [i for i, r in got.items() if not r.kept] == [0]
    assert all((r.frequent_lines is None) == (i >= 100) for i, r in got.items())
    hashes = F.array(*map(F.lit, got[5].frequent_lines))
    text = docs.where("doc_id = 5").select(line_frequency.remove_lines(F.col("text"), hashes).alias("t")).first().t
    assert text == rows[5][1].split("\n")[1]


def test_pages_of_a_template_go_and_near_copies_stay(spark):
    """Made-up hosts: pages with one line of their own in twenty, and copies of one text with five words changed."""
    rng = random.Random(6)
    menu, article = ([_prose(rng, "etaoinshr", 25 if i else 26) for i in range(n)] for n in (19, 40))
    page = lambda lines: "\n".join(" ".join(words) for words in lines)
    rows = [(i, page([*menu, _prose(rng, "etaoinshr", 25)]), None, "template", 1, "x") for i in range(150)]
    for i in range(300):
        words = [(a, b) for a, line in enumerate(article) for b in range(len(line))]
        changed = dict.fromkeys(rng.sample(words, 5), "new")
        copy = [[changed.get((a, b), w) + str(i) * ((a, b) in changed) for b, w in enumerate(x)] for a, x in enumerate(article)]
        rows.append((1000 + i, page(copy), None, "copies", 1, "x"))
    got = line_frequency.line_rules(spark.createDataFrame(rows, SCHEMA), max_documents=10).collect()
    assert Counter((r.doc_id >= 1000, r.kept, r.frequent_lines is None) for r in got) == {
        (False, False, False): 150, (True, True, True): 300}


def test_limit_follows_the_size_of_the_host(spark):
    """Made-up prose: a notice on every page of a small host, and a short line in a few pages of a larger one."""
    rng = random.Random(7)
    text = lambda *more: "\n".join([*more, *(" ".join(_prose(rng, "etaoinshr", 20)) for _ in range(4))])
    rows = [(i, text("all rights reserved"), None, "small", 1, "x") for i in range(40)]
    rows += [(1000 + i, text(*["thank you"] * (i < 15)), None, "large", 1, "x") for i in range(600)]
    got = line_frequency.line_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.kept and (r.frequent_lines is None) == (r.doc_id >= 1000) for r in got)


def test_languages_are_told_apart(spark, docs, rows):
    model = language_id.train(docs)
    assert model.languages == ["aa", "bb"]
    found = {i: model.predict(text) for i, text, *_ in rows}
    assert all(found[i][0] == lang for i, text, lang, *_ in rows[:200] if lang and text)
    assert all(0 <= score <= 1 for _, score in found.values())
    assert all(found[i] == ("und", 0.0) for i, text, *_ in rows if not re.search(r"[^\W\d]", text or ""))
    assert language_id.train(docs.where("false")).predict("text") == ("und", 0.0)


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_classes_equal_comparison_of_all_pairs(docs, rows, n, percent, monkeypatch):
    monkeypatch.setattr(ngram_join, "LEAF_DOCUMENTS", 3)

    def grams(text: str | None) -> set:
        words = WORD.findall((text or "").lower())
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets, root = [(r[0], grams(r[1])) for r in rows], {r[0]: r[0] for r in rows}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = ngram_join.jaccard_classes(docs, n, percent).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(s), root[i]) for i, s in sets)
