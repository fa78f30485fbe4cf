"""Encoders, token files and packing against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import zlib
from array import array

import pytest
import tiktoken
from tokenizers import Tokenizer

from headliner.llm import byte_bpe, packing, token_files, word_cache
from headliner.llm.tables import file_bytes, tokenizer_file

RANKS, JSON = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
ALPHABET = "ab cd'st \n\t\r  \x1c\x85\xa0é½1²٣中😀　#,.'ll're"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: random mixes of letters, spaces and signs, and long runs."""
    rng = random.Random(5)
    mixed = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    runs = ["a" * 5000, " " * 3000 + "x", "ab" * 900, "\n" * 2100 + " b", "".join(rng.choices("etaoin", k=2500)),
            "word, " * 9000, "<|endoftext|> stays text", None, ""]
    return mixed + runs + mixed[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i < 1500 else 1499, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(5)


@pytest.fixture(scope="module")
def expected(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(JSON))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_matrix_encoder_equals_library(docs, texts):
    ranks = byte_bpe.ByteBpe.from_file_bytes(file_bytes(tokenizer_file(RANKS))).ranks
    library = tiktoken.Encoding("own", pat_str=word_cache.TEXT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = sorted((array("I", library.encode_ordinary(t or "")).tobytes(), hashlib.sha256((t or "").encode()).hexdigest())
                  for t in texts)
    got = byte_bpe.bpe_encode(docs, tokenizer_file(RANKS)).collect()
    assert sorted((bytes(r.ids), r.decoded_sha256) for r in got) == want


def test_single_words_skip_the_split_pattern(monkeypatch):
    words = ["word", " word", " ", "", "it's", " a1", "a b", " é", "\u00a0a"]
    want = [word_cache._PIECE.findall(w) for w in words]
    assert [word_cache.split_pieces(w) for w in words] == want
    monkeypatch.setattr(word_cache, "_PIECE", None)
    assert [word_cache.split_pieces(w) for w in words[:2]] == want[:2]


def test_text_encoders_agree(texts, expected):
    content, own = file_bytes(tokenizer_file(JSON)), [t or "" for t in texts]
    want = [array("I", ids).tobytes() for ids in expected]
    fast = word_cache.text_encoder(content)
    assert isinstance(fast, word_cache.RankEncoder)
    assert fast.ids(own) == want
    assert word_cache._library_cache(content).ids(own) == want


def test_token_files_round_trip(spark, docs, texts, expected, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, folder, tokenizer_file(JSON), end_id=0)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted(min(i, 1499) for i in range(len(texts)))
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    want = sorted(array("I", [*ids, 0]).tobytes() for ids in expected)
    assert sorted(bytes(r.ids) for r in got) == want
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.n_tokens for r in got)


def test_token_files_keep_missing_ids(spark, tmp_path):
    folder, docs = f"file://{tmp_path}/tokens", spark.createDataFrame([(None, "b"), (-5, "a"), (None, None)], "doc_id long, text string")
    token_files.write_token_files(docs, folder, tokenizer_file(JSON), end_id=0)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [(r.doc_id, r.n_tokens) for r in got] == [(None, 1), (None, 2), (-5, 2)]


def test_token_files_of_an_empty_table(spark, docs, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    assert token_files.write_token_files(docs.where("false"), folder, tokenizer_file(JSON), end_id=0).count() == 0
    assert token_files.read_token_files(spark, folder).count() == 0


def test_packing_holds_every_token_once(docs, expected):
    got = packing.pack_documents(docs, tokenizer_file(JSON), keep_ids=True).collect()
    sequences: dict[int, list] = {}
    for r in got:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert sorted(sequences) == list(range(len(sequences)))
    total = sum(len(ids) + 1 for ids in expected)
    assert sum(r.length for r in got) == total
    assert total / (len(sequences) * packing.SEQUENCE_TOKENS) > 0.95
    single = [r for r in got if r.length == r.doc_tokens]
    ends = {array("I", [*ids, 1]).tobytes() for ids in expected}
    assert all(bytes(r.ids) in ends for r in single)
    assert packing.pack_documents(docs.where("false"), tokenizer_file(JSON)).count() == 0


def test_patterns_place_every_piece():
    rng = random.Random(1)
    demand = {s: rng.randint(0, 400) for s in range(1, 257)}
    plans = packing.cutting_patterns(demand, 256)
    for size, n in demand.items():
        assert sum(counts.get(size, 0) * times for counts, times in plans) == n
    assert all(sum(s * n for s, n in counts.items()) <= 256 for counts, _ in plans)
    used = sum(times for _, times in plans)
    assert sum(s * n for s, n in demand.items()) / 256 > 0.98 * used
