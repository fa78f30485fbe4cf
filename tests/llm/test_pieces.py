"""SentencePiece encoding against the public library."""

from __future__ import annotations

import hashlib
import random
from array import array

import numpy as np
import pytest
import sentencepiece

from headliner.llm import piece_encoding
from headliner.llm.tables import file_bytes, tokenizer_file

MODEL = "piece_bpe_32k.model"
ALPHABET = "ab cd'st \n\t\r  \x1c\x85\xa0é½1²٣中😀　#,.'llre▁\x00<>0x41éﬁ①"


def varint(n: int) -> bytes:
    return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Made-up texts: random mixes of letters, spaces and signs, and long runs."""
    rng = random.Random(1)
    mixed = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    return mixed + ["", " ", "  ", "a" * 3000, " " * 500 + "x", "<s> stays text </s> <0x41>", "word, " * 9000]


def test_rows_equal_library(spark, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, None, "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = piece_encoding.encode_pieces(docs, tokenizer_file(MODEL)).collect()
    want = []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((str(i), ids, hashlib.sha256(array("I", ids).tobytes()).hexdigest(), library.decode(ids),
                     len((text or "").encode())))
    assert sorted((str(r.doc_id), r.ids, r.ids_sha256, r.decoded, r.source_bytes) for r in got) == sorted(want)
    assert all(r.n_tokens == len(r.ids) and r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest() for r in got)
    assert piece_encoding.encode_pieces(docs.where("false"), tokenizer_file(MODEL), keep_pieces=False).count() == 0


def test_spans_equal_library(texts):
    content = file_bytes(tokenizer_file(MODEL))
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=content), piece_encoding.PieceEncoder(content)
    for text, (_, starts, ends) in zip(texts, encoder.encode(texts)):
        want = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(starts[1:-1].tolist(), ends[1:-1].tolist())) == want


@pytest.mark.parametrize("trim", [True, False])
def test_character_map_equals_library(texts, trim):
    """The same pieces behind a normaliser with many rules."""
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    charmap = dict(piece_encoding._fields(dict(piece_encoding._fields(rules))[3]))[2]
    spec = b"\x12" + varint(len(charmap)) + charmap + b"\x20" + bytes([trim])
    content = file_bytes(tokenizer_file(MODEL)) + b"\x1a" + varint(len(spec)) + spec
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=content), piece_encoding.PieceEncoder(content)
    for text, (ids, starts, ends) in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert encoder.decode(ids) == library.decode(ids.tolist())
        assert (starts <= ends).all() and (np.diff(starts[:-1]) >= 0).all() and ends.max() <= len(text.encode())
