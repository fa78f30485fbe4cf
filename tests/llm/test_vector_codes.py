"""Vector codes against plain searches of every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from headliner.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows: list[tuple]) -> list[tuple]:
    """The same learning and encoding, comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    parts = np.array([[math.floor(1024 * np.float64(np.float32(x))) for x in r[1]] for r in rows]).reshape(len(rows), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()
    nearest = lambda: ((parts[:, :, None, :] - books[None]) ** 2).sum(axis=3)
    for _ in range(4):
        index = nearest().argmin(axis=2)
        for p in range(4):
            for e in set(index[:, p].tolist()):
                own = parts[index[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    far = nearest()
    codes, errors = far.argmin(axis=2), far.min(axis=2).sum(axis=1)
    sha = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((r[0], "".join(f"{c:02x}" for c in code), int(e), int(sum(x for s, x in zip(rows, errors) if s[2] == r[2])), sha)
                  for r, code, e in zip(rows, codes, errors))


def result(spark, rows: list[tuple]) -> list[tuple]:
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, vector_codes.compress_vectors(df).collect()))


def test_codes_equal_plain_search(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.2, (9, 12))
    rows = [(int(i), (centres[i % 9] + rng.normal(0, 0.05, 12)).round(3).tolist(), None if i % 5 == 0 else int(i % 3))
            for i in rng.permutation(700)]
    rows += [(7, rows[0][1], 1), (7, rows[0][1], 1)] + [(900 + i, [0.5] * 12, 2) for i in range(40)]  # repeats and ties
    bad = [(1, None, 1), (2, [None] + [0.1] * 11, 1), (3, [float("nan")] + [0.1] * 11, None), (4, [float("-inf")] * 12, 1),
           (5, [], 1), (6, [0.1] * 8, 1), (8, [1e30] * 12, 1)]
    assert result(spark, rows + bad) == plain_codes(rows)


def test_few_and_no_vectors(spark):
    few = [(i, [i / 7, 0.0, -i / 3, 1.0], None) for i in range(5)]
    assert result(spark, few) == plain_codes(few)
    assert result(spark, []) == []


def test_bit_masks_leave_out_far_entries():
    rng = np.random.default_rng(1)
    entries = rng.integers(-1000, 1000, (200, 3))
    search = vector_codes.NearestEntries(entries)
    parts = rng.integers(-1000, 1000, (50, 3))
    masks = search.candidates(parts, np.full(50, 300))
    bits = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")[:, :200]
    assert (bits == (np.abs(parts[:, None] - entries) <= 300).all(axis=2)).all()
    index, distance = search.find(parts)
    far = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (index == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()
