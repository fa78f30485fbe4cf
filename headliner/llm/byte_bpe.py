"""Byte-level BPE encoding and decoding on padded numpy matrices.

Pieces of similar length are the rows of one matrix of token ids.  In every
round each unfinished row merges its leftmost pair of lowest rank, and the row
closes the gap.  Pair ranks come from a hash table in numpy arrays.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.tables import file_bytes, read_corpus, tokenizer_file
from headliner.llm.word_cache import WordCache, process_cache, split_pieces

NO_PAIR = np.int32(2**31 - 1)  # ranks above every token
LONGEST_ROW = 2048  # bytes; longer pieces are merged with a heap, whose cost does not grow with the square


class PairTable:
    """Ranks of the pairs of tokens that merge into a token, hashed into buckets of equal depth."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:i]], ranks[t[i:]]): r for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks}
        self.pairs = pairs
        left, right = (np.array([p[i] for p in pairs], np.int64) for i in (0, 1))
        self.bits = max(4, int(4 * len(pairs)).bit_length())
        bucket = self._bucket(left, right)
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        depth = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
        shape = (int(depth.max(initial=0)) + 1, 1 << self.bits)
        self.keys, self.ranks = np.full(shape, -1, np.int64), np.full(shape, NO_PAIR, np.int32)
        self.keys[depth, bucket] = ((left << 32) | right)[order]
        self.ranks[depth, bucket] = np.array(list(pairs.values()), np.int32)[order]

    def _bucket(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (
            right.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or NO_PAIR; ids below 0 are padding and pair with nothing."""
        left, right = left.astype(np.int64), right.astype(np.int64)
        bucket, key = self._bucket(left, right), (left << 32) | right
        key[(left < 0) | (right < 0)] = -2
        out = np.full(left.shape, NO_PAIR, np.int32)
        for keys, ranks in zip(self.keys, self.ranks):
            np.copyto(out, ranks[bucket], where=keys[bucket] == key)
        return out


class ByteBpe:
    """Encoder and decoder for one table of ranks, which are the token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.table = ranks, PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = {r: t for t, r in ranks.items()}
        lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int64)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths  # of each token in all_bytes
        self.all_bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(len(lengths))), np.uint8)

    @classmethod
    def from_file_bytes(cls, content: bytes) -> ByteBpe:
        """Read lines of a base64 token and its rank."""
        return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines()) if t})

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each piece."""
        out: list[bytes] = [b""] * len(pieces)
        rows: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                out[i] = self._merge_long(piece)
            elif piece:
                rows.setdefault((len(piece) + 3) // 4 if len(piece) <= 32 else 8 << (len(piece) - 1).bit_length(),
                                []).append(i)
        for where in rows.values():
            step = max(1, (1 << 18) // max(len(pieces[i]) for i in where))
            for at in range(0, len(where), step):
                part = where[at:at + step]
                for i, ids in zip(part, self._merge_matrix([pieces[i] for i in part])):
                    out[i] = ids
        return out

    def _merge_matrix(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[np.arange(width) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        out: list[bytes] = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        ranks = np.full(ids.shape, NO_PAIR, np.int32)  # of each token with the next
        ranks[:, :-1] = self.table.lookup(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)  # the leftmost of the lowest
            best = ranks[np.arange(len(rows)), at]
            done = best == NO_PAIR
            if done.any():
                finished = ids[done]
                kept = finished >= 0
                ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
                merged = finished[kept].astype("<u4").tobytes()
                for row, start, end in zip(rows[done].tolist(), [0, *ends], ends):
                    out[row] = merged[start:end]
                ids, ranks, rows, at, best = ids[~done], ranks[~done], rows[~done], at[~done], best[~done]
                if not len(rows):
                    break
            every = np.arange(len(rows))
            width = ids.shape[1] - 1
            source = np.arange(width)[None, :] + (np.arange(width)[None, :] > at[:, None])
            ids[every, at] = best
            ids = np.take_along_axis(ids, source, axis=1)
            ranks = np.take_along_axis(ranks, source, axis=1)
            after = np.where(at + 1 < width, ids[every, np.minimum(at + 1, width - 1)], -1)
            ranks[every, at] = self.table.lookup(ids[every, at], after)
            before = at > 0
            ranks[every[before], at[before] - 1] = self.table.lookup(ids[every[before], at[before] - 1],
                                                                   ids[every[before], at[before]])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece: a heap of pairs over a linked list."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        pairs = self.table.pairs
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := pairs.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has merged since
            ids[i], ids[j] = rank, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    pair = (ids[left], ids[after[left]])
                    if (r := pairs.get(pair)) is not None:
                        heapq.heappush(heap, (r, left, *pair))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each string, split by the pattern first; equal pieces are merged once."""
        split = [split_pieces(w) for w in words]
        pieces = list({p for s in split for p in s})
        ids = dict(zip(pieces, self.encode_pieces([p.encode("utf-8") for p in pieces])))
        return [ids[s[0]] if len(s) == 1 else b"".join(map(ids.__getitem__, s)) for s in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian 32-bit ids stand for."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.lengths[tokens]
        shift = self.starts[tokens] - np.cumsum(lengths) + lengths  # from a byte's place in the text to its place in all_bytes
        return self.all_bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


class _BpeCache(WordCache):
    def __init__(self, bpe: ByteBpe):
        super().__init__(bpe.encode_words)
        self.bpe = bpe


def _bpe_cache(content: bytes) -> WordCache:
    return _BpeCache(ByteBpe.from_file_bytes(content))


def bpe_encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
               keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: ``id_col``, n_tokens, ids (binary,
    little-endian 32-bit; left out unless ``keep_ids``), ids_sha256 and
    decoded_sha256.  A null text counts as empty and has no ids; repeated rows
    stay; other columns are ignored.
    """
    content = docs.sparkSession.sparkContext.broadcast(file_bytes(ranks_path))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = process_cache(_bpe_cache, content.value)
        for batch in batches:
            counts, kept, shas, decoded = [], [], [], []
            for ids in cache.ids(batch.column("text").to_pylist()):
                counts.append(len(ids) // 4)
                shas.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(cache.bpe.decode(ids)).hexdigest())
                if keep_ids:
                    kept.append(ids)
            columns = {"id": batch.column("id"), "n_tokens": pa.array(counts, pa.int64())}
            if keep_ids:
                columns["ids"] = pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_pydict(columns | {"ids_sha256": pa.array(shas, pa.string()),
                                                        "decoded_sha256": pa.array(decoded, pa.string())})

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, {'ids binary, ' if keep_ids else ''}" \
             "ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    return bpe_encode(read_corpus(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                      keep_ids=False)
