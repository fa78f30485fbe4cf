"""SentencePiece encoding and decoding that keeps every piece's place in the source.

A text is first normalised: at each position the longest rule of the model's
compiled character map applies.  Each character of the result knows the source
byte that it comes from, so that every piece can be projected back to a span of
the original text.  Pieces never reach back over a space, so words are merged
one by one, and each distinct word only once in a while.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.tables import file_bytes, read_corpus, small_batches, tokenizer_file
from headliner.llm.word_cache import process_cache

SPACE = "▁"  # stands for a space inside pieces
MAX_WORDS = 600_000  # words remembered before the cache starts afresh


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbered fields of a protocol buffer message: integers, and bytes for all other kinds."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}[kind] if kind != 2 else varint()
            yield number, message[at:at + size]
            at += size


class CharacterMap:
    """Replacement rules for characters and sequences, of which the longest that fits applies.

    The compiled form is a double-array trie over UTF-8 bytes, followed by the
    replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        self.rules: dict[str, str] = {}
        if compiled:
            size = int.from_bytes(compiled[:4], "little")
            self.rules = self._read(np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size:])
        alone = {s for s in self.rules if len(s) == 1}
        second = {s[1] for s in self.rules if len(s) > 1}
        signs = lambda chars: "[" + "".join(map(re.escape, sorted(chars))) + "]"
        places = ([signs(alone)] if alone else []) + ([rf"[\s\S](?={signs(second)})"] if second else [])
        self.places = re.compile("|".join(places)) if places else None
        self.longest = max(map(len, self.rules), default=0)

    @staticmethod
    def _read(units: np.ndarray, replacements: bytes) -> dict[str, str]:
        """All rules of the trie, found level by level."""
        child = lambda at: (units[at] >> 10) << ((units[at] & 512) >> 6)
        labels = np.arange(1, 256)
        found, nodes, prefixes = {}, np.array([0]), [b""]
        while len(nodes):
            ends = np.flatnonzero((units[nodes] >> 8) & 1)
            for i in ends:
                start = int(units[nodes[i] ^ int(child(nodes[i]))] & 0x7FFFFFFF)
                found[prefixes[i].decode("utf-8")] = replacements[start:replacements.index(b"\0", start)].decode("utf-8")
            below = (nodes ^ child(nodes))[:, None] ^ labels
            inside = below < len(units)
            fits = inside & ((units[np.where(inside, below, 0)] & 0x800000FF) == labels)
            parent, label = np.nonzero(fits)
            prefixes = [prefixes[p] + bytes([l + 1]) for p, l in zip(parent.tolist(), label.tolist())]
            nodes = below[parent, label]
        return found

    def apply(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters and its end the source character it starts at."""
        if not self.places or not self.places.search(text):
            return text, np.arange(len(text) + 1)
        parts, sources, done, at = [], [], 0, 0
        while place := self.places.search(text, at):
            start = place.start()
            size = next((n for n in range(min(self.longest, len(text) - start), 0, -1)
                         if text[start:start + n] in self.rules), 0)
            at = start + max(1, size)
            if size:
                new = self.rules[text[start:at]]
                parts += [text[done:start], new]
                sources += [np.arange(done, start), np.full(len(new), start)]
                done = at
        return "".join([*parts, text[done:]]), np.concatenate([*sources, np.arange(done, len(text) + 1)])


class PieceEncoder:
    """Encoder and decoder for one model file.

    The library merges the characters of single normalised words; normalisation,
    spans and decoding are done here, so that any piece leads back to its source.
    """

    def __init__(self, model: bytes):
        spec = {3: 1, 4: 1, 5: 1}  # by default a space is put first, spaces are trimmed, and a sign marks them
        for number, value in _fields(model):
            if number == 3:
                spec |= dict(_fields(value))
        self.dummy_prefix, self.trim, self.mark_spaces = (bool(spec[i]) for i in (3, 4, 5))
        self.map = CharacterMap(spec.get(2, b""))
        # later fields win: no map, no space put first, no trimming, no marking
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00")
        every = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in every]
        self.byte_of = np.array([int(p[3:5], 16) if self.library.is_byte(i) else -1 for i, p in enumerate(pieces)])
        if (self.byte_of >= 0).sum() < 256:
            raise ValueError("the model must be able to spell unknown characters in bytes")
        marks = [self.library.is_control(i) or self.library.is_unknown(i) for i in every]
        self.bytes = [b"" if marks[i] else bytes([self.byte_of[i]]) if self.byte_of[i] >= 0
                      else p.replace(SPACE, " ").encode("utf-8") for i, p in enumerate(pieces)]
        self.lengths = np.array([0 if marks[i] or self.byte_of[i] >= 0 else len(p) for i, p in enumerate(pieces)])
        across = any(SPACE in p.lstrip(SPACE) for p in pieces)  # then no text can be cut into words
        self.words = re.compile(r"[\s\S]+" if across else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.seen: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as pieces spell it, and the source byte at which each of its characters, and its end, begins."""
        new, source = self.map.apply(text)
        if self.trim:
            whole = new.rstrip(" ")
            kept = [i for m in re.finditer("[^ ]+ ?", whole) for i in range(*m.span())]
            new, source = "".join(map(new.__getitem__, kept)), source[[*kept, len(whole)]]
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        sizes = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        source = np.concatenate([[0], np.cumsum(sizes)])[source]
        if self.dummy_prefix and (new or text and not self.trim):
            new, source = " " + new, np.append(source[:1], source)
        return (new.replace(" ", SPACE) if self.mark_spaces else new), source

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids with begin and end marks, and the source bytes at which each piece starts and ends.

        Of the byte pieces that spell one character, the last holds its span.
        """
        if len(self.seen) > MAX_WORDS:
            self.seen = {}
        seen, normal = self.seen, [self.normalise(text) for text in texts]
        split = [self.words.findall(new) for new, _ in normal]
        missing = [w for w in set().union(*split) if w not in seen]
        seen.update(zip(missing, (array("I", ids).tobytes() for ids in self.library.encode(missing, num_threads=1))))
        first, last = self.library.bos_id(), self.library.eos_id()
        for words, (_, source) in zip(split, normal):
            ids = np.frombuffer(b"".join(map(seen.__getitem__, words)), "<u4")
            spelt, lengths = self.byte_of[ids], self.lengths[ids]
            inner = np.append((spelt[1:] >= 0x80) & (spelt[1:] < 0xC0), False)  # the next byte goes on with the character
            lengths[(spelt >= 0) & ~inner[:len(spelt)]] = 1
            ends = np.cumsum(lengths)
            yield (np.concatenate([[first], ids, [last]]).astype("<u4"),
                   np.concatenate([[0], source[ends - lengths], source[-1:]]),
                   np.concatenate([[0], source[ends], source[-1:]]))

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the space that normalisation puts first."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if (self.dummy_prefix or self.trim) and text.startswith(" ") else text


def _groups(texts: list[str], size: int = 1 << 21) -> Iterator[list[str]]:
    """The texts in order, in groups of about ``size`` characters."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  keep_pieces: bool = True) -> DataFrame:
    """Encode every whole text, with begin and end marks, and decode it again.

    Returns one row per input row: ``id_col``, n_tokens, ids_sha256 (of the ids
    as little-endian 32-bit integers), decoded_sha256 and source_bytes, the
    bytes of the text that its pieces cover.  With ``keep_pieces`` also the
    lists ids, starts and ends (each piece's span in the UTF-8 text) and the
    decoded text.  A null text counts as empty and has the two marks only;
    null ids and repeated rows stay; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(file_bytes(model_path))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_cache(PieceEncoder, model.value)
        for batch in small_batches(batches):
            found = {name: [] for name in ("n_tokens", "ids_sha256", "decoded_sha256", "source_bytes")}
            pieces = {name: [] for name in ("ids", "starts", "ends", "decoded")}
            texts = _groups(batch.column("text").to_pylist())
            for ids, starts, ends in chain.from_iterable(map(encoder.encode, texts)):
                decoded = encoder.decode(ids)
                for name, value in zip(found, (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(
                        decoded.encode("utf-8")).hexdigest(), int((ends - starts).sum()))):
                    found[name].append(value)
                if keep_pieces:
                    for name, value in zip(pieces, (ids, starts, ends, decoded)):
                        pieces[name].append(value)
            kinds = dict(n_tokens=pa.int64(), source_bytes=pa.int64(), ids=pa.list_(pa.int64()), starts=pa.list_(
                pa.int64()), ends=pa.list_(pa.int64()))
            columns = found | (pieces if keep_pieces else {})
            yield pa.RecordBatch.from_pydict({"id": batch.column("id")} | {
                k: pa.array(v, kinds.get(k, pa.string())) for k, v in columns.items()})

    schema = (f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string, "
              "source_bytes long" + (", ids array<long>, starts array<long>, ends array<long>, decoded string" if keep_pieces
                                     else ""))
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's piece ids and of the text they decode to."""
    return encode_pieces(read_corpus(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"),
                         keep_pieces=False)
