"""Encode texts word by word, and each distinct word only once in a while.

A byte-level tokenizer first splits a text with a pattern, then encodes each
match by itself.  The pattern never joins a single space to what stands
before it, so a text can be cut before such spaces and its words looked up.
Only words that were not seen lately reach the encoder.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import regex
import tiktoken

# The split pattern of the byte-level vocabularies.
TEXT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for the regex module, whose \s differs from Unicode's white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

_PIECE = regex.compile(SPLIT_PATTERN)
# A space with white space on both sides belongs to a longer run, which only
# the pattern itself can divide.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def split_pieces(text: str) -> list[str]:
    """The matches of the split pattern, which cover the text."""
    if text.isascii() and text[text.startswith(" "):].isalpha():
        return [text]  # one word, as most are
    return _PIECE.findall(text)


def slices(text: str, size: int = 1 << 19) -> Iterator[str]:
    """Cut a long text before single spaces, about every ``size`` characters, to bound memory."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _batches(texts: list[str], size: int = 1 << 22) -> Iterator[list[tuple[int, str]]]:
    """Numbered slices of the texts, in groups of about ``size`` characters."""
    group, held = [], 0
    for i, text in enumerate(texts):
        for part in slices(text):
            group.append((i, part))
            held += len(part)
            if held >= size:
                yield group
                group, held = [], 0
    if group:
        yield group


class WordCache:
    """Little-endian 32-bit ids of texts, through a bounded cache of word encodings.

    ``encode`` takes a list of distinct strings and returns the ids of each
    as bytes.  When the cache holds ``max_words`` words it starts afresh, so
    memory is bounded however many distinct words a corpus has.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], max_words: int = 600_000):
        self.encode, self.max_words = encode, max_words
        self.after_space: dict[str, bytes] = {}
        self.at_start: dict[str, bytes] = {}

    def _learn(self, cache: dict[str, bytes], words: set[str], prefix: str) -> None:
        if new := [w for w in words if w not in cache]:
            cache.update(zip(new, self.encode([prefix + w for w in new])))

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text; an empty text has none."""
        out: list[list[bytes]] = [[] for _ in texts]
        for group in _batches(texts):
            if len(self.after_space) + len(self.at_start) > self.max_words:
                self.after_space, self.at_start = {}, {}
            starts: set[str] = set()
            others: set[str] = set()
            split = []
            for i, text in group:
                if _INNER_SPACE.search(text):
                    first, rest = split_pieces(text), []
                else:
                    word, *rest = text.split(" ")
                    first = [word] if word else []
                starts.update(first)
                others.update(rest)
                split.append((i, first, rest))
            self._learn(self.at_start, starts, "")
            self._learn(self.after_space, others, " ")
            for i, first, rest in split:
                out[i] += map(self.at_start.__getitem__, first)
                out[i] += map(self.after_space.__getitem__, rest)
            del split
        return [b"".join(x) for x in out]


def _library_cache(vocabulary: bytes) -> WordCache:
    """A cache over the ``tokenizers`` library, in which special strings count as ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    return WordCache(encode)


class RankEncoder:
    """Ids of texts by ``tiktoken``, for a vocabulary whose ids are its merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("own", pat_str=TEXT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text; an empty text has none."""
        return [array("I", self.encoding.encode_ordinary(text)).tobytes() for text in texts]


def _byte_of_symbol() -> dict[str, int]:
    """The symbols that stand for bytes in a vocabulary file: visible Latin-1 characters for themselves, then others."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def text_encoder(vocabulary: bytes) -> WordCache | RankEncoder:
    """An encoder that gives the ids of the ``tokenizers`` library for a byte-level vocabulary file.

    Where the file numbers its tokens in merge order, as is usual, ``tiktoken``
    finds the same ids several times faster.
    """
    described = json.loads(vocabulary)
    model, before = described["model"], described["pre_tokenizer"] or {}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    special = {t["content"] for t in described["added_tokens"]}
    plain = (described["normalizer"] is None and before.get("type") == "ByteLevel"
             and not before.get("add_prefix_space") and not model.get("ignore_merges"))
    ids = [model["vocab"][a + b] for a, b in merges]
    if not plain or ids != sorted(ids):
        return _library_cache(vocabulary)
    of = _byte_of_symbol()
    return RankEncoder({bytes(of[c] for c in t): i for t, i in model["vocab"].items() if t not in special})


_CACHES: dict[tuple[str, int], WordCache | RankEncoder] = {}


def process_cache(kind: Callable[[bytes], WordCache | RankEncoder], vocabulary: bytes) -> WordCache | RankEncoder:
    """One encoder per Python worker and vocabulary, kept from task to task."""
    key = (kind.__name__, hash(vocabulary))
    if key not in _CACHES:
        _CACHES.clear()
        _CACHES[key] = kind(vocabulary)
    return _CACHES[key]
